"""Finding benchmark items in documents, with a budget of edits for each item.

An item with k edits at most, cut into k + 1 pieces, leaves one piece untouched. Exact hits of
pieces therefore show every place where the item can stand; the edit distance decides there.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from math import ceil

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimframes.session import ship_package

EDIT_RATE = 0.05  # edits allowed for each character of an item
MIN_CHARS = 40  # shorter items count only word for word, as other prose comes close to them
BLOCK_CHARS = 20_000_000  # benchmark text that one automaton holds
LEAK = "struct<item_id:bigint,distance:int,begin:int,end:int>"


def plain(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


def origins(text: str) -> list[int]:
    """The place in `text` of each character of plain(text), and its end."""
    found: list[int] = []
    for word in re.finditer(r"\S+", text):
        found += [word.start() - 1] * bool(found)
        for i, sign in enumerate(word[0], word.start()):
            found += [i] * len(sign.lower())
    return [*found, found[-1] + 1 if found else 0]


def nearest(item: str, text: str, anchored: bool = False) -> tuple[int, int]:
    """(edit distance, end) of the part of `text` most like `item`, the first of equals.

    One step of bit-parallel arithmetic advances a whole column of the distance table. The part
    may begin anywhere, or, if anchored, only where the text does.
    """
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    at: dict[str, int] = {}
    for i, sign in enumerate(item):
        at[sign] = at.get(sign, 0) | 1 << i
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for end, sign in enumerate(text, 1):
        same = at.get(sign, 0)
        vertical = same | down
        across = ((same & up) + up ^ up) | same
        more, less = down | ~(across | up) & full, up & across
        distance += bool(more & top) - bool(less & top)
        more, less = (more << 1 | anchored) & full, less << 1 & full
        up, down = less | ~(vertical | more) & full, more & vertical
        best = min(best, (distance, end))
    return best


def within_word(text: str, at: int) -> bool:
    """Whether letters, their marks or digits stand on both sides of a place."""
    return 0 < at < len(text) and all(unicodedata.category(sign)[0] in "LMN" for sign in text[at - 1:at + 1])


class Items:
    """Benchmark items with an automaton over their pieces; those under `min_chars` characters are one piece."""

    def __init__(self, items: list[tuple[int, str]], rate: float, min_chars: int = MIN_CHARS):
        self.items, self.automaton, self.min_chars = [], ahocorasick.Automaton(), min_chars
        pieces: dict[str, list[tuple[int, int]]] = {}
        for item_id, item in items:
            budget = int(len(item) * rate) if len(item) >= min_chars else 0
            bounds = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(bounds, bounds[1:]):
                pieces.setdefault(item[a:b], []).append((len(self.items), b))
            self.items.append((item_id, item, budget))
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[dict]:
        """The closest place of each item that stands in the text within its budget."""
        smooth, best, tried = plain(text), {}, {}
        for last, places in self.automaton.iter(smooth):
            for i, offset in places:
                item_id, item, budget = self.items[i]
                begin = last + 1 - offset
                if best.get(i, (1,))[0] == 0 or any(abs(begin - x) <= budget for x in tried.get(i, ())):
                    continue  # found as it is, or within a stretch tried before
                if len(item) < self.min_chars:
                    if not within_word(smooth, begin) and not within_word(smooth, last + 1):
                        best[i] = 0, begin, last + 1
                    continue
                # Other pieces of the same place begin at most `budget` before or after; none to come begins before the text read less the item.
                tried[i] = [begin, *(x for x in tried.get(i, ()) if x + budget > last - len(item))]
                a = max(0, begin - 2 * budget)
                stretch = smooth[a:begin + len(item) + 2 * budget]
                distance, end = nearest(item, stretch)
                if distance <= budget and (distance,) < best.get(i, (budget + 1,)):
                    _, length = nearest(item[::-1], stretch[:end][::-1], anchored=True)
                    best[i] = distance, a + end - length, a + end
        if not best:
            return []
        place = origins(text)
        return [{"item_id": self.items[i][0], "distance": d, "begin": place[a], "end": place[b - 1] + 1} for i, (d, a, b) in sorted(best.items())]


def leaks(text: Column, benchmark: DataFrame, rate: float = EDIT_RATE, min_chars: int = MIN_CHARS, block_chars: int = BLOCK_CHARS) -> Column:
    """The benchmark items that stand in a text: array<struct<item_id, distance, begin, end>>.

    Case and the kind of white space do not count. Each item appears once, at its closest place
    (begin and end in characters of the text), if at most `rate` of its characters are edited.
    Items under `min_chars` characters must stand there unedited and as whole words. Null texts and null or blank items match nothing.
    The benchmark (item_id, text) goes to the executors in blocks of about `block_chars`
    characters, each of which searches the texts by itself.
    """
    spark = benchmark.sparkSession
    ship_package(spark)
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    blocks = ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars)
    found = [F.array().cast(f"array<{LEAK}>")]
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        told = spark.sparkContext.broadcast([(r.item_id, item) for r in rows if (item := plain(r.text))])
        found.append(_search(told, rate, min_chars)(text))
    return F.concat(*found)


def _search(told, rate: float, min_chars: int):
    @F.arrow_udf(f"array<{LEAK}>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = Items(told.value, rate, min_chars) if told.value else None
        for texts in batches:
            yield pa.array([items.find(t) if t and items else [] for t in texts.to_pylist()], pa.list_(pa.struct([("item_id", pa.int64()), *((name, pa.int32()) for name in ("distance", "begin", "end"))])))

    return search


def find_leaks(documents: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """A row for each document and benchmark item in it: doc_id, item_id, distance, begin, end."""
    return documents.select("doc_id", F.inline(leaks(F.col("text"), benchmark, **limits)))


def drop_leaking(documents: DataFrame, benchmark: DataFrame, **limits) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return documents.where(F.size(leaks(F.col("text"), benchmark, **limits)) == 0)
