"""Byte-pair encoding and decoding as streaming transducers in constant memory.

A text is read piece by piece. Its words are merged apart from each other, so a word's tokens
are final once the word has ended. Inside a word longer than twice the lookahead, tokens are
emitted as soon as no continuation can change them. Decoding feeds token bytes through an
incremental UTF-8 state machine.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from claimframes.llm.pretokens import WordEncoder
from claimframes.llm.shared import portions
from claimframes.session import ship_package

DECODE_STEP = 1 << 16


def byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in a byte-level vocabulary, and the byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class Merges:
    """A byte-level BPE vocabulary with its merge list, read from a tokenizer's JSON."""

    def __init__(self, tokenizer_json: str):
        told = json.loads(tokenizer_json)
        signs = byte_signs()
        self.specials = {x["content"]: x["id"] for x in told["added_tokens"]}
        self.ids = {bytes(map(signs.__getitem__, t)): i for t, i in told["model"]["vocab"].items() if t not in self.specials}
        self.rank, self.merged = {}, {}
        named = told["model"]["vocab"]
        for rank, pair in enumerate(told["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[named[left], named[right]] = rank
            self.merged[named[left], named[right]] = named[left + right]
        self.single = [self.ids[bytes([b])] for b in range(256)]
        self.spelled = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.specials.items()}
        self._beside: dict[tuple[int, int], bool] = {}

    @cached_property
    def lookahead(self) -> int:
        """Bytes after which tokens can be judged stable: the longest token that the merge list makes.

        Some token of the whole word ends within the last `lookahead` bytes read so far, and no
        merge crosses that end. The tokens before it are therefore those of the bytes up to it
        alone, whatever follows. What all such ends agree on is final.
        """
        return max(len(self.spelled[i]) for i in [*self.single, *self.merged.values()])

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a whole word: the earliest pair of the merge list joins first, from the left."""
        parts, rank, never = [self.single[b] for b in word], self.rank, len(self.rank)
        while len(parts) > 1:
            ranks = [rank.get(pair, never) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == never:
                break
            i = ranks.index(best)
            parts[i:i + 2] = [self.merged[parts[i], parts[i + 1]]]
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are the encoding of their own bytes."""
        if (left, right) not in self._beside:
            if len(self._beside) > 1_000_000:
                self._beside.clear()
            self._beside[left, right] = self.merge(self.spelled[left] + self.spelled[right]) == [left, right]
        return self._beside[left, right]

    def stream(self, pieces: Iterable[bytes]) -> Iterator[int]:
        """The tokens of one word that comes in pieces, each emitted once it is stable.

        For every end within the bytes held, `last` has the one token that the encoding up to
        there ends with. Following these tokens back from all ends within the lookahead leads
        to a common end; all before it is emitted and forgotten.
        """
        held, last, before = b"", [-1], -1  # before: the token emitted last

        def back(end: int) -> int:
            return end - len(self.spelled[last[end]])

        def path(end: int) -> list[int]:
            found = []
            while end:
                found.append(last[end])
                end = back(end)
            return found[::-1]

        for piece in pieces:
            for at in range(0, len(piece), self.lookahead):
                held += piece[at:at + self.lookahead]
                for end in range(len(last), len(held) + 1):
                    for n in range(1, min(end, self.lookahead) + 1):
                        token = self.ids.get(held[end - n:end])
                        left = before if n == end else last[end - n]
                        if token is not None and (left < 0 or self._stay_apart(left, token)):
                            last.append(token)
                            break
                ends = set(range(max(0, len(held) - self.lookahead), len(held) + 1))
                while len(ends) > 1:
                    top = max(ends)
                    ends.remove(top)
                    ends.add(back(top))
                if stable := ends.pop():
                    tokens = path(stable)
                    yield from tokens
                    held, last, before = held[stable:], [-1, *last[stable + 1:]], tokens[-1]
        yield from path(len(held))

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """The tokens of each word; long words go through the stream."""
        for word in words:
            raw = word.encode("utf-8", "surrogatepass")
            if word in self.specials:
                yield [self.specials[word]]
            elif len(raw) <= 2 * self.lookahead:
                yield self.merge(raw)
            else:
                yield list(self.stream([raw]))


def text_pieces(ids: np.ndarray, spelled: dict[int, bytes]) -> Iterator[str]:
    """The text of the ids in pieces; a character cut between two steps comes whole with the later one."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for at in range(0, len(ids), DECODE_STEP):
        yield machine.decode(b"".join(map(spelled.__getitem__, ids[at:at + DECODE_STEP].tolist())))
    yield machine.decode(b"", final=True)


@lru_cache(1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    merges = Merges(tokenizer_json)
    return WordEncoder(merges.encode_words, tuple(merges.specials))


def encode(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The token ids (array<int>) of a text column under a byte-level BPE tokenizer file.

    A null or empty text has no ids. The string of a special token in a text gives that token.
    The vocabulary file is read on the driver and sent to the executors; its size is fixed.
    """
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary.value)
        for texts in portions(batches):
            ids, sizes = encoder.ids([t or "" for t in texts.to_pylist()])
            yield pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), ids.view(np.int32))

    return encoded(text)


def decode(spark: SparkSession, ids: Column, tokenizer_file: str) -> Column:
    """The text of an array<int> column of token ids, special tokens included; null gives an empty text."""
    ship_package(spark)
    # Decoding needs the tokens' bytes alone, not the merge list.
    spelled = spark.sparkContext.broadcast(Merges(Path(tokenizer_file).read_text(encoding="utf-8")).spelled)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in portions(batches):
            flat, ends = rows.flatten().to_numpy(zero_copy_only=False), np.cumsum(rows.value_lengths().fill_null(0).to_numpy())
            yield pa.array(["".join(text_pieces(flat[a:b], spelled.value)) for a, b in zip([0, *ends[:-1]], ends)], pa.string())

    return decoded(ids)
