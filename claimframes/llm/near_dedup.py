"""Groups of near-duplicate documents.

Equal bags of word runs are one text from the start. The texts' weighted min-hash signatures
are cut into bands; texts that share a band are compared by the exact overlap of their bags.
Where a band gathers many texts, not every pair is compared: each turn picks one text of the
band, the likeliest centre first, compares it with those not yet in its group, and so joins
groups. Texts that turns leave apart are then paired by a rule that misses no link: two bags as
alike as asked share an element among the rarest few of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimframes.llm.bag_minhash import mixed, signatures
from claimframes.llm.pretokens import stretch_keys
from claimframes.llm.shared import portions
from claimframes.operators.components import connected_components
from claimframes.session import ship_package, written

WORDS = 5
BANDS, ROWS = 20, 6
SIMILARITY = 0.8
TURNS = 2
STEP_CHARS = 1 << 18


def shingles(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, count) of the distinct runs of `words` words in each text, by text and hash.

    Words are parted by white space; case does not count. A shorter text has one run of all its words.
    """
    joined = "\n".join(" ".join(t.lower().split()) for t in texts) + "\n"
    signs = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    gaps = np.flatnonzero((signs == 32) | (signs == 10))
    starts = np.concatenate([[0], gaps[:-1] + 1])
    last = np.flatnonzero(signs[gaps] == 10)
    owner = np.repeat(np.arange(len(texts)), np.diff(last, prepend=-1))
    ends = gaps[np.minimum(np.arange(len(gaps)) + words - 1, last[owner])]
    first_word = np.concatenate([[0], last[:-1] + 1])[owner] == np.arange(len(gaps))
    whole = (np.arange(len(gaps)) + words - 1 <= last[owner]) | first_word
    whole &= ends > starts  # an empty text has no words
    starts, ends, owner = starts[whole], ends[whole], owner[whole]
    keys = mixed(stretch_keys(signs, starts, ends))
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])])[:len(keys)])
    return owner[new], keys[new], np.diff(np.append(new, len(keys)))


def steps(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Stretches of the list with about STEP_CHARS characters each, or one longer text."""
    begin = total = 0
    for i, text in enumerate(texts, 1):
        total += len(text)
        if total >= STEP_CHARS or i == len(texts):
            yield begin, i
            begin, total = i, 0


def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, `same` (equal for equal bags of runs) and a key for each band of the signature."""
    for batch in portions(batches, "text"):
        texts = [t or "" for t in batch["text"].to_pylist()]
        for a, b in steps(texts):
            owner, keys, counts = shingles(texts[a:b])
            values = signatures(owner, keys, counts.astype(float), b - a, BANDS * ROWS).reshape(b - a, BANDS, ROWS)
            bands = np.zeros((b - a, BANDS), np.uint64)
            for row in range(ROWS):
                bands = mixed(bands ^ values[:, :, row]) + np.uint64(row + 1)
            bands += np.arange(BANDS, dtype=np.uint64)
            same = np.zeros((b - a, 2), np.uint64)
            np.add.at(same[:, 0], owner, keys * counts.astype(np.uint64))
            np.add.at(same[:, 1], owner, mixed(keys + counts.astype(np.uint64)))
            held = np.flatnonzero(np.bincount(owner, minlength=b - a))
            offsets = np.arange(len(held) + 1, dtype=np.int32) * BANDS
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a).take(pa.array(held)), pa.array([x.tobytes() for x in same[held]], pa.binary()), pa.ListArray.from_arrays(offsets, bands[held].ravel().view(np.int64))], ["doc_id", "same", "bands"])


def bagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id and its bag as a sorted set: the second occurrence of a run is an element of its own, and so on."""
    for batch in portions(batches, "text"):
        texts = [t or "" for t in batch["text"].to_pylist()]
        for a, b in steps(texts):
            owner, keys, counts = shingles(texts[a:b])
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            elements = mixed(np.repeat(keys, counts) + nth.astype(np.uint64))
            ends = np.searchsorted(np.repeat(owner, counts), np.arange(1, b - a))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a), pa.array([np.sort(x).tobytes() for x in np.split(elements, ends)], pa.binary())], ["doc_id", "bag"])


@F.arrow_udf(T.DoubleType())
def similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two bags."""
    found = []
    for a, b in zip(left, right):
        both = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)]), kind="stable")
        shared = np.count_nonzero(both[1:] == both[:-1])
        found.append(shared / max(1, len(both) - shared))
    return pa.array(found, pa.float64())


@F.arrow_udf(T.ArrayType(T.LongType()))
def listed(bags: pa.Array) -> pa.Array:
    """The elements of each bag."""
    sizes = pa.compute.binary_length(bags).to_numpy() // 8
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), np.frombuffer(b"".join(bags.to_pylist()), np.int64))


def near_duplicate_classes(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for each distinct doc_id; class_id is the smallest doc_id of its group.

    Two documents are linked if the bags of their runs of five words have a weighted Jaccard
    similarity of `least` or more (0.8 or more suits the bands); linked documents share a group.
    Words are parted by white space and compared in lower case. A document of fewer than five
    words is one run; one without words (null, empty) is alone. A doc_id with several texts takes the
    smallest of their groups, and null ids are left out. Other columns are ignored.
    """
    ship_package(documents.sparkSession)
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    sketches = written(texts.mapInArrow(sketched, "doc_id long, same binary, bands array<long>"), "sketches")
    models = sketches.groupBy("same").agg(F.min("doc_id").alias("text_id"), F.first("bands").alias("bands"))
    bands = models.select("text_id", F.explode("bands").alias("band"))
    full = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = bands.join(full, "band")
    # A text that many others resemble shares many full bands; it is compared first.
    drawn = met.groupBy("text_id").agg(F.sum("n").alias("drawn"))
    bands = written(met.join(drawn, "text_id").select("band", "text_id", "drawn"), "bands")
    bags = texts.join(bands.select(F.col("text_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    bags = written(bags.mapInArrow(bagged, "doc_id long, bag binary"), "bags")

    groups = _groups(bands, bags, least)
    ids = sketches.select("doc_id", "same").join(models.select("same", "text_id"), "same")
    ids = ids.join(groups, ids.text_id == groups.node, "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "text_id")).alias("class_id"))
    return texts.select("doc_id").distinct().join(ids, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def _groups(bands: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """(node, component) of the texts that have a link."""
    links = groups = used = None
    for turn in range(TURNS + 1):
        placed = bands.withColumn("group", F.col("text_id"))
        if groups is not None:
            placed = bands.join(groups, bands.text_id == groups.node, "left").select(*bands.columns, F.coalesce("component", "text_id").alias("group"))
        split = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        placed = placed.join(split, "band", "left_semi")
        if turn < TURNS:
            fresh = placed if used is None else placed.join(used, ["band", "text_id"], "left_anti")
            centre = F.max_by(F.struct("text_id", "group"), F.struct("drawn", "text_id"))
            chosen = written(fresh.groupBy("band").agg(centre.alias("centre")).select("band", "centre.*").toDF("band", "centre_id", "centre_group"), "centres")
            centres = chosen.select("band", F.col("centre_id").alias("text_id"))
            used = centres if used is None else used.union(centres)
            pairs = placed.join(chosen, "band").where("group <> centre_group").select("text_id", "centre_id")
        else:
            pairs = _sharing_rare(bags.join(placed.select(F.col("text_id").alias("doc_id"), "group").distinct(), "doc_id"), least)
        pairs = pairs.toDF("u", "v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
        alike = pairs.join(bags.toDF("u", "one"), "u").join(bags.toDF("v", "two"), "v").where(similarity("one", "two") >= least)
        alike = written(alike.select("u", "v"), "links")
        links = alike if links is None else links.union(alike)
        groups = connected_components(links)
    return groups


def _sharing_rare(bags: DataFrame, least: float) -> DataFrame:
    """Pairs of texts of different groups that can reach the similarity `least`.

    Such bags differ in few elements. With the elements ordered from rare to frequent, each bag's
    first ones, one more than it can lack, hold an element of the other's. A text with many runs
    of its own therefore meets nobody, however many resemble it from afar.
    """
    elements = bags.select("doc_id", "group", F.explode(listed("bag")).alias("element"), (F.length("bag") / 8).alias("size"))
    counts = elements.groupBy("element").agg(F.count("*").alias("n"))
    order = F.row_number().over(Window.partitionBy("doc_id").orderBy("n", "element"))
    rare = elements.join(counts, "element").withColumn("order", order).where((F.col("order") <= F.col("size") - F.ceil(F.col("size") * least) + 1) & (F.col("n") > 1))
    others = rare.select("element", F.col("doc_id").alias("other_id"), F.col("group").alias("other_group"))
    return rare.join(others, "element").where("doc_id < other_id AND group <> other_group").select("doc_id", "other_id")


def drop_near_duplicates(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The documents without those that have a near duplicate of smaller doc_id in their group; all columns stay."""
    classes = near_duplicate_classes(documents, least)
    return documents.join(classes.where("class_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
