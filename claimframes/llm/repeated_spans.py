"""Removing long byte strings that an earlier document already has.

Documents come in batches by ascending doc_id. Each batch is indexed by some of its places, the
anchors, where a hash of the next bytes is the least nearby. Any
string of SPAN bytes contains an anchor, and equal strings contain the same one. An anchor is
kept with the bytes around it that strings of this length can cover. Anchors are dealt into
buckets by their hash; a batch meets the levels of the index bucket by bucket, where equal 64-bit
hashes of SPAN bytes show strings seen before, then becomes a level itself. Levels of equal size are merged, so n batches
leave about log n levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimframes.llm.bag_minhash import mixed
from claimframes.llm.pretokens import ragged, stretch_keys
from claimframes.session import ship_package, written

SPAN = 50
GRAM = 24  # bytes that an anchor's hash covers
BATCHES = 4
STEP_BYTES = 4 << 20
BUCKET_BYTES = 2 << 20  # of text, for each bucket
LEVEL = "bucket long, bytes binary, sizes binary, docs binary, begins binary, known binary"


def least_in(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` neighbours."""
    done = 1
    while done < width:
        more = min(done, width - done)
        values, done = np.minimum(values[:len(values) - more], values[more:]), done + more
    return values


def packed(**columns: np.ndarray) -> dict[str, bytes]:
    return {name: zstandard.compress(x.tobytes()) for name, x in columns.items()}


def unpacked(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(zstandard.decompress(x.as_py()) for x in rows[name]), kind)


def anchored(texts: list[bytes], docs: np.ndarray, buckets: int) -> Iterator[dict]:
    """A row for each bucket with the anchors' surroundings in some texts, which come by ascending doc_id.

    What an earlier one of these texts has is settled at once and goes along as `known` (doc, begin, end).
    So however many texts share a passage, each step sends it once.
    """
    signs = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    if len(signs) < SPAN:
        return
    at = np.arange(len(signs) - GRAM + 1)
    least = least_in(mixed(stretch_keys(signs, at, at + GRAM)), SPAN - GRAM + 1)
    owner = np.repeat(np.arange(len(texts)), sizes)
    whole = owner[:len(least)] == owner[SPAN - 1:]
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (owner[1:len(least)] != owner[:len(least) - 1]) | ~whole[:-1]]) & whole)
    stop = np.append(np.flatnonzero(~whole), len(least))
    ends = np.minimum(np.append(new[1:], len(least)), stop[np.searchsorted(stop, new)]) + SPAN - 1
    doc, begin = docs[owner[new]], new - (np.cumsum(sizes) - sizes)[owner[new]]
    _, first, same = np.unique(stretch_keys(signs, new, ends), return_index=True, return_inverse=True)
    sent = doc[first][same] == doc
    bucket = (least[new] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
        out, known = rows[sent[rows]], rows[~sent[rows]]
        yield {"bucket": int(bucket[rows[0]])} | packed(
            bytes=signs[ragged(new[out], ends[out] - new[out])], sizes=(ends - new)[out].astype(np.int32), docs=doc[out], begins=begin[out].astype(np.int32),
            known=np.stack([doc[known], begin[known], begin[known] + (ends - new)[known]], 1))


def indexed(buckets: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = sorted(zip(batch["doc_id"].to_pylist(), (t.encode() for t in batch["text"].to_pylist())))
            while rows:
                size = np.cumsum([len(text) for _, text in rows])
                step, rows = rows[:(n := int(np.searchsorted(size, STEP_BYTES)) + 1)], rows[n:]
                if found := list(anchored([text for _, text in step], np.array([doc for doc, _ in step], np.int64), buckets)):
                    yield pa.RecordBatch.from_pylist(found)

    return of


def scanned(key: tuple, fresh: pa.Table, level: pa.Table) -> pa.Table:
    """The spans (doc_id, begin, end) of a new batch that hold strings of smaller doc_ids."""
    both = pa.concat_tables([fresh, level.select(fresh.column_names)])
    signs, sizes, docs = unpacked(both, "bytes", np.uint8), unpacked(both, "sizes", np.int32).astype(np.int64), unpacked(both, "docs", np.int64)
    begins, known = unpacked(fresh, "begins", np.int32), unpacked(fresh, "known", np.int64).reshape(-1, 3)
    if not len(sizes):
        return pa.table(dict(zip(("doc_id", "begin", "end"), map(pa.array, known.T))))
    strings = sizes - SPAN + 1
    at = ragged(np.cumsum(sizes) - sizes, strings)
    _, which = np.unique(stretch_keys(signs, at, at + SPAN), return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), strings)
    earliest = np.full(len(at), np.iinfo(np.int64).max)
    np.minimum.at(earliest, which, docs[owner])
    seen = np.flatnonzero((earliest[which] < docs[owner]) & (owner < len(begins)))
    opens = np.flatnonzero(np.diff(at[seen], prepend=-2) != 1) if len(seen) else seen
    opens = np.union1d(opens, np.flatnonzero(np.diff(owner[seen], prepend=-1)))
    closes = np.append(opens[1:], len(seen)) - 1
    of = owner[seen[opens]]
    first = begins[of] + at[seen[opens]] - (np.cumsum(sizes) - sizes)[of]
    spans = np.stack([docs[of], first, first + closes - opens + SPAN], 1)
    return pa.table(dict(zip(("doc_id", "begin", "end"), map(pa.array, np.concatenate([spans, known]).T))))


def merged(key: tuple, rows: pa.Table) -> pa.Table:
    """One level from several: equal entries keep their smallest doc_id."""
    signs, sizes, docs = unpacked(rows, "bytes", np.uint8), unpacked(rows, "sizes", np.int32).astype(np.int64), unpacked(rows, "docs", np.int64)
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(docs, kind="stable")
    _, first = np.unique(stretch_keys(signs, begins[order], (begins + sizes)[order]), return_index=True)
    kept = order[first]
    none = np.empty(0, np.int32)
    return pa.Table.from_pylist([{"bucket": key[0].as_py()} | packed(bytes=signs[ragged(begins[kept], sizes[kept])], sizes=sizes[kept].astype(np.int32), docs=docs[kept], begins=none, known=none)], rows.schema)


def repeated_spans(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """(doc_id, begin, end) of byte spans whose every string of SPAN bytes starts in a smaller doc_id too; spans may overlap."""
    ship_package(documents.sparkSession)
    texts = documents.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cuts = texts.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if total else []
    index, found = [], []
    for low, high in zip([None, *cuts], [*cuts, None]):
        mine = texts.where((F.lit(low is None) | (F.col("doc_id") > low)) & (F.lit(high is None) | (F.col("doc_id") <= high)))
        fresh = written(mine.mapInArrow(indexed(total // BUCKET_BYTES + 1), LEVEL), "suffixes")
        seen = reduce(DataFrame.union, [level for _, level in index], fresh.limit(0))
        found.append(written(fresh.groupBy("bucket").cogroup(seen.groupBy("bucket")).applyInArrow(scanned, "doc_id long, begin long, end long"), "spans"))
        index.append((1, fresh))
        while high is not None and len(index) > 1 and index[-1][0] == index[-2][0]:
            (n, one), (_, two) = index.pop(), index.pop()
            index.append((2 * n, written(one.union(two).groupBy("bucket").applyInArrow(merged, LEVEL), "suffixes")))
    return reduce(DataFrame.union, found)


@F.arrow_udf(T.StructType([T.StructField("kept", T.BinaryType()), *(T.StructField(name, T.LongType()) for name in ("n_bytes", "n_removed", "n_spans"))]))
def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts.to_pylist(), spans.to_pylist()):
        raw = (text or "").encode()
        edges = np.zeros(len(raw) + 1, np.int64)
        if own:
            begin, end = np.minimum([[s["begin"], s["end"]] for s in own], len(raw)).T
            np.add.at(edges, begin, 1)
            np.add.at(edges, end, -1)
        gone = np.cumsum(edges[:-1]) > 0
        rows.append({"kept": np.frombuffer(raw, np.uint8)[~gone].tobytes(), "n_bytes": len(raw), "n_removed": int(gone.sum()), "n_spans": int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))})
    return pa.array(rows, pa.struct([("kept", pa.binary()), *((name, pa.int64()) for name in ("n_bytes", "n_removed", "n_spans"))]))


def drop_repeated_spans(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """doc_id, and each document's UTF-8 bytes less those of repeated strings: kept, n_bytes, n_removed, n_spans.

    Each byte goes that lies in a string of SPAN bytes which also starts in a document with a
    smaller doc_id. Strings are judged as the documents came, not on what is left, and do not cross
    documents. A null text is empty. Rows with equal doc_id do not remove each other; all lose what any of them
    loses. A row without doc_id stays whole. Other columns are ignored.
    """
    spans = repeated_spans(documents, batches).groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    rows = documents.select("doc_id", "text").join(spans, "doc_id", "left")
    return rows.select("doc_id", without("text", "spans").alias("left")).select("doc_id", "left.*")
