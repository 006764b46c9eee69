"""Corpora as token ids in compact files.

Ids are replaced by their frequency rank, so the commonest 256 take one byte. Each rank takes
one to four bytes, least byte first; the lengths of four ranks stand together in one control
byte, apart from the data bytes. Decoding looks all lengths up in a table of 256 rows.

A store is a folder with two Parquet tables. `documents` holds a row for each document in
ascending doc_id order: doc_id, shard, at (ids before it in its shard), n (ids), control and
data. `ranking` holds the token id of each rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimframes.llm.bpe_stream import byte_signs
from claimframes.llm.pretokens import WordEncoder, ragged
from claimframes.llm.shared import portions
from claimframes.session import new_folder, ship_package, written

LENGTHS = np.array([[(control >> 2 * i & 3) + 1 for i in range(4)] for control in range(256)])
PLACES = np.arange(4)


def _quads(sizes: np.ndarray) -> np.ndarray:
    """The place of each id when every run of ids begins with a control byte of its own."""
    filled = -(-sizes // 4) * 4
    return ragged(np.cumsum(filled) - filled, sizes)


def pack(ranks: np.ndarray, sizes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(control bytes, data bytes, where the data of each run ends) of 32-bit ranks, in one run or in runs of the given sizes."""
    sizes = np.array([len(ranks)]) if sizes is None else sizes
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.zeros(int((-(-sizes // 4) * 4).sum()), np.uint8)
    fours[_quads(sizes)] = extra
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[PLACES <= extra[:, None]]
    ends = np.cumsum(np.concatenate([[0], extra + np.int64(1)]))[np.cumsum(sizes)]
    return (fours.reshape(-1, 4) << np.uint8([0, 2, 4, 6])).sum(1, dtype=np.uint8), data, ends


def unpack(sizes: np.ndarray, control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The ranks that `pack` wrote, run after run."""
    lengths = LENGTHS[control].ravel()[_quads(sizes)]
    spread = np.zeros((len(lengths), 4), np.uint8)
    spread[PLACES < lengths[:, None]] = data
    return spread.view("<u4").ravel()


def _joined(values: pa.Array, kind: str = "u1") -> np.ndarray:
    """The bytes of all values, one after the other, as numbers."""
    return np.frombuffer(b"".join(values.to_pylist()), kind)


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Values that follow each other in `data`, each up to its end."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


@lru_cache(1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    model, signs = tokenizer.model, {b: sign for sign, b in byte_signs().items()}
    specials = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}

    def encoded(words: list[str]) -> Iterator[list[int]]:
        # The words are split already, so each goes straight to the merges.
        for word in words:
            spelled = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(signs)
            yield [specials[word]] if word in specials else [token.id for token in model.tokenize(spelled)]

    return WordEncoder(encoded, tuple(specials))


def write_tokens(documents: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> None:
    """Encode `text` of every document, append `end_id`, and write a store to `folder`.

    A null or empty text has the end id alone. Rows with the same doc_id are all kept, next to
    each other; a null doc_id comes first. Other columns are ignored.
    """
    from tokenizers import Tokenizer

    spark = documents.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    kind = "<u2" if max(end_id + 1, Tokenizer.from_file(tokenizer_file).get_vocab_size()) <= 1 << 16 else "<u4"

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(vocabulary.value)
        for texts in portions(batches):
            ids, sizes = encoder.ids([t or "" for t in texts.to_pylist()])
            ids = np.insert(ids, np.cumsum(sizes), end_id).astype(kind)
            yield pa.array([x.tobytes() for x in np.split(ids, np.cumsum(sizes + 1)[:-1])], pa.binary())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in portions(batches, "ids"):
            new = np.bincount(_joined(batch.column(0), kind), minlength=len(counts))
            new[:len(counts)] += counts
            counts = new
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["token_id", "n"])

    ids = written(documents.select("doc_id", encoded("text").alias("ids")), "token-ids")
    # One row for each id in use: bounded by the vocabulary, whatever the corpus.
    counts = ids.select("ids").mapInArrow(counted, "token_id long, n long").groupBy("token_id").agg(F.sum("n").alias("n"))
    ranked = [row.token_id for row in counts.orderBy(F.desc("n"), "token_id").collect()]
    spark.createDataFrame([(i, t) for i, t in enumerate(ranked)], "rank int, token_id long").coalesce(1).write.parquet(f"{folder}/ranking")
    rank = np.zeros(max(ranked, default=0) + 1, np.uint32)
    rank[ranked] = np.arange(len(ranked))
    ranks = spark.sparkContext.broadcast(rank)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0
        for batch in portions(batches, "ids"):
            sizes = pa.compute.binary_length(batch["ids"]).to_numpy() // np.dtype(kind).itemsize
            control, data, data_ends = pack(ranks.value[_joined(batch["ids"], kind)], sizes)
            ends = at + np.cumsum(sizes, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["shard"], pa.array(ends - sizes), pa.array(sizes, pa.int64()), _binary(control, np.cumsum(-(-sizes // 4))), _binary(data, data_ends)],
                                             ["doc_id", "shard", "at", "n", "control", "data"])
            at = int(ends[-1]) if len(ends) else at

    (ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("shard", F.spark_partition_id())
     .mapInArrow(packed, "doc_id long, shard int, at long, n long, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{folder}/documents"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it), n, and ids as 32-bit integers, least byte first."""
    ship_package(spark)
    ranking = spark.read.parquet(f"{folder}/ranking").orderBy("rank")
    documents = spark.read.parquet(f"{folder}/documents")
    # A number for each rank and for each file.
    sizes = {row.shard: row.size for row in documents.groupBy("shard").agg(F.sum("n").alias("size")).collect()}
    before = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[shard] for shard in sorted(sizes))]).tolist()))
    told = spark.sparkContext.broadcast((np.array([row.token_id for row in ranking.collect()], "<u4"), before))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_ids, before = told.value
        for batch in portions(batches, "data"):
            sizes = batch["n"].to_numpy()
            ids = token_ids[unpack(sizes, _joined(batch["control"]), _joined(batch["data"]))]
            starts = [before[i] + j for i, j in zip(batch["shard"].to_pylist(), batch["at"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(starts, pa.int64()), batch["n"], _binary(ids.view(np.uint8), 4 * np.cumsum(sizes))], ["doc_id", "start", "n", "ids"])

    return documents.mapInArrow(decoded, "doc_id long, start long, n long, ids binary")


def stored(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """The documents as read back from a store that this call writes to the shared folder."""
    folder = new_folder(documents.sparkSession, "tokens")
    write_tokens(documents, tokenizer_file, end_id, folder)
    return read_tokens(documents.sparkSession, folder)
