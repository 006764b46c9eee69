"""The corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimframes.llm import bpe_stream, decontaminate, language as languages, line_dedup, manifest, near_dedup, quality_rules, token_counts, token_store, top_k, whitening
from claimframes.llm import repeated_spans as spans
from claimframes.llm import toxicity as toxic_texts
from claimframes.llm.shared import tokenizer_file

BYTE_VOCABULARY = "byte_bpe_50k.json"
TOXIC = 0.7


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every section of every document."""
    return token_counts.count_section_tokens(_documents(spark, tables_dir), tokenizer_file(BYTE_VOCABULARY))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids with end id 2, read the files back, and give each document's place and checksum."""
    rows = token_store.stored(_documents(spark, tables_dir), tokenizer_file(BYTE_VOCABULARY), end_id=2)
    return rows.select("doc_id", "start", F.col("n").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode its ids, and give digests of both."""
    vocabulary = tokenizer_file(BYTE_VOCABULARY)
    encoded = _documents(spark, tables_dir).select("doc_id", bpe_stream.encode(spark, F.col("text"), vocabulary).alias("ids"))
    both = encoded.select("doc_id", "ids", bpe_stream.decode(spark, F.col("ids"), vocabulary).alias("decoded"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that three or more documents repeat, and give a digest of what each document keeps."""
    rows = line_dedup.drop_repeated_lines(_documents(spark, tables_dir))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that stand in each document."""
    return decontaminate.find_leaks(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest doc_id."""
    return near_dedup.near_duplicate_classes(_documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors nearest to every hundredth vector, by inner product."""
    return top_k.nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0, k=10)


def _folded(parts: int, held: int) -> Column:
    """Whether a document belongs to the part that models do not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == held, F.lit(False))


def language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    documents = _documents(spark, tables_dir)
    model = languages.fit(documents.where(~_folded(4, 2)))
    found = documents.select("doc_id", _folded(4, 2).alias("held_out"), languages.predict(F.col("text"), model, documents).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones."""
    documents, labels = _documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxic_texts.fit(documents, labels.where(~_folded(3, 1)))
    scored = documents.select("doc_id", _folded(3, 1).alias("held_out"), toxic_texts.score(F.col("text"), model, documents).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove what smaller doc_ids already say in 50 bytes or more, and give a digest of what each document keeps."""
    kept = spans.drop_repeated_spans(_documents(spark, tables_dir))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document; its source is the host."""
    return quality_rules.judge(_documents(spark, tables_dir))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Merkle proof of every document, and whether it holds after a change to the length noted for each seventh one."""
    documents = _documents(spark, tables_dir)
    leaf = lambda n_chars: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    leaves = documents.select("doc_id", F.col("lang").alias("tree"), leaf(F.col("n_chars")).alias("leaf"),
                              F.when(changed, leaf(F.col("n_chars").cast("decimal(20,0)") + 1)).alias("changed"))
    proofs = manifest.prove(leaves.select("doc_id", "tree", "leaf", F.coalesce("changed", "leaf").alias("shown")))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sixteen whitened components of every vector; a deviation beyond 64 bits is null."""
    rows = whitening.whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
