"""From raw documents to training tokens: the stages, in order, and a run over all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimframes.llm import bpe_stream, decontaminate, line_dedup, near_dedup, toxicity
from claimframes.llm.jobs import BYTE_VOCABULARY, TOXIC
from claimframes.llm.shared import tokenizer_file
from claimframes.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity, learned from the labelled ones, is under the limit."""
    model = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(toxicity.score(F.col("text"), model, docs) < TOXIC)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that three or more of them repeat; n_chars follows the text."""
    # The other columns travel as one, so that none of them meets the counts that the operator adds.
    others = F.struct(*[name for name in docs.columns if name != "text"]).alias("others")
    kept = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", others))
    value = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        value["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[value.get(name, F.col("others")[name]).alias(name) for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaking(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, their number, and whether they decode to its text."""
    vocabulary = tokenizer_file(BYTE_VOCABULARY)
    encoded = docs.select("doc_id", "text", bpe_stream.encode(spark, F.col("text"), vocabulary).alias("token_ids"))
    exact = bpe_stream.decode(spark, F.col("token_ids"), vocabulary) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
