"""Reading the landed tables that the jobs work from.

Each table is a Parquet dataset named ``<name>.parquet`` under one folder. Readers select
only the columns a job needs, so the scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INBOUND_COLUMNS = ("path", "folder", "partner_id", "payload", "size_bytes", "modified_at")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def read_inbound(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = INBOUND_COLUMNS) -> DataFrame:
    """The landed X12 files: one row per file with its path, type folder, mailbox and text."""
    return read_table(spark, tables_dir, "edi_inbound", columns)


def read_json(spark: SparkSession, folder: str, schema: str | None = None, by_line: bool = False) -> DataFrame:
    """A folder of JSON documents with the given or the inferred schema.

    A file is one document, which may run over several lines, or has one on each line (``by_line``).
    """
    reader = spark.read.option("multiLine", str(not by_line).lower()).option("recursiveFileLookup", "true")
    return (reader.schema(schema) if schema else reader).json(folder)
