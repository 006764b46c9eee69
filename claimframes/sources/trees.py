"""Reading folder trees of raw files completely.

Spark's own readers pass over files of zero bytes and over names that begin with a dot or an
underscore, and collect the list of all files on the driver. So tasks list the tree, folder by
folder, and other tasks open the files found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimframes.session import cut_lineage, ship_package

BATCH_BYTES = 8 << 20  # of file contents sent on at once


def _qualified(spark: SparkSession, root: str) -> str:
    """The folder with its scheme, as Spark writes it in front of the files it finds there."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(folder).toString()


def _store(base: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder as tasks reach it, and the folder's path in it."""
    if base.startswith("file:"):
        return fs.LocalFileSystem(), "/" + base[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(quote(base, safe=":/@"))


def _contents(paths: list[str], contents: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(contents, pa.binary()), pa.array([len(x) for x in contents], pa.int64())],
                                      ["path", "content", "size_bytes"])


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every regular file below a folder: path relative to it, and size_bytes.

    Each round lists the folders that the round before found, spread over the tasks.
    """
    ship_package(spark)
    base = _qualified(spark, root)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _store(base)
        for batch in batches:
            for folder in batch["path"].to_pylist():
                found = store.get_file_info(fs.FileSelector(f"{top}/{folder}" if folder else top))
                names = [f"{folder}/{info.base_name}" if folder else info.base_name for info in found]
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([info.size or 0 for info in found], pa.int64()),
                                                  pa.array([info.type.name for info in found], pa.string())], ["path", "size_bytes", "kind"])

    tasks = 4 * spark.sparkContext.defaultParallelism
    folders, files = spark.createDataFrame([("",)], "path string"), []
    while not folders.isEmpty():
        entries = cut_lineage(folders.repartition(tasks, "path").mapInArrow(listed, "path string, size_bytes long, kind string"))
        files.append(entries.where("kind = 'File'").select("path", "size_bytes"))
        folders = entries.where("kind = 'Directory'").select("path")
    return reduce(DataFrame.union, files)


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """The files at any depth under a folder, whatever their name: path, folder, payload, size_bytes.

    ``path`` is relative to the root and ``folder`` is the one below ``inbound``, if any. A file is
    one value, line breaks included, and an empty one is an empty text. Tasks list the tree and open
    the files, so the driver holds no list of them.
    """
    base = _qualified(spark, root)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _store(base)

        def read(path: str, size: int) -> bytes:
            if not size:
                return b""
            with store.open_input_stream(f"{top}/{path}") as stream:
                return stream.readall()

        for batch in batches:
            paths, contents, held = [], [], 0
            for path, size in zip(batch["path"].to_pylist(), batch["size_bytes"].to_pylist()):
                paths.append(path)
                contents.append(read(path, size))
                held += len(contents[-1])
                if held >= BATCH_BYTES:
                    yield _contents(paths, contents)
                    paths, contents, held = [], [], 0
            yield _contents(paths, contents)

    # Dealt out by path, as one task lists all files of a folder.
    listed = list_tree(spark, root).repartition(4 * spark.sparkContext.defaultParallelism, "path")
    return listed.mapInArrow(opened, "path string, content binary, size_bytes long").select(
        "path", F.nullif(F.regexp_extract("path", "(?:^|/)inbound/([^/]+)/", 1), F.lit("")).alias("folder"),
        F.col("content").cast("string").alias("payload"), "size_bytes")


def write_files(df: DataFrame, root: str) -> None:
    """Write each row (name, payload) as a file of its own below a folder; a repeated task writes the same files again."""
    ship_package(df.sparkSession)
    df.limit(0).select("payload").write.mode("append").text(root)  # makes the folder on any store
    base = _qualified(df.sparkSession, root)

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = _store(base)
        for batch in batches:
            for name, payload in zip(batch["name"].to_pylist(), batch["payload"].to_pylist()):
                with store.open_output_stream(f"{top}/{name}") as stream:
                    stream.write((payload or "").encode())
            yield batch.select(["name"]).slice(0, 0)

    df.select("name", "payload").mapInArrow(stored, "name string").write.format("noop").mode("overwrite").save()
