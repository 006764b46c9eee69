"""The decode of one set of landed files, shared by every table built from it.

Labelled segments are many times larger than the files they come from, so they are never
stored: each table splits the files it needs again and labels no more than it reads. What is
kept is the short list of faulty files, so that their text is left out before it is split.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimframes.operators.decode import files_with, segments
from claimframes.operators.envelopes import LABELLING, label, transactions
from claimframes.operators.faults import ENVELOPE, envelope_check, segment_faults
from claimframes.operators.hl_tree import hl_links, hl_tree
from claimframes.operators.loops import assign_loops
from claimframes.session import cut_lineage
from claimframes.sources.tables import read_inbound

# Text of one partition of files; its segments are ordered in memory.
PARTITION_BYTES = 32 << 20


class Decoded:
    """Decode stages over a DataFrame of landed files (path, folder, payload, ...)."""

    def __init__(self, inbound: DataFrame, reuse: str = "persist"):
        """``reuse`` says how the list of faulty files is kept for the many tables that leave them
        out: "persist" (executor memory, spilling to disk; lost blocks are recomputed),
        "checkpoint" (written to spark.checkpoint.dir, lineage cut), or "none".
        """
        self.inbound = inbound
        self.reuse = reuse

    def _keep(self, df: DataFrame) -> DataFrame:
        if self.reuse == "checkpoint":
            return cut_lineage(df)
        if self.reuse == "persist":
            return df.persist(StorageLevel.MEMORY_AND_DISK)
        return df

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, reuse: str = "persist",
                    txn_sets: tuple[str, ...] = (), guide: str = "") -> "Decoded":
        """The landed files, or only those that can hold the given transaction sets and guide."""
        return cls(files_with(read_inbound(spark, tables_dir), txn_sets, guide), reuse)

    @cached_property
    def partitions(self) -> int:
        """How many partitions of files there are, by the size of all text."""
        size = self.inbound.select(F.sum(F.octet_length("payload"))).first()[0] or 0
        return max(self.inbound.sparkSession.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))

    def _split(self, files: DataFrame) -> DataFrame:
        # One shuffle of whole files by path: the split then runs in parallel, and every
        # later window and group-by keyed on path reuses this partitioning.
        return segments(files.select("path", "folder", "payload").repartition(self.partitions, "path"), keep=("folder",))

    @cached_property
    def segments(self) -> DataFrame:
        return self._split(self.inbound)

    @cached_property
    def labelled(self) -> DataFrame:
        """Labelled segments of all files."""
        return label(self.segments)

    @cached_property
    def envelopes(self) -> DataFrame:
        """The labelled envelope segments, transaction headers (BHT) and levels (HL) of all files."""
        return label(self.segments.where(F.col("seg_id").isin(*ENVELOPE, "BHT", "HL")))

    @cached_property
    def hl_links(self) -> DataFrame:
        """Each HL with its direct parent; enough to find parents in sound files."""
        return hl_links(self.envelopes)

    @cached_property
    def hl(self) -> DataFrame:
        return hl_tree(self.envelopes)

    def with_loops(self, labelled: DataFrame) -> DataFrame:
        """Labelled segments of these files with the loop that each belongs to."""
        return assign_loops(labelled, self.hl, self.partitions)

    def with_folder(self, df: DataFrame) -> DataFrame:
        """Rows with the type folder of their path; rows that are partitioned as the segments are stay where they are."""
        return df.join(self.inbound.select("path", "folder").repartition(self.partitions, "path"), "path")

    @cached_property
    def faults(self) -> DataFrame:
        return envelope_check(self.inbound.select("path", "folder", "payload"), self.segments)

    @cached_property
    def faulty(self) -> DataFrame:
        """The paths of files with a fault in their segments (kept as above); files without an ISA header have none."""
        return self._keep(segment_faults(self.segments).select("path").distinct())

    @cached_property
    def sound_files(self) -> DataFrame:
        return self.inbound.join(self.faulty, "path", "left_anti")

    def sound_segments(self, *txn_sets: str, tags: tuple[str, ...] = (), labelling: tuple[str, ...] = LABELLING,
                       only: Column | None = None) -> DataFrame:
        """Labelled segments of files without structural faults, of these transaction sets alone if any are named.

        Files that cannot hold the sets are not split. With ``tags``, only these segments and those that decide labels are there.
        ``labelling`` names fewer of the latter for a table that reads few labels: the others are then not to be relied on.
        ``only`` leaves out the segments of ``tags`` for which it does not hold.
        """
        segs = self._split(files_with(self.sound_files, txn_sets))
        if tags:
            wanted = F.col("seg_id").isin(*tags)
            segs = segs.where(F.col("seg_id").isin(*labelling) | (wanted if only is None else wanted & only))
        rows = label(segs)
        return rows.where(F.col("txn_set").isin(*txn_sets)) if txn_sets else rows

    @cached_property
    def sound(self) -> DataFrame:
        """Labelled segments of files without structural faults."""
        return self.sound_segments()

    def sound_transactions(self, *txn_sets: str) -> DataFrame:
        return transactions(self.sound_segments(*txn_sets, tags=("BHT",)))

    def release(self) -> None:
        """Drop the kept list of faulty files."""
        if "faulty" in self.__dict__ and self.reuse == "persist":
            self.faulty.unpersist()
