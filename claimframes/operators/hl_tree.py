"""Hierarchical level (HL) tree of each transaction.

HL02 names the parent's HL01, and the parent is not always the HL just before, so each HL
is linked to its parent by a join on the id within the transaction. Only an HL that stands
earlier in the file can be a parent, so cycles cannot arise. The way up to the root is
then found by doubling: each round joins every HL to the ancestor it has reached and takes
over what that one knows, so twice the distance is covered and few rounds serve any depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimframes.functions.x12 import raw
from claimframes.session import cut_lineage

c = F.col


def hl_links(labelled: DataFrame) -> DataFrame:
    """One row per HL with its direct parent, and its status as far as the two of them tell.

    status is 'repeat' when the id occurs twice or more in the transaction, 'orphan' when the
    parent id matches no earlier HL whose id is its own alone, else 'ok'. A descendant of such
    an HL can still be 'ok' here; the first faulty HL of a transaction is always found.
    """
    hl = labelled.where(c("seg_id") == "HL").select(
        "path", c("st_pos").cast("int").alias("st_pos"), c("seg_pos").cast("int").alias("hl_pos"),
        raw(1).alias("hl_id"), F.nullif(raw(2), F.lit("")).alias("parent_id"),
        raw(3).alias("level_code"), F.coalesce(raw(4) == "1", F.lit(False)).alias("has_children"),
    )
    # Each HL stands under its own id and under its parent's, so that one ordering by id links both.
    ids = F.array(F.struct(c("hl_id").alias("id"), F.lit(True).alias("own")), F.struct(c("parent_id").alias("id"), F.lit(False).alias("own")))
    rows = hl.select("*", F.inline(ids)).where(c("own") | c("id").isNotNull())
    same_id = Window.partitionBy("path", "st_pos", "id")
    rows = rows.select("*", F.count_if("own").over(same_id).alias("n"), F.max(F.when(c("own"), c("hl_pos"))).over(same_id).alias("at"))
    found = rows.groupBy("path", "st_pos", "hl_pos", "hl_id", "parent_id", "level_code", "has_children").agg(
        F.bool_or(c("own") & (c("n") > 1)).alias("is_repeat"),
        F.max(F.when(~c("own") & (c("n") == 1) & (c("at") < c("hl_pos")), c("at"))).alias("parent_pos"))
    status = (F.when(c("is_repeat"), F.lit("repeat"))
              .when(c("parent_id").isNotNull() & c("parent_pos").isNull(), F.lit("orphan")).otherwise(F.lit("ok")))
    return found.select("path", "st_pos", "hl_pos", "hl_id", "parent_id", "level_code", "has_children",
                        status.alias("status"), F.when(status == "ok", c("parent_pos")).alias("parent_pos"))


def hl_tree(labelled: DataFrame) -> DataFrame:
    """One row per HL: parent, depth, path of ids from the root, and status.

    status is 'repeat' when the id occurs twice or more in the transaction, else
    'orphan' when the parent id matches no earlier HL or the parent is not 'ok', else
    'ok'. parent_pos, depth and path_ids are set for 'ok' rows only, as is path_pos, the
    positions of the HLs on the path.
    """
    # `next` is the ancestor that a row has yet to meet; `way` leads from just below it to the row.
    tree = cut_lineage(hl_links(labelled).select(
        "*", c("parent_pos").alias("next"), (c("status") == "ok").alias("whole"),
        F.array(F.struct(c("hl_id").alias("id"), c("hl_pos").alias("pos"))).alias("way")))
    while not tree.where(c("next").isNotNull()).isEmpty():
        above = tree.select("path", c("hl_pos").alias("next"), c("next").alias("further"), c("whole").alias("sound"),
                            c("way").alias("start"))
        met = c("next").isNotNull()
        tree = cut_lineage(tree.join(above, ["path", "next"], "left").select(
            *[x for x in tree.columns if x not in ("next", "whole", "way")], c("further").alias("next"),
            F.when(met, c("whole") & c("sound")).otherwise(c("whole")).alias("whole"),
            F.when(met, F.concat("start", "way")).otherwise(c("way")).alias("way")))

    def if_whole(value) -> F.Column:
        return F.when(c("whole"), value)

    return tree.select(
        "path", "st_pos", "hl_pos", "hl_id", "parent_id", "level_code", "has_children",
        F.when(c("whole") | (c("status") == "repeat"), c("status")).otherwise(F.lit("orphan")).alias("status"),
        if_whole(c("parent_pos")).alias("parent_pos"), if_whole(F.size("way")).alias("depth"),
        if_whole(c("way.id")).alias("path_ids"), if_whole(c("way.pos")).alias("path_pos"))
