"""Structural faults of X12 files, and the segments of sound files.

Only envelope segments and levels (HL) can show a fault, so the others are left out before
anything is ordered or grouped. Each of them says what it is to its transaction, functional group,
interchange or level id, and one group-by on these finds all faults, keyed by path first, so
that it reuses the path partitioning of the decode. Checks of the raw text come beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimframes.functions.x12 import raw
from claimframes.operators.envelopes import label

FAULT_CODES = ("empty", "not_x12", "bad_isa", "unterminated", "missing_trailer", "count_mismatch",
               "control_mismatch", "hl_orphan", "hl_repeat")


def same_text(a, b):
    return F.coalesce(F.trim(a), F.lit("")) == F.coalesce(F.trim(b), F.lit(""))


def count_differs(text, n):
    return F.coalesce(F.nullif(text, F.lit("")).try_cast("bigint") != n.cast("bigint"), F.lit(True))


def text_faults(inbound: DataFrame) -> DataFrame:
    """Faults visible in the raw text alone: empty, not X12, or an ISA cut short."""
    p = F.col("payload")
    code = (F.when(F.coalesce(p, F.lit("")).rlike("^\\s*$"), F.lit("empty"))
            .when(~p.startswith("ISA"), F.lit("not_x12"))
            .when(F.char_length(p) < 106, F.lit("bad_isa")))
    return inbound.select("path", code.alias("error_code"), F.lit(None).cast("int").alias("first_seg_pos")) \
        .where(F.col("error_code").isNotNull())


PARTS = "array<struct<scope:string,scope_pos:int,key:string,role:string,control:string>>"
FOUND = "array<struct<error_code:string,first_seg_pos:int>>"
ENVELOPE = ("ISA", "IEA", "GS", "GE", "ST", "SE")


def _part(scope: str, role: str, pos, key=None, control=None):
    """What a segment is to a scope: its head, its tail or a member that the tail counts."""
    return F.struct(F.lit(scope).alias("scope"), pos.cast("int").alias("scope_pos"), (F.lit(None).cast("string") if key is None else key).alias("key"),
                    F.lit(role).alias("role"), (F.lit(None).cast("string") if control is None else control).alias("control"))


def segment_faults(segs: DataFrame) -> DataFrame:
    """Faults found in the segments of files that have an ISA header: (path, error_code, first_seg_pos).

    An HL is faulty when its id occurs twice or more in the transaction, or its parent id matches no
    earlier HL whose id is its own alone. The first broken one of a file is always among these.
    """
    c = F.col
    seg = c("seg_id")
    rows = label(segs.where(seg.isin(*ENVELOPE, "HL") | c("unterminated")))
    txn, grp, icg = c("st_pos"), c("gs_pos"), c("isa_pos")
    parts = (F.when(seg == "ST", F.array(_part("txn", "head", txn, control=raw(2)), _part("group", "member", grp)))
             .when(seg == "SE", F.array(_part("txn", "tail", txn, control=raw(2))))
             .when(seg == "GS", F.array(_part("group", "head", grp, control=raw(6)), _part("interchange", "member", icg)))
             .when(seg == "GE", F.array(_part("group", "tail", grp, control=raw(2))))
             .when(seg == "ISA", F.array(_part("interchange", "head", icg, control=raw(13))))
             .when(seg == "IEA", F.array(_part("interchange", "tail", icg, control=raw(2))))
             .when(seg == "HL", F.array(_part("level", "head", txn, key=raw(1)), _part("level", "member", txn, key=F.nullif(raw(2), F.lit(""))))))
    # The last segment of a file without a terminator after it.
    parts = F.concat(F.coalesce(parts, F.array().cast(PARTS)), F.when(c("unterminated"), F.array(_part("text", "tail", F.lit(0)))).otherwise(F.array().cast(PARTS)))
    rows = rows.select("path", c("seg_pos").alias("pos"), raw(1).alias("total"), F.inline(parts)).where(
        F.when(c("scope") == "level", (c("role") == "head") | c("key").isNotNull()).otherwise(c("scope_pos").isNotNull()))

    head, tail, member = (c("role") == x for x in ("head", "tail", "member"))
    in_level = c("scope") == "level"
    scopes = rows.groupBy("path", "scope", "scope_pos", "key").agg(
        F.min(F.when(head, c("pos"))).alias("head_pos"), F.max(F.when(tail, c("pos"))).alias("tail_pos"), F.count_if(member).alias("n_members"),
        F.max(F.when(head & ~in_level, c("control"))).alias("opened"), F.max(F.when(tail, c("control"))).alias("closed"),
        F.max(F.when(tail, c("total"))).alias("total"),
        F.collect_list(F.when(head & in_level, c("pos"))).alias("levels"), F.collect_list(F.when(member & in_level, c("pos"))).alias("children"))

    def fault(code: str, cond, pos):
        return F.when(cond, F.struct(F.lit(code).alias("error_code"), pos.cast("int").alias("first_seg_pos")))

    def each(code: str, positions):
        return F.transform(positions, lambda pos: F.struct(F.lit(code).alias("error_code"), pos.cast("int").alias("first_seg_pos")))

    n = F.when(c("scope") == "txn", c("tail_pos") - c("scope_pos") + 1).otherwise(c("n_members"))
    closed = c("tail_pos").isNotNull()
    envelope = F.array(fault("missing_trailer", ~closed, c("scope_pos")), fault("count_mismatch", closed & count_differs(c("total"), n), c("tail_pos")),
                       fault("control_mismatch", closed & ~same_text(c("closed"), c("opened")), c("tail_pos")))
    repeated = F.size("levels") > 1
    orphans = F.filter("children", lambda pos: (F.size("levels") != 1) | (c("head_pos") >= pos))
    found = (F.when(in_level, F.concat(F.when(repeated, each("hl_repeat", c("levels"))).otherwise(F.array().cast(FOUND)), each("hl_orphan", orphans)))
             .when(c("scope") == "text", F.array(fault("unterminated", closed, c("tail_pos")))).otherwise(envelope))
    faults = scopes.select("path", F.explode(F.filter(found, lambda f: f.isNotNull())).alias("f")).select("path", "f.*")
    # A repeated level counts as that alone, whatever its parent.
    repeats = F.bool_or(c("error_code") == "hl_repeat").over(Window.partitionBy("path", "first_seg_pos"))
    return faults.withColumn("repeats", repeats).where(~((c("error_code") == "hl_orphan") & c("repeats"))).drop("repeats")


def envelope_check(inbound: DataFrame, segs: DataFrame) -> DataFrame:
    """One row per path and fault code present, with the first offending segment.

    Codes: empty, not_x12, bad_isa (these exclude the rest), unterminated,
    missing_trailer, count_mismatch, control_mismatch, hl_orphan, hl_repeat.
    """
    faults = segment_faults(segs).unionByName(text_faults(inbound))
    per_code = faults.groupBy("path", "error_code").agg(F.min("first_seg_pos").alias("first_seg_pos"))
    return per_code.join(inbound.select("path", "folder"), "path").select(
        "path", "folder", "error_code", F.col("first_seg_pos").cast("int").alias("first_seg_pos"))
