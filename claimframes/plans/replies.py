"""Acknowledgments (999) that answer the functional groups of received X12 files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimframes.functions.x12 import quoted
from claimframes.operators.faults import count_differs, same_text
from claimframes.plans.decoded import Decoded
from claimframes.plans.gather import any_value, first_seg, seg_is

c = F.col
GUIDE = "005010X231A1"


def _e(segment: str, n: int) -> Column:
    return F.coalesce(F.get(c(segment), n), F.lit(""))


def _judged_transactions(d: Decoded) -> DataFrame:
    """Each transaction with its group and whether its trailer, count, control number and levels are right."""
    # An interchange header also ends a group that has no trailer.
    closed = F.greatest(*[F.coalesce(x, F.lit(0)) for x in ("ge_before", "last_iea", "last_isa")])
    group = F.when(seg_is("ST") & (c("last_gs") > closed), c("last_gs"))
    rows = d.labelled.where(c("st_pos").isNotNull()).groupBy("path", "st_pos").agg(
        F.max(group).alias("of_gs"), F.count(F.lit(1)).alias("n"), first_seg("ST").alias("st"), first_seg("SE").alias("se"))
    levels = d.hl_links.where(c("status") != "ok").select("path", "st_pos", F.lit(True).alias("broken")).distinct()
    right = c("se").isNotNull() & ~count_differs(F.get("se", 1), c("n")) & same_text(F.get("se", 2), F.get("st", 2)) & c("broken").isNull()
    return rows.join(levels, ["path", "st_pos"], "left").where(c("of_gs").isNotNull()).select("path", c("of_gs").alias("gs_pos"), "st_pos", "st", right.alias("right"))


def acknowledge(d: Decoded) -> DataFrame:
    """One row per functional group received: how many of its transactions are accepted, and the X12 file that says so.

    A group without a trailer, or with a wrong count or control number in it, is rejected as a whole; otherwise only its faulty
    transactions are. An answer goes from receiver to sender, and uses the separators of the file that it answers, so every value cited
    can stand as it was received. All transactions of a group come from one file, so an answer is no longer than the file.
    """
    groups = d.labelled.where(c("gs_pos").isNotNull()).groupBy("path", "gs_pos").agg(
        first_seg("GS").alias("gs"), first_seg("GE").alias("ge"), F.count_if(seg_is("ST")).alias("n"), F.max("last_isa").alias("of_isa"),
        *[any_value(x) for x in ("elem_sep", "rep_sep", "comp_sep")])
    trailer = c("ge").isNotNull() & ~count_differs(F.get("ge", 1), c("n")) & same_text(F.get("ge", 2), F.get("gs", 6))
    sent = _judged_transactions(d).groupBy("path", "gs_pos").agg(F.array_sort(F.collect_list(F.struct("st_pos", "st", "right"))).alias("sent"))
    headers = d.labelled.where(seg_is("ISA")).select("path", c("seg_pos").alias("of_isa"), c("elements").alias("isa"))
    files = d.inbound.select("path", F.substring("payload", 106, 1).alias("term"), "modified_at")
    rows = groups.withColumn("whole", trailer).join(sent, ["path", "gs_pos"], "left").join(headers, ["path", "of_isa"], "left").join(files, "path") \
        .withColumn("sent", F.transform(F.coalesce("sent", F.array()), lambda t: F.struct(t.st.alias("st"), (t.right & c("whole")).alias("right")))) \
        .withColumn("n_received", F.size("sent")).withColumn("n_accepted", F.size(F.filter("sent", lambda t: t.right)))
    code = F.when(c("n_accepted") == 0, "R").when(c("n_accepted") == c("n_received"), "A").otherwise("P")
    return rows.withColumn("code", code).select("path", c("gs_pos").cast("int").alias("gs_pos"), "n_received", "n_accepted", "code", _payload().alias("payload"))


def _payload() -> Column:
    def segment(*values: Column | str) -> Column:
        """One segment; empty elements at its end are left out."""
        text = F.call_function("array_join", F.array(*[F.lit(v) if isinstance(v, str) else v.cast("string") for v in values]), c("elem_sep"))
        return F.regexp_replace(text, F.concat(F.lit("("), quoted("elem_sep"), F.lit(")+$")), F.lit(""))

    def wide(n: int, width: int) -> Column:
        return F.rpad(_e("isa", n), width, " ")

    number = (F.pmod(F.xxhash64("path", "gs_pos"), F.lit(999_999_999)) + 1).cast("string")
    day, time = F.date_format("modified_at", "yyyyMMdd"), F.date_format("modified_at", "HHmm")
    isa = F.call_function("array_join", F.array(*[F.lit(x) if isinstance(x, str) else x for x in (
        "ISA", "00", " " * 10, "00", " " * 10, wide(7, 2), wide(8, 15), wide(5, 2), wide(6, 15), F.substring(day, 3, 6), time, c("rep_sep"), "00501",
        F.lpad(number, 9, "0"), "0", F.rpad(F.coalesce(F.nullif(_e("isa", 15), F.lit("")), F.lit("P")), 1, " "), c("comp_sep"))]), c("elem_sep"))
    answers = F.flatten(F.transform("sent", lambda t: F.array(
        segment("AK2", *[F.coalesce(F.get(t.st, n), F.lit("")) for n in (1, 2, 3)]), segment("IK5", F.when(t.right, "A").otherwise("R")))))
    body = F.concat(F.array(isa, segment("GS", "FA", _e("gs", 3), _e("gs", 2), day, time, number, "X", GUIDE), segment("ST", "999", "0001", GUIDE),
                            segment("AK1", _e("gs", 1), _e("gs", 6), _e("gs", 8))), answers,
                    F.array(segment("AK9", c("code"), c("n_received"), c("n_received"), c("n_accepted")), segment("SE", 2 * c("n_received") + 4, "0001"),
                            segment("GE", "1", number), segment("IEA", "1", F.lpad(number, 9, "0"))))
    return F.concat(F.call_function("array_join", body, c("term")), c("term"))
