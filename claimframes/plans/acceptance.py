"""Whether the receivers of functional groups accepted them, from the acknowledgment files they returned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimframes.functions.x12 import raw, to_int
from claimframes.operators.decode import segments

c = F.col


def _latest(tag: str) -> Column:
    """The latest segment of a tag up to each row of its file, as (pos, e), or null."""
    w = Window.partitionBy("path").orderBy("seg_pos")
    return F.last(F.when(c("seg_id") == tag, F.struct(c("seg_pos").alias("pos"), c("elements").alias("e"))), True).over(w)


def _envelopes(files: DataFrame, tags: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """The segments of some tags, each with the latest ISA, GS, ST, SE and AK1 up to it. Others never reach the shuffle."""
    rows = segments(files, keep=keep).where(c("seg_id").isin("ISA", "GS", "ST", "SE", "AK1", *tags)).select("path", "seg_pos", "seg_id", "elements", *keep)
    return rows.select("*", *[_latest(tag).alias(tag.lower()) for tag in ("ISA", "GS", "ST", "SE", "AK1")]).where(c("seg_id").isin(*tags))


def _of(segment: str, *numbers: int) -> list[Column]:
    """Elements of a carried segment without outer spaces."""
    return [F.trim(F.get(c(f"{segment}.e"), n)) for n in numbers]


INTERCHANGE = ["control_number", "date", "time", "sender", "receiver"]
GROUP = ["functional_id", "group_control_number", "app_sender", "app_receiver"]


def _named(names: list[str], values: list[Column]) -> list[Column]:
    return [value.alias(name) for name, value in zip(names, values)]


def _last_answer(answers: DataFrame, keys: list[str], *values: str) -> DataFrame:
    """One answer for each key: the last by arrival, path and position."""
    last = F.max_by(F.struct(*values), F.struct("modified_at", "path", "seg_pos"))
    return answers.groupBy(*keys).agg(last.alias("answer")).select(*keys, "answer.*")


def submission_acceptance(inbound: DataFrame, acknowledgments: DataFrame) -> DataFrame:
    """One row per functional group (GS) of the landed files with its receiver's answer.

    A TA1 answers all groups of the interchange whose control number, date and time it cites. An AK9 answers the group that the
    AK1 before it in its transaction cites. Both must come from the group's receiver, so sender and receiver are swapped.
    The last of several answers counts. Answers are reduced to one for each thing they cite before they meet the groups, so
    neither repeated control numbers nor repeated answers multiply rows. Faulty files are read as far as their text goes.
    """
    groups = _envelopes(inbound.select("path", "payload"), ("GS",)).select(
        "path", c("seg_pos").alias("gs_pos"), c("isa.pos").alias("isa_pos"), raw(6).alias("group_number"),
        *_named(INTERCHANGE, _of("isa", 13, 9, 10, 6, 8)), *_named(GROUP, _of("gs", 1, 6, 2, 3)))
    answers = _envelopes(acknowledgments.select("path", "payload", "modified_at"), ("TA1", "AK9"), keep=("modified_at",))
    own = F.trim(raw(1)), F.trim(raw(2)), F.trim(raw(3))
    ta1 = answers.where(c("seg_id") == "TA1").select(
        "path", "seg_pos", "modified_at", *_named(INTERCHANGE, [*own, *_of("isa", 8, 6)]),
        F.nullif(F.trim(raw(4)), F.lit("")).alias("interchange_code"))
    within = (c("ak1.pos") > c("st.pos")) & (c("st.pos") > F.coalesce(c("se.pos"), F.lit(0)))
    ak9 = answers.where((c("seg_id") == "AK9") & within).select(
        "path", "seg_pos", "modified_at", *_named(GROUP, _of("ak1", 1, 2) + _of("gs", 3, 2)),
        F.nullif(F.trim(raw(1)), F.lit("")).alias("group_code"), to_int(F.trim(raw(4))).alias("n_accepted"))
    out = groups.join(_last_answer(ta1, INTERCHANGE, "interchange_code"), INTERCHANGE, "left") \
        .join(_last_answer(ak9, GROUP, "group_code", "n_accepted"), GROUP, "left")
    outcome = (F.when((c("interchange_code") == "R") | c("group_code").isin("R", "M", "W", "X"), "rejected")
               .when(c("group_code") == "P", "partial").when(c("group_code").isin("A", "E"), "accepted").otherwise("unanswered"))
    return out.select("path", "gs_pos", "isa_pos", "group_number", "interchange_code", "group_code", "n_accepted", outcome.alias("outcome"))
