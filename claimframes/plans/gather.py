"""Aggregate expressions that gather one dense row per loop instance.

A loop instance is a group of labelled segment rows sharing (path, scope position). The
helpers pick the first segment of a kind inside the group with ``min_by`` on the
segment position, which ignores rows whose ordering is null.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from claimframes.functions.x12 import raw


def seg_is(tag: str) -> Column:
    return F.col("seg_id") == F.lit(tag)


def first_seg(tag: str, cond: Column | None = None) -> Column:
    """Elements of the first segment with this tag (and condition) in the group."""
    hit = seg_is(tag) if cond is None else (seg_is(tag) & cond)
    return F.min_by(F.col("elements"), F.when(hit, F.col("seg_pos")))


def first_pos(tag: str, cond: Column | None = None) -> Column:
    hit = seg_is(tag) if cond is None else (seg_is(tag) & cond)
    return F.min(F.when(hit, F.col("seg_pos")))


def q(code: str, n: int = 1) -> Column:
    """Element n (the qualifier by default) equals code."""
    return raw(n) == F.lit(code)


def any_value(name: str) -> Column:
    """A value that is constant within the group (such as the file's separators)."""
    return F.max(F.col(name)).alias(name)


def g(arr: str, n: int) -> Column:
    """Element n of a gathered segment, null when empty or absent."""
    return F.nullif(F.get(F.col(arr), F.lit(n)), F.lit(""))


def by_file():
    return Window.partitionBy("path").orderBy("seg_pos")


def upto():
    return by_file().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def carry(value: Column, cond: Column) -> Column:
    """The value at the latest row (this one included) where cond holds, in file order."""
    return F.last(F.when(cond, F.struct(value.alias("v"))), True).over(upto())["v"]


def carry_pos(cond: Column) -> Column:
    return F.max(F.when(cond, F.col("seg_pos"))).over(upto())


def later_than(col: Column, *others: str) -> Column:
    """col is set and lies after every one of the other position columns."""
    return col.isNotNull() & (col > F.greatest(*[F.coalesce(F.col(o), F.lit(0)) for o in others], F.lit(0)))


def date_range(fmt: Column, text: Column):
    """Start and end dates of a D8 date or an RD8 range (a lone date gives end = start)."""
    from claimframes.functions.x12 import date8
    first = F.split_part(text, F.lit("-"), F.lit(1))
    second = F.nullif(F.split_part(text, F.lit("-"), F.lit(2)), F.lit(""))
    is_range = fmt == F.lit("RD8")
    start = F.when(is_range, date8(first)).otherwise(date8(text))
    end = F.when(is_range, F.when(second.isNull(), date8(first)).otherwise(date8(second))).otherwise(date8(text))
    return start, end
