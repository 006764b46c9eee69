"""Column expressions for reading X12 element text.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation. Elements are addressed by position in the ``elements`` array of a segment
row, where index 0 is the segment tag and index n is element n.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,2)"
QUANTITY = "decimal(18,4)"


def quoted(sep: Column | str) -> Column:
    """A regular expression matching the separator text literally.

    One escaped character splits without a compiled pattern, which saves most of the time
    for short texts; letters and digits mean something else when escaped and are quoted.
    """
    sep = F.col(sep) if isinstance(sep, str) else sep
    return F.when(sep.rlike("\\A[!-/:-@\\[-`{-~]\\z"), F.concat(F.lit("\\"), sep)).otherwise(F.concat(F.lit("\\Q"), sep, F.lit("\\E")))


def raw(n: int, elements: str = "elements") -> Column:
    """Element n exactly as written; '' when empty, null when the segment is shorter."""
    return F.get(F.col(elements), F.lit(n))


def el(n: int, elements: str = "elements") -> Column:
    """Element n, null when empty or absent."""
    return F.nullif(raw(n, elements), F.lit(""))


def part(value: Column, k: int, sep: Column | str = "comp_sep") -> Column:
    """Component k (1-based) of a composite value, null when empty or absent.

    A value without the separator is a single component, so part(v, 1) is v itself.
    """
    return F.nullif(F.get(F.split(value, quoted(sep), -1), F.lit(k - 1)), F.lit(""))


def part_or_whole(value: Column, k: int, sep: Column | str = "comp_sep") -> Column:
    """Component k of a composite, or the whole value when it holds no separator."""
    sep_col = F.col(sep) if isinstance(sep, str) else sep
    return F.when(F.instr(value, sep_col) > 0, part(value, k, sep)).otherwise(F.nullif(value, F.lit("")))


def parts_from(value: Column, first: int, last: int, sep: Column | str = "comp_sep") -> Column:
    """Non-empty components first..last of a composite, in order (empty array if none)."""
    pieces = F.slice(F.split(F.coalesce(value, F.lit("")), quoted(sep), -1), first, last - first + 1)
    return F.filter(pieces, lambda x: x != F.lit(""))


def amount(value: Column) -> Column:
    """Money as decimal(18,2); '.75' and '-.5' read, anything else unreadable is null."""
    return F.nullif(value, F.lit("")).try_cast(AMOUNT)


def quantity(value: Column) -> Column:
    """A count or measure as decimal(18,4); unreadable is null."""
    return F.nullif(value, F.lit("")).try_cast(QUANTITY)


def date8(value: Column) -> Column:
    """A CCYYMMDD date; impossible dates such as 20230229 are null."""
    return F.when(value.rlike("^[0-9]{8}$"), F.try_to_date(value, "yyyyMMdd"))


def date6(value: Column) -> Column:
    """A YYMMDD date read in the years 2000 to 2099; impossible dates are null."""
    return F.when(value.rlike("^[0-9]{6}$"), F.try_to_date(F.concat(F.lit("20"), value), "yyyyMMdd"))


def hhmmss(date: Column, digits: Column) -> Column:
    """A time of day (HHMM or HHMMSS; longer text cut to seconds) placed on a date."""
    d = F.substring(digits, 1, 6)
    padded = F.when(F.length(d) == 4, F.concat(d, F.lit("00"))).when(F.length(d) == 6, d)
    text = F.concat(F.date_format(date, "yyyyMMdd"), padded)
    return F.when(digits.rlike("^[0-9]{4,}$") & date.isNotNull(),
                  F.try_to_timestamp(text, F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz"))


def to_int(value: Column) -> Column:
    """An integer element; unreadable is null."""
    return F.nullif(value, F.lit("")).try_cast("int")


def first_where(value: Column, cond: Column, order: str = "seg_pos") -> Column:
    """Aggregate: the value at the first row (by position) where cond holds."""
    return F.min_by(value, F.when(cond, F.col(order)))


def count_where(cond: Column) -> Column:
    return F.count_if(cond)


def is_seg(tag: str) -> Column:
    return F.col("seg_id") == F.lit(tag)


def is_nm1(code: str) -> Column:
    return (F.col("seg_id") == F.lit("NM1")) & (raw(1) == F.lit(code))


# Date format qualifiers that some senders place in DTM02, ahead of the date itself.
DATE_FORMATS = ("D8", "RD8", "DT")


def dtm_text(elements: str = "elements") -> Column:
    """The date text of a DTM segment: DTM02, or DTM03 when DTM02 is a format qualifier."""
    second = raw(2, elements)
    return F.when(second.isin(*DATE_FORMATS), raw(3, elements)).otherwise(second)


def dtm_date(elements: str = "elements") -> Column:
    return date8(dtm_text(elements))
