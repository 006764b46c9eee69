"""Decode raw X12 text into separators, segments, elements and components.

Each file's separators are read from its fixed-width ISA header, and the file is cut into
segments with ``split`` using a per-row quoted pattern, so files from senders with
different separators decode in the same pass without any Python code. The cut is a
narrow transformation: the segments of one file are produced by the task that read it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimframes.functions.x12 import quoted


def _stripped(text):
    """A piece between terminators without the line breaks at both ends; most have none, and trimming copies the text."""
    broken = [end(x) for end in (text.startswith, text.endswith) for x in ("\n", "\r")]
    return F.when(reduce(or_, broken), F.btrim(text, F.lit("\r\n"))).otherwise(text)


def _pieces(payload, term):
    """The texts between terminators that hold more than line breaks."""
    # A line break behind a terminator is no part of any segment. Dropping these in the whole text spares most trimming.
    for end in ("\r\n", "\n"):
        payload = F.replace(payload, F.concat(term, F.lit(end)), term)
    return F.filter(F.split(payload, quoted(term), -1), lambda s: _stripped(s) != F.lit(""))


def _has_isa(payload):
    return F.coalesce(payload.startswith("ISA") & (F.char_length(payload) >= 106), F.lit(False))


def delimiters(inbound: DataFrame) -> DataFrame:
    """One row per file with its element, repetition, component and segment separators.

    Positions count characters from 1: element separator 4, repetition 83, component 105,
    terminator 106. Files that do not start with a full ISA get nulls and has_isa false.
    """
    payload = F.col("payload")
    has_isa = _has_isa(payload)

    def char_at(i: int):
        return F.when(has_isa, F.substring(payload, i, 1))

    return inbound.select(
        "path",
        has_isa.alias("has_isa"),
        char_at(4).alias("element_sep"),
        char_at(83).alias("repetition_sep"),
        char_at(105).alias("component_sep"),
        char_at(106).alias("segment_terminator"),
    )


def files_with(inbound: DataFrame, txn_sets: tuple[str, ...] = (), guide: str = "") -> DataFrame:
    """The files whose text can hold a transaction of one of these sets, and of this implementation guide.

    A plain text test ahead of any decoding or shuffle. It may keep a file too many, but drops none
    that holds such a transaction: the tag, separator and set stand side by side in its ST segment.
    """
    payload = F.col("payload")
    opened = F.concat(F.lit("ST"), F.substring(payload, 4, 1))
    found = [F.contains(payload, F.concat(opened, F.lit(s))) for s in txn_sets]
    kept = inbound.where(reduce(or_, found)) if found else inbound
    return kept.where(F.contains(payload, F.lit(guide))) if guide else kept


def segments(inbound: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One ordered row per segment of every file that has an ISA header.

    Columns: path, seg_pos (1..n, dense), seg_id, elements (index 0 is the tag), the
    file's element, component and repetition separators, and ``unterminated`` (the last
    segment has no terminator after it), plus any ``keep`` columns of the file.
    Line breaks around segments are dropped, so they never change a row.
    """
    payload = F.col("payload")
    has_isa = _has_isa(payload)
    docs = inbound.where(has_isa).select(
        "path", payload, *keep,
        F.substring(payload, 4, 1).alias("elem_sep"),
        F.substring(payload, 83, 1).alias("rep_sep"),
        F.substring(payload, 105, 1).alias("comp_sep"),
        F.substring(payload, 106, 1).alias("term"),
    )
    segs = docs.select(
        "path", *keep, "elem_sep", "rep_sep", "comp_sep",
        (_stripped(F.call_function("substring_index", payload, F.col("term"), F.lit(-1))) != F.lit("")).alias("unterminated"),
        F.posexplode(_pieces(payload, F.col("term"))).alias("pos", "piece"),
    )
    text = _stripped(F.col("piece"))
    return segs.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("seg_pos"),
        F.call_function("substring_index", text, F.col("elem_sep"), F.lit(1)).alias("seg_id"),
        F.split(text, quoted("elem_sep"), -1).alias("elements"),
        "elem_sep", "comp_sep", "rep_sep", "unterminated", *keep,
    )


def elements(segs: DataFrame) -> DataFrame:
    """One named row per non-empty element (position 1 and above) of every segment.

    name is the tag, '_' and the position with at least two digits (CLM_05, ISA_16);
    empty elements give no row but keep their numbers.
    """
    exploded = segs.select("path", "seg_pos", "seg_id", F.posexplode("elements").alias("el_pos", "value"))
    return exploded.where((F.col("el_pos") >= 1) & (F.col("value") != F.lit(""))).select(
        "path", "seg_pos", "seg_id", F.col("el_pos").cast("int").alias("el_pos"),
        F.concat(F.col("seg_id"), F.lit("_"), F.format_string("%02d", F.col("el_pos"))).alias("name"),
        "value",
    )


def components(segs: DataFrame) -> DataFrame:
    """One named row per non-empty component of every composite element outside ISA.

    An element is composite when it holds the file's component separator; empty
    components keep their numbers. The repetition separator is not split.
    """
    exploded = segs.where(F.col("seg_id") != F.lit("ISA")).select(
        "path", "seg_pos", "seg_id", "comp_sep", F.posexplode("elements").alias("el_pos", "value"))
    composite = exploded.where((F.col("el_pos") >= 1) & (F.instr(F.col("value"), F.col("comp_sep")) > 0))
    parts = composite.select(
        "path", "seg_pos", "seg_id", "el_pos",
        F.posexplode(F.split(F.col("value"), quoted("comp_sep"), -1)).alias("cpos", "value"))
    return parts.where(F.col("value") != F.lit("")).select(
        "path", "seg_pos", "seg_id", F.col("el_pos").cast("int").alias("el_pos"),
        (F.col("cpos") + 1).cast("int").alias("comp_pos"),
        F.concat(F.col("seg_id"), F.lit("_"), F.format_string("%02d", F.col("el_pos")), F.lit("_"),
                 F.format_string("%02d", F.col("cpos") + 1)).alias("name"),
        "value",
    )


# DuckDB SQL stating the separators of every landed file (edi_inbound as a view).
DELIMITERS_SQL = """
SELECT path,
       coalesce(payload LIKE 'ISA%' AND length(payload) >= 106, false) AS has_isa,
       CASE WHEN payload LIKE 'ISA%' AND length(payload) >= 106 THEN substr(payload, 4, 1) END AS element_sep,
       CASE WHEN payload LIKE 'ISA%' AND length(payload) >= 106 THEN substr(payload, 83, 1) END AS repetition_sep,
       CASE WHEN payload LIKE 'ISA%' AND length(payload) >= 106 THEN substr(payload, 105, 1) END AS component_sep,
       CASE WHEN payload LIKE 'ISA%' AND length(payload) >= 106 THEN substr(payload, 106, 1) END AS segment_terminator
FROM edi_inbound
"""

# DuckDB SQL stating the segment rows of every file with a full ISA header.
SEGMENTS_SQL = """
WITH files AS (
    SELECT path, substr(payload, 4, 1) AS es, string_split(payload, substr(payload, 106, 1)) AS pieces
    FROM edi_inbound WHERE payload LIKE 'ISA%' AND length(payload) >= 106
), pieces AS (
    SELECT path, es, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS i FROM files
), cleaned AS (
    SELECT path, es, i, regexp_replace(piece, '^[\\r\\n]+|[\\r\\n]+$', '', 'g') AS t FROM pieces
), kept AS (
    SELECT path, es, t, row_number() OVER (PARTITION BY path ORDER BY i) AS seg_pos FROM cleaned WHERE t <> ''
)
SELECT path, CAST(seg_pos AS INTEGER) AS seg_pos, string_split(t, es)[1] AS seg_id, string_split(t, es) AS elements
FROM kept
"""
