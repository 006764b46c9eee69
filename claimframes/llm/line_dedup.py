"""Dropping lines that many documents repeat, with DataFrame functions alone."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
MIN_CHARS = 20
MIN_DOCUMENTS = 3

# The same rule over a view `documents`, for tables in which no doc_id repeats.
REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line, generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT k.doc_id, k.pos, k.line, r.key IS NOT NULL AND k.doc_id < r.keeper AS gone FROM keyed k LEFT JOIN repeated r ON k.key = r.key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents with `text` less its repeated lines, and with n_lines and n_dropped.

    Lines are compared without outer white space and the case of A to Z, by a 128-bit hash. A
    line of at least `min_chars` characters that stands in `min_documents` documents or more
    goes from all but the largest doc_id that holds it. The lines left keep their order. Other
    columns stay as they are, but for any named n_lines or n_dropped. A null text is one empty
    line and comes back empty. Rows with equal doc_id count as one document, and each loses the
    repeated lines of its own text; a row without doc_id counts nowhere and keeps its lines.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    version = F.xxhash64("text")  # tells rows with equal doc_id apart
    bare = F.btrim("line", F.lit(BLANKS))
    key = F.coalesce(F.unhex(F.md5(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))), F.lit(b""))
    held = (documents.where("doc_id IS NOT NULL").select("doc_id", version.alias("version"), lines.alias("lines"))
            .select("doc_id", "version", F.posexplode("lines").alias("pos", "line"))
            .where(F.char_length(bare) >= min_chars).select("doc_id", "version", "pos", key.alias("key")))
    repeated = (held.select("key", "doc_id").distinct().groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
                .where(F.col("n") >= min_documents).select("key", "keeper"))
    gone = held.join(repeated, "key").where("doc_id < keeper").groupBy("doc_id", "version").agg(F.collect_set("pos").alias("gone"))

    rows = documents.select(F.col("doc_id").alias("id"), version.alias("of"), F.struct("*").alias("row"))
    rows = rows.join(gone, (F.col("id") == F.col("doc_id")) & (F.col("of") == F.col("version")), "left")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    split = F.split(text, "\n", -1)
    # Lines and their places meet as the items of one list, so that the text is split once, not for each line.
    kept = F.transform(F.array(split), lambda x: F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), "gone"), lambda i: F.get(x, i)))
    text = F.when(F.col("gone").isNull(), text).otherwise(F.array_join(F.get(kept, F.lit(0)), "\n"))
    same = [F.col("row")[name].alias(name) if name != "text" else text.alias(name) for name in documents.columns if name not in ("n_lines", "n_dropped")]
    return rows.select(*same, F.size(split).cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))
