"""Quality rules for documents, with DataFrame functions alone: counts of each text, and lines that a host repeats."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of the words
MIN_CHARS = 20
MAX_DOCUMENTS = 10


def _given(value: Column, result: Callable[[Column], Column]) -> Column:
    """`result` of a value that is worked out once, however often lambdas inside use it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def words(text: Column) -> Column:
    """The stretches of a text without blanks."""
    return F.array_remove(F.split(F.translate(text, BLANKS[1:], " " * (len(BLANKS) - 1)), " ", -1), "")


def repeated_words(listed: Column) -> Column:
    """How many words stand in a run of three that the text holds twice or more, each word once."""
    def runs(w: Column) -> Column:
        n = F.greatest(F.size(w) - 2, F.lit(0))
        pairs = F.zip_with(F.slice(w, 1, n), F.slice(w, 2, n), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.zip_with(pairs, F.slice(w, 3, n), lambda a, b: F.concat(a, F.lit(" "), b))

    def places(r: Column) -> Column:  # equal runs are neighbours once sorted
        ordered = F.sort_array(F.transform(r, lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
        twice = lambda o: F.flatten(F.zip_with(o, F.slice(o, 2, F.size(o)), lambda a, b: F.when(a["run"] == b["run"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
        return F.sort_array(F.array_distinct(_given(ordered, twice)))

    def covered(p: Column) -> Column:
        steps = F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return _given(runs(listed), lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(_given(places(r), covered)))


def text_counts(text: Column) -> dict[str, Column]:
    """Counts of one text, by name; a null text counts as an empty one.

    n_words, word_chars (characters in words), n_symbols (signs of markup and code), n_dup_lines
    (lines with a word that equal an earlier line) and n_repeat_words (see `repeated_words`).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    found = _given(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words")))
    return {
        "words": found,
        "word_chars": F.char_length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": _given(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def judge(documents: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, the counts of `text_counts`, removed_chars, base_failed and kept for every row of documents.

    A text fails the base rules with fewer than 50 words, or with over half of them in repeated
    runs. Beyond these, lines are compared within a host, without outer blanks and the case of A
    to Z, by a 128-bit hash. A line of at least `min_chars` characters in more than
    `max_documents` documents is removed from all but the smallest doc_id, so one copy of a page
    survives. A document is depleted, and not kept, once over half of its word characters are
    gone; removed_chars counts them. A null host is a host of its own. Rows with equal doc_id count
    as one document; a row without doc_id counts nowhere and loses nothing. A null or empty text
    has no words and fails. Other columns are ignored.
    """
    rows = documents.select("doc_id", F.col(host).alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    version = F.xxhash64("host", "text").alias("version")  # tells rows with equal doc_id apart
    bare = F.btrim("line", F.lit(BLANKS))
    name = F.concat(F.coalesce(F.concat(F.lit("="), "host"), F.lit("-")), F.lit("\n"), F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))
    lines = (rows.where("doc_id IS NOT NULL").select("doc_id", version, "host", F.explode(F.split("text", "\n", -1)).alias("line"))
             .where(F.char_length(bare) >= min_chars)
             .select("doc_id", "version", F.unhex(F.md5(name)).alias("key"), F.char_length(F.translate("line", BLANKS, "")).alias("chars")))
    common = (lines.select("key", "doc_id").distinct().groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("keeper"))
              .where(F.col("n") > max_documents).select("key", "keeper"))
    removed = lines.join(common, "key").where("doc_id > keeper").groupBy("doc_id", "version").agg(F.sum("chars").alias("removed_chars"))

    counted = rows.select("doc_id", version, *[count.alias(name) for name, count in text_counts(F.col("text")).items()])
    counted = counted.select("doc_id", "version", "words.*", "word_chars", "n_symbols", "n_dup_lines")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    judged = counted.join(removed, ["doc_id", "version"], "left").withColumns({"removed_chars": F.coalesce("removed_chars", F.lit(0)), "base_failed": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (2 * F.col("removed_chars") <= F.col("word_chars"))).drop("version")
