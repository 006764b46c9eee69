"""Counts and verdicts of the quality rules against plain versions; all texts are made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from claimframes.llm import quality_rules

SCHEMA = "doc_id long, source string, text string, n_words int, kept string, version int, host string"  # the last four clash with names in use


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def prose(chance, n):
    return " ".join("".join(chance.choices("abcdefgé", k=6)) for _ in range(n))


def made(spark, rows):
    return spark.createDataFrame([(*row, 1, "x", 2, "h") for row in rows], SCHEMA).repartition(3)


def test_counts_equal_a_plain_version(spark):
    chance = random.Random(1)
    texts = [None, "", " \n\t ", "a b c", "a a a a", "a b c a b c", "a b c a b c a b", "x\ny\r\nx\n\n x\nx", "# <b> 100% | & $ *>", "日本 語 👍 日本 語 👍"]
    texts += [" ".join(chance.choices("abcd", k=n)) for n in (5, 50, 400)] + [prose(chance, 30_000)]
    got = quality_rules.judge(made(spark, [(i, None, text) for i, text in enumerate(texts)])).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == {i: plain_counts(t) for i, t in enumerate(texts)}
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got)


def test_pages_made_of_lines_that_their_host_repeats_are_rejected(spark):
    chance = random.Random(2)
    banner, rest = prose(chance, 60), [prose(chance, 60 if i % 2 else 30) for i in range(12)]
    rows = [(i, "a.example", f"  {banner.upper()}\n{rest[i]}") for i in range(12)]
    rows += [(20 + i, "b.example", f"{banner}\n{prose(chance, 10)}") for i in range(4)]  # too few there
    rows += [(30 + i, None, banner) for i in range(11)] + [(None, "a.example", banner), (0, "a.example", rows[0][2])]
    got = quality_rules.judge(made(spark, rows))
    kept = {r.doc_id: r.kept for r in got.where("doc_id IS NOT NULL").collect()}
    want = {i: i % 2 == 1 or i == 0 for i in range(12)} | {20 + i: True for i in range(4)} | {30 + i: i == 0 for i in range(11)}
    assert kept == want and got.count() == len(rows)
    assert got.where("doc_id IS NULL").first().kept
    assert got.where("doc_id = 5").first().removed_chars == len(banner.replace(" ", ""))
    assert quality_rules.judge(made(spark, rows).limit(0)).count() == 0


def test_limits_are_parameters(spark):
    chance = random.Random(3)
    text = prose(chance, 60)
    rows = made(spark, [(1, "a", text), (2, "a", text)])
    assert quality_rules.judge(rows).where("kept").count() == 2
    assert quality_rules.judge(rows, max_documents=1).where("kept").select(F.max("doc_id")).first()[0] == 1
