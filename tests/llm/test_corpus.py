"""Each corpus operator against a plain version of its rule, on small rows that hold odd cases.

All texts are made up for the tests, offensive words included.
"""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from claimframes.llm import bpe_stream, decontaminate, language, line_dedup, near_dedup, repeated_spans, token_counts, token_store, top_k, toxicity
from claimframes.llm.bag_minhash import signatures
from claimframes.llm.shared import tokenizer_file

VOCABULARY = tokenizer_file("byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, ids string, n_lines int"  # the last two clash with names in use
PROSE = "The river rose by night and the mill at the bend stood dark until the miller came back with a lamp"


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "ru", "é", "Ti") for b in ("lo", "men", "'s", "x9", "ñu")]
    texts = [" ".join(chance.choices(words, k=n)) for n in (1, 4, 30, 200, 3000)]
    texts += [None, "", " \n\n ", "a  b\t\n c", PROSE, PROSE + "!", f"{PROSE} again\n{PROSE.upper()}\nend", "<|endoftext|>x<|endoftext|>", "y" * 700, "日本語 ٣٤"]
    return [(i, text, "x", i) for i, text in enumerate(texts)] + [(9, PROSE, "x", 9), (None, PROSE, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, documents, library):
    encoded = documents.select("text", bpe_stream.encode(spark, F.col("text"), VOCABULARY).alias("tokens"))
    for row in encoded.withColumn("back", bpe_stream.decode(spark, F.col("tokens"), VOCABULARY)).collect():
        assert row.tokens == library(row.text)
        assert row.back == (row.text or "")


def test_long_words_stream_to_the_same_tokens(library):
    merges = bpe_stream.Merges(open(VOCABULARY, encoding="utf-8").read())
    chance = random.Random(1)
    for signs in ("a", "the", "=-", "é中"):
        word = "".join(chance.choices(signs, k=900))
        raw = word.encode()
        assert list(merges.stream([raw[:301], raw[301:]])) == library(word)


def test_token_files_give_back_all_ids_in_order(documents, rows, library):
    found = token_store.stored(documents, VOCABULARY, end_id=2).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    at = 0
    for row in found:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, row.n) == (at, len(ids))
        assert ids in [[*library(text), 2] for i, text, *_ in rows if i == row.doc_id]
        at += row.n


def test_packing_round_trip():
    for values in ([], [0], [255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1]):
        control, data, _ = token_store.pack(np.array(values, np.uint32))
        assert token_store.unpack(np.array([len(values)]), control, data).tolist() == values
    sizes = np.array([0, 5, 4, 0, 1, 9])
    values = np.random.default_rng(11).integers(0, 2**25, sizes.sum(), np.uint32)
    control, data, ends = token_store.pack(values, sizes)
    assert token_store.unpack(sizes, control, data).tolist() == values.tolist()
    assert token_store.pack(values[:5])[1].tolist() == data[ends[0]:ends[1]].tolist()


def test_section_counts_add_up(documents, rows, library):
    found = token_counts.count_section_tokens(documents, VOCABULARY).groupBy("doc_id").agg(F.sum("n_tokens").alias("n"), F.max("end").alias("end")).collect()
    want = Counter()
    for i, text, *_ in rows:
        want[i] += len(library(text))
    assert {r.doc_id: r.n for r in found} == dict(want)


def test_repeated_lines_stay_in_the_last_document_only(spark):
    line = "A line of more than twenty signs"
    texts = {1: f"{line}\none", 2: f"  {line.upper()}\t\ntwo\n{line}", 3: line, 4: None, 5: "short\nshort"}
    made = spark.createDataFrame([(i, t, "x", 7) for i, t in texts.items()] + [(None, line, "x", 7), (1, texts[1], "x", 7)], SCHEMA)
    found = [(r.doc_id, r.text, r.n_lines, r.n_dropped, r.ids) for r in line_dedup.drop_repeated_lines(made).collect()]
    want = [(1, "one", 2, 1, "x")] * 2 + [(2, "two", 3, 2, "x"), (3, line, 1, 0, "x"), (4, "", 1, 0, "x"), (5, "short\nshort", 2, 0, "x"), (None, line, 1, 0, "x")]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_signatures_estimate_weighted_similarity():
    chance = np.random.default_rng(2)
    one = chance.choice([0, 1, 2, 9], 300)
    two = np.where(chance.random(300) < 0.8, one, chance.choice([0, 1, 5], 300))
    names, bag = np.tile(np.arange(1, 301, dtype=np.uint64), 2), np.repeat([0, 1], 300)
    weight = np.concatenate([one, two]).astype(float)
    a, b = signatures(bag[weight > 0], names[weight > 0], weight[weight > 0], 2, 8000)
    assert abs((a == b).mean() - np.minimum(one, two).sum() / np.maximum(one, two).sum()) < 0.03


def test_near_duplicates_share_a_class(spark, documents):
    chance = random.Random(3)
    base = [f"w{chance.randrange(10**6)}" for _ in range(300)]
    other = [f"w{chance.randrange(10**6)}" for _ in range(300)]
    texts = [base, base[:150] + ["new"] + base[150:], [*base, "end"], other, other[:100] + base[:200]]
    made = spark.createDataFrame([(i + 20, " ".join(t), "x", 1) for i, t in enumerate(texts)] + [(30, None, "x", 1), (31, "", "x", 1)], SCHEMA)
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(made).collect()}
    assert found == {20: 20, 21: 20, 22: 20, 23: 23, 24: 24, 30: 30, 31: 31}
    assert near_dedup.drop_near_duplicates(documents.limit(0)).count() == 0


def test_edited_benchmark_items_are_found(spark, documents):
    items = spark.createDataFrame([(1, PROSE), (2, None), (3, "short"), (4, PROSE[::-1])], "item_id long, text string")
    text = "Before. " + PROSE.upper().replace("MILL AT", "MIL  AT\n") + " after"
    made = documents.union(spark.createDataFrame([(50, text, "x", 1)], SCHEMA))
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_leaks(made, items).collect()}
    assert set(found) == {(i, 1) for i in (9, 10, 11, 50, None)}
    assert found[50, 1].distance == 1 and text[found[50, 1].begin:found[50, 1].end].startswith("THE RIVER")
    assert decontaminate.drop_leaking(made, items).count() == made.count() - 6


def test_benchmark_items_are_found_where_their_beginning_is_damaged():
    item = decontaminate.plain(f"Notwithstanding {PROSE} and a bell")
    items = decontaminate.Items([(1, item)], 0.05)
    for lost in range(1, int(len(item) * 0.05) + 1):
        assert [(r["distance"], r["begin"]) for r in items.find(item[lost:] + " after")] == [(lost, 0)]
    # The fifth of six pieces equals the second, so its first guess at the item's place is too late. Made-up typing errors damage the first four.
    parts = ["the miller's lamp is", " lit before the rain", " comes over that hil", "l and goes out again", " lit before the rain", " has left the valley"]
    typed = "".join([part[:9] + "#" + part[10:] for part in parts[:4]] + parts[4:])
    assert [r["distance"] for r in decontaminate.Items([(1, "".join(parts))], 0.045).find("Before. " + typed)] == [4]


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = spark.createDataFrame([(1, "Who built  the mill?"), (2, "a lamp"), (3, " ")], "item_id long, text string")
    texts = ["Quiz: who built the\nMILL? Nobody.", "who build the mill?", "a lamppost, then a lamp", "a lamppost", "extra lamp", "a lamp"]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id): texts[r.doc_id][r.begin:r.end] for r in decontaminate.find_leaks(made, items).collect()}
    assert found == {(0, 1): "who built the\nMILL?", (2, 2): "a lamp", (5, 2): "a lamp"}


def test_repeated_spans_equal_a_plain_scan(documents, spark):
    chance = random.Random(4)
    parts = ["".join(chance.choices("abcd é", k=chance.randint(20, 90))) for _ in range(12)]
    texts = {i: "".join(chance.choices(parts, k=6)) for i in range(25)} | {30: None, 31: "", 32: "z" * 300, 33: "z" * 120}
    seen, want = {}, {}
    for i in sorted(texts):
        raw = (texts[i] or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 49):
            if seen.setdefault(raw[at:at + 50], i) < i:
                gone[at:at + 50] = True
        want[i] = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    made = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA).repartition(4)
    assert {r.doc_id: bytes(r.kept) for r in repeated_spans.drop_repeated_spans(made).collect()} == want
    assert repeated_spans.drop_repeated_spans(documents.limit(0)).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    chance = np.random.default_rng(6)
    vectors = np.concatenate([chance.normal(c, 0.05, (150, 6)) for c in (-1, 0, 1)])
    vectors[10] = vectors[11]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6), (903, [1.0]), (None, [1.0] * 6)]
    made = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 1024).astype(int)
    want = {}
    for q in range(0, 450, 50):
        score = whole @ whole[q]
        want |= {(q, n + 1): (int(i), int(score[i])) for n, i in enumerate([i for i in np.lexsort((np.arange(450), -score)) if i != q][:4])}
    found = top_k.nearest(made, F.col("vec_id") % 50 == 0, k=4).where("query_id < 900").collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == want


def test_many_queries_are_compared_in_bounded_memory():
    vectors = np.random.default_rng(10).integers(-1000, 1000, (3000, 32))
    tracemalloc.start()
    found = top_k.Search(vectors, np.arange(3000), vectors, np.arange(3000), 3).found
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, scores.min() - 1)
    assert (found == np.argsort(-scores, axis=1, kind="stable")[:, :3]).all()
    assert peak < 100e6


def test_languages_are_told_apart_on_held_out_texts(spark):
    chance = random.Random(7)
    kinds = {"aa": ["kalo", "mira", "tano"], "bb": ["schurz", "wölf", "gnitz"]}
    made = [(lang, " ".join("".join(chance.choices(words, k=2)) for _ in range(12))) for lang, words in kinds.items() for _ in range(60)]
    table = spark.createDataFrame([*made, (None, "kalo"), ("aa", None)], "lang string, text string")
    model = language.fit(table)
    tested = spark.createDataFrame([("aa", "miratano kalomira"), ("bb", "Gnitzwölf schurzgnitz"), ("und", None), ("und", "12 !"), ("und", "")], "lang string, text string")
    assert all(r.lang == r.found.lang and 0 <= r.found.score <= 1 for r in tested.select("lang", language.predict(F.col("text"), model, tested).alias("found")).collect())
    assert language.fit(table.limit(0)) is None


def test_copies_of_a_text_are_learned_from_once(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(language, "follow_leader", lambda rows, n: learned.append(len(rows)) or np.zeros((language.SLOTS, n)))
    # The text most likely to be drawn, among some.
    common = spark.range(1000).select(F.concat(F.lit("kalo mira "), "id").alias("text")).orderBy(F.pmod(F.xxhash64("text"), F.lit(1_000_000))).first().text
    rows = [("aa", common)] * 2000 + [(lang, f"{lang} tano {i}") for lang in ("aa", "bb") for i in range(200)]
    language.fit(spark.createDataFrame(rows, "lang string, text string"), sample=50)
    assert 40 < learned[0] < 130


def test_unseen_spellings_of_toxic_words_are_recognised(spark):
    chance = random.Random(8)
    syllables = ["ra", "to", "mi", "sel", "on", "du"]
    word = lambda: "".join(chance.choices(syllables, k=3))
    text = lambda mark: " ".join([word() for _ in range(20)] + ([f"grubzak{word()}"] if mark else []) + [word() for _ in range(20)])
    made = [(i, text(i % 3 == 0)) for i in range(240)]
    documents = spark.createDataFrame([*made, (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(180)] + [(900, 1), (None, 1), (181, None)], "doc_id long, toxic int")
    model = toxicity.fit(documents, labels)
    scored = documents.select("doc_id", toxicity.score(F.col("text"), model, documents).alias("score")).where("doc_id >= 180 AND doc_id < 900").collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 3 == 0) for r in scored]) > 0.9
    assert toxicity.fit(documents, labels.limit(0)).base == 0


def test_toxic_words_that_few_texts_hold_are_learned():
    chance = random.Random(9)
    word = lambda signs: "".join(chance.choices(signs, k=7))
    insults = [word("bcdfghjkpqvwxz") for _ in range(10)]  # made up; they share no n-grams
    text = lambda *marks: " ".join([word("aeilmnorstu") for _ in range(20)] + [*marks] + [word("aeilmnorstu") for _ in range(20)])
    toxic = np.arange(300) % 5 == 0
    model = toxicity.train([text(insults[i // 5 % 10]) if mark else text() for i, mark in enumerate(toxic)], toxic.astype(int))
    assert (model.scores([text(insult) for insult in insults]) >= 0.7).mean() > 0.8
    assert (model.scores([text() for _ in range(100)]) >= 0.7).mean() < 0.1


def test_strengths_are_compared_on_the_given_labels_only(spark):
    chance = random.Random(10)
    word = lambda: "".join(chance.choices("aeilmnorstu", k=6))
    made = [(i, " ".join([word() for _ in range(10)] + ["grubzak"] * (i % 2))) for i in range(80)]  # made up; every second text is toxic
    documents = spark.createDataFrame([*made, (900, None)], "doc_id long, text string")
    given = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    strengths = [(3, 0.003), (3, 1000.0)]
    rows = {r.penalty: r for r in toxicity.cross_validate(documents, given, strengths, folds=2).collect()}
    assert rows[0.003].wrong < 0.1 and rows[0.003].loss < rows[1000.0].loss
    assert toxicity.cross_validate(documents, given.limit(0), strengths, folds=2).where("loss IS NOT NULL").count() == 0


def test_pipeline_keeps_columns_named_like_counts(spark):
    line = "this made up line stands in three documents"
    rows = [(i, f"{line}\nand text of its own, number {i}", "x", i * 7, None) for i in range(3)] + [(None, None, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, row string, n_lines int, n_dropped string")
    kept = corpus_pipeline.drop_repeated_lines(spark, documents, "")
    assert kept.columns == documents.columns
    found = {r.doc_id: r for r in kept.collect()}
    assert [found[i].n_lines for i in range(3)] == [0, 7, 14] and found[0].row == "x"
    assert found[0].text == "and text of its own, number 0" and found[2].text == rows[2][1] and found[None].text == ""
