"""Toxicity scores from word vectors that share character n-grams.

A word is a bag of vectors: its own and those of its character n-grams. A passage is the mean
of its words' vectors, and a linear softmax over it gives the probability of toxicity. A text is
as toxic as its worst passage. Vectors and softmax are trained together.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimframes.llm.pretokens import batches, ragged, split_words
from claimframes.llm.shared import portions
from claimframes.session import ship_package

SLOTS = 1 << 16
WIDTH = 8  # numbers of each vector
GRAMS = (3, 4, 5)
PASSAGE = 3  # words
SAMPLE = 1500  # documents of each label to train on, about
# The next two were chosen with `cross_validate`.
PRIOR = 3  # texts that each slot is taken to be in besides those seen, of either label as often as all texts are
PENALTY = 0.003  # on a slot's squared vector, as a share of what one text of the rarer label weighs
REMEMBERED = 100_000  # words


def pieces(word: str) -> list[int]:
    """The slots of a word and of its n-grams; < and > stand for its ends."""
    word = f"<{word}>"
    found = [word, *(word[i:i + n] for n in GRAMS for i in range(len(word) - n + 1) if n < len(word))]
    return [crc32(x.encode("utf-8", "surrogatepass")) % SLOTS for x in found]


def words_of(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(distinct words, index of each word of the texts, words per text); lower case, signs other than letters and digits left out."""
    words, which, counts = split_words([t.lower() for t in texts])
    words = [w.strip() for w in words]
    real = np.fromiter((w[:1].isalnum() for w in words), bool, len(words))[which]
    owner = np.repeat(np.arange(len(texts)), counts)[real]
    return words, which[real], np.bincount(owner, minlength=len(texts))


@dataclass
class Model:
    """What each slot adds to a passage's log odds of toxicity, and the odds of an empty passage."""

    odds: np.ndarray
    base: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability of toxicity of each text: that of the worst passage of PASSAGE words."""
        worst = np.full(len(texts), -np.inf)
        for where, held in batches(texts, 1 << 19):
            words, which, counts = words_of(held)
            sums = np.concatenate([[0], np.cumsum(np.array(self.known(words))[which])]) if len(which) else np.zeros(1)
            ends = np.cumsum(counts)
            for i, a, b in zip(where, ends - counts, ends):
                if b > a:
                    n = min(PASSAGE, b - a)
                    worst[i] = max(worst[i], (sums[a + n:b + 1] - sums[a:b + 1 - n]).max() / n)
        return 1 / (1 + np.exp(-(self.base + np.where(np.isfinite(worst), worst, 0))))

    def known(self, words: list[str]) -> list[float]:
        """The log odds of each word, remembered for the words met most lately."""
        memo = self.__dict__.setdefault("memo", {})
        if len(memo) > REMEMBERED:
            memo.clear()
        for word in words:
            if word not in memo:
                slots = pieces(word)
                memo[word] = float(self.odds[slots].mean())
        return [memo[word] for word in words]


def train(texts: list[str], toxic: np.ndarray, prior: float = PRIOR, penalty: float = PENALTY, turns: int = 60, rate: float = 0.05) -> Model:
    """Fit vectors and softmax together by gradient steps over all texts.

    Each turn learns from the passage of each text that looks worst so far,
    so what marks a toxic text is found without marked passages. Both labels weigh the same.
    Vectors are drawn towards zero, which holds back those of slots in few texts the most, so that they do not just learn
    those texts; slots in no text have none.
    """
    index: dict[str, int] = {}
    which, counts = [np.empty(0, np.int32)], np.zeros(len(texts), np.int64)
    for where, held in batches(texts, 1 << 19):
        words, own, n = words_of(held)
        which.append(np.array([index.setdefault(word, len(index)) for word in words], np.int32)[own])
        np.add.at(counts, where, n)
    words, which = list(index), np.concatenate(which)
    if not len(which):
        return Model(np.zeros(SLOTS), 0.0)
    flat, sizes = array("i"), np.zeros(len(words), np.int64)
    for i, word in enumerate(words):
        flat.extend(slots := pieces(word))
        sizes[i] = len(slots)
    flat, first = np.array(flat), np.cumsum(sizes) - sizes
    holders = np.zeros((2, SLOTS))
    for own, mark in zip(np.split(which, np.cumsum(counts)[:-1]), toxic):
        word = np.unique(own)
        holders[int(mark), np.unique(flat[ragged(first[word], sizes[word])])] += 1

    begins, ends, owner = [], [], []
    for text, (b, n) in enumerate(zip(np.cumsum(counts), counts)):
        begins.append(np.arange(b - n, max(b - PASSAGE, b - n) + 1 if n else b, dtype=np.int32))
        ends.append(np.minimum(begins[-1] + PASSAGE, b).astype(np.int32))
        owner.append(np.full(len(begins[-1]), text, np.int32))
    begins, ends, owner = map(np.concatenate, (begins, ends, owner))
    texts_from = np.flatnonzero(np.diff(owner, prepend=-1))
    each = np.diff(np.append(texts_from, len(owner)))
    label = toxic[owner[texts_from]].astype(float)
    weight = np.where(label == 1, 0.5 / max(1, label.sum()), 0.5 / max(1, (1 - label).sum()))

    chance = np.random.default_rng(0)
    vectors, layer, bias = chance.normal(0, 0.1, (SLOTS, WIDTH)) * holders.any(0)[:, None], chance.normal(0, 0.1, (WIDTH, 2)), np.zeros(2)
    # Vectors lean at first to the label whose texts hold the slot more often, so that the first passages chosen make sense.
    of = np.bincount(toxic, minlength=2)[:, None]
    usual = prior * np.maximum(of, 1) / len(texts)
    clean, marked = np.log((holders + usual) / usual)
    vectors += (marked - clean)[:, None] * (layer[:, 1] - layer[:, 0]) / np.square(layer[:, 1] - layer[:, 0]).sum()
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, layer, bias)]
    for turn in range(1, turns + 1):
        odds = np.add.reduceat((vectors @ (layer[:, 1] - layer[:, 0]))[flat], first) / sizes
        margin = np.concatenate([[0], np.cumsum(odds[which])])
        margin = (margin[ends] - margin[begins]) / (ends - begins)
        worst = np.flatnonzero(margin == np.repeat(np.maximum.reduceat(margin, texts_from), each))
        worst = worst[np.flatnonzero(np.diff(owner[worst], prepend=-1))]

        length = ends[worst] - begins[worst]
        word = which[ragged(begins[worst], length)]
        passage = np.repeat(np.repeat(np.arange(len(worst)), length), sizes[word])
        share = np.repeat(1 / (sizes[word] * np.repeat(length, length)), sizes[word])
        slot = flat[ragged(first[word], sizes[word])]
        means = np.stack([np.bincount(passage, vectors[slot, i] * share, len(worst)) for i in range(WIDTH)], 1)
        odds = means @ layer + bias
        slope = np.exp(odds - odds.max(1, keepdims=True))
        slope = (slope / slope.sum(1, keepdims=True) - np.stack([1 - label, label], 1)) * weight[:, None]
        back = slope @ layer.T
        on_vectors = np.stack([np.bincount(slot, back[passage, i] * share, SLOTS) for i in range(WIDTH)], 1) + penalty * 2 * weight.max() * vectors
        for x, by, (m, v) in zip((vectors, layer, bias), (on_vectors, means.T @ slope, slope.sum(0)), moments):
            m += 0.1 * (by - m)
            v += 0.01 * (by ** 2 - v)
            x -= rate * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.99 ** turn)) + 1e-6)
    return Model(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def examples(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """(texts, 0 or 1 for each) of about `sample` whole documents of each label, drawn by a hash of doc_id; none if a label has no document."""
    marked = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {r.toxic: r.n for r in marked.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return [], np.empty(0, int)
    draw = lambda doc_id: F.pmod(F.xxhash64(doc_id), F.lit(1_000_000))
    drawn = marked.where(draw("doc_id") < F.when(F.col("toxic") == 1, sample / sizes[1] * 1e6).otherwise(sample / sizes[0] * 1e6))
    # Only texts that can be drawn under either label are sent to meet the labels.
    near = draw(F.col("doc_id").try_cast(marked.schema["doc_id"].dataType)) < sample / min(sizes.values()) * 1e6
    rows = documents.select("doc_id", "text").where("text IS NOT NULL").where(near).join(drawn, "doc_id").orderBy("doc_id", "text").toPandas()
    return (rows.text.tolist(), rows.toxic.to_numpy()) if rows.toxic.nunique() == 2 else ([], np.empty(0, int))


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from the documents that `labels` (doc_id, toxic 0 or 1) covers.

    It is trained on about `sample` whole documents of each label. Rows with null ids, texts or labels are left out. If either
    label has no document, every score is that of an untrained model, one half.
    """
    texts, toxic = examples(documents, labels, sample)
    return train(texts, toxic) if texts else Model(np.zeros(SLOTS), 0.0)


def cross_validate(documents: DataFrame, labels: DataFrame, strengths: list[tuple[float, float]], limit: float = 0.7,
                   folds: int = 4, sample: int = SAMPLE) -> DataFrame:
    """(prior, penalty, loss, wrong) for each pair of strengths that `train` takes, to choose them by.

    The documents that `fit` would learn from are split by the hash of their text, so that copies stay together. Each fold
    is scored by a model of the others. `loss` is the mean log loss and `wrong` the share of documents on the wrong side of `limit`;
    both labels weigh the same in them. Every model is trained in a task of its own. Only the labels given are read, so rows kept
    for a final test must be left out before.
    """
    spark = documents.sparkSession
    ship_package(spark)
    told = spark.sparkContext.broadcast(examples(documents, labels, sample))

    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = told.value
        fold = np.array([crc32(t.encode("utf-8", "surrogatepass")) % folds for t in texts], int)
        for batch in batches:
            for row in batch.to_pylist():
                own = fold == row["fold"]
                pick = lambda chosen: [texts[i] for i in np.flatnonzero(chosen)]
                scores = train(pick(~own), toxic[~own], row["prior"], row["penalty"]).scores(pick(own))
                loss = -np.log(np.clip(np.where(toxic[own] == 1, scores, 1 - scores), 1e-6, 1))
                wrong = (scores >= limit) != (toxic[own] == 1)
                yield pa.RecordBatch.from_pylist([row | {"toxic": mark, "n": int(of.sum()), "loss": float(loss[of].sum()), "wrong": float(wrong[of].sum())}
                                                  for mark in (0, 1) for of in [toxic[own] == mark]])

    runs = [(float(prior), float(penalty), fold) for prior, penalty in strengths for fold in range(folds)]
    rows = spark.createDataFrame(runs, "prior double, penalty double, fold long").repartitionByRange(len(runs), "prior", "penalty", "fold")
    found = rows.mapInArrow(losses, "prior double, penalty double, fold long, toxic long, n long, loss double, wrong double")
    each = found.groupBy("prior", "penalty", "toxic").agg(*[F.try_divide(F.sum(x), F.sum("n")).alias(x) for x in ("loss", "wrong")])
    return each.groupBy("prior", "penalty").agg(F.avg("loss").alias("loss"), F.avg("wrong").alias("wrong"))


def score(text: Column, model: Model, documents: DataFrame) -> Column:
    """The probability that a text is toxic; null and empty texts have that of an empty passage."""
    ship_package(documents.sparkSession)
    told = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in portions(columns):
            yield pa.array(told.value.scores([t or "" for t in texts.to_pylist()]), pa.float64())

    return scored(text)
