"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF values, fitted by follow-the-regularised-
leader with an elastic net, whose probabilities are then calibrated by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimframes.llm.bag_minhash import mixed
from claimframes.llm.pretokens import LETTER, cut, kinds_of
from claimframes.llm.shared import portions
from claimframes.session import ship_package

SLOTS = 1 << 15
LENGTHS = (1, 2, 3)
SAMPLE = 1500  # distinct texts of each language that the regression is fitted on, about
STEP_CHARS, STEP_TEXTS = 1 << 19, 256
UNKNOWN = "und"


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, slot) of every run of one to three letters, lower-cased; a word's ends count as a space."""
    joined = " " + " ".join(texts).lower() + " "
    signs = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    signs = np.where(kinds_of(signs) == LETTER, signs, np.uint64(32))
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    owner = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    found, slots = [], []
    key = np.zeros(len(signs), np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        key = key[:len(signs) - n + 1] * np.uint64(0x110000) + signs[n - 1:]
        # Runs that are spaces alone, or hold a space inside, say nothing.
        solid = signs[n // 2:len(key) + n // 2] != 32
        at = np.flatnonzero(solid[:len(owner)])
        found.append(owner[at])
        slots.append((mixed(key[at]) % np.uint64(SLOTS)).astype(np.int64))
    return np.concatenate(found), np.concatenate(slots)


def steps(texts: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Pieces of the texts in bounded steps, with the number of the text of each."""
    where, held, size = [], [], 0
    for i, text in enumerate(texts):
        for piece in cut(text, STEP_CHARS):
            where.append(i)
            held.append(piece)
            size += len(piece)
            if size >= STEP_CHARS or len(held) == STEP_TEXTS:
                yield np.array(where), held
                where, held, size = [], [], 0
    if held:
        yield np.array(where), held


@dataclass
class Model:
    """Weights by slot and language, slot rarity, and the temperature."""

    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(log odds of each text and language, total value of its n-grams)."""
        table = self.weights * self.rarity[:, None]
        sums, totals = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for where, held in steps(texts):
            owner, slots = grams(held)
            np.add.at(totals, where, np.bincount(owner, self.rarity[slots], len(held)))
            for i in range(len(self.languages)):
                np.add.at(sums[:, i], where, np.bincount(owner, table[slots, i], len(held)))
        return sums / np.maximum(totals, 1e-9)[:, None] / self.temperature, totals


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def follow_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, alpha: float = 5.0, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3, rounds: int = 3) -> np.ndarray:
    """Weights (slot, class) after reading the rows (slots, values, class) `rounds` times.

    Per weight, z gathers gradients and n their squares; a weight is zero while |z| <= l1.
    """
    z, n = np.zeros((SLOTS, classes)), np.zeros((SLOTS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0)

    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slots, values, own = rows[i]
            w = weights(z[slots], n[slots])
            slope = softmax(values @ w) - (np.arange(classes) == own)
            g = values[:, None] * slope
            step = (np.sqrt(n[slots] + g * g) - np.sqrt(n[slots])) / alpha
            z[slots] += g - step * w
            n[slots] += g * g
    return weights(z, n)


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each slot occurs, one row for each slot and task."""
    counts = np.zeros(SLOTS, np.int64)
    for batch in portions(batches, "text"):
        pending, last = np.zeros(SLOTS, bool), -1  # of a text that goes on in the next step
        for where, held in steps([t or "" for t in batch["text"].to_pylist()]):
            owner, slots = grams(held)
            present = np.zeros((len(held), SLOTS), bool)
            present[owner, slots] = True
            if where[0] == last:
                present[0] |= pending
            else:
                counts += pending
            pending, last = present[-1].copy(), where[-1]
            counts += present[:-1].sum(0)
        counts += pending
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])


def fit(labelled: DataFrame, sample: int = SAMPLE) -> Model | None:
    """A model from documents with text and lang; rows where either is null are left out.

    Rarity comes from all of them. The weights are fitted on about `sample` distinct texts of each language, drawn by a hash,
    a fifth of which only sets the temperature; copies of a text count once. Without any rows there is no model.
    """
    ship_package(labelled.sparkSession)
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("text").alias("distinct")).collect()
    total, sizes = sum(r.n for r in counts), {r.lang: max(1, r.distinct) for r in counts}
    if not sizes:
        return None
    languages = sorted(sizes)
    # SLOTS rows at most, whatever the corpus.
    seen = labelled.select("text").mapInArrow(_presence, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    rarity = np.full(SLOTS, np.log1p(total))
    rarity[seen.slot] = np.log((1 + total) / (1 + seen.n)) + 0.1

    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, sample / sizes[name] * 1e6)))
    rows = [[], []]

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                counts = np.zeros(SLOTS)
                for _, held in steps([text]):
                    counts += np.bincount(grams(held)[1], minlength=SLOTS)
                used = np.flatnonzero(counts)
                values = counts[used] * rarity[used]
                yield pa.RecordBatch.from_pydict({"lang": [lang], "slots": [used.astype(np.int32)], "value": [(values / max(values.sum(), 1e-9)).astype(np.float32)]})

    drawn = labelled.where(draw < F.element_at(share, F.col("lang"))).distinct().mapInArrow(valued, "lang string, slots array<int>, value array<float>")
    for i, row in enumerate(drawn.orderBy("lang", F.xxhash64("slots", "value")).toPandas().itertuples()):
        if len(row.slots):
            rows[i % 5 == 0].append((np.array(row.slots), np.array(row.value, float), languages.index(row.lang)))
    model = Model(languages, rarity, follow_leader(rows[0] or rows[1], len(languages)))
    odds, own = np.array([v @ model.weights[s] for s, v, _ in rows[1]]).reshape(-1, len(languages)), [x[2] for x in rows[1]]
    if len(odds):
        model.temperature = min(np.geomspace(0.05, 20, 60), key=lambda t: -np.log(softmax(odds / t)[np.arange(len(odds)), own] + 1e-12).mean())
    return model


def predict(text: Column, model: Model | None, documents: DataFrame) -> Column:
    """struct<lang, score>: the likeliest language and its probability.

    A text that is null or has no letter is `und` with score 0, as is every text without a model.
    """
    ship_package(documents.sparkSession)
    told = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = told.value
        for column in portions(batches):
            texts = [t or "" for t in column.to_pylist()]
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if model and texts:
                odds, totals = model.logits(texts)
                sure, known = softmax(odds), totals > 0
                lang[known] = np.array(model.languages, object)[sure.argmax(1)][known]
                score[known] = sure.max(1)[known]
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang", "score"])

    return predicted(text)
