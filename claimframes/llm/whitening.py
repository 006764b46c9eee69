"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation over a distributed matrix.

Each step takes one pass over the centred rows X: the tasks multiply their rows by a direction,
and the outcome back by their rows. A left vector is as long as the table. It never leaves the
tasks: being X times a short vector, it is kept as that short vector, which also serves to
orthogonalise it. What the driver holds grows with the dimensions of the vectors alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimframes.llm.shared import portions
from claimframes.session import ship_package, written

COMPONENTS = 16
SCALE, SHIFT = 64, 1_000_000
LARGEST = float(2**40)  # entries from here on count as not finite
PRECISION = 1e-14
SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def quantised(vector: Column) -> Column:
    """floor(64 * entry) + 1,000,000 for each entry; null if the vector or an entry is null or not finite."""
    whole = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    return F.when(whole, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + SHIFT))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(len(batch), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, "x"):
        if len(batch):
            yield pa.RecordBatch.from_arrays([pa.array([_matrix(batch).tobytes()], pa.binary())], ["block"])


def _totals(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum, entry by entry, of what `part` gives for each block of rows."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch["block"]:
                total = total + part(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "value"])

    rows = blocks.mapInArrow(parts, f"i long, value {kind}").groupBy("i").agg(F.sum("value").alias("value")).collect()
    return np.array([row.value for row in sorted(rows)])


class Centre:
    """The mean of the fitted rows, by which whole rows are centred without rounding."""

    def __init__(self, n: int, sums: np.ndarray) -> None:
        self.n, self.floor = n, sums // n
        self.rest = sums - n * self.floor

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """n times the difference from the mean, in whole numbers, larger ones than 64 bits as Python's."""
        x = x - self.floor
        if self.n * (int(np.abs(x).max(initial=0)) + 1) >= 2**62:
            x = x.astype(object)
        return self.n * x - self.rest

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x).astype(float) / self.n

    def deviation(self, x: np.ndarray) -> list[int]:
        """The squared length of each row of `scaled`, exactly."""
        y = self.scaled(x)
        if y.dtype == object or x.shape[1] * (int(np.abs(y).max(initial=0)) + 1) ** 2 >= 2**63:
            y = y.astype(object)
        return (y * y).sum(axis=1).tolist()


def _orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    for _ in range(2 * bool(others)):
        vector = vector - np.array(others).T @ (np.array(others) @ vector)
    return vector


def bidiagonalise(multiply: Callable[[np.ndarray], np.ndarray], width: int, square: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """(values, directions): the largest singular values of a matrix X and their right vectors, by row.

    `multiply` gives X'Xq for a direction q in one pass; `square` is the sum of all squared entries
    of X. Right and left vectors are both orthogonalised fully. Steps end once the wanted vectors
    have settled and what is left of `square` has no room for a larger value, or after `width` of
    them. A direction that X closes early is followed by a fresh one, so equal values are all found.
    """
    chance, small = np.random.default_rng(0), PRECISION * np.sqrt(square)
    rights, shorts, images, alphas, betas = [], [], [], [], []  # left vector i is X @ shorts[i]; images[i] is X' times it
    right = chance.normal(size=width)
    right /= np.linalg.norm(right)
    while True:
        rights.append(right)
        short = right - betas[-1] * shorts[-1] if betas else right
        image = multiply(short)
        for _ in range(2):
            for s, m in zip(shorts, images):
                share = s @ image
                short, image = short - share * s, image - share * m
        alpha = np.sqrt(max(0.0, short @ image))
        if alpha <= small:
            alpha, short, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            short, image = short / alpha, image / alpha
        shorts.append(short)
        images.append(image)
        alphas.append(alpha)
        after = _orthogonal(image - alpha * right, rights)
        beta = np.linalg.norm(after)
        lefts, values, turned = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        least = values[min(wanted, len(values)) - 1]
        settled = len(values) >= wanted and (beta * np.abs(lefts[-1, :wanted]) <= small).all() and square - (values**2).sum() < least**2
        if len(rights) == width or settled:
            return values[:wanted], (turned @ np.array(rights))[:wanted]
        if beta <= small:
            beta, after = 0.0, _orthogonal(chance.normal(size=width), rights)
        betas.append(beta)
        right = after / np.linalg.norm(after)


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Vectors are turned into whole numbers (see `quantised`) and fitted with each distinct one counted
    once: n of them. Components are the unit eigenvectors of their covariance, from 1 by falling
    eigenvalue; whitened is the centred vector's share of one over its standard deviation, and
    explained the component's part of all variance. deviation is the squared distance from the mean,
    times n squared, exactly. identity_error tells how far the fitted vectors' covariance is from
    the identity once whitened. Vectors that are null, empty or hold null or non-finite entries take
    no part, nor do those of another length than the commonest (of equally common ones, the longest).
    Components without variance are left out, so equal vectors alone give no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select("vec_id", quantised(F.col(column)).alias("x")).where("size(x) > 0")
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], SCHEMA)
    width = common.width
    rows = rows.where(F.size("x") == width)
    blocks = written(rows.select("x").distinct().mapInArrow(_packed, "block binary"), "vectors")
    sums = _totals(blocks, width, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    n = int(sums[-1])
    centre = Centre(n, sums[:-1])
    spread = _totals(blocks, width, lambda x: (centre(x) ** 2).sum(axis=0))
    if not spread.sum():
        return spark.createDataFrame([], SCHEMA)

    def multiply(direction: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = centre(x)
            return (centred @ direction) @ centred
        return _totals(blocks, width, product)

    values, directions = bidiagonalise(multiply, width, float(spread.sum()), min(components, width))
    held = values > PRECISION * width * np.sqrt(spread.sum())
    variance = values[held] ** 2 / n
    turn = directions[held].T / np.sqrt(variance)
    explained, found = variance / (spread.sum() / n), len(variance)

    def spread_out(x: np.ndarray) -> np.ndarray:
        white = centre(x) @ turn
        return (white.T @ white).ravel()

    error = float(np.abs(_totals(blocks, width, spread_out).reshape(found, found) / n - np.eye(found)).max())

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "x"):
            x = _matrix(batch)
            each = pa.array(np.repeat(np.arange(len(x)), found))
            deviation = pa.array(centre.deviation(x), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"].take(each), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                deviation.take(each), pa.array((centre(x) @ turn).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(whitened, SCHEMA)
