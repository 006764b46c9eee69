"""Exact search for the vectors with the largest inner products, by pairs of cover trees."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimframes.session import ship_package

BLOCK_ROWS = 8192  # vectors of one tree, on either side
LEAF = 48
SCALE = 1024
SCORES = 1 << 20  # held at once


@dataclass
class Node:
    """Some rows of a matrix, all within `radius` of `centre`."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node]


def cover_tree(points: np.ndarray, rows: np.ndarray, first: int, scale: float | None = None) -> Node:
    """A tree whose levels cover the rows by balls of half the size each time.

    Centres of a level lie more than its scale apart, and the parent's centre is one of them.
    Rows that hardly come together at the next scale stay in one leaf.
    """
    nearest = np.linalg.norm(points[rows] - points[first], axis=1)
    node = Node(rows, points[first], float(nearest.max()), [])
    scale = (node.radius if scale is None else min(scale, node.radius)) / 2
    if len(rows) <= LEAF or not scale:
        return node
    centres, owner = [first], np.zeros(len(rows), int)
    while nearest.max() > scale:
        if len(centres) > len(rows) // 8:
            return node
        centres.append(int(rows[nearest.argmax()]))
        distance = np.linalg.norm(points[rows] - points[centres[-1]], axis=1)
        owner[distance < nearest] = len(centres) - 1
        nearest = np.minimum(nearest, distance)
    node.children = [cover_tree(points, rows[owner == i], centre, scale) for i, centre in enumerate(centres)]
    return node


class Search:
    """The k best candidates of each query in a block; equal scores go to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int):
        # Sums under 2**53 are exact in floating point, which multiplies faster.
        safe = float(np.abs(queries).max()) * float(np.abs(points).max()) * points.shape[1] < 2.0 ** 53
        self.left, self.right = (x.astype(float if safe else np.int64) for x in (queries, points))
        self.query_ids, self.ids, self.k = query_ids, ids, k
        self.best = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), -1)
        trees = [cover_tree(x.astype(float), np.arange(len(x)), 0) for x in (queries, points)]
        self.visit(*trees)

    def bound(self, a: Node, b: Node) -> float:
        """No pair of the two balls has a larger inner product; rounding is allowed for."""
        size_a, size_b = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
        return float(a.centre @ b.centre + a.radius * size_b + b.radius * size_a + a.radius * b.radius) + 1e-9 * (size_a + a.radius) * (size_b + b.radius) + 1e-6

    def visit(self, a: Node, b: Node) -> None:
        if self.bound(a, b) < self.best[a.rows, -1].min():
            return
        if not a.children and not b.children:
            step = max(1, SCORES // len(b.rows))
            for i in range(0, len(a.rows), step):
                self.compare(a.rows[i:i + step], b.rows)
        elif a.children and (not b.children or a.radius > b.radius):
            for child in a.children:
                self.visit(child, b)
        else:
            for child in sorted(b.children, key=lambda x: -self.bound(a, x)):
                self.visit(a, child)

    def compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = (self.left[queries] @ self.right[rows].T).astype(float if self.left.dtype == float else object)
        scores = np.where(self.query_ids[queries][:, None] == self.ids[rows], -np.inf, scores)
        scores = np.hstack([self.best[queries], scores])
        places = np.hstack([self.found[queries], np.broadcast_to(rows, (len(queries), len(rows)))])
        names = np.where(places < 0, np.iinfo(np.int64).max, self.ids[places])
        order = np.lexsort((names, -scores.astype(float)))[:, :self.k]
        self.best[queries] = np.take_along_axis(scores, order, 1)
        self.found[queries] = np.take_along_axis(places, order, 1)


def whole_parts(vector: Column) -> Column:
    """floor(1024 x) of each component x; null if one is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long")))


def nearest(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The k vectors with the largest inner products for each query: query_id, rank, vec_id, score.

    `vectors` has vec_id and embedding; `queries` is a condition on its rows. Components count in
    whole 1024ths. Every vector but the query itself is a candidate; equal scores go to the
    smaller vec_id. A query with fewer candidates has them all. Vectors that are null, empty or hold a
    null or non-finite component take no part, nor do rows without vec_id. A repeated vec_id counts once, with
    its smallest vector; vectors of different lengths do not meet. Other columns are ignored.

    Queries and candidates are dealt into blocks of about BLOCK_ROWS, and each pair of blocks is
    one group. In it a tree over the queries is searched together with one over the candidates.
    """
    ship_package(vectors.sparkSession)
    fit = (vectors.where("vec_id IS NOT NULL").withColumn("asked", queries).select("vec_id", "asked", whole_parts(F.col("embedding")).alias("vector"))
           .where("size(vector) > 0").groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asked").alias("asked")))
    n, asked = fit.agg(F.count("*"), F.count_if("asked")).first()
    blocks, sets = n // BLOCK_ROWS + 1, asked // BLOCK_ROWS + 1

    def dealt(rows: DataFrame, own: str, of: int, other: str, others: int) -> DataFrame:
        return rows.select("vec_id", "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def searched(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        ids, names = left.vec_id.to_numpy(), right.vec_id.to_numpy()
        done = Search(np.stack(left.vector), ids, np.stack(right.vector), names, k)
        query, place = np.nonzero(done.found >= 0)
        query, place = (x[np.isfinite(done.best[query, place])] for x in (query, place))
        row = done.found[query, place]
        return pd.DataFrame({"query_id": ids[query], "vec_id": names[row], "score": (np.stack(left.vector)[query] * np.stack(right.vector)[row]).sum(1)})

    keys = ["length", "set", "block"]
    left = dealt(fit.where("asked"), "set", sets, "block", blocks).groupBy(keys)
    found = left.cogroup(dealt(fit, "block", blocks, "set", sets).groupBy(keys)).applyInPandas(searched, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
