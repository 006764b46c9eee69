"""A Merkle manifest of a table: a digest for every row, one root for all, and what ties each row to it.

Rows form a binary tree for each group, and the groups' roots form one more. Trees are worked on
in blocks of neighbouring nodes. Going up, each block becomes one node of the next tier. Going
down, each block meets the outer nodes that lead from it to the root; with them it completes the
proofs of its own nodes, and folds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from claimframes.session import ship_package, written

HEIGHT = 12  # levels of a block, which has 4,096 nodes at most
OUTER = "tree string, pos long, subroot string, root string, path array<string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row in hex: each value as `-` if null, else its length in bytes, a colon and its text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def digest(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def block_levels(nodes: list[str], n: int, height: int) -> list[list[str]]:
    """The nodes of a block, then those of each level above them, for a tier of `n` nodes.

    Two neighbours make a node, and a last one without a neighbour makes one alone. A tier that
    goes on beyond the block is as high as any full block of it.
    """
    levels = [nodes]
    for _ in range(min(height, (n - 1).bit_length())):
        below = levels[-1]
        levels.append([digest(*below[i:i + 2]) for i in range(0, len(below), 2)])
    return levels


def steps(levels: list[list[str]], i: int) -> list[str]:
    """What joins node i at each level: `<` or `>` for the side and the sibling, or nothing."""
    found = []
    for level in levels[:-1]:
        beside = i ^ 1
        found.append("<>"[beside > i] + level[beside] if beside < len(level) else "")
        i >>= 1
    return found


def fold(node: str, path: list[str]) -> str:
    """The root that a node leads to."""
    for step in path:
        node = digest(step[1:], node) if step[:1] == "<" else digest(node, step[1:])
    return node


def _raise(height: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Turns a block of nodes into one node of the next tier."""
    def raised(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        n = int(block.n.iloc[0])
        top = block_levels(block.digest.tolist(), n, height)[-1][0]
        return pd.DataFrame({"tree": [block.tree.iloc[0]], "pos": [block.pos.iloc[0] >> height], "n": [-(-n >> height)], "digest": [top]})
    return raised


def _paths(block: pd.DataFrame, above: pd.Series, height: int) -> list[list[str]]:
    """The steps from each node of a sorted block to the root; `above` leads on from the block."""
    levels = block_levels(block.digest.tolist(), int(block.n.iloc[0]), height)
    return [steps(levels, i) + list(above.path) for i in range(len(block))]


def _lead(height: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Gives the way to the root from each node of a block."""
    def led(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("pos"), outer.iloc[0]
        return pd.DataFrame({"tree": block.tree, "pos": block.pos, "subroot": above.subroot, "root": above.root, "path": _paths(block, above, height)})
    return led


def _prove(height: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Gives for each leaf the digest of its proof and the root that the leaf shown leads to."""
    def proved(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("pos"), outer.iloc[0]
        paths = _paths(block, above, height)
        return pd.DataFrame({"doc_id": block.doc_id, "leaf": block.digest, "subroot": above.subroot, "root": above.root,
                             "proof_sha256": [digest(*[step[1:] for step in path]) for path in paths],
                             "folded_root": [fold(leaf, path) for leaf, path in zip(block.shown, paths)]})
    return proved


def _placed(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """The rows with their place `pos` in their tree and its size `n`, counted from sorted partitions."""
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = written(rows.withColumn("at", F.monotonically_increasing_id()), name).withColumn("part", F.shiftright("at", 33))
    # One row for each partition and each tree in it.
    runs = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "part", (F.sum("size").over(tree.orderBy("part")) - F.col("size") - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    return rows.join(runs, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes, then those of each tier above, up to one for each tree."""
    tiers = [nodes.select("tree", "pos", "n", "digest")]
    while (tiers[-1].agg(F.max("n")).first()[0] or 0) > 1:
        blocks = tiers[-1].groupBy("tree", F.shiftright("pos", height))
        tiers.append(written(blocks.applyInPandas(_raise(height), "tree string, pos long, n long, digest string"), "tier"))
    return tiers


def _joined(nodes: DataFrame, outer: DataFrame, height: int) -> PandasCogroupedOps:
    """Each block of nodes together with the outer nodes that lead from it to the root."""
    return nodes.groupBy("tree", F.shiftright("pos", height)).cogroup(outer.groupBy("tree", "pos"))


def _down(tiers: list[DataFrame], outer: DataFrame, height: int) -> DataFrame:
    """The way to the root from every node of the lowest of the tiers given."""
    for tier in reversed(tiers):
        outer = written(_joined(tier, outer, height).applyInPandas(_lead(height), OUTER), "outer-nodes")
    return outer


def prove(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """doc_id, leaf, subroot, root, proof_sha256 and folded_root for each row (doc_id, tree, leaf, shown).

    The leaves of a tree stand by doc_id, null first; rows of equal doc_id by leaf. `tree` names
    the group (null is a group of its own, and the first); the groups' roots stand by name.
    `shown` is the leaf to fold up with the siblings of the original. proof_sha256 digests these
    siblings from leaf to root. `height` levels are worked on at once. An empty table gives no rows.
    """
    ship_package(leaves.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), "tree"), F.lit("-"))  # `-` sorts before `=`
    leaves = _placed(leaves.select("doc_id", tree.alias("tree"), F.col("leaf").alias("digest"), "shown"), ["doc_id", "digest"], "leaves")
    leaves = leaves.withColumn("doc_id", F.col("doc_id").cast("string"))  # pandas would turn whole numbers next to a null into floats
    trees = _tiers(leaves, height)
    tops = _placed(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], "subroots")
    crown = _tiers(tops, height)
    root = crown[-1].select("tree", "pos", F.lit("").alias("subroot"), F.col("digest").alias("root"), F.array().cast("array<string>").alias("path"))
    paths = _down(crown[:-1], root, height)
    outer = tops.join(paths, ["tree", "pos"]).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("digest").alias("subroot"), "root", "path")
    proofs = _joined(leaves, _down(trees[1:-1], outer, height), height).applyInPandas(_prove(height), "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proofs.withColumn("doc_id", F.col("doc_id").cast("long"))
