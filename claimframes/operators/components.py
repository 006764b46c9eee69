"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimframes.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (u, v); a component is named by its smallest node.

    Nodes may have any type that can be ordered. Each round hangs the larger neighbours of every
    node, then its smaller ones, under the smallest it knows. Distances shrink by halves, so a
    long chain needs few rounds; rounds end when no link changes. Links to oneself or to null
    join nothing. Each round is written to the checkpoint folder.
    """
    linked = links.where("u IS NOT NULL AND v IS NOT NULL AND u <> v")
    downward = linked.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    downward, state = cut_lineage(downward), None
    while True:
        both = downward.union(downward.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        larger = both.join(lowest, "u").where("v > u AND v > low").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u")
        downward = cut_lineage(smaller.select("u", F.col("low").alias("v")).union(smaller.where("v > low").select("v", "low")).distinct())
        now = downward.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    members = downward.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(downward.select("v", "v").distinct())
