"""Connected components of a graph whose links never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) of ids, the pairs (node, component) of every node other than its component's smallest id.

    Alternates two steps until each component is a star around its smallest node: every node
    hands its larger neighbours the smallest id it knows, then its smaller ones. The number of
    rounds grows with the logarithm of the longest chain. Each round is written to the checkpoint
    folder, so a lost executor costs one round at most. Links from a node to itself, repeated
    links and links with a null count for nothing.
    """
    stars = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .distinct()
        .checkpoint()
    )
    while not _are_stars(stars):
        both = stars.union(stars.select("component", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("component")).alias("least"))
        grown = both.join(least, "node").where("component > node").select(F.col("component").alias("node"), "least").distinct()
        least = grown.groupBy("node").agg(F.min("least").alias("component"))
        moved = grown.join(least, "node").where("least > component").select(F.col("least").alias("node"), "component")
        stars = least.union(moved).distinct().checkpoint()
    return stars


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node points to one component and no component points on."""
    ends = edges.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("component", F.lit(0), F.lit(1))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()
