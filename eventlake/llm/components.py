"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shared import settle


def _lowest(links: DataFrame, node: str, other: str) -> DataFrame:
    """For each ``node`` the smallest of itself and its neighbours; written, so that a join on a much linked node can be split."""
    return settle(links.groupBy(node).agg(F.least(F.min(other), F.first(node)).alias("lowest")), "lowest")


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
    return row[0], row[1] or 0


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: rows ``(node, component)``, the smallest node reachable.

    ``links`` has two columns of node numbers; order and repeats don't matter. Each round hangs the
    larger neighbours of every node on its smallest one, then does the same with the smaller
    neighbours, until every component is a star. The number of rounds grows with the logarithm of
    the longest chain. Nodes without a link, and links of a node to itself, give no rows.
    """
    first, second = links.columns[:2]
    a, b = F.col(first), F.col(second)
    stars = settle(
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links"
    )
    before = _state(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest(both, "a", "b"), "a").where("b > a").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        large = settle(large.distinct(), "links")
        lowest = _lowest(large, "a", "b")
        small = large.join(lowest, "a").where("b != lowest").select(F.col("b").alias("a"), F.col("lowest").alias("b"))
        stars = settle(small.union(lowest.select("a", F.col("lowest").alias("b"))).distinct(), "links")
        after = _state(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct()
    )
