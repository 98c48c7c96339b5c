"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.session import cut_lineage


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = _lowest_neighbour(both).select("a", F.least("a", "low").alias("low"))
    return (both.where("b > a").join(low, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _lowest_neighbour(down)
    moved = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its lowest node) of every node that has an edge.

    ``edges`` has integer columns ``a`` and ``b``; loops and nulls are dropped. Each round
    is written to the checkpoint folder. The state is never larger than the edges.
    """
    edges = cut_lineage(edges.select("a", "b").where("a <> b").distinct())
    seen = None
    while True:
        edges = cut_lineage(_small_star(_large_star(edges)))
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
