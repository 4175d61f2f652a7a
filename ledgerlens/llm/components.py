"""Connected components of a graph of links, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its neighbours below it to the smallest of them. Edges point downwards."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``edges`` has the long columns ``a`` and ``b``; direction, repeats and self-links do not
    matter. Returns ``node`` and ``component_id`` for the nodes that have a link to another one.
    Every round writes its edges, so no lineage builds up; the rounds end when the edges no
    longer change, which takes a number of rounds that grows with the logarithm of the graph.
    """
    pointed = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    now, before = written(pointed, "links"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct())
        before = state
        now = written(_small_star(_large_star(now)), "links")
