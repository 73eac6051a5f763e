"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivum.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each node on its smallest neighbour."""
    both = edges.union(edges.select(F.col("high").alias("low"), F.col("low").alias("high"))).toDF("node", "next")
    least = both.groupBy("node").agg(F.min("next").alias("least"))
    return (both.join(least, "node").where("next > node")
            .select(F.least("node", "least").alias("low"), F.col("next").alias("high")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("least").alias("low"), F.col("low").alias("high"))
    return moved.union(least.select(F.col("least").alias("low"), "high")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a``, ``b``): ``key`` and ``component``, its component's smallest node.

    Large and small stars alternate until the edges stay the same, which takes about log(nodes) rounds.
    Minima are reduced before they are shuffled, so a node with many links is no burden. Each round is
    written as a table and only a checksum reaches the driver. Null ends and self-links are ignored.
    """
    edges = materialize(links.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("low", "high"))).first()
        if state == before:
            break
        before, edges = state, materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("key"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("key"), F.col("low").alias("component")).distinct())
