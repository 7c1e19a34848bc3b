"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_ROUNDS = 60


def connected_components(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """(node, component): the smallest node reachable, for every node with an
    edge. ``edges`` has the columns ``a`` and ``b``, of any type with an order.

    Each round links every node's larger neighbours, then its smaller ones,
    to the smallest neighbour, until only stars are left. Minima are
    aggregated before they are joined back, so a node with very many edges
    does not meet them in one task. Rounds are written below ``folder``."""
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges.write.parquet(f"{folder}/0")
    edges, before = spark.read.parquet(f"{folder}/0"), None
    for k in range(1, MAX_ROUNDS):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))).where("a != b").distinct())
        small.write.parquet(f"{folder}/{k}")
        edges = spark.read.parquet(f"{folder}/{k}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = now
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
