"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvforecast.llm.common import keep


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is either a centre or linked to exactly one centre."""
    ends = edges.select("a", F.lit(1).alias("up")).union(edges.select("b", F.lit(0)).distinct())
    return ends.groupBy("a").agg(F.sum("up").alias("up"), F.count(F.lit(1)).alias("ends")).where(
        "up > 0 and ends > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Every neighbour above a node is linked to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    return both.where("near > node").join(least, "node").select(
        F.col("near").alias("a"), F.col("least").alias("b")).where("a != b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").select(F.explode(F.array(
        F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
        F.struct(F.col("a"), F.col("least").alias("b")))).alias("e")).select("e.*").where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it is connected to: `node`, `component`.

    `links` has two integer columns. Steps repeat until the links form stars, each
    step from a stored table. The smallest neighbour of a node is a partial
    aggregate, so a node with very many links is no bottleneck.
    """
    a, b = links.columns
    edges = keep(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    while not _are_stars(edges):
        edges = keep(_small_star(_large_star(edges)), "stars")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
