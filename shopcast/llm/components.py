"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.storage import stored


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, which has none itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")) \
        .union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")) \
        .where("up + down > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is the smallest node reachable.

    Each round first links every node's larger neighbours to its smallest
    neighbour, then every node's smaller neighbours to the smallest of them,
    until each component is a star around its smallest node.  Chains halve in
    every round, and the edge count never grows.  Smallest neighbours are
    found with partial aggregation, so a node with very many neighbours does
    not end up in one task.  Stored edges take far less room than rows in
    memory, so no join here broadcasts a side for the small size of its files.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = smallest(both).select("a", F.least("a", "low").alias("low")).hint("merge")
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "edges")
        down = smallest(large).hint("merge")
        small = large.join(down, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b"))
                                             .alias("a"), F.col("low").alias("b")).distinct()
        edges = stored(small, "edges")
        if _is_stars(edges):
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
