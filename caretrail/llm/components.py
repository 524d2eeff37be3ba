"""Connected components of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.hot_keys import join_hot
from caretrail.llm.workspace import Workspace


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node that hangs on nothing itself."""
    up = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), "b"))).alias("e")).select("e.*")
    return up.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high")).filter("low != high").count() == 0


def components(links: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each pass moves all neighbours of a node to the smallest of them, first the
    larger ones, then the smaller, until only stars are left.  The number of
    passes grows with the logarithm of the longest chain.
    """
    def hang(edges: DataFrame) -> DataFrame:
        """Each (a, b) becomes (b, smallest around a); sums before the shuffle keep hubs cheap."""
        least = edges.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
        return join_hot(edges, least, "a")

    edges = workspace.store(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct(), f"{name}-0"
    )
    turn = 0
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = hang(both).filter("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        large = workspace.store(large, f"{name}-{turn}-large")
        placed = hang(large)
        small = placed.select(F.explode(F.array(
            F.struct("a", F.col("_least").alias("b")), F.struct(F.col("b").alias("a"), F.col("_least").alias("b"))
        )).alias("e")).select("e.*").filter("a > b").distinct()
        workspace.discard(f"{name}-{turn}")
        turn += 1
        edges = workspace.store(small, f"{name}-{turn}")
        workspace.discard(f"{name}-{turn - 1}-large")
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
