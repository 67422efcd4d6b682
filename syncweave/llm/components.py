"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; the root is the
    smallest node that can be reached.

    Each step ties every node's larger neighbours to its smallest one, then
    does the same for the smaller neighbours.  Chains halve, no row is ever
    wider than an edge, and minima are taken before the shuffle, so a node with
    very many neighbours is no hot spot.  Steps end when the edges stay the
    same, which the driver sees from their count and a checksum.
    """
    edges = stored(_descending(edges.select("a", "b")), "links")
    seen = _checksum(edges)
    while True:
        both = edges.union(edges.select(F.col("b"), F.col("a")).toDF("a", "b"))
        edges = stored(_descending(_star(both).filter("a > root").select("a", "root")), "links")
        # Here every edge points from the larger to the smaller node.
        roots = edges.groupBy("a").agg(F.min("b").alias("root"))
        tied = edges.join(roots, "a").select(F.col("b").alias("x"), "root")
        edges = stored(_descending(tied.union(roots.select("a", "root"))), "links")
        now = _checksum(edges)
        if now == seen:
            break
        seen = now
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return leaves.union(leaves.select("root", "root").distinct())


def _descending(edges: DataFrame) -> DataFrame:
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    return edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a <> b").distinct()


def _star(both: DataFrame) -> DataFrame:
    """Each node's larger neighbours ``a`` with the smallest node around it."""
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("hub"), F.least("a", "m").alias("root"))
    return both.join(least, both["b"] == least["hub"]).filter("a > hub").select("a", "root")


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
