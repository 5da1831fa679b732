"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Each id that occurs in ``edges`` (columns a, b) with the smallest id it is linked to, as
    (id, component).

    Large-star and small-star steps take turns: the first links a node's larger neighbours to its
    smallest one, the second its smaller neighbours, until only stars are left. Their number grows
    with the logarithm of the longest path. Neighbours are only ever reduced to their minimum and
    joined with it, so no task holds all neighbours of a node. Edges with a null end are ignored.
    """
    edges = _ordered(edges).checkpoint()
    before = _mark(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _ordered(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _ordered(small.unionByName(least.withColumnRenamed("m", "b"))).checkpoint()
        now = _mark(edges)
        if now == before:
            break
        before = now
    centres = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(centres)


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger id to the smaller."""
    return (edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _mark(edges: DataFrame) -> tuple:
    """Two equal sets of edges have the same mark."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
