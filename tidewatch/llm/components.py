"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import materialize


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One half-round: every node's neighbours (the larger or the smaller ones) are linked
    to the smallest of its neighbourhood instead."""
    swapped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.union(swapped) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
    joined = around.join(least, around["a"] == least["n"])
    if larger:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select(F.col("n").alias("a"), F.col("m").alias("b")))
    return out.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all ends of the edges ``a``-``b``
    (longs). Alternates between linking larger and smaller neighbours to the smallest one
    until every component is a star; the rounds grow with the logarithm of its size."""
    edges = materialize(edges.select("a", "b").where("a != b").distinct(), "component-edges")
    before = None
    while True:
        edges = materialize(_stars(_stars(edges, True), False), "component-edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = now
