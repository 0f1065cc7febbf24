"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforge.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """Per node of the edges (a, b), two integers: node and component, the smallest node it reaches.

    Each round hangs every node's larger neighbours, then its smaller ones, below the smallest of them, until
    every component is a star; their number grows with the logarithm of the longest path. No round
    gathers a node's neighbours in one place. Nodes whose only edges are loops are left out.
    """
    edges, before = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        lower = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(lower.union(least).distinct(), "components")
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
