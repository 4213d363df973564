"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from seekframe.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for
    every node of ``edges`` (its first two columns) other than that smallest one.

    Alternates two steps until the edges stay the same: each node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones are.
    Both keep components whole, and the number of rounds grows with the
    logarithm of the longest path.  Self-loops and repeated edges do no harm.
    """
    a, b = edges.columns[:2]
    edges = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).where("node <> component").distinct()
    edges, seen = saved(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges
        seen = state
        both = edges.union(edges.select("component", "node"))
        least = both.groupBy("node").agg(F.min("component").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.where("component > node").join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        least = large.groupBy("node").agg(F.min("component").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("component")), F.struct(F.col("component").alias("node"), F.col("least").alias("component")))).alias("edge")).select("edge.*")
        edges = saved(small.where("node <> component").distinct(), "components")
