"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach: columns node and root.

    ``links`` has the columns a and b, both long. A round points each node at its smallest
    neighbour, links its other neighbours to that one, and lets every pointer skip a step. Chains
    halve in each round, and no step gathers the neighbours of a node. Rounds are written to shared storage.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(down.distinct())
    while True:
        pointers = stored(edges.groupBy("a").agg(F.min("b").alias("b"), F.count(F.lit(1)).alias("n")))
        further = pointers.select(F.col("a").alias("b"), F.col("b").alias("next"))
        skipped = pointers.join(further, "b", "left").select("a", F.coalesce("next", "b").alias("b"), F.col("next").isNotNull().alias("moved"))
        others = edges.join(pointers.where("n > 1").select("a", F.col("b").alias("least")), "a").where("b > least")
        others = others.select(F.col("b").alias("a"), F.col("least").alias("b"), F.lit(True).alias("moved"))
        both = stored(skipped.union(others).groupBy("a", "b").agg(F.max("moved").alias("moved")))
        edges = both.select("a", "b")
        if both.where("moved").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
