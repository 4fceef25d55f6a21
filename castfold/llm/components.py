"""Connected components of an edge table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castfold.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(u, v)``; the root is the smallest node.

    Alternates two contractions until nothing changes: larger neighbours move to the smallest
    neighbour, then each node and its smaller neighbours do. The number of steps grows with
    the logarithm of the longest path. Every step is stored in the shared checkpoint folder,
    so a lost executor repeats one step at most. The smallest neighbours are stored before they are
    joined, which lets adaptive execution split the neighbours of the root of a very large
    component. Nulls and self-loops are ignored; an empty table gives an empty result.
    """
    stars = materialize(edges.where("u <> v").select("u", "v").distinct(), "links")
    before = None
    while True:
        both = stars.select("u", "v").union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = materialize(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least")
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = materialize(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = now
