"""Connected components of large graphs by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from airlake.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every end of the links ``(a, b)``: the smallest id it is connected with.

    Alternates two steps until nothing changes: each vertex hangs its larger, then its
    smaller neighbours on the smallest one near it. The number of rounds grows with
    the logarithm of the longest path. No links, no rows.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct()
    )
    mark = None
    while True:
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        lowest = both.groupBy("v").agg(F.least("v", F.min("u")).alias("low"))
        # Larger neighbours of each vertex hang on its lowest neighbour.
        large = both.where("u > v").join(lowest, "v").select(F.col("u").alias("v"), F.col("low").alias("u")).distinct()
        # Then smaller neighbours, and the vertex itself.
        lowest = large.groupBy("v").agg(F.min("u").alias("low"))
        small = large.join(lowest, "v").select(F.col("u").alias("v"), F.col("low").alias("u"))
        edges = saved(small.union(lowest.select("v", F.col("low").alias("u"))).where("v <> u").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("v").alias("id"), F.col("u").alias("component")).union(
                edges.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct()
            )
        mark = now
