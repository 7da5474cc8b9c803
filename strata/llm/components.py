"""Connected components of a graph whose edges don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it reaches: ``node``, ``root``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each step
    keeps the components, and the graph ends as stars around the smallest nodes.
    The number of rounds grows with the logarithm of the longest chain. Minima
    are taken before the shuffle, and the joins back leave large nodes to
    adaptive skew handling.
    """
    links = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        # Larger neighbours move to the smallest node known here; ``a`` is always the larger end.
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
        nearest = both.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m")).withColumn("m", F.least("w", "m"))
        large = (both.where("v > u").join(nearest, F.col("u") == F.col("w"))
                 .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        large = staged(large, "links")
        # Smaller neighbours, and the node itself, move to the smallest of them.
        nearest = large.groupBy(F.col("a").alias("w")).agg(F.min("b").alias("m"))
        joined = large.join(nearest, F.col("a") == F.col("w"))
        small = (joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(nearest.select("w", "m")).distinct())
        links = staged(small, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
