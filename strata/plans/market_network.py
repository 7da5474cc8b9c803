"""Sellers ranked by their place in the network of shared buyers.

A random visitor goes from a seller to one of its buyers and on to one of that buyer's sellers, and now and then
starts anew at any seller. A seller's importance is its share of the visits. Divided by its number of buyers, the importance of a
seller is a constant plus the mean, over its buyers, of the mean over their sellers; such averages are repeated until
no value can be off by more than the tolerance. Each step builds on the two before it (Chebyshev's method), which takes
about a quarter of the steps that plain repetition needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans.orders import silver_rows
from strata.session import discard, work_path

#: The share of visits that go on instead of starting anew.
GOES_ON = 0.85
#: The greatest relative error of an importance.
TOLERANCE = 0.0005
MOST_STEPS = 200


def rank_sellers(links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``seller_id``, ``buyers``, ``shared_buyers`` and ``importance`` from links of a ``person`` and a ``seller_id``; repeated links count once.

    Only people who link sellers are joined in each step; those of one seller lead back to it.
    """
    spark = links.sparkSession
    folders: list[str] = []

    def written(df: DataFrame, label: str) -> DataFrame:
        folders.append(work_path(spark, label))
        df.write.parquet(folders[-1])
        return spark.read.schema(df.schema).parquet(folders[-1])

    links = written(links.select("person", "seller_id").distinct(), "links")
    people = links.groupBy("person").agg(F.count("*").alias("sellers"))
    sizes = links.join(people, "person").groupBy("seller_id").agg(F.count("*").alias("buyers"), F.count_if(F.col("sellers") > 1).alias("shared_buyers"))
    sizes = written(sizes, "sellers")
    shared = written(links.join(people.where("sellers > 1"), "person").select("person", "seller_id"), "shared-links")
    number = sizes.count()

    def averaged(values: DataFrame) -> DataFrame:
        """``values`` with ``next``, what the averages make of ``value``."""
        means = shared.join(values.select("seller_id", "value"), "seller_id").groupBy("person").agg(F.avg("value").alias("mean"))
        brought = shared.join(means, "person").groupBy("seller_id").agg(F.sum("mean").alias("brought"))
        own = (F.col("buyers") - F.col("shared_buyers")) * F.col("value")
        mean = (own + F.coalesce("brought", F.lit(0.0))) / F.col("buyers")
        return values.join(brought, "seller_id", "left").withColumn("next", (1 - GOES_ON) / (number * F.col("buyers")) + GOES_ON * mean)

    values = written(sizes.withColumns({"value": 1 / (number * F.col("buyers")), "before": F.lit(0.0)}), "values")
    # The averages shrink every error to between none and GOES_ON of it, which fixes the weights of the steps.
    stretch, spread, weight = 2 / (2 - GOES_ON), GOES_ON / (2 - GOES_ON), 1.0
    for step in range(MOST_STEPS):
        change = F.col("next") - F.col("value")
        new = weight * (F.col("value") + stretch * change - F.col("before")) + F.col("before")
        seen = Observation()
        found = averaged(values).select("seller_id", "buyers", "shared_buyers", new.alias("new"), F.col("value").alias("before"), change.alias("change"))
        found = found.observe(seen, F.max(F.abs("change")).alias("change"), F.min("before").alias("least"))
        values = written(found.select("seller_id", "buyers", "shared_buyers", F.col("new").alias("value"), "before"), "values")
        if number == 0 or seen.get["change"] <= (1 - GOES_ON) * tolerance * seen.get["least"]:
            break
        weight = 1 / (1 - spread ** 2 / 2) if step == 0 else 1 / (1 - spread ** 2 * weight / 4)
        if len(folders) > 5:  # links, sellers, shared links and the last two values stay
            discard(spark, folders.pop(3))
    return values.select("seller_id", "buyers", "shared_buyers", (F.col("before") * F.col("buyers")).alias("importance"))


def seller_shared_buyer_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which sellers hold the marketplace together."""
    lines = silver_rows(spark, source_dir).where("seller_id is not null and customer_unique_id is not null")
    return rank_sellers(lines.select(F.col("customer_unique_id").alias("person"), "seller_id"))
