"""Marketplace reports that follow people, sellers and freight over the silver order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.temporal import utc_date
from strata.operators.dedup import keep_first
from strata.plans.orders import silver_rows
from strata.session import work_path
from strata.tables import read_table

EARTH_RADIUS_KM = 6371.0

LOCATED_COLUMNS = ("order_id", "order_item_id", "customer_id", "customer_city", "customer_state", "customer_lat", "customer_lng",
                   "seller_id", "seller_city", "seller_state", "seller_lat", "seller_lng", "distance_km", "price", "freight_value")


def _share(part: Column, whole: Column) -> Column:
    """``part / whole`` rounded half up to 4 places; null when ``whole`` is 0."""
    return F.round(F.try_divide(part.cast("decimal(20,2)"), whole.cast("decimal(20,2)")), 4).cast("double")


def sellers_by_id(sellers: DataFrame) -> DataFrame:
    """One row per seller with its cleaned city, state and zip code prefix."""
    return keep_first(sellers.select("seller_id", F.lower(F.trim("seller_city")).alias("seller_city"), "seller_state", "seller_zip_code_prefix"),
                      ["seller_id"], ["seller_zip_code_prefix"])


def prefix_places(geolocation: DataFrame) -> DataFrame:
    """``prefix``, ``lat``, ``lng``: the mean of the distinct points of each zip code prefix."""
    points = geolocation.select(F.col("geolocation_zip_code_prefix").alias("prefix"), "geolocation_lat", "geolocation_lng").distinct()
    return points.groupBy("prefix").agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance between two positions in degrees on a sphere, by the haversine formula."""
    half = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lng2 - lng1) / 2), 2)
    return F.when(half.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))


def locate_lines(silver: DataFrame, sellers: DataFrame, buyers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Silver order lines with their seller, both places and the distance; no join adds or drops lines."""
    places = prefix_places(geolocation)
    shops = sellers_by_id(sellers).join(places, F.col("seller_zip_code_prefix") == F.col("prefix"), "left").select(
        "seller_id", "seller_city", "seller_state", F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng"))
    people = keep_first(buyers.select("customer_id", "customer_zip_code_prefix"), ["customer_id"], ["customer_zip_code_prefix"])
    homes = people.join(places, F.col("customer_zip_code_prefix") == F.col("prefix"), "left").select(
        "customer_id", F.col("lat").alias("customer_lat"), F.col("lng").alias("customer_lng"))
    lines = silver.where(F.col("order_item_id").isNotNull()).join(homes, "customer_id", "left").join(shops, "seller_id", "left")
    return lines.withColumn("distance_km", great_circle_km(*map(F.col, ("seller_lat", "seller_lng", "customer_lat", "customer_lng"))))


def lane_rows(located: DataFrame) -> DataFrame:
    """Per (seller state, buyer state): lines, orders, freight, prices, mean distance and mean days to deliver."""
    days = F.datediff(utc_date("order_delivered_customer_date"), utc_date("order_purchase_timestamp"))
    lane = ["seller_state", "customer_state"]
    orders = located.groupBy(*lane, "order_id").agg(
        F.count("*").alias("lines"), F.sum("freight_value").alias("freight"), F.sum("price").alias("prices"),
        F.sum("distance_km").alias("km"), F.count("distance_km").alias("known"), F.max(days).alias("days"))
    lanes = orders.groupBy(*lane).agg(
        F.sum("lines").alias("order_lines"), F.count("*").alias("orders"), F.sum("freight").cast("decimal(20,2)").alias("freight_total"),
        F.sum("prices").cast("decimal(20,2)").alias("price_total"), F.try_divide(F.sum("km"), F.sum("known")).alias("avg_distance_km"),
        F.round(F.try_divide(F.sum("days").cast("decimal(20,0)"), F.count("days").cast("decimal(20,0)")), 2).cast("double").alias("avg_days_to_deliver"))
    return lanes.select(*lane, "order_lines", "orders", "freight_total", "price_total",
                        _share(F.col("freight_total"), F.col("price_total")).alias("freight_share"), "avg_distance_km", "avg_days_to_deliver")


def seller_rows(silver: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per (seller, month): delivered orders, late ones and their share, each order once."""
    delivered = silver.where((F.col("order_status") == "delivered") & F.col("order_month").isNotNull() & F.col("order_item_id").isNotNull())
    months = (delivered.groupBy("seller_id", "order_month", "order_id").agg(F.max("is_late").alias("is_late"))
              .groupBy("seller_id", "order_month").agg(F.count("*").alias("delivered_orders"), F.count_if(F.col("is_late") == 1).alias("late_orders")))
    return months.join(sellers_by_id(sellers), "seller_id", "left").select(
        "seller_id", "order_month", "seller_city", "seller_state", "delivered_orders", "late_orders",
        _share(F.col("late_orders"), F.col("delivered_orders")).alias("late_share"))


def cohort_rows(silver: DataFrame) -> DataFrame:
    """Per (month of first order, months since): people who ordered, their orders and revenue."""
    known = silver.where(F.col("customer_unique_id").isNotNull() & F.col("order_month").isNotNull())
    first = known.groupBy("customer_unique_id").agg(F.min("order_month").alias("cohort_month"))
    since = (F.year("order_month") - F.year("cohort_month")) * 12 + F.month("order_month") - F.month("cohort_month")
    # One row per person, month and order; people and orders are then counted without copies of lines.
    orders = (known.join(first, "customer_unique_id").withColumn("months_since", since)
              .groupBy("cohort_month", "months_since", "customer_unique_id", "order_id").agg(F.sum("item_total").alias("revenue")))
    cells = orders.groupBy("cohort_month", "months_since").agg(
        F.countDistinct("customer_unique_id").alias("buyers"), F.countDistinct("order_id").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(21,2)").alias("revenue"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return cells.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "buyers", "orders", "revenue", _share(F.col("buyers"), F.col("cohort_size")).alias("retention"))


def _located(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = (read_table(spark, source_dir, f"shop_{t}") for t in ("sellers", "buyers", "geolocation"))
    return locate_lines(silver_rows(spark, source_dir), *tables)


def order_lines_located(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with the places of seller and buyer, written beside the other silver data."""
    path = work_path(spark, "order_lines_located")
    _located(spark, source_dir).select(*LOCATED_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def freight_lanes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight cost, distance and delivery time from each seller state to each buyer state."""
    return lane_rows(_located(spark, source_dir))


def seller_delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and late share of every seller and month."""
    return seller_rows(silver_rows(spark, source_dir), read_table(spark, source_dir, "shop_sellers"))


def buyer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of the people who first bought in a month order again later, and for how much."""
    return cohort_rows(silver_rows(spark, source_dir))
