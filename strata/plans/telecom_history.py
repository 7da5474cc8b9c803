"""The history of each customer's churn-risk band, kept between runs.

A row is a period: a longest run of a customer's snapshots with the same band. It keeps the days of its snapshots, so that
a day can be added late or replaced, and the table depends on the snapshots only, not on how they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.upsert import overwrite_partitions, read_partitioned, table_exists
from strata.plans.telecom_runs import churn_snapshot_backfill
from strata.session import discard, work_path

PERIODS = schemas.ddl("customer_id string, churn_risk_label string, valid_from date, valid_to date, is_current int, snapshots bigint, days array<date>, bucket int")
#: Parts of the table; a run rewrites those that hold a customer of its snapshots.
BUCKETS = 32


def periods_of(snapshots: DataFrame) -> DataFrame:
    """The periods of all snapshots (``customer_id``, ``day``, ``churn_risk_label``), one for each customer and day."""
    by_day = Window.partitionBy("customer_id").orderBy("day")
    changed = F.coalesce((F.col("churn_risk_label") != F.lag("churn_risk_label").over(by_day)).cast("int"), F.lit(1))
    numbered = snapshots.withColumn("changed", changed).withColumn("period", F.sum("changed").over(by_day))
    periods = numbered.groupBy("customer_id", "period").agg(F.min("churn_risk_label").alias("churn_risk_label"), F.array_sort(F.collect_list("day")).alias("days"))
    following = F.lead(F.col("days")[0]).over(Window.partitionBy("customer_id").orderBy("period"))
    periods = periods.withColumns({"valid_from": F.col("days")[0], "valid_to": following, "snapshots": F.size("days").cast("long"),
                                   "bucket": F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int")})
    return schemas.conform(periods.withColumn("is_current", F.col("valid_to").isNull().cast("int")), PERIODS)


def apply_snapshots(spark: SparkSession, snapshots: DataFrame, path: str) -> None:
    """Bring the history at ``path`` up to date with ``snapshots`` of any days; a missing table is made.

    A changed band closes the current period and opens a new one. A snapshot of a day that the history knows replaces the earlier one.
    """
    staged_path = work_path(spark, "bands")
    snapshots.select("customer_id", F.col("snapshot_date").alias("day"), "churn_risk_label").write.parquet(staged_path)
    new = spark.read.parquet(staged_path)
    if table_exists(spark, path):
        buckets = new.select(F.pmod(F.xxhash64("customer_id"), F.lit(BUCKETS)).cast("int").alias("bucket")).distinct()

        def update(current: DataFrame) -> DataFrame:
            known = current.select("customer_id", F.explode("days").alias("day"), "churn_risk_label")
            return periods_of(known.join(new, ["customer_id", "day"], "left_anti").unionByName(new))

        overwrite_partitions(spark, path, PERIODS, ["bucket"], update, [tuple(r) for r in buckets.collect()])
    else:
        periods_of(new).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
    discard(spark, staged_path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All periods of all customers."""
    return read_partitioned(spark, path, PERIODS).drop("days", "bucket")


def risk_band_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The band history after the snapshots of all days were applied in two runs, the later days first."""
    snapshots, path = churn_snapshot_backfill(spark, source_dir), work_path(spark, "risk-bands")
    middle = snapshots.select(F.percentile_approx(F.unix_date("snapshot_date"), 0.5)).first()[0]
    if middle is None:
        return spark.createDataFrame([], PERIODS).drop("days", "bucket")
    for part in (F.unix_date("snapshot_date") >= middle, F.unix_date("snapshot_date") < middle):
        apply_snapshots(spark, snapshots.where(part), path)
    return read_history(spark, path)
