"""Forecast of each customer's churn risk for the coming week.

Scores of single days are noisy: most customers make one or two calls a day. A
customer's mean so far says more the more days it covers, so it is drawn towards
the mean of all customers by as much as chance explains. How much that is follows
from the spread of scores within customers and between them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.telecom_reports import FIRST_DAY, snapshots_between
from strata.session import work_path

FORECAST_DAY = dt.date(2024, 4, 22)
HORIZON_DAYS = 7


def forecast_churn_risk(snapshots: DataFrame, day: dt.date = FORECAST_DAY) -> DataFrame:
    """Per customer with a snapshot up to ``day``: the forecast for the week after it, and what came.

    Only snapshots up to ``day`` shape a forecast. ``actual_score`` is null for a
    customer without snapshots in that week. Where the spread between customers is
    no larger than chance would make it, everyone gets the common mean.
    """
    spark = snapshots.sparkSession
    so_far = F.when(F.col("snapshot_date") <= F.lit(day), F.col("churn_risk_score"))
    week = F.when(F.col("snapshot_date") > F.lit(day), F.col("churn_risk_score"))
    path = work_path(spark, "customer_scores")
    (snapshots.where(F.col("snapshot_date") <= F.lit(day + dt.timedelta(days=HORIZON_DAYS)))
     .groupBy("customer_id")
     .agg(F.count(so_far).alias("days"), F.avg(so_far).alias("mean"),
          F.var_pop(so_far).alias("variance"), F.avg(week).alias("actual_score"))
     .where("days > 0").write.parquet(path))
    customers = spark.read.parquet(path)

    whole = customers.agg(F.count("*").alias("customers"), F.sum("days").alias("days"),
                          (F.sum(F.col("days") * F.col("mean")) / F.sum("days")).alias("mean"),
                          F.sum(F.col("days") * F.col("variance")).alias("within"),
                          F.sum(F.col("days").cast("double") ** 2).alias("squares")).first()
    mean, within, between = whole["mean"] or 0.0, 0.0, 0.0
    if whole["customers"] > 1 and whole["days"] > whole["customers"]:
        apart = customers.agg(F.sum(F.col("days") * (F.col("mean") - mean) ** 2)).first()[0]
        within = whole["within"] / (whole["days"] - whole["customers"])
        between = max(0.0, (apart - (whole["customers"] - 1) * within)
                      / (whole["days"] - whole["squares"] / whole["days"]))
    trust = F.col("days") * between / (F.col("days") * between + within) if between else F.lit(0.0)
    return customers.select("customer_id", (mean + trust * (F.col("mean") - mean)).alias("predicted_score"),
                            "actual_score")


def churn_risk_forecast(spark: SparkSession, source_dir: str, day: dt.date = FORECAST_DAY,
                        first: dt.date = FIRST_DAY) -> DataFrame:
    """Forecast and actual churn risk of the week after ``day``, from the snapshots since ``first``."""
    return forecast_churn_risk(snapshots_between(spark, source_dir, first, day + dt.timedelta(days=HORIZON_DAYS)), day)
