"""Gold layer of the telecom domain: the daily customer snapshot.

For a business day the snapshot has one row per customer with at least one
valid call that day, combining nine call measures with seven network measures
and four derived scores (churn risk, its band, high value and network health).
Customers with events but no call have no row. Aggregation happens before the
join, so the join never multiplies call or event rows.

All measures are computed on exact decimals and rounded half up; they are
converted to double only when the row is conformed to the gold schema.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.numeric import exact_mean
from strata.functions.temporal import utc_timestamp_literal
from strata.operators.guards import require_all_non_empty
from strata.plans import telecom_silver as silver

# Business day and run time of the bundled data's reference snapshot.
DEFAULT_DAY = dt.date(2024, 4, 10)
DEFAULT_AT = dt.datetime(2024, 4, 11, 6, 0, 0)

# Churn-risk weights, band thresholds and network-health penalties.
DROP_RATE_WEIGHT = Decimal("0.4")
NETWORK_ISSUE_WEIGHT = Decimal("0.3")
HIGH_RISK_FROM = 15
MEDIUM_RISK_FROM = 7
HIGH_VALUE_CHARGES = 50
DROP_PENALTY = 2
CRITICAL_PENALTY = 5

# Event measures that become 0 for a customer without event values.
EVENT_MEASURES = ("total_events", "network_drops", "tower_outages", "critical_events",
                  "avg_signal_strength", "avg_data_speed", "towers_used")


def call_measures(cdr_silver: DataFrame) -> DataFrame:
    """Per (day, customer): call counts, minutes, charges and flag sums."""
    return (cdr_silver
            .groupBy(F.col("call_date").alias("snapshot_date"), "customer_id")
            .agg(F.count("cdr_id").alias("total_calls"),
                 F.sum("call_duration_mins").alias("total_call_mins"),
                 exact_mean("call_duration_mins", 2).alias("avg_call_duration"),
                 F.round(F.sum("charge"), 4).alias("total_charges"),
                 F.sum("is_dropped").alias("dropped_calls"),
                 F.sum("is_missed").alias("missed_calls"),
                 F.sum("is_international").alias("international_calls"),
                 F.sum("is_peak_hour").alias("peak_hour_calls"),
                 exact_mean("revenue_per_minute", 4).alias("avg_revenue_per_min")))


def network_measures(events_silver: DataFrame) -> DataFrame:
    """Per (day, customer): event counts, flag sums, mean signal and speed, towers."""
    return (events_silver
            .groupBy(F.col("event_date").alias("snapshot_date"), "customer_id")
            .agg(F.count("event_id").alias("total_events"),
                 F.sum("is_dropped_call").alias("network_drops"),
                 F.sum("is_outage").alias("tower_outages"),
                 F.sum("is_critical").alias("critical_events"),
                 exact_mean("signal_strength", 2).alias("avg_signal_strength"),
                 exact_mean("data_speed_mbps", 2).alias("avg_data_speed"),
                 F.countDistinct("tower_id").alias("towers_used")))


def score_customers(joined: DataFrame, at) -> DataFrame:
    """Add rates and scores to the joined measures and conform to the gold schema."""
    calls = F.col("total_calls").cast("decimal(20,0)")
    drop_rate = F.round(F.col("dropped_calls").cast("decimal(20,0)") * 100 / calls, 2)
    missed_rate = F.round(F.col("missed_calls").cast("decimal(20,0)") * 100 / calls, 2)
    issues = (F.col("critical_events") + F.col("network_drops")).cast("decimal(20,0)")
    scored = joined.withColumns({
        "drop_rate_pct": drop_rate,
        "missed_rate_pct": missed_rate,
        "avg_charge_per_call": F.round(F.col("total_charges") / calls, 4),
    }).withColumn(
        "churn_risk_score",
        F.round(F.lit(DROP_RATE_WEIGHT) * F.col("drop_rate_pct")
                + F.lit(NETWORK_ISSUE_WEIGHT) * issues, 2),
    ).withColumns({
        "churn_risk_label": (F.when(F.col("churn_risk_score") >= HIGH_RISK_FROM, "high")
                             .when(F.col("churn_risk_score") >= MEDIUM_RISK_FROM, "medium")
                             .otherwise("low")),
        "is_high_value": F.when(F.col("total_charges") >= HIGH_VALUE_CHARGES, 1).otherwise(0),
        "network_health_score": (F.lit(100) - DROP_PENALTY * F.col("network_drops")
                                 - CRITICAL_PENALTY * F.col("critical_events")),
        "pipeline_updated_at": utc_timestamp_literal(at),
    })
    return schemas.conform(scored, schemas.CUSTOMER_SNAPSHOT)


def customer_snapshots(cdr_silver: DataFrame, events_silver: DataFrame, at) -> DataFrame:
    """Snapshots of every day present in ``cdr_silver``, one row per (day, customer).

    Both sides are aggregated on (day, customer) and joined on the same key,
    so the join reuses the aggregation's partitioning.
    """
    joined = call_measures(cdr_silver).join(
        network_measures(events_silver), ["snapshot_date", "customer_id"], "left")
    return score_customers(joined.fillna(0, subset=list(EVENT_MEASURES)), at)


def day_inputs(cdr_silver: DataFrame, events_silver: DataFrame,
               day: dt.date) -> tuple[DataFrame, DataFrame]:
    """The silver rows of one business day (pruned to that date partition)."""
    return (cdr_silver.where(F.col("call_date") == F.lit(day)),
            events_silver.where(F.col("event_date") == F.lit(day)))


def build_day_snapshot(cdr_silver: DataFrame, events_silver: DataFrame,
                       day: dt.date, at) -> DataFrame:
    """The snapshot of one business day; fails when either feed has no row that day."""
    cdr_day, events_day = day_inputs(cdr_silver, events_silver, day)
    require_all_non_empty([(cdr_day, f"call records for {day}"),
                           (events_day, f"network events for {day}")])
    return customer_snapshots(cdr_day, events_day, at)


def silver_inputs(spark: SparkSession, source_dir: str, as_of: dt.date = silver.DEFAULT_AS_OF,
                  first: dt.date | None = None, last: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Silver call and event rows derived from the landed tables of a data folder.

    With ``first`` and ``last`` only rows dated from one to the other are read. Copies of a record share its date,
    so the scan can filter before they are dropped; valid dates sort as text.
    """
    calls, events = silver.load_cdr_landed(spark, source_dir), silver.load_events_landed(spark, source_dir)
    if first is not None and last is not None:
        calls = calls.where(F.col("call_date").between(first.isoformat(), last.isoformat()))
        events = events.where(F.col("event_date").between(first.isoformat(), last.isoformat()))
    return silver.cdr_silver_rows(calls, as_of), silver.event_silver_rows(events, as_of)


def customer_churn_snapshot(spark: SparkSession, source_dir: str, day: dt.date = DEFAULT_DAY,
                            at=DEFAULT_AT) -> DataFrame:
    """The churn-risk and network-health snapshot of one business day."""
    cdr, events = silver_inputs(spark, source_dir, first=day, last=day)
    return build_day_snapshot(cdr, events, day, at)
