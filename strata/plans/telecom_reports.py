"""Reports over the telecom silver tables and landed files.

Usage, network health, data quality, lineage and churn monitoring reports.
Each is one or two aggregations partitioned by its group key; measures follow
the same exact-decimal rounding as the snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.lineage import file_date, file_feed, file_region
from strata.functions.numeric import approx_distinct, exact_mean
from strata.functions.temporal import parse_date
from strata.operators.guards import DataCheckError
from strata.plans import telecom_gold as gold
from strata.plans import telecom_silver as silver
from strata.session import work_path

# The business days of the bundled data.
FIRST_DAY = dt.date(2024, 3, 1)
LAST_DAY = dt.date(2024, 4, 29)
BACKFILL_AT = dt.datetime(2024, 4, 30, 6, 0, 0)

# Quantiles of call duration reported for capacity planning, and the sketch
# accuracy (rank error at most n / accuracy).
DURATION_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def day_range(spark: SparkSession, first: dt.date = FIRST_DAY,
              last: dt.date = LAST_DAY, name: str = "business_date") -> DataFrame:
    """One row per date from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name))


# ---------------------------------------------------------------- usage and health

def customer_usage_monthly_rows(cdr_silver: DataFrame) -> DataFrame:
    """Per (customer, calendar month): calls, active days, exact sums and flag counts."""
    return (cdr_silver
            .groupBy("customer_id", F.trunc("call_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.countDistinct("call_date").alias("active_days"),
                 F.sum("call_duration_mins").cast("decimal(20,2)").alias("total_call_mins"),
                 F.sum("charge").cast("decimal(22,4)").alias("total_charges"),
                 F.sum("is_dropped").alias("dropped_calls"),
                 F.sum("is_missed").alias("missed_calls"),
                 F.sum("is_international").alias("international_calls"),
                 F.count_if(F.col("roaming") == 1).alias("roaming_calls")))


def customer_usage_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly call usage per customer from silver, for billing and trends."""
    cdr, _ = gold.silver_inputs(spark, source_dir)
    return customer_usage_monthly_rows(cdr)


def tower_daily_health_rows(events_silver: DataFrame) -> DataFrame:
    """Per (day, tower): events, customers, drops, outages, critical events, signal, speed."""
    return (events_silver
            .groupBy("event_date", "tower_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("customer_id").alias("customers"),
                 F.sum("is_dropped_call").alias("network_drops"),
                 F.sum("is_outage").alias("tower_outages"),
                 F.sum("is_critical").alias("critical_events"),
                 exact_mean("signal_strength", 2).alias("avg_signal_strength"),
                 exact_mean("data_speed_mbps", 2).alias("avg_data_speed")))


def tower_daily_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily network health per tower from silver events."""
    _, events = gold.silver_inputs(spark, source_dir)
    return tower_daily_health_rows(events)


def event_only_customer_rows(cdr_silver: DataFrame, events_silver: DataFrame) -> DataFrame:
    """Per (day, customer) with events but no call that day: event counts."""
    callers = cdr_silver.select(F.col("call_date").alias("event_date"), "customer_id").distinct()
    return (events_silver
            .groupBy("event_date", "customer_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum("is_dropped_call").alias("network_drops"),
                 F.sum("is_critical").alias("critical_events"))
            .join(callers, ["event_date", "customer_id"], "left_anti"))


def event_only_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with network events but no valid call on a day (absent from its snapshot)."""
    cdr, events = gold.silver_inputs(spark, source_dir)
    return event_only_customer_rows(cdr, events)


def feeds_present_rows(spark: SparkSession, cdr_silver: DataFrame, events_silver: DataFrame,
                       first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Per business day: silver call and event rows and whether both are above 0."""
    calls = cdr_silver.groupBy(F.col("call_date").alias("business_date")).agg(
        F.count(F.lit(1)).alias("cdr_rows"))
    events = events_silver.groupBy(F.col("event_date").alias("business_date")).agg(
        F.count(F.lit(1)).alias("event_rows"))
    days = day_range(spark, first, last)
    joined = (days.join(calls, "business_date", "left").join(events, "business_date", "left")
              .fillna(0, subset=["cdr_rows", "event_rows"]))
    return joined.withColumn("ok", (F.col("cdr_rows") > 0) & (F.col("event_rows") > 0))


def require_feeds_present(spark: SparkSession, source_dir: str) -> DataFrame:
    """The per-day guard that must pass before gold writes a day."""
    cdr, events = gold.silver_inputs(spark, source_dir)
    return feeds_present_rows(spark, cdr, events)


# ---------------------------------------------------------------- sketches

def tower_reach_rows(events_silver: DataFrame) -> DataFrame:
    """Estimated distinct customers per (day, tower)."""
    return events_silver.groupBy("event_date", "tower_id").agg(
        approx_distinct("customer_id").alias("approx_customers"))


def tower_reach_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers each tower served per day."""
    _, events = gold.silver_inputs(spark, source_dir)
    return tower_reach_rows(events)


def customer_towers_rows(events_silver: DataFrame) -> DataFrame:
    """Estimated distinct towers per (day, customer)."""
    return events_silver.groupBy("event_date", "customer_id").agg(
        approx_distinct("tower_id").alias("approx_towers_used"))


def customer_towers_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct towers used per customer and day."""
    _, events = gold.silver_inputs(spark, source_dir)
    return customer_towers_rows(events)


def call_duration_quantile_rows(cdr_silver: DataFrame) -> DataFrame:
    """Per (day, call type): calls and approximate 50/90/99th percentile durations."""
    q = F.percentile_approx(F.col("call_duration_mins").cast("double"),
                            list(DURATION_QUANTILES), QUANTILE_ACCURACY)
    return (cdr_silver.groupBy("call_date", "call_type")
            .agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
            .select("call_date", "call_type", "calls",
                    F.col("q")[0].alias("p50_mins"), F.col("q")[1].alias("p90_mins"),
                    F.col("q")[2].alias("p99_mins")))


def call_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate call-duration percentiles per day and call type."""
    cdr, _ = gold.silver_inputs(spark, source_dir)
    return call_duration_quantile_rows(cdr)


# ---------------------------------------------------------------- landed files

def quality_daily_rows(annotated: DataFrame, reasons: tuple[str, ...]) -> DataFrame:
    """Per (landing day, rule): failing rows and the day's rows, zeros included.

    One aggregation per landing day counts every rule at once; the counts are
    then unpivoted into one row per rule.
    """
    counts = [F.count_if(F.array_contains("reasons", r)).alias(r) for r in reasons]
    per_day = (annotated.groupBy(file_date("source_file").alias("file_date"))
               .agg(F.count(F.lit(1)).alias("total_rows"), *counts))
    return (per_day.unpivot(["file_date", "total_rows"], list(reasons), "reason", "failed_rows")
            .select("file_date", "reason", "failed_rows", "total_rows"))


def cdr_quality_daily(spark: SparkSession, source_dir: str,
                      as_of: dt.date = silver.DEFAULT_AS_OF) -> DataFrame:
    """Daily count of call-record rows failing each validation rule."""
    landed = silver.load_cdr_landed(spark, source_dir)
    return quality_daily_rows(silver.annotate_cdr(landed, as_of), silver.CDR_REASONS)


def events_quality_daily(spark: SparkSession, source_dir: str,
                         as_of: dt.date = silver.DEFAULT_AS_OF) -> DataFrame:
    """Daily count of network-event rows failing each validation rule."""
    landed = silver.load_events_landed(spark, source_dir)
    return quality_daily_rows(silver.annotate_events(landed, as_of), silver.EVENT_REASONS)


def cdr_file_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per landed call-record file: feed, day, region and row counts."""
    landed = silver.load_cdr_landed(spark, source_dir)
    return (landed.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("cdr_id").alias("distinct_calls"),
                 F.countDistinct("customer_id").alias("customers"))
            .select("source_file",
                    file_feed("source_file").alias("feed"),
                    file_date("source_file").alias("file_date"),
                    file_region("source_file").alias("file_region"),
                    "row_count", "distinct_calls", "customers"))


def duplicate_resend_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Call records that arrived more than once, with copy and file counts."""
    landed = silver.load_cdr_landed(spark, source_dir)
    return (landed.groupBy("cdr_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("source_file").alias("files"),
                 F.min("source_file").alias("first_file"),
                 F.max("source_file").alias("last_file"))
            .where(F.col("copies") > 1))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per (landing day, days between landing and call date), lag 0 excluded."""
    landed = silver.load_cdr_landed(spark, source_dir)
    lagged = landed.select(
        file_date("source_file").alias("file_date"),
        parse_date("call_date").alias("call_day"),
    ).where(F.col("call_day").isNotNull())
    lagged = lagged.withColumn("lag_days", F.datediff("file_date", "call_day"))
    return (lagged.where(F.col("lag_days") != 0)
            .groupBy("file_date", "lag_days").agg(F.count(F.lit(1)).alias("row_count")))


# ---------------------------------------------------------------- churn monitoring

def backfill_snapshots(spark: SparkSession, cdr_silver: DataFrame, events_silver: DataFrame,
                       at=BACKFILL_AT, first: dt.date = FIRST_DAY,
                       last: dt.date = LAST_DAY) -> DataFrame:
    """Snapshots of every day in ``[first, last]`` that has silver calls.

    Fails before returning a plan when a day with calls has no events, as the
    single-day build would.
    """
    in_range_cdr = cdr_silver.where(F.col("call_date").between(F.lit(first), F.lit(last)))
    in_range_events = events_silver.where(F.col("event_date").between(F.lit(first), F.lit(last)))
    presence = feeds_present_rows(spark, in_range_cdr, in_range_events, first, last)
    lacking = presence.where((F.col("cdr_rows") > 0) & (F.col("event_rows") == 0))
    if not lacking.isEmpty():
        day = lacking.orderBy("business_date").first()["business_date"]
        raise DataCheckError(f"network events for {day}: no rows")
    return gold.customer_snapshots(in_range_cdr, in_range_events, at)


def snapshots_between(spark: SparkSession, source_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    """Snapshots from ``first`` to ``last``. Silver rows of these days are written once, for the check of both feeds and the build."""
    silver_days = []
    for name, rows in zip(("calls", "events"), gold.silver_inputs(spark, source_dir, first=first, last=last)):
        path = work_path(spark, f"silver-{name}")
        rows.write.parquet(path)
        silver_days.append(spark.read.schema(rows.schema).parquet(path))
    return backfill_snapshots(spark, *silver_days, first=first, last=last)


def churn_band_counts_rows(snapshots: DataFrame) -> DataFrame:
    """Per (day, churn band): customers, high-value customers and mean score."""
    return (snapshots.groupBy("snapshot_date", "churn_risk_label")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("is_high_value") == 1).alias("high_value_customers"),
                 exact_mean("churn_risk_score", 2).alias("avg_churn_risk_score")))


def churn_band_counts_daily(spark: SparkSession, source_dir: str, first: dt.date = FIRST_DAY,
                            last: dt.date = LAST_DAY) -> DataFrame:
    """Customers per churn-risk band and day over the backfilled snapshots."""
    return churn_band_counts_rows(snapshots_between(spark, source_dir, first, last))


def churn_watchlist_rows(snapshots: DataFrame) -> DataFrame:
    """High-value customers at high churn risk, per day."""
    return (snapshots
            .where((F.col("churn_risk_label") == "high") & (F.col("is_high_value") == 1))
            .select("snapshot_date", "customer_id", "churn_risk_score", "total_charges",
                    "drop_rate_pct", "network_drops", "critical_events"))


def churn_watchlist(spark: SparkSession, source_dir: str, first: dt.date = FIRST_DAY,
                    last: dt.date = LAST_DAY) -> DataFrame:
    """Retention watchlist over the backfilled snapshots."""
    return churn_watchlist_rows(snapshots_between(spark, source_dir, first, last))


def churn_trend_rows(snapshots: DataFrame) -> DataFrame:
    """Each customer snapshot with the customer's previous snapshot day and score.

    ``score_change`` is the churn-risk score minus the previous one; the first
    snapshot of a customer has no previous day. A customer holds one row per
    day, so the window partition per customer stays small however large the
    table grows.
    """
    by_customer = Window.partitionBy("customer_id").orderBy("snapshot_date")
    previous = F.lag("churn_risk_score").over(by_customer)
    return snapshots.select(
        "customer_id", "snapshot_date", "churn_risk_score",
        F.lag("snapshot_date").over(by_customer).alias("previous_date"),
        previous.alias("previous_score"),
        F.round(F.col("churn_risk_score") - previous, 2).alias("score_change"))


def churn_score_trend(spark: SparkSession, source_dir: str, first: dt.date = FIRST_DAY,
                      last: dt.date = LAST_DAY) -> DataFrame:
    """Day-over-day change of every customer's churn-risk score over the backfill."""
    return churn_trend_rows(snapshots_between(spark, source_dir, first, last))


def outage_call_impact_rows(cdr_silver: DataFrame, events_silver: DataFrame) -> DataFrame:
    """Per (day, tower) with outages: customers hit and how their calls fared that day.

    A customer is hit when they have an outage event at the tower that day.
    Calls are first reduced to one row per (day, customer) and the hit pairs
    made distinct, so the join never multiplies call rows; a customer hit at
    two towers counts at both.
    """
    hit = (events_silver.where(F.col("is_outage") == 1)
           .select(F.col("event_date").alias("day"), "tower_id", "customer_id").distinct())
    calls = (cdr_silver.groupBy(F.col("call_date").alias("day"), "customer_id")
             .agg(F.count(F.lit(1)).alias("calls"), F.sum("is_dropped").alias("dropped")))
    joined = hit.join(calls, ["day", "customer_id"], "left")
    return (joined.groupBy(F.col("day").alias("event_date"), "tower_id")
            .agg(F.count(F.lit(1)).alias("customers_hit"),
                 F.count("calls").alias("customers_calling"),
                 F.coalesce(F.sum("calls"), F.lit(0)).cast("bigint").alias("calls"),
                 F.coalesce(F.sum("dropped"), F.lit(0)).cast("bigint").alias("dropped_calls")))


def outage_call_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls and dropped calls of the customers each tower outage touched."""
    cdr, events = gold.silver_inputs(spark, source_dir)
    return outage_call_impact_rows(cdr, events)
