"""What network trouble did to towers, customers and calls.

All reports read the silver tables, in which each call and event stands once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.frequent import most_frequent
from strata.operators.timeline import DAY_SECS, latest_before, session_starts
from strata.plans import telecom_reports as reports
from strata.plans import telecom_silver as silver

#: The event that ends trouble and is none itself.
RECOVERY = "reconnect_success"
INCIDENT_GAP_MINS = 60
HOUR_SECS = 3600
#: A tower's day is unusual from this many spreads above its typical day.
UNUSUAL_FROM = 3
#: Destinations in the list of the most called, and the error of that list as a share of all calls.
MOST_CALLED, MOST_CALLED_ERROR = 100, 0.0005


def tower_incident_rows(events: DataFrame, gap_mins: int = INCIDENT_GAP_MINS) -> DataFrame:
    """One row per incident: events of a tower, each less than ``gap_mins`` after the one before."""
    trouble = session_starts(events.where(F.col("event_type") != RECOVERY), "tower_id", "timestamp", gap_mins * 60)
    end = F.timestamp_seconds(F.unix_seconds("timestamp") + F.col("duration_secs"))
    return trouble.groupBy("tower_id", F.col("session_start").alias("incident_start")).agg(
        F.max(end).alias("incident_end"), F.count(F.lit(1)).alias("events"), F.countDistinct("customer_id").alias("customers"),
        F.sum("is_outage").alias("outages"), F.sum("is_critical").alias("critical_events"))


def tower_incidents(spark: SparkSession, source_dir: str, gap_mins: int = INCIDENT_GAP_MINS) -> DataFrame:
    """Network trouble grouped into incidents, so that operators follow one case instead of many events."""
    return tower_incident_rows(silver.events_silver_build(spark, source_dir), gap_mins)


def call_last_event_rows(calls: DataFrame, events: DataFrame) -> DataFrame:
    """Every call with the last network event that its customer met before it, however long ago."""
    events = events.select("customer_id", "timestamp", "event_id", "event_type", "severity", "tower_id")
    found = latest_before(calls.select("cdr_id", "customer_id", "call_time", "status"), events, "customer_id", "call_time", "timestamp", ["event_id"])
    event_time = F.col("latest.timestamp")
    return found.select("cdr_id", "customer_id", "call_time", "status", "latest.event_id", "latest.event_type", "latest.severity", "latest.tower_id",
                        event_time.alias("event_time"), (F.unix_seconds("call_time") - F.unix_seconds(event_time)).alias("seconds_since"))


def call_last_network_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each customer's network last did before a call, to explain dropped and missed calls."""
    return call_last_event_rows(silver.cdr_silver_build(spark, source_dir), silver.events_silver_build(spark, source_dir))


def cut_by(start: Column, stop: Column, size: int) -> Column:
    """The stretches (``slot``, ``start``, ``stop``) of a time span that fall into slots of ``size``; the end is excluded."""
    slots = F.sequence(F.floor(start / size), F.floor((stop - 1) / size))
    return F.transform(slots, lambda s: F.struct(s.alias("slot"), F.greatest(start, s * size).alias("start"), F.least(stop, (s + 1) * size).alias("stop")))


def customer_outage_rows(events: DataFrame) -> DataFrame:
    """Seconds of each customer's UTC day that trouble covered, and outages alone; overlaps count once.

    Spans that start in the same second are reduced to the longest before the shuffle, so a
    customer's day has at most 86,400 of them.
    """
    start = F.unix_seconds("timestamp")
    trouble = events.where((F.col("event_type") != RECOVERY) & (F.col("duration_secs") > 0))
    kinds = F.when(F.col("is_outage") == 1, F.array(F.lit("trouble"), F.lit("outage"))).otherwise(F.array(F.lit("trouble")))
    spans = trouble.select("customer_id", kinds.alias("kinds"), F.explode(cut_by(start, start + F.col("duration_secs"), DAY_SECS)).alias("span"))
    spans = spans.select("customer_id", F.explode("kinds").alias("kind"), "span.*").groupBy("customer_id", "slot", "kind", "start").agg(F.max("stop").alias("stop"))
    earlier = Window.partitionBy("customer_id", "slot", "kind").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("stop") - F.greatest("start", F.max("stop").over(earlier)))
    spans = spans.withColumn("new", new)

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("new"))), F.lit(0)).alias(f"{kind}_secs")

    days = spans.groupBy("customer_id", F.date_from_unix_date(F.col("slot").cast("int")).alias("day")).agg(total("outage"), total("trouble"))
    return days


def customer_outage_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each customer was without good service per day."""
    return customer_outage_rows(silver.events_silver_build(spark, source_dir))


def hourly_traffic_rows(calls: DataFrame) -> DataFrame:
    """Seconds of calls, traffic in erlangs and the most simultaneous calls of each UTC hour.

    Durations are hundredths of minutes, so times are counted in tenths of seconds. Calls that begin or end at the
    same moment of an hour are added up before the shuffle, so a window runs over 36,000 rows at most.
    """
    start = F.unix_seconds("call_time") * 10
    spans = calls.where("call_duration_mins > 0").select(F.explode(cut_by(start, start + (F.col("call_duration_mins") * 600).cast("long"), HOUR_SECS * 10)).alias("span"))
    changes = F.array(F.struct(F.col("span.start").alias("at"), F.lit(1).alias("change"), (F.col("span.stop") - F.col("span.start")).alias("length")),
                      F.struct(F.col("span.stop").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("length")))
    moments = (spans.select("span.slot", F.explode(changes).alias("c")).groupBy("slot", "c.at")
               .agg(F.sum("c.change").alias("change"), F.sum("c.length").alias("length")))
    running = F.sum("change").over(Window.partitionBy("slot").orderBy("at"))
    hours = moments.withColumn("calls", running).groupBy("slot").agg(F.sum("length").alias("tenths"), F.max("calls").alias("peak_calls"))
    busiest = Window.partitionBy(F.floor(F.col("slot") / 24)).orderBy(F.desc("tenths"), "slot")
    return hours.select(F.timestamp_seconds(F.col("slot") * HOUR_SECS).alias("hour"), (F.col("tenths").cast("decimal(22,1)") / 10).cast("decimal(22,1)").alias("call_seconds"),
                        (F.col("tenths") / (HOUR_SECS * 10)).alias("erlangs"), "peak_calls", F.when(F.row_number().over(busiest) == 1, 1).otherwise(0).alias("is_busy_hour"))


def hourly_call_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """The call traffic carried in each hour, for capacity planning."""
    return hourly_traffic_rows(silver.cdr_silver_build(spark, source_dir))


def unusual_day_rows(health: DataFrame) -> DataFrame:
    """Each tower's day against the median of its days on the same weekday, in units of their median distance from it."""
    alike = Window.partitionBy("tower_id", F.weekday("event_date"))
    typical = health.select("event_date", "tower_id", "events", F.median("events").over(alike).alias("typical_events"))
    spread = typical.withColumn("spread", F.greatest(F.lit(1.0), F.median(F.abs(F.col("events") - F.col("typical_events"))).over(alike)))
    scored = spread.withColumn("score", (F.col("events") - F.col("typical_events")) / F.col("spread"))
    return scored.withColumn("is_unusual", F.when(F.col("score") >= UNUSUAL_FROM, 1).otherwise(0))


def unusual_tower_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a tower had far more network events than it usually has on that weekday."""
    return unusual_day_rows(reports.tower_daily_health(spark, source_dir))


def most_called_destinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numbers that receive the most calls, to spot fraud and mass calling."""
    found = most_frequent(silver.cdr_silver_build(spark, source_dir), "destination", MOST_CALLED, MOST_CALLED_ERROR)
    return found.select("destination", F.col("count").alias("calls"))
