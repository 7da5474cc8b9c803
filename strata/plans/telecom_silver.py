"""Silver layer of the telecom feeds: validate, quarantine, deduplicate, enrich.

Call records and network events arrive as text. A row is valid when it passes
every rule below; invalid rows go to a quarantine table with the names of all
the rules they fail, so valid + quarantined rows always equal the input. Valid
rows are reduced to one per record id (the copy from the smallest source file
wins), typed, flagged and upserted into a silver table partitioned by date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.lineage import file_date
from strata.functions.numeric import parse_plain_decimal
from strata.functions.rules import Rule, failed_reasons, passes
from strata.functions.temporal import parse_date, parse_utc_timestamp
from strata.operators.dedup import keep_first
from strata.operators.upsert import read_partitioned, unwatched, upsert_partitioned
from strata.session import work_path
from strata.tables import read_table

# Default validation day of the bundled data: nothing may be dated after it.
DEFAULT_AS_OF = dt.date(2024, 4, 29)

# A customer id is CUST followed by six digits, with no other character.
CUSTOMER_ID_PATTERN = r"^CUST[0-9]{6}$"

# Event types and severities that silver accepts (exact case).
EVENT_TYPES = ("dropped_call", "poor_signal", "data_throttle", "tower_outage",
               "handoff_failure", "network_congestion", "reconnect_success")
SEVERITIES = ("low", "medium", "high", "critical")

# Reason names, in the order they are reported.
CDR_REASONS = ("missing_id", "null_duration", "negative_charge", "future_date",
               "invalid_customer", "malformed")
EVENT_REASONS = ("missing_id", "invalid_customer", "missing_tower", "unknown_type",
                 "unknown_severity", "future_date", "malformed")

# Peak hours are 09:00:00 to 17:59:59 (UTC).
PEAK_FIRST_HOUR = 9
PEAK_LAST_HOUR = 17


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def _bad_customer(c: Column) -> Column:
    return c.isNull() | ~(c.rlike(CUSTOMER_ID_PATTERN) & (F.length(c) == 10))


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


# ---------------------------------------------------------------- call records

def cdr_rules(as_of: dt.date) -> list[Rule]:
    """The call-record rules, evaluated on landed text plus its parsed values."""
    duration = F.col("call_duration_mins")
    return [
        Rule("missing_id", _blank(F.col("cdr_id"))),
        Rule("null_duration", duration.isNull()),
        Rule("negative_charge", F.col("_charge") < 0),
        Rule("future_date", F.col("_call_date") > F.lit(as_of)),
        Rule("invalid_customer", _bad_customer(F.col("customer_id"))),
        Rule("malformed", F.col("_call_date").isNull() | F.col("_call_time").isNull()
             | F.col("_charge").isNull() | (duration.isNotNull() & F.col("_duration").isNull())),
    ]


def _parse_cdr(landed: DataFrame) -> DataFrame:
    return landed.withColumns({
        "_call_date": parse_date("call_date"),
        "_call_time": parse_utc_timestamp("call_time"),
        "_duration": parse_plain_decimal("call_duration_mins", 10, 2),
        "_charge": parse_plain_decimal("charge", 12, 4),
    })


def annotate_cdr(landed: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Landed call records plus parsed values and the array of failed rules."""
    return _parse_cdr(landed).withColumn("reasons", failed_reasons(cdr_rules(as_of)))


def cdr_quarantine_rows(landed: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every landed row that fails a rule, copies included, with its reasons."""
    return (_parse_cdr(landed).where(~passes(cdr_rules(as_of)))
            .withColumn("reasons", failed_reasons(cdr_rules(as_of)))
            .select(*schemas.CDR_QUARANTINE.fieldNames()))


def cdr_silver_rows(landed: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Valid call records, one per ``cdr_id``, typed and enriched."""
    valid = _parse_cdr(landed).where(passes(cdr_rules(as_of)))
    typed = valid.select(
        "cdr_id", "customer_id",
        F.col("_call_date").alias("call_date"),
        F.col("_call_time").alias("call_time"),
        F.col("_duration").alias("call_duration_mins"),
        "call_type", "destination",
        F.col("_charge").alias("charge"),
        "status", "roaming", "source_file",
        # the hour is read from the validated text, so it is UTC in any session zone
        F.substring("call_time", 12, 2).cast("int").alias("_hour"),
    )
    first = keep_first(typed, ["cdr_id"], ["source_file"])
    duration = F.col("call_duration_mins")
    enriched = first.withColumns({
        "is_dropped": _flag(F.col("status") == "dropped"),
        "is_missed": _flag(F.col("status") == "missed"),
        "is_international": _flag(F.col("call_type") == "international"),
        "is_peak_hour": _flag(F.col("_hour").between(PEAK_FIRST_HOUR, PEAK_LAST_HOUR)),
        "revenue_per_minute": F.when(
            duration != 0, F.round(F.try_divide(F.col("charge"), duration), 4)).cast("double"),
    })
    return schemas.conform(enriched, schemas.CDR_SILVER)


# ---------------------------------------------------------------- network events

def event_rules(as_of: dt.date) -> list[Rule]:
    """The network-event rules; a null signal strength is not a defect."""
    return [
        Rule("missing_id", _blank(F.col("event_id"))),
        Rule("invalid_customer", _bad_customer(F.col("customer_id"))),
        Rule("missing_tower", F.col("tower_id").isNull()),
        Rule("unknown_type", ~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))),
        Rule("unknown_severity", ~F.coalesce(F.col("severity").isin(*SEVERITIES), F.lit(False))),
        Rule("future_date", F.col("_event_date") > F.lit(as_of)),
        Rule("malformed", F.col("_event_date").isNull() | F.col("_timestamp").isNull()),
    ]


def _parse_events(landed: DataFrame) -> DataFrame:
    return landed.withColumns({
        "_event_date": parse_date("event_date"),
        "_timestamp": parse_utc_timestamp("timestamp"),
    })


def annotate_events(landed: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Landed events plus parsed values and the array of failed rules."""
    return _parse_events(landed).withColumn("reasons", failed_reasons(event_rules(as_of)))


def event_quarantine_rows(landed: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every landed event that fails a rule, copies included, with its reasons."""
    return (_parse_events(landed).where(~passes(event_rules(as_of)))
            .withColumn("reasons", failed_reasons(event_rules(as_of)))
            .select(*schemas.EVENT_QUARANTINE.fieldNames()))


def event_silver_rows(landed: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Valid events, one per ``event_id``, typed and flagged."""
    valid = _parse_events(landed).where(passes(event_rules(as_of)))
    typed = valid.select(
        "event_id", "customer_id", "tower_id",
        F.col("_timestamp").alias("timestamp"),
        F.col("_event_date").alias("event_date"),
        "event_type", "signal_strength", "data_speed_mbps", "resolution",
        "duration_secs", "severity", "source_file",
    )
    first = keep_first(typed, ["event_id"], ["source_file"])
    flagged = first.withColumns({
        "is_dropped_call": _flag(F.col("event_type") == "dropped_call"),
        "is_outage": _flag(F.col("event_type") == "tower_outage"),
        "is_critical": _flag(F.col("severity") == "critical"),
    })
    return schemas.conform(flagged, schemas.EVENT_SILVER)


# ---------------------------------------------------------------- publishing

def publish_silver(spark: SparkSession, silver: DataFrame, quarantine: DataFrame,
                   silver_path: str, quarantine_path: str, key: str, date_column: str,
                   silver_schema, quarantine_mode: str = "overwrite") -> None:
    """Upsert silver rows on (key, date) and write the quarantine beside them.

    The quarantine is partitioned by the landing day of its source file, so a
    daily load only adds to its own day.
    """
    upsert_partitioned(spark, silver, silver_path, silver_schema,
                       [key, date_column], [date_column], check_keys=False)
    (quarantine.withColumn("file_date", file_date("source_file"))
     .write.mode(quarantine_mode).partitionBy("file_date").parquet(quarantine_path))


def load_cdr_landed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed call records of a data folder."""
    return read_table(spark, source_dir, "call_records")


def load_events_landed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed network events of a data folder."""
    return read_table(spark, source_dir, "network_events")


def cdr_silver_build(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                     silver_path: str | None = None,
                     quarantine_path: str | None = None,
                     watch: Callable[[DataFrame], DataFrame] = unwatched) -> DataFrame:
    """Build the silver call table and its quarantine; return the silver table.

    ``watch`` may observe the silver rows while they are written.

    The table is partitioned by ``call_date`` and upserted on
    ``(cdr_id, call_date)``, so rerunning on the same input changes nothing.
    """
    landed = load_cdr_landed(spark, source_dir)
    silver_path = silver_path or work_path(spark, "cdr_silver")
    quarantine_path = quarantine_path or work_path(spark, "cdr_quarantine")
    publish_silver(spark, watch(cdr_silver_rows(landed, as_of)), cdr_quarantine_rows(landed, as_of),
                   silver_path, quarantine_path, "cdr_id", "call_date", schemas.CDR_SILVER)
    return read_partitioned(spark, silver_path, schemas.CDR_SILVER)


def events_silver_build(spark: SparkSession, source_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                        silver_path: str | None = None,
                        quarantine_path: str | None = None,
                        watch: Callable[[DataFrame], DataFrame] = unwatched) -> DataFrame:
    """Build the silver event table and its quarantine; return the silver table.

    ``watch`` may observe the silver rows while they are written.
    """
    landed = load_events_landed(spark, source_dir)
    silver_path = silver_path or work_path(spark, "events_silver")
    quarantine_path = quarantine_path or work_path(spark, "events_quarantine")
    publish_silver(spark, watch(event_silver_rows(landed, as_of)), event_quarantine_rows(landed, as_of),
                   silver_path, quarantine_path, "event_id", "event_date", schemas.EVENT_SILVER)
    return read_partitioned(spark, silver_path, schemas.EVENT_SILVER)


def read_quarantine(spark: SparkSession, path: str, schema) -> DataFrame:
    """A quarantine table read back in its declared column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def cdr_quarantine(spark: SparkSession, source_dir: str,
                   as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the silver call load and return its quarantine table."""
    quarantine_path = work_path(spark, "cdr_quarantine")
    cdr_silver_build(spark, source_dir, as_of, quarantine_path=quarantine_path)
    return read_quarantine(spark, quarantine_path, schemas.CDR_QUARANTINE)


def events_quarantine(spark: SparkSession, source_dir: str,
                      as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the silver event load and return its quarantine table."""
    quarantine_path = work_path(spark, "events_quarantine")
    events_silver_build(spark, source_dir, as_of, quarantine_path=quarantine_path)
    return read_quarantine(spark, quarantine_path, schemas.EVENT_QUARANTINE)
