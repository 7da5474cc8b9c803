"""Declared schemas of the bronze, silver and gold tables.

Every table a job writes has a fixed schema; jobs end with one ``select`` that
names, orders and casts the columns, so a change upstream cannot silently
change a published table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

_SIMPLE_TYPES = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(),
    "double": DoubleType(), "date": DateType(), "timestamp": TimestampType(),
    "boolean": BooleanType(),
}


def _data_type(text: str) -> DataType:
    text = text.strip()
    if text.startswith("decimal("):
        precision, scale = text[len("decimal("):-1].split(",")
        return DecimalType(int(precision), int(scale))
    if text.startswith("array<"):
        return ArrayType(_data_type(text[len("array<"):-1]))
    if text.startswith("struct<"):
        return ddl(text[len("struct<"):-1])
    return _SIMPLE_TYPES[text]


def _split_fields(text: str) -> list[str]:
    fields, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            fields.append(text[start:i])
            start = i + 1
    fields.append(text[start:])
    return [f.strip() for f in fields if f.strip()]


def ddl(text: str) -> StructType:
    """Schema from a ``name type, ...`` list (nullable fields).

    Built without a session so that schemas can be module constants.
    """
    fields = []
    for field in _split_fields(text):
        name, type_text = field.split(" ", 1)
        fields.append(StructField(name, _data_type(type_text), True))
    return StructType(fields)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast the columns of ``schema``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# Call detail records as landed: every field is text except the roaming flag.
CDR_LANDED = ddl(
    "cdr_id string, customer_id string, call_date string, call_time string, "
    "call_duration_mins string, call_type string, destination string, charge string, "
    "status string, roaming int")

CDR_BRONZE = ddl(
    "cdr_id string, customer_id string, call_date string, call_time string, "
    "call_duration_mins string, call_type string, destination string, charge string, "
    "status string, roaming int, source_file string, file_date date, file_region int")

CDR_SILVER = ddl(
    "cdr_id string, customer_id string, call_date date, call_time timestamp, "
    "call_duration_mins decimal(10,2), call_type string, destination string, "
    "charge decimal(12,4), status string, roaming int, source_file string, "
    "is_dropped int, is_missed int, is_international int, is_peak_hour int, "
    "revenue_per_minute double")

CDR_QUARANTINE = ddl(
    "cdr_id string, customer_id string, call_date string, call_time string, "
    "call_duration_mins string, call_type string, destination string, charge string, "
    "status string, roaming int, source_file string, reasons array<string>")

# Network events as landed: one JSON object per event.
EVENT_LANDED = ddl(
    "event_id string, customer_id string, tower_id string, timestamp string, "
    "event_date string, event_type string, signal_strength int, data_speed_mbps double, "
    "resolution string, duration_secs int, severity string")

EVENT_BRONZE = ddl(
    "event_id string, customer_id string, tower_id string, timestamp string, "
    "event_date string, event_type string, signal_strength int, data_speed_mbps double, "
    "resolution string, duration_secs int, severity string, source_file string, "
    "file_date date, file_region int")

EVENT_SILVER = ddl(
    "event_id string, customer_id string, tower_id string, timestamp timestamp, "
    "event_date date, event_type string, signal_strength int, data_speed_mbps double, "
    "resolution string, duration_secs int, severity string, source_file string, "
    "is_dropped_call int, is_outage int, is_critical int")

EVENT_QUARANTINE = ddl(
    "event_id string, customer_id string, tower_id string, timestamp string, "
    "event_date string, event_type string, signal_strength int, data_speed_mbps double, "
    "resolution string, duration_secs int, severity string, source_file string, "
    "reasons array<string>")

# The daily customer snapshot (gold), keyed by (customer_id, snapshot_date).
CUSTOMER_SNAPSHOT = ddl(
    "snapshot_date date, customer_id string, total_calls bigint, total_call_mins double, "
    "avg_call_duration double, total_charges double, dropped_calls bigint, "
    "missed_calls bigint, international_calls bigint, peak_hour_calls bigint, "
    "avg_revenue_per_min double, total_events bigint, network_drops bigint, "
    "tower_outages bigint, critical_events bigint, avg_signal_strength double, "
    "avg_data_speed double, towers_used bigint, drop_rate_pct double, "
    "missed_rate_pct double, avg_charge_per_call double, churn_risk_score double, "
    "churn_risk_label string, is_high_value int, network_health_score double, "
    "pipeline_updated_at timestamp")

RUN_LOG = ddl("pipeline string, run_date date, is_processed int, logged_at timestamp")
