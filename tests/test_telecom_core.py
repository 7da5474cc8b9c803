"""Silver and gold telecom jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.guards import DataCheckError, require_all_non_empty
from strata.plans import telecom_gold, telecom_silver, telecom_sql
from tests.compare import assert_same_rows, schema_of


def test_cdr_silver_matches_reference(spark, sf, duck):
    got = telecom_silver.cdr_silver_build(spark, sf)
    assert_same_rows(got, duck.execute(telecom_sql.CDR_SILVER_SQL))


def test_cdr_quarantine_matches_reference(spark, sf, duck):
    got = telecom_silver.cdr_quarantine(spark, sf)
    assert_same_rows(got, duck.execute(telecom_sql.CDR_QUARANTINE_SQL))


def test_events_silver_matches_reference(spark, sf, duck):
    got = telecom_silver.events_silver_build(spark, sf)
    assert_same_rows(got, duck.execute(telecom_sql.EVENTS_SILVER_SQL))


def test_events_quarantine_matches_reference(spark, sf, duck):
    got = telecom_silver.events_quarantine(spark, sf)
    assert_same_rows(got, duck.execute(telecom_sql.EVENTS_QUARANTINE_SQL))


def test_valid_plus_quarantined_equals_input(spark, sf):
    landed = telecom_silver.load_cdr_landed(spark, sf)
    annotated = telecom_silver.annotate_cdr(landed)
    valid = annotated.where(F.size("reasons") == 0).count()
    bad = telecom_silver.cdr_quarantine_rows(landed).count()
    assert valid + bad == landed.count()


def test_snapshot_matches_reference(spark, sf, duck):
    got = telecom_gold.customer_churn_snapshot(spark, sf)
    assert schema_of(got) == [(f.name, f.dataType) for f in telecom_gold.schemas.CUSTOMER_SNAPSHOT]
    assert_same_rows(got, duck.execute(telecom_sql.CUSTOMER_SNAPSHOT_SQL))


def test_snapshot_fails_for_a_day_without_rows(spark, sf):
    with pytest.raises(DataCheckError):
        telecom_gold.customer_churn_snapshot(spark, sf, day=dt.date(2023, 1, 1))


def test_guard_names_the_empty_frame(spark):
    full = spark.range(3)
    empty = spark.range(0)
    require_all_non_empty([(full, "calls"), (full, "events")])
    with pytest.raises(DataCheckError, match="events: no rows"):
        require_all_non_empty([(full, "calls"), (empty, "events")])


def _reason_arrays(rows) -> int:
    return rows._jdf.queryExecution().optimizedPlan().toString().count("missing_id")


def test_valid_calls_are_found_without_listing_reasons(spark, sf):
    assert _reason_arrays(telecom_silver.cdr_silver_rows(telecom_silver.load_cdr_landed(spark, sf))) == 0


def test_valid_events_are_found_without_listing_reasons(spark, sf):
    assert _reason_arrays(telecom_silver.event_silver_rows(telecom_silver.load_events_landed(spark, sf))) == 0
