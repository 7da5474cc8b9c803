"""Telecom reports, run-log and gold jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import telecom_gold, telecom_reports as reports
from strata.plans import telecom_sql as sql


def _exact_distinct(df, keys, value):
    return df.groupBy(*keys).agg(F.countDistinct(value).alias("exact"))


@pytest.mark.parametrize("rows,keys,value,estimate", [
    (reports.tower_reach_rows, ["event_date", "tower_id"], "customer_id", "approx_customers"),
    (reports.customer_towers_rows, ["event_date", "customer_id"], "tower_id",
     "approx_towers_used"),
])
def test_distinct_estimates_within_error(spark, sf, rows, keys, value, estimate):
    _, events = telecom_gold.silver_inputs(spark, sf)
    got = rows(events).join(_exact_distinct(events, keys, value), keys, "full")
    bad = got.where(F.col(estimate).isNull() | F.col("exact").isNull()
                    | ((F.col("exact") < 10) & (F.col(estimate) != F.col("exact")))
                    | (F.abs(F.col(estimate) - F.col("exact")) > 0.1 * F.col("exact")))
    assert bad.count() == 0


def test_distinct_estimate_on_a_large_group(spark):
    # one group with 50,000 distinct values and every value repeated
    df = spark.range(100000).select((F.col("id") % 50000).alias("v"), F.lit(1).alias("g"))
    from strata.functions.numeric import approx_distinct
    est = df.groupBy("g").agg(approx_distinct("v").alias("e")).first()["e"]
    assert abs(est - 50000) <= 5000


def test_duration_quantiles_are_within_rank_error(spark, sf):
    cdr, _ = telecom_gold.silver_inputs(spark, sf)
    got = {(r["call_date"], r["call_type"]): r for r in
           reports.call_duration_quantile_rows(cdr).collect()}
    durations = {}
    for r in cdr.select("call_date", "call_type", "call_duration_mins").collect():
        durations.setdefault((r[0], r[1]), []).append(float(r[2]))
    assert set(got) == set(durations)
    for key, values in durations.items():
        values.sort()
        n = len(values)
        assert got[key]["calls"] == n
        for q, name in ((0.5, "p50_mins"), (0.9, "p90_mins"), (0.99, "p99_mins")):
            v = got[key][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (key, name, v)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (key, name)


def test_trend_of_made_up_snapshots(spark):
    snaps = spark.createDataFrame(
        [("C1", dt.date(2024, 3, 1), 7.5), ("C1", dt.date(2024, 3, 3), 15.3),
         ("C1", dt.date(2024, 3, 2), 7.1), ("C2", dt.date(2024, 3, 2), 0.0)],
        "customer_id string, snapshot_date date, churn_risk_score double")
    got = {(r.customer_id, r.snapshot_date): (r.previous_date, r.previous_score, r.score_change)
           for r in reports.churn_trend_rows(snaps).collect()}
    assert got == {("C1", dt.date(2024, 3, 1)): (None, None, None),
                   ("C1", dt.date(2024, 3, 2)): (dt.date(2024, 3, 1), 7.5, -0.4),
                   ("C1", dt.date(2024, 3, 3)): (dt.date(2024, 3, 2), 7.1, 8.2),
                   ("C2", dt.date(2024, 3, 2)): (None, None, None)}


def test_outage_impact_counts_each_hit_customer_once(spark):
    events = spark.createDataFrame(
        [(dt.date(2024, 3, 1), "T1", "C1", 1), (dt.date(2024, 3, 1), "T1", "C1", 1),
         (dt.date(2024, 3, 1), "T1", "C2", 1), (dt.date(2024, 3, 1), "T2", "C1", 1),
         (dt.date(2024, 3, 1), "T3", "C3", 0)],
        "event_date date, tower_id string, customer_id string, is_outage int")
    calls = spark.createDataFrame(
        [(dt.date(2024, 3, 1), "C1", 1), (dt.date(2024, 3, 1), "C1", 0),
         (dt.date(2024, 3, 2), "C2", 1)],
        "call_date date, customer_id string, is_dropped int")
    got = {r.tower_id: tuple(r)[2:] for r in reports.outage_call_impact_rows(calls, events).collect()}
    assert got == {"T1": (2, 1, 2, 1), "T2": (1, 1, 2, 1)}
