"""The churn-risk forecast: its statement in SQL, its error, and what it may learn from."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from strata.plans.telecom_forecast import FORECAST_DAY, churn_risk_forecast, forecast_churn_risk
from strata.plans.telecom_sql import CHURN_RISK_FORECAST_SQL
from tests.compare import assert_same_rows

SNAPSHOT = "customer_id string, snapshot_date date, churn_risk_score double"


def test_matches_reference_and_beats_the_common_mean(spark, sf, duck):
    found = churn_risk_forecast(spark, sf)
    assert_same_rows(found, duck.execute(CHURN_RISK_FORECAST_SQL))
    before = "avg(churn_risk_score) FROM backfill WHERE snapshot_date <= DATE '2024-04-22'"
    common = duck.execute(CHURN_RISK_FORECAST_SQL.partition("customers AS (")[0].rstrip().rstrip(",") + f" SELECT {before}").fetchone()[0]
    known = [r for r in found.collect() if r["actual_score"] is not None]
    error = sum((r["predicted_score"] - r["actual_score"]) ** 2 for r in known)
    assert error <= 0.9 * sum((common - r["actual_score"]) ** 2 for r in known)


def snapshots(spark, scores: dict[str, list[float]], start: dt.date):
    rows = [(c, start + dt.timedelta(days=i), s) for c, own in scores.items() for i, s in enumerate(own)]
    return spark.createDataFrame(rows, SNAPSHOT)


def test_later_snapshots_change_no_forecast(spark):
    past = snapshots(spark, {"a": [9.0, 11.0, 10.0], "b": [1.0, 0.0], "c": [5.0]}, FORECAST_DAY - dt.timedelta(days=2))
    past = past.where(F.col("snapshot_date") <= F.lit(FORECAST_DAY))
    later = snapshots(spark, {"a": [50.0, 52.0], "d": [7.0]}, FORECAST_DAY + dt.timedelta(days=6))
    alone = {r[0]: r[1:] for r in forecast_churn_risk(past).collect()}
    both = {r[0]: r[1:] for r in forecast_churn_risk(past.union(later)).collect()}
    assert alone.keys() == both.keys() == {"a", "b", "c"}
    assert all(alone[c][0] == pytest.approx(both[c][0]) for c in alone)
    assert both["a"][1] == 51.0 and alone["a"][1] is None
    assert alone["b"][0] < alone["c"][0] < alone["a"][0]


@pytest.mark.parametrize("scores, expected", [({}, {}), ({"a": [4.0]}, {"a": 4.0}), ({"a": [4.0], "b": [2.0]}, {"a": 3.0, "b": 3.0}),
                                              ({"a": [3.0, 3.0], "b": [3.0]}, {"a": 3.0, "b": 3.0}), ({"a": [4.0, 4.0], "b": [2.0, 2.0]}, {"a": 4.0, "b": 2.0})])
def test_small_histories_have_finite_forecasts(spark, scores, expected):
    found = {r[0]: r[1] for r in forecast_churn_risk(snapshots(spark, scores, FORECAST_DAY - dt.timedelta(days=1))).collect()}
    assert all(map(math.isfinite, found.values())) and found == pytest.approx(expected)
