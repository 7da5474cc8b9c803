"""Reports on network trouble: against reference SQL, and cases worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import groupby

import pytest

from strata.operators.frequent import most_frequent
from strata.operators.timeline import latest_before, session_starts
from strata.plans import telecom_history as history
from strata.plans import telecom_network as network
from strata.plans import telecom_network_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (network.tower_incidents, sql.TOWER_INCIDENTS_SQL),
    (network.call_last_network_event, sql.CALL_LAST_NETWORK_EVENT_SQL),
    (network.customer_outage_time, sql.CUSTOMER_OUTAGE_TIME_SQL),
    (network.hourly_call_traffic, sql.HOURLY_CALL_TRAFFIC_SQL),
    (network.unusual_tower_days, sql.UNUSUAL_TOWER_DAYS_SQL),
    (history.risk_band_history, sql.RISK_BAND_HISTORY_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf, duck, job, reference):
    assert_same_rows(job(spark, sf), duck.execute(reference))


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-03-{text}").replace(tzinfo=dt.timezone.utc)


def clock(t: dt.datetime | None) -> str | None:
    return None if t is None else t.astimezone(dt.timezone.utc).strftime("%d %H:%M:%S")


def test_sessions_cross_midnight_and_end_at_the_gap(spark):
    times = ["01 22:00:00", "01 23:30:00", "01 23:30:00", "02 00:29:59", "02 01:29:58", "02 02:29:58", "05 00:00:00"]
    rows = spark.createDataFrame([("T", at(t)) for t in times] + [("U", at("02 00:00:00"))], "tower string, time timestamp")
    got = sorted((r["tower"], clock(r["time"]), clock(r["session_start"])) for r in session_starts(rows, "tower", "time", 3600).collect())
    assert [s for tower, _, s in got if tower == "T"] == ["01 22:00:00"] + ["01 23:30:00"] * 4 + ["02 02:29:58", "05 00:00:00"]


def test_latest_event_of_the_same_second_counts_and_days_may_lie_between(spark):
    events = spark.createDataFrame([("A", at("01 10:00:00"), "e2"), ("A", at("01 10:00:00"), "e1"), ("A", at("03 10:00:00"), "e3"), (None, at("01 00:00:00"), "e4")],
                                   "who string, seen timestamp, id string")
    rows = spark.createDataFrame([(1, "A", at("01 09:59:59")), (2, "A", at("01 10:00:00")), (3, "A", at("02 00:00:00")), (4, "A", at("09 00:00:00")),
                                  (5, "B", at("09 00:00:00")), (6, None, at("09 00:00:00")), (7, "A", None), (4, "A", at("09 00:00:00"))], "n int, who string, time timestamp")
    got = latest_before(rows, events, "who", "time", "seen", ["id"]).select("n", "latest.id").collect()
    assert sorted(map(tuple, got)) == [(1, None), (2, "e1"), (3, "e1"), (4, "e3"), (4, "e3"), (5, None), (6, None), (7, None)]


EVENT = "customer_id string, timestamp timestamp, duration_secs int, event_type string, is_outage int"


def test_overlapping_trouble_counts_once(spark):
    rows = [("A", at("01 23:59:00"), 120, "tower_outage", 1), ("A", at("01 23:59:30"), 300, "poor_signal", 0), ("A", at("01 23:59:30"), 10, "poor_signal", 0),
            ("A", at("01 10:00:00"), 60, "poor_signal", 0), ("A", at("01 10:01:00"), 60, "poor_signal", 0), ("B", at("01 10:00:00"), 60, "reconnect_success", 0),
            ("B", at("01 10:00:00"), 0, "tower_outage", 1)]
    got = {tuple(r) for r in network.customer_outage_rows(spark.createDataFrame(rows, EVENT)).collect()}
    assert got == {("A", dt.date(2024, 3, 1), 60, 180), ("A", dt.date(2024, 3, 2), 60, 270)}


def test_traffic_of_a_few_calls(spark):
    calls = spark.createDataFrame([(at("01 10:00:00"), "30.00"), (at("01 10:30:00"), "60.00"), (at("01 10:45:00"), "0.01"), (at("01 12:00:00"), "0.00")], "call_time timestamp, minutes string")
    rows = network.hourly_traffic_rows(calls.selectExpr("call_time", "cast(minutes as decimal(10,2)) as call_duration_mins")).orderBy("hour").collect()
    assert [(clock(r["hour"]), float(r["call_seconds"]), r["peak_calls"], r["is_busy_hour"]) for r in rows] == [("01 10:00:00", 3600.6, 2, 1), ("01 11:00:00", 1800.0, 1, 0)]


def test_most_frequent_values_keep_their_error_bound(spark):
    values = [f"n{i}" for i in range(40_000)] + [f"n{i}" for i in range(30) for _ in range(100 + i)] + [None] * 500
    true = Counter(v for v in values if v is not None)
    got = {r["v"]: r["count"] for r in most_frequent(spark.createDataFrame([(v,) for v in values], "v string"), "v", 50, 0.001).collect()}
    assert len(got) == 50 and all(true[v] == n for v, n in got.items())
    assert max(n for v, n in true.items() if v not in got) <= min(got.values()) + 0.001 * sum(true.values())
    assert {f"n{i}" for i in range(30)} <= set(got)
    few = spark.createDataFrame([("a",), ("a",), ("b",)], "v string")
    assert {tuple(r) for r in most_frequent(few, "v", 50, 0.001).collect()} == {("a", 2), ("b", 1)}


def test_listed_destinations_are_the_most_called(spark, sf):
    got = network.most_called_destinations(spark, sf).collect()
    calls = Counter(r[0] for r in network.silver.cdr_silver_build(spark, sf).select("destination").collect())
    allowed = 0.0005 * sum(calls.values())
    assert len({r["destination"] for r in got}) == len(got) == min(100, len(calls))
    assert all(abs(calls[r["destination"]] - r["calls"]) <= allowed for r in got)
    listed = {r["destination"] for r in got}
    assert max(n for d, n in calls.items() if d not in listed) - min(calls[d] for d in listed) <= allowed


def test_history_does_not_depend_on_how_the_days_come(spark, tmp_path):
    bands = {"A": "llhhhl", "B": "h  h m", "C": "     l"}
    rows = [(who, dt.date(2024, 3, i + 1), band) for who, line in bands.items() for i, band in enumerate(line) if band != " "]
    expected = set()
    for who in bands:
        runs = [(band, [d for _, d, _ in g]) for band, g in groupby([r for r in rows if r[0] == who], key=lambda r: r[2])]
        ends = [days[0] for _, days in runs[1:]] + [None]
        expected |= {(who, band, days[0], end, int(end is None), len(days)) for (band, days), end in zip(runs, ends)}

    def put(path: str, some: list) -> set:
        history.apply_snapshots(spark, spark.createDataFrame(some, "customer_id string, snapshot_date date, churn_risk_label string"), f"{tmp_path}/{path}")
        return {tuple(r) for r in history.read_history(spark, f"{tmp_path}/{path}").collect()}

    assert put("once", rows) == expected
    wrong = [(who, day, "x") for who, day, _ in rows[1:4]]
    for part in (rows[4:], wrong, rows[:3], rows[2:5], rows[:2]):
        got = put("steps", part)
    assert got == expected
