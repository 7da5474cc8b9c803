"""Tables that last between runs: daily loads, upserts, and runs with nothing to do."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.numeric import approx_distinct, lenient_bigint, parse_plain_decimal, strict_bigint
from strata.operators.guards import DataCheckError
from strata.operators.upsert import upsert_partitioned, upsert_table
from strata.plans import  telecom_silver
from strata.sources.files import read_csv_inferred

MARCH = [dt.date(2024, 3, d) for d in (1, 2, 3)]
AT = dt.datetime(2024, 3, 5, 6)


def call(i: str, day: dt.date, customer: str = "CUST000001") -> str:
    return f'"{i}","{customer}","{day}","{day} 10:00:00","2.00","local","100","1.00","completed",0'


def event(i: str, day: dt.date) -> dict:
    return {"event_id": i, "customer_id": "CUST000001", "tower_id": "TWR0001", "timestamp": f"{day} 10:00:00", "event_date": str(day),
            "event_type": "tower_outage", "signal_strength": -80, "data_speed_mbps": 12.5, "resolution": None, "duration_secs": 30, "severity": "low"}


def land(folder, feed: str, file_day: dt.date, *rows) -> None:
    (folder / feed).mkdir(exist_ok=True)
    if feed == "cdr":
        text = "\n".join([",".join(schemas.CDR_LANDED.fieldNames()), *rows]) + "\n"
        (folder / feed / f"cdr_{file_day:%Y%m%d}_001.csv").write_text(text)
    else:
        (folder / feed / f"events_{file_day:%Y%m%d}_001.json").write_text(json.dumps(rows))


def test_numbers_with_a_line_break_are_malformed(spark):
    rows = spark.createDataFrame([("5",), ("5\n",), ("-1.50",), ("1.5\n",), ("\n5",)], "v string")
    got = [tuple(r) for r in rows.select(parse_plain_decimal("v", 10, 2).cast("string"), strict_bigint("v"), lenient_bigint("v")).collect()]
    assert got == [("5.00", 5, 5), (None, None, None), ("-1.50", None, -1), (None, None, None), (None, None, None)]


def test_clean_input_has_an_empty_quarantine(spark, sf, tmp_path):
    for table, job, good in (("call_records", telecom_silver.cdr_quarantine, telecom_silver.annotate_cdr),
                             ("network_events", telecom_silver.events_quarantine, telecom_silver.annotate_events)):
        rows = spark.read.parquet(f"{sf}/{table}.parquet")
        good(rows).where(F.size("reasons") == 0).select(*rows.columns).limit(50).write.parquet(f"{tmp_path}/{table}.parquet")
        assert job(spark, str(tmp_path)).count() == 0


def test_upsert_laws(spark, tmp_path):
    schema, target = schemas.ddl("id string, day date, value int"), f"{tmp_path}/table"
    a, b, _ = MARCH

    def put(*rows) -> set:
        upsert_partitioned(spark, spark.createDataFrame(list(rows), schema), target, schema, ["id", "day"], ["day"])
        return {tuple(r) for r in spark.read.schema(schema).parquet(target).select("id", "day", "value").collect()}

    first = put(("x", a, 1), ("y", a, 2), ("x", b, 3))  # a missing target is made
    assert first == {("x", a, 1), ("y", a, 2), ("x", b, 3)}
    changed = put(("x", a, 9), ("z", a, 4))
    assert changed == {("x", a, 9), ("y", a, 2), ("z", a, 4), ("x", b, 3)}
    assert put(("x", a, 9), ("z", a, 4)) == changed
    assert put() == changed
    for bad in ([(None, a, 1)], [("x", a, 1), ("x", a, 2)]):
        with pytest.raises(DataCheckError):
            put(*bad)
    assert put() == changed


def test_upsert_into_a_catalog_table(spark, tmp_path):
    schema, (a, b, c) = schemas.ddl("id string, day date, value int"), MARCH

    def put(folder: str, *rows) -> set:
        upsert_table(spark, spark.createDataFrame(list(rows), schema), "upserted", f"{tmp_path}/{folder}", schema, ["id", "day"], ["day"])
        return {tuple(r) for r in spark.table("upserted").select("id", "day", "value").collect()} if spark.catalog.tableExists("upserted") else set()

    spark.sql("DROP TABLE IF EXISTS upserted")
    assert put("one") == set()
    assert put("one", ("x", a, 1), ("x", b, 2)) == {("x", a, 1), ("x", b, 2)}
    # The table stays where it is, and a new day can be seen at once.
    assert put("two", ("x", b, 3), ("x", c, 4)) == {("x", a, 1), ("x", b, 3), ("x", c, 4)}
    assert not (tmp_path / "two").exists()


def test_doubled_quotes_are_read_as_one(spark, tmp_path):
    (tmp_path / "t.csv").write_text('name,n\n"a ""b"" c",1\n" padded ",2\n')
    assert [tuple(r) for r in read_csv_inferred(spark, f"{tmp_path}/t.csv").orderBy("n").collect()] == [('a "b" c', 1), (" padded ", 2)]


def test_distinct_estimate_does_not_depend_on_order_or_partitions(spark):
    values = spark.range(5000).select(F.sha2(F.col("id").cast("string"), 256).alias("v"))
    inputs = values.coalesce(1), values.repartition(8), values.orderBy("v").coalesce(1), values.orderBy(F.desc("v")).coalesce(3)
    found = {df.agg(approx_distinct("v")).first()[0] for df in inputs}
    assert len(found) == 1 and abs(found.pop() - 5000) < 250
