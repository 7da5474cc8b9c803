"""Marketplace reports and video factors: against SQL statements, and rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from strata.plans import market, market_sql, video, video_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (market.order_lines_located, market_sql.ORDER_LINES_LOCATED_SQL),
    (market.freight_lanes, market_sql.FREIGHT_LANES_SQL),
    (market.seller_delivery_performance, market_sql.SELLER_DELIVERY_PERFORMANCE_SQL),
    (market.buyer_cohort_retention, market_sql.BUYER_COHORT_RETENTION_SQL),
    (video.video_popularity_factors, video_sql.VIDEO_POPULARITY_FACTORS_SQL),
])
def test_matches_sql(spark, sf, duck, job, sql):
    assert_same_rows(job(spark, sf), duck.execute(sql), tol=1e-8)


JANUARY, MARCH = dt.date(2024, 1, 1), dt.date(2024, 3, 1)


def test_lanes_hold_all_lines_and_count_an_order_once(spark):
    bought, came = (dt.datetime(2024, 1, d, 12, tzinfo=dt.timezone.utc) for d in (1, 4))
    rows = [("o1", "SP", "RJ", "10.00", "2.00", 100.0, bought, came), ("o1", "SP", "RJ", "30.00", "4.00", 300.0, bought, came),
            ("o2", "SP", "RJ", "0.00", "1.00", None, bought, None), ("o2", None, "RJ", "0.00", "5.00", None, bought, None)]
    located = spark.createDataFrame(rows, "order_id string, seller_state string, customer_state string, p string, f string, distance_km double, "
                                          "order_purchase_timestamp timestamp, order_delivered_customer_date timestamp")
    located = located.selectExpr("*", "cast(p as decimal(10,2)) as price", "cast(f as decimal(10,2)) as freight_value")
    got = {r["seller_state"]: tuple(map(lambda v: float(v) if v is not None else None, tuple(r)[2:])) for r in market.lane_rows(located).collect()}
    assert got == {"SP": (3, 2, 7, 40, 0.175, 200, 3), None: (1, 1, 5, 0, None, None, None)}


def test_places_are_means_of_distinct_points_and_lines_stay(spark):
    points = [("01000", 10.0, 20.0)] * 3 + [("01000", 12.0, 22.0), ("1000", 80.0, 80.0), ("02000", 11.0, 21.0)]
    geolocation = spark.createDataFrame(points, "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double")
    sellers = spark.createDataFrame([("s1", " Rio ", "RJ", "01000"), ("s1", " Rio ", "RJ", "01000")], "seller_id string, seller_city string, seller_state string, seller_zip_code_prefix string")
    buyers = spark.createDataFrame([("c1", "02000"), ("c2", "99999")], "customer_id string, customer_zip_code_prefix string")
    lines = spark.createDataFrame([("c1", "s1", 1), ("c1", "s1", 2), ("c2", "s1", 1), ("c1", "gone", 1), ("c1", None, None)], "customer_id string, seller_id string, order_item_id int")
    got = market.locate_lines(lines, sellers, buyers, geolocation).select("customer_id", "seller_id", "seller_city", "seller_lat", "distance_km").collect()
    assert sorted(map(tuple, got)) == [("c1", "gone", None, None, None), ("c1", "s1", "rio", 11.0, 0.0), ("c1", "s1", "rio", 11.0, 0.0), ("c2", "s1", "rio", 11.0, None)]
    quarter = spark.range(1).select(market.great_circle_km(*map(F.lit, (0.0, 0.0, 0.0, 90.0)))).first()[0]
    assert abs(quarter - 6371 * math.pi / 2) < 1e-6


def test_orders_of_several_lines_and_sellers_count_once_for_each(spark):
    rows = [("s1", "o1", 1, "delivered", JANUARY, 1), ("s1", "o1", 2, "delivered", JANUARY, 1), ("s2", "o1", 3, "delivered", JANUARY, 1), ("s1", "o2", 1, "delivered", JANUARY, None),
            ("s1", "o3", 1, "delivered", JANUARY, 0), ("s1", "o4", 1, "shipped", JANUARY, None), ("s1", "o5", 1, "delivered", None, 0), (None, "o6", None, "delivered", JANUARY, 0)]
    silver = spark.createDataFrame(rows, "seller_id string, order_id string, order_item_id int, order_status string, order_month date, is_late int")
    sellers = spark.createDataFrame([("s1", " RIO", "RJ", "1")], "seller_id string, seller_city string, seller_state string, seller_zip_code_prefix string")
    assert {tuple(r) for r in market.seller_rows(silver, sellers).collect()} == {("s1", JANUARY, "rio", "RJ", 3, 1, 0.3333), ("s2", JANUARY, None, None, 1, 1, 1.0)}


def test_each_person_belongs_to_the_month_of_the_first_order(spark):
    rows = [("A", "o1", JANUARY, "5.00"), ("A", "o1", JANUARY, "6.00"), ("A", "o2", MARCH, "7.00"), ("B", "o3", JANUARY, None), ("C", "o4", MARCH, "1.00"), (None, "o5", MARCH, "9.00"), ("D", "o6", None, "9.00")]
    silver = spark.createDataFrame(rows, "customer_unique_id string, order_id string, order_month date, total string").selectExpr("*", "cast(total as decimal(11,2)) as item_total")
    got = {tuple(r)[:5] + (float(r["revenue"]), r["retention"]) for r in market.cohort_rows(silver).collect()}
    assert got == {(JANUARY, 0, 2, 2, 2, 11.0, 1.0), (JANUARY, 2, 2, 1, 1, 7.0, 0.5), (MARCH, 0, 1, 1, 1, 1.0, 1.0)}


def test_videos_count_once_for_each_region_and_level(spark):
    rows = [("us", "a", 10, "Music", "2024-01-01T23:30:00.000Z", "[none]"), ("us", "a", 30, "Music", "2024-01-01T23:30:00.000Z", "[none]"), ("gb", "a", 50, "Music", "2024-01-01T23:30:00.000Z", '"x"|"y"'),
            ("us", "b", 70, None, "no time", '"x"'), ("us", "c", None, "Music", "no time", "x")]
    joined = spark.createDataFrame(rows, "region string, video_id string, views long, snippet_title string, publish_time string, tags string").withColumns(
        {"comments_disabled": F.lit("False"), "ratings_disabled": F.lit("True")})
    got = {(r["factor"], r["level"]): tuple(r)[2:] for r in video.factor_rows(joined).collect()}
    assert got[("category", "Music")] == (2, 40.0, 0.8) and got[("category", None)] == (1, 70.0, 1.4) and got[("publish_hour", "23")] == (2, 40.0, 0.8)
    assert got[("publish_weekday", "1")][0] == 2 and {level for f, level in got if f == "tag_count"} == {"0", "1", "2"} and got[("comments_disabled", "False")] == (3, 50.0, 1.0)
