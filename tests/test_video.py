"""Trending-video jobs against their reference SQL, plus reader edge cases."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.operators.guards import DataCheckError
from strata.plans import video, video_sql
from tests.compare import assert_same_rows

CASES = [
    (video.video_analytics, video_sql.VIDEO_ANALYTICS_SQL),
    (video.video_category_join_plain, video_sql.VIDEO_CATEGORY_JOIN_PLAIN_SQL),
    (video.video_quality_rules, video_sql.VIDEO_QUALITY_RULES_SQL),
    (video.video_popularity, video_sql.VIDEO_POPULARITY_SQL),
    (video.video_stats_register, video_sql.VIDEO_STATS_REGISTER_SQL),
    (video.video_top_by_region_day, video_sql.VIDEO_TOP_BY_REGION_DAY_SQL),
    (video.video_latest_counts, video_sql.VIDEO_LATEST_COUNTS_SQL),
    (video.video_trending_days, video_sql.VIDEO_TRENDING_DAYS_SQL),
    (video.video_listing_survival, video_sql.VIDEO_LISTING_SURVIVAL_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, sf, duck, job, reference):
    assert_same_rows(job(spark, sf), duck.execute(reference))


def test_analytics_rerun_overwrites(spark, sf, tmp_path):
    joined = video.analytics_rows(spark, sf)
    for _ in range(2):
        published = video.publish_analytics(spark, joined, f"{tmp_path}/analytics", f"{tmp_path}/quality")
        assert published.count() == joined.count()


def test_distinct_video_estimates(spark, sf):
    joined = video.analytics_rows(spark, sf)
    exact = joined.groupBy("region", "category_id").agg(F.countDistinct("video_id").alias("n"))
    got = video.distinct_videos_rows(joined).join(exact, ["region", "category_id"], "full")
    bad = got.where(F.col("n").isNull() | F.col("approx_videos").isNull()
                    | ((F.col("n") < 10) & (F.col("approx_videos") != F.col("n")))
                    | (F.abs(F.col("approx_videos") - F.col("n")) > 0.1 * F.col("n")))
    assert bad.count() == 0


def test_lenient_counters(spark):
    df = spark.createDataFrame(
        [("abc",), ("12.5",), ("1e3",), (" 7 ",), ("",), (None,), ("-4",), ("12.",)], "v string")
    from strata.functions.numeric import lenient_bigint
    got = [r[0] for r in df.select(lenient_bigint("v")).collect()]
    assert got == [None, 12, None, 7, None, None, -4, None]


def test_multiline_csv_keeps_text(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    folder = os.path.join(root, "region=gb")
    os.makedirs(folder)
    with open(os.path.join(folder, "GBvideos.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(",".join(video.STATS_CSV.fieldNames()) + "\n")
        fh.write('"v1","24.01.02","a, ""quoted""\nline ü","c","1","t","[none]"," 12 ","5.5",'
                 '"n/a","1e3","x","False","False","False","","gb"\n')
    row = video.read_statistics_csv(spark, root).first()
    assert row["title"] == 'a, "quoted"\nline ü'
    assert (row["views"], row["likes"], row["dislikes"], row["comment_count"]) == (12, 5, None, None)
    assert row["description"] == ""
    assert row["region"] == "gb"


def test_region_falls_back_to_row_then_empty(spark):
    df = spark.createDataFrame(
        [("raw/region=ca/CA.csv", None), ("raw/unsorted/IN.csv", "in"), ("raw/unsorted/X.csv", None)],
        "source_path string, region string")
    for c in video.STATS_CSV.fieldNames():
        if c != "region":
            df = df.withColumn(c, F.lit(None).cast("string"))
    got = [r["region"] for r in video.type_statistics(df).collect()]
    assert got == ["ca", "in", ""]


def test_bad_category_id_fails_before_write(spark):
    root = tempfile.mkdtemp(prefix="cats-")
    doc = {"kind": "k", "etag": "e", "items": [
        {"kind": "k", "etag": "e1", "id": "1", "snippet": {"channelId": "c", "title": "A",
                                                         "assignable": True}},
        {"kind": "k", "etag": "e2", "id": "x2", "snippet": {"channelId": "c", "title": "B",
                                                          "assignable": True}}]}
    with open(os.path.join(root, "GB_category_id.json"), "w", encoding="utf-8") as fh:
        json.dump(doc, fh)
    out = os.path.join(root, "out")
    with pytest.raises(DataCheckError):
        video.video_categories_flatten(spark, root, out)
    assert not os.path.exists(out)


def test_empty_items_give_no_rows(spark):
    root = tempfile.mkdtemp(prefix="cats-")
    with open(os.path.join(root, "RU_category_id.json"), "w", encoding="utf-8") as fh:
        json.dump({"kind": "k", "etag": "e", "items": []}, fh)
    docs = spark.read.schema(video.CATEGORY_DOCUMENT).option("multiLine", True).json(root)
    assert video.flatten_categories(docs).count() == 0


def test_videos_still_listed_count_as_at_risk_only(spark):
    """Three of four videos drop out; the one that stays was listed for three days when the data ends."""
    days = {"a": ["24.01.03"], "b": ["24.01.03", "24.02.03"], "c": ["24.01.03", "24.04.03"], "d": ["24.03.03", "24.05.03", "24.05.03"], "e": ["bad"]}
    rows = spark.createDataFrame([("us", v, d) for v, some in days.items() for d in some], "region string, video_id string, trending_date string")
    got = [tuple(r) for r in video.listing_survival_rows(rows).orderBy("stay_days").collect()]
    assert [r[:4] for r in got] == [("us", 1, 4, 1), ("us", 2, 3, 1), ("us", 4, 1, 1)]
    assert [round(r[4], 9) for r in got] == [0.75, 0.5, 0.0]
