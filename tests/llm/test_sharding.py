"""Sharding: near-equal bytes, whatever is skewed, and slots without gaps."""

import os
import zlib
from collections import defaultdict
from urllib.parse import urlparse

from pyspark.sql import functions as F

from strata.llm import queries, sharding
from strata.llm.columns import finished, staged
from strata.session import work_path
from tests.llm.conftest import DOCUMENTS


def test_shards_hold_near_equal_bytes(spark, folder, small):
    # A third of the rows are one text from one source, all with the same length.
    docs = [(i, "same text" if i % 3 else "x" * (i % 150), ["en", None][i % 2], "hot" if i % 3 else f"s{i % 17}", 1) for i in range(8000)]
    rows = queries.document_shards(spark, folder(("documents", docs, DOCUMENTS))).collect()
    size = defaultdict(int)
    slots = defaultdict(list)
    for r in rows:
        text = docs[r["doc_id"]][1]
        assert r["size"] == len(text) + 16 and r["text_crc32"] == zlib.crc32(text.encode())
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert sorted(size) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(size.values()) / 40
    assert max(size.values()) - min(size.values()) < 0.1 * mean
    assert queries.document_shards(spark, small).count() == spark.read.parquet(f"{small}/documents.parquet").count()


def test_target_bytes_and_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None, 9)] * 5 + [(1, "é" * 100, "fr", "a", 9)] * 40, "doc_id long, text string, lang string, source string, shard int")
    found = sharding.assign_shards(docs, target_bytes=2000).collect()
    assert len(found) == 45 and {r["shard"] for r in found} <= set(range(5))
    assert sharding.assign_shards(docs.limit(0), 40).count() == 0


def test_names_that_start_alike_are_told_apart(spark):
    docs = spark.createDataFrame([(None, "t", None, f"crawl-{i % 2}") for i in range(200)], "doc_id long, text string, lang string, source string")
    found = {(r["source"], r["shard"]) for r in sharding.assign_shards(docs, 2).collect()}
    assert found == {("crawl-0", 0), ("crawl-1", 1)} or found == {("crawl-0", 1), ("crawl-1", 0)}


def test_plan_grows_with_depth_not_with_shards(spark):
    docs = spark.range(30_000).selectExpr("id as doc_id", "repeat('x', cast(id % 90 as int)) as text", "'en' as lang", "concat('s', id % 7) as source")
    found = sharding.assign_shards(docs, 1000)
    size = [r["size"] for r in found.groupBy("shard").agg(F.sum(sharding.document_size(F.col("text"))).alias("size")).collect()]
    mean = sum(size) / 1000
    assert len(size) == 1000 and max(size) < 1.5 * mean and min(size) > 0.5 * mean
    assert len(found._jdf.queryExecution().optimizedPlan().toString()) < 100_000


def test_staged_tables_go_once_the_result_is_written(spark):
    left = []

    def build():
        table = staged(spark.range(5), "numbers")
        left.extend(table.inputFiles())
        return table.where("id > 2")

    found = finished(build, work_path(spark, "result"))
    assert found.count() == 2 and left and not any(os.path.exists(urlparse(f).path) for f in left)
