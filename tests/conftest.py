"""Shared fixtures: one local Spark session and DuckDB views of the test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` data sets is taken
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import pathlib

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("call_records", "network_events", "run_log", "trending_videos",
          "video_categories", "category_translation", "shop_orders", "shop_order_items",
          "shop_payments", "shop_reviews", "shop_products", "shop_buyers", "shop_sellers", "shop_geolocation")


def data_dir(scale: str = "sf0.01") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return str(pathlib.Path(root) / scale)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("strata-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    yield con
    con.close()
