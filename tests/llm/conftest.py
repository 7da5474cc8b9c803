"""The shared session and a folder that can hold the tests' own tables."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from tests.conftest import data_dir, spark

__all__ = ["spark"]

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def small():
    """The smallest data folder."""
    return data_dir("sf0.001")


@pytest.fixture
def folder(spark: SparkSession, tmp_path):
    """Writes tables given as (name, rows, schema) and returns their folder."""
    def write(*tables) -> str:
        for name, rows, schema in tables:
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def documents(texts: list[str | None]) -> tuple:
    """A table of documents with ids from 0."""
    return "documents", [(i, t, "en", "site", None if t is None else len(t)) for i, t in enumerate(texts)], DOCUMENTS
