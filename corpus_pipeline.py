"""From raw documents to training shards: five stages over the whole corpus.

Each stage takes ``(spark, docs, data folder)`` and returns a DataFrame with the
columns of ``documents``; the last adds the shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, language, mixing, sharding, simhash
from strata.llm.columns import finished
from strata.session import discard, work_path
from strata.tables import read_table

SHARDS = 40


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents whose language is clear."""
    found = language.identify(docs, language.fit_text_model(docs), F.col("text"), F.col("lang"), F.col("source"))
    return found.where("language_id.accepted").drop("language_id")


def keep_distinct(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return decontaminate.remove_leaks(docs, read_table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out or repeat documents so that the sources reach their target shares."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_distinct),
    ("benchmark", remove_benchmark),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``.

    Each stage's result is written before the next reads it. What a stage
    staged on the way, and the result it read, are deleted once its own is written.
    """
    docs, before = read_table(spark, source_dir, "documents"), None
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        docs = finished(lambda: stage(spark, docs, source_dir), path)
        if before:
            discard(spark, before)
        before = path
    return docs
