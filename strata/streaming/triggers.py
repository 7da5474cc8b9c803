"""Running a stream over the files that have arrived."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_available(spark: SparkSession, writer: DataStreamWriter, path: str | None = None, settings: Mapping[str, str] | None = None) -> StreamingQuery:
    """Process everything that has arrived since the last run, and stop. ``settings`` of the session hold for this run only.

    Spark looks up the files of a batch in a job with one task for each file, up to a limit. Starting a task takes
    far longer than looking up a file, and feeds bring many small files, so here each task takes its share of them.
    """
    listing = str(min(int(spark.conf.get(LISTING_TASKS)), 4 * spark.sparkContext.defaultParallelism))
    settings = {LISTING_TASKS: listing, **(settings or {})}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = writer.trigger(availableNow=True).start(path)
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return query
