"""Keyed upsert and partition rewrites for Parquet tables.

Plain Parquet has no MERGE or UPDATE, so a change is applied by rewriting only
the partitions it touches: the new content of those partitions is staged in a
fresh folder first (a job may not overwrite a path it is reading), then copied
over the target with dynamic partition overwrite, which leaves every other
partition untouched. The partition columns must be part of the key, and a
table has one writer at a time. The rewrite is not atomic across partitions;
rerunning the same change repairs an interrupted one, because the change is
idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.guards import reject_bad_keys
from strata.session import discard, work_path
from strata.sinks.parquet import register_table, table_location


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet dataset with at least a schema."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def unwatched(rows: DataFrame) -> DataFrame:
    """Write the rows without counting anything."""
    return rows


def _write_dynamic(df: DataFrame, path: str, partition_by: Sequence[str], watch: Callable[[DataFrame], DataFrame] = unwatched) -> None:
    # Rows of a partition meet in few files, and adaptive execution splits a large one.
    (watch(df.hint("rebalance", *partition_by)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def _partition_values(df: DataFrame, partition_by: Sequence[str]) -> list[tuple]:
    """The distinct partition values of ``df``: metadata, one row per partition."""
    return [tuple(r) for r in df.select(*partition_by).distinct().collect()]


def _partition_filter(values: list[tuple], partition_by: Sequence[str]):
    cond = F.lit(False)
    for vals in values:
        one = F.lit(True)
        for name, v in zip(partition_by, vals):
            one = one & (F.col(name).isNull() if v is None else (F.col(name) == F.lit(v)))
        cond = cond | one
    return cond


def overwrite_partitions(spark: SparkSession, target_path: str, schema: StructType,
                         partition_by: Sequence[str],
                         rebuild: Callable[[DataFrame], DataFrame],
                         touched: list[tuple] | None = None, watch: Callable[[DataFrame], DataFrame] = unwatched) -> int:
    """Replace the touched partitions of a table with ``rebuild(current rows)``.

    ``touched`` lists the partition values to rewrite; ``rebuild`` receives the
    current rows of those partitions and returns their new content. Returns the
    number of partitions rewritten.
    """
    if not touched:
        return 0
    current = read_partitioned(spark, target_path, schema).where(
        _partition_filter(touched, partition_by))
    staged_path = work_path(spark, "stage")
    _write_dynamic(rebuild(current).select(*schema.fieldNames()), staged_path, partition_by)
    staged = read_partitioned(spark, staged_path, schema)
    _write_dynamic(staged, target_path, partition_by, watch)
    discard(spark, staged_path)
    return len(touched)


def upsert_partitioned(spark: SparkSession, source: DataFrame, target_path: str,
                       schema: StructType, keys: Sequence[str],
                       partition_by: Sequence[str], check_keys: bool = True,
                       watch: Callable[[DataFrame], DataFrame] = unwatched) -> int:
    """Merge ``source`` into the table at ``target_path`` by ``keys``.

    Matched rows are replaced in all columns, new rows inserted and nothing is
    deleted. Only partitions holding a source row are rewritten; an empty source
    changes nothing and a missing target is created from the source. A null or
    repeated source key is rejected before the table is written. The source is
    computed once, into a staging folder that is deleted at the end. ``watch`` may
    observe the rows of the touched partitions as they are written. Returns the number of
    partitions written.
    """
    missing = [p for p in partition_by if p not in keys]
    if missing:
        raise ValueError(f"partition columns {missing} must be part of the key")
    source_path = work_path(spark, "upsert")
    source.select(*schema.fieldNames()).write.parquet(source_path)
    source = spark.read.schema(schema).parquet(source_path)

    def merge(current: DataFrame) -> DataFrame:
        kept = current.join(source.select(*keys), list(keys), "left_anti")
        return kept.unionByName(source)

    try:
        if check_keys:
            reject_bad_keys(source, keys)
        touched = _partition_values(source, partition_by)
        if not touched or table_exists(spark, target_path):
            return overwrite_partitions(spark, target_path, schema, partition_by, merge, touched, watch)
        _write_dynamic(source, target_path, partition_by, watch)
        return len(touched)
    finally:
        discard(spark, source_path)


def upsert_table(spark: SparkSession, source: DataFrame, name: str, path: str,
                 schema: StructType, keys: Sequence[str], partition_by: Sequence[str]) -> int:
    """Merge ``source`` into the catalog table ``name`` as ``upsert_partitioned`` does.

    A table that exists keeps its location; else one is defined over ``path`` once it
    holds rows. Returns the number of partitions written.
    """
    location = table_location(spark, name)
    written = upsert_partitioned(spark, source, location or path, schema, keys, partition_by)
    if location:
        spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)
    elif written:
        register_table(spark, name, path)
    return written
