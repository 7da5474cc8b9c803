"""Guards that stop a job before it writes anything."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataCheckError(ValueError):
    """Raised when input data fails a check that must hold before a write."""


def require_non_empty(df: DataFrame, label: str) -> None:
    """Fail when ``df`` has no row. Reads at most one row."""
    if df.isEmpty():
        raise DataCheckError(f"{label}: no rows")


def require_all_non_empty(frames: Sequence[tuple[DataFrame, str]]) -> None:
    """Fail when any of the labelled frames has no row, naming the first such label.

    All frames are probed in one job: each contributes at most one row, tagged
    with its position, to a union that is collected.
    """
    probes = [df.select(F.lit(i).alias("_frame")).limit(1) for i, (df, _) in enumerate(frames)]
    union = probes[0]
    for probe in probes[1:]:
        union = union.unionByName(probe)
    seen = {row["_frame"] for row in union.collect()}
    for i, (_, label) in enumerate(frames):
        if i not in seen:
            raise DataCheckError(f"{label}: no rows")


def reject_bad_keys(df: DataFrame, keys: Sequence[str], label: str = "source") -> None:
    """Fail when a key column is null or a key occurs twice.

    One aggregation job: null keys are counted with a filter, repeated keys by
    grouping on the key (partially aggregated before the shuffle).
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    if not df.where(any_null).isEmpty():
        raise DataCheckError(f"{label}: null key in {keys}")
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1)
    if not repeated.isEmpty():
        raise DataCheckError(f"{label}: repeated key in {keys}")
