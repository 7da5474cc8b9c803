"""Deterministic deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row whose ``order_by`` columns are smallest.

    Remaining columns break ties, so the kept row never depends on partitioning
    or arrival order. This is an aggregate with a map-side partial step, which
    collapses copies before the shuffle; a hot key therefore costs one row per
    map task rather than all of its rows in one task.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    first = F.min(F.struct(*[F.col(c) for c in order_by + rest])).alias("_first")
    return (df.groupBy(*keys).agg(first)
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order_by + rest])
            .select(*df.columns))
