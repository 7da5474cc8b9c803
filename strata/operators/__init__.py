"""Reusable DataFrame steps."""

from strata.operators.dedup import keep_first
from strata.operators.guards import (
    DataCheckError, reject_bad_keys, require_all_non_empty, require_non_empty,
)
from strata.operators.upsert import overwrite_partitions, upsert_partitioned

__all__ = [
    "DataCheckError", "keep_first", "overwrite_partitions", "reject_bad_keys",
    "require_all_non_empty", "require_non_empty", "upsert_partitioned",
]
