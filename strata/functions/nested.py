"""Flattening of nested structs into ``parent_child`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flattened_columns(schema: StructType, prefix: str = "", path: str = "") -> list[Column]:
    """Columns for every leaf of ``schema``; nested names are joined by ``_``."""
    out = []
    for field in schema.fields:
        name = f"{prefix}{field.name}"
        ref = f"{path}`{field.name}`"
        if isinstance(field.dataType, StructType):
            out.extend(flattened_columns(field.dataType, f"{name}_", f"{ref}."))
        else:
            out.append(F.col(ref).alias(name))
    return out
