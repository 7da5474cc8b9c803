"""Dataset-level quality rules evaluated without blocking a write.

A ruleset mixes schema rules (computed from the schema, no job) and row rules
(Column predicates counted in one aggregation). The outcome is a small table
of ``(rule, observed, passed)`` that is published next to the data; a failed
rule is reported, never raised.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OUTCOME_SCHEMA = "rule string, observed bigint, passed boolean"


@dataclass(frozen=True)
class SchemaRule:
    """A rule on the schema: ``measure`` gives the observed value, ``check`` passes it."""

    name: str
    measure: Callable[[StructType], int]
    check: Callable[[int], bool]


@dataclass(frozen=True)
class RowCountRule:
    """A rule on the rows: count rows matching ``condition``; ``check`` passes the count."""

    name: str
    condition: Column
    check: Callable[[Column], Column]


def column_count_rule() -> SchemaRule:
    """The default rule: the table has at least one column."""
    return SchemaRule("ColumnCount > 0", lambda s: len(s.fields), lambda n: n > 0)


DEFAULT_RULESET = (column_count_rule(),)


def evaluate_rules(df: DataFrame, rules: Sequence = DEFAULT_RULESET) -> DataFrame:
    """Outcome rows ``(rule, observed, passed)``, one per rule, in ruleset order."""
    spark = df.sparkSession
    schema_rows = [(r.name, int(r.measure(df.schema)), bool(r.check(r.measure(df.schema))))
                   for r in rules if isinstance(r, SchemaRule)]
    outcome = spark.createDataFrame(schema_rows, OUTCOME_SCHEMA)
    row_rules = [r for r in rules if isinstance(r, RowCountRule)]
    if row_rules:
        counts = df.agg(*[F.count_if(r.condition).alias(f"r{i}") for i, r in enumerate(row_rules)])
        for i, r in enumerate(row_rules):
            n = F.col(f"r{i}").cast("bigint")
            outcome = outcome.unionByName(counts.select(
                F.lit(r.name).alias("rule"), n.alias("observed"), r.check(n).alias("passed")))
    return outcome
