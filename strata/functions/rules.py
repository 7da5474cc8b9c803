"""Validation rules written as Column predicates.

A rule names one defect and a predicate that is true when a row has it. Rules
are evaluated together into an ordered array of reasons, so a row with two
defects carries both, and a row is valid exactly when the array is empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One validation rule: ``fails`` is true for rows that break it."""

    name: str
    fails: Column


def failed_reasons(rules: Sequence[Rule]) -> Column:
    """Array of the names of the rules a row fails, in rule order."""
    flagged = [F.when(F.coalesce(r.fails, F.lit(False)), F.lit(r.name)) for r in rules]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def passes(rules: Sequence[Rule]) -> Column:
    """True when a row breaks no rule, else false; cheaper than the array of reasons."""
    return ~reduce(Column.__or__, [F.coalesce(r.fails, F.lit(False)) for r in rules])
