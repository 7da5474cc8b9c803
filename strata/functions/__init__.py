"""Column expressions shared by the jobs; all run inside the JVM."""

from strata.functions.lineage import file_date, file_feed, file_region
from strata.functions.numeric import (
    exact_mean, lenient_bigint, parse_plain_decimal, round_half_up, strict_bigint,
    to_exact_decimal,
)
from strata.functions.rules import Rule, failed_reasons
from strata.functions.temporal import parse_date, parse_utc_timestamp

__all__ = [
    "Rule", "exact_mean", "failed_reasons", "file_date", "file_feed", "file_region",
    "lenient_bigint", "parse_date", "parse_plain_decimal", "parse_utc_timestamp",
    "round_half_up", "strict_bigint", "to_exact_decimal",
]
