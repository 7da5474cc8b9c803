"""Exact decimal arithmetic and number parsing.

Reported measures are rounded half up on their exact decimal value. Doubles
cannot do that (``1.005`` is stored below the tie), so sums and means are
computed on decimals and converted to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional minus sign, digits, optional dot and digits. A last line break is no part of it.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_plain_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Text to ``decimal(precision, scale)``; null unless it is a plain decimal.

    Scientific notation, decimal commas, spaces and words all give null, so a
    non-null result means the text parsed.
    """
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


def to_exact_decimal(c: Column | str, precision: int = 20, scale: int = 8) -> Column:
    """A double or integer as the decimal it was written as (``0.1`` stays 0.1)."""
    return _col(c).cast(f"decimal({precision},{scale})")


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a decimal half up (away from zero at a tie) to ``places`` digits."""
    return F.round(_col(c), places)


def exact_mean(c: Column | str, places: int, precision: int = 20, scale: int = 8) -> Column:
    """Aggregate: mean of the non-null values, rounded half up, as a double.

    The values are taken as exact decimals of ``scale`` digits (a double is
    taken as the shortest decimal that prints it); the division keeps at least
    16 fractional digits before the final rounding, so no false tie arises for
    groups below 10^13 values.
    Null when the group has no value.
    """
    value = to_exact_decimal(c, precision, scale)
    total = F.sum(value)
    n = F.count(value).cast("decimal(20,0)")
    return F.round(F.try_divide(total, n), places).cast("double")


def lenient_bigint(c: Column | str) -> Column:
    """Lenient text to bigint: spaces around are ignored, a plain fraction is dropped.

    ``' 7 '`` gives 7 and ``'12.5'`` gives 12; ``'n/a'``, ``'1e3'``, empty text and
    null give null, as does a value outside the bigint range.
    """
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, r"^(-?[0-9]+)", 1)
    return F.when(t.rlike(PLAIN_DECIMAL), whole.try_cast("bigint"))


def strict_bigint(c: Column | str) -> Column:
    """Text to bigint, null when it is not an integer; callers reject such rows."""
    t = _col(c)
    return F.when(t.rlike(r"^-?[0-9]+\z"), t.try_cast("bigint"))


# Sketch size of the distinct-count estimates: 2^12 buckets give a relative
# standard error of about 1.6%, and the sketch stays exact while it holds few
# values.
DISTINCT_SKETCH_LG_K = 12


def approx_distinct(c: Column | str, lg_k: int = DISTINCT_SKETCH_LG_K) -> Column:
    """Aggregate: estimated distinct non-null values from a mergeable HLL sketch.

    Counts below a few hundred are exact (the sketch keeps the values' hashes
    until it fills up); larger counts are within about 5% in practice. A
    sketch filled in one go keeps a running estimate that depends on the order of
    its values; the union with itself drops it, so the result doesn't.
    """
    sketch = F.hll_sketch_agg(_col(c), lg_k)
    return F.round(F.hll_sketch_estimate(F.hll_union(sketch, sketch))).cast("bigint")
