"""The most frequent values of a column with a proven error, without grouping by all of them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counters of the first pass; more of them let fewer rare values into the second.
COUNTERS = 1 << 17


def most_frequent(rows: DataFrame, column: str, k: int, error: float) -> DataFrame:
    """``k`` values of ``column`` (all, if fewer) with their ``count``.

    The first pass adds up rows by a hash of the value, in a fixed number of counters. Of ``n`` rows, at most
    ``1 / error`` counters hold over ``error * n``; they and the ``k`` next are looked at further. So a value in any other counter
    has at most ``error * n`` rows, and the second pass shuffles only the values behind the chosen counters, whose counts are exact. Null is no value.
    """
    rows = rows.where(F.col(column).isNotNull())
    counter = F.pmod(F.xxhash64(column), F.lit(COUNTERS))
    largest = rows.groupBy(counter.alias("counter")).count().orderBy(F.desc("count"), "counter").limit(math.ceil(1 / error) + k).select("counter")
    chosen = rows.select(column, counter.alias("counter")).join(F.broadcast(largest), "counter", "left_semi")
    return chosen.groupBy(column).count().orderBy(F.desc("count"), column).limit(k)
