"""What came before: as-of joins and sessions over keys of any size.

The rows of a key are cut into UTC days. A window runs inside one day of a key, and what a
day needs from earlier ones comes from a small table with one row for each key
and day. So a key that holds a third of all rows is still spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedup import keep_first

DAY_SECS = 86400


def utc_day_number(time: Column) -> Column:
    """Days from 1970-01-01 to the UTC day of a timestamp."""
    return F.floor(F.unix_seconds(time) / DAY_SECS)


def latest_before(rows: DataFrame, events: DataFrame, key: str, time: str, event_time: str, order_by: Sequence[str]) -> DataFrame:
    """``rows`` with ``latest``, a struct: the last of ``events`` with the same ``key`` that isn't after ``time``.

    Among events of one moment the one with the smallest ``order_by`` columns counts. A row without an earlier event, or with a null
    key or time, has null. Every row stays once, whatever the number of events.
    """
    once = keep_first(events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()), [key, event_time], order_by)
    event = F.struct(event_time, *[c for c in events.columns if c != event_time])
    marks = once.select(F.col(key).alias("_key"), F.col(event_time).alias("_time"), event.alias("_event"))
    both = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct("*").alias("_row")).unionByName(marks, allowMissingColumns=True)
    both = both.withColumn("_day", utc_day_number(F.col("_time")))
    days = both.groupBy("_key", "_day").agg(F.max("_event").alias("_last"))
    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    so_far = Window.partitionBy("_key", "_day").orderBy("_time", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.join(days, ["_key", "_day"], "left").withColumn("latest", F.coalesce(F.last("_event", ignorenulls=True).over(so_far), F.col("_earlier")))
    return found.where(F.col("_row").isNotNull()).select("_row.*", "latest")


def session_starts(rows: DataFrame, key: str, time: str, gap_secs: int) -> DataFrame:
    """``rows`` with ``session_start``: when the session of each began.

    A row belongs to the session of the row before it, of the same ``key``, if it comes less than ``gap_secs`` later. Neither
    column may be null.
    """
    def apart(later: Column, earlier: Column) -> Column:
        return F.unix_micros(later) - F.unix_micros(earlier) >= gap_secs * 1_000_000

    in_day = Window.partitionBy(key, "_day").orderBy(time)
    marked = rows.withColumn("_day", utc_day_number(F.col(time)))
    marked = marked.withColumn("_opens", F.when(apart(F.col(time), F.lag(time).over(in_day)), F.col(time)))
    by_day = Window.partitionBy(key).orderBy("_day")
    days = marked.groupBy(key, "_day").agg(F.min(time).alias("_first"), F.max(time).alias("_last"), F.max("_opens").alias("_opened"))
    days = days.withColumn("_start", F.when(F.coalesce(apart(F.col("_first"), F.lag("_last").over(by_day)), F.lit(True)), F.col("_first")))
    running = F.last(F.coalesce("_opened", "_start"), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(key, "_day", F.coalesce("_start", running).alias("_since"))
    own = F.max("_opens").over(in_day.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return marked.join(days, [key, "_day"]).withColumn("session_start", F.coalesce(own, "_since")).drop("_day", "_opens", "_since")
