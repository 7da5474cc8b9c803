"""Running totals that no single task has to compute for a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each group is cut into 2**SLICE_BITS slices of its shuffle keys.
SLICE_BITS = 10


def running_total(df: DataFrame, group: str, key: str, value: str | Column, ties: bool = True) -> DataFrame:
    """Add ``running``: the sum of ``value`` over the group's rows up to this row, in order of ``key``.

    ``key`` is a 64-bit hash. Rows that share it count together, so that the
    result doesn't depend on partitioning; without ``ties`` they follow one another. The leading bits of the key cut every group
    into slices. A small table of slice totals gives what lies before a slice,
    and the window runs inside one slice only, so a group that holds a third of
    all rows is still spread over the cluster. ``group`` may be null.
    """
    df = df.withColumns({"_slice": F.shiftright(F.col(key), 64 - SLICE_BITS),
                         "_value": value if isinstance(value, Column) else F.col(value)})
    totals = df.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_part")).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_group", "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_part"))
    ordered = Window.partitionBy(group, "_slice").orderBy(key)
    upto = (ordered.rangeBetween if ties else ordered.rowsBetween)(Window.unboundedPreceding, Window.currentRow)
    return (df.join(before, same).withColumn("running", F.col("_before") + F.sum("_value").over(upto))
            .drop("_slice", "_value", "_group", "_part", "_before"))
