"""Mixing sources to target weights by weighted fair queueing.

Every source sends its documents in shuffled order, and again from the start
when its share asks for more than it holds. A document's virtual finish time is
the number of words its source has sent by its end, divided by the source's
target. Ordered by finish time, the sources progress side by side in proportion
to their targets, and the mix ends where the total budget is used up: at finish
time 1. Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import staged, word_count
from strata.llm.running import running_total

WEIGHTS = (3.0, 1.0, 2.0)
BUDGET_SHARE = 1.5
MAX_PASSES = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                   max_passes: float = MAX_PASSES) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``. Sources in order of code points, null
    last, get the weights in turn. They share ``budget_share`` times all words;
    what a source would get beyond ``max_passes`` times its own words goes to
    the others by weight. The windows run over one row for each source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    everything = Window.partitionBy()
    table = sources.select(
        "source", "source_size", (F.col("source_size") * max_passes).alias("_most"),
        F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("_weight"),
        (F.sum("source_size").over(everything) * min(budget_share, max_passes)).alias("_budget"))
    # Filled in order of capacity for each unit of weight, a source is full if an even level reaches its capacity.
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("_most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    table = table.withColumn("_level", (F.col("_budget") - full_before) / open_weight)
    is_open = F.col("_most") > F.col("_level") * F.col("_weight")
    level = F.max(F.when(is_open, F.col("_level"))).over(everything)
    return table.select("source", "source_size",
                        F.when(is_open, level * F.col("_weight")).otherwise(F.col("_most")).alias("target"))


def queue(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """Place every document in the mix.

    ``docs`` has ``doc_id``, ``text`` and ``source``, each of which may be null.
    Returns ``doc_id``, ``source``, ``place`` (shuffle key), ``size`` (words),
    ``source_size``, ``target``, ``running`` (words its source has sent when the
    document is first complete), ``finish`` (virtual finish time) and ``taken``:
    the words inside the budget, over all passes. The last document of a source
    may be taken in part. Equal rows share a place and are taken alike.
    """
    sized = staged(docs.select("doc_id", "source", F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"),
                               word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = staged(source_targets(sized, **shares).withColumnRenamed("source", "_of"), "mix-targets")
    rows = running_total(sized, "source", "place", "size").join(targets, F.col("source").eqNullSafe(F.col("_of")))
    passes = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - passes * F.col("source_size") - (F.col("running") - F.col("size"))
    last = F.round(F.greatest(F.lit(0.0), F.least(rest, F.col("size").cast("double"))))
    taken = F.when(F.col("size") > 0, passes * F.col("size") + last).otherwise(0).cast("long")
    finish = F.when(F.col("target") > 0, F.col("running") / F.col("target"))
    return rows.withColumns({"finish": finish, "taken": taken}).drop("_of")


def mix(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """The mixed documents: ``docs`` with each row left out, kept or repeated.

    Within a source, finish times rise with the shuffle key, so the end of the
    budget is one key for each source. Whole documents are kept: the last one
    stays if at least half of it lies inside the budget. Documents without words
    take nothing from the budget and stay once. The text isn't shuffled.
    """
    queued = queue(docs, seed, **shares).where("size > 0")
    passes = F.floor(F.col("target") / F.col("source_size"))
    inside = F.col("running") - F.col("size") / 2 <= F.col("target") - passes * F.col("source_size")
    ends = staged(queued.groupBy(F.col("source").alias("_of")).agg(
        F.max(passes).alias("_passes"), F.max(F.when(inside, F.col("place"))).alias("_end")), "mix-ends")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("from"), word_count(F.col("text")).alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("place"))
    again = F.coalesce((F.col("place") <= F.col("_end")).cast("int"), F.lit(0))
    copies = F.when(F.col("size") == 0, 1).otherwise(F.col("_passes") + again).cast("int")
    return (rows.join(ends, F.col("from").eqNullSafe(F.col("_of")), "left").withColumn("copies", copies).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
