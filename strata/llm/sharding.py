"""Sharding by a k-d tree over document metadata.

The root holds all documents. A node that is to fill several shards is split
along its widest dimension, at the point that divides its bytes in proportion
to the shards on either side. All nodes of a level are split together. Each row
carries its node and moves down one level at a time by a join with that level's
cuts, a table of at most one row for each shard; histograms and cuts stay
distributed tables. Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import staged, stored
from strata.llm.running import running_total
from strata.session import discard, work_path

#: Bytes that a document takes in a shard besides its text.
ROW_OVERHEAD = 16
#: Steps between the smallest and the largest value of a dimension.
STEPS = 1 << 20
#: Places within a step: one block for each hash of the value, spread within the block by a hash of the document.
BLOCKS, SPREAD = 1 << 10, 1 << 14
#: Each pass divides a bin into this many; after ``PASSES`` a bin is a single place, as BINS ** PASSES = STEPS * BLOCKS * SPREAD.
BINS, PASSES = 1 << 11, 4


def document_size(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) and the fixed overhead of a row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long")


def metadata() -> dict[str, tuple[Column, Column]]:
    """The dimensions of the document table: each one's value, and that value as a number.

    The first six bytes of a name give its number, which keeps names in order;
    longer names that start alike are told apart by their hash. Null counts as 0.
    """
    def name(c: str) -> tuple[Column, Column]:
        start = F.rpad(F.hex(F.substring(F.encode(c, "UTF-8"), 1, 6)), 12, "0")
        return F.col(c), F.coalesce(F.conv(start, 16, 10).cast("double"), F.lit(0.0))

    size = document_size(F.col("text"))
    return {"length": (size, F.log2(size.cast("double"))), "source": name("source"), "lang": name("lang"),
            "id": (F.col("doc_id"), F.coalesce(F.col("doc_id").cast("double"), F.lit(0.0)))}


def coordinates(docs: DataFrame, dimensions: Mapping[str, tuple[Column, Column]]) -> dict[str, Column]:
    """Each dimension as a whole number: its step, then the hash of the value, then a hash of the document.

    So a value shared by a third of all rows can still be cut anywhere, and
    equal rows stay together.
    """
    ends = docs.select(*[f(number).alias(f"{f.__name__}_{n}") for n, (_, number) in dimensions.items() for f in (F.min, F.max)]).first()
    out = {}
    for i, (n, (value, number)) in enumerate(dimensions.items()):
        low, high = ends[f"min_{n}"] or 0.0, ends[f"max_{n}"] or 0.0
        step = F.least(F.floor((number - low) / (high - low) * STEPS), F.lit(STEPS - 1)) if high > low else F.lit(0)
        block = F.pmod(F.xxhash64(F.lit(i), value), F.lit(BLOCKS))
        place = F.pmod(F.xxhash64(F.lit(i), F.xxhash64("doc_id", "text")), F.lit(SPREAD))
        out[f"_at_{i}"] = (step.cast("long") * BLOCKS + block) * SPREAD + place
    return out


def axes_of(rows: DataFrame) -> list[str]:
    """The coordinate columns of ``rows``, in order."""
    return [c for c in rows.columns if c.startswith("_at_")]


def widest_dimensions(points: DataFrame) -> DataFrame:
    """For each node to be split: its widest dimension, cut into bins, and the bytes that belong below the cut."""
    spans = [F.struct((F.max(a) - F.min(a)).alias("span"), F.lit(i).alias("axis"), F.min(a).alias("low")) for i, a in enumerate(axes_of(points))]
    nodes = points.where("_shards > 1").groupBy("_node", "_shards").agg(F.sum("size").alias("total"), F.array_max(F.array(*spans)).alias("widest"))
    return nodes.select(
        "_node", "widest.axis", "widest.low", F.floor(F.col("widest.span") / BINS + 1).cast("long").alias("width"),
        (F.col("total") * F.shiftright("_shards", 1) / F.col("_shards")).alias("aim"), F.lit(0).cast("long").alias("before"))


def narrow_cuts(points: DataFrame, cuts: DataFrame) -> DataFrame:
    """Find the bin that holds each cut, and divide that bin in turn."""
    away = F.array(*axes_of(points))[F.col("axis")] - F.col("low")
    known = ["_node", "axis", "low", "width", "aim", "before"]
    bins = (points.join(F.broadcast(cuts.select(*known)), "_node").withColumn("away", away)
            .where((F.col("away") >= 0) & (F.col("away") < F.col("width") * BINS))
            .groupBy(*known, F.floor(F.col("away") / F.col("width")).alias("bin")).agg(F.sum("size").alias("size")))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("_node").orderBy("bin"))
    hit = bins.withColumn("upto", upto).where("upto >= aim").groupBy(*known).agg(F.min(F.struct("bin", "size", "upto")).alias("hit"))
    start = F.col("low") + F.col("hit.bin") * F.col("width")
    below = F.col("hit.upto") - F.col("hit.size")
    # Cut on the side of the bin that comes closer.
    cut = start + F.when(F.col("hit.upto") - F.col("aim") < F.col("aim") - below, F.col("width")).otherwise(0)
    return hit.select("_node", "axis", start.alias("low"), F.floor((F.col("width") - 1) / BINS + 1).cast("long").alias("width"), "aim",
                      below.alias("before"), cut.alias("cut"))


def cut_level(points: DataFrame) -> DataFrame:
    """Where each node of the current level is cut: a table with at most one row for each shard."""
    cuts = widest_dimensions(points)
    for _ in range(PASSES):
        cuts = narrow_cuts(points, cuts)
    return staged(cuts.select("_node", "axis", "cut"), "shard-cuts")


def descend(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Move each row from its node to the child that it falls in; rows in a leaf stay."""
    half = F.shiftright("_shards", 1)
    high = F.array(*axes_of(rows))[F.col("axis")] >= F.col("cut")
    return rows.join(F.broadcast(cuts), "_node", "left").withColumns({
        "_node": F.when(high, F.col("_node") + half).otherwise(F.col("_node")),
        "_shards": F.when(F.col("cut").isNull(), F.col("_shards")).when(high, F.col("_shards") - half).otherwise(half)}).drop("axis", "cut")


def at_root(rows: DataFrame, shards: int) -> DataFrame:
    """All rows in the node that fills every shard."""
    return rows.withColumns({"_node": F.lit(0), "_shards": F.lit(shards)})


def shard_tree(points: DataFrame, shards: int) -> list[DataFrame]:
    """The cuts of each level, from the root down, for ``points`` with a ``size`` and coordinates."""
    spark = points.sparkSession
    points, levels, path = at_root(points, shards), [], None
    for depth in range((shards - 1).bit_length()):
        if levels:
            earlier, path = path, work_path(spark, "shard-points")
            points = stored(descend(points, levels[-1]), path)
            if earlier:
                discard(spark, earlier)
        levels.append(cut_level(points))
    if path:
        discard(spark, path)
    return levels


def assign_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                  dimensions: Mapping[str, tuple[Column, Column]] | None = None) -> DataFrame:
    """``docs`` with a column ``shard`` (an existing one is replaced); shards hold nearly equal bytes.

    Give the number of ``shards``, or ``target_bytes`` for each. ``docs`` has
    ``doc_id``, ``text``, ``lang`` and ``source``, all of which may be null.
    Equal rows fall in one shard; equal texts under different ids may part, as
    one text can fill more than a shard. A text longer than a shard has one
    to itself and makes it larger. The text isn't shuffled.
    """
    where = coordinates(docs, dimensions or metadata())
    points = staged(docs.select(document_size(F.col("text")).alias("size"), *[c.alias(n) for n, c in where.items()]), "shard-points")
    if shards is None:
        shards = max(1, round((points.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    rows = at_root(docs.drop("shard").select(F.struct("*").alias("row"), *[c.alias(n) for n, c in where.items()]), shards)
    for cuts in shard_tree(points, shards):
        rows = descend(rows, cuts)
    return rows.select("row.*", F.col("_node").alias("shard"))


def number_slots(sharded: DataFrame, key: str) -> DataFrame:
    """Add ``slot``: each row's place in its shard, from 0 without gaps, in order of the 64-bit hash ``key``."""
    return running_total(sharded, "shard", key, F.lit(1), ties=False).withColumn("slot", F.col("running") - 1).drop("running")
