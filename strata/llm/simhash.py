"""Near-duplicate detection with SimHash fingerprints and covering masks.

Two fingerprints link if they differ in at most ``radius`` bits. To find every
such pair, the 64 bit positions are spread over the non-zero vectors of a space
of ``radius + 1`` dimensions. Each non-zero vector of the space then gives a mask:
the positions whose vector has an odd product with it. Whatever ``radius``
positions differ, some mask avoids them all, because that few equations leave a
non-zero solution. So a linked pair always agrees under some mask, and shares a
bucket of that mask's table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import staged
from strata.llm.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
#: Shingles that are counted at once, which bounds memory for very long texts.
BLOCK = 1 << 16

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if over half of the shingle hashes set it.

    A-Z is lower-cased and words are split at ASCII white space. A text with
    fewer than ``words`` words is one shingle; one without any gives 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    starts = (np.concatenate(([0], ends[:-1])))[:max(1, len(parts) - words + 1)]
    ends = (ends[words - 1:] if len(parts) >= words else ends[-1:]) - 1
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(starts), BLOCK):
        spans = zip(starts[k:k + BLOCK].tolist(), ends[k:k + BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8").view(np.uint8).reshape(-1, 8)
        for i in range(8):
            counts[8 * i:8 * i + 8] += np.bincount(hashes[:, i], minlength=256) @ _BYTE_BITS
    bits = counts * 2 > len(starts)
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (64 bits in a signed long) of each row's ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in b.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("text_hash"), pa.array(prints.view(np.int64))], ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(run, "doc_id long, text_hash long, fingerprint long")


def signed(x: int) -> int:
    """The signed long with the same 64 bits."""
    return x - (1 << BITS) if x >> (BITS - 1) else x


def covering_masks(radius: int) -> list[int]:
    """The masks, ``2 ** (radius + 1) - 1`` of them; each keeps about half of the bits or a few more."""
    space = 1 << (radius + 1)
    vector = [1 + i % (space - 1) for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (vector[i] & v).bit_count() % 2) for v in range(1, space)]


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``fingerprint`` values within ``radius`` bits.

    Only buckets that hold different fingerprints are looked at further. There,
    a fingerprint meets others at its pivots: itself and every value one free
    bit away. Two fingerprints share a pivot exactly if they differ in at most
    two bits. A pivot has at most 65 members, and links them through one of them, so
    a bucket of any size costs rows in proportion to its members, not to its pairs.
    """
    if not 0 < radius <= 2:
        raise ValueError("radius must be 1 or 2")
    tables = F.array(*[F.struct(F.lit(signed(m)).alias("mask"), F.array(
        F.lit(0).cast("long"), *[F.lit(signed(1 << i)) for i in range(BITS) if not m >> i & 1]).alias("flips")) for m in covering_masks(radius)])
    masks = F.array(*[F.lit(signed(m)) for m in covering_masks(radius)])
    entries = prints.select("fingerprint", F.explode(masks).alias("mask")).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    shared = (entries.groupBy("mask", "key").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .where("low <> high").select("mask", "key"))
    members = entries.join(shared, ["mask", "key"], "left_semi")
    flips = F.element_at(F.filter(tables, lambda t: t["mask"] == F.col("mask")), 1)["flips"]
    pivots = members.select("mask", "fingerprint", F.explode(flips).alias("flip")).select(
        "mask", "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("pivot"))
    groups = pivots.groupBy("mask", "pivot").agg(F.collect_set("fingerprint").alias("near")).where("size(near) > 1")
    hub = F.array_min("near") if radius == 2 else F.when(F.array_contains("near", F.col("pivot")), F.col("pivot"))
    return groups.select(hub.alias("a"), F.explode("near").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Each row's ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``first``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, and ``first``
    marks the row that has it; of several, the one with the smallest hash of its text.
    Rows that repeat both are all marked.

    ``docs`` has ``doc_id`` and ``text``; either may be null. Texts without words
    share fingerprint 0 and so form one component. A row without an id belongs to
    the component of its text but never names it, unless all ids there are null.
    """
    prints = staged(fingerprints(docs, words), "fingerprints")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min(own).alias("lowest")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, radius))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy(F.col("root").alias("r")).agg(F.min("lowest").alias("leader"))
    labels = staged(rooted.join(smallest, F.col("root") == F.col("r")).select("fingerprint", "leader"), "components")
    return prints.join(labels, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("leader.doc_id").alias("component_id"), (own == F.col("leader")).alias("first"))


def hex_digits(value: Column) -> Column:
    """A signed long as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each component: the one that ``near_duplicates`` marks as first.

    Of rows that repeat both its id and its text, any one stays. Only such rows are
    shuffled with their texts.
    """
    found = near_duplicates(docs.select("doc_id", "text"), words, radius)
    key = [F.col("doc_id").alias("its_id"), F.col("text_hash").alias("its_hash")]
    extra = staged(found.where("not first").select(*key).distinct(), "near-copies")
    repeated = staged(found.where("first").groupBy(*key).count().where("count > 1").drop("count"), "repeated-rows")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("its_id")) & (F.col("hash") == F.col("its_hash"))
    kept = rows.join(extra, same, "left_anti")
    if not repeated.isEmpty():
        kept = kept.join(repeated, same, "left_anti").union(kept.join(repeated, same, "left_semi").dropDuplicates(["id", "hash"]))
    return kept.select("row.*")
