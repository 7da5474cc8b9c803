"""Hard negatives of an anchor by Fagin's threshold algorithm.

A task keeps its candidates in one sorted list for each dimension. An anchor reads all lists side by side, each from the end that its own sign
prefers, and scores the rows that it meets there. The products of the anchor with the values reached so far add up to a threshold that no row beyond them
exceeds. The search ends when the threshold is below the last place of every window, so rows that tie are never missed.

A window is a range of scores in which the best few rows are wanted. The first pass finds each anchor's positives, in one window without
bounds; their scores give the windows of the second pass, over rows with other labels. Scores are whole numbers, so all comparisons are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import staged
from strata.session import work_path

POSITIVES = 5
NEGATIVES = 3
#: A negative scores from this to that many hundredths of the positive.
SHARES = (50, 95)
#: Anchors that are sent to the tasks together; more take further passes over the rows.
ANCHOR_BLOCK = 8192
#: Candidates whose lists a task holds at once.
LIST_ROWS = 16_384
#: Places that are read from every list in a first step; each further step reads twice as many.
FIRST_STEP = 32

Entry = tuple[int, int]  # score and negated id: the greater, the better
FOUND = "anchor_id long, low long, high long, vec_id long, score long"


@dataclass
class Lists:
    """Candidates of one length, and their positions by value in each dimension, from both ends."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    rising: np.ndarray
    falling: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> "Lists":
        rising = np.argsort(rows.T, axis=1, kind="stable")
        return cls(ids, labels, rows, rising, np.ascontiguousarray(rising[:, ::-1]))


@dataclass
class Span:
    """The best ``k`` rows with a score from ``low`` to ``high``; a bound may be None."""

    low: int | None
    high: int | None
    k: int
    best: list[Entry]

    def closed(self, threshold: int) -> bool:
        """Whether no row with a score up to ``threshold`` can enter."""
        return self.low is not None and threshold < self.low or len(self.best) == self.k and threshold < self.best[-1][0]

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = np.ones(len(scores), bool)
        if self.low is not None:
            inside &= scores >= self.low
        if self.high is not None:
            inside &= scores <= self.high
        if len(self.best) == self.k:
            inside &= scores >= self.best[-1][0]
        scores, ids = scores[inside], ids[inside]
        order = np.lexsort((ids, -scores))
        # A repeated row takes one place, so as many different rows are looked at as are wanted.
        pairs = np.stack((scores, -ids), axis=1)[order]
        new = pairs[np.concatenate(([True], (pairs[1:] != pairs[:-1]).any(axis=1)))[:len(pairs)]][:self.k]
        self.best = sorted({*self.best, *map(tuple, new.tolist())}, reverse=True)[:self.k]


def search(lists: Lists, anchor: np.ndarray, seen: np.ndarray, spans: list[Span]) -> None:
    """Fill ``spans`` with the rows of ``lists`` that are not ``seen`` yet."""
    up, down = np.flatnonzero(anchor < 0), np.flatnonzero(anchor > 0)
    start, step = 0, FIRST_STEP
    while start < len(seen):
        stop = min(start + step, len(seen))
        met = np.zeros(len(seen), bool)
        met[lists.rising[up, start:stop]] = True
        met[lists.falling[down, start:stop]] = True
        if not len(up) and not len(down):
            met[:] = True  # every row scores 0
        fresh = np.flatnonzero(met & ~seen)
        seen |= met
        scores = lists.rows[fresh] @ anchor
        for span in spans:
            span.add(scores, lists.ids[fresh])
        reached = int(lists.rows[lists.rising[up, stop - 1], up] @ anchor[up] + lists.rows[lists.falling[down, stop - 1], down] @ anchor[down])
        if all(span.closed(reached) for span in spans):
            return
        start, step = stop, 2 * step


def loads(batches: Iterator[pa.RecordBatch]) -> Iterator[Lists]:
    """Gather rows into lists of up to ``LIST_ROWS`` candidates of one length, or a batch more."""
    held: dict[int, list[tuple[np.ndarray, ...]]] = {}
    for b in batches:
        ids, labels, vectors = b.column("vec_id").to_numpy(), b.column("label").to_numpy(), b.column("vector")
        sizes, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
        starts = np.cumsum(sizes) - sizes
        for n in np.unique(sizes).tolist():
            at = np.flatnonzero(sizes == n)
            for part in np.array_split(at, -(-len(at) // LIST_ROWS)):
                held.setdefault(n, []).append((ids[part], labels[part], values[starts[part][:, None] + np.arange(n)]))
                if sum(len(i) for i, _, _ in held[n]) >= LIST_ROWS:
                    yield Lists.of(*map(np.concatenate, zip(*held.pop(n))))
    for parts in held.values():
        yield Lists.of(*map(np.concatenate, zip(*parts)))


def best_in_windows(rows: DataFrame, anchors: list[tuple], same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows in each window of each anchor, which have its label or, instead, another.

    ``anchors`` holds (id, label, vector, windows); a window is a pair of bounds.
    """
    shared = rows.sparkSession.sparkContext.broadcast([(i, label, np.array(v, np.int64), windows) for i, label, v, windows in anchors])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [[Span(low, high, k, []) for low, high in windows] for *_, windows in shared.value]
        for lists in loads(batches):
            for (anchor_id, label, vector, _), spans in zip(shared.value, found):
                if len(vector) == lists.rows.shape[1]:
                    search(lists, vector, ((lists.labels == label) != same_label) | (lists.ids == anchor_id), spans)
        out = [(anchor[0], span.low, span.high, -i, score) for anchor, spans in zip(shared.value, found) for span in spans for score, i in span.best]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["anchor_id", "low", "high", "vec_id", "score"])

    place = F.row_number().over(Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "vec_id"))
    return rows.mapInArrow(run, FOUND).distinct().withColumn("rank", place).where(F.col("rank") <= k)


def mine(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, shares: tuple[int, int] = SHARES, block: int = ANCHOR_BLOCK) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Both tables have ``vec_id``, ``label`` and ``vector``, an array of whole numbers; rows with a null in any of them take no part. An anchor's
    positives are the best other rows of its label. For each, the best rows of other labels are returned whose score is
    from ``shares[0]`` to ``shares[1]`` hundredths of the positive's. Ties go to the smaller ``vec_id``, a repeated row takes one place, and
    vectors are compared with those of the same length only. If rows of several values share an anchor's id, the least is the anchor.
    """
    given = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    typed = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")]
    rows = staged(rows.where(given).select(*typed), "candidates")
    asked = staged(anchors.where(given).select(*typed).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")), "anchors")
    blocks, path = max(1, -(-asked.count() // block)), work_path(rows.sparkSession, "hard-negatives")
    for b in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).collect()
        own = staged(best_in_windows(rows, [(r["vec_id"], *r["own"], [(None, None)]) for r in part], True, positives)
                     .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
                             F.ceil(F.col("score") * shares[0] / 100).alias("from"), F.floor(F.col("score") * shares[1] / 100).alias("to")), "positives")
        windows: dict[int, set] = {}
        for r in own.where("`from` <= `to`").select("anchor_id", "from", "to").distinct().collect():  # a few for each anchor of the block
            windows.setdefault(r[0], set()).add((r[1], r[2]))
        found = best_in_windows(rows, [(r["vec_id"], *r["own"], sorted(windows[r["vec_id"]])) for r in part if r["vec_id"] in windows], False, negatives)
        (own.join(found.withColumnRenamed("anchor_id", "its"), (F.col("anchor_id") == F.col("its")) & (F.col("from") == F.col("low")) & (F.col("to") == F.col("high")))
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(path))
    return rows.sparkSession.read.parquet(path)
