"""Exact top-k inner products with an M-tree.

Vectors lie in pages around routing vectors. A page keeps its covering radius and
its distance to the parent's routing vector. By the triangle inequality, no vector
of a page scores above ``q.c + |q| * radius`` for routing vector ``c``, and ``q.c``
itself is at most ``q.p + |q| * d(c, p)`` for parent ``p``. A search opens the
page with the highest bound first and stops when no bound beats the k-th best.

Every task builds a tree over the rows it reads and searches it for a block of
queries, so no group of vectors has to fit a task, and equal vectors do no harm.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import staged

PAGE = 256
FANOUT = 16
#: Queries that are sent to the tasks together; more take further passes over the vectors.
QUERY_BLOCK = 8192
#: Rows of a tree, at most; a task with more rows builds several, one after the other.
TREE_ROWS = 50_000


@dataclass
class Page:
    """A node: its routing vector, covering radius, distance to the parent's vector, and children or rows."""

    centre: np.ndarray
    radius: float
    to_parent: float
    children: list["Page"] | None = None
    ids: np.ndarray | None = None
    rows: np.ndarray | None = None


def build(ids: np.ndarray, rows: np.ndarray, parent: np.ndarray | None = None, centre: np.ndarray | None = None) -> Page:
    """Load a tree from the top: rows go to the nearest of up to ``FANOUT`` routing vectors until a page holds them."""
    centre = rows[0] if centre is None else centre
    away = np.sqrt(((rows - centre) ** 2).sum(axis=1))
    page = Page(centre, float(away.max()), 0.0 if parent is None else float(np.sqrt(((centre - parent) ** 2).sum())))
    if len(rows) <= PAGE or page.radius == 0:
        page.ids, page.rows = ids, rows
        return page
    routing, nearest, owner = [int(away.argmax())], np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
    for k in range(FANOUT):
        d = ((rows - rows[routing[k]]) ** 2).sum(axis=1)
        owner[d < nearest] = k
        nearest = np.minimum(nearest, d)
        if k + 1 < FANOUT:
            routing.append(int(nearest.argmax()))  # the row that is worst covered so far
            if nearest[routing[-1]] == 0:
                break
    groups = [(r, np.flatnonzero(owner == k)) for k, r in enumerate(routing)]
    page.children = [build(ids[g], rows[g], centre, rows[r]) for r, g in groups if len(g)]
    return page


def search(root: Page, query: np.ndarray, query_id: int, k: int, floor: float = -np.inf) -> list[tuple[float, int]]:
    """The ``k`` best (score, -id) of the tree at or above ``floor``, without the query's own row."""
    size = float(np.sqrt(query @ query))
    best: list[tuple[float, int]] = []
    score = float(query @ root.centre)
    slack = 1e-9 * (1 + size * (root.radius + float(np.sqrt(root.centre @ root.centre))))  # for rounding
    queue = [(-(score + size * root.radius), 0, score, root)]
    order = 1
    while queue:
        bound, _, score, page = heapq.heappop(queue)
        least = max(floor, best[0][0]) if len(best) == k else floor
        if slack - bound < least:
            break
        if page.children is None:
            scores = page.rows @ query
            for i in np.flatnonzero(scores >= least):
                if page.ids[i] != query_id:
                    entry = (float(scores[i]), -int(page.ids[i]))
                    if len(best) == k and entry <= best[0] or entry in best:  # a repeated row takes one place
                        continue
                    if len(best) < k:
                        heapq.heappush(best, entry)
                    else:
                        heapq.heapreplace(best, entry)
            continue
        for child in page.children:
            if score + size * (child.to_parent + child.radius) + slack < least:
                continue  # ruled out without computing its own product
            own = float(query @ child.centre)
            heapq.heappush(queue, (-(own + size * child.radius), order, own, child))
            order += 1
    return best


def usable(vector: Column) -> Column:
    """Whether a vector is not null and holds finite numbers only."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = QUERY_BLOCK) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers; sums of
    products have to stay below 2**53. Null vectors and ids take no part, nor does a
    query's own row (equal ``vec_id``). Ties go to the smaller ``vec_id``. Vectors are
    compared with those of the same length only; an empty one scores 0.
    """
    vectors = vectors.where("vec_id is not null and vector is not null").select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
    asked = staged(queries.where("vec_id is not null and vector is not null").select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")), "queries")
    blocks = max(1, -(-asked.count() // block))
    found = None
    for b in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).distinct().toPandas()
        by_size = {n: (g["vec_id"].to_numpy(), np.stack(g["vector"].map(np.asarray)).reshape(len(g), n)) for n, g in part.groupby(part["vector"].map(len))}
        shared = vectors.sparkSession.sparkContext.broadcast(by_size)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            best: dict[tuple[int, int], list[tuple[float, int]]] = {}
            for ids, rows in loads(batches):
                if rows.shape[1] not in shared.value:
                    continue
                tree = build(ids, rows)
                for q, (query_id, query) in enumerate(zip(*shared.value[rows.shape[1]])):
                    held = best.get((rows.shape[1], q), [])
                    floor = min(held)[0] if len(held) == k else -np.inf
                    best[rows.shape[1], q] = heapq.nlargest(k, {*held, *search(tree, query, int(query_id), k, floor)})
            out = [(int(shared.value[n][0][q]), -i, int(s)) for (n, q), held in best.items() for s, i in held]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["query_id", "vec_id", "score"])

        own = vectors.mapInArrow(run, "query_id long, vec_id long, score long")
        found = own if found is None else found.union(own)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def loads(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Gather rows into blocks of up to ``TREE_ROWS`` vectors of one length."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for b in batches:
        ids, lists = b.column("vec_id").to_numpy(), b.column("vector")
        sizes, values = np.diff(lists.offsets.to_numpy()), lists.flatten().to_numpy()
        starts = np.concatenate(([0], np.cumsum(sizes)))[:-1]
        for n in np.unique(sizes).tolist():
            at = np.flatnonzero(sizes == n)
            held.setdefault(n, []).append((ids[at], values[starts[at][:, None] + np.arange(n)]))
            if sum(len(i) for i, _ in held[n]) >= TREE_ROWS:
                yield tuple(map(np.concatenate, zip(*held.pop(n))))
    for parts in held.values():
        yield tuple(map(np.concatenate, zip(*parts)))
