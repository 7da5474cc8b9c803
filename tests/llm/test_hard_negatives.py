"""Hard negatives against all scores."""

import math
import random

from strata.llm import hard_negatives, queries

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows):
    rows = {(i, tuple(math.floor(256 * x) for x in v), (label + 1) % 10 if i % 7 == 0 else label) for i, v, label in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, q, label in rows:
        if anchor % 50 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), i, own) for i, v, own in rows if i != anchor)
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                inside = [(i, -s) for s, i, own in scored if own != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
                out |= {(anchor, positive, k, i, -p, s) for k, (i, s) in enumerate(inside, 1)}
    return out


def test_results_match_all_scores(spark, folder, small):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.4) for c in rng.choice(centres)], rng.randrange(10)) for i in range(1500)]
    rows += [(i, [1.0] * 8, i % 3) for i in range(1500, 2100)]  # copies tie
    rows += [(2100, None, 0), (2150, [float("nan")] * 8, 0), (2200, [None] * 8, 0), (2250, [float("inf")] + [0.0] * 7, 0), (2300, [0.0] * 8, None), (2350, [0.0] * 8, 1)]
    got = queries.mined_negatives(spark, folder(("embeddings", rows + rows[:200], SCHEMA))).collect()
    exact = spark.read.parquet(f"{folder()}/embeddings.parquet").collect()
    assert {tuple(r) for r in got} == plain([tuple(r) for r in exact]) and len(got) == len({tuple(r) for r in got}) > 300
    given = [tuple(r) for r in spark.read.parquet(f"{small}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert {tuple(r) for r in queries.mined_negatives(spark, small).collect()} == plain(given)


def test_searches_stop_early_and_find_the_same():
    """Close rows are found in the first places of the lists, and the rest is never read."""
    import numpy as np
    rng = np.random.default_rng(2)
    rows = rng.integers(-20, 20, (4000, 3))
    rows[7] = [300, -300, 300]
    rows[[8, 9, 11]] = [290, -290, 290]
    lists = hard_negatives.Lists.of(np.arange(4000), np.zeros(4000, np.int64), rows)
    anchor, seen = np.array([5, -5, 5]), np.zeros(4000, bool)
    spans = [hard_negatives.Span(None, None, 2, []), hard_negatives.Span(4000, 4400, 2, [])]
    hard_negatives.search(lists, anchor, seen, spans)
    assert spans[0].best == [(4500, -7), (4350, -8)] and spans[1].best == [(4350, -8), (4350, -9)] and seen.sum() < 400


def test_blocks_lengths_and_empty_tables(spark):
    table = spark.createDataFrame([(i, i % 2, [i, 1]) for i in range(1, 40)] + [(50, 0, [4]), (51, 0, [2]), (52, 1, [1]), (60, 1, []), (None, 1, [3, 1]), (61, None, [3, 1])],
                                  "vec_id long, label int, vector array<long>")
    results = [{tuple(r) for r in hard_negatives.mine(table, table, block=n).collect()} for n in (7, 1000)]
    assert results[0] == results[1] and (50, 51, 1, 52, 8, 4) in results[0]
    assert hard_negatives.mine(table.limit(0), table.limit(0)).count() == 0 == hard_negatives.mine(table, table.limit(0)).count()
