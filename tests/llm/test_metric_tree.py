"""Exact top-k products against all products."""

import math
import random

from strata.llm import metric_tree, queries

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows):
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in whole:
        if q % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
            out |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    return out


def test_results_match_all_products(spark, folder, small, monkeypatch):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.1) for c in rng.choice(centres)], 0) for i in range(1500)]
    rows += [(i, [1.0] * 8, 0) for i in range(1500, 2100)]  # copies tie
    rows += [(2100, None, 0), (2150, [float("nan")] * 8, 0), (2200, [None] * 8, 0), (2250, [float("inf")] + [0.0] * 7, 0), (2300, [0.0] * 8, None)]
    monkeypatch.setattr(metric_tree, "TREE_ROWS", 300)
    got = queries.nearest_vectors(spark, folder(("embeddings", rows, SCHEMA))).collect()
    exact = spark.read.parquet(f"{folder()}/embeddings.parquet").collect()
    assert {tuple(r) for r in got} == plain([tuple(r) for r in exact]) and len(got) == len({tuple(r) for r in got})
    given = [tuple(r) for r in spark.read.parquet(f"{small}/embeddings.parquet").collect()]
    assert {tuple(r) for r in queries.nearest_vectors(spark, small).collect()} == plain(given)


def test_repeated_rows_take_one_place(spark, folder):
    rng = random.Random(5)
    rows = [(i, [float(rng.randrange(-9, 9)) for _ in range(4)], 0) for i in range(160)]
    got = queries.nearest_vectors(spark, folder(("embeddings", [r for r in rows for _ in range(6)], SCHEMA))).collect()
    assert {tuple(r) for r in got} == plain(rows) and len(got) == 4 * 5


def test_few_vectors_and_blocks_of_queries(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(3)] + [(7, [1.0]), (8, []), (9, [])], "vec_id long, vector array<double>")
    for block in (1, 100):
        got = {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in metric_tree.top_products(table, table, 5, block).collect()}
        assert got == {(0, 1, 1, 1), (0, 2, 2, 1), (1, 1, 2, 3), (1, 2, 0, 1), (2, 1, 1, 3), (2, 2, 0, 1), (8, 1, 9, 0), (9, 1, 8, 0)}
    assert metric_tree.top_products(table.limit(0), table.limit(0)).count() == 0
