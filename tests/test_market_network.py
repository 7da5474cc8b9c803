"""Importance of sellers against the exact solution of its equations."""

from __future__ import annotations

import random

import numpy as np

from strata.plans import market_network


def exact(links: set) -> dict:
    sellers, people = sorted({s for _, s in links}), sorted({p for p, _ in links})
    a = np.zeros((len(people), len(sellers)))
    for p, s in links:
        a[people.index(p), sellers.index(s)] = 1
    flow = (a / a.sum(axis=1, keepdims=True)).T @ (a / a.sum(axis=0))
    x = np.linalg.solve(np.eye(len(sellers)) - 0.85 * flow, np.full(len(sellers), 0.15 / len(sellers)))
    shared = a[a.sum(axis=1) > 1].sum(axis=0)
    return {s: (a[:, i].sum(), shared[i], x[i]) for i, s in enumerate(sellers)}


def check(got: list, links: set) -> None:
    want = exact(links)
    assert {r["seller_id"] for r in got} == set(want) and abs(sum(r["importance"] for r in got) - 1) < 1e-3
    for r in got:
        buyers, shared, importance = want[r["seller_id"]]
        assert (r["buyers"], r["shared_buyers"]) == (buyers, shared) and abs(r["importance"] / importance - 1) < 1e-3, r


def test_importance_is_the_exact_solution(spark, sf):
    rng = random.Random(5)
    links = {(f"p{rng.randrange(300)}", f"s{min(rng.randrange(40), rng.randrange(40))}") for _ in range(420)}
    links |= {(f"q{i}", "large") for i in range(400)} | {("q1", "s1"), ("alone", "own")}
    rows = spark.createDataFrame([*links, *list(links)[:50]], "person string, seller_id string")
    got = market_network.rank_sellers(rows).collect()
    check(got, links)
    assert next(r["importance"] for r in got if r["seller_id"] == "own") * len(got) == 1.0
    assert market_network.rank_sellers(rows.limit(0)).count() == 0
    lines = market_network.silver_rows(spark, sf).select("customer_unique_id", "seller_id").dropna().collect()
    check(market_network.seller_shared_buyer_rank(spark, sf).collect(), set(map(tuple, lines)))
