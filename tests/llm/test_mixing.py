"""Mixing: targets by plain water-filling, and what each source sends."""

from collections import Counter, defaultdict

from strata.llm import mixing, queries
from tests.llm.conftest import DOCUMENTS


def plain_targets(sizes):
    """Targets for {source: words}, by giving out the budget again and again."""
    names = sorted((s for s in sizes if s is not None), key=str.encode) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, target, open_ = 1.5 * sum(sizes.values()), dict.fromkeys(names, 0.0), set(names)
    while open_ and left > 1e-9:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] >= 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2.0 * sizes[s] if full else unit * weight[s]
            left -= target[s]
        open_ = open_ - full if full else set()
    return target


def check(rows, docs):
    sizes, taken = Counter(), Counter()
    by_id = {r["doc_id"]: r for r in rows}
    for i, text, _, source, _ in docs:
        size = len((text or "").split())
        assert by_id[i]["size"] == size and 0 <= by_id[i]["taken"] <= 2 * size
        sizes[source] += size
        taken[source] += by_id[i]["taken"]
    target = plain_targets(sizes)
    for i, _, _, source, _ in docs:
        assert by_id[i]["source_size"] == sizes[source]
        assert abs(by_id[i]["target"] - target[source]) < 1e-6 * max(1, target[source])
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)


def test_sources_reach_their_targets(spark, folder, small):
    docs = [(i, " ".join(["w"] * (i % 40)) if i % 7 else None, "en", [None, "b", "é", "a", "Z", "a"][i % 6 if i % 3 else 3], 1) for i in range(600)]
    rows = queries.source_mixture(spark, folder(("documents", docs, DOCUMENTS))).collect()
    check(rows, docs)
    assert [r["finish"] for r in rows if r["finish"] is not None] == sorted(r["finish"] for r in rows if r["finish"] is not None)
    given = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    first = queries.source_mixture(spark, small).collect()
    check(first, given)
    assert sorted(map(str, first)) == sorted(map(str, queries.source_mixture(spark, small).repartition(3).collect()))


def test_mixed_documents_follow_the_queue(spark):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 9), "hot" if i % 3 else "cold", i) for i in range(900)] + [(None, None, None, 1), (901, "", "hot", 2)],
                                 "doc_id long, text string, source string, place long")
    copies = Counter(r["doc_id"] for r in mixing.mix(docs).collect())
    words = defaultdict(int)
    for r in mixing.queue(docs).collect():
        words[r["source"]] += copies[r["doc_id"]] * r["size"] - r["taken"]
        assert abs(copies[r["doc_id"]] * r["size"] - r["taken"]) <= r["size"] / 2 + 1
    assert all(abs(x) <= 10 for x in words.values())
    assert copies[None] == copies[901] == 1 and mixing.mix(docs).columns == docs.columns


def test_no_documents(spark, folder):
    where = folder(("documents", [], DOCUMENTS))
    assert queries.source_mixture(spark, where).count() == 0
    assert mixing.mix(spark.read.parquet(f"{where}/documents.parquet")).count() == 0
