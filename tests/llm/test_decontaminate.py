"""Benchmark leaks against a plain search for every window."""

import hashlib
import pickle
import random
import re
import tracemalloc

from strata.llm import decontaminate, queries
from tests.llm.conftest import DOCUMENTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items):
    """(n_words, n_hit, n_items, digest, contaminated) of each text."""
    windows = {}
    for k, text in items:
        ws = words(text)
        for i in range(max(1, len(ws) - 9) if ws else 0):
            windows.setdefault(tuple(ws[i:i + 10]), set()).add(str(k))
    sizes = {len(w) for w in windows}
    out = []
    for text in docs:
        ws, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(ws) - n + 1):
                if own := windows.get(tuple(ws[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= own
        out.append((len(ws), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return out


def check(spark, where, docs, items):
    rows = {r["doc_id"]: tuple(r)[1:] for r in queries.benchmark_leaks(spark, where).collect()}
    assert len(rows) == len(docs)
    assert [rows[i] for i, _ in docs] == plain([t for _, t in docs], items)


def test_hits_match_plain_search(spark, folder, small, monkeypatch):
    rng = random.Random(2)
    line = lambda n: " ".join(rng.choices("ab", k=n))
    items = [(i, line(rng.choice([3, 9, 10, 11, 14, 30]))) for i in range(12)] + [(50, None), (51, "--"), (52, "Été, 1st!")]
    docs = [line(rng.randint(0, 60)) for _ in range(150)] + [None, "", "ÉTÉ été 1ST", "x " * 3000 + items[3][1]]
    where = folder(("documents", [(i, t, None, None, 1) for i, t in enumerate(docs)], DOCUMENTS), ("benchmark", items, ITEMS))
    check(spark, where, list(enumerate(docs)), items)
    monkeypatch.setattr(decontaminate.find_leaks, "__defaults__", (10, 20))  # several automata
    check(spark, where, list(enumerate(docs)), items)
    monkeypatch.undo()
    table = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{small}/{name}.parquet").collect()]
    check(spark, small, table("documents"), table("benchmark"))


def test_automaton_is_compact():
    """A few dozen bytes a word, so that one of the largest size takes well below 250 MB in each worker."""
    rng = random.Random(4)
    common = [b"w%d" % i for i in range(20_000)]
    weights = [1 / (i + 1) for i in range(len(common))]
    items = [(i, rng.choices(common, weights, k=100)) for i in range(500)]
    stored = pickle.dumps(decontaminate.ItemAutomaton(items))
    tracemalloc.start()
    automaton = pickle.loads(stored)
    size = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert size < 50_000 * 250
    hit, found = automaton.match(items[7][1])
    assert hit.all() and 7 in found


def test_passages_are_cut_and_mostly_leaked_documents_go(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rest = "clean words stand all around this passage and stay exactly as they were, "
    rows = [(1, rest + "(" + item.title() + "). " + rest, "k", 9), (2, item, "k", 9), (3, rest, "k", 9), (4, None, "k", None)]
    kept = decontaminate.remove_leaks(spark.createDataFrame(rows, "doc_id long, text string, cleaned string, n_chars long"), spark.createDataFrame([(1, item)], ITEMS))
    assert kept.columns == ["doc_id", "text", "cleaned", "n_chars"]
    got = {r["doc_id"]: r for r in kept.collect()}
    assert sorted(got) == [1, 3, 4] and got[3]["text"] == rest and got[3]["n_chars"] == 9
    assert "Two" not in got[1]["text"] and got[1]["text"].count("clean words") == 2 and got[1]["n_chars"] == len(got[1]["text"])
    unnamed = decontaminate.find_leaks(spark.createDataFrame([(2, item)], "doc_id long, text string"), spark.createDataFrame([(None, item)], ITEMS)).first()["leaks"]
    assert list(unnamed["hits"]) == [0, 11] and unnamed["items"] == []
    assert decontaminate.remove_leaks(kept.limit(0), spark.createDataFrame([], ITEMS)).count() == 0
