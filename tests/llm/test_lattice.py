"""Lattice likelihood against all segmentations, and word scores against plain counts."""

import math
import os
import random
import zlib
from collections import Counter

import pytest

from strata.llm import lattice, queries
from tests.llm.conftest import DOCUMENTS, documents


def every_cut(text, pieces, byte):
    """Sum of the probabilities of all segmentations."""
    if not text:
        return 1.0
    total = math.exp(byte * len(text[0].encode())) * every_cut(text[1:], pieces, byte)
    return total + sum(math.exp(w) * every_cut(text[len(p):], pieces, byte) for p, w in pieces.items() if text.startswith(p))


def test_forward_recursion_sums_all_segmentations():
    rng = random.Random(1)
    pieces = {"".join(rng.choices("abé▁", k=rng.randint(1, 4))): -rng.uniform(1, 6) for _ in range(40)}
    model = lattice.Lattice(pieces, -7.0)
    words = ["".join(rng.choices("abé漢", k=rng.randint(1, 9))) for _ in range(60)] + ["a", "ab" * 60]
    got = model.many(words)
    for w, x in zip(words[:-1], got):
        assert x == pytest.approx(math.log(every_cut("▁" + w, pieces, -7.0)), abs=1e-9)
        assert model.one(w) == pytest.approx(x, abs=1e-9)
    assert got[-1] == pytest.approx(model.one(words[-1]))


def plain(docs):
    """Contents of the score table by plain counting."""
    tokens = {i: ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in (t or "").encode().decode().replace("\x1c", "\x00").split()] + [None] for i, t in docs}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in docs}
    counts = Counter(w for i in tokens if not held[i] for w in tokens[i])
    n, v = counts.total(), len(counts)
    return {i: (held[i], len(ws), sum(counts[w] > 0 for w in ws), n, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws)) for i, ws in tokens.items()}


@pytest.mark.parametrize("shared", [0, 5, 100_000])
def test_word_scores_match_plain_counts(spark, folder, small, shared, monkeypatch):
    monkeypatch.setattr(lattice.score, "__defaults__", (shared,))
    texts = [None, "", "the cat", "The CAT sat\tthe", "É é x", "word " * 300, "the " + "z" * 5000] + ["a b c"] * 30
    for where, docs in ((folder(documents(texts)), list(enumerate(texts))), (small, None)):
        docs = docs or [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
        rows = queries.text_likelihood(spark, where).collect()
        want = plain(docs)
        assert len(rows) == len(docs)
        for r in rows:
            held, n, known, total, base = want[r["doc_id"]]
            assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held, n, known, total)
            assert r["base_score"] == pytest.approx(base, rel=1e-9) and r["score"] < 0


def test_text_score_sums_all_segmentations(spark, monkeypatch):
    pieces = {"▁a": -1.0, "▁": -2.0, "a": -2.5, "ab": -3.0, "b": -2.0, "▁ab": -4.0, "ba": -3.5, lattice.END: -1.5}
    monkeypatch.setattr(lattice, "fit_lattice", lambda counts, vocabulary: lattice.Lattice(pieces, -7.0))
    texts = ["ab a", "AB ab  aba b", "", None, "ab é", "bab"]
    # Ids may be missing or repeated; each row has a score of its own.
    rows = [(None if i % 2 else 7, t, i < 3) for i, t in enumerate(texts)]
    got = lattice.score(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), b"", 1).collect()
    want = [(i, learn, (sum(math.log(every_cut("▁" + w, pieces, -7.0)) for w in (t or "").lower().split()) - 1.5) / math.log(10)) for i, t, learn in rows]
    order = lambda x: (x[0] is None, x[1], x[2])
    for a, b in zip(sorted(((r["doc_id"], r["learn"], r["score"]) for r in got), key=order), sorted(want, key=order), strict=True):
        assert a[:2] == b[:2] and a[2] == pytest.approx(b[2], abs=1e-9)


def test_most_used_words_stay_within_the_bound(spark):
    table = spark.createDataFrame([(str(i), i) for i in range(200)], "word string, n long")
    for most in (0, 1, 50, 199, 1000):
        kept = sorted(r["n"] for r in lattice.most_used(table, most).collect())
        assert len(kept) <= most and kept == list(range(200 - len(kept), 200))
    assert lattice.most_used(table, 199).count() == 199


def test_no_documents(spark, folder):
    assert os.environ["TOKENIZER_DIR"]
    assert queries.text_likelihood(spark, folder(("documents", [], DOCUMENTS))).count() == 0
