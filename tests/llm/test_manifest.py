"""Proofs against a manifest hashed in plain Python."""

import zlib
from hashlib import sha256
from itertools import groupby

from pyspark.sql import functions as F

from strata.llm import manifest, queries
from tests.llm.conftest import DOCUMENTS


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def hashed(nodes):
    """The top digest and, for each node, its siblings from the bottom up as (before, after)."""
    proofs, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(where):
            run = at - at % 3
            proofs[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 3])))
            where[i] = at // 3
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def plain(rows):
    """(doc_id, leaf, subroot, root, proof digest, folded root, verified) of rows (doc_id, source, lang, n_chars, text)."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(r)))
    sources = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    trees = [hashed([leaf(r) for r in g]) for g in sources]
    root, upper = hashed([t[0] for t in trees])
    out = []
    for group, (subroot, proofs), above in zip(sources, trees, upper):
        for r, proof in zip(group, proofs):
            path, text = proof + above, r[4]
            if r[0] is not None and text is not None and zlib.crc32(str(r[0]).encode()) % 2 == 0:
                text = text.replace("\n", "")
            node = leaf((*r[:4], text))
            for before, after in path:
                node = h(before, node, after)
            out.append((r[0], leaf(r), subroot, root, h(*[b + a for b, a in path]), node, node == root))
    return out


ODD = [(i, "big", "en", i, f"text {i}\nend") for i in range(100)] + [
    (200, None, None, None, None), (201, None, "en", 0, ""), (201, None, "en", 0, ""), (None, "big", "en", 3, "a\nb"), (None, "big", "en", 3, "c"),
    (-5, "", "fr", 2, "é\n"), (300, "ž", "cs", 1, "x" * 200_000), (301, "é", "fr", 1, "\n"), (302, "Z", "en", -1, "-")]


def test_proofs_match_plain_hashing(spark, folder, small):
    table = [(i, t, lang, source, n) for i, source, lang, n, t in ODD]
    got = [tuple(r) for r in queries.manifest_proofs(spark, folder(("documents", table, DOCUMENTS))).collect()]
    assert sorted(got, key=repr) == sorted(plain(ODD), key=repr)
    given = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select(*manifest.FIELDS).collect()]
    got = queries.manifest_proofs(spark, small).collect()
    assert sorted(map(tuple, got)) == sorted(plain(given))
    assert {r["verified"] for r in got} == {True, False}


def test_trees_of_several_layers(spark):
    """With small pages a hundred leaves need three layers; the proofs stay the same."""
    rows = spark.createDataFrame([(r[0], r[1], leaf(r), "kept") for r in ODD], "doc_id long, source string, leaf string, note string")
    got = manifest.document_proofs(rows, digits=2)
    got = got.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")), manifest.fold(F.col("leaf"), F.col("path")), "note").collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(*r[:5], r[3], "kept") for r in plain(ODD)], key=repr)


def test_no_documents(spark, folder):
    assert queries.manifest_proofs(spark, folder(("documents", [], DOCUMENTS))).collect() == []
