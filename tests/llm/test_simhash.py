"""SimHash components against all pairs of fingerprints."""

import random

import xxhash

from strata.llm import simhash
from strata.llm.components import connected_components


def plain_fingerprint(text):
    words = [w for w in "".join(c if c not in " \t\n\x0b\x0c\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable, for {id: fingerprint}."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_fingerprint_bits():
    texts = [None, "", "one", "One two", "a b c d e f g A B C", "x\x1cy z w v", "\t\n", "Été ÉTÉ été a b", "r " * 500]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_masks_cover_every_pair_of_differing_bits():
    for radius in (1, 2):
        masks = simhash.covering_masks(radius)
        assert len(masks) == 2 ** (radius + 1) - 1
        assert all(any(not m & (1 << a | 1 << b) for m in masks) for a in range(64) for b in (range(64) if radius == 2 else [a]))


def test_components_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    texts += [t + " " + rng.choice(words) for t in texts * 3] + texts[:5] + [None, "", " ", "one", "one"]
    rows = [(i, t, "x", 1.0) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, node string, root double")).collect()
    prints = {i: simhash.fingerprint(t) for i, t, *_ in rows}
    want = plain_components(prints)
    assert len(set(want.values())) < 150
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in found} == {i: (prints[i], want[i]) for i in prints}


def test_links_within_a_dense_ball_and_along_a_chain(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    ball = {centre ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)}
    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(chain[-1] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    prints = dict(enumerate([*ball, *chain, *(rng.getrandbits(64) for _ in range(50))]))
    for radius in (1, 2):
        links = simhash.near_links(spark.createDataFrame([(simhash.signed(p),) for p in prints.values()], "fingerprint long"), radius).collect()
        assert all(0 < ((r["a"] ^ r["b"]) % 2**64).bit_count() <= radius for r in links)
        roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
        values = [simhash.signed(p) for p in prints.values()]
        for i, a in enumerate(values):
            for b in values[:i]:
                if ((a ^ b) % 2**64).bit_count() <= radius:
                    assert roots.get(a, a) == roots.get(b, b)


def test_one_copy_stays(spark):
    rows = [(5, "a b c d", "k"), (3, "a b c d", "k"), (None, "a b c d", "k"), (7, "e f g h", "k"), (7, "e f g h", "k"), (8, None, None), (None, "lone text", None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, extra_id string"))
    assert kept.columns == ["doc_id", "text", "extra_id"]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect() if r["text"]) == [(0, "lone text"), (3, "a b c d"), (7, "e f g h")]
    assert kept.count() == 4
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_an_id_with_two_texts_loses_neither_group(spark):
    rows = [(1, "a b c d"), (2, "a b c d"), (2, "other words stand here"), (3, "other words stand here")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [(1, "a b c d"), (2, "other words stand here")]
