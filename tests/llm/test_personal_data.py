"""Personal data spans against the patterns applied plainly."""

import hashlib
import random
import re

from strata.llm import personal_data, queries
from tests.llm.conftest import DOCUMENTS, documents

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def plain(text):
    """Checked spans by the patterns themselves: counts, and the digest of all."""
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = {"email": list(EMAIL.finditer(text)), "ip": [m for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))],
             "card": [m for m in CARD.finditer(text) if 14 <= len(digits(m)) <= 19 and luhn(digits(m))],
             "phone": [m for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]}
    spans = sorted((m.start(), i, k, m.end()) for i, (k, ms) in enumerate(found.items()) for m in ms)
    joined = ",".join(f"{k}:{a}:{b}" for a, _, k, b in spans)
    return (*(len(ms) for ms in found.values()), hashlib.sha256(joined.encode()).hexdigest()), joined


# Made up for the test: none of these addresses and numbers belongs to anyone.
ODD = [None, "", "é a.b@c.de, x@y, @z.org u@v.w.x. a@b@c.d", "1.2.3.4.5.6.7.8 300.1.1.1 0001.2.3.255 1.2.3", "4111 1111 1111 1111 and 4111-1111-1111-1112",
       "12 4111 1111 1111 1111 1111", "+1 (678) 555-5272 +12 +1 555 + 1", "9" * 30_000, "a" * 30_000 + "@", "+" + " " * 5_000 + "1", "9" * 5_000 + "x", "@@@@ . @a.b", "1-1-1-1-1-1-1-1-1-1-1-1-1-1"]


def test_checked_spans_match_plain_patterns(spark, folder, small):
    for where, texts in ((folder(documents(ODD)), ODD), (small, None)):
        rows = {r["doc_id"]: r for r in queries.personal_data_spans(spark, where).collect()}
        texts = texts or [r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").collect()]
        assert len(rows) == len(texts)
        for i, text in enumerate(texts):
            want, spans = plain(text)
            assert tuple(rows[i][c] for c in ("n_email", "n_ip", "n_card", "n_phone", "base_sha256")) == want, text[:80]
            assert set(filter(None, spans.split(","))) <= set(filter(None, rows[i]["spans"].split(",")))


def test_trees_add_unmarked_numbers_and_spare_clean_text(spark):
    # Made-up numbers: half of the long ones have a wrong check digit and stand in stock lists.
    rows = []
    for i in range(300):
        digits = f"4{i:014d}"
        right = next(d for d in "0123456789" if luhn(digits + d))
        rows.append((4 * i, f"please charge card {digits}{right} today"))
        rows.append((4 * i + 1, f"stock={digits}{(int(right) + 1) % 10}/ 77 88 99 pieces"))
        rows.append((4 * i + 2, f"call me: +1 (555) 555-{i:04d} at noon"))
        rows.append((4 * i + 3, f"words only, number {i}"))
    rows.append((5000, "please charge card 12 4000000000000002 today"))
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(len(found[4 * i]["base"]) == 1 and len(found[4 * i + 2]["base"]) == 1 for i in range(300))
    assert not any(found[4 * i + 1]["selected"] or found[4 * i + 3]["selected"] for i in range(300))


def test_trees_add_phone_numbers_without_a_plus(spark):
    # Made-up numbers in made-up sentences; those of the numbers to find are written without the usual mark.
    rng = random.Random(3)
    call = ["call me at", "my phone is", "tel.", "mobile:", "fax"]
    other = ["order", "invoice no.", "part number", "ticket #", "tracking id"]
    number = lambda: f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    rows = []
    for i in range(400):
        rows.append((3 * i, f"{rng.choice(call)} +1 {number()} before noon"))
        rows.append((3 * i + 1, f"{rng.choice(other)} {rng.randint(100, 999)}-{rng.randint(100, 999)}-{rng.randint(1000, 9999)} has left"))
        rows.append((3 * i + 2, f"written on {rng.randint(1990, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)} by hand"))
    rows += [(5000, "call me at (555) 123-4567 before noon"), (5001, "order 555-123-4567 has left"), (5002, "written on 2024-11-12 by hand")]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(s) for s in found[5000]["selected"]] == [("phone", 11, 25)]
    assert not found[5001]["selected"] and not found[5002]["selected"]
    assert not any(found[i]["selected"] for i in range(1200))


def test_all_known_candidates_are_learned_from(spark, monkeypatch):
    fitted, fit = [], personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, rows: fitted.append(rows.count()) or fit(self, rows))
    known = spark.range(50_000).selectExpr("'card' kind", "id % 2 = 0 passed", "xxhash64(id) place", "array(double(id % 2)) features", "cast(null as array<double>) unmarked")
    _, thresholds = personal_data.fit_selector(known)
    assert fitted == [known.where("place % 2 = 0").count()]
    assert 0.5 <= thresholds["card"] <= 1


def test_overlapping_candidates_settle_on_the_likeliest():
    span = lambda a, b, p: {"kind": "card", "start": a, "end": b, "chance": p}
    kept = personal_data.resolve([span(0, 9, 0.7), span(5, 20, 0.9), span(20, 25, 0.6), span(30, 40, 0.9)], [{"start": 28, "end": 33}])
    assert [(s["start"], s["end"]) for s in kept] == [(5, 20), (20, 25)]


def test_no_documents(spark, folder):
    assert queries.personal_data_spans(spark, folder(("documents", [], DOCUMENTS))).count() == 0
