"""Archives: exact round trips in small chunks, and revisits."""

import gzip
import hashlib

from strata.llm import queries, warc

PAGES = "page_id long, url string, html string"


def test_round_trip_in_chunks(spark):
    pages = [(1, "http://a.example/ x", "é" * 5000 + "\r\n\r\nWARC/1.1\r\n"), (2, None, None), (3, "http://b.example", ""), (4, "u", "é" * 5000 + "\r\n\r\nWARC/1.1\r\n"), (None, "n", "no id")]
    archives = warc.write_archives(spark.createDataFrame(pages, PAGES), file_bytes=3000)
    assert archives.count() > 1 and archives.agg({"records": "sum"}).first()[0] == len(pages)
    chunks = warc.read_archives(archives, chunk_bytes=1000).collect()
    assert max(len(c["data"]) for c in chunks) <= 1000
    for page_id, _, html in pages:
        own = sorted((c for c in chunks if c["record_id"] == f"urn:page:{'' if page_id is None else page_id}"), key=lambda c: c["chunk"])
        payload = (html or "").encode()
        if page_id == 4:
            assert own[0]["record_type"] == "revisit" and own[0]["refers_to"] == "urn:page:1" and len(own) == 1
        else:
            assert b"".join(c["data"] for c in own) == payload
            assert [c["payload_digest"] for c in own] == [hashlib.sha256(payload[:1000 * (i + 1)]).hexdigest() for i in range(len(own))]
        assert (own[-1]["last"], own[-1]["payload_bytes"], own[-1]["payload_digest"]) == (True, len(payload), hashlib.sha256(payload).hexdigest())


def test_pages_match_plain_rules(spark, folder, small):
    # Made-up pages: copies of a long and of a short payload.
    pages = [(i, f"http://x.example/{i}", ["long " * 30, "short", None, f"page {i} " * 20][i % 4]) for i in range(40, 0, -1)]
    for where in (folder(("pages", pages, PAGES)), small):
        rows = [(r["page_id"], (r["html"] or "").encode()) for r in spark.read.parquet(f"{where}/pages.parquet").collect()]
        first = {}
        for i, payload in sorted(rows):
            first.setdefault(payload, i)
        want = set()
        for i, payload in rows:
            again = len(payload) >= 100 and first[payload] != i
            want.add((i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first[payload] if again else None))
        got = queries.archived_pages(spark, where).collect()
        assert len(got) == len(rows) and {tuple(r) for r in got} == want


def record(kind: str, block: bytes, *headers: str) -> bytes:
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}>", *headers, f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark, tmp_path):
    """Made-up records as crawlers write them; a compressed archive has one member for each."""
    http = "Content-Type: application/http; msgtype=response"
    records = [record("warcinfo", b"software: x\r\n"), record("request", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http; msgtype=request"),
               record("response", b"20240301\r\n\r\nexample. 300 IN A 192.0.2.1\n", "WARC-Target-URI: dns:example", "Content-Type: text/dns"),
               record("revisit", b"", "WARC-Payload-Digest: sha1:ABC", "WARC-Refers-To: <urn:uuid:old>"), record("revisit", b"HTTP/1.1 304 Not Modified\r\nServer: x", http),
               record("response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody", http)]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    for name in ("a.warc", "b.warc.gz"):
        got = warc.read_archives(spark.createDataFrame([(f"file://{tmp_path}/{name}",)], "path string")).collect()
        assert [(r["record_type"], r["refers_to"], bytes(r["data"]), r["payload_bytes"]) for r in got] == [
            ("response", None, b"20240301\r\n\r\nexample. 300 IN A 192.0.2.1\n", 40), ("revisit", "urn:uuid:old", b"", None), ("revisit", None, b"", None), ("response", None, b"body", 4)]
        assert [r["payload_digest"] for r in got][1:] == ["sha1:ABC", None, hashlib.sha256(b"body").hexdigest()]


def test_rows_that_repeat_the_smallest_id_are_all_originals(spark):
    pages = spark.createDataFrame([(1, "u", "x" * 200), (1, "u", "x" * 200), (2, "u", "x" * 200)], PAGES)
    assert sorted((r["page_id"], r["original"]) for r in warc.mark_revisits(pages).collect()) == [(1, None), (1, None), (2, 1)]


def test_no_pages(spark, folder):
    assert queries.archived_pages(spark, folder(("pages", [], PAGES))).count() == 0
