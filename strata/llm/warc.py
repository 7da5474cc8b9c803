"""Web archives: writing WARC files and reading them as a table of chunks.

A record of any size is written and read in slices, and nothing ever holds a
whole archive. The reader turns records into rows of one chunk each, with the
digest of the payload so far; the last row of a record has the digest of it all.
"""

from __future__ import annotations

import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import staged
from strata.session import work_path

CHUNK_BYTES = 1 << 20
#: Smaller payloads are stored again instead of being referred to.
REVISIT_BYTES = 100
#: An archive file is closed once it holds this much.
FILE_BYTES = 1 << 30

CHUNKS = ("record_id string, refers_to string, record_type string, target_uri string, chunk int, data binary, "
          "payload_bytes long, payload_digest string, last boolean")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html`` with ``digest`` (SHA-256 of the payload) and ``original``.

    Among equal payloads of at least ``REVISIT_BYTES`` bytes the row with the smallest
    ``page_id`` is the original, and ``original`` names it in all others; else it
    is null. If several rows have that ``page_id``, all of them are originals. A null ``html`` is an empty payload.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2("html", 256))
    large = rows.where(F.octet_length("html") >= REVISIT_BYTES)
    repeated = (large.groupBy(F.col("digest").alias("of")).agg(F.min("page_id").alias("first"), F.count("*").alias("uses"))
                .where("uses > 1").select("of", "first"))
    joined = rows.join(staged(repeated, "payloads"), F.col("digest") == F.col("of"), "left")
    return joined.select("page_id", "url", "html", "digest", F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")).alias("original"))


def record_head(page_id: int | None, url: str | None, size: int, digest: str, original: int | None) -> bytes:
    """Everything of a record before its payload: the record's own headers and the response's."""
    uri = "".join((url or "about:blank").split())
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}", f"WARC-Target-URI: {uri}",
             f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if original is not None:
        lines += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{original}>"]
    lines.append(f"Content-Length: {len(http) + (size if original is None else 0)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(pages: DataFrame, folder: str | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record for each row of ``pages`` and return the archives' list: ``path``, ``bytes``, ``records``.

    ``folder`` is a place that all executors reach; by default it is a new one in the
    shared work folder. Every attempt of a task writes files of its own, and only
    those of the attempts that succeeded are listed, so a lost executor leaves no doubled records.
    """
    folder = folder or work_path(pages.sparkSession, "warc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, path, records = None, "", 0
        for b in batches:
            for page_id, url, html, digest, original in zip(*(b.column(c) for c in ("page_id", "url", "html", "digest", "original"))):
                if out is None:
                    path = f"{root}/{uuid.uuid4().hex}.warc"
                    out, records = store.open_output_stream(path), 0
                payload = html.as_buffer()
                out.write(record_head(page_id.as_py(), url.as_py(), payload.size, digest.as_py(), original.as_py()))
                for at in range(0, payload.size if original.as_py() is None else 0, CHUNK_BYTES):
                    out.write(payload.slice(at, min(CHUNK_BYTES, payload.size - at)))
                out.write(b"\r\n\r\n")
                records += 1
                if out.tell() >= file_bytes:
                    yield listed(path, out, records)
                    out = None
        if out is not None:
            yield listed(path, out, records)

    def listed(path: str, out: pa.NativeFile, records: int) -> pa.RecordBatch:
        size = out.tell()
        out.close()
        return pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"], "bytes": [size], "records": [records]})

    return staged(mark_revisits(pages).mapInArrow(run, "path string, bytes long, records long"), "archives")


def read_headers(stream: BinaryIO, most: int = 1 << 40) -> tuple[str, dict[str, str], int]:
    """The first line, the headers (names in lower case) and the number of bytes read, ``most`` at the most."""
    first = stream.readline(most)
    size, headers = len(first), {}
    while size < most and (line := stream.readline(most - size)):
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        headers[name.strip().lower()] = value.strip()
    return first.decode("utf-8", "replace").strip(), headers, size


def chunks_of(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Rows of the chunk table (``CHUNKS``) for every response and revisit of an archive.

    A block of another type than ``application/http``, such as a name server's answer, is all payload.
    """
    while True:
        version, head, _ = read_headers(stream)
        if not version:
            return
        if not version.startswith("WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        left = int(head["content-length"])
        kind = head.get("warc-type")
        if kind in ("response", "revisit"):
            _, http, size = read_headers(stream, left) if left and head.get("content-type", "").startswith("application/http") else ("", {}, 0)
            left -= size
            own = (head.get("warc-record-id", "").strip("<>") or None, head.get("warc-refers-to", "").strip("<>") or None, kind, head.get("warc-target-uri"))
            if kind == "revisit":
                length, digest = http.get("content-length", ""), head.get("warc-payload-digest")
                yield (*own, 0, b"", int(length) if length.isdecimal() else None, digest and digest.removeprefix("sha256:"), True)
            else:
                digest, total, n = hashlib.sha256(), 0, 0
                while left or not n:
                    data = stream.read(min(chunk_bytes, left))
                    if left and not data:
                        raise EOFError("the archive ends inside a record")
                    digest.update(data)
                    left, total = left - len(data), total + len(data)
                    yield (*own, n, data, total, digest.hexdigest(), not left)
                    n += 1
        while left:
            left -= len(stream.read(min(chunk_bytes, left))) or left
        stream.read(4)


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of all files listed in ``path``: see ``CHUNKS``.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) cover the payload up to the end of
    the chunk. A revisit is one row without data that states those of the whole
    payload it refers to, as far as its record tells them; a digest of another kind keeps its name. An empty payload is one empty chunk.
    Requests and other records are passed over, and files that end in ``.gz`` are unpacked on the way.
    """
    names = [x.split()[0] for x in CHUNKS.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for uri in b.column("path").to_pylist():
                store, path = fs.FileSystem.from_uri(uri)
                with io.BufferedReader(store.open_input_stream(path), CHUNK_BYTES) as stream:
                    rows, held = [], 0
                    for row in chunks_of(stream, chunk_bytes):
                        rows.append(row)
                        held += len(row[5]) + 200
                        if held >= 4 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    paths = archives.select("path")
    return paths.repartition(max(1, min(paths.count(), 10_000)), "path").mapInArrow(run, CHUNKS)
