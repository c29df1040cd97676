"""Web archives (WARC 1.1): write pages as records, and read archives of any writer back.

A long record may be split: its first segment is followed by continuation records, which name
the first one as their origin, count upwards and end with the total length. They may lie in
other files. The reader groups them by that origin, orders them by number, checks the length
and only then undoes the chunked framing in which web servers send pages of unknown size.

The writer stores equal payloads once: the page with the greatest id keeps the payload, and
the others get a revisit record that refers to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.steps import stored
from strata.session import new_run_dir, ship_package

SEGMENT_BYTES = 1 << 13  # a record's block continues in further records beyond this
ARCHIVE_BYTES = 1 << 28  # compressed size after which a task starts another file
CHUNK_BYTES = 1 << 12  # of the chunked framing
BATCH_BYTES = 1 << 23  # of payloads that the reader hands over at once
COPY_GROUPS = 32  # parts into which the copies of one payload are dealt
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "id string, type string, url string, digest string, refers_to string"
PAGE = f"{RECORD}, payload binary, payload_bytes long"
SEGMENT = f"{RECORD}, number int, total long, block binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


# --- writing -------------------------------------------------------------------------------

def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    return gzip.compress(f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n", 1)


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    parts = [payload[k : k + CHUNK_BYTES] for k in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in [*parts, b""])


def page_records(name: str, url: str | None, date: str, digest: str, size: int, payload: bytes | None,
                 refers_to: str | None, segment_bytes: int) -> Iterator[bytes]:
    """The packed records of one page; without a payload, a revisit of ``refers_to``."""
    if url is not None:  # a line break would end the header
        url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
               "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}",
               "Content-Type": "application/http;msgtype=response"}
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        yield _record(headers | {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<{refers_to}>"},
                      f"{head}Content-Length: {size}\r\n\r\n".encode())
        return
    block = f"{head}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    if len(block) <= segment_bytes:
        yield _record(headers, block)
        return
    yield _record(headers | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        last = start + segment_bytes >= len(block)
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>", "WARC-Date": date,
                       "WARC-Segment-Origin-ID": f"<{name}>", "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if last else None}, block[start : start + segment_bytes])


def _name(page_id: Column, digest: Column) -> Column:
    # Nothing refers to pages without an id, so theirs can be random, which keeps their records apart.
    return F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), digest,
                    F.when(page_id.isNull(), F.concat(F.lit(":"), F.uuid())).otherwise(""))


def page_id_of(name: Column) -> Column:
    """The page id in the identifier of a record that ``write_archives`` made."""
    return F.nullif(F.get(F.split(name, ":"), F.lit(2)), F.lit("")).cast("long")


def write_archives(pages: DataFrame, min_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as gzipped archives; returns the stored list of their files.

    The payload is the html in UTF-8, empty if missing. Of equal payloads of at least ``min_bytes``
    the one with the greatest page_id is a response, and the others revisit it. Rows that repeat both
    page_id and payload are each written like the first; pages without an id revisit others but are
    never revisited. A missing url is left out, and spaces and control characters in one are escaped.
    ``folder`` must be new and one that all executors reach; by default it lies in the session's
    shared folder. Files of lost attempts stay there, but are not on the list.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = folder or new_run_dir(spark, "archives")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = None

        def close() -> pa.RecordBatch:
            size = stream.tell()
            stream.close()
            return pa.RecordBatch.from_pydict({"file": [path], "bytes": [size]})

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.cast(in_bytes(batch.schema)).columns), strict=True):
                name, url, digest, size, payload, refers_to = row
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                for record in page_records(name, url, date, digest, size, payload, refers_to, segment_bytes):
                    if stream is None:
                        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                        store, local = _open(path)
                        store.create_dir(local.rpartition("/")[0])
                        stream = store.open_output_stream(local, compression=None)
                    stream.write(record)
                    if stream.tell() >= ARCHIVE_BYTES:
                        yield close()
                        stream = None
        if stream is not None:
            yield close()

    def in_bytes(schema: pa.Schema) -> pa.Schema:
        return schema.set(4, schema.field(4).with_type(pa.binary()))

    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html).alias("digest"),
                        F.octet_length(html).cast("long").alias("size"),
                        F.pmod(F.xxhash64("page_id", "url"), F.lit(COPY_GROUPS)).cast("int").alias("dealt"))
    # Only payloads that occur repeatedly are looked up, each once for every part of its copies.
    kept = rows.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
    kept = kept.where("n > 1 AND kept IS NOT NULL").select("digest", "kept", F.explode(
        F.sequence(F.lit(0), F.lit(COPY_GROUPS - 1))).alias("dealt"))
    rows = rows.join(kept, ["digest", "dealt"], "left")
    again = F.col("kept").isNotNull() & ~F.col("kept").eqNullSafe(F.col("page_id"))
    rows = rows.select(_name(F.col("page_id"), F.col("digest")), "url", "digest", "size", F.when(~again, F.col("html")),
                       F.when(again, _name(F.col("kept"), F.col("digest"))))
    return stored(rows.mapInArrow(write, "file string, bytes long"), f"{folder}/files")


# --- reading -------------------------------------------------------------------------------

def _headers(stream) -> dict[str, str]:
    found = {}
    while line := stream.readline().strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, named in lower case, and block of every record in an unpacked archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a web archive: a record starts with {line[:20]!r}")
        headers = _headers(stream)
        block = stream.read(size := int(headers["content-length"]))
        if len(block) != size:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut off")
        yield headers, block


def unchunked(body: bytes) -> bytes:
    """The payload in a body with chunked transfer framing."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        if line < 0:
            raise ValueError("a chunked body is cut off")
        size = int(body[at:line].partition(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2
        if at > len(body):
            raise ValueError("a chunked body is cut off")


def http_payload(block: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    headers = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.decode("latin-1").partition(":")
        headers[name.strip().lower()] = value.strip()
    return headers, unchunked(body) if headers.get("transfer-encoding", "").lower() == "chunked" else body


def _page(record: tuple, block: bytes) -> tuple:
    """One row of ``PAGE`` from a whole record; a payload that differs from its digest raises an error."""
    name, kind, _, digest, _ = record
    headers, payload = http_payload(block)
    if kind == "revisit":  # it holds the headers alone
        size = headers.get("content-length")
        return *record, None, int(size) if size else None
    if digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"the payload of record {name} differs from its digest")
    return *record, payload, len(payload)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size_of: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[size_of] or b"") + 100
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


TEXTS = [pa.field(name, pa.string()) for name in ("id", "type", "url", "digest", "refers_to")]
PAGE_SCHEMA = pa.schema([*TEXTS, pa.field("payload", pa.binary()), pa.field("payload_bytes", pa.int64())])
SEGMENT_SCHEMA = pa.schema([*TEXTS, pa.field("number", pa.int32()), pa.field("total", pa.int64()), pa.field("block", pa.binary())])


def _read_files(files: Iterator[pa.RecordBatch], segmented: bool) -> Iterator[tuple]:
    """Pages from whole records, or the single segments of split ones."""
    for batch in files:
        for path in batch.column("file").to_pylist():
            store, local = _open(path)
            with store.open_input_stream(local, compression=None) as packed:
                stream = gzip.GzipFile(fileobj=packed) if path.endswith(".gz") else io.BufferedReader(packed)
                for headers, block in records(stream):
                    number, kind = headers.get("warc-segment-number"), headers["warc-type"]
                    if kind not in ("response", "revisit", "continuation") or (number is not None) != segmented:
                        continue
                    own = headers["warc-record-id"] if kind != "continuation" else headers["warc-segment-origin-id"]
                    record = (own.strip("<>"), kind, headers.get("warc-target-uri"),
                              headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                              headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None)
                    if segmented:
                        total = headers.get("warc-segment-total-length")
                        yield *record, int(number), int(total) if total else None, block
                    else:
                        yield _page(record, block)


def whole_records(segments: list[dict]) -> Iterator[tuple[tuple, bytes]]:
    """Put the segments of one origin together, which come ordered by number.

    Repeated records share their identifier; each number then occurs once for each of them. A missing
    segment or a length other than the last segment tells raises an error."""
    copies = sum(s["number"] == 1 for s in segments)
    for k in range(copies or 1):
        parts = segments[k :: copies or 1]
        first, block = parts[0], b"".join(s["block"] for s in parts)
        if [s["number"] for s in parts] != list(range(1, len(parts) + 1)) or len(block) != parts[-1]["total"]:
            raise ValueError(f"record {first['id']} lacks segments or has another length than it tells")
        yield tuple(first[f.name] for f in TEXTS), block


def read_archives(files: DataFrame) -> DataFrame:
    """The pages in archives: id, type, url, digest, refers_to, payload and payload_bytes of each.

    ``files`` lists the archives in column file. Type is response or revisit; a revisit has no payload
    of its own, and its payload_bytes are those that its headers tell. Other types of records are
    skipped. Damaged records, missing segments and payloads that differ from their digest raise an error.
    No files give no rows.
    """
    ship_package(files.sparkSession)
    # A listed file is one short row but much work, so each gets a task.
    each = files.select("file").repartition(max(1, files.count()))
    whole = each.mapInArrow(lambda batches: _batches(_read_files(batches, False), PAGE_SCHEMA, 5), PAGE)
    segments = each.mapInArrow(lambda batches: _batches(_read_files(batches, True), SEGMENT_SCHEMA, 7), SEGMENT)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (_page(*whole) for batch in batches for row in batch.column("segments") for whole in whole_records(row.as_py()))
        return _batches(found, PAGE_SCHEMA, 5)

    first = [F.struct("number", "total", *(f.name for f in TEXTS), "block")]
    grouped = segments.groupBy(F.col("id").alias("origin")).agg(F.sort_array(F.collect_list(*first)).alias("segments"))
    return whole.union(grouped.select("segments").mapInArrow(join, PAGE))
