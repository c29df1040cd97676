"""Web archives: written pages come back whole, and archives of other writers are put together right."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm import web_archives as wa

PAGES = "page_id long, url string, html string, digest string, type string"


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_back(spark, rows, **options):
    pages = spark.createDataFrame([(*row, "own", "own") for row in rows], PAGES).repartition(3)
    return wa.read_archives(wa.write_archives(pages, **options)).withColumn("page_id", wa.page_id_of(F.col("id"))).withColumn(
        "kept", wa.page_id_of(F.col("refers_to"))).collect()


def test_pages_round_trip(spark):
    long = "é\r\n\r\n0\r\n" * 5000
    rows = [(1, "http://a/ b\n", long), (2, None, None), (3, "u", ""), (4, "u", "short"), (5, "u", long), (6, "u", "short"), (7, "u", "x")]
    got = {r.page_id: r for r in read_back(spark, rows)}
    assert len(got) == len(rows)
    for i, _, html in rows:
        payload, kept = (html or "").encode(), {1: 5, 2: 3, 4: 6}.get(i)
        assert (got[i].digest, got[i].payload_bytes, got[i].kept) == (sha1(payload), len(payload), kept)
        assert (got[i].type, got[i].payload) == (("revisit", None) if kept else ("response", payload))
    assert got[1].url == "http://a/%20b%0A" and got[2].url is None


def test_only_long_payloads_are_stored_once(spark):
    got = read_back(spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], min_bytes=3)
    assert {r.page_id: r.kept for r in got} == {1: None, 2: None, 3: 4, 4: None}


def test_repeated_rows_and_pages_without_id(spark):
    rows = [(1, "u", "y" * 99), (1, "u", "y" * 99), (None, "u", "y" * 99), (None, "u", "z" * 99), (None, "u", "z" * 99)]
    got = read_back(spark, rows, segment_bytes=40)
    assert sorted((r.page_id or 0, r.type, r.kept or 0, r.payload_bytes) for r in got) == [
        (0, "response", 0, 99), (0, "response", 0, 99), (0, "revisit", 1, 99), (1, "response", 0, 99), (1, "response", 0, 99)]


def test_no_pages_and_no_files(spark):
    assert read_back(spark, []) == []


def record(kind, block, **headers):
    names = "".join(f"{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.0\r\nWARC-Type: {kind}\r\n{names}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


@pytest.fixture
def archive(spark, tmp_path):
    def write(*files):
        paths = []
        for i, content in enumerate(files):
            paths.append((str(tmp_path / f"{i}.warc{'.gz' if i else ''}"),))
            with open(paths[-1][0], "wb") as out:
                out.write(gzip.compress(content) if i else content)
        return wa.read_archives(spark.createDataFrame(paths, "file string"))

    return write


BLOCK = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n4;name=x\r\nWiki\r\n6\r\npedia \r\n0\r\nTrailer: t\r\n\r\n"


def segments(total=len(BLOCK)):
    """A record in three segments, made up for the test."""
    return (record("response", BLOCK[:50], WARC_Record_ID="<urn:a>", WARC_Segment_Number=1),
            record("continuation", BLOCK[50:60], WARC_Record_ID="<urn:b>", WARC_Segment_Origin_ID="<urn:a>", WARC_Segment_Number=2),
            record("continuation", BLOCK[60:], WARC_Record_ID="<urn:c>", WARC_Segment_Origin_ID="<urn:a>", WARC_Segment_Number=3,
                   WARC_Segment_Total_Length=total))


def test_segments_lie_in_any_file_and_order(archive):
    one, two, three = segments()
    info = record("warcinfo", b"software: other", WARC_Record_ID="<urn:i>")
    plain = record("response", b"HTTP/1.1 200 OK\r\n\r\nplain", WARC_Record_ID="<urn:p>", WARC_Target_URI="http://p")
    got = {r.id: (r.url, r.payload) for r in archive(info + three, two + plain, one).collect()}
    assert got == {"urn:a": (None, b"Wikipedia "), "urn:p": ("http://p", b"plain")}


def test_missing_segments_wrong_lengths_and_digests_are_told(archive):
    one, two, three = segments()
    for files in ((one + three,), (one + two,), (two + three,), (one + two + segments(total=7)[2],)):
        with pytest.raises(Exception, match="lacks segments"):
            archive(*files).collect()
    wrong = record("response", b"HTTP/1.1 200 OK\r\n\r\nplain", WARC_Record_ID="<urn:p>", WARC_Payload_Digest="sha1:" + sha1(b"other"))
    with pytest.raises(Exception, match="differs from its digest"):
        archive(wrong).collect()
    with pytest.raises(Exception, match="cut off"):
        archive(wrong[:-9]).collect()
