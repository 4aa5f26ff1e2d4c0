"""Round trips of pages through archives; all pages are made up for the test."""

from __future__ import annotations

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from fitloom.llm.web_archives import follow_revisits, read_archives, write_archives

ARCHIVE = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
TEXTS = [None, "", "a", "a", "Größe\r\n\r\nB", ARCHIVE, "\r\n\r\n" + ARCHIVE * 2, "x" * 300_000, "\n", "a"]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i * 7 % 101, [None, "http://a.example/x y\r\nWARC-Type: z", "http://ü.example/"][i % 3], TEXTS[i % 10], "text", -1, "d") for i in range(100)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, value string, payload_bytes long, payload_digest string").repartition(4)


@pytest.mark.parametrize(("least", "compression"), [(0, "gzip"), (2, "none")])
def test_pages_come_back(spark, pages, tmp_path, least, compression):
    path = write_archives(pages, f"{tmp_path}/archives", least, compression, pages_per_file=9)
    text = {r.page_id: r.html or "" for r in pages.collect()}
    first = {}
    for page in sorted(text):
        first.setdefault(text[page], page)
    records = read_archives(spark, path)
    assert {r.page_id: r.payload.decode() for r in records.where("record_type = 'response'").collect()} == {
        p: t for p, t in text.items() if first[t] == p or len(t.encode()) < least}
    rows = follow_revisits(records).collect()
    assert len(rows) == 100
    for r in rows:
        data = text[r.page_id].encode()
        revisit = first[text[r.page_id]] != r.page_id and len(data) >= least
        assert (r.payload_bytes, r.payload_digest) == (len(data), b32encode(sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", first[text[r.page_id]]) if revisit else ("response", None))
        assert "\n" not in r.target_uri and " " not in r.target_uri


def test_repeated_rows_and_empty_tables(spark, pages, tmp_path):
    twice = pages.union(pages).union(pages.limit(1).withColumn("page_id", F.lit(None).cast("long")))
    rows = follow_revisits(read_archives(spark, write_archives(twice, f"{tmp_path}/twice"), payloads=False)).collect()
    assert len(rows) == 200 and len({r.record_id for r in rows}) == 100
    assert read_archives(spark, write_archives(pages.limit(0), f"{tmp_path}/none")).count() == 0


def test_archives_of_others(spark, tmp_path):
    other = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nContent-Length: 2\r\n\r\n\xff\x00\r\n\r\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(other) + gzip.compress(other))  # one member for each record
    assert [(r.page_id, r.payload_bytes, bytes(r.payload)) for r in read_archives(spark, str(tmp_path)).collect()] == [(None, 2, b"\xff\x00")] * 2
    (tmp_path / "b.warc").write_bytes(other[:-6])
    with pytest.raises(Exception, match="ends after 0 of 2 bytes"):
        read_archives(spark, str(tmp_path)).collect()
