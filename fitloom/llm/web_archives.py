"""Web archives (WARC 1.1) in which equal payloads are stored once.

Only the pages' headers are shuffled, by payload digest. The first page with a payload
is written as a response; later ones become revisit records that refer to it.
"""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fitloom.llm.grouping import written

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 16 << 20
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "written_at": "warc-date", "refers_to_record": "warc-refers-to"}
FIELDS = ["page_id", *HEADERS, "payload_digest", "payload_bytes"]


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a payload in upper-case base32, as archives state it."""
    hexadecimal = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexadecimal, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages that repeat the payload of another one: page_id, payload_digest, and ``refers_to``.

    ``headers`` has page_id, payload_digest and payload_bytes. Of pages with equal payloads
    of at least ``least_bytes`` bytes, the others refer to the one with the smallest page_id.
    """
    key = ["payload_digest", "payload_bytes"]
    headers = written(headers.where(F.col("payload_bytes") >= least_bytes))
    first = headers.groupBy(*key).agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages"))
    first = written(first.where("pages > 1").drop("pages"))  # a table, so that Spark can split the join at a very common payload
    return headers.join(first, key).where("page_id > refers_to").select("page_id", "payload_digest", "refers_to").distinct()


def _record_id(page_id: Column, digest: Column) -> Column:
    name = F.md5(F.concat_ws(":", page_id.cast("string"), digest))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _lines(*lines: Column | str) -> Column:
    """Header lines; one that is null is left out."""
    return F.concat(F.concat_ws("\r\n", *[F.lit(line) if isinstance(line, str) else line for line in lines]), F.lit("\r\n\r\n"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, compression: str = "gzip", pages_per_file: int = 10_000) -> str:
    """Write one record for each page to new archive files in the folder ``path``, and return it.

    ``pages`` has page_id, url and html; the payload is the html in UTF-8, null as an empty one.
    Every record gets fresh headers. The page's id is kept in an extra header, ``Page-ID``. Control
    characters and spaces of a url are escaped; a null url becomes ``urn:page:`` and the id.

    Copies of a page, equal in id and payload, are each written as the first of them
    would be. Pages without an id are left out. Extra columns are ignored. Pages are
    written where they are read unless the revisits are too many to broadcast.
    """
    payload = F.coalesce("html", F.lit(""))
    given = pages.where("page_id is not null").select("page_id", "url", payload.alias("html"))
    given = given.withColumns({"payload_digest": payload_digest(F.col("html")), "payload_bytes": F.octet_length("html").cast("long")})
    revisits = written(resolve_revisits(given.select("page_id", "payload_digest", "payload_bytes"), least_bytes))
    found = given.join(revisits, ["page_id", "payload_digest"], "left")

    again = F.col("refers_to").isNotNull()
    digest, now = F.col("payload_digest"), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    url = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.concat(F.lit("urn:page:"), F.col("page_id")))
    answer = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", F.concat(F.lit("Content-Length: "), "payload_bytes"))
    block = F.when(again, answer).otherwise(F.concat(answer, "html"))
    head = _lines(
        VERSION, F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"), digest)),
        F.concat(F.lit("WARC-Target-URI: "), url), f"WARC-Date: {now}", F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest),
        F.when(again, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to"), digest))),
        F.concat(F.lit("Page-ID: "), "page_id"), "Content-Type: application/http;msgtype=response",
        F.concat(F.lit("Content-Length: "), F.octet_length(answer) + F.when(again, 0).otherwise(F.col("payload_bytes"))))
    text = F.concat(head, block, F.lit("\r\n\r"))  # the writer ends each record with the last line feed
    (found.select(text.alias("value")).write.option("compression", compression).option("lineSep", "\n")
     .option("maxRecordsPerFile", pages_per_file).text(path))
    return path


def _records_in(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive; an incomplete record is an error."""
    file = io.BytesIO(content)
    stream = gzip.open(file) if content[:2] == b"\x1f\x8b" else file
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:80]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {headers.get('warc-record-id')} ends after {len(block)} of {length} bytes")
        yield headers, block


def _read(payloads: bool):
    schema = pa.schema([*[(name, pa.int64() if name in ("page_id", "payload_bytes") else pa.string()) for name in FIELDS],
                        *[("payload", pa.binary())] * payloads])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for content in (c for b in batches for c in b.column("content")):
            for headers, block in _records_in(content.as_py()):
                http = headers.get("content-type", "").startswith("application/http")
                body = None if headers.get("warc-type") == "revisit" else block.partition(b"\r\n\r\n")[2] if http else block
                row = {field: headers.get(name) for field, name in HEADERS.items()}
                row["page_id"] = int(headers["page-id"]) if "page-id" in headers else None
                if body is not None:
                    row |= {"payload_digest": b32encode(sha1(body).digest()).decode(), "payload_bytes": len(body), "payload": body}
                rows.append(row if payloads else {k: v for k, v in row.items() if k != "payload"})
                size += len(block) * payloads
                if size > BATCH_BYTES or len(rows) == 10_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row for each record of the archives in a folder, plain or gzipped, whoever wrote them.

    Records are told apart by their stated length, so a payload may hold anything, archives
    included. ``payload_digest`` and ``payload_bytes`` are taken from the payload itself;
    a revisit record has none until ``follow_revisits`` finds it. Damaged archives fail.
    """
    kinds = [f"{name} {'long' if name in ('page_id', 'payload_bytes') else 'string'}" for name in FIELDS]
    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(_read(payloads), ", ".join([*kinds, *["payload binary"] * payloads])))


def follow_revisits(records: DataFrame) -> DataFrame:
    """Give revisit records the digest and size of the payload that they refer to, and that page's id as ``refers_to``.

    A revisit whose original is not among the records keeps nulls there.
    """
    found = written(records.select(*FIELDS))
    originals = written(found.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.min("page_id").alias("refers_to"), F.min("payload_digest").alias("_digest"), F.min("payload_bytes").alias("_bytes")))
    return (found.join(originals, "refers_to_record", "left")
            .select("page_id", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"),
                    F.coalesce("payload_digest", "_digest").alias("payload_digest"), "record_type", "refers_to", "record_id", "target_uri", "written_at"))
