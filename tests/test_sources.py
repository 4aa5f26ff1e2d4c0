"""Delimited-text readers and stream ingestion, on small files the tests write."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T
from fitloom.streaming import ingest

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("h", T.StringType()), T.StructField("n", T.IntegerType()),
                       T.StructField("at", T.TimestampType())])


def _write(folder: str, name: str, text: str) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_ingest_survives_restarts_and_quarantines_bad_lines(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{root}/landing"
    header = "id;name;h;n;at\n"
    batches = [
        header + "1;ann;1,62;3;2026-03-02T00:00:00Z\n1;ann;1,62;3;2026-03-02T00:00:00Z\n",
        # The third line below is made up for the test: a number that does not parse.
        header + '2;"";;;2026-03-02T01:00:00Z\n3;cy;1,5;x9;2026-03-02T02:00:00Z\n',
        header + "4;dee;1,7;4;2026-03-01T23:00:00Z\n",
    ]
    for i, text in enumerate(batches):
        _write(f"{landing}/d{i}", "part.csv", text)
        q = ingest.ingest_readings(spark, f"{landing}/*", f"{root}/table", f"{root}/ckpt",
                                   f"{root}/bad", schema=SCHEMA)
        q.awaitTermination()
    # A restart with nothing new reads no file twice.
    ingest.ingest_readings(spark, f"{landing}/*", f"{root}/table", f"{root}/ckpt",
                           f"{root}/bad", schema=SCHEMA).awaitTermination()
    rows = sorted(ingest.read_ingested(spark, f"{root}/table", SCHEMA).collect())
    assert [r.id for r in rows] == [1, 1, 2, 4]
    assert rows[2].name == "" and rows[2].h is None
    bad = [r.value for r in ingest.read_quarantine(spark, f"{root}/bad").collect()]
    assert len(bad) == 1 and bad[0].startswith("3;cy")


def test_two_streams_append_to_one_table(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in (1, 2):
        _write(f"{root}/landing{i}", "part.csv", f"id;name;h;n;at\n{i};ann;1,62;3;2026-03-02T00:00:00Z\n")
        ingest.ingest_readings(spark, f"{root}/landing{i}", f"{root}/table", f"{root}/ckpt{i}",
                               f"{root}/bad", schema=SCHEMA).awaitTermination()
    assert sorted(r.id for r in ingest.read_ingested(spark, f"{root}/table", SCHEMA).collect()) == [1, 2]
