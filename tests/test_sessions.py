"""Sessions from a stream whose events, made up for the test, come late and twice."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from fitloom.streaming.sessions import follow_sessions, read_sessions

SCHEMA = "reading_id long, user string, recorded_at timestamp, class string"
START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def deliver(spark, folder, number: int, rows: list[tuple]) -> set[tuple]:
    """Let events (id, user, minute, class) land, take up the stream again, and return the sessions in minutes."""
    events = [(i, user, START + timedelta(minutes=minute), kind) for i, user, minute, kind in rows]
    spark.createDataFrame(events, SCHEMA).write.parquet(f"{folder}/source/delivery={number}")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{folder}/source/*")
    follow_sessions(spark, stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    minute = lambda t: int((t.astimezone(timezone.utc) - START).total_seconds() // 60)
    return {(r.user, minute(r.started_at), minute(r.ended_at), r.readings, r.activity) for r in read_sessions(spark, f"{folder}/out").collect()}


def test_late_events_correct_written_sessions(spark, tmp_path):
    folder = str(tmp_path)
    assert deliver(spark, folder, 0, [(1, "a", 0, "walking"), (2, "a", 30, "sitting"), (3, "a", 90, "sitting"), (4, "b", 5, "walking"), (3, "a", 90, "sitting")]) == {
        ("a", 0, 30, 2, "sitting"), ("a", 90, 90, 1, "sitting"), ("b", 5, 5, 1, "walking")}
    # The late event joins two sessions; one that is known already changes nothing.
    assert deliver(spark, folder, 1, [(5, "a", 60, "walking"), (4, "b", 5, "walking"), (6, "c", 1, "x")]) == {
        ("a", 0, 90, 4, "sitting"), ("b", 5, 5, 1, "walking"), ("c", 1, 1, 1, "x")}
    assert deliver(spark, folder, 2, [(7, "a", -31, "y"), (8, "c", 31, "w")]) == {
        ("a", -31, -31, 1, "y"), ("a", 0, 90, 4, "sitting"), ("b", 5, 5, 1, "walking"), ("c", 1, 31, 2, "w")}
