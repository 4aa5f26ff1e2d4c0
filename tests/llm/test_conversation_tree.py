"""The tree of shared beginnings against a plain one, on conversations made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from fitloom.llm import conversation_tree
from fitloom.llm.conversation_tree import number_turns, shared_beginnings

COLUMNS = "conv_id long, turn long, role string, text string, node int, block int, depth int, words int"


def expected(turns: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, own in turns.items():
        for d in range(len(own) + 1):
            members.setdefault(tuple(own[:d]), []).append(conv)
    found = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(turns[c]) == len(node))
        found.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves),
                   saved, sha256(ends.encode()).hexdigest()))
    return found


def rows_of(turns: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    return [(conv, i - 1 if i else None, role or None, text or None, 1, 2, 3, 4) for conv, own in turns.items() for i, (role, text) in enumerate(own)]


def check(spark, turns: dict[int, list[tuple[str, str]]]) -> None:
    given = spark.createDataFrame(rows_of(turns), COLUMNS).repartition(6)
    got = [tuple(r) for r in shared_beginnings(given, spark.createDataFrame([(c,) for c in turns], "conv_id long")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(turns)


def test_tree_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "IDS_IN_A_PIECE", 7)
    draw = random.Random(5)
    turns = {}
    for conv in range(150):
        start = turns[draw.choice(list(turns))] if turns and draw.random() < 0.8 else []
        new = [(draw.choice(["user", "assistant", ""]), " ".join("a" * draw.randrange(3) for _ in range(draw.randrange(4)))) for _ in range(draw.randrange(12))]
        turns[conv * 3] = start[:draw.randrange(len(start) + 1)] + new if draw.random() < 0.8 else start
    check(spark, turns)


def test_long_conversations_and_conversations_without_turns(spark):
    long = [("user", f"word {i}") for i in range(100)]
    check(spark, {5: long, 2: long[:64], 9: long[:99] + [("user", "end")], 4: [], 7: long, 8: [("", "")]})
    check(spark, {5: []})


def test_ties_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, "z", "z"), (1, 0, "user", "a"), (1, 0, None, "c")],
                                 "conv_id long, turn long, role string, text string")
    got = [(r.role, r.text) for r in number_turns(rows).orderBy("position").collect()]
    assert got == [("z", "z"), (None, "c"), ("user", "a"), ("user", "a"), ("user", "b")]
    assert shared_beginnings(rows.limit(0)).count() == 0
    assert shared_beginnings(rows.withColumn("conv_id", F.lit(None).cast("long"))).count() == 0
