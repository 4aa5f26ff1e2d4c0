"""The manifest against a plain tree of digests, on made-up documents."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fitloom.llm.manifest import path_digest, prove_documents

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, path int, root int, digest string, `group` int"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(nodes: list[str]) -> tuple[str, list[str]]:
    """The top of a tree and, for each leaf, its siblings' digests from the leaf up."""
    paths, at, places = [""] * len(nodes), nodes, list(range(len(nodes)))
    while len(at) > 1:
        for i, place in enumerate(places):
            run = place // 8 * 8
            paths[i] += "".join(at[run:place] + at[place + 1:run + 8])
        at = [h(*at[i:i + 8]) for i in range(0, len(at), 8)]
        places = [p // 8 for p in places]
    return at[0], paths


def expected(rows) -> dict[int, tuple]:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])):
        groups.setdefault(row[2], []).append(row)
    tops = {lang: climb([leaf(r) for r in own]) for lang, own in groups.items()}
    root, above = climb([top for top, _ in tops.values()])
    return {row[0]: (leaf(row), top, root, h(path + up)) for (lang, own), (top, paths), up in zip(groups.items(), tops.values(), above)
            for row, path in zip(own, paths)}


def made_up(sizes: dict[str | None, int]) -> list[tuple]:
    """Documents with nulls, empty texts and odd characters; the last columns bear names that the tree uses itself."""
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    return [(i * 3 - 50, [None, "", "web"][i % 3], lang, None if i % 7 == 0 else i, [None, "", "Größe A", "x" * 500][i % 4], 1, 2, "d", 3)
            for i, lang in enumerate(langs)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {"en": 9, None: 1, "": 2}, {"en": 5_000, "de": 513, None: 64, "é": 65, "z": 1},
                                   {f"l{i}": 1 for i in range(70)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = made_up(sizes)
    documents = spark.createDataFrame(rows, COLUMNS).repartition(5)
    got = prove_documents(documents).withColumn("proof", path_digest()).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in got} == expected(rows)
    assert len(got) == len(rows) and all(r.verified and r.folded_root == r.root for r in got)


def test_changed_and_missing_documents_are_found(spark):
    documents = spark.createDataFrame(made_up({"en": 100, "de": 9}), COLUMNS)
    received = documents.where("doc_id <> 1").withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    same = {r.doc_id for r in documents.where("doc_id <> 1 and (doc_id % 2 <> 0 or text is null or text = lower(text))").collect()}
    got = prove_documents(documents, received).collect()
    assert {r.doc_id for r in got if r.verified} == same and len(got) == 109
    assert [r.folded_root for r in got if r.doc_id == 1] == [None]


def test_repeated_rows_and_empty_tables(spark):
    documents = spark.createDataFrame(made_up({"en": 20}), COLUMNS)
    twice = prove_documents(documents.union(documents)).collect()
    assert len(twice) == 40 and all(r.verified for r in twice)
    assert prove_documents(documents.limit(0)).count() == 0
