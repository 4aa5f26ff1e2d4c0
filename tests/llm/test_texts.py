"""Duplicate search, removal and counting of texts, against brute force on small made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

import fitloom.llm.near_duplicates as near
import fitloom.llm.repeats as repeats
import fitloom.llm.suffix_dedup as suffix_dedup
from fitloom.llm.substring_dedup import remove_repeated_passages
from fitloom.llm import token_counts as token_counts_module
from fitloom.llm.token_counts import SPACE, Pieces, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, start int, key string"


def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, repeated words, odd spaces, long and empty ones."""
    rng = np.random.default_rng(3)
    new = lambda n: [f"w{i}" for i in rng.integers(0, 4_000, n)]
    base, passage = new(300), new(70)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "one", 5: "née  　x\vy", 6: "a" * 900, 7: "la " * 400}
    for i in range(10, 24):
        words = list(base)
        words[int(rng.integers(0, 300))] = f"changed{i}"
        out[i] = " ".join(words)
    for i in range(30, 45):
        out[i] = " ".join([*new(int(rng.integers(0, 90))), *passage, *new(40)])
    out |= {50: " ".join(base), 51: " ".join(base), 52: "\n".join(base), 60: " ".join(new(20_000))}
    return out


@pytest.fixture(scope="module")
def documents(spark):
    """The texts with further columns, some of whose names the operators use themselves."""
    rows = [(i, t, None if i % 3 else "en", i, "k") for i, t in texts().items()]
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("block", [1_000, 4])
def test_near_duplicates_equal_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    got = {r.doc_id: r for r in near.near_duplicates(documents).collect()}
    sets = {}
    for i, text in texts().items():
        words = WORD.findall(text or "")
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    links = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            todo = [j for k in todo for j in links[k] if j not in seen and not seen.add(j)]
        assert got[i].class_id == min(seen)


def test_copies_of_a_row_are_one_document(documents):
    once, twice = (sorted(near.near_duplicates(d).collect()) for d in (documents, documents.union(documents.where("doc_id % 2 = 0"))))
    assert twice == once


@pytest.mark.parametrize("crowd", [10_000, 1])
def test_passages_go_where_an_earlier_document_has_them(documents, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    got = {r.doc_id: r for r in remove_repeated_passages(documents, carry=["lang", "key"]).collect()}
    words = {i: WORD.findall(t or "") for i, t in texts().items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for j in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][j:j + 50]), i)
    removed = 0
    for i, own in words.items():
        gone = {k for j in range(len(own) - 49) if first[tuple(own[j:j + 50])] < i for k in range(j, j + 50)}
        assert got[i].kept == " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].carried.key) == (len(own), len(gone), "k")
        removed += len(gone)
    assert removed > 1_000


@pytest.mark.parametrize("crowd", [10_000, 1])
def test_strings_go_wherever_they_repeat(documents, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_strings(documents).collect()}
    data = {i: (t or "").encode() for i, t in texts().items()}
    counts = Counter(d[j:j + 200] for d in data.values() for j in range(len(d) - 199))
    for i, own in data.items():
        gone = np.zeros(len(own) + 1, dtype=int)
        for j in range(len(own) - 199):
            if counts[own[j:j + 200]] > 1:
                gone[j:j + 200] = 1
        assert bytes(got[i].kept) == bytes(b for b, g in zip(own, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed) == (len(own), gone.sum())
        assert got[i].n_spans == (np.diff(gone, prepend=0) == 1).sum()
    assert got[6].n_removed == 900


def test_merged_transforms_find_repeats_of_small_shards(monkeypatch):
    rng = np.random.default_rng(0)
    for _ in range(100):
        monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", int(rng.integers(5, 80)))
        width = int(rng.choice([7, 8, 10, 12, 16, 24]))
        strings = [rng.integers(0, 2, rng.integers(width, 60)).astype(np.uint8) for _ in range(rng.integers(1, 12))]
        counts = Counter(bytes(s[i:i + width]) for s in strings for i in range(len(s) - width + 1))
        want = [i + width <= len(s) and counts[bytes(s[i:i + width])] > 1 for s in strings for i in range(len(s))]
        ends = np.cumsum([0, *map(len, strings)])
        assert suffix_dedup.repeated_suffixes(np.concatenate(strings), ends, width).tolist() == want


@pytest.mark.parametrize("long", [2_000, 3])
def test_tokens_equal_the_best_cut_of_each_word(documents, monkeypatch, long):
    monkeypatch.setattr(token_counts_module, "LONG_WORD", long)
    monkeypatch.setattr(token_counts_module, "STRIDE", 5 if long == 3 else 1 << 18)
    scores = {SPACE + b"w": -2.0, SPACE: -3.0, b"1": -1.5, b"12": -2.5, b"la": -1.0, SPACE + b"la": -1.2, b"aa": -1.9, b"a": -1.0,
              "é".encode(): -4.0, b"w": -3.0}
    pieces = Pieces(dict(scores))

    def tokens(word: str) -> int:
        data = SPACE + word.encode()
        best = [(0.0, 0)]
        for end in range(1, len(data) + 1):
            found = (-np.inf, 0)
            for begin in range(max(0, end - 8), end):
                own = pieces.scores.get(data[begin:end])
                if own is not None and best[begin][0] + own > found[0]:
                    found = best[begin][0] + own, best[begin][1] + 1
            best.append(found)
        return best[-1][1]

    for r in token_counts(documents, pieces).collect():
        words = WORD.findall(texts()[r.doc_id] or "")
        assert (r.n_words, r.n_tokens) == (len(words), sum(map(tokens, words)))


def test_empty_tables_give_empty_results(nothing):
    for found in (near.near_duplicates(nothing), remove_repeated_passages(nothing), suffix_dedup.remove_repeated_strings(nothing),
                  token_counts(nothing, Pieces({b"a": -1.0}))):
        assert found.count() == 0


def test_a_word_of_a_megabyte_is_counted(spark):
    rows = spark.createDataFrame([(1, "ab" * 500_000), (2, "ab c")], "doc_id long, text string")
    pieces = Pieces({b"ab": -1.0, b"abab": -1.5, SPACE: -1.0, SPACE + b"c": -1.0})
    assert {r.doc_id: r.n_tokens for r in token_counts(rows, pieces).collect()} == {1: 250_001, 2: 3}
