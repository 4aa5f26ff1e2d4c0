"""Quality, shards, mixing, packing and vector search, on small made-up rows and the sf0.01 tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from fitloom.llm import queries
from fitloom.llm.ball_tree import largest_products
from fitloom.llm.hash_search import nearest_neighbours
from fitloom.llm.line_quality import fit_quality, marginals, score_quality
from fitloom.llm.mixing import mix_sources
from fitloom.llm.packing import best_fit, pack_documents
from fitloom.llm.sharding import shard_documents

COLUMNS = "doc_id long, text string, source string, size long, shard int"


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts of very different length; a third of them equal, some null; clashing column names."""
    rng = np.random.default_rng(1)
    rows = [(i, None if i % 50 == 7 else "same text" if i % 3 == 0 else " ".join(["w"] * int(rng.pareto(1) * 20)),
             None if i % 11 == 0 else "hot" if i % 2 else f"s{i % 5}", -1, -1) for i in range(900)]
    return spark.createDataFrame(rows, COLUMNS).repartition(7)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_chain_marginals_equal_all_labellings():
    rng = np.random.default_rng(2)
    odds, links = rng.normal(size=9), rng.normal(size=(2, 2))
    rows = np.array([0, 4, 5, 9])
    got, pairs = marginals(odds, rows, links)
    want_pairs = np.zeros((2, 2))
    for low, high in zip(rows[:-1], rows[1:]):
        n, total, good = high - low, 0.0, np.zeros(high - low)
        counts = np.zeros((2, 2))
        for code in range(1 << n):
            label = [code >> i & 1 for i in range(n)]
            weight = math.exp(sum(odds[low + i] * (label[i] - 0.5) for i in range(n)) + sum(links[a, b] for a, b in zip(label, label[1:])))
            total += weight
            good += weight * np.array(label)
            for a, b in zip(label, label[1:]):
                counts[a, b] += weight
        assert np.allclose(got[low:high], good / total)
        want_pairs += counts / total
    assert np.allclose(pairs, want_pairs)


def test_quality_of_held_out_documents(spark, medium):
    found = queries.document_quality(spark, medium).join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").where("held_out")
    right, n = found.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.95


def test_odd_texts_get_a_score(spark, medium):
    documents = spark.read.parquet(f"{medium}/documents.parquet")
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(documents, labels)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "\n\n\n"), (4, "x" * 100_000), (5, "a\n" * 5_000), (5, "a\n" * 5_000)], "doc_id long, text string")
    rows = score_quality(odd, model).collect()
    assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(odd.limit(0), model).count() == 0
    unknown = fit_quality(documents, labels.limit(0))
    assert {r.score for r in score_quality(odd, unknown).collect()} == {0.5}


def test_shards_are_contiguous_and_even(documents, nothing):
    rows = shard_documents(documents, 16).toPandas()
    assert sorted(rows.doc_id) == list(range(900))
    sizes = rows.groupby("shard")["size"].sum()
    assert set(sizes.index) <= set(range(16))
    assert (sizes - rows["size"].sum() / 16).abs().max() <= rows["size"].max()
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    again = shard_documents(documents.repartition(3), 16).toPandas()
    assert again.sort_values("doc_id").shard.tolist() == rows.sort_values("doc_id").shard.tolist()
    assert shard_documents(nothing, 16).count() == 0


def test_shards_equal_a_plain_walk_over_all_texts(spark):
    """Made-up texts in groups of copies, one group larger than a shard."""
    rng = np.random.default_rng(8)
    texts = ["hot" * 10 if i % 4 == 0 else f"text {rng.integers(0, 900)} " * 3 for i in range(4_000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(9)
    key = {t: xxhash.xxh64(t, seed=42).intdigest() for t in set(texts)}
    order = sorted(range(4_000), key=lambda i: (key[texts[i]] - (key[texts[i]] >> 63 << 64), i))
    ends = np.cumsum([len(texts[i]) + 1 for i in order])
    starts, share = ends - [len(texts[i]) + 1 for i in order], ends[-1] / 8
    cuts = []
    for cut in share * np.arange(1, 8):
        own = [n for n, i in enumerate(order) if texts[i] == texts[order[np.searchsorted(ends, cut)]]]
        low, high = starts[own[0]], ends[own[-1]]
        cuts.append(cut if high - low > share / 20 else low if cut - low < high - cut else high)
    want = {i: int(np.searchsorted(cuts, (starts[n] + ends[n]) / 2, side="right")) for n, i in enumerate(order)}
    found = shard_documents(documents, 8).toPandas()
    assert dict(zip(found.doc_id, found.shard)) == want
    spread = found.groupby("text_crc32").shard.nunique()
    assert (spread > 1).sum() == 1


def test_mix_meets_the_targets(documents, nothing):
    rows = mix_sources(documents, [5.0, 2.0, 1.0]).join(documents.select("doc_id", "source"), "doc_id").toPandas()
    assert sorted(rows.doc_id) == list(range(900)) and rows.copies.between(0, 3).all()
    rows["taken"] = rows["size"] * rows.copies
    by = rows.groupby("source", dropna=False).agg(own=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), mean=("size", "mean"), most=("size", "max"))
    names = sorted(x for x in by.index if isinstance(x, str))
    weight = {name: [5, 2, 1][i % 3] for i, name in enumerate(names)}
    open_, left, want = set(weight) | {None}, by.own.sum(), {}
    weight[None] = [5, 2, 1][len(names) % 3]
    own = {k if isinstance(k, str) else None: v for k, v in by.own.items()}
    while full := {s for s in open_ if 3 * own[s] < left * weight[s] / sum(weight[t] for t in open_)}:
        want |= {s: 3 * own[s] for s in full}
        left, open_ = left - sum(3 * own[s] for s in full), open_ - full
    want |= {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
    for name, r in by.iterrows():
        assert r.target == pytest.approx(want[name if isinstance(name, str) else None])
        assert abs(r.taken - r.target) <= max(2 * r["mean"] + 1, r["most"] / 2)
    again = mix_sources(documents.repartition(2), [5.0, 2.0, 1.0]).toPandas()
    assert again.sort_values("doc_id").copies.tolist() == rows.sort_values("doc_id").copies.tolist()
    assert mix_sources(nothing, [1.0]).count() == 0


def test_best_fit_equals_a_search_of_all_bins():
    rng = np.random.default_rng(6)
    for _ in range(200):
        n = int(rng.integers(0, 40))
        sizes = sorted(rng.integers(0, 21, n).tolist(), reverse=True)
        sources, clusters = rng.integers(-1, 6, n).tolist(), rng.integers(-1, 9, n).tolist()
        held, want = [], []
        for piece in zip(sizes, sources, clusters):
            fits = [(20 - sum(p[0] for p in own), at) for at, own in enumerate(held)
                    if sum(p[0] for p in own) + piece[0] <= 20
                    and not any(p[1] == piece[1] >= 0 or p[2] == piece[2] >= 0 for p in own)]
            chosen = min(fits)[1] if fits else len(held)
            if not fits:
                held.append([])
            want.append((chosen, sum(p[0] for p in held[chosen])))
            held[chosen].append(piece)
        assert list(zip(*best_fit(sizes, sources, clusters, 20))) == want


def test_packing_is_best_fit_without_conflicts(documents, nothing):
    assert best_fit([6, 5, 4, 4, 1], [0, 1, 0, 2, -1], [-1, 3, -1, 3, -1], 10) == ([0, 1, 1, 0, 1], [0, 0, 5, 6, 9])
    rows = pack_documents(documents, 100).join(documents.select("doc_id", F.length("text").alias("n")), "doc_id").toPandas()
    assert set(rows.doc_id) == set(range(900))
    assert rows.groupby("sequence").length.sum().max() <= 100
    named = rows.dropna(subset=["source"])
    assert not named.duplicated(["sequence", "source"]).any()
    for _, own in rows.sort_values(["place", "length"]).groupby("sequence"):
        assert (own.place.to_numpy() == np.cumsum(own.length) - own.length).all()
    for _, own in rows.sort_values("piece").groupby("doc_id"):
        assert (own.start.to_numpy() == np.cumsum(own.length) - own.length).all()
    assert pack_documents(nothing).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors in clusters, with copies, ties and values that can't take part."""
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(20, 32))
    rows = [(i, (centers[i % 20] + rng.normal(size=32) * 0.5).tolist(), i) for i in range(2_000)]
    rows += [(2_000 + i, rows[i][1], i) for i in range(100)]
    bad = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0] * 5]
    rows += [(3_000 + i * 50, v, 0) for i, v in enumerate(bad)] + [(4_000, [0.0] * 32, 0)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, least int")


def _best(vectors, score, k=5):
    rows = [r for r in vectors.collect() if r.embedding and len(r.embedding) == 32 and all(x is not None and np.isfinite(x) for x in r.embedding)]
    ids, table = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])
    out = {}
    for i in np.flatnonzero(ids % 50 == 0):
        scores = score(table, table[i])
        if scores is not None:
            scores[i] = -np.inf
            best = [j for j in np.lexsort((ids, -scores))[:k] if np.isfinite(scores[j])]
            out |= {(int(ids[i]), n + 1): (int(ids[j]), scores[j]) for n, j in enumerate(best)}
    return out


def test_products_are_exact(vectors):
    want = _best(vectors, lambda t, q: np.floor(t * 256) @ np.floor(q * 256))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in largest_products(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    assert got == want
    few = vectors.where("vec_id < 3")
    assert largest_products(few, few).count() == 6 and largest_products(few.limit(0), few).count() == 0


def test_neighbours_are_nearly_all_found(spark, medium, vectors):
    def cosine(table, query):
        lengths = np.linalg.norm(table, axis=1)
        return np.where(lengths > 0, table @ query / np.maximum(lengths, 1e-300) / max(np.linalg.norm(query), 1e-300), -np.inf) if query.any() else None

    want = _best(vectors, cosine)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    assert got.keys() == want.keys()
    pairs = lambda found: {(q, v[0]) for (q, _), v in found.items()}
    assert len(pairs(got) & pairs(want)) >= 0.9 * len(want)
    assert all(got[k][1] == pytest.approx(want[k][1], abs=1e-12) for k in want if got[k][0] == want[k][0])
    few = vectors.where("vec_id < 3")
    assert nearest_neighbours(few, few).count() == 6 and nearest_neighbours(few.limit(0), few).count() == 0


def test_rows_that_repeat_an_id_answer_once(vectors):
    twice = vectors.union(vectors.where("vec_id % 3 = 0"))
    for search in (largest_products, nearest_neighbours):
        once, again = (sorted(search(v, v.where("vec_id % 50 = 0")).collect()) for v in (vectors, twice))
        if search is largest_products:
            assert again == once
        assert len({(r.query_id, r.vec_id) for r in again}) == len(again) == len(once)


def test_pipeline_of_empty_tables_is_empty(spark, medium, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{medium}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_pipeline_stages_keep_the_columns(spark, request, folder):
    folder = request.getfixturevalue(folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder)
        assert kept.columns == documents.columns
        assert kept.select("doc_id").exceptAll(before.select("doc_id").union(before.select("doc_id")).union(before.select("doc_id"))).count() == 0
    packed = corpus_pipeline.run(spark, folder)
    assert 0.5 * documents.count() < packed.select("doc_id").distinct().count() < documents.count()


def test_pipeline_stages_take_columns_named_like_their_own(spark, small):
    names = ["spans", "kept", "n_removed", "copies", "carried", "row", "runs", "digest", "score", "size", "class_id", "target"]
    kept = spark.read.parquet(f"{small}/documents.parquet").withColumns({n: F.lit(n) for n in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small)
        assert kept.columns[-len(names):] == names and kept.count() == kept.where("spans = 'spans' and target = 'target'").count() > 50
    assert corpus_pipeline.pack_sequences(spark, kept, small).count() > 50


@pytest.mark.parametrize(("query", "columns"), [
    (queries.near_duplicate_classes, "doc_id bigint, class_id bigint, text_id bigint, n_links bigint"),
    (queries.packed_sequences, None),
    (queries.passages_removed, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"),
    (queries.document_quality, "doc_id bigint, held_out boolean, score double, predicted int"),
    (queries.embedding_neighbours, "query_id bigint, rank int, vec_id bigint, score double"),
    (queries.balanced_shards, "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"),
    (queries.repeated_bytes_removed, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"),
    (queries.embedding_products, "query_id bigint, rank int, vec_id bigint, score bigint"),
    (queries.source_mix, "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"),
    (queries.archived_pages, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"),
])
def test_queries_return_their_columns(spark, small, query, columns):
    found = query(spark, small)
    names = ", ".join(f"{name} {kind}" for name, kind in found.dtypes)
    assert columns is None or names.startswith(columns)
    assert found.count() > 0


def test_one_very_long_document_does_not_hold_up_the_fit(spark, medium):
    documents = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    long = spark.createDataFrame([(-5, 1)], "doc_id long, label int")
    more = documents.union(long.select("doc_id", F.repeat(F.lit("one more line of text\n"), 200_000).alias("text")))
    model = fit_quality(more, labels.union(long))
    assert score_quality(more.where("doc_id = -5"), model).first().n_lines == 200_000
