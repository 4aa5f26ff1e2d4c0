"""Approximate nearest neighbours by binary codes that are indexed in substrings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fitloom.llm.vectors import answers, keep_best, matrix, ranked, search_shards, usable_vectors

_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class Codes:
    """Rotations whose signs are a vector's code, and the radius in which neighbours lie."""

    center: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as bytes, one row for each vector; the vectors' length doesn't matter."""
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.packbits((units - self.center) @ self.rotation > 0, axis=1)


def learn_codes(sample: np.ndarray, bits: int, k: int, share: float, seed: int) -> Codes:
    """Learn rotations for which signs lose little, and the radius that holds most neighbours.

    Each rotation starts at random and is turned, in alternation with the signs, to
    bring the sample close to the corners of a cube. As many are learned as the bits
    need. The radius is the Hamming distance within which ``share`` of the sample's
    true k nearest neighbours lie; in a larger table neighbours are nearer.
    """
    rng = np.random.default_rng(seed)
    units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    center = units.mean(axis=0)
    data, width = units - center, units.shape[1]
    rotations = []
    for _ in range(-(-bits // width)):
        turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(20):
            left, _, right = np.linalg.svd(np.sign(data @ turn).T @ data)
            turn = (left @ right).T
        rotations.append(turn)
    codes = Codes(center, np.hstack(rotations)[:, :-(-bits // 8) * 8])
    asked = rng.permutation(len(units))[:300]
    near = units[asked] @ units.T
    near[np.arange(len(asked)), asked] = -np.inf
    near = np.argsort(-near, axis=1)[:, :min(k, max(len(units) - 1, 1))]
    code = codes(sample)
    apart = np.bitwise_count(code[asked][:, None] ^ code[near]).sum(axis=2)
    codes.radius = int(np.quantile(apart, share))
    return codes


def within_radius(code: np.ndarray, index: list[tuple[np.ndarray, np.ndarray]], codes: np.ndarray, radius: int) -> np.ndarray:
    """All rows whose code is at most ``radius`` bits from ``code``.

    With m substrings, such a row is within radius / m, rounded down, in one of them at
    least. ``index`` has, for each substring, the rows in order of its value and where each value begins.
    """
    reach = radius // len(index)
    met = np.zeros(len(codes), dtype=bool)
    for own, (rows, begin) in zip(code, index, strict=True):
        for value in np.flatnonzero(_APART[own] <= reach):
            met[rows[begin[value]:begin[value + 1]]] = True
    met = np.flatnonzero(met)
    return met[np.bitwise_count(codes[met] ^ code).sum(axis=1) <= radius]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, bits: int = 256, sample: int = 8_000,
                       share: float = 0.98, seed: int = 5) -> DataFrame:
    """The k nearest rows of each query by cosine, nearly always all of them.

    ``vectors`` and ``queries`` have vec_id and embedding; a row is not its own neighbour. The rotations are
    learned on at most ``sample`` vectors, those with the smallest hashes of their
    ids; every vector is indexed. Each shard looks up all codes within the learned
    radius of a query, and doubles the radius while it finds fewer than k. Their
    cosines are then taken in double precision from the vectors as given.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller vec_id; all
    rows, if there are fewer than k. Vectors that are null or zero or have null or
    non-finite components take no part.
    """
    rows, asked = usable_vectors(vectors, zero=False), usable_vectors(queries, zero=False)
    learned = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    schema = "query_id long, vec_id long, score double"
    if len(learned) < 2:
        return ranked(rows.sparkSession.createDataFrame([], schema), k, F.col("score"))
    codes = learn_codes(matrix(learned.column("embedding")), bits, k, share, seed)

    def search(ids: np.ndarray, held: np.ndarray, queries: pa.Table) -> Iterator[pa.RecordBatch]:
        own = codes(held)
        index = []
        for column in own.T:
            index.append((np.argsort(column, kind="stable"), np.searchsorted(np.sort(column), np.arange(257))))
        lengths = np.linalg.norm(held, axis=1)
        query_ids, wanted = queries.column("vec_id").to_numpy(), matrix(queries.column("embedding"))
        best = np.full((len(wanted), k), -1), np.full((len(wanted), k), -np.inf)
        for i, (code, vector) in enumerate(zip(codes(wanted), wanted, strict=True)):
            radius = codes.radius
            while True:
                found = within_radius(code, index, own, radius)
                found = found[ids[found] != query_ids[i]]
                if len(found) >= k or radius >= own.shape[1] * 8:
                    break
                radius = radius * 2 + 1
            scores = held[found] @ vector / (lengths[found] * np.linalg.norm(vector))
            kept = keep_best(ids[found][None], scores[None], k)
            best[0][i, :kept[0].shape[1]], best[1][i, :kept[0].shape[1]] = kept[0][0], kept[1][0]
        yield answers(query_ids, *best)

    return ranked(search_shards(rows, asked, search, schema), k, F.col("score"))
