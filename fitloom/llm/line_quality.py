"""Quality of documents from labels of their lines, by a linear-chain conditional random field.

Every line is either good or bad. Its own features, those of the lines before and
after it, and the label of the line before decide which. The chain is fitted on
labelled documents, each of whose lines carries the document's label. A document's
score is the mean chance of its lines to be good, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fitloom.llm.texts import Stretches, find_words, row_bytes, shingles, slices, spread


def _kind_of_byte() -> np.ndarray:
    """Lower case, upper case, digits, common punctuation, other signs, bytes beyond ASCII; white space: 6."""
    kind = np.full(256, 4, np.int64)
    kind[128:] = 5
    for i, text in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-?")):
        kind[list(text.encode())] = i
    kind[list(b" \t\n\v\f\r")] = 6
    return kind


_KIND = _kind_of_byte()
N_FEATURES = 12


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths, and where each document's lines begin.

    A document without text has one empty line.
    """
    breaks = np.flatnonzero(data == 0x0A) + 1
    breaks = breaks[~np.isin(breaks, offsets)]
    rows = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    rows[-1] = len(offsets) - 1 + len(breaks)
    begin = np.sort(np.concatenate([breaks, offsets[:-1]]))
    end = np.append(begin[1:], len(data))
    length = (end - begin).astype(float)
    size = np.maximum(length, 1)

    kinds = _KIND[data]
    shares = []
    for k in range(6):
        total = np.concatenate([[0], np.cumsum(kinds == k)])
        shares.append((total[end] - total[begin]) / size)
    words = find_words(data, offsets)
    n_words = np.searchsorted(words.start, end) - np.searchsorted(words.start, begin)

    hashes, starts = shingles(words, 3)  # how much of a line's wording occurs again in the document
    owner = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    key = hashes ^ (owner * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key))
    again[order[1:][same]] = 1
    again[order[:-1][same]] = 1
    at = words.start[np.arange(len(key)) - np.repeat(starts[:-1] - words.rows[:-1], np.diff(starts))]
    line = np.searchsorted(begin, at, "right") - 1
    repeated = np.bincount(line, again, minlength=len(begin)) / np.maximum(np.bincount(line, minlength=len(begin)), 1)

    echo = np.zeros(len(words.start))
    echo[1:] = words.hashes[1:] == words.hashes[:-1]
    echo = np.bincount(np.searchsorted(begin, words.start, "right") - 1, echo, minlength=len(begin)) / np.maximum(n_words, 1)

    digest = Stretches(data)(begin, end) ^ (np.repeat(np.arange(len(rows) - 1, dtype=np.uint64), np.diff(rows)) << np.uint64(40))
    _, group, copies = np.unique(digest, return_inverse=True, return_counts=True)
    features = np.column_stack([*shares, np.log1p(length), n_words / size, n_words == 0, echo, repeated, copies[group] > 1])
    return features, length, rows


@dataclass
class LineModel:
    """Weights of a fitted chain; ``links[a, b]`` is the log weight of label b after label a.

    ``level`` and ``slope`` turn the log odds of a document's mean chance into those of its label.
    """

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    links: np.ndarray
    level: float = 0.0
    slope: float = 1.0

    def inputs(self, features: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Scaled features of each line, of the line before and of the line after, and a constant."""
        own = np.clip((features - self.mean) / self.scale, -8, 8)
        before, after = np.zeros_like(own), np.zeros_like(own)
        before[1:], after[:-1] = own[:-1], own[1:]
        before[rows[:-1]], after[rows[1:] - 1] = 0, 0
        return np.column_stack([own, before, after, np.ones(len(own))])


    def raw_scores(self, features: np.ndarray, length: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Log odds of each document's mean chance, weighted by the length of its lines."""
        chance, _ = marginals(self.inputs(features, rows) @ self.weights, rows, self.links)
        weight = np.maximum(length, 1)
        mean = np.add.reduceat(chance * weight, rows[:-1]) / np.add.reduceat(weight, rows[:-1])
        return np.log(mean.clip(1e-9, 1 - 1e-9)) - np.log1p(-mean.clip(1e-9, 1 - 1e-9))

    def scores(self, features: np.ndarray, length: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Chance of each document to be labelled good."""
        return 1 / (1 + np.exp(-(self.level + self.slope * self.raw_scores(features, length, rows)).clip(-60, 60)))


def marginals(odds: np.ndarray, rows: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once: each line's chance to be good, and expected pairs of labels."""
    counts = np.diff(rows)
    order = np.argsort(-counts, kind="stable")
    first, active = rows[:-1][order], np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), "right")
    own = np.exp(np.column_stack([-odds, odds]).clip(-60, 60) / 2)
    move = np.exp(links)
    forward, backward = np.empty_like(own), np.ones_like(own)
    for t, n in enumerate(active):
        at = first[:n] + t
        state = own[at] * (forward[at - 1] @ move if t else 1.0)
        forward[at] = state / state.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        ahead = own[at] * backward[at]
        joint = forward[at - 1][:, :, None] * move * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        state = ahead @ move.T
        backward[at - 1] = state / state.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def fit_chain(features: np.ndarray, length: np.ndarray, rows: np.ndarray, labels: np.ndarray, steps: int = 300, penalty: float = 1e-3) -> LineModel:
    """Maximum likelihood by gradient steps of adapted size; ``labels`` has one label (0 or 1) for each document."""
    model = LineModel(features.mean(axis=0), features.std(axis=0) + 1e-6, np.zeros(0), np.zeros((2, 2)))
    inputs = model.inputs(features, rows)
    label = np.repeat(labels, np.diff(rows)).astype(float)
    inner = np.ones(len(label), dtype=bool)
    inner[rows[:-1]] = False
    seen = np.diag([(inner & (label == 0)).sum(), (inner & (label == 1)).sum()]).astype(float)
    value = np.zeros(inputs.shape[1] + 4)
    speed, power = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        chance, pairs = marginals(inputs @ value[:-4], rows, value[-4:].reshape(2, 2))
        slope = np.concatenate([inputs.T @ (label - chance), (seen - pairs).ravel()]) / len(label) - penalty * value
        speed = 0.9 * speed + 0.1 * slope
        power = 0.99 * power + 0.01 * slope ** 2
        value += 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.99 ** step)) + 1e-8)
    model.weights, model.links = value[:-4], value[-4:].reshape(2, 2)

    raw = model.raw_scores(features, length, rows)
    scaled = np.column_stack([np.ones(len(raw)), raw])
    line = np.array([0.0, 1.0])
    for _ in range(50):  # Newton's method, with a small penalty towards the raw score
        chance = 1 / (1 + np.exp(-(scaled @ line).clip(-60, 60)))
        slope = scaled.T @ (labels - chance) - (line - [0, 1])
        line = line + np.linalg.solve((scaled * (chance * (1 - chance))[:, None]).T @ scaled + np.eye(2), slope)
    model.level, model.slope = float(line[0]), float(max(line[1], 0.01))
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = 4_000, lines: int = 1_000) -> LineModel:
    """Fit the chain on at most ``sample`` labelled documents, and at most ``lines`` lines in a row of each.

    ``labels`` has doc_id and label (0 or 1). The documents with the smallest hashes
    of their ids are taken, so reruns agree. Only features of their lines reach the
    driver. Documents without a label take no part. If there is none with a label,
    nothing is known, and the model gives every document a score of one half.
    """
    chosen = (labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            features, length, rows = line_features(*row_bytes(part.column("text")))
            count = np.diff(rows)
            begin = rows[:-1] + part.column("doc_id").to_numpy() % np.maximum(count - lines + 1, 1)
            count = np.minimum(count, lines)
            taken = np.column_stack([features, length])[spread(begin, begin + count)]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("label"),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]) * (N_FEATURES + 1), pa.int32()), pa.array(taken.ravel()))],
                ["doc_id", "label", "lines"])

    found = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .mapInArrow(run, "doc_id long, label int, lines array<double>").toArrow().sort_by("doc_id").combine_chunks())
    if not len(found):
        return LineModel(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(3 * N_FEATURES + 1), np.zeros((2, 2)))
    held = found.column("lines").combine_chunks()
    values = held.flatten().to_numpy().reshape(-1, N_FEATURES + 1)
    rows = np.concatenate([[0], np.cumsum(held.value_lengths().to_numpy())]) // (N_FEATURES + 1)
    return fit_chain(values[:, :-1], values[:, -1], rows, found["label"].to_numpy())


def score_quality(documents: DataFrame, model: LineModel) -> DataFrame:
    """Score every document: ``doc_id``, ``n_lines`` and ``score``, the chance (0 to 1) to be of good quality.

    Null and empty texts are scored as one empty line.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            features, length, rows = line_features(*row_bytes(part.column("text")))
            score = model.scores(features, length, rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(rows)), pa.array(score)],
                                             ["doc_id", "n_lines", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_lines long, score double")


def keep_good(documents: DataFrame, model: LineModel, least: float) -> DataFrame:
    """The documents, with all their columns, whose score is ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            yield part.filter(pa.array(model.scores(*line_features(*row_bytes(part.column("text")))) >= least))

    return documents.mapInArrow(run, documents.schema)
