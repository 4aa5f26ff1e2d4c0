"""A perceptron whose fit takes wide, sparse rows.

Spark's own perceptron stores every row with all its features, zeros included, and
multiplies them all. Indicators of a column's levels are nearly all zeros, and levels
grow with the table, so that work grows with its square. Here rows are packed into
chunks that hold common features as a matrix and the others as entries. Each step adds
up the chunks' gradients on the cluster; the objective, the first weights, the settings and
the fitted model are Spark's. Small tables are left to Spark's own fit. Wide rows are packed
for scoring, too.
"""

from __future__ import annotations

import math
import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.sparse_rows import filled_values, tables, vector_parts

SMALL = 1_000_000          # values, zeros included, up to which packing saves no time
WIDE = 200                 # features from which rows are packed for scoring
BLOCKS_PER_CHUNK = 16
ROWS_PER_SCORING = 2_048
COMMON = 0.05              # share of a chunk's rows from which a feature is held as a column of a matrix
DRIVER_BYTES = 32 << 20    # of gradients that the driver adds up itself; of more, the cluster adds groups first
CORRECTIONS = 10           # steps that the solver remembers
SEARCH_STEPS = 10
REMEMBERED_VALUES = 20


class Entries(NamedTuple):
    """Values outside a chunk's matrix: one for each of ``rows``, of the features ``present[places]``.

    ``values`` is None if all are one, as indicators are.
    """

    rows: np.ndarray
    places: np.ndarray
    values: np.ndarray | None


class Chunk(NamedTuple):
    """Rows of a table: ``matrix`` has the features ``common`` and a last column of ones, ``entries`` the others, which are ``present``.

    Entries of most rows are filled up to all rows; the place after the last feature stands for none.
    """

    labels: np.ndarray
    weights: np.ndarray
    blocks: int
    common: np.ndarray
    matrix: np.ndarray
    present: np.ndarray
    entries: list[Entries]


def pack(table: pa.RecordBatch, block: int) -> Chunk:
    """A chunk from columns ``label``, ``indices`` (null where all values are given) and ``values``.

    Each block of rows counts the same, so a row weighs one by the rows of its block.
    """
    n = table.num_rows
    rows, features, values = filled_values(table)
    present, place, counts = np.unique(features, return_inverse=True, return_counts=True)
    often = counts >= COMMON * n
    common, dense = present[often], often[place]
    matrix = np.zeros((n, len(common) + 1))
    matrix[:, -1] = 1
    matrix[rows[dense], (np.cumsum(often) - 1)[place[dense]]] = values[dense]

    rows, places, values = rows[~dense], (np.cumsum(~often) - 1)[place[~dense]], values[~dense]
    firsts = np.searchsorted(rows, rows)  # rows ascend
    nth = np.arange(len(rows)) - firsts
    entries = []
    for at in (nth == k for k in range(nth.max(initial=-1) + 1)):
        own, held, given = rows[at], places[at], values[at]
        if n < 2 * len(own) < 2 * n:
            held, given = np.full(n, np.count_nonzero(~often)), np.ones(n)
            held[own], given[own], own = places[at], values[at], np.arange(n)
        entries.append(Entries(own.astype(np.int32), held.astype(np.int32), None if (given == 1).all() else given))
    sizes = np.minimum(block, n - np.arange(n) // block * block)
    return Chunk(table["label"].to_numpy().astype(int), 1 / sizes, math.ceil(n / block), common, matrix, present[~often], entries)


def _views(weights: np.ndarray, layers: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each layer's matrix (inputs by outputs) and offsets within the flat weights."""
    found, at = [], 0
    for inputs, outputs in zip(layers, layers[1:]):
        end = at + inputs * outputs
        found.append((weights[at:end].reshape(inputs, outputs), weights[end:end + outputs]))
        at = end + outputs
    return found


class Scratch:
    """Arrays that are used again for each chunk; to get new memory takes longer than to fill it."""

    def __init__(self) -> None:
        self.held: dict[object, np.ndarray] = {}

    def __call__(self, name: object, rows: int, columns: int) -> np.ndarray:
        found = self.held.get(name)
        if found is None or found.size < rows * columns:
            found = self.held[name] = np.empty(rows * columns)
        return found[:rows * columns].reshape(rows, columns)


def _first_layer(flat: np.ndarray, layers: list[int]) -> np.ndarray:
    """The first layer's part of the flat weights; its last row has the offsets, as of a feature that is always one."""
    return flat[:(layers[0] + 1) * layers[1]].reshape(-1, layers[1])


def outputs(chunk: Chunk, weights: np.ndarray, layers: list[int], scratch: Scratch) -> list[np.ndarray]:
    """What each layer gives for the chunk's rows; the last one's is not yet turned into shares."""
    n, width, steps = len(chunk.labels), layers[1], _views(weights, layers)[1:]
    # Hidden layers are added up with the sign that their exponential takes.
    signs = [-1.0] * len(steps) + [1.0]
    first = _first_layer(weights, layers)
    out = np.matmul(chunk.matrix, signs[0] * first[np.append(chunk.common, layers[0])], scratch(1, n, width))
    rare = np.zeros((len(chunk.present) + 1, width))
    np.multiply(first[chunk.present], signs[0], rare[:-1])
    for rows, places, values in chunk.entries:
        given = np.take(rare, places, 0, scratch("entries", len(rows), width), "clip")
        if values is not None:
            given *= values[:, None]
        if len(rows) == n:
            out += given
        else:
            given += np.take(out, rows, 0, scratch("rows", len(rows), width), "clip")
            out[rows] = given
    found = [out]
    for k, (matrix, offsets) in enumerate(steps, 2):
        with np.errstate(over="ignore"):
            np.exp(out, out)
        out += 1
        np.reciprocal(out, out)
        out = np.matmul(out, signs[k - 1] * matrix, scratch(k, n, len(offsets)))
        out += signs[k - 1] * offsets
        found.append(out)
    return found


def add_gradient(chunk: Chunk, weights: np.ndarray, layers: list[int], total: np.ndarray, scratch: Scratch) -> float:
    """The chunk's summed loss; its gradient is added to ``total``."""
    steps, sums = _views(weights, layers), _views(total, layers)
    n, width = len(chunk.labels), layers[1]
    *hidden, out = outputs(chunk, weights, layers, scratch)
    out -= out.max(axis=1, keepdims=True)
    shares = np.exp(out)
    scale = shares.sum(axis=1, keepdims=True)
    at = np.arange(n), chunk.labels
    loss = float(chunk.weights @ (np.log(scale[:, 0]) - out[at]))
    delta = shares / scale
    delta[at] -= 1
    delta *= chunk.weights[:, None]
    for k, (matrix, _), (change, offset_change), given in zip(range(len(steps), 1, -1), steps[:0:-1], sums[:0:-1], hidden[::-1]):
        change += given.T @ delta
        offset_change += delta.sum(axis=0)
        delta = np.matmul(delta, matrix.T, scratch(("delta", k), n, len(matrix)))
        delta *= given
        delta *= np.subtract(1, given, given)
    change = _first_layer(total, layers)
    change[np.append(chunk.common, layers[0])] += chunk.matrix.T @ delta
    for rows, places, values in chunk.entries:
        given = delta if len(rows) == n else np.take(delta, rows, 0, scratch("entries", len(rows), width), "clip")
        if values is not None:
            given = np.multiply(given, values[:, None], scratch("rows", len(rows), width))
        cells = places[:, None].astype(int) * width + np.arange(width)
        added = np.bincount(cells.ravel(), given.ravel(), (len(chunk.present) + 1) * width)
        change[chunk.present] += added.reshape(-1, width)[:-1]
    return loss


class NoStep(ArithmeticError):
    """No step along a direction lowers the objective enough."""


def _step(along: Callable[[float], tuple[float, float]], value: float, slope: float, step: float) -> float:
    """A step that meets the strong Wolfe conditions; ``along`` gives value and slope after a step."""
    if not slope < 0:
        raise NoStep

    def between(a: tuple, b: tuple) -> float:
        (t0, f0, d0), (t1, f1, d1) = sorted((a, b))
        d = d0 + d1 - 3 * (f0 - f1) / (t0 - t1)
        root = math.sqrt(max(0.0, d * d - d0 * d1))
        t = t1 - (t1 - t0) * (d1 + root - d) / ((d1 - d0 + 2 * root) or math.inf)
        return min(max(t, t0 + 0.1 * (t1 - t0)), t0 + 0.9 * (t1 - t0))

    def zoom(low: tuple, high: tuple) -> float:
        for _ in range(SEARCH_STEPS):
            t = between(low, high)
            here = (t, *along(t))
            if here[1] > value + 1e-4 * t * slope or here[1] >= low[1]:
                high = here
                continue
            if abs(here[2]) <= 0.9 * abs(slope):
                return t
            if here[2] * (high[0] - low[0]) >= 0:
                high = low
            low = here
        raise NoStep

    low = (0.0, value, slope)
    for k in range(SEARCH_STEPS):
        here = (step, *along(step))
        if not math.isfinite(here[1]):
            step /= 2
            continue
        if here[1] > value + 1e-4 * step * slope or (k and here[1] >= low[1]):
            return zoom(low, here)
        if abs(here[2]) <= 0.9 * abs(slope):
            return step
        if here[2] >= 0:
            return zoom(here, low)
        low, step = here, step * 1.5
    raise NoStep


def minimize(objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, iterations: int, tolerance: float) -> np.ndarray:
    """Lower ``objective``, which gives value and gradient, by limited-memory BFGS."""
    value, gradient = objective(x)
    first, values, history, failed = value, deque([math.inf], REMEMBERED_VALUES), deque(maxlen=CORRECTIONS), False
    for k in range(iterations):
        values.append(value)
        if np.linalg.norm(gradient) <= max(tolerance * value, 1e-8) or max(values) - value <= tolerance * first and k:
            break
        direction, parts = gradient.copy(), []
        for s, y in reversed(history):
            parts.append((s @ direction) / (s @ y))
            direction -= parts[-1] * y
        if history:
            s, y = history[-1]
            direction *= (s @ y) / (y @ y)
        for (s, y), part in zip(history, reversed(parts)):
            direction += (part - (y @ direction) / (s @ y)) * s
        direction = -direction
        seen: dict[float, tuple[float, np.ndarray]] = {}

        def along(step: float) -> tuple[float, float]:
            seen.clear()
            seen[step] = objective(x + step * direction)
            return seen[step][0], float(seen[step][1] @ direction)

        try:
            step = _step(along, value, float(gradient @ direction), 1.0 if k else 1 / np.linalg.norm(direction))
        except NoStep:
            if failed:
                break
            failed = True
            history.clear()
            continue
        failed = False
        value, new = seen[step]
        if (step * direction) @ (new - gradient) > 0:
            history.append((step * direction, new - gradient))
        x, gradient = x + step * direction, new
    return x


class PerceptronModel(MultilayerPerceptronClassificationModel):
    """Spark's perceptron model; wide rows are scored without filling in their zeros."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layers = self.getLayers()
        if layers[0] < WIDE:
            return super()._transform(dataset)
        sent = dataset.sparkSession.sparkContext.broadcast(self.weights.toArray())

        @F.arrow_udf("array<double>")
        def scored(indices: pa.Array, values: pa.Array) -> pa.Array:
            rows = pa.RecordBatch.from_arrays([pa.array(np.zeros(len(values))), indices, values], ["label", "indices", "values"])
            scratch = Scratch()
            found = [outputs(pack(table, len(table)), sent.value, layers, scratch)[-1].copy() for table in tables([rows], ROWS_PER_SCORING)]
            flat = np.concatenate(found).ravel() if found else np.empty(0)
            return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * layers[-1], flat)

        vector, raw = F.unwrap_udt(self.getFeaturesCol()), F.col("_outputs")
        shares = F.transform(raw, lambda value: F.exp(value - F.array_max(raw)))
        total = F.aggregate(shares, F.lit(0.0), lambda a, b: a + b)
        found = {self.getRawPredictionCol(): array_to_vector(raw),
                 self.getProbabilityCol(): array_to_vector(F.transform(shares, lambda share: share / total)),
                 self.getPredictionCol(): (F.array_position(raw, F.array_max(raw)) - 1).cast("double")}
        return (dataset.withColumn("_outputs", scored(vector["indices"], vector["values"]))
                .withColumns({name: value for name, value in found.items() if name}).drop("_outputs"))


class Perceptron(MultilayerPerceptronClassifier):
    """Spark's perceptron classifier, fitted on packed rows; the fitted model is Spark's own."""

    def _create_model(self, java_model) -> PerceptronModel:
        return PerceptronModel(java_model)

    def _model(self, dataset: DataFrame, **params) -> MultilayerPerceptronClassificationModel:
        """Spark's model with the first weights: seeded ones, or those given."""
        still = self.copy()
        still._set(maxIter=0, **params)
        return MultilayerPerceptronClassifier._fit(still, dataset)

    def _fit(self, dataset: DataFrame) -> MultilayerPerceptronClassificationModel:
        layers, block = self.getLayers(), self.getBlockSize()
        if dataset.count() * layers[0] <= SMALL:
            return super()._fit(dataset)
        rows = BLOCKS_PER_CHUNK * block
        context = dataset.sparkSession.sparkContext
        named = vector_parts(dataset, self.getFeaturesCol(), self.getLabelCol())

        def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in tables(batches, rows):
                yield pa.RecordBatch.from_pydict({"chunk": [pickle.dumps(pack(table, block), protocol=5)]})

        chunks = named.mapInArrow(packed, "chunk binary").rdd.map(lambda row: bytes(row.chunk)).persist(StorageLevel.MEMORY_AND_DISK)
        parts = chunks.getNumPartitions()

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            sent = context.broadcast(weights)
            groups = math.isqrt(parts) if parts * weights.nbytes > DRIVER_BYTES else 1

            def summed(part: int, held: Iterator[bytes]) -> Iterator[tuple]:
                total, loss, blocks, scratch = np.zeros(len(sent.value)), 0.0, 0, Scratch()
                for chunk in map(pickle.loads, held):
                    loss += add_gradient(chunk, sent.value, layers, total, scratch)
                    blocks += chunk.blocks
                if blocks:
                    yield part % groups, (part, blocks, loss, total)

            sums = chunks.mapPartitionsWithIndex(summed)
            if groups > 1:
                sums = sums.groupByKey(groups).mapValues(_added)
            found = [pair[1] for pair in sums.collect()]
            sent.destroy()
            _, blocks, loss, gradient = _added(found)
            return loss / blocks, gradient / blocks

        # Without a step to take, Spark's fit needs no more than a row of the right width.
        one = dataset.sparkSession.createDataFrame([(0.0, Vectors.sparse(layers[0], []))], [self.getLabelCol(), self.getFeaturesCol()])
        try:
            start = self._model(one).weights.toArray()
            model = self._model(one, initialWeights=Vectors.dense(minimize(objective, start, self.getMaxIter(), self.getTol())))
        finally:
            chunks.unpersist()
        model.clear(model.initialWeights)
        return self._copyValues(model)


def _added(sums: Iterable[tuple]) -> tuple:
    """The sum of partitions' (number, blocks, loss, gradient), in the order of their numbers, so that it repeats exactly."""
    ordered = iter(sorted(sums, key=lambda found: found[0]))
    part, blocks, loss, gradient = next(ordered)
    gradient = gradient.copy()
    for _, more, lost, change in ordered:
        blocks, loss = blocks + more, loss + lost
        gradient += change
    return part, blocks, loss, gradient
