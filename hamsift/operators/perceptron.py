"""Training many small perceptrons on hashed token counts side by side.

Every pass over the data works out the loss and the gradient of all networks at once, each
at its own weights, and leaves out a network's held-out fold. L-BFGS then says where each
network is to be tried next. The number of passes thus follows the slowest fit, not the
number of fits, and rows stay as short as their texts: no dense vectors are stored.

Networks, initial weights and loss are those of MLlib's perceptron: sigmoid hidden layers, a
softmax output, and the mean cross entropy of blocks of rows. What reaches the driver,
and what is sent to tasks, depends on the networks and not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Generator, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.functions.hashing import buckets
from hamsift.sources.tables import materialized

SLICE_ROWS = 1024
#: Buckets that hold more tokens than this share of the rows are multiplied as a matrix.
FREQUENT = 0.02
#: The fold to hold out when a network is fitted on all rows.
NO_FOLD = -1
#: A step must lower the loss by this share of what its slope promises, and leave at most that share of the slope.
ENOUGH, FLAT = 1e-4, 0.9
MAX_TRIES = 10


@dataclass(frozen=True)
class Fit:
    """A network to train: its layers, how many rows make a block, and the fold that is held out."""

    layers: tuple[int, ...]
    block_size: int
    fold: int = NO_FOLD


def packed(rows: DataFrame, width: int, partitions: int) -> DataFrame:
    """``rows`` (msg_id, fold, label, hashes) as one stored record for each partition: folds, labels, sizes, buckets, turns.

    Rows are dealt by msg_id, so the same rows give the same networks anywhere. They lie fold by
    fold; ``turns`` lists their places in order of msg_id, in which they form blocks.
    """
    narrow = rows.select("msg_id", F.col("fold").cast("int").alias("fold"), F.col("label").cast("int").alias("label"), buckets("hashes", width).alias("buckets"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[np.ndarray]] = [[], [], [], []]
        for batch in batches:
            found = batch.column("buckets")
            columns = batch.column("fold"), batch.column("label"), found.value_lengths().fill_null(0), found.flatten()
            for part, column in zip(parts, columns):
                part.append(column.to_numpy(zero_copy_only=False).astype("<i4"))
        if parts[0]:
            folds, labels, sizes, found = (np.concatenate(part) for part in parts)
            order = np.argsort(folds, kind="stable")
            starts, moved = np.cumsum(sizes, dtype=np.int64) - sizes, sizes[order]
            shift = starts[order] - (np.cumsum(moved, dtype=np.int64) - moved)
            found = found[np.arange(len(found)) + np.repeat(shift, moved)]
            values = folds[order], labels[order], moved, found, np.argsort(order).astype("<i4")
            yield pa.RecordBatch.from_arrays([pa.array([value.tobytes()], pa.binary()) for value in values], names=["folds", "labels", "sizes", "buckets", "turns"])

    dealt = narrow.repartition(partitions, "msg_id").sortWithinPartitions("msg_id")
    return materialized(dealt.mapInArrow(pack, "folds binary, labels binary, sizes binary, buckets binary, turns binary"), "perceptron-rows")


def _add_rows(total: np.ndarray, to: np.ndarray, values: np.ndarray, at: np.ndarray) -> None:
    """``total[to[i]] += values[at[i]]`` for every i, also where ``to`` repeats."""
    if not len(to):
        return
    # lines that are added to most often come first, so every turn adds to the first lines of one block
    often = np.bincount(to)
    lines = np.argsort(-often, kind="stable")[: np.count_nonzero(often)]
    rank = np.empty_like(often)
    rank[lines] = np.arange(len(lines))
    order = np.argsort(rank[to], kind="stable")
    turn = np.arange(len(to)) - np.repeat(np.cumsum(often[lines]) - often[lines], often[lines])
    at = at[order[np.argsort(turn, kind="stable")]]
    block, start = total.take(lines, axis=0), 0
    for size in np.bincount(turn):
        block[:size] += values.take(at[start : start + size], axis=0)
        start += size
    total[lines] = block


class Counts:
    """Token counts of some rows, to be multiplied with weights: frequent buckets as a matrix, others token by token."""

    def __init__(self, sizes: np.ndarray, found: np.ndarray, width: int, kind: str = "f4"):
        row = np.repeat(np.arange(len(sizes)), sizes)
        self._frequent = np.flatnonzero(np.bincount(found, minlength=width) > FREQUENT * len(sizes))
        many = len(self._frequent)
        place = np.full(width, -1)
        place[self._frequent] = np.arange(many)
        place = place[found]
        inside = place >= 0
        self._matrix = np.bincount(row[inside] * many + place[inside], minlength=len(sizes) * many).reshape(len(sizes), many).astype(kind)
        self._row, self._bucket = row[~inside], found[~inside]

    def times(self, weights: np.ndarray) -> np.ndarray:
        out = self._matrix @ weights[self._frequent]
        _add_rows(out, self._row, weights, self._bucket)
        return out

    def add_transposed(self, total: np.ndarray, change: np.ndarray) -> None:
        """Add the product of the transposed counts and ``change`` to ``total``."""
        total[self._frequent] += self._matrix.T @ change
        _add_rows(total, self._bucket, change, self._row)


def _layers(weights: np.ndarray, layers: tuple[int, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of each layer's matrix and intercepts in a network's ``weights``, which lie as in MLlib's models."""
    out, at = [], 0
    for wide, narrow in zip(layers, layers[1:]):
        end = at + wide * narrow
        out.append((weights[at:end].reshape(wide, narrow), weights[end : end + narrow]))
        at = end + narrow
    return out


def _outputs(first: np.ndarray, rest: list[tuple[np.ndarray, np.ndarray]]) -> tuple[list[np.ndarray], np.ndarray]:
    """Hidden activations and class probabilities, from the sums that enter the second layer."""
    hidden, sums = [], first
    for matrix, intercepts in rest:
        active = np.negative(sums)
        with np.errstate(over="ignore"):
            np.exp(active, out=active)
        active += 1
        hidden.append(np.divide(1, active, out=active))
        sums = active @ matrix + intercepts
    # one line for each class: long lines are compared and added faster than many short ones
    odds = np.ascontiguousarray(sums.T)
    odds = np.exp(odds - odds.max(axis=0))
    return hidden, np.ascontiguousarray((odds / odds.sum(axis=0)).T)


class _SideBySide:
    """Networks whose first layers are multiplied as one matrix."""

    def __init__(self, fits: list[Fit], weights: list[np.ndarray]):
        parts = [_layers(w, fit.layers) for fit, w in zip(fits, weights)]
        self._first = np.hstack([part[0][0] for part in parts])
        self._intercepts = np.concatenate([part[0][1] for part in parts])
        ends = np.cumsum([fit.layers[1] for fit in fits])
        self.columns = [slice(end - fit.layers[1], end) for fit, end in zip(fits, ends)]
        self.rest = [part[1:] for part in parts]
        self.gradient = np.zeros(self._first.shape)

    def enter(self, counts: Counts) -> np.ndarray:
        return counts.times(self._first) + self._intercepts


def _slices(folds: np.ndarray, labels: np.ndarray, sizes: np.ndarray, found: np.ndarray, width: int) -> Iterator[tuple[int, slice, np.ndarray, Counts]]:
    """(fold, place, labels, counts) of a record's rows, a slice of one fold at a time."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    for fold in np.unique(folds):
        start, stop = np.searchsorted(folds, [fold, fold + 1])
        for at in range(start, stop, SLICE_ROWS):
            end = min(at + SLICE_ROWS, stop)
            yield int(fold), slice(at, end), labels[at:end], Counts(sizes[at:end], found[ends[at] : ends[end]], width)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for record in zip(*batch.columns):
            yield [np.frombuffer(value.as_buffer(), dtype="<i4") for value in record]


def _row_weights(folds: np.ndarray, turns: np.ndarray, fit: Fit) -> tuple[np.ndarray, int]:
    """What each row counts in its block's mean (0 if held out), and the number of blocks; the last one may be shorter."""
    trained = turns[folds[turns] != fit.fold]
    weights, rest = np.zeros(len(folds), dtype="f4"), len(trained) % fit.block_size
    weights[trained] = 1 / fit.block_size
    if rest:
        weights[trained[-rest:]] = 1 / rest
    return weights, -(-len(trained) // fit.block_size)


def losses(rows: DataFrame, fits: list[Fit], points: list[np.ndarray]) -> list[tuple[float, np.ndarray]]:
    """Loss and gradient of every fit at its own point, in one pass over ``packed`` rows."""
    width, weights = fits[0].layers[0], [point.astype("f4") for point in points]

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together: dict[int, tuple[list[int], _SideBySide]] = {}
        loss, blocks, gradients = np.zeros(len(fits)), np.zeros(len(fits)), [np.zeros(len(w)) for w in weights]
        parts = [_layers(g, fit.layers) for g, fit in zip(gradients, fits)]
        for folds, labels, sizes, found, turns in _records(batches):
            shares = []
            for at, fit in enumerate(fits):
                share, count = _row_weights(folds, turns, fit)
                shares.append(share)
                blocks[at] += count
            for fold, place, label, counts in _slices(folds, labels, sizes, found, width):
                if fold not in together:
                    trained = [at for at, fit in enumerate(fits) if fit.fold != fold]
                    together[fold] = trained, _SideBySide([fits[at] for at in trained], [weights[at] for at in trained]) if trained else None
                trained, networks = together[fold]
                if not trained:
                    continue
                sums = networks.enter(counts)
                for at, columns, rest in zip(trained, networks.columns, networks.rest):
                    hidden, change = _outputs(sums[:, columns], rest)
                    share, right = shares[at][place], (np.arange(len(label)), label)
                    loss[at] -= share @ np.log(np.maximum(change[right], 1e-30))
                    change[right] -= 1
                    change *= share[:, None]
                    for active, (matrix, _), (slope, intercepts) in zip(hidden[::-1], rest[::-1], parts[at][:0:-1]):
                        slope += active.T @ change
                        intercepts += change.sum(axis=0)
                        change = change @ matrix.T
                        change *= active
                        change *= np.subtract(1, active, out=active)
                    sums[:, columns] = change
                    parts[at][0][1][:] += change.sum(axis=0)
                counts.add_transposed(networks.gradient, sums)
        for trained, networks in together.values():
            for at, columns in zip(trained, networks.columns if trained else ()):
                parts[at][0][0][:] += networks.gradient[:, columns]
        columns = [np.arange(len(fits)), loss, blocks, [g.astype("<f4").tobytes() for g in gradients]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["fit", "loss", "blocks", "gradient"])

    def add(found: pa.Table) -> pa.Table:
        gradient = sum(np.frombuffer(value.as_buffer(), dtype="<f4").astype(float) for value in found.column("gradient"))
        columns = [found.column("fit")[:1], [sum(found.column("loss").to_pylist())], [sum(found.column("blocks").to_pylist())], [gradient.astype("<f4").tobytes()]]
        return pa.table(columns, names=found.column_names)

    schema = "fit bigint, loss double, blocks double, gradient binary"
    out = {r.fit: r for r in rows.mapInArrow(collect, schema).groupBy("fit").applyInArrow(add, schema).collect()}
    if not out or not all(r.blocks for r in out.values()):
        raise ValueError("there are no rows to train a perceptron on")
    return [(out[at].loss / out[at].blocks, np.frombuffer(out[at].gradient, dtype="<f4") / out[at].blocks) for at in range(len(fits))]


def _between(left: tuple[float, float, float], right: tuple[float, float, float]) -> float:
    """Where a cubic through both (length, loss, slope) is lowest, but not close to either."""
    wide = right[0] - left[0]
    bend = left[2] + right[2] - 3 * (right[1] - left[1]) / wide
    root = np.sqrt(max(bend * bend - left[2] * right[2], 0))
    away = right[2] - left[2] + 2 * root
    share = 1 - (right[2] + root - bend) / away if away else 0.5
    return left[0] + wide * (min(max(share, 0.1), 0.9) if np.isfinite(share) else 0.5)


def descent(point: np.ndarray, iterations: int) -> Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]:
    """L-BFGS: yields points to be tried, takes their loss and gradient, and returns the last accepted point."""
    loss, gradient = yield point
    steps: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(iterations):
        way, used = -gradient, []
        for moved, turned in reversed(steps):
            used.append(moved @ way / (moved @ turned))
            way = way - used[-1] * turned
        if steps:
            moved, turned = steps[-1]
            way = way * (moved @ turned / (turned @ turned))
        for (moved, turned), share in zip(steps, reversed(used)):
            way = way + (share - turned @ way / (moved @ turned)) * moved
        slope = gradient @ way
        if not slope < 0:
            break
        length, low, high, best = 1.0 if steps else 1 / np.linalg.norm(way), (0.0, loss, slope), None, None
        for _ in range(MAX_TRIES):
            value, after = yield point + length * way
            now = length, value, after @ way
            if not value <= loss + ENOUGH * length * slope or value >= low[1]:
                high = now
            else:
                best = length, value, after
                if abs(now[2]) <= FLAT * abs(slope):
                    break
                if now[2] * ((high[0] if high else np.inf) - low[0]) >= 0:
                    high = low
                low = now
            length = _between(*sorted((low, high))) if high else 1.5 * length
        if best is None:
            break
        length, loss, after = best
        if (after - gradient) @ way > 0:
            steps.append((length * way, after - gradient))
        point, gradient = point + length * way, after
    return point


def model(spark: SparkSession, layers: tuple[int, ...], seed: int, weights: np.ndarray | None = None) -> MultilayerPerceptronClassificationModel:
    """MLlib's model with these ``weights``, or with those that it starts from."""
    start = {} if weights is None else {"initialWeights": Vectors.dense(weights)}
    none = Vectors.sparse(layers[0], {})
    rows = spark.createDataFrame([(float(label), none) for label in range(layers[-1])], ["label", "features"]).coalesce(1)
    return MultilayerPerceptronClassifier(maxIter=0, seed=seed, layers=list(layers), **start).fit(rows)


def spam_probability(hashes: str | Column, fitted: MultilayerPerceptronClassificationModel) -> Column:
    """What ``fitted`` gives class 1, from a row's token hashes. MLlib would make a dense vector of every row.

    Sums run in the same order wherever a row lies, so copies of a text score alike to the last digit.
    """
    layers, weights = tuple(fitted.getLayers()), fitted.weights.toArray()

    @F.arrow_udf("double")
    def probability(found: pa.Array) -> pa.Array:
        ((first, shift), *rest), out = _layers(weights, layers), np.empty(len(found))
        for at in range(0, len(found), SLICE_ROWS):
            part = found.slice(at, SLICE_ROWS)
            row = np.repeat(np.arange(len(part)), part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            sums = np.tile(shift, (len(part), 1))
            _add_rows(sums, row, first, part.flatten().to_numpy(zero_copy_only=False).astype(np.int64) % layers[0])
            with np.errstate(over="ignore"):
                for matrix, intercepts in rest:
                    active = 1 / (1 + np.exp(-sums))
                    sums = intercepts + sum(active[:, [place]] * line for place, line in enumerate(matrix))
                out[at : at + SLICE_ROWS] = 1 / np.exp(sums - sums[:, [1]]).sum(axis=1)
        return pa.array(out)

    return probability(hashes)


def fit_all(rows: DataFrame, fits: list[Fit], iterations: int, seed: int) -> list[np.ndarray]:
    """The weights of every fit after at most so many ``iterations`` over ``packed`` rows."""
    starts = {layers: model(rows.sparkSession, layers, seed).weights.toArray() for layers in dict.fromkeys(fit.layers for fit in fits)}
    descents = [descent(starts[fit.layers], iterations) for fit in fits]
    points, done = {at: next(way) for at, way in enumerate(descents)}, {}
    while points:
        open_fits = list(points)
        for at, value in zip(open_fits, losses(rows, [fits[at] for at in open_fits], [points[at] for at in open_fits])):
            try:
                points[at] = descents[at].send(value)
            except StopIteration as end:
                done[at] = end.value
                del points[at]
    return [done[at] for at in range(len(fits))]


def held_out_confusion(rows: DataFrame, fits: list[Fit], weights: list[np.ndarray]) -> list[tuple[int, int, int, int]]:
    """(tn, fp, fn, tp) of every fit on its held-out fold, in one pass over ``packed`` rows."""
    width, weights = fits[0].layers[0], [w.astype("f4") for w in weights]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, together = np.zeros((len(fits), 4), dtype=np.int64), {}
        for fold in {fit.fold for fit in fits}:
            tested = [at for at, fit in enumerate(fits) if fit.fold == fold]
            together[fold] = tested, _SideBySide([fits[at] for at in tested], [weights[at] for at in tested])
        for folds, labels, sizes, found, _ in _records(batches):
            for fold, _, label, counts in _slices(folds, labels, sizes, found, width):
                if fold in together:
                    tested, networks = together[fold]
                    sums = networks.enter(counts)
                    for at, columns, rest in zip(tested, networks.columns, networks.rest):
                        called = _outputs(sums[:, columns], rest)[1].argmax(axis=1)
                        total[at] += np.bincount(2 * label + called, minlength=4)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.arange(len(fits)), *total.T)], names=["fit", "tn", "fp", "fn", "tp"])

    names = ("tn", "fp", "fn", "tp")
    summed = rows.mapInArrow(count, "fit bigint, tn bigint, fp bigint, fn bigint, tp bigint").groupBy("fit").agg(*[F.sum(c).alias(c) for c in names])
    return [tuple(r[c] for c in names) for r in sorted(summed.collect(), key=lambda r: r.fit)]
