"""Grid search over one-iteration logistic regression in two passes over the data.

The first iteration moves from zero along the standardized gradient, shrunk by the L1
penalty (see ``logistic``). The gradient depends on the feature width and the fold
alone, so one pass collects the sums behind it for all widths and folds; a fold's
training sums are the totals less the fold's own. All candidates' directions follow from
these sums. A second pass tries several step lengths for every candidate and fold at
once: on the training rows it adds up the loss, on the held-out rows it counts right and
wrong predictions. The step with the least penalized loss counts.

What reaches the driver, and what is sent to tasks, depends on the grid and not on the
number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.functions.hashing import buckets, flat_tokens
from hamsift.operators.naive_bayes import double_array_literal
from hamsift.operators.perceptron import Counts

#: Lengths of the first step that are tried, in units of the standardized coefficients.
STEPS = tuple(2.0**-k for k in range(-3, 8))
#: Rows whose losses are worked out together. A product of so many numbers up to 2 must fit into a double.
SLICE_ROWS = 1000
#: The fold to hold out when a model is fitted on all rows.
NO_FOLD = -1


@dataclass(frozen=True)
class Setting:
    """One candidate: feature width, penalty and the share of it that is L1."""

    num_features: int
    reg_param: float
    elastic_net_param: float


@dataclass(frozen=True)
class LinearModel:
    coefficients: tuple[float, ...]
    intercept: float

    def probability(self, hashes: str | Column) -> Column:
        """Probability of class 1 from a row's token hashes."""
        table = double_array_literal(self.coefficients)
        margin = F.aggregate(buckets(hashes, len(self.coefficients)), F.lit(float(self.intercept)), lambda total, bucket: total + F.get(table, bucket))
        return 1 / (1 + F.exp(-margin))


@dataclass(frozen=True)
class Fit:
    """A candidate fitted with one fold held out: the model, its penalized loss, and the fold's confusion counts."""

    setting: Setting
    fold: int
    model: LinearModel
    loss: float
    tn: int
    fp: int
    fn: int
    tp: int


def _sums(rows: DataFrame, widths: list[int]) -> dict[int, np.ndarray]:
    """For each fold an array (4, all widths side by side + 1): sums of x, x^2, label * x, and in the last place rows and labels."""
    starts = np.cumsum([0, *widths])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            folds, labels, row, hashes = flat_tokens(batch)
            cells = []
            for start, width in zip(starts, widths):
                cell, x = np.unique(row * width + hashes % width, return_counts=True)
                cells.append((cell // width, start + cell % width, x.astype(float)))
            for fold in np.unique(folds):
                total = found.setdefault(int(fold), np.zeros((3, starts[-1] + 1)))
                for which, place, x in cells:
                    own = folds[which] == fold
                    which, place, x = which[own], place[own], x[own]
                    for at, weights in enumerate((x, x * x, labels[which] * x)):
                        total[at] += np.bincount(place, weights, starts[-1] + 1)
                total[:, -1] += (folds == fold).sum(), 0, labels[folds == fold].sum()
        for fold, total in found.items():
            place = np.flatnonzero(total[0])
            columns = [np.full(len(place), fold, dtype=np.int64), place, *total[:, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["fold", "place", "x", "xx", "xy"])

    found = rows.mapInArrow(collect, "fold bigint, place bigint, x double, xx double, xy double").groupBy("fold", "place").agg(*[F.sum(c).alias(c) for c in ("x", "xx", "xy")])
    out: dict[int, np.ndarray] = {}
    for r in found.collect():
        out.setdefault(r.fold, np.zeros((3, starts[-1] + 1)))[:, r.place] = r.x, r.xx, r.xy
    return out


def _direction(sums: np.ndarray, n: float, share: float, setting: Setting) -> tuple[np.ndarray, float, float]:
    """(change of the coefficients for a step of length 1, its change of the intercept, L1 norm of the standardized step)."""
    mean = sums[0] / n
    sd = np.sqrt(np.maximum(sums[1] - n * mean**2, 0) / max(n - 1, 1))
    varies = sd > 1e-12
    sd = np.where(varies, sd, 1.0)
    slope = np.where(varies, (sums[2] - share * sums[0]) / n / sd, 0.0)
    shrunk = np.sign(slope) * np.maximum(np.abs(slope) - setting.reg_param * setting.elastic_net_param, 0)
    norm = np.sqrt((shrunk**2).sum())
    if norm == 0:
        return np.zeros_like(slope), 0.0, 0.0
    step = shrunk / norm
    return step / sd, float(-(step / sd * mean).sum()), float(np.abs(step).sum())


def _losses(moved: np.ndarray, base: np.ndarray, label: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Log loss of every column of ``moved`` (rows, models) and step length, summed over at most ``SLICE_ROWS`` rows.

    A row's loss is log(1 + exp(z)) = (z + |z|) / 2 + log(1 + exp(-|z|)), where z is its margin towards the wrong
    class. The last terms are added as one logarithm of their product.
    """
    wrong, out = 1 - 2 * label, np.empty((moved.shape[1], len(steps)))
    for place, step in enumerate(steps):
        margin = step * moved
        margin += base
        linear = wrong @ margin
        np.abs(margin, out=margin)
        linear += margin.sum(axis=0)
        np.negative(margin, out=margin)
        np.exp(margin, out=margin)
        margin += 1
        out[:, place] = linear / 2 + np.log(margin.prod(axis=0))
    return out


def fit_all(rows: DataFrame, settings: list[Setting], folds: tuple[int, ...] = (NO_FOLD,)) -> list[Fit]:
    """Fit every setting with each of ``folds`` held out. ``rows`` has fold, label (0 or 1) and token hashes.

    Each training part must hold both classes.
    """
    widths = sorted({s.num_features for s in settings})
    starts = dict(zip(widths, np.cumsum([0, *widths]).tolist()))
    narrow = rows.select(F.col("fold").cast("bigint").alias("fold"), F.col("label").cast("int").alias("label"), "hashes")
    by_fold = _sums(narrow, widths)
    everything = sum(by_fold.values()) if by_fold else np.zeros((3, sum(widths) + 1))

    jobs, changes, shifts, bases, absolute = [(k, s) for k in folds for s in settings], {w: [] for w in widths}, [], [], []
    training = {}
    for k in folds:
        sums = everything - by_fold.get(k, 0)
        n, positive = sums[0, -1], sums[2, -1]
        if not 0 < positive < n:
            raise ValueError(f"the training rows without fold {k} hold one class only")
        training[k] = sums, n, positive / n
    for k, s in jobs:
        sums, n, share = training[k]
        change, shift, size = _direction(sums[:, starts[s.num_features] : starts[s.num_features] + s.num_features], n, share, s)
        changes[s.num_features].append(change)
        shifts.append(shift)
        bases.append(np.log(share / (1 - share)))
        absolute.append(size)
    order = {w: [at for at, (_, s) in enumerate(jobs) if s.num_features == w] for w in widths}
    tables = {w: np.stack(changes[w], axis=1) for w in widths}
    shift, base, steps, held = np.array(shifts), np.array(bases), np.array(STEPS), np.array([k for k, _ in jobs])

    def tried(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, len(jobs), len(steps)))
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                fold, label, row, hashes = flat_tokens(whole.slice(at, SLICE_ROWS))
                distinct, found = np.unique(hashes, return_inverse=True)
                change = np.empty((len(distinct), len(jobs)))
                for width in widths:
                    change[:, order[width]] = tables[width][distinct % width]
                moved = Counts(np.bincount(row, minlength=len(fold)), found, len(distinct), "f8").times(change) + shift
                for k in np.unique(fold):
                    mine, trained, tested = fold == k, held != k, held == k
                    positive = label[mine]
                    total[0, trained] += _losses(moved[np.ix_(mine, trained)], base[trained], positive, steps)
                    held_out = moved[np.ix_(mine, tested)]
                    for place, step in enumerate(steps):
                        caught = (base[tested] + step * held_out > 0).astype(float)
                        total[1, tested, place] += positive @ caught
                        total[2, tested, place] += (1 - positive) @ caught
        names = ["cell", "loss", "tp", "fp"]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total[0].size)), *[pa.array(t.ravel()) for t in total]], names=names)

    summed = narrow.mapInArrow(tried, "cell bigint, loss double, tp double, fp double").groupBy("cell").agg(*[F.sum(c).alias(c) for c in ("loss", "tp", "fp")])
    loss, tp, fp = np.zeros((3, len(jobs), len(steps)))
    for r in summed.collect():
        cell = divmod(r.cell, len(steps))
        loss[cell], tp[cell], fp[cell] = r.loss, r.tp, r.fp

    fits = []
    for at, (k, s) in enumerate(jobs):
        ridge = (1 - s.elastic_net_param) / 2 * steps**2 if absolute[at] else 0 * steps
        objective = loss[at] / training[k][1] + s.reg_param * (ridge + s.elastic_net_param * absolute[at] * steps)
        best = int(objective.argmin())
        change = tables[s.num_features][:, order[s.num_features].index(at)]
        model = LinearModel(tuple((steps[best] * change).tolist()), float(base[at] + steps[best] * shift[at]))
        n, positive = (int(by_fold[k][i, -1]) for i in (0, 2)) if k in by_fold else (0, 0)
        caught, blocked = int(tp[at, best]), int(fp[at, best])
        fits.append(Fit(s, k, model, float(objective[best]), n - positive - blocked, blocked, positive - caught, caught))
    return fits
