"""A quality classifier whose every part can be read as a table.

The model is additive: each feature of a text falls into a bin, each bin has a
number in that feature's table, and the score is the logistic of their sum.
Shallow trees learn the tables, boosted feature by feature in cycles. Tables for
pairs of features follow, for the pairs that explain most of what is left.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FEATURES = 14
N_BINS = 24
N_PAIR_BINS = 6


def text_features(text: str) -> tuple[float, ...]:
    """Length, shape and repetition of a whole text; nothing about where it comes from."""
    raw = text.encode()
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    n, size = max(1, len(words)), max(1, len(raw))
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    marks = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    sentence_marks = counts[[44, 46, 63]].sum()
    return (
        np.log1p(len(words)),
        len(text) / n,
        upper / max(1, upper + lower),
        counts[48:58].sum() / size,
        (marks - sentence_marks) / n,
        counts[33] / n,
        counts[124] / n,
        sentence_marks / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        np.log1p(size / len(lines)),
        counts[128:].sum() / size,
        max(map(len, words), default=0) / 100,
    )


def _cut(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values of a regression tree over ordered bins, from each bin's sums of gradients and curvatures."""
    whole = np.full(len(slope), slope.sum() / (weight.sum() + 1.0))
    if depth == 0 or len(slope) < 2:
        return whole
    left_slope, left_weight = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = left_slope**2 / (left_weight + 1.0) + (slope.sum() - left_slope) ** 2 / (weight.sum() - left_weight + 1.0)
    at = int(gain.argmax()) + 1
    if gain[at - 1] <= slope.sum() ** 2 / (weight.sum() + 1.0) + 1e-9:
        return whole
    return np.concatenate([_cut(slope[:at], weight[:at], depth - 1), _cut(slope[at:], weight[at:], depth - 1)])


def _cut_pair(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Values of the best tree that cuts a grid once along each axis into four blocks, and its gain."""
    best, values = -1.0, np.zeros_like(slope)
    for row in range(1, slope.shape[0]):
        for column in range(1, slope.shape[1]):
            blocks = [(r, c) for r in (slice(row), slice(row, None)) for c in (slice(column), slice(column, None))]
            sums = [(slope[b].sum(), weight[b].sum() + 1.0) for b in blocks]
            gain = sum(s * s / w for s, w in sums)
            if gain > best:
                best, values = gain, np.zeros_like(slope)
                for block, (s, w) in zip(blocks, sums, strict=True):
                    values[block] = s / w
    return values, best


@dataclass
class AdditiveModel:
    """Tables of a fitted model. ``pairs`` holds (feature, feature, table over coarse bins)."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, column, side="right") for edges, column in zip(self.edges, features.T, strict=True)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        bins = self.bins(features)
        total = self.base + self.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
        coarse = bins * N_PAIR_BINS // N_BINS
        for one, other, table in self.pairs:
            total += table[coarse[:, one], coarse[:, other]]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, labels: np.ndarray, cycles: int = 60, n_pairs: int = 5, rate: float = 0.2) -> AdditiveModel:
    """Boost trees of depth 2 over single features, then over the strongest pairs.

    Without rows every score is 0.5; with one label the score is its smoothed share.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    quantiles = np.arange(1, N_BINS) / N_BINS
    edges = [np.unique(np.quantile(column, quantiles)) if len(labels) else np.array([]) for column in features.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((features.shape[1], N_BINS)), [])
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    coarse = bins * N_PAIR_BINS // N_BINS
    total = np.full(len(labels), model.base)

    def sums(cells: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - p, n), np.bincount(cells, p * (1 - p), n)

    for _ in range(cycles):
        for at in range(features.shape[1]):
            step = rate * _cut(*sums(bins[:, at], N_BINS), depth=2)
            model.tables[at] += step
            total += step[bins[:, at]]

    def grid(one: int, other: int) -> tuple[np.ndarray, np.ndarray]:
        found = sums(coarse[:, one] * N_PAIR_BINS + coarse[:, other], N_PAIR_BINS**2)
        return found[0].reshape(N_PAIR_BINS, -1), found[1].reshape(N_PAIR_BINS, -1)

    gains = {pair: _cut_pair(*grid(*pair))[1] for pair in combinations(range(features.shape[1]), 2)}
    model.pairs = [(*pair, np.zeros((N_PAIR_BINS, N_PAIR_BINS))) for pair in sorted(gains, key=gains.get, reverse=True)[:n_pairs]]
    for _ in range(cycles // 4):
        for one, other, table in model.pairs:
            step = rate * _cut_pair(*grid(one, other))[0]
            table += step
            total += step[coarse[:, one], coarse[:, other]]
    return model


def features_of(text: Column) -> Column:
    """``text_features`` of a column (array<double>); a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([[float(v) for v in text_features(t.as_py() or "")] for t in texts], pa.list_(pa.float64()))

    return features(text)


def train(examples: DataFrame, text: str = "text", label: str = "quality", max_examples: int = 20_000) -> AdditiveModel:
    """Fit on at most ``max_examples`` labelled rows, those whose text has the lowest hash.

    Only their features reach the driver. Labels other than 0 and 1 are left out.
    """
    rows = examples.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("label"), features_of(F.col(text)).alias("features"), F.xxhash64(text).alias("rank"))
    chosen = rows.orderBy("rank", "label").limit(max_examples).collect()
    return fit(np.array([r.features for r in chosen], dtype=float).reshape(-1, N_FEATURES), np.array([r.label for r in chosen], dtype=float))


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Probability that a whole text is good, from 0 to 1; null and empty texts are scored as empty ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = np.array([text_features(t.as_py() or "") for t in texts], dtype=float).reshape(-1, N_FEATURES)
        return pa.array(model.score(rows), pa.float64())

    return score(text)
