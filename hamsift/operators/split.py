"""Reproducible train/test splits and cross-validation folds.

Each row's side is decided by a uniform draw computed from a hash of the seed and
the row key, so a row lands on the same side however the data is partitioned or
re-read, and after any task retry. ``method="random"`` keeps Spark's
``randomSplit`` (a per-partition random stream) for callers that want it; its
result depends on the partition layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.operators.corpus import CLASSES, filter_class, union_strata

TWO_32 = float(2**32)


def uniform_draw(purpose: str, seed: int, key: str | Column) -> Column:
    """A uniform value in [0, 1) from the first 32 bits of md5('<purpose>:<seed>:<key>').

    The purpose prefix keeps the split draw independent of the fold draw.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{purpose}:{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_32)


def _check_weights(weights) -> list[float]:
    w = [float(x) for x in weights]
    if len(w) < 2 or any(x < 0 for x in w) or sum(w) <= 0:
        raise ValueError(f"split weights must be at least two non-negative numbers with a positive sum, got {weights}")
    total = sum(w)
    return [x / total for x in w]


def part_index(draw: Column, weights) -> Column:
    """Index of the part whose cumulative weight range holds ``draw``."""
    w = _check_weights(weights)
    bounds, acc = [], 0.0
    for x in w[:-1]:
        acc += x
        bounds.append(acc)
    expr = F.lit(len(w) - 1)
    for i in reversed(range(len(bounds))):
        expr = F.when(draw < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 0, key: str = "msg_id") -> DataFrame:
    """Add ``part``: each row independently falls into part i with probability weights[i]."""
    return df.withColumn("part", part_index(uniform_draw("split", seed, key), weights))


def stratified_split(
    df: DataFrame,
    test_fraction: float = 0.2,
    seed: int = 0,
    key: str = "msg_id",
    label: str = "label",
    classes=CLASSES,
    method: str = "hash",
) -> DataFrame:
    """Split each class into train and test; adds ``split`` ('train' or 'test').

    Only rows whose label is in ``classes`` are kept. With the default hash method
    every row is drawn independently, so each class's test share is
    ``test_fraction`` up to sampling error, and the split is one projection with
    no shuffle. ``method="random"`` runs ``randomSplit`` on each class and
    unions the parts.
    """
    if not 0.0 < test_fraction < 1.0:
        raise ValueError(f"test_fraction must lie strictly between 0 and 1, got {test_fraction}")
    rows = filter_class(df, classes, label)
    if method == "hash":
        draw = uniform_draw("split", seed, key)
        return rows.withColumn("split", F.when(draw < F.lit(1.0 - test_fraction), "train").otherwise("test"))
    if method == "random":
        parts = []
        for c in classes:
            train, test = filter_class(rows, c, label).randomSplit([1.0 - test_fraction, test_fraction], seed=seed)
            parts += [train.withColumn("split", F.lit("train")), test.withColumn("split", F.lit("test"))]
        return union_strata(parts)
    raise ValueError(f"unknown split method {method!r}; use 'hash' or 'random'")


def hash_folds(df: DataFrame, k: int = 3, seed: int = 0, key: str = "msg_id") -> DataFrame:
    """Add ``fold`` in [0, k): unstratified, seeded, independent of the split draw."""
    if k < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {k}")
    draw = uniform_draw("fold", seed, key)
    return df.withColumn("fold", F.least(F.floor(draw * F.lit(k)).cast("int"), F.lit(k - 1)))


def modulo_folds(df: DataFrame, k: int = 3, key: str = "msg_id") -> DataFrame:
    """Add ``fold = key % k``: a fixed fold assignment by id."""
    if k < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {k}")
    return df.withColumn("fold", F.pmod(F.col(key), F.lit(k)).cast("int"))
