"""Classification metrics as aggregate and column expressions.

Everything starts from the four confusion counts, computed in one aggregate
(partial per partition, then a tiny final merge), so accuracy, class F1 and
weighted F1 cost a single pass over the scored rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def confusion_aggs(label: str | Column = "label", prediction: str | Column = "prediction") -> list[Column]:
    """tn, fp, fn, tp for a binary task with classes 0 and 1 (spam = 1)."""
    y, p = _c(label), _c(prediction)
    return [
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    ]


def f1(tp: Column, fp: Column, fn: Column) -> Column:
    """2tp / (2tp + fp + fn), and 0.0 when that is 0/0."""
    den = 2 * tp + fp + fn
    return F.when(den == 0, F.lit(0.0)).otherwise((2 * tp).cast("double") / den)


def accuracy(tn: Column, fp: Column, fn: Column, tp: Column) -> Column:
    n = tn + fp + fn + tp
    return F.when(n == 0, F.lit(None).cast("double")).otherwise((tn + tp).cast("double") / n)


def weighted_f1(tn: Column, fp: Column, fn: Column, tp: Column) -> Column:
    """Support-weighted F1 over the classes present among the true labels."""
    n0, n1 = tn + fp, fn + tp
    n = n0 + n1
    f1_spam = f1(tp, fp, fn)
    f1_ham = f1(tn, fn, fp)
    return F.when(n == 0, F.lit(0.0)).otherwise((n0 * f1_ham + n1 * f1_spam) / n)


def metric_columns(prefix: str = "") -> list[Column]:
    """accuracy, f1_spam and weighted_f1 over columns tn, fp, fn, tp."""
    tn, fp, fn, tp = (F.col(prefix + c) for c in ("tn", "fp", "fn", "tp"))
    return [
        accuracy(tn, fp, fn, tp).alias("accuracy"),
        f1(tp, fp, fn).alias("f1_spam"),
        weighted_f1(tn, fp, fn, tp).alias("weighted_f1"),
    ]
