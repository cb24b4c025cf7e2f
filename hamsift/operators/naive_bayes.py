"""Multinomial naive Bayes on hashed term counts, as DataFrame aggregates.

Training is a count per (class, bucket) and per class: a partial aggregate per
partition collapses every message, so the shuffle carries at most
``2 * num_features`` rows per partition. The model is a table of
``2 * num_features`` log probabilities; its size is fixed by the feature width,
never by the data, which is what lets scoring ship it to every task and score
each row as a projection.

With smoothing ``a``, ``F`` buckets, ``N`` rows, ``n_c`` rows of class ``c``,
``count_cj`` the summed term count of bucket ``j`` in class ``c`` and
``total_c`` the class's token total:

- ``log_prior_c = ln((n_c + a) / (N + 2a))``
- ``log_likelihood_cj = ln((count_cj + a) / (total_c + a*F))``
- ``score_c = log_prior_c + sum_j tf_j * log_likelihood_cj``; class 1 wins only
  on a strictly higher score.

With ``a = 0`` an unseen bucket has likelihood minus infinity (Spark's ``ln(0)``
is null, so that case is written out).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamsift.functions.hashing import buckets, flat_tokens
from hamsift.functions.metrics import weighted_f1

# Largest model (in buckets) that scoring ships to every task as arrays.
MAX_MODEL_BUCKETS = 1 << 20

PRIOR_BUCKET = -1

NB_SMOOTHINGS = (0.0, 0.25, 0.5, 0.75, 1.0)

SLICE_ROWS = 1000
#: The fold of rows that are never held out.
NO_FOLD = -1
CELLS = ("tn", "fp", "fn", "tp")


def log_ratio(num: Column, den: Column) -> Column:
    """ln(num / den); a count of 0 gives -inf, so a class without rows never wins."""
    return F.when(num == 0, F.lit(float("-inf"))).otherwise(F.log(num / den))


def _all_classes(spark: SparkSession) -> DataFrame:
    return spark.range(2).select(F.col("id").cast("int").alias("label"))


def counts_table(hashed: DataFrame, num_features: int, label: str = "label", hashes: str = "hashes") -> DataFrame:
    """Sufficient statistics: ``label, bucket, count``; bucket -1 counts the class's rows.

    One explode and one aggregate; the partial aggregate per partition already
    collapses every message, so the shuffle is at most ``2 * (num_features + 1)``
    rows per partition.
    """
    per_row = F.concat(F.array(F.lit(PRIOR_BUCKET)), buckets(hashes, int(num_features)))
    return (
        hashed.select(F.col(label).alias("label"), F.explode(per_row).alias("bucket"))
        .groupBy("label", "bucket")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def model_from_counts(counts: DataFrame, num_features: int, smoothing: float = 1.0) -> DataFrame:
    """``label, bucket, log_prior, log_likelihood`` for both classes and every bucket, from ``counts_table``."""
    if smoothing < 0:
        raise ValueError(f"smoothing must be non-negative, got {smoothing}")
    spark = counts.sparkSession
    a, width = float(smoothing), int(num_features)
    per_class = counts.groupBy("label").agg(
        F.sum(F.when(F.col("bucket") == PRIOR_BUCKET, F.col("count"))).alias("rows"),
        F.sum(F.when(F.col("bucket") >= 0, F.col("count"))).alias("tokens"),
    )
    classes = (
        _all_classes(spark)
        .join(per_class, "label", "left")
        .select("label", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("tokens", F.lit(0)).alias("tokens"))
        .withColumn("total_rows", F.sum("rows").over(Window.partitionBy()))
    )
    grid = spark.range(width).select(F.col("id").cast("int").alias("bucket")).withColumn(
        "label", F.explode(F.array(F.lit(0), F.lit(1)))
    )
    return (
        grid.join(counts.where(F.col("bucket") >= 0), ["label", "bucket"], "left")
        .join(F.broadcast(classes), "label")
        .select(
            "label",
            "bucket",
            log_ratio(F.col("rows") + a, F.col("total_rows") + 2 * a).alias("log_prior"),
            log_ratio(F.coalesce("count", F.lit(0)) + a, F.col("tokens") + a * width).alias("log_likelihood"),
        )
    )


def train(hashed: DataFrame, num_features: int, smoothing: float = 1.0, label: str = "label", hashes: str = "hashes") -> DataFrame:
    """Fit the model: ``label, bucket, log_prior, log_likelihood`` for both classes and every bucket."""
    return model_from_counts(counts_table(hashed, num_features, label, hashes), num_features, smoothing)


@dataclass(frozen=True)
class ModelArrays:
    """A fitted model as per-class log priors and per-bucket log-likelihood arrays."""

    num_features: int
    log_prior: tuple[float, float]
    log_likelihood: tuple[tuple[float, ...], tuple[float, ...]]


def model_arrays(model: DataFrame, num_features: int) -> ModelArrays:
    """Bring a model table (``2 * num_features`` rows) to the driver as arrays.

    The size is fixed by the width, never by the data; widths beyond
    ``MAX_MODEL_BUCKETS`` are refused rather than collected.
    """
    width = int(num_features)
    if width > MAX_MODEL_BUCKETS:
        raise ValueError(f"model width {width} exceeds {MAX_MODEL_BUCKETS} buckets")
    prior = [float("nan"), float("nan")]
    like = [[float("nan")] * width, [float("nan")] * width]
    for r in model.select("label", "bucket", "log_prior", "log_likelihood").collect():
        prior[r.label] = r.log_prior
        like[r.label][r.bucket] = r.log_likelihood
    return ModelArrays(width, (prior[0], prior[1]), (tuple(like[0]), tuple(like[1])))


def fit_arrays(hashed: DataFrame, num_features: int, smoothing: float = 1.0, label: str = "label", hashes: str = "hashes") -> ModelArrays:
    """Fit and return the model as arrays: one distributed count, then the log ratios on the driver.

    Only the count table crosses to the driver, and it has at most
    ``2 * (num_features + 1)`` rows whatever the data size. The values equal
    ``train``'s table.
    """
    width, a = int(num_features), float(smoothing)
    if width > MAX_MODEL_BUCKETS:
        raise ValueError(f"model width {width} exceeds {MAX_MODEL_BUCKETS} buckets")
    if a < 0:
        raise ValueError(f"smoothing must be non-negative, got {smoothing}")
    counts = np.zeros((2, width + 1), dtype=np.float64)
    for r in counts_table(hashed, width, label, hashes).where(F.col("label").isin(0, 1)).collect():
        counts[r.label, width if r.bucket == PRIOR_BUCKET else r.bucket] = r["count"]
    rows, terms = counts[:, width], counts[:, :width]
    tokens = terms.sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        prior = np.log((rows + a) / (rows.sum() + 2 * a))
        like = np.log((terms + a) / (tokens[:, None] + a * width))
    prior[rows + a == 0] = like[terms + a == 0] = -np.inf
    return ModelArrays(width, (float(prior[0]), float(prior[1])), (tuple(like[0].tolist()), tuple(like[1].tolist())))


def double_array_literal(values) -> Column:
    """A constant array<double> built from one string literal (folded once when the plan is optimized).

    ``repr`` round-trips every double exactly, including inf, -inf and nan.
    """
    return F.split(F.lit(",".join(repr(float(v)) for v in values)), ",").cast("array<double>")


def score_columns(hashes: str | Column, model: ModelArrays) -> tuple[Column, Column]:
    """(score_0, score_1): each class's log prior plus its log likelihood summed over the row's tokens."""
    b = buckets(hashes, model.num_features)

    def class_score(c: int) -> Column:
        table = double_array_literal(model.log_likelihood[c])
        return F.aggregate(b, F.lit(model.log_prior[c]), lambda acc, x: acc + F.element_at(table, x + 1))

    return class_score(0), class_score(1)


def score(
    rows: DataFrame, model: DataFrame | ModelArrays, num_features: int, keys=("msg_id",), hashes: str = "hashes"
) -> DataFrame:
    """``keys..., score_0, score_1, prediction`` for every input row.

    A projection: each row's tokens look up their buckets in the model's
    arrays, so scoring never shuffles and works the same on a stream. Texts
    without tokens score their priors.
    """
    arrays = model if isinstance(model, ModelArrays) else model_arrays(model, num_features)
    s0, s1 = score_columns(hashes, arrays)
    scored = rows.select(*keys, s0.alias("score_0"), s1.alias("score_1"))
    return scored.withColumn("prediction", prediction(F.col("score_0"), F.col("score_1")))


def prediction(score_0: Column, score_1: Column) -> Column:
    """1.0 only when class 1 scores strictly higher; ties and NaN go to 0.0."""
    return F.when(score_1 > score_0, F.lit(1.0)).otherwise(F.lit(0.0))


def spam_probability(score_0: Column, score_1: Column) -> Column:
    """Class-1 posterior 1 / (1 + exp(score_0 - score_1)); NaN when both scores are -inf."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(score_0 - score_1))


def _fold_counts(rows: DataFrame, widths: list[int]) -> dict[int, np.ndarray]:
    """For each fold an array (2, all widths side by side + 1): each class's tokens by bucket, and its rows in the last place."""
    starts = np.cumsum([0, *widths])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            folds, labels, row, hashes = flat_tokens(batch)
            for fold in np.unique(folds):
                total = found.setdefault(int(fold), np.zeros((2, starts[-1] + 1), dtype=np.int64))
                for label in (0, 1):
                    mine = (folds == fold) & (labels == label)
                    own = hashes[mine[row]]
                    for start, width in zip(starts, widths):
                        total[label, start : start + width] += np.bincount(own % width, minlength=width)
                    total[label, -1] += mine.sum()
        for fold, total in found.items():
            label, place = np.nonzero(total)
            columns = [np.full(len(place), fold), label, place, total[label, place]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["fold", "label", "place", "n"])

    out: dict[int, np.ndarray] = {}
    summed = rows.mapInArrow(count, "fold bigint, label bigint, place bigint, n bigint").groupBy("fold", "label", "place").agg(F.sum("n").alias("n")).toArrow()
    folds, labels, places, n = (column.to_numpy() for column in summed.columns)
    for fold in np.unique(folds):
        own = folds == fold
        out[int(fold)] = np.zeros((2, starts[-1] + 1), dtype=np.int64)
        out[int(fold)][labels[own], places[own]] = n[own]
    return out


def fold_scores(
    train_rows: DataFrame,
    widths=(1000,),
    smoothings=NB_SMOOTHINGS,
    folds=(0, 1, 2),
    hashes: str = "hashes",
) -> DataFrame:
    """Cross-validated weighted F1 of every (width, smoothing) candidate on every fold.

    ``train_rows`` holds ``fold, label`` and token hashes. Rather than fitting one
    model per candidate and fold, one pass counts terms for all widths and folds: a
    fold's model uses the totals minus that fold's own counts, and every smoothing
    value is applied to the same counts. A second pass scores each row with all
    candidates of its fold and counts right and wrong predictions. No row is shuffled,
    and what is sent to tasks depends on the grid alone. Rows without a fold are
    trained on and not scored.

    Output: ``num_features, smoothing, fold, tn, fp, fn, tp, weighted_f1``.
    """
    widths, smoothings, folds = [int(w) for w in widths], [float(a) for a in smoothings], [int(k) for k in folds]
    narrow = train_rows.select(F.coalesce(F.col("fold").cast("bigint"), F.lit(NO_FOLD)).alias("fold"), F.col("label").cast("int").alias("label"), F.col(hashes).alias("hashes"))
    by_fold = _fold_counts(narrow, widths)
    everything = sum(by_fold.values()) if by_fold else np.zeros((2, sum(widths) + 1), dtype=np.int64)
    starts = np.cumsum([0, *widths])

    def log_ratios(count: np.ndarray, total: np.ndarray, places: int) -> np.ndarray:
        """(..., smoothing and class) from counts (class, ...) and their totals (class)."""
        ratios = []
        for a in smoothings:
            for c in (0, 1):
                with np.errstate(divide="ignore", invalid="ignore"):
                    ratios.append(np.where(count[c] + a == 0, -np.inf, np.log((count[c] + a) / (total[c] + a * places))))
        return np.stack(ratios, axis=-1)

    # for each fold: the priors, and for each width a table with a line for every bucket
    models = {}
    for k in folds:
        counts = everything - by_fold.get(k, 0)
        rows = counts[:, -1]
        parts = [counts[:, start : start + width] for start, width in zip(starts, widths)]
        models[k] = log_ratios(rows, np.repeat(rows.sum(), 2), 2), [log_ratios(part, part.sum(axis=1), width) for part, width in zip(parts, widths)]

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(folds), len(widths), len(smoothings), 4), dtype=np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                fold, label, row, found = flat_tokens(whole.slice(at, SLICE_ROWS))
                for place, k in enumerate(folds):
                    mine = fold == k
                    own, (prior, tables) = mine[row], models[k]
                    filled, first = np.unique(row[own], return_index=True)
                    for which, (width, table) in enumerate(zip(widths, tables)):
                        scores = np.tile(prior, (len(fold), 1))
                        if len(filled):
                            scores[filled] += np.add.reduceat(table[found[own] % width], first, axis=0)
                        called = scores[mine, 1::2] > scores[mine, ::2]
                        cells = 2 * label[mine].astype(int)[:, None] + called
                        for cell in range(4):
                            total[place, which, :, cell] += (cells == cell).sum(axis=0)
        places = np.indices(total.shape[:3]).reshape(3, -1)
        columns = [np.array(widths)[places[1]], np.array(smoothings)[places[2]], np.array(folds)[places[0]], *total.reshape(-1, 4).T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["num_features", "smoothing", "fold", *CELLS])

    schema = "num_features bigint, smoothing double, fold bigint, " + ", ".join(f"{c} bigint" for c in CELLS)
    confusion = narrow.mapInArrow(score_all, schema).groupBy("num_features", "smoothing", "fold").agg(*[F.sum(c).alias(c) for c in CELLS])
    scored = confusion.where(F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp") > 0)
    kept = scored.select(F.col("num_features").cast("int"), "smoothing", F.col("fold").cast("int"), *CELLS)
    return kept.withColumn("weighted_f1", weighted_f1(*[F.col(c) for c in CELLS]))
