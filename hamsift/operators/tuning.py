"""Grid search by k-fold cross-validation for the three model families.

Grids (the last axis varies fastest, which fixes each candidate's grid index):

- naive Bayes: width 1000, 2500, 5000, 7500, 10000 x smoothing 0, 0.25, 0.5, 0.75, 1
- logistic regression (one iteration): width x regParam 0.1, 0.01, 0.001 x
  elasticNetParam 0, 0.25, 0.5, 0.75, 1
- perceptron (width 1000): layers [1000,10,2], [1000,8,2], [1000,64,8,2] x blockSize 32, 64, 128

Candidates are scored by weighted F1 on each held-out fold; the best mean wins,
compared after rounding to 9 decimals, ties going to the lowest grid index.

All three families are searched in a number of passes over the data that doesn't grow with
their grids (``naive_bayes.fold_scores``, ``logistic_search.fit_all``, ``perceptron.fit_all``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamsift.functions.metrics import confusion_aggs, weighted_f1
from hamsift.operators import logistic_search, naive_bayes, perceptron
from hamsift.operators.features import GRID_WIDTHS
from hamsift.session import setting

FAMILIES = ("lr", "mlp", "nb")
NB_SMOOTHINGS = naive_bayes.NB_SMOOTHINGS
LR_REG_PARAMS = (0.1, 0.01, 0.001)
LR_ELASTIC_NET_PARAMS = (0.0, 0.25, 0.5, 0.75, 1.0)
MLP_WIDTH = 1000
MLP_LAYERS = ((1000, 10, 2), (1000, 8, 2), (1000, 64, 8, 2))
MLP_BLOCK_SIZES = (32, 64, 128)
MLP_MAX_ITER = 10
MLP_SEED = 0
FIT_ROWS = 50_000


@dataclass(frozen=True)
class Candidate:
    grid_index: int
    num_features: int
    reg_param: float | None = None
    elastic_net_param: float | None = None
    layers: tuple[int, ...] | None = None
    block_size: int | None = None
    smoothing: float | None = None


def nb_grid(widths=GRID_WIDTHS, smoothings=NB_SMOOTHINGS) -> list[Candidate]:
    return [
        Candidate(i * len(smoothings) + j, int(w), smoothing=float(a))
        for i, w in enumerate(widths)
        for j, a in enumerate(smoothings)
    ]


def lr_grid(widths=GRID_WIDTHS, reg_params=LR_REG_PARAMS, elastic_net_params=LR_ELASTIC_NET_PARAMS) -> list[Candidate]:
    out = []
    for w in widths:
        for r in reg_params:
            for e in elastic_net_params:
                out.append(Candidate(len(out), int(w), reg_param=float(r), elastic_net_param=float(e)))
    return out


def mlp_grid(layers=MLP_LAYERS, block_sizes=MLP_BLOCK_SIZES, width=MLP_WIDTH) -> list[Candidate]:
    out = []
    for lay in layers:
        if lay[0] != width:
            raise ValueError(f"the input layer must equal the feature width {width}, got {list(lay)}")
        for b in block_sizes:
            out.append(Candidate(len(out), int(width), layers=tuple(int(x) for x in lay), block_size=int(b)))
    return out


def grid_for(family: str) -> list[Candidate]:
    if family == "nb":
        return nb_grid()
    if family == "lr":
        return lr_grid()
    if family == "mlp":
        return mlp_grid()
    raise ValueError(f"unknown model family {family!r}; choose one of {', '.join(FAMILIES)}")


# ---- fold scores -----------------------------------------------------------


def fit_partitions(rows: DataFrame) -> int:
    """Partitions of a perceptron's input: ``hamsift.fitPartitions``, or one for every ``FIT_ROWS`` rows (2 at least).

    A perceptron's weights depend on this number, so it follows the corpus and never the
    cluster: the same rows give the same model anywhere.
    """
    return setting(rows.sparkSession, "hamsift.fitPartitions", 0) or max(2, -(-rows.count() // FIT_ROWS))


def _weighted_f1_value(tn: int, fp: int, fn: int, tp: int) -> float:
    def f1v(tp_, fp_, fn_):
        d = 2 * tp_ + fp_ + fn_
        return 0.0 if d == 0 else 2 * tp_ / d

    n = tn + fp + fn + tp
    if n == 0:
        return 0.0
    return ((tn + fp) * f1v(tn, fn, fp) + (fn + tp) * f1v(tp, fp, fn)) / n


def mlp_fits(cands: list[Candidate], fold: int = perceptron.NO_FOLD) -> list[perceptron.Fit]:
    return [perceptron.Fit(c.layers, c.block_size, fold) for c in cands]


def fit_perceptron(rows: DataFrame, candidate: Candidate) -> MultilayerPerceptronClassificationModel:
    """A perceptron candidate fitted on all ``rows`` (msg_id, label, hashes)."""
    packed = perceptron.packed(rows.withColumn("fold", F.lit(0)), candidate.num_features, fit_partitions(rows))
    weights = perceptron.fit_all(packed, mlp_fits([candidate]), MLP_MAX_ITER, MLP_SEED)[0]
    return perceptron.model(rows.sparkSession, candidate.layers, MLP_SEED, weights)


def mlp_fold_scores(train_rows: DataFrame, cands: list[Candidate] | None = None, folds=(0, 1, 2)) -> DataFrame:
    """Weighted F1 of every perceptron candidate on every fold: ``grid_index, fold, tn, fp, fn, tp, weighted_f1``."""
    cands = cands or mlp_grid()
    packed = perceptron.packed(train_rows.where(F.col("fold").isNotNull()), cands[0].num_features, fit_partitions(train_rows))
    jobs, fits = [(c.grid_index, int(k)) for k in folds for c in cands], [fit for k in folds for fit in mlp_fits(cands, int(k))]
    counts = perceptron.held_out_confusion(packed, fits, perceptron.fit_all(packed, fits, MLP_MAX_ITER, MLP_SEED))
    rows = [(*job, *found, _weighted_f1_value(*found)) for job, found in zip(jobs, counts, strict=True)]
    return train_rows.sparkSession.createDataFrame(rows, "grid_index int, fold int, tn bigint, fp bigint, fn bigint, tp bigint, weighted_f1 double")


def nb_fold_scores(train_rows: DataFrame, cands: list[Candidate] | None = None, folds=(0, 1, 2)) -> DataFrame:
    """Weighted F1 of every naive Bayes candidate on every fold (same columns as the perceptron's)."""
    cands = cands or nb_grid()
    widths = sorted({c.num_features for c in cands})
    smoothings = sorted({c.smoothing for c in cands})
    scores = naive_bayes.fold_scores(train_rows, widths, smoothings, folds)
    return scores.join(F.broadcast(candidate_frame(train_rows.sparkSession, cands)), ["num_features", "smoothing"]).select(
        "grid_index", "fold", "tn", "fp", "fn", "tp", "weighted_f1"
    )


def lr_settings(cands: list[Candidate]) -> list[logistic_search.Setting]:
    return [logistic_search.Setting(c.num_features, c.reg_param, c.elastic_net_param) for c in cands]


def lr_fold_scores(train_rows: DataFrame, cands: list[Candidate] | None = None, folds=(0, 1, 2)) -> DataFrame:
    """Weighted F1 of every logistic regression candidate on every fold (same columns as the perceptron's)."""
    cands = cands or lr_grid()
    fits = logistic_search.fit_all(train_rows, lr_settings(cands), tuple(folds))
    index = dict(zip(lr_settings(cands), (c.grid_index for c in cands), strict=True))
    rows = [(index[f.setting], f.fold, f.tn, f.fp, f.fn, f.tp, _weighted_f1_value(f.tn, f.fp, f.fn, f.tp)) for f in fits]
    return train_rows.sparkSession.createDataFrame(rows, "grid_index int, fold int, tn bigint, fp bigint, fn bigint, tp bigint, weighted_f1 double")


def candidate_frame(spark: SparkSession, cands: list[Candidate]) -> DataFrame:
    """The grid as a small DataFrame: one row per candidate with its parameters."""
    rows = [
        (c.grid_index, c.num_features, c.reg_param, c.elastic_net_param, list(c.layers) if c.layers else None, c.block_size, c.smoothing)
        for c in cands
    ]
    return spark.createDataFrame(
        rows,
        "grid_index int, num_features int, reg_param double, elastic_net_param double, "
        "layers array<int>, block_size int, smoothing double",
    )


def fold_scores(family: str, train_rows: DataFrame, folds=(0, 1, 2)) -> DataFrame:
    """Per-candidate, per-fold scores of one family's grid on rows carrying ``fold``."""
    cands = grid_for(family)
    if family == "nb":
        return nb_fold_scores(train_rows, cands, folds)
    if family == "lr":
        return lr_fold_scores(train_rows, cands, folds)
    return mlp_fold_scores(train_rows, cands, folds)


def summarize(scores: DataFrame, spark: SparkSession, cands: list[Candidate]) -> DataFrame:
    """Mean fold score per candidate with ``is_best`` on exactly one row."""
    means = scores.groupBy("grid_index").agg(F.avg("weighted_f1").alias("mean_weighted_f1"))
    # naive Bayes scores are exact sums in any order but for their last digits
    score = F.round("mean_weighted_f1", 9) if cands[0].smoothing is not None else F.col("mean_weighted_f1")
    ranked = means.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(score.desc(), F.col("grid_index").asc())),
    )
    return (
        candidate_frame(spark, cands)
        .join(ranked, "grid_index")
        .withColumn("is_best", F.col("rank") == 1)
        .drop("rank")
    )


def best_candidate(summary: DataFrame, cands: list[Candidate]) -> Candidate:
    """The winning candidate (a single small row brought to the driver)."""
    index = summary.where(F.col("is_best")).select("grid_index").first()[0]
    return next(c for c in cands if c.grid_index == index)


def confusion(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    counts = scored.agg(F.count(F.lit(1)).alias("test_rows"), *confusion_aggs(label, prediction))
    return counts.withColumn("weighted_f1", weighted_f1(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")))
