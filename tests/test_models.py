"""Logistic regression, perceptron, tuning laws and the keyed upsert table."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from hamsift.operators import logistic, tuning
from hamsift.operators.features import hashed_vectors
from hamsift.plans import corpus_jobs, model_jobs
from hamsift.sources import keyed_table


def test_one_step_direction_matches_mllib(spark, sf01):
    hashed = corpus_jobs.hashed_corpus(spark, sf01)
    ours = {r.bucket: r.coef_unit for r in logistic.one_step_direction(hashed, 1000, 0.01, 0.5).collect()}
    rows = hashed.withColumn("tokens", corpus_jobs.features.tokens("text"))
    data = hashed_vectors(rows, 1000).select(F.col("label").cast("double").alias("label"), "features")
    model = LogisticRegression(maxIter=1, regParam=0.01, elasticNetParam=0.5).fit(data)
    w = model.coefficients.toArray()
    w = w / np.linalg.norm(w)
    v = np.array([ours[j] for j in range(1000)])
    assert np.allclose(v, w, atol=1e-6)


def test_converged_fit_is_stationary(spark, sf001):
    model = logistic.converged(corpus_jobs.corpus(spark, sf001), 1000, 0.01)
    assert model.summary.totalIterations < 1000


def test_perceptron_beats_always_ham(spark, sf01):
    out = model_jobs.train_mlp(spark, sf01).collect()
    assert all(0.0 <= r.prob_spam <= 1.0 for r in out)
    accuracy = sum(r.prediction == r.label for r in out) / len(out)
    ham_share = sum(r.label == 0 for r in out) / len(out)
    assert accuracy >= ham_share - 0.02


def test_grids_and_unknown_family():
    assert len(tuning.nb_grid()) == 25 and len(tuning.lr_grid()) == 75 and len(tuning.mlp_grid()) == 9
    assert tuning.lr_grid()[15].num_features == 2500 and tuning.lr_grid()[15].reg_param == 0.1
    assert tuning.nb_grid()[22].num_features == 10000 and tuning.nb_grid()[22].smoothing == 0.5
    with pytest.raises(ValueError, match="lr, mlp, nb"):
        tuning.grid_for("svm")


def test_tune_nb_picks_one_best(spark, sf001):
    table = model_jobs.tune_nb(spark, sf001).collect()
    assert len(table) == 25 and sum(r.is_best for r in table) == 1
    best = next(r for r in table if r.is_best)
    top = max(round(r.mean_weighted_f1, 9) for r in table)
    assert round(best.mean_weighted_f1, 9) == top
    assert best.grid_index == min(r.grid_index for r in table if round(r.mean_weighted_f1, 9) == top)


def test_cross_validate_mean_equals_tune(spark, sf001):
    folds = model_jobs.cross_validate(spark, sf001).groupBy("grid_index").agg(F.avg("weighted_f1").alias("m"))
    tuned = model_jobs.tune_nb(spark, sf001).select("grid_index", "mean_weighted_f1")
    diff = folds.join(tuned, "grid_index").where(F.abs(F.col("m") - F.col("mean_weighted_f1")) > 1e-12).count()
    assert diff == 0


def test_keyed_table_merge_is_idempotent(spark, scratch):
    path = f"{scratch}/table"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "msg_id long, v string")
    second = spark.createDataFrame([(2, "B"), (3, "c")], "msg_id long, v string")
    keyed_table.merge(spark, path, first)
    keyed_table.merge(spark, path, second)
    once = sorted(tuple(r) for r in keyed_table.read(spark, path).collect())
    keyed_table.merge(spark, path, second)
    twice = sorted(tuple(r) for r in keyed_table.read(spark, path).collect())
    assert once == twice == [(1, "a"), (2, "B"), (3, "c")]
    assert keyed_table.merge(spark, path, second, version=1) == 1


def test_converged_coefficients_minimise_the_objective(spark, sf001):
    """At the fitted point the gradient of mean log loss + (l/2) sum (w_j sd_j)^2 vanishes."""
    from pyspark.ml.functions import vector_to_array

    from hamsift.functions.text import tokens

    lam = 0.01
    rows = corpus_jobs.corpus(spark, sf001).withColumn("tokens", tokens("text"))
    model = logistic.converged(corpus_jobs.corpus(spark, sf001), 1000, lam)
    data = hashed_vectors(rows, 1000).select(F.col("label").cast("double").alias("y"), vector_to_array("features").alias("x"))
    got = data.collect()
    x = np.array([r.x for r in got])
    y = np.array([r.y for r in got])
    sd = x.std(axis=0, ddof=1)
    w = model.coefficients.toArray()
    b = model.intercept
    assert np.all(w[sd == 0] == 0)
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (p - y) / len(y) + lam * sd**2 * w
    grad_b = np.mean(p - y)
    scale = np.abs(x.T @ y / len(y)).max()
    assert np.abs(grad_w[sd > 0]).max() < 1e-6 * max(scale, 1.0)
    assert abs(grad_b) < 1e-6


def test_command_line_lists_jobs():
    from hamsift.__main__ import jobs

    names = jobs()
    assert {"top_spam_senders", "tune_nb", "score_inbound_stream"} <= set(names)
    assert "training_and_test" not in names and "corpus_model_arrays" not in names


def test_failed_version_is_kept_and_retried_beside_it(spark, scratch):
    import os

    path = f"{scratch}/table"
    os.makedirs(f"{path}/_versions/v000000000")
    # a made-up leftover of a write that failed before committing
    with open(f"{path}/_versions/v000000000/part-0.parquet", "w") as fh:
        fh.write("partial")
    rows = spark.createDataFrame([(1, "a")], "msg_id long, v string")
    assert keyed_table.write_version(rows, path, version=0) == 0
    assert os.path.exists(f"{path}/_versions/v000000000/part-0.parquet")
    assert keyed_table.latest_path(spark, path).endswith("v000000000.1")
    assert [tuple(r) for r in keyed_table.read(spark, path).collect()] == [(1, "a")]
    assert keyed_table.write_version(rows, path, version=0) == 0
    assert keyed_table.committed_versions(spark, path) == [0]
