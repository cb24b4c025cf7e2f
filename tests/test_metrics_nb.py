"""Naive Bayes and metric goldens on small made-up inputs."""

import math

import pytest
from pyspark.sql import functions as F

from hamsift.functions.metrics import accuracy, f1, weighted_f1
from hamsift.operators import naive_bayes


def _rows(spark, rows):
    """Rows of (msg_id, label, hashes); with 4 buckets a hash h lands in bucket h % 4."""
    return spark.createDataFrame(rows, "msg_id long, label int, hashes array<int>")


TRAIN = [(1, 0, [0, 0, 1]), (2, 0, [0]), (3, 1, [1, 2, 2, 2])]
CASES = [
    ([0], (-1.203973, -2.995732, 0.0), (-0.693147, float("-inf"), 0.0)),
    ([2], (-2.590267, -1.609438, 1.0), (float("-inf"), -1.386294, 1.0)),
    ([0, 2], (-3.283414, -3.688879, 0.0), (float("-inf"), float("-inf"), 0.0)),
    ([3], (-2.590267, -2.995732, 0.0), (float("-inf"), float("-inf"), 0.0)),
    ([], (-0.510826, -0.916291, 0.0), (-0.405465, -1.098612, 0.0)),
]


@pytest.mark.parametrize("smoothing,which", [(1.0, 1), (0.0, 2)])
def test_naive_bayes_scores(spark, smoothing, which):
    model = naive_bayes.train(_rows(spark, TRAIN), 4, smoothing)
    test = _rows(spark, [(10 + i, 0, h) for i, (h, *_) in enumerate(CASES)])
    got = {r.msg_id: r for r in naive_bayes.score(test, model, 4).collect()}
    for i, case in enumerate(CASES):
        s0, s1, pred = case[which]
        r = got[10 + i]
        for have, want in ((r.score_0, s0), (r.score_1, s1)):
            if math.isinf(want):
                assert have == want
            else:
                assert have == pytest.approx(want, abs=1e-6)
        assert r.prediction == pred


def test_model_table_shape(spark):
    model = naive_bayes.train(_rows(spark, TRAIN), 4, 1.0)
    rows = model.collect()
    assert len(rows) == 8
    priors = [r.log_prior for r in rows if r.label == 0]
    assert priors == pytest.approx([math.log(3 / 5)] * 4)


@pytest.mark.parametrize(
    "tn,fp,fn,tp,acc,f1_spam,wf1",
    [(6, 1, 2, 3, 0.75, 0.666667, 0.744444), (1, 0, 1, 0, 0.5, 0.0, None), (1, 1, 0, 0, 0.5, 0.0, None)],
)
def test_metrics(spark, tn, fp, fn, tp, acc, f1_spam, wf1):
    df = spark.createDataFrame([(tn, fp, fn, tp)], "tn long, fp long, fn long, tp long")
    r = df.select(
        accuracy(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")).alias("a"),
        f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f"),
        weighted_f1(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")).alias("w"),
    ).first()
    assert r.a == pytest.approx(acc)
    assert r.f == pytest.approx(f1_spam, abs=1e-6)
    if wf1 is not None:
        assert r.w == pytest.approx(wf1, abs=1e-6)


def test_arrays_equal_model_table(spark, sf001):
    from hamsift.plans import corpus_jobs

    hashed = corpus_jobs.hashed_corpus(spark, sf001)
    for smoothing in (0.0, 1.0):
        arrays = naive_bayes.fit_arrays(hashed, 1000, smoothing)
        table = naive_bayes.model_arrays(naive_bayes.train(hashed, 1000, smoothing), 1000)
        assert arrays.log_prior == pytest.approx(table.log_prior, rel=1e-12)
        for c in (0, 1):
            for have, want in zip(arrays.log_likelihood[c], table.log_likelihood[c]):
                assert have == want or have == pytest.approx(want, rel=1e-12)
