"""The two-pass logistic regression search, and searches that are stored for later jobs."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.sql import functions as F

from hamsift.functions.text import tokens
from hamsift.operators import features, logistic_search, naive_bayes, perceptron, tuning, winners
from hamsift.operators.features import hashed_vectors
from hamsift.plans import corpus_jobs, model_jobs, searches
from hamsift.sources.tables import inbound, labelled

SETTINGS = [logistic_search.Setting(w, r, e) for w in (50, 120) for r, e in ((0.1, 0.0), (0.01, 0.5), (0.1, 1.0))]


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return corpus_jobs.hashed_corpus(spark, sf001).select("msg_id", "label", F.pmod("msg_id", F.lit(3)).alias("fold"), "hashes", "text").persist()


def _dense(rows, width):
    found = rows.select("fold", "label", "hashes").collect()
    x = np.zeros((len(found), width))
    for at, r in enumerate(found):
        for h in r.hashes:
            x[at, h % width] += 1
    return np.array([r.fold for r in found]), np.array([r.label for r in found]), x


def _loss(x, y, w, b, setting, sd):
    margin = x @ w + b
    penalty = (1 - setting.elastic_net_param) / 2 * ((w * sd) ** 2).sum() + setting.elastic_net_param * np.abs(w * sd).sum()
    return np.logaddexp(0, np.where(y == 1, -margin, margin)).mean() + setting.reg_param * penalty


def test_fits_match_a_plain_version(rows):
    fits = logistic_search.fit_all(rows, SETTINGS, (0, 1, 2))
    assert [(f.fold, f.setting) for f in fits] == [(k, s) for k in (0, 1, 2) for s in SETTINGS]
    for fit in fits:
        fold, y, x = _dense(rows, fit.setting.num_features)
        train = fold != fit.fold
        sd = x[train].std(axis=0, ddof=1)
        slope = np.divide(((y[train] - y[train].mean())[:, None] * x[train]).mean(axis=0), sd, out=np.zeros_like(sd), where=sd > 0)
        step = np.sign(slope) * np.maximum(np.abs(slope) - fit.setting.reg_param * fit.setting.elastic_net_param, 0)
        unit = np.divide(step / max(np.sqrt((step**2).sum()), 1e-300), sd, out=np.zeros_like(sd), where=sd > 0)
        base = np.log(y[train].mean() / (1 - y[train].mean()))
        tried = [(_loss(x[train], y[train], t * unit, base - t * unit @ x[train].mean(axis=0), fit.setting, sd), t) for t in logistic_search.STEPS]
        loss, t = min(tried)
        assert fit.loss == pytest.approx(loss, rel=1e-9)
        assert np.allclose(fit.model.coefficients, t * unit, atol=1e-9)
        called = x[~train] @ np.array(fit.model.coefficients) + fit.model.intercept > 0
        held = y[~train]
        assert (fit.tn, fit.fp, fit.fn, fit.tp) == tuple(int(v) for v in ((~called & (held == 0)).sum(), (called & (held == 0)).sum(), (~called & (held == 1)).sum(), (called & (held == 1)).sum()))


def test_one_iteration_is_as_good_as_mllib(rows):
    data = hashed_vectors(rows.withColumn("tokens", tokens("text")), 120).select(F.col("label").cast("double").alias("label"), "features")
    for setting in (s for s in SETTINGS if s.num_features == 120):
        ours = logistic_search.fit_all(rows, [setting])[0]
        theirs = LogisticRegression(maxIter=1, regParam=setting.reg_param, elasticNetParam=setting.elastic_net_param).fit(data)
        w = theirs.coefficients.toArray()
        _, y, x = _dense(rows, 120)
        sd = x.std(axis=0, ddof=1)
        v = np.array(ours.model.coefficients)
        if np.linalg.norm(w) and np.linalg.norm(v):
            assert v @ w / np.linalg.norm(v) / np.linalg.norm(w) == pytest.approx(1, abs=1e-6)
        assert ours.loss <= _loss(x, y, w, theirs.intercept, setting, sd) * 1.01


def test_one_class_is_refused(rows):
    with pytest.raises(ValueError, match="one class"):
        logistic_search.fit_all(rows.where("label = 0"), SETTINGS)


def test_losses_are_exact_for_any_margin():
    draw = np.random.default_rng(1)
    moved, base, label = draw.normal(size=(1000, 4)) * (0, 1, 30, 5000), np.array([-2.0, -1.0, 0.0, 3.0]), (draw.random(1000) < 0.3).astype(float)
    found = logistic_search._losses(moved, base, label, np.array(logistic_search.STEPS))
    for place, step in enumerate(logistic_search.STEPS):
        margin = base + step * moved
        assert np.allclose(found[:, place], np.logaddexp(0, np.where(label[:, None] == 1, -margin, margin)).sum(axis=0), rtol=1e-12)


def test_naive_bayes_search_matches_single_fits_without_moving_tokens(rows, capsys):
    some = rows.withColumn("fold", F.when(F.col("msg_id") % 10 != 0, F.col("fold")))  # rows without a fold only train
    scores = naive_bayes.fold_scores(some, (50, 120), (0.0, 1.0))
    found = {(r.num_features, r.smoothing, r.fold): (r.tn, r.fp, r.fn, r.tp) for r in scores.collect()}
    assert len(found) == 12
    for (width, smoothing, fold), counts in found.items():
        model = naive_bayes.fit_arrays(some.where(~F.col("fold").eqNullSafe(fold)), width, smoothing)
        row = tuning.confusion(naive_bayes.score(some.where(F.col("fold") == fold), model, width, keys=("label",))).first()
        assert counts == (row.tn, row.fp, row.fn, row.tp)
    capsys.readouterr()
    scores.explain()
    assert "Generate" not in capsys.readouterr().out, "tokens must be counted where their rows lie"


def test_a_corpus_version_depends_on_rows_and_not_on_their_order(spark):
    schema = "msg_id bigint, x string, y string"
    rows = [(1, "a", "1"), (2, None, "0"), (3, "b", None), (3, "b", None)]
    version = searches.corpus_version(spark.createDataFrame(rows, schema))
    assert version == searches.corpus_version(spark.createDataFrame(rows[::-1], schema).repartition(3))
    for other in (rows[:3], [*rows[:3], (3, None, "b")], [(1, "a", "0"), *rows[1:]], [(4, "a", "1"), *rows[1:]]):
        assert version != searches.corpus_version(spark.createDataFrame(other, schema))


def test_stored_winners_serve_later_runs(spark, scratch, sf001, monkeypatch):
    corpus, feed, store = labelled(spark, sf001), inbound(spark, sf001), f"{scratch}/store"
    first = {r.family: r for r in model_jobs.score_with_stored_winners(corpus, feed, store).collect()}
    assert set(first) == set(tuning.FAMILIES) and all(r.searched for r in first.values())
    assert {r.messages for r in first.values()} == {feed.select("msg_id").distinct().count()}

    def refuse(*args, **kwargs):
        raise AssertionError("an unchanged corpus must neither be tuned nor fitted")

    monkeypatch.setattr(tuning, "fold_scores", refuse)
    monkeypatch.setattr(searches.winners, "fit", refuse)
    hashed = []
    monkeypatch.setattr(model_jobs, "with_hashes", lambda rows: hashed.append(rows) or features.with_hashes(rows))
    again = {r.family: r for r in model_jobs.score_with_stored_winners(corpus.repartition(5), feed, store).collect()}
    assert len(hashed) == 1, "one pass over the feed serves all families"
    for family, r in again.items():
        assert not r.searched and (r.num_features, r.predicted_spam) == (first[family].num_features, first[family].predicted_spam)
    with pytest.raises(AssertionError, match="unchanged"):
        model_jobs.score_with_stored_winners(corpus.where("msg_id % 50 <> 1"), feed, store)


def test_repeated_lines_are_all_added():
    draw = np.random.default_rng(1)
    to, at = draw.integers(0, 9, 200) ** 2, draw.integers(0, 30, 200)
    values, total = draw.normal(size=(30, 3)), draw.normal(size=(100, 3))
    expected = total.copy()
    for place, line in zip(to, at):
        expected[place] += values[line]
    perceptron._add_rows(total, to, values, at)
    assert (total == expected).all()


FITS = [perceptron.Fit(layers, block, fold) for fold in (0, 1, 2, perceptron.NO_FOLD) for layers, block in (((120, 8, 2), 32), ((120, 6, 4, 2), 50))]


def _mean_loss(x, y, weights, layers):
    """Plain mean cross entropy of a network over dense rows."""
    at = 0
    for wide, narrow in zip(layers, layers[1:]):
        x = x @ weights[at : at + wide * narrow].reshape(wide, narrow) + weights[at + wide * narrow : at + (wide + 1) * narrow]
        at += (wide + 1) * narrow
        odds, x = x, 1 / (1 + np.exp(-x))
    return (np.logaddexp(odds[:, 0], odds[:, 1]) - odds[np.arange(len(y)), y]).mean()


def test_perceptron_gradients_are_slopes_of_the_loss(rows):
    packed = perceptron.packed(rows.where("size(hashes) > 0").limit(150), 120, 2)
    draw = np.random.default_rng(1)
    points = [draw.normal(size=sum((a + 1) * b for a, b in zip(fit.layers, fit.layers[1:]))) for fit in FITS]
    ways = [draw.normal(size=len(p)) / len(p) ** 0.5 for p in points]
    here, before, after = (perceptron.losses(packed, FITS, [p + h * w for p, w in zip(points, ways)]) for h in (0, -0.01, 0.01))
    for (_, gradient), (low, _), (high, _), way in zip(here, before, after, ways):
        assert gradient @ way == pytest.approx((high - low) / 0.02, rel=0.01, abs=1e-3)


def test_perceptrons_trained_together_are_as_good_as_mllib(spark, rows):
    packed = perceptron.packed(rows, 120, 2)
    weights = perceptron.fit_all(packed, FITS, 10, 0)
    confusion = perceptron.held_out_confusion(packed, FITS, weights)
    fold, y, x = _dense(rows, 120)
    data = hashed_vectors(rows.withColumn("tokens", tokens("text")), 120).select("msg_id", "fold", F.col("label").cast("double").alias("label"), "features")
    # the shorter last blocks of partitions weigh more, so both need the same partitions
    data = data.repartition(2, "msg_id").sortWithinPartitions("msg_id").persist()
    for fit, found, counts in zip(FITS, weights, confusion):
        theirs = MultilayerPerceptronClassifier(maxIter=10, seed=0, layers=list(fit.layers), blockSize=fit.block_size).fit(data.where(F.col("fold") != fit.fold))
        train = fold != fit.fold
        assert _mean_loss(x[train], y[train], found, fit.layers) <= _mean_loss(x[train], y[train], theirs.weights.toArray(), fit.layers) * 1.01
        ours = perceptron.model(spark, fit.layers, 0, found).transform(data.where(F.col("fold") == fit.fold))
        pairs = [(int(r.label), int(r.prediction)) for r in ours.select("label", "prediction").collect()]
        assert counts == tuple(pairs.count(pair) for pair in ((0, 0), (0, 1), (1, 0), (1, 1)))


def test_perceptrons_score_token_hashes_as_mllib_scores_vectors(spark):
    texts = spark.createDataFrame([(1, "win a prize now"), (2, ""), (3, None), (4, "see you " * 300), (5, "a  a a")], "msg_id bigint, text string").coalesce(1)
    layers = (50, 6, 4, 2)
    weights = np.random.default_rng(1).normal(size=50 * 6 + 6 + 6 * 4 + 4 + 4 * 2 + 2)
    winner = winners.Winner("mlp", tuning.Candidate(0, 50, layers=layers, block_size=32), perceptron.model(spark, layers, 0, weights))
    found = {r.msg_id: r for r in winner.score(features.with_hashes(texts), keys=("msg_id",)).collect()}
    for r in winner.model.transform(hashed_vectors(texts.withColumn("tokens", tokens("text")), 50)).collect():
        assert found[r.msg_id].prob_spam == pytest.approx(r.probability[1], abs=1e-9) and found[r.msg_id].prediction == r.prediction
    assert len(found) == 5 and winner.score(features.with_hashes(texts.limit(0)), keys=("msg_id",)).collect() == []


def test_passes_over_the_data_do_not_grow_with_the_perceptron_grid(rows, monkeypatch):
    passes = []
    losses = perceptron.losses
    monkeypatch.setattr(perceptron, "losses", lambda *args: passes.append(1) or losses(*args))
    assert tuning.mlp_fold_scores(rows).count() == 27
    assert 11 <= len(passes) < 27
