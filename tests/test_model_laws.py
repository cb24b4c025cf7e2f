"""What searches, evaluations and predictions must hold for every model family, on small grids."""

import pytest

from hamsift.operators import tuning
from hamsift.plans import corpus_jobs, model_jobs
from hamsift.sources.tables import inbound

GRIDS = {
    "nb": tuning.nb_grid((1000,), (0.5, 1.0)),
    "lr": tuning.lr_grid((1000,), (0.1, 0.01), (0.0,)),
    "mlp": tuning.mlp_grid(((1000, 8, 2),), (64, 128)),
}
SEARCHES = {
    "nb": (model_jobs.cross_validate, model_jobs.tune_nb, model_jobs.evaluate_model_nb),
    "lr": (model_jobs.cross_validate_lr, model_jobs.tune_lr, model_jobs.evaluate_model_lr),
    "mlp": (model_jobs.cross_validate_mlp, model_jobs.tune_mlp, model_jobs.evaluate_model_mlp),
}


@pytest.fixture(autouse=True)
def small_grids(monkeypatch):
    monkeypatch.setattr(tuning, "grid_for", GRIDS.__getitem__)


@pytest.fixture(scope="module")
def held_out_labels(spark, sf001):
    return [r.label for r in corpus_jobs.corpus(spark, sf001).where("msg_id % 5 = 0").select("label").collect()]


@pytest.mark.parametrize("family", GRIDS)
def test_search_scores_every_fold_and_picks_the_highest_mean(spark, sf001, held_out_labels, family):
    folds, tune, evaluate = (job(spark, sf001).collect() for job in SEARCHES[family])
    assert sorted((r.grid_index, r.fold) for r in folds) == [(c.grid_index, k) for c in GRIDS[family] for k in range(3)]
    means = {r.grid_index: r.mean_weighted_f1 for r in tune}
    for index, mean in means.items():
        assert mean == pytest.approx(sum(r.weighted_f1 for r in folds if r.grid_index == index) / 3, abs=1e-9)
        assert 0 < mean <= 1
    (best,) = [r for r in tune if r.is_best]
    assert best.mean_weighted_f1 == pytest.approx(max(means.values()), abs=1e-9)

    (report,) = evaluate
    assert report.test_rows == len(held_out_labels) == report.tn + report.fp + report.fn + report.tp
    assert report.fn + report.tp == sum(held_out_labels)
    assert report.accuracy == pytest.approx((report.tn + report.tp) / report.test_rows)
    assert all(report[name] == best[name] for name in model_jobs.FAMILY_PARAMS[family])


def test_comparison_tests_all_families_on_the_same_rows(spark, sf001, held_out_labels):
    compared = {r.family: r for r in model_jobs.compare_models(spark, sf001).collect()}
    chosen = {r.family: r for r in model_jobs.best_params(spark, sf001).collect()}
    assert set(compared) == set(chosen) == set(GRIDS)
    for family, row in compared.items():
        assert row.test_rows == len(held_out_labels) and 0 <= row.f1_spam <= 1
        assert [row[name] for name in model_jobs.PARAM_COLUMNS] == [chosen[family][name] for name in model_jobs.PARAM_COLUMNS]


@pytest.mark.parametrize("family", GRIDS)
def test_every_distinct_message_gets_one_prediction(spark, sf001, family):
    found = model_jobs.predict(spark, sf001, family).collect()
    messages = inbound(spark, sf001).select("msg_id").distinct().collect()
    assert sorted(r.msg_id for r in found) == sorted(r.msg_id for r in messages)
    for row in found:
        assert row.family == family and 0 <= row.prob_spam <= 1
        assert row.prob_spam == pytest.approx(0.5) or row.prediction == float(row.prob_spam > 0.5)
