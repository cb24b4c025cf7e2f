"""Keeping the better of two filters: the current one, and one that also learned from users' verdicts.

The winner is stored as a versioned table, so that later runs score with it and the
next challenger has to beat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.functions.metrics import confusion_aggs, metric_columns
from hamsift.operators import naive_bayes
from hamsift.sources import keyed_table

METRICS = ("accuracy", "f1_spam", "weighted_f1")
REPORT = "model string, training_rows bigint, test_rows bigint, tn bigint, fp bigint, fn bigint, tp bigint, accuracy double, f1_spam double, weighted_f1 double, is_best boolean"


def keep_model(spark: SparkSession, model: naive_bayes.ModelArrays, training_rows: int, path: str) -> None:
    """Store a model as the current one; its table has two rows for each bucket."""
    rows = [(label, bucket, model.log_prior[label], value, training_rows) for label in (0, 1) for bucket, value in enumerate(model.log_likelihood[label])]
    schema = "label int, bucket int, log_prior double, log_likelihood double, training_rows bigint"
    keyed_table.write_version(spark.createDataFrame(rows, schema).coalesce(1), path)


def kept_model(spark: SparkSession, path: str) -> tuple[naive_bayes.ModelArrays, int] | None:
    """The current model and the number of rows that it was trained on, or None if none is stored."""
    stored = keyed_table.read(spark, path)
    if stored is None:
        return None
    width, training_rows = stored.agg(F.max("bucket") + 1, F.max("training_rows")).first()
    return naive_bayes.model_arrays(stored, width), training_rows


def compare(test: DataFrame, models: dict[str, naive_bayes.ModelArrays]) -> dict[str, dict]:
    """Confusion counts and metrics of every model over ``test`` (label, hashes), from one pass."""
    predicted = test.select("label", *[naive_bayes.prediction(*naive_bayes.score_columns("hashes", model)).alias(name) for name, model in models.items()])
    counts = predicted.agg(*[F.struct(*confusion_aggs(prediction=name)).alias(name) for name in models]).select(F.inline(F.array(*[F.struct(F.lit(name).alias("model"), f"{name}.*") for name in models])))
    return {row["model"]: row.asDict() for row in counts.select("*", *metric_columns()).collect()}


def better_model(corpus: DataFrame, verdicts: DataFrame, is_new: Column, path: str, num_features: int, smoothing: float) -> DataFrame:
    """Train on ``corpus`` and those ``verdicts`` that are new (both: label, hashes), test on the other verdicts, store the winner.

    The current model is the one stored at ``path``; without one, it is trained on the
    corpus. Returns a row for each model. Weighted F1 decides, compared to 9 decimals; the current model
    wins ties, and if there is nothing to test on.
    """
    spark = corpus.sparkSession
    new, test = verdicts.where(is_new).select("label", "hashes"), verdicts.where(~is_new)
    corpus_rows = corpus.count()
    stored = kept_model(spark, path)
    current, current_rows = stored or (naive_bayes.fit_arrays(corpus, num_features, smoothing), corpus_rows)
    retrained = naive_bayes.fit_arrays(corpus.select("label", "hashes").unionByName(new), num_features, smoothing)
    rows = {"current": current_rows, "retrained": corpus_rows + new.count()}

    found = compare(test, {"current": current, "retrained": retrained})
    tested = sum(found["current"][cell] for cell in ("tn", "fp", "fn", "tp"))
    scores = {name: round(found[name]["weighted_f1"], 9) for name in found}
    best = "retrained" if tested and scores["retrained"] > scores["current"] else "current"
    if best == "retrained" or stored is None:
        keep_model(spark, retrained if best == "retrained" else current, rows[best], path)

    report = [
        (name, rows[name], tested, *[cells[c] for c in ("tn", "fp", "fn", "tp")], *[cells[m] if tested else None for m in METRICS], name == best)
        for name, cells in found.items()
    ]
    return spark.createDataFrame(report, REPORT)
