"""Fitted winners of the grid searches: fitting, scoring, storing and loading them.

Each model turns rows with ``hashes`` (token hashes) into a probability of spam
and a prediction.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.operators import logistic_search, naive_bayes, perceptron, tuning
from hamsift.sources import keyed_table


@dataclass(frozen=True)
class Winner:
    """A family's best candidate with its fitted model."""

    family: str
    candidate: tuning.Candidate
    model: naive_bayes.ModelArrays | logistic_search.LinearModel | MultilayerPerceptronClassificationModel

    def score(self, rows: DataFrame, keys=("msg_id", "label")) -> DataFrame:
        """``keys..., prob_spam, prediction`` of every row."""
        if self.family == "nb":
            scored = naive_bayes.score(rows, self.model, self.candidate.num_features, keys=keys)
            return scored.select(*keys, naive_bayes.spam_probability(F.col("score_0"), F.col("score_1")).alias("prob_spam"), "prediction")
        probability = self.model.probability("hashes") if self.family == "lr" else perceptron.spam_probability("hashes", self.model)
        return rows.select(*keys, probability.alias("prob_spam")).withColumn("prediction", (F.col("prob_spam") > 0.5).cast("double"))


def fit(family: str, candidate: tuning.Candidate, rows: DataFrame) -> Winner:
    """Fit a candidate on all ``rows`` (msg_id, label, hashes)."""
    if family == "nb":
        model = naive_bayes.fit_arrays(rows, candidate.num_features, candidate.smoothing)
    elif family == "lr":
        model = logistic_search.fit_all(rows.withColumn("fold", F.lit(0)), tuning.lr_settings([candidate]))[0].model
    else:
        model = tuning.fit_perceptron(rows, candidate)
    return Winner(family, candidate, model)


def save(spark: SparkSession, winner: Winner, path: str) -> None:
    """Store a fitted model at ``path``; its table of weights is written last and shows that it is whole."""
    if winner.family == "nb":
        rows = [(label, bucket, float(value)) for label in (0, 1) for bucket, value in enumerate((*winner.model.log_likelihood[label], winner.model.log_prior[label]))]
    elif winner.family == "lr":
        rows = [(1, bucket, float(value)) for bucket, value in enumerate((*winner.model.coefficients, winner.model.intercept))]
    else:
        folder = f"{path}/perceptron-{uuid.uuid4().hex[:12]}"
        winner.model.save(folder)
        rows = [(None, None, None, folder)]
    keyed_table.write_version(spark.createDataFrame([(*row, None)[:4] for row in rows], "label int, bucket int, value double, folder string").coalesce(1), f"{path}/weights")


def load(spark: SparkSession, family: str, candidate: tuning.Candidate, path: str) -> Winner | None:
    """The model stored at ``path``, or None if there is no whole one."""
    weights = keyed_table.read(spark, f"{path}/weights")
    if weights is None:
        return None
    if family == "mlp":
        return Winner(family, candidate, MultilayerPerceptronClassificationModel.load(weights.first().folder))
    # as many rows as the candidate is wide; the last value of each label is its prior or intercept
    values: dict[int, list[float]] = {0: [], 1: []}
    for row in weights.orderBy("label", "bucket").collect():
        values[row.label].append(row.value)
    if family == "lr":
        return Winner(family, candidate, logistic_search.LinearModel(tuple(values[1][:-1]), values[1][-1]))
    like = tuple(tuple(values[label][:-1]) for label in (0, 1))
    return Winner(family, candidate, naive_bayes.ModelArrays(candidate.num_features, (values[0][-1], values[1][-1]), like))
