"""Finding corpus lines that are probably mislabelled.

Every line is judged by a model that has seen neither it nor a copy of it: all copies of
a text belong to one fold, and a fold is scored by the model of the others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.operators import features, naive_bayes
from hamsift.operators.hot_keys import MIN_ROWS, copied, cut, hot_keys
from hamsift.sources.tables import materialized

FOLDS = 3


def with_copies(corpus: DataFrame, min_hot_rows: int = MIN_ROWS) -> DataFrame:
    """``corpus`` (msg_id, text, label) with ``fold``, ``copies`` and ``copies_other_label`` of every row.

    Copies are rows with equal text; a null text counts as ''. The rows of a very frequent text are
    spread over several tasks.
    """
    keyed = corpus.withColumn("key", F.sha2(F.coalesce("text", F.lit("")), 256))
    groups = materialized(keyed.groupBy("key").agg(F.min("msg_id").alias("first"), F.count("*").alias("n"), F.sum("label").alias("spam")), "text-groups")
    hot = materialized(hot_keys(groups, "key", "n", corpus.count(), min_hot_rows), "hot-texts")
    joined = cut(keyed, hot, "key", "msg_id", "part").join(copied(groups, hot, "key", "part"), ["key", "part"])
    other = F.when(F.col("label") == 1, F.col("n") - F.col("spam")).otherwise(F.col("spam"))
    return joined.select("msg_id", "text", "label", F.pmod("first", F.lit(FOLDS)).cast("int").alias("fold"), (F.col("n") - 1).alias("copies"), other.alias("copies_other_label"))


def suspect_labels(corpus: DataFrame, num_features: int, smoothing: float, min_hot_rows: int = MIN_ROWS) -> DataFrame:
    """Rows whose prediction differs from their label: msg_id, text, label, margin, copies, copies_other_label.

    The further the margin (spam score less the other) is from 0, the stronger the suspicion.
    """
    rows = materialized(features.with_hashes(with_copies(features.spread(corpus, "msg_id"), min_hot_rows)), "hashed-lines")
    models = [naive_bayes.fit_arrays(rows.where(F.col("fold") != fold), num_features, smoothing) for fold in range(FOLDS)]
    scored = []
    for fold, model in enumerate(models):
        score_0, score_1 = naive_bayes.score_columns("hashes", model)
        scored.append(rows.where(F.col("fold") == fold).withColumns({"margin": score_1 - score_0, "prediction": naive_bayes.prediction(score_0, score_1)}))
    judged = reduce(DataFrame.unionByName, scored).where(F.col("prediction") != F.col("label"))
    return judged.select("msg_id", "text", "label", "margin", "copies", "copies_other_label")
