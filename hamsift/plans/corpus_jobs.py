"""Jobs over the labelled corpus: cleaning, splits, features, naive Bayes, metrics.

Every public function takes ``(spark, data_dir)``, where ``data_dir`` holds the
raw Parquet tables, and returns a DataFrame. Held-out evaluation uses a fixed
split by id: rows with ``msg_id % 5 == 0`` are the test rows and the rest train,
with cross-validation folds ``msg_id % 3``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.functions.metrics import confusion_aggs, f1, weighted_f1 as weighted_f1_expr
from hamsift.operators import corpus as corpus_ops
from hamsift.operators import features, naive_bayes, split
from hamsift.operators.ordering import running_sums
from hamsift.sources.tables import labelled, materialized

HOLDOUT_MODULUS = 5
FOLD_MODULUS = 3
DEFAULT_WIDTH = 1000
DEFAULT_SMOOTHING = 1.0


# ---- shared inputs ---------------------------------------------------------


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows: ``msg_id, text, label`` for every row whose class parses to 0 or 1."""
    return corpus_ops.corpus_rows(labelled(spark, data_dir))


def hashed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows spread over the cluster by msg_id (unique in the corpus), with token hashes."""
    return features.with_hashes(features.spread(corpus(spark, data_dir), "msg_id"))


def is_test_row(key: str = "msg_id"):
    return F.pmod(F.col(key), F.lit(HOLDOUT_MODULUS)) == 0


def holdout(hashed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows) of the fixed split by id."""
    return hashed.where(~is_test_row()), hashed.where(is_test_row())


# ---- cleaning --------------------------------------------------------------


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_ops.rename_columns(labelled(spark, data_dir)).select("msg_id", "text", "label")


def cast_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_ops.labelled_messages(labelled(spark, data_dir))


def filter_class(spark: SparkSession, data_dir: str, c: int = 1) -> DataFrame:
    return corpus_ops.filter_class(corpus_ops.labelled_messages(labelled(spark, data_dir)), c)


def invalid_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_ops.invalid_label_rows(labelled(spark, data_dir))


def union_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = corpus_ops.labelled_messages(labelled(spark, data_dir))
    strata = [corpus_ops.filter_class(messages, c) for c in corpus_ops.CLASSES]
    return corpus_ops.union_strata(strata)


# ---- splits ----------------------------------------------------------------


def random_split(spark: SparkSession, data_dir: str, weights=(0.8, 0.2), seed: int = 0) -> DataFrame:
    return split.random_split(corpus(spark, data_dir), weights, seed).select("msg_id", "part")


def stratified_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2, seed: int = 0) -> DataFrame:
    return split.stratified_split(corpus(spark, data_dir), test_fraction, seed).select("msg_id", "label", "split")


# ---- features --------------------------------------------------------------


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = corpus_ops.rename_columns(labelled(spark, data_dir))
    return features.token_rows(raw)


def hashing_tf(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_WIDTH) -> DataFrame:
    raw = corpus_ops.rename_columns(labelled(spark, data_dir))
    hashed = features.with_hashes(features.spread(raw, "msg_id"))
    return features.term_counts(hashed, num_features).select(
        "msg_id", F.col("bucket").cast("int"), F.col("tf").cast("bigint")
    )


def featurize_grid_widths(spark: SparkSession, data_dir: str, widths=features.GRID_WIDTHS) -> DataFrame:
    raw = corpus_ops.rename_columns(labelled(spark, data_dir))
    hashed = features.with_hashes(features.spread(raw, "msg_id"))
    return features.grid_term_counts(hashed, widths).select(
        F.col("num_features").cast("int"), "msg_id", F.col("bucket").cast("int"), F.col("tf").cast("bigint")
    )


def hash_collision_stats(spark: SparkSession, data_dir: str, widths=features.GRID_WIDTHS) -> DataFrame:
    return features.collision_stats(features.spread(corpus(spark, data_dir), "msg_id"), widths)


# ---- naive Bayes -----------------------------------------------------------


def train_nb(
    spark: SparkSession, data_dir: str, num_features: int = DEFAULT_WIDTH, smoothing: float = DEFAULT_SMOOTHING
) -> DataFrame:
    model = naive_bayes.train(hashed_corpus(spark, data_dir), num_features, smoothing)
    return model.select(F.col("label").cast("int"), F.col("bucket").cast("int"), "log_prior", "log_likelihood")


def scored_holdout(
    spark: SparkSession, data_dir: str, num_features: int = DEFAULT_WIDTH, smoothing: float = DEFAULT_SMOOTHING
) -> DataFrame:
    """Test rows scored by naive Bayes trained on the training rows."""
    train_rows, test_rows = holdout(hashed_corpus(spark, data_dir))
    model = naive_bayes.fit_arrays(train_rows, num_features, smoothing)
    return naive_bayes.score(test_rows, model, num_features, keys=("msg_id", "label"))


def predict_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_holdout(spark, data_dir).select(
        "msg_id", F.col("label").cast("int"), "score_0", "score_1", "prediction"
    )


def spam_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each decision threshold catches and blocks among held-out rows, to choose the filter's strictness.

    Rows are counted per margin (score_1 - score_0, to 3 decimals) before the running
    sums, which are worked out range by range.
    """
    margin = F.round(F.col("score_1") - F.col("score_0"), 3)
    counts = scored_holdout(spark, data_dir).groupBy(margin.alias("threshold")).agg(
        F.count_if(F.col("label") == 1).alias("spam"), F.count_if(F.col("label") == 0).alias("ham")
    )
    falling = counts.withColumn("order", -F.col("threshold"))
    sums = materialized(running_sums(falling, ["order"], {"caught_spam": "spam", "blocked_ham": "ham"}), "threshold-sums")
    all_spam, all_ham = sums.agg(F.max("caught_spam"), F.max("blocked_ham")).first()
    return sums.select(
        "threshold",
        "caught_spam",
        "blocked_ham",
        F.try_divide("caught_spam", F.col("caught_spam") + F.col("blocked_ham")).alias("precision"),
        F.try_divide("caught_spam", F.lit(all_spam)).alias("recall"),
        F.try_divide("blocked_ham", F.lit(all_ham)).alias("false_positive_rate"),
    )


# ---- metrics over held-out predictions -------------------------------------


def prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_holdout(spark, data_dir).select("prediction", F.col("label").cast("int"))


def _confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_holdout(spark, data_dir).agg(*confusion_aggs())


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = scored_holdout(spark, data_dir)
    return pairs.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def f_measure_by_label(spark: SparkSession, data_dir: str, metric_label: int = 1) -> DataFrame:
    pairs = scored_holdout(spark, data_dir)
    positive = F.col("label") == metric_label
    predicted = F.col("prediction") == float(metric_label)
    counts = pairs.agg(
        F.count_if(positive & predicted).alias("tp"),
        F.count_if(~positive & predicted).alias("fp"),
        F.count_if(positive & ~predicted).alias("fn"),
    )
    return counts.select(
        F.lit(metric_label).cast("int").alias("metric_label"),
        "tp",
        "fp",
        "fn",
        f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"),
    )


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _confusion(spark, data_dir)
    return c.select(weighted_f1_expr(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")).alias("weighted_f1"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _confusion(spark, data_dir)
    cells = [(0, 0.0, "tn"), (0, 1.0, "fp"), (1, 0.0, "fn"), (1, 1.0, "tp")]
    return c.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(y).cast("int").alias("label"), F.lit(p).alias("prediction"), F.col(n).alias("rows"))
                    for y, p, n in cells
                ]
            )
        )
    )
