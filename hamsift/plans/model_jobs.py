"""Jobs that train, tune, compare and apply the three model families.

Held-out evaluation uses the fixed split by id of ``corpus_jobs``. All jobs on tuned
models share one stored search for each family and corpus (``searches``). Each public
function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.functions.metrics import accuracy, f1
from hamsift.operators import logistic, naive_bayes, tuning, winners
from hamsift.operators.features import spread, with_hashes
from hamsift.plans.corpus_jobs import DEFAULT_WIDTH, corpus, hashed_corpus, holdout
from hamsift.plans.searches import Searches, model_inputs
from hamsift.session import scratch_path
from hamsift.sources import keyed_table
from hamsift.sources.tables import inbound, labelled

PARAM_COLUMNS = ("num_features", "reg_param", "elastic_net_param", "layers", "block_size", "smoothing")
PARAM_TYPES = ("int", "double", "double", "array<int>", "int", "double")
FAMILY_PARAMS = {
    "lr": ("num_features", "reg_param", "elastic_net_param"),
    "mlp": ("layers", "block_size"),
    "nb": ("num_features", "smoothing"),
}


def searches(spark: SparkSession, data_dir: str) -> Searches:
    return Searches(labelled(spark, data_dir))


def report_on(winner: winners.Winner, test_rows: DataFrame) -> DataFrame:
    """One row: the winner's family and parameters, its confusion counts over the test rows and their metrics."""
    counts = tuning.confusion(winner.score(test_rows)).withColumn("grid_index", F.lit(winner.candidate.grid_index))
    params = tuning.candidate_frame(test_rows.sparkSession, [winner.candidate]).withColumn("family", F.lit(winner.family))
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return params.join(F.broadcast(counts), "grid_index").select("*", accuracy(tn, fp, fn, tp).alias("accuracy"), f1(tp, fp, fn).alias("f1_spam"))


def evaluate_family(family: str, train_rows: DataFrame, test_rows: DataFrame, folds=(0, 1, 2)) -> DataFrame:
    """Tune one family on rows with a fold of their own, refit its winner and report on the test rows."""
    cands = tuning.grid_for(family)
    summary = tuning.summarize(tuning.fold_scores(family, train_rows, folds=folds), train_rows.sparkSession, cands)
    return report_on(winners.fit(family, tuning.best_candidate(summary, cands), train_rows), test_rows)


# ---- naive Bayes -----------------------------------------------------------


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches(spark, data_dir).scores("nb").select("grid_index", "num_features", "smoothing", "fold", "weighted_f1")


def tune_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches(spark, data_dir).summary("nb").select("grid_index", "num_features", "smoothing", "mean_weighted_f1", "is_best")


def refit_best(spark: SparkSession, data_dir: str) -> DataFrame:
    found = searches(spark, data_dir)
    best = tuning.best_candidate(found.summary("nb"), tuning.nb_grid())
    model = naive_bayes.train(found.rows[0], best.num_features, best.smoothing)
    return model.select(
        F.lit(best.num_features).cast("int").alias("num_features"),
        F.lit(best.smoothing).cast("double").alias("smoothing"),
        F.col("label").cast("int"),
        F.col("bucket").cast("int"),
        "log_prior",
        "log_likelihood",
    )


def _evaluation(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    found = searches(spark, data_dir)
    return report_on(found.winner(family), found.rows[1])


def evaluate_model_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir, "nb").select(
        "num_features", "smoothing", "test_rows", "tn", "fp", "fn", "tp", "accuracy", "f1_spam"
    )


# ---- logistic regression ---------------------------------------------------


def train_lr(
    spark: SparkSession, data_dir: str, num_features: int = DEFAULT_WIDTH, reg_param: float = 0.01, elastic_net_param: float = 0.5
) -> DataFrame:
    return logistic.one_step_direction(hashed_corpus(spark, data_dir), num_features, reg_param, elastic_net_param)


def train_lr_converged(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_WIDTH, reg_param: float = 0.01) -> DataFrame:
    model = logistic.converged(corpus(spark, data_dir), num_features, reg_param)
    rows = [(int(j), float(w)) for j, w in enumerate(model.coefficients.toArray())] + [(-1, float(model.intercept))]
    return spark.createDataFrame(rows, "bucket int, coefficient double")


def cross_validate_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches(spark, data_dir).scores("lr").select(
        "grid_index", "num_features", "reg_param", "elastic_net_param", "fold", "weighted_f1"
    )


def tune_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches(spark, data_dir).summary("lr").select(
        "grid_index", "num_features", "reg_param", "elastic_net_param", "mean_weighted_f1", "is_best"
    )


def evaluate_model_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir, "lr").select(
        "num_features", "reg_param", "elastic_net_param", "test_rows", "tn", "fp", "fn", "tp", "accuracy", "f1_spam"
    )


# ---- perceptron ------------------------------------------------------------


def train_mlp(spark: SparkSession, data_dir: str, layers=(1000, 8, 2), block_size: int = 128) -> DataFrame:
    train_rows, test_rows = holdout(model_inputs(hashed_corpus(spark, data_dir)))
    cand = tuning.Candidate(0, int(layers[0]), layers=tuple(layers), block_size=block_size)
    scored = winners.fit("mlp", cand, train_rows).score(test_rows)
    return scored.select("msg_id", F.col("label").cast("int"), "prob_spam", "prediction")


def cross_validate_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches(spark, data_dir).scores("mlp").select("grid_index", "layers", "block_size", "fold", "weighted_f1")


def tune_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches(spark, data_dir).summary("mlp").select("grid_index", "layers", "block_size", "mean_weighted_f1", "is_best")


def evaluate_model_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    return _evaluation(spark, data_dir, "mlp").select(
        "num_features", "layers", "block_size", "test_rows", "tn", "fp", "fn", "tp", "accuracy", "f1_spam"
    )


# ---- all families ------------------------------------------------------------


def family_param(family: str, column: str):
    """The parameter column when ``family`` has it (and always the width), else a null of that name."""
    wanted = column in FAMILY_PARAMS[family] or column == "num_features"
    return F.col(column) if wanted else F.lit(None).alias(column)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three families tuned and tested on the same split, side by side."""
    found = searches(spark, data_dir)
    rows = []
    for family in tuning.FAMILIES:
        report = report_on(found.winner(family), found.rows[1])
        rows.append(
            report.select(
                F.lit(family).alias("family"),
                *[family_param(family, c).cast(t) for c, t in zip(PARAM_COLUMNS, PARAM_TYPES)],
                "test_rows",
                "accuracy",
                "f1_spam",
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out



def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family's winning width and tuned parameters."""
    found = searches(spark, data_dir)
    parts = []
    for family in tuning.FAMILIES:
        best = found.summary(family).where(F.col("is_best"))
        parts.append(
            best.select(
                F.lit(family).alias("family"),
                F.col("grid_index").cast("int"),
                *[family_param(family, c).cast(t) for c, t in zip(PARAM_COLUMNS, PARAM_TYPES)],
                "mean_weighted_f1",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def predictions(feed: DataFrame, found: list[winners.Winner]) -> DataFrame:
    """msg_id, family, prob_spam, prediction of every distinct message of ``feed`` (msg_id, body) and winner.

    The feed is read and its words are hashed once for all winners.
    """
    rows, keys = with_hashes(spread(feed.select("msg_id", F.col("body").alias("text")))), ["msg_id"]
    for winner in found:
        score = F.struct(F.lit(winner.family).alias("family"), "prob_spam", "prediction").alias(winner.family)
        rows = winner.score(rows, keys=(*keys, "hashes")).select(*keys, "hashes", score)
        keys.append(winner.family)
    # redeliveries score alike, so narrow scores are de-duplicated instead of texts
    return rows.select("msg_id", F.inline(F.array(*keys[1:]))).distinct()


def predict(spark: SparkSession, data_dir: str, family: str = "nb") -> DataFrame:
    """Score every distinct inbound message with the tuned winner of ``family``."""
    return predictions(inbound(spark, data_dir), [searches(spark, data_dir).winner(family)])


def score_with_stored_winners(corpus_rows: DataFrame, feed: DataFrame, store: str, scores_table: str | None = None) -> DataFrame:
    """Score ``feed`` with every family's winner for the corpus (msg_id, x, y), tuning only where ``store`` has none.

    The scores are written to ``scores_table``. Returns a row for each family: family, searched (whether
    it was tuned now), num_features, messages and predicted_spam.
    """
    spark, found = corpus_rows.sparkSession, Searches(corpus_rows, store)
    scores_table = scores_table or scratch_path(spark, "winner-scores")
    fitted, about = [], []
    for family in tuning.FAMILIES:
        searched = not found.is_stored(family)
        winner = found.winner(family)
        about.append((family, searched, winner.candidate.num_features))
        fitted.append(winner)
    version = keyed_table.write_version(predictions(feed, fitted), scores_table)
    written = spark.read.parquet(keyed_table.committed_path(spark, scores_table, version))
    counts = written.groupBy("family").agg(F.count("*").alias("messages"), F.count_if(F.col("prediction") == 1.0).alias("predicted_spam"))
    return spark.createDataFrame(about, "family string, searched boolean, num_features int").join(counts, "family", "left").fillna(0, ["messages", "predicted_spam"])
