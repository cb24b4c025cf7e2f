"""Jobs that act on users' feedback: whom to trust, what to learn, and how to answer complaints.

Each function takes ``(spark, data_dir)`` and returns a DataFrame; tables that a job
stores go to the session's shared folder unless a place is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.operators import calibration, explain, features, inbound as inbound_ops, naive_bayes, reports as report_ops, retraining, sender_record, suspects, trust
from hamsift.plans.corpus_jobs import DEFAULT_SMOOTHING, DEFAULT_WIDTH, corpus, hashed_corpus, holdout
from hamsift.plans.inbound_jobs import SCORE_COLUMNS, corpus_model_arrays, scored_inbound
from hamsift.session import scratch_path
from hamsift.sources import csv_corpus, keyed_table
from hamsift.sources.tables import catalog, inbound, materialized, reports

#: Verdicts before this time are learned from, later ones test what was learned.
VERDICT_CUTOFF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def trust_weighted_verdicts(spark: SparkSession, data_dir: str, reporters_table: str | None = None) -> DataFrame:
    """How likely each reported message is spam, by votes that count as much as their reporters are reliable.

    The reporters, with their votes and final reliability, are written to ``reporters_table``.
    """
    messages, reporters = trust.trust_weighted(reports(spark, data_dir), inbound(spark, data_dir))
    keyed_table.write_version(reporters, reporters_table or scratch_path(spark, "reporters"))
    return messages


def judged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """msg_id, body, label and decided_at of every inbound message with a resolved verdict."""
    feed = inbound(spark, data_dir)
    verdicts = report_ops.resolve(reports(spark, data_dir), feed).select("msg_id", "label", "decided_at")
    # copies fold before the join, which then finds both sides dealt by msg_id
    return feed.groupBy("msg_id").agg(F.any_value("body").alias("body")).join(verdicts, "msg_id")


def retrain_with_verdicts(spark: SparkSession, data_dir: str, model_table: str | None = None, cutoff: dt.datetime = VERDICT_CUTOFF) -> DataFrame:
    """Train on the corpus and on verdicts before ``cutoff``, test on later ones, and keep the better model in ``model_table``."""
    judged = materialized(features.with_hashes(judged_messages(spark, data_dir), text="body").drop("body"), "judged-messages")
    model_table = model_table or scratch_path(spark, "current-model")
    return retraining.better_model(hashed_corpus(spark, data_dir), judged, F.col("decided_at") < F.lit(cutoff), model_table, DEFAULT_WIDTH, DEFAULT_SMOOTHING)


def score_with_kept_model(spark: SparkSession, data_dir: str, model_table: str) -> DataFrame:
    """Score every distinct inbound message with the model that ``retrain_with_verdicts`` kept."""
    kept = retraining.kept_model(spark, model_table)
    if kept is None:
        raise FileNotFoundError(f"no model is stored at {model_table}")
    return inbound_ops.score_distinct(inbound(spark, data_dir), kept[0], kept[0].num_features).select(*SCORE_COLUMNS)


def explain_spam_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three words that spoke most for calling a message spam, for every message that the filter does call spam."""
    return explain.explain_spam(inbound(spark, data_dir), corpus_model_arrays(spark, data_dir))


def suspect_corpus_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus lines that a model trained without them and their copies would label otherwise, for annotators to check."""
    return suspects.suspect_labels(corpus(spark, data_dir), DEFAULT_WIDTH, DEFAULT_SMOOTHING)


def build_next_corpus(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Merge all labelled messages into the next corpus CSV, each text once, and return that CSV as read back.

    Every corpus line, exported catalog row and resolved verdict is a vote for its text's class; the
    class with more votes wins. Texts with equal votes are left out and listed, with their votes, in
    ``<output>/conflicts``. A rerun publishes newer versions of both.
    """
    output = output or scratch_path(spark, "next-corpus")
    sources = [
        corpus(spark, data_dir).select("text", "label"),
        csv_corpus.valid_catalog(catalog(spark, data_dir)).select(F.col("x").alias("text"), F.col("label").cast("int")),
        judged_messages(spark, data_dir).select(F.col("body").alias("text"), "label"),
    ]
    every = sources[0].unionByName(sources[1]).unionByName(sources[2]).where("text <> ''")
    votes = materialized(every.groupBy("text").agg(F.count_if(F.col("label") == 1).alias("spam_votes"), F.count_if(F.col("label") == 0).alias("ham_votes")), "text-votes")
    keyed_table.write_version(votes.where("spam_votes = ham_votes"), f"{output}/conflicts")
    decided = votes.where("spam_votes <> ham_votes").select(F.col("text").alias("x"), (F.col("spam_votes") > F.col("ham_votes")).cast("int").cast("string").alias("y"))
    version = keyed_table.write_version(decided, f"{output}/corpus", save=csv_corpus.write_messages_csv)
    return csv_corpus.read_messages_csv(spark, keyed_table.committed_path(spark, f"{output}/corpus", version)).select("x", "y")


def calibrated_spam_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """msg_id, margin, prob_spam: for every inbound message, the share of spam among held-out corpus rows of its margin."""
    train, test = holdout(hashed_corpus(spark, data_dir))
    model = naive_bayes.fit_arrays(train, DEFAULT_WIDTH, DEFAULT_SMOOTHING)
    margin = calibration.margin(F.col("score_0"), F.col("score_1")).alias("margin")
    held_out = naive_bayes.score(test, model, DEFAULT_WIDTH, keys=("label",)).select("label", margin)
    scored = inbound_ops.score_distinct(inbound(spark, data_dir), model, DEFAULT_WIDTH, keys=("msg_id",))
    return calibration.calibrated(scored.select("msg_id", margin), held_out).select("msg_id", "margin", "prob_spam")


def sender_record_at_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every inbound message, its sender's earlier messages, predicted spam and users' verdicts as they stood at that time."""
    return sender_record.record_at_receipt(scored_inbound(spark, data_dir), reports(spark, data_dir))
