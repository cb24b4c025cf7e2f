"""Jobs over live traffic: scoring the inbound feed, traffic summaries, user reports.

The filter is naive Bayes trained on every corpus row (1000 buckets, smoothing 1).
Each public function takes ``(spark, data_dir)`` and returns a DataFrame; jobs that
store a table write it under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.functions.metrics import confusion_aggs, metric_columns
from hamsift.operators import inbound as inbound_ops
from hamsift.operators import naive_bayes, reports as report_ops
from hamsift.plans.corpus_jobs import DEFAULT_SMOOTHING, DEFAULT_WIDTH, hashed_corpus
from hamsift.session import scratch_path
from hamsift.sources import keyed_table, upserts
from hamsift.sources.tables import inbound, reports

SCORE_COLUMNS = ("msg_id", "sender", "received_at", "score_0", "score_1", "prediction")


def corpus_model(spark: SparkSession, data_dir: str, num_features: int = DEFAULT_WIDTH, smoothing: float = DEFAULT_SMOOTHING) -> DataFrame:
    """Naive Bayes fitted on all corpus rows."""
    return naive_bayes.train(hashed_corpus(spark, data_dir), num_features, smoothing)


def corpus_model_arrays(spark: SparkSession, data_dir: str) -> naive_bayes.ModelArrays:
    """The same model as ``corpus_model``, as arrays for scoring."""
    return naive_bayes.fit_arrays(hashed_corpus(spark, data_dir), DEFAULT_WIDTH, DEFAULT_SMOOTHING)


def scored_inbound(
    spark: SparkSession, data_dir: str, feed: DataFrame | None = None, model: naive_bayes.ModelArrays | None = None
) -> DataFrame:
    """One scored row per distinct msg_id of the inbound feed (or of ``feed``, a slice of it)."""
    feed = feed if feed is not None else inbound(spark, data_dir)
    model = model or corpus_model_arrays(spark, data_dir)
    return inbound_ops.score_distinct(feed, model, DEFAULT_WIDTH).select(*SCORE_COLUMNS)


def dedupe_inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbound_ops.dedupe(inbound(spark, data_dir)).select(*inbound_ops.INBOUND_COLUMNS)


def score_inbound_batch(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Score every distinct inbound message and store the scores as a table keyed by msg_id."""
    output = output or scratch_path(spark, "inbound_scores")
    keyed_table.write_version(keyed_table.keyed_layout(scored_inbound(spark, data_dir), "msg_id"), output)
    return keyed_table.read(spark, output)


def spam_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts that inbound messages link to and how often the filter calls those messages spam: input to a block list."""
    return inbound_ops.link_hosts(inbound(spark, data_dir), corpus_model_arrays(spark, data_dir))


def daily_spam_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbound_ops.daily_counts(scored_inbound(spark, data_dir))


def sender_daily_spam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender and UTC day: distinct inbound messages and predicted spam, to watch bulk senders over time."""
    return inbound_ops.sender_daily(scored_inbound(spark, data_dir)).select(
        "sender", "day", "messages", "predicted_spam"
    )


def report_agreement_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sender: how often users' resolved verdicts agree with the filter's predictions."""
    return report_ops.agreement_by_sender(scored_inbound(spark, data_dir), resolve_report_verdicts(spark, data_dir))


def sender_spam_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return inbound_ops.sender_share(scored_inbound(spark, data_dir))


def top_spam_senders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return inbound_ops.top_senders(inbound_ops.sender_share(scored_inbound(spark, data_dir)), n)


def resolve_report_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.resolve(reports(spark, data_dir), inbound(spark, data_dir))


def invalid_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ops.invalid(reports(spark, data_dir), inbound(spark, data_dir))


def evaluate_inbound_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of the filter with users' resolved verdicts on the same messages."""
    matched = report_ops.agreement(scored_inbound(spark, data_dir), resolve_report_verdicts(spark, data_dir))
    counts = matched.agg(F.count(F.lit(1)).alias("rows"), *confusion_aggs())
    return counts.select("rows", "tn", "fp", "fn", "tp", *metric_columns())


# The cut between the first and second delivery batches of the merge job.
FIRST_BATCH_BEFORE = dt.datetime(2026, 4, 15, tzinfo=dt.timezone.utc)


def merge_inbound_scores(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert scored batches into a table keyed by msg_id; re-applying a batch changes nothing.

    Batch 1 is the feed logged before the cut, batch 2 the whole feed, applied twice.
    """
    table = table or scratch_path(spark, "merged_scores")
    feed = inbound(spark, data_dir)
    first = feed.where(F.col("logged_at") < F.lit(FIRST_BATCH_BEFORE))
    model = corpus_model_arrays(spark, data_dir)
    for number, batch in enumerate((first, feed, feed)):
        scored = scored_inbound(spark, data_dir, feed=batch, model=model)
        upserts.apply(scored.select("msg_id", "score_0", "score_1", "prediction"), table, ["msg_id"], number)
    return upserts.read(spark, table, ["msg_id"], "msg_id bigint, score_0 double, score_1 double, prediction double")
