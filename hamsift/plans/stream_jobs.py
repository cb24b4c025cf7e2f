"""Streaming jobs run to completion over the stored tables.

Each function streams its table from ``data_dir`` with a checkpoint and output
under the session's shared folder, consumes everything available, and returns
the output table. The model for scoring is naive Bayes fitted on the whole
labelled corpus (1000 buckets, smoothing 1), fixed for the life of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamsift.operators import naive_bayes
from hamsift.plans.corpus_jobs import DEFAULT_SMOOTHING, DEFAULT_WIDTH
from hamsift.plans.inbound_jobs import SCORE_COLUMNS, corpus_model_arrays
from hamsift.session import scratch_path
from hamsift.sources import keyed_table
from hamsift.sources.tables import INBOUND, LABELLED, REPORTS, inbound, table_path
from hamsift.streaming import jobs as streams


def _fixed_model(spark: SparkSession, data_dir: str) -> naive_bayes.ModelArrays:
    return corpus_model_arrays(spark, data_dir)


def score_inbound_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = scratch_path(spark, "score_inbound_stream")
    streams.score_inbound_stream(
        spark, table_path(data_dir, INBOUND), _fixed_model(spark, data_dir), f"{work}/scores", f"{work}/checkpoint"
    )
    return spark.read.parquet(f"{work}/scores").select(*SCORE_COLUMNS)


def hourly_spam_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = scratch_path(spark, "hourly_spam_counts_stream")
    streams.hourly_spam_counts_stream(
        spark,
        table_path(data_dir, INBOUND),
        _fixed_model(spark, data_dir),
        f"{work}/hourly",
        f"{work}/checkpoint",
        close_at_end=True,
    )
    return streams.read_hourly(spark, f"{work}/hourly")


def train_nb_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = scratch_path(spark, "train_nb_stream")
    streams.train_nb_stream(
        spark, table_path(data_dir, LABELLED), f"{work}/model", f"{work}/checkpoint", DEFAULT_WIDTH, DEFAULT_SMOOTHING
    )
    return keyed_table.read(spark, f"{work}/model").select("label", "bucket", "log_prior", "log_likelihood")


def resolve_report_verdicts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    work = scratch_path(spark, "resolve_report_verdicts_stream")
    streams.resolve_report_verdicts_stream(
        spark, table_path(data_dir, REPORTS), f"{work}/labels", f"{work}/checkpoint"
    )
    return streams.known_labels(spark, f"{work}/labels", inbound(spark, data_dir)).select("msg_id", "label", "reports", "decided_at")


def spam_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam campaigns: runs of predicted spam from one sender without a gap of an hour."""
    work = scratch_path(spark, "spam_bursts_stream")
    streams.spam_bursts_stream(spark, table_path(data_dir, INBOUND), _fixed_model(spark, data_dir), f"{work}/runs", f"{work}/checkpoint")
    return streams.spam_runs(spark, f"{work}/runs")


def reported_mistakes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that the filter got wrong according to users' current verdicts."""
    work = scratch_path(spark, "reported_mistakes_stream")
    streams.reported_mistakes_stream(
        spark, table_path(data_dir, INBOUND), table_path(data_dir, REPORTS), _fixed_model(spark, data_dir), f"{work}/mistakes", f"{work}/checkpoint"
    )
    return streams.reported_mistakes(spark, f"{work}/mistakes")
