"""Folding users' spam reports into one current label per inbound message.

Reports are delivered at least once (a repeated ``report_id`` repeats the whole
row). A report is valid when its message exists in the inbound feed and its
verdict reads as spam or ham. Per message the latest valid report wins, ties
going to the higher report id; resolution is a single aggregate keyed by
``msg_id`` (``max`` of a ``(reported_at, report_id, label)`` struct), so the
reports are shuffled once and repeated copies fold away in the partial
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.functions.text import verdict_label
from hamsift.operators.hot_keys import MIN_ROWS, copied, cut, hot_keys
from hamsift.sources.tables import materialized


def resolve(reports: DataFrame, inbound: DataFrame) -> DataFrame:
    """``msg_id, label, reports, decided_at`` for every message with a valid report.

    Reports are folded per message first, with partial aggregates, so a message
    holding a large share of all reports costs one row per task. Only the folded
    rows are then checked against the known messages, since that check depends on
    the message alone.
    """
    readable = reports.select("report_id", "msg_id", "reported_at", verdict_label("verdict").alias("label")).where(
        F.col("label").isNotNull()
    )
    folded = readable.groupBy("msg_id").agg(
        F.count_distinct("report_id").alias("reports"),
        F.max(F.struct("reported_at", "report_id", "label")).alias("winner"),
    )
    return folded.join(inbound.select("msg_id"), "msg_id", "left_semi").select(
        "msg_id",
        F.col("winner.label").cast("int").alias("label"),
        F.col("reports").cast("bigint"),
        F.col("winner.reported_at").alias("decided_at"),
    )


def invalid(reports: DataFrame, inbound: DataFrame, min_hot_rows: int = MIN_ROWS) -> DataFrame:
    """One row per distinct unusable report: ``report_id, msg_id, verdict, reason``.

    reason is 'unknown_message' when no inbound row has the msg_id (this wins
    when both apply), else 'bad_verdict' for a null or unreadable verdict. Messages are
    looked up once each, and a message with very many reports is cut into parts for the
    join back, so no task receives all of its reports.
    """
    distinct = reports.select("report_id", "msg_id", "verdict").distinct()
    reported = materialized(distinct.groupBy("msg_id").agg(F.count(F.lit(1)).alias("reports")), "reported-messages")
    unknown = reported.join(inbound.select("msg_id"), "msg_id", "left_anti").select("msg_id", F.lit(True).alias("unknown"))
    total = reported.agg(F.sum("reports")).first()[0] or 0
    hot = materialized(hot_keys(reported, "msg_id", "reports", total, min_hot_rows), "hot-messages")
    flagged = cut(distinct, hot, "msg_id", "report_id", "part").join(copied(unknown, hot, "msg_id", "part"), ["msg_id", "part"], "left").select(
        "report_id",
        "msg_id",
        "verdict",
        F.when(F.col("unknown"), F.lit("unknown_message"))
        .when(verdict_label("verdict").isNull(), F.lit("bad_verdict"))
        .alias("reason"),
    )
    return flagged.where(F.col("reason").isNotNull())


def agreement(scored: DataFrame, resolved: DataFrame) -> DataFrame:
    """Predictions matched to resolved labels on msg_id: ``msg_id, label, prediction``."""
    return scored.select("msg_id", "prediction").join(resolved.select("msg_id", "label"), "msg_id")


def agreement_by_sender(scored: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per sender: messages with both a prediction and a resolved verdict, how many agree, and the share.

    ``scored`` carries ``msg_id, sender, prediction``; the join is on msg_id,
    with both sides already hash-partitioned by it.
    """
    matched = scored.select("msg_id", "sender", "prediction").join(resolved.select("msg_id", "label"), "msg_id")
    counts = matched.groupBy("sender").agg(
        F.count(F.lit(1)).alias("matched"),
        F.count_if(F.col("prediction") == F.col("label").cast("double")).alias("agreeing"),
    )
    return counts.withColumn("agreement", F.col("agreeing") / F.col("matched"))
