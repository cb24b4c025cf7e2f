"""Scoring live inbound traffic and summarising it.

The inbound feed is delivered at least once: a redelivery repeats an earlier row
verbatim. Scoring runs where the feed is read, and one shuffle by ``msg_id``
then removes the copies from the narrow scored rows; summaries aggregate with
partial (map-side) aggregates, so a dominant sender costs one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hamsift.functions.time import utc_date, utc_hour_start
from hamsift.operators import features, naive_bayes

INBOUND_COLUMNS = ("msg_id", "sender", "sent_at", "received_at", "logged_at", "body")


#: The host of a web address, with any trailing dots. What leads up to it isn't part of the match, so one
#: link may stand directly behind another.
LINK_HOST = r"(?i)(?<=https?://)[a-z0-9.-]+"


def dedupe(inbound: DataFrame, columns=INBOUND_COLUMNS) -> DataFrame:
    """One row per distinct msg_id, keeping ``columns``; every other row (empty bodies, late rows) stays.

    A redelivery repeats its row verbatim, so equal msg_ids carry equal rows and
    a hash ``distinct`` removes them: copies collapse in each task before the
    shuffle (so even a message redelivered millions of times costs one row per
    task), no sort is needed, and only the needed columns cross the shuffle.
    """
    return inbound.select(*columns).distinct()


def score(
    messages: DataFrame,
    model: naive_bayes.ModelArrays | DataFrame,
    num_features: int,
    keys=("msg_id", "sender", "received_at"),
    text: str = "body",
) -> DataFrame:
    """Naive Bayes scores for de-duplicated messages: ``keys..., score_0, score_1, prediction``.

    Null bodies count as '' (one empty token); white-space-only bodies have no
    tokens and score their priors.
    """
    hashed = features.with_hashes(messages.select(*keys, text), text=text)
    return naive_bayes.score(hashed, model, num_features, keys=keys)


def score_distinct(
    feed: DataFrame, model: naive_bayes.ModelArrays | DataFrame, num_features: int, keys=("msg_id", "sender", "received_at")
) -> DataFrame:
    """One scored row per msg_id of ``feed``.

    The feed is scored where it is read (spread first only when it scans as too
    few tasks) and the narrow scored rows are de-duplicated: scoring is
    deterministic and a redelivery repeats its row verbatim, so copies score
    identically. The only shuffle of a large feed moves about 40 bytes per
    message instead of its text, and copies collapse in each task before it.
    """
    rows = features.spread(feed.select(*keys, "body"))
    return score(rows, model, num_features, keys).distinct()


def link_hosts(feed: DataFrame, model: naive_bayes.ModelArrays) -> DataFrame:
    """Per web host that messages link to: distinct messages, predicted spam, senders, first and last receipt.

    Messages are scored where they are read and only their hosts go on; a message
    counts once for each host, however often it names it or is delivered again.
    """
    hosts = F.transform(F.regexp_extract_all("body", F.lit(LINK_HOST), 0), lambda host: F.rtrim(F.lower(host), F.lit(".")))
    named = F.array_distinct(F.filter(hosts, lambda host: host != ""))
    hashed = features.with_hashes(features.spread(feed.select("msg_id", "sender", "received_at", "body")).where(F.size(named) > 0), text="body")
    score_0, score_1 = naive_bayes.score_columns("hashes", model)
    linked = hashed.select("msg_id", "sender", "received_at", naive_bayes.prediction(score_0, score_1).alias("prediction"), F.explode(named).alias("host")).distinct()
    per_sender = linked.groupBy("host", "sender").agg(
        F.count("*").alias("messages"), F.count_if(F.col("prediction") == 1.0).alias("spam"), F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    return per_sender.groupBy("host").agg(
        F.sum("messages").alias("messages"), F.sum("spam").alias("predicted_spam"), F.count("*").alias("senders"),
        F.min("first").alias("first_received"), F.max("last").alias("last_received"),
    )


def daily_counts(scored: DataFrame) -> DataFrame:
    """Per UTC date of received_at: distinct messages and those predicted spam."""
    return (
        scored.groupBy(utc_date("received_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("prediction") == 1.0).alias("predicted_spam"))
    )


def sender_daily(scored: DataFrame) -> DataFrame:
    """Per sender and UTC date of received_at: distinct messages and those predicted spam.

    Partial aggregates per partition keep a dominant sender to one row per
    (partition, day) in the shuffle.
    """
    return scored.groupBy("sender", utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("prediction") == 1.0).alias("predicted_spam")
    )


def sender_share(scored: DataFrame) -> DataFrame:
    """Per sender (compared exactly as stored): messages, predicted spam and its share.

    A partial aggregate per partition first, so a sender holding a large share of
    all traffic costs one row per partition in the shuffle.
    """
    counts = scored.groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("prediction") == 1.0).alias("predicted_spam")
    )
    return counts.withColumn("spam_share", F.col("predicted_spam") / F.col("messages"))


def top_senders(share: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` senders with the most predicted spam; ties by sender, code-point order."""
    order = [F.col("predicted_spam").desc(), F.col("sender").asc()]
    top = share.where(F.col("predicted_spam") > 0).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "sender",
        "predicted_spam",
        "messages",
    )


#: A gap of this many hours between two messages of a sender ends a run.
RUN_GAP_HOURS = 1


def hourly_parts(messages: DataFrame) -> DataFrame:
    """(sender, started_at, ended_at, messages): the messages of a sender within one clock hour, which always belong to one run.

    These counts combine in each task before their shuffle, so a sender of any size costs one row an
    hour. Messages without a sender or a time are left out.
    """
    known = messages.where(F.col("sender").isNotNull() & F.col("received_at").isNotNull())
    return known.groupBy("sender", utc_hour_start("received_at").alias("hour")).agg(
        F.min("received_at").alias("started_at"), F.max("received_at").alias("ended_at"), F.count(F.lit(1)).alias("messages")
    ).drop("hour")


def joined_runs(parts: DataFrame) -> DataFrame:
    """Runs (sender, started_at, ended_at, messages) from runs or parts of runs that may touch or overlap.

    Parts join where one starts less than ``RUN_GAP_HOURS`` after the end of those before it. A sender
    has at most a few parts for each hour of the feed.
    """
    in_order = Window.partitionBy("sender").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("started_at") >= before + F.expr(f"INTERVAL {RUN_GAP_HOURS} HOURS"), F.lit(True))
    numbered = parts.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("sender", "run").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("messages").alias("messages")
    ).drop("run")
