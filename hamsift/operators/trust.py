"""Weighing users' conflicting reports by how reliable each reporter proves to be.

Messages and reporters form a graph: every vote links one of each. A reporter is as
reliable as their votes agree with what is believed of the messages, and a message is
believed to be spam as far as its reliable reporters say so. Both are worked out in
turns until the beliefs settle. Each turn is stored, so that a lost executor costs a
reread and plans don't grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.functions.text import verdict_label
from hamsift.operators.hot_keys import MIN_ROWS, copied, cut, hot_keys
from hamsift.sources.tables import materialized

#: Beliefs have settled once none changes by more than this.
TOLERANCE = 0.001
#: A reporter's votes count as if these had been added: 4 right ones of 5.
PRIOR_RIGHT, PRIOR_VOTES = 4, 5
#: No label is given to a message whose probability lies this close to one half.
UNDECIDED = 0.01


def votes(reports: DataFrame) -> DataFrame:
    """(msg_id, reporter_id, spam): each reporter's latest readable report on each message, later report ids winning ties."""
    readable = reports.select("msg_id", "reporter_id", "reported_at", "report_id", verdict_label("verdict").alias("spam")).where(F.col("spam").isNotNull())
    latest = F.max(F.struct("reported_at", "report_id", "spam"))
    return readable.groupBy("msg_id", "reporter_id").agg(latest.alias("latest")).select("msg_id", "reporter_id", F.col("latest.spam").alias("spam"))


def shuffled(side: DataFrame) -> DataFrame:
    """``side`` of a join, never broadcast: tables that grow with the reports would pass through the driver in every turn."""
    return side.hint("merge")


def trust_weighted(reports: DataFrame, inbound: DataFrame, tolerance: float = TOLERANCE, max_rounds: int = 1000, min_hot_rows: int = MIN_ROWS) -> tuple[DataFrame, DataFrame]:
    """Messages (msg_id, votes, spam_votes, prob_spam, label) and reporters (reporter_id, votes, reliability).

    Reports on messages that ``inbound`` lacks and unreadable verdicts are left out.
    Raises an error if beliefs don't settle within ``max_rounds``.
    """
    cast = materialized(votes(reports), "votes")
    total = cast.count()
    # one row for each message before the check against the feed, so reports of a popular one don't meet in one task
    tally = cast.groupBy("msg_id").agg(F.count("*").alias("votes"), F.sum("spam").alias("spam_votes"))
    known = tally.join(inbound.select("msg_id"), "msg_id", "left_semi")
    messages = materialized(known.withColumn("prob_spam", F.col("spam_votes") / F.col("votes")), "beliefs")
    hot_messages = hot_keys(messages, "msg_id", "votes", total, min_hot_rows)
    hot_reporters = hot_keys(cast.groupBy("reporter_id").agg(F.count("*").alias("votes")), "reporter_id", "votes", total, min_hot_rows)
    hot_messages, hot_reporters = materialized(hot_messages, "hot-messages"), materialized(hot_reporters, "hot-reporters")

    placed = cut(cut(cast, hot_messages, "msg_id", "reporter_id", "msg_part"), hot_reporters, "reporter_id", "msg_id", "reporter_part")
    links = materialized(placed.join(shuffled(copied(messages.select("msg_id"), hot_messages, "msg_id", "msg_part")), ["msg_id", "msg_part"]), "links")

    def said(spam: Column, ham: Column) -> Column:
        return F.sum(F.when(F.col("spam") == 1, spam).otherwise(ham))

    for _ in range(max_rounds):
        believed = links.join(shuffled(copied(messages.select("msg_id", "prob_spam"), hot_messages, "msg_id", "msg_part")), ["msg_id", "msg_part"])
        agreed = believed.groupBy("reporter_id").agg(F.count("*").alias("votes"), said(F.col("prob_spam"), 1 - F.col("prob_spam")).alias("right"))
        reporters = materialized(agreed.select("reporter_id", "votes", ((PRIOR_RIGHT + F.col("right")) / (PRIOR_VOTES + F.col("votes"))).alias("reliability")), "reporters")

        log_odds = F.log(F.col("reliability") / (1 - F.col("reliability")))
        weights = copied(reporters.select("reporter_id", log_odds.alias("weight")), hot_reporters, "reporter_id", "reporter_part")
        summed = links.join(shuffled(weights), ["reporter_id", "reporter_part"]).groupBy("msg_id").agg(said(F.col("weight"), -F.col("weight")).alias("odds"))
        now = messages.drop("change").join(shuffled(summed), "msg_id").withColumn("now", 1 / (1 + F.exp(-F.col("odds"))))
        messages = materialized(now.select("msg_id", "votes", "spam_votes", F.col("now").alias("prob_spam"), F.abs(F.col("now") - F.col("prob_spam")).alias("change")), "beliefs")
        if messages.where(F.col("change") > tolerance).isEmpty():
            break
    else:
        raise RuntimeError(f"beliefs still changed by more than {tolerance} after {max_rounds} rounds")

    decided = F.when(F.abs(F.col("prob_spam") - 0.5) > UNDECIDED, (F.col("prob_spam") > 0.5).cast("int"))
    return messages.select("msg_id", "votes", "spam_votes", "prob_spam", decided.alias("label")), reporters
