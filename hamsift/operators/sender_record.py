"""What was known about a message's sender when the message came in.

Everything that is ever learned about a sender is a change at a point in time: a message
adds one to the sender's count, a verdict moves a message from one label to another. A
message's record is the sum of its sender's changes before it, so no message sees anything
that came later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.functions.text import verdict_label
from hamsift.operators.hot_keys import MIN_ROWS, copied, cut, hot_keys
from hamsift.operators.ordering import numbered, running_sums
from hamsift.sources.tables import materialized

COUNTS = ("earlier_messages", "earlier_predicted_spam", "spam_verdicts", "ham_verdicts")


def verdict_changes(reports: DataFrame) -> DataFrame:
    """(msg_id, reported_at, spam_verdicts, ham_verdicts): how each readable report changes its message's label.

    Of reports at the same time the one with the highest id counts.
    """
    readable = reports.select("msg_id", "reported_at", "report_id", verdict_label("verdict").alias("label")).where(F.col("label").isNotNull())
    latest = readable.groupBy("msg_id", "reported_at").agg(F.max_by("label", "report_id").alias("label"))
    placed = materialized(numbered(latest, "msg_id", ["reported_at"]), "placed-verdicts")
    before = placed.select("msg_id", (F.col("place") + 1).alias("place"), F.col("label").alias("before"))
    moved = placed.join(before, ["msg_id", "place"], "left").where(~F.col("label").eqNullSafe(F.col("before")))

    def change(label: int):
        return F.when(F.col("label") == label, 1).otherwise(0) - F.when(F.col("before") == label, 1).otherwise(0)

    return moved.select("msg_id", "reported_at", change(1).alias("spam_verdicts"), change(0).alias("ham_verdicts"))


def record_at_receipt(scored: DataFrame, reports: DataFrame, min_hot_rows: int = MIN_ROWS) -> DataFrame:
    """(msg_id, sender, received_at) of every row of ``scored`` with the ``COUNTS`` of its sender's earlier messages.

    ``scored`` has one row for each message, with its prediction. Messages and reports of the same instant don't count.
    """
    scored = materialized(scored.select("msg_id", "sender", "received_at", "prediction"), "scored-messages")
    changes = materialized(verdict_changes(reports), "verdict-changes")
    per_message = changes.groupBy("msg_id").agg(F.count("*").alias("n"))
    hot = materialized(hot_keys(per_message, "msg_id", "n", changes.count(), min_hot_rows), "hot-messages")
    about = copied(scored.select("msg_id", "sender", "received_at"), hot, "msg_id", "part")
    told = cut(changes, hot, "msg_id", "reported_at", "part").join(about, ["msg_id", "part"])

    zero = F.lit(0)
    sent = scored.select("sender", F.col("received_at").alias("at"), F.lit(1).alias(COUNTS[0]), F.col("prediction").cast("int").alias(COUNTS[1]), zero.alias(COUNTS[2]), zero.alias(COUNTS[3]))
    # a verdict counts once both it and its message are there
    judged = told.select("sender", F.greatest("received_at", "reported_at").alias("at"), zero.alias(COUNTS[0]), zero.alias(COUNTS[1]), *COUNTS[2:])
    events = sent.unionByName(judged).groupBy("sender", "at").agg(*[F.sum(name).alias(f"{name}_now") for name in COUNTS])
    known = running_sums(events, ["at"], {name: f"{name}_now" for name in COUNTS}, group="sender")
    earlier = known.select("sender", F.col("at").alias("received_at"), *[(F.col(name) - F.col(f"{name}_now")).alias(name) for name in COUNTS])
    return scored.join(earlier, ["sender", "received_at"]).select("msg_id", "sender", "received_at", *COUNTS)
