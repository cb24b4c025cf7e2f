"""Hot keys: one message redelivered as a third of the feed, one message with a third of the reports."""

import datetime as dt

from pyspark.sql import functions as F

from hamsift.operators import inbound as inbound_ops
from hamsift.operators import naive_bayes, reports as report_ops

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _feed(spark, n=300):
    # made-up inbound rows; message 1 is redelivered until it is a third of the feed
    rows = [(i, f"s{i % 7}", T0, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i), f"text {i}") for i in range(2, n)]
    rows += [(1, "72233", T0, T0, T0, "win a prize now")] * (n // 2)
    return spark.createDataFrame(
        rows, "msg_id long, sender string, sent_at timestamp, received_at timestamp, logged_at timestamp, body string"
    ).repartition(6)


def test_hot_redelivery_collapses(spark):
    feed = _feed(spark)
    assert inbound_ops.dedupe(feed).count() == feed.select("msg_id").distinct().count()
    model = naive_bayes.ModelArrays(4, (-0.5, -1.0), ((-1.0,) * 4, (-2.0,) * 4))
    scored = inbound_ops.score_distinct(feed, model, 4)
    assert scored.count() == feed.select("msg_id").distinct().count()
    assert scored.groupBy("msg_id").count().where(F.col("count") > 1).count() == 0


def test_hot_message_reports_resolve(spark):
    feed = _feed(spark)
    # made-up reports: message 1 gets a third of them, each repeated twice
    reps = [(r, 1, r, T0 + dt.timedelta(seconds=r), "spam" if r % 2 else "ham") for r in range(1, 201)]
    reps += [(1000 + r, 2 + r, 5, T0, "spam") for r in range(400)]
    df = spark.createDataFrame(reps * 2, "report_id long, msg_id long, reporter_id long, reported_at timestamp, verdict string")
    out = {r.msg_id: r for r in report_ops.resolve(df.repartition(5), feed).collect()}
    assert out[1].reports == 200 and out[1].label == 0
    assert out[1].decided_at == (T0 + dt.timedelta(seconds=200)).replace(tzinfo=None)
    bad = report_ops.invalid(df, feed).collect()
    assert {r.reason for r in bad} == {"unknown_message"}
    assert len(bad) == len({r.report_id for r in bad})
    split = report_ops.invalid(df, feed, min_hot_rows=20).collect()
    assert sorted(map(tuple, split)) == sorted(map(tuple, bad))
