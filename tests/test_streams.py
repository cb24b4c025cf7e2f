"""Streaming jobs, fed in several files and restarted midway, equal their batch counterparts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hamsift.operators import naive_bayes
from hamsift.plans import corpus_jobs, inbound_jobs
from hamsift.sources import keyed_table
from hamsift.streaming import jobs as streams


def _split_in_order(table_path, folder, parts):
    """Write the table's rows, in order, as numbered files (the arrival order of a stream)."""
    table = pq.read_table(table_path)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def _feed_in_two_runs(src, dst, parts, run):
    """Deliver the first half of the files, run; deliver the rest, run again on the same checkpoint."""
    staging = dst + "-all"
    names = _split_in_order(src, staging, parts)
    os.makedirs(dst, exist_ok=True)
    half = len(names) // 2
    for group in (names[:half], names[half:]):
        for n in group:
            os.link(n, os.path.join(dst, os.path.basename(n)))
        run()


def _rows(df, cols, digits=9):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, digits) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def model(spark, sf001):
    return naive_bayes.model_arrays(inbound_jobs.corpus_model(spark, sf001), 1000)


def test_score_stream_equals_batch(spark, sf001, scratch, model):
    feed, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck"
    _feed_in_two_runs(
        f"{sf001}/sms_inbound.parquet", feed, 6,
        lambda: streams.score_inbound_stream(spark, feed, model, out, ck, max_files_per_trigger=1),
    )
    got = spark.read.parquet(out)
    assert got.count() == got.select("msg_id").distinct().count()
    want = inbound_jobs.scored_inbound(spark, sf001)
    cols = ["msg_id", "sender", "received_at", "score_0", "score_1", "prediction"]
    assert _rows(got, cols) == _rows(want, cols)


def test_hourly_stream_equals_batch(spark, sf001, scratch, model):
    feed, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck"
    _feed_in_two_runs(
        f"{sf001}/sms_inbound.parquet", feed, 5,
        lambda: streams.hourly_spam_counts_stream(spark, feed, model, out, ck, max_files_per_trigger=1),
    )
    assert streams.read_hourly(spark, out).isEmpty()
    query = streams.hourly_spam_counts_stream(spark, feed, model, out, ck, close_at_end=True)
    got = streams.read_hourly(spark, out)
    assert got.count() == got.select("window_start").distinct().count()
    assert query.lastProgress is not None and streams.revised_hours(spark, out).isEmpty()
    scored = inbound_jobs.scored_inbound(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/sms_inbound.parquet").select("msg_id", "logged_at").distinct()
    kept = scored.join(raw, "msg_id").where(F.col("logged_at") <= F.col("received_at") + F.expr("INTERVAL 24 HOURS"))
    want = kept.groupBy(F.date_trunc("hour", "received_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("prediction") == 1.0).alias("predicted_spam")
    )
    cols = ["window_start", "messages", "predicted_spam"]
    assert _rows(got, cols) == _rows(want, cols)


def test_train_nb_stream_equals_batch(spark, sf001, scratch):
    feed, table, ck = f"{scratch}/feed", f"{scratch}/model", f"{scratch}/ck"
    _feed_in_two_runs(
        f"{sf001}/sms_labelled.parquet", feed, 4,
        lambda: streams.train_nb_stream(spark, feed, table, ck, max_files_per_trigger=1),
    )
    got = keyed_table.read(spark, table)
    want = corpus_jobs.train_nb(spark, sf001)
    cols = ["label", "bucket", "log_prior", "log_likelihood"]
    assert _rows(got, cols) == _rows(want, cols)


def test_report_stream_equals_batch(spark, sf001, scratch):
    feed, table, ck = f"{scratch}/feed", f"{scratch}/labels", f"{scratch}/ck"
    _feed_in_two_runs(
        f"{sf001}/sms_reports.parquet", feed, 4,
        lambda: streams.resolve_report_verdicts_stream(spark, feed, table, ck, max_files_per_trigger=1),
    )
    got = streams.known_labels(spark, table, spark.read.parquet(f"{sf001}/sms_inbound.parquet"))
    want = inbound_jobs.resolve_report_verdicts(spark, sf001)
    cols = ["msg_id", "label", "reports", "decided_at"]
    assert _rows(got, cols) == _rows(want, cols)


def test_streams_keep_messages_that_arrive_out_of_order(spark, sf001, scratch, model):
    source = f"{scratch}/shuffled.parquet"
    pq.write_table(spark.read.parquet(f"{sf001}/sms_inbound.parquet").orderBy(F.xxhash64("msg_id", "logged_at")).toArrow(), source)
    scored = inbound_jobs.scored_inbound(spark, sf001)
    _feed_in_two_runs(
        source, f"{scratch}/feed", 4,
        lambda: streams.score_inbound_stream(spark, f"{scratch}/feed", model, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1),
    )
    assert _rows(spark.read.parquet(f"{scratch}/out"), scored.columns) == _rows(scored, scored.columns)
    streams.hourly_spam_counts_stream(spark, f"{scratch}/feed", model, f"{scratch}/hours", f"{scratch}/ck2", max_files_per_trigger=1, close_at_end=True)
    raw = spark.read.parquet(source)
    kept = raw.where(F.col("logged_at") <= F.col("received_at") + F.expr("INTERVAL 24 HOURS")).select("msg_id").distinct().count()
    assert streams.read_hourly(spark, f"{scratch}/hours").agg(F.sum("messages")).first()[0] == kept
