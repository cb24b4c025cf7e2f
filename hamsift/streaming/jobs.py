"""Structured Streaming jobs over the inbound feed, the labelled corpus and user reports.

Every job reads its table as a file stream (a folder of Parquet files, or one
table file picked out of its folder), keeps its progress and state in a
checkpoint folder, and writes through an exactly-once sink: Spark's file sink,
or a ``foreachBatch`` writer that is idempotent per batch id. Rerunning a job
with the same checkpoint resumes after the last committed batch, so a stop and
restart neither loses nor repeats rows. ``available_now=True`` consumes what is
there and stops, which is how a scheduled job or a test drives a stream to
completion; ``False`` keeps it running.

Naive Bayes scoring is a per-row projection over the model's arrays, so it adds
no state to a stream.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.functions.text import label_int, verdict_label
from hamsift.functions.hashing import buckets
from hamsift.functions.time import utc_hour_start
from hamsift.operators import features, inbound as inbound_ops, naive_bayes
from hamsift.sources import keyed_table, upserts
from hamsift.sources.tables import materialized

SCORE_COLUMNS = ("msg_id", "sender", "received_at", "score_0", "score_1", "prediction")

# A message logged more than this long after it was received is too late for
# the hourly counts.
TOO_LATE_HOURS = 24
HOURLY_SCHEMA = "window_start timestamp, messages bigint, predicted_spam bigint"


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream Parquet files from ``path``: a folder, or a single ``.parquet`` file in its folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.rstrip("/").endswith(".parquet") and not keyed_table.is_directory(spark, path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(writer, available_now: bool):
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---- scoring the inbound feed --------------------------------------------------


def _scored(feed: DataFrame, model: naive_bayes.ModelArrays) -> DataFrame:
    """Every row of the feed with its scores and prediction."""
    hashed = features.with_hashes(feed, text="body")
    s0, s1 = naive_bayes.score_columns("hashes", model)
    scored = hashed.select("msg_id", "sender", "received_at", s0.alias("score_0"), s1.alias("score_1"))
    return scored.withColumn("prediction", naive_bayes.prediction(F.col("score_0"), F.col("score_1")))


def scored_feed(feed: DataFrame, model: naive_bayes.ModelArrays) -> DataFrame:
    """Each msg_id once, scored, in whatever order and batches the feed arrives.

    Rows are scored before redeliveries are dropped, so the state and its shuffle
    hold narrow rows. The state keeps every msg_id; use the RocksDB state store for
    long feeds.
    """
    return _scored(feed, model).dropDuplicates(["msg_id"])


def score_inbound_stream(
    spark: SparkSession,
    feed_path: str,
    model: naive_bayes.ModelArrays,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Score the inbound feed continuously with a fixed model, appending to a Parquet table."""
    schema = spark.read.parquet(feed_path).schema
    feed = file_stream(spark, feed_path, schema, max_files_per_trigger)
    writer = (
        scored_feed(feed, model)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


# ---- hourly counts by event time ----------------------------------------------------


def hourly_counts(feed: DataFrame, model: naive_bayes.ModelArrays) -> DataFrame:
    """Per UTC hour of received_at: distinct messages and predicted spam.

    A message logged more than ``TOO_LATE_HOURS`` after it was received is left out,
    copies included. The counts, one row for each hour, are the stream's state.
    """
    kept = feed.where(F.col("logged_at") <= F.col("received_at") + F.expr(f"INTERVAL {TOO_LATE_HOURS} HOURS"))
    scored = scored_feed(kept, model)
    return scored.groupBy(utc_hour_start("received_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("prediction") == 1.0).alias("predicted_spam")
    )


def hourly_spam_counts_stream(
    spark: SparkSession,
    feed_path: str,
    model: naive_bayes.ModelArrays,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    close_at_end: bool = False,
):
    """Keep every hour's counts current in ``<output>/current`` and emit final hours once.

    Each batch publishes all counts as the version of its batch id, so a replayed
    batch changes nothing. ``close_at_end`` says that the input is finite and
    complete: all hours are then emitted. Otherwise call ``emit_hours`` with a time
    before which no message can still arrive.
    """
    schema = spark.read.parquet(feed_path).schema
    feed = file_stream(spark, feed_path, schema, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        keyed_table.write_version(batch, f"{output}/current", batch_id)

    writer = hourly_counts(feed, model).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    query = _run(writer, available_now)
    if available_now and close_at_end:
        emit_hours(spark, output)
    return query


def emit_hours(spark: SparkSession, output: str, before=None) -> None:
    """Append to ``<output>/emitted`` the hours that end by ``before`` (all if None) and aren't there yet."""
    current = keyed_table.read(spark, f"{output}/current", HOURLY_SCHEMA)
    final = current if before is None else current.where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= F.lit(before))
    emitted = read_hourly(spark, output).select("window_start")
    final.join(emitted, "window_start", "left_anti").write.mode("append").parquet(f"{output}/emitted")


def read_hourly(spark: SparkSession, output: str) -> DataFrame:
    """The hours emitted so far."""
    path = f"{output}/emitted"
    return spark.read.schema(HOURLY_SCHEMA).parquet(path) if keyed_table.is_directory(spark, path) else spark.createDataFrame([], HOURLY_SCHEMA)


def revised_hours(spark: SparkSession, output: str) -> DataFrame:
    """Hours whose counts changed after they were emitted: what came later than ``before`` promised."""
    return keyed_table.read(spark, f"{output}/current", HOURLY_SCHEMA).join(read_hourly(spark, output).select("window_start"), "window_start", "left_semi").exceptAll(read_hourly(spark, output))


# ---- spam campaigns: runs of predicted spam from one sender ----------------------------

RUN_KEYS = ["sender", "started_at"]
RUN_SCHEMA = "sender string, started_at timestamp, ended_at timestamp, messages bigint"


def spam_bursts_stream(
    spark: SparkSession,
    feed_path: str,
    model: naive_bayes.ModelArrays,
    runs_table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep a table of runs of predicted spam current after every batch; read it with ``spam_runs``.

    A message may start, extend or join runs, however late it comes: new messages and the runs that their
    senders have so far are joined anew, and only runs that changed are written. The stream's state
    holds the msg_id of every message predicted as spam, so redeliveries count once across batches and restarts.
    """
    schema = spark.read.parquet(feed_path).schema
    feed = file_stream(spark, feed_path, schema, max_files_per_trigger)
    spam = _scored(feed, model).where(F.col("prediction") == 1.0).select("msg_id", "sender", "received_at").dropDuplicates(["msg_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = materialized(inbound_ops.hourly_parts(batch), "new-messages")
        known = materialized(spam_runs(spark, runs_table).join(new.select("sender").distinct(), "sender", "left_semi"), "known-runs")
        runs = materialized(inbound_ops.joined_runs(known.unionByName(new)), "runs")
        # a run that was joined to an earlier one no longer starts where it did
        gone = known.join(runs, RUN_KEYS, "left_anti")
        upserts.apply(runs.join(known, runs.columns, "left_anti"), runs_table, RUN_KEYS, batch_id, removed=gone)

    writer = spam.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(writer, available_now)


def spam_runs(spark: SparkSession, runs_table: str) -> DataFrame:
    """The runs so far: sender, first and last receipt, and messages."""
    return upserts.read(spark, runs_table, RUN_KEYS, RUN_SCHEMA)


# ---- the filter's mistakes, by users' current verdicts ----------------------------------

MISTAKE_SCHEMA = "msg_id bigint, sender string, received_at timestamp, prediction double, label int, decided_at timestamp"


def reported_mistakes_stream(
    spark: SparkSession,
    feed_path: str,
    reports_path: str,
    model: naive_bayes.ModelArrays,
    mistakes_table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep a table of messages whose prediction differs from their users' verdict; read it with ``reported_mistakes``.

    Messages and reports are two streams that need not keep pace. The state holds one row for each
    msg_id: its scored message and its latest readable report, whichever have come. Both are maxima, so redeliveries,
    repeated reports and any order give the same. A settled mistake leaves the table.
    """
    feed = file_stream(spark, feed_path, spark.read.parquet(feed_path).schema, max_files_per_trigger)
    reports = file_stream(spark, reports_path, spark.read.parquet(reports_path).schema, max_files_per_trigger)
    messages = _scored(feed, model).select("msg_id", F.struct("received_at", "sender", "prediction").alias("message"))
    verdicts = reports.select("msg_id", "reported_at", "report_id", verdict_label("verdict").alias("label")).where(F.col("label").isNotNull())
    both = messages.unionByName(verdicts.select("msg_id", F.struct("reported_at", "report_id", "label").alias("report")), allowMissingColumns=True)
    known = both.groupBy("msg_id").agg(F.max("message").alias("message"), F.max("report").alias("report"))
    judged = known.select(
        "msg_id", "message.sender", "message.received_at", "message.prediction", F.col("report.label").cast("int").alias("label"), F.col("report.reported_at").alias("decided_at")
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = materialized(batch.where("prediction is not null and label is not null"), "judged")
        settled = changed.where("prediction = label").join(reported_mistakes(spark, mistakes_table), "msg_id", "left_semi")
        upserts.apply(changed.where("prediction <> label"), mistakes_table, ["msg_id"], batch_id, removed=settled)

    writer = judged.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(writer, available_now)


def reported_mistakes(spark: SparkSession, mistakes_table: str) -> DataFrame:
    """Spam that the filter let through and legitimate messages that it blocked, as far as users have said so."""
    return upserts.read(spark, mistakes_table, ["msg_id"], MISTAKE_SCHEMA)


# ---- naive Bayes kept current from a labelled stream ---------------------------------


def train_nb_stream(
    spark: SparkSession,
    corpus_path: str,
    model_table: str,
    checkpoint: str,
    num_features: int = 1000,
    smoothing: float = 1.0,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Maintain per-class row and bucket counts as streaming state; publish the model after each batch.

    Rows whose class does not parse to 0 or 1 are skipped, and a msg_id seen
    before counts once. The counts (at most ``2 * (num_features + 1)`` rows)
    are the aggregation state; after every batch the full model table is
    written as version ``batch_id`` of ``model_table``, so readers always see a
    complete model and a replayed batch rewrites nothing.
    """
    schema = spark.read.parquet(corpus_path).schema
    raw = file_stream(spark, corpus_path, schema, max_files_per_trigger)
    rows = raw.select("msg_id", F.col("x").alias("text"), label_int("y").alias("label")).where(F.col("label").isin(0, 1))
    first = rows.dropDuplicates(["msg_id"])
    hashed = features.with_hashes(first)
    per_row = F.concat(F.array(F.lit(naive_bayes.PRIOR_BUCKET)), buckets("hashes", num_features))
    counts = hashed.select("label", F.explode(per_row).alias("bucket")).groupBy("label", "bucket").agg(
        F.count(F.lit(1)).alias("count")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        if batch_id in keyed_table.committed_versions(spark, model_table):
            return
        counts_now = batch.persist()
        try:
            model = naive_bayes.model_from_counts(counts_now, num_features, smoothing)
            keyed_table.write_version(model, model_table, batch_id)
        finally:
            counts_now.unpersist()

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, available_now)


# ---- current label per message from a stream of reports --------------------------------


def resolve_report_verdicts_stream(
    spark: SparkSession,
    reports_path: str,
    label_table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep one current label per message as reports arrive, upserting ``label_table`` by msg_id.

    Readable reports are de-duplicated by
    report_id across batches; per message the state keeps the report count and
    the latest report (by reported_at, then report_id), so a late report with an
    older time never replaces the winner. Each batch writes the messages that it changed
    and no others (``sources.upserts``). Reports may arrive before their message does, so the
    table has all reported messages; ``known_labels`` reads those of known ones.
    """
    schema = spark.read.parquet(reports_path).schema
    reports = file_stream(spark, reports_path, schema, max_files_per_trigger)
    valid = (
        reports.select("report_id", "msg_id", "reported_at", verdict_label("verdict").alias("label"))
        .where(F.col("label").isNotNull())
        .dropDuplicates(["report_id"])
    )
    state = valid.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("reports"), F.max(F.struct("reported_at", "report_id", "label")).alias("winner")
    )
    current = state.select(
        "msg_id",
        F.col("winner.label").cast("int").alias("label"),
        F.col("reports").cast("bigint"),
        F.col("winner.reported_at").alias("decided_at"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        upserts.apply(batch, label_table, ["msg_id"], batch_id)

    writer = current.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert)
    return _run(writer, available_now)


def known_labels(spark: SparkSession, label_table: str, inbound: DataFrame) -> DataFrame:
    """The current labels of messages that ``inbound`` has by now."""
    schema = "msg_id bigint, label int, reports bigint, decided_at timestamp"
    return upserts.read(spark, label_table, ["msg_id"], schema).join(inbound.select("msg_id"), "msg_id", "left_semi")
