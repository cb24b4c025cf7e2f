"""Ingest jobs: export the public catalog as corpus CSV, stage and load the corpus.

``load_dataset`` is the whole ingest: stage the CSV as Parquet (replacing any
earlier copy), read it, rename ``x``/``y`` to ``text``/``label``, parse labels,
keep classes 0 and 1, split each class 80/20 and store the train and test sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hamsift.operators import corpus as corpus_ops
from hamsift.operators.split import stratified_split
from hamsift.session import scratch_path
from hamsift.sources import csv_corpus, keyed_table
from hamsift.sources.tables import catalog


def export_corpus_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Export sms_catalog as an ``x, y`` CSV and return that CSV as read back by the loader.

    Rows whose bytes are not valid UTF-8 are listed by idx under ``<output>/quarantine``.
    """
    output = output or scratch_path(spark, "catalog_export")
    csv_path, quarantine = f"{output}/csv", f"{output}/quarantine"
    csv_corpus.export_catalog(catalog(spark, data_dir), csv_path, quarantine)
    return csv_corpus.read_messages_csv(spark, csv_path).select("x", "y")


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows held back from the CSV export because their bytes are not valid UTF-8: ``idx``."""
    return catalog(spark, data_dir).where(~F.is_valid_utf8(F.col("sms").cast("string"))).select("idx")


def _split_and_store(messages: DataFrame, key: str, work_dir: str, test_fraction: float, seed: int) -> DataFrame:
    """Split by ``key`` and publish ``train`` and ``test`` under ``work_dir``; both read back, with ``split``."""
    split = stratified_split(messages, test_fraction, seed, key=key)
    stored = keyed_table.replace_table(split, f"{work_dir}/split")
    sides = [keyed_table.replace_table(stored.where(F.col("split") == side).drop("split"), f"{work_dir}/{side}").withColumn("split", F.lit(side)) for side in ("train", "test")]
    return sides[0].unionByName(sides[1])


def load_xy_corpus(spark: SparkSession, source: str | list[str], work_dir: str, test_fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Load a corpus CSV that has only ``x`` and ``y``: ``record_no, text, label, split``.

    Records are numbered from 1 in file order, and on through several files in
    order of their paths, so every row can be traced back. Each record is drawn for
    the test set by its number: copies of a text fall independently.
    """
    staged = csv_corpus.stage_dataset(spark, source, f"{work_dir}/staged", number=True)
    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    files = staged.groupBy("source_file").agg(F.count("*").alias("n")).select("source_file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    rows = staged.join(files, "source_file").withColumn("record_no", F.col("record_no") + F.col("earlier"))
    messages = corpus_ops.cast_label(corpus_ops.rename_columns(rows)).select("record_no", "text", "label")
    return _split_and_store(messages, "record_no", work_dir, test_fraction, seed)


def load_dataset(spark: SparkSession, source: str | list[str], work_dir: str, test_fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Stage, read, clean and split a corpus CSV; stores ``staged``, ``train`` and ``test`` under ``work_dir``.

    Returns ``msg_id, text, label, split``. A CSV without ``msg_id`` gets its record
    numbers as ids (see ``load_xy_corpus``).
    """
    if "msg_id" not in csv_corpus.read_messages_csv(spark, source).columns:
        return load_xy_corpus(spark, source, work_dir, test_fraction, seed).withColumnRenamed("record_no", "msg_id")
    staged = csv_corpus.stage_dataset(spark, source, f"{work_dir}/staged")
    messages = corpus_ops.cast_label(corpus_ops.rename_columns(staged)).withColumn("msg_id", F.col("msg_id").cast("bigint"))
    return _split_and_store(messages.select("msg_id", "text", "label"), "msg_id", work_dir, test_fraction, seed)
