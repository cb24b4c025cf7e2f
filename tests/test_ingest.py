"""CSV dialect, staging, export and split properties."""

import os

import pytest
from pyspark.sql import functions as F

from hamsift.operators.split import hash_folds, random_split, stratified_split
from hamsift.plans import ingest_jobs
from hamsift.sources import csv_corpus, keyed_table


def test_csv_dialect_goldens(spark, scratch):
    # made-up records covering quotes, commas, line breaks, backslashes, empty and ragged fields
    text = (
        'x,y\n'
        'plain,0\n'
        '"a, b",0\n'
        '"say ""hi""",1\n'
        '"l1\nl2\n",1\n'
        '"cr\r\nlf",0\n'
        'back\\slash,0\n'
        ',0\n'
        '"",1\n'
        'short\n'
        'long,1,extra\n'
    )
    path = os.path.join(scratch, "dialect.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    rows = [tuple(r) for r in csv_corpus.read_messages_csv(spark, path).collect()]
    assert rows == [
        ("plain", "0"), ("a, b", "0"), ('say "hi"', "1"), ("l1\nl2\n", "1"), ("cr\r\nlf", "0"),
        ("back\\slash", "0"), (None, "0"), (None, "1"), ("short", None), ("long", "1"),
    ]


def test_stage_replaces_and_keeps_source(spark, scratch, sf001):
    src = os.path.join(scratch, "csv")
    labelled = spark.read.parquet(f"{sf001}/sms_labelled.parquet").select("x", "y")
    csv_corpus.write_messages_csv(labelled, src)
    dest = os.path.join(scratch, "staged")
    first = csv_corpus.stage_dataset(spark, src, dest).count()
    again = csv_corpus.stage_dataset(spark, src, dest).count()
    assert first == again == labelled.count()
    assert os.path.isdir(src)
    want = labelled.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in ("x", "y")])
    got = spark.read.parquet(dest)
    assert got.columns == ["x", "y"]
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_export_round_trip_and_quarantine(spark, scratch, sf001):
    out = os.path.join(scratch, "export")
    back = ingest_jobs.export_corpus_csv(spark, sf001, out)
    cat = spark.read.parquet(f"{sf001}/sms_catalog.parquet")
    quarantined = spark.read.parquet(f"{out}/quarantine")
    valid = cat.join(quarantined, "idx", "left_anti")
    want = valid.select(
        F.when(F.length("sms") == 0, None).otherwise(F.col("sms").cast("string")).alias("x"),
        F.col("label").cast("string").alias("y"),
    )
    assert back.count() + quarantined.count() == cat.count()
    assert want.exceptAll(back).count() == 0 and back.exceptAll(want).count() == 0


def test_hash_split_ignores_partitioning(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/sms_labelled.parquet").select("msg_id", F.lit(1).alias("label"))
    one = {r.msg_id: r.split for r in stratified_split(rows.coalesce(1)).collect()}
    many = {r.msg_id: r.split for r in stratified_split(rows.repartition(7)).collect()}
    assert one == many
    parts = random_split(rows, (0.8, 0.2), 0).groupBy("part").count().collect()
    assert {r.part for r in parts} <= {0, 1} and sum(r["count"] for r in parts) == rows.count()


def test_split_shares_within_tolerance(spark, sf01):
    from hamsift.plans import corpus_jobs

    split = corpus_jobs.stratified_split(spark, sf01)
    for r in split.groupBy("label").agg(F.avg((F.col("split") == "test").cast("double")).alias("share"), F.count("*").alias("n")).collect():
        assert abs(r.share - 0.2) <= 5 * (0.16 / r.n) ** 0.5


def test_folds_cover_every_row_once(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/sms_labelled.parquet").select("msg_id")
    folds = hash_folds(rows, 3, 0)
    assert folds.where(~F.col("fold").isin(0, 1, 2)).count() == 0
    assert folds.count() == rows.count()
    with pytest.raises(ValueError):
        hash_folds(rows, 1)
