"""Corpus files that have only x and y, and models that lack a class."""

import numpy as np
from pyspark.sql import functions as F

from hamsift.operators import features, naive_bayes
from hamsift.operators.split import hash_folds
from hamsift.plans.ingest_jobs import load_dataset, load_xy_corpus
from hamsift.sources import csv_corpus


def _csv(spark, path, rows):
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, x string, y string")
    csv_corpus.write_messages_csv(frame.coalesce(1).sortWithinPartitions("i").select("x", "y"), path)
    return path


def test_records_without_ids_are_numbered_and_split_one_by_one(spark, scratch):
    # invented messages: repeated, missing and with line breaks
    texts = ["same text", None, "two\nlines", "win, \"now\""]
    rows = [(texts[i % 4], "x" if i % 50 == 0 else str(i % 2)) for i in range(400)]
    source = _csv(spark, f"{scratch}/csv", rows)
    got = load_xy_corpus(spark, source, f"{scratch}/one").orderBy("record_no").collect()
    want = [(i + 1, t, int(y)) for i, (t, y) in enumerate(rows) if y != "x"]
    assert [(r.record_no, r.text, r.label) for r in got] == want
    again = load_xy_corpus(spark, source, f"{scratch}/one").orderBy("record_no").collect()
    assert again == got
    for text in texts:
        assert {r.split for r in got if r.text == text} == {"train", "test"}
    loaded = load_dataset(spark, source, f"{scratch}/two")
    assert loaded.columns == ["msg_id", "text", "label", "split"]
    assert hash_folds(loaded, 3, 0).groupBy("fold").count().count() == 3


def test_a_class_without_rows_never_wins(spark):
    rows = spark.createDataFrame([(1, "see you soon", 0), (2, "call me", 0)], "msg_id bigint, text string, label int")
    hashed = features.with_hashes(rows)
    table = naive_bayes.train(hashed, 1000, 0.0)
    assert table.where(F.isnan("log_prior") | F.isnan("log_likelihood")).isEmpty()
    for model in (table, naive_bayes.fit_arrays(hashed, 1000, 0.0)):
        assert {r.prediction for r in naive_bayes.score(hashed, model, 1000).collect()} == {0.0}
    assert not np.isnan(naive_bayes.fit_arrays(hashed, 1000, 0.0).log_likelihood).any()
