"""Numbering, running sums and jobs built on them, against plain Python on small made-up rows."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from hamsift.operators import inbound as inbound_ops, naive_bayes
from hamsift.operators.ordering import numbered, running_sums
from hamsift.plans import corpus_jobs


def test_places_and_sums_run_over_all_ranges(spark):
    draw = random.Random(1)
    rows = [(draw.choice("aaaab"), draw.choice([None, *range(90)]), draw.randint(0, 9)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(7)
    by_group = {}
    for r in numbered(df, "g", ["k"]).collect():
        by_group.setdefault(r.g, []).append((r.place, r.k, r.size))
    for group, found in by_group.items():
        want = sorted((k for g, k, _ in rows if g == group), key=lambda k: (k is not None, k))
        assert [k for _, k, _ in sorted(found, key=lambda f: f[0])] == want
        assert sorted(place for place, _, _ in found) == list(range(len(want))) and {size for _, _, size in found} == {len(want)}
    sums = sorted((r.total, r.k is not None, r.k or 0, r.v) for r in running_sums(df.where("v > 0"), ["k", "v"], {"total": "v"}).collect())
    ordered = sorted((k is not None, k or 0, v) for _, k, v in rows if v)
    assert [s[1:] for s in sums] == ordered and [s[0] for s in sums] == list(accumulate(v for *_, v in ordered))
    for group in "ab":
        own = sorted((r.total, r.v) for r in running_sums(df.where("v > 0"), ["v"], {"total": "v"}, group="g").where(F.col("g") == group).collect())
        assert own == list(zip(accumulate(sorted(v for g, _, v in rows if g == group and v)), sorted(v for g, _, v in rows if g == group and v), strict=True))
    assert numbered(df.limit(0), "g", ["k"]).collect() == [] and running_sums(df.limit(0), ["k"], {"total": "v"}).collect() == []


def test_threshold_curve_matches_plain_counts(spark, sf001):
    scored = [(round(r.score_1 - r.score_0, 3), r.label) for r in corpus_jobs.scored_holdout(spark, sf001).collect()]
    spam, ham = (sum(label == c for _, label in scored) for c in (1, 0))
    want = {}
    for threshold in {margin for margin, _ in scored}:
        caught, blocked = (sum(margin >= threshold and label == c for margin, label in scored) for c in (1, 0))
        want[threshold] = (caught, blocked, caught / (caught + blocked), caught / spam, blocked / ham)
    got = {r.threshold: tuple(r)[1:] for r in corpus_jobs.spam_threshold_curve(spark, sf001).collect()}
    assert got == want


def test_link_hosts_match_plain_counts(spark):
    # a model that calls every message spam
    model = naive_bayes.ModelArrays(10, (-1.0, 0.0), ((0.0,) * 10, (0.0,) * 10))
    bodies = [(1, "a", "go http://http://bad.invalid/x"), (2, "b", "HTTPS://Bad.Invalid. now"), (2, "b", "HTTPS://Bad.Invalid. now"), (3, "b", "http:// nothing"), (4, "a", None), (5, "a", "xhttp://ok.invalidhttp://bad.invalid")]
    feed = spark.createDataFrame(bodies, "msg_id bigint, sender string, body string").withColumn("received_at", F.timestamp_seconds("msg_id"))
    got = {r.host: (r.messages, r.predicted_spam, r.senders) for r in inbound_ops.link_hosts(feed, model).collect()}
    assert got == {"http": (1, 1, 1), "bad.invalid": (3, 3, 2), "ok.invalidhttp": (1, 1, 1)}
