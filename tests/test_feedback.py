"""Jobs on users' feedback and spam campaigns, against plain Python on small rows made up for the tests."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hamsift.functions.text import tokens
from hamsift.operators import calibration, explain, features, naive_bayes, retraining, suspects, trust
from hamsift.plans import feedback_jobs, inbound_jobs
from hamsift.sources import keyed_table, upserts
from hamsift.streaming import jobs as streams

NOON = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def toy_model(spark):
    corpus = spark.createDataFrame([("win cash now", 1), ("free cash", 1), ("see you at noon", 0), ("are you home", 0)], "text string, label int")
    return naive_bayes.fit_arrays(features.with_hashes(corpus), 50, 1.0)


def plain_trust(reports, known, tolerance=0.001):
    latest = {}
    for report_id, msg, reporter, at, verdict in reports:
        label = {"spam": 1, "ham": 0}.get((verdict or "").strip().lower())
        if label is not None and msg in known:
            latest[msg, reporter] = max(latest.get((msg, reporter), (at, report_id, label)), (at, report_id, label))
    votes = {pair: label for pair, (_, _, label) in latest.items()}
    of_msg = defaultdict(list)
    for (msg, _), label in votes.items():
        of_msg[msg].append(label)
    p = {msg: sum(labels) / len(labels) for msg, labels in of_msg.items()}
    while True:
        right, n = Counter(), Counter()
        for (msg, reporter), label in votes.items():
            right[reporter] += p[msg] if label else 1 - p[msg]
            n[reporter] += 1
        r = {reporter: (4 + right[reporter]) / (5 + n[reporter]) for reporter in n}
        z = Counter()
        for (msg, reporter), label in votes.items():
            z[msg] += math.log(r[reporter] / (1 - r[reporter])) * (1 if label else -1)
        new = {msg: 1 / (1 + math.exp(-z[msg])) for msg in p}
        settled = all(abs(new[msg] - p[msg]) <= tolerance for msg in p)
        p = new
        if settled:
            return {msg: (len(of_msg[msg]), sum(of_msg[msg]), p[msg]) for msg in p}, {reporter: (n[reporter], r[reporter]) for reporter in n}


@pytest.mark.parametrize("min_hot_rows", [3, 100_000])
def test_trust_equals_a_plain_loop(spark, min_hot_rows):
    draw = random.Random(5)
    rows = [(i, draw.randint(0, 25), 7 if i % 3 == 0 else draw.randint(0, 12), draw.randint(0, 9), draw.choice(["spam", " Spam\n", "ham", "HAM", "ok", None])) for i in range(300)]
    rows += rows[:20]
    reports = spark.createDataFrame(rows, "report_id bigint, msg_id bigint, reporter_id bigint, reported_at int, verdict string")
    inbound = spark.createDataFrame([(i,) for i in [*range(20), *range(5)]], "msg_id bigint")
    messages, reporters = trust.trust_weighted(reports, inbound, min_hot_rows=min_hot_rows)
    want, want_reporters = plain_trust(rows, set(range(20)))
    got = {r.msg_id: r for r in messages.collect()}
    assert set(got) == set(want)
    for msg, (votes, spam_votes, p) in want.items():
        assert (got[msg].votes, got[msg].spam_votes) == (votes, spam_votes)
        assert got[msg].prob_spam == pytest.approx(p, abs=1e-9)
        assert got[msg].label == (None if abs(p - 0.5) <= 0.01 else int(p > 0.5))
    assert {r.reporter_id: (r.votes, pytest.approx(r.reliability)) for r in reporters.collect()} == want_reporters


def test_trust_of_no_reports_and_of_beliefs_that_do_not_settle(spark):
    reports = spark.createDataFrame([(1, 1, 1, 0, "spam"), (2, 1, 2, 0, "ham"), (3, 1, 3, 0, "ham")], "report_id bigint, msg_id bigint, reporter_id bigint, reported_at int, verdict string")
    inbound = spark.createDataFrame([(1,)], "msg_id bigint")
    assert trust.trust_weighted(reports.limit(0), inbound)[0].collect() == []
    with pytest.raises(RuntimeError, match="rounds"):
        trust.trust_weighted(reports, inbound, max_rounds=1)


def test_trust_sends_no_beliefs_or_reporters_through_the_driver(spark, monkeypatch, capsys):
    plans, store = {}, trust.materialized

    def explained(rows, name):
        capsys.readouterr()
        rows.explain()
        plans.setdefault(name, []).append(capsys.readouterr().out)
        return store(rows, name)

    monkeypatch.setattr(trust, "materialized", explained)
    reports = spark.createDataFrame([(i, i % 7, i % 4, 0, "spam" if i % 3 else "ham") for i in range(40)], "report_id bigint, msg_id bigint, reporter_id bigint, reported_at int, verdict string")
    trust.trust_weighted(reports, spark.range(7).withColumnRenamed("id", "msg_id"))
    turns = [*plans["links"], *plans["reporters"], *plans["beliefs"][1:]]
    assert len(turns) > 2
    for plan in turns:
        # the only tables sent to every task are the short ones of hot keys, which are joined from the left
        assert "SortMergeJoin" in plan and not re.search(r"BroadcastHashJoin .*Inner", plan)


def plain_runs(messages):
    """Runs of (msg_id, sender, received_at): a gap of an hour starts a new one."""
    runs = []
    for sender, at in sorted((sender, at) for _, sender, at in set(messages)):
        if runs and runs[-1][0] == sender and at - runs[-1][2] < dt.timedelta(hours=1):
            runs[-1][2:] = [at, runs[-1][3] + 1]
        else:
            runs.append([sender, at, at, 1])
    return sorted(map(tuple, runs))


@pytest.mark.parametrize("seed, files", [(1, 6), (2, 3)])
def test_runs_are_the_same_for_any_order_batches_and_restart(spark, scratch, toy_model, seed, files):
    draw = random.Random(0)
    times = [NOON + dt.timedelta(minutes=20 * draw.randint(0, 200), microseconds=draw.randint(0, 3)) for _ in range(150)]
    spam = [(i, draw.choice("AAB"), at) for i, at in enumerate(times)]
    spam += [(900, "edge", NOON), (901, "edge", NOON + dt.timedelta(hours=1)), (902, "edge", NOON + dt.timedelta(hours=2, microseconds=-1))]
    rows = [(msg, sender, at, "free cash") for msg, sender, at in spam] + [(1000 + i, "A", at, "see you at home") for i, at in enumerate(times)]
    rows += rows[:30]
    random.Random(seed).shuffle(rows)
    schema = "msg_id bigint, sender string, received_at timestamp, body string"
    feed, table, checkpoint = f"{scratch}/feed", f"{scratch}/runs", f"{scratch}/checkpoint"
    for at in range(files):
        spark.createDataFrame(rows[at::files], schema).coalesce(1).write.mode("append").parquet(feed)
        if at in (files // 2, files - 1):
            streams.spam_bursts_stream(spark, feed, toy_model, table, checkpoint, max_files_per_trigger=1)
    streams.spam_bursts_stream(spark, feed, toy_model, table, checkpoint)
    got = [(r.sender, r.started_at, r.ended_at, r.messages) for r in streams.spam_runs(spark, table).collect()]
    want = [(s, a.replace(tzinfo=None), b.replace(tzinfo=None), n) for s, a, b, n in plain_runs(spam)]
    assert sorted(got) == want


@pytest.mark.parametrize("reports_first", [True, False])
def test_mistakes_follow_the_latest_verdicts_at_any_pace(spark, scratch, toy_model, reports_first):
    draw = random.Random(8)
    messages = [(i, "A", NOON + dt.timedelta(minutes=i), draw.choice(["free cash", "see you at home"])) for i in range(40)]
    reports = [(i, draw.randint(0, 45), i, NOON + dt.timedelta(hours=draw.randint(0, 20)), draw.choice(["spam", "ham", "what"])) for i in range(150)]
    feed, claims, table, checkpoint = (f"{scratch}/{name}" for name in ("feed", "reports", "mistakes", "checkpoint"))

    def send(at):
        if at < 2:
            spark.createDataFrame((messages + messages[:9])[at::2], "msg_id bigint, sender string, received_at timestamp, body string").coalesce(1).write.mode("append").parquet(feed)

    def report(at):
        spark.createDataFrame((reports + reports[:9])[at::4], "report_id bigint, msg_id bigint, reporter_id bigint, reported_at timestamp, verdict string").coalesce(1).write.mode("append").parquet(claims)

    report(0), send(0)
    for at in (1, 2, 3):
        (report if reports_first else send)(at)
        streams.reported_mistakes_stream(spark, feed, claims, toy_model, table, checkpoint, max_files_per_trigger=1)
        (send if reports_first else report)(at)
    streams.reported_mistakes_stream(spark, feed, claims, toy_model, table, checkpoint)
    latest = {}
    for report_id, msg, _, at, verdict in reports:
        if verdict != "what":
            latest[msg] = max(latest.get(msg, (at, report_id, verdict)), (at, report_id, verdict))
    predicted = {msg: float(body == "free cash") for msg, _, _, body in messages}
    want = {(msg, predicted[msg], int(verdict == "spam"), at.replace(tzinfo=None)) for msg, (at, _, verdict) in latest.items() if msg in predicted and predicted[msg] != (verdict == "spam")}
    assert {(r.msg_id, r.prediction, r.label, r.decided_at) for r in streams.reported_mistakes(spark, table).collect()} == want


def test_upserts_replace_remove_fold_and_ignore_replays(spark, scratch):
    table, schema, want = f"{scratch}/table", "k bigint, v string", {}
    draw = random.Random(3)
    for batch in range(8):
        changes = {draw.randint(0, 99): f"{batch}" for _ in range(90 if batch == 0 else 3)}
        gone = {k for k in draw.sample(range(100), 2) if k not in changes}
        for _ in range(2):
            upserts.apply(spark.createDataFrame(list(changes.items()), schema), table, ["k"], batch, removed=spark.createDataFrame([(k,) for k in gone], "k bigint"))
        want = {k: v for k, v in {**want, **changes}.items() if k not in gone}
        assert {r.k: r.v for r in upserts.read(spark, table, ["k"], schema).collect()} == want
    full = keyed_table.committed_versions(spark, f"{table}/full")
    assert full and len(full) < 8


def test_only_a_better_challenger_replaces_the_model(spark, scratch, sf001):
    table = f"{scratch}/model"
    first = {r.model: r for r in feedback_jobs.retrain_with_verdicts(spark, sf001, table).collect()}
    assert set(first) == {"current", "retrained"} and sum(r.is_best for r in first.values()) == 1
    assert first["retrained"].training_rows > first["current"].training_rows
    best = next(r for r in first.values() if r.is_best)
    model, rows = retraining.kept_model(spark, table)
    assert rows == best.training_rows
    again = {r.model: r for r in feedback_jobs.retrain_with_verdicts(spark, sf001, table).collect()}
    assert (again["current"].training_rows, again["current"].weighted_f1) == (rows, best.weighted_f1)
    scored = feedback_jobs.score_with_kept_model(spark, sf001, table)
    want = inbound_jobs.scored_inbound(spark, sf001, model=model)
    assert scored.exceptAll(want).isEmpty() and scored.count() == want.count()


def test_retraining_without_test_rows_keeps_the_current_model(spark, scratch, sf001):
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    rows = {r.model: r for r in feedback_jobs.retrain_with_verdicts(spark, sf001, f"{scratch}/model", cutoff=late).collect()}
    assert rows["current"].is_best and not rows["retrained"].is_best
    assert all((r.test_rows, r.accuracy, r.f1_spam, r.weighted_f1) == (0, None, None, None) for r in rows.values())


def test_explanations_match_brute_force(spark):
    corpus = spark.createDataFrame([("win win cash now", 1), ("free  cash b a", 1), ("see you", 0)], "text string, label int")
    # three buckets, so different words collide
    model = naive_bayes.fit_arrays(features.with_hashes(corpus), 3, 1.0)
    texts = ["cash cash win", " free  b a", "see you", None, "", "   ", "b a b a c d e f g", "Cash " * 2000, "win"]
    feed = spark.createDataFrame([(i, text) for i, text in enumerate(texts)] * 2, "msg_id bigint, body string")
    got = defaultdict(list)
    for r in explain.explain_spam(feed, model).orderBy("msg_id", "rank").collect():
        got[r.msg_id].append((r.rank, r.token, r.occurrences, round(r.contribution, 9)))
    hashed = features.with_hashes(feed.distinct(), text="body").withColumn("words", tokens("body"))
    want = {}
    for r in hashed.collect():
        scores = [model.log_prior[c] + sum(model.log_likelihood[c][h % 3] for h in r.hashes) for c in (0, 1)]
        if scores[1] > scores[0]:
            bucket = dict(zip(r.words, r.hashes, strict=True))
            told = [(-round(n * (model.log_likelihood[1][bucket[w] % 3] - model.log_likelihood[0][bucket[w] % 3]), 9), w, n) for w, n in Counter(r.words).items()]
            best = [(rank, w, n, -c) for rank, (c, w, n) in enumerate(sorted(t for t in told if t[0] < 0)[:3], 1)]
            if best:
                want[r.msg_id] = best
    assert got == want and len(want) > 3


def test_feedback_jobs_on_given_tables(spark, sf001):
    messages = feedback_jobs.trust_weighted_verdicts(spark, sf001)
    assert messages.count() == inbound_jobs.resolve_report_verdicts(spark, sf001).count()
    told = feedback_jobs.explain_spam_predictions(spark, sf001)
    spam = inbound_jobs.scored_inbound(spark, sf001).where(F.col("prediction") == 1.0)
    assert told.join(spam, "msg_id", "left_anti").isEmpty() and told.where("rank = 1").count() > 0.9 * spam.count()


def test_copies_are_found_for_hot_texts_too(spark):
    rows = [(i, "same" if i % 2 else f"t{i % 6}", i % 5 == 0) for i in range(60)] + [(100, None, True), (101, "", False)]
    corpus = spark.createDataFrame([(i, text, int(spam)) for i, text, spam in rows], "msg_id bigint, text string, label int")
    found = {r.msg_id: (r.fold, r.copies, r.copies_other_label) for r in suspects.with_copies(corpus, min_hot_rows=4).collect()}
    for i, text, spam in rows:
        copies = [(j, other) for j, t, other in rows if (t or "") == (text or "")]
        assert found[i] == (min(j for j, _ in copies) % 3, len(copies) - 1, sum(other != spam for _, other in copies))


def plain_curve(held_out):
    """Pools neighbouring margins until their shares rise."""
    blocks = []
    for margin in sorted({m for m, _ in held_out}):
        labels = [label for m, label in held_out if m == margin]
        blocks.append([[margin], sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] >= blocks[-1][1] / blocks[-1][2]:
            last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + last[0], blocks[-1][1] + last[1], blocks[-1][2] + last[2]]
    return [(margin, total / n) for margins, total, n in blocks for margin in margins]


def test_calibration_is_the_best_rising_curve(spark):
    draw = random.Random(6)
    cases = [[(-2.0, 0), (1.0, 1), (3.0, 0), (4.0, 1)], [(round(draw.gauss(0, 3), 1), int(draw.random() < 0.4)) for _ in range(300)]]
    at = [-9.0, -2.0, 0.55, 3.0, 3.5, 4.0, 99.0]
    for rows in cases:
        held_out = spark.createDataFrame(rows, "margin double, label int")
        messages = spark.createDataFrame([(m,) for m in at], "margin double")
        got = {r.margin: r.prob_spam for r in calibration.calibrated(messages, held_out).collect()}
        xs, ys = zip(*plain_curve(rows), strict=True)
        assert got == {m: pytest.approx(float(np.interp(m, xs, ys))) for m in at}
    assert got[3.5] is not None and calibration.calibrated(messages, held_out.limit(0)).where("prob_spam is not null").isEmpty()
