"""Token and label parsing goldens."""

import pytest
from pyspark.sql import functions as F

from hamsift.functions.text import label_int, tokens, verdict_label

TOKEN_CASES = [
    ("Hi, YOU!\n", ["hi,", "you!"]),
    ("A  b", ["a", "", "b"]),
    ("a\r\nb", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("  ", []),
    ("a\x0bb", ["a", "b"]),
    ("a\xa0b", ["a\xa0b"]),
    ("a\xa0 ", ["a\xa0"]),
    ("a\u2028 ", ["a\u2028"]),
    ("ΟΔΟΣ", ["οδος"]),
    ("İ", ["i̇"]),
    (None, [""]),
]


def test_tokens_match_goldens(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "i int, t string")
    got = {r.i: r.w for r in df.select("i", tokens("t").alias("w")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, TOKEN_CASES[i]


def test_tokens_agree_with_mllib_tokenizer(spark, sf01):
    from pyspark.ml.feature import Tokenizer

    raw = spark.read.parquet(f"{sf01}/sms_labelled.parquet").where(F.col("x").isNotNull())
    ours = raw.select("msg_id", tokens("x").alias("ours"))
    theirs = Tokenizer(inputCol="x", outputCol="theirs").transform(raw).select("msg_id", "theirs")
    diff = ours.join(theirs, "msg_id").where(F.col("ours") != F.col("theirs")).count()
    assert diff == 0


LABEL_CASES = [
    ("0", 0), ("1", 1), (" 1 ", 1), ("+1", 1), ("01", 1), ("1.0", 1), ("1.9", 1), ("1.", 1),
    ("0.5", 0), ("-0.5", 0), (".5", 0), (".", 0), ("2", 2), ("-0", 0), ("00", 0), (".0", 0),
    ("1e0", None), ("spam", None), ("true", None), ("", None), ("99999999999", None), (None, None),
    ("+", None), ("1\n", 1), ("1..0", None),
]


def test_label_parse(spark):
    df = spark.createDataFrame([(i, y) for i, (y, _) in enumerate(LABEL_CASES)], "i int, y string")
    got = {r.i: r.label for r in df.select("i", label_int("y").alias("label")).collect()}
    for i, (y, want) in enumerate(LABEL_CASES):
        assert got[i] == want, (y, got[i], want)


@pytest.mark.parametrize(
    "verdict,want",
    [("spam", 1), (" SPAM\n", 1), ("1", 1), ("ham", 0), ("Not Spam", 0), ("not spam ", 0), ("0", 0),
     ("junk", None), ("ok", None), (None, None), ("", None)],
)
def test_verdicts(spark, verdict, want):
    df = spark.createDataFrame([(verdict,)], "v string")
    assert df.select(verdict_label("v").alias("l")).first().l == want


def test_utc_calendar_ignores_session_zone(spark):
    import datetime as dt

    from hamsift.functions.time import utc_date, utc_hour_start

    # a made-up instant just after a UTC midnight, seen from a session east of UTC
    instant = dt.datetime(2026, 3, 1, 0, 30, tzinfo=dt.timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        r = spark.createDataFrame([(instant,)], "ts timestamp").select(
            utc_date("ts").alias("d"), F.unix_micros(utc_hour_start("ts")).alias("h")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert r.d == dt.date(2026, 3, 1)
    assert r.h == int(dt.datetime(2026, 3, 1, 0, 0, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
