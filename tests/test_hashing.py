"""Token hashing agrees with MLlib's HashingTF."""

import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from hamsift.functions.hashing import buckets, murmur3_strings, token_hashes
from hamsift.functions.text import tokens
from hamsift.operators import features

KNOWN = {"": 372, "a": 467, "ok": 645, "win": 398, "free": 73, "prize": 213, "für": 672, "urgent!!": 960}


def test_known_buckets():
    h = murmur3_strings(pa.array(list(KNOWN)))
    assert [int(x) % 1000 for x in h] == list(KNOWN.values())


def test_long_and_odd_tokens_match_hashing_tf(spark):
    # made-up tokens of every tail length, multi-byte text and one very long token
    words = ["x" * n for n in range(0, 40)] + ["日本語", "émoji😀", "ΟΔΟΣ".lower(), "z" * 5003, None]
    df = spark.createDataFrame([(i, [w if w is not None else ""]) for i, w in enumerate(words)], "i int, toks array<string>")
    ours = df.select("i", buckets(token_hashes("toks"), 997)[0].alias("b"))
    theirs = HashingTF(inputCol="toks", outputCol="v", numFeatures=997).transform(df)
    theirs = theirs.select("i", F.array_position(vector_to_array("v"), 1.0).cast("int").alias("pos"))
    got = {r.i: r.b for r in ours.collect()}
    for r in theirs.collect():
        assert got[r.i] == r.pos - 1


def test_term_counts_match_hashing_tf(spark, sf01):
    raw = spark.read.parquet(f"{sf01}/sms_labelled.parquet").withColumnRenamed("x", "text")
    hashed = features.with_hashes(raw)
    ours = features.term_counts(hashed, 1000)
    vec = HashingTF(inputCol="tokens", outputCol="v", numFeatures=1000).transform(raw.withColumn("tokens", tokens("text")))
    theirs = (
        vec.select("msg_id", F.posexplode(vector_to_array("v")).alias("bucket", "tf"))
        .where(F.col("tf") > 0)
        .select("msg_id", "bucket", F.col("tf").cast("long").alias("tf"))
    )
    assert ours.exceptAll(theirs).count() == 0
    assert theirs.exceptAll(ours).count() == 0
