"""Text to hashed term counts.

Tokens come from built-in SQL string functions; each token is hashed once by the
vectorized Arrow helper and the bucket for any feature width is a ``pmod`` of
that hash. Term-count tables are per-row aggregates: rows of one message stay
in one partition, so the partial (map-side) aggregate already collapses them
and the shuffle carries one row per message and bucket.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.functions.hashing import buckets, token_hashes
from hamsift.functions.text import tokens
from hamsift.session import setting

GRID_WIDTHS = (1000, 2500, 5000, 7500, 10000)


def spread(df: DataFrame, unique_key: str | None = None) -> DataFrame:
    """Spread the rows of a table that scans as very few tasks.

    A table stored as one or two large row groups would be tokenized by as many
    tasks. Below ``hamsift.minScanTasks`` tasks (8 unless set) it is dealt over that
    many: by hash of ``unique_key`` (a column without repeated values), else
    round-robin, so no frequent value lands in one task. Larger scans are never
    shuffled for this. Results don't depend on it.
    """
    wanted = setting(df.sparkSession, "hamsift.minScanTasks", 8)
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted, unique_key) if unique_key else df.repartition(wanted)


def with_hashes(df: DataFrame, text: str = "text", out: str = "hashes") -> DataFrame:
    """Add the MurmurHash3 value of every token of ``text``, in token order."""
    return df.withColumn(out, token_hashes(tokens(text)))


def token_rows(df: DataFrame, key: str = "msg_id", text: str = "text") -> DataFrame:
    """One row per token: ``key, pos`` (0-based) and ``token``."""
    return df.select(key, F.posexplode(tokens(text)).alias("pos", "token")).withColumn("pos", F.col("pos").cast("int"))


def term_counts(hashed: DataFrame, num_features: int, keys=("msg_id",), hashes: str = "hashes") -> DataFrame:
    """Hashed term counts: ``keys..., bucket, tf`` for every bucket holding a token."""
    keys = list(keys)
    exploded = hashed.select(*keys, F.explode(buckets(hashes, num_features)).alias("bucket"))
    return exploded.groupBy(*keys, "bucket").agg(F.count(F.lit(1)).alias("tf"))


def grid_term_counts(hashed: DataFrame, widths=GRID_WIDTHS, keys=("msg_id",), hashes: str = "hashes") -> DataFrame:
    """Term counts at several widths in one pass: ``num_features, keys..., bucket, tf``."""
    keys = list(keys)
    per_token = hashed.select(*keys, F.explode(hashes).alias("h"))
    per_width = per_token.select(
        *keys,
        F.inline(F.array(*[F.struct(F.lit(w).alias("num_features"), F.pmod("h", F.lit(w)).alias("bucket")) for w in widths])),
    )
    return per_width.groupBy("num_features", *keys, "bucket").agg(F.count(F.lit(1)).alias("tf"))


def collision_stats(corpus: DataFrame, widths=GRID_WIDTHS, text: str = "text") -> DataFrame:
    """How many distinct tokens share buckets at each width.

    Distinct tokens are found with a partial aggregate per partition first, so a
    very common token (the empty one, 'the') costs one row per partition in the
    shuffle, not one per occurrence.
    """
    distinct = corpus.select(F.explode(tokens(text)).alias("token")).distinct()
    hashed = distinct.select("token", token_hashes(F.array("token"))[0].alias("h"))
    per_width = hashed.select(
        F.inline(F.array(*[F.struct(F.lit(w).alias("num_features"), F.pmod("h", F.lit(w)).alias("bucket")) for w in widths]))
    )
    by_bucket = per_width.groupBy("num_features", "bucket").agg(F.count(F.lit(1)).alias("tokens_in_bucket"))
    per_grid = by_bucket.groupBy("num_features").agg(
        F.sum("tokens_in_bucket").alias("distinct_tokens"),
        F.count(F.lit(1)).alias("used_buckets"),
        F.count_if(F.col("tokens_in_bucket") >= 2).alias("colliding_buckets"),
    )
    return per_grid.select(
        F.col("num_features").cast("int"),
        F.col("distinct_tokens").cast("bigint"),
        F.col("used_buckets").cast("bigint"),
        F.col("colliding_buckets").cast("bigint"),
    )


def hashed_vectors(df: DataFrame, num_features: int, tokens_col: str = "tokens", out: str = "features") -> DataFrame:
    """MLlib sparse count vectors for model training (same buckets as ``term_counts``)."""
    return HashingTF(inputCol=tokens_col, outputCol=out, numFeatures=num_features).transform(df)
