"""Joins on keys of which a few may hold a large share of all rows.

Keys with many rows are cut into parts, and what is joined to them is copied once for
each part, so no task receives all rows of one key. Few keys can have many rows, so
the table of these keys stays small, however large the data is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: No table of hot keys is longer than this.
MAX_HOT_KEYS = 10_000
#: Keys with fewer rows than this are never cut.
MIN_ROWS = 100_000


def hot_keys(counts: DataFrame, key: str, rows: str, total: int, min_rows: int = MIN_ROWS) -> DataFrame:
    """(key, parts) of the keys in ``counts`` (key, rows) that need more than one part; ``total`` is the sum of all rows."""
    limit = max(min_rows, total // MAX_HOT_KEYS)
    return counts.where(F.col(rows) > limit).select(key, F.ceil(F.col(rows) / limit).cast("int").alias("parts"))


def cut(rows: DataFrame, hot: DataFrame, key: str, by: str, part: str) -> DataFrame:
    """``rows`` with the ``part`` of their key that they belong to, drawn by a hash of ``by``."""
    return rows.join(F.broadcast(hot), key, "left").withColumn(part, F.pmod(F.xxhash64(by), F.coalesce("parts", F.lit(1))).cast("int")).drop("parts")


def copied(values: DataFrame, hot: DataFrame, key: str, part: str) -> DataFrame:
    """``values`` (one row for each key), once for each ``part`` of its key."""
    parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    return values.join(F.broadcast(hot), key, "left").withColumn(part, F.explode(parts)).drop("parts")
