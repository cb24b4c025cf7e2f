"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.session import scratch_path


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def light_batches(spark: SparkSession, rows: int = 500) -> None:
    """Let the session send ``rows`` rows at a time to Python, unless it sets a number itself.

    Spark's default of 10,000 suits narrow rows; as many whole texts fill an executor's memory.
    """
    if spark.conf.get(BATCH_ROWS, "10000") == "10000":
        spark.conf.set(BATCH_ROWS, str(rows))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and return a scan of it.

    Later steps then read the written rows, so a lost executor costs a reread
    instead of everything that led to them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df``, marked for broadcast if a count proves it small; larger ones are joined by shuffling.

    Meant for narrow rows of a stored table, as it is read twice.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def free_name(name: str, df: DataFrame) -> str:
    """``name``, led by as many underscores as it takes not to clash with a column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def hash_bits(rows: DataFrame, column: str, size: int) -> list[int]:
    """A table of ``size`` bits as 64-bit integers: bit ``h mod size`` is set for every hash h in ``column``.

    At most ``size / 64`` rows reach the driver, however many hashes there are.
    """
    place = F.pmod(F.col(column), F.lit(size))
    words = rows.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))).alias("bits"))
    table = [0] * (size // 64)
    for row in words.collect():
        table[row.word] = row.bits
    return table
