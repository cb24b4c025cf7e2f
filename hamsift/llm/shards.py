"""Shuffling a corpus that no memory holds into training shards.

The first pass scatters records over buckets that fit into memory, by seeded
hashes. The second pass shuffles each bucket (Fisher-Yates) and writes it. A
shard is its buckets in order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsift.llm.storage import free_name
from hamsift.session import scratch_path

BUCKET_BYTES = 24_000_000


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard (int, from 0) whose hash with ``key`` is highest.

    With one shard more, a record stays where it is or moves to the new shard. A
    null key counts as one value of its own.
    """
    draws = F.array(*[F.xxhash64(F.lit(seed), F.lit(shard), key) for shard in range(shards)])
    return (F.array_position(draws, F.array_max(draws)) - 1).cast("int")


def shuffle_into_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 16, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` as shuffled shards under the shared folder and return a scan of them.

    The columns of ``docs`` are followed by shard, bucket and slot: the record's
    place in its shard, from 0 without gaps. (Their names get a leading underscore
    where ``docs`` has such a column.) Shards follow from ``key`` alone; buckets
    follow from all columns, so only equal records must share one. A rerun with
    the same seed gives the same order, but for equal records.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(1, -(-size // (shards * bucket_bytes)))
    shard, bucket, slot, rank = (free_name(name, docs) for name in ("shard", "bucket", "slot", "rank"))
    row_hash = F.xxhash64(F.lit(seed), *[F.col(name) for name, kind in docs.dtypes if not kind.startswith("map")])
    dealt = docs.withColumns({shard: shard_of(F.col(key), shards, seed), rank: row_hash}).withColumn(bucket, F.pmod(rank, F.lit(buckets)).cast("int"))

    def shuffle(place: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # rows arrive in any order; a retried task must shuffle from the same start
        rows = rows.sort_values(rank, ignore_index=True)
        order = np.arange(len(rows))
        np.random.default_rng([seed, *map(int, place)]).shuffle(order)
        return rows.iloc[order].assign(**{slot: np.arange(len(rows), dtype="int64")}).drop(columns=rank)

    schema = dealt.drop(rank).schema.add(slot, "long")
    shuffled = dealt.groupBy(shard, bucket).applyInPandas(shuffle, schema)
    path = scratch_path(docs.sparkSession, "shards")
    shuffled.sortWithinPartitions(shard, bucket, slot).write.partitionBy(shard).parquet(path)

    written = docs.sparkSession.read.schema(schema).parquet(path)
    earlier = Window.partitionBy(shard).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy(shard, bucket).agg(F.count("*").alias("_n")).select(shard, bucket, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    if shards * buckets <= 1_000_000:
        starts = F.broadcast(starts)
    placed = written.join(starts, [shard, bucket]).withColumn(slot, F.col(slot) + F.col("_start"))
    return placed.select(*docs.columns, shard, bucket, slot)
