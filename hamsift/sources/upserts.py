"""Keyed tables that small batches keep current, at a cost in proportion to the batch.

A table is a full copy plus the changes since. A batch writes its changed rows alone;
readers put the newest change of each key in place of the full copy's row. Once the
changes have grown to a share of the table, or are many, they are folded into a new
full copy. Both parts are versioned tables, so a reader never sees half a batch and a
batch that is applied again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from hamsift.session import shuffle_partitions
from hamsift.sources import keyed_table

#: Changes are folded in once they have this share of the full copy's rows, or come from this many batches.
FOLD_SHARE, FOLD_BATCHES = 0.25, 64
_VERSION, _REMOVED = "_version", "_removed"


def _parts(spark: SparkSession, path: str) -> tuple[int, list[int]]:
    """The batch up to which the full copy goes (-1 without one), and the later batches."""
    full = max(keyed_table.committed_versions(spark, f"{path}/full"), default=-1)
    return full, [version for version in keyed_table.committed_versions(spark, f"{path}/changes") if version > full]


def _changes(spark: SparkSession, path: str, versions: list[int], schema: StructType) -> DataFrame:
    """Rows of all changes, with whether they were removed and the batch that they come from."""
    rows, schema = None, StructType([*schema.fields, StructField(_REMOVED, BooleanType())])
    for version in versions:
        one = spark.read.schema(schema).parquet(keyed_table.committed_path(spark, f"{path}/changes", version)).withColumn(_VERSION, F.lit(version))
        rows = one if rows is None else rows.union(one)
    return rows


def read(spark: SparkSession, path: str, keys: list[str], schema: StructType | str) -> DataFrame:
    """The table's current rows; a table that no batch has reached is empty."""
    base = spark.createDataFrame([], schema)
    schema = base.schema
    full, later = _parts(spark, path)
    if full >= 0:
        base = spark.read.schema(schema).parquet(keyed_table.committed_path(spark, f"{path}/full", full))
    if not later:
        return base
    changes = _changes(spark, path, later, schema)
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*changes.columns), _VERSION).alias("row")).select("row.*")
    kept = base.join(newest.select(*keys), keys, "left_anti")
    return kept.unionByName(newest.where(~F.col(_REMOVED)).select(*schema.names))


def apply(changes: DataFrame, path: str, keys: list[str], batch: int, removed: DataFrame | None = None) -> None:
    """Insert or replace the rows of ``changes`` by ``keys``, and take out the keys in ``removed``.

    Keys are not null, and each stands in one row of either frame. ``batch`` rises from batch to batch;
    one that was applied before is left alone.
    """
    spark = changes.sparkSession
    full, later = _parts(spark, path)
    if batch <= full or batch in later:
        return
    rows = changes.withColumn(_REMOVED, F.lit(False))
    if removed is not None:
        rows = rows.unionByName(removed.select(*keys).withColumn(_REMOVED, F.lit(True)), allowMissingColumns=True)
    keyed_table.write_version(rows, f"{path}/changes", batch)

    later.append(batch)
    held = spark.read.parquet(keyed_table.committed_path(spark, f"{path}/full", full)).count() if full >= 0 else 0
    added = sum(spark.read.parquet(keyed_table.committed_path(spark, f"{path}/changes", version)).count() for version in later)
    if added > FOLD_SHARE * held or len(later) >= FOLD_BATCHES:
        rows = read(spark, path, keys, changes.schema).repartition(shuffle_partitions(spark), *keys).sortWithinPartitions(*keys)
        keyed_table.write_version(rows, f"{path}/full", batch)
