"""Numbering and running sums over orders that are too long for one task.

Rows are cut into ranges of the order and worked on range by range; a small table
of range totals then tells what lies before each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsift.session import shuffle_partitions
from hamsift.sources.tables import materialized

#: ``monotonically_increasing_id`` keeps the number of a row's partition above this many bits.
_PARTITION_BITS = 33
_EARLIER = (Window.unboundedPreceding, -1)


def _written(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` in ranges of ``order``, stored once: ``_id`` rises with the order, ``_range`` numbers the ranges."""
    ranged = rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *order).sortWithinPartitions(*order)
    marked = ranged.withColumn("_id", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_id", _PARTITION_BITS))
    return materialized(marked, "ordered")


def numbered(rows: DataFrame, group: str, order: list[str], place: str = "place", size: str = "size") -> DataFrame:
    """``rows`` with their ``place`` in their group, from 0 without gaps, and the group's ``size``.

    ``group`` must not be null. One group may hold any share of the rows, as it is
    cut into ranges like all others. Rows that are equal in ``order`` share a range and
    get neighbouring places.
    """
    stored = _written(rows, [group, *order])
    ranges = stored.groupBy(group, "_range").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    same = Window.partitionBy(group)
    before = F.coalesce(F.sum("_n").over(same.orderBy("_range").rowsBetween(*_EARLIER)), F.lit(0))
    starts = ranges.select(group, "_range", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(same).alias(size))
    return stored.join(starts, [group, "_range"]).withColumn(place, F.col("_id") + F.col("_shift")).select(*rows.columns, place, size)


def running_sums(rows: DataFrame, order: list[str], sums: dict[str, str], group: str | None = None) -> DataFrame:
    """``rows`` with running sums along ``order``: ``sums`` maps new names to the columns that they add up.

    A sum includes its own row. With a ``group`` (not null), each group has sums of its own, whatever
    share of the rows it holds. Rows that are equal in ``order`` are added one after another.
    """
    groups = [group] if group else []
    stored = _written(rows, [*groups, *order])
    totals = stored.groupBy(*groups, "_range").agg(*[F.sum(column).alias(f"_{name}") for name, column in sums.items()])
    # one row for each range and group in it
    ahead = Window.partitionBy(*groups).orderBy("_range").rowsBetween(*_EARLIER)
    starts = totals.select(*groups, "_range", *[F.coalesce(F.sum(f"_{name}").over(ahead), F.lit(0)).alias(f"_{name}") for name in sums])
    inside = Window.partitionBy(*groups, "_range").orderBy("_id").rowsBetween(Window.unboundedPreceding, 0)
    summed = stored.withColumns({name: F.sum(column).over(inside) for name, column in sums.items()}).join(starts, [*groups, "_range"])
    return summed.select(*rows.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in sums])
