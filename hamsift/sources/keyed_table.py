"""Versioned Parquet tables: publish a new version, read the latest, merge by key.

A table is a folder of versions ``_versions/v<n>``, which a plain read of the folder
never mixes up: it fails, as Spark skips names with an underscore. Writing never touches an existing
folder: each write goes to a new version (mode ``errorifexists``), and it counts
only once Spark's job commit has written its ``_SUCCESS`` marker, so readers
never see partial output and nothing is ever deleted. A rerun publishes a newer
version, which replaces what readers see. A version that failed part-way is left
as it is and the retry writes a fresh attempt folder ``v<n>.<k>`` beside it.

``merge`` upserts by key with copy-on-write: the new version holds the previous
version's rows whose key is not in the update, plus the update's rows. Writes
that carry an explicit ``version`` (for example a stream's batch id) are skipped
when that version has already committed, which makes a replayed batch a no-op.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hamsift.session import shuffle_partitions


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (any Hadoop URI) is an existing folder."""
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def _versions(path: str) -> str:
    return f"{path.rstrip('/')}/_versions"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the plain Parquet table ``path`` and return a scan of it.

    The rows are written beside the table first. An earlier copy then moves aside,
    to ``<path>.replaced-<id>``, and is never deleted, so a failed write leaves it in
    place and a reader of ``path`` sees one copy.
    """
    spark, run, target = df.sparkSession, uuid.uuid4().hex[:12], path.rstrip("/")
    df.write.parquet(f"{target}.writing-{run}")
    fs, place, jvm = _fs(spark, target)
    moves = [(f"{target}.writing-{run}", target)]
    if fs.exists(place):
        moves.insert(0, (target, f"{target}.replaced-{run}"))
    for source, destination in moves:
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(destination)):
            raise OSError(f"could not move {source} to {destination}")
    return spark.read.parquet(target)


def _attempts(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """(version, folder name, committed) for every version folder under ``path``."""
    fs, hpath, jvm = _fs(spark, _versions(path))
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v"):
            number = name[1:].split(".")[0]
            if number.isdigit():
                committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                out.append((int(number), name, bool(committed)))
    return out


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Versions of the table whose write committed, ascending."""
    return sorted({v for v, _, ok in _attempts(spark, path) if ok})


def committed_path(spark: SparkSession, path: str, version: int) -> str:
    """The folder holding the committed write of ``version``."""
    names = sorted(name for v, name, ok in _attempts(spark, path) if ok and v == version)
    if not names:
        raise FileNotFoundError(f"no committed version {version} at {path}")
    return f"{_versions(path)}/{names[0]}"


def latest_path(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return committed_path(spark, path, versions[-1]) if versions else None


def write_version(df: DataFrame, path: str, version: int | None = None, save: Callable[[DataFrame, str], None] | None = None) -> int:
    """Publish ``df`` as a new version of the table at ``path``; returns the version.

    Without ``version`` the next number is used. With one that has already
    committed, nothing is written. ``save`` writes other formats than Parquet to a new folder.
    """
    spark = df.sparkSession
    attempts = _attempts(spark, path)
    if version is None:
        version = max((v for v, _, _ in attempts), default=-1) + 1
    elif any(v == version and ok for v, _, ok in attempts):
        return version
    tries = sum(1 for v, _, _ in attempts if v == version)
    name = f"v{version:09d}" if tries == 0 else f"v{version:09d}.{tries}"
    folder = f"{_versions(path)}/{name}"
    if save:
        save(df, folder)
    else:
        df.write.mode("errorifexists").parquet(folder)
    return version


def read(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The latest committed version, or None (an empty frame of ``schema`` if given) when nothing is written."""
    latest = latest_path(spark, path)
    if latest is None:
        return None if schema is None else spark.createDataFrame([], schema)
    return spark.read.parquet(latest)


def keyed_layout(df: DataFrame, key: str) -> DataFrame:
    """Files that each hold a hash range of ``key``, sorted by it (cheap lookups and merges)."""
    return df.repartition(shuffle_partitions(df.sparkSession), key).sortWithinPartitions(key)


def merge(spark: SparkSession, path: str, updates: DataFrame, key: str = "msg_id", version: int | None = None) -> int:
    """Upsert ``updates`` into the table by ``key``; returns the version written (or found).

    Updates must hold one row per key. With ``version`` given and already
    committed, nothing is written.
    """
    if version is not None and version in committed_versions(spark, path):
        return version
    current = read(spark, path)
    if current is None:
        merged = updates
    else:
        kept = current.join(updates.select(key), key, "left_anti")
        merged = kept.unionByName(updates.select(*current.columns))
    if version is None:
        version = max((v for v, _, _ in _attempts(spark, path)), default=-1) + 1
    return write_version(keyed_layout(merged, key), path, version)
