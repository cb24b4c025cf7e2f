"""Session construction and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "hamsift", conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume.

    Times are UTC, adaptive query execution is on so shuffles coalesce and skewed
    partitions split at run time, and Arrow carries data to the one vectorized
    Python helper (token hashing).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and intermediate tables.

    Taken from the session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``);
    a job never falls back to a machine-local folder.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
    if not directory:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location every executor can reach"
        )
    return directory.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/hamsift/{name}-{uuid.uuid4().hex[:12]}"


def setting(spark: SparkSession, name: str, default: int) -> int:
    """A whole-number setting of this library in the session, such as ``hamsift.fitPartitions``."""
    return int(spark.conf.get(name, str(default)))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, sized by the user for the data: the file count of written tables."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
