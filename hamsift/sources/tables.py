"""Reading the project's raw Parquet tables.

Every job takes the folder holding the tables as an argument; nothing here
names a particular location. Intermediate tables go to the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hamsift.session import scratch_path

INBOUND = "sms_inbound"
LABELLED = "sms_labelled"
REPORTS = "sms_reports"
CATALOG = "sms_catalog"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table. Column pruning and filters reach the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """sms_labelled: msg_id, x (text as exported), y (class as written)."""
    return read_table(spark, data_dir, LABELLED)


def inbound(spark: SparkSession, data_dir: str) -> DataFrame:
    """sms_inbound: the at-least-once inbound feed."""
    return read_table(spark, data_dir, INBOUND)


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """sms_reports: user verdicts on inbound messages, at least once."""
    return read_table(spark, data_dir, REPORTS)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """sms_catalog: public catalog rows with the message as raw UTF-8 bytes."""
    return read_table(spark, data_dir, CATALOG)


def materialized(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once under the shared folder and return a scan of them.

    What follows reads the written rows, so plans stay short in loops and a lost
    executor costs a reread.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
