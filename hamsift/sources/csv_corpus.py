"""The corpus CSV dialect: reading, staging into Parquet, and exporting.

Dialect: a header row names the columns; fields may be quoted; quoted fields may
span lines and keep commas, line feeds and carriage returns; a doubled quote
inside quotes is one quote; backslash is literal. No types are inferred. Empty
and quoted-empty fields read as null; a short record is padded with nulls and
fields beyond the header are dropped.

A multi-line CSV file cannot be split, so each file is read by one task. Staging
therefore lands the rows once as Parquet, which every later job reads in
parallel with column pruning; a large corpus should arrive as many CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.sources import keyed_table
from hamsift.sources.tables import materialized

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "mode": "PERMISSIVE",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_messages_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Scan corpus CSV file(s) or folder(s) into string columns named by the header."""
    return spark.read.options(**READ_OPTIONS).csv(paths)


def write_messages_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a headed CSV data set in the corpus dialect (every value quoted, white space kept)."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` of ``read_messages_csv`` with ``source_file`` and ``record_no``, a record's place in its file from 1.

    One task reads a multi-line file from start to end, so its rows get rising ids without gaps. The rows are
    stored with these ids; a file's smallest one, from one row for each file, then gives the places. No text is
    sorted or moved between tasks.
    """
    marked = materialized(rows.withColumns({"source_file": F.col("_metadata.file_path"), "record_no": F.monotonically_increasing_id()}), "numbered-records")
    firsts = marked.groupBy("source_file").agg(F.min("record_no").alias("first"))
    return marked.join(F.broadcast(firsts), "source_file").select(*rows.columns, "source_file", (F.col("record_no") - F.col("first") + 1).alias("record_no"))


def stage_dataset(spark: SparkSession, source: str | list[str], destination: str, number: bool = False) -> DataFrame:
    """Land a corpus CSV (any Hadoop URI) at ``destination`` as a plain Parquet table and return it.

    A rerun replaces the earlier copy, which moves aside. The source is never
    deleted, and any read or write failure propagates. With ``number``, the table
    also has ``source_file`` and ``record_no``.
    """
    rows = read_messages_csv(spark, source)
    return keyed_table.replace_table(numbered(rows) if number else rows, destination)


def valid_catalog(catalog: DataFrame) -> DataFrame:
    """idx, x (text) and label of the catalog rows whose bytes are valid UTF-8."""
    as_text = F.col("sms").cast("string")
    return catalog.where(F.is_valid_utf8(as_text)).select("idx", as_text.alias("x"), "label")


def export_catalog(catalog: DataFrame, csv_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
    """Decode catalog bytes as UTF-8 and write ``x, y`` CSV; rows with invalid bytes go to quarantine.

    Text is exported unchanged (no trimming, case folding or normalisation); the
    label is written as '0' or '1'. The quarantine lists the ``idx`` of rows whose
    bytes are not valid UTF-8.
    """
    as_text = F.col("sms").cast("string")
    flagged = catalog.select("idx", "sms", "label", F.is_valid_utf8(as_text).alias("valid"))
    valid = flagged.where(F.col("valid")).select(as_text.alias("x"), F.col("label").cast("string").alias("y"))
    write_messages_csv(valid, csv_path, mode)
    flagged.where(~F.col("valid")).select("idx").write.mode(mode).parquet(quarantine_path)
