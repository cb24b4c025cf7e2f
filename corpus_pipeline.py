"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the stage
before it kept. ``run`` writes every stage's result to the cluster's shared folder
and reads it back for the next one, so a lost executor never repeats a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.llm import jobs, line_quality, near_copies, privacy, quality_model
from hamsift.llm.storage import stored


def keep_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules and consist mostly of content lines."""
    return docs.where(line_quality.line_report(F.col("text"), jobs.line_model(spark, data_dir))["kept"])


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the trained classifier takes for good ones."""
    return docs.where(quality_model.quality_score(F.col("text"), jobs.trained_quality_model(spark, data_dir)) >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return near_copies.without_near_copies(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data and terms that reveal it replaced by their kind."""
    # "clean" comes first: beside a new column "text", functions over arrays would read that one in place of the old
    clean = jobs.private_spans(docs).withColumn("clean", F.when(F.size("spans") > 0, privacy.redacted(F.col("text"), F.col("spans"))))
    new = {"text": F.coalesce("clean", F.col("row.text")), "n_chars": F.coalesce(F.length("clean").cast("bigint"), F.col("row.n_chars"))}
    return clean.select(*[new.get(name, F.col("row")[name]).alias(name) for name in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, cut and packed into sequences of at most 4096."""
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality rules", keep_content),
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``data_dir``; returns the packed pieces."""
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
