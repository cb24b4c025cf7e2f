"""The whole spam-detection run, end to end.

Stage and load the corpus CSV, split each class 80/20 (seed 0), tune each model
family on the training rows by three-fold cross-validated weighted F1 over its
grid (unstratified, seeded folds), refit each winner on all training rows, score
the test rows, and report every winner's parameters with its test accuracy and
spam F1. No overall winner is named.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.operators import tuning
from hamsift.operators.features import spread, with_hashes
from hamsift.operators.split import hash_folds
from hamsift.plans.ingest_jobs import load_dataset
from hamsift.plans.model_jobs import PARAM_COLUMNS, PARAM_TYPES, family_param, evaluate_family, model_inputs
from hamsift.session import scratch_path
from hamsift.sources import keyed_table

REPORT_COLUMNS = ("family", *PARAM_COLUMNS, "accuracy", "f1_spam")


def spam_detection_run(
    spark: SparkSession,
    source: str | list[str],
    work_dir: str | None = None,
    families=tuning.FAMILIES,
    k: int = 3,
    seed: int = 0,
    test_fraction: float = 0.2,
) -> DataFrame:
    """Run the job on a corpus CSV and return one report row per family."""
    for family in families:
        tuning.grid_for(family)
    work_dir = work_dir or scratch_path(spark, "spam_detection_run")
    loaded = load_dataset(spark, source, work_dir, test_fraction, seed)
    rows = model_inputs(with_hashes(spread(loaded, "msg_id")))
    train_rows = hash_folds(rows.where(F.col("split") == "train"), k, seed).persist(StorageLevel.MEMORY_AND_DISK)
    test_rows = rows.where(F.col("split") == "test").persist(StorageLevel.MEMORY_AND_DISK)
    reports = []
    try:
        for family in families:
            report = evaluate_family(family, train_rows, test_rows, folds=tuple(range(k)))
            reports.append(
                report.select(
                    F.lit(family).alias("family"),
                    *[family_param(family, c).cast(t) for c, t in zip(PARAM_COLUMNS, PARAM_TYPES)],
                    "accuracy",
                    "f1_spam",
                )
            )
        out = reports[0]
        for r in reports[1:]:
            out = out.unionByName(r)
        keyed_table.write_version(out, f"{work_dir}/report")
    finally:
        train_rows.unpersist()
        test_rows.unpersist()
    return keyed_table.read(spark, f"{work_dir}/report")
