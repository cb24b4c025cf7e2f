"""Logistic regression on hashed term counts.

``one_step_direction`` states the coefficients of a one-iteration fit in closed
form, as a per-bucket aggregate: starting from zero with standardized features
and the intercept at the log-odds of the class share, the first step moves along
the soft-thresholded, standardized gradient. Only its length comes from a line
search, so the direction is returned scaled to unit length. For bucket ``j`` with
sample standard deviation ``sd_j > 0``:

- ``g_j = mean((y - mean(y)) * x_j) / sd_j``
- ``e_j = sign(g_j) * max(|g_j| - regParam * elasticNetParam, 0)``
- ``v_j = e_j / sd_j`` (0 when ``sd_j = 0``), reported as ``v / ||v||``

The sums need only the non-zero counts, so the job is one explode and two small
aggregates regardless of the width.

``converged`` fits ridge-penalised logistic regression to convergence with
MLlib, whose objective with standardization is the mean log loss plus
``(regParam / 2) * sum((w_j * sd_j)^2)`` with an unpenalised intercept.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hamsift.functions.hashing import buckets
from hamsift.operators.features import hashed_vectors, spread
from hamsift.functions.text import tokens


def one_step_direction(
    hashed: DataFrame, num_features: int, reg_param: float, elastic_net_param: float, hashes: str = "hashes"
) -> DataFrame:
    """``bucket, coef_unit`` for every bucket in [0, num_features)."""
    spark = hashed.sparkSession
    totals = hashed.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("label").cast("double")).alias("y_mean")).first()
    n, y_mean = int(totals["n"]), float(totals["y_mean"] or 0.0)
    tf = (
        hashed.select("msg_id", F.col("label").cast("double").alias("y"), F.explode(buckets(hashes, num_features)).alias("bucket"))
        .groupBy("msg_id", "y", "bucket")
        .agg(F.count(F.lit(1)).cast("double").alias("x"))
    )
    sums = tf.groupBy("bucket").agg(
        F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("y") * F.col("x")).alias("sxy")
    )
    threshold = float(reg_param) * float(elastic_net_param)
    mean_x = F.col("sx") / F.lit(n)
    variance = (F.col("sxx") - F.lit(n) * mean_x * mean_x) / F.lit(max(n - 1, 1))
    sd = F.sqrt(F.greatest(variance, F.lit(0.0)))
    g = ((F.col("sxy") - F.lit(y_mean) * F.col("sx")) / F.lit(n)) / sd
    shrunk = F.signum(g) * F.greatest(F.abs(g) - F.lit(threshold), F.lit(0.0))
    per_bucket = (
        spark.range(int(num_features))
        .select(F.col("id").cast("int").alias("bucket"))
        .join(sums, "bucket", "left")
        .withColumn("sd", F.coalesce(sd, F.lit(0.0)))
        .withColumn("v", F.when(F.col("sd") > 0, shrunk / F.col("sd")).otherwise(F.lit(0.0)))
    )
    norm = F.sqrt(F.sum(F.col("v") * F.col("v")).over(Window.partitionBy()))
    return per_bucket.select(
        "bucket", F.when(norm > 0, F.col("v") / norm).otherwise(F.lit(0.0)).alias("coef_unit")
    )


def converged(corpus: DataFrame, num_features: int, reg_param: float = 0.01, max_iter: int = 1000, tol: float = 1e-12):
    """Ridge logistic regression fitted to convergence on hashed counts; returns the MLlib model."""
    rows = spread(corpus, "msg_id").withColumn("tokens", tokens("text"))
    data = hashed_vectors(rows, num_features).select(F.col("label").cast("double").alias("label"), "features")
    lr = LogisticRegression(
        maxIter=max_iter, regParam=reg_param, elasticNetParam=0.0, standardization=True, tol=tol, fitIntercept=True
    )
    return lr.fit(data)
