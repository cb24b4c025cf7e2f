"""Turning the filter's margins into probabilities that can be taken at their word.

Naive Bayes is far too sure of itself, but its margin (spam score less the other) does
order messages well. The rising curve that fits held-out labels best gives each margin
the share of spam that was really seen there.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMALS = 3


def margin(score_0: Column, score_1: Column) -> Column:
    return F.round(score_1 - score_0, DECIMALS)


def calibrated(messages: DataFrame, held_out: DataFrame) -> DataFrame:
    """``messages`` (with a column margin) and their ``prob_spam``, from ``held_out`` rows (margin, label).

    The curve never falls and has the least squared error over all held-out rows. Between their margins it is a straight
    line, beyond them it stays level. Without held-out rows it is null.
    """
    # one row for each margin, so the curve is fitted to no more rows than there are distinct margins
    seen = held_out.groupBy("margin").agg(F.avg(F.col("label").cast("double")).alias("share"), F.count("*").cast("double").alias("weight"))
    seen = seen.persist()
    try:
        if seen.isEmpty():
            return messages.withColumn("prob_spam", F.lit(None).cast("double"))
        model = IsotonicRegression(featuresCol="margin", labelCol="share", weightCol="weight", predictionCol="prob_spam").fit(seen)
        return model.transform(messages)
    finally:
        seen.unpersist()
