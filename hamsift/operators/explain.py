"""Why the filter calls a message spam: the words that spoke most for it.

A word's contribution is what its bucket adds to the spam score over the other
score, times its occurrences. All of it is worked out inside the message's own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.functions.arrays import let
from hamsift.functions.hashing import token_hashes
from hamsift.functions.text import tokens
from hamsift.operators import features, naive_bayes

#: Contributions are compared after rounding to this many decimals.
DECIMALS = 9


def counted(sorted_tokens: Column) -> Column:
    """Array of (token, weight, occurrences) from a sorted array of (token, weight), in one walk over it."""
    size = F.size(sorted_tokens)
    numbers = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))
    first = F.filter(numbers, lambda at: (at == 1) | (F.get(sorted_tokens, at - 2)["token"] != F.get(sorted_tokens, at - 1)["token"]))

    def run(starts: Column) -> Column:
        def one(start: Column, at: Column) -> Column:
            word = F.get(sorted_tokens, start - 1)
            times = F.coalesce(F.get(starts, at + 1), size + 1) - start
            return F.struct(word["token"].alias("token"), word["weight"].alias("weight"), times.cast("bigint").alias("occurrences"))

        return F.transform(starts, one)

    return let(first, run)


def top_contributions(words: Column, hashes: Column, model: naive_bayes.ModelArrays, n: int = 3) -> Column:
    """The ``n`` distinct words that speak most for spam: array of (rank, token, occurrences, contribution).

    Only words with a contribution above 0 count; ties go to the lower word by code point.
    Different words in one bucket stay apart.
    """
    weights = naive_bayes.double_array_literal([spam - ham for ham, spam in zip(*model.log_likelihood, strict=True)])
    weighed = F.zip_with(words, hashes, lambda word, h: F.struct(word.alias("token"), F.get(weights, F.pmod(h, F.lit(model.num_features))).alias("weight")))
    speaking = F.array_sort(F.filter(weighed, lambda word: word["weight"] > 0))

    def ranked(word: Column) -> Column:
        contribution = word["weight"] * word["occurrences"]
        return F.struct((-F.round(contribution, DECIMALS)).alias("order"), word["token"].alias("token"), word["occurrences"].alias("occurrences"), contribution.alias("contribution"))

    told = F.filter(F.transform(let(speaking, counted), ranked), lambda word: word["order"] < 0)
    best = F.slice(F.array_sort(told), 1, n)
    return F.transform(best, lambda word, at: F.struct((at + 1).alias("rank"), word["token"].alias("token"), word["occurrences"].alias("occurrences"), word["contribution"].alias("contribution")))


def explain_spam(feed: DataFrame, model: naive_bayes.ModelArrays, n: int = 3) -> DataFrame:
    """(msg_id, rank, token, occurrences, contribution) for every message of ``feed`` that the model calls spam.

    Messages are explained where they are read. Redeliveries repeat their rows, so a distinct over the few
    rows of each message counts them once.
    """
    split = features.spread(feed.select("msg_id", "body")).select("msg_id", tokens("body").alias("words"))
    hashed = split.withColumn("hashes", token_hashes("words"))
    score_0, score_1 = naive_bayes.score_columns("hashes", model)
    spam = hashed.where(naive_bayes.prediction(score_0, score_1) == 1.0)
    return spam.select("msg_id", F.inline(top_contributions(F.col("words"), F.col("hashes"), model, n))).distinct()
