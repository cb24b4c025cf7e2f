"""Turning logged conversations into training texts.

Chat clients send the whole history with every turn, so logs hold a snapshot of a
conversation for each of its turns. Hashes of turn prefixes find the snapshots
that a longer conversation continues; only the longest remain and are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, copies) of conversations that no longer one begins with.

    ``turns`` has conv_id, turn, role and text. Of equal conversations the one with
    the smallest conv_id stays, and ``copies`` counts them. Repeated rows count
    once; turns of the same number follow by role and text hash. Nulls count as
    empty text, and as one conversation of their own in conv_id.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    hashed = turns.select("conv_id", "turn", said[0].alias("role"), F.xxhash64(*said).alias("one"), F.xxhash64(F.lit(1), *said).alias("two")).distinct()
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "one")
    placed = hashed.withColumns({"at": F.row_number().over(so_far), "next": F.lead("one").over(so_far)})
    rolling = [F.bit_xor(F.xxhash64("at", name)).over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias(f"{name}_prefix") for name in ("one", "two")]
    prefixes = placed.select("conv_id", "at", "next", *rolling)
    keys = ["one_prefix", "two_prefix"]
    whole = prefixes.where("next is null").groupBy(*keys).agg(F.min("conv_id").alias("conv_id"), F.max("at").cast("bigint").alias("n_turns"), F.count("*").alias("copies"))
    continued = prefixes.where("next is not null").select(*keys).distinct()
    return whole.join(continued, keys, "left_anti").select("conv_id", "n_turns", "copies")


def render(turns: DataFrame, kept: DataFrame) -> DataFrame:
    """The ``kept`` conversations with their turns as one text, each turn between start and end marks.

    Marks that a turn's own text holds are broken up, so no text can pose as a turn.
    """
    plain = F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("< |im_"))
    role = F.coalesce("role", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, F.coalesce("text", F.lit(""))).alias("hash"), F.concat(F.lit(START), role, F.lit("\n"), plain, F.lit(END + "\n")).alias("said"))
    wanted = turns.join(kept.select(F.col("conv_id").alias("id")), F.col("conv_id").eqNullSafe(F.col("id")), "left_semi")
    texts = wanted.groupBy("conv_id").agg(F.array_join(F.array_sort(F.collect_set(turn))["said"], "").alias("text"))
    return kept.alias("k").join(texts.alias("t"), F.col("k.conv_id").eqNullSafe(F.col("t.conv_id"))).select("k.*", "t.text")
