"""Infilling texts: cuts against a plain split, and exact round trips."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hamsift.llm import infilling

ENDS = {"line": "\n", "word": " \t\n", "sentence": ".!?\n"}
TEXTS = ["", "\n", "a", "a\n", "\n\na b. c", "é 😀.\r\nx\ty! 漢字?\n ", "<P>", "a <S> b", "<", "S>\n<M", "x" * 5000 + "\n" + "y z" * 900, None]


@pytest.mark.parametrize("unit", list(ENDS))
def test_boundaries_match_a_plain_split(unit):
    marks = re.escape(ENDS[unit])
    for text in TEXTS:
        units = re.findall(f"[^{marks}]*[{marks}]|[^{marks}]+", text or "")
        found = infilling.Boundaries(text or "", unit)
        assert found.count == len(units)
        lengths = np.cumsum([0, *map(len, units)]).tolist()
        for n in range(0, len(units) + 1, max(1, len(units) // 40)):
            assert found.after_unit(n) == lengths[n]


def test_ranks_count_classes():
    classes = np.random.default_rng(0).integers(0, 4, 1000).astype(np.uint8)
    matrix = infilling.WaveletMatrix(classes)
    for end in (0, 1, 63, 64, 65, 500, 1000):
        assert [matrix.rank(kind, end) for kind in range(4)] == [int((classes[:end] == kind).sum()) for kind in range(4)]


def test_texts_come_back_from_their_form_alone(spark):
    draw = random.Random(1)
    rows = [(text, draw.randint(0, 2**32), draw.randint(0, 2**32), draw.randint(0, 99)) for text in TEXTS for _ in range(6)]
    docs = spark.createDataFrame(rows, "text string, one bigint, other bigint, how bigint").withColumn("text", F.coalesce("text", F.lit("")))
    cut = docs.select("text", "how", infilling.cuts(F.col("text"), F.col("one"), F.col("other"), "word").alias("cut"), infilling.form_of(F.col("text"), F.lit(0), F.col("how")).alias("form"))
    out = cut.select("*", infilling.rearranged(F.col("text"), F.col("form"), F.col("cut")).alias("output")).select("*", infilling.restored(F.col("output"), F.col("form")).alias("back")).collect()
    assert {r.form for r in out} == {"plain", "psm", "spm"}
    for r in out:
        assert r.back == r.text
        assert (r.form == "plain") == (not r.text or any(mark in r.text for mark in ("<P>", "<S>", "<M>")))
        a, b = r.cut.first, r.cut.second
        prefix, middle, suffix = "<P>" + r.text[:a], "<M>" + r.text[a:b], "<S>" + r.text[b:]
        assert r.output == {"plain": r.text, "psm": prefix + suffix + middle, "spm": suffix + prefix + middle}[r.form]
    assert docs.limit(0).select(infilling.cuts(F.col("text"), F.col("one"), F.col("other"))).collect() == []
