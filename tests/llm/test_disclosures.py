"""Terms that reveal protected values, against plain counts. People, addresses and numbers are made up for the tests."""

import math
import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from hamsift.llm import privacy


def _frame(spark, texts):
    docs = spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], "doc_id bigint, text string, terms string, key string")
    return docs.withColumn("found", privacy.personal_data(F.col("text")))


def _letters(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(n)]


def plain_disclosures(texts, values_of):
    """{(value, term): (n_both, share)} by counting every pair of every distinct text."""
    held, words = {}, {}
    for text in set(texts):
        held[text] = values_of[text]
        rest = text
        for value in sorted((v for v in held[text] if v in text), key=len, reverse=True):
            rest = rest.replace(value, " ")
        words[text] = {w for w in re.split(r"[^a-z]+", rest.lower()) if len(w) > 2}
    n = len(held)
    n_value, n_term, n_both = Counter(), Counter(), Counter()
    for text in held:
        n_value.update(held[text])
        n_term.update(words[text])
        n_both.update(product(held[text], words[text]))
    met = {pair: count for pair, count in n_both.items() if n_value[pair[0]] > 1}
    out = {}
    for (value, term), both in met.items():
        expected = n_value[value] * n_term[term] / n
        surprise = both * math.log(both / expected) - both + expected
        share = math.log(both / expected) / math.log(n / n_value[value]) if n_value[value] < n else 0
        if both > 1 and share >= 0.95 and surprise >= math.log(len(met) / 0.05):
            out[value, term] = (both, round(share, 9))
    return out


def test_revealing_terms_match_plain_counts(spark):
    vocabulary, draw = _letters(1, 200), random.Random(2)
    texts = []
    for i in range(300):
        words = draw.choices(vocabulary, k=12)
        if i % 6 == 0:
            firm = draw.choice(["harbour", "orchard"])
            words += [f"p{i}@{firm}.example", f"{firm}master", draw.choice(["quay", "crane"])]
        texts.append(" ".join(words))
    texts += texts[:40]
    spanned = _frame(spark, texts)
    values = {r.text: set(r.v) for r in spanned.select("text", F.when(F.size("found") > 0, privacy._entities(F.col("found"))).otherwise(F.array().cast("array<string>")).alias("v")).collect()}
    got = {(r.value, r.term): (r.n_both, round(r.disclosure, 9)) for r in privacy.revealing_terms(privacy.text_terms(spanned)).collect()}
    assert got == plain_disclosures(texts, values)
    assert ("@harbour.example", "harbourmaster") in got and ("@harbour.example", "quay") not in got


def test_terms_that_give_a_value_away_are_removed(spark):
    texts = [f"the Harbourmaster wrote from kim@port.example about {w}" for w in ("ships", "ropes", "tides")] + [f"the {w} was late" for w in _letters(3, 60)]
    spanned = privacy.with_disclosures(_frame(spark, texts))
    assert spanned.columns == ["doc_id", "text", "terms", "key", "found", "spans"]
    clean = [r[0] for r in spanned.orderBy("doc_id").select(privacy.redacted(F.col("text"), F.col("spans"))).collect()]
    assert clean[0] == "the [TERM] [TERM] [TERM] [EMAIL] [TERM] ships" and clean[3:] == texts[3:]


def test_terms_are_found_though_whole_values_do_not_recur(spark):
    # three addresses of one firm, whose project has a name of its own
    texts = [f"ask {name}@firm.example about Zephyrion today" for name in ("ann", "bob", "cy")] + ["nothing to ask about today"] + [f"{w} to ask about today" for w in _letters(5, 49)]
    terms = {(r.value, r.term) for r in privacy.revealing_terms(privacy.text_terms(_frame(spark, texts))).collect()}
    assert terms == {("@firm.example", "zephyrion")}


@pytest.mark.parametrize("texts", [["write to ann@firm.example"] * 4, [f"write to ann@firm.example {w}" for w in _letters(6, 5)], ["", None, "no data"], []])
def test_nothing_is_disclosed_without_evidence(spark, texts):
    # one text repeated, a value that all texts hold, and texts without personal data
    spanned = _frame(spark, texts).withColumn("text", F.coalesce("text", F.lit("")))
    assert privacy.revealing_terms(privacy.text_terms(spanned)).collect() == []
    assert privacy.with_disclosures(spanned).where("spans <> found").isEmpty()
