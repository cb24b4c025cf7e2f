"""License detection against plain Python, on invented notices."""

import random
import re

from pyspark.sql import functions as F

from hamsift.llm import licenses


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_detections(words):
    """All matches in the whole text, without those that lie within one of an earlier rule."""
    text, found = " ".join(words), []
    for number, rule in enumerate(licenses.rules()):
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", text):
            start = text[: match.start()].count(" ")
            found.append((start, start + match[0].count(" ") + 1, number))
    first_base = len(licenses.rules()) - len(licenses.PHRASES)
    return sorted(d for d in found if d[2] >= first_base or not any(e[2] < d[2] and e[0] <= d[0] and e[1] >= d[1] for e in found))


def test_detections_match_brute_force(spark):
    draw = random.Random(4)
    notices = [
        "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: GPL-3.0-or-later", "released under CC BY-NC 4.0", "(c) someone. All rights reserved.",
        "GNU Lesser General Public License v2.1 or later", "the MIT\nLicense", "Permission is hereby granted, free of charge, to any person obtaining a copy", "mit Lizenz", "cc, by",
    ]
    filler = ["and", "so", "été", "12", "license", "mit", "the", "MİT", "x"]
    long = " ".join(draw.choice(notices) if draw.random() < 0.05 else draw.choice(filler) for _ in range(4000))
    texts = [None, "", " .\n", *notices, "MIT license, MIT license apache license", long, "the mit license " * 700]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)] + [(0, None)], "doc_id bigint, text string")
    words = docs.withColumn("words", licenses.words_of(F.col("text")))
    for row in words.select("text", licenses.word_count(F.col("words")).alias("n"), licenses.detections(F.col("words")).alias("found")).collect():
        want = plain_words(row.text)
        assert row.n == len(want)
        assert [tuple(d) for d in row.found] == plain_detections(want), (row.text or "")[:80]


def test_every_rule_can_match_only_behind_its_keyword_and_gate():
    assert len(licenses.rules()) > 200
    for rule in licenses.rules():
        plain = re.sub(r"\(\?:([^()|]*)\)\?", "", rule.pattern)
        assert any(word in plain.replace("licen[cs]e", "license").replace("?", "") or word == rule.keyword for word in licenses.gate_words()), rule


def test_labels_and_confidence(spark):
    texts = ["licensed under cc by sa 4 0", "nothing", "the mit license"]
    found = spark.createDataFrame([(t,) for t in texts], "words string").select(licenses.detections(F.col("words")).alias("d"))
    rows = found.select(licenses.labels_of(F.col("d")), licenses.labels_of(licenses.base_detections(F.col("d"))), licenses.confidence(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [("cc-by,cc-by-sa", "cc-by", 0.95), ("", "", 0.0), ("mit", "mit", 0.6)]
