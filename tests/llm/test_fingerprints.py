"""Fingerprints against plain Python, on invented words."""

import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hamsift.llm import fingerprints


def _signed(value):
    return value - (1 << 64) if value >> 63 else value


def term_hash(term):
    return _signed(xxhash.xxh64_intdigest(term.encode(), seed=42))


def list_hash(values):
    found = 42
    for value in values:
        found = xxhash.xxh64_intdigest(struct.pack("<q", value), seed=found)
    return _signed(found)


def plain_lexicon(texts, low, high):
    """Positions of terms in the band."""
    counts = Counter(t for text in texts for t in {term_hash(w) for w in re.split(r"[\W_]+", text.lower())})
    return {t % fingerprints.LEXICON_BITS for t, n in counts.items() if low * len(texts) <= n <= high * len(texts)}


def plain_fingerprint(text, lexicon):
    every = {term_hash(w) for w in re.split(r"[\W_]+", text.lower())}
    terms = sorted(t for t in every if t % fingerprints.LEXICON_BITS in lexicon) or sorted(every)
    places = [{} for _ in range(fingerprints.PLACES)]
    for t in terms:
        subset = (t >> 24) % (fingerprints.PLACES * fingerprints.SUBSETS_PER_PLACE)
        places[subset % fingerprints.PLACES].setdefault(subset // fingerprints.PLACES, []).append(t)
    return list_hash(terms), [list_hash(cells[min(cells)]) if cells else None for cells in places]


@pytest.fixture(scope="module")
def words():
    draw = random.Random(9)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(3000)]


@pytest.fixture(scope="module")
def texts(words):
    return [" ".join(random.Random(i).choices(words, k=20 * (i % 30 + 1))) for i in range(90)] + ["", "", "one", " ".join(words[:2000])]


def test_lexicon_places_and_likeness_match_a_plain_version(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bits = fingerprints.lexicon(docs, 0.05, 0.5)
    lexicon = plain_lexicon(texts, 0.05, 0.5)
    numbers = [int(word) for word in bits.split(",")]
    assert {64 * at + bit for at, word in enumerate(numbers) for bit in range(64) if word >> bit & 1} == lexicon
    printed = docs.withColumn("print", fingerprints.fingerprint(F.col("text"), bits))
    rows = fingerprints.with_next(printed, ["doc_id", "print"], 4).select("*", fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near")).collect()
    want = [plain_fingerprint(text, lexicon) for text in texts]
    for r in rows:
        assert (r.print.whole, r.print.places) == want[r.doc_id]
        assert r.next_doc_id == (r.doc_id - 1) % len(texts)
        pairs = [p for p in zip(want[r.doc_id][1], want[r.next_doc_id][1], strict=True) if p != (None, None)]
        assert r.near == pytest.approx(sum(a == b for a, b in pairs) / len(pairs))


def test_every_term_of_a_long_text_counts(spark, words):
    long = words[:2000]
    changed = [" ".join([*long[:at], "changed", *long[at + 1 :]]) for at in range(0, 2000, 100)]
    docs = spark.createDataFrame([(text,) for text in [" ".join(long), " ".join(long[::-1]), *changed]], "text string")
    # an empty lexicon: all terms count
    bits = ",".join(["0"] * (fingerprints.LEXICON_BITS // 64))
    prints = [r[0] for r in docs.select(fingerprints.written(fingerprints.fingerprint(F.col("text"), bits))).collect()]
    assert prints[0] == prints[1] and len(set(prints)) == len(prints) - 1


def test_edited_texts_are_more_alike_than_others(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts[:90])), "doc_id bigint, text string")
    bits = fingerprints.lexicon(docs, 0.02, 0.5)
    rows = fingerprints.with_next(docs.withColumn("print", fingerprints.fingerprint(F.col("text"), bits)), ["text", "print"], 4)
    third = F.floor(F.length("text") / 3).cast("int")
    edited = fingerprints.fingerprint(F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third)), bits)
    found = rows.select(fingerprints.likeness(F.col("print"), edited).alias("near"), fingerprints.likeness(F.col("print"), F.col("next_print")).alias("far")).collect()
    assert np.mean([r.near > r.far for r in found]) > 0.95


@pytest.mark.parametrize("ids", [[5, 1, 10**15, 2, 3, 4], [None, 3, None, 1], [7], []])
def test_next_rows_follow_however_ids_are_spread(spark, ids):
    # columns that look like the operator's own
    docs = spark.createDataFrame([(i, f"t{i}", 1, 2) for i in ids], "doc_id bigint, text string, part int, copied int")
    found = {(r.doc_id, r.next_text) for r in fingerprints.with_next(docs, ["text"], 3).collect()}
    order = sorted(ids, key=lambda i: (i is None, -(i or 0)))
    if None not in ids:
        assert found == {(i, f"t{order[(at + 1) % len(order)]}") for at, i in enumerate(order)} if len(order) > 1 else len(found) == len(order)
    else:
        assert {i for i, _ in found} == set(ids) and (3, "t1") in found
