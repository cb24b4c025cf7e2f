"""The jobs and pipeline stages on small tables, with nulls, repeated and empty texts, and on empty tables.

All texts, addresses and numbers are made up for the tests.
"""

import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hamsift.llm import jobs

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
COLUMNS = {
    jobs.count_tokens: "doc_id:bigint n_tokens:bigint",
    jobs.line_quality_rules: "doc_id:bigint n_words:bigint word_chars:bigint n_symbols:bigint n_dup_lines:bigint n_repeat_words:bigint base_failed:boolean content_share:double kept:boolean",
    jobs.near_duplicate_groups: "doc_id:bigint group_id:bigint",
    jobs.shuffled_shards: "doc_id:bigint size:bigint text_crc32:bigint law:string shard:int slot:bigint grown_shard:int",
    jobs.sentence_piece_round_trip: "doc_id:bigint n_tokens:bigint ids_sha256:string decoded_sha256:string",
    jobs.quality_scores: "doc_id:bigint held_out:boolean score:double predicted:int",
    jobs.personal_data_spans: "doc_id:bigint n_email:bigint n_ip:bigint n_card:bigint n_phone:bigint base_sha256:string spans:string",
    jobs.document_fingerprints: "doc_id:bigint n_chars:bigint edited_sha256:string fingerprint:string edited_fingerprint:string near_edited:double near_next:double",
    jobs.pack_documents: "doc_id:bigint piece:int start:bigint length:bigint ids_crc32:bigint sequence_id:bigint offset:bigint",
    jobs.license_labels: "doc_id:bigint n_words:bigint n_base:bigint first_word:bigint last_word:bigint base_labels:string labels:string score:double",
    jobs.fill_in_middle: "doc_id:bigint n:bigint form:string prefix_chars:bigint middle_chars:bigint output_sha256:string restored_sha256:string",
    jobs.dataset_manifest: "doc_id:bigint leaf:string subroot:string root:string proof_sha256:string folded_root:string verified:boolean",
}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _rows():
    draw = random.Random(0)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 8))) for _ in range(800)]
    good = ["\n".join(" ".join(draw.choices(vocabulary, k=12)).capitalize() + "." for _ in range(5)) for _ in range(70)]
    junk = [" ".join(w.upper() + "!!" for w in draw.choices(vocabulary, k=25)) for _ in range(30)]
    good[3] += "\nWrite to ann@firm.example or +1 (555) 010-9999 now."
    texts = [*good, *junk, good[0], good[1] + " end", None, "", "Licensed under the Apache License, Version 2.0."]
    return [(i, text, draw.choice(["en", None]), draw.choice(["a", "b", None]), None if text is None else len(text)) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Folders with a filled and an empty documents table."""
    filled, empty = (str(tmp_path_factory.mktemp(name)) for name in ("filled", "empty"))
    docs = spark.createDataFrame(_rows(), DOCUMENTS)
    labels = docs.where("doc_id < 100").select("doc_id", (F.col("doc_id") < 70).cast("bigint").alias("quality"), F.lit(0).cast("bigint").alias("toxic"))
    for folder, keep in ((filled, True), (empty, False)):
        docs.where(F.lit(keep)).write.parquet(f"{folder}/documents.parquet")
        labels.where(F.lit(keep)).write.parquet(f"{folder}/labels.parquet")
    return filled, empty


@pytest.mark.parametrize("job", COLUMNS, ids=lambda job: job.__name__)
def test_jobs_cover_every_document_and_handle_empty_tables(spark, tables, job):
    filled, empty = tables
    found = job(spark, filled)
    assert " ".join(f"{name}:{kind}" for name, kind in found.dtypes) == COLUMNS[job]
    assert Counter(r[0] for r in found.select("doc_id").collect()) == Counter(range(len(_rows())))
    assert job(spark, empty).collect() == []


def test_scores_are_held_out_by_id_and_learned(spark, tables):
    rows = jobs.quality_scores(spark, tables[0]).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.5) for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 100]
    assert sum(r.predicted == (r.doc_id < 70) for r in held) > 0.9 * len(held)


def test_edited_texts_take_their_end_from_the_next_document(spark, tables):
    texts = [row[1] or "" for row in _rows()]
    for r in jobs.document_fingerprints(spark, tables[0]).collect():
        text, following = texts[r.doc_id], texts[r.doc_id - 1]
        third = len(text) // 3
        assert r.n_chars == len(text) and r.edited_sha256 == _sha(text[: len(text) - third] + following[:third])
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1


def test_shards_grow_only_into_the_new_one(spark, tables):
    rows = jobs.shuffled_shards(spark, tables[0]).collect()
    texts = [row[1] or "" for row in _rows()]
    assert all((r.size, r.text_crc32) == (len(texts[r.doc_id].encode()) + 1, zlib.crc32(texts[r.doc_id].encode())) for r in rows)
    assert all(r.grown_shard in (r.shard, 16) for r in rows)


def test_pipeline_stages_decide_and_keep_columns(spark, tables):
    filled, empty = tables
    docs = spark.read.parquet(f"{filled}/documents.parquet")
    before = {r.doc_id: r.text for r in docs.collect()}
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["quality rules", "quality classifier", "near duplicates", "personal data", "packing"]

    ruled = stages["quality rules"](spark, docs, filled)
    kept = {r.doc_id for r in ruled.collect()}
    assert ruled.columns == docs.columns and len(kept & set(range(70))) > 65 and not kept & {102, 103}
    good = stages["quality classifier"](spark, docs, filled)
    left = {r.doc_id for r in good.collect()}
    assert good.columns == docs.columns and len(left & set(range(70))) > 65 and len(left & set(range(70, 100))) < 3
    single = stages["near duplicates"](spark, docs, filled)
    assert single.columns == docs.columns and set(before) - {r.doc_id for r in single.collect()} == {100, 101, 103}
    clean = stages["personal data"](spark, docs, filled)
    after = {r.doc_id: r for r in clean.collect()}
    assert clean.columns == docs.columns and set(after) == set(before)
    assert after[3].text.endswith("Write to [EMAIL] or [PHONE] now.") and after[3].n_chars == len(after[3].text)
    assert all(after[i].text == text for i, text in before.items() if i != 3)
    packed = stages["packing"](spark, docs, filled).collect()
    assert {r.doc_id for r in packed} == set(before)
    assert corpus_pipeline.run(spark, empty).collect() == []
