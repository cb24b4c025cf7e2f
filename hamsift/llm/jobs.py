"""The corpus operators applied to whole tables: functions of ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet`` and, for the jobs that name them,
``labels.parquet`` and ``conversations.parquet``. Tokenizer files are looked up in
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hamsift.llm import chats, fingerprints, infilling, licenses, line_quality, manifest, near_copies, packing, privacy, quality_model, sentence_pieces, shards, token_counts
from hamsift.llm.storage import light_batches, stored
from hamsift.session import shuffle_partitions
from hamsift.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    light_batches(spark)
    return read_table(spark, data_dir, "documents")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_tokens: tokens of every document under the unigram model, to budget a training mix."""
    return documents(spark, data_dir).select("doc_id", token_counts.token_count(F.col("text"), tokenizer_file(PIECE_MODEL)).alias("n_tokens"))


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_tokens and digests of every document's SentencePiece ids and of the text they decode to."""
    model = tokenizer_file(PIECE_MODEL)
    encoded = documents(spark, data_dir).select("doc_id", sentence_pieces.encode(F.col("text"), model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(sentence_pieces.decode(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """doc_id, piece, start, length, ids_crc32, sequence_id, offset of every piece of ``docs``."""
    light_batches(docs.sparkSession)
    pieces = docs.select("doc_id", F.inline(packing.token_pieces(F.col("text"), tokenizer_file(WORD_TOKENIZER))))
    narrow = pieces.select("doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"))
    packed = packing.pack(stored(narrow, "pieces"), ["doc_id", "piece", "start", "ids_crc32"])
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into pieces of at most 4096 tokens and packed into as few sequences as best fit finds."""
    return packed_pieces(documents(spark, data_dir))


def labelled_sample(spark: SparkSession, data_dir: str, labels: DataFrame, size: int) -> DataFrame:
    """doc_id, text, quality of at most ``size`` labelled documents, those whose ids have the lowest hashes."""
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return documents(spark, data_dir).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def line_model(spark: SparkSession, data_dir: str, size: int = 4000) -> line_quality.LineField:
    """The line field, fitted to at most ``size`` labelled documents; common lines are counted over all documents."""
    examples = labelled_sample(spark, data_dir, read_table(spark, data_dir, "labels"), size)
    return line_quality.train_line_field(examples, line_quality.common_lines(documents(spark, data_dir)))


def line_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts of every document, and whether rules and marked lines let it into the corpus."""
    report = line_quality.line_report(F.col("text"), line_model(spark, data_dir))
    return documents(spark, data_dir).select("doc_id", report.alias("report")).select("doc_id", "report.*")


def held_out() -> Column:
    """Whether a row is kept from training: a third of all ids, by their checksum."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def trained_quality_model(spark: SparkSession, data_dir: str, size: int = 20_000) -> quality_model.AdditiveModel:
    """The additive model, fitted to at most ``size`` labelled documents outside the held-out third."""
    return quality_model.train(labelled_sample(spark, data_dir, read_table(spark, data_dir, "labels").where(~held_out()), size), max_examples=size)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, held_out, score, predicted: how likely each document is a good one."""
    score = quality_model.quality_score(F.col("text"), trained_quality_model(spark, data_dir))
    scored = documents(spark, data_dir).select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, group_id: which documents are copies or near copies of each other."""
    return near_copies.near_copy_groups(documents(spark, data_dir))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document went when the corpus was shuffled into 16 shards, and where 17 shards would put it."""
    placed = shards.shuffle_into_shards(documents(spark, data_dir).select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shards.shard_of(F.col("doc_id"), 17).alias("grown_shard"),
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """conv_id, n_turns, copies, text: logged conversations without the snapshots that longer ones continue."""
    turns = read_table(spark, data_dir, "conversations")
    return chats.render(turns, stored(chats.maximal_conversations(turns), "conversations"))


def private_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text, found, spans and the whole row of every row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    spanned = docs.select("doc_id", text.alias("text"), privacy.personal_data(text).alias("found"), F.struct("*").alias("row"))
    return privacy.with_disclosures(spanned)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, and of terms that would give it away."""
    kinds = [privacy.count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in privacy.PATTERNS]
    spanned = private_spans(documents(spark, data_dir))
    return spanned.select("doc_id", *kinds, F.sha2(privacy.listed(F.col("found")), 256).alias("base_sha256"), privacy.listed(F.col("spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it are those of an edited copy and of an unrelated text.

    The edited copy has its last third replaced by the start of the next document,
    in falling order of doc_id; that next document is the unrelated text.
    """
    texts = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bits = fingerprints.lexicon(texts)
    printed = texts.withColumn("print", fingerprints.fingerprint(F.col("text"), bits))
    paired = fingerprints.with_next(printed, ["text", "print"], shuffle_partitions(spark))
    n_chars = F.length("text").cast("bigint")
    third = F.floor(F.length("text") / 3).cast("int")
    edited = paired.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - third), F.substring("next_text", F.lit(1), third)))
    compared = edited.withColumn("edited_print", fingerprints.fingerprint(F.col("edited"), bits))
    return compared.select(
        "doc_id",
        n_chars.alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.written(F.col("print")).alias("fingerprint"),
        fingerprints.written(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses every document names or grants, where the fixed phrases stand in it, and how sure that is."""
    docs = documents(spark, data_dir).select("doc_id", licenses.words_of(F.col("text")).alias("words"))
    found = docs.select("doc_id", licenses.word_count(F.col("words")).alias("n_words"), licenses.detections(F.col("words")).alias("found"))
    placed = found.withColumn("base", licenses.base_detections(F.col("found")))
    return placed.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"),
        F.array_max("base.start").cast("bigint").alias("last_word"),
        licenses.labels_of(F.col("base")).alias("base_labels"),
        licenses.labels_of(F.col("found")).alias("labels"),
        licenses.confidence(F.col("found")).alias("score"),
    )


def fill_in_middle(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Every document cut at two line ends and rearranged for infilling, and the text that comes back from that.

    All choices follow from the seed and doc_id, so a rerun gives the same texts.
    """
    draws = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    one, other, how, order = (F.conv(F.substring(draws, 1 + 8 * at, 8), 16, 10).cast("bigint") for at in range(4))
    text = F.coalesce("text", F.lit(""))
    cut = documents(spark, data_dir).select("doc_id", text.alias("text"), infilling.cuts(text, one, other).alias("cut"), infilling.form_of(text, how, order).alias("form"))
    output = cut.select("*", infilling.rearranged(F.col("text"), F.col("form"), F.col("cut")).alias("output"))
    changed = F.col("form") != "plain"
    return output.select(
        "doc_id",
        "cut.n",
        "form",
        F.when(changed, F.col("cut.first")).alias("prefix_chars"),
        F.when(changed, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A witness for every document under one root, and whether a copy of the document still matches it.

    The copies stand for a dataset that came back from elsewhere: in a fifth of them, drawn
    by doc_id, capital letters were lost.
    """
    docs = documents(spark, data_dir).select("doc_id", "source", "lang", "n_chars", "text")

    def leaf(text: Column) -> Column:
        return manifest.digest_of(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    altered = F.translate("text", ascii_uppercase, ascii_lowercase)
    shown = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf(altered))
    return manifest.manifest(docs, F.col("source"), leaf(F.col("text")), shown)
