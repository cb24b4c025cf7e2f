"""Corpus operators against brute force, libraries and their own laws, on small invented rows."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hamsift.llm import chats, chunks, line_quality, near_copies, packing, privacy, quality_model, sentence_pieces, shards, token_counts
from hamsift.llm.jobs import PIECE_MODEL, WORD_TOKENIZER, tokenizer_file

SCHEMA = "doc_id bigint, text string, piece string, shard int"
# made-up texts with odd white space, marks, scripts and lengths
ODD = [
    None, "", " ", "\n", "a ", " a", "\n\n a", "a \n b", "  x  y\n z \r\n w", "▁a ▁ b▁c", "tab\there\x0b\x0c.", "İstanbul'S ΣΟΦΟΣ été, naïve…", "é ́x",
    "日本語 テキスト\n漢字 １２３", "😀 😀😀!? ...", "<|endoftext|> <s> a</s>", "x<|startoftext|>Y <|ENDOFTEXT|>z", "a" * 3000, "don't stop; it's 12.5% (ok)", "word " * 5000, "1" * 5000,
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "clash", 7) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows + rows[-2:], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(n)]


def test_chunk_tables_are_not_walked_through_for_every_slice():
    class Table(chunks.ChunkTable):
        def __iter__(self):
            raise AssertionError("looking up a few chunks must not cost a walk through the whole table")

    table = Table(lambda new: [chunk.upper() for chunk in new])
    assert table.look_up([["a", "b"], ["a"]]) == [["A", "B"], ["A"]] and table.look_up([["b", "c"], []]) == [["B", "C"], []]


def test_sentence_pieces_match_the_library(odd, empty):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer_file(PIECE_MODEL)
    library = SentencePieceProcessor(model_file=path)
    ids = odd.select("text", sentence_pieces.encode(F.col("text"), path).alias("ids"))
    for row in ids.select("*", sentence_pieces.decode(F.col("ids"), path).alias("back")).collect():
        want = library.encode(row.text or "")
        assert (row.ids, row.back) == (want, library.decode(want))
    assert empty.select(sentence_pieces.encode(F.col("text"), path)).collect() == []


def test_pieces_match_the_tokenizer_and_fill_sequences(odd, empty, spark):
    from tokenizers import Tokenizer

    path = tokenizer_file(WORD_TOKENIZER)
    library = Tokenizer.from_file(path)
    cut = odd.select("doc_id", F.inline(packing.token_pieces(F.col("text"), path, capacity=100))).distinct().orderBy("doc_id", "piece").collect()
    for doc_id, text in enumerate(ODD):
        own = [np.frombuffer(r.ids, "<u4").tolist() for r in cut if r.doc_id == doc_id]
        assert sum(own, []) == [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert all(len(ids) == 100 for ids in own[:-1])
    lengths = spark.createDataFrame([(i, random.Random(i).randint(1, 100)) for i in range(3000)], "doc_id bigint, length bigint")
    packed = packing.pack(lengths, ["doc_id"], capacity=100, group_pieces=1000).collect()
    places = {}
    for row in packed:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for held in places.values():
        held.sort()
        assert [start for start, _ in held] == np.cumsum([0, *[n for _, n in held]]).tolist()[:-1]
        assert sum(n for _, n in held) <= 100
    assert len(packed) == 3000 and len(places) <= sum(r.length for r in packed) / 100 * 1.02 + 3
    assert packing.pack(lengths.limit(0), ["doc_id"]).collect() == []


def test_best_fit_takes_the_tightest_open_sequence():
    lengths = sorted((random.Random(1).randint(1, 50) for _ in range(400)), reverse=True)
    rooms, want = [], []
    for length in lengths:
        fits = [room for room in rooms if room >= length]
        want.append(min(fits) if fits else 50)
        if fits:
            rooms.remove(min(fits))
        rooms.append(want[-1] - length)
    assert [50 - offset for offset in packing.best_fit_decreasing(lengths, 50)[1]] == want


def test_trie_counts_equal_the_best_of_all_segmentations():
    scores = {"a": -3.0, "b": -3.0, "ab": -4.0, "abc": -7.0, "c": -4.0, "ca": -5.5, "bcab": -8.0}
    trie = token_counts.UnigramTrie(scores)
    words = ["abcab", "abcabca", "ab", "a", "", "xab", "é", "ab" * 60]
    counts = trie.count(words)
    assert set(counts) == set(words)
    for word, got in counts.items():
        if len(word) > 20:
            assert got == 60
            continue
        best = []
        for n in range(len(word)):
            for cuts in combinations(range(1, len(word)), n):
                parts = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)), strict=True)]
                if all(p in scores or len(p) == 1 for p in parts):
                    size = sum(1 if p in scores else len(p.encode()) for p in parts)
                    best.append((-sum(scores.get(p, -18.0 * len(p.encode())) for p in parts), size))
        assert got == min(best, default=(0, 0))[1], word


def test_token_counts_handle_odd_rows(odd):
    rows = odd.select("text", token_counts.token_count(F.col("text"), tokenizer_file(PIECE_MODEL)).alias("n")).collect()
    assert all((row.n == 0) == (not (row.text or "").split()) for row in rows)


def test_line_rules_match_brute_force(odd):
    report = odd.select("text", line_quality.line_report(F.col("text"), line_quality.LineField()).alias("r")).select("text", "r.*").collect()
    for row in report:
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (row.base_failed and row.kept)


def test_viterbi_finds_the_best_marks_and_training_separates_lines():
    rng = np.random.default_rng(0)
    field = line_quality.LineField(rng.normal(size=line_quality.N_FEATURES), rng.normal(size=(2, 2)))
    x = rng.random((7, line_quality.N_FEATURES))
    def total(marks):
        return sum(m * (row @ field.emit) for m, row in zip(marks, x, strict=True)) + sum(field.move[a, b] for a, b in zip(marks, marks[1:]))
    every = [[i >> k & 1 for k in range(7)] for i in range(128)]
    assert field.marks(x) == max(every, key=total)
    good = ["A plain line with several different words."] * 3
    poor = ["BUY!! NOW!! $$$ *** ###"] * 3
    segments = [line_quality.line_features("\n".join(lines)) for lines in (good, poor)] * 20
    fitted = line_quality.fit_line_field(segments, [np.ones(3), np.zeros(3)] * 20)
    assert fitted.marks(segments[0]) == [1, 1, 1] and fitted.marks(segments[1]) == [0, 0, 0]


def test_lines_of_one_document_get_different_marks(spark):
    # invented articles, each with a cookie notice somewhere, one of them copied many times, and some junk
    notice = "We use cookies to make this site better for all our visitors."
    def article(seed):
        lines = [" ".join(_words(100 * seed + n, 14)).capitalize() + "." for n in range(6)]
        lines.insert(seed % 7, notice)
        return "\n".join(lines)
    texts = [(article(i), 1) for i in range(120)] + [(article(0), 1)] * 60 + [("\n".join(["$$$ BUY!! NOW!! ***"] * 5), 0)] * 40
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id bigint, text string, quality int")
    common = line_quality.common_lines(docs)
    assert line_quality.is_common(notice, common)
    assert not any(line_quality.is_common(line, common) for line in article(0).split("\n") if line != notice)
    model = line_quality.train_line_field(docs, common)
    for seed in (0, 3, 500):
        marks = model.marks(line_quality.line_features(article(seed), common))
        assert marks == [int(line != notice) for line in article(seed).split("\n")]
    shares = [r[0] for r in docs.select(line_quality.line_report(F.col("text"), model)["content_share"]).collect()]
    assert all(0.5 < share < 1 for share in shares[:180]) and set(shares[180:]) == {0.0}
    assert line_quality.common_lines(docs.limit(0)) == bytes(line_quality.COMMON_BITS // 8)


def test_classifier_learns_on_held_out_rows_and_handles_no_labels(spark):
    texts = [(" ".join(_words(i, 30)) + ".", 1) for i in range(150)] + [("!! ".join(w.upper() for w in _words(i, 30)), 0) for i in range(150)]
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(texts)], "doc_id bigint, text string, quality int")
    model = quality_model.train(rows.where("doc_id % 3 <> 1"))
    scored = rows.where("doc_id % 3 = 1").select("quality", quality_model.quality_score(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in scored]) > 0.95
    untrained = quality_model.train(rows.limit(0))
    assert {r[0] for r in rows.select(quality_model.quality_score(F.lit(None).cast("string"), untrained)).collect()} == {0.5}


def test_signatures_estimate_weighted_similarity():
    one, other = {1: 1, 2: 3, 3: 10, 4: 2}, {1: 1, 2: 5, 3: 6, 5: 2}
    rows = [(0, k, v) for k, v in one.items()] + [(1, k, v) for k, v in other.items()]
    bag, item, weight = (np.array(c) for c in zip(*rows, strict=True))
    places = near_copies.bag_signatures(bag, near_copies._mix(item.astype(np.uint64)), weight.astype(float), 3, 4000)
    assert abs((places[0] == places[1]).mean() - 10 / 20) < 0.04
    assert np.isinf(places[2]).all()


def test_near_copies_match_brute_force(spark, odd, empty):
    bodies = [_words(i, 60 + i) for i in range(12)]
    texts = [" ".join(b) for b in bodies] + [" ".join([*b[:-2], "new", "end"]) for b in bodies[:8]] + [" ".join(bodies[0])] * 5 + [None, "", "short one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    parent = list(range(len(texts)))
    def root(i):
        return i if parent[i] == i else root(parent[i])
    for i, j in combinations(range(len(texts)), 2):
        if near_copies.weighted_similarity(texts[i] or "", texts[j] or "") >= 0.8:
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    got = {r.doc_id: r.group_id for r in near_copies.near_copy_groups(docs).collect()}
    assert got == {i: root(i) for i in range(len(texts))}
    assert sorted(r.doc_id for r in near_copies.without_near_copies(docs).collect()) == sorted(set(got.values()))
    assert near_copies.near_copy_groups(empty).collect() == []
    assert near_copies.near_copy_groups(odd).count() == odd.count()


def test_texts_that_never_led_a_bucket_are_linked(spark):
    words = [f"w{i}" for i in range(104)]
    # 0 leads the only bucket and is unlike the others; 1 and 2 are alike, 3 is just under the limit to both
    texts = [words[:60] + [f"a{i}" for i in range(44)], words, [*words[:-4], "b", "c", "d", "e"], [f"d{i}" for i in range(12)] + words[12:]]
    bodies = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "id bigint, text string")
    members = spark.createDataFrame([(7, 0, i, i) for i in range(4)], "bucket bigint, band int, id bigint, turn bigint")
    assert sorted(map(tuple, near_copies._roots_of_links(members, bodies).collect())) == [(1, 1), (2, 1)]


def test_copies_without_ids_and_with_shared_ids_are_grouped(spark):
    # made-up texts: a group with and one without missing ids, a lone row without one, and one id for two texts
    one, two, three, four = (" ".join(_words(seed, 40)) for seed in range(4))
    rows = [(None, one), (7, one), (5, one + " end"), (None, two), (None, two + " end"), (None, three), (9, four), (9, one), (9, four)]
    docs = spark.createDataFrame([(*row, "k") for row in rows], "doc_id bigint, text string, key string")
    groups = near_copies.near_copy_groups(docs).collect()
    assert Counter((r.doc_id, r.group_id) for r in groups) == Counter([(None, 5), (7, 5), (5, 5), (9, 5), (9, 9), (9, 9), (None, None), (None, None), (None, None)])
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    left = Counter((r.doc_id, r.text) for r in kept.collect())
    assert left.pop((None, two), 0) + left.pop((None, two + " end"), 0) == 1
    assert left == {(5, one + " end"): 1, (None, three): 1, (9, four): 1}


def test_shards_hold_every_row_once_and_grow_in_place(odd, empty):
    placed = shards.shuffle_into_shards(odd, shards=3, bucket_bytes=4000)
    assert placed.columns == [*odd.columns, "_shard", "bucket", "slot"]
    rows = placed.collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in odd.collect())
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r["_shard"] == shard)
        assert slots == list(range(len(slots)))
    grown = odd.select(shards.shard_of(F.col("doc_id"), 3).alias("a"), shards.shard_of(F.col("doc_id"), 4).alias("b")).collect()
    assert all(r.b in (r.a, 3) for r in grown)
    assert shards.shuffle_into_shards(empty).collect() == []


def test_personal_data_spans_match_plain_patterns(spark):
    # made-up addresses and numbers; the cards are well-known test numbers
    texts = [
        "a.b@x.org_c@y.com, @no, a@b 10.0.0.1.2.3.4 999.1.1.1 0010.1.1.1", "4111 1111 1111 1111 and 4111-1111-1111-1112 😀 +1 (555) 010-9999 x", "5500005555555559" * 2,
        "+12345678 +123456789 7  8", "x" * 50_000 + "@", "1 " * 20_000, "", None, "a@b.c@d.e",
    ]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def passes(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in docs.select("text", privacy.listed(privacy.personal_data(F.col("text"))).alias("found")).collect():
        short = row.text or "" if len(row.text or "") < 45_000 else ""
        spans = sorted((m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(plain.items()) for m in re.finditer(p, short) if passes(kind, m[0]))
        assert row.found == ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def test_only_maximal_conversations_are_rendered(spark):
    # invented chat turns
    full = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>")]
    logs = {1: full[:1], 2: full[:2], 3: full, 4: full, 5: [("user", "hi"), ("assistant", None)], 6: [("user", "hello")]}
    rows = [(conv, turn, *said) for conv, turns in logs.items() for turn, said in enumerate(turns)]
    turns = spark.createDataFrame(rows + rows[:2] + [(None, 0, "user", "who")], "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in chats.render(turns, chats.maximal_conversations(turns)).collect()}
    assert {k: (r.n_turns, r.copies) for k, r in found.items()} == {3: (3, 2), 5: (2, 1), 6: (1, 1), None: (1, 1)}
    assert found[3].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye < |im_end|><|im_end|>\n"
    assert chats.maximal_conversations(turns.limit(0)).collect() == []
