"""Quality rules that look at a document line by line.

A linear-chain conditional random field marks every line as content or
boilerplate: the likeliest sequence of marks is decoded with the Viterbi
algorithm. A document is kept if it passes two base rules (enough words, few
repeated ones) and enough of its characters lie in content lines.

The field learns from labelled documents. Lines of poor ones are boilerplate, and so are
lines that stand in many different places of the corpus, such as notices and menus; the
other lines of good documents are content.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.functions.arrays import let
from hamsift.llm.storage import hash_bits

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
SEGMENT_LINES = 32
N_FEATURES = 12
#: A line is common if it has this many different neighbourhoods, or this share of the number of documents
#: if that is more, and if most of its places differ (the lines of copies stand in equal ones).
MIN_PLACES, MIN_PLACES_SHARE = 8, 1e-5
COMMON_BITS = 1 << 23
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPORT = ",".join(f"{name}:bigint" for name in _COUNTS) + ",base_failed:boolean,content_share:double,kept:boolean"


def repeated_window_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more, its first occurrence included."""
    index: dict[bytes, int] = {}
    codes = np.array([index.setdefault(word, len(index)) for word in words], dtype=np.int64)
    if len(index) == len(words) or len(words) <= window:
        return 0
    runs, distinct = codes, len(index)
    for step in range(1, window):
        if distinct * len(index) >= 2**63:
            _, runs = np.unique(runs, return_inverse=True)
            distinct = len(words)
        runs = runs[:-1] * len(index) + codes[step:]
        distinct *= len(index)
    _, which, found = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(found[which] > 1)
    inside = np.zeros(len(words), dtype=bool)
    for step in range(window):
        inside[starts + step] = True
    return int(inside.sum())


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; words end at ASCII white space alone."""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_window_words(words),
    )


def fails_base_rules(n_words: int, n_repeat_words: int) -> bool:
    return n_words < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words


def common_lines(docs: DataFrame, text: str = "text", min_places: int = MIN_PLACES) -> bytes:
    """A bit table of the hashes of lines that stand in many different places of all ``docs``.

    A place is the pair of lines around a line. Few other lines share the bits of common ones, as the
    number of common lines stays small against the table, however many documents there are.
    """
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"\S"))
    hashes = F.transform(lines, lambda line: F.xxhash64(line))
    placed = let(hashes, lambda every: F.transform(every, lambda line, at: F.struct(line.alias("line"), F.xxhash64(F.get(every, at - 1), F.lit(0), F.get(every, at + 1)).alias("place"))))
    places = docs.select(F.inline(placed)).groupBy("line", "place").agg(F.count("*").alias("n")).groupBy("line").agg(F.count("*").alias("places"), F.sum("n").alias("n"))
    enough = max(min_places, int(docs.count() * MIN_PLACES_SHARE))
    common = places.where((F.col("places") >= enough) & (2 * F.col("places") >= F.col("n")))
    return np.array(hash_bits(common, "line", COMMON_BITS), dtype="<i8").tobytes()


def is_common(line: str, common: bytes) -> bool:
    place = xxhash.xxh64_intdigest(line.encode(), seed=42) % COMMON_BITS
    return bool(common) and bool(common[place >> 3] >> (place & 7) & 1)


def line_features(text: str, common: bytes = b"") -> np.ndarray:
    """One row for each line that has a word; every feature lies between 0 and 1. The last one tells common lines."""
    rows, seen = [], set()
    for line in text.split("\n"):
        words = line.split()
        if words:
            chars, n = len(line), len(words)
            rows.append((
                1.0,
                min(1.0, sum(map(line.count, SYMBOLS)) / n),
                min(1.0, line.count("!") / n),
                float(line.isupper()),
                max(0.0, 1 - len(set(words)) / min(n, 40)),
                float(line in seen),
                float(n < 5),
                min(1.0, n / 40),
                float(words[-1][-1] in ".?!"),
                min(1.0, chars / n / 20),
                sum(map(line.count, "0123456789")) / chars,
                float(is_common(line, common)),
            ))
            seen.add(line)
    return np.array(rows, dtype=float).reshape(-1, N_FEATURES)


@dataclass
class LineField:
    """A chain over two marks, 0 boilerplate and 1 content.

    ``emit`` weighs a line's features for content against boilerplate, ``move``
    the step from one line's mark to the next. With all weights 0 every line is
    content. ``common`` is the bit table of ``common_lines``.
    """

    emit: np.ndarray = field(default_factory=lambda: np.zeros(N_FEATURES))
    move: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    common: bytes = b""

    def marks(self, features: np.ndarray) -> list[int]:
        """The likeliest marks of a document's lines (Viterbi); ties go to content."""
        (stay0, go1), (go0, stay1) = self.move.tolist()
        score0, score1, back = 0.0, 0.0, []
        for at, content in enumerate((features @ self.emit).tolist()):
            if at:
                from0, from1 = score1 + go0 < score0 + stay0, score1 + stay1 < score0 + go1
                back.append((0 if from0 else 1, 0 if from1 else 1))
                score0, score1 = (score0 + stay0 if from0 else score1 + go0), (score0 + go1 if from1 else score1 + stay1)
            score1 += content
        marks = [int(score1 >= score0)] if len(features) else []
        for previous in reversed(back):
            marks.append(previous[marks[-1]])
        return marks[::-1]


def fit_line_field(segments: list[np.ndarray], marks: list[np.ndarray], steps: int = 150, rate: float = 1.0, penalty: float = 1e-4) -> LineField:
    """Maximum likelihood by gradient ascent, with forward and backward sums over all segments at once.

    ``marks`` has the marks (0 or 1) of each segment's lines. Without lines of both marks, all weights stay 0.
    """
    model = LineField()
    if len(np.unique(np.concatenate([*marks, np.zeros(0)]))) < 2:
        return model
    longest = max(map(len, segments))
    x = np.zeros((len(segments), longest, model.emit.size))
    real, y = np.zeros((2, len(segments), longest))
    for at, (rows, own) in enumerate(zip(segments, marks, strict=True)):
        x[at, : len(rows)], real[at, : len(rows)], y[at, : len(rows)] = rows, 1, own
    steps_real = real[:, 1:]
    before, after = y[:, :-1].astype(int), y[:, 1:].astype(int)
    seen_move = np.zeros((2, 2))
    np.add.at(seen_move, (before, after), steps_real)
    seen_emit = np.einsum("slf,sl->f", x, y)
    total, pace = real.sum(), [np.zeros(model.emit.size), np.zeros((2, 2))]
    for _ in range(steps):
        score = np.stack([np.zeros_like(real), x @ model.emit], axis=2)
        ahead, behind = score.copy(), np.zeros_like(score)
        for at in range(1, longest):
            after = np.logaddexp.reduce(ahead[:, at - 1, :, None] + model.move, axis=1) + score[:, at]
            ahead[:, at] = np.where(real[:, at, None] > 0, after, ahead[:, at - 1])
        for at in range(longest - 2, -1, -1):
            before = np.logaddexp.reduce(model.move + (score[:, at + 1] + behind[:, at + 1])[:, None, :], axis=2)
            behind[:, at] = np.where(real[:, at + 1, None] > 0, before, 0.0)
        norm = np.logaddexp.reduce(ahead[:, -1], axis=1)
        content = np.exp(ahead[:, :, 1] + behind[:, :, 1] - norm[:, None]) * real
        pairs = ahead[:, :-1, :, None] + model.move + (score + behind)[:, 1:, None, :] - norm[:, None, None, None]
        expected_move = (np.exp(np.minimum(pairs, 0)) * steps_real[:, :, None, None]).sum((0, 1))
        for weights, seen, expected, sums in (
            (model.emit, seen_emit, np.einsum("slf,sl->f", x, content), pace[0]),
            (model.move, seen_move, expected_move, pace[1]),
        ):
            slope = (seen - expected) / total - penalty * weights
            sums += slope**2
            weights += rate * slope / np.sqrt(sums + 1e-12)
    return model


def train_line_field(examples: DataFrame, common: bytes = b"", text: str = "text", label: str = "quality", max_segments: int = 3000) -> LineField:
    """Fit the field to documents labelled 1 (good) or 0 (poor).

    Content lines are those of good documents that aren't ``common``. Documents are cut into segments of
    ``SEGMENT_LINES`` lines. The ``max_segments`` with the lowest hash are fitted on; that bounds what reaches
    the driver. Rows without a label are left out.
    """

    @F.arrow_udf("array<array<double>>")
    def segments_of(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            rows = line_features(value.as_py() or "", common)
            out.append([rows[at : at + SEGMENT_LINES].ravel().tolist() for at in range(0, len(rows), SEGMENT_LINES)])
        return pa.array(out, pa.list_(pa.list_(pa.float64())))

    labelled = examples.where(F.col(label).isin(0, 1)).select(F.col(label).cast("int").alias("label"), segments_of(F.col(text)).alias("segments"))
    rows = labelled.select("label", F.explode("segments").alias("segment"))
    chosen = rows.orderBy(F.xxhash64("segment"), "label").limit(max_segments).collect()
    segments = [np.array(r.segment).reshape(-1, N_FEATURES) for r in chosen]
    model = fit_line_field(segments, [r.label * (1 - lines[:, -1]) for r, lines in zip(chosen, segments, strict=True)])
    model.common = common
    return model


def line_report(text: Column, model: LineField, min_content_share: float = MIN_CONTENT_SHARE) -> Column:
    """Struct of the base counts, ``base_failed``, ``content_share`` and ``kept`` of a whole text.

    The share counts characters of lines that have a word. A null or empty text
    has none: its counts and share are 0 and it isn't kept.
    """

    @F.arrow_udf(f"struct<{_REPORT}>")
    def report(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            body = value.as_py() or ""
            counts = base_counts(body)
            failed = fails_base_rules(counts[0], counts[4])
            sizes = [len(line) for line in body.split("\n") if line and not line.isspace()]
            marks = model.marks(line_features(body, model.common))
            share = sum(size for size, mark in zip(sizes, marks, strict=True) if mark) / max(1, sum(sizes))
            rows.append((*counts, failed, share, not failed and share >= min_content_share))
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.bool_()]
        names = [*_COUNTS, "base_failed", "content_share", "kept"]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names)

    return report(text)
