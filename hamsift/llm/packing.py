"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are
then placed longest first, each into the open sequence with the least room that
still holds it (best-fit decreasing).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from functools import lru_cache
from struct import pack as pack_ids

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hamsift.llm.chunks import ChunkTable, slices, text_function

CAPACITY = 4096
END_ID = 1
GROUP_PIECES = 131_072
_ASCII_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_PIECES = "array<struct<piece:int,start:bigint,ids:binary>>"


def _byte_letters() -> list[str]:
    """The letter by which a byte-level vocabulary writes each byte: printable ones stand for themselves."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


@lru_cache(maxsize=2)
def _tokenizer(path: str, plain: bool):
    """The tokenizer; a ``plain`` one takes names of special tokens for ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = plain
    return tokenizer


def _special_names(path: str) -> list[str]:
    return [token.content for token in _tokenizer(path, True).get_added_tokens_decoder().values() if token.special]


def _word_table(path: str) -> ChunkTable:
    """Ids of space-free chunks (UTF-8, ASCII letters in lower case) by the tokenizer file at ``path``.

    The tokenizer lower-cases, drops white space and never merges across it nor
    between letters and marks, so a text's ids are those of its chunks in order.
    """
    tokenizer = _tokenizer(path, True)
    model, letters = tokenizer.model, _byte_letters()

    def word(chunk: bytes) -> bytes:
        text = chunk.decode()
        if chunk.isalpha():
            ids = [token.id for token in model.tokenize(text)]
        elif text.isalpha() and max(text) < "ɐ" and "İ" not in text and unicodedata.is_normalized("NFC", text):
            ids = [token.id for token in model.tokenize("".join([letters[b] for b in text.lower().encode()]))]
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return pack_ids(f"<{len(ids)}I", *ids)

    parts: dict[bytes, bytes] = {}

    def resolve(new: list[bytes]) -> list[bytes]:
        parts.clear()
        out = []
        for chunk in new:
            stem = chunk.rstrip(_ASCII_MARKS)
            if len(stem) == len(chunk) or not stem.decode()[-1:].isalnum():
                out.append(word(chunk) if chunk else b"")
                continue
            marks = chunk[len(stem) :]
            for part in (stem, marks):
                if part not in parts:
                    parts[part] = table.get(part) or word(part)
            out.append(parts[stem] + parts[marks])
        return out

    table = ChunkTable(resolve)
    return table


def token_pieces(text: Column, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> Column:
    """A text's token ids, closed by ``end_id``, cut every ``capacity`` tokens.

    Array of (piece, start, ids): ids are little-endian unsigned 32-bit integers.
    A null or empty text gives one piece that holds ``end_id`` alone. Ids are those of the tokenizer's
    library, which also gives names of special tokens in a text their own ids.
    """
    end, width = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def cut(table: ChunkTable, texts: Iterable[str | None]) -> pa.Array:
        ends, number, start, ids = [0], [], [], []
        special = _special_names(tokenizer_path)
        for group in slices(texts):
            words = [t.encode().lower().replace(b"\n", b" ").split(b" ") for t in group]
            for text, values in zip(group, table.look_up(words), strict=True):
                if any(name in text for name in special):
                    # such a name may join or part words in ways that their table doesn't know
                    values = [np.array(_tokenizer(tokenizer_path, False).encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()]
                values.append(end)
                raw = b"".join(values)
                for piece, at in enumerate(range(0, len(raw), width)):
                    number.append(piece)
                    start.append(at // 4)
                    ids.append(raw[at : at + width])
                ends.append(len(ids))
        fields = {"piece": pa.array(number, pa.int32()), "start": pa.array(start, pa.int64()), "ids": pa.array(ids, pa.binary())}
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(fields.values()), list(fields)))

    return text_function(_PIECES, lambda: _word_table(tokenizer_path), cut)(text)


class OpenSequences:
    """Open sequences by the room they have left, under a segment tree over all possible rooms."""

    def __init__(self, capacity: int):
        self._leaves = 1 << (capacity + 1).bit_length()
        self._open = [0] * (2 * self._leaves)
        self._stacks: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self._stacks[room].append(sequence)
        self._count(room, 1)

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the sequence with the least room of ``length`` or more: (sequence, room)."""
        counts, node = self._open, self._leaves + length
        while not counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if counts[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._count(room, -1)
        return self._stacks[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = self._leaves + room
        while node:
            self._open[node] += change
            node >>= 1


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each length; ``lengths`` must fall from longest to shortest."""
    open_sequences, sequences, offsets, used = OpenSequences(capacity), [], [], 0
    for length in lengths:
        found = open_sequences.tightest(length)
        if found is None:
            found, used = (used, capacity), used + 1
        sequence, room = found
        sequences.append(sequence)
        offsets.append(capacity - room)
        if room > length:
            open_sequences.add(sequence, room - length)
    return sequences, offsets


def pack(pieces: DataFrame, keys: list[str], length: str = "length", capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; offsets have no gaps.

    ``pieces`` is read twice, so pass a stored table of narrow rows: ``keys``
    identify a piece, and ``length`` lies between 1 and ``capacity``. Groups of
    about ``group_pieces`` pieces, drawn by a hash of the keys, are packed side by
    side, which leaves at most a few unfilled sequences for each group. An empty
    table gives an empty one. Repeated rows are packed as often as they occur.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = pieces.select(*keys, length).schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_group").sort_values([length, *keys], ascending=[False] + [True] * len(keys), ignore_index=True)
        sequences, offsets = best_fit_decreasing(rows[length].tolist(), capacity)
        return rows.assign(sequence_id=np.array(sequences, dtype="int64") + (key[0] << 32), offset=np.array(offsets, dtype="int64"))

    dealt = pieces.select(F.pmod(F.xxhash64(*keys), F.lit(groups)).alias("_group"), *keys, length)
    return dealt.groupBy("_group").applyInPandas(place, schema)
