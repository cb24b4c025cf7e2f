"""Encoding and decoding texts with a SentencePiece model.

The model's pieces hold white-space markers only at their start and never a line
break, so no piece crosses from one marked word to the next. Each distinct marked
word is segmented once, and its ids are joined back by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from hamsift.llm.chunks import ChunkTable, slices, text_function

#: A run of line breaks or of spaces, with the word that follows it.
_MARKED_WORD = re.compile(r"\n+[^ \n]*| +[^ \n]*")


@lru_cache(maxsize=1)
def _processor(path: str):
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=path)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if any("\n" in piece or "▁" in piece.lstrip("▁") for piece in pieces):
        raise ValueError(f"{path}: pieces cross white space, so words can't be segmented one by one")
    return processor


def _word_table(path: str) -> ChunkTable:
    processor = _processor(path)
    opening = len(processor.encode("\n"))

    def resolve(new: list[str]) -> list[bytes]:
        # behind a line break a chunk is segmented as it is inside a text
        found = processor.encode(["\n" + chunk for chunk in new], num_threads=1) if new else []
        return [np.array(ids[opening:], dtype="<i4").tobytes() for ids in found]

    return ChunkTable(resolve)


def encode(text: Column, model_path: str) -> Column:
    """The ids that the model's library gives for the whole text, without begin or end ids (array<int>).

    A null or empty text has no ids.
    """

    def ids_of(table: ChunkTable, texts: Iterable[str | None]) -> pa.Array:
        rows = []
        for group in slices(texts):
            # the model puts one marker before a text
            words = [_MARKED_WORD.findall(" " + t) if t else [] for t in group]
            rows += map(b"".join, table.look_up(words))
        ends = np.cumsum([0, *map(len, rows)]) // 4
        values = pa.array(np.frombuffer(b"".join(rows), dtype="<i4"), pa.int32())
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)

    return text_function("array<int>", lambda: _word_table(model_path), ids_of)(text)


def decode(ids: Column, model_path: str) -> Column:
    """The text that the model's library gives for a list of ids; no ids give ''."""

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        processor = _processor(model_path)
        # far faster than as_py(), which makes an object of every id first
        return pa.array([processor.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in rows], pa.string())

    return text_of(ids)
