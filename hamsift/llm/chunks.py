"""Per-task tables of distinct text chunks, each tokenized once.

Texts repeat their words, so a task keeps what it
has worked out for each distinct chunk and joins the stored answers by position.
The table is emptied when it grows past a bound; that costs time, never results.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import functions as F

SLICE_CHARS = 500_000
MAX_CHUNKS = 300_000
PART_ROWS = 500


def slices(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in order, a list at a time of about ``SLICE_CHARS`` characters; nulls become ''."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= SLICE_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def release_memory() -> None:
    """Hand freed memory back to the system, as far as the C library knows how to."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


class ChunkTable(dict):
    """Maps distinct chunks to values; ``resolve`` works out those of a list of new chunks."""

    def __init__(self, resolve: Callable[[list], Iterable], limit: int = MAX_CHUNKS):
        super().__init__()
        self._limit = limit
        self._resolve = resolve

    def look_up(self, chunked: list[list]) -> list[list]:
        """The values of every chunk of every list, by position."""
        distinct = set().union(*chunked)
        if len(self) > self._limit:
            self.clear()
        # set.difference would walk through the whole table
        new = list(filterfalse(self.__contains__, distinct))
        self.update(zip(new, self._resolve(new), strict=True))
        get = self.__getitem__
        return [list(map(get, chunks)) for chunks in chunked]


def text_function(kind: str, new_table: Callable[[], ChunkTable], convert: Callable[[ChunkTable, Iterable[str | None]], pa.Array]):
    """A column function of type ``kind`` that converts batches of texts with one table for each task.

    The table goes when the task ends, so workers that Spark reuses hold no memory for it.
    """

    @F.arrow_udf(kind)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = new_table()
        for texts in batches:
            # results may be far larger than texts, so they leave in small parts
            for at in range(0, len(texts), PART_ROWS):
                yield convert(table, (text.as_py() for text in texts[at : at + PART_ROWS]))
        table.clear()
        release_memory()

    return run
