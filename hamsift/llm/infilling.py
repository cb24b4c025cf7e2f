"""Fill-in-middle texts: a document's middle part moves to its end, so that a model learns to fill gaps.

A text is cut at two boundaries between units, such as lines. A wavelet matrix over the
classes of its characters counts the units before any character, and finds the
character that ends any unit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Character classes; every code point not listed is of class 0.
CLASSES = {".": 1, "!": 1, "?": 1, " ": 2, "\t": 2, "\n": 3}
#: Classes whose characters end a unit. A rest that none of them ends is a unit too.
UNITS = {"line": (3,), "word": (2, 3), "sentence": (1, 3)}
_LEVELS = 2


class BitVector:
    """Bits with counts up to every 64th, so that a rank takes two look-ups."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, dtype=np.uint8)]).view("<u8")
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self._words), dtype=np.int64)])

    def ones(self, end: int) -> int:
        """How many of the first ``end`` bits are set."""
        word, rest = divmod(end, 64)
        return int(self._before[word]) + (int(self._words[word]) & ((1 << rest) - 1)).bit_count()


class WaveletMatrix:
    """A sequence of classes below 4, held as one bit vector for each binary digit, highest first."""

    def __init__(self, classes: np.ndarray):
        self.size, self._levels = len(classes), []
        for digit in reversed(range(_LEVELS)):
            bits = classes >> digit & 1
            self._levels.append((BitVector(bits), self.size - int(bits.sum())))
            classes = np.concatenate([classes[bits == 0], classes[bits == 1]])

    def rank(self, kind: int, end: int) -> int:
        """How many of the first ``end`` elements are of class ``kind``."""
        start = 0
        for at, (bits, zeros) in enumerate(self._levels):
            if kind >> (_LEVELS - 1 - at) & 1:
                start, end = zeros + bits.ones(start), zeros + bits.ones(end)
            else:
                start, end = start - bits.ones(start), end - bits.ones(end)
        return end - start


class Boundaries:
    """Where the units of a text end."""

    def __init__(self, text: str, unit: str = "line"):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        kinds = np.zeros(128, dtype=np.uint8)
        kinds[[ord(c) for c in CLASSES]] = list(CLASSES.values())
        self._matrix = WaveletMatrix(np.where(points < 128, kinds[np.minimum(points, 127)], 0))
        self._ends = UNITS[unit]
        full = self.before(len(text))
        self.count = full + (len(text) > 0 and self.before(len(text) - 1) == full)

    def before(self, end: int) -> int:
        """Units that end within the first ``end`` characters."""
        return sum(self._matrix.rank(kind, end) for kind in self._ends)

    def after_unit(self, n: int) -> int:
        """Characters in the first ``n`` units, by bisection on ranks."""
        low, high = 0, self._matrix.size
        while low < high:
            middle = (low + high) // 2
            if self.before(middle) < n:
                low = middle + 1
            else:
                high = middle
        return low


def cuts(text: Column, one: Column, other: Column, unit: str = "line") -> Column:
    """Struct of ``n`` (units of the text) and of ``first`` and ``second``, characters before its two cuts.

    ``one`` and ``other`` are draws (whole numbers from 0): a cut comes after as many units
    as the draw leaves when divided by n + 1. A null text counts as empty; null draws count as 0.
    """

    @F.arrow_udf("struct<n:bigint,first:bigint,second:bigint>")
    def find(texts: pa.Array, ones: pa.Array, others: pa.Array) -> pa.Array:
        rows = []
        for value, *draws in zip(texts, ones, others, strict=True):
            found = Boundaries(value.as_py() or "", unit)
            rows.append((found.count, *sorted(found.after_unit((draw.as_py() or 0) % (found.count + 1)) for draw in draws)))
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], ["n", "first", "second"])

    return find(text, one, other)


def form_of(text: Column, draw: Column, order_draw: Column, percent: int = 100, suffix_first_percent: int = 50) -> Column:
    """plain, psm (prefix, suffix, middle) or spm (suffix first), by two draws.

    Empty texts and those that hold one of the marks stay plain, as they could not be restored.
    """
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    plain = (text == "") | marked | (draw % 100 >= percent)
    return F.when(plain, "plain").when(order_draw % 100 < suffix_first_percent, "spm").otherwise("psm")


def rearranged(text: Column, form: Column, cut: Column) -> Column:
    """The text in its form, with a mark before each part."""
    first, second = cut["first"].cast("int"), cut["second"].cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, F.length(text)))
    return F.when(form == "plain", text).when(form == "spm", F.concat(suffix, prefix, middle)).otherwise(F.concat(prefix, suffix, middle))


def restored(output: Column, form: Column) -> Column:
    """The original text, from ``rearranged`` and its form alone."""

    def part(start: str, end: str | None) -> Column:
        rest = F.substring_index(output, start, -1)
        return rest if end is None else F.substring_index(rest, end, 1)

    spm = F.concat(part(PREFIX, MIDDLE), part(MIDDLE, None), part(SUFFIX, PREFIX))
    psm = F.concat(part(PREFIX, SUFFIX), part(MIDDLE, None), part(SUFFIX, MIDDLE))
    return F.when(form == "plain", output).when(form == "spm", spm).otherwise(psm)
