"""Helpers for expressions over array columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once for each row, however often the body names it.

    An expression that stands inside a function over array elements would otherwise be worked out
    again for every element.
    """
    return F.transform(F.array(value), body)[0]
