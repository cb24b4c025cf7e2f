"""Cleaning the labelled corpus: renaming, label parsing, class filters.

The corpus arrives as an export with columns ``x`` (text) and ``y`` (class as
written). These steps are projections and filters only: they never shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hamsift.functions.text import label_int

CLASSES = (0, 1)


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename the export's ``x``/``y`` to ``text``/``label``; values are untouched.

    A column that is absent is skipped, so input already named ``text``/``label``
    passes unchanged; other columns pass through.
    """
    mapping = mapping or {"x": "text", "y": "label"}
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def cast_label(df: DataFrame, column: str = "label") -> DataFrame:
    """Replace the written class in ``column`` by its integer value (null if malformed)."""
    return df.withColumn(column, label_int(column))


def labelled_messages(raw: DataFrame) -> DataFrame:
    """Raw export -> ``msg_id, text, label int``, one row per input row."""
    return cast_label(rename_columns(raw)).select("msg_id", "text", "label")


def filter_class(df: DataFrame, classes: int | tuple[int, ...] | list[int] = 1, column: str = "label") -> DataFrame:
    """Keep rows whose label is one of ``classes``; null and other labels drop out."""
    wanted = [classes] if isinstance(classes, int) else list(classes)
    return df.where(F.col(column).isin(wanted))


def corpus_rows(raw: DataFrame) -> DataFrame:
    """The training corpus: rows whose written class parses to 0 or 1."""
    return filter_class(labelled_messages(raw), CLASSES)


def invalid_label_rows(raw: DataFrame) -> DataFrame:
    """Rows the loader drops for their label, with the reason, for quarantine.

    reason: 'null_label' (y is null), 'bad_label' (y does not parse),
    'other_class' (y parses to an integer other than 0 and 1).
    """
    parsed = label_int("y")
    reason = (
        F.when(F.col("y").isNull(), F.lit("null_label"))
        .when(parsed.isNull(), F.lit("bad_label"))
        .when(~parsed.isin(*CLASSES), F.lit("other_class"))
    )
    return raw.select("msg_id", "y", reason.alias("reason")).where(F.col("reason").isNotNull())


def union_strata(parts: list[DataFrame]) -> DataFrame:
    """Concatenate class strata by column name, keeping every row (UNION ALL)."""
    return reduce(lambda a, b: a.unionByName(b), parts)
