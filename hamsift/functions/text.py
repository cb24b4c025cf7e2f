"""Column expressions for message text and written labels.

All of these are built-in Spark SQL expressions, so they run inside the JVM and
whole-stage code generation; no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The token separators: space, tab, line feed, vertical tab, form feed and
# carriage return (Java's \s without the Unicode flag). No-break spaces and
# other Unicode spaces stay inside tokens.
WS = r"\s"
SEPARATORS = " \t\n\x0b\f\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Lower-case ``text`` and split it at every single separator character.

    Matches MLlib's ``Tokenizer``: each separator ends a token, so leading and
    doubled separators give empty tokens, while trailing empty tokens are dropped.
    ``''`` gives one empty token and separator-only text gives none. Null text
    counts as ``''``. Lower-casing is Spark's locale-independent Unicode mapping
    (dotted capital I becomes i plus U+0307, word-final capital sigma becomes ς).
    """
    t = F.lower(F.coalesce(_col(text), F.lit("")))
    stripped = F.rtrim(t, F.lit(SEPARATORS))
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, WS, -1))
    )


def label_int(written: str | Column) -> Column:
    """Parse a written class label into an int the way a lenient numeric cast does.

    White space is trimmed. An optional sign, digits and at most one '.' (with at
    least one digit or the '.') give the integer part, truncated toward zero:
    '1.9' -> 1, '+1' -> 1, '-0.5' -> 0, '.' -> 0. Anything else, and values outside
    the 32-bit range, give null.
    """
    t = F.regexp_replace(_col(written), r"^\s+|\s+\z", "")
    well_formed = t.rlike(r"^[+-]?(\d+\.?\d*|\.\d*)\z")
    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    digits = F.regexp_extract(t, r"^[+-]?(\d*)", 1)
    integral = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(well_formed, integral.try_cast("int"))


def verdict_label(verdict: str | Column) -> Column:
    """Meaning of a user's free-text verdict: 1 spam, 0 ham, null when unreadable.

    The verdict is trimmed of white space (line breaks included) and lower-cased;
    'spam' and '1' mean spam, 'ham', 'not spam' and '0' mean ham.
    """
    v = F.lower(F.regexp_replace(_col(verdict), r"^\s+|\s+\z", ""))
    return F.when(v.isin("spam", "1"), F.lit(1)).when(v.isin("ham", "not spam", "0"), F.lit(0))
