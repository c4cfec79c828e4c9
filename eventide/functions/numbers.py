"""Reading event values as numbers.

A value counts as numeric when, with surrounding white space removed, it is an
optionally signed decimal -- digits with single underscores allowed between
digits, an optional point and an optional exponent -- or one of ``inf``,
``infinity`` and ``nan`` in any case.  Anything else (``on``, ``1d``, ``0x10``,
JSON booleans or objects, the empty string) is not a number.

Spark's own string-to-double cast accepts forms such as ``1d`` and rejects
``1_001``, so the text is first checked against the grammar above and only then
cast, with underscores removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS = r"[0-9](?:_?[0-9])*"
# Signed decimal with optional fraction and exponent; underscores only between digits.
DECIMAL_PATTERN = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
# Special floating-point words, any case, optional sign.
SPECIAL_PATTERN = r"^(?i)[+-]?(?:inf|infinity|nan)$"


# White space as in regular expressions' \s: blank, tab, newline, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_numeric_text(col: Column) -> Column:
    """True when the text reads as a number under the grammar above; false for null."""
    t = strip_space(col)
    return F.coalesce(t.rlike(DECIMAL_PATTERN) | t.rlike(SPECIAL_PATTERN), F.lit(False))


def parse_number(col: Column) -> Column:
    """The text as a double (NaN and infinities kept), or null when it is not numeric."""
    t = strip_space(col)
    low = F.lower(t)
    special = (
        F.when(low.contains("nan"), F.lit(float("nan")))
        .when(low.startswith("-"), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(t.rlike(DECIMAL_PATTERN), F.regexp_replace(t, "_", "").try_cast("double"))
        .when(t.rlike(SPECIAL_PATTERN), special)
        .otherwise(F.lit(None).cast("double"))
    )


# Optionally signed integer; underscores only between digits.
INTEGER_PATTERN = rf"^[+-]?{_DIGITS}$"


def parse_integer(col: Column, dtype: str = "long") -> Column:
    """The trimmed text as an integer (underscores between digits allowed), else null."""
    t = strip_space(col)
    return F.when(t.rlike(INTEGER_PATTERN), F.regexp_replace(t, "_", "").try_cast(dtype))


def is_finite(col: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))
