"""Column expressions for codes, missing values and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel that upstream processors write for a missing measurement.
MISSING_SENTINEL = -123456.0

# Gender codes of the study manifests and their decoded words.
GENDER_CODES = {"0": "MALE", "1": "FEMALE", "4": "OTHER"}

# Number pattern with room for every digit of the smallest double.
POSITIONAL = "0." + "#" * 340


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: str | Column) -> Column:
    """True for a non-null, non-NaN double."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def clean_missing(c: str | Column) -> Column:
    """NaN and the missing-value sentinel become null; other values pass."""
    c = col_of(c)
    return F.when(~F.isnan(c) & (c != F.lit(MISSING_SENTINEL)), c)


def is_valid_measurement(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(MISSING_SENTINEL))


def decode_gender(c: str | Column) -> Column:
    """Map the exact codes 0, 1 and 4 to words; every other value passes through."""
    c = col_of(c)
    expr = c
    for code, word in reversed(list(GENDER_CODES.items())):
        expr = F.when(c == F.lit(code), F.lit(word)).otherwise(expr)
    return expr


def plain_number_string(c: str | Column) -> Column:
    """Format any double as text without scientific notation that reads back as the same double.

    The shortest form (``cast(x as string)``) is already positional in
    [1e-3, 1e7); other finite values are written out in full.  NaN and
    infinities keep their names; null stays null.
    """
    x = col_of(c).cast("double")
    text = x.cast("string")
    short = F.when(text.endswith(".0"), F.substring(text, F.lit(1), F.length(text) - 2)).otherwise(text)
    full = F.call_function("format_number", x, F.lit(POSITIONAL))
    return F.when(text.contains("E"), full).otherwise(short)
