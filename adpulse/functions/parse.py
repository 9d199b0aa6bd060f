"""Parsing of measures that arrive as text.

A measure is a plain decimal number once surrounding white space is trimmed:
an optional sign, digits, and optionally a point followed by digits. Anything
else (NULL, empty, ``NaN``, ``N/A``, thousands separators, decimal commas)
counts as 0, matching how the ad snapshot treats unusable values. Everything
is a built-in expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.schemas import MONEY

# A plain decimal number (optional sign, digits, optional point with digits),
# with surrounding white space allowed; group 1 is the number itself.
PADDED_NUMBER = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"


def is_plain_number(col: Column | str) -> Column:
    """True when the text, trimmed, is a plain decimal number; NULL for NULL input."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(PADDED_NUMBER)


def parse_measure(col: Column | str, dtype: T.DataType = MONEY) -> Column:
    """Parse a text measure to ``dtype``; unparsable or NULL text gives 0."""
    c = F.col(col) if isinstance(col, str) else col
    number = F.regexp_extract(c, PADDED_NUMBER, 1)
    zero = F.lit(0).cast(dtype)
    return F.when(number != "", F.coalesce(number.try_cast(dtype), zero)).otherwise(zero)


def is_bad_text(col: Column | str) -> Column:
    """True when the text is present but does not parse (blank text counts as bad)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.coalesce(is_plain_number(c), F.lit(False))


def to_number_or_zero(col: Column | str, dtype: T.DataType = MONEY) -> Column:
    """A typed measure with NULL counted as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast(dtype), F.lit(0).cast(dtype))


def whole_or_zero(col: Column | str) -> Column:
    """A measure truncated toward zero to a whole number, NULL counted as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("long"), F.lit(0).cast("long"))
