"""Guarded ratios and exact decimal comparisons.

Each KPI has its own zero guard (some give 0, some NULL), so the guard is
always explicit. Ratios are computed in double precision; thresholds that
classify money are compared on exact decimals by cross-multiplying, which
avoids both division and double rounding at a boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def ratio(num: Column | str, den: Column | str, guard: Column, otherwise=None) -> Column:
    """``num / den`` in double when ``guard`` holds, else ``otherwise`` (NULL by default)."""
    value = as_double(num) / as_double(den)
    other = F.lit(otherwise).cast("double") if otherwise is not None else F.lit(None).cast("double")
    return F.when(guard, value).otherwise(other)


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """``num / den`` in double, 0 when the divisor is 0 or NULL."""
    d = F.col(den) if isinstance(den, str) else den
    return ratio(num, d, F.coalesce(d != 0, F.lit(False)), 0.0)


def times(col: Column | str, k: int) -> Column:
    """Exact multiple of a scale-8 decimal by a small whole number.

    The operand is narrowed just enough that the product still fits
    ``decimal(38, 8)``, so Spark never trims the scale of the result.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = len(str(abs(int(k))))
    return c.cast(f"decimal({37 - digits},8)") * F.lit(int(k)).cast(f"decimal({digits},0)")


def distinct_estimate(col: Column | str) -> Column:
    """Estimated distinct values of an integer column per group: exact for small groups, within about 1% for large ones."""
    sketch = F.hll_sketch_agg(col, F.lit(14))
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long")
