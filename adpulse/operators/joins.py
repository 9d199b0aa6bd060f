"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key.

    Spark plans ``<=>`` as an ordinary hash or sort-merge join key, so this
    costs the same as a plain equi-join.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of a one-row frame (a global aggregate) to each row of ``df``.

    The row is computed once as a scalar subquery and read as a constant, so
    there is no join at all.
    """
    value = one_row.select(F.struct(*one_row.columns)).scalar()
    tmp = "_one_row"
    return df.withColumn(tmp, value).withColumns({c: F.col(tmp)[c] for c in one_row.columns}).drop(tmp)
