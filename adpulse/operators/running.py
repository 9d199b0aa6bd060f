"""Running totals in a global order that scale past one partition.

A running sum over a whole table (or over a hot group of it) in one window
partition puts every row in one task. Instead the rows are range-partitioned
on the full sort order, with a per-row sequence number as the last tie-break
so even a group of identical rows is spread over many buckets. The
partitioned rows are checkpointed so bucket membership is fixed, each bucket's
total is summed, the bucket totals (a few thousand rows) give every bucket its
offset, and a window inside each bucket adds the offset to a local running
sum. That equals the single-window result exactly, with a ROWS frame.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.joins import join_null_safe
from adpulse.session import checkpoint_root

DEFAULT_ROWS_PER_BUCKET = 500_000

_SEQ = "_rt_seq"
_BUCKET = "_rt_bucket"


def _sum_type(df: DataFrame, value: Column | str) -> str:
    dtype = df.select(F.sum(value)).schema.fields[0].dataType
    return dtype.simpleString()


def _add_exact(a: Column, b: Column, dtype: str) -> Column:
    """a + b without the scale loss of adding two decimal(38, s) values."""
    if dtype.startswith("decimal"):
        scale = int(dtype.split(",")[1].rstrip(")"))
        narrow = f"decimal(37,{scale})"
        return (a.cast(narrow) + b.cast(narrow)).cast(dtype)
    return (a + b).cast(dtype)


def running_totals(df: DataFrame, sums: dict[str, Column | str], order: list[Column],
                   partition_by: list[str] | None = None,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                   row_count: int | None = None) -> DataFrame:
    """Add one column per entry of ``sums``: the total of that value over the rows
    of the same ``partition_by`` group from the first row through this one in ``order``.

    ``sums`` maps an output column name to the value column or expression;
    NULL values count as 0. Rows tied on every ``order`` column are taken in an
    arbitrary but fixed order.
    The rows are dealt to one bucket per ``rows_per_bucket`` rows, so the plan is the
    same at every size. ``row_count`` may pass the number of rows if it is known.
    """
    groups = list(partition_by or [])
    # NULL values count as 0.
    sums = {out: F.coalesce(F.col(v) if isinstance(v, str) else v, F.lit(0)) for out, v in sums.items()}
    n = row_count if row_count is not None else df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    checkpoint_root(df.sparkSession)
    keyed = df.withColumn(_SEQ, F.monotonically_increasing_id())
    range_keys = [F.col(g).asc_nulls_first() for g in groups] + list(order) + [F.col(_SEQ).asc()]
    ranged = (keyed.repartitionByRange(buckets, *range_keys)
              .withColumn(_BUCKET, F.spark_partition_id())
              .checkpoint(eager=True))

    value_cols = {out: (F.col(v) if isinstance(v, str) else v) for out, v in sums.items()}
    dtypes = {out: _sum_type(ranged, v) for out, v in value_cols.items()}
    totals = ranged.groupBy(_BUCKET, *groups).agg(
        *[F.sum(v).alias(f"_bt_{out}") for out, v in value_cols.items()])
    before = Window.partitionBy(*[F.col(g) for g in groups] or [F.lit(0)]) \
        .orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_BUCKET, *groups, *[
        F.coalesce(F.sum(f"_bt_{out}").over(before), F.lit(0).cast(dtypes[out])).alias(f"_off_{out}")
        for out in value_cols])
    joined = join_null_safe(ranged, offsets, [_BUCKET, *groups])
    inside = Window.partitionBy(_BUCKET, *groups).orderBy(*order, F.col(_SEQ)) \
        .rowsBetween(Window.unboundedPreceding, 0)
    out = joined.withColumns({
        name: _add_exact(F.col(f"_off_{name}"), F.sum(v).over(inside), dtypes[name])
        for name, v in value_cols.items()})
    return out.drop(_SEQ, _BUCKET, *[f"_off_{name}" for name in value_cols])
