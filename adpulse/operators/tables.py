"""Typing batches to a table's declared schema, key assignment and report ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.joins import attach_one_row
from adpulse.operators.running import running_totals
from adpulse.schemas import TABLES

# Columns that default to 0 when a batch omits them, per table.
ZERO_DEFAULTS = {
    "campaigns": ["budget"],
    "campaign_updates": ["budget"],
    "adset_simulation": ["budget", "cpc", "cvr", "aov", "clicks", "conversions", "revenue", "margin"],
}
CLOCK_COLUMN = "created_at"


def conform_table(batch: DataFrame, table: str, now: Column | None = None) -> DataFrame:
    """Type a batch to ``table``'s declared schema, in declared column order.

    A column the batch omits gets its default: 0 for measures that have one,
    ``now`` (the job's clock) for ``created_at``, NULL otherwise. A column the
    batch carries keeps its values, NULLs included, so an explicit NULL is
    found by the required-value check instead of being hidden by a default.
    """
    schema: T.StructType = TABLES[table]
    clock = now if now is not None else F.current_timestamp()
    cols = []
    for f in schema.fields:
        if f.name in batch.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        elif f.name in ZERO_DEFAULTS.get(table, []):
            cols.append(F.lit(0).cast(f.dataType).alias(f.name))
        elif f.name == CLOCK_COLUMN:
            cols.append(clock.cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def assign_keys(new_rows: DataFrame, target: DataFrame, id_col: str, order: list[Column]) -> DataFrame:
    """Give each new row a unique id above the target's greatest, consecutive in ``order``.

    Positions come from the distributed running count, so numbering many new
    rows does not pass them through one task.
    """
    ranked = running_totals(new_rows, {"_pos": F.lit(1).cast("long")}, order)
    base = target.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_base"))
    out = attach_one_row(ranked, base).withColumn(id_col, F.col("_base") + F.col("_pos"))
    return out.drop("_pos", "_base")


def rank_by_margin(report: DataFrame, keys: list[str]) -> DataFrame:
    """Order a campaign or ad-set KPI report by total margin, largest first, ties by key."""
    return report.orderBy(F.col("total_margin").desc(), *[F.col(k).asc() for k in keys])
