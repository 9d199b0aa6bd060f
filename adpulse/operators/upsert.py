"""Upserts of ordered update batches without MERGE.

Batches apply one at a time in ascending ``batch_id``: a bad batch is
rejected whole; otherwise each row updates every target row with the same
match key or, for a key not yet present, inserts a row with the next free id.
Replaying that loop batch by batch would be one job per batch. The same
result follows from set operations over all batches at once:

* whether a batch is bad depends only on its own rows;
* a key's final values are those of the last good batch that holds it;
* a key is inserted by the first good batch that holds it when the target
  does not; its id is the target's greatest id plus its position among all
  inserted keys ordered by (first batch, key in code-point order).

Applying the same batches again changes nothing, since every key then exists
and receives the same final values. The target is returned as a new
DataFrame, to be written to a new location.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.operators.tables import assign_keys, conform_table


@dataclass(frozen=True)
class UpsertSpec:
    key: str                 # match key, compared exactly
    id_col: str              # generated id of the target
    values: list[str]        # columns set by an update
    required: list[str]      # a NULL here rejects the batch
    non_negative: list[str]  # a negative value here rejects the batch
    columns: list[str]       # target columns, in order
    updates: str             # table whose schema types the batches


CAMPAIGN_UPSERT = UpsertSpec(
    key="campaign_name", id_col="campaign_id", values=["budget"],
    required=["campaign_name", "budget"], non_negative=[],
    columns=["campaign_id", "campaign_name", "budget", "created_at"], updates="campaign_updates")

PRODUCT_UPSERT = UpsertSpec(
    key="sku", id_col="product_id", values=["product_name", "sale_price", "unit_cost"],
    required=["sku", "product_name", "sale_price", "unit_cost"], non_negative=["sale_price", "unit_cost"],
    columns=["product_id", "sku", "product_name", "sale_price", "unit_cost", "created_at"],
    updates="product_updates")

REPEATED_KEY = "repeated_key"
NULL_VALUE = "null_value"
NEGATIVE_VALUE = "negative_value"


def rejected_batches(updates: DataFrame, spec: UpsertSpec) -> DataFrame:
    """Bad batches with the first reason that applies: repeated key, NULL value, negative value."""
    per_key = updates.groupBy("batch_id", spec.key).agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_key.where(F.col(spec.key).isNotNull() & (F.col("_n") > 1)) \
        .select("batch_id").distinct().withColumn("_repeated", F.lit(True))
    null_any = F.lit(False)
    for c in spec.required:
        null_any = null_any | F.col(c).isNull()
    neg_any = F.lit(False)
    for c in spec.non_negative:
        neg_any = neg_any | F.coalesce(F.col(c) < 0, F.lit(False))
    flags = updates.groupBy("batch_id").agg(F.max(null_any.cast("int")).alias("_null"),
                                            F.max(neg_any.cast("int")).alias("_neg"))
    flags = flags.join(repeated, "batch_id", "left")
    reason = (F.when(F.col("_repeated"), F.lit(REPEATED_KEY))
              .when(F.col("_null") == 1, F.lit(NULL_VALUE))
              .when(F.col("_neg") == 1, F.lit(NEGATIVE_VALUE)))
    return flags.select("batch_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def apply_batches(target: DataFrame, updates: DataFrame, spec: UpsertSpec,
                  now: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Return (new target, rejected batches) after applying every batch in order.

    Batches are typed first: a campaign batch without budgets sets them to 0, any other missing
    column counts as NULL.
    """
    updates = conform_table(updates, spec.updates)
    rejected = rejected_batches(updates, spec)
    good = updates.join(rejected.select("batch_id"), "batch_id", "left_anti")
    latest = F.max_by(F.struct(*[F.col(c) for c in spec.values]), F.col("batch_id"))
    finals = good.groupBy(spec.key).agg(F.min("batch_id").alias("_first_batch"), latest.alias("_new"))

    existing = target.select(spec.key).distinct()
    matched = target.join(finals.select(spec.key, "_new", F.lit(True).alias("_matched")), spec.key, "left")
    kept = matched.select(*[
        F.when(F.col("_matched"), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in spec.values
        else F.col(c) for c in spec.columns])

    fresh = finals.join(existing, spec.key, "left_anti")
    keyed = assign_keys(fresh, target, spec.id_col, [F.col("_first_batch").asc(), F.col(spec.key).asc()])
    clock = now if now is not None else F.current_timestamp()
    inserted = keyed.select(*[
        F.col(c) if c in (spec.id_col, spec.key)
        else F.col(f"_new.{c}").alias(c) if c in spec.values
        else clock.cast("timestamp").alias(c) for c in spec.columns])
    return kept.unionByName(inserted), rejected
