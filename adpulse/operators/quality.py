"""Declared table rules checked as Spark jobs.

Parquet tables enforce no constraints, so each rule (not NULL, not negative,
unique keys, existing references) is a job over the whole table. Every check
reads its table once: a row's broken rules become an array that is exploded,
and all keys of a table are checked by one grouped count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.schemas import ADSET_COLUMNS

NOT_NULL = "not_null"
NON_NEGATIVE = "non_negative"

# Required columns and non-negative columns per table.
REQUIRED = {
    "campaigns": ["campaign_id", "campaign_name", "budget", "created_at"],
    "products": ["product_id", "sku", "product_name", "sale_price", "unit_cost", "created_at"],
    "adset_simulation": ADSET_COLUMNS,
}
NON_NEGATIVE_COLUMNS = {"products": ["sale_price", "unit_cost"]}
ROW_ID = {"campaigns": "campaign_id", "products": "product_id", "adset_simulation": None}


def _violation(column: str, rule: str, broken: Column) -> Column:
    return F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def required_value_violations(df: DataFrame, table: str) -> DataFrame:
    """One row per row and broken not-null or non-negative rule."""
    checks = [_violation(c, NOT_NULL, F.col(c).isNull()) for c in REQUIRED[table]]
    checks += [_violation(c, NON_NEGATIVE, F.col(c) < 0) for c in NON_NEGATIVE_COLUMNS.get(table, [])]
    row_id = F.col(ROW_ID[table]).cast("bigint") if ROW_ID[table] else F.lit(None).cast("bigint")
    run_ts = F.col("run_ts") if table == "adset_simulation" else F.lit(None).cast("string")
    exploded = df.select(row_id.alias("row_id"), run_ts.alias("run_ts"),
                         F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return exploded.select(F.lit(table).alias("table_name"), "row_id", "run_ts",
                           F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("rule"))


def duplicate_keys(df: DataFrame, table: str, keys: dict[str, Column]) -> DataFrame:
    """Key values held by more than one row; ``keys`` maps key name to its text form.

    All keys of the table are checked by one grouped count over (key, value).
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("key_name"), value.alias("key_value"))
                      for name, value in keys.items()])
    kv = df.select(F.explode(pairs).alias("k")).select("k.key_name", "k.key_value") \
        .where(F.col("key_value").isNotNull())
    counted = kv.groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(F.lit(table).alias("table_name"), "key_name",
                                                      "key_value", "copies")


def missing_references(facts: DataFrame, campaigns: DataFrame, products: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL campaign or product id exists in no dimension row.

    One pass over the facts: both dimensions are left-joined as existence
    flags, and each row emits one output row per missing reference.
    """
    cols = ["run_ts", "campaign_id", "adset_name", "product_id"]
    known_c = campaigns.select("campaign_id", F.lit(True).alias("_known_campaign")).distinct()
    known_p = products.select("product_id", F.lit(True).alias("_known_product")).distinct()
    flagged = facts.select(*cols).join(known_c, "campaign_id", "left").join(known_p, "product_id", "left")
    missing = F.array_compact(F.array(
        F.when(F.col("campaign_id").isNotNull() & F.col("_known_campaign").isNull(), F.lit("campaign")),
        F.when(F.col("product_id").isNotNull() & F.col("_known_product").isNull(), F.lit("product"))))
    return flagged.select(*cols, F.explode(missing).alias("missing"))


def classify_facts(facts: DataFrame, campaigns: DataFrame, products: DataFrame) -> DataFrame:
    """Every fact row with ``reason``: NULL for clean rows, else the first rule it breaks."""
    known_c = campaigns.select("campaign_id", F.lit(True).alias("_known_campaign")).distinct()
    known_p = products.select("product_id", F.lit(True).alias("_known_product")).distinct()
    flagged = facts.join(known_c, "campaign_id", "left").join(known_p, "product_id", "left")
    any_null = F.lit(False)
    for c in ADSET_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    reason = (F.when(any_null, F.lit("null_value"))
              .when(F.col("_known_campaign").isNull(), F.lit("unknown_campaign"))
              .when(F.col("_known_product").isNull(), F.lit("unknown_product")))
    return flagged.select(*ADSET_COLUMNS, reason.alias("reason"))
