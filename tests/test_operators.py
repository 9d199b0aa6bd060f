"""Typing to a declared schema, key assignment, partitioning invariance and plan shape."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from pyspark.sql import functions as F
from adpulse.operators.tables import assign_keys, conform_table, rank_by_margin
from adpulse.plans import ad_reports


def test_conform_defaults_omitted_columns_only(spark):
    clock = dt.datetime(2026, 5, 1, 12, 0)
    batch = spark.createDataFrame([("2026-01-01T06:00:00Z", 3, "a", 9, "S", None)],
                                  "run_ts string, campaign_id int, adset_name string, product_id int, sku string, "
                                  "budget string")
    row = conform_table(batch, "adset_simulation", F.lit(clock)).first()
    assert row["budget"] is None                      # explicit NULL kept
    assert row["clicks"] == Decimal("0.0000")         # omitted measure defaults to 0
    assert row["created_at"] == clock                 # omitted clock column gets the job's clock
    assert row["campaign_id"] == 3
    products = conform_table(spark.createDataFrame([("S1",)], "sku string"), "products", F.lit(clock)).first()
    assert products["sale_price"] is None             # no default declared: NULL, caught by the checks


def test_assign_keys_continues_above_the_target(spark):
    target = spark.createDataFrame([(5,), (12,)], "id long")
    new = spark.createDataFrame([("b",), ("a",), ("c",)], "name string")
    got = sorted((r["name"], r["id"]) for r in assign_keys(new, target, "id", [F.col("name")]).collect())
    assert got == [("a", 13), ("b", 14), ("c", 15)]
    empty = spark.createDataFrame([], "id long")
    assert sorted(r["id"] for r in assign_keys(new, empty, "id", [F.col("name")]).collect()) == [1, 2, 3]


def test_rank_by_margin(spark):
    df = spark.createDataFrame([(1, Decimal(5)), (2, Decimal(9)), (3, Decimal(5))],
                               "k long, total_margin decimal(38,4)")
    assert [r["k"] for r in rank_by_margin(df, ["k"]).collect()] == [2, 1, 3]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_run_read_pushes_the_run_filter(spark, small_root):
    text = ad_reports.latest_ad_kpis(spark, small_root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(run_ts), EqualTo(run_ts," in text
