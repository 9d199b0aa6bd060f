"""Profit reports against their reference SQL, and the laws that they keep."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adpulse.plans import profit as P
from adpulse.schemas import PRODUCT_UPDATES, PRODUCTS, SALE_RECORDS
from adpulse.sources.tables import read_table
from comparing import assert_same_rows, assert_schema

CASES = [(P.sales_attribution, P.SALES_ATTRIBUTION_SQL), (P.monthly_product_profit, P.MONTHLY_PRODUCT_PROFIT_SQL),
         (P.sales_margin_as_sold, P.SALES_MARGIN_AS_SOLD_SQL)]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, root), sql, root) > 0


def test_schemas(spark, odd_root):
    assert_schema(P.sales_attribution(spark, odd_root), "campaign_id bigint, ad_spend decimal(38,4), attributed_revenue double, sales_roas double")
    assert_schema(P.monthly_product_profit(spark, odd_root), "product_id bigint, month string, revenue decimal(38,8), "
                  "cost_of_goods decimal(38,8), ad_spend decimal(38,4), profit decimal(38,8)")
    assert_schema(P.sales_margin_as_sold(spark, odd_root), "product_id bigint, revenue decimal(38,8), cost_of_goods decimal(38,8), "
                  "profit decimal(38,8), margin_pct double")


def test_attributed_revenue_adds_up_to_all_sales(spark, odd_root):
    sales = read_table(spark, odd_root, "sale_records")
    worth = sales.agg(F.sum(F.col("qty") * F.col("unit_price"))).first()[0]
    rows = P.sales_attribution(spark, odd_root).collect()
    assert sum(r["attributed_revenue"] for r in rows) == pytest.approx(float(worth))
    assert [r["campaign_id"] for r in rows].count(None) == 1
    nothing = P.attribute_sales(sales.limit(0), read_table(spark, odd_root, "adset_simulation").limit(0)).collect()
    assert [tuple(r) for r in nothing] == [(None, 0, 0.0, None)]


def test_costs_hold_from_the_instant_they_were_received(spark):
    at = lambda minute: datetime(2026, 1, 5, 12, minute, tzinfo=timezone.utc)
    products = spark.createDataFrame([(1, "a", "A", Decimal(9), Decimal(1), at(0)), (2, "b", "B", Decimal(9), None, at(0))], PRODUCTS)
    update = lambda batch, cost, minute: (batch, "a", "A", Decimal(9), Decimal(cost), at(minute))
    # Batches 4 and 3 arrive together, so the later number counts; batch 5 is refused for its negative cost.
    updates = spark.createDataFrame([update(2, 2, 10), update(4, 4, 20), update(3, 3, 20), update(5, -5, 30)], PRODUCT_UPDATES)
    sales = spark.createDataFrame([(i, 1, Decimal(10 ** i), Decimal(5), at(m), at(m)) for i, m in enumerate((9, 10, 19, 20, 40))]
                                  + [(9, 2, None, Decimal(5), at(9), at(9))], SALE_RECORDS)
    rows = {r["product_id"]: r for r in P.margin_as_sold(sales, P.price_history(products, updates)).collect()}
    assert rows[1]["cost_of_goods"] == 1 + 2 * 10 + 2 * 100 + 4 * 1000 + 4 * 10000
    assert (rows[2]["cost_of_goods"], rows[2]["margin_pct"]) == (0, None)  # no line adds, so no cost is missing
    unchanged = P.margin_as_sold(sales, P.price_history(products, updates.limit(0))).where("product_id = 1").first()
    assert unchanged["cost_of_goods"] == 11111
