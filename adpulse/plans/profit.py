"""What sales earned after their costs: by campaign, by month, and at the costs of the day.

Sale lines and ad-set facts are summed per product and day or month before they meet, so a
product that sells or advertises a lot costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.ratios import as_double
from adpulse.operators.products import line_revenue, utc_date
from adpulse.operators.upsert import PRODUCT_UPSERT, rejected_batches
from adpulse.session import new_work_dir
from adpulse.sources.sinks import write_parquet
from adpulse.sources.tables import read_table

EXACT = "decimal(38,8)"
TERM = "decimal(36,8)"  # sums and differences of a few of these keep all eight decimals
UNITS = "decimal(19,4)"  # times a decimal(18,4) price fills decimal(38,8)


def _total(col: Column | str, kind: str = EXACT) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(kind)


def attribute_sales(sales: DataFrame, facts: DataFrame) -> DataFrame:
    """Each product's sales of a day, split among the campaigns that advertised it that day.

    The split follows summed conversions. What no campaign advertised, or has no product, goes to
    campaign_id NULL, so the parts add up to all sales. Every campaign of the facts has a row.
    """
    keys = ["product_id", "day"]
    sold = sales.withColumns({"day": utc_date("sold_at").cast("string"), "_worth": line_revenue(sales)}) \
        .groupBy(*keys).agg(_total("_worth").alias("worth"))
    shares = facts.where((F.col("conversions") > 0) & F.col("campaign_id").isNotNull()) \
        .groupBy("product_id", F.left("run_ts", F.lit(10)).alias("day"), "campaign_id").agg(F.sum("conversions").alias("won"))
    # One row per campaign, product and day here.
    shares = shares.withColumn("share", as_double("won") / F.sum(as_double("won")).over(Window.partitionBy(*keys)))
    parts = sold.join(shares, keys, "left").select(
        "campaign_id", F.lit(0).cast("decimal(38,4)").alias("ad_spend"),
        (as_double("worth") * F.coalesce("share", F.lit(1.0))).alias("attributed_revenue"))
    spent = facts.groupBy("campaign_id").agg(_total("budget", "decimal(38,4)").alias("ad_spend")).withColumn("attributed_revenue", F.lit(0.0))
    nobody = sales.sparkSession.range(1).select(F.lit(None).cast("long"), F.lit(0).cast("decimal(38,4)"), F.lit(0.0))
    out = spent.union(parts).union(nobody).groupBy("campaign_id").agg(
        F.sum("ad_spend").cast("decimal(38,4)").alias("ad_spend"), F.sum("attributed_revenue").alias("attributed_revenue"))
    return out.withColumn("sales_roas", F.when(F.col("ad_spend") > 0, F.col("attributed_revenue") / as_double("ad_spend")))


def sales_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Sales revenue of each campaign's products on the days it advertised them, against its ad spend."""
    return attribute_sales(read_table(spark, root, "sale_records"), read_table(spark, root, "adset_simulation"))


def _adding(sales: DataFrame) -> Column:
    """Whether a sale line adds to the sums: its quantity and price are known."""
    return sales["qty"].isNotNull() & sales["unit_price"].isNotNull()


def monthly_profit(sales: DataFrame, products: DataFrame, facts: DataFrame) -> DataFrame:
    """Revenue, cost of goods, ad spend and profit per product and month of sale or run, exact.

    An unknown cost makes cost and profit NULL, except in months without sales that add to the sums.
    """
    zero = lambda kind: F.lit(0).cast(kind)
    lines = sales.select("product_id", F.left(utc_date("sold_at").cast("string"), F.lit(7)).alias("month"), line_revenue(sales).alias("revenue"),
                         F.when(_adding(sales), F.col("qty")).alias("units"), _adding(sales).cast("long").alias("lines"),
                         zero("decimal(18,4)").alias("spend"))
    runs = facts.select("product_id", F.left("run_ts", F.lit(7)).alias("month"), zero(EXACT), zero("decimal(18,4)"), zero("long"), "budget")
    months = lines.union(runs).where(F.col("product_id").isNotNull()).groupBy("product_id", "month").agg(
        _total("revenue").alias("revenue"), _total("units", UNITS).alias("units"), F.sum("lines").alias("lines"),
        _total("spend", "decimal(38,4)").alias("ad_spend"))
    out = months.join(products.select("product_id", "unit_cost"), "product_id", "left").withColumn(
        "cost_of_goods", F.when(F.col("lines") == 0, zero(EXACT)).otherwise((F.col("units") * F.col("unit_cost")).cast(EXACT)))
    profit = F.col("revenue").cast(TERM) - F.col("cost_of_goods").cast(TERM) - F.col("ad_spend").cast("decimal(32,4)")
    return out.select("product_id", "month", "revenue", "cost_of_goods", "ad_spend", profit.cast(EXACT).alias("profit"))


def monthly_product_profit(spark: SparkSession, root: str) -> DataFrame:
    """What each product earned per month after cost of goods and advertising."""
    return monthly_profit(*(read_table(spark, root, t) for t in ("sale_records", "products", "adset_simulation")))


def price_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """(product_id, effective_at, batch_id, sale_price, unit_cost): each price a product has had.

    Catalogue prices hold from the start (effective_at and batch_id NULL). An accepted update batch
    changes every product of its skus once it has been received whole.
    """
    good = updates.join(rejected_batches(updates, PRODUCT_UPSERT).select("batch_id"), "batch_id", "left_anti")
    received = updates.groupBy("batch_id").agg(F.max("received_at").alias("effective_at"))
    changes = good.select("batch_id", "sku", "sale_price", "unit_cost").join(received, "batch_id")
    columns = ["product_id", "effective_at", "batch_id", "sale_price", "unit_cost"]
    start = products.select("product_id", F.lit(None).cast("timestamp").alias("effective_at"), F.lit(None).cast("long").alias("batch_id"),
                            "sale_price", "unit_cost")
    return start.unionByName(products.select("product_id", "sku").join(changes, "sku").select(*columns))


def margin_as_sold(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue, cost and margin per product, with the unit cost in force at each sale.

    A product's costs, in order, travel as one short list, so its sales aren't multiplied or sorted.
    """
    # Compared in this order; NULL, the start, comes first.
    costs = history.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.unix_micros("effective_at"), F.lit(-(1 << 63))).alias("since"), F.coalesce("batch_id", F.lit(-(1 << 63))).alias("batch"),
        F.col("unit_cost").alias("cost")))).alias("costs"))
    lines = sales.where(F.col("product_id").isNotNull()).select(
        "product_id", F.unix_micros("sold_at").alias("at"), F.when(_adding(sales), F.col("qty")).alias("qty"), line_revenue(sales).alias("revenue"))
    in_force = F.element_at(F.filter("costs", lambda x: x["since"] <= F.col("at")), -1)["cost"]
    out = lines.join(costs, "product_id", "left").withColumn("cost", (F.col("qty") * in_force).cast(EXACT)).groupBy("product_id").agg(
        _total("revenue").alias("revenue"), _total("cost").alias("_cost"), F.count("qty").alias("_lines"), F.count("cost").alias("_known"))
    out = out.withColumn("cost_of_goods", F.when(F.col("_lines") == F.col("_known"), F.col("_cost")))
    out = out.withColumn("profit", (F.col("revenue").cast(TERM) - F.col("cost_of_goods").cast(TERM)).cast(EXACT))
    return out.select("product_id", "revenue", "cost_of_goods", "profit",
                      F.when(F.col("revenue") > 0, as_double("profit") / as_double("revenue") * 100).alias("margin_pct"))


def sales_margin_as_sold(spark: SparkSession, root: str) -> DataFrame:
    """Each product's actual margin at the costs of the day; also writes the price history."""
    history = price_history(read_table(spark, root, "products"), read_table(spark, root, "product_updates"))
    path = write_parquet(history, f"{new_work_dir(spark, 'price-history')}/price_history")
    return margin_as_sold(read_table(spark, root, "sale_records"), spark.read.schema(history.schema).parquet(path))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Sales per campaign and what its advertising cost.
SALES_ATTRIBUTION_SQL = """
WITH sold AS (SELECT product_id, strftime(sold_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS sale_day,
                     coalesce(CAST(sum(qty * unit_price) AS DOUBLE), 0) AS worth FROM sale_records GROUP BY 1, 2),
won AS (SELECT product_id, left(run_ts, 10) AS sale_day, campaign_id, CAST(sum(conversions) AS DOUBLE) AS n
        FROM adset_simulation WHERE conversions > 0 AND campaign_id IS NOT NULL GROUP BY 1, 2, 3),
total AS (SELECT product_id, sale_day, sum(n) AS n FROM won GROUP BY 1, 2),
part AS (SELECT won.campaign_id, sold.worth * coalesce(won.n / total.n, 1) AS revenue
         FROM sold LEFT JOIN total USING (product_id, sale_day) LEFT JOIN won USING (product_id, sale_day)),
every AS (SELECT campaign_id, budget, CAST(0 AS DOUBLE) AS revenue FROM adset_simulation
          UNION ALL SELECT campaign_id, 0, revenue FROM part UNION ALL SELECT NULL, 0, 0)
SELECT campaign_id, CAST(coalesce(sum(budget), 0) AS DECIMAL(38,4)) AS ad_spend, sum(revenue) AS attributed_revenue,
       CASE WHEN sum(budget) > 0 THEN sum(revenue) / CAST(sum(budget) AS DOUBLE) END AS sales_roas
FROM every GROUP BY campaign_id"""

# Profit per product and month.
MONTHLY_PRODUCT_PROFIT_SQL = """
WITH sold AS (SELECT s.product_id, strftime(sold_at AT TIME ZONE 'UTC', '%Y-%m') AS sale_month,
                     CAST(coalesce(sum(qty * unit_price), 0) AS DECIMAL(38,8)) AS revenue,
                     CASE WHEN count(qty * unit_price) = 0 THEN 0
                          WHEN count(p.unit_cost) > 0 THEN sum(CASE WHEN unit_price IS NOT NULL THEN qty * unit_cost END)
                     END AS cost
              FROM sale_records s LEFT JOIN products p USING (product_id) WHERE s.product_id IS NOT NULL GROUP BY 1, 2),
spent AS (SELECT product_id, left(run_ts, 7) AS sale_month, coalesce(sum(budget), 0) AS spend
          FROM adset_simulation WHERE product_id IS NOT NULL GROUP BY 1, 2)
SELECT product_id, sale_month AS month, coalesce(revenue, 0) AS revenue,
       CAST(CASE WHEN sold.product_id IS NULL THEN 0 ELSE cost END AS DECIMAL(38,8)) AS cost_of_goods,
       CAST(coalesce(spend, 0) AS DECIMAL(38,4)) AS ad_spend,
       CAST(coalesce(revenue, 0) - CASE WHEN sold.product_id IS NULL THEN 0 ELSE cost END - coalesce(spend, 0) AS DECIMAL(38,8)) AS profit
FROM sold FULL JOIN spent USING (product_id, sale_month)"""

# Margin per product at the unit cost in force at each sale.
SALES_MARGIN_AS_SOLD_SQL = """
WITH bad AS (SELECT batch_id FROM product_updates GROUP BY batch_id
             HAVING count(sku) > count(DISTINCT sku) OR bool_or(sku IS NULL OR product_name IS NULL OR sale_price IS NULL
                    OR unit_cost IS NULL OR sale_price < 0 OR unit_cost < 0)),
batch AS (SELECT batch_id, max(received_at) AS since FROM product_updates WHERE batch_id NOT IN (FROM bad) GROUP BY 1),
line AS (SELECT s.rowid AS line, s.product_id, qty, unit_price, sold_at, p.sku, p.unit_cost
         FROM (SELECT row_number() OVER () AS rowid, * FROM sale_records WHERE product_id IS NOT NULL) s LEFT JOIN products p USING (product_id)),
later AS (SELECT line, arg_max(u.unit_cost, (b.since, b.batch_id)) AS cost
          FROM line JOIN product_updates u USING (sku) JOIN batch b ON b.batch_id = u.batch_id AND b.since <= sold_at GROUP BY line),
costed AS (SELECT product_id, qty, unit_price, coalesce(later.cost, unit_cost) AS cost FROM line LEFT JOIN later USING (line)),
total AS (SELECT product_id, CAST(coalesce(sum(qty * unit_price), 0) AS DECIMAL(38,8)) AS revenue,
                 CASE WHEN count(*) FILTER (WHERE qty * unit_price IS NOT NULL AND cost IS NULL) = 0
                      THEN CAST(coalesce(sum(qty * cost) FILTER (WHERE unit_price IS NOT NULL), 0) AS DECIMAL(38,8)) END AS cost_of_goods
          FROM costed GROUP BY product_id)
SELECT product_id, revenue, cost_of_goods, CAST(revenue - cost_of_goods AS DECIMAL(38,8)) AS profit,
       CASE WHEN revenue > 0 THEN CAST(revenue - cost_of_goods AS DOUBLE) / CAST(revenue AS DOUBLE) * 100 END AS margin_pct
FROM total"""
