"""Declared schemas of the operational tables.

Money and measures are ``decimal(18,4)`` so sums do not depend on partition
order; ids are 64-bit; ``run_ts`` is text compared by code point; audit
timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("budget", MONEY),
    T.StructField("created_at", T.TimestampType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sale_price", MONEY),
    T.StructField("unit_cost", MONEY),
    T.StructField("created_at", T.TimestampType()),
])

ADSET_SIMULATION = T.StructType([
    T.StructField("run_ts", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("adset_name", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("budget", MONEY),
    T.StructField("cpc", MONEY),
    T.StructField("cvr", MONEY),
    T.StructField("aov", MONEY),
    T.StructField("clicks", MONEY),
    T.StructField("conversions", MONEY),
    T.StructField("revenue", MONEY),
    T.StructField("margin", MONEY),
    T.StructField("created_at", T.TimestampType()),
])

AD_SIMULATION = T.StructType([
    T.StructField("ad_id", T.LongType()),
    T.StructField("run_ts", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("adset_name", T.StringType()),
    T.StructField("budget", T.StringType()),
    T.StructField("cpc", T.StringType()),
    T.StructField("aov", T.StringType()),
    T.StructField("clicks", T.StringType()),
    T.StructField("conversions", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("impresions", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SALE_RECORDS = T.StructType([
    T.StructField("sale_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("qty", MONEY),
    T.StructField("unit_price", MONEY),
    T.StructField("sold_at", T.TimestampType()),
    T.StructField("recorded_at", T.TimestampType()),
])

CAMPAIGN_UPDATES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("budget", MONEY),
    T.StructField("received_at", T.TimestampType()),
])

PRODUCT_UPDATES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("sale_price", MONEY),
    T.StructField("unit_cost", MONEY),
    T.StructField("received_at", T.TimestampType()),
])

SUPPLIERS = T.StructType([
    T.StructField("supplier_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ADSETS = T.StructType([
    T.StructField("adset_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("adset_name", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ADSET_PRODUCT = T.StructType([
    T.StructField("adset_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
])

TABLES: dict[str, T.StructType] = {
    "campaigns": CAMPAIGNS,
    "products": PRODUCTS,
    "adset_simulation": ADSET_SIMULATION,
    "ad_simulation": AD_SIMULATION,
    "sale_records": SALE_RECORDS,
    "campaign_updates": CAMPAIGN_UPDATES,
    "product_updates": PRODUCT_UPDATES,
    "suppliers": SUPPLIERS,
    "adsets": ADSETS,
    "adset_product": ADSET_PRODUCT,
}

# The twelve ad columns the snapshot job reads; created_at is left out.
AD_COLUMNS = ["ad_id", "run_ts", "campaign_id", "adset_name", "budget", "cpc", "aov",
              "clicks", "conversions", "category_id", "sku", "impresions"]

# The six text measures of the ad table.
AD_MEASURES = ["budget", "cpc", "aov", "clicks", "conversions", "impresions"]

ADSET_COLUMNS = [f.name for f in ADSET_SIMULATION.fields]
