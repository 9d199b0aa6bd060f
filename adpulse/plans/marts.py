"""By-name marts: facts enriched with campaign and product names, rolled up by name.

The mart job lands the sources, snapshots them, joins names onto the facts
and rolls them up. Only the dimension an output needs is joined: the ad-set
and campaign marts need campaign names, the top-product mart product names.
Marts sum the facts per id first and join names onto those partial totals;
only the row-level enrichment joins every fact. Spark broadcasts a dimension
when its statistics show it is small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.hashing import DEFAULT_SEED
from adpulse.operators.kpis import (GLOBAL_COLUMNS, by_name_measures, global_kpis, impute_impressions_by_name,
                                    roll_up, six_totals, top_products)
from adpulse.schemas import ADSET_COLUMNS, TABLES
from adpulse.session import new_work_dir, run_concurrently
from adpulse.sources.landing import (DEFAULT_TABLES, REQUIRED_TABLE, extract_status, extract_tables,
                                     snapshot_status, snapshot_tables)
from adpulse.sources.sinks import ensure_database, replace_table
from adpulse.sources.tables import EmptyInputError, read_table

NAME_KEYS = ["adset_name", "campaign_name"]


def enrich(facts: DataFrame, campaigns: DataFrame, products: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every fact row with campaign_name, product_name and rounded simulated impressions."""
    c = campaigns.select("campaign_id", "campaign_name")
    p = products.select("product_id", "product_name")
    out = facts.join(c, "campaign_id", "left").join(p, "product_id", "left")
    out = impute_impressions_by_name(out, seed)
    return out.select(*ADSET_COLUMNS, "campaign_name", "product_name", "simulated_impressions")


def mart_adset(facts: DataFrame, campaigns: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Six totals per (adset_name, campaign_name); facts of unknown campaigns drop out.

    Facts are first summed per (campaign_id, adset_name), where the hash-based
    impressions are still per row; only those partial totals meet the campaign
    table. A campaign id has one name, so rolling the named partial totals up
    to (adset_name, campaign_name) gives the same sums as joining every row.
    """
    rows = facts.where(F.col("adset_name").isNotNull() & F.col("campaign_id").isNotNull())
    partial = six_totals(by_name_measures(impute_impressions_by_name(rows, seed)),
                         ["campaign_id", "adset_name"], count_type="decimal(38,4)")
    names = campaigns.select("campaign_id", "campaign_name").where(F.col("campaign_name").isNotNull())
    return roll_up(partial.join(names, "campaign_id", "inner"), NAME_KEYS, count_type="decimal(38,4)")


def mart_campaign(adset_mart: DataFrame) -> DataFrame:
    return roll_up(adset_mart, ["campaign_name"], count_type="decimal(38,4)")


def mart_global(campaign_mart: DataFrame) -> DataFrame:
    return global_kpis(campaign_mart, count_type="decimal(38,4)").select(*GLOBAL_COLUMNS)


def top_product_names(facts: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Top k product names by stored revenue; products sharing a name merge.

    Revenue and conversions are summed per product id before the catalogue
    join, so only one row per product meets the product table.
    """
    per_product = facts.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("revenue").alias("m_revenue"), F.sum("conversions").alias("m_conversions"))
    p = products.select("product_id", "product_name").where(F.col("product_name").isNotNull())
    return top_products(per_product.join(p, "product_id", "inner"), "product_name", "decimal(38,4)", k)


def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "adset_simulation"), read_table(spark, root, "campaigns"),
            read_table(spark, root, "products"))


# ------------------------------------------------------------------ report functions

def enrich_adsets(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with its campaign name, product name and rounded simulated impressions."""
    return enrich(*_tables(spark, root))


def mart_adset_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Six KPI totals per ad-set name and campaign name, fractions kept."""
    facts, campaigns, _ = _tables(spark, root)
    return mart_adset(facts, campaigns)


def mart_campaign_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Six KPI totals per campaign name, rolled up from the ad-set mart."""
    facts, campaigns, _ = _tables(spark, root)
    return mart_campaign(mart_adset(facts, campaigns))


def mart_global_by_name(spark: SparkSession, root: str) -> DataFrame:
    """One row of global KPIs from the by-name campaign mart."""
    facts, campaigns, _ = _tables(spark, root)
    return mart_global(mart_campaign(mart_adset(facts, campaigns)))


def top_products_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The ten product names with the most stored ad-set revenue."""
    facts, _, products = _tables(spark, root)
    return top_product_names(facts, products)


def check_adset_links(spark: SparkSession, root: str) -> DataFrame:
    """Fact (campaign_id, adset_name) pairs that no defined ad set carries.

    Facts are reduced to one row per pair before the anti-join, so only the
    distinct pairs meet the ad-set table.
    """
    facts = read_table(spark, root, "adset_simulation").where(
        F.col("campaign_id").isNotNull() & F.col("adset_name").isNotNull())
    pairs = facts.groupBy("campaign_id", "adset_name").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.countDistinct("run_ts").alias("runs"))
    adsets = read_table(spark, root, "adsets").select("campaign_id", "adset_name")
    return pairs.join(adsets, ["campaign_id", "adset_name"], "left_anti")


def landed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Land the operational tables in a fresh folder; one status row per table."""
    landing = new_work_dir(spark, "landing")
    return extract_status(spark, extract_tables(spark, root, landing))


def snapshot_landed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Land the tables, then replace a snapshot table for each non-empty one."""
    work = new_work_dir(spark, "snapshots")
    landed = extract_tables(spark, root, f"{work}/landing")
    return snapshot_status(spark, snapshot_tables(spark, f"{work}/landing", landed, f"{work}/snapshots"))


def build_marts_job(spark: SparkSession, root: str, work: str, names: list[str] | None = None,
                    database: str = "mart") -> dict[str, DataFrame]:
    """Land, snapshot, and publish the enriched facts and the ad-set, campaign, global and top-product marts.

    Stops before building any mart when the fact snapshot was not written. An empty
    dimension has no snapshot; its names are then missing. The facts are rolled up once:
    the campaign and global marts come from the written ad-set mart.
    """
    landing = f"{work}/landing"
    landed = extract_tables(spark, root, landing, names or DEFAULT_TABLES)
    snapped = {s.table_name for s in snapshot_tables(spark, landing, landed, f"{work}/snapshots") if s.written}
    if REQUIRED_TABLE not in snapped:
        raise EmptyInputError("the adset_simulation snapshot was not written")
    facts, campaigns, products = (
        spark.table(f"snapshot_{name}") if name in snapped else spark.createDataFrame([], TABLES[name])
        for name in (REQUIRED_TABLE, "campaigns", "products"))
    ensure_database(spark, database, f"{work}/{database}.db")

    def publish(name: str, df: DataFrame) -> DataFrame:
        return replace_table(df, f"{database}.{name}", f"{work}/{database}.db/{name}")

    enriched, adset, top = run_concurrently([
        lambda: publish("enrich_adsets", enrich(facts, campaigns, products)),
        lambda: publish("mart_adset", mart_adset(facts, campaigns)),
        lambda: publish("top_products", top_product_names(facts, products))])
    campaign = publish("mart_campaign", mart_campaign(adset))
    return {"enrich_adsets": enriched, "mart_adset": adset, "mart_campaign": campaign, "top_products": top,
            "mart_global": publish("mart_global", mart_global(campaign))}


def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Run the mart job in a fresh work folder; returns the published campaign mart."""
    work = new_work_dir(spark, "marts")
    return build_marts_job(spark, root, work)["mart_campaign"]


# ---------------------------------------------------------------- reference SQL (DuckDB)

_NAME_CTR_SQL = ("0.01 + 0.09 * CAST(CAST(concat('0x', substr(md5(concat_ws(':', '42', s.run_ts, "
                 "CAST(s.campaign_id AS VARCHAR), s.adset_name, CAST(s.product_id AS VARCHAR))), 1, 8)) AS BIGINT) "
                 "AS DOUBLE) / 4294967296.0")

# Facts with campaign name, product name and rounded simulated impressions.
ENRICH_ADSETS_SQL = f"""
SELECT s.*, c.campaign_name, p.product_name,
       CAST(round(CAST(s.clicks AS DOUBLE) / ({_NAME_CTR_SQL})) AS BIGINT) AS simulated_impressions
FROM adset_simulation s
LEFT JOIN campaigns c ON s.campaign_id = c.campaign_id
LEFT JOIN products p ON s.product_id = p.product_id"""

_NAME_SIX_SQL = """CAST(coalesce(sum(budget), 0) AS DECIMAL(38,4)) AS total_budget,
       CAST(coalesce(sum(clicks), 0) AS DECIMAL(38,4)) AS total_clicks,
       CAST(coalesce(sum(simulated_impressions), 0) AS BIGINT) AS total_impressions,
       CAST(coalesce(sum(conversions), 0) AS DECIMAL(38,4)) AS total_conversions,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,4)) AS total_revenue,
       CAST(coalesce(sum(margin), 0) AS DECIMAL(38,4)) AS total_margin"""

# Six totals per ad-set name and campaign name.
MART_ADSET_BY_NAME_SQL = f"""
SELECT adset_name, campaign_name, {_NAME_SIX_SQL}
FROM ({ENRICH_ADSETS_SQL}) e WHERE adset_name IS NOT NULL AND campaign_name IS NOT NULL
GROUP BY adset_name, campaign_name"""

# Six totals per campaign name.
MART_CAMPAIGN_BY_NAME_SQL = f"""
SELECT campaign_name, {_NAME_SIX_SQL}
FROM ({ENRICH_ADSETS_SQL}) e WHERE adset_name IS NOT NULL AND campaign_name IS NOT NULL
GROUP BY campaign_name"""

# Global KPIs of the by-name mart.
MART_GLOBAL_BY_NAME_SQL = f"""
WITH g AS (SELECT {_NAME_SIX_SQL}
           FROM ({ENRICH_ADSETS_SQL}) e WHERE adset_name IS NOT NULL AND campaign_name IS NOT NULL)
SELECT total_budget, total_revenue, total_conversions, total_clicks, total_impressions,
       CASE WHEN total_conversions <> 0 THEN CAST(total_budget AS DOUBLE) / CAST(total_conversions AS DOUBLE)
            ELSE 0.0 END AS cpa,
       CASE WHEN total_budget <> 0 THEN CAST(total_revenue AS DOUBLE) / CAST(total_budget AS DOUBLE) ELSE 0.0 END
         AS roas,
       CASE WHEN total_clicks <> 0 THEN CAST(total_budget AS DOUBLE) / CAST(total_clicks AS DOUBLE) ELSE 0.0 END
         AS cpc,
       CASE WHEN total_impressions <> 0 THEN CAST(total_clicks AS DOUBLE) / CAST(total_impressions AS DOUBLE)
            ELSE 0.0 END AS ctr
FROM g"""

# Ten product names with the most stored revenue.
TOP_PRODUCTS_BY_NAME_SQL = """
SELECT p.product_name, CAST(coalesce(sum(s.revenue), 0) AS DECIMAL(38,4)) AS total_revenue,
       CAST(coalesce(sum(s.conversions), 0) AS DECIMAL(38,4)) AS total_conversions
FROM adset_simulation s JOIN products p ON s.product_id = p.product_id
WHERE p.product_name IS NOT NULL
GROUP BY p.product_name ORDER BY total_revenue DESC, p.product_name LIMIT 10"""

# Fact pairs that no defined ad set carries.
CHECK_ADSET_LINKS_SQL = """
SELECT campaign_id, adset_name, count(*) AS fact_rows, count(DISTINCT run_ts) AS runs
FROM adset_simulation s
WHERE campaign_id IS NOT NULL AND adset_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM adsets a WHERE a.campaign_id = s.campaign_id AND a.adset_name = s.adset_name)
GROUP BY campaign_id, adset_name"""

# Status of landing the default tables.
EXTRACT_TABLES_SQL = """
SELECT 'products' AS table_name, 'ok' AS status, (SELECT count(*) FROM products) AS row_count
UNION ALL SELECT 'suppliers', 'ok', (SELECT count(*) FROM suppliers)
UNION ALL SELECT 'campaigns', 'ok', (SELECT count(*) FROM campaigns)
UNION ALL SELECT 'adsets', 'ok', (SELECT count(*) FROM adsets)
UNION ALL SELECT 'adset_product', 'ok', (SELECT count(*) FROM adset_product)
UNION ALL SELECT 'adset_simulation', 'ok', (SELECT count(*) FROM adset_simulation)"""

# Snapshots written for the default tables.
SNAPSHOT_TABLES_SQL = """
SELECT table_name, 'snapshot_' || table_name AS snapshot_name, row_count > 0 AS written,
       CASE WHEN row_count > 0 THEN row_count END AS row_count
FROM (""" + EXTRACT_TABLES_SQL + """) t"""
