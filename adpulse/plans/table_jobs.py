"""Table maintenance and data-quality jobs.

Checks report rule violations; cascade delete, quarantine, typing and upserts
write new versions of tables (to new locations, never over the table being
read) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.operators.ads import count_bad_fields, parse_ad_measures
from adpulse.operators.quality import (classify_facts, duplicate_keys, missing_references,
                                       required_value_violations)
from adpulse.operators.upsert import CAMPAIGN_UPSERT, PRODUCT_UPSERT, UpsertSpec, apply_batches
from adpulse.schemas import ADSET_COLUMNS, AD_SIMULATION, TABLES
from adpulse.session import new_work_dir, run_concurrently
from adpulse.sources.sinks import write_parquet
from adpulse.sources.tables import RUN_FOLDER, read_table
from adpulse.streaming.tables import VersionedTable

CONFORMED_COLUMNS = ["ad_id", "run_ts", "campaign_id", "adset_name", "budget", "cpc", "aov", "clicks",
                     "conversions", "category_id", "sku", "impresions", "created_at", "bad_fields"]


def check_required_values(spark: SparkSession, root: str) -> DataFrame:
    """Every value breaking a not-null or non-negative rule of campaigns, products and facts."""
    parts = [required_value_violations(read_table(spark, root, t), t)
             for t in ["campaigns", "products", "adset_simulation"]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary, unique and per-run key values held by more than one row."""
    campaigns = read_table(spark, root, "campaigns")
    products = read_table(spark, root, "products")
    ads = read_table(spark, root, "ad_simulation")
    c = duplicate_keys(campaigns, "campaigns", {
        "campaign_id": F.col("campaign_id").cast("string"), "campaign_name": F.col("campaign_name")})
    p = duplicate_keys(products, "products", {
        "product_id": F.col("product_id").cast("string"), "sku": F.col("sku")})
    a = duplicate_keys(ads, "ad_simulation", {
        "run_ts,ad_id": F.when(F.col("run_ts").isNotNull() & F.col("ad_id").isNotNull(),
                               F.concat(F.col("run_ts"), F.lit("|"), F.col("ad_id").cast("string")))})
    return c.unionByName(p).unionByName(a)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose campaign or product does not exist (one row per missing reference)."""
    return missing_references(read_table(spark, root, "adset_simulation"),
                              read_table(spark, root, "campaigns"), read_table(spark, root, "products"))


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Violations per table and check, for a data-quality dashboard."""
    required = check_required_values(spark, root).groupBy("table_name", F.col("rule").alias("check")) \
        .agg(F.count(F.lit(1)).alias("violations"))
    dupes = check_unique_keys(spark, root).groupBy("table_name").agg(
        F.sum(F.col("copies") - 1).cast("bigint").alias("violations")) \
        .select("table_name", F.lit("duplicate_key").alias("check"), "violations")
    refs = check_references(spark, root).groupBy(
        F.lit("adset_simulation").alias("table_name"),
        F.concat(F.lit("unknown_"), F.col("missing")).alias("check")).agg(F.count(F.lit(1)).alias("violations"))
    out = required.unionByName(dupes).unionByName(refs)
    return out.where(F.col("violations") > 0)


def quarantine_job(facts: DataFrame, campaigns: DataFrame, products: DataFrame, out_dir: str) -> DataFrame:
    """Write clean facts and quarantined facts (with reason) in one pass, as the two parts of one table.

    Returns the table as written; its column ``clean`` tells the parts apart.
    """
    classified = classify_facts(facts, campaigns, products)
    classified = classified.withColumn("clean", F.col("reason").isNull())
    path = write_parquet(classified, out_dir, partition_by=["clean"])
    return facts.sparkSession.read.schema(classified.schema).parquet(path)


def quarantine_adset_facts(spark: SparkSession, root: str) -> DataFrame:
    """Split the facts into clean and quarantined rows; returns the quarantined rows."""
    out_dir = f"{new_work_dir(spark, 'quarantine')}/facts"
    classified = quarantine_job(read_table(spark, root, "adset_simulation"), read_table(spark, root, "campaigns"),
                                read_table(spark, root, "products"), out_dir)
    return classified.where("not clean").select(*ADSET_COLUMNS, "reason")


FILES_PER_RUN = 8
APPLIED_BATCHES = T.StructType([T.StructField("batch_id", T.LongType())])
REJECTED_BATCHES = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("reason", T.StringType())])


def cascade_delete_job(facts: DataFrame, parents: DataFrame, ids: DataFrame | list[int], out_dir: str, parent: str = "campaigns",
                       key: str = "campaign_id") -> dict[str, int]:
    """Remove the rows of table ``parent`` whose ``key`` is in ``ids``, and all their facts; children are rewritten first.

    ``ids`` is a table with the column ``key``, of any size, or a short list. Returns the rows removed per table.
    Ids that do not exist, and NULL, delete nothing.
    """
    spark = facts.sparkSession
    if isinstance(ids, list):
        ids = spark.createDataFrame([(i,) for i in ids], f"{key} long")
    removed = {}
    for name, rows in (("adset_simulation", facts), (parent, parents)):
        write_parquet(rows.join(ids.select(key), key, "left_anti").select(*rows.columns), f"{out_dir}/{name}")
        removed[name] = rows.count() - spark.read.parquet(f"{out_dir}/{name}").count()
    return removed


def _facts_after_delete(spark: SparkSession, root: str, parent: str, key: str, ids: DataFrame | list[int] | None) -> DataFrame:
    out_dir = new_work_dir(spark, "cascade-delete")
    cascade_delete_job(read_table(spark, root, "adset_simulation"), read_table(spark, root, parent), [1] if ids is None else ids,
                       out_dir, parent, key)
    return spark.read.schema(TABLES["adset_simulation"]).parquet(f"{out_dir}/adset_simulation")


def cascade_delete_campaigns(spark: SparkSession, root: str, ids: DataFrame | list[int] | None = None) -> DataFrame:
    """Delete the campaigns of ``ids`` (campaign_id; default: campaign 1) with their facts; returns the facts that remain."""
    return _facts_after_delete(spark, root, "campaigns", "campaign_id", ids)


def cascade_delete_products(spark: SparkSession, root: str, ids: DataFrame | list[int] | None = None) -> DataFrame:
    """Delete the products of ``ids`` (product_id; default: product 1) with their facts; returns the facts that remain."""
    return _facts_after_delete(spark, root, "products", "product_id", ids)


def conform_ads_job(ads_raw: DataFrame, out_dir: str) -> str:
    """Type the raw ad table and write it partitioned by run."""
    typed = parse_ad_measures(count_bad_fields(ads_raw)).select(*CONFORMED_COLUMNS)
    # A folder name can't tell an empty run from a NULL one, so the run stays a column too. Rows
    # are dealt by run and a few salts: few files per run, and no task holds a whole large run.
    typed = typed.withColumns({RUN_FOLDER: F.col("run_ts"), "_salt": F.pmod(F.xxhash64("ad_id"), F.lit(FILES_PER_RUN))})
    return write_parquet(typed.repartition("run_ts", "_salt").drop("_salt"), out_dir, partition_by=[RUN_FOLDER])


def conformed_schema() -> T.StructType:
    fields = {f.name: f for f in AD_SIMULATION.fields}
    out = T.StructType()
    for c in CONFORMED_COLUMNS:
        if c == "bad_fields":
            out.add("bad_fields", T.IntegerType())
        elif c in ("budget", "cpc", "aov", "clicks", "conversions", "impresions"):
            out.add(c, T.DecimalType(18, 4))
        else:
            out.add(fields[c])
    return out


def conform_ad_simulation(spark: SparkSession, root: str) -> DataFrame:
    """The typed ad table, written partitioned by run and read back."""
    path = conform_ads_job(read_table(spark, root, "ad_simulation"), f"{new_work_dir(spark, 'conformed-ads')}/ads")
    return spark.read.schema(conformed_schema()).parquet(path).select(*CONFORMED_COLUMNS)


def upsert_job(spark: SparkSession, target: DataFrame, updates: DataFrame, spec: UpsertSpec, out_dir: str,
               table: str) -> DataFrame:
    """Apply update batches not applied before and return the newest table version.

    The first run in ``out_dir`` starts from ``target``, later ones from the version committed
    last. The list of applied batches is committed after the table and the rejections, so a run
    that stopped in between is done again from the same version.
    """
    versions = VersionedTable(spark, f"{out_dir}/{table}", TABLES[table])
    rejections = VersionedTable(spark, f"{out_dir}/{table}_rejected_batches", REJECTED_BATCHES)
    applied = VersionedTable(spark, f"{out_dir}/{table}_applied_batches", APPLIED_BATCHES)
    last = applied.latest_epoch()
    run = 0 if last is None else last + 1
    done = applied.read(before=run)
    fresh = updates.join(done, "batch_id", "left_anti")
    new_target, rejected = apply_batches(versions.read(before=run) if run else target, fresh, spec)
    run_concurrently([lambda: versions.commit(new_target, run),
                      lambda: rejections.commit(rejections.read(before=run).unionByName(rejected), run)])
    applied.commit(done.unionByName(fresh.select("batch_id").distinct()), run)
    return versions.read()


def upsert_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Apply campaign update batches; returns the campaigns table after all batches."""
    return upsert_job(spark, read_table(spark, root, "campaigns"), read_table(spark, root, "campaign_updates"),
                      CAMPAIGN_UPSERT, new_work_dir(spark, "upsert-campaigns"), "campaigns")


def upsert_products(spark: SparkSession, root: str) -> DataFrame:
    """Apply product update batches; returns the catalogue after all batches."""
    return upsert_job(spark, read_table(spark, root, "products"), read_table(spark, root, "product_updates"),
                      PRODUCT_UPSERT, new_work_dir(spark, "upsert-products"), "products")


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _null_rows(table: str, row_id: str, run_ts: str, cols: list[str]) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{table}' AS table_name, {row_id} AS row_id, {run_ts} AS run_ts, '{c}' AS column_name, "
        f"'not_null' AS rule FROM {table} WHERE {c} IS NULL" for c in cols)


# Values breaking declared not-null and non-negative rules.
CHECK_REQUIRED_VALUES_SQL = "\nUNION ALL ".join([
    _null_rows("campaigns", "campaign_id", "CAST(NULL AS VARCHAR)",
               ["campaign_id", "campaign_name", "budget", "created_at"]),
    _null_rows("products", "product_id", "CAST(NULL AS VARCHAR)",
               ["product_id", "sku", "product_name", "sale_price", "unit_cost", "created_at"]),
    "SELECT 'products', product_id, CAST(NULL AS VARCHAR), 'sale_price', 'non_negative' FROM products "
    "WHERE sale_price < 0",
    "SELECT 'products', product_id, CAST(NULL AS VARCHAR), 'unit_cost', 'non_negative' FROM products "
    "WHERE unit_cost < 0",
    _null_rows("adset_simulation", "CAST(NULL AS BIGINT)", "run_ts", ADSET_COLUMNS),
])

# Key values held by more than one row.
CHECK_UNIQUE_KEYS_SQL = """
SELECT 'campaigns' AS table_name, 'campaign_id' AS key_name, CAST(campaign_id AS VARCHAR) AS key_value,
       count(*) AS copies FROM campaigns WHERE campaign_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'campaigns', 'campaign_name', campaign_name, count(*) FROM campaigns
  WHERE campaign_name IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'products', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM products
  WHERE product_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'products', 'sku', sku, count(*) FROM products WHERE sku IS NOT NULL GROUP BY 3
  HAVING count(*) > 1
UNION ALL SELECT 'ad_simulation', 'run_ts,ad_id', run_ts || '|' || CAST(ad_id AS VARCHAR), count(*)
  FROM ad_simulation WHERE run_ts IS NOT NULL AND ad_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1"""

# Facts whose campaign or product does not exist.
CHECK_REFERENCES_SQL = """
SELECT run_ts, campaign_id, adset_name, product_id, 'campaign' AS missing FROM adset_simulation s
WHERE campaign_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = s.campaign_id)
UNION ALL
SELECT run_ts, campaign_id, adset_name, product_id, 'product' FROM adset_simulation s
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)"""

# Violations per table and check.
DATA_QUALITY_SUMMARY_SQL = f"""
SELECT table_name, rule AS "check", count(*) AS violations FROM ({CHECK_REQUIRED_VALUES_SQL}) r GROUP BY 1, 2
UNION ALL
SELECT table_name, 'duplicate_key', CAST(sum(copies - 1) AS BIGINT) FROM ({CHECK_UNIQUE_KEYS_SQL}) u GROUP BY 1
UNION ALL
SELECT 'adset_simulation', 'unknown_' || missing, count(*) FROM ({CHECK_REFERENCES_SQL}) m GROUP BY 2"""

_ANY_NULL_SQL = " OR ".join(f"{c} IS NULL" for c in ADSET_COLUMNS)

# Quarantined fact rows with the first reason that applies.
QUARANTINE_ADSET_FACTS_SQL = f"""
SELECT * FROM (
  SELECT s.*, CASE WHEN {_ANY_NULL_SQL} THEN 'null_value'
                   WHEN NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = s.campaign_id)
                     THEN 'unknown_campaign'
                   WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = s.product_id)
                     THEN 'unknown_product' END AS reason
  FROM adset_simulation s) q
WHERE reason IS NOT NULL"""

# Facts left after deleting campaign 1.
CASCADE_DELETE_CAMPAIGNS_SQL = """
SELECT * FROM adset_simulation WHERE campaign_id IS NULL OR campaign_id NOT IN (1)"""


def _conform_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"THEN CAST({t} AS DECIMAL(18,4)) ELSE CAST(0 AS DECIMAL(18,4)) END")


def _bad_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN {c} IS NOT NULL AND NOT regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN 1 ELSE 0 END"


# The typed ad table with a count of unparsable measures.
CONFORM_AD_SIMULATION_SQL = f"""
SELECT ad_id, run_ts, campaign_id, adset_name, {_conform_sql('budget')} AS budget, {_conform_sql('cpc')} AS cpc,
       {_conform_sql('aov')} AS aov, {_conform_sql('clicks')} AS clicks,
       {_conform_sql('conversions')} AS conversions, category_id, sku, {_conform_sql('impresions')} AS impresions,
       created_at,
       CAST({' + '.join(_bad_sql(c) for c in ['budget', 'cpc', 'aov', 'clicks', 'conversions', 'impresions'])}
            AS INTEGER) AS bad_fields
FROM ad_simulation"""

# Facts that remain after deleting product 1.
CASCADE_DELETE_PRODUCTS_SQL = "SELECT * FROM adset_simulation WHERE product_id IS NULL OR product_id <> 1"
