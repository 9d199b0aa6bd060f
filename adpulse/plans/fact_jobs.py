"""Bringing ad-set and ad results into their tables: loading, linking and removing repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.records import typed_records, with_unknown_references
from adpulse.schemas import AD_SIMULATION, ADSET_COLUMNS, TABLES
from adpulse.session import new_work_dir
from adpulse.sources.sinks import write_parquet
from adpulse.sources.tables import read_table, table_path

WHITE_SPACE = " \t\r\n"


def load_records(records: DataFrame, campaigns: DataFrame, products: DataFrame, path: str) -> None:
    """Append ad-set results, received as records, to the facts under ``path``.

    Records that keep every rule go to the folder accepted=true, typed; the others to accepted=false, with
    the record as received and the reason. One job writes both, so a record is in one of them or, if the job
    fails, in neither.
    """
    rows = with_unknown_references(typed_records(records, "adset_simulation"), {"campaign_id": campaigns, "product_id": products})
    rows = rows.withColumn("accepted", F.col("reason").isNull())
    rows = rows.withColumn("record", F.when(~F.col("accepted"), F.col("record")))
    rows.select(*ADSET_COLUMNS, "record", "reason", "accepted").write.mode("append").partitionBy("accepted").parquet(path)


def loaded_facts(spark: SparkSession, path: str) -> DataFrame:
    """Every accepted fact row under ``path``."""
    return _loaded(spark, path).where("accepted").select(*ADSET_COLUMNS)


def refused_records(spark: SparkSession, path: str) -> DataFrame:
    """Every refused record under ``path`` (record, reason)."""
    return _loaded(spark, path).where("not accepted").select("record", "reason")


def _loaded(spark: SparkSession, path: str) -> DataFrame:
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES["adset_simulation"].fields)
    return spark.read.schema(f"{fields}, record map<string, string>, reason string, accepted boolean").parquet(path)


def _plain_name(name: str) -> Column:
    """A name as compared: in lower case, without white space at its ends."""
    return F.btrim(F.lower(name), F.lit(WHITE_SPACE))


def link_facts(facts: DataFrame, adsets: DataFrame) -> DataFrame:
    """``facts`` with the smallest id and the number of the declared ad sets of the same campaign and name.

    Ad sets are reduced to one row per campaign and name first, so no fact is doubled.
    """
    declared = adsets.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id", _plain_name("adset_name").alias("_name")).agg(
        F.min("adset_id").alias("adset_id"), F.count("*").alias("matches"))
    linked = facts.withColumn("_name", _plain_name("adset_name")).join(declared, ["campaign_id", "_name"], "left")
    return linked.select(*facts.columns, "adset_id", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"))


def link_adset_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every ad-set fact with the id of its declared ad set, even where the name was typed differently."""
    return link_facts(read_table(spark, root, "adset_simulation"), read_table(spark, root, "adsets"))


def last_loaded(ads: DataFrame) -> DataFrame:
    """One whole row per run and ad: the one loaded last, of equal ones the greatest; rows without a run go.

    A single aggregation keeps the greatest row seen so far, so an ad repeated many times is never gathered.
    """
    keys = ["run_ts", "ad_id"]
    rest = ["created_at", *[f.name for f in AD_SIMULATION.fields if f.name not in (*keys, "created_at")]]
    last = ads.where(F.col("run_ts").isNotNull()).groupBy(*keys).agg(F.max(F.struct(*rest)).alias("_last"))
    return last.select(*[F.col(f.name) if f.name in keys else F.col(f"_last.{f.name}") for f in AD_SIMULATION.fields])


def resolve_repeated_ads(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Write the ad table with each ad once per run, under ``out_root`` for the ad reports to read."""
    path = table_path(out_root or new_work_dir(spark, "ads-once"), "ad_simulation")
    return spark.read.schema(AD_SIMULATION).parquet(write_parquet(last_loaded(read_table(spark, root, "ad_simulation")), path))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Facts with their declared ad set.
LINK_ADSET_FACTS_SQL = r"""
WITH declared AS (SELECT campaign_id, trim(lower(adset_name), E' \t\r\n') AS name, min(adset_id) AS adset_id, count(*) AS matches
                  FROM adsets GROUP BY 1, 2)
SELECT s.*, d.adset_id, coalesce(d.matches, 0) AS matches
FROM adset_simulation s LEFT JOIN declared d ON d.campaign_id = s.campaign_id AND d.name = trim(lower(s.adset_name), E' \t\r\n')"""

# The last loaded row of each ad and run.
RESOLVE_REPEATED_ADS_SQL = """
SELECT * EXCLUDE place FROM (
  SELECT *, row_number() OVER (PARTITION BY run_ts, ad_id ORDER BY created_at DESC NULLS LAST, campaign_id DESC NULLS LAST,
           adset_name DESC NULLS LAST, budget DESC NULLS LAST, cpc DESC NULLS LAST, aov DESC NULLS LAST, clicks DESC NULLS LAST,
           conversions DESC NULLS LAST, category_id DESC NULLS LAST, sku DESC NULLS LAST, impresions DESC NULLS LAST) AS place
  FROM ad_simulation WHERE run_ts IS NOT NULL) r WHERE place = 1"""
