"""By-id KPI reports over every run of the ad-set facts, and their per-run views.

The report job reads the facts once for the ad-set roll-up (kept in memory
because campaign and global totals derive from it) and once for the top
products, then writes four CSV files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.hashing import DEFAULT_SEED
from adpulse.operators.kpis import (GLOBAL_COLUMNS, by_id_measures, global_kpis, impute_impressions_by_id,
                                    roll_up, six_totals, top_products)
from adpulse.operators.joins import attach_one_row
from adpulse.operators.running import running_totals
from adpulse.session import new_work_dir, run_concurrently
from adpulse.sources.sinks import read_csv, write_csv
from adpulse.sources.tables import latest_run_id, read_table, require_rows

ADSET_KEYS = ["campaign_id", "adset_name"]


def adset_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every ad-set fact row with its declared schema."""
    return read_table(spark, root, "adset_simulation")


def _qualifying(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("campaign_id").isNotNull() & F.col("adset_name").isNotNull())


def kpi_adset(facts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Six totals per (campaign_id, adset_name); counts truncated per fact row."""
    return six_totals(by_id_measures(_qualifying(facts), seed), ADSET_KEYS)


def kpi_campaign(adset_totals: DataFrame) -> DataFrame:
    """Roll ad-set totals up to campaign totals."""
    return roll_up(adset_totals, ["campaign_id"])


def top_products_by_id_of(facts: DataFrame, k: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    rows = by_id_measures(facts.where(F.col("product_id").isNotNull()), seed)
    return top_products(rows, "product_id", "bigint", k)


# ------------------------------------------------------------------ report functions

def simulated_impressions_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row with its whole clicks, repeatable simulated CTR and impressions."""
    out = impute_impressions_by_id(adset_facts(spark, root))
    return out.select("run_ts", "campaign_id", "adset_name", "product_id", "clicks_whole",
                      "simulated_ctr", "simulated_impressions")


def kpi_adset_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Six KPI totals per campaign id and ad-set name over all runs."""
    return kpi_adset(adset_facts(spark, root))


def kpi_campaign_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Six KPI totals per campaign id, rolled up from the ad-set KPIs."""
    return kpi_campaign(kpi_adset(adset_facts(spark, root)))


def kpi_global_by_id(spark: SparkSession, root: str) -> DataFrame:
    """One row of global KPIs: five totals and cost, return and click ratios."""
    return global_kpis(kpi_campaign(kpi_adset(adset_facts(spark, root))))


def top_products_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The ten product ids with the most stored ad-set revenue, with their conversions."""
    return top_products_by_id_of(adset_facts(spark, root))


def latest_adset_run(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the table-wide latest run (greatest run_ts by code point); none without a run."""
    facts = adset_facts(spark, root)
    return facts.where(F.col("run_ts") == F.lit(latest_run_id(facts)))


def kpi_campaign_latest_run(spark: SparkSession, root: str) -> DataFrame:
    """Campaign KPIs by id over the latest run only."""
    return kpi_campaign(kpi_adset(latest_adset_run(spark, root)))


def kpi_campaign_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Campaign totals per run, for following campaigns from run to run."""
    facts = _qualifying(adset_facts(spark, root)).where(F.col("run_ts").isNotNull())
    return six_totals(by_id_measures(facts), ["run_ts", "campaign_id"])


def campaign_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's revenue per run next to its previous run with rows.

    The window runs over the per-run totals, at most one row per run and
    campaign, so even the hottest campaign is a small partition.
    """
    per_run = kpi_campaign_by_run(spark, root).select("run_ts", "campaign_id", "total_revenue")
    w = Window.partitionBy("campaign_id").orderBy("run_ts")
    out = per_run.withColumns({
        "previous_run_ts": F.lag("run_ts").over(w),
        "previous_revenue": F.lag("total_revenue").over(w),
    })
    return out.withColumn("delta_revenue",
                          (F.col("total_revenue") - F.col("previous_revenue")).cast("decimal(38,4)"))


def campaign_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares revenue trend per campaign over run positions, and next-run forecast."""
    facts = adset_facts(spark, root).where(F.col("run_ts").isNotNull())
    runs = facts.select("run_ts").distinct()
    # Position of each distinct run in text order, from the distributed running count.
    positions = running_totals(runs, {"t": F.lit(1).cast("long")}, [F.col("run_ts").asc()]) \
        .withColumn("t", F.col("t").cast("double"))
    n_runs = runs.agg(F.count(F.lit(1)).alias("n_runs"))
    per_run = (facts.where(F.col("campaign_id").isNotNull())
               .groupBy("campaign_id", "run_ts")
               .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("y")))
    points = per_run.join(positions, "run_ts")
    fit = points.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.covar_pop("t", "y").alias("_cov"), F.var_pop("t").alias("_var"),
        F.avg("t").alias("_mt"), F.avg("y").alias("_my"))
    fit = attach_one_row(fit, n_runs)
    slope = F.when(F.col("runs") >= 2, F.col("_cov") / F.col("_var"))
    fit = fit.withColumn("slope", slope)
    fit = fit.withColumn("intercept", F.when(F.col("runs") >= 2, F.col("_my") - F.col("slope") * F.col("_mt")))
    return fit.select("campaign_id", "runs", "slope", "intercept",
                      (F.col("intercept") + F.col("slope") * (F.col("n_runs") + 1)).alias("forecast_revenue"))


ISO_RUN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def late_load_report(spark: SparkSession, root: str, late_after_hours: int = 24) -> DataFrame:
    """Per run: rows, rows loaded more than a day after the run time, worst delay, last load."""
    facts = adset_facts(spark, root).select("run_ts", "created_at")
    # 'X' reads the trailing Z as UTC, whatever the session time zone.
    run_time = F.try_to_timestamp(F.col("run_ts"), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    rows = facts.where(F.col("run_ts").rlike(ISO_RUN)).withColumn("_run_time", run_time) \
        .where(F.col("_run_time").isNotNull())
    delay_us = F.unix_micros("created_at") - F.unix_micros("_run_time")
    return rows.groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count(F.when(delay_us > F.lit(late_after_hours * 3_600_000_000), 1)).alias("late_rows"),
        F.max(delay_us / F.lit(3_600_000_000.0)).alias("max_delay_hours"),
        F.max("created_at").alias("last_loaded_at"))


def kpi_report_job(facts: DataFrame, out_dir: str, seed: int = DEFAULT_SEED, top_k: int = 10,
                   single_csv: bool = False) -> dict[str, DataFrame]:
    """The by-id KPI report: global, campaign, ad-set and top-product CSV files, unrounded.

    Stops before writing anything when the facts are empty. ``single_csv``
    writes each report as one file.
    """
    require_rows(facts, "adset_simulation")
    adset = kpi_adset(facts, seed).persist()
    try:
        campaign = kpi_campaign(adset)
        reports = {
            "kpi_global": global_kpis(campaign).select(*GLOBAL_COLUMNS),
            "kpi_campaign": campaign,
            "kpi_adset": adset,
            "top_10_products": top_products_by_id_of(facts, top_k, seed),
        }
        run_concurrently([lambda n=n, d=d: write_csv(d, f"{out_dir}/{n}.csv", single_file=single_csv)
                          for n, d in reports.items()])
        return reports
    finally:
        adset.unpersist()


def kpi_report_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Run the by-id report into a fresh work folder; returns the campaign KPIs as written."""
    out_dir = new_work_dir(spark, "kpi-report")
    reports = kpi_report_job(adset_facts(spark, root), out_dir)
    return read_csv(spark, f"{out_dir}/kpi_campaign.csv", reports["kpi_campaign"].schema)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CTR_SQL = ("0.01 + 0.09 * CAST(CAST(concat('0x', substr(md5(concat_ws(':', '42', run_ts, "
            "CAST(campaign_id AS VARCHAR), adset_name, CAST(product_id AS VARCHAR))), 1, 8)) AS BIGINT) "
            "AS DOUBLE) / 4294967296.0")

_BY_ID_ROWS_SQL = f"""
SELECT *, coalesce(budget, 0) AS m_budget, clicks_whole AS m_clicks,
       CAST(trunc(clicks_whole / simulated_ctr) AS BIGINT) AS m_impressions,
       CAST(trunc(coalesce(conversions, 0)) AS BIGINT) AS m_conversions,
       coalesce(revenue, 0) AS m_revenue, coalesce(margin, 0) AS m_margin
FROM (SELECT *, CAST(trunc(coalesce(clicks, 0)) AS BIGINT) AS clicks_whole, {_CTR_SQL} AS simulated_ctr
      FROM adset_simulation) s"""

# Whole clicks, simulated CTR and impressions per fact row.
IMPUTE_IMPRESSIONS_BY_ID_SQL = f"""
SELECT run_ts, campaign_id, adset_name, product_id, clicks_whole, simulated_ctr,
       m_impressions AS simulated_impressions
FROM ({_BY_ID_ROWS_SQL}) r"""

_SIX_SQL = """CAST(sum({p}budget) AS DECIMAL(38,4)) AS total_budget, CAST(sum({p}clicks) AS BIGINT) AS total_clicks,
       CAST(sum({p}impressions) AS BIGINT) AS total_impressions,
       CAST(sum({p}conversions) AS BIGINT) AS total_conversions,
       CAST(sum({p}revenue) AS DECIMAL(38,4)) AS total_revenue, CAST(sum({p}margin) AS DECIMAL(38,4)) AS total_margin"""

# Six totals per campaign id and ad-set name.
KPI_ADSET_BY_ID_SQL = f"""
SELECT campaign_id, adset_name, {_SIX_SQL.format(p='m_')}
FROM ({_BY_ID_ROWS_SQL}) r WHERE campaign_id IS NOT NULL AND adset_name IS NOT NULL
GROUP BY campaign_id, adset_name"""

# Six totals per campaign id.
KPI_CAMPAIGN_BY_ID_SQL = f"""
SELECT campaign_id, {_SIX_SQL.format(p='m_')}
FROM ({_BY_ID_ROWS_SQL}) r WHERE campaign_id IS NOT NULL AND adset_name IS NOT NULL
GROUP BY campaign_id"""


def _global_sql(campaign_sql: str, count_type: str) -> str:
    return f"""
WITH c AS ({campaign_sql}),
g AS (SELECT CAST(coalesce(sum(total_budget), 0) AS DECIMAL(38,4)) AS total_budget,
             CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(38,4)) AS total_revenue,
             CAST(coalesce(sum(total_conversions), 0) AS {count_type}) AS total_conversions,
             CAST(coalesce(sum(total_clicks), 0) AS {count_type}) AS total_clicks,
             CAST(coalesce(sum(total_impressions), 0) AS BIGINT) AS total_impressions FROM c)
SELECT total_budget, total_revenue, total_conversions, total_clicks, total_impressions,
       CASE WHEN total_conversions <> 0 THEN CAST(total_budget AS DOUBLE) / CAST(total_conversions AS DOUBLE)
            ELSE 0.0 END AS cpa,
       CASE WHEN total_budget <> 0 THEN CAST(total_revenue AS DOUBLE) / CAST(total_budget AS DOUBLE)
            ELSE 0.0 END AS roas,
       CASE WHEN total_clicks <> 0 THEN CAST(total_budget AS DOUBLE) / CAST(total_clicks AS DOUBLE)
            ELSE 0.0 END AS cpc,
       CASE WHEN total_impressions <> 0 THEN CAST(total_clicks AS DOUBLE) / CAST(total_impressions AS DOUBLE)
            ELSE 0.0 END AS ctr
FROM g"""


# One row of global KPIs from the by-id campaign totals.
KPI_GLOBAL_BY_ID_SQL = _global_sql(KPI_CAMPAIGN_BY_ID_SQL, "BIGINT")

# Ten products with the most stored revenue.
TOP_PRODUCTS_BY_ID_SQL = f"""
SELECT product_id, CAST(sum(m_revenue) AS DECIMAL(38,4)) AS total_revenue,
       CAST(sum(m_conversions) AS BIGINT) AS total_conversions
FROM ({_BY_ID_ROWS_SQL}) r WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY total_revenue DESC, product_id LIMIT 10"""

# Fact rows of the latest run.
LATEST_ADSET_RUN_SQL = """
SELECT * FROM adset_simulation WHERE run_ts = (SELECT max(run_ts) FROM adset_simulation)"""

# Campaign totals over the latest run.
KPI_CAMPAIGN_LATEST_RUN_SQL = f"""
SELECT campaign_id, {_SIX_SQL.format(p='m_')}
FROM ({_BY_ID_ROWS_SQL}) r WHERE campaign_id IS NOT NULL AND adset_name IS NOT NULL
  AND run_ts = (SELECT max(run_ts) FROM adset_simulation)
GROUP BY campaign_id"""

# Campaign totals per run.
KPI_CAMPAIGN_BY_RUN_SQL = f"""
SELECT run_ts, campaign_id, {_SIX_SQL.format(p='m_')}
FROM ({_BY_ID_ROWS_SQL}) r WHERE campaign_id IS NOT NULL AND adset_name IS NOT NULL AND run_ts IS NOT NULL
GROUP BY run_ts, campaign_id"""

# Run-over-run revenue change per campaign.
CAMPAIGN_REVENUE_CHANGE_SQL = f"""
SELECT run_ts, campaign_id, total_revenue,
       lag(run_ts) OVER (PARTITION BY campaign_id ORDER BY run_ts) AS previous_run_ts,
       lag(total_revenue) OVER (PARTITION BY campaign_id ORDER BY run_ts) AS previous_revenue,
       CAST(total_revenue - lag(total_revenue) OVER (PARTITION BY campaign_id ORDER BY run_ts)
            AS DECIMAL(38,4)) AS delta_revenue
FROM ({KPI_CAMPAIGN_BY_RUN_SQL}) c"""

# Straight-line revenue trend per campaign and next-run forecast.
CAMPAIGN_REVENUE_FORECAST_SQL = """
WITH runs AS (SELECT run_ts, CAST(dense_rank() OVER (ORDER BY run_ts) AS DOUBLE) AS t
              FROM (SELECT DISTINCT run_ts FROM adset_simulation WHERE run_ts IS NOT NULL) d),
nr AS (SELECT count(*) AS n_runs FROM runs),
pts AS (SELECT campaign_id, run_ts, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS y
        FROM adset_simulation WHERE campaign_id IS NOT NULL AND run_ts IS NOT NULL GROUP BY 1, 2),
fit AS (SELECT campaign_id, count(*) AS runs, covar_pop(t, y) / var_pop(t) AS s, avg(t) AS mt, avg(y) AS my
        FROM pts JOIN runs USING (run_ts) GROUP BY campaign_id)
SELECT campaign_id, runs, CASE WHEN runs >= 2 THEN s END AS slope,
       CASE WHEN runs >= 2 THEN my - s * mt END AS intercept,
       CASE WHEN runs >= 2 THEN my - s * mt + s * (n_runs + 1) END AS forecast_revenue
FROM fit, nr"""

# Late loads per run.
LATE_LOAD_REPORT_SQL = """
WITH r AS (SELECT run_ts, created_at, strptime(run_ts, '%Y-%m-%dT%H:%M:%SZ')::TIMESTAMPTZ AS rt
           FROM adset_simulation
           WHERE regexp_full_match(run_ts, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z'))
SELECT run_ts, count(*) AS fact_rows,
       count(*) FILTER (WHERE epoch_us(created_at) - epoch_us(rt) > 86400000000) AS late_rows,
       max((epoch_us(created_at) - epoch_us(rt)) / 3600000000.0) AS max_delay_hours,
       max(created_at) AS last_loaded_at
FROM r GROUP BY run_ts"""
