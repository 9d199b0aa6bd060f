"""Ad reports: latest-run KPIs, top ads, budget plans and their history.

Every public function of the form ``f(spark, root)`` reads the tables under
``root`` and returns one report as a lazy DataFrame. The ``*_SQL`` constants
state the same reports in DuckDB SQL over views named like the tables; the
tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.ratios import as_double
from adpulse.operators.ads import ad_kpis, parse_ad_measures, top_ads
from adpulse.operators.budget import PLAN_COLUMNS, approximate_cut, budget_plan, pareto_cut, project_outcomes, reallocate
from adpulse.schemas import AD_COLUMNS
from adpulse.session import new_work_dir, run_concurrently
from adpulse.sources.sinks import ensure_database, read_csv, replace_table, write_parquet
from adpulse.sources.sinks import export_bi_csv as write_bi_csv
from adpulse.sources.tables import (EmptyInputError, latest_run_id, latest_runs, read_table, require_rows,
                                    scan_latest_run, scan_run)


def ad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw ad row, measures still as text."""
    return read_table(spark, root, "ad_simulation")


def latest_ad_rows(spark: SparkSession, root: str) -> DataFrame:
    """The twelve ad columns of the latest run, exactly as stored (measures as text)."""
    return scan_latest_run(ad_rows(spark, root), AD_COLUMNS, "ad_simulation")


def latest_ad_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per-ad KPIs and profit class for every row of the latest run."""
    return ad_kpis(latest_ad_rows(spark, root))


def latest_top_ads(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most profitable rows of the latest run by margin."""
    return top_ads(latest_ad_kpis(spark, root), k)


def latest_budget_plan(spark: SparkSession, root: str, model: str = "cvr") -> DataFrame:
    """The latest run's whole budget moved to the ads earning the first 75% of revenue."""
    return budget_plan(latest_ad_kpis(spark, root), model=model).select(*PLAN_COLUMNS)


def latest_budget_plan_inverse_cpa(spark: SparkSession, root: str) -> DataFrame:
    """The budget plan with conversions projected as new clicks over cost per acquisition."""
    return latest_budget_plan(spark, root, model="inverse_cpa")


BY_CAMPAIGN_PLAN_COLUMNS = ["campaign_id", "ad_id", "budget", "revenue", "new_budget", "delta_budget",
                            "delta_budget_pct", "clicks_new", "conversions_new", "revenue_new",
                            "margin_new", "delta_revenue", "delta_margin"]


def latest_budget_plan_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """The Pareto reallocation done inside each campaign of the latest run."""
    plan = budget_plan(latest_ad_kpis(spark, root), groups=["campaign_id"])
    return plan.select(*BY_CAMPAIGN_PLAN_COLUMNS)


def learned_adset_cvr(ads_raw: DataFrame) -> DataFrame:
    """Conversions per click of each (campaign_id, adset_name) over every run."""
    parsed = parse_ad_measures(ads_raw.select("campaign_id", "adset_name", "clicks", "conversions"))
    rates = parsed.groupBy("campaign_id", "adset_name").agg(
        F.sum("conversions").alias("_conv"), F.sum("clicks").alias("_clicks"))
    return rates.select("campaign_id", "adset_name", F.when(
        F.col("_clicks") != 0, as_double("_conv") / as_double("_clicks")).alias("learned_cvr"))


LEARNED_PLAN_COLUMNS = ["ad_id", "campaign_id", "adset_name", "new_budget", "clicks_new", "learned_cvr",
                        "conversions_new", "revenue_new", "margin_new", "delta_revenue", "delta_margin"]


def latest_budget_plan_learned_cvr(spark: SparkSession, root: str) -> DataFrame:
    """The budget plan with conversions projected from each ad set's rate learned over all runs."""
    cut = reallocate(pareto_cut(latest_ad_kpis(spark, root)))
    rates = learned_adset_cvr(ad_rows(spark, root))
    joined = cut.join(rates, ["campaign_id", "adset_name"], "left")
    return project_outcomes(joined, model="learned_cvr").select(*LEARNED_PLAN_COLUMNS)


def every_run_ad_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per-ad KPIs for every row of every run (rows without a run are left out)."""
    ads = ad_rows(spark, root).where(F.col("run_ts").isNotNull())
    return ad_kpis(ads)


def profit_class_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, budget, revenue and margin per run and profit class."""
    kpis = every_run_ad_kpis(spark, root)
    return kpis.groupBy("run_ts", "class_profit").agg(
        F.count(F.lit(1)).alias("ad_rows"),
        F.sum("budget").cast("decimal(38,4)").alias("total_budget"),
        F.sum("revenue").cast("decimal(38,8)").alias("total_revenue"),
        F.sum("margin").cast("decimal(38,8)").alias("total_margin"))


def ad_class_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How ads moved between profit classes from the previous run to the latest run.

    Rows are counted per (ad, class) on each side first, so repeated rows
    multiply as counts instead of being paired row by row.
    """
    ads = ad_rows(spark, root)
    runs = latest_runs(ads, 2)
    if len(runs) < 2:
        return spark.createDataFrame([], "from_class string, to_class string, ad_pairs bigint")
    latest, prev = runs

    def counted(run: str, cls: str, n: str) -> DataFrame:
        k = ad_kpis(scan_run(ads, run, AD_COLUMNS))
        return k.groupBy("ad_id", F.col("class_profit").alias(cls)).agg(F.count(F.lit(1)).alias(n))

    pairs = counted(prev, "from_class", "_n_from").join(counted(latest, "to_class", "_n_to"), "ad_id")
    return pairs.groupBy("from_class", "to_class").agg(
        F.sum(F.col("_n_from") * F.col("_n_to")).cast("bigint").alias("ad_pairs"))


def pareto_concentration_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run: how many rows earn the first 75% of revenue and what share they hold."""
    kpis = every_run_ad_kpis(spark, root).select("run_ts", "ad_id", "budget", "revenue")
    runs = kpis.groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("ad_rows"), F.sum("revenue").cast("decimal(38,8)").alias("total_revenue"))
    cut = pareto_cut(kpis, groups=["run_ts"]).groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("cut_rows"), F.sum("revenue").alias("_cut_rev"))
    out = runs.join(cut, "run_ts", "left")
    return out.select(
        "run_ts", "ad_rows", F.coalesce("cut_rows", F.lit(0).cast("bigint")).alias("cut_rows"),
        (F.col("cut_rows") / F.col("ad_rows")).cast("double").alias("cut_row_share"),
        "total_revenue",
        F.when(F.col("total_revenue") != 0,
               as_double("_cut_rev") / as_double("total_revenue")).alias("cut_revenue_share"))


def approx_pareto_cut(spark: SparkSession, root: str) -> DataFrame:
    """Ads of the latest run that earn about the first 75% of revenue, give or take 1%, without sorting them."""
    return approximate_cut(latest_ad_kpis(spark, root).select("ad_id", "revenue"))


def export_latest_bi_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the latest-run ad KPIs as a rounded BI CSV and return the file read back."""
    target = out_dir or new_work_dir(spark, "bi-csv")
    path = f"{target}/snap_ads_kpis.csv"
    schema = write_bi_csv(latest_ad_kpis(spark, root), path)
    return read_csv(spark, path, schema)


def ads_snapshot_job(spark: SparkSession, ads_raw: DataFrame, out_dir: str, database: str = "mart",
                     model: str = "cvr", top_k: int = 5, single_csv: bool = False) -> dict[str, DataFrame]:
    """The ad snapshot job for the latest run.

    Publishes ``<database>.snap_ads_kpis``, ``snap_ads_top5`` and
    ``snap_budget_plan`` as catalog tables, writes each as unrounded Parquet
    and as a CSV rounded for BI tools, and returns the three tables.
    Fails before writing anything when the table or its latest run is empty.
    ``single_csv`` writes each CSV as one file (what BI tools ingest).
    """
    run = latest_run_id(ads_raw)
    if run is None:
        raise EmptyInputError("ad_simulation has no run")
    latest = require_rows(scan_run(ads_raw, run, AD_COLUMNS), f"ad_simulation run {run}")
    kpis = ad_kpis(latest).persist()
    try:
        outputs = {
            "snap_ads_kpis": kpis,
            "snap_ads_top5": top_ads(kpis, top_k),
            "snap_budget_plan": budget_plan(kpis, model=model).select(*PLAN_COLUMNS),
        }
        ensure_database(spark, database, f"{out_dir}/{database}.db")

        def publish(name: str, df: DataFrame) -> DataFrame:
            table = replace_table(df, f"{database}.{name}", f"{out_dir}/{database}.db/{name}")
            run_concurrently([lambda: write_parquet(table, f"{out_dir}/{name}.parquet"),
                              lambda: write_bi_csv(table, f"{out_dir}/{name}.csv", single_csv)])
            return table

        tables = run_concurrently([lambda n=n, d=d: publish(n, d) for n, d in outputs.items()])
        return dict(zip(outputs, tables))
    finally:
        kpis.unpersist()


def ads_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Run the ad snapshot job into a fresh work folder; returns the published ad KPIs."""
    out_dir = new_work_dir(spark, "ads-snapshot")
    return ads_snapshot_job(spark, ad_rows(spark, root), out_dir)["snap_ads_kpis"]


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _parse_sql(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"THEN CAST({t} AS DECIMAL(18,4)) ELSE CAST(0 AS DECIMAL(18,4)) END")


_PARSED_ADS_SQL = f"""
SELECT ad_id, run_ts, campaign_id, adset_name,
       {_parse_sql('budget')} AS budget, {_parse_sql('cpc')} AS cpc, {_parse_sql('aov')} AS aov,
       {_parse_sql('clicks')} AS clicks, {_parse_sql('conversions')} AS conversions,
       category_id, sku, {_parse_sql('impresions')} AS impresions
FROM ad_simulation"""

_KPI_SELECT_SQL = """
SELECT ad_id, run_ts, campaign_id, adset_name, budget, cpc, aov, clicks, conversions, category_id, sku,
       impresions,
       CASE WHEN impresions > 0 THEN CAST(clicks AS DOUBLE) / CAST(impresions AS DOUBLE) ELSE 0.0 END AS ctr,
       revenue,
       CASE WHEN conversions > 0 THEN CAST(budget AS DOUBLE) / CAST(conversions AS DOUBLE) END AS cpa,
       CASE WHEN budget > 0 THEN CAST(revenue AS DOUBLE) / CAST(budget AS DOUBLE) END AS roas,
       margin,
       CASE WHEN revenue > 0 THEN CAST(margin AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_pct,
       CASE WHEN margin <= 0 THEN 'no_rentable'
            WHEN (revenue > 0 AND abs(margin) * 100 <= revenue) OR revenue < 0 THEN 'break_even'
            WHEN revenue > 0 AND margin * 10 >= revenue THEN 'rentable_10p'
            ELSE 'mixto' END AS class_profit
FROM (SELECT *, CAST(revenue - budget AS DECIMAL(38,8)) AS margin
      FROM (SELECT *, CAST(conversions * aov AS DECIMAL(38,8)) AS revenue FROM parsed) r) m"""

# Ad KPIs of every row with a run.
EVERY_RUN_AD_KPIS_SQL = f"""
WITH parsed AS ({_PARSED_ADS_SQL} WHERE run_ts IS NOT NULL)
{_KPI_SELECT_SQL}"""

# Ad KPIs of the latest run.
LATEST_AD_KPIS_SQL = f"""
WITH parsed AS ({_PARSED_ADS_SQL} WHERE run_ts = (SELECT max(run_ts) FROM ad_simulation))
{_KPI_SELECT_SQL}"""

# The twelve raw ad columns of the latest run.
LATEST_AD_ROWS_SQL = """
SELECT ad_id, run_ts, campaign_id, adset_name, budget, cpc, aov, clicks, conversions, category_id, sku,
       impresions
FROM ad_simulation WHERE run_ts = (SELECT max(run_ts) FROM ad_simulation)"""

# Rows, budget, revenue and margin per run and profit class.
PROFIT_CLASS_SUMMARY_SQL = f"""
WITH k AS ({EVERY_RUN_AD_KPIS_SQL})
SELECT run_ts, class_profit, count(*) AS ad_rows, CAST(sum(budget) AS DECIMAL(38,4)) AS total_budget,
       CAST(sum(revenue) AS DECIMAL(38,8)) AS total_revenue, CAST(sum(margin) AS DECIMAL(38,8)) AS total_margin
FROM k GROUP BY run_ts, class_profit"""

# Profit-class moves between the previous and the latest run.
AD_CLASS_TRANSITIONS_SQL = f"""
WITH k AS ({EVERY_RUN_AD_KPIS_SQL}),
l AS (SELECT max(run_ts) AS r FROM k),
p AS (SELECT max(run_ts) AS r FROM k WHERE run_ts < (SELECT r FROM l))
SELECT a.class_profit AS from_class, b.class_profit AS to_class, count(*) AS ad_pairs
FROM k a JOIN k b ON a.ad_id = b.ad_id
WHERE a.run_ts = (SELECT r FROM p) AND b.run_ts = (SELECT r FROM l)
GROUP BY 1, 2"""

_RANKED_SQL = """
SELECT *, sum(revenue) OVER (PARTITION BY {part} ORDER BY revenue DESC, ad_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
       row_number() OVER (PARTITION BY {part} ORDER BY revenue DESC, ad_id) AS position,
       sum(revenue) OVER (PARTITION BY {part}) AS total_revenue,
       sum(budget) OVER (PARTITION BY {part}) AS total_budget
FROM k"""

_CUT_SQL = "((total_revenue > 0 AND running * 4 <= total_revenue * 3) OR position = 1)"

_PLAN_SQL = """
SELECT *, CASE WHEN cpc > 0 THEN new_budget / CAST(cpc AS DOUBLE) ELSE 0.0 END AS clicks_new
FROM (SELECT *, new_budget - CAST(budget AS DOUBLE) AS delta_budget,
             CASE WHEN budget > 0 THEN (new_budget - CAST(budget AS DOUBLE)) / CAST(budget AS DOUBLE)
             END AS delta_budget_pct
      FROM (SELECT *, CASE WHEN cut_revenue <> 0 THEN CAST(revenue AS DOUBLE) / CAST(cut_revenue AS DOUBLE)
                                                   * CAST(total_budget AS DOUBLE) END AS new_budget
            FROM (SELECT *, sum(revenue) OVER (PARTITION BY {part}) AS cut_revenue
                  FROM ranked WHERE {cut}) c) n) d"""


def _budget_plan_sql(conversions: str, part: str = "1") -> str:
    return f"""
WITH k AS ({LATEST_AD_KPIS_SQL}),
ranked AS ({_RANKED_SQL.format(part=part)}),
plan AS ({_PLAN_SQL.format(part=part, cut=_CUT_SQL)}),
proj AS (SELECT *, {conversions} AS conversions_new FROM plan),
rev AS (SELECT *, conversions_new * CAST(aov AS DOUBLE) AS revenue_new FROM proj)
SELECT ad_id, campaign_id, adset_name, sku, budget, revenue, margin, cpa, roas, ctr, new_budget, delta_budget,
       delta_budget_pct, clicks_new, conversions_new, revenue_new, revenue_new - new_budget AS margin_new,
       revenue_new - CAST(revenue AS DOUBLE) AS delta_revenue,
       revenue_new - new_budget - CAST(margin AS DOUBLE) AS delta_margin
FROM rev"""


# Latest-run budget plan, constant conversion rate.
BUDGET_PLAN_SQL = _budget_plan_sql(
    "CASE WHEN clicks > 0 THEN clicks_new * CAST(conversions AS DOUBLE) / CAST(clicks AS DOUBLE) END")

# Latest-run budget plan, conversions from cost per acquisition.
BUDGET_PLAN_INVERSE_CPA_SQL = _budget_plan_sql(
    "CASE WHEN cpa IS NOT NULL AND cpa > 0 THEN clicks_new / cpa END")

# Latest-run budget plan done inside each campaign.
BUDGET_PLAN_BY_CAMPAIGN_SQL = f"""
SELECT campaign_id, ad_id, budget, revenue, new_budget, delta_budget, delta_budget_pct, clicks_new,
       conversions_new, revenue_new, margin_new, delta_revenue, delta_margin
FROM ({_budget_plan_sql(
    "CASE WHEN clicks > 0 THEN clicks_new * CAST(conversions AS DOUBLE) / CAST(clicks AS DOUBLE) END",
    part="campaign_id")}) p"""

# Latest-run budget plan with conversion rates learned per ad set over all runs.
BUDGET_PLAN_LEARNED_CVR_SQL = f"""
WITH all_rows AS ({_PARSED_ADS_SQL}),
rates AS (SELECT campaign_id, adset_name,
                 CASE WHEN sum(clicks) <> 0 THEN CAST(sum(conversions) AS DOUBLE) / CAST(sum(clicks) AS DOUBLE)
                 END AS learned_cvr
          FROM all_rows GROUP BY 1, 2),
k0 AS ({LATEST_AD_KPIS_SQL}),
k AS (SELECT k0.*, rates.learned_cvr FROM k0 LEFT JOIN rates USING (campaign_id, adset_name)),
ranked AS ({_RANKED_SQL.format(part="1")}),
plan AS ({_PLAN_SQL.format(part="1", cut=_CUT_SQL)}),
rev AS (SELECT *, clicks_new * learned_cvr AS conversions_new,
               clicks_new * learned_cvr * CAST(aov AS DOUBLE) AS revenue_new FROM plan)
SELECT ad_id, campaign_id, adset_name, new_budget, clicks_new, learned_cvr, conversions_new, revenue_new,
       revenue_new - new_budget AS margin_new, revenue_new - CAST(revenue AS DOUBLE) AS delta_revenue,
       revenue_new - new_budget - CAST(margin AS DOUBLE) AS delta_margin
FROM rev"""

# Per-run Pareto concentration.
PARETO_CONCENTRATION_BY_RUN_SQL = f"""
WITH k AS ({EVERY_RUN_AD_KPIS_SQL}),
ranked AS ({_RANKED_SQL.format(part="run_ts")})
SELECT run_ts, count(*) AS ad_rows, count(*) FILTER (WHERE {_CUT_SQL}) AS cut_rows,
       CAST(count(*) FILTER (WHERE {_CUT_SQL}) AS DOUBLE) / count(*) AS cut_row_share,
       CAST(sum(revenue) AS DECIMAL(38,8)) AS total_revenue,
       CASE WHEN sum(revenue) <> 0 THEN CAST(sum(revenue) FILTER (WHERE {_CUT_SQL}) AS DOUBLE)
                                        / CAST(sum(revenue) AS DOUBLE) END AS cut_revenue_share
FROM ranked GROUP BY run_ts"""

# The five latest-run rows with the greatest margin.
TOP_ADS_SQL = f"""
SELECT * FROM ({LATEST_AD_KPIS_SQL}) k ORDER BY margin DESC, ad_id LIMIT 5"""

# BI rounding of the latest-run ad KPIs.
EXPORT_BI_CSV_SQL = f"""
SELECT ad_id, run_ts, campaign_id, adset_name,
       {', '.join(f"CAST(round_even(CAST({c} AS DOUBLE) * 100, 0) / 100 AS DECIMAL(38,2)) AS {c}"
                  for c in ['budget', 'cpc', 'aov', 'clicks', 'conversions'])},
       category_id, sku,
       {', '.join(f"CAST(round_even(CAST({c} AS DOUBLE) * 100, 0) / 100 AS DECIMAL(38,2)) AS {c}"
                  for c in ['impresions', 'ctr', 'revenue', 'cpa', 'roas', 'margin', 'margin_pct'])},
       class_profit
FROM ({LATEST_AD_KPIS_SQL}) k"""
