"""Campaign and ad-set reports, by id and by name, from the greatest margin to the smallest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators.running import running_totals
from adpulse.plans.kpi_reports import kpi_adset_by_id, kpi_campaign
from adpulse.plans.marts import enrich, mart_adset, mart_campaign
from adpulse.session import new_work_dir
from adpulse.sources.sinks import write_parquet
from adpulse.sources.tables import read_table, require_rows

LABELS = {"campaign_id": "bigint", "campaign_name": "string", "adset_name": "string"}
TOTALS = {"total_budget": "decimal(38,4)", "total_clicks": "decimal(38,4)", "total_impressions": "bigint",
          "total_conversions": "decimal(38,4)", "total_revenue": "decimal(38,4)", "total_margin": "decimal(38,4)"}


def margin_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the four reports with its position in its report.

    Fails before writing anything without facts; writes the facts enriched with names and
    simulated impressions, and the ranked reports, one folder each.
    """
    facts, campaigns, products = (read_table(spark, root, t) for t in ("adset_simulation", "campaigns", "products"))
    require_rows(facts, "adset_simulation")
    work = new_work_dir(spark, "margin-reports")
    write_parquet(enrich(facts, campaigns, products), f"{work}/enriched")
    adset_by_id, adset_by_name = kpi_adset_by_id(spark, root), mart_adset(facts, campaigns)
    reports = {"campaign_by_id": kpi_campaign(adset_by_id), "adset_by_id": adset_by_id,
               "campaign_by_name": mart_campaign(adset_by_name), "adset_by_name": adset_by_name}
    rows = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("report"), *[(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c)
                                                 for c, kind in (LABELS | TOTALS).items()])
        for name, df in reports.items()])
    order = [F.desc("total_margin"), F.asc("campaign_id"), F.asc("campaign_name"), F.asc("adset_name")]
    ranked = running_totals(rows, {"position": F.lit(1).cast("long")}, order, ["report"])
    ranked = ranked.select("report", "position", *LABELS, *TOTALS)
    return spark.read.schema(ranked.schema).parquet(write_parquet(ranked, f"{work}/reports", ["report"])).select(*ranked.columns)
