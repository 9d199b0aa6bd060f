"""Ad-set KPI roll-ups: ad set, campaign, global and top products.

Two flavours exist. The by-id report truncates clicks and conversions to
whole numbers per fact row and groups by campaign id; the by-name mart keeps
fractions and groups by campaign name after joining the dimensions. Both
aggregate the finest level once and roll the small result up, so the facts
are shuffled only as partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.hashing import DEFAULT_SEED, simulated_ctr
from adpulse.functions.parse import to_number_or_zero, whole_or_zero
from adpulse.functions.ratios import ratio_or_zero

TOTAL_MONEY = "decimal(38,4)"
SIX_TOTALS = ["total_budget", "total_clicks", "total_impressions", "total_conversions",
              "total_revenue", "total_margin"]
GLOBAL_COLUMNS = ["total_budget", "total_revenue", "total_conversions", "total_clicks",
                  "total_impressions", "cpa", "roas", "cpc", "ctr"]


def with_simulated_ctr(facts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    return facts.withColumn("simulated_ctr", simulated_ctr(seed))


def impute_impressions_by_id(facts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Whole clicks, the repeatable simulated CTR and the impressions it implies (truncated)."""
    out = with_simulated_ctr(facts, seed).withColumn("clicks_whole", whole_or_zero("clicks"))
    return out.withColumn("simulated_impressions",
                          (F.col("clicks_whole") / F.col("simulated_ctr")).cast("long"))


def impute_impressions_by_name(facts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Simulated impressions from fractional clicks, rounded half away from zero."""
    out = with_simulated_ctr(facts, seed)
    imp = F.round(F.col("clicks").cast("double") / F.col("simulated_ctr"), 0).cast("long")
    return out.withColumn("simulated_impressions", imp).drop("simulated_ctr")


def by_id_measures(facts: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per-row measures of the by-id report: NULL as 0, counts truncated, impressions simulated."""
    out = impute_impressions_by_id(facts, seed)
    return out.withColumns({
        "m_budget": to_number_or_zero("budget"),
        "m_clicks": F.col("clicks_whole"),
        "m_impressions": F.col("simulated_impressions"),
        "m_conversions": whole_or_zero("conversions"),
        "m_revenue": to_number_or_zero("revenue"),
        "m_margin": to_number_or_zero("margin"),
    })


def by_name_measures(enriched: DataFrame) -> DataFrame:
    """Per-row measures of the by-name mart: fractions kept, NULL skipped."""
    return enriched.withColumns({
        "m_budget": F.col("budget"), "m_clicks": F.col("clicks"),
        "m_impressions": F.col("simulated_impressions"), "m_conversions": F.col("conversions"),
        "m_revenue": F.col("revenue"), "m_margin": F.col("margin"),
    })


def _total(col: str, dtype: str) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(dtype)


def six_totals(df: DataFrame, keys: list[str], count_type: str = "bigint", source: str = "m_") -> DataFrame:
    """The six KPI totals per key; ``source`` is the prefix of the measure columns."""
    names = {"total_budget": ("budget", TOTAL_MONEY), "total_clicks": ("clicks", count_type),
             "total_impressions": ("impressions", "bigint"), "total_conversions": ("conversions", count_type),
             "total_revenue": ("revenue", TOTAL_MONEY), "total_margin": ("margin", TOTAL_MONEY)}
    aggs = [_total(f"{source}{m}", t).alias(out) for out, (m, t) in names.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def roll_up(totals: DataFrame, keys: list[str], count_type: str = "bigint") -> DataFrame:
    """Sum a finer KPI table's six totals to ``keys``."""
    renamed = totals.select(*keys, *[F.col(c).alias(f"t_{c[len('total_'):]}") for c in SIX_TOTALS])
    return six_totals(renamed, keys, count_type, source="t_")


def global_kpis(campaign_totals: DataFrame, count_type: str = "bigint") -> DataFrame:
    """One row: five totals and cpa, roas, cpc, ctr as ratios of sums (0 when a divisor is 0)."""
    t = roll_up(campaign_totals, [], count_type)
    return t.select(
        "total_budget", "total_revenue", "total_conversions", "total_clicks", "total_impressions",
        ratio_or_zero("total_budget", "total_conversions").alias("cpa"),
        ratio_or_zero("total_revenue", "total_budget").alias("roas"),
        ratio_or_zero("total_budget", "total_clicks").alias("cpc"),
        ratio_or_zero("total_clicks", "total_impressions").alias("ctr"))


def top_products(df: DataFrame, key: str, count_type: str, k: int = 10) -> DataFrame:
    """Top k of ``key`` by summed revenue (ties by ascending key), with summed conversions."""
    agg = df.groupBy(key).agg(_total("m_revenue", TOTAL_MONEY).alias("total_revenue"),
                              _total("m_conversions", count_type).alias("total_conversions"))
    return agg.orderBy(F.col("total_revenue").desc(), F.col(key).asc()).limit(k)
