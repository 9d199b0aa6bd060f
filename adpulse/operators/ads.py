"""Per-ad KPIs, profit classes and top ads.

Ad rows arrive with their measures as text. They are parsed once, then every
KPI is a column expression over the row: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.parse import is_bad_text, parse_measure
from adpulse.functions.ratios import ratio, times
from adpulse.schemas import AD_COLUMNS, AD_MEASURES

AD_KPI_COLUMNS = AD_COLUMNS + ["ctr", "revenue", "cpa", "roas", "margin", "margin_pct", "class_profit"]

# Profit classes, in the order their rules are tried.
NO_PROFIT = "no_rentable"
BREAK_EVEN = "break_even"
PROFIT_10 = "rentable_10p"
MIXED = "mixto"

BREAK_EVEN_PCT = 1      # |margin| within 1% of revenue
PROFIT_PCT = 10         # margin at least 10% of revenue

WIDE = "decimal(38,8)"
NARROWER = "decimal(37,8)"  # a difference of this and a decimal(18,4) keeps all eight decimals


def parse_ad_measures(ads: DataFrame) -> DataFrame:
    """Replace the six text measures by decimal(18,4) numbers (unparsable text is 0)."""
    return ads.withColumns({c: parse_measure(c) for c in AD_MEASURES if c in ads.columns})


def count_bad_fields(ads: DataFrame, out: str = "bad_fields") -> DataFrame:
    """Number of present-but-unparsable text measures per row (before parsing)."""
    flags = [F.when(is_bad_text(c), 1).otherwise(0) for c in AD_MEASURES]
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return ads.withColumn(out, total.cast("int"))


def classify_profit(margin: Column, revenue: Column) -> Column:
    """Profit class from exact decimals; the first matching rule wins."""
    rev_pos = revenue > 0
    near_zero = F.when(rev_pos, times(F.abs(margin), 100 // BREAK_EVEN_PCT) <= revenue) \
        .otherwise(revenue < 0)
    ten_pct = rev_pos & (times(margin, 100 // PROFIT_PCT) >= revenue)
    return (F.when(margin <= 0, F.lit(NO_PROFIT))
            .when(near_zero, F.lit(BREAK_EVEN))
            .when(ten_pct, F.lit(PROFIT_10))
            .otherwise(F.lit(MIXED)))


def with_ad_kpis(ads: DataFrame) -> DataFrame:
    """Add ctr, revenue, cpa, roas, margin, margin_pct and class_profit to parsed ad rows."""
    revenue = (F.col("conversions") * F.col("aov")).cast(WIDE)
    out = ads.withColumn("revenue", revenue)
    out = out.withColumn("margin", (F.col("revenue").cast(NARROWER) - F.col("budget")).cast(WIDE))
    return out.withColumns({
        "ctr": ratio("clicks", "impresions", F.col("impresions") > 0, 0.0),
        "cpa": ratio("budget", "conversions", F.col("conversions") > 0),
        "roas": ratio("revenue", "budget", F.col("budget") > 0),
        "margin_pct": ratio("margin", "revenue", F.col("revenue") > 0),
        "class_profit": classify_profit(F.col("margin"), F.col("revenue")),
    })


def ad_kpis(raw_ads: DataFrame) -> DataFrame:
    """Parsed measures plus KPIs for raw ad rows, in the snapshot's column order."""
    return with_ad_kpis(parse_ad_measures(raw_ads.select(*AD_COLUMNS))).select(*AD_KPI_COLUMNS)


def top_by(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """The k rows with the greatest ``value``, ties by smaller ``key`` (a per-partition top-k)."""
    return df.orderBy(F.col(value).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)


def top_ads(kpis: DataFrame, k: int = 5) -> DataFrame:
    """The k ad rows with the greatest margin, ties by smaller ad_id."""
    return top_by(kpis, "margin", "ad_id", k)
