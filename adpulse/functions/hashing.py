"""Repeatable simulated click-through rate.

Ad-set facts carry clicks but no impressions. Impressions are simulated as
clicks divided by a click-through rate in [0.01, 0.10). Instead of a fresh
random draw on every run, the rate comes from the MD5 digest of a key text
built from a seed and the fact's run, campaign, ad set and product, so the
same fact always gets the same rate and reports are reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
KEY_COLUMNS = ["run_ts", "campaign_id", "adset_name", "product_id"]

CTR_LOW = 0.01
CTR_SPAN = 0.09
TWO_POW_32 = 4294967296.0


def ctr_key(seed: int = DEFAULT_SEED) -> Column:
    """Seed and key columns joined by ':'; NULL parts drop out with their separator."""
    parts = [F.lit(str(seed))] + [F.col(c).cast("string") for c in KEY_COLUMNS]
    return F.concat_ws(":", *parts)


def simulated_ctr(seed: int = DEFAULT_SEED) -> Column:
    """0.01 + 0.09 * h / 2^32, h being the first 8 hex digits of MD5(key) as unsigned."""
    h = F.conv(F.substring(F.md5(ctr_key(seed)), 1, 8), 16, 10).cast("bigint").cast("double")
    return F.lit(CTR_LOW) + F.lit(CTR_SPAN) * h / F.lit(TWO_POW_32)
