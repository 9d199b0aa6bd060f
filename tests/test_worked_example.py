"""A small hand-computed ad run, and edge cases of the guards and thresholds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adpulse.operators.ads import ad_kpis, top_ads
from adpulse.operators.kpis import by_id_measures, by_name_measures, global_kpis, impute_impressions_by_name, six_totals
from adpulse.plans.ad_reports import ads_snapshot_job
from adpulse.schemas import AD_SIMULATION, ADSET_SIMULATION
from adpulse.sources.tables import EmptyInputError, latest_run_id

T0 = dt.datetime(2024, 1, 3)

# Made-up ad rows for this test: ad_id, run_ts, budget, cpc, aov, clicks, conversions,
# impresions (text, as received), including junk and padded values.
RUN = [
    (1, "2024-01-02", "100", "0.5", "40", "200", "10", "4000"),
    (2, "2024-01-02", "285", "1.5", "50", "190", "6", "1900"),
    (3, "2024-01-02", "199", "1", "50", "199", "4", "0"),
    (4, "2024-01-02", "100", "2", "25", "50", "4", "1000"),
    (5, "2024-01-02", " 16 ", "2", "30", "8", "0", "400"),
    (6, "2024-01-02", None, "0", "n/a", "0", "0", "0"),
    (7, "2024-01-01", "999", "1", "99", "999", "99", "9999"),
]


@pytest.fixture()
def ads(spark):
    rows = [(a, r, 1, "s", b, c, v, k, n, 1, "SKU", i, T0) for a, r, b, c, v, k, n, i in RUN]
    return spark.createDataFrame(rows, AD_SIMULATION)


def _latest(ads):
    return ad_kpis(ads.where(F.col("run_ts") == latest_run_id(ads)))


def test_ad_kpis_and_classes(ads):
    got = {r["ad_id"]: r for r in _latest(ads).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    want = {  # ctr, revenue, cpa, roas, margin, margin_pct, class
        1: (0.05, 400, 10, 4, 300, 0.75, "rentable_10p"),
        2: (0.1, 300, 47.5, 300 / 285, 15, 0.05, "mixto"),
        3: (0.0, 200, 49.75, 200 / 199, 1, 0.005, "break_even"),
        4: (0.05, 100, 25, 1, 0, 0, "no_rentable"),
        5: (0.02, 0, None, 0, -16, None, "no_rentable"),
        6: (0.0, 0, None, None, 0, None, "no_rentable"),
    }
    for ad, (ctr, rev, cpa, roas, margin, pct, cls) in want.items():
        r = got[ad]
        assert r["ctr"] == pytest.approx(ctr)
        assert r["revenue"] == Decimal(rev) and r["margin"] == Decimal(margin)
        assert (r["cpa"] is None) if cpa is None else r["cpa"] == pytest.approx(cpa)
        assert (r["roas"] is None) if roas is None else r["roas"] == pytest.approx(roas)
        assert (r["margin_pct"] is None) if pct is None else r["margin_pct"] == pytest.approx(pct)
        assert r["class_profit"] == cls


def test_top_five(ads):
    assert [r["ad_id"] for r in top_ads(_latest(ads)).collect()] == [1, 2, 3, 4, 6]


def test_class_boundaries_are_exact(spark):
    # margin exactly 1% of revenue, exactly 10%, and just under 1%
    rows = [(1, "r", "99", "1", "10", "1", "10", "1"), (2, "r", "90", "1", "10", "1", "10", "1"),
            (3, "r", "99.01", "1", "10", "1", "10", "1")]
    df = spark.createDataFrame([(a, r, 1, "s", b, c, v, k, n, 1, "S", i, T0) for a, r, b, c, v, k, n, i in rows],
                               AD_SIMULATION)
    got = {r["ad_id"]: r["class_profit"] for r in ad_kpis(df).collect()}
    assert got == {1: "break_even", 2: "rentable_10p", 3: "break_even"}


def test_latest_run_is_text_order(spark):
    df = spark.createDataFrame([("9",), ("10",), (None,)], "run_ts string")
    assert latest_run_id(df) == "9"


def _facts(spark, rows):
    full = [("r", 1, "a", 1, "s", Decimal(b), None, None, None, Decimal(c) if c is not None else None,
             Decimal(v), Decimal(0), Decimal(0), T0) for b, c, v in rows]
    return spark.createDataFrame(full, ADSET_SIMULATION)


def test_fractional_clicks_by_id_and_by_name(spark):
    facts = _facts(spark, [(1, "1.9", 0), (1, "1.9", 0)])
    by_id = six_totals(by_id_measures(facts), ["campaign_id"]).first()
    by_name = six_totals(by_name_measures(impute_impressions_by_name(facts)), ["campaign_id"],
                         count_type="decimal(38,4)").first()
    assert by_id["total_clicks"] == 2 and by_name["total_clicks"] == Decimal("3.8")


def test_no_conversions_gives_zero_global_cpa(spark):
    facts = _facts(spark, [(5, "3", 0)])
    g = global_kpis(six_totals(by_id_measures(facts), ["campaign_id"])).first()
    assert g["cpa"] == 0.0 and g["cpc"] == pytest.approx(5 / 3)


def test_snapshot_job_stops_on_empty_input(spark, tmp_path):
    empty = spark.createDataFrame([], AD_SIMULATION)
    with pytest.raises(EmptyInputError):
        ads_snapshot_job(spark, empty, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
