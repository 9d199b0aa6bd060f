"""By-id KPI reports against their reference SQL, and the roll-up laws."""

from __future__ import annotations

import pytest

from adpulse.plans import kpi_reports as K
from comparing import assert_same_rows, assert_schema

CASES = [
    (K.simulated_impressions_by_id, K.IMPUTE_IMPRESSIONS_BY_ID_SQL),
    (K.kpi_adset_by_id, K.KPI_ADSET_BY_ID_SQL),
    (K.kpi_campaign_by_id, K.KPI_CAMPAIGN_BY_ID_SQL),
    (K.kpi_global_by_id, K.KPI_GLOBAL_BY_ID_SQL),
    (K.top_products_by_id, K.TOP_PRODUCTS_BY_ID_SQL),
    (K.latest_adset_run, K.LATEST_ADSET_RUN_SQL),
    (K.kpi_campaign_latest_run, K.KPI_CAMPAIGN_LATEST_RUN_SQL),
    (K.kpi_campaign_by_run, K.KPI_CAMPAIGN_BY_RUN_SQL),
    (K.campaign_revenue_change, K.CAMPAIGN_REVENUE_CHANGE_SQL),
    (K.campaign_revenue_forecast, K.CAMPAIGN_REVENUE_FORECAST_SQL),
    (K.late_load_report, K.LATE_LOAD_REPORT_SQL),
    (K.kpi_report_by_id, K.KPI_CAMPAIGN_BY_ID_SQL),
]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, root), sql, root) > 0


def test_campaign_schema(spark, odd_root):
    assert_schema(K.kpi_campaign_by_id(spark, odd_root),
                  "campaign_id bigint, total_budget decimal(38,4), total_clicks bigint, total_impressions bigint, "
                  "total_conversions bigint, total_revenue decimal(38,4), total_margin decimal(38,4)")


def test_runs_add_up_to_all_runs(spark, odd_root):
    by_run = K.kpi_campaign_by_run(spark, odd_root).groupBy("campaign_id").sum("total_budget", "total_clicks")
    whole = K.kpi_campaign_by_id(spark, odd_root)
    joined = whole.join(by_run, "campaign_id", "full").collect()
    for r in joined:
        assert r["total_budget"] == r["sum(total_budget)"]
        assert r["total_clicks"] == r["sum(total_clicks)"]


def test_report_stops_on_empty_input(spark, tmp_path):
    from adpulse.schemas import ADSET_SIMULATION
    from adpulse.sources.tables import EmptyInputError
    empty = spark.createDataFrame([], ADSET_SIMULATION)
    with pytest.raises(EmptyInputError):
        K.kpi_report_job(empty, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_fractional_clicks_are_truncated_per_row(spark):
    from decimal import Decimal

    from adpulse.operators.kpis import by_id_measures, six_totals
    from adpulse.schemas import ADSET_SIMULATION
    row = ("2026-01-01T06:00:00Z", 1, "a", 1, "s") + (Decimal("1.9"),) * 8 + (None,)
    df = spark.createDataFrame([row, row], ADSET_SIMULATION)
    got = six_totals(by_id_measures(df), ["campaign_id"]).first()
    assert got["total_clicks"] == 2


def test_late_loads_do_not_depend_on_the_session_time_zone(spark, odd_root):
    before = sorted(K.late_load_report(spark, odd_root).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        after = sorted(K.late_load_report(spark, odd_root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
