"""Ad reports against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from adpulse.operators.ads import AD_KPI_COLUMNS
from adpulse.plans import ad_reports as R
from comparing import assert_same_rows, assert_schema

AD_KPI_SCHEMA = ("ad_id bigint, run_ts string, campaign_id bigint, adset_name string, budget decimal(18,4), "
                 "cpc decimal(18,4), aov decimal(18,4), clicks decimal(18,4), conversions decimal(18,4), "
                 "category_id bigint, sku string, impresions decimal(18,4), ctr double, revenue decimal(38,8), "
                 "cpa double, roas double, margin decimal(38,8), margin_pct double, class_profit string")

PLAN_SCHEMA = ("ad_id bigint, campaign_id bigint, adset_name string, sku string, budget decimal(18,4), "
               "revenue decimal(38,8), margin decimal(38,8), cpa double, roas double, ctr double, "
               "new_budget double, delta_budget double, delta_budget_pct double, clicks_new double, "
               "conversions_new double, revenue_new double, margin_new double, delta_revenue double, "
               "delta_margin double")

CASES = [
    (R.latest_ad_rows, R.LATEST_AD_ROWS_SQL),
    (R.latest_ad_kpis, R.LATEST_AD_KPIS_SQL),
    (R.every_run_ad_kpis, R.EVERY_RUN_AD_KPIS_SQL),
    (R.profit_class_summary, R.PROFIT_CLASS_SUMMARY_SQL),
    (R.ad_class_transitions, R.AD_CLASS_TRANSITIONS_SQL),
    (R.latest_budget_plan, R.BUDGET_PLAN_SQL),
    (R.latest_budget_plan_inverse_cpa, R.BUDGET_PLAN_INVERSE_CPA_SQL),
    (R.latest_budget_plan_by_campaign, R.BUDGET_PLAN_BY_CAMPAIGN_SQL),
    (R.latest_budget_plan_learned_cvr, R.BUDGET_PLAN_LEARNED_CVR_SQL),
    (R.pareto_concentration_by_run, R.PARETO_CONCENTRATION_BY_RUN_SQL),
    (R.export_latest_bi_csv, R.EXPORT_BI_CSV_SQL),
]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, root), sql, root) > 0


def test_schemas(spark, odd_root):
    assert_schema(R.latest_ad_kpis(spark, odd_root), AD_KPI_SCHEMA)
    assert_schema(R.latest_budget_plan(spark, odd_root), PLAN_SCHEMA)
    assert R.latest_top_ads(spark, odd_root).columns == AD_KPI_COLUMNS


def test_top_ads_are_the_greatest_margins(spark, odd_root):
    kpis = R.latest_ad_kpis(spark, odd_root).toPandas()
    top = R.latest_top_ads(spark, odd_root).toPandas()
    want = kpis.sort_values(["margin", "ad_id"], ascending=[False, True]).head(5)
    assert list(top["ad_id"]) == list(want["ad_id"])
    assert list(top["margin"]) == list(want["margin"])


def test_new_budgets_sum_to_the_old_total(spark, odd_root):
    kpis = R.latest_ad_kpis(spark, odd_root).toPandas()
    plan = R.latest_budget_plan(spark, odd_root).toPandas()
    assert abs(plan["new_budget"].sum() - float(kpis["budget"].sum())) < 1e-6


def test_approx_cut_is_a_leading_part(spark, odd_root):
    kpis = R.latest_ad_kpis(spark, odd_root).toPandas()
    kpis = kpis.sort_values(["revenue", "ad_id"], ascending=[False, True]).reset_index(drop=True)
    total = kpis["revenue"].sum()
    running = kpis["revenue"].cumsum()
    got = R.approx_pareto_cut(spark, odd_root).toPandas()
    n = len(got)
    assert n >= 1
    assert sorted(got["ad_id"]) == sorted(kpis["ad_id"][:n])
    if total > 0:
        assert all(running[n:] > total * 74 / 100)
        assert all(running[1:n] <= total * 76 / 100)
