"""Reports in order of margin."""

from __future__ import annotations

from adpulse.plans.kpi_reports import kpi_campaign_by_id
from adpulse.plans.margin import margin_reports


def test_reports_list_every_row_from_the_greatest_margin(spark, odd_root):
    rows = margin_reports(spark, odd_root).where("report = 'campaign_by_id'").orderBy("position").collect()
    want = sorted(kpi_campaign_by_id(spark, odd_root).collect(), key=lambda r: (-r["total_margin"], r["campaign_id"]))
    assert [r["campaign_id"] for r in rows] == [r["campaign_id"] for r in want]
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
