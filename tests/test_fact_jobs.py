"""Loading, linking and storing ad results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adpulse.operators.records import typed_records
from adpulse.plans import fact_jobs as J
from adpulse.plans import table_jobs
from adpulse.plans.kpi_reports import latest_adset_run
from adpulse.schemas import AD_SIMULATION
from adpulse.sources.tables import latest_stored_run, read_table, scan_latest_run
from adpulse.streaming import fact_store
from comparing import assert_same_rows

CASES = [(J.link_adset_facts, J.LINK_ADSET_FACTS_SQL), (J.resolve_repeated_ads, J.RESOLVE_REPEATED_ADS_SQL)]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, root), sql, root) > 0


def test_records_are_accepted_or_refused_one_by_one(spark, tmp_path):
    good = {"run_ts": " r1 ", "campaign_id": "1", "adset_name": "", "product_id": "2", "sku": "s", "budget": "1.5"}
    records = [good, good, {**good, "budget": None}, {**good, "sku": None}, {k: v for k, v in good.items() if k != "sku"},
               {**good, "clicks": "many"}, {**good, "campaign_id": "9"}, {**good, "product_id": "9", "other": "x"}, {}, None]
    frame = spark.createDataFrame([(r,) for r in records], "record map<string, string>")
    campaigns, products = spark.createDataFrame([(1,), (1,)], "campaign_id long"), spark.createDataFrame([(2,)], "product_id long")
    path = str(tmp_path / "facts")
    J.load_records(frame, campaigns, products, path)
    facts = J.loaded_facts(spark, path).collect()
    assert [(r["run_ts"], r["adset_name"], float(r["budget"]), r["margin"], r["created_at"] is None) for r in facts] == [(" r1 ", "", 1.5, 0, False)] * 2
    refused = J.refused_records(spark, path).collect()
    assert sorted(r["reason"] for r in refused) == sorted(["null_value"] * 2 + ["missing_value"] * 3 + [
        "unreadable_value", "unknown_campaign_id", "unknown_product_id"])
    assert {"product_id": "9", "other": "x"}.items() <= next(r["record"] for r in refused if r["reason"] == "unknown_product_id").items()
    J.load_records(frame, campaigns, products, path)
    assert J.loaded_facts(spark, path).count() == 4


def test_every_table_types_its_records(spark):
    empty = spark.createDataFrame([({},)], "record map<string, string>")
    row = typed_records(empty, "campaigns").first()
    assert row["budget"] == 0 and row["created_at"] is not None and row["reason"] == "missing_value"


def test_names_link_whatever_their_case(spark, odd_root):
    facts, adsets = read_table(spark, odd_root, "adset_simulation"), read_table(spark, odd_root, "adsets")
    lower = F.lower("adset_name")
    plain = J.link_facts(facts, adsets).withColumn("adset_name", lower)
    for one, other in ((facts.withColumn("adset_name", lower), adsets), (facts, adsets.withColumn("adset_name", lower))):
        changed = J.link_facts(one, other).withColumn("adset_name", lower)
        assert plain.exceptAll(changed).count() == 0 and changed.count() == facts.count()


def test_a_table_without_repeated_ads_stays_as_it_is(spark, odd_root, tmp_path):
    once = J.resolve_repeated_ads(spark, odd_root, str(tmp_path))
    again = J.resolve_repeated_ads(spark, str(tmp_path))
    assert once.schema == AD_SIMULATION and once.exceptAll(again).count() == again.exceptAll(once).count() == 0
    assert once.groupBy("run_ts", "ad_id").count().where("count > 1").count() == 0


def test_deliveries_are_stored_once_and_the_latest_run_is_read_alone(spark, odd_root, tmp_path):
    facts = read_table(spark, odd_root, "adset_simulation")
    inbox, store, checkpoint = (str(tmp_path / x) for x in ("inbox", "store", "checkpoint"))
    late = F.pmod(F.xxhash64("product_id"), F.lit(2)) == 0
    for name, rows, is_new in (("one", facts.where(~late), True), ("two", facts.where(late), True), ("two", facts.where(late), False)):
        assert fact_store.deliver(rows, inbox, name) == is_new
        fact_store.add_deliveries(spark, inbox, store, checkpoint)
    stored = fact_store.stored_facts(spark, store)
    assert stored.drop("run_folder").exceptAll(facts).count() == 0 and stored.count() == facts.count()
    latest, want = latest_stored_run(stored), latest_adset_run(spark, odd_root)
    assert latest.exceptAll(want).count() == want.exceptAll(latest).count() == 0
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_folder" in plan
    assert "ReadSchema: struct<>" in stored.agg(F.max("run_folder"))._jdf.queryExecution().executedPlan().toString()


def test_typed_ads_are_read_by_run_too(spark, odd_root, tmp_path):
    ads = read_table(spark, odd_root, "ad_simulation")
    path = table_jobs.conform_ads_job(ads, str(tmp_path / "ads"))
    stored = spark.read.schema(table_jobs.conformed_schema().add("run_folder", "string")).parquet(path)
    assert latest_stored_run(stored).count() == scan_latest_run(ads).count()


def test_runs_without_a_name(spark, small_root, tmp_path):
    few = read_table(spark, small_root, "adset_simulation").limit(3).withColumn("run_ts", F.lit(""))
    fact_store.deliver(few, str(tmp_path / "in"), "x")
    fact_store.add_deliveries(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "at"))
    assert latest_stored_run(fact_store.stored_facts(spark, str(tmp_path / "out"))).count() == 3
