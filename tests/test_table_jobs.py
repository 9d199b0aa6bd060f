"""Quality checks, quarantine, cascade delete, typing and upserts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from adpulse.operators.ads import with_ad_kpis
from adpulse.operators.upsert import CAMPAIGN_UPSERT, PRODUCT_UPSERT, apply_batches, rejected_batches
from adpulse.plans import table_jobs as J
from adpulse.schemas import CAMPAIGN_UPDATES, CAMPAIGNS, PRODUCT_UPDATES, TABLES
from adpulse.sources.tables import read_table
from adpulse.streaming.tables import VersionedTable
from comparing import assert_same_rows

CASES = [
    (J.check_required_values, J.CHECK_REQUIRED_VALUES_SQL),
    (J.check_unique_keys, J.CHECK_UNIQUE_KEYS_SQL),
    (J.check_references, J.CHECK_REFERENCES_SQL),
    (J.data_quality_summary, J.DATA_QUALITY_SUMMARY_SQL),
    (J.quarantine_adset_facts, J.QUARANTINE_ADSET_FACTS_SQL),
    (J.cascade_delete_products, J.CASCADE_DELETE_PRODUCTS_SQL),
    (J.cascade_delete_campaigns, J.CASCADE_DELETE_CAMPAIGNS_SQL),
    (J.conform_ad_simulation, J.CONFORM_AD_SIMULATION_SQL),
]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), sql, root)


def test_quarantine_and_clean_rows_partition_the_input(spark, odd_root, tmp_path):
    facts = read_table(spark, odd_root, "adset_simulation")
    parts = J.quarantine_job(facts, read_table(spark, odd_root, "campaigns"),
                             read_table(spark, odd_root, "products"), str(tmp_path / "facts"))
    clean, bad = parts.where("clean").count(), parts.where("not clean").count()
    assert clean + bad == facts.count() and bad > 0 and clean > 0


def test_cascade_delete_reports_removed_rows(spark, odd_root, tmp_path):
    facts = read_table(spark, odd_root, "adset_simulation")
    campaigns = read_table(spark, odd_root, "campaigns")
    removed = J.cascade_delete_job(facts, campaigns, [1, 999999], str(tmp_path))
    assert removed["campaigns"] == campaigns.where("campaign_id = 1").count() == 1
    assert removed["adset_simulation"] == facts.where("campaign_id = 1").count() > 0


# ------------------------------------------------------------------ upserts vs a batch-by-batch replay

def _replay(target: list[dict], updates: list[dict], key: str, id_col: str, values: list[str],
            required: list[str], non_negative: list[str]) -> list[dict]:
    """Apply batches one at a time, the obvious way (the brute-force version of the upsert)."""
    rows = [dict(r) for r in target]
    for b in sorted({u["batch_id"] for u in updates}):
        batch = [u for u in updates if u["batch_id"] == b]
        keys = [u[key] for u in batch if u[key] is not None]
        if len(keys) != len(set(keys)):
            continue
        if any(u[c] is None for u in batch for c in required):
            continue
        if any(u[c] is not None and u[c] < 0 for u in batch for c in non_negative):
            continue
        present = {r[key] for r in rows}
        new_keys = sorted(u[key] for u in batch if u[key] not in present)
        top = max([r[id_col] for r in rows], default=0)
        for u in batch:
            for r in rows:
                if r[key] == u[key]:
                    r.update({c: u[c] for c in values})
        for i, k in enumerate(new_keys, 1):
            u = next(x for x in batch if x[key] == k)
            rows.append({id_col: top + i, key: k, **{c: u[c] for c in values}})
    return rows


def _project(rows, cols):
    return sorted(tuple(r[c] for c in cols) for r in rows)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_campaign_upsert_equals_replay(spark, request, which):
    root = request.getfixturevalue(which)
    target = read_table(spark, root, "campaigns")
    updates = read_table(spark, root, "campaign_updates")
    got, _ = apply_batches(target, updates, CAMPAIGN_UPSERT)
    want = _replay([r.asDict() for r in target.collect()], [r.asDict() for r in updates.collect()],
                   "campaign_name", "campaign_id", ["budget"], ["campaign_name", "budget"], [])
    cols = ["campaign_id", "campaign_name", "budget"]
    assert _project([r.asDict() for r in got.collect()], cols) == _project(want, cols)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_product_upsert_equals_replay(spark, request, which):
    root = request.getfixturevalue(which)
    target = read_table(spark, root, "products")
    updates = read_table(spark, root, "product_updates")
    got, rejected = apply_batches(target, updates, PRODUCT_UPSERT)
    want = _replay([r.asDict() for r in target.collect()], [r.asDict() for r in updates.collect()],
                   "sku", "product_id", ["product_name", "sale_price", "unit_cost"],
                   ["sku", "product_name", "sale_price", "unit_cost"], ["sale_price", "unit_cost"])
    cols = ["product_id", "sku", "product_name", "sale_price", "unit_cost"]
    assert _project([r.asDict() for r in got.collect()], cols) == _project(want, cols)


def test_upsert_is_idempotent_and_keeps_ids_and_created_at(spark):
    t0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up campaigns and update batches for this test.
    target = spark.createDataFrame([(1, "A", Decimal(300), t0), (7, "b ", Decimal(200), t0)], CAMPAIGNS)
    updates = spark.createDataFrame([
        (1, "A", Decimal(350), t0), (1, "Z", Decimal(10), t0), (1, "C", Decimal(5), t0),
        (2, "A", Decimal(1), t0), (2, "A", Decimal(2), t0),        # repeated name: rejected
        (3, "b", Decimal(50), t0), (4, "Z", Decimal(11), t0)], CAMPAIGN_UPDATES)
    once, rejected = apply_batches(target, updates, CAMPAIGN_UPSERT)
    got = {r["campaign_id"]: (r["campaign_name"], r["budget"], r["created_at"]) for r in once.collect()}
    assert got[1] == ("A", Decimal(350), t0.replace(tzinfo=None))     # id and created_at kept
    assert got[7] == ("b ", Decimal(200), t0.replace(tzinfo=None))    # "b" does not match "b "
    assert got[8][0] == "C" and got[9][:2] == ("Z", Decimal(11)) and got[10][0] == "b"
    assert [r["batch_id"] for r in rejected.collect()] == [2]
    twice, _ = apply_batches(once, updates, CAMPAIGN_UPSERT)
    cols = ["campaign_id", "campaign_name", "budget"]
    assert sorted(twice.select(cols).collect()) == sorted(once.select(cols).collect())


def test_rejected_product_batch_reasons(spark):
    t0 = dt.datetime(2026, 1, 1)
    # Made-up product update batches for this test.
    updates = spark.createDataFrame([
        (1, "S1", "n", Decimal(1), Decimal(1), t0),
        (2, "S2", None, Decimal(1), Decimal(1), t0),
        (3, "S3", "n", Decimal(1), Decimal(-1), t0)], PRODUCT_UPDATES)
    got = sorted((r["batch_id"], r["reason"]) for r in rejected_batches(updates, PRODUCT_UPSERT).collect())
    assert got == [(2, "null_value"), (3, "negative_value")]


def test_upsert_job_continues_after_restarts(spark, tmp_path):
    t0 = dt.datetime(2026, 1, 1)
    campaigns = "campaign_id long, campaign_name string, budget decimal(18,4), created_at timestamp"
    target = spark.createDataFrame([(1, "a", Decimal(1), t0), (2, "b", Decimal(2), t0)], campaigns)
    # Made-up update batches: the second names a campaign twice and is rejected.
    updates = spark.createDataFrame([(1, "a", Decimal(5), t0), (2, "b", Decimal(7), t0), (2, "b", Decimal(8), t0)],
                                    "batch_id long, campaign_name string, budget decimal(18,4), received_at timestamp")
    out = str(tmp_path)
    rows = lambda df: sorted((r["campaign_name"], int(r["budget"])) for r in df.collect())
    assert rows(J.upsert_job(spark, target, updates, CAMPAIGN_UPSERT, out, "campaigns")) == [("a", 5), ("b", 2)]
    assert rows(J.upsert_job(spark, target, updates, CAMPAIGN_UPSERT, out, "campaigns")) == [("a", 5), ("b", 2)]
    rejected = VersionedTable(spark, f"{out}/campaigns_rejected_batches", J.REJECTED_BATCHES)
    assert [r["batch_id"] for r in rejected.read().collect()] == [2]
    # A run that wrote the table but not the list of applied batches is done again.
    VersionedTable(spark, f"{out}/campaigns", TABLES["campaigns"]).commit(target, 2)
    more = spark.createDataFrame([(3, "c", Decimal(9), t0)], updates.schema)
    assert rows(J.upsert_job(spark, target, updates.union(more), CAMPAIGN_UPSERT, out, "campaigns")) == [("a", 5), ("b", 2), ("c", 9)]


def test_cascade_delete_of_nothing_keeps_every_fact(spark, small_root):
    facts = read_table(spark, small_root, "adset_simulation").count()
    assert J.cascade_delete_campaigns(spark, small_root, []).count() == facts
    assert J.cascade_delete_products(spark, small_root, []).count() == facts


def test_margin_keeps_eight_decimals(spark):
    rows = spark.createDataFrame([(Decimal("1.0001"), Decimal("1.0001"), Decimal(1), Decimal(1), Decimal(1))],
                                 "conversions decimal(18,4), aov decimal(18,4), budget decimal(18,4), clicks decimal(18,4), impresions decimal(18,4)")
    assert with_ad_kpis(rows).first()["margin"] == Decimal("0.00020001")


def test_update_batches_are_typed_first(spark):
    from adpulse.operators.upsert import CAMPAIGN_UPSERT, apply_batches
    target = spark.createDataFrame([(1, "one", None, None)], TABLES["campaigns"])
    texts = spark.createDataFrame([("1", "one", "2.5"), ("2", "two", "7")], "batch_id string, campaign_name string, budget string")
    table, rejected = apply_batches(target, texts, CAMPAIGN_UPSERT)
    assert {(r["campaign_id"], str(r["budget"])) for r in table.collect()} == {(1, "2.5000"), (2, "7.0000")} and rejected.isEmpty()
    table, _ = apply_batches(target, texts.drop("budget"), CAMPAIGN_UPSERT)
    assert {r["budget"] for r in table.collect()} == {0}


def test_ids_to_delete_may_be_a_table(spark, small_root):
    ids = spark.createDataFrame([(1,), (1,), (None,), (-5,)], "product_id long")
    got = J.cascade_delete_products(spark, small_root, ids)
    assert assert_same_rows(got, J.CASCADE_DELETE_PRODUCTS_SQL, small_root) > 0
    assert got.where("product_id IS NULL").count() == read_table(spark, small_root, "adset_simulation").where("product_id IS NULL").count()
