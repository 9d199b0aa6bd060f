"""By-name marts, landing and snapshots against their reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adpulse.plans import marts as M
from adpulse.sources.landing import extract_tables, snapshot_tables
from comparing import assert_same_rows

CASES = [
    (M.enrich_adsets, M.ENRICH_ADSETS_SQL),
    (M.mart_adset_by_name, M.MART_ADSET_BY_NAME_SQL),
    (M.mart_campaign_by_name, M.MART_CAMPAIGN_BY_NAME_SQL),
    (M.mart_global_by_name, M.MART_GLOBAL_BY_NAME_SQL),
    (M.top_products_by_name, M.TOP_PRODUCTS_BY_NAME_SQL),
    (M.check_adset_links, M.CHECK_ADSET_LINKS_SQL),
    (M.landed_tables, M.EXTRACT_TABLES_SQL),
    (M.snapshot_landed_tables, M.SNAPSHOT_TABLES_SQL),
    (M.build_marts, M.MART_CAMPAIGN_BY_NAME_SQL),
]


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, root), sql, root) > 0


def test_failed_table_does_not_stop_the_others(spark, odd_root, tmp_path):
    got = extract_tables(spark, odd_root, str(tmp_path), ["campaigns", "no_such_table", "adset_simulation"])
    assert [(r.table_name, r.status) for r in got] == [
        ("campaigns", "ok"), ("no_such_table", "failed"), ("adset_simulation", "ok")]


def test_empty_source_keeps_the_older_snapshot(spark, odd_root, tmp_path):
    landing = str(tmp_path / "landing")
    landed = extract_tables(spark, odd_root, landing, ["suppliers"])
    snapshot_tables(spark, landing, landed, str(tmp_path / "snap"))
    before = spark.table("snapshot_suppliers").count()
    empty = spark.read.parquet(f"{landing}/suppliers").where(F.lit(False))
    empty.write.parquet(str(tmp_path / "landing2" / "suppliers"))
    from adpulse.sources.landing import Landed
    snaps = snapshot_tables(spark, str(tmp_path / "landing2"), [Landed("suppliers", "ok", 0)],
                            str(tmp_path / "snap2"))
    assert not snaps[0].written
    assert spark.table("snapshot_suppliers").count() == before > 0


def test_replacing_a_table_keeps_the_files_of_the_old_one(spark, tmp_path):
    from adpulse.sources.sinks import replace_table
    path = str(tmp_path / "numbers")
    old = replace_table(spark.range(3), "replaced_numbers", path)
    files = [f.removeprefix("file://") for f in old.inputFiles()]
    assert replace_table(spark.range(5), "replaced_numbers", path).count() == 5
    assert files and all(os.path.exists(f) for f in files)


def test_landing_fails_when_the_fact_table_cannot_land(spark, odd_root, tmp_path):
    from adpulse.sources.landing import LandingError
    # A root holding only campaigns: the fact table is missing.
    root = tmp_path / "root"
    spark.read.parquet(f"{odd_root}/campaigns.parquet").write.parquet(str(root / "campaigns.parquet"))
    with pytest.raises(LandingError):
        extract_tables(spark, str(root), str(tmp_path / "landing"), ["campaigns", "adset_simulation"])
