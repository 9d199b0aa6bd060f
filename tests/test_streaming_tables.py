"""Result tables of the streaming jobs: versions, replays and rows summed when read."""

from __future__ import annotations

from pyspark.sql import types as T

from adpulse.streaming.tables import VersionedTable

SCHEMA = "part string, k long, v long"
STRUCT = T.StructType([T.StructField("part", T.StringType()), T.StructField("k", T.LongType()),
                       T.StructField("v", T.LongType())])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_versioned_upsert_and_replay(spark, tmp_path):
    schema = STRUCT
    t = VersionedTable(spark, str(tmp_path / "t"), schema)
    t.upsert(spark.createDataFrame([("a", 1, 10), ("a", 2, 20)], SCHEMA), ["part", "k"], 0)
    t.upsert(spark.createDataFrame([("a", 2, 25), ("b", 3, 30)], SCHEMA), ["part", "k"], 1)
    want = [("a", 1, 10), ("a", 2, 25), ("b", 3, 30)]
    assert _rows(t.read()) == want
    # A restarted job replays epoch 1: a fresh handle sees it committed and changes nothing.
    again = VersionedTable(spark, str(tmp_path / "t"), schema)
    again.upsert(spark.createDataFrame([("a", 2, 25), ("b", 3, 30)], SCHEMA), ["part", "k"], 1)
    assert _rows(again.read()) == want
    assert _rows(again.read(before=1)) == [("a", 1, 10), ("a", 2, 20)]


def test_replay_after_a_lost_commit_gives_the_same_version(spark, tmp_path):
    schema = STRUCT
    t = VersionedTable(spark, str(tmp_path / "t"), schema)
    t.commit(spark.createDataFrame([("a", 1, 10)], SCHEMA), 0)
    update = spark.createDataFrame([("a", 1, 11)], SCHEMA)
    # The data of epoch 1 was written but its commit record was lost.
    lost = str(tmp_path / "t" / "v=1-lost")
    update.write.parquet(lost)
    fresh = VersionedTable(spark, str(tmp_path / "t"), schema)
    assert _rows(fresh.read()) == [("a", 1, 10)]
    fresh.upsert(update, ["part", "k"], 1)
    assert _rows(fresh.read()) == [("a", 1, 11)]
    assert _rows(spark.read.parquet(lost)) == [("a", 1, 11)]  # what another run wrote is left alone


def test_the_last_attempt_of_an_epoch_counts(spark, tmp_path):
    VersionedTable(spark, str(tmp_path / "t"), STRUCT).commit(spark.createDataFrame([("a", 1, 10)], SCHEMA), 0)
    for v in (11, 12):
        VersionedTable(spark, str(tmp_path / "t"), STRUCT).commit(spark.createDataFrame([("a", 1, v)], SCHEMA), 1)
    t = VersionedTable(spark, str(tmp_path / "t"), STRUCT)
    assert _rows(t.read()) == [("a", 1, 12)] and _rows(t.read(before=1)) == [("a", 1, 10)]


def test_summed_streams_count_every_row_once_after_a_restart(spark, odd_root, tmp_path):
    from adpulse.plans.kpi_reports import kpi_campaign_by_run
    from adpulse.sources.tables import read_table
    from adpulse.streaming import jobs
    facts = read_table(spark, odd_root, "adset_simulation")
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "ck"))
    for part in facts.randomSplit([0.5, 0.5], 3):
        part.write.mode("append").parquet(landing)
        for _ in range(2):  # the second run finds nothing new
            path = jobs.adset_kpis_by_run(spark, landing, out, checkpoint)
    got, want = jobs.kpis_by_run(spark, path), kpi_campaign_by_run(spark, odd_root)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_the_snapshot_follows_the_newest_run(spark, tmp_path):
    from adpulse.schemas import AD_SIMULATION
    from adpulse.streaming import jobs
    row = lambda ad, run: (ad, run, 1, "s", "1", "1", "1", "1", "1", 1, "SKU", "1", None)  # made-up ad rows
    landing, out, checkpoint = (str(tmp_path / x) for x in ("landing", "out", "ck"))
    for arrived, want in (([row(1, "r1")], [(1, "r1")]), ([row(2, "r2"), row(3, None)], [(2, "r2")]),
                          ([row(4, "r1"), row(5, "r2")], [(2, "r2"), (5, "r2")])):
        spark.createDataFrame(arrived, AD_SIMULATION).write.mode("append").parquet(landing)
        tables = jobs.ads_snapshot(spark, landing, out, checkpoint)
        assert sorted((r["ad_id"], r["run_ts"]) for r in tables["snap_ads_kpis"].read().collect()) == want
        assert tables["snap_ads_top5"].read().count() == len(want) and tables["snap_budget_plan"].read().count() >= 1


def test_upsert_stream_is_the_same_in_one_micro_batch(spark, odd_root, tmp_path):
    from pyspark.sql import functions as F

    from adpulse.operators.upsert import CAMPAIGN_UPSERT, apply_batches
    from adpulse.sources.tables import read_table
    from adpulse.streaming import jobs
    updates = read_table(spark, odd_root, "campaign_updates")
    cut = updates.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    landing = str(tmp_path / "landing")
    updates.where(F.col("batch_id") <= cut).coalesce(1).write.mode("append").parquet(landing)
    updates.where(F.col("batch_id") > cut).coalesce(1).write.mode("append").parquet(landing)
    target = read_table(spark, odd_root, "campaigns")
    out = jobs.upserts(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"), target, CAMPAIGN_UPSERT,
                       "campaign_updates", "campaigns")
    want, _ = apply_batches(target, updates, CAMPAIGN_UPSERT)
    cols = ["campaign_id", "campaign_name", "budget"]
    assert sorted(out["table"].read().select(cols).collect()) == sorted(want.select(cols).collect())


def test_latest_run_watch_announces_runs_first_seen_together(spark, tmp_path):
    import datetime as dt

    from adpulse.schemas import AD_SIMULATION
    from adpulse.streaming import jobs
    t1, t2, t3 = dt.datetime(2026, 1, 1, 7), dt.datetime(2026, 1, 1, 8), dt.datetime(2026, 1, 2, 7)

    def row(run, t):
        return (1, run, 1, "s", "1", "1", "1", "1", "1", 1, "SKU", "1", t)
    # Made-up ad rows: r2 and r3 arrive at the same instant, r1 later, r4 last.
    rows = [row("r2", t1), row("r3", t1), row("r1", t2), row("r3", t2), row("r4", t3)]
    landing = str(tmp_path / "landing")
    spark.createDataFrame(rows, AD_SIMULATION).coalesce(1).write.parquet(landing)
    watch = jobs.latest_run_watch(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"))
    got = sorted(tuple(r) for r in jobs.latest_run_report(watch).collect())
    assert got == [("r2", t1, 1), ("r3", t1, 2), ("r4", t3, 1)]
