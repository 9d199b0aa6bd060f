"""Structured Streaming jobs over arriving fact, sale and update files.

Every job reads Parquet files landing in a folder, with the table's declared
schema, and keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off. ``trigger`` defaults to catching up with whatever
has landed and stopping (``availableNow``); pass ``{"processingTime": "1
minute"}`` to keep a job running. Results are committed per micro-batch to
versioned tables (see :mod:`adpulse.streaming.tables`) or to Spark's
exactly-once file sink.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from adpulse.operators.ads import ad_kpis, top_ads
from adpulse.operators.budget import PLAN_COLUMNS, budget_plan
from adpulse.operators.kpis import by_id_measures, six_totals
from adpulse.operators.products import line_revenue, utc_hour_start
from adpulse.operators.quality import classify_facts
from adpulse.operators.upsert import UpsertSpec, apply_batches
from adpulse.schemas import AD_COLUMNS, ADSET_COLUMNS, TABLES
from adpulse.session import run_concurrently
from adpulse.sources.tables import RUN_FOLDER, latest_stored_run
from adpulse.streaming.fact_store import in_run_folders
from adpulse.streaming.tables import VersionedTable, with_schema

AVAILABLE_NOW = {"availableNow": True}


def read_stream(spark: SparkSession, source_dir: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Files landing in ``source_dir`` as a stream of ``table`` rows, oldest files first.

    Every job is correct whatever a micro-batch holds; ``max_files_per_trigger``
    only bounds how much one micro-batch takes in.
    """
    reader = spark.readStream.schema(TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None, wait: bool):
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _append(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None, wait: bool, partition_by: tuple[str, ...] = ()) -> str:
    """Append the stream's rows to ``path``, each once, also after a restart."""
    _run(rows.writeStream.format("parquet").partitionBy(*partition_by).option("path", path), checkpoint, trigger, wait)
    return path


def _foreach(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None,
             wait: bool):
    """Run ``fn`` on each micro-batch, which stays in memory while ``fn`` reads it several times."""
    def each(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            fn(batch, epoch)
        finally:
            batch.unpersist()
    return _run(df.writeStream.foreachBatch(each), checkpoint, trigger, wait)


# ------------------------------------------------------------------ campaign KPIs per run

KPI_MEASURES = ["budget", "clicks", "impressions", "conversions", "revenue", "margin"]


def adset_kpis_by_run(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      trigger: dict | None = None, wait: bool = True,
                      max_files_per_trigger: int | None = None) -> str:
    """Append the measures of arriving ad-set facts, late loads included; :func:`kpis_by_run` adds them up.

    No state is kept, so rows count however late they are.
    """
    facts = read_stream(spark, source_dir, "adset_simulation", max_files_per_trigger)
    facts = facts.where(F.col("run_ts").isNotNull() & F.col("campaign_id").isNotNull()
                        & F.col("adset_name").isNotNull())
    rows = by_id_measures(facts).select("run_ts", "campaign_id", *[f"m_{m}" for m in KPI_MEASURES])
    return _append(rows, f"{out_dir}/campaign_measures", checkpoint, trigger, wait)


def kpis_by_run(spark: SparkSession, path: str) -> DataFrame:
    """Campaign KPIs per run over every row that has arrived."""
    return six_totals(spark.read.parquet(path), ["run_ts", "campaign_id"])


# ------------------------------------------------------------------ latest-run ad snapshot

def ads_snapshot(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> dict[str, VersionedTable]:
    """Take in the ad rows that have arrived, then republish the ad KPI snapshot, top five and budget plan.

    Rows are stored by run. The snapshot is made from the folder of the newest run alone, so a newer run
    replaces it, late rows of that run update it, and rows of older runs don't change it.
    """
    ads = read_stream(spark, source_dir, "ad_simulation", max_files_per_trigger).where(F.col("run_ts").isNotNull()).select(*AD_COLUMNS)
    store = _append(in_run_folders(ads, "ad_id"), f"{out_dir}/ads_by_run", checkpoint, None, True, (RUN_FOLDER,))
    schema = T.StructType([f for f in TABLES["ad_simulation"].fields if f.name in AD_COLUMNS]).add(RUN_FOLDER, T.StringType())
    kpis = ad_kpis(latest_stored_run(spark.read.schema(schema).parquet(store)))
    outputs = {"snap_ads_kpis": kpis, "snap_ads_top5": top_ads(kpis), "snap_budget_plan": budget_plan(kpis).select(*PLAN_COLUMNS)}
    tables = {name: VersionedTable(spark, f"{out_dir}/{name}", df.schema) for name, df in outputs.items()}
    last = max((e for t in tables.values() if (e := t.latest_epoch()) is not None), default=-1)
    run_concurrently([lambda t=tables[name], df=df: t.commit(df, last + 1) for name, df in outputs.items()])
    return tables


# ------------------------------------------------------------------ upserts of arriving batches

def upserts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, target: DataFrame,
            spec: UpsertSpec, updates_table: str, target_table: str, trigger: dict | None = None,
            wait: bool = True, max_files_per_trigger: int | None = None) -> dict:
    """Apply update batches as they arrive, each exactly once, rewriting the table per micro-batch.

    ``target`` is the table before the first batch. Batches already applied
    (logged with the table) are skipped, and rejected batches are recorded
    with their reason.
    """
    updates = read_stream(spark, source_dir, updates_table, max_files_per_trigger)
    table = VersionedTable(spark, f"{out_dir}/{target_table}", TABLES[target_table])
    applied = VersionedTable(spark, f"{out_dir}/applied_batches", T.StructType(
        [T.StructField("batch_id", T.LongType())]))
    rejected_t = VersionedTable(spark, f"{out_dir}/rejected_batches", T.StructType(
        [T.StructField("batch_id", T.LongType()), T.StructField("reason", T.StringType())]))

    def apply(batch: DataFrame, epoch: int) -> None:
        outputs = (table, rejected_t, applied)
        if all(t.is_committed(epoch) for t in outputs):
            return
        # Everything is computed from the state before this epoch, so a replay
        # after a partial commit writes the same three versions again.
        base = table.read(before=epoch) if table.latest_epoch(before=epoch) is not None else target
        done = applied.read(before=epoch)
        fresh = batch.join(done, "batch_id", "left_anti")
        new_table, rejected = apply_batches(base, fresh, spec)
        run_concurrently([
            lambda: table.commit(with_schema(new_table, TABLES[target_table]), epoch),
            lambda: rejected_t.commit(rejected_t.read(before=epoch).unionByName(rejected), epoch),
            lambda: applied.commit(done.unionByName(fresh.select("batch_id").distinct()), epoch)])

    _foreach(updates, apply, checkpoint, trigger, wait)
    return {"table": table, "rejected": rejected_t, "applied": applied}


# ------------------------------------------------------------------ validation into clean / quarantine

def validate_adset_facts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                         campaigns: DataFrame, products: DataFrame, trigger: dict | None = None,
                         wait: bool = True, max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Append arriving fact rows to a clean table or, with a reason, to a quarantine table.

    Both outputs use Spark's file sink, which commits each micro-batch once,
    so a restart never writes a row twice. Campaigns and products are static
    lookups joined to the stream.
    """
    facts = read_stream(spark, source_dir, "adset_simulation", max_files_per_trigger)
    classified = classify_facts(facts, campaigns, products)
    clean_path, bad_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    clean = classified.where(F.col("reason").isNull()).select(*ADSET_COLUMNS)
    bad = classified.where(F.col("reason").isNotNull())
    queries = [
        _run(clean.writeStream.format("parquet").outputMode("append").option("path", clean_path),
             f"{checkpoint}/clean", trigger, False),
        _run(bad.writeStream.format("parquet").outputMode("append").option("path", bad_path),
             f"{checkpoint}/quarantine", trigger, False),
    ]
    if wait:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    return {"clean": clean_path, "quarantine": bad_path}


# ------------------------------------------------------------------ hourly sales

def sales_hourly(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                 trigger: dict | None = None, wait: bool = True,
                 max_files_per_trigger: int | None = None) -> str:
    """Append arriving sale lines with their hour of sale; :func:`hourly_sales` adds them up, late ones included."""
    sales = read_stream(spark, source_dir, "sale_records", max_files_per_trigger).where(F.col("product_id").isNotNull())
    rows = sales.select("product_id", utc_hour_start("sold_at").alias("hour_start"), "qty", "unit_price")
    return _append(rows, f"{out_dir}/sale_hours", checkpoint, trigger, wait)


def _hourly_totals(sales: DataFrame) -> list[F.Column]:
    return [F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("qty"), F.lit(0)).cast("decimal(38,4)").alias("units"),
            F.coalesce(F.sum(line_revenue(sales)), F.lit(0)).cast("decimal(38,8)").alias("revenue")]


def hourly_sales(spark: SparkSession, path: str) -> DataFrame:
    """Lines, units and revenue per product and hour over every sale line that has arrived."""
    sales = spark.read.parquet(path)
    return sales.groupBy("product_id", "hour_start").agg(*_hourly_totals(sales))


def sales_hourly_watermark(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                           lateness: str = "2 hours", trigger: dict | None = None, wait: bool = True,
                           max_files_per_trigger: int | None = None) -> str:
    """Hourly sales per product, each hour closed once the watermark passes it.

    The watermark trails the greatest sale time seen by ``lateness``; lines
    for an hour already closed are dropped. Closed hours are appended once to
    the file sink, so state stays bounded however long the stream runs.
    """
    sales = read_stream(spark, source_dir, "sale_records", max_files_per_trigger) \
        .where(F.col("product_id").isNotNull()).withWatermark("sold_at", lateness)
    hourly = sales.groupBy("product_id", F.window("sold_at", "1 hour").alias("w")).agg(*_hourly_totals(sales))
    out = hourly.select("product_id", F.col("w.start").alias("hour_start"), "lines", "units", "revenue")
    return _append(out, f"{out_dir}/sales_hourly_closed", checkpoint, trigger, wait)


# ------------------------------------------------------------------ new latest runs

RUN_COUNTS_SCHEMA = T.StructType([T.StructField("run_ts", T.StringType()), T.StructField("ad_rows", T.LongType())])
ANNOUNCED_SCHEMA = T.StructType([T.StructField("run_ts", T.StringType()),
                                 T.StructField("first_seen_at", T.TimestampType())])


def latest_run_watch(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                     trigger: dict | None = None, wait: bool = True, max_files_per_trigger: int | None = None) -> dict:
    """Announce each run that becomes the newest seen, and keep row counts per run.

    Within a micro-batch, rows are reduced to one row per run (first arrival
    and count). A run is announced when it is newer than every run seen
    before and its first row arrived no later than the first row of any newer
    run in the same batch (rows of the same instant are not seen before each
    other). The greatest run announced is the state carried
    between batches, in the announcement table itself.
    """
    ads = read_stream(spark, source_dir, "ad_simulation", max_files_per_trigger).where(F.col("run_ts").isNotNull())
    counts = VersionedTable(spark, f"{out_dir}/run_counts", RUN_COUNTS_SCHEMA)
    announced = VersionedTable(spark, f"{out_dir}/announced_runs", ANNOUNCED_SCHEMA)

    def watch(batch: DataFrame, epoch: int) -> None:
        if announced.is_committed(epoch) and counts.is_committed(epoch):
            return
        per_run = batch.groupBy("run_ts").agg(F.min("created_at").alias("first_seen_at"),
                                              F.count(F.lit(1)).alias("n")).persist()
        try:
            seen = announced.read(before=epoch)
            best = seen.agg(F.max("run_ts")).first()[0]
            fresh = per_run if best is None else per_run.where(F.col("run_ts") > F.lit(best))
            # Earliest first arrival among newer runs of this batch; one row per run, so a
            # single ordered window over it is small.
            newer = Window.orderBy(F.col("run_ts").desc()).rowsBetween(Window.unboundedPreceding, -1)
            fresh = fresh.withColumn("next_first", F.min("first_seen_at").over(newer))
            # A newer run first seen at the same instant was not seen before this one.
            new_runs = fresh.where(F.col("next_first").isNull() | (F.col("first_seen_at") <= F.col("next_first"))) \
                .select("run_ts", "first_seen_at")
            announced.commit(seen.unionByName(new_runs), epoch)
            old = counts.read(before=epoch)
            merged = old.unionByName(per_run.select("run_ts", F.col("n").alias("ad_rows"))) \
                .groupBy("run_ts").agg(F.sum("ad_rows").cast("bigint").alias("ad_rows"))
            counts.commit(merged, epoch)
        finally:
            per_run.unpersist()

    _foreach(ads, watch, checkpoint, trigger, wait)
    return {"announced": announced, "counts": counts}


def latest_run_report(watch: dict) -> DataFrame:
    """Announced runs with their full row counts."""
    return watch["announced"].read().join(watch["counts"].read(), "run_ts", "left")
