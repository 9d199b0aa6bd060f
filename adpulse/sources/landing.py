"""Landing operational tables and keeping snapshot tables of them.

Extraction copies each source table whole into its own Parquet folder and
reads it back, recording per table whether that worked and how many rows
landed; one failed table does not stop the others. Snapshots then replace a
catalog table ``snapshot_<name>`` for each landed table that has rows, and
leave an older snapshot alone when the source came back empty.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adpulse.schemas import TABLES
from adpulse.session import run_concurrently
from adpulse.sources.sinks import replace_table
from adpulse.sources.tables import read_table

DEFAULT_TABLES = ["products", "suppliers", "campaigns", "adsets", "adset_product", "adset_simulation"]
REQUIRED_TABLE = "adset_simulation"

log = logging.getLogger(__name__)


class LandingError(RuntimeError):
    """A required table could not be landed."""


@dataclass
class Landed:
    table_name: str
    status: str
    row_count: int | None
    error: str | None = None


def extract_tables(spark: SparkSession, root: str, landing_dir: str,
                   names: list[str] | None = None, required: str | None = REQUIRED_TABLE) -> list[Landed]:
    """Copy each table into ``landing_dir/<name>`` and read it back; tables land concurrently."""
    def land(name: str) -> Landed:
        try:
            src = read_table(spark, root, name)
            path = f"{landing_dir}/{name}"
            src.write.parquet(path)
            count = spark.read.schema(TABLES[name]).parquet(path).count()
            return Landed(name, "ok", count)
        except Exception as exc:  # a failed table is reported, not fatal
            reason = str(exc).splitlines()[0][:300]
            log.warning("table %s could not be landed: %s", name, reason)
            return Landed(name, "failed", None, reason)

    results = run_concurrently([lambda n=n: land(n) for n in names or DEFAULT_TABLES])
    failed = {r.table_name for r in results if r.status != "ok"}
    if required and required in failed:
        raise LandingError(f"{required} could not be landed")
    return results


def landed_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(f"{landing_dir}/{name}")


def extract_status(spark: SparkSession, results: list[Landed]) -> DataFrame:
    rows = [(r.table_name, r.status, r.row_count) for r in results]
    return spark.createDataFrame(rows, "table_name string, status string, row_count bigint")


@dataclass
class Snapshot:
    table_name: str
    snapshot_name: str
    written: bool
    row_count: int | None


def snapshot_tables(spark: SparkSession, landing_dir: str, landed: list[Landed], snapshot_dir: str,
                    database: str | None = None) -> list[Snapshot]:
    """Replace ``snapshot_<name>`` for every landed, non-empty table; skip the rest."""
    def snap(item: Landed) -> Snapshot:
        name = f"snapshot_{item.table_name}"
        qualified = f"{database}.{name}" if database else name
        if item.status != "ok" or not item.row_count:
            return Snapshot(item.table_name, name, False, None)
        df = landed_table(spark, landing_dir, item.table_name)
        table = replace_table(df, qualified, f"{snapshot_dir}/{name}")
        return Snapshot(item.table_name, name, True, table.count())

    return run_concurrently([lambda i=i: snap(i) for i in landed])


def snapshot_status(spark: SparkSession, snaps: list[Snapshot]) -> DataFrame:
    rows = [(s.table_name, s.snapshot_name, s.written, s.row_count) for s in snaps]
    return spark.createDataFrame(rows, "table_name string, snapshot_name string, written boolean, row_count bigint")
