"""Typed reads of the operational tables.

Every table lives under one root folder as ``<root>/<name>.parquet`` (a file or
a folder of part files). Reads always apply the declared schema so a source
cannot change types underneath the jobs, and Catalyst still prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse import schemas


RUN_FOLDER = "run_folder"  # partition column of tables stored by run


class EmptyInputError(RuntimeError):
    """A required input has no rows, so a job stops before writing anything."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, limit: int | None = None) -> DataFrame:
    """Read a whole table with its declared schema; ``limit`` of None or 0 means all rows."""
    df = spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))
    if limit:
        df = df.limit(limit)
    return df


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Stop a job when a required input is empty (one cheap probe, not a count)."""
    if df.isEmpty():
        raise EmptyInputError(f"{what} has no rows")
    return df


def latest_run_id(df: DataFrame, col: str = "run_ts") -> str | None:
    """Greatest non-NULL run id by code-point text order (a single scalar)."""
    row = df.agg(F.max(col).alias("m")).first()
    return None if row is None else row["m"]


def latest_runs(df: DataFrame, k: int = 2, col: str = "run_ts") -> list[str]:
    """The k greatest distinct non-NULL run ids, newest first (one aggregation over the runs)."""
    runs = df.select(col).where(F.col(col).isNotNull()).distinct()
    return [r[col] for r in runs.orderBy(F.col(col).desc()).limit(k).collect()]


def scan_run(df: DataFrame, run_ts: str, columns: list[str] | None = None) -> DataFrame:
    """Rows of one run; the equality reaches the Parquet scan as a pushed filter."""
    out = df.where(F.col("run_ts") == F.lit(run_ts))
    return out.select(*columns) if columns else out


def scan_latest_run(df: DataFrame, columns: list[str] | None = None, what: str = "table") -> DataFrame:
    """Rows of the latest run; raises when the table has no run at all."""
    run = latest_run_id(df)
    if run is None:
        raise EmptyInputError(f"{what} has no run")
    return scan_run(df, run, columns)


def latest_stored_run(df: DataFrame) -> DataFrame:
    """Rows of the latest run of a table stored by run; no rows if it has no run.

    The folders' names tell which one holds the latest run, and no other folder is read. An empty
    run_ts has no folder name of its own and comes first.
    """
    folder = df.agg(F.max(RUN_FOLDER)).first()[0]
    inside = df.where(F.col(RUN_FOLDER) == folder if folder is not None else F.col(RUN_FOLDER).isNull())
    return scan_run(inside, latest_run_id(inside), [c for c in df.columns if c != RUN_FOLDER])
