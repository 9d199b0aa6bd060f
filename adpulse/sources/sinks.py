"""Writing results: Parquet folders, CSV reports and catalog tables.

CSV follows spreadsheet conventions: a header row, text with commas or
quotes quoted with doubled quotes, leading and trailing spaces kept, NULL as
an empty field. Decimals are written in plain notation (never ``1.2E7``).

Nothing is written over: a path that exists already is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

MEASURE_TYPES = (T.DecimalType, T.DoubleType, T.FloatType)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write CSV with a header; ``single_file`` gathers a small report into one part file."""
    out = df.repartition(1) if single_file else df  # only the writing runs in one task
    out.write.options(**CSV_OPTIONS).csv(path)
    return path


# Stands in, while reading, for a quoted empty field ("") so it stays an empty
# string instead of becoming NULL like an empty field does.
_QUOTED_EMPTY = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV written by :func:`write_csv`; quoted text may span lines.

    An empty field is NULL and a quoted empty field is the empty string, as written.
    """
    df = (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
          .option("emptyValue", _QUOTED_EMPTY).csv(path))
    return df.withColumns({
        f.name: F.when(F.col(f.name) == F.lit(_QUOTED_EMPTY), F.lit("")).otherwise(F.col(f.name))
        for f in schema.fields if isinstance(f.dataType, T.StringType)})


def round_half_even_2(col) -> F.Column:
    """Scale the double value by 100, round half to even, divide by 100, as decimal(38,2)."""
    return (F.rint(F.col(col).cast("double") * F.lit(100.0)) / F.lit(100.0)).cast("decimal(38,2)")


def bi_rounded(df: DataFrame) -> DataFrame:
    """Round every non-integer numeric column to 2 places; integers and text stay as they are."""
    return df.withColumns({
        f.name: round_half_even_2(f.name)
        for f in df.schema.fields if isinstance(f.dataType, MEASURE_TYPES)
    })


def export_bi_csv(df: DataFrame, path: str, single_file: bool = False) -> T.StructType:
    """Write a BI-friendly CSV folder and return its read-back schema.

    Every task writes a part file with a header; ``single_file`` makes one file of a small report,
    for tools that can't read a folder.
    """
    rounded = bi_rounded(df)
    write_csv(rounded, path, single_file=single_file)
    return rounded.schema


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    if spark.catalog.databaseExists(name):
        return
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Point catalog table ``name`` to ``df``, stored as Parquet in a new folder under ``path``.

    Files of the table that it replaces stay, so running readers can finish.
    """
    df.write.mode("overwrite").format("parquet").option("path", f"{path}/{uuid.uuid4().hex[:12]}").saveAsTable(name)
    return df.sparkSession.table(name)
