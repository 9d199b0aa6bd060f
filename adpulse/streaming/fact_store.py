"""Ad-set facts stored by run, so that a report on one run reads that run's folder only.

Deliveries land in an inbox folder, each under its name. A stream moves new files into the
store; its checkpoint and Spark's file sink see to it that each is added once, also after a
restart. Files are only ever added, so runs without new rows stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.schemas import ADSET_COLUMNS, TABLES
from adpulse.sources.tables import RUN_FOLDER

FOLDER_CHARS = 40  # a folder's name has a length limit; rows keep their whole run_ts
FILES_PER_RUN = 8


def in_run_folders(rows: DataFrame, *spread: str) -> DataFrame:
    """``rows`` with their RUN_FOLDER, dealt out by it and a few hashes of ``spread``: few files, and no task with a whole large run."""
    salt = F.pmod(F.xxhash64(*spread), F.lit(FILES_PER_RUN))
    return rows.withColumn(RUN_FOLDER, F.left("run_ts", F.lit(FOLDER_CHARS))).repartition(RUN_FOLDER, salt)


def deliver(facts: DataFrame, inbox: str, name: str) -> bool:
    """Land a delivery; returns False and writes nothing if one of this name has landed already."""
    jvm, folder = facts.sparkSession.sparkContext._jvm, f"{inbox}/{name}"
    done = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    if done.getFileSystem(facts.sparkSession.sparkContext._jsc.hadoopConfiguration()).exists(done):
        return False
    facts.select(*ADSET_COLUMNS).write.mode("append").parquet(folder)
    return True


def add_deliveries(spark: SparkSession, inbox: str, store: str, checkpoint: str) -> None:
    """Add the files of all deliveries that the store hasn't got yet."""
    facts = spark.readStream.schema(TABLES["adset_simulation"]).option("recursiveFileLookup", "true").parquet(inbox)
    rows = in_run_folders(facts, "campaign_id", "adset_name", "product_id")
    query = (rows.writeStream.format("parquet").partitionBy(RUN_FOLDER).option("path", store)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stored_facts(spark: SparkSession, store: str) -> DataFrame:
    """Every stored fact with its RUN_FOLDER; :func:`adpulse.sources.tables.latest_stored_run` picks the latest run."""
    schema = T.StructType([*TABLES["adset_simulation"].fields, T.StructField(RUN_FOLDER, T.StringType())])
    return spark.read.schema(schema).parquet(store)


def delivery_report(before: DataFrame, delivered: DataFrame, after: DataFrame) -> DataFrame:
    """Per run the rows stored before a delivery, delivered, and in the store afterwards with their revenue."""
    def part(rows: DataFrame, name: str) -> DataFrame:
        revenue = F.col("revenue") if name == "fact_rows" else F.lit(None).cast("decimal(18,4)")
        return rows.select("run_ts", F.lit(name).alias("part"), revenue.alias("revenue"))

    names = ["stored_rows", "delivered_rows", "fact_rows"]
    rows = part(before, names[0]).union(part(delivered, names[1])).union(part(after, names[2]))
    return rows.groupBy("run_ts").agg(*[F.count_if(F.col("part") == name).alias(name) for name in names],
                                      F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,4)").alias("total_revenue"))
