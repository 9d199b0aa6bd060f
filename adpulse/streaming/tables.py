"""Result tables that streaming jobs update once per micro-batch, exactly once.

A micro-batch (epoch) writes a complete new version of the table to a new
folder and then records epoch and folder under ``<path>/_commits``. Readers
use the newest committed version. When a restarted query replays an epoch, it
writes another folder, and the record added last counts, so nothing is lost or
counted twice and no file is ever written over. Each version is read back from
Parquet, which also keeps lineage short.

A running job removes versions that it wrote itself once KEPT_VERSIONS newer
ones are committed. Versions of earlier runs stay.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


KEPT_VERSIONS = 3
COMMIT = "epoch long, attempt long, folder string"


def _new_folder(name: str) -> str:
    return f"{name}-{uuid.uuid4().hex[:12]}"


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


class VersionedTable:
    """A table written by one streaming query; the commit log is read once, then tracked."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._log: dict[int, tuple[int, str]] | None = None  # attempt and folder that count for each epoch
        self._made: list[str] = []

    def _commits(self) -> dict[int, tuple[int, str]]:
        if self._log is None:
            try:
                rows = self.spark.read.schema(COMMIT).json(f"{self.path}/_commits").collect()
            except AnalysisException:
                rows = []
            self._log = {r["epoch"]: (r["attempt"], r["folder"]) for r in sorted(rows)}
        return self._log

    def latest_epoch(self, before: int | None = None) -> int | None:
        return max((e for e in self._commits() if before is None or e < before), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version, or the newest one older than epoch ``before``.

        A micro-batch reads the state as of before its own epoch, so a replay
        after a partial commit sees the same input as the first attempt.
        """
        epoch = self.latest_epoch(before)
        if epoch is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{self._commits()[epoch][1]}")

    def is_committed(self, epoch: int) -> bool:
        return epoch in self._commits()

    def commit(self, df: DataFrame, epoch: int) -> None:
        """Write ``df`` as the version of ``epoch`` and record it; it replaces an earlier attempt."""
        epoch, folder = int(epoch), _new_folder(f"v={epoch}")
        attempt = self._commits().get(epoch, (0, ""))[0] + 1
        df.select(*[f.name for f in self.schema.fields]).write.parquet(f"{self.path}/{folder}")
        record = self.spark.createDataFrame([(epoch, attempt, folder)], COMMIT)
        record.coalesce(1).write.mode("append").json(f"{self.path}/_commits")
        self._commits()[epoch] = attempt, folder
        self._made.append(folder)
        if len(self._made) > KEPT_VERSIONS:
            _remove(self.spark, f"{self.path}/{self._made.pop(0)}")

    def upsert(self, updates: DataFrame, keys: list[str], epoch: int) -> None:
        """Replace the rows of ``keys`` present in ``updates`` and add the new ones."""
        if self.is_committed(epoch):
            return
        current = self.read(before=epoch)
        kept = current.join(updates.select(*keys).distinct(), keys, "left_anti")
        self.commit(kept.unionByName(updates.select(*current.columns)), epoch)

    def replace(self, df: DataFrame, epoch: int) -> None:
        if not self.is_committed(epoch):
            self.commit(df, epoch)


def with_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
