"""Spark session settings and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``. On a cluster that folder must be shared
storage (HDFS, object store); only a local-mode session without the setting
gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "adpulse",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so jobs "
            "can checkpoint and write intermediate tables")
    folder = tempfile.mkdtemp(prefix="adpulse-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def _as_local_path(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/adpulse-{purpose}-{uuid.uuid4().hex[:12]}"
    local = _as_local_path(path)
    if "://" not in local:
        os.makedirs(local, exist_ok=True)
    return local


def run_concurrently(tasks: list, workers: int = 4) -> list:
    """Run independent Spark actions from a few driver threads; results keep the task order.

    Small writes (one per table or output) each pay a fixed scheduling cost;
    submitting them together lets the cluster work on all of them at once.
    An exception in a task is raised after every task has finished.
    """
    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
