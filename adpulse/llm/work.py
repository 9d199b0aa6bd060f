"""Reading corpus tables and keeping intermediate results in the shared work folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adpulse.session import checkpoint_root, new_work_dir


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the corpus folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as a Parquet table in the shared work folder, read back.

    Cuts the lineage, so the rows are computed once and survive lost executors.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed in the shared folder; for narrow tables inside loops."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (by default the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
