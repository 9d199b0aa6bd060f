"""Token ids in ORC files that readers can split by stripe and prune by document id.

Documents lie in ascending doc_id order over the files. ORC's integer run-length
encoding keeps ids small; row indexes and a Bloom filter on doc_id let a reader
that wants few documents skip the other stripes.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.tokens import in_calls, shared_tokenizer, task_encoder
from adpulse.llm.work import corpus_table, tokenizer_path
from adpulse.session import new_work_dir

# Byte-level files tell words apart by case and leading space, so more are worth remembering.
PRE_TOKENS = 1_000_000
FILE_COLUMNS = "doc_id long, file_number int, start_in_file long, n_tokens long, tokens array<int>"
ORC_OPTIONS = {
    "compression": "snappy",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of every row of ``docs``, each document ended by ``end_id``, to ``path``.

    A row holds doc_id, its tokens and their number, the number of its file in doc_id order and
    the number of ids before it in that file. A null text is written as the end id alone; null doc_ids
    come first; rows that share a doc_id are ordered by text. No row is dropped.
    """
    tokenizer = shared_tokenizer(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4")

    def encode(batches):
        encoder, shard, start = task_encoder(tokenizer, PRE_TOKENS), TaskContext.get().partitionId(), 0
        for batch in batches:
            row = 0
            for run in in_calls(x.as_py() for x in batch["text"]):
                ids = [part for x in encoder.encode(run) for part in (x, end)]
                ends = np.cumsum([len(a) + 1 for a in ids[::2]])
                offsets = np.concatenate([[0], ends])
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(row, len(run)),
                    pa.array(np.full(len(run), shard, np.int32)),
                    pa.array(start + offsets[:-1]),
                    pa.array(ends - offsets[:-1]),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.concatenate(ids).view(np.int32))),
                ], ["doc_id", "file_number", "start_in_file", "n_tokens", "tokens"])
                row, start = row + len(run), start + int(ends[-1])

    (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_COLUMNS)
     .write.options(**ORC_OPTIONS).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), tokens."""
    rows = spark.read.schema(FILE_COLUMNS).orc(path)
    sizes = rows.groupBy("file_number").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file_number", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("file_start"))
    # One row per file: a million files of 128 MB would make 16 MB.
    return rows.join(F.broadcast(starts), "file_number").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "tokens")


def document_tokens(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The tokens of a few documents; ORC's indexes skip stripes that hold none of them."""
    return spark.read.orc(path).where(F.col("doc_id").isin(doc_ids)).select("doc_id", "tokens")


def with_checksums(rows: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit integers."""

    def digest(batches):
        for batch in batches:
            tokens = batch["tokens"]
            ids, ends = tokens.flatten().to_numpy(zero_copy_only=False), np.cumsum(tokens.value_lengths().to_numpy(zero_copy_only=False))
            parts = np.split(ids.astype("<u4"), ends[:-1]) if len(tokens) else []
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], pa.array([len(x) for x in parts], pa.int64()),
                 pa.array([zlib.crc32(x.tobytes()) for x in parts], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token files and return what they hold: position, size and checksum per document."""
    path = f"{new_work_dir(spark, 'token-files')}/tokens"
    write_token_files(corpus_table(spark, root, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return with_checksums(read_token_files(spark, path))
