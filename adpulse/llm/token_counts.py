"""Token counts of whole texts with a whole-token shortcut.

Most pre-tokens of ordinary text are a single token. Which vocabulary strings
encode alone as exactly one token is proved once, before the job; tasks count
those directly and run the merges only for the rest.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.tokens import TextEncoder, in_calls, shared_tokenizer, task_encoder
from adpulse.llm.work import corpus_table, tokenizer_path


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, and whether it has over ``limit``.

    No begin or end tokens are added. Special strings inside a text count as the library
    counts them. A null text counts as empty (0 and 0); a null doc_id stays null; repeated
    rows each give a row; other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = shared_tokenizer(spark, tokenizer_file)
    # At most one entry per vocabulary string, whatever the size of the corpus.
    single = spark.sparkContext.broadcast(TextEncoder(tokenizer.value).single_tokens())

    def count(batches):
        encoder = task_encoder(tokenizer)
        encoder.take_as_single(single.value)
        for batch in batches:
            texts = (x.as_py() for x in batch["text"])
            counts = [n for run in in_calls(texts) for n in encoder.count(run)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every document, to size training runs and find overlong texts."""
    return count_tokens(corpus_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"))
