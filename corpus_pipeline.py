"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root), where ``root`` is the folder of the corpus tables,
and works on all that the stage before it kept. All but the last return the columns of
documents; other columns of their input are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.llm.mixing import mixed_texts
from adpulse.llm.packing import pack_documents
from adpulse.llm.quality import keep_good_documents
from adpulse.llm.simhash import keep_one_per_group
from adpulse.llm.work import corpus_table, tokenizer_path, written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SOURCE_WEIGHTS = [1, 2, 3]
END_ID = 1


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones among them, doesn't reject."""
    return keep_good_documents(docs.select(COLUMNS), corpus_table(spark, root, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose SimHashes of three-word shingles are at most three bits apart."""
    return keep_one_per_group(docs.select(COLUMNS), shingle_words=3, max_distance=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sources weighted 1, 2, 3 in turn: a row for every copy or part of a document that the mix takes."""
    return mixed_texts(docs.select(COLUMNS), SOURCE_WEIGHTS)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each text lies in the training sequences."""
    return pack_documents(docs.select(COLUMNS), tokenizer_path("word_bpe_49k.json"), END_ID)


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the documents of ``root``, each from the written result of the one before."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
