"""SimHash near-duplicates, found with multi-index hashing.

A 64-bit fingerprint is cut into two 32-bit segments. Two fingerprints at most d bits
apart agree in one segment up to d // 2 bits, so every fingerprint is stored under both
segments and looked up under each segment value within that small Hamming ball; the
matches are then compared over all 64 bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components
from adpulse.llm.work import corpus_table, written

SEED = 42
_SEGMENT_BITS = 32
_LANES = np.uint64(0x0101010101010101)


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The unsigned SimHash of one text; 0 if it has no words.

    Only A-Z are lower-cased; words end at ASCII white space. A text of fewer words than a
    shingle has its whole word sequence as its only shingle. A bit is set if it is set in
    over half of the shingle hashes.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    # Eight bits at a time, each counted in a byte of its own; 255 hashes can't overflow a byte.
    cuts = np.arange(0, len(hashes), 255)
    counts = [np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, cuts).view(np.uint8).reshape(-1, 8).sum(0, np.int64) for bit in range(8)]
    bits = 2 * np.stack(counts, axis=1).ravel() > len(hashes)
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint) for every row; fingerprint is a long with the 64 bits. Null texts count as empty."""

    def digest(batches):
        for batch in batches:
            values = np.array([fingerprint(x.as_py() or "", shingle_words) for x in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(values.view(np.int64))],
                                             ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(digest, "doc_id long, text_hash long, fingerprint long")


def near_pairs(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """(a, b): every pair a < b of distinct fingerprints at most ``max_distance`` bits apart."""
    radius = max_distance // 2
    ball = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(_SEGMENT_BITS), n)]
    segments = F.array(
        F.struct(F.lit(0).alias("segment"), F.col("fingerprint").bitwiseAND((1 << _SEGMENT_BITS) - 1).alias("value")),
        F.struct(F.lit(1).alias("segment"), F.shiftrightunsigned("fingerprint", _SEGMENT_BITS).alias("value")))
    stored = prints.select("fingerprint", F.inline(segments))
    looked_up = stored.select(F.col("fingerprint").alias("other"), "segment", F.col("value").alias("own"),
                              F.explode(F.array(*map(F.lit, ball))).alias("flips"))
    # Of two segments that differ, the smaller one looks up the larger one, not both each other.
    looked_up = looked_up.select("other", "segment", F.col("own").bitwiseXOR(F.col("flips")).alias("value")).where(
        F.col("value") >= F.col("own"))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    # Size estimates leave out how many rows explode makes, so without the hint the lookups may be broadcast.
    return (stored.join(looked_up.hint("merge"), ["segment", "value"])
            .where((F.col("fingerprint") != F.col("other")) & (apart <= max_distance))
            .select(F.least("fingerprint", "other").alias("a"), F.greatest("fingerprint", "other").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component, component_id) for every row of ``docs``.

    Rows belong together if a chain of fingerprints, each at most ``max_distance`` bits from
    the next, joins them; component is a fingerprint of the group and component_id its
    smallest doc_id (null only if all its doc_ids are null). Equal fingerprints meet once, as
    one node, however many rows share them. Texts without words have fingerprint 0 and are
    linked like any other.
    """
    rows = written(fingerprints(docs, shingle_words), "simhash")
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_pairs(prints, max_distance)).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(linked, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    firsts = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Rows of copies take little room in files, so without the hint millions of them may be broadcast.
    return rows.hint("merge").join(grouped.join(firsts, "component").drop("first_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    A null doc_id counts as larger than any other. Among rows with that doc_id one text stays,
    and of fully repeated rows one.
    """
    identity = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    # Reduced on the map side first, so a group of any size costs one row per task.
    kept = groups.groupBy("component").agg(F.min(F.struct(identity.alias("id"), "text_hash")).alias("kept"))
    kept = kept.select(F.col("kept.id").alias("_id"), F.col("kept.text_hash").alias("_hash"))
    rows = docs.withColumns({"_id": identity, "_hash": F.xxhash64("text")}).join(kept, ["_id", "_hash"], "left_semi")
    # Maps have no order of their own.
    order = [F.to_json(F.struct(F.col(f"`{c}`"))) if "map<" in kind else F.col(f"`{c}`") for c, kind in docs.dtypes if c != "text"]
    same = Window.partitionBy("_id", "_hash").orderBy(*order)
    return rows.withColumn("_row", F.row_number().over(same)).where("_row = 1").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash in hexadecimal and the smallest doc_id of its near-duplicate group."""
    groups = near_duplicate_groups(corpus_table(spark, root, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
