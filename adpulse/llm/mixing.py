"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

The mix is cut into blocks of a few words. Blocks go to the sources one at a time by
highest quotient (target over 1, 3, 5, ...), and each source's blocks go to its shards in
the same way, so every shard knows its own whole number of blocks. A shard lays its
documents end to end in a seeded order and takes that many blocks from a seeded start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.work import corpus_table, written

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 32  # at most; smaller if a source's target is
SHARD_WORDS = 1_000_000
MAX_REPEATS = 3


def word_count(text: str = "text") -> Column:
    """The number of words that ASCII white space separates; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(rows: DataFrame, within: list[str], votes: str, seats: Column, order: list[str]) -> DataFrame:
    """``rows`` with the column seats: ``seats`` of each group shared out by highest votes / (2k + 1).

    All but as many seats as the group has rows are sure from the start; only the others are
    ranked, so the work doesn't grow with the number of seats. Ties go to the first in ``order``.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    share = F.when(F.col("_votes") > 0, F.col(votes) / F.col("_votes")).otherwise(0.0)
    sure = F.floor(share * F.greatest(F.col("_seats") - F.col("_n") / 2, F.lit(0.0)) + 0.5)
    rows = (rows.withColumns({"_votes": F.sum(votes).over(group), "_n": F.count("*").over(group), "_seats": seats})
            .withColumns({"_sure": F.when(F.col(votes) > 0, sure).otherwise(0), "_more": F.ceil(share * F.col("_n")) + 2})
            .withColumn("_open", F.col("_seats") - F.sum("_sure").over(group)))
    ranked = rows.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_more")))).withColumn(
        "_quotient", F.col(votes) / (2 * (F.col("_sure") + F.col("_k")) + 1))
    place = F.row_number().over(group.orderBy(F.desc("_quotient"), *order, "_k"))
    won = F.count_if((F.col("_place") <= F.col("_open")) & (F.col("_quotient") > 0))
    kept = [c for c in rows.columns if c[0] != "_" or c in within]
    return (ranked.withColumn("_place", place).groupBy(*kept, "_sure").agg(won.alias("_won"))
            .select(*kept, (F.col("_sure") + F.col("_won")).cast("long").alias("seats")))


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from (source_no, weight, source_size): shares of all words by weight.

    No target exceeds ``max_repeats`` times its source's size; what that leaves goes to the other
    sources by weight. With the sources in order of cap per weight, those before some point get
    their cap and the others the same number of words per weight.
    """
    ahead = Window.partitionBy(F.lit(0)).orderBy("_ratio", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(0))
    cap = F.col("source_size") * max_repeats
    rows = sizes.withColumn("_ratio", cap / F.col("weight"))
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum(cap).over(ahead), F.lit(0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(ahead), F.lit(0))))
    rows = rows.withColumn("_level", level)
    per_weight = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "source_no", "_level"))).over(every)["_level"]
    return rows.withColumn("target", F.least(cap.cast("double"), F.coalesce(F.col("weight") * per_weight, cap.cast("double")))).drop(
        "_ratio", "_level")


def _inside(start: Column, end: Column, low: Column, high: Column) -> Column:
    """(from_word, words) of the part of [start, end) that lies in [low, high), counted from start."""
    first = F.greatest(start, low)
    return F.struct((first - start).alias("from_word"), F.greatest(F.least(end, high) - first, F.lit(0)).alias("words"))


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """Each row as one value (_doc), whose column names can't clash with others, its source, words and seeded order."""
    # The text's hash orders rows that share a doc_id.
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), "source", F.col("doc_id").alias("_id"),
                       word_count().alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_order"))


def _mixed(rows: DataFrame, sizes: DataFrame, weights: list[int], seed: int, max_repeats: int, block_words: int, shard_words: int) -> DataFrame:
    """``rows`` with what the mix takes of each; ``sizes`` has the source, size and _order of the same rows."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    # One row per source.
    sources = source_targets(sources.withColumn("source_no", number).withColumn("weight", weight), max_repeats)
    total = Window.partitionBy(F.lit(0))
    # Blocks are small beside the smallest target, so that rounding to whole ones takes nothing from small sources.
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(total)
    block = F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.coalesce(smallest, F.lit(1)) / block_words))).cast("long")
    sources = sources.withColumn("block", block)
    sources = apportion(sources, [], "target", F.round(F.sum("target").over(total) / F.col("block")), ["source_no"])
    sources = written(sources.withColumnRenamed("seats", "source_blocks").withColumn(
        "shards", F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)).cast("int")), "mix-sources")

    # A source's rows meet its few columns here; large sources are spread over shards by each row's hash.
    found = sources.select(F.col("source").alias("_source"), "source_no", "source_size", "target", "shards")
    sharded = lambda df: df.join(found, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_shard", F.pmod("_order", "shards"))
    shards = sharded(sizes).groupBy("source_no", "_shard").agg(F.sum("size").alias("words"))
    shards = shards.join(sources.select("source_no", "source_blocks", "block"), "source_no").withColumnRenamed("_shard", "shard")
    shards = apportion(shards, ["source_no"], "words", F.col("source_blocks"), ["shard"])
    wanted = F.least(F.col("seats") * F.col("block"), F.col("words") * max_repeats)
    blocks = F.greatest(F.ceil(F.col("words") / F.col("block")), F.lit(1))
    shards = written(shards.select(
        F.col("source_no").alias("_no"), F.col("shard").alias("_of"), F.col("words").alias("_words"),
        F.when(F.col("words") > 0, F.floor(wanted / F.col("words"))).otherwise(0).alias("copies"),
        F.when(F.col("words") > 0, wanted % F.col("words")).otherwise(0).alias("_rest"),
        (F.pmod(F.xxhash64(F.lit(seed), "source_no", "shard"), blocks) * F.col("block")).alias("_first")), "mix-shards")

    shard = Window.partitionBy("source_no", "_shard").orderBy("_order", "_id", "size")
    end = F.sum("size").over(shard.rowsBetween(Window.unboundedPreceding, 0))
    rows = sharded(rows).withColumn("_end", end).join(
        shards, (F.col("source_no") == F.col("_no")) & (F.col("_shard") == F.col("_of")))
    begin, last = F.col("_end") - F.col("size"), F.col("_first") + F.col("_rest")
    spans = F.array(_inside(begin, F.col("_end"), F.col("_first"), last),
                    _inside(begin, F.col("_end"), F.lit(0), last - F.col("_words")))  # past the end: from the start again
    spans = F.filter(spans, lambda s: s["words"] > 0)
    taken = F.col("copies") * F.col("size") + F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    return rows.withColumn("spans", spans).withColumn("taken", taken)


RESULTS = ["size", "source_size", "target", "taken", "copies", "spans"]


def _mixed_documents(docs: DataFrame, weights: list[int], seed: int, max_repeats: int, block_words: int, shard_words: int) -> DataFrame:
    rows = _sized(docs, seed)
    sizes = written(rows.select("source", "size", "_order"), "mix-sizes")
    return _mixed(rows, sizes, weights, seed, max_repeats, block_words, shard_words).select("_doc", *RESULTS)


def mix_sources(docs: DataFrame, weights: list[int], seed: int = 17, max_repeats: int = MAX_REPEATS,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) with what the mix takes of each row.

    Sources in code-point order, null last, get ``weights`` in turn. Adds size (words), source_size,
    target, taken (words taken, repeats counted), copies (times the whole text is taken) and spans
    (from_word, words: the parts taken once more; only documents at a selection's ends are cut).
    Columns of ``docs`` with one of these names are left out. Rows without words take none. Reruns on
    the same rows agree; fully repeated rows share alike.
    """
    mixed = _mixed_documents(docs, weights, seed, max_repeats, block_words, shard_words)
    return mixed.select(*[F.col(f"_doc.`{c}`") for c in docs.columns if c not in RESULTS], *RESULTS)


def mixed_texts(docs: DataFrame, weights: list[int], seed: int = 17) -> DataFrame:
    """The rows of the mix with the columns of ``docs``: a row for each copy and each part taken.

    Parts keep the text's own white space; n_chars is counted anew and all other columns stay as they are,
    whatever their names. Rows of which nothing is taken go.
    """
    mixed = _mixed_documents(docs, weights, seed, MAX_REPEATS, BLOCK_WORDS, SHARD_WORDS)
    whole = F.array_repeat(F.struct(F.lit(0).cast("long").alias("from_word"), F.col("size").alias("words")), F.col("copies").cast("int"))
    parts = mixed.where("taken > 0").withColumn("_part", F.explode(F.concat(whole, "spans")))
    words = F.split("_doc.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")  # each with the white space before it
    cut = F.array_join(F.slice(words, (F.col("_part.from_word") + 1).cast("int"), F.col("_part.words").cast("int")), "")
    parts = parts.withColumn("_text", F.when(F.col("_part.words") == F.col("size"), F.col("_doc.text")).otherwise(cut))
    changed = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length("_text").cast(docs.schema["n_chars"].dataType)
    return parts.select(*[changed.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources, weighted 1, 2, 3 in turn, takes of every document."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "source")
    sizes = written(_sized(docs, 17).select("_id", "source", "size", "_order"), "mix-sizes")  # every text is read once
    mixed = _mixed(sizes, sizes, [1, 2, 3], 17, MAX_REPEATS, BLOCK_WORDS, SHARD_WORDS)
    return mixed.select(F.col("_id").alias("doc_id"), "size", "source", "source_size", "target", "taken")
