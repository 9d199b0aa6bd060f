"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.work import checkpointed


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (long columns a, b); component is the smallest node.

    Each step hangs neighbours on the smallest node they see, so the number of links never
    grows and long chains shorten exponentially. Nodes without links, or linked only to
    themselves, are not returned.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if now == state or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b")).distinct()
        state = now
        both = links.union(links.select("b", "a"))
        low = _smallest(both).select("a", F.least("a", "low").alias("low"))
        links = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = _smallest(links)
        links = checkpointed(links.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                             .union(low).distinct())
