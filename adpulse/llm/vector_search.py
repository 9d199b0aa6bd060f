"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector goes to the leaf it reaches. A
query visits leaves best bin first: a priority queue holds the branches not yet taken, the
most similar on top. How many leaves a query visits is calibrated: some queries are
answered by brute force, and visits widen until they would have found enough of those
neighbours. Where those leaves hold too few vectors, it visits more. Leaves that hold many
vectors are split again, each by a tree fitted on a sample of its own vectors, so that leaves
stay small however large the table is. Equal vectors are searched once, whatever their number.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.work import corpus_table, written

SAMPLE_VECTORS = 20_000  # fit the tree and choose calibration queries
CALIBRATION_QUERIES = 100
LEAF_VECTORS = 500
BRANCHES = 8
LARGE_LEAF = 4 * LEAF_VECTORS  # leaves that hold more are split again
LEVELS = 3  # of trees below the first: enough for 10^14 vectors
CODES = 2 ** 15  # more than the leaves of one tree; numbers them across levels
BLOCK_VECTORS = 20_000  # vectors, or queries, of one leaf that a task holds at a time


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision; scaled first, so that squares neither vanish nor overflow."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=np.finfo(float).tiny)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _nearest(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The most similar center of each row; rounded, so that rows of one direction stay together."""
    return np.argmax((rows @ centers.T).round(12), axis=1)


@dataclass
class Node:
    centers: np.ndarray | None = None
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


class ClusterTree:
    """Hierarchical spherical k-means over unit vectors.

    A tree below another also carries ``enough``, the leaves to visit in it, and ``sizes``, the sampled vectors in each.
    """

    enough: int
    sizes: dict[int, int]

    def __init__(self, sample: np.ndarray, leaves: int, branches: int = BRANCHES, seed: int = 5) -> None:
        self.branches, self.leaves, self.random = branches, 0, np.random.default_rng(seed)
        self.root = self._grow(sample, max(1.0, len(sample) / max(1, leaves)))

    def _grow(self, rows: np.ndarray, leaf_rows: float) -> Node:
        if len(rows) > leaf_rows:
            k = min(self.branches, int(np.ceil(len(rows) / leaf_rows)))
            centers = rows[self.random.choice(len(rows), k, replace=False)]
            for _ in range(12):
                nearest = _nearest(rows, centers)
                sums = np.stack([rows[nearest == i].sum(axis=0) for i in range(k)])
                size = np.linalg.norm(sums, axis=1, keepdims=True)
                centers = np.where(size > 0, sums / np.where(size > 0, size, 1), centers)
            nearest = _nearest(rows, centers)
            if len(np.unique(nearest)) > 1:
                return Node(centers, [self._grow(rows[nearest == i], leaf_rows) for i in range(k)])
        self.leaves += 1
        return Node(leaf=self.leaves - 1)

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches by always taking the most similar branch."""
        out, waiting = np.zeros(len(rows), np.int32), [(self.root, np.arange(len(rows)))]
        while waiting:
            node, at = waiting.pop()
            if node.centers is None:
                out[at] = node.leaf
            elif len(at):
                nearest = _nearest(rows[at], node.centers)
                waiting += [(child, at[nearest == i]) for i, child in enumerate(node.children)]
        return out

    def visits(self, query: np.ndarray, leaves: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``leaves`` leaves in best-bin-first order, and more until they hold ``least`` vectors by ``sizes``."""
        queue, found, pushed, held = [(-1.0, 0, self.root)], [], 0, 0
        while queue and (len(found) < leaves or sizes is not None and held < least):
            node = heapq.heappop(queue)[2]
            if node.centers is None:
                found.append(node.leaf)
                held += sizes.get(node.leaf, 0) if sizes else 0
                continue
            for similarity, child in zip(node.centers @ query, node.children):
                pushed += 1
                heapq.heappush(queue, (-similarity, pushed, child))
        return found


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(similarity: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """Per row the positions of the k most similar columns, those tied with the last included."""
    if similarity.shape[1] <= k:
        return [np.arange(similarity.shape[1])] * len(similarity)
    least = np.partition(similarity, -k, axis=1)[:, -k]
    found = [np.flatnonzero(row >= low) for row, low in zip(similarity, least)]
    return [at[np.lexsort((ids[at], -row[at]))[:k]] for at, row in zip(found, similarity)]


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, embedding) without repeats. Vectors that are null, zero, of another length than most,
    or hold a null or non-finite component, and rows without id, take no part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0)).distinct()


def _calibrated_visits(spark: SparkSession, groups: DataFrame, tree: ClusterTree, queries: np.ndarray, ids: np.ndarray,
                       k: int, recall: float) -> int:
    """The fewest leaf visits with which the given queries find ``recall`` of their true k nearest."""
    shared = spark.sparkContext.broadcast((tree, queries, ids))  # at most CALIBRATION_QUERIES vectors

    def nearest(batches):
        tree, queries, ids = shared.value
        for batch in batches:
            if not len(batch):
                continue
            rows, keys = unit(_matrix(batch["embedding"])), batch["group_id"].to_numpy()
            similarity, leaves = queries @ rows.T, tree.assign(rows)
            similarity[ids[:, None] == keys[None, :]] = -2  # itself
            for i, at in enumerate(_best(similarity, keys, k)):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), i)), pa.array(similarity[i, at]), pa.array(leaves[at])],
                                                 ["query", "similarity", "leaf"])

    found = groups.select("group_id", "embedding").mapInArrow(nearest, "query long, similarity double, leaf int").where("similarity > -2")
    first = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("similarity"), "leaf"))
    ranks = []
    for query, leaf in found.withColumn("n", first).where(F.col("n") <= k).select("query", "leaf").collect():
        ranks.append(tree.visits(queries[query], tree.leaves).index(leaf) + 1)
    return int(np.quantile(ranks, recall, method="higher")) if ranks else tree.leaves


def _split_leaves(indexed: DataFrame, k: int, recall: float) -> DataFrame | None:
    """(leaf, tree) for leaves with many vectors, or None if there are none to split.

    Each tree is fitted in a task on about SAMPLE_VECTORS of the leaf's vectors. How many of its leaves to
    visit is calibrated in that sample, whose vectors lie further apart than those of the whole leaf.
    """
    large = written(indexed.groupBy("leaf").agg(F.count("*").alias("size")).where(F.col("size") > LARGE_LEAF), "large")
    if large.isEmpty():
        return None

    def fit(drawn: pa.Table) -> pa.Table:
        rows = unit(_matrix(drawn["embedding"]))
        tree = ClusterTree(rows, min(-(-drawn["size"][0].as_py() // LEAF_VECTORS), max(2, len(rows) // 20)))
        leaves, queries = tree.assign(rows), rows[:CALIBRATION_QUERIES]
        similarity = queries @ rows.T
        np.fill_diagonal(similarity, -2)  # itself
        orders = [tree.visits(query, tree.leaves) for query in queries]
        ranks = [order.index(leaves[i]) + 1 for order, at in zip(orders, _best(similarity, np.arange(len(rows)), k)) for i in at]
        tree.enough = int(np.quantile(ranks, recall, method="higher"))
        tree.sizes = dict(enumerate(np.bincount(leaves, minlength=tree.leaves).tolist()))
        return pa.table({"leaf": drawn["leaf"][:1], "tree": pa.array([pickle.dumps(tree)] if tree.leaves > 1 else [None], pa.binary())})

    drawn = indexed.join(large, "leaf").where(F.pmod(F.xxhash64("group_id"), "size") < SAMPLE_VECTORS)
    trees = written(drawn.select("leaf", "size", "embedding").groupBy("leaf").applyInArrow(fit, "leaf long, tree binary").where(
        "tree is not null"), "trees")  # vectors of one direction can't be split
    return None if trees.isEmpty() else trees


def _descend(rows: DataFrame, trees: DataFrame, choose: Callable[[ClusterTree, np.ndarray], list[list[int]]]) -> DataFrame:
    """``rows`` (leaf, group_id, embedding and more) once for each leaf that ``choose`` names in the tree of their leaf.

    Rows whose leaf has no tree stay as they are.
    """
    blocks = written(rows.join(trees.select("leaf"), "leaf", "left_semi").groupBy("leaf").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks")), "blocks")
    moving = rows.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("group_id"), "blocks").cast("int"))
    copies = trees.join(blocks, "leaf").select("leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "tree")
    names = rows.columns

    def step(moving: pa.Table, copies: pa.Table) -> pa.Table:
        out = moving.select(names)
        if not len(moving):
            return out
        found = choose(pickle.loads(copies["tree"][0].as_py()), unit(_matrix(moving["embedding"])))
        out = out.take(pa.array(np.repeat(np.arange(len(found)), [len(leaves) for leaves in found])))
        below = moving["leaf"][0].as_py() * CODES + 1 + np.concatenate(found).astype(np.int64)
        return out.set_column(names.index("leaf"), "leaf", pa.array(below))

    moved = moving.groupBy("leaf", "block").cogroup(copies.groupBy("leaf", "block")).applyInArrow(step, rows.schema)
    return rows.join(blocks, "leaf", "left_anti").select(names).unionByName(moved)


def nearest_neighbours(table: DataFrame, is_query: str, k: int = 5, recall: float = 0.97) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest other vectors found for each row where ``is_query`` holds.

    ``table`` has vec_id and embedding; see usable_vectors for rows that take no part. score is the
    cosine in double precision; ties go to the smaller vec_id. With fewer than k other vectors all
    are returned. Rows that repeat an id and vector count once; an id with several vectors is found once, by its nearest.
    """
    spark = table.sparkSession
    vectors = usable_vectors(table)
    # One row per distinct vector with its k + 1 smallest ids: no query needs more copies than that.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    groups = written(vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy("embedding").agg(
        F.array_sort(F.collect_list("vec_id")).alias("ids"), F.min("vec_id").alias("group_id")), "vectors")
    n = groups.count()
    drawn = groups.select("group_id", "embedding").orderBy(F.xxhash64("group_id"), "group_id").limit(SAMPLE_VECTORS).toArrow()
    sample = unit(_matrix(drawn["embedding"])) if n else np.zeros((0, 1))
    tree = ClusterTree(sample, min(-(-n // LEAF_VECTORS), SAMPLE_VECTORS // 20))
    some = slice(0, CALIBRATION_QUERIES)
    visits = _calibrated_visits(spark, groups, tree, sample[some], drawn["group_id"].to_numpy()[some], k, recall) if tree.leaves > 1 else 1
    shared = spark.sparkContext.broadcast(tree)

    @F.arrow_udf("long")
    def leaf_of(embedding: pa.Array) -> pa.Array:
        return pa.array(shared.value.assign(unit(_matrix(embedding))) + 1 if len(embedding) else [], pa.int64())

    indexed = written(groups.withColumn("leaf", leaf_of("embedding")), "indexed")
    held = indexed.groupBy("leaf").agg(F.sum(F.size("ids")).alias("size")).collect()  # one row per leaf of the first tree
    sizes = {r["leaf"] - 1: r["size"] for r in held}

    @F.arrow_udf("array<long>")
    def leaves_to_visit(embedding: pa.Array) -> pa.Array:
        rows = unit(_matrix(embedding)) if len(embedding) else []
        return pa.array([[leaf + 1 for leaf in shared.value.visits(row, visits, sizes, k + 1)] for row in rows], pa.list_(pa.int64()))

    queries = written(vectors.where(is_query).withColumnRenamed("vec_id", "query_id").join(
        groups.select("embedding", "group_id"), "embedding").select("query_id", "group_id"), "queries")
    asked = groups.join(queries.select("group_id").distinct(), "group_id", "left_semi")
    asked = written(asked.select("group_id", "embedding", F.explode(leaves_to_visit("embedding")).alias("leaf")), "asked")
    for _ in range(LEVELS):
        trees = _split_leaves(indexed, k, recall)
        if trees is None:
            break
        indexed = written(_descend(indexed, trees, lambda tree, rows: tree.assign(rows)[:, None].tolist()), "indexed")
        asked = written(_descend(asked, trees, lambda tree, rows: [tree.visits(row, tree.enough, tree.sizes, k + 1) for row in rows]), "asked")

    # Each block of a leaf's vectors meets each block of its queries.
    in_blocks = lambda rows, name: rows.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias(name))
    blocks = written(in_blocks(indexed, "parts").join(in_blocks(asked, "turns"), "leaf"), "blocks")
    one_of = lambda count: F.pmod(F.xxhash64("group_id"), count).cast("int")
    each_of = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    searched = indexed.join(blocks, "leaf").select("leaf", one_of("parts").alias("part"), each_of("turns").alias("turn"), "group_id", "ids", "embedding")
    asked = asked.join(blocks, "leaf").select("leaf", each_of("parts").alias("part"), one_of("turns").alias("turn"), "group_id", "embedding")

    def search(asked: pa.Table, searched: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(searched):
            rows, keys, ids = unit(_matrix(searched["embedding"])), searched["group_id"].to_numpy(), searched["ids"].combine_chunks()
            for part in asked.to_batches(500):
                similarity = unit(_matrix(part["embedding"])) @ rows.T
                for query, row, at in zip(part["group_id"].to_pylist(), similarity, _best(similarity, keys, k + 1)):
                    out += [(query, float(row[i]), ids[int(i)].as_py()) for i in at]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 3, [pa.int64(), pa.float64(), pa.list_(pa.int64())])],
                        ["group_id", "score", "ids"])

    found = asked.groupBy("leaf", "part", "turn").cogroup(searched.groupBy("leaf", "part", "turn")).applyInArrow(
        search, "group_id long, score double, ids array<long>").select("group_id", "score", F.explode("ids").alias("vec_id"))
    # An id with several vectors counts by its nearest.
    found = found.groupBy("group_id", "vec_id").agg(F.max("score").alias("score"))
    order = [F.desc("score"), F.asc("vec_id")]
    found = found.withColumn("n", F.row_number().over(Window.partitionBy("group_id").orderBy(*order))).where(F.col("n") <= k + 1)
    others = queries.join(found, "group_id").where("vec_id != query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return others.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding, to watch how close the corpus lies."""
    return nearest_neighbours(corpus_table(spark, root, "embeddings"), "vec_id % 50 = 0", k=5)
