"""A Merkle manifest of a document table: one root digest, and a proof for every document.

The digests of a source's documents form a tree with FANOUT children per node, and the
sources' roots form another one above. Nodes are processed forward in time: sorted by the
last leaf below them, every node is due once all its children are. Children send their
digests to their parent through a priority queue in that order. A sweep in reverse order
then sends every node what its proof needs above it. Spark sorts and deals out blocks of
leaves; what leaves a block, one digest, belongs to the next, much smaller table.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.work import written

FANOUT = 16
HEIGHT = 2  # levels in a block
BLOCK = FANOUT ** HEIGHT
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODE = "tree string, place long, size long, digest string"
PROOF = "array<struct<left: string, right: string>>"
PROVED = f"tree string, place long, digest string, doc_id long, copy string, subroot string, proof {PROOF}"


def document_digest(fields: dict[str, Column] | None = None) -> Column:
    """SHA-256 in hexadecimal over FIELDS, each ``-`` if null, otherwise its UTF-8 length, a colon and its value.

    ``fields`` may replace columns.
    """
    def framed(name: str) -> Column:
        value = (fields or {}).get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, FIELDS)).cast("binary"), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place (from 0) within their tree, in ``order``, and the tree's size."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = written(ranged.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    ranged = ranged.withColumn("_part", F.shiftright("_row", 33))
    # A tree has a run of rows in each of some neighbouring partitions.
    runs = ranged.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return ranged.join(runs, ["tree", "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _levels(size: int) -> int:
    return 0 if size == 1 else 1 if size <= FANOUT else HEIGHT


class Sweep:
    """Digests on their way to the parents of one block, next one due on top."""

    def __init__(self) -> None:
        self.queue: list[tuple] = []
        self.runs: dict[tuple[int, int], list[tuple[int, str]]] = {}  # children by last leaf and level of their parent

    def send(self, last: int, level: int, size: int, digest: str) -> None:
        """Send a node's digest up to ``level``; ``last`` is the last leaf below the node."""
        width = FANOUT ** level
        heappush(self.queue, (min((last // width + 1) * width, size) - 1, level, last, digest))

    def leaf(self, place: int, size: int, digest: str) -> str | None:
        """Take the next leaf; returns the block's digest after its last one."""
        levels = _levels(size)
        if not levels:
            return digest
        self.send(place, 1, size, digest)
        while self.queue and self.queue[0][0] == place:
            due, run = self.queue[0][:2], []
            while self.queue and self.queue[0][:2] == due:
                run.append(heappop(self.queue)[2:])
            self.runs[due] = run
            digest = hashlib.sha256("".join(x for _, x in run).encode()).hexdigest()
            if due[1] == levels:
                return digest
            self.send(place, due[1] + 1, size, digest)
        return None

    def proofs(self, last: int, size: int, above: list[dict]) -> dict[int, list[dict]]:
        """The proof of each leaf of a finished block, from that of the block; parents come before their children."""
        found, queue = {}, [(-last, -_levels(size), above)]
        while queue:
            last, level, proof = heappop(queue)
            if not level:
                found[-last] = proof
                continue
            run = self.runs[-last, -level]
            for i, (child, _) in enumerate(run):
                siblings = {"left": "".join(x for _, x in run[:i]), "right": "".join(x for _, x in run[i + 1:])}
                heappush(queue, (-child, level + 1, [siblings, *proof]))
        return found


def _block(place: str = "place") -> Column:
    return F.floor(F.col(place) / BLOCK)


def _raised(nodes: DataFrame) -> DataFrame:
    """The nodes HEIGHT levels higher, or the root of a tree that ends sooner."""

    def raise_blocks(batches):
        sweep = Sweep()
        for batch in batches:
            out = []
            for tree, place, size, digest in zip(*(batch[c].to_pylist() for c in ("tree", "place", "size", "digest"))):
                if top := sweep.leaf(place, size, digest):
                    out.append((tree, place // BLOCK, -(-size // BLOCK), top))
                    sweep = Sweep()
            types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, types)],
                                             ["tree", "place", "size", "digest"])

    rows = nodes.select("tree", "place", "size", "digest", _block().alias("block"))
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInArrow(raise_blocks, NODE)


def _all_levels(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tables above them, up to the one that holds only roots."""
    levels, size = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while size > 1:
        levels.append(written(_raised(levels[-1]), "tree-nodes"))
        size = -(-size // BLOCK)
    return levels


def _proved(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with their proofs, from the proofs of the nodes ``above`` their blocks."""
    columns = PROVED.replace("size long, ", "")

    def prove(batches):
        message, rows, sweep = None, [], Sweep()
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["place"] < 0:
                    message = row
                    continue
                rows.append(row)
                if sweep.leaf(row["place"], row["size"], row["digest"]):
                    proofs = sweep.proofs(row["place"], row["size"], message["proof"])
                    out += [x | {"proof": proofs[x["place"]], "subroot": message["subroot"]} for x in rows]
                    rows, sweep = [], Sweep()
                    if len(out) >= BLOCK:
                        yield from _records(out)
                        out = []
            yield from _records(out)

    blank = lambda name, kind: F.lit(None).cast(kind).alias(name)
    carried = [F.col(c) if c in nodes.columns else blank(c, kind) for c, kind in (("doc_id", "long"), ("copy", "string"))]
    leaves = nodes.select("tree", _block().alias("block"), "place", "size", "digest", *carried, blank("subroot", "string"), blank("proof", PROOF))
    messages = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), blank("size", "long"),
                            blank("digest", "string"), blank("doc_id", "long"), blank("copy", "string"), "subroot", "proof")
    return leaves.union(messages).repartition("tree", "block").sortWithinPartitions("tree", "block", "place").mapInArrow(prove, columns)


_ARROW = pa.schema([("tree", pa.string()), ("place", pa.int64()), ("digest", pa.string()), ("doc_id", pa.int64()), ("copy", pa.string()),
                    ("subroot", pa.string()), ("proof", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))])


def _records(rows: list[dict]) -> list[pa.RecordBatch]:
    return pa.Table.from_pylist(rows, _ARROW).to_batches() if rows else []


def proved_documents(docs: DataFrame, copy: Column | None = None) -> DataFrame:
    """(doc_id, leaf, copy, subroot, root, proof) for every row of ``docs``, which has the columns FIELDS.

    leaf is the row's digest, subroot that of its source and root that of the whole table. proof holds, level by
    level up to the root, the digests left and right of the path, joined. ``copy`` may be the digest of another
    copy of the row, to be checked with :func:`folded_root`. Leaves ascend by doc_id, null first; rows that share
    one are ordered by digest. An empty table has no root and returns no rows. Other columns are ignored.
    """
    leaves = docs.select(F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("tree"), F.col("doc_id").cast("long"),
                         document_digest().alias("digest"), (F.lit(None).cast("string") if copy is None else copy).alias("copy"))
    # Written first, as dealing out by range reads its rows twice.
    levels = _all_levels(numbered(written(leaves, "leaves"), ["doc_id", "digest"]))
    sources = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    sources = numbered(sources, ["source_tree"])
    upper = _all_levels(sources)
    root = upper[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    for nodes in reversed(upper[:-1]):
        root = _proved(nodes, root)
    above = root.select("place", "proof").join(sources.select("place", "source_tree", "digest"), "place").select(
        F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof")
    for nodes in reversed(levels[:-1]):
        above = _proved(nodes, above)
    if len(levels) == 1:  # no source has two documents
        above = above.join(levels[0].drop("place", "size"), "tree")
    top = upper[-1].first()
    return above.select("doc_id", F.col("digest").alias("leaf"), "copy", "subroot", F.lit(top and top["digest"]).alias("root"), "proof")


def folded_root(leaf: str, proof: str = "proof") -> Column:
    """The root digest that follows from the digest of one document and its proof."""
    return F.aggregate(proof, F.col(leaf), lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]).cast("binary"), 256))


def proof_digest(proof: str = "proof") -> Column:
    """SHA-256 over all digests of a proof, from the leaf's siblings to those below the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "").cast("binary"), 256)
