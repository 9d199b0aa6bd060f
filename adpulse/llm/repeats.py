"""Cutting out passages that a document with a smaller id holds too, with suffix arrays.

Two equal strings of MATCH bytes share their smallest gram hash, their anchor. Texts are cut
into stretches of strings with the same anchor, and stretches with equal anchors meet in one
bucket, whatever documents they come from. A bucket sorts all suffixes of its stretches;
neighbours that share MATCH bytes are one string, owned by the smallest document id.

Texts stay in batches. First the batches send only their anchors, to learn which of them
other documents have too, and then the stretches of those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.exchange import MESSAGE, answers, messages, packed, unpacked
from adpulse.llm.suffix_arrays import shared_prefixes, suffix_array
from adpulse.llm.work import corpus_table, written

MATCH = 50
GRAM = 16
REACH = MATCH - GRAM + 1  # grams in a string of MATCH bytes, and the most strings in a stretch
LONGEST = MATCH + REACH - 1
BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 16  # small enough for a processor's cache
BUCKET_BYTES = 16 << 20  # of text for each bucket
SHARDS = 64  # of a bucket, each with its own suffix array
CROWDED = 50_000  # different stretches with the same anchor from which on its strings go to buckets one by one
NOBODY = np.iinfo(np.int64).max
BATCH = "batch long, doc_ids array<long>, ends array<long>, data binary"


def in_batches(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Whole texts as UTF-8, one after another, in batches of about ``batch_bytes``; null texts are empty."""

    def gather(batches):
        ids, texts, size, made = [], [], 0, 0
        first = TaskContext.get().partitionId() << 32

        def batch() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in texts])
            return pa.RecordBatch.from_arrays(
                [pa.array([first + made]), pa.array([ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())),
                 pa.array([zstandard.compress(b"".join(texts), 3)], pa.binary())], ["batch", "doc_ids", "ends", "data"])

        for rows in batches:
            for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"]):
                ids.append(doc_id)
                texts.append((text.as_py() or "").encode("utf-8", "surrogatepass"))
                size += len(texts[-1])
                if size >= batch_bytes:
                    yield batch()
                    ids, texts, size, made = [], [], 0, made + 1
        if ids:
            yield batch()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(gather, BATCH)


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of strings and anchor of each stretch; no string crosses one of ``ends``."""
    inside = np.ones(len(data), bool)
    begins = np.concatenate([[0], ends[:-1]])
    for i in range(1, MATCH):
        inside[np.maximum(ends - i, begins)[ends > begins]] = False
    found = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)]
    for low in range(0, len(data) - MATCH + 1, SLICE_BYTES):
        part = data[low:low + SLICE_BYTES + MATCH - 1]
        words = np.ndarray(len(part) - 7, "<u8", np.ascontiguousarray(part), strides=(1,)).copy()
        # The high bits, which decide what is smallest, depend on all bytes of a gram.
        smallest = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
        smallest ^= words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
        width = 1
        while width < REACH:
            step = min(width, REACH - width)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            width += step
        good = inside[low:low + len(smallest)]
        new = good.copy()
        new[1:] &= ~good[:-1] | (smallest[1:] != smallest[:-1])
        starts = np.flatnonzero(new)
        over = np.flatnonzero(np.append(~good, True))
        lengths = np.minimum(np.append(starts[1:], len(good)), over[np.searchsorted(over, starts)]) - starts
        # Text that repeats itself can keep its anchor for long.
        pieces = -(-lengths // REACH)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, lengths = np.repeat(starts, pieces) + piece * REACH, np.repeat(lengths, pieces) - piece * REACH
        anchors = smallest[starts]
        anchors = (anchors ^ anchors >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        found.append((starts + low, np.minimum(lengths, REACH), anchors ^ anchors >> np.uint64(32)))
    return tuple(np.concatenate(x) for x in zip(*found))


def _by_bucket(anchors: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """The bucket of each run of ``anchors``, which are sorted by bucket."""
    of = anchors % np.uint64(buckets)
    cuts = np.flatnonzero(np.append(True, of[1:] != of[:-1])) if len(of) else np.zeros(0, int)
    for low, high in zip(cuts.tolist(), [*cuts[1:].tolist(), len(of)]):
        yield int(of[low]), slice(low, high)


class Batch:
    """One batch of texts, and what it sends to the buckets."""

    def __init__(self, row: dict, buckets: int) -> None:
        self.number, self.buckets, self.doc_ids = row["batch"], buckets, row["doc_ids"]
        self.ends = np.array(row["ends"], np.int64)
        self.data = np.frombuffer(zstandard.decompress(row["data"]), np.uint8)
        self.owners = np.array([NOBODY if x is None else x for x in self.doc_ids], np.int64)  # a null id is the greatest
        self.starts, self.lengths, self.anchors = stretches(self.data, self.ends)
        self.distinct, self.anchor_of = np.unique(self.anchors, return_inverse=True)
        order = np.argsort(self.distinct % np.uint64(buckets), kind="stable")
        self.distinct, places = self.distinct[order], np.empty(len(order), np.int64)
        places[order] = np.arange(len(order))
        self.anchor_of = places[self.anchor_of]

    def owner_of(self, starts: np.ndarray) -> np.ndarray:
        return self.owners[np.searchsorted(self.ends, starts, side="right")]

    def anchor_messages(self) -> list[tuple]:
        """Each anchor in 31 bits, whether several documents of the batch have it, and its different stretches up to 255."""
        least, most = np.full(len(self.distinct), NOBODY), np.full(len(self.distinct), -NOBODY - 1)
        owners = self.owner_of(self.starts)
        np.minimum.at(least, self.anchor_of, owners)
        np.maximum.at(most, self.anchor_of, owners)
        short = (self.distinct >> np.uint64(33)).astype(np.uint32) * np.uint32(2) + (least < most)
        # Stretches with the same anchor, start and end count as equal.
        words = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))
        edges = words[self.starts] * np.uint64(0x9E3779B97F4A7C15) ^ words[self.starts + self.lengths + MATCH - 9]
        different = np.unique(edges * np.uint64(0xC2B2AE3D27D4EB4F) ^ self.anchors, return_index=True)[1]
        amount = np.minimum(np.bincount(self.anchor_of[different], minlength=len(self.distinct)), 255).astype(np.uint8)
        return [(self.number, bucket, 1, short[at].tobytes() + amount[at].tobytes()) for bucket, at in _by_bucket(self.distinct, self.buckets)]

    def choose(self, replies: dict[int, bytes]) -> None:
        """Keep the stretches whose anchor other documents have too, each different one once."""
        states = np.concatenate([np.frombuffer(replies[b], np.uint8) for b, _ in _by_bucket(self.distinct, self.buckets)] or [np.zeros(0, np.uint8)])
        state = states[self.anchor_of]
        kept = state == 1
        starts, lengths, anchors = self.starts[kept], self.lengths[kept], self.anchors[kept]
        crowded = state == 2
        if crowded.any():
            # Equal strings still meet, by a hash of all their bytes.
            sizes = self.lengths[crowded]
            single = np.repeat(self.starts[crowded], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            hashes = np.zeros(len(single), np.uint64)
            for i in range(MATCH):
                hashes = (hashes ^ self.data[single + i]) * np.uint64(0x100000001B3)
            starts, lengths = np.append(starts, single), np.append(lengths, np.ones(len(single), np.int64))
            anchors = np.append(anchors, (hashes ^ hashes >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93))
        self.starts, self.lengths = starts, lengths
        # A row per stretch: shard and bucket to sort by, its length and its bytes.
        rows = np.zeros((len(starts), 6 + LONGEST), np.uint8)
        rows[:, :4] = (anchors % np.uint64(self.buckets)).astype(">u4").view(np.uint8).reshape(-1, 4)
        rows[:, 4], rows[:, 5] = (anchors >> np.uint64(40)) % np.uint64(SHARDS), lengths
        padded = np.append(self.data, np.zeros(LONGEST, np.uint8))
        within = np.arange(LONGEST) < np.arange(REACH + 1)[:, None] + MATCH - 1
        np.multiply(np.lib.stride_tricks.sliding_window_view(padded, LONGEST)[starts], within[lengths], out=rows[:, 6:])
        found, self.stretch_of = np.unique(rows.view(f"V{6 + LONGEST}").ravel(), return_inverse=True)
        self.rows = found.view(np.uint8).reshape(-1, 6 + LONGEST)

    def stretch_messages(self) -> list[tuple]:
        """The different stretches with the smallest and greatest id of their documents."""
        least, most = np.full(len(self.rows), NOBODY), np.full(len(self.rows), -NOBODY - 1)
        owners = self.owner_of(self.starts)
        np.minimum.at(least, self.stretch_of, owners)
        np.maximum.at(most, self.stretch_of, owners)
        return [(self.number, bucket, 2, packed(self.rows[at, 4:], least[at], most[at])) for bucket, at in self._row_buckets()]

    def _row_buckets(self) -> Iterator[tuple[int, slice]]:
        return _by_bucket(self.rows[:, :4].copy().view(">u4").ravel().astype(np.uint64), 1 << 32)

    def repeated(self, replies: dict[int, bytes]) -> np.ndarray:
        """Whether each byte lies in a string that a document with a smaller id has."""
        owned = [unpacked(replies[b])[0] for b, _ in self._row_buckets()]
        owned = np.concatenate(owned) if owned else np.zeros(0, np.int64)  # for every string of every different stretch
        sizes = self.rows[:, 5].astype(np.int64)
        first = (np.cumsum(sizes) - sizes)[self.stretch_of]
        inner = np.arange(self.lengths.sum()) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        starts = np.repeat(self.starts, self.lengths) + inner
        starts = starts[owned[np.repeat(first, self.lengths) + inner] < self.owner_of(starts)]
        edges = np.bincount(starts, minlength=len(self.data) + 1) - np.bincount(starts + MATCH, minlength=len(self.data) + 1)
        return np.cumsum(edges)[:-1] > 0


def _shared_anchors(sent: pa.Table, crowded: int) -> pa.Table:
    """Per anchor of each message: 0 if only one document has it, 2 if it has at least ``crowded`` different stretches, otherwise 1."""
    payloads = [x.as_py() for x in sent["payload"]]
    lists = [np.frombuffer(x, np.uint32, len(x) // 5) for x in payloads]
    every, amounts = np.concatenate(lists), np.concatenate([np.frombuffer(x, np.uint8, offset=len(x) // 5 * 4) for x in payloads])
    _, at, count = np.unique(every >> 1, return_inverse=True, return_counts=True)
    several = count > 1
    several[at[every % 2 == 1]] = True
    states = (several * np.where(np.bincount(at, amounts, len(count)) >= crowded, 2, 1)).astype(np.uint8)[at]
    parts = np.split(states, np.cumsum([len(x) for x in lists])[:-1])
    return messages([(b, k, 1, x.tobytes()) for b, k, x in zip(sent["batch"].to_pylist(), sent["bucket"].to_pylist(), parts)])


def owners_of_strings(rows: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The smallest document id for each string of MATCH bytes in different stretches (length, bytes)."""
    lengths = rows[:, 0].astype(np.int64)
    sizes = lengths + MATCH  # with a byte that no text has in between
    rows = np.concatenate([rows[:, 1:], np.zeros((len(rows), 1), np.uint8)], axis=1)
    rows[np.arange(len(rows)), sizes - 1] = 255
    data = rows[np.arange(LONGEST + 1) < sizes[:, None]]
    inner = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    starts = np.repeat(np.cumsum(sizes) - sizes, lengths) + inner
    number = np.full(len(data), -1, np.int32)
    number[starts] = np.arange(len(starts))
    order = suffix_array(data, MATCH, starts)
    new = shared_prefixes(data, order, MATCH)[order] < MATCH
    owners = np.repeat(least, lengths)[number[order]]
    smallest = np.minimum.reduceat(owners, np.flatnonzero(new)) if len(order) else owners
    out = np.empty(len(starts), np.int64)
    out[number[order]] = smallest[np.cumsum(new) - 1]
    return out


def _string_owners(sent: pa.Table) -> pa.Table:
    """Per message the smallest document id of every string, NOBODY where it takes nothing from the batch."""
    lists = [unpacked(x.as_py()) for x in sent["payload"]]
    rows, least, most = (np.concatenate(x) for x in zip(*lists))
    found, at = np.unique(rows.view(f"V{rows.shape[1]}").ravel(), return_inverse=True)
    found = found.view(np.uint8).reshape(-1, rows.shape[1])
    owner = np.full(len(found), NOBODY)
    np.minimum.at(owner, at, least)
    shards = np.searchsorted(found[:, 0], np.arange(SHARDS + 1))
    owners = np.concatenate([owners_of_strings(found[a:b, 1:], owner[a:b]) for a, b in zip(shards[:-1], shards[1:])])
    sizes = found[:, 1].astype(np.int64)
    first, out, done = np.cumsum(sizes) - sizes, [], 0
    for batch, bucket, (own, _, greatest) in zip(sent["batch"].to_pylist(), sent["bucket"].to_pylist(), lists):
        n, mine = own[:, 1].astype(np.int64), at[done:done + len(own)]
        done += len(own)
        strings = owners[np.repeat(first[mine] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        out.append((batch, bucket, 2, packed(np.where(strings < np.repeat(greatest, n), strings, NOBODY))))
    return messages(out)


def cut_repeats(docs: DataFrame, batch_bytes: int = BATCH_BYTES, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row of ``docs`` (doc_id, text).

    spans (start, length) are the maximal runs of UTF-8 bytes covered by strings of MATCH bytes that also
    start in a row with a smaller doc_id; kept is all other bytes, joined. A null text is empty. Rows with
    equal ids take nothing from each other, and a null id counts as the greatest. Other columns are ignored.
    """
    home = written(in_batches(docs, batch_bytes), "text-batches")
    size = home.agg(F.sum(F.element_at("ends", -1))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))

    def send_anchors(batches):
        for rows in batches:
            for i in range(len(rows)):
                yield from messages(Batch(rows.slice(i, 1).to_pylist()[0], buckets).anchor_messages()).to_batches()

    def send_stretches(texts: pa.Table, received: pa.Table) -> pa.Table:
        batch = Batch(texts.to_pylist()[0], buckets)
        batch.choose(answers(received, 1))
        return messages(batch.stretch_messages())

    def cut(texts: pa.Table, received: pa.Table) -> pa.Table:
        batch = Batch(texts.to_pylist()[0], buckets)
        batch.choose(answers(received, 1))
        repeated, out, low = batch.repeated(answers(received, 2)), [], 0
        for high in batch.ends.tolist():
            edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated[low:high], [False]]).astype(np.int8)))
            spans = [{"start": a, "length": b - a} for a, b in edges.reshape(-1, 2).tolist()]
            out.append((high - low, spans, batch.data[low:high][~repeated[low:high]].tobytes()))
            low = high
        types = [pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])), pa.binary()]
        return pa.table([pa.array(batch.doc_ids, pa.int64()), *(pa.array(c, t) for c, t in zip(zip(*out), types))],
                        names=["doc_id", "n_bytes", "spans", "kept"])

    at_home = home.groupBy("batch")
    first = written(home.mapInArrow(send_anchors, MESSAGE).groupBy("bucket").applyInArrow(
        lambda sent: _shared_anchors(sent, crowded), MESSAGE), "shared-anchors")
    sent = at_home.cogroup(first.groupBy("batch")).applyInArrow(send_stretches, MESSAGE)
    second = written(sent.groupBy("bucket").applyInArrow(_string_owners, MESSAGE), "string-owners")
    return at_home.cogroup(first.union(second).groupBy("batch")).applyInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats an earlier one, with a digest of what is left."""
    cut = cut_repeats(corpus_table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["length"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
