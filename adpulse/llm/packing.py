"""Best-fit packing of documents into fixed-length sequences, certified by lower bounds.

Each partition packs its pieces by best-fit decreasing and compares its sequence count
with a lower bound from dual feasible functions. Sequences with gaps that the bound doesn't
excuse, and each partition's emptiest sequence, give up their pieces; partitions exchange
those and pack again until the whole corpus meets its bound or nothing more is gained.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.tokens import in_calls, shared_tokenizer, task_encoder
from adpulse.llm.work import corpus_table, tokenizer_path, written

SEQUENCE_TOKENS = 4096
PIECES_PER_PARTITION = 50_000
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED = f"{_PIECE}, sequence_id long, offset long, settled boolean"


def sequence_bound(counts: np.ndarray) -> int:
    """No packing of ``counts[n]`` pieces of each length n into len(counts) - 1 tokens has fewer sequences.

    A dual feasible function maps lengths to new lengths such that whatever fitted together
    still does, so the new total divided by the capacity bounds the number of sequences.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    best = -(-int(counts @ lengths) // capacity)
    # Pieces over capacity - e fill a sequence alone if those under e are left out.
    tokens = np.cumsum(counts * lengths)
    pieces = np.cumsum(counts)
    small = np.arange(1, capacity // 2 + 1)
    alone = pieces[capacity] - pieces[capacity - small]
    shared = tokens[capacity - small] - tokens[small - 1]
    best = max(best, int(np.max(alone + -(-shared // capacity))))
    # Lengths rounded down to multiples of capacity / k; exact multiples keep their length.
    for k in range(1, 21):
        scaled = (k + 1) * lengths
        rounded = np.where(scaled % capacity == 0, k * lengths, scaled // capacity * capacity)
        best = max(best, -(-int(counts @ rounded) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the free tokens of each sequence, by best-fit decreasing."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by free tokens
    rooms = 0  # bit r is set if some sequence has r tokens free
    free: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = chosen, capacity - room
        free[chosen] = left = room - length
        if not with_room[left]:
            rooms |= 1 << left
        with_room[left].append(chosen)
    return sequence, offset, np.array(free, np.int64)


def _pack_partition(capacity: int, round_: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if not table:
            return
        lengths = table["length"].to_numpy()
        sequence, offset, free = best_fit(lengths, capacity)
        certified = len(free) == sequence_bound(np.bincount(lengths, minlength=capacity + 1))
        settled = np.full(len(free), True) if certified else free == 0
        settled[np.argmax(free)] &= not free.any()
        first_id = (round_ << 54) + (TaskContext.get().partitionId() << 24)
        table = table.append_column("sequence_id", pa.array(first_id + sequence)).append_column("offset", pa.array(offset))
        yield from table.append_column("settled", pa.array(settled[sequence])).to_batches(10_000)

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """``pieces`` (doc_id, piece, start, length, ids_crc32; 1 to ``capacity`` tokens) with sequence_id and offset.

    Every row is placed once, also repeated ones; a sequence has no gap before its last piece.
    A partition holds ``per_partition`` pieces whatever the corpus size. No pieces: no rows.
    """
    lengths = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths:
        counts[length] = n
    bound, done, used, before = sequence_bound(counts), [], 0, None
    waiting, n = pieces, int(counts.sum())
    for round_ in range(1 << 8):
        partitions = max(1, -(-n // per_partition))
        placed = written(waiting.repartition(partitions).mapInArrow(_pack_partition(capacity, round_), _PLACED), "packing")
        first = F.col("offset") == 0  # one piece of each sequence
        settled, open_, n = placed.agg(F.count_if(first & F.col("settled")), F.count_if(first & ~F.col("settled")),
                                       F.count_if(~F.col("settled"))).first()
        sequences = used + settled + open_
        if not n or partitions == 1 or sequences <= bound or before is not None and sequences >= before:
            return _union([*done, placed]).drop("settled")
        done.append(placed.where("settled"))
        waiting, used, before = placed.where("not settled").select(*pieces.columns), used + settled, sequences
    return _union([*done, placed]).drop("settled")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of each document's ids, ended by ``end_id``: only documents over ``capacity`` ids are cut.

    Returns doc_id, piece (from 0), start (the document's ids before it), length, and the CRC-32
    of its ids as little-endian 32-bit integers. A null or empty text is the end id alone.
    """
    tokenizer = shared_tokenizer(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4")

    def cut(batches):
        encoder = task_encoder(tokenizer)
        for batch in batches:
            rows, doc_ids = [], iter(batch["doc_id"].to_pylist())
            for run in in_calls(x.as_py() for x in batch["text"]):
                for ids in encoder.encode(run):
                    ids, doc_id = np.concatenate([ids, end]), next(doc_ids)
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start:start + capacity]
                        rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, [pa.int64(), pa.int32(), *[pa.int64()] * 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` and place every piece in a sequence of at most ``capacity`` tokens."""
    return pack_pieces(written(token_pieces(docs, tokenizer_file, end_id, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus packed into training sequences of 4,096 tokens."""
    return pack_documents(corpus_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1)
