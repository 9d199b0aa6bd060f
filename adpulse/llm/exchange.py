"""Letters between batches of documents and buckets of keys.

A batch sends each bucket one compressed payload and gets one back, so that many small
values cross the network in few rows.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
import zstandard

MESSAGE = "batch long, bucket int, round int, payload binary"


def packed(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(pickle.dumps(arrays, 5), 3)


def unpacked(payload: bytes) -> tuple[np.ndarray, ...]:
    return pickle.loads(zstandard.decompress(payload))


def messages(rows: list[tuple]) -> pa.Table:
    """Rows of batch, bucket, round and payload as a table."""
    types = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)], names=["batch", "bucket", "round", "payload"])


def answers(received: pa.Table, number: int) -> dict[int, bytes]:
    """The payloads of round ``number`` by bucket."""
    rows = zip(received["round"].to_pylist(), received["bucket"].to_pylist(), received["payload"])
    return {bucket: payload.as_py() for n, bucket, payload in rows if n == number}
