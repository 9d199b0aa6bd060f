"""Document fingerprints from content-defined chunks.

A rolling gear hash chooses chunk boundaries from the text itself, so an insertion moves
only the boundaries near it. A fingerprint is the set of a text's chunk digests, each with
its chunk's length; the share of a text's length whose chunks another text also has
measures how much of it the other contains.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shortest, usual and longest chunk in bytes, and the zero bits that a boundary needs before and after
# the usual length, which keeps most chunks near it. A text's first bytes are cut finer, so that short
# texts have several chunks too.
CHUNKS = (16, 32, 128, 6, 4)
FIRST_CHUNKS, FIRST_BYTES = (4, 8, 32, 4, 2), 256
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)
ROWS_AT_ONCE = 500
_DIGITS = 10  # hexadecimal digits per chunk: eight of digest, two of length


def gear_hashes(data: bytes) -> np.ndarray:
    """h = 2 h + gear[byte] after each byte, for all bytes at once by doubling the window."""
    hashes = GEAR[np.frombuffer(data, np.uint8)]
    for width in (1, 2, 4, 8, 16):
        hashes = np.concatenate([hashes[:width], hashes[width:] + (hashes[:-width] << np.uint32(width))])
    return hashes


def _ends(hashes: np.ndarray, start: int, stop: int, lengths: tuple[int, int, int, int, int]) -> list[int]:
    """The ends of the chunks from ``start`` on, up to the first that reaches ``stop``."""
    shortest, usual, longest, strict_bits, loose_bits = lengths
    loose = np.flatnonzero(hashes < 1 << (32 - loose_bits)) + 1
    strict = [*loose[hashes[loose - 1] < 1 << (32 - strict_bits)].tolist(), len(hashes)]
    loose, ends = [*loose.tolist(), len(hashes)], []
    while start < stop:
        end = strict[bisect_left(strict, min(start + shortest, len(hashes)))]
        if end > start + usual:
            end = min(start + longest, loose[bisect_left(loose, min(start + usual, len(hashes)))])
        ends.append(end)
        start = end
    return ends


def chunk_ends(data: bytes) -> list[int]:
    hashes = gear_hashes(data)
    first = _ends(hashes[:FIRST_BYTES + FIRST_CHUNKS[2]], 0, min(FIRST_BYTES, len(data)), FIRST_CHUNKS)
    return first + _ends(hashes, first[-1], len(data), CHUNKS)


@lru_cache(maxsize=8)
def fingerprint(text: str) -> str:
    """Ten hexadecimal digits per distinct chunk, in ascending order; empty for an empty text."""
    data = text.encode("utf-8", "surrogatepass")
    ends = chunk_ends(data) if data else []
    digest = xxhash.xxh32_intdigest
    chunks = np.unique(np.array([digest(data[a:b]) << 8 | b - a for a, b in zip([0, *ends], ends)], ">u8"))
    return chunks.view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()


def contained(one: str, other: str) -> float:
    """The share, by length, of the chunks of fingerprint ``one`` that ``other`` has too (1 for two equal ones)."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = ({x[i:i + _DIGITS] for i in range(0, len(x), _DIGITS)} for x in (one, other))
    length = lambda chunks: sum(int(c[-2:], 16) for c in chunks)
    return length(a & b) / length(a)


def fingerprint_versions(rows: DataFrame, text: str, versions: dict[str, str]) -> DataFrame:
    """Fingerprints of the column ``text`` and how much of it other texts of the same row contain.

    ``versions`` maps a name to a text column. Adds the columns fingerprint, fingerprint_<name>
    and near_<name>, and leaves the text columns out. Null texts count as empty; an empty text
    is contained (1) in an empty one only. Equal texts have equal fingerprints.
    """
    texts = [text, *versions.values()]
    kept = [f for f in rows.schema.fields if f.name not in texts]
    names = ["fingerprint", *(f"{kind}_{v}" for v in versions for kind in ("fingerprint", "near"))]

    def digest(batches):
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, len(b), ROWS_AT_ONCE)):
            out = []
            for values in zip(*(batch[c] for c in texts)):
                own, *others = (fingerprint(v.as_py() or "") for v in values)
                out.append([own, *(x for other in others for x in (other, contained(own, other)))])
            columns = [pa.array(c, pa.float64() if n.startswith("near_") else pa.string())
                       for n, c in zip(names, zip(*out) if out else [[]] * len(names))]
            yield pa.RecordBatch.from_arrays([batch[f.name] for f in kept] + columns, [f.name for f in kept] + names)

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                       + [f"`{n}` {'double' if n.startswith('near_') else 'string'}" for n in names])
    return rows.select(*[F.col(f"`{c}`") for c in rows.columns]).mapInArrow(digest, schema)
