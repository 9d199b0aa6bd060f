"""Suffix arrays of one task's bytes by prefix doubling.

Suffixes are ranked by their first seven bytes, which fit one integer. The ranks of
neighbouring pieces, as many as fit an integer again, then rank longer prefixes, until all
suffixes differ or enough bytes count.
"""

from __future__ import annotations

import numpy as np

_PIECE = 7  # the eighth byte of a word holds how many of them the text has


def _words(data: np.ndarray, order: str) -> np.ndarray:
    """The eight bytes from each position on as one integer; after the end come zeros."""
    return np.ndarray(len(data), f"{order}u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)).astype(np.uint64)


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of each key, from 1 on; equal ones share it."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.uint64)
    ranks[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
    return ranks


def suffix_array(data: np.ndarray, depth: int | None = None, starts: np.ndarray | None = None) -> np.ndarray:
    """Start positions of the suffixes of ``data`` (uint8) in ascending order.

    With ``depth`` only that many leading bytes need count; suffixes that share them may come in any order.
    With ``starts`` only the suffixes at these positions are returned.
    """
    n = len(data)
    starts = np.arange(n) if starts is None else starts
    keys, span = _words(data, ">") & ~np.uint64(255) | np.uint64(_PIECE), _PIECE
    keys[-_PIECE:] -= np.arange(_PIECE, dtype=np.uint64)[-n:] if n else keys
    while span < min(n, depth or n):
        ranks = _ranks(keys)
        most = int(ranks.max())
        if most == n:
            break
        bits = most.bit_length()
        keys, pieces = ranks.copy(), 64 // bits
        for i in range(1, pieces):
            keys <<= np.uint64(bits)
            keys[:max(n - i * span, 0)] |= ranks[i * span:]
        span *= pieces
    return starts[np.argsort(keys[starts])]


def shared_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Per position of the text, the bytes shared with the suffix before it in ``order``, at most ``most``.

    Positions that ``order`` leaves out, and its first one, share none. ``data`` reaches ``most`` bytes beyond each start.
    """
    words = _words(np.append(data, np.zeros(8, np.uint8)), "<")
    shared = np.zeros(len(data), np.int32)
    at, other = order[1:], order[:-1]
    for i in range(0, most, 8):
        differs = words[at + i] ^ words[other + i]
        equal = np.bitwise_count((differs & (~differs + np.uint64(1))) - np.uint64(1)) // 8  # bytes before the first that differs
        shared[at] += equal
        at, other = at[equal == 8], other[equal == 8]
    return np.minimum(shared, most)
