"""Golomb-Rice coding of sorted sets of integers.

The gaps between neighbours are split at a power of two near their mean: the
high parts are written in unary, the low parts with a fixed number of bits. Both
streams are kept apart, so that each can be decoded as a whole.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Code of distinct non-negative integers in ascending order."""
    if not len(values):
        return b""
    gaps = np.diff(values.astype(np.int64), prepend=-1) - 1
    low = max(0, int(gaps.mean() * 0.69).bit_length() - 1)
    high = gaps >> low
    unary = np.ones(int(high.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(high + 1) - 1] = 0
    rest = (gaps[:, None] >> np.arange(low) & 1).astype(np.uint8)
    return bytes([low]) + np.packbits(unary).tobytes() + np.packbits(rest.ravel()).tobytes()


def decode(code: bytes, count: int) -> np.ndarray:
    """The ``count`` integers that ``encode`` has been given."""
    if not count:
        return np.zeros(0, np.int64)
    low, bits = code[0], np.unpackbits(np.frombuffer(code, np.uint8, offset=1))
    stops = np.flatnonzero(bits == 0)[:count]
    high = np.diff(stops, prepend=-1) - 1
    start = -(-(int(stops[-1]) + 1) // 8) * 8
    rest = bits[start : start + count * low].reshape(count, low).astype(np.int64) << np.arange(low)
    return np.cumsum((high << low) + rest.sum(axis=1) + 1) - 1
