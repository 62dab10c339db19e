"""Hashes of any stretches of a text's words, from one running sum."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd

BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and ``BASE ** -i`` modulo 2**64."""
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, object), categorize=False)


class PhraseHashes:
    """``hashed(first, end)`` gives the hashes of the words ``first`` to ``end``."""

    def __init__(self, words: np.ndarray):
        up, self.down = _powers(1 << len(words).bit_length())
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(words * up[: len(words)])])

    def hashed(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[first]) * self.down[first] + (end - first).astype(np.uint64)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return (mixed ^ mixed >> np.uint64(32)).view(np.int64)
