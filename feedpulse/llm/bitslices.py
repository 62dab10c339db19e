"""Distances between many 64-bit fingerprints at once, on bit planes.

Fingerprints are stored vertically: word ``w`` of plane ``b`` holds bit ``b`` of
64 fingerprints. XOR-ing a plane with one bit of a query gives 64 difference
bits; these are summed in bit-sliced counters, three planes at a time through
a carry-save adder. A word whose 64 counters have all passed the radius is
abandoned and its remaining planes are never read.
"""

from __future__ import annotations

import numpy as np

ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
TILE_WORDS = 32_768
DENSE_PLANES = 24


def bit_planes(marks: np.ndarray) -> np.ndarray:
    """(64, words) planes of the fingerprints; lanes past the end are zero."""
    lanes = np.zeros((64, -(-len(marks) // 64) * 64), dtype=np.uint8)
    octets = marks.astype("<u8").view(np.uint8).reshape(-1, 8)
    lanes[:, : len(marks)] = np.unpackbits(octets, axis=1, bitorder="little").T
    return np.packbits(lanes, axis=1, bitorder="little").view("<u8")


class _Counters:
    """Bit-sliced counters that start so high that they overflow exactly when
    more than ``radius`` has been added."""

    def __init__(self, shape, radius: int):
        width = max(1, int(radius).bit_length())
        start = (1 << width) - 1 - radius
        self.digits = [np.full(shape, ALL if start >> k & 1 else 0, dtype=np.uint64) for k in range(width)]
        self.over = np.zeros(shape, dtype=np.uint64)

    def add(self, bits: np.ndarray, place: int) -> None:
        for digit in self.digits[place:]:
            carry = digit & bits
            digit ^= bits
            bits = carry
        self.over |= bits

    def add_planes(self, planes: list[np.ndarray]) -> None:
        for i in range(0, len(planes) - 2, 3):
            a, b, c = planes[i : i + 3]
            half = a ^ b
            self.add(half ^ c, 0)
            self.add((a & b) | (half & c), 1)
        for plane in planes[len(planes) - len(planes) % 3 :]:
            self.add(plane, 0)

    def keep(self, chosen: np.ndarray) -> None:
        self.digits = [d[chosen] for d in self.digits]
        self.over = self.over[chosen]


def _hits(planes, flips, first_word: int, radius: int):
    """(query, word, lanes) triples of the words that hold a fingerprint within the radius."""
    words = planes.shape[1] - first_word
    near = _Counters((flips.shape[1], words), radius)
    near.add_planes([planes[b, first_word:][None, :] ^ flips[b][:, None] for b in range(DENSE_PLANES)])
    query, word = np.nonzero(near.over != ALL)
    near.keep((query, word))
    for start in range(DENSE_PLANES, 64, 10):
        near.add_planes([planes[b, first_word + word] ^ flips[b, query] for b in range(start, min(start + 10, 64))])
        alive = np.flatnonzero(near.over != ALL)
        query, word = query[alive], word[alive]
        near.keep(alive)
    return query, word + first_word, ~near.over


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after joining the groups of every pair (a, b); roots are smallest members."""
    while len(a):
        left, right = root[a], root[b]
        apart = left != right
        if not apart.any():
            break
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while True:
            above = root[root]
            if np.array_equal(above, root):
                break
            root = above
    return root


def near_groups(marks: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct fingerprints, the index of the first one that
    is reachable from it by steps of at most ``radius`` bits."""
    root = np.arange(len(marks))
    planes = bit_planes(marks)
    tile = max(1, TILE_WORDS // planes.shape[1])
    for start in range(0, len(marks), tile):
        queries = marks[start : start + tile]
        octets = queries.astype("<u8").view(np.uint8).reshape(-1, 8)
        flips = np.where(np.unpackbits(octets, axis=1, bitorder="little").T == 1, ALL, np.uint64(0))
        query, word, lanes = _hits(planes, flips, start // 64, radius)
        for part in range(0, len(query), 16_384):
            held = lanes[part : part + 16_384].astype("<u8").view(np.uint8).reshape(-1, 8)
            row, lane = np.nonzero(np.unpackbits(held, axis=1, bitorder="little"))
            a, b = query[part + row] + start, word[part + row] * 64 + lane
            real = (b > a) & (b < len(marks))
            root = join_roots(root, a[real], b[real])
    return root
