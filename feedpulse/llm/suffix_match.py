"""All occurrences of many pieces in a text, by a suffix array."""

from __future__ import annotations

import numpy as np

#: By the number of a key's bytes that are given: all bits of those that follow.
AFTER = np.array([(1 << 8 * (8 - n)) - 1 for n in range(9)], np.uint64)


def byte_rows(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pieces as rows of bytes, filled up with zeros to a power of two, and their lengths."""
    width = 8
    while width < max(map(len, pieces)):
        width *= 2
    rows = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
    return rows, np.array([len(p) for p in pieces])


def _heads(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the text."""
    padded, heads = np.concatenate([text, np.zeros(8, np.uint8)]), np.zeros(len(text), np.uint64)
    for i in range(8):
        heads = heads << np.uint64(8) | padded[i : i + len(text)]
    return heads


class SuffixIndex:
    """A text's positions in the order of what follows them.

    The order by eight bytes is refined to 16, 32, ... by doubling. ``ranks``
    gives for each position where the first one with an equal start stands.
    Zero bytes part the text: no piece reaches over one.
    """

    def __init__(self, text: np.ndarray, longest: int):
        self.size = len(text)
        self.levels = []
        keys, width = _heads(text), 8
        while True:
            order = np.argsort(keys)
            keys = keys[order]
            first = np.maximum.accumulate(np.where(np.diff(keys, prepend=~keys[:1]) != 0, np.arange(self.size), 0))
            ranks = np.zeros(self.size + width, np.int64)
            ranks[order] = first
            self.levels.append((width, order, keys))
            if width >= longest:
                break
            keys = ranks[: self.size] * (self.size + 1) + ranks[width:]
            width *= 2

    def ranges(self, chars: np.ndarray, lengths: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Binary search of all pieces, given as rows of bytes as wide as the level:
        each occurs at the positions from ``low`` to ``high`` in its order."""
        width, _, keys = self.levels[level]
        if level == 0:
            low = np.ascontiguousarray(chars).view(">u8").ravel().astype(np.uint64)
            return np.searchsorted(keys, low), np.searchsorted(keys, low | AFTER[lengths], "right")
        half, base = width // 2, self.size + 1
        start, stop = self.ranges(chars[:, :half], np.minimum(lengths, half), level - 1)
        rest, end = self.ranges(chars[:, half:], np.maximum(lengths - half, 0), level - 1)
        low = np.searchsorted(keys, start * base + np.where(lengths > half, rest, 0))
        high = np.searchsorted(keys, np.where(lengths > half, start * base + end, stop * base))
        return low, np.where(start < stop, high, low)

    def occurrences(self, chars: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, row of the piece) of every occurrence of every piece."""
        positions, found = [], []
        shorter = 0
        for level, (width, order, _) in enumerate(self.levels):
            mine = np.flatnonzero((lengths > shorter) & (lengths <= width))
            shorter = width
            if len(mine):
                low, high = self.ranges(chars[mine, :width], lengths[mine], level)
                counts = high - low
                offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                positions.append(order[offsets + np.repeat(low, counts)])
                found.append(np.repeat(mine, counts))
        return np.concatenate(positions), np.concatenate(found)
