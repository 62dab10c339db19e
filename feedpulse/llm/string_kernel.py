"""The gap-weighted subsequence kernel on words, and an SVM on Nyström features of it."""

from __future__ import annotations

import numpy as np

DECAY = np.float32(0.6)
#: Of the Gaussian kernel: similarity that a word may lack before it counts as another one.
WIDTH = 0.25
CHUNK = 256


def _codes(words: list[str]) -> np.ndarray:
    """Words between marks for their start and end, as rows of code points, filled up with zeros."""
    words = [f"^{word}$" for word in words]
    width = max(map(len, words))
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def _fading(size: int) -> np.ndarray:
    """Row j sums what ended before character j + 1, faded by the distance."""
    return np.tril(DECAY ** np.subtract.outer(np.arange(size), np.arange(size)), -1).astype(np.float32)


def _sums(same, started, shape: tuple, size: int) -> np.ndarray:
    """Sum over common subsequences of three characters, each weighted by ``DECAY``
    to the power of the stretches it spans in both words (Lodhi et al., 2002).
    ``same`` yields, per character of the left words, where the right words have
    it too; ``started`` the same faded on to all later places."""
    fading, flat = _fading(size), (size, int(np.prod(shape)))
    one, two = np.zeros(flat, np.float32), np.zeros(flat, np.float32)
    total = np.zeros(flat[1], np.float32)
    for here, from_here in zip(same, started):
        here = here.reshape(flat)
        total += np.einsum("jk,jk->k", here, two)
        two *= DECAY
        two += fading @ (here * one)
        one *= DECAY
        one += from_here.reshape(flat)
    return total.reshape(shape)


def _own(codes: np.ndarray) -> np.ndarray:
    """Each word's root similarity to itself, by which the kernel is normalised."""
    same = [((codes[:, i] == codes.T) & (codes[:, i] > 0)) * DECAY**2 for i in range(codes.shape[1])]
    fading = _fading(codes.shape[1])
    return np.sqrt(np.maximum(_sums(same, (fading @ s for s in same), (len(codes),), codes.shape[1]), 1e-12))


def kernel(words: list[str], marks: list[str]) -> np.ndarray:
    """(words, marks) similarities from 0 to 1. Words of a length are computed together."""
    out = np.zeros((len(words), len(marks)), np.float32)
    right = _codes(marks)
    letters = np.unique(right[right > 0])
    # Per letter, and for all other characters at the end: where each mark has it.
    places = np.zeros((right.shape[1], len(letters) + 1, len(marks)), np.float32)
    places[:, :-1] = (right.T[:, None, :] == letters[None, :, None]) * DECAY**2
    faded = np.tensordot(_fading(right.shape[1]), places, 1)
    own = _own(right)
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    for start in range(0, len(order), CHUNK):
        part = order[start : start + CHUNK]
        left = _codes([words[i] for i in part])
        at = np.minimum(np.searchsorted(letters, left), len(letters) - 1)
        at = np.where(letters[at] == left, at, len(letters)).T
        sums = _sums((places.take(a, 1) for a in at), (faded.take(a, 1) for a in at), (len(part), len(marks)),
                     right.shape[1])
        out[part] = sums / _own(left)[:, None] / own[None, :]
    return out


class KernelSvm:
    """A linear SVM (squared hinge loss) on the features that a few landmark words
    span in the space of a Gaussian kernel over the subsequence kernel. Training
    and scoring cost one row of similarities to the landmarks per word."""

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        values, vectors = np.linalg.eigh(self._similar(landmarks))
        self._map = vectors / np.sqrt(np.maximum(values, 1e-3))
        self._weights = np.zeros(len(landmarks) + 1)

    def _similar(self, words: list[str]) -> np.ndarray:
        return np.exp((kernel(words, self.landmarks).astype(np.float64) - 1) / WIDTH)

    def _features(self, words: list[str]) -> np.ndarray:
        return np.hstack([self._similar(words) @ self._map, np.ones((len(words), 1))])

    def fit(self, words: list[str], labels: np.ndarray, weights: np.ndarray, slack: float = 10.0) -> None:
        """``labels`` are 1 and -1. Newton steps on the primal problem."""
        x, w = self._features(words), self._weights
        ridge = np.eye(x.shape[1])
        ridge[-1, -1] = 1e-6
        for _ in range(30):
            active = labels * (x @ w) < 1
            scaled = x[active] * (slack * weights[active])[:, None]
            new = np.linalg.solve(ridge + scaled.T @ x[active], scaled.T @ labels[active])
            if np.allclose(new, w, atol=1e-6):
                break
            w = new
        self._weights = w

    def decide(self, words: list[str]) -> np.ndarray:
        """Above zero for words like those labelled 1."""
        return self._features(words) @ self._weights if words else np.zeros(0)


def spread(words: list[str], count: int, apart: float = 0.7) -> list[str]:
    """Up to ``count`` of the words, from the first, none too similar to one before it."""
    words = words[: 20 * count]
    among, chosen = kernel(words, words), []
    for i in range(len(words)):
        if len(chosen) < count and (not chosen or among[i, chosen].max() < apart):
            chosen.append(i)
    return [words[i] for i in chosen]
