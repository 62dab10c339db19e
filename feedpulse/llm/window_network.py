"""A small network that predicts a token from its neighbours on both sides."""

from __future__ import annotations

import numpy as np

SIDE = 2
HIDDEN = 16
#: The vocabulary is split into this many groups of as many tokens each.
GROUPS = 32
BATCH = 8_192
RATE = np.float32(0.08)


def _softmax(scores: np.ndarray) -> np.ndarray:
    """By row, in place. Scores stay far below the 80 at which exp would overflow."""
    np.exp(np.minimum(scores, 80, out=scores), out=scores)
    scores /= (scores @ np.ones(scores.shape[1], np.float32))[:, None]
    return scores


class WindowNetwork:
    """Log-probabilities of the middle token of a window.

    Each neighbour adds a vector for its token and place; the sum passes through
    tanh. A softmax picks the token's group, a second one the token within it, so
    a prediction costs two small softmaxes instead of one over all tokens. Token
    ``SIZE`` stands for places outside the document.
    """

    SIZE = GROUPS * GROUPS
    SHAPES = ((2 * SIDE, SIZE + 1, HIDDEN), (HIDDEN, GROUPS), (GROUPS,), (GROUPS, HIDDEN, GROUPS), (GROUPS, GROUPS))

    def __init__(self, values: np.ndarray | None = None, seed: int = 3):
        if values is None:
            values = np.random.default_rng(seed).normal(0, 0.1, sum(map(np.prod, self.SHAPES))).astype(np.float32)
        self.values, self.parts = values, self._parts(values)

    def _parts(self, values: np.ndarray) -> list[np.ndarray]:
        cuts = np.cumsum([np.prod(s) for s in self.SHAPES])[:-1]
        return [part.reshape(shape) for part, shape in zip(np.split(values, cuts), self.SHAPES)]

    def windows(self, documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens in order, and for each its ``2 * SIDE`` neighbours."""
        edge = np.full(SIDE, self.SIZE, np.int16)
        line = np.concatenate([edge, *(part for d in documents for part in (d, edge))])
        at = np.flatnonzero(line != self.SIZE)
        return line[at], np.stack([line[at + s] for s in range(-SIDE, SIDE + 1) if s])

    def _predict(self, tokens: np.ndarray, near: np.ndarray):
        """The windows in the order of their tokens' groups: order, hidden layer,
        probabilities of the groups, and per group its rows and probabilities within."""
        vectors, top, top_bias, within, within_bias = self.parts
        order = np.argsort(tokens // GROUPS, kind="stable")
        hidden = np.tanh(sum(vectors[place][ids[order]] for place, ids in enumerate(near)))
        bounds = np.searchsorted(tokens[order] // GROUPS, np.arange(GROUPS + 1))
        members = [(g, slice(a, b), _softmax(hidden[a:b] @ within[g] + within_bias[g]))
                   for g, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
        return order, hidden, _softmax(hidden @ top + top_bias), members

    def log_probabilities(self, tokens: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Of each token, given its neighbours."""
        out = np.empty(len(tokens), np.float32)
        for start in range(0, len(tokens), BATCH):
            wanted = tokens[start : start + BATCH]
            order, _, groups, members = self._predict(wanted, near[:, start : start + BATCH])
            wanted, found = wanted[order], np.empty(len(wanted), np.float32)
            for group, rows, inner in members:
                found[rows] = groups[rows, group] * inner[np.arange(len(inner)), wanted[rows] % GROUPS]
            out[start + order] = np.log(np.maximum(found, 1e-30))
        return out

    def train(self, tokens: np.ndarray, near: np.ndarray, squares: np.ndarray) -> None:
        """One pass of AdaGrad over the windows; ``squares`` keeps its state."""
        for start in range(0, len(tokens), BATCH):
            wanted, ids = tokens[start : start + BATCH], near[:, start : start + BATCH]
            order, hidden, groups, members = self._predict(wanted, ids)
            wanted, share = wanted[order], np.float32(1 / len(wanted))
            slope = np.zeros_like(self.values)
            vectors, top, top_bias, within, within_bias = self._parts(slope)
            groups[np.arange(len(wanted)), wanted // GROUPS] -= 1
            top[:], top_bias[:] = hidden.T @ groups * share, groups.sum(axis=0) * share
            back = groups @ self.parts[1].T
            for group, rows, inner in members:
                inner[np.arange(len(inner)), wanted[rows] % GROUPS] -= 1
                within[group], within_bias[group] = hidden[rows].T @ inner * share, inner.sum(axis=0) * share
                back[rows] += inner @ self.parts[3][group].T
            back *= (1 - hidden**2) * share
            for place, own in enumerate(ids):
                own = own[order]
                by_token = np.argsort(own, kind="stable")
                heads = np.flatnonzero(np.diff(own[by_token], prepend=-1))
                vectors[place][own[by_token][heads]] = np.add.reduceat(back[by_token], heads)
            squares += slope**2
            self.values -= RATE * slope / np.sqrt(squares + np.float32(1e-10))
