"""A hierarchical navigable small-world graph over unit vectors, in flat arrays."""

from __future__ import annotations

import heapq

import numpy as np

LINKS = 16
BUILD_WIDTH = 64


class Graph:
    """``links[0]`` holds the neighbours of every vector, ``links[l]`` those of the
    vectors that reach level ``l``; free places hold -1. Vectors are added in
    the given order; their levels come from a fixed seed."""

    def __init__(self, vectors: np.ndarray, seed: int = 11):
        self.vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        count = len(vectors)
        chance = np.random.default_rng(seed).random(count)
        self.levels = np.floor(-np.log1p(-chance) / np.log(LINKS)).astype(np.int64)
        self.links = [np.full((count, 2 * LINKS if level == 0 else LINKS), -1, np.int32)
                      for level in range(int(self.levels.max(initial=0)) + 1)]
        self._near = [np.full(links.shape, np.inf, np.float32) for links in self.links]
        self._seen, self._turn = np.zeros(count, np.int64), 0
        self.entry = 0
        for node in range(1, count):
            self._insert(node)

    def _search(self, query: np.ndarray, entries: list[tuple[float, int]], width: int, level: int):
        """Up to ``width`` (similarity, node) pairs near the query, best first."""
        self._turn += 1
        links, seen, turn = self.links[level], self._seen, self._turn
        seen[[node for _, node in entries]] = turn
        ahead = [(-s, node) for s, node in entries]
        found = list(entries)
        heapq.heapify(ahead)
        heapq.heapify(found)
        while ahead:
            far, node = heapq.heappop(ahead)
            if len(found) >= width and -far < found[0][0]:
                break
            near = links[node]
            near = near[near >= 0]
            near = near[seen[near] != turn]
            seen[near] = turn
            for similarity, other in zip((self.vectors[near] @ query).tolist(), near.tolist()):
                if len(found) < width:
                    heapq.heappush(found, (similarity, other))
                elif similarity > found[0][0]:
                    heapq.heapreplace(found, (similarity, other))
                else:
                    continue
                heapq.heappush(ahead, (-similarity, other))
        return sorted(found, reverse=True)

    def _chosen(self, found: list[tuple[float, int]]) -> list[tuple[float, int]]:
        """Neighbours that lead in different directions: one is passed over if it
        is nearer to a chosen one than to the new vector. The nearest of those
        passed over fill up the free places."""
        nodes = [node for _, node in found]
        among = self.vectors[nodes] @ self.vectors[nodes].T
        nearest = np.full(len(nodes), -np.inf, np.float32)
        kept, passed = [], []
        for i, (similarity, _) in enumerate(found):
            if len(kept) == LINKS:
                break
            if nearest[i] > similarity:
                passed.append(i)
            else:
                kept.append(i)
                np.maximum(nearest, among[i], out=nearest)
        return [found[i] for i in kept + passed[: LINKS - len(kept)]]

    def _insert(self, node: int) -> None:
        query, top = self.vectors[node], int(self.levels[self.entry])
        at = [(float(self.vectors[self.entry] @ query), self.entry)]
        for level in range(top, int(self.levels[node]), -1):
            at = self._search(query, at, 1, level)
        for level in range(min(top, int(self.levels[node])), -1, -1):
            at = self._search(query, at, BUILD_WIDTH, level)
            links, near = self.links[level], self._near[level]
            for place, (similarity, other) in enumerate(self._chosen(at)):
                links[node, place], near[node, place] = other, similarity
                free = links[other] < 0
                spot = int(free.argmax()) if free[-1] else int(near[other].argmin())
                if free[-1] or near[other, spot] < similarity:
                    links[other, spot], near[other, spot] = node, similarity
        if self.levels[node] > top:
            self.entry = node

    def nearest(self, query: np.ndarray, count: int, width: int) -> list[int]:
        """The ``count`` nodes nearest to a unit vector that a search of the given width finds."""
        query = query.astype(np.float32)
        at = [(float(self.vectors[self.entry] @ query), self.entry)]
        for level in range(int(self.levels[self.entry]), 0, -1):
            at = self._search(query, at, 1, level)
        return [node for _, node in self._search(query, at, max(width, count), 0)[:count]]

    def arrays(self) -> dict[str, bytes | int]:
        """The graph as flat byte arrays, for a table."""
        return {"entry": self.entry, "levels": self.levels.tobytes(),
                "links": b"".join(links.tobytes() for links in self.links)}

    @classmethod
    def load(cls, vectors: np.ndarray, entry: int, levels: bytes, links: bytes) -> Graph:
        graph = cls.__new__(cls)
        graph.vectors, graph.entry = np.ascontiguousarray(vectors, dtype=np.float32), entry
        graph.levels = np.frombuffer(levels, np.int64)
        flat, count = np.frombuffer(links, np.int32), len(graph.levels)
        base, upper = flat[: count * 2 * LINKS], flat[count * 2 * LINKS :]
        graph.links = [base.reshape(count, 2 * LINKS), *upper.reshape(-1, count, LINKS)]
        graph._seen, graph._turn = np.zeros(count, np.int64), 0
        return graph
