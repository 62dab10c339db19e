"""Verdicts on URLs from host and path rules, by one bit-parallel automaton.

All rules are glob patterns over the canonical URL ``.host?path`` and run at once
in one Shift-And automaton: every pattern owns a run of bits in a row of 64-bit
words, and one shift, two masks and a carry move all of them by one character.
``?`` stands in neither part, so it parts host and path without ambiguity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.batches import slices, type_of, utf8

PART = ord("?")


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for URLs on ``host`` or its subdomains whose path starts with
    ``path``. Both may hold ``*`` for any run of characters of that part."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


class UrlAutomaton:
    """The packed rules. Bit ``s`` of a pattern says that its first ``s``
    characters have been matched; ``moves[c]`` are the bits that character ``c``
    leads to, ``stays[c]`` those that a ``*`` lets wait over it."""

    def __init__(self, rules: list[UrlRule]):
        self.rules = rules
        patterns = [b"*." + r.host.lower().encode() + bytes([PART]) + r.path.encode() for r in rules]
        sizes = [len(p.replace(b"*", b"")) + 1 for p in patterns]
        self.words = max(1, -(-sum(sizes) // 64))
        self.moves = np.zeros((256, self.words), np.uint64)
        self.stays = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        self.ends = []
        first = 0
        for pattern, size in zip(patterns, sizes):
            state, in_host = first, True
            self._set(self.start, state)
            for char in pattern:
                if char == ord("*"):
                    over = [c for c in range(256) if not in_host or c != PART]
                    for c in over:
                        self._set(self.stays[c], state)
                else:
                    in_host = in_host and char != PART
                    state += 1
                    self._set(self.moves[char], state)
            for c in range(256):
                self._set(self.stays[c], state)
            self.ends.append(state)
            first += size

    @staticmethod
    def _set(words: np.ndarray, bit: int) -> None:
        words[bit // 64] |= np.uint64(1 << bit % 64)

    def best(self, hosts: list[bytes], paths: list[bytes]) -> np.ndarray:
        """Per URL the index of the longest rule that fits, or -1. Equally long
        rules: the first one."""
        texts = [b"." + h + bytes([PART]) + p for h, p in zip(hosts, paths)]
        sizes = np.array([len(t) for t in texts], np.int64)
        starts = np.cumsum(sizes) - sizes
        chars = np.frombuffer(b"".join(texts), np.uint8)
        order = np.argsort(-sizes, kind="stable")
        state = np.tile(self.start, (len(texts), 1))
        live = np.flatnonzero(sizes[order])
        settled = np.zeros(self.words, np.uint64)
        for end in self.ends:
            self._set(settled, end)
        at = 0
        while len(live):
            rows = order[live]
            char = chars[starts[rows] + at]
            old = state[rows]
            shifted = old << np.uint64(1)
            shifted[:, 1:] |= old[:, :-1] >> np.uint64(63)
            new = (shifted & self.moves[char]) | (old & self.stays[char])
            state[rows] = new
            at += 1
            live = live[(sizes[rows] > at) & (new & ~settled).any(axis=1)]
        found = np.full(len(texts), -1)
        for i in sorted(range(len(self.rules)), key=lambda i: (len(self.rules[i].text), -i)):
            end = self.ends[i]
            found[(state[:, end // 64] >> np.uint64(end % 64) & np.uint64(1)) == 1] = i
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty for null and
    for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, pattern, 2)


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, the text of the
    longest ``rule`` that fits (null if none does) and the ``verdict``.

    Null and unreadable URLs have an empty host and path and get the default
    verdict. Repeated rows each give a row; other columns are not read.
    """
    automaton = UrlAutomaton(rules)
    names = [r.text for r in rules] + [None]
    verdicts = [r.verdict for r in rules] + [default]

    def work(batches):
        for batch in slices(batches):
            found = automaton.best(utf8(batch.column(1)), utf8(batch.column(2)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([names[i] for i in found], pa.string()),
                 pa.array([verdicts[i] for i in found], pa.string())], ["id", "host", "path", "rule", "verdict"])

    host, path = host_and_path(F.col(url_col))
    slim = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    judged = slim.mapInArrow(work, f"id {type_of(slim, 'id')}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_col)


def drop_blocked(pages: DataFrame, rules: list[UrlRule], default: str = "allow", id_col: str = "page_id",
                 url_col: str = "url") -> DataFrame:
    """The rows of ``pages`` whose id has no blocked URL."""
    blocked = judge_urls(pages, rules, default, id_col, url_col).where("verdict = 'block'")
    return pages.join(blocked.select(id_col).distinct(), id_col, "left_anti").select(*(F.col(f"`{c}`") for c in pages.columns))
