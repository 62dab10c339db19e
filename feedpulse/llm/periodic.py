"""Periodic runs of words, such as a sentence that a generator or a broken page repeats.

A run holds at least four periods, so each of its words occurs at least four times in
it. Words that are rarer in a text can't be part of a run and split the text; in the
segments between them more words are too rare, and so on until no segment changes.
Ordinary prose vanishes on the way. Only the surviving segments are compared with
themselves at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.batches import slices, type_of, utf8
from feedpulse.llm.phrase_hashes import PhraseHashes, word_hashes

MIN_WORDS = 6
MIN_PERIODS = 4
#: Lags up to this one are compared over the whole segment, longer ones from probes.
SHORT_LAG = 12
RUNS = "array<struct<start: long, length: long, period: long>>"
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def surviving_segments(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """First word and end of the stretches that may hold runs. ``words`` numbers the
    different words of many texts in a row, ``texts`` the text that each word is in."""
    places, segment, found = np.arange(len(words)), texts, []
    while len(places):
        group, _ = pd.factorize(segment * (int(words.max()) + 1) + words[places])
        rare = np.bincount(group)[group] < MIN_PERIODS
        split = np.bincount(segment, rare)[segment] > 0
        long = np.bincount(segment)[segment] >= MIN_WORDS
        final = np.flatnonzero(long & ~split)
        if len(final):
            starts = np.flatnonzero(np.diff(segment[final], prepend=-1))
            ends = np.append(starts[1:], len(final)) - 1
            found += zip(places[final[starts]].tolist(), (places[final[ends]] + 1).tolist())
        stays = long & split & ~rare
        places, segment = places[stays], segment[stays]
        if len(places):
            segment = np.cumsum((np.diff(places, prepend=places[0]) > 1) | (np.diff(segment, prepend=segment[0]) != 0))
    return found


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements are equal, read in growing steps."""
    size, at, step = min(len(left), len(right)), 0, 64
    while at < size:
        end = min(at + step, size)
        differ = left[at:end] != right[at:end]
        if differ.any():
            return at + int(differ.argmax())
        at, step = end, step * 4
    return size


def _short_lags(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Maximal stretches ``(first, end, lag)`` whose words repeat at a short lag."""
    for lag in range(1, min(SHORT_LAG, len(words) // MIN_PERIODS) + 1):
        same = np.concatenate([[False], words[:-lag] == words[lag:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            yield first, end + lag, lag


def _long_lags(words: np.ndarray, hashes: PhraseHashes) -> Iterator[tuple[int, int, int]]:
    """The same for longer lags, in bands whose highest lag is a quarter above the lowest.

    Probes are set so that every run of a band's period holds one, with the ``size``
    words after it and their repetition one period later. Of a probe's repetitions only
    the nearest counts: were a further one the period of a run, then by the theorem of
    Fine and Wilf that run would have a shorter period too.
    """
    low = SHORT_LAG + 1
    while low <= len(words) // MIN_PERIODS:
        high = min(low * 5 // 4, len(words) // MIN_PERIODS)
        size = 2 * high
        starts = np.arange(len(words) - size + 1)
        blocks = hashes.hashed(starts, starts + size)
        probes = np.arange(0, len(blocks) - low, (MIN_PERIODS - 1) * low - size + 1)
        nearest = np.zeros(len(probes), np.int64)
        for lag in range(high, low - 1, -1):
            inside = probes[: np.searchsorted(probes, len(blocks) - lag)]
            nearest[: len(inside)][blocks[inside] == blocks[inside + lag]] = lag
        scanned = {}
        for probe, lag in zip(probes[nearest > 0].tolist(), nearest[nearest > 0].tolist()):
            if probe + size + lag > scanned.get(lag, 0):
                first = probe - _agreement(words[:probe][::-1], words[: probe + lag][::-1])
                end = probe + lag + _agreement(words[probe:], words[probe + lag :])
                scanned[lag] = end
                yield first, end, lag
        low = high + 1


def _is_primitive(words: np.ndarray, lag: int) -> bool:
    """Whether a stretch that repeats at ``lag`` has no shorter period."""
    parts = [p for p in range(2, lag + 1) if lag % p == 0]
    return not any(np.array_equal(words[:lag], words[lag // p : lag // p + lag]) for p in parts)


def runs_in(words: np.ndarray, hashes: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of one segment."""
    found = {(first, end - first, lag)
             for lags in (_short_lags(words), _long_lags(words, PhraseHashes(hashes))) for first, end, lag in lags
             if end - first >= max(MIN_WORDS, MIN_PERIODS * lag)}
    return [run for run in found if _is_primitive(words[run[0] :], run[2])]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``runs`` by start and period, and as ``text``
    the words that stay, joined by one space, when each run keeps its first period only.

    Words are separated by ASCII white space. A run is a longest stretch in which words
    ``period`` apart are equal, for the smallest such period, with at least four periods
    and six words; runs may overlap. A word goes if it is past the first period of any
    run. Null and empty texts have no words and no runs. Repeated rows each give a row,
    and an empty table gives an empty one. Other columns are not read.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def work(batches):
        for batch in slices(batches):
            texts = [text.split() for text in utf8(batch.column(1))]
            starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
            every = [word for text in texts for word in text]
            words, _ = pd.factorize(np.array(every, object))
            owner = np.repeat(np.arange(len(texts)), np.diff(starts))
            runs, kept = [[] for _ in texts], np.ones(len(every), bool)
            for first, end in surviving_segments(words, owner):
                at = int(owner[first])
                for start, length, period in runs_in(words[first:end], word_hashes(every[first:end])):
                    kept[first + start + period : first + start + length] = False
                    runs[at].append((first + start - int(starts[at]), length, period))
            rows = [[dict(zip(("start", "length", "period"), run)) for run in sorted(found, key=lambda r: (r[0], r[2]))]
                    for found in runs]
            stays = [b" ".join([w for w, k in zip(text, kept[a : a + len(text)].tolist()) if k]).decode()
                     for text, a in zip(texts, starts.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(RUN_TYPE)), pa.array(stays, pa.string())],
                                             ["id", "runs", "text"])

    return slim.mapInArrow(work, f"id {type_of(slim, 'id')}, runs {RUNS}, text string").select(
        F.col("id").alias(id_col), "runs", F.col("text").alias(text_col))
