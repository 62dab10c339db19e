"""Removal of word passages that an earlier document has too.

1. Every window of ``window`` words has an anchor: the short phrase in it with the
   lowest hash. Successive windows with one anchor form a piece. Equal windows have
   equal anchors, so pieces need comparing only where their anchors meet.
2. Passages that recur are confirmed: whole pieces by their hashes, and pieces that
   only share an anchor window by window. Their texts make up the phrases.
3. Documents are dealt into buckets. Each bucket gets the phrases of its own pieces,
   compiles them into one Aho-Corasick automaton and streams those of its documents
   through it that share an anchor with others.

Sizes of pieces, automata and buckets are bounded whatever the number of documents,
and a passage shared by very many documents reaches each bucket once. Aggregates are
written before they are joined, so that Spark can split the rows of a frequent anchor.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.batches import slices, type_of, utf8
from feedpulse.llm.phrase_hashes import PhraseHashes, word_hashes
from feedpulse.session import materialized

#: Words in an anchor. Longer anchors meet less often by chance, shorter ones make longer pieces.
ANCHOR_WORDS = 16
#: Pieces in a bucket of documents, each of some 18 words beyond the one before.
BUCKET_PIECES = 50_000
KEY = ["anchor", "piece"]


def pieces_of(words: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, piece hash, first word and end of each piece, in text order."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 4
    phrases, size = PhraseHashes(word_hashes(words)), min(ANCHOR_WORDS, window)
    starts = np.arange(len(words) - size + 1)
    anchors = phrases.hashed(starts, starts + size)
    lowest, width = starts, 1  # where the lowest hash of ``width`` successive anchors is, the first if equal
    while width <= window - size:
        step = min(width, window - size + 1 - width)
        left, right = lowest[:-step], lowest[step:]
        lowest, width = np.where(anchors[right] < anchors[left], right, left), width + step
    first = np.flatnonzero(np.diff(lowest, prepend=-1))
    end = np.append(first[1:], len(lowest)) - 1 + window
    return anchors[lowest[first]], phrases.hashed(first, end), first, end


def _pieces(docs: DataFrame, window: int) -> DataFrame:
    """One row per piece of every document."""

    def work(batches):
        for batch in slices(batches):
            found = [pieces_of(text.split(), window) for text in utf8(batch.column(1))]
            rows = np.repeat(np.arange(batch.num_rows), [len(f[0]) for f in found])
            anchor, piece = (np.concatenate([f[i] for f in found]) for i in range(2))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(piece), batch.column(0).take(pa.array(rows))], [*KEY, "id"])

    return docs.mapInArrow(work, f"anchor long, piece long, id {type_of(docs, 'id')}")


def _texts(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """``wanted`` pieces with their words, cut from the document that each names by ``id``."""
    lists = wanted.groupBy("id").agg(F.collect_list(F.struct(*KEY, "again", "variants")).alias("pieces"))
    sources = docs.join(lists, "id").select("id", "text", "pieces")

    def work(batches):
        for batch in slices(batches):
            for row, (text, found) in enumerate(zip(utf8(batch.column(1)), batch.column(2))):
                words, found = text.split(), pa.RecordBatch.from_struct_array(found.values)
                _, pieces, first, end = pieces_of(words, window)
                places = dict(zip(pieces.tolist(), zip(first.tolist(), end.tolist())))
                at = [places.get(piece) for piece in found.column(1).to_pylist()]
                found = found.filter(pa.array([a is not None for a in at]))  # a row with the same id has the others
                cut = [b" ".join(words[a[0] : a[1]]) for a in at if a]
                yield pa.RecordBatch.from_arrays(
                    [found.column(0), found.column(1), batch.column(0).take(pa.array([row] * len(cut), pa.int32())),
                     found.column(2), found.column(3), pa.array(cut, pa.binary())],
                    [*KEY, "id", "again", "variants", "words"])

    return sources.mapInArrow(work, f"anchor long, piece long, id {type_of(docs, 'id')}, again boolean, "
                                    "variants boolean, words binary")


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """One row per window of every piece that shares its anchor with others."""

    def work(batches):
        for batch in slices(batches):
            found = []
            for text in utf8(batch.column(3)):
                words = text.split()
                first = np.arange(len(words) - window + 1)
                found.append(PhraseHashes(word_hashes(words)).hashed(first, first + window))
            rows = pa.array(np.repeat(np.arange(batch.num_rows), [len(f) for f in found]))
            offsets = np.concatenate([np.arange(len(f), dtype=np.int32) for f in found])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(rows) for i in range(3)), pa.array(np.concatenate(found)), pa.array(offsets)],
                [*KEY, "id", "words", "first"])

    return texts.where("variants").select(*KEY, "id", "words").mapInArrow(
        work, f"anchor long, piece long, id {type_of(texts, 'id')}, words long, first int")


def recurring_phrases(docs: DataFrame, pieces: DataFrame, window: int) -> DataFrame:
    """The ``words`` of recurring ``pieces`` and what later documents repeat of them: all of
    a piece for those after the document ``since``, and by ``parts`` windows that earlier
    documents have too. Only pieces whose anchor several documents have need be given."""
    known = pieces.groupBy(*KEY).agg(F.min("id").alias("id"), F.max("id").alias("last"))
    variants = known.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("variants"))
    wanted = known.join(materialized(variants, "variants"), "anchor").withColumn("again", F.col("id") < F.col("last"))
    texts = materialized(_texts(docs, wanted, window), "recurring-pieces")

    windows = _windows(texts, window)
    earliest = windows.groupBy("anchor", "words").agg(F.min("id").alias("since"), F.max("id").alias("last"))
    earliest = materialized(earliest.where("since < last").drop("last"), "recurring-windows")
    parts = (windows.join(earliest, ["anchor", "words"]).where("since < id").groupBy(*KEY)
             .agg(F.collect_list(F.struct("first", (F.col("first") + window).alias("end"), "since")).alias("parts")))
    return (texts.join(parts, KEY, "left").where(F.col("again") | F.col("parts").isNotNull())
            .select(*KEY, "words", F.when(F.col("again"), F.col("id")).alias("since"), "parts"))


class Dictionary:
    """An automaton over words. Each word is two characters of disjoint ranges, so
    that no node has many children and phrases match at word boundaries only."""

    def __init__(self, phrases: dict[tuple[bytes, ...], object]):
        known = sorted({word for phrase in phrases for word in phrase})
        base = int(len(known) ** 0.5) + 1
        self.codes = {word: chr(1 + i // base) + chr(1 + base + i % base) for i, word in enumerate(known)}
        self.automaton = ahocorasick.Automaton()
        for phrase, since in phrases.items():
            self.automaton.add_word("".join(map(self.codes.__getitem__, phrase)), (len(phrase), since))
        self.automaton.make_automaton()

    def repeated(self, words: list[bytes], doc_id) -> np.ndarray:
        """Which words a phrase covers that documents before ``doc_id`` have."""
        edges = np.zeros(len(words) + 1, np.int64)
        for last, (size, since) in self.automaton.iter("".join([self.codes.get(w, "\0\0") for w in words])):
            if since < doc_id:
                end = last // 2 + 1
                edges[end - size] += 1
                edges[end] -= 1
        return np.cumsum(edges[:-1]) > 0


def _stretches(parts: list[dict]) -> list[tuple]:
    """Phrases joined where each starts one word after the other."""
    out = []
    for part in sorted(parts, key=lambda p: p["first"]):
        first, end, since = part.values()
        if out and out[-1][1] == end - 1:
            first, since = out[-1][0], max(out.pop()[2], since)
        out.append((first, end, since))
    return out


def cut_repeats(texts: pa.Table, found: pa.Table) -> pa.Table:
    """A bucket's documents without the phrases that earlier ones have. Rows of ``found``
    name either a phrase or, by ``id``, a document to be searched for them; in the others
    nothing can recur."""
    phrases, sharing = {}, set()
    for _, piece, since, parts, doc_id in zip(*(c.to_pylist() for c in found.columns)):
        if piece is None:
            sharing.add(doc_id)
            continue
        words = tuple(piece.split())
        whole = [] if since is None else [(0, len(words), since)]
        for first, end, above in whole + _stretches(parts or []):
            phrase = words[first:end]
            phrases[phrase] = min(above, phrases.get(phrase, above))
    dictionary = Dictionary(phrases) if phrases else None
    kept, n_words, n_removed = [], [], []
    for doc_id, text in zip(texts.column(1).to_pylist(), utf8(texts.column(2))):
        words = stay = text.split()
        if dictionary and doc_id in sharing:
            stay = [w for w, gone in zip(words, dictionary.repeated(words, doc_id).tolist()) if not gone]
        kept.append(b" ".join(stay).decode())
        n_words.append(len(words))
        n_removed.append(len(words) - len(stay))
    return pa.table([texts.column(1), pa.array(kept, pa.string()), pa.array(n_words, pa.int64()),
                     pa.array(n_removed, pa.int64())], ["id", "text", "n_words", "n_removed"])


def without_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the words that stay as ``text``, joined by
    one space, ``n_words`` before and ``n_removed``.

    Words are separated by ASCII white space. A word goes if any ``window`` successive
    words that hold it also stand in a document with a smaller id. Null, empty and short
    texts lose nothing, and neither do rows without an id, which count for no other row
    either. Rows that repeat an id don't repeat each other. An empty table gives an empty
    one. Other columns are not read.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = materialized(_pieces(slim.where("id is not null"), window), "pieces")
    buckets = 1 + pieces.count() // BUCKET_PIECES
    home = F.pmod(F.xxhash64(F.coalesce(F.col("id").cast("string"), F.col("text"))), F.lit(buckets)).alias("bucket")
    anchors = pieces.groupBy("anchor").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    anchors = materialized(anchors.where("first < last").select("anchor"), "shared-anchors")
    pieces = materialized(pieces.join(anchors, "anchor", "left_semi"), "shared-pieces")
    bucket = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(buckets)).alias("bucket")
    needed = (pieces.select(*KEY, bucket).distinct().join(recurring_phrases(slim, pieces, window), KEY)
              .select("bucket", "words", "since", "parts")
              .unionByName(pieces.select(bucket, "id").distinct(), allowMissingColumns=True))

    out = slim.select(home, "id", "text").groupBy("bucket").cogroup(needed.groupBy("bucket")).applyInArrow(
        cut_repeats, f"id {type_of(slim, 'id')}, text string, n_words long, n_removed long")
    return out.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "n_words", "n_removed")
