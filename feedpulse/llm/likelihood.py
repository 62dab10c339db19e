"""Documents scored by how well their words can be guessed from both sides.

The vocabulary is counted over all documents. Every task trains a copy of a small
window network on all the documents it reads, and the copies' weights are averaged
by the tokens they have seen. The network predicts frequent words, and for all others
a class of words with like endings; a word's share of its class in all documents turns
the class's probability into its own. A document's score is the sum of the
log-probability of each of its words given its neighbours (the pseudo-log-likelihood).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.batches import slices, strings, type_of
from feedpulse.llm.window_network import WindowNetwork
from feedpulse.session import materialized

ENDINGS = 64
FREQUENT = WindowNetwork.SIZE - ENDINGS
#: A chunk of documents ends after this many tokens, so that long texts do not add up in memory.
CHUNK_TOKENS = 1_000_000


class Vocabulary(dict):
    """Token numbers: one for each frequent word, and for all others one of
    ``ENDINGS`` by their last two characters."""

    def __init__(self, frequent: list[str]):
        super().__init__((word, i) for i, word in enumerate(frequent))
        self.frequent = frequent

    def __missing__(self, word: str) -> int:
        return len(self.frequent) + xxhash.xxh32_intdigest(word[-2:]) % ENDINGS

    def __reduce__(self):
        return Vocabulary, (self.frequent,)

    def numbers(self, words: list[str]) -> np.ndarray:
        return np.array(list(map(self.__getitem__, words)), np.int16)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each lower-cased word occurs in all rows of ``texts(text)``."""

    def work(batches):
        counts: Counter = Counter()
        for batch in slices(batches):
            for text in strings(batch.column(0)):
                counts.update(text.lower().split())
            if len(counts) > 200_000:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                         ["word", "n"])

    return texts.mapInArrow(work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _shares(counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``word`` and ``share``, the logarithm of its part in all occurrences of words
    with its token number; 0 for frequent words, which have a number of their own."""

    def work(batches):
        for batch in batches:
            numbers = pa.array(vocabulary.numbers(batch.column(0).to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, numbers], ["word", "n", "number"])

    numbered = counts.mapInArrow(work, "word string, n long, number short")
    totals = numbered.groupBy("number").agg(F.sum("n").alias("total"))
    return numbered.join(F.broadcast(totals), "number").select("word", F.log(F.col("n") / F.col("total")).cast("float").alias("share"))


def _chunks(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs(id, text)`` in chunks, one row each: the chunk's distinct ``words``, their
    token ``numbers``, and per document its id and the ``places`` of its words among
    them. Numbers are 16-bit, places 32-bit, in byte strings."""

    def chunk(keys, ids, documents, words):
        return pa.RecordBatch.from_arrays(
            [pa.array([next(keys)]), pa.ListArray.from_arrays([0, len(ids)], ids),
             pa.array([documents], pa.list_(pa.binary())), pa.array([list(words)], pa.list_(pa.string())),
             pa.array([vocabulary.numbers(words).tobytes()])], ["chunk", "ids", "places", "words", "numbers"])

    def work(batches):
        keys = count(TaskContext.get().partitionId() << 32)
        for batch in slices(batches):
            ids, start, size, documents, words = batch.column(0), 0, 0, [], defaultdict()
            words.default_factory = words.__len__
            for end, text in enumerate(strings(batch.column(1)), 1):
                places = np.array(list(map(words.__getitem__, text.lower().split())), np.int32)
                documents.append(places.tobytes())
                size += len(places)
                if size > CHUNK_TOKENS or end == batch.num_rows:
                    yield chunk(keys, pa.concat_arrays([ids[start:end]]), documents, words)
                    start, size, documents = end, 0, []
                    words.clear()

    return docs.mapInArrow(work, f"chunk long, ids array<{type_of(docs, 'id')}>, places array<binary>, "
                                 "words array<string>, numbers binary")


def _documents(places: pa.Scalar) -> list[np.ndarray]:
    return [np.frombuffer(p, np.int32) for p in places.as_py()]


def train(chunks: DataFrame) -> np.ndarray:
    """The network's weights, learned from all documents."""

    def work(batches):
        network, seen = WindowNetwork(), 0
        squares = np.zeros_like(network.values)
        for batch in batches:
            for places, numbers in zip(*batch.columns):
                numbers = np.frombuffer(numbers.as_py(), np.int16)
                tokens, near = network.windows([numbers[d] for d in _documents(places)])
                network.train(tokens, near, squares)
                seen += len(tokens)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(network.values), dtype=np.int32)),
                 pa.array(network.values.astype(np.float64) * seen), pa.array(np.full(len(network.values), seen))],
                ["place", "weighted", "seen"])

    means = (chunks.select("places", "numbers").mapInArrow(work, "place int, weighted double, seen long").groupBy("place")
             .agg((F.sum("weighted") / F.sum("seen")).alias("value")).toPandas().sort_values("place"))
    return means["value"].to_numpy(np.float32) if len(means) else WindowNetwork().values


def pseudo_likelihoods(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``tokens``, ``log_likelihood`` (the sum
    over all tokens) and ``per_token``, their mean.

    Null and blank texts have no tokens, the sum 0 and no mean. Repeated rows each
    give a row and count in training as often as they occur. Other columns are
    not read.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = materialized(word_counts(slim.select("text")), "words")
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()["word"]
    vocabulary = Vocabulary(list(frequent))
    chunks = materialized(_chunks(slim, vocabulary), "chunks")
    values = train(chunks)
    shares = (chunks.select("chunk", F.posexplode("words").alias("place", "word")).join(_shares(counts, vocabulary), "word")
              .groupBy("chunk").agg(F.collect_list("place").alias("place"), F.collect_list("share").alias("share")))

    def work(batches):
        network = WindowNetwork(values)
        for batch in batches:
            for ids, places, numbers, place, share in zip(*batch.columns):
                documents, numbers = _documents(places), np.frombuffer(numbers.as_py(), np.int16)
                within = np.zeros(len(numbers))
                if place.is_valid:
                    within[np.asarray(place.values)] = np.asarray(share.values)
                sizes = np.array([len(d) for d in documents])
                scores = network.log_probabilities(*network.windows([numbers[d] for d in documents]))
                scores = np.append(0, np.cumsum(scores + within[np.concatenate(documents)], dtype=np.float64))
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(sizes, pa.int64()), pa.array(scores[ends] - scores[ends - sizes])],
                    ["id", "tokens", "log_likelihood"])

    scored = (chunks.join(shares, "chunk", "left").select("ids", "places", "numbers", "place", "share")
              .mapInArrow(work, f"id {type_of(slim, 'id')}, tokens long, log_likelihood double"))
    return scored.select(F.col("id").alias(id_col), "tokens", "log_likelihood",
                         F.expr("log_likelihood / nullif(tokens, 0)").alias("per_token"))
