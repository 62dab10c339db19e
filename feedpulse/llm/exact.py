"""Exact deduplication that moves few bytes for texts that occur once.

1. Every chunk of rows hashes its texts and sends each owner of a hash range its
   sorted distinct hashes, Golomb-coded (a few bits each).
2. Owners find the hashes that came from more than one chunk and answer every
   chunk with one bit per hash.
3. Only texts whose hash is marked, or repeats within its chunk, are shuffled and
   compared byte by byte.
"""

from __future__ import annotations

import hashlib
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.batches import slices, type_of, utf8
from feedpulse.llm.golomb import decode, encode
from feedpulse.operators.joins import sized_broadcast
from feedpulse.session import materialized

#: Bits of a text's hash that are exchanged. Chance matches only cost a comparison.
HASH_BITS = 40
#: Marked digests (32 bytes each) are broadcast up to this number and joined by a shuffle beyond it.
BROADCAST_DIGESTS = 500_000
SENT = pa.list_(pa.struct([("owner", pa.int32()), ("count", pa.int32()), ("code", pa.binary())]))
BLANKS = frozenset(b" \t\n\v\f\r")


def normalised(text: bytes) -> bytes:
    """The text with every run of ASCII white space replaced by one space."""
    if not text:
        return text
    words = b" ".join(text.split())
    if not words:
        return b" "
    return b" " * (text[0] in BLANKS) + words + b" " * (text[-1] in BLANKS)


def _normalised_column(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _exchanged(digests: list[bytes]) -> np.ndarray:
    """The leading ``HASH_BITS`` bits of each digest."""
    heads = np.frombuffer(b"".join(d[:8] for d in digests), ">u8")
    return (heads >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def _chunks(slim: DataFrame, owners: int) -> DataFrame:
    """One row per chunk of documents: their ids and SHA-256 digests, and for
    each owner its coded hashes. Owners share the range of hashes equally."""

    def work(batches):
        for batch in slices(batches):
            digests = [hashlib.sha256(normalised(t)).digest() for t in utf8(batch.column(1))]
            hashes = np.unique(_exchanged(digests))
            bounds = np.searchsorted(hashes, -(-(np.arange(owners + 1) << HASH_BITS) // owners))
            sent = [{"owner": o, "count": int(b - a), "code": encode(hashes[a:b])}
                    for o, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid4().hex]), pa.ListArray.from_arrays([0, batch.num_rows], batch.column(0)),
                 pa.array([digests], pa.list_(pa.binary())), pa.array([sent], SENT)],
                ["chunk", "ids", "digests", "sent"])

    return slim.mapInArrow(work, f"chunk string, ids array<{type_of(slim, 'id')}>, digests array<binary>, "
                                 "sent array<struct<owner: int, count: int, code: binary>>")


def _answers(chunks: DataFrame) -> DataFrame:
    """Per chunk and owner, one bit for each hash the chunk has sent: 1 if
    another chunk has sent it too."""
    received = (chunks.select("chunk", F.inline("sent")).groupBy("owner")
                .agg(F.collect_list(F.struct("chunk", "count", "code")).alias("sent")))

    def work(batches):
        for batch in batches:
            for owner, sent in zip(batch.column(0).to_pylist(), batch.column(1)):
                sent = sent.as_py()
                hashes = np.concatenate([decode(s["code"], s["count"]) for s in sent])
                _, place, times = np.unique(hashes, return_inverse=True, return_counts=True)
                shared = np.split(times[place] > 1, np.cumsum([s["count"] for s in sent])[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([s["chunk"] for s in sent]), pa.array([owner] * len(sent), pa.int32()),
                     pa.array([np.packbits(bits).tobytes() for bits in shared])], ["chunk", "owner", "shared"])

    return received.mapInArrow(work, "chunk string, owner int, shared binary")


def _marked(chunks: DataFrame, id_type: str) -> DataFrame:
    """One row per document: id, digest, and whether its text may occur again."""
    answers = (_answers(chunks).groupBy("chunk")
               .agg(F.array_sort(F.collect_list(F.struct("owner", "shared"))).alias("answers")))
    counts = F.transform("sent", lambda s: s["count"]).alias("counts")
    answered = chunks.select("chunk", "ids", "digests", counts).join(answers, "chunk").drop("chunk")

    def work(batches):
        for batch in batches:
            for ids, digests, counts, answers in zip(*batch.columns):
                digests = digests.as_py()
                shared = np.concatenate([np.unpackbits(np.frombuffer(a["shared"], np.uint8), count=n)
                                         for a, n in zip(answers.as_py(), counts.as_py())])
                _, place, times = np.unique(_exchanged(digests), return_inverse=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(digests), pa.array((shared == 1)[place] | (times[place] > 1))],
                    ["id", "digest", "suspect"])

    return answered.mapInArrow(work, f"id {id_type}, digest binary, suspect boolean")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the smallest id with an
    equal text), ``group_size`` (rows with that text), ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after each run of ASCII white space
    has been replaced by one space; null counts as empty. Repeated rows each give
    a row and count as copies; those with the smallest id are all kept. A row
    without an id is kept only if no equal text has one. Other columns are not read.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = materialized(_marked(materialized(_chunks(slim, owners), "chunks"), type_of(slim, "id")), "marked")

    suspects = marked.where("suspect").select("digest").distinct()
    texts = slim.select("id", _normalised_column(F.col("text")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    groups = (texts.join(sized_broadcast(suspects, BROADCAST_DIGESTS), "digest", "left_semi").groupBy("digest", "text")
              .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1").select("digest", "keep_id", "group_size"))
    found = marked.join(groups, "digest", "left")
    alone = F.col("group_size").isNull()
    return found.select(
        F.col("id").alias(id_col), F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those whose text a smaller id has too. Rows
    without an id stay, as do rows that repeat the id of one that stays."""
    extra = exact_duplicates(docs, id_col, text_col).where("not kept").select(id_col).distinct()
    return docs.join(extra, id_col, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
