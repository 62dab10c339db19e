"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.batches import slices, type_of, utf8
from feedpulse.llm.bitslices import near_groups
from feedpulse.llm.components import connected_components
from feedpulse.session import materialized

SEED = 42
#: Fingerprints that one comparison block holds at most; larger buckets are compared tile against tile.
TILE = 32_768
#: Small buckets are compared together in blocks of about this many fingerprints.
BLOCK = 1_024

BITS_OF = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.float32)
PLACES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text.

    A-Z are lower-cased; words are split at ASCII white space; every run of
    ``shingle`` words (a shorter text counts as one run) is hashed with XXH64,
    seed 42. A bit is set when it is set in over half the hashes. A text without
    words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        runs, count = [b" ".join(words)], 1
    else:
        runs, count = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), dtype="<u8", count=count)
    octets = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + PLACES).ravel(), minlength=2048).reshape(8, 256)
    ones = np.rint(octets.astype(np.float64) @ BITS_OF).ravel()
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """One row per document: ``id`` and ``mark``, the fingerprint's bits as a signed long."""

    def work(batches):
        for batch in slices(batches):
            marks = np.fromiter((fingerprint(t, shingle) for t in utf8(batch.column(1))), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "mark"])

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return slim.mapInArrow(work, f"id {type_of(slim, 'id')}, mark long")


def _masks(count: int, radius: int) -> list[int]:
    """Bit masks such that two fingerprints within the radius agree on all bits
    of at least one. The more fingerprints, the more bits each mask has, so that
    chance agreement stays rare and work grows in step with their number."""
    parts = radius + 1
    while parts < radius + 6 and count >> (64 * (parts - radius) // parts) > BLOCK // 4:
        parts += 1
    edges = [64 * i // parts for i in range(parts + 1)]
    blocks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(parts)]
    return [sum(c) for c in combinations(blocks, parts - radius)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(marks: DataFrame, radius: int) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints in ``marks(mark)`` that
    join exactly those reachable from each other by steps of ``radius`` bits.

    Fingerprints that agree on one of the bit masks share a bucket; buckets over
    ``TILE`` are split by hash and every two splits meet in a group of their own.
    Each group sends a spanning tree of its links, never all pairs.
    """
    masks = _masks(marks.count(), radius)
    keyed = marks.select("mark", F.explode(F.array(*(
        F.struct(F.lit(i).alias("mask"), F.col("mark").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, m in enumerate(masks)))).alias("at")).select("mark", "at.mask", "at.key")
    large = (keyed.groupBy("mask", "key").count().where(F.col("count") > TILE)
             .select("mask", "key", F.ceil(F.col("count") / (TILE // 2)).alias("splits")))
    placed = keyed.join(large, ["mask", "key"], "left").withColumn("splits", F.coalesce("splits", F.lit(1)))
    own = F.pmod(F.xxhash64("mark"), F.col("splits"))
    meets = F.when(F.col("splits") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("splits") - 1), F.col("own")))
    groups = (placed.withColumn("own", own).withColumn("other", F.explode(meets))
              .groupBy("mask", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .agg(F.collect_list("mark").alias("marks")).where(F.size("marks") > 1).select("marks"))

    def work(batches):
        for batch in batches:
            lists = batch.column(0)
            ends = np.cumsum(np.asarray(lists.value_lengths()))
            values = np.asarray(lists.flatten())
            start = 0
            while start < len(values):
                last = np.searchsorted(ends, start + BLOCK)
                end = int(ends[min(last, len(ends) - 1)])
                block = np.unique(values[start:end])
                root = near_groups(block.view(np.uint64), radius)
                linked = np.flatnonzero(root != np.arange(len(block)))
                yield pa.RecordBatch.from_arrays([pa.array(block[linked]), pa.array(block[root[linked]])], ["a", "b"])
                start = end

    return groups.mapInArrow(work, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable by fingerprints at most
    ``radius`` bits apart.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other. Repeated rows each give a row. A null id is never a component's
    smallest id, unless the component has no other. Other columns are not read.
    """
    marked = materialized(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    marks = marked.groupBy("mark").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(marks.select("mark"), radius)).withColumnRenamed("node", "mark")
    placed = marks.join(roots, "mark", "left").withColumn("root", F.coalesce("root", "mark"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = placed.join(smallest, "root").select("mark", "component_id")
    return marked.join(labels, "mark").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("mark")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                         radius: int = 3) -> DataFrame:
    """The rows of ``docs`` without those whose component holds a smaller id.
    Rows without an id stay, as do rows that repeat the id of one that stays."""
    extra = near_duplicates(docs, id_col, text_col, shingle, radius).where(F.col(id_col) != F.col("component_id"))
    return docs.join(extra.select(id_col).distinct(), id_col, "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))
