"""A reproducible shuffle of rows into equal shards, with computable places.

Rows are numbered 0..n-1 in the order of a hash, and a Feistel permutation of
that range gives each row its place in the shuffled order. Place ``p`` is slot
``p div shards`` of shard ``p mod shards``, so shards differ by one row at most
and slots have no gaps. Only built-in column expressions are used.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import materialized

#: Rows are numbered within this many hash ranges, each of about n / 16,384 rows.
RANGES = 16_384
ROUNDS = 6


def _let(value: Column, then) -> Column:
    """``then(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _div(value: Column, by: int) -> Column:
    return F.call_function("div", value, F.lit(by).cast("long"))


def _permuted(value: Column, width: int, height: int, seed: int) -> Column:
    """A permutation of 0 .. width * height - 1: the value is split into
    ``left < width`` and ``right < height``, and each round shifts one of them by
    a hash of the other."""
    pair = F.struct((value % width).alias("left"), _div(value, width).alias("right"))
    for key in range(seed, seed + ROUNDS):
        if (key - seed) % 2:
            pair = _let(pair, lambda p, k=key: F.struct(
                p["left"].alias("left"),
                ((p["right"] + F.pmod(F.xxhash64(p["left"], F.lit(k)), F.lit(height))) % height).alias("right")))
        else:
            pair = _let(pair, lambda p, k=key: F.struct(
                ((p["left"] + F.pmod(F.xxhash64(p["right"], F.lit(k)), F.lit(width))) % width).alias("left"),
                p["right"].alias("right")))
    return _let(pair, lambda p: p["right"] * width + p["left"])


def shuffled_place(number: Column, total: int, seed: int) -> Column:
    """The place of row ``number`` (0 .. total - 1) in a shuffle of all rows.

    The permuted range is slightly larger than ``total``. A value that leaves the
    range walks on along its cycle until it is back inside, which takes no more
    steps than there are values outside; nearly all rows need none.
    """
    width = max(1, isqrt(max(total - 1, 0)) + 1)
    height = max(1, -(-total // width))
    outside = width * height - total

    def step(value: Column) -> Column:
        return _permuted(value, width, height, seed)

    place = step(number)
    for _ in range(2 if outside else 0):
        place = _let(place, lambda p: F.when(p < total, p).otherwise(step(p)))
    if outside:
        place = _let(place, lambda p: F.when(p < total, p).otherwise(F.aggregate(
            F.sequence(F.lit(1), F.lit(outside)), p, lambda q, _: F.when(q < total, q).otherwise(step(q)))))
    return place


def numbered(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with a gapless ``number`` from 0 in the order of a hash of
    ``keys``, and their count. Rows equal in all keys may take each other's number."""
    ranged = rows.withColumn("hash", F.xxhash64(*keys)).withColumn("range", F.shiftright("hash", 50))
    counts = ranged.groupBy("range").count()
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("range").orderBy("hash", *keys))
    total = counts.agg(F.sum("count")).first()[0] or 0
    return (ranged.withColumn("within", within).join(F.broadcast(starts), "range")
            .withColumn("number", F.col("start") + F.col("within") - 1).drop("hash", "range", "within", "start"), total)


def assign_shards(rows: DataFrame, keys: list[str], shards: int, seed: int = 7) -> DataFrame:
    """``rows`` with columns ``shard`` and ``slot``; a former column of these names is replaced.

    The place of a row depends on the keys of all rows and the seed, not on
    files, partitions or order. Null keys are values like any other, and rows
    equal in all keys share out their places among themselves. An empty table
    gives an empty one. Pass slim rows: each is written once and shuffled once.
    """
    packed = rows.drop("shard", "slot").select(F.struct("*").alias("row"), *(F.col(k).alias(f"key_{i}")
                                                                             for i, k in enumerate(keys)))
    placed, total = numbered(materialized(packed, "shard-rows"), [f"key_{i}" for i in range(len(keys))])
    placed = placed.select("row", shuffled_place(F.col("number"), total, seed).alias("place"))
    return placed.select("row.*", (F.col("place") % shards).cast("int").alias("shard"),
                         _div(F.col("place"), shards).alias("slot"))


def document_shards(docs: DataFrame, shards: int, seed: int = 7, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per document its id, ``size`` (UTF-8 bytes of the text plus 16), the CRC-32
    of the text, ``shard`` and ``slot``. A null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    slim = docs.select(F.col(id_col), (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(slim, [id_col, "text_crc32", "size"], shards, seed)
