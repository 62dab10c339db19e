"""JSON payloads published to the dashboard receivers.

Objects keep a fixed key order; ``timestamp`` is epoch milliseconds. Per
batch payloads (edit log, vandalism, anomalies) are split into chunks of a
bounded number of rows, so no single array (and no single task) has to
hold an unbounded batch. Rows go to chunks by a hash of their content, and
chunk numbers are made contiguous afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.timecols import SECOND_MS, instant
from feedpulse.session import materialized

DEFAULT_CHUNK_ROWS = 5_000
BATCH_MS = 10 * SECOND_MS


def edit_object(ts: str = "ts") -> Column:
    """``{channel, comment, diff, page, timestamp, username}`` of an edit row."""
    return F.struct("channel", "comment", "diff", "page",
                    F.unix_millis(F.col(ts)).alias("timestamp"), "username")


def _numbered_arrays(rows: DataFrame, group: list[str], content: list[str], parts: Column,
                     obj: Column) -> DataFrame:
    """Arrays by a hash of ``content`` in ``parts`` parts. Only the keys of the arrays
    are numbered, so no payload passes through a window."""
    rows = rows.withColumn("_sub", F.pmod(F.xxhash64(*content), parts))
    number = F.row_number().over(Window.partitionBy(*group).orderBy("_sub")) - 1
    numbers = rows.select(*group, "_sub").distinct().withColumn("chunk", number.cast("int"))
    arrays = rows.groupBy(*group, "_sub").agg(F.to_json(F.collect_list(obj)).alias("payload"))
    return arrays.join(numbers, [*group, "_sub"]).select(*group, "chunk", "payload")


def chunked_arrays(df: DataFrame, group: list[str], obj: Column,
                   chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``(*group, chunk, payload)``: each group's objects as JSON arrays of
    about ``chunk_rows`` elements. Every row lands in exactly one chunk.

    ``df`` is read three times (sizes, chunk numbers, arrays) and should be a
    stored or cached table. Adaptive execution broadcasts the sizes and numbers
    once their measured shuffle output is small, or keeps shuffled joins when
    there are very many groups.
    """
    sizes = df.groupBy(*group).agg(
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(chunk_rows))).alias("_parts"))
    return _numbered_arrays(df.join(sizes, group), group, df.columns, F.col("_parts"), obj)


def whole_arrays(df: DataFrame, obj: Column, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``(chunk, payload)`` for all rows of a stored or cached table, as one group;
    one empty array when it has none."""
    rows = df.count()
    if rows <= chunk_rows:
        return df.agg(F.to_json(F.collect_list(obj)).alias("payload")).select(F.lit(0).alias("chunk"), "payload")
    return _numbered_arrays(df, [], df.columns, F.lit(-(-rows // chunk_rows)), obj)


def batch_start(ts: str = "ts", batch_ms: int = BATCH_MS) -> Column:
    """Start of the 10-second batch ``[k * 10 s, (k + 1) * 10 s)`` holding ``ts``."""
    ms = F.unix_millis(F.col(ts))
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(batch_ms)))


def edit_log_payload(edits: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``(batch_start, chunk, payload)``: every edit of each 10 s batch. The edits
    are parsed once, into a stage table."""
    rows = materialized(edits.withColumn("batch_start", batch_start()), "payload-edits")
    return chunked_arrays(rows, ["batch_start"], edit_object(), chunk_rows)


def vandalism_payload(reverts: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``(batch_start, chunk, payload)``: the vandalism reverts of each batch."""
    return edit_log_payload(reverts, chunk_rows)


def anomalies_payload(anomalies: DataFrame, as_of_ms: int,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``(as_of, chunk, payload)``: rate statistics as JSON arrays; a single
    chunk with an empty array when there are none."""
    obj = F.struct("channel", "page", "mean", "standard_deviation",
                   F.lit(as_of_ms).alias("timestamp"), "count")
    rows = materialized(anomalies.select("channel", "page", "mean", "standard_deviation", "count"), "payload-rates")
    return whole_arrays(rows, obj, chunk_rows).select(instant(as_of_ms).alias("as_of"), "chunk", "payload")


def _envelope(rows: DataFrame, key: str, sort_fields: list[str], fields: list[str],
              as_of_ms: int) -> DataFrame:
    """One row ``(as_of, payload)``: ``{"timestamp": T, key: [...]}``, the
    array sorted by ``sort_fields`` and holding ``fields``. The input is a
    ranked list bounded by its key domain (channels times 20 at most)."""
    arr = F.array_sort(F.collect_list(F.struct(*sort_fields, *[f for f in fields if f not in sort_fields])))
    body = F.transform(arr, lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    env = F.struct(F.lit(as_of_ms).alias("timestamp"), body.alias(key))
    return rows.agg(F.to_json(env).alias("payload")).select(instant(as_of_ms).alias("as_of"), "payload")


def channel_counts_payload(ranked_rows: DataFrame, as_of_ms: int) -> DataFrame:
    """All channel counts, busiest first, as ``page_edits``."""
    return _envelope(ranked_rows, "page_edits", ["rank"], ["channel", "count"], as_of_ms)


def top_pages_payload(top_rows: DataFrame, as_of_ms: int) -> DataFrame:
    """Top pages per channel as one flat ``top_pages`` array."""
    return _envelope(top_rows, "top_pages", ["channel", "rank"], ["channel", "page", "count"], as_of_ms)


def top_users_payload(top_rows: DataFrame, as_of_ms: int) -> DataFrame:
    """Top users per channel as one flat ``top_users`` array."""
    return _envelope(top_rows, "top_users", ["channel", "rank"], ["channel", "username", "count"], as_of_ms)

