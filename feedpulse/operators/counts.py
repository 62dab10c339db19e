"""Trailing-window counts and the rankings built on them.

A count at instant ``T`` over window ``W`` covers ``[T - W, T)``. The window
filter is applied before the aggregation, so it is pushed into the scan, and
the count is a hash aggregate with a map-side partial step: a hot key (one
busy channel, one bot account) is pre-combined in every task before the
shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.timecols import DAY_MS, DEFAULT_AS_OF_MS, HOUR_MS, MINUTE_MS, in_window
from feedpulse.operators.edits import is_vandalism_revert

COUNT_WINDOW_MS = 60 * MINUTE_MS


def windowed_counts(df: DataFrame, keys: list[str], as_of_ms: int = DEFAULT_AS_OF_MS,
                    window_ms: int = COUNT_WINDOW_MS, ts: str = "ts") -> DataFrame:
    """Exact count per key of rows with ``ts`` in ``[as_of - window, as_of)``.

    Keys without rows are absent (never zero). Repeated rows count each time.
    """
    return (df.where(in_window(ts, as_of_ms - window_ms, as_of_ms))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("count")))


def channel_counts(edits: DataFrame, as_of_ms: int = DEFAULT_AS_OF_MS,
                   window_ms: int = COUNT_WINDOW_MS) -> DataFrame:
    """Edits per channel over the trailing window."""
    return windowed_counts(edits, ["channel"], as_of_ms, window_ms)


def page_counts(edits: DataFrame, as_of_ms: int = DEFAULT_AS_OF_MS,
                window_ms: int = COUNT_WINDOW_MS) -> DataFrame:
    """Edits per channel and page over the trailing window."""
    return windowed_counts(edits, ["channel", "page"], as_of_ms, window_ms)


def user_counts(edits: DataFrame, as_of_ms: int = DEFAULT_AS_OF_MS,
                window_ms: int = COUNT_WINDOW_MS) -> DataFrame:
    """Edits per channel and user over the trailing window."""
    return windowed_counts(edits, ["channel", "username"], as_of_ms, window_ms)


def edit_counts(edits: DataFrame, as_of_ms: int = DEFAULT_AS_OF_MS,
                window_ms: int = COUNT_WINDOW_MS) -> DataFrame:
    """Edits per channel, page and user over the trailing window."""
    return windowed_counts(edits, ["channel", "page", "username"], as_of_ms, window_ms)


def top_per_group(counts: DataFrame, group: list[str], item: str, k: int = 20,
                  count: str = "count") -> DataFrame:
    """The ``k`` items with the highest count in each group, ties by item
    ascending (code-point order), numbered ``rank`` 1..n without gaps.

    ``row_number <= k`` over a window is planned as a window group limit, so
    each task keeps only its local top ``k`` per group before the final rank.
    """
    w = Window.partitionBy(*group).orderBy(F.col(count).desc(), F.col(item).asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(*group, "rank", item, count))


def ranked(counts: DataFrame, item: str, limit: int | None = None, count: str = "count") -> DataFrame:
    """All rows ranked by count descending, ties by ``item`` ascending.

    Used on per-key results whose size is bounded by the key domain (channels,
    members). With ``limit`` the top rows are taken by a distributed
    take-ordered (each task keeps its own top rows), and only those few rows
    are numbered.
    """
    order = [F.col(count).desc(), F.col(item).asc()]
    base = counts.orderBy(*order)
    if limit is not None:
        base = base.limit(limit)
    w = Window.orderBy(*order)
    return base.withColumn("rank", F.row_number().over(w)).select("rank", item, count)


def ranked_channels(channel_count_rows: DataFrame) -> DataFrame:
    """Every channel of ``channel_counts`` with its rank (no shared ranks)."""
    return ranked(channel_count_rows, "channel")


def top_channels(channel_count_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest channels."""
    return ranked(channel_count_rows, "channel", limit=k)


def top_pages(page_count_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most edited pages of each channel."""
    return top_per_group(page_count_rows, ["channel"], "page", k)


def top_users(user_count_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most active users of each channel."""
    return top_per_group(user_count_rows, ["channel"], "username", k)


def vandalism_counts(reverts: DataFrame, as_of_ms: int = DEFAULT_AS_OF_MS,
                     window_ms: int = COUNT_WINDOW_MS) -> DataFrame:
    """Vandalism reverts per channel over the trailing window."""
    return (windowed_counts(reverts, ["channel"], as_of_ms, window_ms)
            .withColumnRenamed("count", "reverts"))


def channel_hourly_counts(edits: DataFrame) -> DataFrame:
    """Edits per channel and UTC clock hour over the whole history."""
    ms = F.unix_millis("ts")
    hour = F.timestamp_millis(ms - F.pmod(ms, F.lit(HOUR_MS)))
    return edits.groupBy("channel", hour.alias("hour")).agg(F.count(F.lit(1)).alias("count"))


def channel_daily_report(edits: DataFrame) -> DataFrame:
    """Per channel and UTC day with edits: ``edits``, different ``pages`` and ``editors``,
    ``new_pages``, ``bytes_changed`` and ``vandalism_reverts``.

    ``edits`` come with flags and size. They are first combined per page and user, so that
    different names are counted among many tasks, however busy a channel's day is.
    """
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_millis("ts") / DAY_MS).cast("int"))
    size = F.coalesce(F.col("size"), F.lit(0)).cast("decimal(38,0)")
    pairs = edits.groupBy("channel", day.alias("day"), "page", "username").agg(
        F.count(F.lit(1)).alias("edits"), F.count_if(F.col("flags").contains("N")).alias("new_pages"),
        F.sum(size).alias("bytes_changed"), F.count_if(is_vandalism_revert()).alias("vandalism_reverts"))
    return pairs.groupBy("channel", "day").agg(
        F.sum("edits").alias("edits"), F.count_distinct("page").alias("pages"),
        F.count_distinct("username").alias("editors"), F.sum("new_pages").alias("new_pages"),
        F.sum("bytes_changed").cast("decimal(38,0)").alias("bytes_changed"),
        F.sum("vandalism_reverts").alias("vandalism_reverts"))


# An account name marks a bot when, lower-cased, "bot" ends it or is followed
# by a character that is not a letter ("InterlinkBot", "Mirra-bot", "bot2").
BOT_NAME = r"bot($|[^a-z])"


def bot_edit_share(edits: DataFrame, as_of_ms: int = DEFAULT_AS_OF_MS,
                   window_ms: int = COUNT_WINDOW_MS) -> DataFrame:
    """Per channel over the trailing window: ``edits``, ``bot_edits`` (by
    accounts whose name marks them as bots) and ``bot_share``."""
    is_bot = F.lower(F.col("username")).rlike(BOT_NAME)
    return (edits.where(in_window("ts", as_of_ms - window_ms, as_of_ms))
            .groupBy("channel")
            .agg(F.count(F.lit(1)).alias("edits"), F.count(F.when(is_bot, True)).alias("bot_edits"))
            .withColumn("bot_share", F.col("bot_edits") / F.col("edits")))
