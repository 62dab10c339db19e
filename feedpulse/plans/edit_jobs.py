"""Edit-feed jobs over a folder of landed tables.

Snapshot jobs take ``as_of`` (default 2026-03-04 12:00:00 UTC); the count
windows are ``[as_of - 60 min, as_of)`` and the hourly series cover
``(as_of - 24 h, as_of]``. Instants are epoch milliseconds, a ``datetime``
(naive means UTC) or an ISO-8601 string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.functions.timecols import DEFAULT_AS_OF_MS, to_ms
from feedpulse.operators import counts as C
from feedpulse.operators import edits as E
from feedpulse.operators import payloads as P
from feedpulse.operators import repairs, revisions
from feedpulse.operators import series as S
from feedpulse.operators import sliding as W
from feedpulse.plans import loaders as L
from feedpulse.session import scratch_path


def read_edit_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed feed lines with their fixed schema."""
    return L.feed(spark, tables_dir)


def read_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned subscription list."""
    return L.channels(spark, tables_dir)


def parse_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edits from every feed line that parses (ASCII letters only)."""
    return L.edits(spark, tables_dir)


def parse_edits_unicode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edits keeping non-ASCII letters in titles, users and comments."""
    return L.edits(spark, tables_dir, ascii_only=False)


def rejected_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that do not parse, unchanged."""
    return E.rejected_edits(L.raw_messages(spark, tables_dir))


def subscribed_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines from channels on the subscription list."""
    return E.subscribed_edits(L.feed(spark, tables_dir), L.channels(spark, tables_dir))


def english_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits of English channels and the data channel."""
    return E.english_edits(L.edits(spark, tables_dir))


def vandalism_reverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits that revert vandalism, over the whole table."""
    return E.vandalism_reverts(L.edits(spark, tables_dir))


def vandalism_counts(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Vandalism reverts per channel in the last 60 minutes."""
    as_of = to_ms(as_of)
    return C.vandalism_counts(E.vandalism_reverts(L.edits(spark, tables_dir)), as_of)


def windowed_edit_counts(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Edits per channel, page and user in the last 60 minutes."""
    as_of = to_ms(as_of)
    return C.edit_counts(L.edits(spark, tables_dir), as_of)


def channel_counts(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Edits per channel in the last 60 minutes."""
    as_of = to_ms(as_of)
    return C.channel_counts(L.edits(spark, tables_dir), as_of)


def page_counts(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Edits per channel and page in the last 60 minutes."""
    as_of = to_ms(as_of)
    return C.page_counts(L.edits(spark, tables_dir), as_of)


def user_counts(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Edits per channel and user in the last 60 minutes."""
    as_of = to_ms(as_of)
    return C.user_counts(L.edits(spark, tables_dir), as_of)


def ranked_channels(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """All channels with edits in the last 60 minutes, ranked."""
    as_of = to_ms(as_of)
    return C.ranked_channels(C.channel_counts(L.edits(spark, tables_dir), as_of))


def top_channels(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """The 10 busiest channels of the last 60 minutes."""
    as_of = to_ms(as_of)
    return C.top_channels(C.channel_counts(L.edits(spark, tables_dir), as_of))


def top_pages(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """The 20 most edited pages per channel in the last 60 minutes."""
    as_of = to_ms(as_of)
    return C.top_pages(C.page_counts(L.edits(spark, tables_dir), as_of))


def top_users(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """The 20 most active users per channel in the last 60 minutes."""
    as_of = to_ms(as_of)
    return C.top_users(C.user_counts(L.edits(spark, tables_dir), as_of))


def channel_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits per channel and clock hour over the whole history."""
    return C.channel_hourly_counts(L.edits(spark, tables_dir))


def bucket_counts(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """24 zero-filled hourly counts per channel and page, one row per bucket."""
    as_of = to_ms(as_of)
    return S.bucket_counts(L.edits(spark, tables_dir), as_of_ms=as_of)


def page_hourly_vectors(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """24 hourly counts per channel and page as one array, newest first."""
    as_of = to_ms(as_of)
    return S.hourly_vectors(L.edits(spark, tables_dir), as_of_ms=as_of)


def weighted_average(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Weighted moving average of each page's hourly counts."""
    as_of = to_ms(as_of)
    return S.weighted_average(L.edits(spark, tables_dir), as_of_ms=as_of)


def deviation_about(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Deviation of each page's hourly counts about their weighted average."""
    as_of = to_ms(as_of)
    return S.deviation_about(L.edits(spark, tables_dir), as_of_ms=as_of)


def series_mean(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Plain mean of each page's 24 hourly counts."""
    as_of = to_ms(as_of)
    return S.series_mean(L.edits(spark, tables_dir), as_of_ms=as_of)


def active_pages(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Pages edited in more than 10 of the last 24 hours."""
    as_of = to_ms(as_of)
    return S.active_keys(L.edits(spark, tables_dir), as_of_ms=as_of)


def page_anomalies(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Hourly edit-rate statistics of every busy page."""
    as_of = to_ms(as_of)
    return S.page_anomalies(L.edits(spark, tables_dir), as_of)


def edit_burst_pages(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS,
                     deviations: float = 2) -> DataFrame:
    """Busy pages whose newest hourly count is more than ``deviations`` above their weighted mean."""
    return S.bursts(page_anomalies(spark, tables_dir, as_of), deviations)


def user_anomalies(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Hourly edit-rate statistics of every busy user per channel."""
    as_of = to_ms(as_of)
    return S.user_anomalies(L.edits(spark, tables_dir), as_of)


# Default ranges of the sliding jobs.
SLIDING_COUNTS_START_MS = 1772622000000  # 2026-03-04 11:00:00 UTC
SLIDING_ANOMALIES_START_MS = 1772539200000  # 2026-03-03 12:00:00 UTC


def sliding_channel_counts(spark: SparkSession, tables_dir: str,
                           start: int | str = SLIDING_COUNTS_START_MS, end: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Channel counts over 60 minutes at every 10-second slide of a range."""
    start = to_ms(start)
    end = to_ms(end)
    return W.sliding_counts(L.edits(spark, tables_dir), ["channel"], start, end, C.COUNT_WINDOW_MS)


def sliding_top_pages(spark: SparkSession, tables_dir: str,
                      start: int | str = SLIDING_COUNTS_START_MS, end: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Top 20 pages per channel at every 10-second slide of a range."""
    start = to_ms(start)
    end = to_ms(end)
    return W.sliding_top(L.edits(spark, tables_dir), ["channel"], "page", start, end, C.COUNT_WINDOW_MS)


def sliding_top_users(spark: SparkSession, tables_dir: str,
                      start: int | str = SLIDING_COUNTS_START_MS, end: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Top 20 users per channel at every 10-second slide of a range."""
    start = to_ms(start)
    end = to_ms(end)
    return W.sliding_top(L.edits(spark, tables_dir), ["channel"], "username", start, end, C.COUNT_WINDOW_MS)


def sliding_anomalies(spark: SparkSession, tables_dir: str,
                      start: int | str = SLIDING_ANOMALIES_START_MS, end: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Page rate statistics at every 10-minute instant of a range."""
    start = to_ms(start)
    end = to_ms(end)
    return W.sliding_rate_anomalies(L.edits(spark, tables_dir), ["channel", "page"], start, end)


def edit_log_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed edit as JSON arrays per 10-second batch."""
    return P.edit_log_payload(L.edits(spark, tables_dir))


def vandalism_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vandalism reverts as JSON arrays per 10-second batch."""
    return P.vandalism_payload(E.vandalism_reverts(L.edits(spark, tables_dir)))


def channel_counts_payload(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """The channel-count envelope at an instant."""
    as_of = to_ms(as_of)
    ranked = C.ranked_channels(C.channel_counts(L.edits(spark, tables_dir), as_of))
    return P.channel_counts_payload(ranked, as_of)


def top_pages_payload(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """The top-pages envelope at an instant."""
    as_of = to_ms(as_of)
    return P.top_pages_payload(C.top_pages(C.page_counts(L.edits(spark, tables_dir), as_of)), as_of)


def top_users_payload(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """The top-users envelope at an instant."""
    as_of = to_ms(as_of)
    return P.top_users_payload(C.top_users(C.user_counts(L.edits(spark, tables_dir), as_of)), as_of)


def anomalies_payload(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Page rate statistics at an instant as chunked JSON arrays."""
    as_of = to_ms(as_of)
    return P.anomalies_payload(S.page_anomalies(L.edits(spark, tables_dir), as_of), as_of)


def rejected_edit_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected feed lines per channel, hour and reason."""
    return E.rejected_edit_reasons(L.raw_messages(spark, tables_dir))


def bot_edit_share(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """Share of each channel's edits made by bot accounts in the last 60 minutes."""
    as_of = to_ms(as_of)
    return C.bot_edit_share(L.edits(spark, tables_dir), as_of)


def channel_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits, pages, editors, new pages, growth and vandalism reverts per channel and day."""
    return C.channel_daily_report(E.parse_detailed_edits(L.raw_messages(spark, tables_dir)))


def vandalism_repair_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vandalism revert with the edit it undid and how long that stood."""
    return repairs.vandalism_repair_times(L.edits(spark, tables_dir))


def vandal_patrol_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Writes the patrol list of accounts whose edits were undone as vandalism, replacing
    the table; returns the written table."""
    raw = L.raw_messages(spark, tables_dir)
    path = out_path or scratch_path(spark, "vandal-patrol")
    listed = repairs.vandal_patrol(E.parse_edits(raw), E.moderation_log(E.rejected_edits(raw)))
    listed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def lost_edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits the feed has not delivered, and when each was lost."""
    return revisions.lost_edits(L.edits(spark, tables_dir))
