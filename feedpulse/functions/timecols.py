"""Time helpers. Instants are integer epoch milliseconds in the API, so window
arithmetic never depends on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Default evaluation instant of the snapshot queries: 2026-03-04 12:00:00 UTC.
DEFAULT_AS_OF_MS = 1_772_625_600_000


def to_ms(value) -> int:
    """Epoch milliseconds of an int, a ``datetime`` (naive means UTC) or an ISO string."""
    if isinstance(value, bool):
        raise TypeError("an instant cannot be a bool")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return int(value.timestamp() * 1000)
    raise TypeError(f"unsupported instant: {value!r}")


def instant(ms: int) -> Column:
    """A timestamp literal. It folds to a constant, so comparisons against it
    reach the Parquet scan as pushed filters."""
    return F.timestamp_millis(F.lit(int(ms)))


def in_window(ts, start_ms: int, end_ms: int) -> Column:
    """``start <= ts < end``: the left-closed trailing window of the counts."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= instant(start_ms)) & (c < instant(end_ms))


def in_right_closed(ts, start_ms: int, end_ms: int) -> Column:
    """``start < ts <= end``: the right-closed span of the hourly buckets."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c > instant(start_ms)) & (c <= instant(end_ms))


def pane_end_after(max_ts_ms: int, slide_ms: int = 10 * SECOND_MS) -> int:
    """End of the slide-sized pane holding ``max_ts_ms`` (panes are
    ``[k*slide, (k+1)*slide)``)."""
    return (max_ts_ms // slide_ms + 1) * slide_ms
