"""Hourly edit-rate series and their statistics.

Bucket ``i`` (0..23) of a key holds its rows with ``ts`` in
``(T - (i+1) h, T - i h]``: open below, closed above. The 24 counts of every
key come out of one hash aggregation with 24 conditional counters, so there
is a single shuffle with a map-side partial step and no zero-fill join; the
statistics are then plain arithmetic on those columns.

Statistics, with ``c_i`` the counts and ``n = 24``:

* weighted average ``m = sum((n - i) * c_i) / (n (n + 1) / 2)``;
* deviation about ``m``: ``sqrt(sum((c_i - m)^2) / n)``, computed from the
  exact integer ``n^2 (n+1)^2/4 * s2 - n(n+1) * sw * s1 + n * sw^2`` over
  ``n^3 (n+1)^2 / 4`` (``sw``, ``s1``, ``s2`` the weighted sum, sum and sum of
  squares), held in ``decimal(38, 0)`` so large counts cannot overflow;
* plain mean ``s1 / n``;
* a key is active with more than 10 non-zero buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.timecols import DEFAULT_AS_OF_MS, HOUR_MS, in_right_closed, instant

BUCKETS = 24
MIN_ACTIVE_BUCKETS = 10


def _bucket_cols(n: int = BUCKETS) -> list[str]:
    return [f"c{i}" for i in range(n)]


def hourly_counts(df: DataFrame, keys: list[str], as_of_ms: int = DEFAULT_AS_OF_MS,
                  n: int = BUCKETS, bucket_ms: int = HOUR_MS, ts: str = "ts") -> DataFrame:
    """One row per key with a row in ``(T - n*bucket, T]``: the key columns
    and ``c0..c{n-1}``, the zero-filled bucket counts (newest first)."""
    age = F.lit(as_of_ms) - F.unix_millis(ts)
    bucket = F.floor(age / F.lit(bucket_ms)).cast("int")
    counters = [F.count(F.when(F.col("_b") == i, True)).alias(f"c{i}") for i in range(n)]
    return (df.where(in_right_closed(ts, as_of_ms - n * bucket_ms, as_of_ms))
            .select(*keys, bucket.alias("_b"))
            .groupBy(*keys).agg(*counters))


def _sum(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out + c
    return out


def series_statistics(wide: DataFrame, keys: list[str], n: int = BUCKETS) -> DataFrame:
    """Adds ``weighted_average``, ``deviation``, ``mean``, ``active_buckets`` and
    ``newest`` (``c0``) to the output of :func:`hourly_counts`."""
    c = [F.col(x) for x in _bucket_cols(n)]
    dec = "decimal(38,0)"
    sw = _sum([x * F.lit(n - i) for i, x in enumerate(c)])
    s1 = _sum(c)
    s2 = _sum([x.cast(dec) * x.cast(dec) for x in c])
    tri = n * (n + 1) // 2
    numerator = (F.lit(tri * tri).cast(dec) * s2
                 - F.lit(2 * tri).cast(dec) * sw.cast(dec) * s1.cast(dec)
                 + F.lit(n).cast(dec) * sw.cast(dec) * sw.cast(dec))
    denominator = float(n * tri * tri)
    active = _sum([F.when(x != 0, 1).otherwise(0) for x in c])
    return wide.select(
        *keys, *c,
        (sw.cast("double") / F.lit(float(tri))).alias("weighted_average"),
        F.sqrt(numerator.cast("double") / F.lit(denominator)).alias("deviation"),
        (s1.cast("double") / F.lit(float(n))).alias("mean"),
        active.cast("long").alias("active_buckets"),
        F.col("c0").alias("newest"),
    )


def bucket_counts(edits: DataFrame, keys: list[str] | None = None,
                  as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Exactly 24 rows ``(keys, bucket, count)`` per key with an edit in the
    last 24 hours, zeros included."""
    keys = keys or ["channel", "page"]
    wide = hourly_counts(edits, keys, as_of_ms)
    arr = F.array(*[F.struct(F.lit(i).alias("bucket"), F.col(f"c{i}").alias("count"))
                    for i in range(BUCKETS)])
    return (wide.select(*keys, F.inline(arr)))


def hourly_vectors(edits: DataFrame, keys: list[str] | None = None,
                   as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """One row per key: ``counts``, the dense array ``[c0, ..., c23]``."""
    keys = keys or ["channel", "page"]
    wide = hourly_counts(edits, keys, as_of_ms)
    return wide.select(*keys, F.array(*[F.col(c) for c in _bucket_cols()]).alias("counts"))


def _stats(edits: DataFrame, keys: list[str] | None, as_of_ms: int) -> tuple[DataFrame, list[str]]:
    keys = keys or ["channel", "page"]
    return series_statistics(hourly_counts(edits, keys, as_of_ms), keys), keys


def weighted_average(edits: DataFrame, keys: list[str] | None = None,
                     as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Moving weighted average of the 24 hourly counts, newest weighted 24."""
    s, keys = _stats(edits, keys, as_of_ms)
    return s.select(*keys, "weighted_average")


def deviation_about(edits: DataFrame, keys: list[str] | None = None,
                    as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Population deviation of the hourly counts about their weighted average."""
    s, keys = _stats(edits, keys, as_of_ms)
    return s.select(*keys, "deviation")


def series_mean(edits: DataFrame, keys: list[str] | None = None,
                as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Plain mean of the 24 hourly counts."""
    s, keys = _stats(edits, keys, as_of_ms)
    return s.select(*keys, "mean")


def active_keys(edits: DataFrame, keys: list[str] | None = None,
                as_of_ms: int = DEFAULT_AS_OF_MS,
                min_active: int = MIN_ACTIVE_BUCKETS) -> DataFrame:
    """Keys with more than ``min_active`` non-zero hourly buckets."""
    s, keys = _stats(edits, keys, as_of_ms)
    return s.where(F.col("active_buckets") > min_active).select(*keys, "active_buckets")


def rate_anomalies(edits: DataFrame, keys: list[str] | None = None,
                   as_of_ms: int = DEFAULT_AS_OF_MS,
                   min_active: int = MIN_ACTIVE_BUCKETS) -> DataFrame:
    """Edit-rate statistics of every active key: ``mean`` (the weighted
    average), ``standard_deviation`` (about that mean), ``ts = T`` and
    ``count``, the newest hour. No outlier threshold is applied."""
    s, keys = _stats(edits, keys, as_of_ms)
    return (s.where(F.col("active_buckets") > min_active)
            .select(*keys, F.col("weighted_average").alias("mean"),
                    F.col("deviation").alias("standard_deviation"),
                    instant(as_of_ms).alias("ts"), F.col("newest").alias("count")))


def page_anomalies(edits: DataFrame, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Rate statistics per channel and page."""
    return rate_anomalies(edits, ["channel", "page"], as_of_ms)


def user_anomalies(edits: DataFrame, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Rate statistics per channel and user."""
    return rate_anomalies(edits, ["channel", "username"], as_of_ms)


# Statistics of any keyed series held as sparse rows ``(*keys, bucket, value)``
# with bucket 0 the newest point and ``size`` points per key; missing buckets
# count as zeros.

def series_weighted_average(series: DataFrame, keys: list[str], size: int,
                            bucket: str = "bucket", value: str = "value") -> DataFrame:
    """``(*keys, weighted_average)``: weights ``size, size - 1, ..., 1`` from
    the newest point, divided by ``size (size + 1) / 2``."""
    inside = series.where((F.col(bucket) >= 0) & (F.col(bucket) < size))
    tri = size * (size + 1) / 2.0
    return inside.groupBy(*keys).agg(
        (F.sum((F.lit(size) - F.col(bucket)) * F.col(value)).cast("double") / F.lit(tri))
        .alias("weighted_average"))


def series_deviation_about(series: DataFrame, centres: DataFrame, keys: list[str], size: int,
                           centre: str = "centre", bucket: str = "bucket",
                           value: str = "value") -> DataFrame:
    """``(*keys, deviation)``: population deviation of the ``size`` points of
    each key about a supplied centre (not about their mean); 0.0 for a key
    without points. ``centres`` holds ``(*keys, centre)``."""
    inside = series.where((F.col(bucket) >= 0) & (F.col(bucket) < size))
    sums = inside.groupBy(*keys).agg(F.sum(F.col(value)).alias("_s1"),
                                     F.sum(F.col(value) * F.col(value)).alias("_s2"))
    c = F.col(centre)
    s1, s2 = F.coalesce(F.col("_s1"), F.lit(0)), F.coalesce(F.col("_s2"), F.lit(0))
    var = (s2 - F.lit(2.0) * c * s1 + F.lit(float(size)) * c * c) / F.lit(float(size))
    dev = F.when(F.col("_s1").isNull(), F.lit(0.0)).otherwise(F.sqrt(F.greatest(var, F.lit(0.0))))
    return centres.join(sums, keys, "left").select(*keys, dev.alias("deviation"))


def series_plain_mean(series: DataFrame, keys: list[str], size: int,
                      bucket: str = "bucket", value: str = "value") -> DataFrame:
    """``(*keys, mean)``: arithmetic mean of the ``size`` points (zeros included)."""
    inside = series.where((F.col(bucket) >= 0) & (F.col(bucket) < size))
    return inside.groupBy(*keys).agg((F.sum(F.col(value)).cast("double") / F.lit(float(size))).alias("mean"))


def bursts(anomalies: DataFrame, deviations: float = 2) -> DataFrame:
    """Rows of ``anomalies`` whose newest hourly count exceeds ``mean`` by more than
    ``deviations`` standard deviations, with how many it is in ``deviations``."""
    above = F.col("count") > F.col("mean") + F.lit(float(deviations)) * F.col("standard_deviation")
    return anomalies.where(above).select(
        "channel", "page", "mean", "standard_deviation",
        ((F.col("count") - F.col("mean")) / F.col("standard_deviation")).alias("deviations"), "ts", "count")
