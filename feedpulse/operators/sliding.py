"""Sliding windows evaluated at every slide of a time range, built on panes.

Spark's ``window(ts, length, slide)`` copies every row ``length / slide``
times (360 copies for 60 min / 10 s, 8,640 for 24 h / 10 s). Here rows are
counted once per slide-sized pane, and each pane becomes two change points:
``+n`` where it enters the window and ``-n`` where it leaves. A running sum
per key over the change points gives the count between consecutive change
points, and only the resulting spans are expanded to the slide ends asked
for. The work is proportional to the rows plus the output, whatever the
window-to-slide ratio. The ordered scan is per key over change points, whose
number is bounded by the time span divided by the slide, not by the data.

Slide ends ``E`` are the multiples of ``slide`` in ``[start, end]``; the
count at ``E`` covers ``[E - window, E)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.timecols import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from feedpulse.operators.counts import top_per_group
from feedpulse.operators.series import BUCKETS, MIN_ACTIVE_BUCKETS

COUNT_SLIDE_MS = 10 * SECOND_MS
ANOMALY_SLIDE_MS = 10 * MINUTE_MS


def slide_range(start_ms: int, end_ms: int, slide_ms: int) -> tuple[int, int]:
    """First and last slide index ``e`` with ``start <= e * slide <= end``."""
    return -(-start_ms // slide_ms), end_ms // slide_ms


def count_spans(df: DataFrame, keys: list[str], start_ms: int, end_ms: int,
                window_ms: int, slide_ms: int = COUNT_SLIDE_MS, ts: str = "ts") -> DataFrame:
    """``(*keys, count, _lo, _hi)``: for every key, the runs of consecutive
    slide indexes ``_lo.._hi`` (within ``[start, end]``) over which its count
    over ``[E - window, E)`` is the same positive ``count``."""
    if window_ms % slide_ms:
        raise ValueError("the window must be a whole number of slides")
    e1, e2 = slide_range(start_ms, end_ms, slide_ms)
    span = window_ms // slide_ms
    ms = F.unix_millis(F.col(ts))
    lo_ms, hi_ms = e1 * slide_ms - window_ms, e2 * slide_ms
    panes = (df.where((F.col(ts) >= F.timestamp_millis(F.lit(lo_ms)))
                      & (F.col(ts) < F.timestamp_millis(F.lit(hi_ms))))
             .select(*keys, F.floor(ms / F.lit(slide_ms)).alias("_k"))
             .groupBy(*keys, "_k").agg(F.count(F.lit(1)).alias("_n")))
    changes = panes.select(*keys, F.inline(F.array(
        F.struct((F.col("_k") + 1).alias("_e"), F.col("_n").alias("_d")),
        F.struct((F.col("_k") + 1 + span).alias("_e"), (-F.col("_n")).alias("_d")))))
    upto = (Window.partitionBy(*keys).orderBy("_e")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    level = changes.select(*keys, "_e", F.sum("_d").over(upto).alias("count")).distinct()
    nxt = F.lead("_e").over(Window.partitionBy(*keys).orderBy("_e"))
    return (level.withColumn("_next", nxt).where(F.col("count") > 0)
            .withColumn("_lo", F.greatest(F.col("_e"), F.lit(e1)))
            .withColumn("_hi", F.least(F.col("_next") - 1, F.lit(e2)))
            .where(F.col("_lo") <= F.col("_hi"))
            .select(*keys, "count", "_lo", "_hi"))


def _expand(spans: DataFrame, keys: list[str], slide_ms: int) -> DataFrame:
    return (spans.select(*keys, "count", F.explode(F.sequence("_lo", "_hi")).alias("_s"))
            .select(F.timestamp_millis(F.col("_s") * F.lit(slide_ms)).alias("window_end"),
                    *keys, "count"))


def sliding_counts(df: DataFrame, keys: list[str], start_ms: int, end_ms: int,
                   window_ms: int, slide_ms: int = COUNT_SLIDE_MS, ts: str = "ts") -> DataFrame:
    """``(window_end, *keys, count)`` for every slide end in ``[start, end]``
    and every key with rows in ``[window_end - window, window_end)``."""
    return _expand(count_spans(df, keys, start_ms, end_ms, window_ms, slide_ms, ts), keys, slide_ms)


def sliding_top(df: DataFrame, group: list[str], item: str, start_ms: int, end_ms: int,
                window_ms: int, k: int = 20, slide_ms: int = COUNT_SLIDE_MS,
                block_slides: int = 90) -> DataFrame:
    """Top ``k`` items per group at every slide end, ranked within each slide.

    Items that cannot reach the top ``k`` are dropped before the per-slide
    expansion. The slide range is cut into blocks of ``block_slides``; in a
    block, let ``K`` be the ``k``-th largest of the items' lowest counts over
    the block (0 for slides without rows). At every slide of the block at
    least ``k`` items then count ``K`` or more, so an item whose highest count
    in the block is below ``K`` is never in the top ``k`` there. Only spans
    of the remaining items are expanded to slides and ranked.
    """
    e1, e2 = slide_range(start_ms, end_ms, slide_ms)
    keys = [*group, item]
    spans = count_spans(df, keys, start_ms, end_ms, window_ms, slide_ms)
    b_lo = F.floor((F.col("_lo") - F.lit(e1)) / F.lit(block_slides))
    b_hi = F.floor((F.col("_hi") - F.lit(e1)) / F.lit(block_slides))
    parts = (spans.select(*keys, "count", "_lo", "_hi",
                          F.explode(F.sequence(b_lo, b_hi)).alias("_b"))
             .withColumn("_lo", F.greatest(F.col("_lo"), F.lit(e1) + F.col("_b") * block_slides))
             .withColumn("_hi", F.least(F.col("_hi"), F.lit(e1) + (F.col("_b") + 1) * block_slides - 1)))
    block_len = F.least(F.lit(block_slides), F.lit(e2) - (F.lit(e1) + F.col("_b") * block_slides) + 1)
    per_item = (parts.groupBy(*keys, "_b").agg(
        F.max("count").alias("_max"), F.min("count").alias("_min"),
        F.sum(F.col("_hi") - F.col("_lo") + 1).alias("_covered"))
        .withColumn("_floor", F.when(F.col("_covered") == block_len, F.col("_min")).otherwise(F.lit(0))))
    w = Window.partitionBy(*group, "_b").orderBy(F.col("_floor").desc())
    bars = (per_item.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_n"), F.min("_floor").alias("_bar"))
            .select(*group, "_b", F.when(F.col("_n") == k, F.col("_bar")).otherwise(F.lit(0)).alias("_bar")))
    keep = (per_item.join(bars, [*group, "_b"]).where(F.col("_max") >= F.col("_bar"))
            .select(*keys, "_b"))
    counts = _expand(parts.join(keep, [*keys, "_b"], "left_semi"), keys, slide_ms)
    return top_per_group(counts, ["window_end", *group], item, k)


def anomaly_panes(edits: DataFrame, keys: list[str], slide_ms: int = ANOMALY_SLIDE_MS) -> DataFrame:
    """``(*keys, pane, n)``: counts in right-closed panes ``((p-1) slide, p slide]``."""
    pane = F.floor((F.unix_millis("ts") - F.lit(1)) / F.lit(slide_ms)) + 1
    return (edits.select(*keys, pane.alias("pane"))
            .groupBy(*keys, "pane").agg(F.count(F.lit(1)).alias("n")))


def anomalies_from_panes(panes: DataFrame, keys: list[str], e1: int, e2: int,
                         slide_ms: int = ANOMALY_SLIDE_MS, bucket_ms: int = HOUR_MS,
                         n: int = BUCKETS, min_active: int = MIN_ACTIVE_BUCKETS) -> DataFrame:
    """Rate statistics at every instant ``e * slide`` for ``e`` in ``[e1, e2]``
    from right-closed pane counts ``(*keys, pane, n)``.

    With ``per = bucket / slide`` panes per bucket, instants of the same phase
    ``phi = e mod per`` share bucket boundaries: pane ``p`` falls in block
    ``b = ceil((p - phi) / per)`` and, at instant ``e = per * B + phi``,
    bucket ``i`` is block ``B - i``. So each pane is rolled up into one
    hourly block per phase, and each block becomes two change points: it
    enters the 24-bucket window at ``B = b`` and leaves at ``B = b + 24``.
    Running sums over the change points give, between consecutive change
    points, the window's ``s1 = sum H``, ``sb = sum b * H``, ``s2 = sum H^2``
    and busy-bucket count. Inside such a segment the weighted sum is linear in
    ``B`` (``sw = (24 - B) * s1 + sb``) and the newest bucket is non-empty only
    at the segment start, so only gated segments are expanded to instants.
    Work is about ``per`` times the panes plus the output; the ordered scan
    per key and phase holds two rows per block of the span.
    """
    if bucket_ms % slide_ms:
        raise ValueError("the bucket must be a whole number of slides")
    per = bucket_ms // slide_ms
    part = [*keys, "_phi"]
    span = panes.where((F.col("pane") > F.lit(e1 - n * per)) & (F.col("pane") <= F.lit(e2)))
    phased = span.select(*keys, "n", "pane", F.explode(F.sequence(F.lit(0), F.lit(per - 1))).alias("_phi"))
    block = F.floor((F.col("pane") - F.col("_phi") + F.lit(per - 1)) / F.lit(per))
    blocks = phased.groupBy(*part, block.alias("_b")).agg(F.sum("n").alias("_h"))
    h, b = F.col("_h"), F.col("_b")
    changes = blocks.select(*part, F.inline(F.array(
        F.struct(b.alias("_at"), h.alias("_d1"), (h * b).alias("_db"), (h * h).alias("_d2"),
                 F.lit(1).alias("_dn"), h.alias("_enter")),
        F.struct((b + n).alias("_at"), (-h).alias("_d1"), (-h * b).alias("_db"), (-h * h).alias("_d2"),
                 F.lit(-1).alias("_dn"), F.lit(0).cast("long").alias("_enter")))))
    upto = Window.partitionBy(*part).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    here = Window.partitionBy(*part, "_at")
    level = changes.select(
        *part, "_at",
        F.sum("_d1").over(upto).alias("s1"), F.sum("_db").over(upto).alias("sb"),
        F.sum("_d2").over(upto).alias("s2"), F.sum("_dn").over(upto).alias("busy"),
        F.sum("_enter").over(here).alias("enter")).distinct()
    nxt = F.lead("_at").over(Window.partitionBy(*part).orderBy("_at"))
    phi = F.col("_phi")
    first = F.greatest(F.col("_at"), F.ceil((F.lit(e1) - phi) / F.lit(per)))
    last = F.least(F.col("_next") - 1, F.floor((F.lit(e2) - phi) / F.lit(per)))
    segs = (level.withColumn("_next", nxt).where(F.col("busy") > min_active)
            .withColumn("_lo", first).withColumn("_hi", last)
            .where(F.col("_lo") <= F.col("_hi")))
    inst = segs.select(*part, "_at", "s1", "sb", "s2", "busy", "enter",
                       F.explode(F.sequence("_lo", "_hi")).alias("_B"))
    dec = "decimal(38,0)"
    sw = (F.lit(n) - F.col("_B")) * F.col("s1") + F.col("sb")
    tri = n * (n + 1) // 2
    numerator = (F.lit(tri * tri).cast(dec) * F.col("s2").cast(dec)
                 - F.lit(2 * tri).cast(dec) * sw.cast(dec) * F.col("s1").cast(dec)
                 + F.lit(n).cast(dec) * sw.cast(dec) * sw.cast(dec))
    newest = F.when(F.col("_B") == F.col("_at"), F.col("enter")).otherwise(F.lit(0))
    e = F.col("_B") * F.lit(per) + phi
    return inst.select(
        F.timestamp_millis(e * F.lit(slide_ms)).alias("as_of"), *keys,
        (sw.cast("double") / F.lit(float(tri))).alias("mean"),
        F.sqrt(numerator.cast("double") / F.lit(float(n * tri * tri))).alias("standard_deviation"),
        newest.cast("long").alias("count"))


def sliding_rate_anomalies(edits: DataFrame, keys: list[str], start_ms: int, end_ms: int,
                           slide_ms: int = ANOMALY_SLIDE_MS, bucket_ms: int = HOUR_MS,
                           n: int = BUCKETS, min_active: int = MIN_ACTIVE_BUCKETS) -> DataFrame:
    """Hourly edit-rate statistics at every slide instant ``E`` in ``[start, end]``."""
    e1, e2 = slide_range(start_ms, end_ms, slide_ms)
    lo_ms, hi_ms = e1 * slide_ms - n * bucket_ms, e2 * slide_ms
    recent = edits.where((F.col("ts") > F.timestamp_millis(F.lit(lo_ms)))
                         & (F.col("ts") <= F.timestamp_millis(F.lit(hi_ms))))
    return anomalies_from_panes(anomaly_panes(recent, keys, slide_ms), keys, e1, e2,
                                slide_ms, bucket_ms, n, min_active)


SLIDING_ACTIVITY_WINDOW_MS = DAY_MS
