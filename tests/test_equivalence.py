"""Different ways of computing the same result agree."""

from pyspark.sql import functions as F

from feedpulse.functions.timecols import DEFAULT_AS_OF_MS, HOUR_MS, MINUTE_MS
from feedpulse.operators import series as S
from feedpulse.operators import sliding as W
from feedpulse.plans import loaders as L
from tests.conftest import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_pane_counts_equal_window_function(spark):
    edits = L.edits(spark, tables("odd"))
    start, end = DEFAULT_AS_OF_MS - 10 * MINUTE_MS, DEFAULT_AS_OF_MS
    got = W.sliding_counts(edits, ["channel"], start, end, HOUR_MS)
    # Spark's sliding window() is left-closed and right-open like the counts.
    win = (edits.groupBy(F.window("ts", "60 minutes", "10 seconds"), "channel").count()
           .select(F.col("window.end").alias("window_end"), "channel", "count")
           .where((F.col("window_end") >= F.timestamp_millis(F.lit(start)))
                  & (F.col("window_end") <= F.timestamp_millis(F.lit(end)))))
    assert _rows(got) == _rows(win)


def test_sliding_anomalies_equal_snapshots(spark):
    edits = L.edits(spark, tables("odd"))
    start = DEFAULT_AS_OF_MS - 3 * HOUR_MS
    sliding = W.sliding_rate_anomalies(edits, ["channel", "page"], start, DEFAULT_AS_OF_MS)
    for at in (start, start + 70 * MINUTE_MS, DEFAULT_AS_OF_MS):
        snap = S.page_anomalies(edits, at).select("channel", "page", "mean", "standard_deviation", "count")
        one = (sliding.where(F.col("as_of") == F.timestamp_millis(F.lit(at)))
               .select("channel", "page", "mean", "standard_deviation", "count"))
        assert _rows(one) == _rows(snap)


def test_sparse_statistics_equal_dense_vectors(spark):
    edits = L.edits(spark, tables("sf0.01"))
    vectors = {(r["channel"], r["page"]): r["counts"] for r in S.hourly_vectors(edits).collect()}
    stats = S.page_anomalies(edits).collect()
    assert stats
    for r in stats:
        c = vectors[(r["channel"], r["page"])]
        mean = sum((24 - i) * x for i, x in enumerate(c)) / 300
        dev = (sum((x - mean) ** 2 for x in c) / 24) ** 0.5
        assert sum(1 for x in c if x) > 10
        assert abs(r["mean"] - mean) < 1e-9 and abs(r["standard_deviation"] - dev) < 1e-9
        assert r["count"] == c[0]


def test_pruned_sliding_top_equals_unpruned_with_ties(spark):
    import datetime as dt

    from feedpulse import schemas
    from feedpulse.operators.counts import top_per_group

    # made up for the test: 30 pages in one channel, many with equal counts
    t0 = DEFAULT_AS_OF_MS - 20 * MINUTE_MS
    rows = []
    for p in range(30):
        for j in range(1 + p % 3):
            ms = t0 + (p * 37 + j * 91) % (15 * 60) * 1000
            rows.append(("en.wikipedia", f"P{p:02d}", "d", "u", "c",
                         dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)))
    edits = spark.createDataFrame(rows, schemas.EDITS)
    start, end = DEFAULT_AS_OF_MS - 5 * MINUTE_MS, DEFAULT_AS_OF_MS
    for k, block in ((20, 30), (5, 7), (3, 1)):
        pruned = W.sliding_top(edits, ["channel"], "page", start, end, HOUR_MS, k=k, block_slides=block)
        plain = top_per_group(W.sliding_counts(edits, ["channel", "page"], start, end, HOUR_MS),
                              ["window_end", "channel"], "page", k)
        assert _rows(pruned) == _rows(plain)
