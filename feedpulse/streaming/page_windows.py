"""A store of page edit counts that holds as much as the hourly statistics need."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.timecols import DAY_MS
from feedpulse.operators.edits import parse_edits
from feedpulse.operators.sliding import ANOMALY_SLIDE_MS, anomalies_from_panes, anomaly_panes
from feedpulse.sources import read_edit_feed
from feedpulse.sources.feed import spread
from feedpulse.streaming.window_store import StateLog, WindowStore

DAY_PANES = DAY_MS // ANOMALY_SLIDE_MS
#: Rows that land later than this change no published statistics any more.
LATEST_MS = 35 * DAY_MS


def pane_of(ms: int) -> int:
    """The right-closed pane of a time: it ends at this number times 10 minutes."""
    return -(-ms // ANOMALY_SLIDE_MS)


def hourly_store(root: str, latest_ms: int = 0, merge_every: int = 12) -> WindowStore:
    """A store of edits per page that still has what statistics of ``latest_ms`` ago need."""
    return WindowStore(root, "channel string, page string", ANOMALY_SLIDE_MS,
                       DAY_PANES + 1 + latest_ms // ANOMALY_SLIDE_MS, merge_every)


def changed_boundaries(panes: list[int], previous: int | None, newest: int) -> list[tuple[int, int]]:
    """First and last of each run of boundaries (numbers times 10 minutes) whose statistics
    a batch gives or changes: those within 24 hours after its edits, which lie in
    ``panes``, and those passed since the ``previous`` latest time."""
    last = newest // ANOMALY_SLIDE_MS
    starts = list(panes) + ([] if previous is None else [previous // ANOMALY_SLIDE_MS + 1])
    runs = []
    for start in sorted(starts):
        end = min(start + DAY_PANES - 1, last)
        if runs and start <= runs[-1][1] + 1:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        elif start <= end:
            runs.append((start, end))
    return runs


def within(number: Column, runs: list[tuple[int, int]], before: int = 0) -> Column:
    return reduce(or_, (number.between(first - before, last) for first, last in runs))


def statistics_at(spark: SparkSession, store: WindowStore, stored: dict, runs: list[tuple[int, int]]) -> DataFrame:
    """Hourly statistics of busy pages at every boundary in one of the ``runs``."""
    first, last = runs[0][0], runs[-1][1]
    panes = store.read(spark, stored, first - DAY_PANES, last).where(within(F.col("pane"), runs, DAY_PANES))
    stats = anomalies_from_panes(panes, ["channel", "page"], first, last)
    return stats.where(within(F.unix_millis("as_of") / ANOMALY_SLIDE_MS, runs))


class PageWindowStore:
    """Edits per page in right-closed panes of 10 minutes, for the newest pane and the
    24 hours before it.

    The newest pane is that of the latest time read, of any line. The statistics at its
    end and 10 minutes earlier follow from the store alone. Late lines count in their own
    pane while it lasts, and add nothing afterwards.
    """

    def __init__(self, out_dir: str, merge_every: int = 12):
        self.out = out_dir.rstrip("/")
        self.log = StateLog(f"{self.out}/state")
        self.store = hourly_store(f"{self.out}/counts", merge_every=merge_every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` body."""
        spark, state, seen = batch.sparkSession, self.log.before(batch.sparkSession, batch_id), Observation()
        lines = spread(batch).observe(seen, F.max(F.unix_millis("ts")).alias("newest"))
        panes = anomaly_panes(parse_edits(lines), ["channel", "page"]).persist()
        try:
            panes.count()
            times = [t for t in (state.get("newest"), seen.get["newest"]) if t is not None]
            if times:
                newest = max(times)
                counts = self.store.add(panes, state.get("counts"), batch_id, pane_of(newest))
                self.log.save(spark, batch_id, {"newest": newest, "counts": counts})
        finally:
            panes.unpersist()

    def table(self, spark: SparkSession) -> DataFrame:
        """``pane_end, channel, page, count`` of every live pane."""
        state = self.log.latest(spark)
        rows = self.store.table(spark, state.get("counts"), pane_of(state.get("newest", 0)))
        return rows.select(F.timestamp_millis(F.col("pane") * ANOMALY_SLIDE_MS).alias("pane_end"),
                           "channel", "page", F.col("n").alias("count"))


def run_page_window_store(spark: SparkSession, feed_path: str, out_dir: str, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> PageWindowStore:
    """Keep the store below ``out_dir`` current from a landing folder of feed lines."""
    store = PageWindowStore(out_dir)
    feed = read_edit_feed(spark, feed_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    w = feed.writeStream.foreachBatch(store.process).option("checkpointLocation", f"{store.out}/_checkpoint")
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()
    if available_now:
        q.awaitTermination()
    return store
