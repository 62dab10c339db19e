"""The edit-feed application: one checkpointed Structured Streaming query.

Each micro-batch of landed feed lines is (optionally) restricted to the
subscribed channels and parsed once. Then, per batch:

1. parsed edits are appended to the edit-log table, unparsable lines to the
   quarantine table, and the batch's log and vandalism reverts are published;
2. the batch's edits are counted into 10-second panes (for the 60-minute
   counts) and right-closed 10-minute panes (for the hourly statistics), kept
   in stores that forget what is older than any window to be published;
3. ``T`` is the end of the 10-second pane holding the latest time read;
   channel counts, top pages and top users are computed from the panes in
   ``[T - 60 min, T)`` and published;
4. the anomaly statistics of every 10-minute boundary that the data has passed
   since the previous batch are published, and once more those of the 24 hours
   after each late row, which are all that it can change.

Tables and payloads go to folders named by the batch id, and what the stores
hold is settled by a state saved last. A batch replayed after a failure or
restart thus replaces its own output: no loss and no double counting.
Snapshots read pane counts, never raw edits.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.timecols import MINUTE_MS, SECOND_MS, pane_end_after
from feedpulse.operators import counts as C
from feedpulse.operators import payloads as P
from feedpulse.operators.edits import on_subscription, split_edits, subscription, vandalism_reverts
from feedpulse.operators.sliding import ANOMALY_SLIDE_MS, anomaly_panes
from feedpulse.session import materialized
from feedpulse.sources import read_channels, read_edit_feed
from feedpulse.sources.feed import spread
from feedpulse.streaming.page_windows import (DAY_PANES, LATEST_MS, changed_boundaries, hourly_store, pane_of,
                                              statistics_at, within)
from feedpulse.streaming.transport import FileTransport, HttpTransport
from feedpulse.streaming.window_store import StateLog, WindowStore

PANE_MS = 10 * SECOND_MS

# Routes of the dashboard receivers, one per payload kind.
ROUTE_LOG = "api/add_log"
ROUTE_CHANNEL_COUNTS = "api/add_page_edits"
ROUTE_TOP_PAGES = "api/add_top_pages"
ROUTE_TOP_USERS = "api/add_top_users"
ROUTE_VANDALISM = "api/add_vandalism"
ROUTE_ANOMALIES = "api/add_anomalies"


@dataclass(frozen=True)
class Outputs:
    log: bool = True
    quarantine: bool = True
    vandalism: bool = True
    counts: bool = True
    anomalies: bool = True


class EditFeedApp:
    """State and outputs of one edit-feed deployment below ``out_dir``."""

    def __init__(self, out_dir: str, channels: DataFrame | None = None, transport=None,
                 outputs: Outputs = Outputs(), ascii_only: bool = True,
                 count_window_ms: int = 60 * MINUTE_MS, top_k: int = 20,
                 chunk_rows: int = P.DEFAULT_CHUNK_ROWS, latest_ms: int = LATEST_MS):
        self.out = out_dir.rstrip("/")
        self.transport = transport or FileTransport(f"{self.out}/published")
        self.outputs = outputs
        self.ascii_only = ascii_only
        self.count_window_ms = count_window_ms
        self.top_k = top_k
        self.chunk_rows = chunk_rows
        self.state = StateLog(f"{self.out}/state")
        self.counts = WindowStore(f"{self.out}/panes/counts", "channel string, page string, username string", PANE_MS,
                                  count_window_ms // PANE_MS)
        self.hourly = hourly_store(f"{self.out}/panes/hourly", latest_ms)
        # Read once, like a deployment's configuration: an edited list takes effect at the next start.
        self._subscription = None if channels is None else subscription(materialized(channels, "channels"))

    # table locations
    @property
    def log_path(self) -> str:
        return f"{self.out}/edit_log"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out}/quarantine"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.out}/_checkpoint"

    def _write(self, df: DataFrame, table: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` body."""
        spark = batch.sparkSession
        o, state, seen = self.outputs, self.state.before(spark, batch_id), Observation()
        batch = spread(batch).observe(seen, F.max(F.unix_millis("ts")).alias("newest"))
        src = batch if self._subscription is None else on_subscription(batch, self._subscription)
        tagged, edits, rejects = split_edits(src, self.ascii_only)
        tagged.persist(StorageLevel.MEMORY_AND_DISK).count()
        previous, newest = state.get("newest"), seen.get["newest"]
        newest = max((t for t in (previous, newest) if t is not None), default=None)
        try:
            if o.log:
                self._write(edits.withColumn("timestamp", F.unix_millis("ts")), self.log_path, batch_id)
                self.transport.publish(ROUTE_LOG, P.whole_arrays(edits, P.edit_object(), self.chunk_rows),
                                       batch_id)
            if o.quarantine:
                self._write(rejects, self.quarantine_path, batch_id)
            if o.vandalism:
                reverts = vandalism_reverts(edits).persist(StorageLevel.MEMORY_AND_DISK)
                try:
                    self.transport.publish(ROUTE_VANDALISM,
                                           P.whole_arrays(reverts, P.edit_object(), self.chunk_rows), batch_id)
                finally:
                    reverts.unpersist()
            if newest is not None:
                self.state.save(spark, batch_id, {"newest": newest} | self._windows(
                    spark, edits, state, previous, newest, batch_id))
        finally:
            tagged.unpersist()

    def _windows(self, spark: SparkSession, edits: DataFrame, state: dict, previous: int | None, newest: int,
                 batch_id: int) -> dict:
        """Count the batch's edits into the stores and publish what follows from these."""
        out = {}
        if self.outputs.counts:
            pane = F.floor(F.unix_millis("ts") / F.lit(PANE_MS)).alias("pane")
            panes = edits.groupBy("channel", "page", "username", pane).agg(F.count(F.lit(1)).alias("n"))
            out["counts"] = self.counts.add(panes, state.get("counts"), batch_id, newest // PANE_MS)
            self.publish_counts(spark, out["counts"], pane_end_after(newest, PANE_MS), batch_id)
        if self.outputs.anomalies:
            panes = anomaly_panes(edits, ["channel", "page"]).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                oldest = pane_of(newest) - self.hourly.keep_panes + DAY_PANES
                changed = [r.pane for r in panes.select("pane").where(F.col("pane") > oldest).distinct().collect()]
                out["hourly"] = self.hourly.add(panes, state.get("hourly"), batch_id, pane_of(newest))
            finally:
                panes.unpersist()
            runs = changed_boundaries(changed, previous, newest)
            if runs:
                self.publish_anomalies(spark, out["hourly"], runs, batch_id)
        return out

    def publish_counts(self, spark: SparkSession, stored: dict, as_of_ms: int, batch_id: int) -> None:
        """Channel counts, top pages and top users over ``[T - W, T)`` from the panes."""
        last = as_of_ms // PANE_MS - 1
        recent = (self.counts.read(spark, stored, last + 1 - self.count_window_ms // PANE_MS, last)
                  .select("channel", "page", "username", "n").persist(StorageLevel.MEMORY_AND_DISK))

        def summed(keys):
            return recent.groupBy(*keys).agg(F.sum("n").alias("count"))

        try:
            self.transport.publish(ROUTE_CHANNEL_COUNTS, P.channel_counts_payload(
                C.ranked_channels(summed(["channel"])), as_of_ms), batch_id)
            self.transport.publish(ROUTE_TOP_PAGES, P.top_pages_payload(
                C.top_pages(summed(["channel", "page"]), self.top_k), as_of_ms), batch_id)
            self.transport.publish(ROUTE_TOP_USERS, P.top_users_payload(
                C.top_users(summed(["channel", "username"]), self.top_k), as_of_ms), batch_id)
        finally:
            recent.unpersist()

    def publish_anomalies(self, spark: SparkSession, stored: dict, runs: list[tuple[int, int]],
                          batch_id: int) -> None:
        """Statistics at every boundary ``e * 10 min`` for ``e`` in one of the ``runs``."""
        stats = statistics_at(spark, self.hourly, stored, runs).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            obj = F.struct("channel", "page", "mean", "standard_deviation",
                           F.unix_millis("as_of").alias("timestamp"), "count")
            chunks = P.chunked_arrays(stats, ["as_of"], obj, self.chunk_rows)
            instants = spark.range(runs[0][0], runs[-1][1] + 1).where(within(F.col("id"), runs)).select(
                F.timestamp_millis(F.col("id") * F.lit(ANOMALY_SLIDE_MS)).alias("as_of"))
            quiet = (instants.join(stats.select("as_of").distinct(), "as_of", "left_anti")
                     .select("as_of", F.lit(0).alias("chunk"), F.lit("[]").alias("payload")))
            self.transport.publish(ROUTE_ANOMALIES, chunks.unionByName(quiet), batch_id)
        finally:
            stats.unpersist()

    def start(self, feed: DataFrame, available_now: bool = True, processing_time: str = "10 seconds"):
        """Start the query on a streaming DataFrame of feed lines."""
        w = (feed.writeStream.foreachBatch(self.process)
             .option("checkpointLocation", self.checkpoint_path)
             .queryName(f"edit_feed_{id(self)}"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
        return w.start()

    # reading results back
    def edit_log(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.log_path).drop("batch_id")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantine_path).drop("batch_id")


def run_edit_feed(spark: SparkSession, feed_path: str, out_dir: str, channels_path: str | None = None,
                  subscribe: bool = True, outputs: Outputs = Outputs(), transport=None,
                  available_now: bool = True, max_files_per_trigger: int | None = None) -> EditFeedApp:
    """Run the edit-feed application over a landing folder (or file).

    ``channels_path`` names the subscription list; without it the six
    default channels are subscribed. ``subscribe=False`` keeps every channel.
    With ``available_now`` the call returns once everything landed so far is
    processed; otherwise it runs every 10 seconds until stopped.
    """
    channels = read_channels(spark, channels_path, fmt="auto") if subscribe else None
    app = EditFeedApp(out_dir, channels, transport, outputs)
    feed = read_edit_feed(spark, feed_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    q = app.start(feed, available_now)
    if available_now:
        q.awaitTermination()
    return app


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Run the edit-feed streaming application.")
    ap.add_argument("--feed", required=True, help="landing folder of feed lines (Parquet)")
    ap.add_argument("--out", required=True, help="folder for tables, payloads and the checkpoint")
    ap.add_argument("--channels", default=None,
                    help="channel list, one per line (text or Parquet); the six defaults when absent")
    ap.add_argument("--publish-url", default=None,
                    help="POST payloads to this receiver instead of writing them below --out")
    ap.add_argument("--continuous", action="store_true", help="keep running every 10 seconds")
    a = ap.parse_args(argv)
    from feedpulse.session import build_session
    spark = build_session()
    transport = HttpTransport(a.publish_url) if a.publish_url else None
    run_edit_feed(spark, a.feed, a.out, a.channels, transport=transport, available_now=not a.continuous)
    if a.continuous:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()

__all__ = ["EditFeedApp", "Outputs", "run_edit_feed"]
