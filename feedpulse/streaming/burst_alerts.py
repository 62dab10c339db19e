"""Alerts for pages edited at unusual rates, one for each unbroken burst."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.operators.edits import parse_edits
from feedpulse.operators.series import bursts
from feedpulse.operators.sliding import ANOMALY_SLIDE_MS, anomaly_panes
from feedpulse.sources import read_edit_feed
from feedpulse.sources.feed import spread
from feedpulse.streaming.page_windows import LATEST_MS, changed_boundaries, hourly_store, pane_of, statistics_at, within
from feedpulse.streaming.window_store import StateLog, WindowStore

PAGE = ["channel", "page"]


def merged_bursts(rows: DataFrame, last_boundary: int) -> DataFrame:
    """Alerts from bursts (``pane``, a boundary's number, with count and deviations): one
    per page and run of successive boundaries."""
    order = Window.partitionBy(*PAGE).orderBy("pane")
    runs = rows.withColumn("run", F.col("pane") - F.row_number().over(order))
    first, last = (F.timestamp_millis(f("pane") * ANOMALY_SLIDE_MS) for f in (F.min, F.max))
    return runs.groupBy(*PAGE, "run").agg(
        first.alias("first_boundary"), last.alias("last_boundary"), F.count(F.lit(1)).alias("boundaries"),
        F.max("count").alias("peak_count"), F.max("deviations").alias("peak_deviations"),
        (F.max("pane") == last_boundary).alias("is_open")).drop("run")


class BurstAlerts:
    """The alert table of one deployment below ``out_dir``.

    Whenever the data passes a boundary, a multiple of 10 minutes, the pages that burst at
    it are noted. A late row has the boundaries of the 24 hours after it looked at again:
    bursts that are gone are taken out of the store, new ones are added. The alerts are
    then merged anew from the bursts alone. Alerts and corrections reach back
    ``latest_ms``; whoever needs alerts for longer copies them in time.
    """

    def __init__(self, out_dir: str, deviations: float = 2, latest_ms: int = LATEST_MS):
        self.out = out_dir.rstrip("/")
        self.deviations = deviations
        self.log = StateLog(f"{self.out}/state")
        self.hourly = hourly_store(f"{self.out}/hourly", latest_ms)
        self.bursts = WindowStore(f"{self.out}/bursts", "channel string, page string, count long, deviations double",
                                  ANOMALY_SLIDE_MS, latest_ms // ANOMALY_SLIDE_MS + 1)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` body."""
        spark, state, seen = batch.sparkSession, self.log.before(batch.sparkSession, batch_id), Observation()
        lines = spread(batch).observe(seen, F.max(F.unix_millis("ts")).alias("newest"))
        panes = anomaly_panes(parse_edits(lines), PAGE).persist()
        try:
            changed = [r.pane for r in panes.select("pane").distinct().collect()]
            previous = state.get("newest")
            newest = max((t for t in (previous, seen.get["newest"]) if t is not None), default=None)
            if newest is None:
                return
            last = newest // ANOMALY_SLIDE_MS
            hourly = self.hourly.add(panes, state.get("hourly"), batch_id, pane_of(newest))
        finally:
            panes.unpersist()
        runs = changed_boundaries([p for p in changed if p > last - self.bursts.keep_panes], previous, newest)
        state = {**state, "newest": newest, "hourly": hourly}
        if runs:
            state["bursts"] = self._corrected(spark, state, runs, batch_id, last)
            state["side"] = 1 - state.get("side", 1)
            alerts = merged_bursts(self.bursts.table(spark, state["bursts"], last), last)
            alerts.write.mode("overwrite").parquet(f"{self.out}/alerts/side={state['side']}")
        self.log.save(spark, batch_id, state)

    def _corrected(self, spark: SparkSession, state: dict, runs: list[tuple[int, int]], batch_id: int, last: int) -> dict:
        """The store of bursts with those at the boundaries of ``runs`` as they are now."""
        found = bursts(statistics_at(spark, self.hourly, state["hourly"], runs).withColumnRenamed("as_of", "ts"),
                       self.deviations)
        now = found.select((F.unix_millis("ts") / ANOMALY_SLIDE_MS).cast("long").alias("pane"), *PAGE, "count",
                           "deviations", F.lit(1).cast("long").alias("n"))
        before = self.bursts.read(spark, state.get("bursts"), runs[0][0], runs[-1][1]).where(
            within(F.col("pane"), runs)).withColumn("n", -F.col("n"))
        changes = now.unionByName(before).groupBy(*self.bursts.columns).agg(F.sum("n").alias("n")).where("n != 0")
        return self.bursts.add(changes, state.get("bursts"), batch_id, last)

    def table(self, spark: SparkSession) -> DataFrame:
        """The alerts as the last batch has left them."""
        schema = ("channel string, page string, first_boundary timestamp, last_boundary timestamp, boundaries long, "
                  "peak_count long, peak_deviations double, is_open boolean")
        side = self.log.latest(spark).get("side")
        if side is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.out}/alerts/side={side}")


def run_burst_alerts(spark: SparkSession, feed_path: str, out_dir: str, deviations: float = 2,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> BurstAlerts:
    """Keep the alert table below ``out_dir`` current from a landing folder of feed lines."""
    alerts = BurstAlerts(out_dir, deviations)
    feed = read_edit_feed(spark, feed_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    w = feed.writeStream.foreachBatch(alerts.process).option("checkpointLocation", f"{alerts.out}/_checkpoint")
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()
    if available_now:
        q.awaitTermination()
    return alerts
