"""A lasting table of log actions, which the edit feed carries among its edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators.edits import moderation_log, rejected_edits
from feedpulse.sources import read_edit_feed


def run_moderation_log(spark: SparkSession, feed_path: str, out_dir: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None):
    """Append the log actions of landed feed lines to ``<out>/log``, each line's once: the
    file sink and the checkpoint together leave out what a failed batch has written."""
    out = out_dir.rstrip("/")
    feed = read_edit_feed(spark, feed_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    w = (moderation_log(rejected_edits(feed)).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{out}/_checkpoint"))
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start(f"{out}/log")
    if available_now:
        q.awaitTermination()
    return q


def read_moderation_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table that :func:`run_moderation_log` keeps below ``out_dir``."""
    schema = ("channel string, log_type string, action string, username string, target string, details string, "
              "ts timestamp")
    return spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/log")
