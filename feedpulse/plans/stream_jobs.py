"""The streaming applications and table-writing jobs, run over a folder of
landed tables. Each run works in a new folder below the session's shared
checkpoint root and returns what it wrote or published, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import roster as R
from feedpulse.session import scratch_path, table_path
from feedpulse.sources import read_roster_pages
from feedpulse.streaming import published as PUB
from feedpulse.streaming.activity_app import read_activity, run_activity_app, run_activity_ingest
from feedpulse.streaming.activity_archive import run_activity_archive
from feedpulse.streaming.activity_windows import run_activity_window_store
from feedpulse.streaming.burst_alerts import run_burst_alerts
from feedpulse.streaming.edit_app import (ROUTE_ANOMALIES, ROUTE_CHANNEL_COUNTS, ROUTE_TOP_PAGES,
                                          ROUTE_VANDALISM, Outputs, run_edit_feed)
from feedpulse.streaming.moderation_log import read_moderation_log, run_moderation_log
from feedpulse.streaming.page_windows import run_page_window_store


def _feed(tables_dir: str) -> str:
    return table_path(tables_dir, "raw_messages")


def edit_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole edit-feed application on the subscribed channels; returns
    the channel ranking it published last."""
    out = scratch_path(spark, "edit-stream")
    app = run_edit_feed(spark, _feed(tables_dir), out, table_path(tables_dir, "channels"))
    return PUB.channel_ranking(PUB.read_route(spark, app.transport.root, ROUTE_CHANNEL_COUNTS))


def edit_log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams every feed line into the edit-log table; returns the table."""
    out = scratch_path(spark, "edit-log")
    app = run_edit_feed(spark, _feed(tables_dir), out, subscribe=False,
                        outputs=Outputs(vandalism=False, counts=False, anomalies=False))
    return app.edit_log(spark)


def edit_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams every feed line; returns the quarantine table of unparsable lines."""
    out = scratch_path(spark, "edit-quarantine")
    app = run_edit_feed(spark, _feed(tables_dir), out, subscribe=False,
                        outputs=Outputs(log=False, vandalism=False, counts=False, anomalies=False))
    return app.quarantine(spark)


def vandalism_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes each batch's vandalism reverts; returns everything published."""
    out = scratch_path(spark, "vandalism-stream")
    app = run_edit_feed(spark, _feed(tables_dir), out, subscribe=False,
                        outputs=Outputs(log=False, quarantine=False, counts=False, anomalies=False))
    return PUB.edits(PUB.read_route(spark, app.transport.root, ROUTE_VANDALISM))


def anomalies_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes page rate statistics at every 10-minute boundary passed;
    returns all published statistics."""
    out = scratch_path(spark, "anomalies-stream")
    app = run_edit_feed(spark, _feed(tables_dir), out, subscribe=False,
                        outputs=Outputs(log=False, quarantine=False, vandalism=False, counts=False))
    return PUB.anomalies(PUB.read_route(spark, app.transport.root, ROUTE_ANOMALIES))


def top_lists_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publishes top pages and users on every slide; returns the last top pages."""
    out = scratch_path(spark, "top-lists-stream")
    app = run_edit_feed(spark, _feed(tables_dir), out, subscribe=False,
                        outputs=Outputs(log=False, quarantine=False, vandalism=False, anomalies=False))
    return PUB.top_list(PUB.read_route(spark, app.transport.root, ROUTE_TOP_PAGES), "top_pages", "page")


def activity_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams polls into the activity table of new events; returns the table."""
    out = scratch_path(spark, "activity-ingest")
    run_activity_ingest(spark, table_path(tables_dir, "polls"), out)
    return read_activity(spark, out)


def activity_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member-activity application; returns the last leaderboard it wrote."""
    out = scratch_path(spark, "activity-stream")
    app = run_activity_app(spark, table_path(tables_dir, "polls"), table_path(tables_dir, "roster_pages"), out)
    return app.leaderboard(spark)


def edit_burst_alerts_job(spark: SparkSession, tables_dir: str, deviations: float = 2) -> DataFrame:
    """Streams the feed and keeps one alert per unbroken burst of a page; returns the alerts."""
    return run_burst_alerts(spark, _feed(tables_dir), scratch_path(spark, "burst-alerts"), deviations).table(spark)


def edit_window_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the feed into a store of page edit counts that forgets what no 24-hour
    window needs; returns the store's content."""
    return run_page_window_store(spark, _feed(tables_dir), scratch_path(spark, "page-windows")).table(spark)


def activity_window_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams polls into a store of new-activity counts for the leaderboard's 24 hours,
    which never forgets what a member has shown; returns the store's content."""
    out = scratch_path(spark, "activity-windows")
    return run_activity_window_store(spark, table_path(tables_dir, "polls"), out).table(spark)


def activity_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams polls into a lasting archive of every member event, with its repository,
    action and time; returns the archive."""
    return run_activity_archive(spark, table_path(tables_dir, "polls"), scratch_path(spark, "activity-archive")).table(spark)


def moderation_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams the feed's blocks, deletions, uploads and other log actions into a table;
    returns the table."""
    out = scratch_path(spark, "moderation-log")
    run_moderation_log(spark, _feed(tables_dir), out)
    return read_moderation_log(spark, out)


def roster_refresh_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Writes each org's roster from its latest fetch, replacing the table;
    returns the written table."""
    path = out_path or scratch_path(spark, "roster")
    roster = R.roster_as_of(read_roster_pages(spark, table_path(tables_dir, "roster_pages")), None)
    roster.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("org", "login", "fetch_id", "fetched_at")


__all__ = ["edit_stream_job", "edit_log_archive", "edit_reject_quarantine", "vandalism_stream",
           "anomalies_stream", "top_lists_stream", "activity_ingest_job", "activity_stream_job",
           "edit_burst_alerts_job", "edit_window_store_job", "activity_window_store_job", "activity_archive_job",
           "moderation_log_job", "roster_refresh_job"]
