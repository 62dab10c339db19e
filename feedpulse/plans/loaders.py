"""Loading the landed tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators.edits import parse_edits
from feedpulse.session import table_path
from feedpulse.sources import read_activity_polls, read_channels, read_edit_feed, read_roster_pages
from feedpulse.sources.feed import spread


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines as the scan deals them out."""
    return read_edit_feed(spark, table_path(tables_dir, "raw_messages"))


def raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines to be parsed, on all cores even if they come from one large file."""
    return spread(feed(spark, tables_dir))


def edits(spark: SparkSession, tables_dir: str, ascii_only: bool = True) -> DataFrame:
    return parse_edits(raw_messages(spark, tables_dir), ascii_only)


def channels(spark: SparkSession, tables_dir: str | None) -> DataFrame:
    return read_channels(spark, None if tables_dir is None else table_path(tables_dir, "channels"))


def polls(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    p = read_activity_polls(spark, table_path(tables_dir, "polls"), distinct=False)
    p = spread(p)
    return p.dropDuplicates(["username", "poll_seq"]) if distinct else p


def roster_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_roster_pages(spark, table_path(tables_dir, "roster_pages"))
