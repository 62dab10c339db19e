"""Member-activity sources: landed poll responses and roster pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse import schemas
from feedpulse.sources.feed import stream_parquet


def read_activity_polls(spark: SparkSession, path: str, stream: bool = False,
                        distinct: bool = True,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Poll responses ``(username, poll_seq, ts, status, body)``.

    A response that landed twice is the same ``(username, poll_seq)`` row;
    with ``distinct`` (the default) it appears once, at the cost of a shuffle
    on the poll key that carries the bodies. Consumers that parse the bodies
    first pass ``distinct=False`` and drop copies on the much smaller parsed
    rows instead. As a stream rows are returned as they land; wrap the stream
    in :func:`feedpulse.streaming.activity_app.distinct_poll_stream` to drop
    copies there.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # a repeated key does not spoil a body
    if stream:
        return stream_parquet(spark.readStream.schema(schemas.POLLS), path, max_files_per_trigger)
    df = spark.read.schema(schemas.POLLS).parquet(path)
    return df.dropDuplicates(["username", "poll_seq"]) if distinct else df


def read_roster_pages(spark: SparkSession, path: str) -> DataFrame:
    """Paged member-list responses, one row per distinct ``(fetch_id, page_no)``."""
    return spark.read.schema(schemas.ROSTER_PAGES).parquet(path).dropDuplicates(["fetch_id", "page_no"])
