"""Edit-feed sources: landed feed lines and the channel subscription list."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from feedpulse import schemas
from feedpulse.functions.text import strip_whitespace


def read_edit_feed(spark: SparkSession, path: str, stream: bool = False,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed lines ``(channel, message, ts)``, exactly as stored.

    Nothing is dropped, trimmed or re-encoded; control bytes stay. With
    ``stream=True`` the same folder is read as a file stream, which delivers
    every row once over the run.
    """
    if stream:
        return stream_parquet(spark.readStream.schema(schemas.RAW_MESSAGES), path, max_files_per_trigger)
    return spark.read.schema(schemas.RAW_MESSAGES).parquet(path)


def stream_parquet(reader: DataStreamReader, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a landing folder. A path naming one file is
    watched through its folder, restricted to that file name."""
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def default_channels(spark: SparkSession) -> DataFrame:
    """The six channels subscribed when no list is given."""
    return spark.createDataFrame([(c,) for c in schemas.DEFAULT_CHANNELS], schemas.CHANNELS)


def read_channels(spark: SparkSession, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The subscription list: one row per distinct trimmed line starting with ``#``.

    Lines are trimmed of surrounding white space (so a stray CR or trailing
    space does not hide a channel); blank lines and lines without ``#`` are
    dropped; case is kept. Without a path the six default channels are used.
    ``fmt="text"`` reads a plain one-channel-per-line file; ``fmt="auto"``
    picks Parquet for ``.parquet`` paths and folders, text otherwise.
    """
    if path is None:
        return default_channels(spark)
    if fmt == "auto":
        fmt = "parquet" if path.endswith(".parquet") or os.path.isdir(path) else "text"
    if fmt == "text":
        raw = spark.read.text(path).withColumnRenamed("value", "channel")
    else:
        raw = spark.read.schema(schemas.CHANNELS).parquet(path)
    line = strip_whitespace("channel")
    return (raw.select(line.alias("channel"))
            .where(F.col("channel").startswith("#"))
            .distinct())


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) when the scan comes in fewer splits, e.g. one large
    file with a single row group. Per-row parsing after it then uses every
    core. Scans that already have enough splits are returned unchanged, so on
    a large input this adds nothing. Filters and column pruning still reach
    the scan below the exchange.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
