"""Reading published payloads back into rows (for checks and replays)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EDIT_ARRAY = ("array<struct<channel:string,comment:string,diff:string,page:string,"
              "timestamp:bigint,username:string>>")
ANOMALY_ARRAY = ("array<struct<channel:string,page:string,mean:double,standard_deviation:double,"
                 "timestamp:bigint,count:bigint>>")


def latest(published: DataFrame) -> DataFrame:
    """The envelope of the latest ``as_of`` (the later batch wins a tie)."""
    return published.orderBy(F.col("as_of").desc(), F.col("batch_id").desc()).limit(1)


def channel_ranking(published: DataFrame) -> DataFrame:
    """``(rank, channel, count)`` from the latest channel-count envelope."""
    body = F.from_json("payload", "struct<timestamp:bigint,page_edits:array<struct<channel:string,count:bigint>>>")
    return (latest(published).select(F.posexplode(body["page_edits"]).alias("pos", "e"))
            .select((F.col("pos") + 1).cast("int").alias("rank"), "e.channel", "e.count"))


def top_list(published: DataFrame, key: str, item: str) -> DataFrame:
    """``(channel, rank, item, count)`` from the latest top-list envelope."""
    body = F.from_json("payload", f"struct<timestamp:bigint,{key}:array<struct<channel:string,"
                                  f"{item}:string,count:bigint>>>")
    rows = latest(published).select(F.posexplode(body[key]).alias("pos", "e"))
    rank = F.row_number().over(Window.partitionBy("e.channel").orderBy("pos"))
    return rows.select("e.channel", rank.cast("int").alias("rank"), f"e.{item}", "e.count")


def edits(published: DataFrame) -> DataFrame:
    """Edit objects of published log or vandalism arrays, with ``ts``."""
    return (published.select(F.explode(F.from_json("payload", EDIT_ARRAY)).alias("e"))
            .select("e.channel", "e.page", "e.diff", "e.username", "e.comment",
                    F.timestamp_millis("e.timestamp").alias("ts"), "e.timestamp"))


def anomalies(published: DataFrame) -> DataFrame:
    """Anomaly objects of all published arrays, keyed by their instant. An instant
    that late rows have had published again counts as its last batch gave it."""
    last = published.groupBy("as_of").agg(F.max("batch_id").alias("batch_id"))
    return (published.join(last, ["as_of", "batch_id"]).select(F.explode(F.from_json("payload", ANOMALY_ARRAY)).alias("e"))
            .select(F.timestamp_millis("e.timestamp").alias("as_of"), "e.channel", "e.page",
                    "e.mean", "e.standard_deviation", "e.count"))


def read_route(spark: SparkSession, root: str, route: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{route}")
