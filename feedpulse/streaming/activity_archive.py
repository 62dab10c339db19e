"""A lasting archive of every member event that polls have shown, once each.

Event ids rise with time, so the archive lies in blocks of ids and a micro-batch only
merges its events into the few newest blocks, however large the archive is. A merge
writes the other one of a block's two sides, and the state saved last says which sides
are valid (:class:`StateLog`); a batch that is replayed after a failure starts from
what the batch before it has left. Every row keeps the numbers of the polls it comes
from, so the order in which polls land makes no difference.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.operators.activity import activity_elements
from feedpulse.sources import read_activity_polls
from feedpulse.streaming.window_store import StateLog

#: Ids of a block, as a power of two.
BLOCK_BITS = 20
FIELDS = {"created": "created_at", "repo": "repo.name", "action": "payload.action", "ref_type": "payload.ref_type"}
SCHEMA = ("username string, id long, first struct<poll_seq: long, ts: timestamp>, "
          "last struct<poll_seq: long, place: int, event_type: string, created_at: timestamp, repo: string, "
          "action: string, ref_type: string>")


def utc_time(text: Column) -> Column:
    """The time of a string written exactly like ``2026-03-02T07:05:09Z``; null for others
    and for times that do not exist."""
    exact = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z")
    return F.when(exact, F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def _merged(rows: DataFrame) -> DataFrame:
    """One row per event: the first poll that shows it, and its fields in the last one."""
    return rows.groupBy("username", "id").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def observed_events(polls: DataFrame) -> DataFrame:
    """The events of some polls as rows of the archive. Of an event that a poll repeats,
    the first element counts."""
    events = activity_elements(polls, FIELDS).where(F.col("reason").isNull())
    last = F.struct("poll_seq", (-F.col("pos")).alias("place"), "event_type", utc_time(F.col("created")).alias("created_at"),
                    "repo", "action", "ref_type")
    return _merged(events.select("username", "id", F.struct("poll_seq", "ts").alias("first"), last.alias("last")))


class ActivityArchive:
    """The archive below a folder. State: the valid side of each block."""

    def __init__(self, out_dir: str):
        self.out = out_dir.rstrip("/")
        self.log = StateLog(f"{self.out}/state")

    def _read(self, spark: SparkSession, sides: dict[str, int]) -> DataFrame:
        paths = [f"{self.out}/events/block={block}/side={side}" for block, side in sides.items()]
        return spark.read.schema(SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, block = batch.sparkSession, F.shiftright("id", BLOCK_BITS)
        sides = self.log.before(spark, batch_id)
        new = observed_events(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [str(row[0]) for row in new.select(block).distinct().collect()]
            if touched:
                turned = {b: 1 - sides.get(b, 1) for b in touched}
                old = self._read(spark, {b: sides[b] for b in touched if b in sides})
                side = F.create_map(*(F.lit(x) for b, s in turned.items() for x in (int(b), s)))
                (_merged(old.unionByName(new)).withColumn("block", block).withColumn("side", side[F.col("block")])
                 .hint("rebalance", "block").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("block", "side").parquet(f"{self.out}/events"))
                sides = sides | turned
            self.log.save(spark, batch_id, sides)
        finally:
            new.unpersist()

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per member and event id, with the time of the first poll that showed it."""
        return self._read(spark, self.log.latest(spark)).select(
            "username", "id", "last.event_type", "last.created_at", "last.repo", "last.action", "last.ref_type",
            F.col("first.ts").alias("first_seen"))


def run_activity_archive(spark: SparkSession, polls_path: str, out_dir: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> ActivityArchive:
    """Add the events of landed polls to the archive below ``out_dir``, going on where the
    last run has stopped."""
    archive = ActivityArchive(out_dir)
    polls = read_activity_polls(spark, polls_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    w = polls.writeStream.foreachBatch(archive.process).option("checkpointLocation", f"{archive.out}/_checkpoint")
    q = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()
    if available_now:
        q.awaitTermination()
    return archive
