"""The member-activity application on Structured Streaming.

Poll responses stream in; bodies are parsed on the executors, then grouped by
member into a stateful step. Its checkpointed state holds the polls that raised
the member's high-water mark (highest valid event id seen), in ``poll_seq``
order. A poll's events above the mark of the polls before it are emitted at
once, whatever has or has not landed. When a poll lands below ones already
processed, ``floor`` rows take back the events of later polls that it has shown
first. :func:`corrected_activity` applies them, so the activity table holds the
same events however the polls were split into micro-batches, whichever are
missing, and across restarts.
"""

from __future__ import annotations

import argparse
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedpulse import schemas
from feedpulse.functions.timecols import DAY_MS
from feedpulse.operators.activity import leaderboard_lines, poll_events, top_members
from feedpulse.operators.roster import member_activity
from feedpulse.sources import read_activity_polls, read_roster_pages
from feedpulse.streaming.activity_windows import ActivityWindowStore

STATE_SCHEMA = ("seqs array<long>, tops array<long>, times array<long>, first_seq long, first_time long, "
                "first_ids array<long>, first_types array<string>")
_COLUMNS = ["kind", "id", "event_type", "time", "poll_seq"]
OUTPUT_SCHEMA = "kind string, id long, event_type string, time long, poll_seq long, username string"
ACTIVITY_ROWS = "id long, username string, event_type string, ts timestamp, poll_seq long, kind string"
NO_MARK = -1


def _advance(primed: bool):
    """The per-member state update; polls may come in any order and repeat.

    ``seqs`` and ``tops`` both rise: the polls that raised the mark, and the mark
    after each. Only they can have events in the table, so a late poll concerns
    the steps after it up to the first whose top is higher. The first poll's
    events wait in the state (one response), in case an earlier poll lands.
    """

    def advance(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seqs, tops, times, first, first_time, first_ids, first_types = (
            state.get if state.exists else ([], [], [], None, None, [], []))
        seqs, tops, times = list(seqs), list(tops), list(times)
        latest = None
        for chunk in chunks:
            rows = []

            def emit(ids, types, mark, time, seq):
                rows.extend(("event", i, t, time, seq) for i, t in zip(ids, types) if i > mark)

            for seq, time, ids, types in chunk.sort_values("poll_seq")[
                    ["poll_seq", "time", "ids", "types"]].itertuples(index=False, name=None):
                latest = time if latest is None else max(latest, time)
                at = bisect_left(seqs, seq)
                if at < len(seqs) and seqs[at] == seq:
                    continue
                ids, types = [int(i) for i in ids], list(types)
                mark = tops[at - 1] if at else NO_MARK
                top = max(ids, default=NO_MARK)
                if top > mark:
                    end = bisect_left(tops, top + 1, at)
                    rows.extend(("floor", top, None, times[i], seqs[i]) for i in range(at, min(end + 1, len(seqs))))
                    seqs[at:end], tops[at:end], times[at:end] = [seq], [top], [time]
                if first is None or seq < first:
                    if primed:
                        emit(first_ids, first_types, top, first_time, first)
                        first_ids, first_types = ids, types
                    first, first_time = seq, time
                    if primed:
                        continue
                emit(ids, types, mark, time, seq)
            yield pd.DataFrame(rows, columns=_COLUMNS).assign(username=key[0])
        state.update((seqs, tops, times, first, first_time, first_ids, first_types))
        yield pd.DataFrame([("poll", None, None, latest, None)], columns=_COLUMNS).assign(username=key[0])

    return advance


def new_activity_stream(polls: DataFrame, primed: bool = True) -> DataFrame:
    """Streaming new-activity detection: the activity columns and ``kind``.

    ``event`` rows are new events. A ``floor`` row says that the events of its
    poll up to its ``id`` were first shown by an earlier poll, which landed later.
    A ``poll`` row carries the latest poll time of one member and batch.
    """
    seen = poll_events(polls).where(F.col("poll_seq").isNotNull() & F.col("ts").isNotNull()).select(
        "username", "poll_seq", F.unix_micros("ts").alias("time"),
        F.col("events.id").alias("ids"), F.col("events.event_type").alias("types"))
    rows = seen.groupBy("username").applyInPandasWithState(
        _advance(primed), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return rows.withColumn("ts", F.timestamp_micros("time")).select(*schemas.ACTIVITY_COLUMNS, "kind")


def corrected_activity(rows: DataFrame) -> DataFrame:
    """The new events among written ``event`` and ``floor`` rows."""
    floors = (rows.where(F.col("kind") == "floor").groupBy("username", "poll_seq")
              .agg(F.max("id").alias("floor")))
    return (rows.where(F.col("kind") == "event").join(floors, ["username", "poll_seq"], "left")
            .where(F.col("floor").isNull() | (F.col("id") > F.col("floor")))
            .select(*schemas.ACTIVITY_COLUMNS))


def read_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """The activity table that :func:`run_activity_ingest` keeps below ``out_dir``."""
    return corrected_activity(spark.read.schema(ACTIVITY_ROWS).parquet(f"{out_dir.rstrip('/')}/activity"))


def run_activity_ingest(spark: SparkSession, polls_path: str, out_dir: str, primed: bool = True,
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Append each member's new events, and corrections of earlier ones, to
    ``<out>/activity`` (a Parquet file sink, exactly once with the checkpoint);
    :func:`read_activity` reads the table."""
    out = out_dir.rstrip("/")
    polls = read_activity_polls(spark, polls_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    w = (new_activity_stream(polls, primed).where(F.col("kind") != "poll")
         .writeStream.format("parquet").outputMode("append").partitionBy("kind")
         .option("checkpointLocation", f"{out}/_checkpoint"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    q = w.start(f"{out}/activity")
    if available_now:
        q.awaitTermination()
    return q


class ActivityApp:
    """New events of roster members and a 24-hour leaderboard report kept current.

    Per micro-batch the counts of new events go into an :class:`ActivityWindowStore`,
    which forgets what the window has left behind. ``T`` is the end of the 10-second pane
    holding the latest poll time read; members are kept when they were on a roster in
    force at the time of the poll (rosters are re-read each batch, so a new fetch takes
    effect at once); the top 20 of ``[T - 24 h, T)`` replace the leaderboard table and the
    text report.
    """

    def __init__(self, out_dir: str, roster_pages_path: str, k: int = 20, window_ms: int = DAY_MS):
        self.out = out_dir.rstrip("/")
        self.roster_pages_path = roster_pages_path
        self.k = k
        self.windows = ActivityWindowStore(self.out, window_ms)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self.windows.process(batch, batch_id)
        if self.windows.as_of_ms(spark) is None:
            return
        members = member_activity(self.windows.polls(spark), read_roster_pages(spark, self.roster_pages_path))
        board = top_members(members.groupBy("username").agg(F.sum("count").alias("count")), self.k).persist()
        try:
            board.write.mode("overwrite").parquet(f"{self.out}/leaderboard")
            (leaderboard_lines(board).orderBy("rank").coalesce(1).select("line")
             .write.mode("overwrite").text(f"{self.out}/report"))
        finally:
            board.unpersist()

    def start(self, polls: DataFrame, primed: bool = True, available_now: bool = True):
        return self.windows.start(polls, primed, available_now, self.process)

    def leaderboard(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out}/leaderboard")


def run_activity_app(spark: SparkSession, polls_path: str, roster_pages_path: str, out_dir: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> ActivityApp:
    """Run the member-activity application over landed polls and roster pages."""
    app = ActivityApp(out_dir, roster_pages_path)
    polls = read_activity_polls(spark, polls_path, stream=True, max_files_per_trigger=max_files_per_trigger)
    q = app.start(polls, available_now=available_now)
    if available_now:
        q.awaitTermination()
    return app


def distinct_poll_stream(polls: DataFrame) -> DataFrame:
    """A stream of poll responses with copies dropped: one row per
    ``(username, poll_seq)`` over the whole run, kept in checkpointed state."""
    return polls.dropDuplicates(["username", "poll_seq"])


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Run the member-activity streaming application.")
    ap.add_argument("--polls", required=True, help="landing folder of poll responses (Parquet)")
    ap.add_argument("--rosters", required=True, help="roster page responses (Parquet)")
    ap.add_argument("--out", required=True, help="folder for tables, the report and the checkpoint")
    ap.add_argument("--continuous", action="store_true", help="keep running every 10 seconds")
    a = ap.parse_args(argv)
    from feedpulse.session import build_session
    spark = build_session()
    run_activity_app(spark, a.polls, a.rosters, a.out, available_now=not a.continuous)
    if a.continuous:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
