"""Counts of members' new activity, kept for as long as a trailing window needs them.

The state of a member holds only the polls of the window, each with the event ids that
it was first to show, and one mark for all polls before. So neither the state nor the
work of a micro-batch grows with a member's history, and an event seen before a long
silence is not counted again. A poll that lands late takes back what later polls were
wrongly credited with.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedpulse.functions.timecols import DAY_MS, SECOND_MS
from feedpulse.operators.activity import poll_events
from feedpulse.sources import read_activity_polls
from feedpulse.streaming.window_store import StateLog, WindowStore

PANE_MS = 10 * SECOND_MS
NO_MARK = -1
STATE_SCHEMA = ("first long, mark long, seqs array<long>, times array<long>, tops array<long>, "
                "sizes array<long>, ids array<long>")


def _changed_counts(primed: bool, keep_us: int):
    """The per-member state update: how many events each poll counts more, or fewer."""

    def update(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, mark, polls = None, NO_MARK, {}
        if state.exists:
            first, mark, seqs, times, tops, sizes, ids = state.get
            ids = iter(ids)
            polls = {seq: (time, top, [next(ids) for _ in range(size)])
                     for seq, time, top, size in zip(seqs, times, tops, sizes)}

        def counted() -> dict:
            return {seq: (time, 0 if primed and seq == first else len(new)) for seq, (time, _, new) in polls.items()}

        before, latest = counted(), None
        for chunk in chunks:
            for seq, time, ids in chunk[["poll_seq", "time", "ids"]].itertuples(index=False, name=None):
                latest = time if latest is None else max(latest, time)
                first = seq if first is None else min(first, seq)
                if seq in polls or not len(ids):
                    continue
                ids = [int(i) for i in ids]
                top, shown = max(ids), max([mark, *(t for s, (_, t, _) in polls.items() if s < seq)])
                for later, (at, its_top, new) in polls.items():
                    if later > seq:
                        polls[later] = (at, its_top, [i for i in new if i > top])
                polls[seq] = (time, top, [i for i in ids if i > shown])
        rows = [(time, n - before.get(seq, (0, 0))[1]) for seq, (time, n) in counted().items()]
        gone = [seq for seq, (time, _, _) in polls.items() if time < max([latest, *(p[0] for p in polls.values())]) - keep_us]
        mark = max([mark, *(polls.pop(seq)[1] for seq in gone)])
        seqs = sorted(polls)
        times, tops, new = zip(*(polls[s] for s in seqs)) if seqs else ((), (), ())
        state.update((first, mark, seqs, list(times), list(tops), [len(n) for n in new], [i for n in new for i in n]))
        rows = [(latest, 0), *(row for row in rows if row[1])]
        yield pd.DataFrame(rows, columns=["time", "n"]).assign(username=key[0])

    return update


def new_activity_counts(polls: DataFrame, primed: bool = True, window_ms: int = DAY_MS) -> DataFrame:
    """A stream of changes: ``n`` new events more (or fewer) of a member at a poll time, in
    microseconds. Each member polled has a row at its latest time in every micro-batch."""
    seen = poll_events(polls).select("username", "poll_seq", F.unix_micros("ts").alias("time"),
                                     F.col("events.id").alias("ids"))
    return seen.groupBy("username").applyInPandasWithState(
        _changed_counts(primed, (window_ms + PANE_MS) * 1000), "time long, n long, username string", STATE_SCHEMA,
        "append", GroupStateTimeout.NoTimeout)


class ActivityWindowStore:
    """New events per member in panes of 10 seconds, for the pane of the latest poll and
    those before it that a window ending with it covers."""

    def __init__(self, out_dir: str, window_ms: int = DAY_MS, merge_every: int = 12):
        self.out = out_dir.rstrip("/")
        self.window_ms = window_ms
        self.log = StateLog(f"{self.out}/state")
        self.store = WindowStore(f"{self.out}/counts", "username string, time long", PANE_MS,
                                 window_ms // PANE_MS, merge_every)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` body for :func:`new_activity_counts`."""
        spark, state = batch.sparkSession, self.log.before(batch.sparkSession, batch_id)
        batch.persist()
        try:
            times = [t for t in (state.get("newest"), batch.agg(F.max("time")).first()[0]) if t is not None]
            if times:
                newest = max(times)
                counts = batch.where("n != 0").withColumn("pane", F.floor(F.col("time") / (PANE_MS * 1000)))
                counts = self.store.add(counts, state.get("counts"), batch_id, newest // (PANE_MS * 1000))
                self.log.save(spark, batch_id, {"newest": newest, "counts": counts})
        finally:
            batch.unpersist()

    def as_of_ms(self, spark: SparkSession) -> int | None:
        """The end of the pane that holds the latest poll; null before the first one."""
        newest = self.log.latest(spark).get("newest")
        return None if newest is None else (newest // (PANE_MS * 1000) + 1) * PANE_MS

    def polls(self, spark: SparkSession) -> DataFrame:
        """``username, ts, count`` of every poll in the window that showed new events."""
        state = self.log.latest(spark)
        rows = self.store.table(spark, state.get("counts"), state.get("newest", 0) // (PANE_MS * 1000))
        return rows.select("username", F.timestamp_micros("time").alias("ts"), F.col("n").alias("count"))

    def table(self, spark: SparkSession) -> DataFrame:
        """``pane_start, username, count`` of every pane in the window with new events."""
        pane = F.floor(F.unix_millis("ts") / PANE_MS) * PANE_MS
        return self.polls(spark).groupBy(F.timestamp_millis(pane).alias("pane_start"), "username").agg(
            F.sum("count").alias("count"))

    def start(self, polls: DataFrame, primed: bool = True, available_now: bool = True, process=None):
        w = (new_activity_counts(polls, primed, self.window_ms).writeStream.foreachBatch(process or self.process)
             .option("checkpointLocation", f"{self.out}/_checkpoint"))
        return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()


def run_activity_window_store(spark: SparkSession, polls_path: str, out_dir: str, available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> ActivityWindowStore:
    """Keep the store below ``out_dir`` current from a landing folder of poll responses."""
    store = ActivityWindowStore(out_dir)
    q = store.start(read_activity_polls(spark, polls_path, stream=True, max_files_per_trigger=max_files_per_trigger),
                    available_now=available_now)
    if available_now:
        q.awaitTermination()
    return store
