"""Pane counts of a sliding window, kept by a streaming job in bounded storage.

Counts of an hour lie together in one folder. Most micro-batches only add a small file
of their own; every ``merge_every`` batches these are merged into the hours they
concern, and hours that no window needs any more are emptied. Folders are reused in
turn, so their number depends on the length of the window alone.

A merge writes the other one of an hour's two sides, and what is valid stands in the
state that the job saves last (:class:`StateLog`). A batch that is replayed after a
failure thus starts from what the batch before it has left.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedpulse.functions.timecols import HOUR_MS

NOTHING = {"hours": [], "recent": [], "changed": []}


class StateLog:
    """What a job knows after each of its last few micro-batches, as small JSON values."""

    KEPT = 3

    def __init__(self, path: str):
        self.path = path
        self._last = (None, {})

    def before(self, spark: SparkSession, batch_id: int) -> dict:
        """The state that the batches before ``batch_id`` have left, also for a replayed batch."""
        if self._last[0] != batch_id - 1:
            self._last = self._read(spark, F.col("batch_id") < batch_id)
        return self._last[1]

    def latest(self, spark: SparkSession) -> dict:
        return self._read(spark, F.lit(True))[1]

    def save(self, spark: SparkSession, batch_id: int, state: dict) -> None:
        row = spark.createDataFrame([(batch_id, json.dumps(state))], "batch_id long, state string")
        row.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/slot={batch_id % self.KEPT}")
        self._last = (batch_id, state)

    def _read(self, spark: SparkSession, which) -> tuple[int | None, dict]:
        try:
            states = spark.read.schema("batch_id long, state string").parquet(self.path).where(which)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            return None, {}
        row = states.orderBy(F.col("batch_id").desc()).first()
        return (row.batch_id, json.loads(row.state)) if row else (None, {})


@dataclass(frozen=True)
class WindowStore:
    """Counts ``n`` per ``pane`` (a whole number that rises with time) and key columns.

    ``keys`` gives their names and types. The newest ``keep_panes`` panes stay. All
    methods take or return the part of the job's state that describes this store.
    """

    root: str
    keys: str
    pane_ms: int
    keep_panes: int
    merge_every: int = 12

    @property
    def schema(self) -> str:
        return f"pane long, {self.keys}, n long"

    @property
    def columns(self) -> list[str]:
        return ["pane", *StructType.fromDDL(self.keys).names]

    @property
    def _per_hour(self) -> int:
        return HOUR_MS // self.pane_ms

    @property
    def _slots(self) -> int:
        """More than there can be live hours, so that no two of them share a folder."""
        return self.keep_panes // self._per_hour + 3

    def _slot(self, hour: int) -> int:
        return hour % self._slots

    def _hour_path(self, hour: int, side: int) -> str:
        return f"{self.root}/hours/slot={self._slot(hour)}/side={side}"

    def _recent_path(self, batch_id: int) -> str:
        return f"{self.root}/recent/slot={batch_id % (2 * self.merge_every)}"

    def add(self, counts: DataFrame, state: dict | None, batch_id: int, newest_pane: int) -> dict:
        """Adds a batch's ``counts``; those of expired panes add nothing."""
        state = state or NOTHING
        first_hour = (newest_pane - self.keep_panes + 1) // self._per_hour
        hour = F.floor(F.col("pane") / self._per_hour)
        live = counts.select(*self.columns, "n").where(hour >= first_hour).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changed = {r[0] for r in live.select(hour).distinct().collect()}
            if state["hours"] and len(state["recent"]) < self.merge_every - 1:
                if not changed:
                    return state
                live.hint("rebalance").write.mode("overwrite").parquet(self._recent_path(batch_id))
                return {"hours": state["hours"], "recent": [*state["recent"], batch_id],
                        "changed": sorted(changed.union(state["changed"]))}
            return self._merged(live, state, changed.union(state["changed"]), first_hour)
        finally:
            live.unpersist()

    def _merged(self, live: DataFrame, state: dict, changed: set[int], first_hour: int) -> dict:
        spark, hour = live.sparkSession, F.floor(F.col("pane") / self._per_hour)
        changed = {h for h in changed if h >= first_hour}
        used = {self._slot(h): side for h, side in state["hours"]}
        sides = {self._slot(h): 1 - used.get(self._slot(h), 1) for h in changed}
        old = [self._hour_path(h, side) for h, side in state["hours"] if h in changed]
        paths = old + [self._recent_path(b) for b in state["recent"]]
        if paths:
            live = live.unionByName(spark.read.schema(self.schema).parquet(*paths))
        emptied = [(self._slot(h), side) for h, _ in state["hours"] if h < first_hour and self._slot(h) not in sides
                   for side in (0, 1)]
        if sides:
            side_of = F.create_map(*(F.lit(x) for pair in sides.items() for x in pair))
            slot = F.pmod(hour, F.lit(self._slots)).cast("int")
            rows = (live.where(hour >= first_hour).groupBy(*self.columns).agg(F.sum("n").alias("n"))
                    .withColumn("slot", slot).withColumn("side", side_of[F.col("slot")]))
        else:
            rows = spark.createDataFrame([], f"{self.schema}, slot int, side int")
        if emptied:  # one row that no reader asks for takes the place of an expired hour
            gone = spark.createDataFrame(emptied, "slot int, side int")
            rows = rows.unionByName(gone, allowMissingColumns=True)
        (rows.hint("rebalance", "slot").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot", "side").parquet(f"{self.root}/hours"))
        kept = [[h, side] for h, side in state["hours"] if h >= first_hour and h not in changed]
        return {"hours": sorted(kept + [[h, sides[self._slot(h)]] for h in changed]), "recent": [], "changed": []}

    def read(self, spark: SparkSession, state: dict | None, first_pane: int, last_pane: int) -> DataFrame:
        """Counts of the given panes. A key may have several rows of a pane, to be summed."""
        state = state or NOTHING
        hours = range(first_pane // self._per_hour, last_pane // self._per_hour + 1)
        paths = [self._hour_path(h, side) for h, side in state["hours"] if h in hours]
        paths += [self._recent_path(b) for b in state["recent"]]
        if not paths:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*paths).where(F.col("pane").between(first_pane, last_pane))

    def table(self, spark: SparkSession, state: dict | None, newest_pane: int) -> DataFrame:
        """One row per live pane and key whose count is not zero."""
        rows = self.read(spark, state, newest_pane - self.keep_panes + 1, newest_pane)
        return rows.groupBy(*self.columns).agg(F.sum("n").alias("n")).where("n != 0")
