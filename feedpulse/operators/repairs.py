"""What vandalism reverts have undone: an as-of join that stays parallel on busy pages.

The edit undone is the latest earlier one of the page by another user. Of all edits
before an instant only two can be it: the latest, and the latest by anybody but its
author. Both come out of ordered scans of one page and hour each; per hour they are all
that later hours need, so a second scan over one or two rows per hour carries them on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.text import filter_characters
from feedpulse.functions.timecols import HOUR_MS
from feedpulse.operators.edits import english_edits, is_vandalism_revert
from feedpulse.session import materialized

PAGE = ["channel", "page"]


def _with_latest(rows: DataFrame, part: list[str], order: list) -> DataFrame:
    """Adds ``latest``, the last non-null ``edit`` up to each row, and ``other``, the last
    one before it by another user."""
    upto = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("edit", ignorenulls=True).over(before)
    return (rows.withColumn("previous", previous).withColumn("latest", F.last("edit", ignorenulls=True).over(upto))
            .withColumn("turn", F.when(F.col("previous.username") != F.col("edit.username"), F.col("previous")))
            .withColumn("other", F.last("turn", ignorenulls=True).over(upto))
            .withColumn("number", F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
            .drop("previous", "turn"))


def _last_state(rows: DataFrame, part: list[str]) -> DataFrame:
    state = F.max_by(F.struct("latest", "other"), "number").alias("state")
    return rows.groupBy(*part).agg(state).select(*part, "state.latest", "state.other")


def vandalism_repair_times(edits: DataFrame, block_ms: int = HOUR_MS) -> DataFrame:
    """One row per vandalism revert with the edit it undid, ``undone_username``,
    ``undone_diff`` and ``undone_ts``, and how many ``seconds`` that edit stood.

    That is the latest edit of the channel and page before the revert, by another user and
    itself no vandalism revert; of several at one time the one with the lowest username,
    then diff. Without one the four columns are null.
    """
    edit = F.struct("username", "diff", "ts")
    rows = english_edits(edits).select(
        *PAGE, "username", "diff", "ts", F.floor(F.unix_millis("ts") / block_ms).alias("block"),
        F.when(~is_vandalism_revert(), edit).alias("edit"))
    # At one time reverts come first, as they can't undo what is not older; the best edit comes last.
    order = ["ts", F.col("edit").isNotNull(), F.col("username").desc(), F.col("diff").desc()]
    scanned = _with_latest(rows, [*PAGE, "block"], order)

    kept = _last_state(scanned, [*PAGE, "block"])
    steps = kept.select(*PAGE, "block", F.posexplode(F.array("other", "latest")).alias("step", "edit"))
    carried = _last_state(_with_latest(steps, PAGE, ["block", "step"]), [*PAGE, "block"])
    by_block = Window.partitionBy(*PAGE).orderBy("block")
    earlier = carried.select(*PAGE, "block", F.lag("latest").over(by_block).alias("earlier_latest"),
                             F.lag("other").over(by_block).alias("earlier_other"))

    by_another = [F.when(F.col(f"{c}.username") != F.col("username"), F.col(c))
                  for c in ("latest", "other", "earlier_latest", "earlier_other")]
    found = (scanned.where(F.col("edit").isNull()).join(earlier, [*PAGE, "block"])
             .withColumn("undone", F.coalesce(*by_another)))
    seconds = (F.unix_micros("ts") - F.unix_micros("undone.ts")) / F.lit(1e6)
    return found.select(*PAGE, "username", "diff", "ts", F.col("undone.username").alias("undone_username"),
                        F.col("undone.diff").alias("undone_diff"), F.col("undone.ts").alias("undone_ts"),
                        seconds.alias("seconds"))


def vandal_patrol(edits: DataFrame, log: DataFrame) -> DataFrame:
    """One row per account whose edits were undone as vandalism: how many ``reverts`` in how
    many ``channels``, the ``first_revert`` and ``last_revert``, when the account was first
    blocked after the first of them (``blocked_at``), and its ``edits_after`` the last.

    ``log`` holds moderation log rows. The list is written before it is joined with all
    edits, so that Spark can split the rows of very active accounts.
    """
    undone = vandalism_repair_times(edits).where("undone_username != ''")
    accounts = materialized(undone.groupBy(F.col("undone_username").alias("username")).agg(
        F.count(F.lit(1)).alias("reverts"), F.count_distinct("channel").alias("channels"),
        F.min("ts").alias("first_revert"), F.max("ts").alias("last_revert")), "undone-accounts")
    blocks = log.where("log_type = 'block' and action = 'block'").select(
        filter_characters("target").alias("target"), F.col("ts").alias("blocked"))
    blocked = (accounts.join(blocks, F.concat(F.lit("User:"), "username") == F.col("target"))
               .where("blocked >= first_revert").groupBy("username").agg(F.min("blocked").alias("blocked_at")))
    after = (edits.select("username", "ts").join(accounts.select("username", "last_revert"), "username")
             .where("ts > last_revert").groupBy("username").agg(F.count(F.lit(1)).alias("edits_after")))
    return accounts.join(blocked, "username", "left").join(after, "username", "left").select(
        "username", "reverts", "channels", "first_revert", "last_revert", "blocked_at",
        F.coalesce("edits_after", F.lit(0).cast("long")).alias("edits_after"))
