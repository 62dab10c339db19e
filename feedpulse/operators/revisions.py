"""Edits that the feed has missed, known from later edits that build on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.operators.scan import previous_max
from feedpulse.session import materialized


def _parameter(link: Column, name: str) -> Column:
    """The first ``name=value`` in a link's query, empty if it has none."""
    return F.regexp_extract(link, rf"^[^?#]*\?(?:[^#]*?&)??({name}=[^&#]*)", 1)


def _number(parameter: Column) -> Column:
    """A parameter's value if it is a plain number in bigint range, else null."""
    return F.when(parameter.rlike(r"^[a-z]+=[0-9]+\z"), F.substring_index(parameter, "=", -1).try_cast("bigint"))


def edit_revisions(edits: DataFrame) -> DataFrame:
    """Adds ``revision``, the one an edit has made, and ``parent``, the one it builds on
    (null for a new page), as its diff link names them. Edits whose link names no
    revision, or one that is no number, are left out.

    The parameters come out of a one-element ``explode``, so that each link is searched
    once and not again for every condition on them."""
    link = F.struct(_parameter(F.col("diff"), "diff").alias("diff"), _parameter(F.col("diff"), "oldid").alias("old"))
    has_diff, has_old = F.col("_link.diff") != "", F.col("_link.old") != ""
    diff, old = _number(F.col("_link.diff")), _number(F.col("_link.old"))
    return (edits.select("*", F.explode(F.array(link)).alias("_link"))
            .where(F.when(has_diff, diff.isNotNull() & (~has_old | old.isNotNull())).otherwise(old.isNotNull()))
            .withColumn("revision", F.when(has_diff, diff).otherwise(old))
            .withColumn("parent", F.when(has_diff, old))
            .drop("_link"))


def lost_edits(edits: DataFrame) -> DataFrame:
    """One row per channel and ``revision`` that an edit builds on but no edit has made.

    ``page`` and ``noticed_at`` are those of the earliest edit built on it (the first
    page on a tie), ``lost_after`` is the time of the channel's edit with the next lower
    revision. Revisions below the channel's lowest are older than the feed, not lost.
    Edits are reduced to one row per revision before they are put in order, and a busy
    channel is ordered in blocks of revisions. The reduced rows are written once as a
    table in the checkpoint folder, because two branches read them.
    """
    notice = F.struct(F.col("ts").isNull().alias("undated"), "ts", "page")
    made = F.struct("revision", F.lit(True).alias("made"), "ts", F.lit(None).alias("notice"))
    used = F.struct(F.col("parent").alias("revision"), F.lit(False).alias("made"),
                    F.lit(None).alias("ts"), notice.alias("notice"))
    revisions = (edit_revisions(edits).select("channel", F.inline(F.array(made, used)))
                 .where(F.col("revision").isNotNull()).groupBy("channel", "revision")
                 .agg(F.max("made").alias("made"), F.min("ts").alias("ts"), F.min("notice").alias("notice")))
    revisions = (materialized(revisions, "revisions")
                 .withColumn("edit", F.when(F.col("made"), F.struct("revision", "ts")))
                 .withColumn("feed", F.struct("channel")))  # a struct also matches where the channel is null
    return (previous_max(revisions, ["feed"], "revision", "edit", out="before")
            .where(~F.col("made") & F.col("before").isNotNull())
            .select("channel", "revision", "notice.page", F.col("before.ts").alias("lost_after"),
                    F.col("notice.ts").alias("noticed_at")))
