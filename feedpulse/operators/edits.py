"""Edit-feed parsing and filters.

All work stays in built-in expressions (one regex replace per line, no UDF),
so the parse runs inside whole-stage code generation and filters on ``ts``
placed after it still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.text import (ascii_lower, detailed_edit_fields, edit_fields, is_edit,
                                      is_english_channel, is_vandalism_revert_comment, log_fields)
from feedpulse.operators.joins import sized_broadcast

_FIELDS = "_fields"


def _with_fields(raw: DataFrame, ascii_only: bool) -> DataFrame:
    """``raw`` plus the parse result. The result comes out of a one-element
    ``explode`` so that filters on it stay above the parse: a plain column
    would let the optimizer copy the regex into a pushed-down filter and
    match every line twice."""
    return raw.select(*raw.columns, F.explode(F.array(edit_fields("message", ascii_only))).alias(_FIELDS))


def parse_edits(raw: DataFrame, ascii_only: bool = True) -> DataFrame:
    """Typed edits ``(channel, page, diff, username, comment, ts)`` from feed lines.

    Characters outside U+0020..U+007F are deleted first (with
    ``ascii_only=False`` only control characters), then the whole line must
    match the edit pattern. The channel loses its leading ``#``. Lines that do
    not match are left out here and returned by :func:`rejected_edits`.
    """
    f = F.col(_FIELDS)
    return (_with_fields(raw, ascii_only)
            .where(is_edit(f))
            .select(F.expr("substring(channel, 2)").alias("channel"),
                    f[1].alias("page"), f[2].alias("diff"), f[3].alias("username"),
                    f[4].alias("comment"), "ts"))


def parse_detailed_edits(raw: DataFrame, ascii_only: bool = True) -> DataFrame:
    """The edits of :func:`parse_edits` with their ``flags`` and ``size``, the signed
    number of bytes changed (null when it is no bigint)."""
    f = F.col(_FIELDS)
    matched = raw.select("channel", "ts", F.explode(F.array(detailed_edit_fields("message", ascii_only))).alias(_FIELDS))
    return matched.where(F.size(f) == 7).select(
        F.expr("substring(channel, 2)").alias("channel"), f[1].alias("page"), f[2].alias("diff"), f[3].alias("username"),
        f[4].alias("comment"), "ts", f[5].alias("flags"), f[6].try_cast("bigint").alias("size"))


def rejected_edits(raw: DataFrame, ascii_only: bool = True) -> DataFrame:
    """Feed lines that do not parse as edits, unchanged ``(channel, message, ts)``."""
    return (_with_fields(raw, ascii_only)
            .where(~is_edit(F.col(_FIELDS)))
            .select("channel", "message", "ts"))


def split_edits(raw: DataFrame, ascii_only: bool = True) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(tagged, edits, rejects)`` from one parse of each line.

    ``tagged`` carries the parse result; persist it when both outputs are
    written, so each line is matched once.
    """
    tagged = _with_fields(raw, ascii_only)
    f = F.col(_FIELDS)
    edits = (tagged.where(is_edit(f))
             .select(F.expr("substring(channel, 2)").alias("channel"),
                     f[1].alias("page"), f[2].alias("diff"), f[3].alias("username"),
                     f[4].alias("comment"), "ts"))
    rejects = tagged.where(~is_edit(f)).select("channel", "message", "ts")
    return tagged, edits, rejects


def subscription(channels: DataFrame) -> DataFrame:
    """The distinct channels of a list, for :func:`on_subscription`; broadcast after
    its size is checked, so that the feed is not shuffled."""
    return sized_broadcast(channels.select(ascii_lower("channel").alias("_ck")).distinct())


def on_subscription(raw: DataFrame, keys: DataFrame) -> DataFrame:
    """Feed lines whose channel is in a :func:`subscription`."""
    return (raw.join(keys, ascii_lower("channel") == F.col("_ck"), "left_semi")
            .select("channel", "message", "ts"))


def subscribed_edits(raw: DataFrame, channels: DataFrame) -> DataFrame:
    """Feed lines whose channel is on the list, compared ignoring ASCII case."""
    return on_subscription(raw, subscription(channels))


def english_edits(edits: DataFrame) -> DataFrame:
    """Edits of channels starting with ``en.`` and of ``wikidata.wikipedia``."""
    return edits.where(is_english_channel("channel"))


def vandalism_reverts(edits: DataFrame) -> DataFrame:
    """English and data-channel edits whose comment announces a vandalism revert."""
    return english_edits(edits).where(is_vandalism_revert_comment("comment"))


def is_vandalism_revert() -> Column:
    """Whether an edit is in :func:`vandalism_reverts`."""
    return is_english_channel("channel") & is_vandalism_revert_comment("comment")


def moderation_log(rejected: DataFrame) -> DataFrame:
    """Blocks, deletions, uploads and other log actions among rejected feed lines:
    ``(channel, log_type, action, username, target, details, ts)``.

    ``target`` is the page or user that the details link to, or else name after
    ``blocked``; null if they do neither.
    """
    f, details = F.col(_FIELDS), F.col("details")
    linked, blocked = r"(?s)^.*?\[\[02(.*?)10\]\]", r"(?s)^blocked (.*) \("
    target = (F.when(details.rlike(linked), F.regexp_extract(details, linked, 1))
              .when(details.rlike(blocked), F.regexp_extract(details, blocked, 1)))
    return (rejected.select("channel", "ts", F.explode(F.array(log_fields("message"))).alias(_FIELDS))
            .where(F.size(f) == 5)
            .select(F.expr("substring(channel, 2)").alias("channel"), f[1].alias("log_type"), f[2].alias("action"),
                    f[3].alias("username"), f[4].alias("details"), "ts")
            .select("channel", "log_type", "action", "username", target.alias("target"), "details", "ts"))


# Shapes of rejected lines, tested in this order on the filtered line: only
# white space; a log action (its diff link is empty); the start of an edit
# line that does not complete (cut short or missing its size).
REJECT_BLANK = r"^\s*$"
REJECT_LOG_ACTION = r"^14\[\[07.*?14\]\]4 \S*10 02 5\* "
REJECT_TRUNCATED = r"^14\[\[07"


def rejected_edit_reasons(raw: DataFrame, ascii_only: bool = True) -> DataFrame:
    """Rejected feed lines counted per channel, UTC hour and reason, to watch
    the feed: ``blank`` (nothing but white space), ``log_action`` (no diff
    link), ``truncated`` (an edit line that stops early or lacks its size),
    else ``junk``."""
    tagged = _with_fields(raw, ascii_only)
    cleaned = F.element_at(F.col(_FIELDS), 1)
    reason = (F.when(cleaned.rlike(REJECT_BLANK), "blank")
              .when(cleaned.rlike(REJECT_LOG_ACTION), "log_action")
              .when(cleaned.rlike(REJECT_TRUNCATED), "truncated")
              .otherwise("junk"))
    ms = F.unix_millis("ts")
    hour = F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000)))
    return (tagged.where(~is_edit(F.col(_FIELDS)))
            .groupBy("channel", hour.alias("hour"), reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines")))
