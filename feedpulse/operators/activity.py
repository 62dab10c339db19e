"""Member-activity polls: validation, element parsing and new-event detection.

A poller fetches each member's recent events over and over; every response
repeats what earlier ones showed. New events are found with a high-water
mark per member: the highest valid event id of the member's *earlier*
polls. An event is new when its id is above that mark. The first poll only
sets the mark (unless ``primed=False``), a failed poll changes nothing, and
an invalid element never raises the mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.functions.jsoncols import (is_json_object, json_array_elements, parsed_json,
                                          string_field, whole_number)
from feedpulse.functions.timecols import DAY_MS, DEFAULT_AS_OF_MS, in_window
from feedpulse.operators.counts import ranked, windowed_counts
from feedpulse.operators.scan import previous_max
from feedpulse.session import materialized

ACTIVITY_WINDOW_MS = DAY_MS
_POLL_KEY = ["username", "poll_seq"]


def _valid_flag(status: str = "status", body: str = "body"):
    arr = json_array_elements(parsed_json(body))
    return F.coalesce((F.col(status) == 200) & arr.isNotNull(), F.lit(False))


def valid_polls(polls: DataFrame) -> DataFrame:
    """Polls with status 200 whose body is a complete JSON array (empty included)."""
    return polls.where(_valid_flag()).select(*[f.name for f in schemas.POLLS.fields])


def rejected_polls(polls: DataFrame) -> DataFrame:
    """Polls that cannot be used, with ``reason``: ``no_response`` (null
    status), ``status`` (not 200) or ``not_array`` (body null, empty, cut off
    or not a JSON array)."""
    reason = (F.when(F.col("status").isNull(), "no_response")
              .when(F.col("status") != 200, "status")
              .otherwise("not_array"))
    return (polls.where(~_valid_flag())
            .select("username", "poll_seq", "ts", "status", reason.alias("reason")))


def poll_elements(polls: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """Every poll with one row per body element, or one row with a null
    ``pos`` when the poll is invalid or its array is empty.

    Columns: ``username, poll_seq, ts, pos, id, event_type`` and ``reason``
    (null for a well-formed event, else ``not_object``, ``bad_id``,
    ``bad_type``, or ``no_element`` for the placeholder row). ``fields`` adds
    columns: strings at the given paths inside the element. Bodies are parsed
    where they are read; nothing is shuffled here.
    """
    arr = json_array_elements(parsed_json("body"))
    el = polls.select("username", "poll_seq", "ts",
                      F.posexplode_outer(F.when(F.col("status") == 200, arr)).alias("pos", "_e"))
    id_value = whole_number(string_field("_e", "id"))
    type_value = string_field("_e", "type")
    type_ok = type_value.isin(*schemas.EVENT_TYPES)
    reason = (F.when(F.col("pos").isNull(), "no_element")
              .when(id_value.isNotNull() & F.coalesce(type_ok, F.lit(False)), F.lit(None).cast("string"))
              .when(~is_json_object("_e"), "not_object")
              .when(id_value.isNull(), "bad_id")
              .otherwise("bad_type"))
    return el.select("username", "poll_seq", "ts", "pos", id_value.alias("id"),
                     type_value.alias("event_type"), reason.alias("reason"),
                     *(string_field("_e", path).alias(name) for name, path in (fields or {}).items()))


def poll_events(polls: DataFrame) -> DataFrame:
    """One row ``(username, poll_seq, ts, events)`` per response, with the ``id``
    and ``event_type`` of its well-formed events (none when it is invalid)."""
    elements = F.when(F.col("status") == 200, json_array_elements(parsed_json("body")))
    events = F.filter(
        F.transform(elements, lambda e: F.struct(whole_number(string_field(e, "id")).alias("id"),
                                                 string_field(e, "type").alias("event_type"))),
        lambda e: e["id"].isNotNull() & F.coalesce(e["event_type"].isin(*schemas.EVENT_TYPES), F.lit(False)))
    return polls.select("username", "poll_seq", "ts", F.coalesce(events, F.array()).alias("events"))


def activity_elements(polls: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """One classified row per element of every valid poll body (see
    :func:`poll_elements`; placeholder rows are left out)."""
    return poll_elements(polls, fields).where(F.col("pos").isNotNull())


def _distinct_events(polls: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """Well-formed events, one per (poll, position): a response that landed
    twice yields the same positions and collapses here, on the small parsed
    rows instead of on the bodies. The result is hash-partitioned by poll,
    which the per-poll steps after it reuse."""
    ev = activity_elements(polls, fields).where(F.col("reason").isNull()).drop("reason")
    return ev.repartition(*_POLL_KEY).dropDuplicates([*_POLL_KEY, "pos"])


def parse_activity(polls: DataFrame) -> DataFrame:
    """One event ``(id, username, event_type, ts, poll_seq)`` per well-formed
    element of each distinct valid poll; elements repeated in a body repeat."""
    return _distinct_events(polls).select(*schemas.ACTIVITY_COLUMNS)


def rejected_activity_elements(polls: DataFrame) -> DataFrame:
    """Bad elements of valid polls, counted per poll and reason."""
    bad = activity_elements(polls).where(F.col("reason").isNotNull())
    return (bad.select(*_POLL_KEY, "pos", "reason").distinct()
            .groupBy(*_POLL_KEY, "reason").agg(F.count(F.lit(1)).alias("n")))


def new_activity(polls: DataFrame, primed: bool = True, fields: dict[str, str] | None = None) -> DataFrame:
    """Events above the member's high-water mark of earlier polls.

    ``polls`` may hold copies of a response. Steps: events are parsed and
    deduplicated per poll, and written once as a table in the checkpoint
    folder (three branches read them); each poll's maximum id is taken; the exclusive
    running maximum over the member's polls (in ``poll_seq`` order) gives the
    mark before each poll; events above it are kept. With ``primed`` the
    member's first poll (the lowest ``poll_seq`` of any status) emits nothing.
    ``fields`` adds columns: strings at the given paths inside the event.
    """
    events = materialized(_distinct_events(polls, fields), "activity-events")
    poll_max = events.groupBy(*_POLL_KEY).agg(F.max("id").alias("poll_max"))
    marks = previous_max(poll_max, ["username"], "poll_seq", "poll_max", out="mark").drop("poll_max")
    if primed:
        first = polls.groupBy("username").agg(F.min("poll_seq").alias("first_seq"))
        marks = (marks.join(first, "username")
                 .where(F.col("poll_seq") != F.col("first_seq")).drop("first_seq"))
    return (events.join(marks, _POLL_KEY)
            .where(F.col("id") > F.coalesce(F.col("mark"), F.lit(-1)))
            .select(*schemas.ACTIVITY_COLUMNS, *(fields or {})))


def activity_gaps(polls: DataFrame) -> DataFrame:
    """Polls that no longer reach back to the last event seen, so that events in between
    may be lost: ``username, poll_seq, since, ts, last_seen_id, next_id``.

    That is a valid poll whose events are all newer than the member's mark before it.
    ``since`` is the time of the valid poll before it, ``last_seen_id`` the mark and
    ``next_id`` the poll's lowest event id. Copies of a response count once.
    """
    ids = F.transform("events", lambda e: e["id"])
    seen = poll_events(polls.where(_valid_flag())).select(*_POLL_KEY, "ts", F.array_min(ids).alias("next_id"),
                                                  F.array_max(ids).alias("top"), F.struct("poll_seq", "ts").alias("poll"))
    seen = materialized(seen.dropDuplicates(_POLL_KEY), "valid-polls")
    marked = previous_max(seen, ["username"], "poll_seq", "top", out="last_seen_id")
    return (previous_max(marked, ["username"], "poll_seq", "poll", out="before")
            .where("last_seen_id > -1 and next_id > last_seen_id")
            .select(*_POLL_KEY, F.col("before.ts").alias("since"), "ts", "last_seen_id", "next_id"))


def repository_activity(activity: DataFrame, as_of_ms: int = DEFAULT_AS_OF_MS,
                        window_ms: int = ACTIVITY_WINDOW_MS) -> DataFrame:
    """New events per repository over ``[T - 24 h, T)`` and how many different members
    they come from. Events without a repository name are left out."""
    recent = activity.where(in_window("ts", as_of_ms - window_ms, as_of_ms) & F.col("repo").isNotNull())
    return (recent.groupBy("repo", "username").agg(F.count(F.lit(1)).alias("events"))
            .groupBy("repo").agg(F.sum("events").alias("events"), F.count(F.lit(1)).alias("members")))


def member_counts(activity: DataFrame, as_of_ms: int = DEFAULT_AS_OF_MS,
                  window_ms: int = ACTIVITY_WINDOW_MS) -> DataFrame:
    """New events per member over ``[T - 24 h, T)``."""
    return windowed_counts(activity, ["username"], as_of_ms, window_ms)


def member_type_counts(activity: DataFrame, as_of_ms: int = DEFAULT_AS_OF_MS,
                       window_ms: int = ACTIVITY_WINDOW_MS) -> DataFrame:
    """New events per member and event type over ``[T - 24 h, T)``."""
    return windowed_counts(activity, ["username", "event_type"], as_of_ms, window_ms)


def top_members(member_count_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` members with the most events, ranked 1..n, ties by username."""
    return ranked(member_count_rows, "username", limit=k)


def leaderboard_lines(board: DataFrame) -> DataFrame:
    """Fixed-width report lines ``(rank, line)``.

    ``#`` + two-digit rank + `` - `` + the name padded to 63 + the count
    right-aligned in 4 + `` actions / day``; spaces inside the padded parts
    become dots and long values are never cut.
    """
    name = F.regexp_replace(F.format_string("%-63s", F.col("username")), " ", ".")
    count = F.regexp_replace(F.format_string("%4s", F.col("count").cast("string")), " ", ".")
    line = F.concat(F.lit("#"), F.format_string("%02d", F.col("rank")), F.lit(" - "),
                    name, count, F.lit(" actions / day"))
    return board.select("rank", line.alias("line"))


def report_rank(line_col: str = "value"):
    """The rank printed at the start of a report line."""
    return F.regexp_extract(F.col(line_col), r"^#(\d+) - ", 1).cast("int")


__all__ = ["valid_polls", "rejected_polls", "activity_elements", "parse_activity",
           "rejected_activity_elements", "poll_elements", "poll_events", "poll_health", "new_activity",
           "activity_gaps", "repository_activity", "member_counts", "member_type_counts",
           "top_members", "leaderboard_lines", "report_rank"]


def poll_health(polls: DataFrame) -> DataFrame:
    """Distinct polls per member, UTC hour of the poll and outcome, to watch
    the poller: ``ok`` (usable), ``rate_limited`` (403, 429), ``gone`` (404,
    410), ``server_error`` (5xx), ``no_response`` (no status), ``unreadable``
    (a 200 whose body is not a JSON array) or ``other_status``."""
    status = F.col("status")
    outcome = (F.when(status.isNull(), "no_response")
               .when(_valid_flag(), "ok")
               .when(status == 200, "unreadable")
               .when(status.isin(403, 429), "rate_limited")
               .when(status.isin(404, 410), "gone")
               .when((status >= 500) & (status < 600), "server_error")
               .otherwise("other_status"))
    ms = F.unix_millis("ts")
    hour = F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000)))
    return (polls.select("username", "poll_seq", hour.alias("hour"), outcome.alias("outcome"))
            .distinct()
            .groupBy("username", "hour", "outcome").agg(F.count(F.lit(1)).alias("polls")))
