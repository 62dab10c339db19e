"""Member-activity jobs over a folder of landed tables.

Windows are ``[as_of - 24 h, as_of)``; ``as_of`` defaults to
2026-03-04 12:00:00 UTC. Instants are epoch milliseconds, a ``datetime``
(naive means UTC) or an ISO-8601 string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.timecols import DEFAULT_AS_OF_MS, to_ms
from feedpulse.operators import activity as A
from feedpulse.operators import roster as R
from feedpulse.operators import sliding as W
from feedpulse.plans import loaders as L
from feedpulse.session import scratch_path


def read_activity_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct poll responses with their fixed schema."""
    return L.polls(spark, tables_dir)


def valid_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls with status 200 and a JSON array body."""
    return A.valid_polls(L.polls(spark, tables_dir))


def rejected_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable polls with the reason."""
    return A.rejected_polls(L.polls(spark, tables_dir))


def parse_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One event per well-formed element of each valid poll."""
    return A.parse_activity(L.polls(spark, tables_dir, distinct=False))


def rejected_activity_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad elements of valid polls, counted per poll and reason."""
    return A.rejected_activity_elements(L.polls(spark, tables_dir, distinct=False))


def new_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events above each member's high-water mark; the first poll only primes it."""
    return A.new_activity(L.polls(spark, tables_dir, distinct=False))


def new_activity_unprimed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events above each member's high-water mark, the first poll included."""
    return A.new_activity(L.polls(spark, tables_dir, distinct=False), primed=False)


def member_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched roster, one row per member."""
    return R.member_roster(L.roster_pages(spark, tables_dir))


def roster_as_of(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """The rosters in force at an instant."""
    as_of = to_ms(as_of)
    return R.roster_as_of(L.roster_pages(spark, tables_dir), as_of)


def member_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New activity of users on a roster in force at the event's poll time."""
    activity = A.new_activity(L.polls(spark, tables_dir, distinct=False))
    return R.member_activity(activity, L.roster_pages(spark, tables_dir))


def member_counts(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """New events per member in the last 24 hours."""
    as_of = to_ms(as_of)
    return A.member_counts(A.new_activity(L.polls(spark, tables_dir, distinct=False)), as_of)


def member_type_counts(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """New events per member and type in the last 24 hours."""
    as_of = to_ms(as_of)
    return A.member_type_counts(A.new_activity(L.polls(spark, tables_dir, distinct=False)), as_of)


def top_members(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """The 20 most active members of the last 24 hours."""
    as_of = to_ms(as_of)
    return A.top_members(member_counts(spark, tables_dir, as_of))


def leaderboard(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """The ranked top-20 activity leaderboard."""
    as_of = to_ms(as_of)
    return top_members(spark, tables_dir, as_of)


SLIDING_START_MS = 1772622000000  # 2026-03-04 11:00:00 UTC


def sliding_member_counts(spark: SparkSession, tables_dir: str,
                          start: int | str = SLIDING_START_MS, end: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """New events per member over 24 hours at every 10-second slide of a range."""
    start = to_ms(start)
    end = to_ms(end)
    activity = A.new_activity(L.polls(spark, tables_dir, distinct=False))
    return W.sliding_counts(activity, ["username"], start, end, W.SLIDING_ACTIVITY_WINDOW_MS)


def sliding_leaderboard(spark: SparkSession, tables_dir: str,
                        start: int | str = SLIDING_START_MS, end: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """The top-20 leaderboard at every 10-second slide of a range."""
    start = to_ms(start)
    end = to_ms(end)
    activity = A.new_activity(L.polls(spark, tables_dir, distinct=False))
    return W.sliding_top(activity, [], "username", start, end, W.SLIDING_ACTIVITY_WINDOW_MS)


def leaderboard_report(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS,
                       report_dir: str | None = None) -> DataFrame:
    """Writes the fixed-width leaderboard report (one text file, replacing
    the previous one) and returns its lines as ``(rank, line)``, read back
    from the written report."""
    as_of = to_ms(as_of)
    path = report_dir or scratch_path(spark, "leaderboard-report")
    write_report(A.leaderboard_lines(leaderboard(spark, tables_dir, as_of)), path)
    return spark.read.text(path).select(A.report_rank("value").alias("rank"), F.col("value").alias("line"))


def write_report(lines: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the report: one file, lines in rank order.
    The report holds at most a leaderboard's rows, so one writer suffices."""
    lines.orderBy("rank").coalesce(1).select("line").write.mode("overwrite").text(path)


def poll_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll outcomes per member and hour."""
    return A.poll_health(L.polls(spark, tables_dir, distinct=False))


def roster_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members joining and leaving between consecutive roster fetches."""
    return R.roster_changes(L.roster_pages(spark, tables_dir))


def activity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls that may have missed events since the one before."""
    return A.activity_gaps(L.polls(spark, tables_dir, distinct=False))


def repository_activity(spark: SparkSession, tables_dir: str, as_of: int | str = DEFAULT_AS_OF_MS) -> DataFrame:
    """New events and active members per repository in the last 24 hours."""
    activity = A.new_activity(L.polls(spark, tables_dir, distinct=False), fields={"repo": "repo.name"})
    return A.repository_activity(activity, to_ms(as_of))
