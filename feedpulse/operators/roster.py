"""Organisation member rosters rebuilt from paged member-list responses.

A fetch ``(org, fetch_id)`` is a run of pages. Pages are taken in order from
page 1 while each is a 200 with a JSON array body and the page before it
announced a next page (its paging header holds `` rel="next",``). The roster
is the set of ``login`` strings of the taken pages. A roster is in force from
its fetch time until the org's next fetch, even when it is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.jsoncols import json_array_elements, parsed_json, string_field
from feedpulse.functions.timecols import DEFAULT_AS_OF_MS, instant
from feedpulse.operators.joins import sized_broadcast

NEXT_MARKER = ' rel="next",'
_FETCH = ["org", "fetch_id"]


def taken_pages(pages: DataFrame) -> DataFrame:
    """``(org, fetch_id, page_no)`` of the pages that make up each roster.

    Works on a narrow projection (no bodies); copies of a page collapse in the
    ``distinct``. The ordered scan is per fetch, whose page count is the
    org's size divided by the page size.
    """
    arr = json_array_elements(parsed_json("body"))
    ok = F.coalesce((F.col("status") == 200) & arr.isNotNull(), F.lit(False))
    nxt = F.coalesce(F.col("link").contains(NEXT_MARKER), F.lit(False))
    narrow = (pages.where(F.col("page_no") >= 1)
              .select(*_FETCH, "page_no", ok.alias("ok"), nxt.alias("nxt")).distinct())
    w = Window.partitionBy(*_FETCH).orderBy("page_no")
    prev_page = F.lag("page_no").over(w)
    prev_next = F.lag("nxt").over(w)
    follows = F.when(prev_page.isNull(), F.col("page_no") == 1).otherwise(
        (prev_page == F.col("page_no") - 1) & prev_next)
    step = narrow.withColumn("_ok", (F.col("ok") & follows).cast("int"))
    upto = Window.partitionBy(*_FETCH).orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    return (step.withColumn("_all", F.min("_ok").over(upto))
            .where(F.col("_all") == 1).select(*_FETCH, "page_no"))


def fetch_times(pages: DataFrame) -> DataFrame:
    """``(org, fetch_id, fetched_at)``: the earliest page time of each fetch."""
    return pages.groupBy(*_FETCH).agg(F.min("ts").alias("fetched_at"))


def member_roster(pages: DataFrame) -> DataFrame:
    """One row ``(org, fetch_id, fetched_at, login)`` per distinct member of each fetch.

    Logins are read from every 200 page where it lies (no body is shuffled),
    then kept when their page is a taken page.
    """
    arr = json_array_elements(parsed_json("body"))
    logins = (pages.where(F.col("status") == 200)
              .select(*_FETCH, "page_no", F.explode(arr).alias("_e"))
              .select(*_FETCH, "page_no", string_field("_e", "login").alias("login"))
              .where(F.col("login").isNotNull()))
    members = (logins.join(taken_pages(pages), [*_FETCH, "page_no"], "left_semi")
               .select(*_FETCH, "login").distinct())
    return (members.join(fetch_times(pages), _FETCH)
            .select("org", "fetch_id", "fetched_at", "login"))


def latest_fetches(pages: DataFrame, as_of_ms: int | None = DEFAULT_AS_OF_MS) -> DataFrame:
    """Each org's latest fetch at or before ``T`` (ties by greater fetch_id);
    with ``as_of_ms=None`` simply its latest fetch."""
    f = fetch_times(pages)
    if as_of_ms is not None:
        f = f.where(F.col("fetched_at") <= instant(as_of_ms))
    best = F.max(F.struct("fetched_at", "fetch_id")).alias("_best")
    return (f.groupBy("org").agg(best)
            .select("org", F.col("_best.fetch_id").alias("fetch_id"),
                    F.col("_best.fetched_at").alias("fetched_at")))


def roster_as_of(pages: DataFrame, as_of_ms: int | None = DEFAULT_AS_OF_MS) -> DataFrame:
    """The roster in force at ``T``: per org, the members of its latest fetch
    at or before ``T`` (no rows when that fetch yielded no members)."""
    roster = member_roster(pages).select(*_FETCH, "login")
    return (latest_fetches(pages, as_of_ms).join(roster, _FETCH)
            .select("org", "login", "fetch_id", "fetched_at"))


def membership_intervals(pages: DataFrame) -> DataFrame:
    """``(login, org, valid_from, valid_to)``: each roster member with the span
    ``[fetched_at, next fetched_at of the org)`` in which that roster is in
    force (``valid_to`` null for the latest fetch). One window row per fetch."""
    order = Window.partitionBy("org").orderBy("fetched_at", "fetch_id")
    spans = (fetch_times(pages)
             .withColumn("valid_to", F.lead("fetched_at").over(order))
             .withColumnRenamed("fetched_at", "valid_from"))
    return (member_roster(pages).select(*_FETCH, "login").join(spans, _FETCH)
            .select("login", "org", "valid_from", "valid_to"))


def member_activity(activity: DataFrame, pages: DataFrame,
                    broadcast_rows: int | None = None) -> DataFrame:
    """Activity rows whose user was on some org's roster in force at the row's time.

    A semi join on the username with the in-force span as condition: a user
    on two rosters is kept once. By default adaptive execution decides from
    the measured size of the membership side whether to broadcast it;
    otherwise both sides are shuffled on the username and a hot user's
    partition is split. ``broadcast_rows`` instead broadcasts after an
    explicit row count, when the count is at most that bound.
    """
    spans = membership_intervals(pages)
    if broadcast_rows is not None:
        spans = sized_broadcast(spans, broadcast_rows)
    a, s = activity.alias("a"), spans.alias("s")
    cond = ((F.col("a.username") == F.col("s.login"))
            & (F.col("a.ts") >= F.col("s.valid_from"))
            & (F.col("s.valid_to").isNull() | (F.col("a.ts") < F.col("s.valid_to"))))
    return a.join(s, cond, "left_semi").select(*[f"a.{c}" for c in activity.columns])


def roster_changes(pages: DataFrame) -> DataFrame:
    """Logins that joined or left each org between consecutive fetches
    (ordered by fetch time, then fetch id): ``(org, fetch_id, fetched_at,
    login, change)`` with ``change`` ``joined`` or ``left``. An org's first
    fetch lists every member as joined; a fetch that yields no members lists
    everyone as left, as it replaces the roster. Only equi-joins on
    ``(org, fetch_id, login)``; the ordered scan is over one row per fetch."""
    order = Window.partitionBy("org").orderBy("fetched_at", "fetch_id")
    fetches = fetch_times(pages).withColumn("prev_id", F.lag("fetch_id").over(order))
    members = member_roster(pages).select("org", "fetch_id", "login")
    current = members.join(fetches, ["org", "fetch_id"])
    prev = members.select("org", F.col("fetch_id").alias("prev_id"), "login")
    joined = (current.join(prev, ["org", "prev_id", "login"], "left_anti")
              .select("org", "fetch_id", "fetched_at", "login", F.lit("joined").alias("change")))
    left = (fetches.where(F.col("prev_id").isNotNull()).join(prev, ["org", "prev_id"])
            .join(members, ["org", "fetch_id", "login"], "left_anti")
            .select("org", "fetch_id", "fetched_at", "login", F.lit("left").alias("change")))
    return joined.unionByName(left)
