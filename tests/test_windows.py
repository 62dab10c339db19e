"""Stores that forget, limited corrections and what reverts undid. All rows are made up."""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from feedpulse.operators import activity as A
from feedpulse.operators.repairs import vandalism_repair_times
from feedpulse.schemas import POLLS, RAW_MESSAGES
from feedpulse.streaming import published as PUB
from feedpulse.streaming.activity_windows import run_activity_window_store
from feedpulse.streaming.burst_alerts import run_burst_alerts
from feedpulse.streaming.edit_app import EditFeedApp, Outputs
from feedpulse.streaming.page_windows import PageWindowStore, changed_boundaries
from tests.conftest import tables

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def line(page, minutes, user="ann", comment=""):
    text = f"\x0314[[\x0307{page}\x0314]]\x034 \x0310 \x0302http://x/?diff=1\x03 \x035*\x03 \x0303{user}\x03 \x035*\x03 (+1) \x0310{comment}\x03"
    return ("#en.wikipedia", text, START + timedelta(minutes=minutes))


def files_below(path):
    return [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")]


def test_page_store_stays_small_over_many_batches(spark, scratch):
    """60 batches over 50 hours, some replayed and some read by a restarted job."""
    random.seed(2)
    store, counts, most = PageWindowStore(f"{scratch}/store", merge_every=4), {}, 0
    for batch_id in range(60):
        now = batch_id * 50
        minutes = [now + random.randrange(50) for _ in range(3)] + [max(0, now - random.choice([60, 1_400, 2_000]))]
        rows = [line(f"P{m % 3}", m) for m in minutes]
        batch = spark.createDataFrame(rows, RAW_MESSAGES).coalesce(1)
        for m in minutes:
            key = (-(-m // 10) * 10, f"P{m % 3}")
            counts[key] = counts.get(key, 0) + 1
        newest = max(minutes) if batch_id == 0 else max(newest, *minutes)
        store.process(batch, batch_id)
        if batch_id % 7 == 0:
            store.process(batch, batch_id)
        if batch_id % 11 == 0:
            store = PageWindowStore(f"{scratch}/store", merge_every=4)
        most = max(most, len(files_below(f"{scratch}/store")))
    last = -(-newest // 10) * 10
    got = {((r.pane_end - START.replace(tzinfo=None)).total_seconds() / 60, r.page): r["count"]
           for r in store.table(spark).collect()}
    assert got == {k: n for k, n in counts.items() if k[0] >= last - 1_440}
    assert most <= 2 * 27 + 8 + 3, "two sides of each live hour, recent batches, states"
    hours = spark.read.schema(store.store.schema).parquet(*files_below(f"{scratch}/store/counts/hours"))
    oldest = (START.timestamp() / 60 + last) // 10 - 2 * 144
    assert hours.where(f"pane between 0 and {oldest}").isEmpty(), "expired panes are gone from storage"


def poll(seq, minutes, ids, status=200):
    body = "[" + ",".join(f'{{"id":"{i}","type":"PushEvent"}}' for i in ids) + "]"
    return ("ann", seq, START.replace(tzinfo=None) + timedelta(minutes=minutes), status, body)


def test_event_seen_before_a_silence_is_not_counted_again(spark, scratch):
    early = [poll(1, 0, [1]), poll(2, 2, [3, 2, 1])]
    late = [poll(3, 3_000, [4, 3, 2]), poll(4, 3_002, [5, 4, 3])]
    for part in (early, late):
        spark.createDataFrame(part, POLLS).coalesce(1).write.mode("append").parquet(f"{scratch}/polls")
        store = run_activity_window_store(spark, f"{scratch}/polls", f"{scratch}/store")
    assert sorted(r["count"] for r in store.polls(spark).collect()) == [1, 1]


@pytest.mark.parametrize("seed", range(3))
def test_activity_store_in_any_landing_order(spark, scratch, seed):
    """Polls with gaps, failures and copies, landing in five batches in random order."""
    random.seed(seed)
    polls = [poll(s, 60 * s, range(3 * s, max(0, 3 * s - 9), -1), random.choice([200, 200, 200, 500]))
             for s in range(1, 40) if random.random() < 0.9]
    landed = random.sample(polls, len(polls)) + random.sample(polls, 5)
    for part in range(5):
        spark.createDataFrame(landed[part::5], POLLS).coalesce(1).write.mode("append").parquet(f"{scratch}/polls")
        store = run_activity_window_store(spark, f"{scratch}/polls", f"{scratch}/store")
    want = A.member_counts(A.new_activity(spark.createDataFrame(polls, POLLS)), store.as_of_ms(spark))
    assert store.polls(spark).groupBy("username").sum("count").exceptAll(want).isEmpty()


def test_boundaries_a_batch_changes():
    day = 600_000
    assert changed_boundaries([5], None, 7 * day) == [(5, 7)]
    assert changed_boundaries([1_000], 5_000 * day, 5_000 * day) == [(1_000, 1_143)]
    assert changed_boundaries([5_001], 5_000 * day, 5_001 * day + 1) == [(5_001, 5_001)]
    assert changed_boundaries([], 5_000 * day, 5_000 * day + 1) == []
    assert changed_boundaries([10, 100, 400], 900 * day, 900 * day) == [(10, 243), (400, 543)]


def test_one_very_late_row_republishes_a_day(spark, scratch):
    """The row is the eleventh busy hour of a page 30 days ago."""
    app = EditFeedApp(f"{scratch}/app", outputs=Outputs(log=False, quarantine=False, vandalism=False, counts=False))
    old = [line("Old", 60 * h + 5) for h in range(10)]
    app.process(spark.createDataFrame([*old, line("New", 30 * 1_440)], RAW_MESSAGES), 0)
    app.process(spark.createDataFrame([line("Old", 60 * 10 + 5)], RAW_MESSAGES), 1)
    published = PUB.read_route(spark, app.transport.root, "api/add_anomalies")
    assert published.where("batch_id = 1").select("as_of").distinct().count() == 144
    found = PUB.anomalies(published)
    assert found.count() > 0 and found.where("page != 'Old'").isEmpty()


def test_undone_edits_by_hand(spark):
    undo = "Undid revision 7 by bob: vandalism"
    edits = [("A", "bob", "d1", 1, ""), ("A", "cat", "d2", 1, ""), ("A", "ann", "r1", 1, undo),
             ("A", "ann", "r2", 2, undo), ("A", "ann", "r2", 2, undo), ("A", "ann", "d3", 3, ""),
             ("A", "ann", "r3", 200, undo), ("A", "bob", "r4", 201, undo), ("B", "ann", "r5", 9, undo)]
    rows = [("en.x", page, diff, user, comment, START + timedelta(minutes=m)) for page, user, diff, m, comment in edits]
    df = spark.createDataFrame(rows, "channel string, page string, diff string, username string, comment string, ts timestamp")
    for block_ms in (60_000, 3_600_000, 10**12):
        got = sorted((r.diff, r.undone_diff, r.seconds) for r in vandalism_repair_times(df, block_ms).collect())
        assert got == [("r1", None, None), ("r2", "d1", 60.0), ("r2", "d1", 60.0), ("r3", "d1", 199 * 60.0),
                       ("r4", "d3", 198 * 60.0), ("r5", None, None)]


def test_burst_alerts_in_batches_equal_one_batch(spark, scratch):
    """Each of four files, read by jobs started anew, has rows of the whole time span."""
    raw = spark.read.parquet(tables("sf0.01/raw_messages.parquet"))
    found = []
    for parts in (1, 4):
        for part in range(parts):
            some = raw.where(f"pmod(hash(message, ts), {parts}) = {part}")
            some.coalesce(1).write.mode("append").parquet(f"{scratch}/feed-{parts}")
            alerts = run_burst_alerts(spark, f"{scratch}/feed-{parts}", f"{scratch}/out-{parts}")
        found.append(sorted(tuple(r) for r in alerts.table(spark).collect()))
    assert found[0] and found[0] == found[1]
