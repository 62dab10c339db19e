"""Streaming runs over several micro-batches and a restart from the
checkpoint give the same results as the batch jobs over all rows."""

import os
import shutil
import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedpulse.functions.timecols import pane_end_after
from feedpulse.operators import activity as A
from feedpulse.operators import counts as C
from feedpulse.operators import edits as E
from feedpulse.schemas import POLLS
from feedpulse.sources import read_activity_polls, read_edit_feed
from feedpulse.streaming import published as PUB
from feedpulse.streaming.activity_app import read_activity, run_activity_ingest
from feedpulse.streaming.edit_app import ROUTE_ANOMALIES, ROUTE_CHANNEL_COUNTS, ROUTE_VANDALISM, Outputs, run_edit_feed
from tests.conftest import tables


def _split(src, dest_dir, parts, order_by=None):
    """Write ``src`` as ``parts`` Parquet files named in landing order."""
    t = pq.read_table(src)
    if order_by:
        t = t.sort_by(order_by)
    n = t.num_rows
    os.makedirs(dest_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        p = os.path.join(dest_dir, f"part-{i}.parquet")
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        paths.append(p)
    return paths


def _land(paths, landing):
    """Copy files into the landing folder with increasing modification
    times: the file source takes new files in that order."""
    base = time.time() - 1000
    for i, p in enumerate(paths):
        dest = shutil.copy(p, landing)
        os.utime(dest, (base + i, base + i))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_edit_feed_across_batches_and_restart(spark, scratch):
    src = os.path.join(tables("odd"), "raw_messages.parquet")
    staged = _split(src, f"{scratch}/staged", 3)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(staged[:2], landing)
    out = f"{scratch}/app"
    outputs = Outputs(anomalies=False)
    run_edit_feed(spark, landing, out, subscribe=False, outputs=outputs, max_files_per_trigger=1)
    _land(staged[2:], landing)
    app = run_edit_feed(spark, landing, out, subscribe=False, outputs=outputs, max_files_per_trigger=1)

    raw = read_edit_feed(spark, src)
    edits = E.parse_edits(raw)
    assert _rows(app.edit_log(spark).drop("timestamp")) == _rows(edits)
    assert _rows(app.quarantine(spark)) == _rows(E.rejected_edits(raw))
    batches = spark.read.parquet(app.log_path).select("batch_id").distinct().count()
    assert batches == 3

    t_ms = pane_end_after(raw.agg(F.max(F.unix_millis("ts"))).first()[0])
    want = C.ranked_channels(C.channel_counts(edits, t_ms))
    got = PUB.channel_ranking(PUB.read_route(spark, app.transport.root, ROUTE_CHANNEL_COUNTS))
    assert _rows(got) == _rows(want)

    reverts = PUB.edits(PUB.read_route(spark, app.transport.root, ROUTE_VANDALISM)).drop("timestamp")
    assert _rows(reverts) == _rows(E.vandalism_reverts(edits))


def test_edited_channel_list_takes_effect_at_the_next_start(spark, scratch):
    src = os.path.join(tables("odd"), "raw_messages.parquet")
    staged = _split(src, f"{scratch}/staged", 2)
    landing, listed = f"{scratch}/landing", f"{scratch}/channels.txt"
    os.makedirs(landing)
    want = []
    for path, channel in zip(staged, ["#en.wikipedia", "#wikidata.wikipedia"]):
        with open(listed, "w") as f:
            f.write(f"{channel}\n")
        _land([path], landing)
        app = run_edit_feed(spark, landing, f"{scratch}/app", listed, outputs=Outputs(
            quarantine=False, vandalism=False, counts=False, anomalies=False))
        want += _rows(E.parse_edits(read_edit_feed(spark, path)).where(F.lower("channel") == channel[1:]))
    assert want and _rows(app.edit_log(spark).drop("timestamp")) == sorted(want)


def test_replayed_batch_replaces_its_output(spark, scratch):
    from feedpulse.streaming.edit_app import EditFeedApp
    raw = read_edit_feed(spark, os.path.join(tables("sf0.001"), "raw_messages.parquet"))
    app = EditFeedApp(f"{scratch}/app", outputs=Outputs(anomalies=False))
    app.process(raw, 0)
    app.process(raw, 0)
    assert app.edit_log(spark).count() == E.parse_edits(raw).count()


def test_activity_marks_survive_batches_and_restart(spark, scratch):
    src = os.path.join(tables("odd"), "polls.parquet")
    staged = _split(src, f"{scratch}/staged", 3, order_by=[("poll_seq", "ascending")])
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(staged[:1], landing)
    out = f"{scratch}/ingest"
    run_activity_ingest(spark, landing, out, max_files_per_trigger=1)
    _land(staged[1:], landing)
    run_activity_ingest(spark, landing, out, max_files_per_trigger=1)
    got = read_activity(spark, out)
    want = A.new_activity(read_activity_polls(spark, src, distinct=False))
    assert _rows(got) == _rows(want)


def test_activity_app_leaderboard_across_batches(spark, scratch):
    from feedpulse.operators.roster import member_activity
    from feedpulse.sources import read_roster_pages
    from feedpulse.streaming.activity_app import run_activity_app
    d = tables("sf0.01")
    src = os.path.join(d, "polls.parquet")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(_split(src, f"{scratch}/staged", 3, order_by=[("poll_seq", "ascending")]), landing)
    app = run_activity_app(spark, landing, os.path.join(d, "roster_pages.parquet"), f"{scratch}/app",
                           max_files_per_trigger=1)
    polls = read_activity_polls(spark, src, distinct=False)
    t_ms = pane_end_after(polls.agg(F.max(F.unix_millis("ts"))).first()[0])
    members = member_activity(A.new_activity(polls), read_roster_pages(spark, os.path.join(d, "roster_pages.parquet")))
    want = A.top_members(A.member_counts(members, t_ms))
    assert _rows(app.leaderboard(spark)) == _rows(want)
    report = [r["value"] for r in spark.read.text(f"{scratch}/app/report").collect()]
    assert len(report) == want.count() and all(x.endswith(" actions / day") for x in report)


def test_activity_marks_do_not_depend_on_landing_order(spark, scratch):
    src = os.path.join(tables("odd"), "polls.parquet")
    staged = _split(src, f"{scratch}/staged", 4, order_by=[("poll_seq", "descending")])
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(staged, landing)
    out = f"{scratch}/ingest"
    run_activity_ingest(spark, landing, out, max_files_per_trigger=1)
    got = read_activity(spark, out)
    want = A.new_activity(read_activity_polls(spark, src, distinct=False))
    assert _rows(got) == _rows(want)


def _poll(seq, ids):
    """A made-up response of one member that lists the given event ids."""
    body = "[" + ",".join(f'{{"id":"{i}","type":"PushEvent"}}' for i in ids) + "]"
    return ("ann", seq, datetime(2026, 3, 2) + timedelta(minutes=2 * seq), 200, body)


@pytest.mark.parametrize("seqs", [
    [2, 3, 4, 5, 6], [1, 2, 4, 5, 6], [6, 5, 4, 3, 2, 1], [3, 1, 3, 6, 2, 5], [4, 4, 2, 6, 1, 3],
    [1, *range(3, 1_300), 2],
], ids=["first missing", "middle missing", "reversed", "mixed", "repeated", "long gap"])
def test_activity_is_complete_whatever_lands(spark, scratch, seqs):
    """Each response lists the ids of the last few events, two new ones per poll."""
    polls = [_poll(seq, range(2 * seq + 1, max(0, 2 * seq - 6), -1)) for seq in seqs]
    landing, out = f"{scratch}/landing", f"{scratch}/ingest"
    half = len(polls) // 2
    for part in (polls[:half], polls[half:-1], polls[-1:]):
        spark.createDataFrame(part, POLLS).coalesce(1).write.mode("append").parquet(landing)
        run_activity_ingest(spark, landing, out)
    want = A.new_activity(spark.createDataFrame(polls, POLLS))
    assert _rows(read_activity(spark, out)) == _rows(want)


def test_missing_polls_of_many_members(spark, scratch):
    src = spark.read.parquet(os.path.join(tables("odd"), "polls.parquet"))
    some = src.where("pmod(hash(username, poll_seq), 4) != 0")
    for part in range(3):
        some.where(f"pmod(hash(poll_seq, username, 7), 3) = {part}").write.mode("append").parquet(f"{scratch}/landing")
        run_activity_ingest(spark, f"{scratch}/landing", f"{scratch}/ingest")
    assert _rows(read_activity(spark, f"{scratch}/ingest")) == _rows(A.new_activity(some))


def test_feed_read_as_a_stream_delivers_every_row_once(spark, scratch):
    src = os.path.join(tables("odd"), "raw_messages.parquet")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(_split(src, f"{scratch}/staged", 3), landing)
    stream = read_edit_feed(spark, landing, stream=True, max_files_per_trigger=1)
    q = (stream.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/ck")
         .trigger(availableNow=True).start(f"{scratch}/out"))
    q.awaitTermination()
    assert _rows(spark.read.parquet(f"{scratch}/out")) == _rows(read_edit_feed(spark, src))


def test_polls_read_as_a_stream_once_each(spark, scratch):
    from feedpulse.streaming.activity_app import distinct_poll_stream
    src = os.path.join(tables("odd"), "polls.parquet")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(_split(src, f"{scratch}/staged", 3), landing)
    stream = distinct_poll_stream(read_activity_polls(spark, landing, stream=True, max_files_per_trigger=1))
    q = (stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{scratch}/ck")
         .trigger(availableNow=True).start(f"{scratch}/out"))
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    assert _rows(got) == _rows(read_activity_polls(spark, src))


def test_late_rows_correct_published_anomalies(spark, scratch):
    """Files that land in separate batches, each with rows of the whole time span,
    give the statistics of one batch."""
    raw = spark.read.parquet(tables("odd/raw_messages.parquet"))
    only = Outputs(log=False, quarantine=False, vandalism=False, counts=False)
    found = []
    for parts in (1, 3):
        feed, out = f"{scratch}/feed-{parts}", f"{scratch}/out-{parts}"
        raw.repartition(parts).write.parquet(feed)
        app = run_edit_feed(spark, feed, out, outputs=only, max_files_per_trigger=1)
        found.append(PUB.anomalies(PUB.read_route(spark, app.transport.root, ROUTE_ANOMALIES)))
    assert found[0].count() > 0
    assert found[0].exceptAll(found[1]).isEmpty() and found[1].exceptAll(found[0]).isEmpty()
