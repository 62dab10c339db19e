"""The archive of member events over several micro-batches. All events are made up."""

import datetime as dt
import json

from feedpulse.streaming.activity_archive import ActivityArchive


def at(minute):
    return dt.datetime(2026, 3, 2, 12, minute)


def event(number, **fields):
    return {"id": str(number), "type": "PushEvent", **fields}


FAR = 5 << 20
POLLS = [
    ("ann", 1, at(1), 200, [event(7, repo={"name": "a/old"}, payload={"action": "opened"}), event(8)]),
    ("ann", 2, at(2), 200, [event(7, repo={"name": "a/mid"}), event(FAR, created_at="2026-03-02T07:05:09Z")]),
    ("ann", 3, at(3), 500, [event(99)]),
    ("ann", 4, at(4), 200, [event(7, repo={"name": "a/new"}, created_at="2026-02-30T00:00:00Z"), event(7, repo="a/no"),
                            event(9, repo={"name": 5}, created_at="2026-03-02 07:05:09", payload={"ref_type": "tag"})]),
    ("bob", 1, at(5), 200, [event(7)]),
]
WANTED = {("ann", 7, None, "a/new", None, None, at(1)), ("ann", 8, None, None, None, None, at(1)),
          ("ann", 9, None, None, None, "tag", at(4)), ("ann", FAR, dt.datetime(2026, 3, 2, 7, 5, 9), None, None, None, at(2)),
          ("bob", 7, None, None, None, None, at(5))}


def landed(spark, polls):
    rows = [(*poll, json.dumps(body)) for *poll, body in polls]
    return spark.createDataFrame(rows, "username string, poll_seq long, ts timestamp, status int, body string")


def content(spark, archive):
    rows = archive.table(spark).collect()
    assert len(rows) == len({(r.username, r.id) for r in rows})
    return {(r.username, r.id, r.created_at, r.repo, r.action, r.ref_type, r.first_seen) for r in rows}


def test_landing_order_replays_and_restarts_change_nothing(spark, scratch):
    archive = ActivityArchive(f"{scratch}/a")
    archive.process(landed(spark, []), 0)
    assert content(spark, archive) == set()
    for batch_id, polls in enumerate([POLLS[3:], POLLS[:1], POLLS[1:4]], 1):
        archive.process(landed(spark, polls), batch_id)
        archive = ActivityArchive(f"{scratch}/a")
        archive.process(landed(spark, polls), batch_id)
    assert content(spark, archive) == WANTED


def test_batch_that_failed_before_its_state_was_saved(spark, scratch, monkeypatch):
    archive = ActivityArchive(f"{scratch}/a")
    archive.process(landed(spark, POLLS[:2]), 0)
    before = content(spark, archive)
    with monkeypatch.context() as broken:
        broken.setattr(archive.log, "save", lambda *_: None)
        archive.process(landed(spark, POLLS[2:]), 1)
    assert content(spark, archive) == before
    archive.process(landed(spark, POLLS[2:]), 1)
    assert content(spark, archive) == WANTED
