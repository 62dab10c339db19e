"""Payload jobs: JSON text, key order, chunking and the empty cases."""

import json

from pyspark.sql import functions as F

from feedpulse.functions.timecols import DEFAULT_AS_OF_MS
from feedpulse.operators import payloads as P
from feedpulse.plans import edit_jobs as E
from tests.conftest import tables

EDIT_KEYS = ["channel", "comment", "diff", "page", "timestamp", "username"]


def _objects(rows):
    out = []
    for r in rows:
        arr = json.loads(r["payload"])
        assert r["payload"] == json.dumps(arr, separators=(",", ":"), ensure_ascii=False)
        out.extend(arr)
    return out


def test_edit_log_payload_holds_every_edit_once(spark):
    d = tables("odd")
    got = E.edit_log_payload(spark, d).collect()
    objs = _objects(got)
    assert all(list(o.keys()) == EDIT_KEYS for o in objs)
    edits = E.parse_edits(spark, d).select(
        "channel", "comment", "diff", "page", F.unix_millis("ts").alias("timestamp"), "username").collect()
    want = sorted(json.dumps([r[k] for k in EDIT_KEYS]) for r in edits)
    assert sorted(json.dumps([o[k] for k in EDIT_KEYS]) for o in objs) == want
    per_batch = {}
    for r in got:
        per_batch.setdefault(r["batch_start"], []).append(r["chunk"])
        assert r["batch_start"].timestamp() * 1000 % 10_000 == 0
    assert all(sorted(c) == list(range(len(c))) for c in per_batch.values())


def test_small_chunks_split_a_batch(spark):
    d = tables("sf0.01")
    edits = E.parse_edits(spark, d)
    got = P.edit_log_payload(edits, chunk_rows=1).collect()
    assert len(_objects(got)) == edits.count()
    assert max(r["chunk"] for r in got) >= 1


def test_channel_counts_envelope(spark):
    d = tables("sf0.01")
    row = E.channel_counts_payload(spark, d).collect()[0]
    assert row["payload"].startswith('{"timestamp":%d,"page_edits":[' % DEFAULT_AS_OF_MS)
    body = json.loads(row["payload"])["page_edits"]
    ranked = E.ranked_channels(spark, d).orderBy("rank").collect()
    assert body == [{"channel": r["channel"], "count": r["count"]} for r in ranked]


def test_top_pages_envelope_is_sorted_by_channel_then_rank(spark):
    d = tables("sf0.01")
    body = json.loads(E.top_pages_payload(spark, d).collect()[0]["payload"])["top_pages"]
    top = E.top_pages(spark, d).orderBy("channel", "rank").collect()
    assert body == [{"channel": r["channel"], "page": r["page"], "count": r["count"]} for r in top]


def test_empty_window_gives_empty_arrays(spark):
    d = tables("sf0.001")
    early = 1_000_000_000_000
    assert json.loads(E.top_users_payload(spark, d, early).collect()[0]["payload"]) == {
        "timestamp": early, "top_users": []}
    rows = E.anomalies_payload(spark, d, early).collect()
    assert [(r["chunk"], r["payload"]) for r in rows] == [(0, "[]")]


def test_anomalies_payload_matches_statistics(spark):
    d = tables("sf0.01")
    objs = _objects(E.anomalies_payload(spark, d).collect())
    stats = E.page_anomalies(spark, d).collect()
    assert len(objs) == len(stats) > 0
    assert all(list(o) == ["channel", "page", "mean", "standard_deviation", "timestamp", "count"] for o in objs)
    by_key = {(o["channel"], o["page"]): o for o in objs}
    for s in stats:
        o = by_key[(s["channel"], s["page"])]
        assert abs(o["mean"] - s["mean"]) <= 1e-9 * max(1, abs(s["mean"]))
        assert o["count"] == s["count"] and o["timestamp"] == DEFAULT_AS_OF_MS
