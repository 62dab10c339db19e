"""Physical-plan properties the jobs rely on for scale."""

import json

import pytest
from pyspark.sql import functions as F

from feedpulse.operators.payloads import whole_arrays
from feedpulse.plans import activity_jobs as A
from feedpulse.plans import edit_jobs as E
from tests.conftest import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [E.top_pages, E.top_users])
def test_top_k_is_limited_per_task(spark, job):
    p = plan(job(spark, tables("sf0.01")))
    assert "WindowGroupLimit" in p and "Partial" in p


@pytest.mark.parametrize("job", [E.channel_counts, E.page_counts, E.top_pages, E.page_anomalies,
                                 E.vandalism_reverts, E.sliding_channel_counts, E.sliding_anomalies,
                                 A.new_activity, A.leaderboard])
def test_no_python_and_no_expand(spark, job):
    p = plan(job(spark, tables("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "Expand"):
        assert node not in p


@pytest.mark.parametrize("job", [E.channel_counts, E.page_anomalies, E.sliding_top_pages])
def test_time_window_reaches_the_scan(spark, job):
    df = job(spark, tables("sf0.01"))
    scans = [line for line in plan(df).splitlines() if "FileScan parquet" in line]
    assert scans and all("GreaterThan" in s and "LessThan" in s for s in scans)


def test_each_line_is_matched_once(spark):
    p = plan(E.parse_edits(spark, tables("sf0.01")))
    assert p.count("10 02(") == 1


def test_scan_reads_only_needed_columns(spark):
    p = plan(E.channel_hourly_counts(spark, tables("sf0.01")))
    scan = next(line for line in p.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<channel:string,message:string,ts:timestamp>" in scan
    p = plan(A.leaderboard(spark, tables("sf0.01")))
    assert all("body" not in line for line in p.splitlines() if "FileScan" in line and "activity-events" in line)


def test_spread_only_when_the_scan_has_too_few_splits(spark, scratch):
    from feedpulse import schemas
    from feedpulse.sources.feed import spread
    from feedpulse.sources import read_edit_feed
    one = read_edit_feed(spark, tables("sf0.01") + "/raw_messages.parquet")
    assert "RoundRobinPartitioning" in plan(spread(one, 16))
    many = f"{scratch}/many"
    one.repartition(16).write.parquet(many)
    wide = spark.read.schema(schemas.RAW_MESSAGES).parquet(many)
    assert wide.rdd.getNumPartitions() >= 4
    assert "RoundRobinPartitioning" not in plan(spread(wide, 4))


@pytest.mark.parametrize("job", [E.edit_log_payload, E.vandalism_payload])
def test_payloads_parse_lines_once_and_use_many_tasks(spark, job):
    payloads = job(spark, tables("sf0.01"))
    p = plan(payloads)
    assert "10 02(" not in p and "SinglePartition" not in p and "NestedLoop" not in p
    assert all("payload-edits" in path for path in payloads.inputFiles())


def test_only_keys_are_numbered_in_a_large_batch(spark):
    rows = spark.range(1_000).withColumn("word", F.col("id").cast("string"))
    arrays = whole_arrays(rows, F.struct("word"), chunk_rows=50)
    p = plan(arrays)
    assert "collect_list" in p and "collect_list" not in p[p.index("Window ["):] and "NestedLoop" not in p
    found = arrays.collect()
    assert sorted(r["chunk"] for r in found) == list(range(len(found))) and len(found) > 10
    assert sorted(int(o["word"]) for r in found for o in json.loads(r["payload"])) == list(range(1_000))
