"""Streaming applications and table jobs: their final state equals the
expected-result SQL over the whole landed table."""

import pytest

from feedpulse.plans import stream_jobs as S
from feedpulse.plans import stream_jobs_sql as SS
from tests.conftest import tables
from tests.oracle import assert_same, duck

CASES = [
    (S.edit_log_archive, SS.EDIT_LOG_ARCHIVE_SQL),
    (S.edit_reject_quarantine, SS.EDIT_REJECT_QUARANTINE_SQL),
    (S.vandalism_stream, SS.VANDALISM_STREAM_SQL),
    (S.activity_ingest_job, SS.ACTIVITY_INGEST_JOB_SQL),
    (S.roster_refresh_job, SS.ROSTER_REFRESH_JOB_SQL),
    (S.edit_stream_job, SS.EDIT_STREAM_JOB_SQL),
    (S.top_lists_stream, SS.TOP_LISTS_STREAM_SQL),
    (S.anomalies_stream, SS.ANOMALIES_STREAM_SQL),
    (S.activity_stream_job, SS.ACTIVITY_STREAM_JOB_SQL),
    (S.moderation_log_job, SS.MODERATION_LOG_JOB_SQL),
    (S.edit_burst_alerts_job, SS.EDIT_BURST_ALERTS_JOB_SQL),
    (S.edit_window_store_job, SS.EDIT_WINDOW_STORE_JOB_SQL),
    (S.activity_window_store_job, SS.ACTIVITY_WINDOW_STORE_JOB_SQL),
    (S.activity_archive_job, SS.ACTIVITY_ARCHIVE_JOB_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_matches_its_sql(spark, job, sql, table_set):
    d = tables(table_set)
    assert_same(job(spark, d), duck(d), sql)
