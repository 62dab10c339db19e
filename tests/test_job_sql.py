"""Every batch job equals its expected-result SQL on two table sets: a regular one
and a small one rich in nulls, copies and repeated keys."""

import pytest

from feedpulse.plans import activity_jobs as A
from feedpulse.plans import activity_jobs_sql as AS
from feedpulse.plans import edit_jobs as E
from feedpulse.plans import edit_jobs_sql as ES
from tests.conftest import tables
from tests.oracle import assert_same, duck

CASES = [
    (E.read_edit_feed, ES.READ_EDIT_FEED_SQL),
    (E.read_channels, ES.READ_CHANNELS_SQL),
    (E.parse_edits, ES.PARSE_EDITS_SQL),
    (E.parse_edits_unicode, ES.PARSE_EDITS_UNICODE_SQL),
    (E.rejected_edits, ES.REJECTED_EDITS_SQL),
    (E.subscribed_edits, ES.SUBSCRIBED_EDITS_SQL),
    (E.english_edits, ES.ENGLISH_EDITS_SQL),
    (E.vandalism_reverts, ES.VANDALISM_REVERTS_SQL),
    (E.vandalism_counts, ES.VANDALISM_COUNTS_SQL),
    (E.windowed_edit_counts, ES.WINDOWED_EDIT_COUNTS_SQL),
    (E.channel_counts, ES.CHANNEL_COUNTS_SQL),
    (E.page_counts, ES.PAGE_COUNTS_SQL),
    (E.user_counts, ES.USER_COUNTS_SQL),
    (E.ranked_channels, ES.RANKED_CHANNELS_SQL),
    (E.top_channels, ES.TOP_CHANNELS_SQL),
    (E.top_pages, ES.TOP_PAGES_SQL),
    (E.top_users, ES.TOP_USERS_SQL),
    (E.channel_hourly_counts, ES.CHANNEL_HOURLY_COUNTS_SQL),
    (E.bucket_counts, ES.BUCKET_COUNTS_SQL),
    (E.page_hourly_vectors, ES.PAGE_HOURLY_VECTORS_SQL),
    (E.weighted_average, ES.WEIGHTED_AVERAGE_SQL),
    (E.deviation_about, ES.DEVIATION_ABOUT_SQL),
    (E.series_mean, ES.SERIES_MEAN_SQL),
    (E.active_pages, ES.ACTIVE_PAGES_SQL),
    (E.page_anomalies, ES.PAGE_ANOMALIES_SQL),
    (E.user_anomalies, ES.USER_ANOMALIES_SQL),
    (A.read_activity_polls, AS.READ_ACTIVITY_POLLS_SQL),
    (A.valid_polls, AS.VALID_POLLS_SQL),
    (A.rejected_polls, AS.REJECTED_POLLS_SQL),
    (A.parse_activity, AS.PARSE_ACTIVITY_SQL),
    (A.rejected_activity_elements, AS.REJECTED_ACTIVITY_ELEMENTS_SQL),
    (A.new_activity, AS.NEW_ACTIVITY_SQL),
    (A.new_activity_unprimed, AS.NEW_ACTIVITY_UNPRIMED_SQL),
    (A.member_counts, AS.MEMBER_COUNTS_SQL),
    (A.member_type_counts, AS.MEMBER_TYPE_COUNTS_SQL),
    (A.top_members, AS.TOP_MEMBERS_SQL),
    (A.leaderboard, AS.LEADERBOARD_SQL),
    (A.member_roster, AS.MEMBER_ROSTER_SQL),
    (A.roster_as_of, AS.ROSTER_AS_OF_SQL),
    (A.member_activity, AS.MEMBER_ACTIVITY_SQL),
    (A.leaderboard_report, AS.LEADERBOARD_REPORT_SQL),
    (E.rejected_edit_reasons, ES.REJECTED_EDIT_REASONS_SQL),
    (E.bot_edit_share, ES.BOT_EDIT_SHARE_SQL),
    (A.poll_health, AS.POLL_HEALTH_SQL),
    (A.roster_changes, AS.ROSTER_CHANGES_SQL),
    (E.sliding_channel_counts, ES.SLIDING_CHANNEL_COUNTS_SQL),
    (E.sliding_top_pages, ES.SLIDING_TOP_PAGES_SQL),
    (E.sliding_top_users, ES.SLIDING_TOP_USERS_SQL),
    (E.sliding_anomalies, ES.SLIDING_ANOMALIES_SQL),
    (E.channel_counts_payload, ES.CHANNEL_COUNTS_PAYLOAD_SQL),
    (E.top_pages_payload, ES.TOP_PAGES_PAYLOAD_SQL),
    (E.top_users_payload, ES.TOP_USERS_PAYLOAD_SQL),
    (A.sliding_member_counts, AS.SLIDING_MEMBER_COUNTS_SQL),
    (A.sliding_leaderboard, AS.SLIDING_LEADERBOARD_SQL),
    (E.channel_daily_report, ES.CHANNEL_DAILY_REPORT_SQL),
    (E.vandalism_repair_times, ES.VANDALISM_REPAIR_TIMES_SQL),
    (E.vandal_patrol_job, ES.VANDAL_PATROL_JOB_SQL),
    (E.lost_edits, ES.LOST_EDITS_SQL),
    (A.activity_gaps, AS.ACTIVITY_GAPS_SQL),
    (A.repository_activity, AS.REPOSITORY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, job, sql, table_set):
    d = tables(table_set)
    assert_same(job(spark, d), duck(d), sql)
