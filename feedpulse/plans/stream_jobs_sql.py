"""DuckDB statements of the expected results of the streaming applications and
table-writing jobs: what they leave behind once all landed rows are read."""

from feedpulse.plans.activity_jobs_sql import (MEMBER_ACTIVITY_SQL, MEMBER_ROSTER_SQL, NEW_ACTIVITY_SQL,
                                               PARSE_ACTIVITY_SQL)
from feedpulse.plans.edit_jobs_sql import (MODERATION_LOG_SQL, PARSE_EDITS_SQL, READ_CHANNELS_SQL, REJECTED_EDITS_SQL,
                                           VANDALISM_REVERTS_SQL, _DEV, _MEAN)

EDIT_LOG_ARCHIVE_SQL = f"SELECT *, epoch_ms(ts) AS timestamp FROM ({PARSE_EDITS_SQL})"

EDIT_REJECT_QUARANTINE_SQL = REJECTED_EDITS_SQL

MODERATION_LOG_JOB_SQL = MODERATION_LOG_SQL

VANDALISM_STREAM_SQL = f"SELECT *, epoch_ms(ts) AS timestamp FROM ({VANDALISM_REVERTS_SQL})"

ACTIVITY_INGEST_JOB_SQL = NEW_ACTIVITY_SQL

ROSTER_REFRESH_JOB_SQL = f"""
WITH r AS ({MEMBER_ROSTER_SQL}),
latest AS (SELECT org, fetch_id FROM (SELECT org, fetch_id, min(ts) AS fetched_at FROM roster_pages
                                      GROUP BY org, fetch_id)
           QUALIFY row_number() OVER (PARTITION BY org ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT r.org, r.login, r.fetch_id, r.fetched_at FROM r JOIN latest USING (org, fetch_id)"""

# The final instant: end of the 10-second pane holding the latest time read.
_FINAL_T = "(SELECT (max(epoch_ms(ts)) // 10000 + 1) * 10000 FROM raw_messages)"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

EDIT_STREAM_JOB_SQL = f"""
WITH t AS (SELECT {_FINAL_T} AS t_ms),
sub AS (SELECT * FROM raw_messages
        WHERE translate(channel, '{_UPPER}', '{_LOWER}') IN (
          SELECT translate(channel, '{_UPPER}', '{_LOWER}') FROM ({READ_CHANNELS_SQL}))),
e AS ({PARSE_EDITS_SQL.replace("FROM raw_messages", "FROM sub")}),
c AS (SELECT channel, count(*) AS count FROM e, t
      WHERE epoch_ms(ts) >= t_ms - 3600000 AND epoch_ms(ts) < t_ms GROUP BY channel)
SELECT CAST(row_number() OVER (ORDER BY count DESC, channel) AS INTEGER) AS rank, channel, count FROM c"""

TOP_LISTS_STREAM_SQL = f"""
WITH t AS (SELECT {_FINAL_T} AS t_ms),
c AS (SELECT channel, page, count(*) AS count FROM ({PARSE_EDITS_SQL}) e, t
      WHERE epoch_ms(ts) >= t_ms - 3600000 AND epoch_ms(ts) < t_ms GROUP BY channel, page)
SELECT channel, rank, page, count FROM (
  SELECT channel, CAST(row_number() OVER (PARTITION BY channel ORDER BY count DESC, page) AS INTEGER) AS rank,
         page, count FROM c)
WHERE rank <= 20"""

ANOMALIES_STREAM_SQL = f"""
WITH lim AS (SELECT min(epoch_ms(ts)) AS lo, max(epoch_ms(ts)) AS hi FROM raw_messages),
s AS (SELECT range * 600000 AS e_ms FROM lim, range(lo // 600000 + 1, hi // 600000 + 1)),
b AS (SELECT s.e_ms, e.channel, e.page, (s.e_ms - epoch_ms(e.ts)) // 3600000 AS bucket, count(*) AS c
      FROM s JOIN ({PARSE_EDITS_SQL}) e
        ON epoch_ms(e.ts) > s.e_ms - 86400000 AND epoch_ms(e.ts) <= s.e_ms
      GROUP BY ALL),
st AS (SELECT e_ms, channel, page,
              sum((24 - bucket) * c)::HUGEINT AS sw, sum(c)::HUGEINT AS s1, sum(c * c)::HUGEINT AS s2,
              count(*) AS active, CAST(coalesce(sum(c) FILTER (WHERE bucket = 0), 0) AS BIGINT) AS newest
       FROM b GROUP BY ALL)
SELECT make_timestamptz(e_ms * 1000) AS as_of, channel, page, {_MEAN} AS mean, {_DEV} AS standard_deviation,
       newest AS count
FROM st WHERE active > 10"""

ACTIVITY_STREAM_JOB_SQL = f"""
WITH t AS (SELECT (max(epoch_ms(ts)) // 10000 + 1) * 10000 AS t_ms FROM polls),
c AS (SELECT username, count(*) AS count FROM ({MEMBER_ACTIVITY_SQL}) a, t
      WHERE epoch_ms(a.ts) >= t_ms - 86400000 AND epoch_ms(a.ts) < t_ms GROUP BY username)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, username) AS INTEGER) AS rank, username, count FROM c)
WHERE rank <= 20"""

# Right-closed panes of 10 minutes, from the one 24 hours before the latest to the latest.
EDIT_WINDOW_STORE_JOB_SQL = f"""
WITH t AS (SELECT (max(epoch_ms(ts)) + 599999) // 600000 * 600000 AS e_ms FROM raw_messages),
p AS (SELECT (epoch_ms(ts) + 599999) // 600000 * 600000 AS pane_ms, channel, page FROM ({PARSE_EDITS_SQL}))
SELECT make_timestamptz(pane_ms * 1000) AS pane_end, channel, page, count(*) AS count
FROM p, t WHERE pane_ms >= e_ms - 86400000 GROUP BY ALL"""

ACTIVITY_WINDOW_STORE_JOB_SQL = f"""
WITH t AS (SELECT (max(epoch_ms(ts)) // 10000 + 1) * 10000 AS e_ms FROM polls),
p AS (SELECT epoch_ms(ts) // 10000 * 10000 AS pane_ms, username FROM ({NEW_ACTIVITY_SQL}))
SELECT make_timestamptz(pane_ms * 1000) AS pane_start, username, count(*) AS count
FROM p, t WHERE pane_ms >= e_ms - 86400000 GROUP BY ALL"""

# Runs of successive 10-minute boundaries at which a page exceeds its mean by 2 deviations.
EDIT_BURST_ALERTS_JOB_SQL = f"""
WITH b AS (SELECT epoch_ms(as_of) // 600000 AS e, channel, page, count, (count - mean) / standard_deviation AS deviations
           FROM ({ANOMALIES_STREAM_SQL}) WHERE count > mean + 2 * standard_deviation),
r AS (SELECT *, e - row_number() OVER (PARTITION BY channel, page ORDER BY e) AS run FROM b)
SELECT channel, page, make_timestamptz(min(e) * 600000000) AS first_boundary,
       make_timestamptz(max(e) * 600000000) AS last_boundary, count(*) AS boundaries, max(count) AS peak_count,
       max(deviations) AS peak_deviations,
       max(e) = (SELECT max(epoch_ms(ts)) // 600000 FROM raw_messages) AS is_open
FROM r GROUP BY channel, page, run"""


def _text(path: str) -> str:
    return f"CASE WHEN json_type(e, '{path}') = 'VARCHAR' THEN json_extract_string(e, '{path}') END"


_EVENTS = PARSE_ACTIVITY_SQL.replace("SELECT id,", f"""SELECT pos, {_text("$.created_at")} AS created, {_text("$.repo.name")} AS repo,
       {_text("$.payload.action")} AS action, {_text("$.payload.ref_type")} AS ref_type, id,""", 1)

ACTIVITY_ARCHIVE_JOB_SQL = f"""
WITH ev AS ({_EVENTS})
SELECT username, id, event_type,
       CASE WHEN regexp_full_match(created, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
            THEN TRY_CAST(created AS TIMESTAMPTZ) END AS created_at, repo, action, ref_type,
       (SELECT arg_min(f.ts, f.poll_seq) FROM ev f WHERE f.username = ev.username AND f.id = ev.id) AS first_seen
FROM ev QUALIFY row_number() OVER (PARTITION BY username, id ORDER BY poll_seq DESC, pos) = 1"""
