"""DuckDB statements of the expected results of the member-activity jobs
at their default parameters, over views ``polls`` and
``roster_pages``. Written from the definitions, with correlated subqueries
where that is the plainest statement."""

AS_OF_MS = 1772625600000  # 2026-03-04 12:00:00 UTC

# The 25 accepted event types (case-sensitive).
_TYPES = ", ".join(f"'{t}'" for t in (
    "CommitCommentEvent", "CreateEvent", "DeleteEvent", "DeploymentEvent",
    "DeploymentStatusEvent", "DownloadEvent", "FollowEvent", "ForkEvent",
    "ForkApplyEvent", "GistEvent", "GollumEvent", "IssueCommentEvent",
    "IssuesEvent", "MemberEvent", "MembershipEvent", "PageBuildEvent",
    "PublicEvent", "PullRequestEvent", "PullRequestReviewCommentEvent",
    "PushEvent", "ReleaseEvent", "RepositoryEvent", "StatusEvent",
    "TeamAddEvent", "WatchEvent"))

_IS_ARRAY = "(CASE WHEN json_valid(body) THEN json_type(body) END) = 'ARRAY'"

READ_ACTIVITY_POLLS_SQL = "SELECT DISTINCT username, poll_seq, ts, status, body FROM polls"

VALID_POLLS_SQL = f"""
SELECT * FROM ({READ_ACTIVITY_POLLS_SQL}) WHERE status = 200 AND coalesce({_IS_ARRAY}, false)"""

REJECTED_POLLS_SQL = f"""
SELECT username, poll_seq, ts, status,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'status'
            ELSE 'not_array' END AS reason
FROM ({READ_ACTIVITY_POLLS_SQL})
WHERE NOT (status = 200 AND coalesce({_IS_ARRAY}, false)) OR status IS NULL"""

_ELEMENTS = f"""
SELECT username, poll_seq, ts, pos, e,
       CASE WHEN json_type(e, '$.id') = 'VARCHAR'
             AND regexp_full_match(json_extract_string(e, '$.id'), '[+-]?[0-9]+')
            THEN TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) END AS id,
       CASE WHEN json_type(e, '$.type') = 'VARCHAR' THEN json_extract_string(e, '$.type') END AS event_type
FROM (SELECT username, poll_seq, ts,
             unnest(json_extract(body, '$[*]')) AS e,
             unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos
      FROM ({VALID_POLLS_SQL}))"""

_CLASSIFIED = f"""
SELECT *, CASE WHEN id IS NOT NULL AND event_type IN ({_TYPES}) THEN NULL
               WHEN json_type(e) <> 'OBJECT' THEN 'not_object'
               WHEN id IS NULL THEN 'bad_id'
               ELSE 'bad_type' END AS reason
FROM ({_ELEMENTS})"""

PARSE_ACTIVITY_SQL = f"""
SELECT id, username, event_type, ts, poll_seq FROM ({_CLASSIFIED}) WHERE reason IS NULL"""

REJECTED_ACTIVITY_ELEMENTS_SQL = f"""
SELECT username, poll_seq, reason, count(*) AS n FROM ({_CLASSIFIED})
WHERE reason IS NOT NULL GROUP BY ALL"""


def _new_activity(primed: bool) -> str:
    first = """
  AND a.poll_seq <> (SELECT min(p.poll_seq) FROM polls p WHERE p.username = a.username)""" if primed else ""
    return f"""
WITH ev AS ({PARSE_ACTIVITY_SQL})
SELECT a.id, a.username, a.event_type, a.ts, a.poll_seq FROM ev a
WHERE a.id > coalesce((SELECT max(b.id) FROM ev b
                       WHERE b.username = a.username AND b.poll_seq < a.poll_seq), -1){first}"""


NEW_ACTIVITY_SQL = _new_activity(True)
NEW_ACTIVITY_UNPRIMED_SQL = _new_activity(False)

_IN_DAY = f"epoch_ms(ts) >= {AS_OF_MS} - 86400000 AND epoch_ms(ts) < {AS_OF_MS}"

MEMBER_COUNTS_SQL = f"""
SELECT username, count(*) AS count FROM ({NEW_ACTIVITY_SQL}) WHERE {_IN_DAY} GROUP BY username"""

MEMBER_TYPE_COUNTS_SQL = f"""
SELECT username, event_type, count(*) AS count FROM ({NEW_ACTIVITY_SQL})
WHERE {_IN_DAY} GROUP BY username, event_type"""

TOP_MEMBERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count DESC, username) AS INTEGER) AS rank, username, count
  FROM ({MEMBER_COUNTS_SQL}))
WHERE rank <= 20"""

LEADERBOARD_SQL = TOP_MEMBERS_SQL

LEADERBOARD_REPORT_SQL = f"""
SELECT rank, '#' || printf('%02d', rank) || ' - ' || replace(printf('%-63s', username), ' ', '.')
             || replace(printf('%4s', CAST(count AS VARCHAR)), ' ', '.') || ' actions / day' AS line
FROM ({LEADERBOARD_SQL})"""

_PAGES = f"""
SELECT DISTINCT org, fetch_id, page_no, ts, status, link, body,
       status = 200 AND coalesce({_IS_ARRAY}, false) AS ok,
       coalesce(contains(link, ' rel="next",'), false) AS nxt
FROM roster_pages"""

_TAKEN = f"""
SELECT p.org, p.fetch_id, p.page_no, p.body FROM ({_PAGES}) p
WHERE p.page_no >= 1
  AND (SELECT count(*) FROM ({_PAGES}) q WHERE q.fetch_id = p.fetch_id AND q.org = p.org
         AND q.page_no BETWEEN 1 AND p.page_no AND q.ok) = p.page_no
  AND (SELECT count(*) FROM ({_PAGES}) q WHERE q.fetch_id = p.fetch_id AND q.org = p.org
         AND q.page_no BETWEEN 1 AND p.page_no - 1 AND q.nxt) = p.page_no - 1"""

_FETCHES = "SELECT org, fetch_id, min(ts) AS fetched_at FROM roster_pages GROUP BY org, fetch_id"

MEMBER_ROSTER_SQL = f"""
SELECT DISTINCT t.org, t.fetch_id, f.fetched_at, json_extract_string(t.e, '$.login') AS login
FROM (SELECT org, fetch_id, unnest(json_extract(body, '$[*]')) AS e FROM ({_TAKEN})) t
JOIN ({_FETCHES}) f USING (org, fetch_id)
WHERE json_type(t.e, '$.login') = 'VARCHAR'"""

ROSTER_AS_OF_SQL = f"""
WITH latest AS (
  SELECT org, fetch_id FROM ({_FETCHES})
  WHERE epoch_ms(fetched_at) <= {AS_OF_MS}
  QUALIFY row_number() OVER (PARTITION BY org ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT r.org, r.login, r.fetch_id, r.fetched_at FROM ({MEMBER_ROSTER_SQL}) r JOIN latest USING (org, fetch_id)"""

MEMBER_ACTIVITY_SQL = f"""
WITH f AS ({_FETCHES}), r AS ({MEMBER_ROSTER_SQL})
SELECT a.* FROM ({NEW_ACTIVITY_SQL}) a
WHERE EXISTS (
  SELECT 1 FROM r WHERE r.login = a.username AND r.fetched_at <= a.ts
    AND NOT EXISTS (SELECT 1 FROM f WHERE f.org = r.org AND f.fetched_at <= a.ts
                      AND (f.fetched_at > r.fetched_at
                           OR (f.fetched_at = r.fetched_at AND f.fetch_id > r.fetch_id))))"""

SLIDING_START_MS = 1772622000000  # 2026-03-04 11:00:00 UTC

SLIDING_MEMBER_COUNTS_SQL = f"""
SELECT make_timestamptz(s.e_ms * 1000) AS window_end, a.username, count(*) AS count
FROM (SELECT range * 10000 AS e_ms FROM range({SLIDING_START_MS // 10000}, {AS_OF_MS // 10000 + 1})) s
JOIN ({NEW_ACTIVITY_SQL}) a ON epoch_ms(a.ts) >= s.e_ms - 86400000 AND epoch_ms(a.ts) < s.e_ms
GROUP BY ALL"""

SLIDING_LEADERBOARD_SQL = f"""
SELECT window_end, rank, username, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY count DESC, username) AS INTEGER) AS rank
  FROM ({SLIDING_MEMBER_COUNTS_SQL}))
WHERE rank <= 20"""

POLL_HEALTH_SQL = f"""
SELECT username, make_timestamptz((epoch_ms(ts) // 3600000) * 3600000 * 1000) AS hour,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status = 200 AND coalesce({_IS_ARRAY}, false) THEN 'ok'
            WHEN status = 200 THEN 'unreadable'
            WHEN status IN (403, 429) THEN 'rate_limited'
            WHEN status IN (404, 410) THEN 'gone'
            WHEN status >= 500 AND status < 600 THEN 'server_error'
            ELSE 'other_status' END AS outcome,
       count(*) AS polls
FROM ({READ_ACTIVITY_POLLS_SQL}) GROUP BY ALL"""

ROSTER_CHANGES_SQL = f"""
WITH f AS (SELECT org, fetch_id, fetched_at,
                  lag(fetch_id) OVER (PARTITION BY org ORDER BY fetched_at, fetch_id) AS prev_id
           FROM ({_FETCHES})),
m AS (SELECT org, fetch_id, login FROM ({MEMBER_ROSTER_SQL}))
SELECT f.org, f.fetch_id, f.fetched_at, m.login, 'joined' AS change
FROM f JOIN m USING (org, fetch_id)
WHERE NOT EXISTS (SELECT 1 FROM m p WHERE p.org = f.org AND p.fetch_id = f.prev_id AND p.login = m.login)
UNION ALL
SELECT f.org, f.fetch_id, f.fetched_at, p.login, 'left' AS change
FROM f JOIN m p ON p.org = f.org AND p.fetch_id = f.prev_id
WHERE NOT EXISTS (SELECT 1 FROM m c WHERE c.org = f.org AND c.fetch_id = f.fetch_id AND c.login = p.login)"""


ACTIVITY_GAPS_SQL = f"""
WITH ev AS ({PARSE_ACTIVITY_SQL}),
v AS (SELECT p.username, p.poll_seq, p.ts,
             (SELECT min(id) FROM ev WHERE ev.username = p.username AND ev.poll_seq = p.poll_seq) AS next_id,
             (SELECT max(id) FROM ev WHERE ev.username = p.username AND ev.poll_seq < p.poll_seq) AS last_seen_id,
             (SELECT max(poll_seq) FROM ({VALID_POLLS_SQL}) q
              WHERE q.username = p.username AND q.poll_seq < p.poll_seq) AS before
      FROM ({VALID_POLLS_SQL}) p)
SELECT a.username, a.poll_seq, b.ts AS since, a.ts, a.last_seen_id, a.next_id
FROM v a JOIN v b ON b.username = a.username AND b.poll_seq = a.before
WHERE a.last_seen_id > -1 AND a.next_id > a.last_seen_id"""

_NEW_WITH_REPO = NEW_ACTIVITY_SQL.replace("SELECT a.id,", "SELECT a.repo, a.id,").replace(
    "SELECT id, username, event_type, ts, poll_seq",
    "SELECT CASE WHEN json_type(e, '$.repo.name') = 'VARCHAR' THEN json_extract_string(e, '$.repo.name') END AS repo, "
    "id, username, event_type, ts, poll_seq")

REPOSITORY_ACTIVITY_SQL = f"""
SELECT repo, count(*) AS events, count(DISTINCT username) AS members FROM ({_NEW_WITH_REPO})
WHERE {_IN_DAY} AND repo IS NOT NULL GROUP BY repo"""
