"""DuckDB statements of the expected results of the edit-feed jobs at
their default parameters. The tables are views named after the landed tables
(``raw_messages``, ``channels``). Tests run these against the Spark jobs.

Each constant is written directly from the definition of its result, not
from the Spark plan: brute-force filters and joins are fine here.
"""

AS_OF_MS = 1772625600000  # 2026-03-04 12:00:00 UTC
AS_OF = "TIMESTAMPTZ '2026-03-04 12:00:00+00'"

EDIT_PATTERN_SQL = r"'^14\[\[07(.*?)14\]\]4 (\S*)10 02(\S+) 5\* 03(.*?) 5\* \([+-]?\d+\) 10(.*)$'"


def _edits(delete_class: str) -> str:
    p = EDIT_PATTERN_SQL
    return f"""
SELECT substring(channel, 2) AS channel,
       regexp_extract(m, {p}, 1) AS page,
       regexp_extract(m, {p}, 3) AS diff,
       regexp_extract(m, {p}, 4) AS username,
       regexp_extract(m, {p}, 5) AS comment,
       ts
FROM (SELECT channel, regexp_replace(message, '{delete_class}', '', 'g') AS m, ts
      FROM raw_messages)
WHERE regexp_matches(m, {p})"""


PARSE_EDITS_SQL = _edits(r"[^\x20-\x7F]")
PARSE_EDITS_UNICODE_SQL = _edits(r"[\x00-\x1F\x7F]")

REJECTED_EDITS_SQL = f"""
SELECT channel, message, ts FROM raw_messages
WHERE NOT regexp_matches(regexp_replace(message, '[^\\x20-\\x7F]', '', 'g'), {EDIT_PATTERN_SQL})"""

READ_EDIT_FEED_SQL = "SELECT channel, message, ts FROM raw_messages"

READ_CHANNELS_SQL = r"""
SELECT DISTINCT c AS channel
FROM (SELECT regexp_replace(channel, '^\s+|\s+$', '', 'g') AS c FROM channels)
WHERE starts_with(c, '#')"""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

SUBSCRIBED_EDITS_SQL = f"""
SELECT channel, message, ts FROM raw_messages
WHERE translate(channel, '{_UPPER}', '{_LOWER}') IN (
  SELECT translate(channel, '{_UPPER}', '{_LOWER}') FROM ({READ_CHANNELS_SQL}))"""

ENGLISH_EDITS_SQL = f"""
SELECT * FROM ({PARSE_EDITS_SQL})
WHERE starts_with(channel, 'en.') OR channel = 'wikidata.wikipedia'"""

VANDALISM_REVERTS_SQL = rf"""
SELECT channel, page, diff, username, comment, ts FROM (
  SELECT *, lower(regexp_replace(comment, '^\s+|\s+$', '', 'g')) AS c FROM ({ENGLISH_EDITS_SQL}))
WHERE starts_with(c, 'reverting possible vandalism')
   OR (starts_with(c, 'undid revision') AND contains(c, 'vandalism'))"""

_IN_HOUR = f"epoch_ms(ts) >= {AS_OF_MS} - 3600000 AND epoch_ms(ts) < {AS_OF_MS}"

VANDALISM_COUNTS_SQL = f"""
SELECT channel, count(*) AS reverts FROM ({VANDALISM_REVERTS_SQL})
WHERE {_IN_HOUR} GROUP BY channel"""

WINDOWED_EDIT_COUNTS_SQL = f"""
SELECT channel, page, username, count(*) AS count FROM ({PARSE_EDITS_SQL})
WHERE {_IN_HOUR} GROUP BY channel, page, username"""

CHANNEL_COUNTS_SQL = f"""
SELECT channel, count(*) AS count FROM ({PARSE_EDITS_SQL})
WHERE {_IN_HOUR} GROUP BY channel"""

PAGE_COUNTS_SQL = f"""
SELECT channel, page, count(*) AS count FROM ({PARSE_EDITS_SQL})
WHERE {_IN_HOUR} GROUP BY channel, page"""

USER_COUNTS_SQL = f"""
SELECT channel, username, count(*) AS count FROM ({PARSE_EDITS_SQL})
WHERE {_IN_HOUR} GROUP BY channel, username"""

RANKED_CHANNELS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, channel) AS INTEGER) AS rank, channel, count
FROM ({CHANNEL_COUNTS_SQL})"""

TOP_CHANNELS_SQL = f"SELECT * FROM ({RANKED_CHANNELS_SQL}) WHERE rank <= 10"

TOP_PAGES_SQL = f"""
SELECT channel, rank, page, count FROM (
  SELECT channel, CAST(row_number() OVER (PARTITION BY channel ORDER BY count DESC, page) AS INTEGER) AS rank,
         page, count FROM ({PAGE_COUNTS_SQL}))
WHERE rank <= 20"""

TOP_USERS_SQL = f"""
SELECT channel, rank, username, count FROM (
  SELECT channel, CAST(row_number() OVER (PARTITION BY channel ORDER BY count DESC, username) AS INTEGER) AS rank,
         username, count FROM ({USER_COUNTS_SQL}))
WHERE rank <= 20"""

CHANNEL_HOURLY_COUNTS_SQL = f"""
SELECT channel, make_timestamptz((epoch_ms(ts) // 3600000) * 3600000 * 1000) AS hour, count(*) AS count
FROM ({PARSE_EDITS_SQL}) GROUP BY ALL"""


def _buckets(key: str) -> str:
    """Dense hourly buckets (channel, key, bucket, count) for keys with an
    edit in (T - 24 h, T]."""
    return f"""
WITH e AS (
  SELECT channel, {key} AS k, ({AS_OF_MS} - epoch_ms(ts)) // 3600000 AS bucket
  FROM ({PARSE_EDITS_SQL})
  WHERE epoch_ms(ts) > {AS_OF_MS} - 86400000 AND epoch_ms(ts) <= {AS_OF_MS}),
keys AS (SELECT DISTINCT channel, k FROM e),
grid AS (SELECT channel, k, CAST(b.range AS INTEGER) AS bucket FROM keys CROSS JOIN range(24) b)
SELECT g.channel, g.k, g.bucket, count(e.bucket) AS count
FROM grid g LEFT JOIN e ON e.channel = g.channel AND e.k = g.k AND e.bucket = g.bucket
GROUP BY g.channel, g.k, g.bucket"""


def _stats(key: str) -> str:
    """Per key: sw, s1, s2 (exact integers) and the number of busy buckets."""
    return f"""
SELECT channel, k,
       sum((24 - bucket) * count)::HUGEINT AS sw,
       sum(count)::HUGEINT AS s1,
       sum(count * count)::HUGEINT AS s2,
       count(*) FILTER (WHERE count <> 0) AS active,
       max(count) FILTER (WHERE bucket = 0) AS newest
FROM ({_buckets(key)}) GROUP BY channel, k"""


_MEAN = "CAST(sw AS DOUBLE) / 300.0"
_DEV = "sqrt(CAST(90000 * s2 - 600 * sw * s1 + 24 * sw * sw AS DOUBLE) / 2160000.0)"

BUCKET_COUNTS_SQL = f"SELECT channel, k AS page, bucket, count FROM ({_buckets('page')})"

PAGE_HOURLY_VECTORS_SQL = f"""
SELECT channel, k AS page, list(count ORDER BY bucket) AS counts FROM ({_buckets('page')})
GROUP BY channel, k"""

WEIGHTED_AVERAGE_SQL = f"SELECT channel, k AS page, {_MEAN} AS weighted_average FROM ({_stats('page')})"
DEVIATION_ABOUT_SQL = f"SELECT channel, k AS page, {_DEV} AS deviation FROM ({_stats('page')})"
SERIES_MEAN_SQL = f"SELECT channel, k AS page, CAST(s1 AS DOUBLE) / 24.0 AS mean FROM ({_stats('page')})"
ACTIVE_PAGES_SQL = f"""
SELECT channel, k AS page, active AS active_buckets FROM ({_stats('page')}) WHERE active > 10"""


def _anomalies(key: str) -> str:
    return f"""
SELECT channel, k AS {key}, {_MEAN} AS mean, {_DEV} AS standard_deviation,
       {AS_OF} AS ts, newest AS count
FROM ({_stats(key)}) WHERE active > 10"""


PAGE_ANOMALIES_SQL = _anomalies("page")
USER_ANOMALIES_SQL = _anomalies("username")
EDIT_BURST_PAGES_SQL = f"""
SELECT channel, page, mean, standard_deviation, (count - mean) / standard_deviation AS deviations, ts, count
FROM ({PAGE_ANOMALIES_SQL}) WHERE count > mean + 2 * standard_deviation"""

# Sliding jobs: every slide end joined with the rows of its own window.
SLIDING_COUNTS_START_MS = 1772622000000  # 2026-03-04 11:00:00 UTC
SLIDING_ANOMALIES_START_MS = 1772539200000  # 2026-03-03 12:00:00 UTC

_SLIDES = f"""SELECT range * 10000 AS e_ms
FROM range({SLIDING_COUNTS_START_MS // 10000}, {AS_OF_MS // 10000 + 1})"""


def _sliding(keys: str) -> str:
    return f"""
SELECT make_timestamptz(s.e_ms * 1000) AS window_end, {keys}, count(*) AS count
FROM ({_SLIDES}) s JOIN ({PARSE_EDITS_SQL}) e
  ON epoch_ms(e.ts) >= s.e_ms - 3600000 AND epoch_ms(e.ts) < s.e_ms
GROUP BY ALL"""


SLIDING_CHANNEL_COUNTS_SQL = _sliding("e.channel")


def _sliding_top(item: str) -> str:
    return f"""
SELECT window_end, channel, rank, {item}, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_end, channel ORDER BY count DESC, {item}) AS INTEGER) AS rank
  FROM ({_sliding(f"e.channel, e.{item}")}))
WHERE rank <= 20"""


SLIDING_TOP_PAGES_SQL = _sliding_top("page")
SLIDING_TOP_USERS_SQL = _sliding_top("username")

SLIDING_ANOMALIES_SQL = f"""
WITH s AS (SELECT range * 600000 AS e_ms
           FROM range({SLIDING_ANOMALIES_START_MS // 600000}, {AS_OF_MS // 600000 + 1})),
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

# Envelope payloads: the exact compact JSON text.
CHANNEL_COUNTS_PAYLOAD_SQL = f"""
SELECT {AS_OF} AS as_of,
       json_object('timestamp', {AS_OF_MS}::BIGINT, 'page_edits', coalesce(
         (SELECT to_json(list(json_object('channel', channel, 'count', count) ORDER BY rank))
          FROM ({RANKED_CHANNELS_SQL})), '[]'::JSON))::VARCHAR AS payload"""


def _top_envelope(key: str, item: str, sql: str) -> str:
    return f"""
SELECT {AS_OF} AS as_of,
       json_object('timestamp', {AS_OF_MS}::BIGINT, '{key}', coalesce(
         (SELECT to_json(list(json_object('channel', channel, '{item}', {item}, 'count', count)
                              ORDER BY channel, rank))
          FROM ({sql})), '[]'::JSON))::VARCHAR AS payload"""


TOP_PAGES_PAYLOAD_SQL = _top_envelope("top_pages", "page", TOP_PAGES_SQL)
TOP_USERS_PAYLOAD_SQL = _top_envelope("top_users", "username", TOP_USERS_SQL)

REJECTED_EDIT_REASONS_SQL = rf"""
SELECT channel, make_timestamptz((epoch_ms(ts) // 3600000) * 3600000 * 1000) AS hour,
       CASE WHEN regexp_matches(m, '^\s*$') THEN 'blank'
            WHEN regexp_matches(m, '^14\[\[07.*?14\]\]4 \S*10 02 5\* ') THEN 'log_action'
            WHEN regexp_matches(m, '^14\[\[07') THEN 'truncated'
            ELSE 'junk' END AS reason,
       count(*) AS lines
FROM (SELECT channel, ts, regexp_replace(message, '[^\x20-\x7F]', '', 'g') AS m FROM raw_messages)
WHERE NOT regexp_matches(m, {EDIT_PATTERN_SQL})
GROUP BY ALL"""

BOT_EDIT_SHARE_SQL = f"""
SELECT channel, count(*) AS edits,
       count(*) FILTER (WHERE regexp_matches(lower(username), 'bot($|[^a-z])')) AS bot_edits,
       CAST(count(*) FILTER (WHERE regexp_matches(lower(username), 'bot($|[^a-z])')) AS DOUBLE)
         / count(*) AS bot_share
FROM ({PARSE_EDITS_SQL}) WHERE {_IN_HOUR} GROUP BY channel"""


_SIZED_PATTERN = EDIT_PATTERN_SQL.replace(r"\([+-]?\d+\)", r"\(([+-]?\d+)\)")

CHANNEL_DAILY_REPORT_SQL = f"""
WITH e AS (
  SELECT channel, page, username, comment, ts, flags, size FROM (
    SELECT substring(channel, 2) AS channel, regexp_extract(m, {_SIZED_PATTERN}, 1) AS page,
           regexp_extract(m, {_SIZED_PATTERN}, 4) AS username, regexp_extract(m, {_SIZED_PATTERN}, 6) AS comment, ts,
           regexp_extract(m, {_SIZED_PATTERN}, 2) AS flags,
           coalesce(TRY_CAST(regexp_extract(m, {_SIZED_PATTERN}, 5) AS BIGINT), 0) AS size
    FROM (SELECT channel, regexp_replace(message, '[^\\x20-\\x7F]', '', 'g') AS m, ts FROM raw_messages)
    WHERE regexp_matches(m, {_SIZED_PATTERN}))),
v AS (SELECT channel, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n FROM ({VANDALISM_REVERTS_SQL}) GROUP BY ALL)
SELECT d.*, coalesce(v.n, 0) AS vandalism_reverts FROM (
  SELECT channel, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS edits, count(DISTINCT page) AS pages,
         count(DISTINCT username) AS editors, count(*) FILTER (WHERE contains(flags, 'N')) AS new_pages,
         CAST(sum(size) AS DECIMAL(38, 0)) AS bytes_changed
  FROM e GROUP BY ALL) d
LEFT JOIN v ON v.channel = d.channel AND v.day = d.day"""

VANDALISM_REPAIR_TIMES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS n FROM ({VANDALISM_REVERTS_SQL})),
c AS (SELECT * FROM ({PARSE_EDITS_SQL}) EXCEPT ALL SELECT * FROM ({VANDALISM_REVERTS_SQL}))
SELECT r.channel, r.page, r.username, r.diff, r.ts, c.username AS undone_username, c.diff AS undone_diff,
       c.ts AS undone_ts, (epoch_us(r.ts) - epoch_us(c.ts)) / 1e6 AS seconds
FROM r LEFT JOIN c ON c.channel = r.channel AND c.page = r.page AND c.ts < r.ts AND c.username <> r.username
QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY c.ts DESC NULLS LAST, c.username, c.diff) = 1"""

_LOG_PATTERN = r"'^14\[\[07Special:Log/([^ ]+?)14\]\]4 ([^ ]*)10 02 5\* 03(.*?) 5\* +10(.*)$'"

MODERATION_LOG_SQL = rf"""
SELECT channel, log_type, action, username,
       CASE WHEN regexp_matches(details, '\[\[02.*?10\]\]', 's') THEN regexp_extract(details, '\[\[02(.*?)10\]\]', 1, 's')
            WHEN regexp_matches(details, '^blocked .* \(', 's') THEN regexp_extract(details, '^blocked (.*) \(', 1, 's')
       END AS target, details, ts
FROM (SELECT substring(channel, 2) AS channel, regexp_extract(m, {_LOG_PATTERN}, 1, 's') AS log_type,
             regexp_extract(m, {_LOG_PATTERN}, 2, 's') AS action, regexp_extract(m, {_LOG_PATTERN}, 3, 's') AS username,
             regexp_extract(m, {_LOG_PATTERN}, 4, 's') AS details, ts
      FROM (SELECT channel, ts, regexp_replace(message, '[\x00-\x1F\x7F]', '', 'g') AS m FROM ({REJECTED_EDITS_SQL}))
      WHERE regexp_matches(m, {_LOG_PATTERN}, 's'))"""

VANDAL_PATROL_JOB_SQL = f"""
WITH a AS (SELECT undone_username AS username, count(*) AS reverts, count(DISTINCT channel) AS channels,
                  min(ts) AS first_revert, max(ts) AS last_revert
           FROM ({VANDALISM_REPAIR_TIMES_SQL}) WHERE undone_username <> '' GROUP BY ALL)
SELECT a.*,
       (SELECT min(ts) FROM ({MODERATION_LOG_SQL}) l
        WHERE log_type = 'block' AND action = 'block' AND l.ts >= a.first_revert
          AND regexp_replace(target, '[^\\x20-\\x7F]', '', 'g') = 'User:' || a.username) AS blocked_at,
       (SELECT count(*) FROM ({PARSE_EDITS_SQL}) e WHERE e.username = a.username AND e.ts > a.last_revert) AS edits_after
FROM a"""

_QUERY = r"regexp_extract(diff, '^[^?#]*\?([^#]*)', 1)"

LOST_EDITS_SQL = rf"""
WITH q AS (SELECT *, regexp_extract({_QUERY}, '(^|&)diff=([^&]*)', 2) AS d, regexp_extract({_QUERY}, '(^|&)oldid=([^&]*)', 2) AS o,
                  regexp_matches({_QUERY}, '(^|&)diff=') AS has_d, regexp_matches({_QUERY}, '(^|&)oldid=') AS has_o
           FROM ({PARSE_EDITS_SQL})),
n AS (SELECT *, CASE WHEN regexp_full_match(d, '[0-9]+') THEN try_cast(d AS BIGINT) END AS dn,
             CASE WHEN regexp_full_match(o, '[0-9]+') THEN try_cast(o AS BIGINT) END AS onum FROM q),
e AS (SELECT channel, page, ts, CASE WHEN has_d THEN dn ELSE onum END AS revision, CASE WHEN has_d THEN onum END AS parent
      FROM n WHERE CASE WHEN has_d THEN dn IS NOT NULL AND (NOT has_o OR onum IS NOT NULL) ELSE onum IS NOT NULL END)
SELECT a.channel, a.parent AS revision, a.page,
       (SELECT min(ts) FROM e b WHERE b.channel IS NOT DISTINCT FROM a.channel AND b.revision =
          (SELECT max(c.revision) FROM e c WHERE c.channel IS NOT DISTINCT FROM a.channel AND c.revision < a.parent)) AS lost_after,
       a.ts AS noticed_at
FROM (SELECT * FROM e WHERE parent IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY channel, parent ORDER BY ts NULLS LAST, page) = 1) a
WHERE NOT EXISTS (SELECT 1 FROM e b WHERE b.channel IS NOT DISTINCT FROM a.channel AND b.revision = a.parent)
  AND a.parent > (SELECT min(revision) FROM e b WHERE b.channel IS NOT DISTINCT FROM a.channel)"""
