"""Fixed schemas of the landed tables and of the typed records built from them.

Landed data is always read with these schemas, never inferred, so a stream
and a batch scan of the same folder see identical columns.
"""

from pyspark.sql import types as T

RAW_MESSAGES = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

CHANNELS = T.StructType([T.StructField("channel", T.StringType())])

ROSTER_PAGES = T.StructType([
    T.StructField("org", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("link", T.StringType()),
    T.StructField("body", T.StringType()),
])

POLLS = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("poll_seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

EDITS = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("diff", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

ACTIVITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("poll_seq", T.LongType()),
])

ACTIVITY_COLUMNS = [f.name for f in ACTIVITY.fields]

# The channels subscribed when no channel list is given.
DEFAULT_CHANNELS = (
    "#en.wikisource",
    "#en.wikibooks",
    "#en.wikinews",
    "#en.wikiquote",
    "#en.wikipedia",
    "#wikidata.wikipedia",
)

# The 25 activity event types accepted by the activity parser (case-sensitive).
EVENT_TYPES = (
    "CommitCommentEvent", "CreateEvent", "DeleteEvent", "DeploymentEvent",
    "DeploymentStatusEvent", "DownloadEvent", "FollowEvent", "ForkEvent",
    "ForkApplyEvent", "GistEvent", "GollumEvent", "IssueCommentEvent",
    "IssuesEvent", "MemberEvent", "MembershipEvent", "PageBuildEvent",
    "PublicEvent", "PullRequestEvent", "PullRequestReviewCommentEvent",
    "PushEvent", "ReleaseEvent", "RepositoryEvent", "StatusEvent",
    "TeamAddEvent", "WatchEvent",
)
