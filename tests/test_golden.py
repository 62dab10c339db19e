"""Hand-traced cases on small rows built here. All names, pages, comments
and ids below are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedpulse import schemas
from feedpulse.functions.timecols import DEFAULT_AS_OF_MS, HOUR_MS
from feedpulse.operators import activity as A
from feedpulse.operators import counts as C
from feedpulse.operators import edits as E
from feedpulse.operators import roster as R
from feedpulse.operators import series as S
from feedpulse.sources.feed import read_channels

C3, C2 = "\x03", "\x02"
T = DEFAULT_AS_OF_MS


def ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


def line(page="Alpha", flags="", diff="https://example.org/?diff=1", user="Ann", size="(+12)",
         comment="fix typo"):
    c = C3
    return (f"{c}14[[{c}07{page}{c}14]]{c}4 {flags}{c}10 {c}02{diff}{c} {c}5*{c} {c}03{user}{c} "
            f"{c}5*{c} {size} {c}10{comment}{c}")


def raw(spark, messages, channel="#en.wikipedia"):
    rows = [(channel, m, ts(T - 1000)) for m in messages]
    return spark.createDataFrame(rows, schemas.RAW_MESSAGES)


def fields(spark, message, ascii_only=True):
    r = E.parse_edits(raw(spark, [message]), ascii_only).collect()
    return None if not r else (r[0]["page"], r[0]["diff"], r[0]["username"], r[0]["comment"])


BASE = ("Alpha", "https://example.org/?diff=1", "Ann", "fix typo")


@pytest.mark.parametrize("message,expected", [
    (line(), BASE),
    (line(flags="M"), BASE),
    (line(flags="MB"), BASE),
    (line(flags="!NB"), BASE),
    (line(size=f"({C2}-600{C2})"), BASE),
    (line(comment=""), BASE[:3] + ("",)),
    (line(page="Café", user="Zoë"), ("Caf", BASE[1], "Zo", BASE[3])),
    (line(page="東京"), ("", *BASE[1:])),
    (line(page="User:Ann (old)"), ("User:Ann (old)", *BASE[1:])),
    (line(comment="a 5* hotel (new) text"), BASE[:3] + ("a 5* hotel (new) text",)),
    (line(comment="see [[Beta]] (x)"), BASE[:3] + ("see [[Beta]] (x)",)),
    (line(flags="delete", diff="", size=""), None),
    ("garbage", None),
    ("", None),
    ("   ", None),
    (line()[:60], None),
    (line(comment="a long comment that was cut")[:-8], BASE[:3] + ("a long comment that ",)),
])
def test_edit_line_parsing(spark, message, expected):
    assert fields(spark, message) == expected


def test_non_ascii_text_kept_when_asked(spark):
    assert fields(spark, line(page="Café", user="Zoë"), ascii_only=False) == (
        "Café", BASE[1], "Zoë", BASE[3])
    assert fields(spark, line(page="東京"), ascii_only=False)[0] == "東京"


def test_line_separators_stay_inside_fields(spark):
    # made up for the test: a comment holding U+2028 and U+0085 line separators
    comment = "first\u2028second\u0085third"
    assert fields(spark, line(comment=comment), ascii_only=False)[3] == comment
    assert fields(spark, line(comment=comment))[3] == "firstsecondthird"


def test_every_line_is_parsed_or_rejected_once(spark):
    msgs = [line(), line(), "garbage", line(flags="delete", diff="", size=""), ""]
    df = raw(spark, msgs)
    assert E.parse_edits(df).count() == 2
    rej = E.rejected_edits(df).collect()
    assert sorted(r["message"] for r in rej) == sorted(["garbage", "", line(flags="delete", diff="", size="")])
    assert all(r["channel"] == "#en.wikipedia" for r in rej)


@pytest.mark.parametrize("channel,comment,kept", [
    ("en.wikipedia", "Reverting possible vandalism by X", True),
    ("en.wikinews", "  UNDID revision 1 (Vandalism)", True),
    ("wikidata.wikipedia", "Undid revision 3 antivandalism", True),
    ("en.wikipedia", "Undid revision 2 typo", False),
    ("en.wikipedia", "Bot: reverting possible vandalism", False),
    ("en.wikipedia", "rv vandalism", False),
    ("de.wikipedia", "Reverting possible vandalism", False),
    ("eng.wikipedia", "Reverting possible vandalism", False),
    ("En.wikipedia", "Reverting possible vandalism", False),
])
def test_vandalism_reverts(spark, channel, comment, kept):
    df = spark.createDataFrame([(channel, "P", "d", "u", comment, ts(T))], schemas.EDITS)
    assert E.vandalism_reverts(df).count() == (1 if kept else 0)


def test_subscription_ignores_ascii_case_and_list_copies(spark):
    feed = spark.createDataFrame([
        ("#En.wikipedia", "m", ts(T)), ("#en.wikipedia", "m", ts(T)), ("#de.wikipedia", "m", ts(T)),
        ("#en.wikipedia ", "m", ts(T))], schemas.RAW_MESSAGES)
    lst = spark.createDataFrame([("#en.wikipedia",), ("#en.wikipedia",), ("#xx.wiki",)], schemas.CHANNELS)
    got = sorted(r["channel"] for r in E.subscribed_edits(feed, lst).collect())
    assert got == ["#En.wikipedia", "#en.wikipedia"]


def test_channel_list_cleaning(spark, scratch):
    # made up for the test: a channel file with the usual mistakes
    lines = ["#en.wikipedia", " #en.wikipedia\r", "", "   ", "de.wiktionary", "#FR.wiktionary", "#ja.wikipedia "]
    path = f"{scratch}/channels.parquet"
    spark.createDataFrame([(x,) for x in lines], schemas.CHANNELS).write.parquet(path)
    got = sorted(r["channel"] for r in read_channels(spark, path).collect())
    assert got == ["#FR.wiktionary", "#en.wikipedia", "#ja.wikipedia"]
    assert sorted(r["channel"] for r in read_channels(spark, None).collect()) == sorted(schemas.DEFAULT_CHANNELS)


def test_channel_list_as_text_file(spark, scratch):
    # made up for the test: a hand-edited channel file with Windows line ends
    path = f"{scratch}/channels.txt"
    with open(path, "w", newline="") as f:
        f.write("#en.wikipedia\r\n#de.wikipedia \r\n\r\nfr.wikipedia\r\n#en.wikipedia\r\n")
    got = sorted(r["channel"] for r in read_channels(spark, path, fmt="text").collect())
    assert got == ["#de.wikipedia", "#en.wikipedia"]


def _series_edits(spark, counts):
    """Edits of one page with ``counts[i]`` edits in hourly bucket i."""
    rows = []
    for i, c in enumerate(counts):
        rows += [("en.wikipedia", "P", "d", "u", "c", ts(T - i * HOUR_MS - 1 - j)) for j in range(c)]
    return spark.createDataFrame(rows, schemas.EDITS)


@pytest.mark.parametrize("counts,expected", [
    ([1] * 10 + [0] * 14, None),
    ([1] * 11 + [0] * 13, (0.696667, 0.552328, 1)),
    ([1] * 24, (1.0, 0.0, 1)),
    ([50] + [1] * 10 + [0] * 13, (4.616667, 10.139705, 50)),
    ([0] + [1] * 11 + [0] * 12, (0.66, 0.537525, 0)),
])
def test_anomaly_statistics(spark, counts, expected):
    rows = (S.page_anomalies(_series_edits(spark, counts), T)
            .withColumn("ts", F.unix_millis("ts")).collect())
    if expected is None:
        assert rows == []
        return
    (r,) = rows
    assert (round(r["mean"], 6), round(r["standard_deviation"], 6), r["count"]) == expected
    assert r["ts"] == T


def test_dense_vector_and_bucket_rows_agree(spark):
    counts = [3, 2, 1] + [0] * 21
    edits = _series_edits(spark, counts)
    (v,) = S.hourly_vectors(edits, as_of_ms=T).collect()
    assert v["counts"] == counts
    buckets = sorted((r["bucket"], r["count"]) for r in S.bucket_counts(edits, as_of_ms=T).collect())
    assert buckets == list(enumerate(counts))
    (m,) = S.series_mean(edits, as_of_ms=T).collect()
    assert m["mean"] == pytest.approx(6 / 24)


@pytest.mark.parametrize("offset_ms,in_count,bucket", [
    (0, False, 0),
    (-1, True, 0),
    (-HOUR_MS, True, 1),
    (-HOUR_MS - 1, False, 1),
    (-24 * HOUR_MS + 1, False, 23),
    (-24 * HOUR_MS, False, None),
])
def test_window_edges(spark, offset_ms, in_count, bucket):
    df = spark.createDataFrame([("en.wikipedia", "P", "d", "u", "c", ts(T + offset_ms))], schemas.EDITS)
    assert C.channel_counts(df, T).count() == (1 if in_count else 0)
    got = [r["bucket"] for r in S.bucket_counts(df, as_of_ms=T).where(F.col("count") > 0).collect()]
    assert got == ([] if bucket is None else [bucket])


def _body(*elements):
    return json.dumps(list(elements))


def _ev(i, t="PushEvent"):
    return {"id": str(i), "type": t}


def test_high_water_mark(spark):
    t0 = T - 10 * HOUR_MS
    polls = [
        ("a", 1, 200, _body(_ev(10), _ev(9))),
        ("a", 2, 200, _body(_ev(13), _ev(11), _ev(10))),
        ("a", 3, 500, None),
        ("a", 4, 200, _body({"id": "99", "type": "UnknownEvent"}, {"id": "x", "type": "PushEvent"},
                             _ev(14), _ev(14), _ev(12))),
        ("a", 5, 200, json.dumps({"message": "not a list"})),
        ("a", 6, 200, _body(_ev(15))),
        ("b", 1, 403, json.dumps({"message": "rate limited"})),
        ("b", 2, 200, _body(_ev(5), _ev(4))),
        ("b", 2, 200, _body(_ev(5), _ev(4))),
    ]
    rows = [(u, s, ts(t0 + s * 60_000), st, b) for u, s, st, b in polls]
    df = spark.createDataFrame(rows, schemas.POLLS)
    got = sorted((r["username"], r["poll_seq"], r["id"]) for r in A.new_activity(df).collect())
    assert got == [("a", 2, 11), ("a", 2, 13), ("a", 4, 14), ("a", 4, 14), ("a", 6, 15),
                   ("b", 2, 4), ("b", 2, 5)]
    unprimed = sorted((r["username"], r["id"]) for r in A.new_activity(df, primed=False).collect())
    assert ("a", 9) in unprimed and ("a", 10) in unprimed
    assert set(got).issubset({(r["username"], r["poll_seq"], r["id"])
                              for r in A.new_activity(df, primed=False).collect()})


def test_element_classification(spark):
    body = _body(_ev(1), "just text", 7, {"type": "PushEvent"}, {"id": 12, "type": "PushEvent"},
                 {"id": " 3", "type": "PushEvent"}, {"id": "4", "type": "pushevent"}, {"id": "5"},
                 {"id": "99999999999999999999", "type": "PushEvent"}, {"id": "+6", "type": "WatchEvent"})
    df = spark.createDataFrame([("u", 1, ts(T), 200, body)], schemas.POLLS)
    assert sorted(r["id"] for r in A.parse_activity(df).collect()) == [1, 6]
    got = {r["reason"]: r["n"] for r in A.rejected_activity_elements(df).collect()}
    assert got == {"not_object": 2, "bad_id": 4, "bad_type": 2}


def test_poll_validation_reasons(spark):
    rows = [("u", 1, 200, "[]"), ("u", 2, None, None), ("u", 3, 404, "[]"), ("u", 4, 200, "[{\"id\": \"1\""),
            ("u", 5, 200, "<html>"), ("u", 6, 200, ""), ("u", 7, 200, None), ("u", 8, 200, "{}")]
    df = spark.createDataFrame([(u, s, ts(T), st, b) for u, s, st, b in rows], schemas.POLLS)
    assert [r["poll_seq"] for r in A.valid_polls(df).collect()] == [1]
    got = {r["poll_seq"]: r["reason"] for r in A.rejected_polls(df).collect()}
    assert got == {2: "no_response", 3: "status", 4: "not_array", 5: "not_array", 6: "not_array",
                   7: "not_array", 8: "not_array"}


def _pages(spark, specs):
    rows = []
    for fetch_id, pages in enumerate(specs):
        for no, (status, logins, nxt) in enumerate(pages, start=1):
            body = json.dumps([{"login": x} for x in logins]) if status == 200 else '{"message": "no"}'
            link = '<https://example.org/?page=9>; rel="next", <https://example.org/?page=9>; rel="last"' \
                if nxt else None
            rows.append(("org", fetch_id, no, ts(T - (10 - fetch_id) * HOUR_MS + no), status, link, body))
    return spark.createDataFrame(rows, schemas.ROSTER_PAGES)


@pytest.mark.parametrize("pages,expected", [
    ([(200, ["a", "b"], True), (200, ["c", "d"], False)], ["a", "b", "c", "d"]),
    ([(200, ["a", "b"], True), (500, [], False), (200, ["e", "f"], False)], ["a", "b"]),
    ([(200, ["a", "b"], False), (200, ["c", "d"], False)], ["a", "b"]),
    ([(401, [], False)], []),
])
def test_roster_pages(spark, pages, expected):
    got = sorted(r["login"] for r in R.member_roster(_pages(spark, [pages])).collect())
    assert got == expected


def test_next_link_needs_the_comma(spark):
    df = _pages(spark, [[(200, ["a"], True), (200, ["b"], False)]])
    df = df.withColumn("link", F.when(F.col("page_no") == 1,
                                      F.lit('<https://example.org/?page=2>; rel="last", <x>; rel="next"')))
    assert sorted(r["login"] for r in R.member_roster(df).collect()) == ["a"]


def test_latest_fetch_replaces_even_when_empty(spark):
    df = _pages(spark, [[(200, ["a"], False)], [(401, [], False)]])
    assert R.roster_as_of(df, T).count() == 0
    assert sorted(r["login"] for r in R.roster_as_of(df, T - 9 * HOUR_MS).collect()) == ["a"]


def test_report_line(spark):
    board = spark.createDataFrame([(1, "a b", 7), (2, "c", 12345)], "rank int, username string, count long")
    lines = {r["rank"]: r["line"] for r in A.leaderboard_lines(board).collect()}
    assert lines[1] == "#01 - a.b" + "." * 60 + "...7 actions / day"
    assert lines[2].endswith("12345 actions / day")
    assert len(lines[1]) == len("#01 - ") + 63 + 4 + len(" actions / day")


def test_generic_series_statistics(spark):
    series = spark.createDataFrame([("k", 0, 3), ("k", 1, 2), ("k", 2, 1)],
                                   "key string, bucket int, value long")
    (wa,) = S.series_weighted_average(series, ["key"], 3).collect()
    assert wa["weighted_average"] == pytest.approx(2.333333, abs=1e-6)
    centres = spark.createDataFrame([("k", wa["weighted_average"]), ("empty", 1.5)], "key string, centre double")
    devs = {r["key"]: r["deviation"] for r in S.series_deviation_about(series, centres, ["key"], 3).collect()}
    assert devs["k"] == pytest.approx(0.881917, abs=1e-6)
    assert devs["empty"] == 0.0
    (m,) = S.series_plain_mean(series, ["key"], 3).collect()
    assert m["mean"] == pytest.approx(2.0)


def test_rejected_line_reasons(spark):
    msgs = ["   ", "", line(flags="delete", diff="", size=""), line()[:70], "garbage", line()]
    got = {r["reason"]: r["lines"] for r in E.rejected_edit_reasons(raw(spark, msgs)).collect()}
    assert got == {"blank": 2, "log_action": 1, "truncated": 1, "junk": 1}


def test_roster_changes_between_fetches(spark):
    df = _pages(spark, [[(200, ["a", "b"], False)], [(200, ["b", "c"], False)], [(401, [], False)]])
    got = sorted((r["fetch_id"], r["login"], r["change"]) for r in R.roster_changes(df).collect())
    assert got == [(0, "a", "joined"), (0, "b", "joined"), (1, "a", "left"), (1, "c", "joined"),
                   (2, "b", "left"), (2, "c", "left")]


def test_poll_health_outcomes(spark):
    rows = [("u", 1, 200, "[]"), ("u", 2, None, None), ("u", 3, 403, "{}"), ("u", 4, 502, ""),
            ("u", 5, 404, "{}"), ("u", 6, 200, "<html>"), ("u", 6, 200, "<html>"), ("u", 7, 301, "")]
    df = spark.createDataFrame([(u, s, ts(T), st, b) for u, s, st, b in rows], schemas.POLLS)
    got = {r["outcome"]: r["polls"] for r in A.poll_health(df).collect()}
    assert got == {"ok": 1, "no_response": 1, "rate_limited": 1, "server_error": 1, "gone": 1,
                   "unreadable": 1, "other_status": 1}


def test_instants_in_any_form(spark):
    from feedpulse.plans import edit_jobs
    from tests.conftest import tables
    d = tables("sf0.01")
    by_ms = edit_jobs.channel_counts(spark, d, 1772625600000).collect()
    by_text = edit_jobs.channel_counts(spark, d, "2026-03-04T12:00:00Z").collect()
    by_dt = edit_jobs.channel_counts(spark, d, dt.datetime(2026, 3, 4, 12)).collect()
    assert sorted(by_ms) == sorted(by_text) == sorted(by_dt) and by_ms


def test_bot_names(spark):
    # made up for the test: account names with and without a bot marker
    names = ["InterlinkBot", "Mirra-bot", "bot2", "Abbott", "Robotnik", "Vexabot", "Ann"]
    df = spark.createDataFrame([("en.wikipedia", "P", "d", n, "c", ts(T - 1000)) for n in names], schemas.EDITS)
    (r,) = C.bot_edit_share(df, T).collect()
    assert (r["edits"], r["bot_edits"]) == (7, 4)
    assert r["bot_share"] == pytest.approx(4 / 7)


@pytest.mark.parametrize("body, valid", [("[1]", True), ("[] trailing", False), ("[1] [2]", False), ("1, 2", False),
                                         ("] [", False), ('[{"a": 1, "a": 2}]', True), ("", False), (None, False)])
def test_a_body_is_one_complete_json_value(spark, body, valid):
    from feedpulse.functions.jsoncols import parsed_json
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    row = spark.createDataFrame([(body,)], "body string").select(parsed_json("body").isNotNull().alias("ok")).first()
    assert row.ok == valid


def test_an_id_holds_nothing_but_digits(spark):
    from feedpulse.functions.jsoncols import whole_number
    rows = spark.createDataFrame([("12\n",), ("12",), ("-3",)], "t string").select(whole_number("t").alias("n")).collect()
    assert [r.n for r in rows] == [None, 12, -3]


def test_bursts_exceed_the_mean_by_deviations(spark):
    from feedpulse.operators.series import bursts
    rows = [("c", "up", 1.4, 1.017349, None, 6), ("c", "flat", 1.0, 0.0, None, 1), ("c", "near", 1.0, 0.5, None, 2)]
    found = bursts(spark.createDataFrame(rows, "channel string, page string, mean double, standard_deviation double, "
                                               "ts timestamp, count long")).collect()
    assert [(r.page, round(r.deviations, 3)) for r in found] == [("up", 4.522)]
