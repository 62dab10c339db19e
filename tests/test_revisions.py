"""Lost edits on hand-traced rows. All links are made up."""

import datetime as dt

from feedpulse.operators.revisions import lost_edits


def at(minute):
    return dt.datetime(2026, 3, 2, 12, minute)


def test_lost_edits_by_hand(spark):
    url = "https://x.example.org/w?"
    rows = [("a", "P", url + "oldid=10&rcid=5", at(0)),             # a new page, the lowest revision
            ("a", "P", url + "diff=20&oldid=10", at(2)), ("a", "P", url + "diff=20&oldid=10", at(1)),
            ("a", "R", url + "diff=40&oldid=30", at(5)), ("a", "Q", url + "diff=41&oldid=30", at(5)),  # 30 is lost
            ("a", "R", url + "diff=50&oldid=3", at(6)),             # older than the feed
            ("a", "R", url + "olddiff=9&diff=60&diff=7&oldid=55#oldid=1", at(4)),  # 55 is lost, and 60 came early
            ("a", "R", url + "diff=70x&oldid=65", at(7)), ("a", "R", url + "diff=71&oldid=", at(7)),
            ("a", "R", url + "diff=99999999999999999999&oldid=66", at(7)), ("a", "R", "no link", at(7)),
            (None, "N", url + "diff=5&oldid=1", at(1)), (None, "N", url + "diff=8&oldid=6", at(3))]
    edits = spark.createDataFrame(rows, "channel string, page string, diff string, ts timestamp")
    found = {(r.channel, r.revision, r.page, r.lost_after, r.noticed_at) for r in lost_edits(edits).collect()}
    assert found == {("a", 30, "Q", at(1), at(5)), ("a", 55, "R", at(6), at(4)), (None, 6, "N", at(1), at(3))}
    assert lost_edits(edits.limit(0)).count() == 0


def test_feed_is_read_once(spark):
    """The links of a long feed cost the most, so no branch of the plan may read them again."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = [("a", "P", f"https://x.example.org/w?diff={n}&oldid={n - 1}", at(n)) for n in range(10, 50, 2)]
    edits = spark.createDataFrame(rows, "channel string, page string, diff string, ts timestamp")
    found = lost_edits(edits.mapInArrow(counted, edits.schema)).collect()
    assert sorted(r.revision for r in found) == list(range(11, 49, 2))
    assert read.value == len(rows)
