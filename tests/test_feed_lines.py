import pytest

from revlake.sources import feed

# Made-up raw feed lines for the test, some deliberately malformed.
LINES = [
    ("f", 1, '{"reviewerID": "U1", "asin": "B1", "overall": 4, "helpful": [1, 2], "verified": true, "unixReviewTime": 1}'),
    ("f", 2, '{"reviewerID": "U2", "overall": "4.0", "verified": "yes"}'),
    ("f", 3, "{'reviewerID': 'U3'}"),
    ("f", 4, '{"reviewerID": "U4",}'),
    ("f", 5, "   "),
    ("f", 6, "null"),
    ("f", 7, "[]"),
    ("f", 8, '{"reviewerID": "U8", "overall": 4.5, "verified": "maybe", "vote": "1,024"}'),
    ("f", 9, '{"reviewerID": "U9", "overall": 5, "title": 7, "verified": null}'),
    ("f", 10, '{"asin": "B1", "verified": "  YES "}'),
    ("f", 11, '{"asin": "B1", "verified": 2}'),
    ("f", 12, '{"asin": "B1"'),
    ("f", 13, '{"asin": "B1"} and more'),
    ("f", 14, '{"asin": "B1"}{"asin": "B2"}'),
    ("f", 15, '{"asin": "B1"}, null'),
    ("f", 16, '{"asin": "B1"}] more'),
    ("f", 17, '{"asin": "B1"}} more'),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "drop_file string, line_no bigint, line string")


def test_parse_keeps_malformed_lines(spark, lines):
    rows = {r.line_no: r for r in feed.parse_feed_lines(lines).collect()}
    assert 5 not in rows
    assert rows[1].reviewerID == "U1" and rows[1].overall == 4.0 and rows[1].helpful == [1, 2] and rows[1]._corrupt_record is None
    assert rows[2].overall is None and rows[2].verified is None and rows[2]._corrupt_record is not None
    for n in (3, 4, 6, 7, *range(12, 18)):
        assert rows[n].reviewerID is None and rows[n].asin is None and rows[n]._corrupt_record == dict((l, t) for _, l, t in LINES)[n]
    assert rows[8].overall == 4.5 and rows[8].vote == "1,024" and rows[8]._corrupt_record is not None
    assert rows[9].title is None and rows[9]._corrupt_record is not None


def test_corrupt_lines(spark, lines):
    assert sorted(r.line_no for r in feed.corrupt_lines(lines).collect()) == [3, 4, 6, 7, *range(12, 18)]


def test_field_kinds(spark, lines):
    kinds = {r.field: (r.kinds, r.lines) for r in feed.field_kinds(lines).collect()}
    assert kinds["overall"] == (["integer", "number", "string"], 4)
    assert kinds["verified"] == (["boolean", "integer", "null", "string"], 6)
    assert kinds["title"] == (["integer"], 1)


def test_boolean_flag_violations(spark, lines):
    bad = sorted((r.line_no, r.verified_text) for r in feed.boolean_flag_violations(lines).collect())
    assert bad == [(8, "maybe"), (11, "2")]


def test_numbers_are_reported_as_written(spark):
    # Made-up lines whose flag is a number; a nested flag does not count.
    texts = ['{"style": {"verified": 7}, "verified": 2.50}', '{"verified":1e2}', '{"verified" : -3}', '{"verified": 1}']
    frame = spark.createDataFrame([("f", i, text) for i, text in enumerate(texts)], "drop_file string, line_no bigint, line string")
    assert sorted(r.verified_text for r in feed.boolean_flag_violations(frame).collect()) == ["-3", "1e2", "2.50"]
