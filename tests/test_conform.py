import datetime as dt

import pytest
from pyspark.sql import types as T

from revlake.operators.conform import (
    CANONICAL_COLUMNS,
    FeedFields,
    MissingColumnsError,
    clean_canonical,
    conform,
    map_to_canonical,
    require_columns,
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("helpful", T.ArrayType(T.LongType())),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("title", T.StringType()),
        T.StructField("drop_file", T.StringType()),
    ]
)


def raw_row(**kw):
    base = dict(
        reviewerID="U1",
        asin="MUG-31",
        reviewText="Keeps tea warm for an hour.",
        summary="Good",
        overall=5.0,
        helpful=[7, 9],
        reviewTime="05 23, 2017",
        unixReviewTime=1495497600,
        verified=True,
        title="Item 1",
        drop_file="feeds/Electronics/2024-01-01/reviews-0.json.gz",
    )
    base.update(kw)
    return tuple(base[f.name] for f in RAW_SCHEMA.fields)


def conform_rows(spark, *rows):
    return conform(spark.createDataFrame(list(rows), RAW_SCHEMA)).collect()


def test_canonical_columns_and_key(spark):
    df = conform(spark.createDataFrame([raw_row(reviewText="Works well")], RAW_SCHEMA))
    assert tuple(df.columns) == CANONICAL_COLUMNS
    row = df.collect()[0]
    import hashlib

    expected = hashlib.sha256("U1||MUG-31||1495497600||Works well".encode()).hexdigest()
    assert row.review_id == expected
    assert row.product_id == "MUG-31" and row.user_id == "U1"


def test_key_skips_null_parts(spark):
    import hashlib

    row = conform_rows(spark, raw_row(reviewerID=None, reviewText=None))[0]
    assert row.review_id == hashlib.sha256("MUG-31||1495497600".encode()).hexdigest()


def test_text_and_label_cleaning(spark):
    row = conform_rows(
        spark,
        raw_row(reviewText=" a \t\n b\x0b\x0c c\r ", summary="\tpadded  ", title="  T  ", reviewTime="09 3, 2014"),
    )[0]
    assert row.review_text == "a b c"
    assert row.review_title == "\tpadded"
    assert row.product_title == "T"
    assert row.review_date == dt.date(2014, 9, 3)
    assert row.category == "electronics"


def test_unicode_spaces_stay_and_lengths_count_code_points(spark):
    row = conform_rows(spark, raw_row(reviewText="a b c 😀"))[0]
    assert row.review_text == "a b c 😀"
    assert row.review_length == 7


@pytest.mark.parametrize(
    "text,expected",
    [("02 30, 2020", None), ("not a date", None), ("N/A", None), ("2014-07-04", None), ("", None), ("01 01, 2999", dt.date(2999, 1, 1))],
)
def test_bad_dates_are_null(spark, text, expected):
    assert conform_rows(spark, raw_row(reviewTime=text))[0].review_date == expected


@pytest.mark.parametrize("overall,stars", [(5.9, 5), (0.5, 0), (-1.0, -1), (None, None), (1e12, None), (float("nan"), None)])
def test_rating_truncates(spark, overall, stars):
    assert conform_rows(spark, raw_row(overall=overall))[0].star_rating == stars


@pytest.mark.parametrize("helpful,votes", [(None, 0), ([], 0), ([-1, 0], -1), ([2**40, 1], 0), ([7, 9], 7)])
def test_helpful_votes(spark, helpful, votes):
    assert conform_rows(spark, raw_row(helpful=helpful))[0].helpful_votes == votes


def test_defaults_and_derived(spark):
    row = conform_rows(spark, raw_row(summary=None, title=None, verified=None, reviewText=None, reviewTime="01 01, 2021"))[0]
    assert row.review_title == "" and row.product_title == "unknown" and row.verified_purchase is False
    assert row.review_text == "" and row.review_length == 0 and row.helpful_vote_ratio == 0.0
    assert (row.review_year, row.review_month, row.review_week) == (2021, 1, 53)


def test_absent_optional_fields_act_as_null(spark):
    df = spark.createDataFrame(
        [("U1", "B1", "Nice", 4.0, "10 02, 2016")], "reviewerID string, asin string, reviewText string, overall double, reviewTime string"
    )
    row = conform(df, FeedFields(category="Electronics ")).collect()[0]
    assert row.product_title == "unknown" and row.helpful_votes == 0 and row.review_title == ""
    assert row.verified_purchase is False and row.category == "electronics"


def test_missing_required_fields_fail_before_reading(spark):
    df = spark.createDataFrame([(1,)], "a bigint")
    with pytest.raises(MissingColumnsError) as err:
        map_to_canonical(df)
    assert "reviewerID" in str(err.value) and "asin" in str(err.value)
    with pytest.raises(ValueError):
        require_columns(df, ["a", "b"])


def test_clean_accepts_iso_string_dates(spark):
    df = spark.createDataFrame(
        [("r1", "p1", "u1", "  Good  ", " Title ", 4, 2, "2024-01-05", "Electronics", " Item ", True)],
        "review_id string, product_id string, user_id string, review_text string, review_title string, star_rating bigint,"
        " helpful_votes bigint, review_date string, category string, product_title string, verified boolean",
    )
    row = clean_canonical(df).collect()[0]
    assert row.review_date == dt.date(2024, 1, 5)
    assert (row.review_text, row.review_title, row.category, row.product_title) == ("Good", "Title", "electronics", "Item")
    assert row.verified_purchase is True


def test_cleaning_is_idempotent(spark):
    first = conform(spark.createDataFrame([raw_row(reviewText="  x \t y  ", summary=" s ")], RAW_SCHEMA))
    again = clean_canonical(first.drop("review_length", "title_length", "review_year", "review_month", "review_week", "helpful_vote_ratio"))
    assert first.collect() == again.select(*CANONICAL_COLUMNS).collect()


@pytest.mark.parametrize(
    "helpful,vote,votes",
    [
        (None, "1,024", 1024),
        (None, " 12 ", 12),
        (None, "1,02", 0),
        (None, "12.5", 0),
        (None, "99999999999", 0),
        (None, None, 0),
        ([], "7", 7),
        ([3, 4], "100", 3),
        ([-1, 0], "5", -1),
    ],
)
def test_votes_fall_back_to_vote_text(spark, helpful, vote, votes):
    schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("vote", T.StringType())])
    df = spark.createDataFrame([raw_row(helpful=helpful) + (vote,)], schema)
    assert conform(df, FeedFields(vote="vote")).collect()[0].helpful_votes == votes
