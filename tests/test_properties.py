"""Properties of classification over random small feeds with repeats, NULLs and junk."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlake.functions.sentiment import Lexicon
from revlake.operators import marts
from revlake.plans.review_flow import classified_reviews, silver_and_quarantine
from revlake.settings import RunSettings
from tests.test_conform import RAW_SCHEMA

SETTINGS = RunSettings(run_id="prop", run_ts=dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), as_of=dt.date(2025, 1, 1))
LEXICON = Lexicon(words={"good": 60, "bad": -60, "great": 80}, intensifiers={"very": 15}, negators=frozenset({"not"}))

texts = st.sampled_from([None, "", "  ", "good", "not good", "very bad", "great value, fast shipping", "broken box"])
dates = st.sampled_from([None, "07 14, 2014", "7 4, 2014", "01 01, 2999", "02 30, 2020", "not a date", "12 31, 2024", "01 02, 2025"])
ratings = st.sampled_from([None, 0.0, 0.5, 1.0, 3.7, 5.0, 6.0, -1.0])
ids = st.sampled_from([None, "U1", "U2"])
products = st.sampled_from([None, "B1", "B2"])
record = st.tuples(ids, products, texts, dates, ratings, st.sampled_from([None, [], [2, 3], [-1, 0]]), st.sampled_from([None, "T", " t "]))


def feed_rows(records):
    rows = []
    for i, (user, product, text, date, rating, helpful, title) in enumerate(records):
        rows.append(
            (user, product, text, "s", rating, helpful, date, 1405296000, i % 2 == 0, title, f"feeds/Cat{i % 2}/2024-01-0{i % 3 + 1}/r.json.gz")
        )
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=12), st.integers(min_value=0, max_value=3))
def test_every_row_lands_once_and_partitioning_does_not_matter(spark, records, extra_copies):
    rows = feed_rows(records)
    rows = rows + rows[:extra_copies]
    feed = spark.createDataFrame(rows, RAW_SCHEMA).withColumn("landed_at", F.lit(None).cast("timestamp"))
    classified = classified_reviews(feed, LEXICON, SETTINGS)
    silver, quarantine = silver_and_quarantine(classified, SETTINGS)
    silver_rows = silver.collect()
    assert len(silver_rows) + quarantine.count() == len(rows)
    ids = [r.review_id for r in silver_rows]
    assert len(ids) == len(set(ids))
    assert all(1 <= r.star_rating <= 5 and r.helpful_votes >= 0 and r.review_text for r in silver_rows)
    assert quarantine.filter(F.col("rejection_reason").isNull()).count() == 0
    summary = marts.category_sentiment_summary(silver).collect()
    assert all(r.positive_review_count + r.negative_review_count + r.neutral_review_count == r.total_reviews for r in summary)
    spread = classified_reviews(feed.repartition(3), LEXICON, SETTINGS)
    again = silver_and_quarantine(spread, SETTINGS)[0]
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, silver_rows), key=repr)
