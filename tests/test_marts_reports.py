import datetime as dt

from pyspark.sql import functions as F

from revlake import jobs
from revlake.operators import analytics, marts
from tests.conftest import data_dir

SILVER = (
    "review_id string, product_id string, user_id string, product_title string, category string, review_date date,"
    " star_rating int, helpful_votes int, sentiment_score double, sentiment_label string, keyword_theme string,"
    " review_length int, title_length int, helpful_vote_ratio double, verified_purchase boolean, review_year int,"
    " review_month int, review_week int, pipeline_run_id string"
)


def silver(spark, rows):
    return spark.createDataFrame(rows, SILVER)


def srow(rid, product="p1", stars=5, score=0.8, label="positive", votes=2, date=dt.date(2024, 1, 1), cat="c1", title="T"):
    return (rid, product, "u1", title, cat, date, stars, votes, score, label, "price", 10, 3, 0.2, True, date.year, date.month, 1, "run")


def test_daily_metrics_rounding(spark):
    df = silver(spark, [srow("a", stars=4, score=0.25, votes=6), srow("b", stars=1, score=-0.55, votes=0), srow("c", stars=2, score=0.1, votes=9)])
    r = marts.daily_review_metrics(df).collect()[0]
    assert (r.total_reviews, r.avg_rating, r.avg_sentiment_score, r.total_helpful_votes) == (3, 2.3333, -0.0667, 15)


def test_exact_half_rounds_away_from_zero(spark):
    # 163 / 800 = 0.20375 exactly: rounds up to 0.2038.
    rows = [srow(f"r{i}", stars=1 if i < 163 else 0) for i in range(800)]
    r = marts.product_review_summary(silver(spark, rows)).collect()[0]
    assert r.avg_rating == 0.2038


def test_exact_half_of_inexact_scores_rounds_away_from_zero(spark):
    # Twenty scores that add up to 1.403: the mean is 0.07015 exactly, though each third loses a little.
    scores = [1 / 3, 1 / 3, 1 / 3, 0.403] + [0.0] * 16
    rows = [srow(f"r{i}", score=score) for i, score in enumerate(scores)]
    assert marts.product_review_summary(silver(spark, rows)).collect()[0].avg_sentiment_score == 0.0702


def test_label_counts_sum_to_total(spark):
    rows = [srow("a"), srow("b", label="negative", score=-0.5), srow("c", label="neutral", score=0.0)]
    r = marts.category_sentiment_summary(silver(spark, rows)).collect()[0]
    assert r.positive_review_count + r.negative_review_count + r.neutral_review_count == r.total_reviews == 3


def test_two_titles_give_two_dimension_rows(spark):
    rows = [srow("a", title="Item"), srow("b", title="ITEM")]
    assert marts.dim_products(silver(spark, rows)).count() == 2
    variants = analytics.product_title_variants(silver(spark, rows)).collect()[0]
    assert variants.titles == ["ITEM", "Item"] and variants.n_titles == 2


def test_report_orders(spark):
    folder = data_dir("sf0.001")
    cat = jobs.report_category_sentiment(spark, folder).collect()
    keys = [(-r.avg_sentiment_score, r.category) for r in cat]
    assert keys == sorted(keys)
    prod = jobs.report_product_summary(spark, folder).collect()
    keys = [(-r.total_reviews, r.product_id, r.product_title, r.category) for r in prod]
    assert keys == sorted(keys)
    daily = jobs.report_daily_metrics(spark, folder).collect()
    keys = [(r.review_date, r.category) for r in daily]
    assert keys == sorted(keys)
    neg = jobs.report_negative_themes(spark, folder).collect()
    keys = [(-r.negative_review_count, r.category, r.keyword_theme) for r in neg]
    assert keys == sorted(keys)
    top = jobs.kpi_most_reviewed(spark, folder).collect()
    assert len(top) == 20 and [r.total_reviews for r in top] == sorted((r.total_reviews for r in top), reverse=True)
    assert jobs.earliest_daily_rows(spark, folder).collect() == daily[:20]


def test_top_k_uses_take_ordered(spark):
    df = jobs.kpi_top_rated(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_most_helpful_keeps_three_per_product(spark):
    rows = [srow(f"r{i}", votes=i) for i in range(6)] + [srow("x", product="p2")]
    out = analytics.most_helpful_reviews(silver(spark, rows)).collect()
    p1 = [(r.rank, r.review_id) for r in out if r.product_id == "p1"]
    assert p1 == [(1, "r5"), (2, "r4"), (3, "r3")]
    assert [(r.rank, r.review_id) for r in out if r.product_id == "p2"] == [(1, "x")]


def test_shares(spark):
    rows = [srow("a", stars=5), srow("b", stars=5, label="negative"), srow("c", stars=4)]
    cross = {(r.star_rating, r.sentiment_label): r.share for r in analytics.rating_sentiment_crosstab(silver(spark, rows)).collect()}
    assert cross == {(5, "positive"): 0.5, (5, "negative"): 0.5, (4, "positive"): 1.0}
    dist = {r.star_rating: r.share for r in analytics.category_star_distribution(silver(spark, rows)).collect()}
    assert dist == {5: 0.6667, 4: 0.3333}


def test_approximations_hold_their_bounds(spark):
    folder = data_dir("sf0.01")
    silver_df = jobs.silver_reviews(spark, folder)
    exact = {r.product_id: r.n for r in silver_df.groupBy("product_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    for r in jobs.approx_distinct_reviewers(spark, folder).collect():
        n = exact[r.product_id]
        assert abs(r.reviewers_estimate - n) <= max(0.05 * n, 2)
    lengths = {}
    for r in silver_df.select("category", "review_length").collect():
        lengths.setdefault(r.category, []).append(r.review_length)
    import math

    for r in jobs.approx_review_length_quantiles(spark, folder).collect():
        values = sorted(lengths[r.category])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n
