"""Analytical views over silver and the classified feed.

All are aggregations with partial (map-side) combining, so a hot product,
category or reviewer sends at most one partial row per task across the
shuffle.  Per-group top-k uses a window with a row-number limit, which Spark
plans with a partial ``WindowGroupLimit`` before the shuffle.  Shares and means
of integers are exact and rounded half away from zero to four decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions.conform import utc_date
from revlake.functions.measures import count_where, double_mean, exact_mean, share
from revlake.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from revlake.operators.rules import DUPLICATE


def _total():
    return F.count(F.lit(1)).alias("total_reviews")


def weekly_review_metrics(silver: DataFrame) -> DataFrame:
    return silver.groupBy("review_year", "review_week", "category").agg(
        _total(),
        exact_mean("star_rating").alias("avg_rating"),
        double_mean("sentiment_score").alias("avg_sentiment_score"),
    )


def monthly_category_ratings(silver: DataFrame) -> DataFrame:
    label = F.col("sentiment_label")
    agg = silver.groupBy("review_year", "review_month", "category").agg(
        _total(),
        exact_mean("star_rating").alias("avg_rating"),
        count_where(label == POSITIVE).alias("_pos"),
        count_where(label == NEGATIVE).alias("_neg"),
    )
    return agg.select(
        "review_year",
        "review_month",
        "category",
        "total_reviews",
        "avg_rating",
        share(F.col("_pos"), F.col("total_reviews")).alias("positive_share"),
        share(F.col("_neg"), F.col("total_reviews")).alias("negative_share"),
    )


def most_helpful_reviews(silver: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` reviews of each product by helpful votes, then vote ratio, then review id."""
    w = Window.partitionBy("product_id").orderBy(
        F.col("helpful_votes").desc_nulls_last(),
        F.col("helpful_vote_ratio").desc_nulls_last(),
        F.col("review_id").asc_nulls_last(),
    )
    return (
        silver.select("product_id", "review_id", "helpful_votes", "helpful_vote_ratio")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("product_id", "rank", "review_id", "helpful_votes")
    )


def verified_purchase_ratings(silver: DataFrame) -> DataFrame:
    return silver.groupBy("category", "verified_purchase").agg(
        _total(),
        exact_mean("star_rating").alias("avg_rating"),
        double_mean("sentiment_score").alias("avg_sentiment_score"),
    )


def product_theme_sentiment(silver: DataFrame) -> DataFrame:
    label = F.col("sentiment_label")
    return silver.groupBy("product_id", "keyword_theme").agg(
        _total(),
        count_where(label == POSITIVE).alias("positive_reviews"),
        count_where(label == NEUTRAL).alias("neutral_reviews"),
        count_where(label == NEGATIVE).alias("negative_reviews"),
    )


def reviewer_activity(silver: DataFrame) -> DataFrame:
    return silver.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("product_id").alias("products"),
        exact_mean("star_rating").alias("avg_rating"),
        F.min("review_date").alias("first_review_date"),
        F.max("review_date").alias("last_review_date"),
    )


def _with_share_of(counts: DataFrame, group: str, count_col: str) -> DataFrame:
    total = F.sum(count_col).over(Window.partitionBy(group))
    return counts.withColumn("share", share(F.col(count_col), total))


def rating_sentiment_crosstab(silver: DataFrame) -> DataFrame:
    """Reviews per (rating, label) and their share of the rating's rows.

    The window runs over the aggregated cells (at most a few per rating), never
    over review rows.
    """
    counts = silver.groupBy("star_rating", "sentiment_label").agg(F.count(F.lit(1)).alias("reviews"))
    return _with_share_of(counts, "star_rating", "reviews")


def category_star_distribution(silver: DataFrame) -> DataFrame:
    counts = silver.groupBy("category", "star_rating").agg(F.count(F.lit(1)).alias("reviews"))
    return _with_share_of(counts, "category", "reviews")


def review_length_by_rating(silver: DataFrame) -> DataFrame:
    return silver.groupBy("star_rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        exact_mean("review_length").alias("avg_review_length"),
        F.min("review_length").alias("min_review_length"),
        F.max("review_length").alias("max_review_length"),
        exact_mean("title_length").alias("avg_title_length"),
    )


def most_negative_products(silver: DataFrame, min_reviews: int = 20, k: int = 20) -> DataFrame:
    agg = silver.groupBy("product_id").agg(
        _total(),
        count_where(F.col("sentiment_label") == NEGATIVE).alias("negative_reviews"),
    )
    return (
        agg.filter(F.col("total_reviews") >= min_reviews)
        .withColumn("negative_share", share(F.col("negative_reviews"), F.col("total_reviews")))
        .orderBy(
            F.col("negative_share").desc_nulls_last(),
            F.col("total_reviews").desc_nulls_last(),
            F.col("product_id").asc_nulls_last(),
        )
        .limit(k)
    )


def monthly_negative_themes(silver: DataFrame) -> DataFrame:
    return (
        silver.filter(F.col("sentiment_label") == NEGATIVE)
        .groupBy("review_year", "review_month", "category", "keyword_theme")
        .agg(F.count(F.lit(1)).alias("negative_reviews"))
    )


def late_arriving_reviews(conformed: DataFrame, landed_col: str = "landed_at", late_days: int = 30) -> DataFrame:
    """Per landing day and category: rows, and rows dated ``late_days`` or more before landing, undated or after it."""
    landing = utc_date(F.col(landed_col))
    staged = conformed.select(landing.alias("landing_date"), "category", "review_date")
    lag = F.datediff(F.col("landing_date"), F.col("review_date"))
    return staged.groupBy("landing_date", "category").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(lag >= late_days).alias("late_rows"),
        count_where(F.col("review_date").isNull()).alias("undated_rows"),
        count_where(lag < 0).alias("future_rows"),
    )


def product_title_variants(silver: DataFrame) -> DataFrame:
    """Products carried under two or more distinct titles, with the sorted titles.

    Distinct (product, title) pairs are found first, so the per-product list
    holds one entry per title, not per review.
    """
    pairs = silver.select("product_id", "product_title").distinct()
    return (
        pairs.groupBy("product_id")
        .agg(F.array_sort(F.collect_list("product_title")).alias("titles"), F.count(F.lit(1)).alias("n_titles"))
        .filter(F.col("n_titles") >= 2)
    )


def drop_file_quality(classified: DataFrame) -> DataFrame:
    r = F.col("rejection_reason")
    return classified.groupBy("drop_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(r.isNull()).alias("accepted_rows"),
        count_where(r == DUPLICATE).alias("duplicate_rows"),
        count_where(r.isNotNull() & (r != DUPLICATE)).alias("rejected_rows"),
    )


def approx_distinct_reviewers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact review count and a HyperLogLog++ estimate of distinct reviewers per product."""
    return silver.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("reviewers_estimate"),
    )


def approx_review_length_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact row count and mergeable-sketch estimates of the 50/90/99th percentile review length."""
    q = F.percentile_approx("review_length", [0.5, 0.9, 0.99], accuracy)
    return silver.groupBy("category").agg(F.count(F.lit(1)).alias("reviews"), q.alias("_q")).select(
        "category",
        "reviews",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def category_theme_trend(silver: DataFrame) -> DataFrame:
    """Negative reviews per ISO week (by its Monday), category and theme, with the change from the week before.

    ``previous_week_reviews`` is the count of the calendar week right before
    (0 when that week had none), so gaps in the data show as real drops.
    """
    weekly = (
        silver.filter(F.col("sentiment_label") == NEGATIVE)
        .groupBy(F.date_trunc("week", F.col("review_date")).cast("date").alias("week_start"), "category", "keyword_theme")
        .agg(F.count(F.lit(1)).alias("negative_reviews"))
    )
    previous = weekly.select(
        F.date_add("week_start", 7).alias("week_start"), "category", "keyword_theme", F.col("negative_reviews").alias("previous_week_reviews")
    )
    keys = ["week_start", "category", "keyword_theme"]
    return (
        weekly.join(previous, keys, "left")
        .withColumn("previous_week_reviews", F.coalesce(F.col("previous_week_reviews"), F.lit(0).cast("long")))
        .withColumn("change", F.col("negative_reviews") - F.col("previous_week_reviews"))
        .select(*keys, "negative_reviews", "previous_week_reviews", "change")
    )
