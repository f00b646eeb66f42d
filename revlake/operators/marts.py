"""Gold tables built from silver: one fact table, one dimension, four summaries.

Each summary is one ``groupBy().agg()``, so Spark aggregates partially before
the shuffle and only one partial row per group and task crosses the network,
whatever the skew of the group keys.  Means of integer columns are exact and
rounded half away from zero to four decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.functions.measures import count_where, double_mean, exact_mean
from revlake.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE

FACT_COLUMNS = (
    "review_id",
    "product_id",
    "user_id",
    "review_date",
    "category",
    "star_rating",
    "helpful_votes",
    "sentiment_label",
    "sentiment_score",
    "review_length",
    "pipeline_run_id",
)

PRODUCT_KEYS = ("product_id", "product_title", "category")

#: The gold tables and the columns that name one row of each.
GOLD_KEYS = {
    "fact_reviews": ("review_id",),
    "dim_products": PRODUCT_KEYS,
    "daily_review_metrics": ("review_date", "category"),
    "category_sentiment_summary": ("category",),
    "product_review_summary": PRODUCT_KEYS,
    "negative_theme_summary": ("category", "keyword_theme"),
}
GOLD_TABLES = tuple(GOLD_KEYS)


def _n():
    return F.count(F.lit(1)).alias("total_reviews")


def fact_reviews(silver: DataFrame) -> DataFrame:
    return silver.select(*FACT_COLUMNS)


def dim_products(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*PRODUCT_KEYS).agg(
        _n(),
        exact_mean("star_rating").alias("avg_rating"),
        double_mean("sentiment_score").alias("avg_sentiment_score"),
    )


def daily_review_metrics(silver: DataFrame) -> DataFrame:
    return silver.groupBy("review_date", "category").agg(
        _n(),
        exact_mean("star_rating").alias("avg_rating"),
        double_mean("sentiment_score").alias("avg_sentiment_score"),
        F.sum(F.col("helpful_votes").cast("long")).alias("total_helpful_votes"),
    )


def category_sentiment_summary(silver: DataFrame) -> DataFrame:
    label = F.col("sentiment_label")
    return silver.groupBy("category").agg(
        _n(),
        exact_mean("star_rating").alias("avg_rating"),
        double_mean("sentiment_score").alias("avg_sentiment_score"),
        count_where(label == POSITIVE).alias("positive_review_count"),
        count_where(label == NEGATIVE).alias("negative_review_count"),
        count_where(label == NEUTRAL).alias("neutral_review_count"),
    )


def product_review_summary(silver: DataFrame) -> DataFrame:
    return silver.groupBy(*PRODUCT_KEYS).agg(
        _n(),
        exact_mean("star_rating").alias("avg_rating"),
        exact_mean("helpful_votes").alias("avg_helpful_votes"),
        double_mean("sentiment_score").alias("avg_sentiment_score"),
    )


def dim_products_from_summary(summary: DataFrame) -> DataFrame:
    """The product dimension from the product summary, whose groups and measures contain it."""
    return summary.select(*PRODUCT_KEYS, "total_reviews", "avg_rating", "avg_sentiment_score")


def negative_theme_summary(silver: DataFrame) -> DataFrame:
    return (
        silver.filter(F.col("sentiment_label") == NEGATIVE)
        .groupBy("category", "keyword_theme")
        .agg(F.count(F.lit(1)).alias("negative_review_count"))
    )


_BUILDERS = {
    "fact_reviews": fact_reviews,
    "dim_products": dim_products,
    "daily_review_metrics": daily_review_metrics,
    "category_sentiment_summary": category_sentiment_summary,
    "product_review_summary": product_review_summary,
    "negative_theme_summary": negative_theme_summary,
}


def gold_table(name: str, silver: DataFrame) -> DataFrame:
    """One gold table from silver rows."""
    return _BUILDERS[name](silver)


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """All six gold tables from one silver DataFrame."""
    return {name: gold_table(name, silver) for name in GOLD_TABLES}
