"""Named reports over the gold tables.

Every sort ends with the table's group keys, ascending, so the order and any
top-k cut are deterministic.  Top-k reports plan as ``TakeOrderedAndProject``:
each task keeps its own k best rows and only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOP_K = 20


def report_category_sentiment(category_summary: DataFrame) -> DataFrame:
    return category_summary.orderBy(F.col("avg_sentiment_score").desc_nulls_last(), F.col("category").asc_nulls_last())


def report_daily_metrics(daily: DataFrame) -> DataFrame:
    return daily.orderBy(F.col("review_date").asc_nulls_last(), F.col("category").asc_nulls_last())


def report_negative_themes(negative_themes: DataFrame) -> DataFrame:
    return negative_themes.orderBy(
        F.col("negative_review_count").desc_nulls_last(),
        F.col("category").asc_nulls_last(),
        F.col("keyword_theme").asc_nulls_last(),
    )


def _product_order(first):
    return [first, F.col("product_id").asc_nulls_last(), F.col("product_title").asc_nulls_last(), F.col("category").asc_nulls_last()]


def report_product_summary(product_summary: DataFrame) -> DataFrame:
    return product_summary.orderBy(*_product_order(F.col("total_reviews").desc_nulls_last()))


def kpi_best_sentiment(category_summary: DataFrame) -> DataFrame:
    return report_category_sentiment(category_summary).select("category", "avg_sentiment_score")


def kpi_top_rated(product_summary: DataFrame, k: int = TOP_K) -> DataFrame:
    return (
        product_summary.orderBy(*_product_order(F.col("avg_rating").desc_nulls_last()))
        .limit(k)
        .select("product_id", "product_title", "avg_rating")
    )


def kpi_most_reviewed(product_summary: DataFrame, k: int = TOP_K) -> DataFrame:
    return (
        product_summary.orderBy(*_product_order(F.col("total_reviews").desc_nulls_last()))
        .limit(k)
        .select("product_id", "product_title", "total_reviews")
    )


def kpi_rating_trend(daily: DataFrame) -> DataFrame:
    return report_daily_metrics(daily).select("review_date", "avg_rating")


def kpi_negative_themes(negative_themes: DataFrame) -> DataFrame:
    return (
        negative_themes.groupBy("category", "keyword_theme")
        .agg(F.sum("negative_review_count").alias("negatives"))
        .orderBy(F.col("negatives").desc_nulls_last(), F.col("category").asc_nulls_last(), F.col("keyword_theme").asc_nulls_last())
    )


def kpi_helpful_categories(daily: DataFrame) -> DataFrame:
    return (
        daily.groupBy("category")
        .agg(F.sum("total_helpful_votes").alias("helpful_votes"))
        .orderBy(F.col("helpful_votes").desc_nulls_last(), F.col("category").asc_nulls_last())
    )


def earliest_daily_rows(daily: DataFrame, k: int = TOP_K) -> DataFrame:
    return report_daily_metrics(daily).limit(k)
