"""How reviews, products and reviewers change over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions.measures import count_where, exact_mean, round_ratio
from revlake.operators.dedup import RANK_COLUMNS, ROW_REF

#: A review has a new version when one of these changes.
VERSIONED = ("star_rating", "helpful_votes", "review_date")


def review_version_history(copies: DataFrame) -> DataFrame:
    """The versions of each review over its copies in landing order, with the time from and to which each held.

    Of copies that landed together only the first-ranked one counts; choosing it is a
    partial aggregation, so many repeats of one review never meet in one task.  A return to
    earlier values is a new version, an exact repeat none.
    """
    best = copies.groupBy("review_id", "landed_at").agg(F.max(F.struct(*RANK_COLUMNS, ROW_REF)).alias("x"))
    in_order = Window.partitionBy("review_id").orderBy("landed_at")
    values = F.struct(*VERSIONED)
    landed = best.select("review_id", "landed_at", *(f"x.{name}" for name in VERSIONED))
    starts = landed.withColumn("before", F.lag(values).over(in_order)).where(~F.col("before").eqNullSafe(values))
    return starts.select(
        "review_id",
        F.row_number().over(in_order).alias("version_no"),
        *VERSIONED,
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(in_order).alias("valid_to"),
    )


def product_rating_change(silver: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Average rating of each product in the last ``days`` days, those before, and the difference.

    The last day is ``as_of``.  Products without reviews in both periods are left out.
    """
    age = F.date_diff(F.lit(as_of), F.col("review_date"))
    recent, earlier = age.between(0, days - 1), age.between(days, 2 * days - 1)
    sums = silver.where(recent | earlier).groupBy("product_id").agg(
        count_where(recent).alias("recent_reviews"),
        count_where(earlier).alias("earlier_reviews"),
        F.sum(F.when(recent, F.col("star_rating").cast("long"))).alias("recent"),
        F.sum(F.when(earlier, F.col("star_rating").cast("long"))).alias("earlier"),
    )
    n, m = (F.col(f"{period}_reviews").cast("decimal(18,0)") for period in ("recent", "earlier"))
    return sums.where((n > 0) & (m > 0)).select(
        "product_id",
        "recent_reviews",
        "earlier_reviews",
        round_ratio(F.col("recent"), n).alias("recent_avg_rating"),
        round_ratio(F.col("earlier"), m).alias("earlier_avg_rating"),
        round_ratio(F.col("recent").cast("decimal(18,0)") * m - F.col("earlier").cast("decimal(18,0)") * n, n * m).alias("rating_change"),
    )


def reviewer_bursts(silver: DataFrame, fewest: int = 3) -> DataFrame:
    """Reviewers with ``fewest`` or more reviews of one product on one day."""
    days = silver.groupBy("user_id", "product_id", "review_date").agg(F.count("*").alias("reviews"), exact_mean("star_rating").alias("avg_rating"))
    return days.where(F.col("reviews") >= fewest)
