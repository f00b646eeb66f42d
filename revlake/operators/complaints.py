"""What reviews complain about: sentences on a theme, and words that mark negative reviews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions.measures import count_where, double_mean, round_ratio
from revlake.functions.sentiment import NEGATIVE, Lexicon, LexiconTable, tokens, with_sentiment
from revlake.functions.themes import DEFAULT_THEMES, OTHER_THEME, mentioned_themes

#: A sentence is a longest run of other characters than these.
SENTENCE = "[^.!?]+"


def theme_sentence_sentiment(silver: DataFrame, lexicon: Lexicon | LexiconTable, themes=DEFAULT_THEMES) -> DataFrame:
    """Sentiment of each category's themes, from the sentences that mention them.

    A sentence counts for every theme it mentions and is scored alone, so no negator or
    intensifier reaches across its end.
    """
    split = F.posexplode(F.regexp_extract_all("review_text", F.lit(SENTENCE), F.lit(0))).alias("place", "sentence")
    sentences = silver.select("review_id", "category", split)
    themed = sentences.withColumn("keyword_themes", mentioned_themes(F.col("sentence"), themes)).where(F.size("keyword_themes") > 0)
    themed = themed.withColumn("key", F.struct("review_id", "place"))
    scored = with_sentiment(themed, lexicon, text_col="sentence", barrier=True, key="key")
    return scored.withColumn("keyword_theme", F.explode("keyword_themes")).groupBy("category", "keyword_theme").agg(
        F.count("*").alias("sentences"),
        F.count_distinct("review_id").alias("reviews"),
        count_where(F.col("sentiment_label") == NEGATIVE).alias("negative_sentences"),
        double_mean("sentiment_score").alias("avg_sentiment_score"),
    )


def complaint_terms(silver: DataFrame, known_terms: DataFrame, top: int = 20, least_percent: int = 1) -> DataFrame:
    """The words that are most over-represented in each category's negative reviews.

    ``lift`` compares a term's share of negative reviews with its share of all others, with
    one added to every count.  Terms in fewer than ``least_percent`` hundredths of the
    category's negative reviews don't count, nor do those in column ``term`` of
    ``known_terms``, which define the label.
    """
    negative = F.col("sentiment_label") == NEGATIVE
    totals = silver.groupBy("category").agg(count_where(negative).alias("n"), count_where(~negative).alias("m"))
    terms = silver.select("category", "sentiment_label", F.explode(F.array_distinct(tokens(F.col("review_text")))).alias("term"))
    counts = terms.groupBy("category", "term").agg(count_where(negative).alias("negative_reviews"), count_where(~negative).alias("other_reviews"))
    counts = counts.where("negative_reviews > 0").join(known_terms.select("term"), "term", "left_anti").join(totals, "category")
    counts = counts.where(100 * F.col("negative_reviews") >= least_percent * F.col("n"))
    one_more = lambda name: (F.col(name) + 1).cast("decimal(16,0)")
    lift = round_ratio(one_more("negative_reviews") * one_more("m"), one_more("n") * one_more("other_reviews"))
    order = Window.partitionBy("category").orderBy(F.desc("lift"), F.desc("negative_reviews"), "term")
    ranked = counts.withColumn("lift", lift).withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
    return ranked.select("category", "term", "negative_reviews", "other_reviews", "lift")


def complaint_spikes(silver: DataFrame, as_of: dt.date, fewest: int = 3, factor: int = 3) -> DataFrame:
    """Runs of days on which a product drew far more negative reviews than usual, and their main theme.

    A day is alarming if the week that it ends holds at least ``fewest`` complaints and at
    least ``factor`` times the weekly average of the four weeks before.  Reviews are counted
    by day first, so a product with very many of them still is a short list of days.
    """
    themes = silver.where(F.col("sentiment_label") == NEGATIVE).groupBy("product_id", F.col("review_date").alias("day"), "keyword_theme").agg(F.count("*").alias("n"))
    # Only days up to a week after a complaint can be alarming.
    after = themes.groupBy("product_id", "day").agg(F.sum("n").alias("n")).select("product_id", "day", "n", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("later"))
    days = after.groupBy("product_id", F.date_add("day", F.col("later")).alias("day")).agg(F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("n"))
    days = days.where(F.col("day") <= F.lit(as_of)).withColumn("number", F.unix_date("day"))
    in_order = Window.partitionBy("product_id").orderBy("number")
    week, before = F.sum("n").over(in_order.rangeBetween(-6, 0)), F.coalesce(F.sum("n").over(in_order.rangeBetween(-34, -7)), F.lit(0))
    alarming = days.withColumn("week", week).withColumn("before", before).where((F.col("week") >= fewest) & (4 * F.col("week") >= factor * F.col("before")))
    runs = alarming.withColumn("run", F.col("number") - F.row_number().over(in_order)).groupBy("product_id", "run").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    covered = runs.select("product_id", "first_day", "last_day", F.explode(F.sequence(F.date_sub("first_day", 6), F.col("last_day"))).alias("day"))
    counts = covered.join(themes, ["product_id", "day"]).groupBy("product_id", "first_day", "last_day", "keyword_theme").agg(F.sum("n").alias("n"))
    place = F.array_position(F.array(*(F.lit(theme) for theme, _ in DEFAULT_THEMES), F.lit(OTHER_THEME)), F.col("keyword_theme"))
    return counts.groupBy("product_id", "first_day", "last_day").agg(F.sum("n").alias("complaints"), F.max_by("keyword_theme", F.struct("n", -place)).alias("keyword_theme"))
