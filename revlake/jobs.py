"""Ready-made jobs over a folder of feed tables.

Each job takes a Spark session and a folder holding ``review_feed.parquet``,
``feed_lines.parquet`` and ``sentiment_lexicon.parquet``, and returns a
DataFrame.  The jobs replay the stored feed under :data:`REPLAY_RUN` (fixed run
id and clock), so their outputs are reproducible.  Jobs that write tables put
them in a fresh folder under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.functions.sentiment import Lexicon, LexiconTable, lexicon_of, with_sentiment
from revlake.functions.themes import keyword_theme
from revlake.operators import analytics, complaints, dedup, history, marts, reports, rules
from revlake.operators.conform import CANONICAL_COLUMNS, FeedFields, conform, require_columns, source_field_presence
from revlake.plans.review_flow import classified_reviews, conformed_feed, silver_and_quarantine
from revlake.settings import REPLAY_RUN, RunSettings
from revlake.sources import feed as feed_source
from revlake.sources.layers import stamp_lineage

FEED_TABLE = "review_feed"
MARKETPLACE_TABLE = "marketplace_feed"
LINES_TABLE = "feed_lines"
LEXICON_TABLE = "sentiment_lexicon"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.read_review_feed(spark, table_path(data_dir, FEED_TABLE))


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.spread(spark.read.parquet(table_path(data_dir, LINES_TABLE)), by=("drop_file", "line_no"))


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon | LexiconTable:
    """The lexicon table: compiled into the plan if it is small, joined if it is large."""
    return lexicon_of(spark.read.parquet(table_path(data_dir, LEXICON_TABLE)))


def _conformed(spark, data_dir) -> DataFrame:
    return conformed_feed(review_feed(spark, data_dir))


def _classified(spark, data_dir, settings: RunSettings = REPLAY_RUN) -> DataFrame:
    return classified_reviews(review_feed(spark, data_dir), lexicon(spark, data_dir), settings)


def _silver(spark, data_dir) -> DataFrame:
    return silver_and_quarantine(_classified(spark, data_dir), REPLAY_RUN)[0]


def _quarantine(spark, data_dir) -> DataFrame:
    return silver_and_quarantine(_classified(spark, data_dir), REPLAY_RUN)[1]


def _latest(spark, data_dir) -> DataFrame:
    return dedup.latest_copies(_conformed(spark, data_dir).drop("_corrupt_record", "drop_file", "landed_at"))


# -- conform, enrich, classify ------------------------------------------------


def conform_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical cleaned review rows, one per feed row."""
    return _conformed(spark, data_dir).select(*CANONICAL_COLUMNS)


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon score and label of every canonical review's text."""
    scored = with_sentiment(_conformed(spark, data_dir), lexicon(spark, data_dir), key=dedup.ROW_REF)
    return scored.select("review_id", "sentiment_score", "sentiment_label")


def review_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First matching operational theme of every canonical review."""
    return _conformed(spark, data_dir).select("review_id", keyword_theme(F.col("review_text")).alias("keyword_theme"))


def classify_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every canonical row with its outcome: NULL (accepted) or the first rejection reason."""
    return _classified(spark, data_dir).select("review_id", "review_date", "star_rating", "rejection_reason")


def silver_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir)


def quarantine_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _quarantine(spark, data_dir)


def quarantine_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quick look at up to 20 quarantined rows."""
    return _quarantine(spark, data_dir).limit(20)


def helpful_votes_from_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpful votes from the ``helpful`` array, else from newer ``vote`` text, else 0."""
    return conform(review_feed(spark, data_dir), FeedFields(vote="vote")).select("review_id", "helpful_votes")


# -- deduplication and quality checks --------------------------------------------


def latest_review_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir).select(*CANONICAL_COLUMNS)


def superseded_review_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.superseded_copies(_conformed(spark, data_dir)).select(*CANONICAL_COLUMNS)


def duplicate_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_keys(_conformed(spark, data_dir).select("review_id"))


def missing_critical_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.critical_field_failures(_latest(spark, data_dir))


def _scored_base(spark, data_dir) -> DataFrame:
    base = rules.base_set(_latest(spark, data_dir))
    # The rule filters that follow would otherwise copy the scoring fold into the filter.
    return with_sentiment(base, lexicon(spark, data_dir), barrier=True, key=dedup.ROW_REF)


def accepted_values_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.accepted_values_violations(_scored_base(spark, data_dir))


def future_dated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.future_dated_reviews(rules.base_set(_latest(spark, data_dir)), REPLAY_RUN)


def null_critical_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.null_critical_rows(_scored_base(spark, data_dir))


def zero_null_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in the critical columns of silver and the fact table; the query fails if there are any."""
    silver = _silver(spark, data_dir)
    return rules.fail_on_nulls(rules.null_counts({"silver": silver, "fact_reviews": marts.fact_reviews(silver)}))


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the layers; the query fails unless they balance."""
    return rules.fail_on_imbalance(rules.reconciliation(_classified(spark, data_dir)))


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.reason_counts(_quarantine(spark, data_dir))


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source fields the feed's schema carries; fails naming absent required ones.

    Reads only the schema: no job runs over the rows.
    """
    feed = spark.read.parquet(table_path(data_dir, FEED_TABLE))
    presence = source_field_presence(feed)
    require_columns(feed, [f for f, required, _ in presence if required])
    schema = T.StructType(
        [T.StructField("field", T.StringType()), T.StructField("required", T.BooleanType()), T.StructField("present", T.BooleanType())]
    )
    return spark.createDataFrame(presence, schema)


# -- raw JSON lines ---------------------------------------------------------------


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bronze rows from raw JSON lines, with lineage; malformed lines kept."""
    parsed = feed_source.parse_feed_lines(feed_lines(spark, data_dir))
    return stamp_lineage(parsed, REPLAY_RUN.with_source("raw"))


def corrupt_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.corrupt_lines(feed_lines(spark, data_dir)).select("drop_file", "line_no", "line")


def feed_schema_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.field_kinds(feed_lines(spark, data_dir))


def boolean_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_source.boolean_flag_violations(feed_lines(spark, data_dir))


# -- gold tables and reports -------------------------------------------------------


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.fact_reviews(_silver(spark, data_dir))


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.dim_products(_silver(spark, data_dir))


def daily_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_review_metrics(_silver(spark, data_dir))


def category_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.category_sentiment_summary(_silver(spark, data_dir))


def product_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_review_summary(_silver(spark, data_dir))


def negative_theme_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.negative_theme_summary(_silver(spark, data_dir))


def report_category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_category_sentiment(category_sentiment_summary(spark, data_dir))


def report_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_daily_metrics(daily_review_metrics(spark, data_dir))


def report_negative_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_negative_themes(negative_theme_summary(spark, data_dir))


def report_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_product_summary(product_review_summary(spark, data_dir))


def kpi_best_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_best_sentiment(category_sentiment_summary(spark, data_dir))


def kpi_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_top_rated(product_review_summary(spark, data_dir))


def kpi_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_most_reviewed(product_review_summary(spark, data_dir))


def kpi_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_rating_trend(daily_review_metrics(spark, data_dir))


def kpi_negative_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_negative_themes(negative_theme_summary(spark, data_dir))


def kpi_helpful_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_helpful_categories(daily_review_metrics(spark, data_dir))


def earliest_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.earliest_daily_rows(daily_review_metrics(spark, data_dir))


# -- analytics -------------------------------------------------------------------


def weekly_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekly_review_metrics(_silver(spark, data_dir))


def monthly_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_category_ratings(_silver(spark, data_dir))


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.most_helpful_reviews(_silver(spark, data_dir))


def verified_purchase_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.verified_purchase_ratings(_silver(spark, data_dir))


def product_theme_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_theme_sentiment(_silver(spark, data_dir))


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.reviewer_activity(_silver(spark, data_dir))


def rating_sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rating_sentiment_crosstab(_silver(spark, data_dir))


def category_star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_star_distribution(_silver(spark, data_dir))


def review_length_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.review_length_by_rating(_silver(spark, data_dir))


def most_negative_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.most_negative_products(_silver(spark, data_dir))


def monthly_negative_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_negative_themes(_silver(spark, data_dir))


def category_theme_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly negative reviews per category and theme, and their change from the week before."""
    return analytics.category_theme_trend(_silver(spark, data_dir))


def late_arriving_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_arriving_reviews(_conformed(spark, data_dir))


def product_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_title_variants(_silver(spark, data_dir))


def drop_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.drop_file_quality(_classified(spark, data_dir))


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_reviewers(_silver(spark, data_dir))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_review_length_quantiles(_silver(spark, data_dir))


def review_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each review's rating, votes and date changed over its re-sent copies."""
    return history.review_version_history(_conformed(spark, data_dir).filter(F.col("_corrupt_record").isNull()))


def product_rating_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average rating of each product in the last 90 days against the 90 days before."""
    return history.product_rating_change(_silver(spark, data_dir), REPLAY_RUN.as_of)


def reviewer_burst_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers who post three or more reviews of one product on one day, over all shops' feeds."""
    shops = feed_source.read_review_feed(spark, table_path(data_dir, MARKETPLACE_TABLE))
    feed = review_feed(spark, data_dir).unionByName(shops)
    return history.reviewer_bursts(silver_and_quarantine(classified_reviews(feed, lexicon(spark, data_dir), REPLAY_RUN), REPLAY_RUN)[0])


def product_complaint_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a product suddenly drew far more negative reviews than usual, and what about: bad batches."""
    return complaints.complaint_spikes(_silver(spark, data_dir), REPLAY_RUN.as_of)


def theme_sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment per category and theme, from the sentences that mention the theme."""
    return complaints.theme_sentence_sentiment(_silver(spark, data_dir), lexicon(spark, data_dir))


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty words that most mark negative reviews in each category."""
    return complaints.complaint_terms(_silver(spark, data_dir), spark.read.parquet(table_path(data_dir, LEXICON_TABLE)))


# -- runs that write tables -------------------------------------------------------


def _run_lakehouse(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    from revlake.plans.lakehouse import run_lakehouse
    from revlake.storage import fresh_dir

    root = fresh_dir(spark, "lakehouse")
    counts = run_lakehouse(spark, table_path(data_dir, FEED_TABLE), root, REPLAY_RUN, lexicon(spark, data_dir))
    return root, counts


def lakehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job into a fresh folder; one row per written table with its row count."""
    return _run_lakehouse(spark, data_dir)[1]


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of bronze, silver and quarantine, read back from a finished run."""
    from revlake.plans.lakehouse import layer_row_counts as counts

    root, _ = _run_lakehouse(spark, data_dir)
    return counts(spark, root)


def rescore_silver_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-score the stored silver of a run with the lexicon table and rebuild gold."""
    from revlake.plans.lakehouse import rescore_silver

    root, _ = _run_lakehouse(spark, data_dir)
    return rescore_silver(spark, root, REPLAY_RUN, lexicon(spark, data_dir))


def incremental_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed one landing quarter at a time into a fresh store; the final silver."""
    from revlake.plans.incremental import load_incremental
    from revlake.storage import fresh_dir

    store = load_incremental(spark, review_feed(spark, data_dir), fresh_dir(spark, "incremental"), lexicon(spark, data_dir), REPLAY_RUN, unit="quarter")
    return store.silver()


# Rows landed before this instant form the existing silver; later rows are the batch merged into it.
MERGE_CUTOFF = "2024-07-01 00:00:00"


def silver_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rows landed from mid-2024 on into silver built from the earlier rows."""
    from revlake.plans.incremental import merge_batch
    from revlake.storage import fresh_dir

    feed = review_feed(spark, data_dir)
    before = feed.filter(F.col("landed_at") < F.lit(_utc(MERGE_CUTOFF)))
    after = feed.filter(F.col("landed_at") >= F.lit(_utc(MERGE_CUTOFF)))
    store = merge_batch(spark, before, after, fresh_dir(spark, "merge"), lexicon(spark, data_dir), REPLAY_RUN)
    return store.silver()


def json_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job on raw JSON lines, with one category for the run; the published silver table."""
    from revlake.plans.lakehouse import run_feed
    from revlake.storage import fresh_dir

    lines = feed_source.parse_feed_lines(feed_lines(spark, data_dir))
    fields = FeedFields(category_path=None)
    return run_feed(lines, fresh_dir(spark, "json-run"), REPLAY_RUN.with_source("raw"), lexicon(spark, data_dir), fields=fields).read("silver")


def _published(spark: SparkSession, data_dir: str, feed: DataFrame):
    from revlake.plans.lakehouse import run_feed
    from revlake.storage import fresh_dir

    return run_feed(feed, fresh_dir(spark, "lakehouse"), REPLAY_RUN, lexicon(spark, data_dir))


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring gold tables built from the first half of 2024 in line with the whole feed; what changed in each."""
    from revlake.plans import corrections
    from revlake.sources.versions import TableVersions
    from revlake.storage import fresh_dir

    early = review_feed(spark, data_dir).filter(F.col("landed_at") < F.lit(_utc(MERGE_CUTOFF)))
    tables = TableVersions(spark, fresh_dir(spark, "gold-refresh"))
    corrections.publish_silver(tables, silver_and_quarantine(classified_reviews(early, lexicon(spark, data_dir), REPLAY_RUN), REPLAY_RUN)[0])
    before = TableVersions(spark, tables.root, at=tables.version())
    corrections.publish_silver(tables, _silver(spark, data_dir))
    return corrections.gold_changes(before, tables)


def drop_file_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw the files that landed in September 2024 from a published run; the reviews that changed."""
    from revlake.plans import corrections
    from revlake.sources.versions import TableVersions

    feed = spark.read.parquet(table_path(data_dir, FEED_TABLE))
    tables = _published(spark, data_dir, feed)
    before = TableVersions(spark, tables.root, at=tables.version())
    landed = feed.groupBy("drop_file").agg(F.min("landed_at").alias("landed"))
    faulty = landed.filter((F.col("landed") >= F.lit(_utc("2024-09-01"))) & (F.col("landed") < F.lit(_utc("2024-10-01"))))
    corrections.withdraw(tables, faulty.select("drop_file"), REPLAY_RUN, lexicon(spark, data_dir))
    return corrections.silver_changes(before, tables)


def reviewer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the reviewers whose id ends in 7 from every layer of a published run; row counts before and after."""
    from revlake.plans import corrections
    from revlake.sources.versions import TableVersions

    tables = _published(spark, data_dir, spark.read.parquet(table_path(data_dir, FEED_TABLE)))
    before = TableVersions(spark, tables.root, at=tables.version())
    corrections.withdraw(tables, F.col("reviewerID").endswith("7"), REPLAY_RUN, lexicon(spark, data_dir))
    return corrections.count_changes(before, tables)


def undated_review_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date the undated reviews of a published run by their epoch time and publish those that now pass."""
    from revlake.plans.corrections import replay_undated

    tables = _published(spark, data_dir, spark.read.parquet(table_path(data_dir, FEED_TABLE)))
    return replay_undated(tables, REPLAY_RUN, lexicon(spark, data_dir))


def _utc(text: str):
    import datetime as dt

    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


# -- text similarity and learned sentiment ----------------------------------------------


def near_duplicate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of same-product silver reviews with shingle Jaccard similarity of at least 0.8."""
    from revlake.operators.near_duplicates import near_duplicate_pairs

    return near_duplicate_pairs(_silver(spark, data_dir))


# Held-out reviews: those whose id begins with this character.
HOLDOUT_PREFIX = "f"


def rating_trained_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text model on star ratings, save it, and label the held-out silver reviews."""
    from revlake.operators import rating_model
    from revlake.storage import fresh_dir

    labelled = _silver(spark, data_dir).select("review_id", "review_text", rating_model.star_label(F.col("star_rating")).alias("star_label"))
    path = fresh_dir(spark, "labelled-reviews")  # read by every step of the training
    labelled.write.parquet(path)
    silver = spark.read.parquet(path)
    held_out = F.col("review_id").startswith(HOLDOUT_PREFIX)
    model = rating_model.train(silver.filter(~held_out))
    rating_model.save(model, fresh_dir(spark, "rating-model"))
    scored = rating_model.predict(model, silver.filter(held_out))
    return scored.select("review_id", "star_label", "predicted_label")
