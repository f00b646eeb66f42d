"""Composition of the review stages over DataFrames, without storage.

``classified_reviews`` is the heart of the job: conform every feed row, rank
copies, enrich the latest complete copies and give each row one outcome.  One
shuffle on ``review_id`` (the latest-copy join) carries the full rows; the
best-copy aggregation before it exchanges only one small candidate per key and
task.  Silver, quarantine and every gold table derive from its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlake.functions.sentiment import Lexicon
from revlake.functions.themes import DEFAULT_THEMES
from revlake.operators.conform import DEFAULT_FIELDS, FeedFields, conform
from revlake.operators.dedup import ROW_REF, with_row_ref
from revlake.operators.rules import classify
from revlake.settings import RunSettings
from revlake.sources.layers import quarantine_rows, silver_rows

# Raw columns that travel with each conformed row: the tie-break reference, the
# unparsed text of corrupt lines, and the landing file and time.
CARRIED = (ROW_REF, "_corrupt_record", "drop_file", "landed_at")


def conformed_feed(feed: DataFrame, fields: FeedFields = DEFAULT_FIELDS) -> DataFrame:
    """Canonical rows of a raw feed, with the carried raw columns."""
    feed = with_row_ref(feed, from_files=False) if ROW_REF not in feed.columns else feed
    return conform(feed, fields, carry=CARRIED)


def classified_reviews(
    feed: DataFrame,
    lexicon: Lexicon,
    settings: RunSettings,
    fields: FeedFields = DEFAULT_FIELDS,
    themes=DEFAULT_THEMES,
) -> DataFrame:
    """Every feed row with its enrichment and single ``rejection_reason`` (NULL: accepted)."""
    return classify(conformed_feed(feed, fields), lexicon, settings, themes)


def silver_and_quarantine(classified: DataFrame, settings: RunSettings) -> tuple[DataFrame, DataFrame]:
    return silver_rows(classified, settings), quarantine_rows(classified, settings)
