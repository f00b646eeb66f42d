"""Incremental loading: merge landed drops into stored silver, restartably.

The store keeps three tables that change together (:class:`TableVersions`):

``reviews``
    Every landed row with its enrichment, ``rejection_reason``, lineage and the commit
    that judged it.  Silver is its accepted rows, quarantine the others.
``judged_again``
    Which rows of ``reviews`` a later commit has judged again, as the latest copies of
    reviews that landed once more.  They no longer count.
``commits``
    The drops that each commit applied, with their landing times.

A commit ranks new feed rows with the stored latest copies of the same review ids under
the batch rules and only adds files, so what it writes grows with the batch and not with
the store.  The three tables change at once, so stopping at any point and rerunning gives
the same final tables as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.sentiment import Lexicon
from revlake.functions.themes import DEFAULT_THEMES
from revlake.operators.conform import CANONICAL_COLUMNS
from revlake.operators.dedup import ROW_REF
from revlake.operators.key_marks import having, lacking
from revlake.operators.rules import DUPLICATE, classify
from revlake.plans.review_flow import CARRIED, conformed_feed
from revlake.settings import RunSettings
from revlake.sources.layers import QUARANTINE_COLUMNS, SILVER_COLUMNS, stamp_lineage
from revlake.sources.versions import TableVersions

STATE_COLUMNS = tuple(dict.fromkeys(QUARANTINE_COLUMNS + (ROW_REF, "drop_file", "landed_at", "commit")))
#: Tells the latest copy that a commit chose for a review from those of other commits.
JUDGED_KEY = ("review_id", "commit")


class FeedStore:
    """The tables of one incrementally loaded store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = TableVersions(spark, root)

    def is_committed(self, commit: int) -> bool:
        return bool(self.tables.files()) and not self.tables.read("commits").where(F.col("commit") == commit).isEmpty()

    def next_commit(self) -> int:
        """The number after the last commit's."""
        return self.tables.read("commits").agg(F.max("commit")).first()[0] + 1 if self.tables.files() else 0

    def latest(self, *columns: str) -> DataFrame:
        """The latest copy of every review, accepted or not."""
        copies = self.tables.read("reviews").filter(~_displaced())
        return self.valid(copies.select(*dict.fromkeys((*columns, *JUDGED_KEY)))).select(*columns)

    def valid(self, copies: DataFrame) -> DataFrame:
        """Stored latest copies without those that a later commit has judged again."""
        if "judged_again" not in self.tables.files():
            return copies
        return lacking(copies, self.tables.read("judged_again").select(*JUDGED_KEY), JUDGED_KEY)

    def displaced(self) -> DataFrame:
        """Copies that lost their place to another one of the same review."""
        return self.tables.read("reviews").filter(_displaced())

    def silver(self) -> DataFrame:
        return self.latest(*SILVER_COLUMNS, "rejection_reason").filter(F.col("rejection_reason").isNull()).select(*SILVER_COLUMNS)

    def quarantine(self) -> DataFrame:
        rejected = self.latest(*QUARANTINE_COLUMNS).filter(F.col("rejection_reason").isNotNull())
        return rejected.unionByName(self.displaced().select(*QUARANTINE_COLUMNS))


def _displaced() -> Column:
    return F.coalesce(F.col("rejection_reason") == DUPLICATE, F.lit(False))


def merge_commit(
    store: FeedStore,
    commit: int,
    new_feed: DataFrame,
    lexicon: Lexicon,
    settings: RunSettings,
    themes=DEFAULT_THEMES,
) -> bool:
    """Merge one batch of feed rows as commit ``commit``; returns False if it was already applied."""
    if store.is_committed(commit):
        return False
    tables, files = store.tables, store.tables.files()
    columns = (*CANONICAL_COLUMNS, *CARRIED)
    # Rows are conformed once; ranking them takes several passes over a few short columns.
    landed = tables.read_files(tables.write("conformed", conformed_feed(new_feed).select(*columns)))
    candidates, again = landed, []
    if files:
        stored = tables.read("reviews").filter(~_displaced()).select(*columns, "commit")
        held = having(stored, landed.select("review_id").distinct(), ["review_id"])
        held = store.valid(tables.read_files(tables.write("held", held)))
        candidates = landed.unionByName(held.select(*columns))
        again = tables.write("judged_again", held.select(*JUDGED_KEY, "review_date"))

    number = F.lit(commit).cast("long").alias("commit")
    classified = stamp_lineage(classify(candidates, lexicon, settings, themes), settings).withColumn("commit", number)
    drops = landed.select("drop_file", "landed_at").distinct().withColumn("commit", number)
    # A commit without rows is on record too.
    drops = drops.unionByName(store.spark.createDataFrame([(None, None, commit)], drops.schema))
    added = {"reviews": tables.write("reviews", classified.select(*STATE_COLUMNS)), "judged_again": again, "commits": tables.write("commits", drops)}
    tables.publish({name: files.get(name, []) + new for name, new in added.items() if new})
    return True


def landing_periods(feed: DataFrame, unit: str = "month", landed_col: str = "landed_at") -> list:
    """The distinct landing periods of a feed, in order (a short list: one entry per period)."""
    period = F.date_trunc(unit, F.col(landed_col)).alias("period")
    return [r["period"] for r in feed.select(period).distinct().orderBy("period").collect()]


def load_incremental(
    spark: SparkSession,
    feed: DataFrame,
    store_root: str,
    lexicon: Lexicon,
    settings: RunSettings,
    unit: str = "month",
    themes=DEFAULT_THEMES,
    stop_after: int | None = None,
) -> FeedStore:
    """Load what the store does not hold yet, in landing order, one commit per landing period.

    New work is every (drop, landing time) that no commit has logged, whichever
    period it belongs to, so the same call resumes a stopped load and picks up
    drops that arrived since, early or late.  ``stop_after`` ends the call after
    that many new commits.
    """
    store = FeedStore(spark, store_root)
    if store.tables.files():
        feed = feed.join(store.tables.read("commits").select("drop_file", "landed_at"), ["drop_file", "landed_at"], "left_anti")
    commit = store.next_commit()
    periods = landing_periods(feed, unit)
    for number, (start, end) in enumerate(list(zip(periods, [*periods[1:], None], strict=True))[:stop_after], commit):
        # Bounds on the column itself let the reader skip what landed at other times.
        landed = F.col("landed_at") >= F.lit(start)
        landed = landed if end is None else landed & (F.col("landed_at") < F.lit(end))
        merge_commit(store, number, feed.filter(landed), lexicon, settings, themes)
    return store


def merge_batch(
    spark: SparkSession,
    existing_feed: DataFrame,
    batch_feed: DataFrame,
    store_root: str,
    lexicon: Lexicon,
    settings: RunSettings,
    themes=DEFAULT_THEMES,
) -> FeedStore:
    """Build silver from ``existing_feed`` (commit 0), then merge ``batch_feed`` into it (commit 1)."""
    store = FeedStore(spark, store_root)
    merge_commit(store, 0, existing_feed, lexicon, settings, themes)
    merge_commit(store, 1, batch_feed, lexicon, settings, themes)
    return store
