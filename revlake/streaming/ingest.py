"""Structured Streaming ingestion of landed feed files into silver.

New feed files in a landing folder are read as a file stream with a declared
schema.  Each micro-batch is merged into an incremental store
(:mod:`revlake.plans.incremental`) inside ``foreachBatch``: the batch id is the
commit id, so a batch replayed after a restart is recognised and applied only
once, and the stream's checkpoint records which files were consumed.  Together
they give exactly-once silver and quarantine across restarts.

Optionally the daily per-category metrics are kept current: after each batch only the
months that changed are recomputed from stored silver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from revlake.functions.conform import utc_date
from revlake.functions.sentiment import Lexicon
from revlake.functions.themes import DEFAULT_THEMES
from revlake.operators import marts
from revlake.plans.incremental import FeedStore, merge_commit
from revlake.settings import RunSettings
from revlake.sources.feed import spread, with_landing_order
from revlake.sources.versions import TableVersions


def feed_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Landed feed files as a stream, oldest first, with the landing-order row reference."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )
    return with_landing_order(stream)


def refresh_daily_metrics(store: FeedStore, daily_path: str) -> None:
    """Bring the daily metrics in line with stored silver, month by month.

    A month is computed again if the store has judged reviews of it, for the first time or
    again, since the metrics were computed.
    """
    daily = TableVersions(store.spark, daily_path)
    known, stored = daily.files(), store.tables.files()
    sources = stored["reviews"] + stored.get("judged_again", [])
    if not known:
        daily.publish({"daily": daily.write("daily", marts.daily_review_metrics(store.silver())), "sources": sources})
        return
    month = F.trunc("review_date", "month").alias("month")
    added = [sorted(set(stored.get(name, [])) - set(known["sources"])) for name in ("reviews", "judged_again")]
    if any(added):
        months = reduce(DataFrame.union, (store.tables.read_files(files).select(month) for files in added if files)).distinct()
        silver = store.silver().withColumn("month", month).join(months, "month", "left_semi")
        days = daily.read("daily").select("review_date", "category", month).join(months, "month", "left_semi").select("review_date", "category")
        daily.publish({"daily": daily.replace("daily", days, marts.daily_review_metrics(silver)), "sources": sources})


def read_daily_metrics(spark: SparkSession, daily_path: str) -> DataFrame:
    return TableVersions(spark, daily_path).read("daily")


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    schema: T.StructType,
    store_root: str,
    checkpoint_dir: str,
    lexicon: Lexicon,
    settings: RunSettings,
    daily_path: str | None = None,
    files_per_batch: int = 1,
    themes=DEFAULT_THEMES,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once every landed file is merged."""
    store = FeedStore(spark, store_root)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_commit(store, batch_id, spread(batch), lexicon, settings, themes)
        if daily_path is not None:
            # Recomputed from stored silver, so a replayed batch refreshes the same months again.
            refresh_daily_metrics(store, daily_path)

    writer = feed_stream(spark, landing_dir, schema, files_per_batch).writeStream.foreachBatch(merge_batch)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def quality_by_landing_day(store: FeedStore) -> DataFrame:
    """Feed rows per (landing day, outcome) over the store: accepted or the final rejection reason."""
    columns = ("landed_at", "rejection_reason")
    rows = store.latest(*columns).unionByName(store.displaced().select(*columns))
    return rows.groupBy(
        utc_date(F.col("landed_at")).alias("landing_date"),
        F.coalesce(F.col("rejection_reason"), F.lit("accepted")).alias("outcome"),
    ).agg(F.count(F.lit(1)).alias("rows"))
