"""One run of the review job: raw feed to bronze, silver, quarantine and gold.

Run order:

1. Check the feed's schema for the required source fields (no rows read).
2. Stamp lineage, write bronze and read it back.
3. Classify every bronze row once and stage the result, which cuts lineage:
   later steps read the staged table instead of re-running the plan.
4. Gates, from the staged rows: counts reconcile and no critical column is
   NULL in silver or the fact table.  A failed gate raises before anything
   is published.
5. Write silver, quarantine and the six gold tables, and publish all nine
   tables as one new version.  Register the gold tables as views for reports.
6. Log the quarantine reason counts and return the row count of each table.

Readers keep the version before until the new one is complete, so a stop at any
point leaves them with nine tables that belong together; a rerun starts anew.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.sentiment import Lexicon, with_sentiment
from revlake.functions.themes import DEFAULT_THEMES
from revlake.operators import marts, rules
from revlake.operators.conform import DEFAULT_FIELDS, FeedFields, require_columns
from revlake.operators.dedup import ROW_REF
from revlake.plans.review_flow import classified_reviews
from revlake.settings import RunSettings
from revlake.sources import feed as feed_source
from revlake.sources.layers import quarantine_rows, register_views, silver_rows, stamp_lineage
from revlake.sources.versions import TableVersions

log = logging.getLogger("revlake.lakehouse")

LAYERS = ("bronze", "silver", "quarantine")
TABLES = LAYERS + marts.GOLD_TABLES


def read_raw_feed(spark: SparkSession, path: str, feed_format: str = "parquet") -> DataFrame:
    if feed_format == "json":
        return feed_source.read_json_feed(spark, path)
    return spark.read.parquet(path)


def read_bronze(tables: TableVersions, files: list[str] | None = None) -> DataFrame:
    """Bronze rows (of the given files, or all) with the landing order that breaks ties between copies."""
    rows = tables.read("bronze") if files is None else tables.read_files(files)
    return feed_source.spread(feed_source.with_landing_order(rows))


def check_gates(classified: DataFrame, settings: RunSettings) -> tuple[dict, list]:
    """Evaluate both gates on staged rows; raise :class:`rules.GateError` if either fails."""
    recon = rules.reconciliation(classified).collect()[0].asDict()
    if not recon["balanced"]:
        raise rules.GateError(f"row counts do not reconcile: {recon}")
    silver = silver_rows(classified, settings)
    counts = rules.null_counts({"silver": silver, "fact_reviews": marts.fact_reviews(silver)}).collect()
    rules.assert_no_nulls(counts)
    return recon, counts


def write_gold(tables: TableVersions, silver: DataFrame) -> dict[str, list[str]]:
    """Build the gold tables from stored silver and write them, unpublished."""
    summary = tables.write("product_review_summary", marts.product_review_summary(silver))
    built = marts.gold_tables(silver) | {"dim_products": marts.dim_products_from_summary(tables.read_files(summary))}
    return {name: summary if name == "product_review_summary" else tables.write(name, rows) for name, rows in built.items()}


def register_gold(tables: TableVersions) -> None:
    """Make the gold tables of the newest version available to SQL under their names."""
    register_views({name: tables.read_files(files) for name, files in tables.files().items() if name in marts.GOLD_TABLES})


def row_counts(tables: TableVersions, names: tuple[str, ...] = TABLES, name_column: str = "table_name") -> DataFrame:
    """The number of rows of each table of one version, read from storage."""
    files = tables.files()
    counts = [tables.read_files(files[name]).agg(F.count("*").alias("row_count")).select(F.lit(name).alias(name_column), "row_count") for name in names]
    return reduce(DataFrame.unionByName, counts)


def run_feed(
    raw: DataFrame, output_root: str, settings: RunSettings, lexicon: Lexicon, themes=DEFAULT_THEMES, fields: FeedFields = DEFAULT_FIELDS
) -> TableVersions:
    """Run the whole job on parsed feed rows and publish the nine tables under ``output_root``."""
    require_columns(raw, fields.required())
    tables = TableVersions(raw.sparkSession, output_root)
    written = {"bronze": tables.write("bronze", stamp_lineage(raw.drop(ROW_REF), settings))}
    classified = classified_reviews(read_bronze(tables, written["bronze"]), lexicon, settings, fields, themes)
    staged = tables.read_files(tables.write("classified", classified.drop(ROW_REF, "drop_file", "landed_at")))

    check_gates(staged, settings)

    written["silver"] = tables.write("silver", silver_rows(staged, settings))
    written["quarantine"] = tables.write("quarantine", quarantine_rows(staged, settings))
    written |= write_gold(tables, tables.read_files(written["silver"]))
    tables.publish(written)
    register_gold(tables)

    reasons = rules.reason_counts(tables.read("quarantine")).orderBy("rejection_reason").collect()
    log.info("quarantine reason counts: %s", {r["rejection_reason"]: r["rows"] for r in reasons})
    return tables


def run_lakehouse(
    spark: SparkSession,
    feed_path: str,
    output_root: str,
    settings: RunSettings,
    lexicon: Lexicon,
    themes=DEFAULT_THEMES,
    fields: FeedFields = DEFAULT_FIELDS,
    feed_format: str = "parquet",
) -> DataFrame:
    """Run the whole job on feed files once and return ``(table_name, row_count)`` for the nine tables."""
    return row_counts(run_feed(read_raw_feed(spark, feed_path, feed_format), output_root, settings, lexicon, themes, fields))


def layer_row_counts(spark: SparkSession, output_root: str) -> DataFrame:
    """``(layer, row_count)`` of bronze, silver and quarantine of a finished run, read from storage."""
    return row_counts(TableVersions(spark, output_root), LAYERS, "layer")


def check_silver(silver: DataFrame) -> None:
    """Raise :class:`rules.GateError` if rows that are to be silver break a rule of the published tables."""
    counts = rules.null_counts({"silver": silver, "fact_reviews": marts.fact_reviews(silver)}).collect()
    rules.assert_no_nulls(counts)
    if not silver.filter(rules.bad_values()).isEmpty():
        raise rules.GateError("silver would hold rows outside the accepted values")


def rescore_silver(spark: SparkSession, output_root: str, settings: RunSettings, lexicon: Lexicon) -> DataFrame:
    """Re-score stored silver with a new lexicon and rebuild gold, without reading the feed.

    Only ``sentiment_score`` and ``sentiment_label`` change.  The new silver and the six
    gold tables are published together, once the new silver has passed its gates.
    """
    tables = TableVersions(spark, output_root)
    silver = tables.read("silver")
    rescored = with_sentiment(silver.drop("sentiment_score", "sentiment_label"), lexicon, key="review_id").select(*silver.columns)
    written = {"silver": tables.write("silver", rescored)}
    staged = tables.read_files(written["silver"])
    check_silver(staged)
    tables.publish(written | write_gold(tables, staged))
    register_gold(tables)
    return tables.read("silver")
