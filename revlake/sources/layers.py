"""Layers of a run: lineage, the columns of silver and quarantine, and views for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.operators.conform import CANONICAL_COLUMNS
from revlake.settings import RunSettings

LINEAGE_COLUMNS = ("ingestion_ts", "pipeline_run_id", "source_file")
ENRICHMENT_COLUMNS = ("sentiment_score", "sentiment_label", "keyword_theme")

SILVER_COLUMNS = CANONICAL_COLUMNS + ENRICHMENT_COLUMNS + LINEAGE_COLUMNS
QUARANTINE_COLUMNS = CANONICAL_COLUMNS + ENRICHMENT_COLUMNS + ("_corrupt_record", "rejection_reason") + LINEAGE_COLUMNS


def stamp_lineage(df: DataFrame, settings: RunSettings) -> DataFrame:
    """Add (or overwrite) ``ingestion_ts``, ``pipeline_run_id`` and ``source_file``."""
    return df.withColumns(
        {
            "ingestion_ts": settings.ingestion_ts(),
            "pipeline_run_id": F.lit(settings.run_id),
            "source_file": F.lit(settings.source),
        }
    )


def tag_quarantine(df: DataFrame, reason: str, settings: RunSettings) -> DataFrame:
    """Route rows to quarantine: set ``rejection_reason`` and the run's lineage."""
    return stamp_lineage(df.withColumn("rejection_reason", F.lit(reason)), settings)


def _project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(None).alias(c) for c in columns])


def silver_rows(classified: DataFrame, settings: RunSettings) -> DataFrame:
    """Accepted rows with silver's columns and lineage."""
    accepted = classified.filter(F.col("rejection_reason").isNull())
    return _project(stamp_lineage(accepted, settings), SILVER_COLUMNS)


def quarantine_rows(classified: DataFrame, settings: RunSettings) -> DataFrame:
    """Rejected and superseded rows with quarantine's columns and lineage."""
    rejected = classified.filter(F.col("rejection_reason").isNotNull())
    return _project(stamp_lineage(rejected, settings), QUARANTINE_COLUMNS)


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name, for SQL reports."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
