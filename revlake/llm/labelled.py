"""Folds of labelled documents: which rows a model may learn from, and which only test it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """Whether a row is kept for testing: a third of all rows, by a checksum of their key."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def training_labels(labels: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """``key`` and ``label`` (0 or 1) of at most ``most`` rows to learn from, chosen by a hash of their key.

    Held-out rows, NULL labels and keys with contradicting labels are left out.
    """
    known = labels.select(F.col(key), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & ~held_out(F.col(key)))
    agreed = known.groupBy(key).agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other").drop("other")
    return agreed.orderBy(F.xxhash64(key, F.lit("sample")), key).limit(most)
