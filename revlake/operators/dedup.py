"""Keep the latest copy of each review, under a total order.

Copies of a review share ``review_id``.  They rank by review date, rating,
helpful votes, review title, product title, category and verified flag, each
descending with NULLs last (strings by code point).  Copies tied on all of these
are equal in every canonical column, so any of them may be kept; a stable
per-row reference breaks the remaining tie, so exactly one copy wins whatever
the partitioning, and the choice is the same when a task is retried.

The winner is found with ``max(struct(rank columns, row ref))`` per key.  This
is a partial (map-side) aggregation, so a review id carried by a huge number of
rows (all unparsable lines share the key of the empty record) never lands in
one task as a whole: each map task sends one candidate per key.  The join back
is on the key and the row reference together, so it spreads those rows as well.
Both are moved as short digests; keys and references are much longer.

Most reviews have one copy, which needs no ranking.  Keys with several are found by a count
of key hashes and marked in bit maps of fixed size; only rows that they mark are ranked and
joined, and all others stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.operators.key_marks import bit_maps, with_mark

RANK_COLUMNS = (
    "review_date",
    "star_rating",
    "helpful_votes",
    "review_title",
    "product_title",
    "category",
    "verified_purchase",
)

ROW_REF = "_row_ref"
_BEST = "__best_ref"
_COPY = "__copy"
_SEVERAL = "__several"


def with_row_ref(df: DataFrame, from_files: bool = True) -> DataFrame:
    """Add a per-row reference used only to break full ties between copies.

    For file sources it is ``(file path, row index in file)``, which is stable
    across task retries.  DataFrames built in memory get
    ``monotonically_increasing_id``.
    """
    if ROW_REF in df.columns:
        return df
    if from_files:
        try:
            return df.withColumn(
                ROW_REF, F.struct((-F.col("_metadata.row_index")).alias("i"), F.col("_metadata.file_path").alias("f"))
            )
        except Exception:
            pass
    return df.withColumn(ROW_REF, F.struct((-F.monotonically_increasing_id()).alias("i"), F.lit("").alias("f")))


def _rank_struct(rank_cols: Sequence[str], extra: Sequence[str] = ()) -> Column:
    return F.struct(*[F.col(c) for c in rank_cols], F.col(ROW_REF), *[F.col(c) for c in extra])


def key_digest(key: str) -> Column:
    """A key as 16 bytes; NULL stays NULL."""
    return F.substring(F.unhex(F.sha2(F.col(key).cast("string").cast("binary"), 256)), 1, 16)


def _copy_of(digest: Column, ref: str) -> Column:
    """What tells one row from all others: the digest of its key and a hash of its reference; NULL without a key."""
    return F.when(digest.isNotNull(), F.struct(digest.alias("key"), F.xxhash64(ref).alias("ref")))


def best_copies(df: DataFrame, key: str = "review_id", rank_cols: Sequence[str] = RANK_COLUMNS) -> DataFrame:
    """One row per key, which names its first-ranked copy."""
    best = df.groupBy(key_digest(key).alias(_COPY)).agg(F.max(_rank_struct(rank_cols)).getField(ROW_REF).alias(_BEST))
    return best.select(_copy_of(F.col(_COPY), _BEST).alias(_BEST))


def _repeated(df: DataFrame, key: str) -> DataFrame:
    """Bit maps that mark every key carried by more than one row."""
    return bit_maps(df.select(F.xxhash64(key).alias("hash")).groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"))


def mark_latest(
    df: DataFrame,
    key: str = "review_id",
    rank_cols: Sequence[str] = RANK_COLUMNS,
    flag: str = "is_latest",
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Add a boolean ``flag``: true for exactly one copy per key, the first-ranked one.

    ``prepare`` may add columns that are costly to compute.  They are computed below the
    joins, so filters on the outcome do not compute them again.
    """
    maps = _repeated(df, key)
    several = with_mark(df, F.xxhash64(key), maps, _SEVERAL).where(_SEVERAL).drop(_SEVERAL)
    # One row per key is as many rows as reviews, so it is merged, never sent whole to every task.
    best = best_copies(several, key, rank_cols).hint("merge")
    copies = prepare(several).withColumn(_COPY, _copy_of(key_digest(key), ROW_REF))
    ranked = copies.join(best, F.col(_COPY) == F.col(_BEST), "left").withColumn(flag, F.col(_BEST).isNotNull()).drop(_COPY, _BEST)
    alone = with_mark(prepare(df), F.xxhash64(key), maps, _SEVERAL).where(~F.col(_SEVERAL))
    return ranked.unionByName(alone.withColumn(flag, ~F.col(_SEVERAL) & F.col(key).isNotNull()).drop(_SEVERAL))


def latest_copies(df: DataFrame, key: str = "review_id", rank_cols: Sequence[str] = RANK_COLUMNS) -> DataFrame:
    """One row per key, the first-ranked copy, found by a single aggregation (no join)."""
    others = [c for c in df.columns if c != key and c not in rank_cols and c != ROW_REF]
    best = F.max(_rank_struct(rank_cols, others)).alias("__best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"__best.{c}").alias(c) for c in df.columns if c != key])


def superseded_copies(df: DataFrame, key: str = "review_id", rank_cols: Sequence[str] = RANK_COLUMNS) -> DataFrame:
    """Every copy except the first-ranked one per key, for audit."""
    several = with_mark(df, F.xxhash64(key), _repeated(df, key), _SEVERAL).where(F.col(_SEVERAL) | F.col(key).isNull()).drop(_SEVERAL)
    best = best_copies(several, key, rank_cols).hint("merge")
    copies = several.withColumn(_COPY, _copy_of(key_digest(key), ROW_REF))
    return copies.join(best, F.col(_COPY) == F.col(_BEST), "left_anti").drop(_COPY)


def duplicate_keys(df: DataFrame, key: str = "review_id") -> DataFrame:
    """``(key, count)`` for keys carried by more than one row."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)
