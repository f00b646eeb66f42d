"""Declarative quality rules and single-pass classification.

A rule is a rejection reason plus a violation predicate; a NULL predicate means
"no violation", so a missing value never breaks a value or date rule on its own.
``classify`` evaluates every rule in one projection and gives each row the first
reason that applies (or NULL: accepted).  Silver is the accepted rows and
quarantine the rest, so the feed is scanned once and no union, distinct or
anti-join of reject sets is needed; every row lands in exactly one of the two.

The standalone checks (``accepted_values_violations`` and friends) return the
rows one rule flags, for reporting and for callers with their own flows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.functions.sentiment import LABELS, Lexicon, with_hit_summary, with_sentiment
from revlake.functions.themes import DEFAULT_THEMES, keyword_theme
from revlake.operators.dedup import RANK_COLUMNS, ROW_REF, key_digest, mark_latest
from revlake.settings import RunSettings

DUPLICATE = "duplicate_review_id"
MISSING = "missing_critical_fields"
BAD_VALUES = "accepted_values_violation"
BAD_BOOLEAN = "boolean_validation_failed"
FUTURE = "future_date"
NULL_CRITICAL = "null_critical_columns"

# Rejection reasons in priority order: a row takes the first that applies.
REASON_PRIORITY = (DUPLICATE, MISSING, BAD_VALUES, BAD_BOOLEAN, FUTURE, NULL_CRITICAL)

# Fields a latest copy must have before it is enriched.
CRITICAL_FIELDS = ("product_id", "user_id", "review_date", "review_text")

# Columns that must never be NULL in published tables.
CRITICAL_COLUMNS = (
    "review_id",
    "product_id",
    "review_date",
    "category",
    "star_rating",
    "sentiment_label",
    "sentiment_score",
)

BOOLEAN_TEXT = ("true", "t", "yes", "y", "1", "false", "f", "no", "n", "0")


def _no_violation(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def missing_fields(df_cols: Sequence[str] | None = None) -> Column:
    """Array of the critical fields that are NULL (text: NULL or empty), in fixed order."""
    checks = []
    for name in CRITICAL_FIELDS:
        c = F.col(name)
        cond = (c.isNull() | (c == "")) if name == "review_text" else c.isNull()
        checks.append(F.when(cond, F.lit(name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def has_missing_fields() -> Column:
    cond = None
    for name in CRITICAL_FIELDS:
        c = F.col(name)
        one = (c.isNull() | (c == "")) if name == "review_text" else c.isNull()
        cond = one if cond is None else (cond | one)
    return cond


def bad_values() -> Column:
    """Rating outside 1..5, negative votes, or an unknown sentiment label (NULLs pass)."""
    return _no_violation(
        ~F.col("star_rating").between(1, 5)
        | (F.col("helpful_votes") < 0)
        | ~F.col("sentiment_label").isin(*LABELS)
    )


def bad_boolean(columns: Sequence[str]) -> Column:
    """Any listed column that is neither true nor false; NULL passes."""
    cond = F.lit(False)
    for name in columns:
        c = F.col(name)
        cond = cond | _no_violation(c.isNotNull() & c.cast("string").try_cast("boolean").isNull())
    return cond


def future_dated(as_of: Column) -> Column:
    return _no_violation(F.col("review_date") > as_of)


def null_columns(columns: Sequence[str]) -> Column:
    """Array of the listed columns that are NULL, in the given order."""
    return F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


@dataclass(frozen=True)
class Rule:
    """A rejection reason and the predicate that flags a row."""

    reason: str
    violation: Callable[[RunSettings], Column]


def default_rules(boolean_columns: Sequence[str] = ("verified_purchase",)) -> tuple[Rule, ...]:
    """The review job's rules after deduplication, in priority order."""
    return (
        Rule(MISSING, lambda s: has_missing_fields()),
        Rule(BAD_VALUES, lambda s: bad_values()),
        Rule(BAD_BOOLEAN, lambda s: bad_boolean(boolean_columns)),
        Rule(FUTURE, lambda s: future_dated(s.as_of_date())),
        Rule(NULL_CRITICAL, lambda s: any_null(CRITICAL_COLUMNS)),
    )


def classify(
    conformed: DataFrame,
    lexicon: Lexicon,
    settings: RunSettings,
    themes=DEFAULT_THEMES,
    rules: Sequence[Rule] | None = None,
    rank_cols: Sequence[str] = RANK_COLUMNS,
) -> DataFrame:
    """Rank copies, enrich latest complete copies, and give every row one ``rejection_reason``.

    Input: conformed rows with a row reference.  Output: the same rows plus
    ``sentiment_score``, ``sentiment_label``, ``keyword_theme`` (NULL for
    duplicates and rows missing critical fields) and ``rejection_reason``
    (NULL when accepted).
    """
    rules = default_rules() if rules is None else rules
    # The fold runs below the latest-copy join, once per row: filters on the
    # outcome above the join cannot be pushed into it.
    hits = "__hits"
    marked = mark_latest(conformed, "review_id", rank_cols, prepare=lambda rows: with_hit_summary(rows, lexicon, out=hits, key=ROW_REF))
    enrich = F.col("is_latest") & ~has_missing_fields()
    enriched = (
        with_sentiment(marked, lexicon, when=enrich, hits_col=hits)
        .withColumn("keyword_theme", F.when(enrich, keyword_theme(F.col("review_text"), themes)))
        .drop(hits)
    )
    reason = F.when(~F.col("is_latest"), F.lit(DUPLICATE))
    for rule in rules:
        reason = reason.when(rule.violation(settings), F.lit(rule.reason))
    return enriched.withColumn("rejection_reason", reason).drop("is_latest")


def critical_field_failures(latest: DataFrame) -> DataFrame:
    """Latest copies lacking a product, reviewer, date or text, with the failing fields listed."""
    return latest.filter(has_missing_fields()).select("review_id", missing_fields().alias("missing"))


def base_set(latest: DataFrame) -> DataFrame:
    """Latest copies that pass the critical-field test: the input of the value rules."""
    return latest.filter(~has_missing_fields())


def accepted_values_violations(base: DataFrame) -> DataFrame:
    return base.filter(bad_values()).select("review_id", "star_rating", "helpful_votes")


def future_dated_reviews(base: DataFrame, settings: RunSettings) -> DataFrame:
    return base.filter(future_dated(settings.as_of_date())).select("review_id", "review_date")


def null_critical_rows(base: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Rows with a NULL in any listed column that the input has, naming those columns."""
    present = [c for c in columns if c in base.columns]
    return base.filter(any_null(present)).select("review_id", null_columns(present).alias("null_columns"))


def boolean_text_ok(text: Column) -> Column:
    """True when ``text``, ignoring case and surrounding white space, reads as a boolean."""
    return F.lower(F.trim(text, F.lit(" \t\n\x0b\f\r"))).isin(*BOOLEAN_TEXT)


def reason_counts(quarantine: DataFrame) -> DataFrame:
    """``(rejection_reason, rows)`` for every reason that occurs."""
    return quarantine.groupBy("rejection_reason").agg(F.count(F.lit(1)).alias("rows"))


class GateError(ValueError):
    """A quality gate failed; nothing downstream may be published."""


def null_counts(tables: dict[str, DataFrame], columns: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """One row per (table, column): the number of NULLs, computed with one aggregation per table."""
    parts = []
    for name, df in tables.items():
        present = [c for c in columns if c in df.columns]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
        stack = ", ".join(f"'{c}', `{c}`" for c in present)
        parts.append(agg.selectExpr(f"'{name}' AS table_name", f"stack({len(present)}, {stack}) AS (column_name, null_count)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_no_nulls(counts_rows) -> None:
    """Raise :class:`GateError` listing every (table, column) with NULLs."""
    bad = [(r["table_name"], r["column_name"], r["null_count"]) for r in counts_rows if r["null_count"]]
    if bad:
        raise GateError("NULLs in critical columns: " + ", ".join(f"{t}.{c}={n}" for t, c, n in bad))


def _fail_where(counts: DataFrame, failed: Column, message: Column) -> DataFrame:
    """The same rows; reading them raises ``message`` if ``failed`` holds for any."""
    return counts.filter(F.when(failed, F.raise_error(message).cast("boolean")).otherwise(F.lit(True)))


def fail_on_nulls(counts: DataFrame) -> DataFrame:
    """Pass the rows of :func:`null_counts` on, failing the query if a column has NULLs."""
    message = F.concat(F.lit("NULLs in critical column "), F.concat_ws(".", "table_name", "column_name"))
    return _fail_where(counts, F.col("null_count") > 0, message)


def fail_on_imbalance(counts: DataFrame) -> DataFrame:
    """Pass the row of :func:`reconciliation` on, failing the query if it does not balance."""
    return _fail_where(counts, ~F.col("balanced"), F.lit("feed rows do not all land in exactly one of silver and quarantine"))


def reconciliation(classified: DataFrame) -> DataFrame:
    """One row proving every feed row landed in exactly one of silver or quarantine."""
    r = F.col("rejection_reason")
    agg = classified.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        # Counted independently of the classification, from the keys themselves.
        F.count_distinct(key_digest("review_id")).alias("latest_rows"),
        F.count_if(r.isNull()).alias("silver_rows"),
        F.count_if(r.isNotNull() & (r != DUPLICATE)).alias("rejected_rows"),
        F.count_if(r == DUPLICATE).alias("duplicate_rows"),
    )
    return agg.withColumn(
        "balanced",
        (F.col("latest_rows") == F.col("silver_rows") + F.col("rejected_rows"))
        & (F.col("bronze_rows") == F.col("silver_rows") + F.col("rejected_rows") + F.col("duplicate_rows")),
    )


# -- operators for callers that keep separate reject tables ---------------------------


def union_violations(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of reject tables by column name; a column one table lacks is NULL there."""
    if not frames:
        raise ValueError("union_violations needs at least one table")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def one_reason_per_row(violations: DataFrame, key: str = "review_id", priority: Sequence[str] = REASON_PRIORITY) -> DataFrame:
    """Keep one row per key: the one whose ``rejection_reason`` comes first in ``priority``.

    A partial aggregation (``min_by`` over the reason's rank), so a key with many
    violation rows never sends them all to one task.
    """
    rank = F.array_position(F.array(*[F.lit(r) for r in priority]), F.col("rejection_reason"))
    rank = F.when(rank > 0, rank).otherwise(F.lit(len(priority) + 1))
    others = [c for c in violations.columns if c != key]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(rank, F.col("rejection_reason")))
    return violations.groupBy(key).agg(best.alias("__row")).select(key, *[F.col(f"__row.{c}").alias(c) for c in others])


def exclude_rejected(df: DataFrame, rejected: DataFrame, key: str = "review_id") -> DataFrame:
    """Rows of ``df`` whose key is not among the distinct keys of ``rejected`` (an anti-join)."""
    return df.join(rejected.select(key).distinct(), on=key, how="left_anti")
