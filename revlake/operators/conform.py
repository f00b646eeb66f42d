"""Map raw feed records to the canonical review schema, then clean and derive.

``map_to_canonical`` renames and parses the source fields (the review key, the
date, helpful votes, the category); ``clean_canonical`` normalizes text, coerces
types and adds derived columns.  ``conform`` runs both as a few wide projections
and never changes the row count.

The source field names are a :class:`FeedFields` spec, so feeds that use other
names (or carry votes as text) need no code change.  Optional fields that a feed
lacks act as NULL columns; missing required fields fail before any row is read.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.functions import conform as C

CANONICAL_COLUMNS = (
    "review_id",
    "product_id",
    "user_id",
    "review_text",
    "review_title",
    "star_rating",
    "helpful_votes",
    "review_date",
    "category",
    "product_title",
    "verified_purchase",
    "review_length",
    "title_length",
    "review_year",
    "review_month",
    "review_week",
    "helpful_vote_ratio",
)

CANONICAL_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("review_title", T.StringType()),
        T.StructField("star_rating", T.IntegerType()),
        T.StructField("helpful_votes", T.IntegerType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("verified_purchase", T.BooleanType()),
        T.StructField("review_length", T.IntegerType()),
        T.StructField("title_length", T.IntegerType()),
        T.StructField("review_year", T.IntegerType()),
        T.StructField("review_month", T.IntegerType()),
        T.StructField("review_week", T.IntegerType()),
        T.StructField("helpful_vote_ratio", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class FeedFields:
    """Names of the source fields the mapping reads.

    ``category_path``/``category_root`` take the category from a path column
    (the folder after ``feeds/``).  A feed without that column, or read with
    ``category_path=None``, has one category for the whole run: ``category``.  ``vote`` names a text field of helpful votes used
    when the ``helpful`` array is missing.
    """

    reviewer: str = "reviewerID"
    product: str = "asin"
    text: str = "reviewText"
    rating: str = "overall"
    review_time: str = "reviewTime"
    summary: str = "summary"
    helpful: str = "helpful"
    epoch: str = "unixReviewTime"
    verified: str = "verified"
    title: str = "title"
    vote: str | None = None
    category_path: str | None = "drop_file"
    category_root: str = "feeds"
    category: str | None = "electronics"

    def required(self) -> tuple[str, ...]:
        return (self.reviewer, self.product, self.text, self.rating, self.review_time)

    def optional(self) -> tuple[str, ...]:
        opt = [self.summary, self.helpful, self.epoch, self.verified, self.title]
        if self.vote:
            opt.append(self.vote)
        return tuple(opt)


DEFAULT_FIELDS = FeedFields()

_OPTIONAL_TYPES = {
    "summary": T.StringType(),
    "helpful": T.ArrayType(T.LongType()),
    "epoch": T.LongType(),
    "verified": T.BooleanType(),
    "title": T.StringType(),
    "vote": T.StringType(),
}


class MissingColumnsError(ValueError):
    """Raised when a DataFrame lacks columns a stage needs."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"missing required columns: {', '.join(self.missing)}")


def source_field_presence(df: DataFrame, fields: FeedFields = DEFAULT_FIELDS) -> list[tuple[str, bool, bool]]:
    """``(field, required, present)`` for every source field, from the schema alone (no job runs)."""
    names = set(df.columns)
    out = [(f, True, f in names) for f in fields.required()]
    out += [(f, False, f in names) for f in fields.optional()]
    return out


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail, naming every absent column (case-sensitive), without reading any rows."""
    names = set(df.columns)
    missing = [c for c in columns if c not in names]
    if missing:
        raise MissingColumnsError(missing)


def _field(df: DataFrame, name: str | None, kind: str) -> Column:
    if name and name in df.columns:
        return F.col(name)
    return F.lit(None).cast(_OPTIONAL_TYPES[kind])


def map_to_canonical(df: DataFrame, fields: FeedFields = DEFAULT_FIELDS, carry: Sequence[str] = ()) -> DataFrame:
    """Rename and parse the source fields into canonical columns (one row per input row)."""
    require_columns(df, fields.required())
    if fields.category_path and fields.category_path in df.columns:
        category = C.folder_after(F.col(fields.category_path), fields.category_root)
    else:
        category = F.lit(fields.category).cast("string")
    vote = _field(df, fields.vote, "vote") if fields.vote else None
    return df.select(
        C.review_key(F.col(fields.reviewer), F.col(fields.product), _field(df, fields.epoch, "epoch"), F.col(fields.text)).alias(
            "review_id"
        ),
        F.col(fields.product).cast("string").alias("product_id"),
        F.col(fields.reviewer).cast("string").alias("user_id"),
        F.col(fields.text).cast("string").alias("review_text"),
        _field(df, fields.summary, "summary").cast("string").alias("review_title"),
        F.col(fields.rating).alias("star_rating"),
        C.helpful_votes(_field(df, fields.helpful, "helpful"), vote).alias("helpful_votes"),
        C.parse_review_date(F.col(fields.review_time)).alias("review_date"),
        category.alias("category"),
        _field(df, fields.title, "title").cast("string").alias("product_title"),
        _field(df, fields.verified, "verified").alias("verified_purchase"),
        *[F.col(c) for c in carry],
    )


def clean_canonical(df: DataFrame, carry: Sequence[str] | None = None) -> DataFrame:
    """Normalize canonical columns and add derived ones; the row count never changes.

    Accepts canonical input whose ``review_date`` is a date or an ISO string and
    whose optional columns may be absent.  Columns named in ``carry`` (by
    default every non-canonical column) are kept after the canonical ones.
    """
    cols = set(df.columns)

    def col_or_null(name: str, dtype: T.DataType) -> Column:
        return F.col(name) if name in cols else F.lit(None).cast(dtype)

    review_date = col_or_null("review_date", T.DateType())
    if "review_date" in cols and not isinstance(df.schema["review_date"].dataType, T.DateType):
        review_date = C.coerce_date(review_date)
    verified_src = "verified_purchase" if "verified_purchase" in cols else "verified"
    if carry is None:
        carry = [c for c in df.columns if c not in CANONICAL_COLUMNS and c != "verified"]

    first = df.select(
        col_or_null("review_id", T.StringType()).cast("string").alias("review_id"),
        col_or_null("product_id", T.StringType()).cast("string").alias("product_id"),
        col_or_null("user_id", T.StringType()).cast("string").alias("user_id"),
        C.normalize_text(col_or_null("review_text", T.StringType())).alias("review_text"),
        C.trim_or(col_or_null("review_title", T.StringType()), "").alias("review_title"),
        C.truncate_to_int(col_or_null("star_rating", T.DoubleType())).alias("star_rating"),
        F.coalesce(C._int_or_null(col_or_null("helpful_votes", T.LongType())), F.lit(0)).alias("helpful_votes"),
        review_date.alias("review_date"),
        C.category_label(col_or_null("category", T.StringType())).alias("category"),
        C.trim_or(col_or_null("product_title", T.StringType()), "unknown").alias("product_title"),
        C.flag_or_false(col_or_null(verified_src, T.BooleanType())).alias("verified_purchase"),
        *[F.col(c) for c in carry],
    )
    return first.select(
        *CANONICAL_COLUMNS[:11],
        F.char_length("review_text").alias("review_length"),
        F.char_length("review_title").alias("title_length"),
        F.year("review_date").alias("review_year"),
        F.month("review_date").alias("review_month"),
        F.weekofyear("review_date").alias("review_week"),
        C.safe_ratio(F.col("helpful_votes"), F.char_length("review_text")).alias("helpful_vote_ratio"),
        *carry,
    )


def conform(df: DataFrame, fields: FeedFields = DEFAULT_FIELDS, carry: Sequence[str] = ()) -> DataFrame:
    """Raw feed rows to canonical cleaned rows with derived columns, plus ``carry`` columns."""
    carry = [c for c in carry if c in df.columns]
    return clean_canonical(map_to_canonical(df, fields, carry), carry=carry)
