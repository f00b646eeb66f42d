"""Column builders that map raw review fields to canonical, typed values.

Every builder is a native Spark expression that never raises on dirty input,
whether or not the session runs in ANSI mode: junk becomes NULL (or the stated
default) instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters that text normalization folds into one
# space: space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

# Review dates as the feed writes them: month, day, four-digit year, with one-
# or two-digit month and day ("07 4, 2014").
MONTH_DAY_YEAR_SHAPE = "^[0-9]{1,2} [0-9]{1,2}, [0-9]{4}$"
MONTH_DAY_YEAR_PATTERN = "M d, yyyy"

INT_MIN = -2147483648
INT_MAX = 2147483647

# Separator between the parts of the review key.
KEY_SEPARATOR = "||"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def review_key(reviewer: Column | str, product: Column | str, epoch: Column | str, text: Column | str) -> Column:
    """Lower-case hex SHA-256 of the four raw fields joined by ``||``.

    NULL parts are skipped, so the key is never NULL; the epoch is written in
    decimal.  Uses the uncleaned text, so copies that differ only in white
    space get different keys.
    """
    return F.sha2(
        F.concat_ws(
            KEY_SEPARATOR,
            _c(reviewer).cast("string"),
            _c(product).cast("string"),
            _c(epoch).cast("string"),
            _c(text).cast("string"),
        ),
        256,
    )


def normalize_text(col: Column | str) -> Column:
    """NULL as empty; each run of ASCII white space becomes one space; ends trimmed.

    Other Unicode spaces (no-break, em space) are kept as they are.
    """
    return F.trim(F.regexp_replace(F.coalesce(_c(col).cast("string"), F.lit("")), ASCII_SPACE_RUN, " "))


def trim_or(col: Column | str, default: str) -> Column:
    """Trim spaces (only the space character) and replace NULL by ``default``."""
    return F.coalesce(F.trim(_c(col).cast("string")), F.lit(default))


def parse_review_date(col: Column | str) -> Column:
    """Parse ``M d, yyyy`` dates; any other shape or an impossible date gives NULL."""
    text = _c(col).cast("string")
    return F.when(text.rlike(MONTH_DAY_YEAR_SHAPE), F.try_to_date(text, MONTH_DAY_YEAR_PATTERN))


def coerce_date(col: Column | str) -> Column:
    """A date column as it is, or an ISO ``yyyy-MM-dd`` string parsed leniently."""
    return F.try_to_date(_c(col).cast("string"))


def truncate_to_int(col: Column | str) -> Column:
    """Truncate a number toward zero; NULL, non-numbers and values beyond int range give NULL."""
    as_double = _c(col).try_cast("double")
    # Spark orders NaN above every number, so NaN fails the upper bound.
    in_range = (as_double > F.lit(INT_MIN - 1.0)) & (as_double < F.lit(INT_MAX + 1.0))
    return F.when(in_range, as_double.cast("long").cast("int"))


def _int_or_null(col: Column) -> Column:
    as_long = col.try_cast("long")
    return F.when(as_long.between(INT_MIN, INT_MAX), as_long.cast("int"))


def first_helpful_vote(helpful: Column | str) -> Column:
    """First element of the ``[helpful, total]`` array, or NULL when absent, empty or beyond int range."""
    return _int_or_null(F.get(_c(helpful), 0))


def vote_text_count(vote: Column | str) -> Column:
    """Read newer-format vote text such as ``1,024`` as a whole number.

    White space around the value is ignored and commas may separate digit
    groups of three; any other form, or a value beyond int range, gives NULL.
    """
    text = F.trim(_c(vote).cast("string"), F.lit(" \t\n\x0b\f\r"))
    shaped = text.rlike("^[0-9]{1,3}(,[0-9]{3})+$") | text.rlike("^[0-9]+$")
    return F.when(shaped, _int_or_null(F.regexp_replace(text, ",", "")))


def helpful_votes(helpful: Column | str, vote: Column | str | None = None) -> Column:
    """Helpful votes: the first ``helpful`` element, else ``vote`` text when given, else 0."""
    first = F.get(_c(helpful), 0)
    from_array = F.coalesce(_int_or_null(first), F.lit(0))
    if vote is None:
        return from_array
    return F.when(first.isNotNull(), from_array).otherwise(F.coalesce(vote_text_count(vote), F.lit(0)))


def folder_after(path: Column | str, root: str) -> Column:
    """The path segment right after ``root/`` (``feeds/Electronics/...`` gives ``Electronics``); NULL if absent."""
    extracted = F.regexp_extract(_c(path), f"(?:^|/){root}/([^/]+)/", 1)
    return F.when(extracted != "", extracted)


def category_label(col: Column | str) -> Column:
    """Category names compare case-insensitively: trimmed and lower-cased; NULL is ``unknown``."""
    return F.coalesce(F.lower(F.trim(_c(col).cast("string"))), F.lit("unknown"))


def flag_or_false(col: Column | str) -> Column:
    """A boolean flag; NULL or a value that cannot be read as a boolean becomes false."""
    return F.coalesce(_c(col).try_cast("boolean"), F.lit(False))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int"))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, 0.0 when the denominator is 0 or NULL."""
    den = _c(denominator)
    return F.when(den > 0, F.try_divide(_c(numerator).cast("double"), den.cast("double"))).otherwise(F.lit(0.0))
