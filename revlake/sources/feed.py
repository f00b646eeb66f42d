"""Read review feeds: parsed feed tables, raw JSON files and raw JSON lines.

Raw feeds are JSON lines.  :func:`read_json_feed` reads them from files and
:func:`parse_feed_lines` from a table of lines, both with declared fields (no
inference pass) and malformed lines kept in ``_corrupt_record``.  Parsing is strict: a
field of the wrong JSON kind (``"4.0"`` as a string where a number belongs) is
NULL and marks the line corrupt, single-quoted or truncated lines are corrupt,
and numbers keep the distinction between integers and other numbers.  It runs
on Spark's native JSON and VARIANT functions, so parsing stays in the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.operators.dedup import ROW_REF

CORRUPT = "_corrupt_record"

# The typed fields of one review line, by JSON kind.
STRING_FIELDS = ("reviewerID", "asin", "reviewText", "summary", "reviewTime", "title", "vote")
BRONZE_FIELDS = (
    "reviewerID",
    "asin",
    "reviewText",
    "summary",
    "overall",
    "helpful",
    "reviewTime",
    "unixReviewTime",
    "verified",
    "title",
    "vote",
)

_INTEGER_SCHEMAS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_BLANK = "^[ \\t\\n\\x0B\\f\\r]*$"


def read_review_feed(spark: SparkSession, path: str, landed_col: str = "landed_at") -> DataFrame:
    """A parsed feed table (Parquet) with a stable per-row reference for tie-breaking.

    The reference orders copies by landing: among copies tied on every ranking
    column, the one that landed first ranks first, so a later identical re-send never
    displaces a kept copy.
    """
    return spread(with_landing_order(spark.read.parquet(path), landed_col))


def spread(df: DataFrame, partitions: int | None = None, by: tuple[str, ...] | None = None) -> DataFrame:
    """Spread rows over at least ``partitions`` tasks (default: the cluster's parallelism).

    A large feed scans as many splits and is left alone; a feed stored in a few
    large row groups would otherwise run all its text work in a few tasks.
    Rows are hash-partitioned on a unique key (the row reference by default),
    which is deterministic under task retries without the local sort a
    round-robin repartition needs.
    """
    target = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    keys = by if by is not None else ((ROW_REF,) if ROW_REF in df.columns else ())
    return df.repartition(target, *keys) if keys else df.repartition(target)


def _last_to_first(text: Column) -> Column:
    """Text that sorts the other way round, by code point; NULL stays NULL."""
    digits = "0123456789ABCDEF"
    return F.concat(F.translate(F.hex(text), digits, digits[::-1]), F.lit("G"))


def with_landing_order(feed: DataFrame, landed_col: str = "landed_at") -> DataFrame:
    """Add the row reference of rows read from files: its maximum is the row that ranks first.

    Rows rank by landing time, landed file and unparsed text, each ascending with NULLs
    last.  Rows tied on all three are told apart by their place in the files.
    """
    text = lambda name: _last_to_first(F.col(name).cast("string")) if name in feed.columns else F.lit(None).cast("string")
    landed = F.col(landed_col).cast("timestamp") if landed_col in feed.columns else F.lit(None).cast("timestamp")
    place = F.struct((-F.col("_metadata.row_index")).alias("i"), F.col("_metadata.file_path").alias("f"))
    return feed.withColumn(
        ROW_REF, F.struct((-F.unix_micros(landed)).alias("l"), text("drop_file").alias("d"), text(CORRUPT).alias("c"), place["i"].alias("i"), place["f"].alias("f"))
    )


def read_json_feed(spark: SparkSession, path: str) -> DataFrame:
    """Typed review fields from JSON-lines files (plain or compressed), malformed lines kept with their text."""
    return parse_feed_lines(spark.read.text(path).select(F.col("_metadata.file_path").alias("source_path"), F.col("value").alias("line")))


def is_blank(line: Column) -> Column:
    return F.coalesce(line, F.lit("")).rlike(_BLANK)


def parsed_object(line: Column) -> Column:
    """The line as a VARIANT when it is exactly one JSON object, else NULL.

    The parser stops after the first value.  Text behind it shows when the line stands
    inside an array, unless it closes that array; lines that may do so are parsed again
    as the value of an object, which such text breaks.
    """
    closes = line.rlike(r"\}[ \t\n\x0B\f\r]*\]")
    whole = ~closes | F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit("}"))).isNotNull()
    alone = lambda listed: F.when(F.variant_get(listed, "$[1]", "variant").isNull() & whole, F.variant_get(listed, "$[0]", "variant"))
    listed = F.when(F.ltrim(line, F.lit(" \t\n\x0b\f\r")).startswith("{"), F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))))
    return F.get(F.transform(F.array(listed), alone), F.lit(0))


def value_kind(schema: Column, raw: Column) -> Column:
    """JSON kind of one value from its variant schema and raw text.

    One of array, boolean, integer (no fraction or exponent), null, number,
    object, string.
    """
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(raw.rlike("[.eE]"), F.lit("number"))
        .otherwise(F.lit("integer"))
    )


def _field_parts(v: Column, raw_map: Column, name: str) -> tuple[Column, Column, Column]:
    sub = F.variant_get(v, f"$.{name}", "variant")
    schema = F.schema_of_variant(sub)
    raw = F.try_element_at(raw_map, F.lit(name))
    return sub, schema, raw


def parse_feed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed review fields from a table of raw JSON lines, strictly by JSON kind.

    Blank lines are dropped.  A line that is not one JSON object yields NULL
    fields; a field of another JSON kind is NULL.  Either way the line is kept
    in ``_corrupt_record``.  Other columns of ``lines`` are kept in front.
    """
    line = F.col(line_col)
    keep = [c for c in lines.columns if c != line_col]
    v = parsed_object(line)
    raw_map = F.from_json(line, "map<string,string>")
    staged = lines.filter(~is_blank(line)).select(*keep, line.alias("__line"), v.alias("__v"), raw_map.alias("__raw"))
    v, raw_map = F.col("__v"), F.col("__raw")

    values, mismatches = {}, []
    for name in BRONZE_FIELDS:
        sub, schema, raw = _field_parts(v, raw_map, name)
        kind = value_kind(schema, raw)
        if name in STRING_FIELDS:
            ok = kind == "string"
            value = F.when(ok, F.variant_get(sub, "$", "string"))
        elif name == "overall":
            ok = kind.isin("integer", "number")
            value = F.when(ok, raw.try_cast("double"))
        elif name == "unixReviewTime":
            ok = (kind == "integer") & raw.try_cast("long").isNotNull()
            value = F.when(ok, raw.try_cast("long"))
        elif name == "verified":
            ok = kind == "boolean"
            value = F.when(ok, F.variant_get(sub, "$", "boolean"))
        else:  # helpful: an array of integers (NULL elements allowed)
            elem = F.regexp_extract(schema, "^ARRAY<(.*)>$", 1)
            ok = (kind == "array") & (elem.isin(*_INTEGER_SCHEMAS, "VOID")) & ~raw.rlike("[.eE]")
            value = F.when(ok, F.try_variant_get(sub, "$", "array<bigint>"))
        values[name] = value
        mismatches.append(F.coalesce(kind.isin("null") | ok, kind.isNull()))

    all_ok = mismatches[0]
    for m in mismatches[1:]:
        all_ok = all_ok & m
    corrupt = F.when(v.isNull() | ~all_ok, F.col("__line"))
    return staged.select(*keep, *[values[n].alias(n) for n in BRONZE_FIELDS], corrupt.alias(CORRUPT))


def corrupt_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are not blank and are not exactly one JSON object, unchanged."""
    line = F.col(line_col)
    return lines.filter(~is_blank(line) & parsed_object(line).isNull())


def field_kinds(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per top-level field of the object lines: the sorted JSON kinds seen and how many lines carry it."""
    line = F.col(line_col)
    v = parsed_object(line)
    objects = lines.select(v.alias("v"), F.from_json(line, "map<string,variant>").alias("m"), F.from_json(line, "map<string,string>").alias("r")).filter(
        F.col("v").isNotNull()
    )
    entries = objects.select(F.explode("m").alias("field", "value"), "r")
    kinds = entries.select(
        "field", value_kind(F.schema_of_variant("value"), F.try_element_at(F.col("r"), F.col("field"))).alias("kind")
    )
    return kinds.groupBy("field").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"),
        F.count(F.lit(1)).alias("lines"),
    )


def boolean_flag_violations(lines: DataFrame, field: str = "verified", line_col: str = "line", keys=("drop_file", "line_no")) -> DataFrame:
    """Object lines whose flag is non-null and neither a JSON boolean nor a boolean word."""
    from revlake.operators.rules import boolean_text_ok

    line = F.col(line_col)
    objects = lines.select(*keys, line.alias("__line"), parsed_object(line).alias("v"), F.from_json(line, "map<string,string>").alias("r")).filter(F.col("v").isNotNull())
    value = F.variant_get(F.col("v"), f"$.{field}", "variant")
    text = F.try_element_at(F.col("r"), F.lit(field))
    kind = value_kind(F.schema_of_variant(value), text)
    # The parser writes numbers its own way; the line has the digits as they were given.
    written = F.regexp_extract_all(F.col("__line"), F.lit(f'"{re.escape(field)}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    number = F.get(F.filter(written, lambda x: x.try_cast("double") == text.try_cast("double")), F.lit(0))
    text = F.when(kind.isin("integer", "number"), F.coalesce(number, text)).otherwise(text)
    return objects.filter(~kind.isin("null", "boolean")).select(*keys, text.alias("verified_text")).filter(~boolean_text_ok(F.col("verified_text")))
