"""Corrections to a published lakehouse: withdraw feed rows, and bring gold up to date.

Feed rows that must go (faulty files, reviewers who asked for deletion) leave bronze.  The
other copies of the same reviews are judged again, so a copy that a withdrawn one had
displaced comes back; no other review is looked at.  Only files that hold such reviews are
written anew, and only the groups of the gold tables that changed are computed again.
All tables change at once, after the gates have passed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.functions.sentiment import Lexicon
from revlake.functions.themes import DEFAULT_THEMES
from revlake.operators import marts, rules
from revlake.operators.conform import DEFAULT_FIELDS, FeedFields, clean_canonical, conform
from revlake.operators.dedup import latest_copies
from revlake.operators.key_marks import having, parted
from revlake.plans.lakehouse import check_silver, read_bronze, register_gold, row_counts, write_gold
from revlake.plans.review_flow import CARRIED, conformed_feed
from revlake.settings import RunSettings
from revlake.sources.layers import quarantine_rows, silver_rows
from revlake.sources.versions import TableVersions

#: What the gold tables take from a silver row. The text is not among them.
_MEASURED = tuple(dict.fromkeys((*marts.FACT_COLUMNS, "product_title", "keyword_theme")))

#: Epoch seconds of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def changed_reviews(before: DataFrame, after: DataFrame) -> DataFrame:
    """Silver rows, of either side, of every review that gold shows differently or on one side only."""
    old = before.select("review_id", F.struct(*_MEASURED).alias("old"))
    new = after.select("review_id", F.struct(*_MEASURED).alias("new"))
    differing = old.join(new, "review_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return differing.select(F.explode(F.array("old", "new")).alias("x")).where("x IS NOT NULL").select("x.*")


def refresh_gold(tables: TableVersions, silver: DataFrame, changed: DataFrame) -> dict[str, list[str]]:
    """New files of the gold tables, unpublished, with every group of the ``changed`` silver rows computed again.

    Groups that no longer have reviews go.  Tables without a changed group keep their files.
    """
    written = {}
    for name, keys in marts.GOLD_KEYS.items():
        groups = changed.select(*keys).distinct()
        if not groups.isEmpty():
            # Rows are aggregated before the exact join, so that few of them are moved.
            rebuilt = marts.gold_table(name, parted(silver, groups, keys)[0]).join(groups, list(keys), "left_semi")
            written[name] = tables.replace(name, groups, rebuilt)
    return written


def gold_changes(before: TableVersions, after: TableVersions) -> DataFrame:
    """How many rows of each gold table are new, changed, gone and as before, from one version to the other."""
    found = []
    old_files, new_files = before.files(), after.files()
    for name, keys in marts.GOLD_KEYS.items():
        rows = lambda files, side: after.read_files(files[name]).select(*keys, F.struct("*").alias(side))
        both = rows(old_files, "old").join(rows(new_files, "new"), list(keys), "full")
        old, new, same = F.col("old").isNotNull(), F.col("new").isNotNull(), F.col("old").eqNullSafe(F.col("new"))
        counts = {"row_count": new, "inserted_rows": new & ~old, "updated_rows": old & new & ~same, "deleted_rows": old & ~new, "unchanged_rows": same}
        found.append(both.agg(*(F.count_if(which).alias(column) for column, which in counts.items())).select(F.lit(name).alias("table_name"), *counts))
    return reduce(DataFrame.unionByName, found)


def publish_silver(tables: TableVersions, silver: DataFrame) -> int | None:
    """Publish a silver table that is kept elsewhere, with its gold tables; the new version, or none if nothing changed.

    The first time all gold is built; from then on only the groups that changed.
    """
    written = tables.write("silver", silver)
    new = tables.read_files(written)
    check_silver(new)
    if not tables.files():
        version = tables.publish({"silver": written} | write_gold(tables, new))
    else:
        changed = tables.read_files(tables.write("changed", changed_reviews(tables.read("silver"), new)))
        if changed.isEmpty():
            return None
        version = tables.publish({"silver": written} | refresh_gold(tables, new, changed))
    register_gold(tables)
    return version


def _matching(rows: DataFrame, wanted: Column | DataFrame) -> DataFrame:
    return having(rows, wanted, wanted.columns) if isinstance(wanted, DataFrame) else rows.where(wanted)


def withdraw(
    tables: TableVersions,
    unwanted: Column | DataFrame,
    settings: RunSettings,
    lexicon: Lexicon,
    themes=DEFAULT_THEMES,
    fields: FeedFields = DEFAULT_FIELDS,
) -> int | None:
    """Remove the ``unwanted`` bronze rows from every layer; the new version, or none if there are none.

    They are given by a condition or by a table of keys under their column names.  The
    result is what a run without these rows gives.  Rows for which the condition is NULL
    stay, as do rows with a NULL key.  Raises :class:`rules.GateError`, and publishes nothing, if the layers would
    not balance or silver would break a rule.
    """
    gone = conformed_feed(_matching(read_bronze(tables), unwanted), fields).select("review_id").distinct()
    gone = tables.read_files(tables.write("withdrawn", gone))
    if gone.isEmpty():
        return None
    written = {"bronze": tables.replace("bronze", unwanted)}

    others = having(conformed_feed(read_bronze(tables, written["bronze"]), fields), gone, ["review_id"])
    others = tables.read_files(tables.write("others", others))
    judged = tables.read_files(tables.write("classified", rules.classify(others, lexicon, settings, themes)))
    written["silver"] = tables.replace("silver", gone, silver_rows(judged, settings))
    written["quarantine"] = tables.replace("quarantine", gone, quarantine_rows(judged, settings))

    rows = {name: tables.read_files(files) for name, files in written.items()}
    counts = {name: table.count() for name, table in rows.items()}
    if counts["bronze"] != counts["silver"] + counts["quarantine"]:
        raise rules.GateError(f"row counts do not reconcile: {counts}")
    if not _matching(rows["bronze"], unwanted).isEmpty():
        raise rules.GateError("rows to withdraw are left in bronze")
    check_silver(rows["silver"])

    measured = lambda silver: having(silver.select(*_MEASURED), gone, ["review_id"])
    changed = changed_reviews(measured(tables.read("silver")), measured(rows["silver"]))
    version = tables.publish(written | refresh_gold(tables, rows["silver"], tables.read_files(tables.write("changed", changed))))
    register_gold(tables)
    return version


def replay_undated(tables: TableVersions, settings: RunSettings, lexicon: Lexicon, themes=DEFAULT_THEMES, fields: FeedFields = DEFAULT_FIELDS) -> DataFrame:
    """Judge quarantined reviews without a readable date again, dated by their epoch time.

    Returns the replayed reviews with their outcome.  Those that now pass move to silver
    and gold; the others stay in quarantine with their new date and reason.  Superseded
    copies stay where they are.
    """
    undated = tables.read("quarantine").where((F.col("rejection_reason") == rules.MISSING) & F.col("review_date").isNull()).select("review_id", "rejection_reason")
    epochs = read_bronze(tables).where(F.col(fields.epoch).isNotNull())
    copies = having(conform(epochs, fields, carry=(*CARRIED, fields.epoch)), undated.select("review_id"), ["review_id"])
    seconds = F.col(fields.epoch)
    in_calendar = seconds.between(FIRST_SECOND, LAST_SECOND)
    dated = latest_copies(copies).withColumn("review_date", F.when(in_calendar, F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))))
    judged = rules.classify(clean_canonical(dated, carry=[name for name in CARRIED if name in dated.columns]), lexicon, settings, themes)
    judged = tables.read_files(tables.write("classified", judged))
    outcome = judged.select("review_id", "review_date", "star_rating", "rejection_reason")
    released = silver_rows(judged, settings)
    if judged.where("review_date IS NOT NULL").isEmpty():
        return outcome

    replayed = judged.select("review_id", F.lit(rules.MISSING).alias("rejection_reason"))
    before = tables.files()
    written = {"silver": before["silver"] + tables.write("silver", released)}
    written["quarantine"] = tables.replace("quarantine", replayed, quarantine_rows(judged, settings))
    silver = tables.read_files(written["silver"])
    counts = [table.count() for table in (tables.read("bronze"), silver, tables.read_files(written["quarantine"]))]
    if counts[0] != counts[1] + counts[2]:
        raise rules.GateError(f"rows of bronze, silver and quarantine do not reconcile: {counts}")
    check_silver(silver)
    tables.publish(written | refresh_gold(tables, silver, released))
    register_gold(tables)
    return outcome


def silver_changes(before: TableVersions, after: TableVersions) -> DataFrame:
    """Reviews whose silver row was removed, added or replaced by another, with their values afterwards."""
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    shown = F.struct("star_rating", "helpful_votes", "review_date")

    def rows(version: TableVersions, *values: Column) -> DataFrame:
        silver = version.read("silver")
        # Texts are compared by digest, so that they need not be moved.
        others = [name for name in silver.columns if name != "review_text"]
        return silver.select("review_id", F.md5(F.to_json(F.struct(*others, F.md5("review_text").alias("text")), exact)).alias("print"), *values)

    old = rows(before).withColumnRenamed("print", "old")
    new = rows(after, shown.alias("new"))
    both = old.join(new, "review_id", "full").where(~F.col("old").eqNullSafe(F.col("print")))
    change = F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").otherwise("replaced")
    return both.select("review_id", change.alias("change"), "new.star_rating", "new.helpful_votes", "new.review_date")


def count_changes(before: TableVersions, after: TableVersions) -> DataFrame:
    """The row count of each table in both versions."""
    old = row_counts(before).withColumnRenamed("row_count", "rows_before")
    return old.join(row_counts(after).withColumnRenamed("row_count", "rows_after"), "table_name")
