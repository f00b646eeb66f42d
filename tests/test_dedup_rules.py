import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlake.functions.sentiment import Lexicon
from revlake.operators import dedup, rules
from revlake.operators.conform import clean_canonical
from revlake.settings import RunSettings

SETTINGS = RunSettings(run_id="test-run", run_ts=dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), as_of=dt.date(2025, 1, 1))
LEXICON = Lexicon(words={"good": 60, "bad": -60}, intensifiers={}, negators=frozenset({"not"}))

CANON = (
    "review_id string, product_id string, user_id string, review_text string, review_title string, star_rating double,"
    " helpful_votes bigint, review_date string, category string, product_title string, verified boolean"
)


def canonical(spark, rows):
    return dedup.with_row_ref(clean_canonical(spark.createDataFrame(rows, CANON)), from_files=False)


def row(rid="r1", date="2024-01-01", stars=4.0, votes=1, text="good", product="p1", user="u1", title="t"):
    return (rid, product, user, text, title, stars, votes, date, "electronics", "item", True)


def test_latest_copy_wins(spark):
    df = canonical(spark, [row("r1", "2014-07-14"), row("r1", "2015-07-14"), row("r2", "2014-01-01")])
    latest = {r.review_id: r.review_date for r in dedup.latest_copies(df).collect()}
    assert latest == {"r1": dt.date(2015, 7, 14), "r2": dt.date(2014, 1, 1)}
    superseded = dedup.superseded_copies(df).collect()
    assert [(r.review_id, r.review_date) for r in superseded] == [("r1", dt.date(2014, 7, 14))]


def test_null_dates_rank_last_and_ties_break_by_rating(spark):
    df = canonical(spark, [row("r1", None, 5.0), row("r1", "2014-01-01", 1.0), row("r2", "2014-01-01", 2.0), row("r2", "2014-01-01", 3.0)])
    latest = {r.review_id: (r.review_date, r.star_rating) for r in dedup.latest_copies(df).collect()}
    assert latest == {"r1": (dt.date(2014, 1, 1), 1), "r2": (dt.date(2014, 1, 1), 3)}


def test_exact_copies_keep_exactly_one(spark):
    df = canonical(spark, [row("r1")] * 5)
    marked = dedup.mark_latest(df).collect()
    assert sum(r.is_latest for r in marked) == 1
    assert len(dedup.superseded_copies(df).collect()) == 4


def test_choice_does_not_depend_on_partitioning(spark):
    rows = [row("r1", "2024-01-0%d" % (i % 3 + 1), float(i % 5), i % 4, title=f"t{i % 7}") for i in range(40)]
    df = canonical(spark, rows)
    one = dedup.latest_copies(df.repartition(1)).drop(dedup.ROW_REF).collect()
    many = dedup.latest_copies(df.repartition(7)).drop(dedup.ROW_REF).collect()
    assert one == many


def test_duplicate_keys(spark):
    df = canonical(spark, [row("r1"), row("r1"), row("r2")])
    assert [(r.review_id, r["count"]) for r in dedup.duplicate_keys(df).collect()] == [("r1", 2)]


def classify(spark, rows):
    out = rules.classify(canonical(spark, rows), LEXICON, SETTINGS).collect()
    return sorted((r.review_id, r.review_date, r.rejection_reason) for r in out)


def test_reason_priority(spark):
    out = classify(
        spark,
        [
            row("ok"),
            row("missing", product=None),
            row("empty", text="   "),
            row("stars", stars=6.0, date="2030-01-01"),
            row("zero", stars=0.5),
            row("votes", votes=-1),
            row("future", date="2025-01-02"),
            row("today", date="2025-01-01"),
            row("nullstar", stars=None),
            row("baddate", date="2020-02-30"),
        ],
    )
    reasons = {rid: reason for rid, _, reason in out}
    assert reasons == {
        "ok": None,
        "missing": "missing_critical_fields",
        "empty": "missing_critical_fields",
        "stars": "accepted_values_violation",
        "zero": "accepted_values_violation",
        "votes": "accepted_values_violation",
        "future": "future_date",
        "today": None,
        "nullstar": "null_critical_columns",
        "baddate": "missing_critical_fields",
    }


def test_invalid_latest_copy_displaces_valid_older_copy(spark):
    out = classify(spark, [row("r1", "2024-01-01"), row("r1", "2030-01-01")])
    assert [reason for _, _, reason in out] == ["duplicate_review_id", "future_date"]


def test_reconciliation_balances(spark):
    df = rules.classify(canonical(spark, [row("a"), row("a"), row("b", product=None), row("c")]), LEXICON, SETTINGS)
    r = rules.reconciliation(df).collect()[0]
    assert (r.bronze_rows, r.latest_rows, r.silver_rows, r.rejected_rows, r.duplicate_rows, r.balanced) == (4, 3, 2, 1, 1, True)


def test_checks_on_base_set(spark):
    latest = dedup.latest_copies(canonical(spark, [row("a", product=None, user=None), row("b", stars=7.0), row("c", date="2026-01-01")]))
    missing = {r.review_id: r.missing for r in rules.critical_field_failures(latest).collect()}
    assert missing == {"a": ["product_id", "user_id"]}
    base = rules.base_set(latest)
    assert [r.review_id for r in rules.future_dated_reviews(base, SETTINGS).collect()] == ["c"]
    nulls = rules.null_critical_rows(base.withColumn("sentiment_label", F.lit(None).cast("string")))
    assert sorted(r.review_id for r in nulls.collect()) == ["b", "c"]


def test_boolean_domain(spark):
    df = spark.createDataFrame([("yes",), ("maybe",), (None,), ("",), ("0",)], "flag string")
    flagged = [r.flag for r in df.filter(rules.bad_boolean(["flag"])).collect()]
    assert flagged == ["maybe", ""]


def test_null_gate_raises(spark):
    df = spark.createDataFrame(
        [("k7", "kettle", "2022-08-19", "garden", None, "neutral", 0.04), ("k8", "rake", None, "garden", 2, "negative", -0.3)],
        "review_id string, product_id string, review_date string, category string, star_rating int, sentiment_label string, sentiment_score double",
    )
    counts = rules.null_counts({"silver": df}).collect()
    assert {(r.column_name, r.null_count) for r in counts if r.null_count} == {("star_rating", 1), ("review_date", 1)}
    with pytest.raises(ValueError):
        rules.assert_no_nulls(counts)


def test_quarantine_tag(spark):
    from revlake.sources.layers import tag_quarantine

    df = spark.createDataFrame([("k9", "blunt blade")], "review_id string, review_text string")
    out = tag_quarantine(df, "missing_critical_fields", SETTINGS).collect()[0]
    assert out.rejection_reason == "missing_critical_fields" and out.pipeline_run_id == "test-run"


def test_union_one_reason_and_exclusion(spark):
    a = spark.createDataFrame([("r1", "missing_critical_fields", "x")], "review_id string, rejection_reason string, note string")
    b = spark.createDataFrame([("r1", "future_date"), ("r2", "future_date")], "review_id string, rejection_reason string")
    union = rules.union_violations([a, b])
    assert union.count() == 3 and set(union.columns) == {"review_id", "rejection_reason", "note"}
    one = {r.review_id: r.rejection_reason for r in rules.one_reason_per_row(union).collect()}
    assert one == {"r1": "missing_critical_fields", "r2": "future_date"}
    reviews = spark.createDataFrame([("r1",), ("r2",), ("r3",)], "review_id string")
    assert [r.review_id for r in rules.exclude_rejected(reviews, union).collect()] == ["r3"]


def test_gate_queries_fail_on_nulls_and_imbalance(spark):
    clean = spark.createDataFrame([("a", "b")], "review_id string, category string")
    counts = rules.fail_on_nulls(rules.null_counts({"silver": clean}))
    assert {(r.column_name, r.null_count) for r in counts.collect()} == {("review_id", 0), ("category", 0)}
    holed = spark.createDataFrame([("a", None)], "review_id string, category string")
    with pytest.raises(Exception, match="silver.category"):
        rules.fail_on_nulls(rules.null_counts({"silver": holed})).collect()

    split = spark.createDataFrame([("a", None), ("a", rules.DUPLICATE)], "review_id string, rejection_reason string")
    assert rules.fail_on_imbalance(rules.reconciliation(split)).collect()[0].balanced
    twice = spark.createDataFrame([("a", None), ("a", None)], "review_id string, rejection_reason string")
    with pytest.raises(Exception, match="exactly one"):
        rules.fail_on_imbalance(rules.reconciliation(twice)).collect()


def test_latest_copies_are_named_by_short_digests(spark):
    rows = [("k" * 200, "a"), ("k" * 200, "b"), (None, "c")]
    df = dedup.with_row_ref(spark.createDataFrame(rows, "review_id string, review_title string"))
    best = [row[0] for row in dedup.best_copies(df, rank_cols=["review_title"]).collect()]
    assert sorted(len(copy.key) for copy in best if copy) == [16] and best.count(None) == 1
    marked = dedup.mark_latest(df, rank_cols=["review_title"]).collect()
    assert {row.review_title: row.is_latest for row in marked} == {"a": False, "b": True, "c": False}


def test_only_reviews_with_several_copies_are_ranked(spark, monkeypatch):
    rows = spark.range(2000).select(
        F.when(F.col("id") == 7, None).otherwise(F.when(F.col("id") < 20, "again").otherwise(F.col("id").cast("string"))).alias("review_id"),
        F.col("id").cast("int").alias("star_rating"),
    )
    ranked, best_copies = [], dedup.best_copies
    monkeypatch.setattr(dedup, "best_copies", lambda df, *how: ranked.append(df) or best_copies(df, *how))
    latest = dedup.mark_latest(dedup.with_row_ref(rows, from_files=False), rank_cols=["star_rating"]).where("is_latest").collect()
    assert sorted(row.star_rating for row in latest) == list(range(19, 2000))
    assert 19 <= ranked[0].count() < 100
