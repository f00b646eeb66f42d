"""Withdrawn rows and refreshed gold tables against runs that never had the rows."""

import pytest
from pyspark.sql import functions as F

from revlake import jobs
from revlake.operators.rules import GateError
from revlake.plans import corrections, lakehouse
from revlake.settings import REPLAY_RUN
from revlake.sources.versions import TableVersions
from tests.conftest import data_dir

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def feed(spark):
    return spark.read.parquet(jobs.table_path(data_dir(FOLDER), "review_feed"))


@pytest.fixture(scope="module")
def lexicon(spark):
    return jobs.lexicon(spark, data_dir(FOLDER))


def assert_same_tables(found, expected, names=lakehouse.TABLES):
    for name in names:
        rows, wanted = found.read(name), expected.read(name)
        assert rows.exceptAll(wanted.select(*rows.columns)).isEmpty() and wanted.exceptAll(rows.select(*wanted.columns)).isEmpty(), name


def test_withdrawn_rows_leave_no_trace(spark, scratch, feed, lexicon):
    tables = lakehouse.run_feed(feed, f"{scratch}/all", REPLAY_RUN, lexicon)
    unwanted = F.col("reviewerID").endswith("7")
    assert corrections.withdraw(tables, unwanted, REPLAY_RUN, lexicon) == 1
    assert_same_tables(tables, lakehouse.run_feed(feed.where(~F.coalesce(unwanted, F.lit(False))), f"{scratch}/without", REPLAY_RUN, lexicon))
    assert corrections.withdraw(tables, unwanted, REPLAY_RUN, lexicon) is None


def test_withdrawn_files_bring_displaced_copies_back(spark, scratch, lexicon):
    # Made-up copies of one review: the later file raised its votes, or broke its rating.
    row = {"reviewerID": "RVD1", "asin": "PAN3", "reviewText": "Heats evenly", "reviewTime": "02 3, 2020", "unixReviewTime": 1580688000}
    rows = [
        {**row, "overall": 4.0, "helpful": [1, 1], "drop_file": "feeds/Home/1/a"},
        {**row, "overall": 4.0, "helpful": [9, 9], "drop_file": "feeds/Home/2/b"},
        {**row, "asin": "PAN4", "overall": 3.0, "helpful": [0, 0], "drop_file": "feeds/Home/1/a"},
        {**row, "asin": "PAN4", "overall": 6.0, "helpful": [0, 0], "drop_file": "feeds/Home/2/b"},
        {**row, "asin": "PAN5", "overall": 5.0, "helpful": [0, 0], "drop_file": "feeds/Home/2/b"},
    ]
    schema = "reviewerID string, asin string, reviewText string, reviewTime string, unixReviewTime long, overall double, helpful array<long>, drop_file string"
    tables = lakehouse.run_feed(spark.createDataFrame(rows, schema), scratch, REPLAY_RUN, lexicon)
    before = TableVersions(spark, scratch, at=tables.version())
    files = spark.createDataFrame([("feeds/Home/2/b",)], "drop_file string")
    corrections.withdraw(tables, files, REPLAY_RUN, lexicon)
    found = {(r.change, r.star_rating, r.helpful_votes) for r in corrections.silver_changes(before, tables).collect()}
    assert found == {("replaced", 4, 1), ("added", 3, 0), ("removed", None, None)}
    assert tables.read("bronze").count() == tables.read("silver").count() == 2


def test_replayed_reviews_move_to_silver_once(spark, scratch, lexicon):
    # Made-up reviews without a readable date: one passes with its epoch time, one has six stars, one no epoch.
    row = {"asin": "POT1", "reviewText": "Lid fits well", "reviewTime": "soon", "helpful": [2, 2], "drop_file": "feeds/Home/1/a"}
    rows = [
        {**row, "reviewerID": "RVE1", "overall": 4.0, "unixReviewTime": 1580688000},
        {**row, "reviewerID": "RVE1", "overall": 3.0, "unixReviewTime": 1580688000},
        {**row, "reviewerID": "RVE2", "overall": 6.0, "unixReviewTime": 1580688000},
        {**row, "reviewerID": "RVE3", "overall": 4.0, "unixReviewTime": None},
        {**row, "reviewerID": "RVE4", "overall": 4.0, "unixReviewTime": 10**17},
    ]
    schema = "reviewerID string, asin string, reviewText string, reviewTime string, unixReviewTime long, overall double, helpful array<long>, drop_file string"
    tables = lakehouse.run_feed(spark.createDataFrame(rows, schema), scratch, REPLAY_RUN, lexicon)
    assert tables.read("silver").isEmpty()
    outcome = {(str(r.review_date), r.star_rating, r.rejection_reason) for r in corrections.replay_undated(tables, REPLAY_RUN, lexicon).collect()}
    assert outcome == {("2020-02-03", 4, None), ("2020-02-03", 6, "accepted_values_violation"), ("None", 4, "missing_critical_fields")}
    silver = tables.read("silver").collect()
    assert [(r.user_id, r.review_year, r.review_month, r.star_rating) for r in silver] == [("RVE1", 2020, 2, 4)]
    reasons = sorted(r.rejection_reason for r in tables.read("quarantine").collect())
    assert reasons == ["accepted_values_violation", "duplicate_review_id", "missing_critical_fields", "missing_critical_fields"]
    assert [r.total_reviews for r in tables.read("daily_review_metrics").collect()] == [1]
    assert [r.rejection_reason for r in corrections.replay_undated(tables, REPLAY_RUN, lexicon).collect()] == ["missing_critical_fields"]
    assert tables.read("silver").count() == 1


def test_refreshed_gold_equals_gold_built_anew(spark, scratch, lexicon):
    feed = jobs.review_feed(spark, data_dir(FOLDER))
    silver = lambda rows: jobs.silver_and_quarantine(jobs.classified_reviews(rows, lexicon, REPLAY_RUN), REPLAY_RUN)[0]
    tables, whole = TableVersions(spark, f"{scratch}/refreshed"), TableVersions(spark, f"{scratch}/whole")
    corrections.publish_silver(tables, silver(feed.where("landed_at < '2024-07-01'")))
    first = TableVersions(spark, tables.root, at=tables.version())
    corrections.publish_silver(tables, silver(feed.where("landed_at >= '2024-03-01'")))
    corrections.publish_silver(whole, silver(feed.where("landed_at >= '2024-03-01'")))
    assert_same_tables(tables, whole, ("silver", *lakehouse.marts.GOLD_TABLES))
    changes = {r.table_name: r for r in corrections.gold_changes(first, tables).collect()}
    assert all(r.row_count == r.inserted_rows + r.updated_rows + r.unchanged_rows for r in changes.values())
    facts = changes["fact_reviews"]
    assert facts.inserted_rows and facts.deleted_rows and facts.unchanged_rows
    assert facts.row_count - facts.inserted_rows + facts.deleted_rows == first.read("fact_reviews").count()
    assert corrections.publish_silver(tables, silver(feed.where("landed_at >= '2024-03-01'"))) is None


def test_silver_that_breaks_a_rule_is_not_published(spark, scratch, feed, lexicon):
    tables = TableVersions(spark, scratch)
    silver = jobs.silver_reviews(spark, data_dir(FOLDER))
    with pytest.raises(GateError):
        corrections.publish_silver(tables, silver.withColumn("star_rating", F.lit(9)))
    assert tables.version() is None


def test_only_files_with_old_rows_are_written_anew(spark, scratch):
    tables = TableVersions(spark, scratch)
    tables.publish({"numbers": tables.write("numbers", spark.range(0, 40, 1, 4))})
    before = set(tables.files()["numbers"])
    tables.publish({"numbers": tables.replace("numbers", F.col("id") == 3, spark.range(100, 101))})
    assert len(before & set(tables.files()["numbers"])) == 3
    assert sorted(r.id for r in tables.read("numbers").collect()) == [*range(3), *range(4, 40), 100]
    assert TableVersions(spark, scratch, at=0).read("numbers").count() == 40


def test_a_small_table_has_one_file_for_each_folder(spark, scratch):
    rows = spark.range(0, 400, numPartitions=8).selectExpr("id", "id % 5 AS month")
    tables = TableVersions(spark, scratch)
    files = tables.write("rows", rows, ("month",))
    assert len(files) == 5 and tables.read_files(files).exceptAll(rows).isEmpty()
