"""End-to-end runs that write tables: the batch job, incremental loads and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from revlake import jobs
from revlake.operators.conform import FeedFields
from revlake.operators.rules import GateError
from revlake.plans import incremental, lakehouse
from revlake.settings import REPLAY_RUN
from revlake.sources.versions import TableVersions
from tests.conftest import data_dir


def test_lakehouse_run_writes_nine_tables(spark, scratch):
    folder = data_dir("sf0.001")
    counts = {
        r.table_name: r.row_count
        for r in lakehouse.run_lakehouse(
            spark, jobs.table_path(folder, "review_feed"), scratch, REPLAY_RUN, jobs.lexicon(spark, folder)
        ).collect()
    }
    assert len(counts) == 9
    assert counts["bronze"] == counts["silver"] + counts["quarantine"] == 1000
    assert counts["fact_reviews"] == counts["silver"] == jobs.silver_reviews(spark, folder).count()
    stored = TableVersions(spark, scratch).read("silver")
    assert stored.exceptAll(jobs.silver_reviews(spark, folder)).count() == 0
    assert spark.table("daily_review_metrics").count() == counts["daily_review_metrics"]


def test_rerun_gives_equal_tables(spark, scratch):
    folder = data_dir("sf0.001")
    feed_path = jobs.table_path(folder, "review_feed")
    lex = jobs.lexicon(spark, folder)
    lakehouse.run_lakehouse(spark, feed_path, scratch, REPLAY_RUN, lex)
    lakehouse.run_lakehouse(spark, feed_path, scratch, REPLAY_RUN, lex)
    before, after = TableVersions(spark, scratch, at=0), TableVersions(spark, scratch)
    assert (before.version(), after.version(), set(after.files())) == (0, 1, set(lakehouse.TABLES))
    for name in lakehouse.TABLES:
        assert sorted(map(tuple, before.read(name).collect()), key=repr) == sorted(map(tuple, after.read(name).collect()), key=repr), name


def test_a_stopped_run_leaves_the_version_before(spark, scratch, monkeypatch):
    folder = data_dir("sf0.001")
    feed, lex = jobs.review_feed(spark, folder).limit(300), jobs.lexicon(spark, folder)
    tables = lakehouse.run_feed(feed, scratch, REPLAY_RUN, lex)
    before = tables.files()
    write = TableVersions.write

    def stopped(self, name, *args):
        if name == "daily_review_metrics":
            raise RuntimeError("made-up stop between two tables")
        return write(self, name, *args)

    monkeypatch.setattr(TableVersions, "write", stopped)
    with pytest.raises(RuntimeError):
        lakehouse.rescore_silver(spark, scratch, REPLAY_RUN, lex)
    assert tables.files() == before
    monkeypatch.setattr(TableVersions, "write", write)
    # A version whose list of files is not complete does not count either.
    os.makedirs(os.path.join(scratch, "versions", "1"))
    assert tables.version() == 0
    silver = tables.read("silver")
    rescored = lakehouse.rescore_silver(spark, scratch, REPLAY_RUN, lex)
    assert tables.version() == 2
    assert rescored.exceptAll(silver).isEmpty() and silver.exceptAll(rescored).isEmpty()


def test_json_feed_without_title(spark, scratch):
    # Made-up raw review lines with no title field, as older feeds ship them.
    path = os.path.join(scratch, "raw")
    os.makedirs(path)
    with open(os.path.join(path, "part.json"), "w") as fh:
        fh.write('{"reviewerID": "RVA77", "asin": "KETTLE9", "reviewText": "Boils fast, lid sticks", "overall": 4.0, "helpful": [8, 11], "reviewTime": "03 9, 2018", "unixReviewTime": 1520553600, "summary": "Mostly fine"}\n')
        fh.write('{"reviewerID": "RVB12", "asin": "LAMP4", "reviewText": "Bulb died on day two", "overall": 2, "reviewTime": "12 30, 2019", "unixReviewTime": 1577664000, "summary": "Dim"}\n')
        fh.write("not json at all\n")
    out = os.path.join(scratch, "out")
    lex = jobs.lexicon(spark, data_dir("sf0.001"))
    counts = {
        r.table_name: r.row_count
        for r in lakehouse.run_lakehouse(
            spark, path, out, REPLAY_RUN, lex, feed_format="json"
        ).collect()
    }
    assert counts["bronze"] == 3 and counts["silver"] == 2 and counts["quarantine"] == 1
    assert {(r.product_title, r.category) for r in TableVersions(spark, out).read("silver").collect()} == {("unknown", "electronics")}


def test_json_run_keeps_bad_lines_and_names_one_category(spark, scratch):
    # Made-up review lines, the last two with text behind the object.
    line = '{"reviewerID": "RVC%d", "asin": "MUG1", "reviewText": "Keeps tea warm", "overall": 5, "reviewTime": "01 2, 2020"}'
    lines = [line % 1, line % 2, line % 3 + " trailing", line % 4 + line % 5]
    path = os.path.join(scratch, "raw")
    spark.createDataFrame([(text,) for text in lines], "value string").coalesce(1).write.text(path)
    lex = jobs.lexicon(spark, data_dir("sf0.001"))
    for category, expected in (("electronics", "electronics"), (" Toys", "toys"), (None, "unknown")):
        tables = lakehouse.run_feed(lakehouse.read_raw_feed(spark, path, "json"), os.path.join(scratch, expected), REPLAY_RUN, lex, fields=FeedFields(category=category))
        assert [(r.user_id, r.category) for r in tables.read("silver").orderBy("user_id").collect()] == [("RVC1", expected), ("RVC2", expected)]
        assert {r._corrupt_record for r in tables.read("quarantine").collect()} == set(lines[2:])
        assert {r.total_reviews for r in tables.read("daily_review_metrics").collect()} == {2}


def test_json_feed_run_balances(spark):
    silver = jobs.json_feed_run(spark, data_dir("sf0.001")).collect()
    assert silver and {r.category for r in silver} == {"electronics"}
    assert len({r.review_id for r in silver}) == len(silver)


def test_incremental_load_picks_up_drops_that_arrive_later(spark, scratch):
    folder = data_dir("sf0.001")
    feed, lex = jobs.review_feed(spark, folder), jobs.lexicon(spark, folder)
    early = feed.filter("quarter(landed_at) = 2 AND pmod(hash(drop_file), 2) = 0")
    incremental.load_incremental(spark, early, scratch, lex, REPLAY_RUN, unit="quarter")
    # The loaded quarter has grown, and an earlier one has arrived.
    grown = feed.filter("quarter(landed_at) <= 2")
    store = incremental.load_incremental(spark, grown, scratch, lex, REPLAY_RUN, unit="quarter")
    assert store.silver().count() + store.quarantine().count() == grown.count()
    classified = jobs.classified_reviews(grown, lex, REPLAY_RUN)
    accepted = classified.filter("rejection_reason IS NULL").select("review_id", "helpful_votes", "sentiment_score")
    assert store.silver().select(*accepted.columns).exceptAll(accepted).count() == 0


def test_gates_raise(spark):
    from revlake.settings import REPLAY_RUN as settings

    cols = "review_id string, product_id string, review_date date, category string, star_rating int, sentiment_label string, sentiment_score double, rejection_reason string"
    unbalanced = spark.createDataFrame([("r1", "p", None, "c", 4, "positive", 0.5, None)] * 2, cols)
    with pytest.raises(GateError):
        lakehouse.check_gates(unbalanced, settings)
    with_null = spark.createDataFrame([("r1", "p", None, None, 4, "positive", 0.5, None)], cols)
    with pytest.raises(GateError):
        lakehouse.check_gates(with_null, settings)


def test_incremental_load_equals_batch_and_survives_restart(spark, scratch):
    folder = data_dir("sf0.001")
    feed = jobs.review_feed(spark, folder)
    lex = jobs.lexicon(spark, folder)
    # Stop after two commits, then resume with the same call.
    incremental.load_incremental(spark, feed, scratch, lex, REPLAY_RUN, unit="quarter", stop_after=2)
    store = incremental.load_incremental(spark, feed, scratch, lex, REPLAY_RUN, unit="quarter")
    batch_silver = jobs.silver_reviews(spark, folder)
    assert store.silver().exceptAll(batch_silver).count() == 0
    assert batch_silver.exceptAll(store.silver()).count() == 0
    batch_q = jobs.quarantine_reviews(spark, folder).select("review_id", "rejection_reason")
    inc_q = store.quarantine().select("review_id", "rejection_reason")
    assert inc_q.exceptAll(batch_q).count() == 0 and batch_q.exceptAll(inc_q).count() == 0
    # A commit is applied once.
    assert incremental.merge_commit(store, 0, feed.limit(0), lex, REPLAY_RUN) is False


def test_a_stopped_commit_changes_nothing_until_it_is_repeated(spark, scratch, monkeypatch):
    folder = data_dir("sf0.001")
    feed = jobs.review_feed(spark, folder)
    lex = jobs.lexicon(spark, folder)
    store = incremental.FeedStore(spark, scratch)
    middle = F.lit("2024-07-01").cast("timestamp")
    first, rest = feed.filter(F.col("landed_at") < middle), feed.filter(F.col("landed_at") >= middle)
    incremental.merge_commit(store, 0, first, lex, REPLAY_RUN)
    before = store.silver().collect()

    def stopped(*_):
        raise RuntimeError("made-up stop before the new tables count")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(TableVersions, "publish", stopped)
        incremental.merge_commit(store, 1, rest, lex, REPLAY_RUN)
    assert sorted(store.silver().collect()) == sorted(before)
    assert incremental.merge_commit(store, 1, rest, lex, REPLAY_RUN) is True
    assert incremental.merge_commit(store, 1, rest, lex, REPLAY_RUN) is False
    batch_silver = jobs.silver_reviews(spark, folder)
    assert store.silver().exceptAll(batch_silver).count() == 0 and batch_silver.exceptAll(store.silver()).count() == 0
    assert store.quarantine().count() + store.silver().count() == 1000


def test_a_commit_leaves_stored_files_as_they_are(spark, scratch):
    folder = data_dir("sf0.001")
    feed = jobs.review_feed(spark, folder)
    lex = jobs.lexicon(spark, folder)
    store = incremental.FeedStore(spark, scratch)
    incremental.merge_commit(store, 0, feed, lex, REPLAY_RUN)
    before, silver = store.tables.files(), store.silver().collect()
    # The same few rows land twice more, so their stored copies are judged again each time.
    few = feed.filter(F.col("drop_file") == feed.agg(F.min("drop_file")).first()[0])
    for commit in (1, 2):
        again = few.withColumn("_row_ref", F.col("_row_ref").withField("f", F.lit(f"made-up file {commit}")))
        incremental.merge_commit(store, commit, again, lex, REPLAY_RUN)
    after = store.tables.files()
    assert all(set(files) <= set(after[name]) for name, files in before.items())
    assert store.tables.read("reviews").count() <= 1000 + 4 * few.count()
    assert sorted(store.silver().collect()) == sorted(silver)
    assert store.quarantine().count() + store.silver().count() == 1000 + 2 * few.count()
