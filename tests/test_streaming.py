"""The ingest stream: restart from its checkpoint, and a failed batch replayed once."""

import os

import pytest
from pyspark.sql import functions as F

from revlake import jobs
from revlake.plans.incremental import FeedStore, merge_commit
from revlake.settings import REPLAY_RUN
from revlake.streaming import ingest
from tests.conftest import data_dir


def land(spark, feed, landing, quarters):
    """Write the feed rows of the given landing quarters as one file each."""
    q = F.date_trunc("quarter", F.col("landed_at"))
    starts = [r[0] for r in feed.select(q.alias("q")).distinct().orderBy("q").collect()]
    for i in quarters:
        feed.filter(q == F.lit(starts[i])).coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"arrival={i:02d}"))
    return len(starts)


def test_stream_resumes_from_checkpoint_and_equals_batch(spark, scratch):
    folder = data_dir("sf0.001")
    feed = spark.read.parquet(jobs.table_path(folder, "review_feed"))
    lex = jobs.lexicon(spark, folder)
    landing, store_root, checkpoint = (os.path.join(scratch, p) for p in ("landing", "store", "checkpoint"))
    daily = os.path.join(scratch, "daily")

    n = land(spark, feed, landing, [0, 1])
    schema = spark.read.parquet(landing).schema
    ingest.start_ingest(spark, landing, schema, store_root, checkpoint, lex, REPLAY_RUN, daily_path=daily).awaitTermination()
    land(spark, feed, landing, range(2, n))
    ingest.start_ingest(spark, landing, schema, store_root, checkpoint, lex, REPLAY_RUN, daily_path=daily).awaitTermination()

    store = FeedStore(spark, store_root)
    batch = jobs.silver_reviews(spark, folder)
    assert store.silver().exceptAll(batch).count() == 0 and batch.exceptAll(store.silver()).count() == 0
    streamed_daily = ingest.read_daily_metrics(spark, daily)
    batch_daily = jobs.daily_review_metrics(spark, folder)
    assert streamed_daily.exceptAll(batch_daily).count() == 0 and batch_daily.exceptAll(streamed_daily).count() == 0
    assert store.quarantine().count() + store.silver().count() == feed.count()


def test_failed_batch_is_replayed_once(spark, scratch, monkeypatch):
    folder = data_dir("sf0.001")
    feed = spark.read.parquet(jobs.table_path(folder, "review_feed"))
    lex = jobs.lexicon(spark, folder)
    landing, store_root, checkpoint = (os.path.join(scratch, p) for p in ("landing", "store", "checkpoint"))
    n = land(spark, feed, landing, range(0, 4))
    schema = spark.read.parquet(landing).schema

    calls = {"n": 0}

    def merge_then_fail(store, commit, batch, *args, **kwargs):
        done = merge_commit(store, commit, batch, *args, **kwargs)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("made-up failure after the merge, before the batch is marked done")
        return done

    monkeypatch.setattr(ingest, "merge_commit", merge_then_fail)
    with pytest.raises(Exception):
        ingest.start_ingest(spark, landing, schema, store_root, checkpoint, lex, REPLAY_RUN).awaitTermination()
    monkeypatch.setattr(ingest, "merge_commit", merge_commit)
    ingest.start_ingest(spark, landing, schema, store_root, checkpoint, lex, REPLAY_RUN).awaitTermination()
    land(spark, feed, landing, range(4, n))
    ingest.start_ingest(spark, landing, schema, store_root, checkpoint, lex, REPLAY_RUN).awaitTermination()

    store = FeedStore(spark, store_root)
    batch = jobs.silver_reviews(spark, folder)
    assert store.silver().exceptAll(batch).count() == 0 and batch.exceptAll(store.silver()).count() == 0
    quarantine = jobs.quarantine_reviews(spark, folder).select("review_id", "rejection_reason")
    streamed_q = store.quarantine().select("review_id", "rejection_reason")
    assert quarantine.exceptAll(streamed_q).count() == 0 and streamed_q.exceptAll(quarantine).count() == 0
