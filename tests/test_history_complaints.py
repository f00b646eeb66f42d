"""Version history, tie order and complaints on small rows made up for the test."""

import datetime as dt
import re

from pyspark.sql import functions as F

from revlake.functions.sentiment import Lexicon, LexiconTable, lexicon_of
from revlake.operators import complaints, dedup, history
from revlake.sources.feed import with_landing_order

LEXICON = Lexicon({"good": 70, "bad": -70, "slow": -30}, {"very": 15}, frozenset({"not"}))
TERMS = [("good", "word", 70, None), ("bad", "word", -70, None), ("slow", "word", -30, None), ("very", "intensifier", None, 15), ("not", "negator", None, None)]


def test_return_to_earlier_values_is_a_new_version(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [("r", day(n), 4, votes) for n, votes in ((1, 1), (2, 1), (3, 5), (4, 1))] + [("r", day(3), 4, 2), ("s", day(9), None, 0)]
    frame = spark.createDataFrame(rows, "review_id string, landed_at timestamp, star_rating int, helpful_votes int").withColumns(
        {"review_date": F.lit(None).cast("date"), **{name: F.lit("x") for name in ("review_title", "product_title", "category", "verified_purchase")}}
    )
    found = history.review_version_history(dedup.with_row_ref(frame, from_files=False)).orderBy("review_id", "version_no").collect()
    assert [(r.review_id, r.version_no, r.helpful_votes, r.valid_from, r.valid_to) for r in found] == [
        ("r", 1, 1, day(1), day(3)), ("r", 2, 5, day(3), day(4)), ("r", 3, 1, day(4), None), ("s", 1, 0, day(9), None)
    ]


def test_tied_copies_rank_by_landing_file_and_text(spark, scratch):
    copies = [(1, "b/10", None), (1, "b/1", "y"), (1, "b/1", "x"), (1, "b/1", "xy"), (2, "a", None), (None, "a", "a"), (1, "b/1", None)]
    for i, copy in enumerate(copies):
        spark.createDataFrame([copy], "landed long, drop_file string, _corrupt_record string").write.parquet(f"{scratch}/part={i}")
    frame = with_landing_order(spark.read.parquet(scratch).withColumn("landed_at", F.timestamp_seconds("landed")))
    ranked = [(r.landed, r.drop_file, r._corrupt_record) for r in frame.orderBy(F.desc(dedup.ROW_REF)).collect()]
    last = "￿"
    assert ranked == sorted(copies, key=lambda c: (c[0] or 99, c[1], last if c[2] is None else c[2]))


def test_sentences_are_scored_alone(spark):
    texts = [("r1", "home", "Shipping was not. Good price, good value! The box is bad"), ("r2", "home", "SHIPPING very slow; box not good?"), ("r3", "home", ""), ("r4", "toys", "fun")]
    silver = spark.createDataFrame(texts, "review_id string, category string, review_text string")
    table = spark.createDataFrame(TERMS, "term string, role string, polarity int, factor int")
    for lexicon in (LEXICON, LexiconTable(table)):
        found = {r.keyword_theme: tuple(r)[2:] for r in complaints.theme_sentence_sentiment(silver, lexicon).collect()}
        assert found == {
            "delivery": (2, 2, 1, -0.2),  # (0 + (-0.45 - 0.35) / 2) / 2
            "price": (1, 1, 0, 0.7),
            "packaging": (2, 2, 2, -0.55),
        }


def test_complaint_terms_equal_brute_force(spark):
    words = ["lid", "pan", "leaks", "isn't", "good", "odd", "warm"]
    reviews = [(f"r{i}", "abc"[i % 3], "negative" if i % 4 == 0 else "neutral", " ".join(w for j, w in enumerate(words) if (i * 7 + j * j) % (j + 2) < 2)) for i in range(200)]
    silver = spark.createDataFrame(reviews, "review_id string, category string, sentiment_label string, review_text string")
    table = spark.createDataFrame(TERMS, "term string, role string, polarity int, factor int")
    found = {(r.category, r.term): tuple(r)[2:] for r in complaints.complaint_terms(silver, table, top=3).collect()}
    expected = {}
    for category in "abc":
        own = [(label == "negative", set(re.findall(r"[a-z]+(?:'[a-z]+)?", text))) for _, of, label, text in reviews if of == category]
        n, m, rows = sum(bad for bad, _ in own), sum(not bad for bad, _ in own), []
        for term in set().union(*(terms for _, terms in own)) - {term for term, *_ in TERMS}:
            a, b = sum(bad and term in terms for bad, terms in own), sum(not bad and term in terms for bad, terms in own)
            if a and 100 * a >= n:
                rows.append((-round((a + 1) * (m + 1) / ((n + 1) * (b + 1)), 4), -a, term, b))
        expected |= {(category, term): (-a, b, -lift) for lift, a, term, b in sorted(rows)[:3]}
    assert found == expected


def test_large_lexicons_are_joined(spark):
    large = spark.range(6000).select(F.concat(F.lit("w"), "id").alias("term"), F.lit("word").alias("role"), F.lit(1).alias("polarity"), F.lit(None).cast("int").alias("factor"))
    assert isinstance(lexicon_of(large), LexiconTable)
    assert lexicon_of(spark.createDataFrame(TERMS, "term string, role string, polarity int, factor int")) == LEXICON


def test_spikes_are_runs_of_alarming_days(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    rows = [("a", day(n), "price") for n in (40, 41, 42)] + [("a", day(42), "delivery")] * 3  # sudden
    rows += [("b", day(n), "other") for n in range(0, 60, 2)]  # usual all the time, but new at first
    rows += [("c", day(n), "other") for n in (0, 9)]  # too few
    rows += [("d", dt.date(2025, 1, 1), "usability")] * 3  # days to come do not count
    silver = spark.createDataFrame([(*row, "negative") for row in rows] + [("c", day(3), "other", "positive")] * 5, "product_id string, review_date date, keyword_theme string, sentiment_label string")
    found = {(r.product_id, r.first_day): (r.last_day, r.complaints, r.keyword_theme) for r in complaints.complaint_spikes(silver, dt.date(2025, 1, 1)).collect()}
    assert found == {
        ("a", day(42)): (day(48), 6, "delivery"),
        ("b", day(4)): (day(14), 8, "other"),
        ("b", day(16)): (day(16), 4, "other"),
        ("d", dt.date(2025, 1, 1)): (dt.date(2025, 1, 1), 3, "usability"),
    }
