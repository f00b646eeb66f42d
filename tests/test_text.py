import pytest
from pyspark.sql import functions as F

from revlake.functions.sentiment import Lexicon, with_sentiment
from revlake.functions.themes import keyword_theme

# A small lexicon for hand-worked scores: polarities in hundredths, factors in tenths.
LEXICON = Lexicon(
    words={"excellent": 90, "great": 80, "good": 60, "poor": -50, "bad": -60, "terrible": -90, "best": 90},
    intensifiers={"very": 15, "really": 15},
    negators=frozenset({"not", "no", "never", "isn't"}),
)


def score(spark, text):
    df = spark.createDataFrame([(text,)], "review_text string")
    row = with_sentiment(df, LEXICON).collect()[0]
    return row.sentiment_score, row.sentiment_label


@pytest.mark.parametrize(
    "text,expected,label",
    [
        ("Excellent product, very good.", 0.9, "positive"),
        ("Great item.", 0.8, "positive"),
        ("Terrible, really bad.", -0.9, "negative"),
        ("It is not good.", -0.3, "negative"),
        ("It is a gadget.", 0.0, "neutral"),
        ("Good but bad.", 0.0, "neutral"),
        ("Poor purchase!", -0.5, "negative"),
        ("not very good", -0.45, "negative"),
        ("very best", 1.0, "positive"),
        ("never really terrible", 0.675, "positive"),
        ("isn't good", -0.3, "negative"),
        ("GOOD", 0.6, "positive"),
        ("", 0.0, "neutral"),
        (None, 0.0, "neutral"),
        ("not, good", -0.3, "negative"),
        ("not the good", 0.6, "positive"),
        ("very very good", 0.9, "positive"),
        ("not very very good", 0.9, "positive"),
        ("goodness", 0.0, "neutral"),
        ("good2bad", 0.0, "neutral"),
    ],
)
def test_lexicon_scores(spark, text, expected, label):
    got, got_label = score(spark, text)
    assert got == pytest.approx(expected, abs=1e-12)
    assert got_label == label


def test_bounds_are_neutral(spark):
    # Score exactly 0.1 and -0.1.
    lex = Lexicon(words={"up": 10, "down": -10}, intensifiers={}, negators=frozenset())
    df = spark.createDataFrame([("up",), ("down",)], "review_text string")
    labels = [r.sentiment_label for r in with_sentiment(df, lex).collect()]
    assert labels == ["neutral", "neutral"]


def test_lexicon_from_table_skips_null_values_and_checks_size(spark):
    table = spark.createDataFrame(
        [("good", "word", 55, None), ("poor", "word", None, None), ("very", "intensifier", None, 16), ("not", "negator", None, None)],
        "term string, role string, polarity int, factor int",
    )
    lex = Lexicon.from_table(table)
    assert lex.words == {"good": 55} and lex.intensifiers == {"very": 16} and lex.negators == {"not"}
    with pytest.raises(ValueError):
        Lexicon.from_table(table, max_terms=2)


@pytest.mark.parametrize(
    "text,theme",
    [
        ("Shipping took a week.", "delivery"),
        ("The box was open.", "packaging"),
        ("Metal material.", "product_quality"),
        ("It is broken.", "durability"),
        ("About the price.", "price"),
        ("Asked for a refund.", "customer_service"),
        ("Setup took an hour.", "usability"),
        ("Has a defect.", "defects"),
        ("Nothing more to add.", "other"),
        ("plastic case", "durability"),
        ("because", "usability"),
        ("my Xbox", "packaging"),
        ("fine workmanship", "delivery"),
        ("", "other"),
        (None, "other"),
    ],
)
def test_themes(spark, text, theme):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(keyword_theme(F.col("t")).alias("k")).collect()[0].k == theme


def test_inline_and_joined_lexicons_agree(spark):
    import os

    from revlake import jobs
    from revlake.functions.sentiment import LexiconTable
    from revlake.operators.dedup import ROW_REF

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = spark.read.parquet(jobs.table_path(folder, "sentiment_lexicon"))
    conformed = jobs._conformed(spark, folder)
    inline = with_sentiment(conformed, Lexicon.from_table(table), key=ROW_REF).select(ROW_REF, "sentiment_score", "sentiment_label")
    joined = with_sentiment(conformed, LexiconTable(table), key=ROW_REF).select(ROW_REF, "sentiment_score", "sentiment_label")
    assert inline.exceptAll(joined).count() == 0 and joined.exceptAll(inline).count() == 0


def test_terms_count_as_stored_on_both_paths_and_in_any_order(spark):
    from revlake.functions.sentiment import LexiconTable

    rows = [("Good", "word", 50, None), ("good", "word", 10, None), ("bad\t", "word", -50, None), ("good", "word", 30, None), (" not", "negator", None, None)]
    df = spark.createDataFrame([(1, "good thing"), (2, "bad good"), (3, "not good"), (4, "bad")], "k int, review_text string")
    for order in (rows, rows[::-1]):
        table = spark.createDataFrame(order, "term string, role string, polarity int, factor int")
        for lexicon in (Lexicon.from_table(table), LexiconTable(table)):
            assert {r.k: r.sentiment_score for r in with_sentiment(df, lexicon, key="k").collect()} == {1: 0.3, 2: 0.3, 3: 0.3, 4: 0.0}


def test_joined_lexicon_hand_scores(spark):
    from revlake.functions.sentiment import LexiconTable

    rows = [(t, "word", p, None) for t, p in LEXICON.words.items()]
    rows += [(t, "intensifier", None, f) for t, f in LEXICON.intensifiers.items()]
    rows += [(t, "negator", None, None) for t in LEXICON.negators]
    table = spark.createDataFrame(rows, "term string, role string, polarity int, factor int")
    texts = ["not very good", "never really terrible", "very very good", "", None, "good2bad"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k int, review_text string")
    got = {r.k: r.sentiment_score for r in with_sentiment(df, LexiconTable(table), key="k").collect()}
    want = {r.k: r.sentiment_score for r in with_sentiment(df, LEXICON).collect()}
    assert got == want


def test_classification_with_joined_lexicon(spark):
    import os

    from revlake import jobs
    from revlake.functions.sentiment import LexiconTable
    from revlake.plans.review_flow import classified_reviews, silver_and_quarantine
    from revlake.settings import REPLAY_RUN

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = spark.read.parquet(jobs.table_path(folder, "sentiment_lexicon"))
    joined = classified_reviews(jobs.review_feed(spark, folder), LexiconTable(table), REPLAY_RUN)
    silver = silver_and_quarantine(joined, REPLAY_RUN)[0]
    expected = jobs.silver_reviews(spark, folder)
    assert silver.exceptAll(expected).count() == 0 and expected.exceptAll(silver).count() == 0
