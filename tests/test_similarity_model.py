import collections
import itertools
import re

from revlake import jobs
from tests.conftest import data_dir


def brute_force_pairs(rows, threshold=0.8):
    by_product = collections.defaultdict(list)
    for rid, product, text in rows:
        toks = re.findall(r"[a-z0-9]+", (text or "").lower())
        if len(toks) >= 10:
            by_product[product].append((rid, {" ".join(toks[i : i + 3]) for i in range(len(toks) - 2)}))
    out = {}
    for items in by_product.values():
        for (a, sa), (b, sb) in itertools.combinations(items, 2):
            j = len(sa & sb) / len(sa | sb)
            if j >= threshold:
                out[tuple(sorted((a, b)))] = j
    return out


def test_near_duplicates_recall_on_feed(spark):
    folder = data_dir("sf0.01")
    silver = jobs.silver_reviews(spark, folder)
    truth = brute_force_pairs([(r.review_id, r.product_id, r.review_text) for r in silver.select("review_id", "product_id", "review_text").collect()])
    got = {(r.review_id_a, r.review_id_b): r.jaccard for r in jobs.near_duplicate_reviews(spark, folder).collect()}
    assert all(k in truth and abs(v - truth[k]) < 1e-12 for k, v in got.items())
    assert sum(k in got for k in truth) >= 0.95 * len(truth)


def test_rating_model_beats_lexicon_and_majority(spark):
    folder = data_dir("sf0.01")
    pred = jobs.rating_trained_sentiment(spark, folder)
    labels = jobs.silver_reviews(spark, folder).select("review_id", "sentiment_label")
    rows = pred.join(labels, "review_id").collect()
    assert rows and all(r.review_id.startswith("f") for r in rows)
    n = len(rows)
    model = sum(r.predicted_label == r.star_label for r in rows) / n
    lexicon = sum(r.sentiment_label == r.star_label for r in rows) / n
    majority = max(collections.Counter(r.star_label for r in rows).values()) / n
    assert model > lexicon and model > majority
