"""Stages of the corpus pipeline on odd rows. All texts are made up for the test."""

import numpy as np

import corpus_pipeline
from revlake.llm.word_arrays import RememberedIds, fingerprints

WORDS = [f"word{i}" for i in range(60)]


def test_one_row_of_each_group_stays(spark):
    near = " ".join([*WORDS[:58], "other", "end"])
    rows = [(1, " ".join(WORDS)), (1, " ".join(WORDS)), (2, near), (3, "alone"), (4, None), (4, None), (None, near), (None, near)]
    docs = spark.createDataFrame([(key, text, "x") for key, text in rows], "doc_id long, text string, key string")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 0, 1, 3, 4]


def test_repeated_passages_go_and_other_characters_stay(spark):
    passage = " ".join(WORDS[:30])
    rows = [(1, passage), (2, f"� before é{passage}é after �"), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row.text for row in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert found == {1: passage, 2: "� before éé after �", 3: None, 4: ""}


def test_mirrored_words_have_their_own_fingerprints():
    bits = np.array([bin(i).count("1") % 2 for i in range(1024)], np.uint8)
    data = np.concatenate((97 + bits, 98 - bits))
    assert len(set(fingerprints(data, np.array([0, 1024]), np.array([1024, 2048])).tolist())) == 2


def test_frequent_words_are_remembered():
    known, encoded = RememberedIds(limit=40), []

    def encode(places):
        encoded.extend(prints[places].tolist())
        return prints[places].astype(np.uint32), np.ones(len(places), np.int64)

    for i in range(50):
        prints = np.concatenate((np.arange(10), np.arange(10), np.arange(1000 + 20 * i, 1020 + 20 * i))).astype(np.uint64)
        ids, counts = known.ids(prints, encode)
        assert ids.tolist() == prints.tolist() and (counts == 1).all()
    assert len(encoded) == len(set(encoded)) == 1010
