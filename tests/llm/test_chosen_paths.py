"""Near duplicates against a comparison of all pairs, on texts made up for the test."""

import numpy as np
import pytest

from revlake.llm import chosen_paths


def shingles(text, words):
    own = (text or "").lower().split()
    return {tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()


def by_brute_force(texts, words, percent):
    sets = {key: shingles(text, words) for key, text in texts.items()}
    component = {key: key for key in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {key: low if label == high else label for key, label in component.items()}
    return {(key, len(sets[key]), component[key]) for key in texts}


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(12)
    word = lambda: str(random.integers(0, 400))
    made = [None, "", " \n", "one", "One", "two words", "TWO words", "a b c d e f", "a b c d e f g", "long " * 5000 + "x", "long " * 5000 + "y"]
    for _ in range(40):
        base = [word() for _ in range(int(random.integers(4, 200)))]
        for _ in range(int(random.integers(1, 9))):
            made.append(" ".join(word() if random.random() < 0.04 else own for own in base))
    return dict(enumerate(made))


@pytest.mark.parametrize(("words", "percent", "small"), [(2, 80, 96), (1, 60, 96), (2, 80, 4)])
def test_groups_equal_brute_force(spark, texts, monkeypatch, words, percent, small):
    monkeypatch.setattr(chosen_paths, "SMALL", small)
    rows = [(key, text, "x") for key, text in texts.items()]
    frame = spark.createDataFrame([*rows, rows[20], (None, texts[20], "x")], "doc_id int, text string, node string")
    found = [tuple(row) for row in chosen_paths.near_duplicates(frame, words, percent).collect()]
    assert len(found) == len(texts) + 2
    assert {row for row in found if row[0] is not None} == by_brute_force(texts, words, percent)
    assert [row[2] for row in found if row[0] is None] == [None]


def test_no_documents_give_no_rows(spark):
    assert chosen_paths.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_more_trees_for_more_recall():
    assert chosen_paths.trees_for(80, 0.99) < chosen_paths.trees_for(80, 0.9999) < chosen_paths.trees_for(60, 0.9999)
