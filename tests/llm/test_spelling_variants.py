"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import numpy as np
import pytest

from revlake.llm import spelling_variants as variants


def one_edit(one, other):
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other, strict=True)) == 1
    short, long = sorted((one, other), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_brute_force(counts, ratio=10):
    found = {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if one_edit(word, other))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        found[word] = (form, n, len(near), counts[form] if form else None)
    roots = {}
    for word in counts:
        root = word
        while found[root][0]:
            root = found[root][0]
        roots[word] = root
    return {(word, form, roots[word], *rest) for word, (form, *rest) in found.items()}


@pytest.fixture(scope="module")
def vocabulary():
    random = np.random.default_rng(11)
    words = {"".join(random.choice(list("abé"), int(random.integers(7, 11)))) for _ in range(900)}
    words |= {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "baaaaaaa", "aaaaaaab"}
    return {word: int(10 ** random.uniform(0.5, 6)) for word in words}


@pytest.mark.parametrize("words_per_state", [512, 3])
def test_variants_equal_brute_force(spark, vocabulary, monkeypatch, words_per_state):
    monkeypatch.setattr(variants, "WORDS_PER_STATE", words_per_state)
    rows = [*vocabulary.items(), (None, 5), ("short", 900), ("seldomseen", 1), ("aaaaaaa", 7)]
    expected = by_brute_force(vocabulary | {"aaaaaaa": vocabulary["aaaaaaa"] + 7})
    found = variants.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert len(found) == len(expected)
    assert {tuple(row) for row in found} == expected


def test_words_are_counted_in_whole_texts(spark):
    texts = [(None,), ("",), ("Example example EXAMPLE; naïvement÷naïvementx Éxample",), ("example " * 4000 + "example",)]
    found = {row.word: row.n for row in variants.word_counts(spark.createDataFrame(texts, "text string")).collect()}
    assert found == {"example": 4004, "naïvement÷naïvementx": 1, "Éxample": 1}


def test_no_words_give_no_rows(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
