"""Periodic runs against a search of all periods, on random and odd texts made up for the test."""

import numpy as np
import pytest

from revlake.llm.periodic_runs import CommonExtension, find_runs, strongest_run


def runs_by_brute_force(words, least, repeats):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, repeats * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def without_repetitions(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(3)
    some = [None, "", " \t\n", "one", "a " * 23, "a " * 24, "a b c " * 30, "x y " * 400, "é 東京 " * 40 + "🙂 " * 30]
    for size in (30, 80, 200, 700):
        for letters in (2, 3, 50):
            words = random.integers(0, letters, size).astype(str).tolist()
            for _ in range(4):
                place, period = int(random.integers(0, size)), int(random.integers(1, 12))
                words[place:place] = (words[place : place + period] * 40)[: int(random.integers(0, 90))]
            some.append(" ".join(words))
    return some


@pytest.mark.parametrize(("least", "repeats"), [(24, 3), (6, 2)])
def test_runs_equal_brute_force(spark, texts, least, repeats):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[7], (None, "b " * 30, "x")], "doc_id long, text string, runs string")
    found = find_runs(frame, least, repeats).withColumn("best", strongest_run()).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        words = ("b " * 30 if row.doc_id is None else texts[row.doc_id] or "").encode().split()
        expected = runs_by_brute_force(words, least, repeats)
        assert [tuple(run) for run in row.runs] == expected
        assert (row.n_words, row.collapsed) == (len(words), without_repetitions([word.decode() for word in words], expected))
        assert (tuple(row.best) if row.best else None) == max(expected, key=lambda run: (run[1] / run[2], -run[0], -run[2]), default=None)


def test_no_documents_give_no_rows(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_extension_counts_equal_words():
    random = np.random.default_rng(8)
    words = np.append(np.tile(random.integers(0, 2, 17), 12), -1)
    words[90] = 5
    common = CommonExtension(words)
    one, other = np.triu_indices(len(words), 1)
    for a, b, n in zip(one, other, common(one, other), strict=True):
        assert (words[a : a + n] == words[b : b + n]).all() and (b + n == len(words) or words[a + n] != words[b + n])
