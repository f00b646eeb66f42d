"""Periodic runs in texts: stretches of words that repeat with a fixed period.

Machine-made text repeats itself: a menu printed ten times, a generator caught in a loop.
A run is a stretch of words in which words ``period`` apart are equal, with the smallest
such period, that cannot be longer on either side.

Every run of period q covers two points q apart on a grid whose step grows with q, so a
harmonic number of point pairs finds all runs.  How far the words after (and before) two
points agree is answered by a sorted list of suffixes that start at positions of a
difference cover only: of any two positions, both reach sampled ones within few words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.llm.buffers import blocks

#: Positions modulo 13 whose differences are all of 0 to 12: a perfect difference cover.
MODULUS, COVER = 13, (0, 1, 3, 9)
#: For each difference of two positions, the residue at which the first one meets the cover.
MEETING = np.array([next(a for a in COVER if (a + d) % MODULUS in COVER) for d in range(MODULUS)])
#: Text bytes that are searched together, and point pairs that are compared at once.
BLOCK_BYTES, PAIRS_AT_ONCE = 1 << 20, 1 << 19


class CommonExtension:
    """Tells how many words two positions of a sequence have in common from there on.

    ``words`` must end every text with a number that occurs nowhere else.
    """

    def __init__(self, words: np.ndarray):
        self.words = padded(words)
        places = [np.arange(residue, len(words), MODULUS) for residue in COVER]
        self.firsts = np.zeros(MODULUS, np.int64)
        self.firsts[list(COVER)] = np.cumsum([0, *map(len, places[:-1])])
        sampled = np.concatenate(places)
        chunks = np.ascontiguousarray(self.words[sampled[:, None] + np.arange(MODULUS)])
        names = np.unique(chunks.view(np.dtype((np.void, chunks.itemsize * MODULUS))).ravel(), return_inverse=True)[1]
        levels, size = [names.ravel().astype(np.int64)], len(sampled)
        while levels[-1].max(initial=-1) + 1 < size:  # double the sorted length until all differ
            ahead = np.full(size, -1, np.int64)
            step = 1 << (len(levels) - 1)
            ahead[: size - step] = levels[-1][step:]
            levels.append(np.unique(levels[-1] * (size + 1) + ahead + 1, return_inverse=True)[1].astype(np.int64))
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        left, right = order[:-1].copy(), order[1:].copy()
        common = np.zeros(max(0, size - 1), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = (left < size) & (right < size)
            same[same] = levels[level][left[same]] == levels[level][right[same]]
            for shifted in (common, left, right):
                shifted[same] += 1 << level
        self.least = [common]  # least[k][i]: the minimum of 2**k values from i on
        while 2 << (len(self.least) - 1) <= len(common):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))
        self.table = np.full((len(self.least), max(1, len(common))), np.iinfo(np.int64).max)
        for row, values in zip(self.table, self.least, strict=True):
            row[: len(values)] = values

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Common words from each position in ``one`` and in ``other`` on; the two differ."""
        until = (MEETING[(other - one) % MODULUS] - one) % MODULUS
        found = matching(self.words, one, other, until)
        open_ = np.flatnonzero(found == until)
        a, b = one[open_] + until[open_], other[open_] + until[open_]
        inside = np.maximum(a, b) < len(self.words) - MODULUS - 1
        open_, a, b = open_[inside], a[inside], b[inside]
        ranks = np.sort([self.rank[self.firsts[x % MODULUS] + x // MODULUS] for x in (a, b)], axis=0)
        level = np.frexp(ranks[1] - ranks[0])[1] - 1
        jump = MODULUS * np.minimum(self.table[level, ranks[0]], self.table[level, ranks[1] - (1 << level)])
        found[open_] += jump + matching(self.words, a + jump, b + jump, np.full(len(a), MODULUS))
        return found


def padded(words: np.ndarray) -> np.ndarray:
    """The words and, so that comparisons need no bounds, a few numbers that occur only once."""
    return np.append(words, -2 - np.arange(MODULUS + 1)).astype(np.int32)


def matching(words: np.ndarray, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from both positions on are equal, word by word, up to ``most``."""
    found = np.zeros(len(one), np.int64)
    alive = np.flatnonzero(most > 0)
    while len(alive):
        at = found[alive]
        alive = alive[words[one[alive] + at] == words[other[alive] + at]]
        found[alive] += 1
        alive = alive[found[alive] < most[alive]]
    return found


def point_pairs(words: np.ndarray, longest: int, least: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of equal words on the grid that may lie in a run, in rising order of periods.

    A run's first ``length - period`` words hold a grid point.  Pairs whose surroundings
    differ too soon are left out.
    """
    forth, back = padded(words), padded(words[::-1])
    periods = np.arange(1, longest // repeats + 1)
    steps = np.maximum(least, repeats * periods) - periods
    counts = np.maximum(0, -(-(len(words) - periods) // steps))
    parts = np.cumsum(counts) // PAIRS_AT_ONCE
    for part in np.unique(parts):
        chosen = parts == part
        number = counts[chosen]
        period, step = np.repeat(periods[chosen], number), np.repeat(steps[chosen], number)
        place = (np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)) * step
        equal = words[place] == words[place + period]
        place, period, step = place[equal], period[equal], step[equal]
        most = np.full(len(place), MODULUS)
        after = matching(forth, place, place + period, most)
        before = matching(back, len(words) - place, len(words) - place - period, most)
        near = (after == MODULUS) | (before == MODULUS) | (after + before >= step)
        yield place[near], period[near]


def periodic_runs(words: np.ndarray, longest: int, least: int, repeats: int) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start and period.

    ``words`` are numbers of 0 and more, and each text (of at most ``longest`` words) ends
    with a negative number of its own.
    """
    forth = back = None
    found = np.zeros((0, 3), np.int64)
    for place, period in point_pairs(words, longest, least, repeats):
        if not len(place):
            continue
        forth, back = forth or CommonExtension(words), back or CommonExtension(words[::-1])
        start = place - back(len(words) - place, len(words) - place - period)
        length = place + period + forth(place, place + period) - start
        enough = length >= np.maximum(least, repeats * period)
        found = np.concatenate((found, np.stack((start, length, period), axis=1)[enough]))
        # A multiple of a run's period finds the same stretch again: the smallest period stays.
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[: len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' words as numbers, each text closed by a negative one, and where each text begins."""
    number = {word: i for i, word in enumerate(set(chain.from_iterable(texts)))}
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    numbers = np.empty(begins[-1], np.int32)
    for place, (text, begin, end) in enumerate(zip(texts, begins, begins[1:], strict=False)):
        numbers[begin : end - 1] = np.fromiter(map(number.__getitem__, text), np.int32, len(text))
        numbers[end - 1] = -100 - place
    return numbers, begins


def _runs_of_texts(texts: list[list[bytes]], least: int, repeats: int) -> list[np.ndarray]:
    """The runs of each text. Only texts that may have any are searched in earnest."""
    words, begins = _numbered(texts)
    longest = max(map(len, texts), default=0)
    places = [place for place, _ in point_pairs(words, longest, least, repeats)]
    chosen = np.unique(np.searchsorted(begins, np.concatenate([np.zeros(0, np.int64), *places]), side="right") - 1)
    found = [np.zeros((0, 3), np.int64)] * len(texts)
    if len(chosen):
        some = [texts[i] for i in chosen]
        words, begins = _numbered(some)
        runs = periodic_runs(words, max(map(len, some)), least, repeats)
        bounds = np.searchsorted(runs[:, 0], begins)
        for i, begin, first, last in zip(chosen, begins, bounds, bounds[1:], strict=False):
            found[i] = runs[first:last] - [begin, 0, 0]
    return found


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without a run's repetitions, joined by spaces."""
    if not len(runs):
        return b" ".join(words)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)])


def find_runs(documents: DataFrame, least: int = 24, repeats: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key``, ``n_words``, ``runs`` and ``collapsed`` for every row of ``documents``.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` lists every run
    of ``least`` words and ``repeats`` periods or more, as structs of ``start``, ``length``
    and ``period``, by start and period.  ``collapsed`` has each run's first period and no
    repetitions, its words joined by single spaces.  A NULL or blank text has no words, no
    runs and an empty ``collapsed``; repeated rows are treated alike; other columns are
    left out.  Each text is searched as a whole, so a task needs memory for its longest.
    """
    if repeats < 2 or least < 2:
        raise ValueError("a run needs two words and two periods at least")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        for block in blocks(batches, "text", BLOCK_BYTES):
            texts = [(value or "").encode().split() for value in block.column("text").to_pylist()]
            found = _runs_of_texts(texts, least, repeats)
            flat = np.concatenate([np.zeros((0, 3), np.int64), *found])
            structs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(run_type))
            runs = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), structs)
            joined = pa.array([_collapsed(*both).decode() for both in zip(texts, found, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(list(map(len, texts)), pa.int64()), runs, joined], ["key", "n_words", "runs", "collapsed"])

    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    schema = f"key {rows.schema['key'].dataType.simpleString()}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def strongest_run(runs: str = "runs") -> Column:
    """The run with the most periods, exactly compared; of equal ones the first. NULL if there is none."""
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
