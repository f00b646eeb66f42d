"""Spelling variants: rare words one edit away from a far more frequent one.

The vocabulary is a finite-state acceptor; composed with a transducer that makes one edit
and with the acceptor again, it accepts the pairs of words that are one edit apart.  Spark
deals the composition out by the state it starts from: two such words agree up to some
place before the edit and from some place behind it, so words that share those two parts
form one small acceptor with one initial state.  Where too many words share them, the
stretch that holds the edit is halved, down to a single character.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake import storage

#: Words are runs of these Latin letters, A-Z in lower case: a-z and the code points U+00C0 to U+00FF.
LETTER = "[a-zÀ-ÿ]"
#: Distinct words that a task counts before it hands them over.
WORDS_AT_ONCE = 500_000
#: Words that share an initial state; beyond it the state is split.
WORDS_PER_STATE = 512
#: Rows of results that a task hands over at once.
ROWS_AT_ONCE = 20_000


def word_counts(documents: DataFrame, shortest: int = 7, text: str = "text") -> DataFrame:
    """Columns ``word`` and ``n``: how often each word of ``shortest`` code points or more occurs.

    A-Z count as a-z.  NULL and empty texts have no words.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long_runs, counts = re.compile(f"{LETTER}{{{shortest},}}"), Counter()
        for batch in batches:
            for value in batch.column(0).drop_null().to_pylist():
                counts.update(long_runs.findall(value.encode().lower().decode()))
                if len(counts) > WORDS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return documents.select(F.col(text).cast("string")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """Minimal deterministic acceptors of sets of equally long words, with shared states.

    A state is a number; ``edges[state]`` maps each character to the next state, and state
    0 accepts the empty rest.
    """

    def __init__(self):
        self.edges: list[dict[str, int]] = [{}]
        self.known: dict[tuple, int] = {(): 0}

    def add(self, words: list[str], at: int = 0) -> int:
        """The state that accepts the words' rests from ``at`` on; they are sorted and agree before it."""
        if at == len(words[0]):
            return 0
        if len(words) == 1:
            edges = ((words[0][at], self.add(words, at + 1)),)
        else:
            edges = tuple((char, self.add(list(own), at + 1)) for char, own in groupby(words, itemgetter(at)))
        state = self.known.setdefault(edges, len(self.edges))
        if state == len(self.edges):
            self.edges.append(dict(edges))
        return state

    def shared(self, one: int, other: int) -> Iterator[str]:
        """All rests that both states accept."""
        if not (one and other):
            if one == other:
                yield ""
            return
        theirs = self.edges[other]
        for char, state in self.edges[one].items():
            if char in theirs:
                for rest in self.shared(state, theirs[char]):
                    yield char + rest

    def replaced(self, state: int, before: str = "") -> Iterator[tuple[str, str]]:
        """Pairs of accepted words that differ in one character."""
        edges = list(self.edges[state].items())
        for i, (char, following) in enumerate(edges):
            for other, parallel in edges[i + 1 :]:
                for rest in self.shared(following, parallel):
                    yield before + char + rest, before + other + rest
            yield from self.replaced(following, before + char)

    def inserted(self, short: int, long: int, at_end: bool, before: str = "") -> Iterator[tuple[str, str]]:
        """Pairs of a word of ``short`` and one of ``long`` that has one character more.

        Of equal characters in a row the last counts as the new one, so a pair comes once.
        """
        for char, following in self.edges[long].items():
            for rest in self.shared(short, following):
                if rest[0] != char if rest else at_end:
                    yield before + rest, before + char + rest
        for char, following in self.edges[short].items():
            if char in self.edges[long]:
                yield from self.inserted(following, self.edges[long][char], at_end, before + char)


def near_pairs(words: list[str], length: int, low: int, high: int) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart, whose shorter word has ``length`` characters and the edit at ``low`` to ``high``.

    The sorted words have ``length`` characters or one more and agree outside that stretch.
    """
    before, after = words[0][:low], words[0][len(words[0]) - (length - high) :]
    ends = len(after)
    short = [word[low : len(word) - ends] for word in words if len(word) == length]
    long = sorted(word[low : len(word) - ends] for word in words if len(word) > length)
    if not short:
        return
    acceptor = Acceptor()
    start = acceptor.add(short)
    found = acceptor.replaced(start)
    for one, other in found:
        yield before + one + after, before + other + after
    if long:
        for one, other in acceptor.inserted(start, acceptor.add(long), high == length):
            yield before + one + after, before + other + after


def _best_near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of each initial state: how many near words it has there, and the most frequent of them."""
    names = ["word", "found", "near_n", "near"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    rows: list[tuple] = []

    def near(state: str, counts: dict[str, int]) -> None:
        best: dict[str, tuple] = {}
        for pair in near_pairs(list(counts), *map(int, state.split(" ", 3)[:3])):
            for word, other in (pair, pair[::-1]):
                number, n, name = best.get(word, (0, 0, None))
                better = name is None or (-counts[other], other) < (-n, name)
                best[word] = (number + 1, counts[other], other) if better else (number + 1, n, name)
        rows.extend((word, *found) for word, found in best.items())

    def taken() -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [()] * 4
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types, strict=True)], names)

    state, counts = None, {}
    for batch in batches:
        ends = pc.run_end_encode(batch.column("state"))
        words, numbers = batch.column("word").to_pylist(), batch.column("n").to_pylist()
        begin = 0
        for own, end in zip(ends.values.to_pylist(), ends.run_ends.to_pylist(), strict=True):
            if own != state:
                if len(counts) > 1:
                    near(state, counts)
                state, counts = own, {}
            counts.update(zip(words[begin:end], numbers[begin:end], strict=True))
            begin = end
        if len(rows) > ROWS_AT_ONCE:
            yield taken()
    if len(counts) > 1:
        near(state, counts)
    yield taken()


def initial_states(words: DataFrame, shortest: int) -> DataFrame:
    """Every word under each initial state it belongs to, at most ``WORDS_PER_STATE`` to a state.

    A word stands for itself and for words one character shorter.  States whose stretch is
    a single character are not split: their words differ in that character only.
    """
    spark, size = words.sparkSession, F.char_length("word")
    lengths = F.explode(F.array(size, size - 1)).alias("length")
    rows = words.select("word", "n", lengths).where(F.col("length") >= shortest)
    rows = rows.select("*", F.lit(0).alias("low"), F.col("length").alias("high"))
    found = []
    while True:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high").alias("high")))
        rows = rows.select("word", "n", "length", F.explode(halves).alias("x")).select("word", "n", "length", "x.low", "x.high").where("low < high")
        parts = F.substring("word", F.lit(1), F.col("low")), F.expr("right(word, length - high)")
        rows = rows.withColumn("state", F.concat_ws(" ", "length", "low", "high", F.concat(*parts)))
        crowded = rows.groupBy("state").agg(F.count("*").alias("words"), F.max(F.col("high") - F.col("low")).alias("width"))
        crowded = crowded.where((F.col("words") > WORDS_PER_STATE) & (F.col("width") > 1)).select("state", F.lit(True).alias("crowded"))
        path = storage.fresh_dir(spark, "initial-states")
        rows.join(crowded, "state", "left").write.parquet(path)
        stored = spark.read.parquet(path)
        found.append(stored.where("crowded IS NULL").drop("crowded"))
        rows = stored.where("crowded").drop("crowded", "state")
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, found)


def spelling_variants(counts: DataFrame, shortest: int = 7, fewest: int = 2, ratio: int = 10) -> DataFrame:
    """Columns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each word of ``counts``.

    ``counts`` has columns ``word`` and ``n``; counts of a repeated word add up, NULL words
    and words with fewer than ``shortest`` code points or ``fewest`` occurrences are left
    out.  ``n_near`` is the number of words one edit away; ``form`` is the most frequent of
    them (of equally frequent ones the first), if it occurs ``ratio`` times as often or
    more, and else NULL.  ``root`` is the word that the forms lead to, the word itself
    where there is none.
    """
    if ratio < 2 or shortest < 2:
        raise ValueError("forms must occur twice as often or more, and words have two characters or more")
    spark = counts.sparkSession
    words = counts.where(F.char_length("word") >= shortest).groupBy("word").agg(F.sum("n").cast("long").alias("n")).where(F.col("n") >= fewest)
    path = storage.fresh_dir(spark, "vocabulary")
    words.write.parquet(path)
    words = spark.read.parquet(path)

    dealt = initial_states(words, shortest).repartition("state").sortWithinPartitions("state", "word")
    near = dealt.select("state", "word", "n").mapInArrow(_best_near, "word string, found long, near_n long, near string")
    near = near.groupBy("word").agg(F.sum("found").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best"))
    near = near.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n"))
    formed = F.col("near_n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("near")).alias("form"), F.when(formed, F.col("near_n")).alias("form_n")
    )
    path = storage.fresh_dir(spark, "word-forms")
    found.write.parquet(path)
    found = spark.read.parquet(path)

    # Every form is ``ratio`` times as frequent as its word, which bounds the way to the root.
    links = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    largest, steps = words.agg(F.max("n")).first()[0] or 0, 1
    while fewest * ratio**steps < largest:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        steps *= 2
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
