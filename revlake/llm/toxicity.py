"""Toxicity by weak supervision.

Many simple voters, word lists and patterns, each say whether a text looks toxic.  A
generative model of their votes over all documents estimates how accurate each voter is
and which voters repeat each other, and gives every pattern of votes a posterior
probability.  A linear classifier over words then learns from those posterior labels, so
that it also knows words that no list holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake import storage
from revlake.llm.buffers import binary_array, blocks, byte_view
from revlake.llm.labelled import training_labels
from revlake.llm.word_arrays import fingerprints, word_spans

#: Word lists; each is a voter. Words are in lower case.
LEXICONS = {
    "mind": "idiot idiots moron morons stupid dumb imbecile cretin dimwit halfwit brainless fool",
    "worth": "worthless pathetic loser losers useless pitiful",
    "disgust": "disgusting scum trash filth vermin revolting",
    "mockery": "clown clowns freak creep coward weirdo",
    "profanity": "bastard bitch asshole shit fuck fucking crap damn",
    "german": "dummkopf abschaum arschloch trottel versager vollidiot",
    "french": "imbécile connard crétin salaud abruti",
    "spanish": "idiota estúpido imbécil escoria payaso",
}
#: Words that address or belittle somebody when they stand before a listed word.
ADDRESS = "you your youre such are a an these those"
#: Documents of each posterior label that the classifier is trained on, at most.
TRAINING_ROWS = 1500
#: A text at or above this score counts as toxic.
REJECT_AT = 0.7


#: Labelled documents that further lists are learned from, at most.
LABELLED_ROWS = 6000
#: Lists of word beginnings learned from labelled documents; each is a voter.
LEARNED_LISTS = 4
VOTERS = len(LEXICONS) + LEARNED_LISTS + 3


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words (runs of letters, A-Z in lower case) and the bounds of each text's words.

    There are three rows: the whole word, its first four bytes and its first five, which
    stand for a stem; a word without more letters than that repeats the whole word.
    """
    data, offsets = byte_view(texts)
    lower = data | 0x20
    letter = ((lower >= 97) & (lower <= 122) & (data < 128)) | (data >= 128)
    folded = np.where(letter, np.where(data < 128, lower, data), 32).astype(np.uint8)
    starts, ends, firsts = word_spans(folded, offsets)
    found = np.repeat(fingerprints(folded, starts, ends)[None], 3, axis=0)
    for row, size in enumerate((4, 5), 1):
        longer = ends - starts > size
        found[row, longer] = fingerprints(folded, starts[longer], starts[longer] + size) ^ np.uint64(size)
    return found, firsts


@dataclass(frozen=True)
class Voters:
    """The voters' word lists as fingerprints: the lexicons and those learned from labelled rows."""

    lists: list[np.ndarray]
    address: np.ndarray

    @classmethod
    def of(cls, learned: np.ndarray) -> Voters:
        words = [np.unique(letter_words(pa.array([lexicon]))[0][0]) for lexicon in [*LEXICONS.values(), ADDRESS]]
        return cls([*words[:-1], *(learned[learned % LEARNED_LISTS == i] for i in range(LEARNED_LISTS))], words[-1])

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Each text's votes as bits: one for each list, then three patterns.

        The patterns: a listed word right after a word of address, two or more different
        listed words, and listed words as one in a hundred words or more.
        """
        words, firsts = letter_words(texts)
        text_of = np.repeat(np.arange(len(texts)), np.diff(firsts))
        lists = [np.isin(words, known).any(axis=0) for known in self.lists]
        listed = np.logical_or.reduce(lists)
        after = np.zeros(len(listed), bool)
        after[1:] = np.isin(words[0, :-1], self.address) & (text_of[1:] == text_of[:-1])
        found = np.zeros(len(texts), np.int64)
        for bit, hits in enumerate([*lists, listed & after]):
            found[np.unique(text_of[hits])] |= 1 << bit
        pairs = np.unique(np.stack([text_of[listed].astype(np.uint64), words[0, listed]]), axis=1)[0].astype(np.int64)
        found[np.bincount(pairs, minlength=len(texts)) >= 2] |= 1 << (len(lists) + 1)
        counts = np.bincount(text_of[listed], minlength=len(texts))
        found[(counts > 0) & (100 * counts >= np.diff(firsts))] |= 1 << (len(lists) + 2)
        return found


def telling_words(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Words and word beginnings that nearly always come with label 1, more often than chance explains."""
    if not labels.any():
        return np.zeros(0, np.uint64)
    words, which, counts = np.unique(np.concatenate(documents), return_inverse=True, return_counts=True)
    toxic = np.bincount(which, np.repeat(labels, list(map(len, documents))), len(words))
    usual = labels.mean()
    return words[(toxic >= 0.95 * counts) & (toxic * np.log(1 / usual) >= np.log(1e5))]


def fired(patterns: np.ndarray) -> np.ndarray:
    """Which voters fired, a column each."""
    return (patterns[:, None] >> np.arange(VOTERS) & 1).astype(float)


def first_rates(patterns: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each voter fires in clean and in toxic documents, from labelled ones where there are any."""
    usual = np.array([[0.002] * VOTERS, [0.2] * VOTERS])
    seen = [counts * (labels == kind) for kind in (0, 1)]
    return np.stack([(own @ fired(patterns) + usual[kind]) / (own.sum() + 1) for kind, own in enumerate(seen)])


def posteriors(patterns: np.ndarray, counts: np.ndarray, start: np.ndarray, rounds: int = 40) -> np.ndarray:
    """Chance of toxicity for each pattern of votes, from how often each pattern occurs.

    Expectation maximisation over two hidden classes estimates how often each voter fires
    in either, held near the ``start`` rates; a voter that does not fire abstains.  Voters
    that agree more within a class than independent ones would share their weight: each
    one's evidence is divided by the correlations it takes part in.
    """
    votes, share = fired(patterns), counts / counts.sum()
    prior, rates, weight = 0.05, start, np.ones(VOTERS)
    for _ in range(rounds):
        evidence = votes * np.log(np.maximum(rates[1] / rates[0], 1))  # a vote never speaks for a clean text
        chance = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + evidence @ weight, -50, 50)))
        chance[patterns == 0] = 0.01
        together = np.zeros((VOTERS, VOTERS))
        new = np.empty_like(rates)
        for kind, belief in enumerate((share * (1 - chance), share * chance)):
            held = 0.5 * belief.sum() + 1e-9
            new[kind] = np.clip((belief @ votes + held * start[kind]) / (belief.sum() + held), 1e-6, 1 - 1e-6)
            apart = votes - new[kind]
            spread = np.sqrt(new[kind] * (1 - new[kind]) * max(belief.sum(), 1e-9))
            together = np.maximum(together, (apart * belief[:, None]).T @ apart / np.outer(spread, spread))
        rates, prior = new, float(np.clip((share * chance).sum(), 0.01, 0.5))
        np.fill_diagonal(together, 0)
        weight = 1 / (1 + np.where(together > 0.3, np.clip(together, 0, 1), 0).sum(axis=1) / 4)
    return chance


@dataclass(frozen=True)
class ToxicityModel:
    """Words (as rising fingerprints) with their weights, and the constant part."""

    words: np.ndarray
    weights: np.ndarray
    constant: float

    @classmethod
    def train(cls, documents: list[np.ndarray], labels: np.ndarray, penalty: float = 2e-4, steps: int = 400) -> ToxicityModel:
        """Sparse logistic regression on the distinct words of each document, by accelerated proximal gradient.

        ``labels`` are posterior chances. Words of fewer than four documents are left out.
        """
        if not len(labels) or labels.max() < 0.5:
            return cls(np.zeros(0, np.uint64), np.zeros(0), -4.0)
        words, counts = np.unique(np.concatenate(documents), return_counts=True)
        words = words[counts >= 4]
        row = np.repeat(np.arange(len(documents)), list(map(len, documents)))
        every = np.concatenate(documents)
        column = np.minimum(np.searchsorted(words, every), max(0, len(words) - 1))
        known = words[column] == every if len(words) else np.zeros(len(every), bool)
        row, column = row[known], column[known]
        # Each word's step follows how common it is, so that rare and telling words learn as fast as common ones.
        rate = 4.0 / np.maximum(np.bincount(column, minlength=len(words)) / len(labels), 1e-9) / np.bincount(row, minlength=len(labels)).max().clip(1)
        weights, ahead, constant, pace = np.zeros(len(words)), np.zeros(len(words)), 0.0, 1.0
        for _ in range(steps):
            odds = constant + np.bincount(row, ahead[column], len(labels))
            error = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - labels) / len(labels)
            new = ahead - rate * np.bincount(column, error[row], len(words))
            new = np.sign(new) * np.maximum(np.abs(new) - rate * penalty, 0)
            constant -= 2.0 * error.sum()
            faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
            ahead = new + (pace - 1) / faster * (new - weights)
            weights, pace = new, faster
        kept = weights != 0
        return cls(words[kept], weights[kept], constant)

    def scores(self, texts: pa.Array) -> np.ndarray:
        words, firsts = letter_words(texts)
        if not len(self.words) or not words.size:
            return np.full(len(texts), 1 / (1 + np.exp(-self.constant)))
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        row, place = np.nonzero(self.words[at] == words)
        text_of = np.searchsorted(firsts, place, side="right") - 1
        once = np.unique(text_of * len(self.words) + at[row, place])  # a word counts once a text
        odds = self.constant + np.bincount(once // len(self.words), self.weights[once % len(self.words)], len(texts))
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        words, firsts = letter_words(block.column("text"))
        found = [np.unique(words[:, a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        bounds = 8 * np.cumsum([0, *map(len, found)])
        yield pa.RecordBatch.from_arrays([block.column("label"), binary_array(np.concatenate(found), bounds)], ["label", "words"])


def _sample(rows: DataFrame, chosen: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct words and labels of the chosen rows, whose number is bounded."""
    found = rows.join(F.broadcast(chosen), "key").select("label", "text").mapInArrow(_distinct_words, "label double, words binary").toPandas()
    return [np.frombuffer(words, np.uint64) for words in found.words], found.label.to_numpy()


def fit(documents: DataFrame, labels: DataFrame | None = None, label: str = "toxic", key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fit the voters on all documents, and the classifier on at most :data:`TRAINING_ROWS` of either posterior label.

    ``labels`` are optional: further word lists are learned from at most
    :data:`LABELLED_ROWS` of them outside the held-out fold.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    learned, known = np.zeros(0, np.uint64), None
    if labels is not None:
        known = training_labels(labels, label, LABELLED_ROWS, key).select(F.col(key).alias("key"), F.col("label").cast("double"))
        learned = telling_words(*_sample(rows, known))
    voters = spark.sparkContext.broadcast(Voters.of(learned))

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(voters.value.votes(block.column("text")))], ["key", "votes"])

    path = storage.fresh_dir(spark, "toxicity-votes")
    rows.mapInArrow(vote, f"key {rows.schema['key'].dataType.simpleString()}, votes long").write.parquet(path)
    voted = spark.read.parquet(path)
    patterns = voted.groupBy("votes").count().toPandas()  # at most one row for each combination of voters
    if patterns.empty:
        return ToxicityModel.train([], np.zeros(0))
    start = first_rates(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
    if known is not None:
        seen = voted.join(F.broadcast(known), "key").groupBy("votes", "label").count().toPandas()
        start = first_rates(seen.votes.to_numpy(np.int64), seen.label.to_numpy(), seen["count"].to_numpy())
    chance = posteriors(patterns.votes.to_numpy(), patterns["count"].to_numpy(), start)
    believed = spark.createDataFrame(list(zip(patterns.votes.tolist(), chance.tolist(), strict=True)), "votes long, label double")
    labelled = voted.join(F.broadcast(believed), "votes").select("key", "label")
    order = [F.xxhash64("key", F.lit("sample")), F.col("key")]
    chosen = labelled.where("label >= 0.5").orderBy(*order).limit(TRAINING_ROWS).union(labelled.where("label < 0.5").orderBy(*order).limit(TRAINING_ROWS))
    return ToxicityModel.train(*_sample(rows, chosen.dropDuplicates(["key"])))


def score(documents: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key`` and ``score``, the chance of toxicity, for every whole text.

    NULL and empty texts get the model's constant score, which is low; repeated rows are
    scored each; other columns are left out.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(sent.value.scores(block.column("text")))], ["key", "score"])

    narrow = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    return narrow.mapInArrow(run, f"key {narrow.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)


def without_toxic(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The rows, all columns kept, whose text scores below :data:`REJECT_AT`."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            yield block.filter(pa.array(sent.value.scores(block.column(text)) < REJECT_AT))

    return documents.mapInArrow(run, documents.schema)
