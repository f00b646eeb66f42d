"""Text quality by supervised subword embeddings.

Every word, pair of words and short run of characters hashes to a learned vector.  A document is
the mean of its vectors, and a softmax layer turns that mean into a probability.  The
vectors and the layer are trained together by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.buffers import binary_array, blocks, byte_view
from revlake.llm.labelled import training_labels
from revlake.llm.word_arrays import fingerprints, mixed, word_spans

BUCKET_BITS = 17
DIMENSIONS = 10
#: Lengths of the character runs, in bytes; they may hold the blank before or after a word.
RUNS = (2, 3, 4)
#: Labelled documents that the vectors are trained on, at most.
TRAINING_ROWS = 3000
EPOCHS = 12


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words, pairs of words and each run length: every feature's bucket, and the bounds of each text's features."""
    shift = np.uint64(64 - BUCKET_BITS)
    starts, ends, firsts = word_spans(data, offsets)
    words = fingerprints(data, starts, ends)
    yield (words >> shift).astype(np.int32), firsts
    # Neighbouring words; all repetitions of a word share one bucket.
    pairs = mixed(words[1:] ^ words[:-1])
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    inner = text_of[1:] == text_of[:-1]
    yield (pairs[inner] >> shift).astype(np.int32), np.append(0, np.cumsum(np.bincount(text_of[1:][inner], minlength=len(offsets) - 1)))
    codes = mixed(np.arange(1, 257, dtype=np.uint64))[data]
    runs = codes
    for size in range(2, max(RUNS) + 1):
        runs = runs[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :] if len(runs) > 1 else runs[:0]
        if size in RUNS:
            inside = np.ones(len(runs) + size, bool)
            for back in range(1, size):  # runs that would reach into the next text
                inside[np.maximum(offsets[1:] - back, 0)] = False
            inside = inside[: len(runs)]
            bounds = np.append(0, np.cumsum(inside))[np.minimum(offsets, len(runs))]
            yield ((runs[inside] * np.uint64(0xBF58476D1CE4E5B9)) >> shift).astype(np.int32), bounds


@dataclass(frozen=True)
class QualityModel:
    """What each bucket adds to the log-odds of label 1 when it makes up a whole document, and the constant part."""

    odds: np.ndarray
    constant: float

    @classmethod
    def train(cls, documents: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> QualityModel:
        """``documents``: distinct buckets and their shares. Without both labels, every score is one half."""
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(1 << BUCKET_BITS), 0.0)
        random = np.random.default_rng(11)
        vectors = random.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
        layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
        weight = len(labels) / (2 * np.bincount(labels, minlength=2))
        steps, done = EPOCHS * len(documents), 0
        for _ in range(EPOCHS):
            for i in random.permutation(len(documents)):
                rate = 0.5 * (1 - done / steps)
                done += 1
                buckets, shares = documents[i]
                if not len(buckets):
                    continue
                mean = shares @ vectors[buckets]
                output = mean @ layer + bias
                chance = np.exp(output - output.max())
                error = chance / chance.sum()
                error[labels[i]] -= 1
                error *= min(weight[labels[i]], 4.0)
                back = layer @ error
                layer -= rate * np.outer(mean, error)
                bias -= 0.1 * rate * error
                vectors[buckets] -= (rate * len(buckets) ** 0.5) * shares[:, None] * back
        difference = layer[:, 1] - layer[:, 0]
        return cls((vectors @ difference).astype(np.float64), float(bias[1] - bias[0]))

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance of label 1 for each text; an empty text gets the constant part alone."""
        data, offsets = byte_view(texts)
        sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
        for buckets, bounds in features(data, offsets):
            upto = np.append(0, np.cumsum(self.odds[buckets]))
            sums += upto[bounds[1:]] - upto[bounds[:-1]]
            counts += np.diff(bounds)
        return 1 / (1 + np.exp(-np.clip(self.constant + sums / np.maximum(counts, 1), -50, 50)))


def _bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets of each text with their shares."""
    for block in blocks(batches, "text", 1 << 20):
        data, offsets = byte_view(block.column("text"))
        found = list(features(data, offsets))
        buckets, shares, ends = [], [], [0]
        for i in range(block.num_rows):
            own, counts = np.unique(np.concatenate([part[bounds[i] : bounds[i + 1]] for part, bounds in found]), return_counts=True)
            buckets.append(own.astype(np.int32))
            shares.append((counts / max(1, counts.sum())).astype(np.float32))
            ends.append(ends[-1] + 4 * len(own))
        columns = [binary_array(np.concatenate(parts), np.asarray(ends)) for parts in (buckets, shares)]
        yield pa.RecordBatch.from_arrays([block.column("label"), *columns], ["label", "buckets", "shares"])


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text") -> QualityModel:
    """Train on at most :data:`TRAINING_ROWS` labelled documents outside the held-out fold."""
    chosen = F.broadcast(training_labels(labels, label, TRAINING_ROWS, key))
    rows = documents.select(F.col(key), F.col(text).alias("text")).join(chosen, key).select("label", "text")
    bags = rows.mapInArrow(_bags, "label int, buckets binary, shares binary").toPandas()
    found = [(np.frombuffer(a, np.int32), np.frombuffer(b, np.float32)) for a, b in zip(bags.buckets, bags.shares, strict=True)]
    return QualityModel.train(found, bags.label.to_numpy(np.int64))


def score(documents: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key`` and ``score``, the chance of label 1, for every whole text.

    NULL and empty texts get the model's constant score; repeated rows are scored each;
    other columns are left out.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([block.column("key"), pa.array(sent.value.scores(block.column("text")))], ["key", "score"])

    narrow = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    return narrow.mapInArrow(run, f"key {narrow.schema['key'].dataType.simpleString()}, score double").withColumnRenamed("key", key)
