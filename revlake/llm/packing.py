"""Order-preserving packing of tokenised documents into fixed-length training sequences.

Documents keep their order and are laid end to end; dynamic programming then chooses
where sequences end, at ends of documents or sentences where it can, so that padding
plus a penalty for each truncated document or sentence is least.  A sequence costs its
padding, which falls linearly with its length, so the best start of a sequence is the
minimum over a sliding window and a monotone queue gives it in constant time.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from revlake.llm.buffers import binary_array, blocks, byte_view
from revlake.llm.word_arrays import RememberedIds, fingerprints, word_spans

#: What a cut costs, in tokens of padding.
SENTENCE_CUT = 8
WORD_CUT = 24
#: Text bytes packed together; each such stretch ends with a sequence of its own.
STRETCH_BYTES = 6 << 20


def choose_cuts(ends: np.ndarray, costs: np.ndarray, length: int) -> np.ndarray:
    """The ends (in tokens) of the sequences of least padding plus cut costs.

    ``ends`` are the allowed cuts, rising, at most ``length`` apart, the last one closing
    the stretch.  A sequence whose length is a power of two needs no padding.
    """
    places = np.append(0, ends)
    froms, tos, size = [], [], 1  # pairs of cuts that are a power of two apart
    while size <= length:
        before = np.searchsorted(places, places - size)
        to = np.flatnonzero(places[before] == places - size)
        froms.append(before[to])
        tos.append(to)
        size *= 2
    to = np.concatenate(tos)
    exact = np.concatenate(froms)[np.argsort(to, kind="stable")].tolist()
    upto = np.cumsum(np.bincount(to, minlength=len(places))).tolist()
    at, cost_of = places.tolist(), [0, *costs.tolist()]
    best, came_from = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (cost so far plus place, index), rising
    for j in range(1, len(at)):
        place = at[j]
        while at[queue[0][1]] < place - length:
            queue.popleft()
        least, source = queue[0]
        least += length - place
        for i in exact[upto[j - 1] : upto[j]]:
            if best[i] < least:
                least, source = best[i], i
        best[j], came_from[j] = least + cost_of[j], source
        key = best[j] + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = came_from[j]
    return np.asarray(cuts[::-1], np.int64)


def allowed_cuts(document_ends: np.ndarray, sentence_ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a sequence may end, and what ending there costs.

    Besides ends of documents and sentences, long stretches without either may be cut
    between tokens, and so may the last ones, whose rest then splits into powers of two.
    """
    total = int(document_ends[-1])
    known = np.union1d(document_ends, sentence_ends[sentence_ends > 0])
    gaps = np.diff(known, prepend=0)
    step = max(1, length // 4)
    fillers = [np.arange(end - gap + step, end, step) for end, gap in zip(known[gaps > step].tolist(), gaps[gaps > step].tolist(), strict=True)]
    ends = np.unique(np.concatenate([known, np.arange(max(1, total - length), total), *fillers]))
    costs = np.full(len(ends), WORD_CUT, np.int64)
    costs[np.isin(ends, sentence_ends)] = SENTENCE_CUT
    costs[np.isin(ends, document_ends)] = 0
    return ends, costs


class WordTokenizer:
    """A tokenizer whose tokens never cross white space, applied once to each distinct word."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known = RememberedIds(500_000)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts, the bounds of each text's ids, and where sentences end among the ids."""
        data, offsets = byte_view(texts)
        starts, ends, firsts = word_spans(data, offsets)

        def encode(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            raw = data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(starts[places].tolist(), ends[places].tolist(), strict=True)]
            found = [encoded.ids for encoded in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            return np.fromiter((i for ids in found for i in ids), np.uint32), np.fromiter(map(len, found), np.int64, len(found))

        ids, counts = self.known.ids(fingerprints(data, starts, ends), encode)
        upto = np.append(0, np.cumsum(counts))
        closing = np.isin(data[ends - 1], np.frombuffer(b".!?", np.uint8)) if len(ends) else np.zeros(0, bool)
        return ids, upto[firsts], upto[1:][closing]


@lru_cache(2)
def _tokenizer(definition: str) -> WordTokenizer:
    """One per Python worker, kept between its tasks."""
    return WordTokenizer(definition)


def pack(documents: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of documents in sequences of at most ``length`` tokens, each document closed by ``end_id``.

    One row a piece: ``key``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place in the sequence) and ``ids``
    (little-endian unsigned 32-bit integers).  NULL and empty texts are a lone end token;
    repeated rows are packed each; other columns are left out; an empty table gives none.
    Every task packs the rows it scans in bounded stretches, so nothing is shuffled.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        sequence = TaskContext.get().partitionId() << 32
        for block in blocks(batches, "text", STRETCH_BYTES):
            ids, bounds, sentences = tokenizer.encode_texts(block.column("text"))
            ids = np.insert(ids, bounds[1:], end_id)
            closed = np.arange(len(bounds))  # end tokens before each bound
            sentences = sentences + np.searchsorted(bounds[1:], sentences, side="left")
            bounds = bounds + closed
            cuts = choose_cuts(*allowed_cuts(bounds[1:], sentences, length), length)
            places = np.union1d(bounds, cuts)
            starts, ends = places[:-1], places[1:]
            document = np.searchsorted(bounds, starts, side="right") - 1
            of_sequence = np.searchsorted(cuts, starts, side="right")
            columns = {
                "start": starts - bounds[document],
                "length": ends - starts,
                "doc_tokens": np.diff(bounds)[document],
                "sequence_id": sequence + of_sequence,
                "offset": starts - np.append(0, cuts)[of_sequence],
            }
            sequence += len(cuts)
            yield pa.RecordBatch.from_arrays(
                [block.column("key").take(pa.array(document)), *map(pa.array, columns.values()), binary_array(ids.astype("<u4"), places * 4)],
                ["key", *columns, "ids"],
            )

    narrow = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    kind = narrow.schema["key"].dataType.simpleString()
    schema = f"key {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return narrow.mapInArrow(run, schema).withColumnRenamed("key", key)
