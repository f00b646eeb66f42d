"""Byte-level BPE by merge replay.

The distinct words of a block of documents are its corpus.  An inverted index leads from
each pair of neighbouring tokens to the word positions where it stands, and merges are
replayed over it in rank order: each pass applies the lowest-ranked merge still open in
every word (merges in different words never touch) and then looks up only the pairs next
to the merged tokens again.  A word is replayed once, however often it occurs, and its
ids are remembered for later blocks.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from revlake.llm.buffers import binary_array, blocks, byte_view
from revlake.llm.word_arrays import RememberedIds, fingerprints, gather

#: How a text is cut into words before merging; merges never cross words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The short endings that the pattern cuts off, by their length with the apostrophe.
ENDINGS = {2: ("s", "t", "m", "d"), 3: ("re", "ve", "ll")}
OTHER, LETTER, NUMBER, SPACE = range(4)
NEVER = np.iinfo(np.int64).max


def read_ranks(path: str) -> bytes:
    """A rank file's content: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for found in regex.finditer(pattern, every):
            kinds[ord(found[0][0]) : ord(found[0][-1]) + 1] = kind
    return kinds


def split_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of the words that :data:`SPLIT_PATTERN` finds in every text; words fill the texts without gaps."""
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    first = np.zeros(len(codes) + 1, bool)
    first[np.searchsorted(leads, offsets)] = True
    kinds = _kinds()[codes]
    last = first[1:]  # the text ends after this character
    space = kinds == SPACE
    starts = np.ones(len(codes), bool)
    # A new kind starts a word, but one plain blank before other characters belongs to them.
    starts[1:] = (kinds[1:] != kinds[:-1]) & ~((codes[:-1] == 32) & ~space[1:])
    # Of several white-space characters before a word, the last one stands apart or joins the word.
    starts[:-1] |= space[:-1] & ~space[1:] & ~last[:-1]
    starts |= first[:-1]
    quotes = np.flatnonzero((codes == 39) & starts)
    for length, endings in ENDINGS.items():
        at = quotes[quotes + length <= len(codes)]
        for ending in endings:
            fits = np.ones(len(at), bool)
            for i, letter in enumerate(ending, 1):
                fits &= (codes[at + i] == ord(letter)) & ~first[at + i]
            found = at[fits]
            starts[found + 1] = False
            after = found + length
            starts[after[after < len(codes)]] = True
    return leads[starts]


class MergeReplay:
    """Encodes words by replaying the merges that a rank file implies."""

    def __init__(self, ranks: bytes):
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.byte_ids = np.asarray([ids[bytes([b])] for b in range(256)], np.int64)
        #: Every split of every token: the pair's two ids in one number, and the id that it merges to.
        pairs = {
            ids[token[:cut]] << 32 | ids[token[cut:]]: rank
            for token, rank in ids.items()
            for cut in range(1, len(token))
            if token[:cut] in ids and token[cut:] in ids
        }
        self.pairs = np.asarray(sorted(pairs), np.int64)
        self.merged = np.asarray([pairs[pair] for pair in self.pairs.tolist()], np.int64)
        tokens = [token for token, _ in sorted(ids.items(), key=lambda item: item[1])]
        assert [ids[token] for token in tokens] == list(range(len(tokens))), "ranks must count up from 0"
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.asarray(list(map(len, tokens)), np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.known = RememberedIds()

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to; the index from distinct pairs to positions is looked up once a pair."""
        pairs, positions = np.unique(left << 32 | right, return_inverse=True)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.merged[at], NEVER)[positions]

    def encode_words(self, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words that start at ``starts`` and fill ``text``: all in one array, and how many each has."""
        size, ends = len(text), np.append(starts[1:], len(text))
        ids = self.byte_ids[text]
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        after[ends - 1] = before[starts] = -1
        word = np.repeat(np.arange(len(starts)), ends - starts)
        merge = np.full(size + 1, NEVER)  # of the pair that starts at a position; the last place stands for none
        inner = np.flatnonzero(after >= 0)
        merge[inner] = self._merge_of(ids[inner], ids[inner + 1])
        open_at = inner[merge[inner] != NEVER]
        while len(open_at):
            words = word[open_at]
            heads = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            lowest = np.repeat(np.minimum.reduceat(merge[open_at], heads), np.diff(np.append(heads, len(open_at))))
            left = open_at[merge[open_at] == lowest]
            # In a run such as a-a-a the same merge overlaps itself: the leftmost goes first.
            overlaps = np.append(False, after[left[:-1]] == left[1:])
            if overlaps.any():
                run_start = np.maximum.accumulate(np.where(overlaps, 0, np.arange(len(left))))
                left = left[(np.arange(len(left)) - run_start) % 2 == 0]
            right = after[left]
            ids[left], ids[right] = merge[left], -1
            merge[right] = NEVER
            following = after[left] = after[right]
            before[following[following >= 0]] = left[following >= 0]
            previous = before[left]
            touched = np.concatenate((left, previous[previous >= 0]))
            merge[touched] = NEVER
            touched = np.unique(touched[after[touched] >= 0])
            merge[touched] = self._merge_of(ids[touched], ids[after[touched]])
            open_at = open_at[merge[open_at] != NEVER]
            new = touched[merge[touched] != NEVER]
            open_at = np.union1d(open_at, new)
        kept = ids >= 0
        return ids[kept], np.add.reduceat(kept, starts, dtype=np.int64)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts in one array, and the bounds of each text's ids; NULL is the empty text."""
        data, offsets = byte_view(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts = split_words(data, offsets)
        lengths = np.diff(np.append(starts, len(data)))

        def encode(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            sizes = lengths[places]
            return self.encode_words(gather(data, starts[places], sizes), np.cumsum(sizes) - sizes)

        ids, counts = self.known.ids(fingerprints(data, starts, starts + lengths), encode)
        return ids, np.append(0, np.cumsum(counts))[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that ids stand for, and the bounds of each id's bytes."""
        lengths = self.token_lengths[ids]
        return gather(self.token_bytes, self.token_starts[ids], lengths), np.append(0, np.cumsum(lengths))


@lru_cache(2)
def _replay(ranks: bytes) -> MergeReplay:
    """One per Python worker, kept between its tasks."""
    return MergeReplay(ranks)


def encode(documents: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``key`` and ``ids``: every whole text's ids as little-endian unsigned 32-bit integers.

    NULL and empty texts have empty ids, repeated rows are encoded each, and other columns
    are left out.  The rank file is read once and sent to the executors; its size is fixed.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = _replay(ranks.value)
        for block in blocks(batches, "text"):
            ids, bounds = replay.encode_texts(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("key"), binary_array(ids.astype("<u4"), bounds * 4)], ["key", "ids"])

    narrow = documents.select(documents[key].alias("key"), documents[text].alias("text"))
    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInArrow(run, f"key {kind}, ids binary").withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks_path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Columns ``key``, ``ids`` and ``decoded``, the bytes that the ids stand for. NULL ids decode to nothing."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay = _replay(ranks.value)
        for block in blocks(batches, "ids"):
            packed, bounds = byte_view(block.column("ids"))
            text, ends = replay.decode(np.frombuffer(packed.tobytes(), "<u4"))
            yield pa.RecordBatch.from_arrays([*block.columns, binary_array(text, ends[bounds // 4])], ["key", "ids", "decoded"])

    narrow = encoded.select(encoded[key].alias("key"), encoded[ids].alias("ids"))
    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInArrow(run, f"key {kind}, ids binary, decoded binary").withColumnsRenamed({"key": key, "ids": ids})
