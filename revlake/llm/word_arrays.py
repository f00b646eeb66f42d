"""Words as arrays: fingerprints of byte spans, and token ids remembered by fingerprint."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit fingerprint of each byte span; the spans are in order, not empty and do not overlap.

    Every byte counts with a number drawn for its value and place, so spans that are built
    alike, such as mirror images, do not meet more often than others.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    covered = np.zeros(len(data) + 1, np.int8)
    covered[starts] += 1
    covered[ends] -= 1
    inside = np.cumsum(covered[:-1], dtype=np.int8).view(bool)
    first = np.cumsum(lengths) - lengths
    place = np.arange(1, int(lengths.sum()) + 1, dtype=np.uint64) - np.repeat(first, lengths).astype(np.uint64)
    return mixed(np.add.reduceat(mixed(place << np.uint64(8) | data[inside]), first) + lengths.astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs without ASCII white space, and each text's first word (with a closing bound)."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = np.ones(len(data) + 1, bool)  # white space or a text's end stands before this byte
    begins[1:] = space
    begins[offsets] = True
    starts = np.flatnonzero(begins[:-1] & ~space)
    closes = np.ones(len(data) + 1, bool)
    closes[:-1] = space
    closes[offsets] = True
    stops = np.flatnonzero(closes)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    return starts, ends, np.searchsorted(starts, offsets)


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The given stretches of ``flat``, one after the other."""
    total = np.cumsum(lengths)
    return flat[np.arange(int(total[-1]) if len(total) else 0) + np.repeat(starts - total + lengths, lengths)]


class RememberedIds:
    """Token ids of the words seen so far, so that each distinct word is encoded once.

    Holds about ``limit`` words; beyond that it forgets the less used half of them.
    """

    def __init__(self, limit: int = 1_000_000):
        self.limit = limit
        self.prints, self.starts, self.lengths, self.uses = np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
        self.flat = np.zeros(0, np.uint32)

    def _forget(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: len(self.uses) // 2])
        self.flat = gather(self.flat, self.starts[kept], self.lengths[kept])
        self.prints, self.lengths, self.uses = self.prints[kept], self.lengths[kept], self.uses[kept] // 2
        self.starts = np.cumsum(self.lengths) - self.lengths

    def ids(self, prints: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids one after the other, and how many each word has.

        ``encode`` gets the places (in ``prints``) of words not seen before and returns
        their ids in one array and the number of ids of each.
        """
        while len(self.prints) > self.limit or len(self.flat) > 8 * self.limit:
            self._forget()
        distinct, place, which = np.unique(prints, return_index=True, return_inverse=True)
        uses = np.bincount(which, minlength=len(distinct))
        at = np.searchsorted(self.prints, distinct)
        missing = np.ones(len(distinct), bool)
        missing[at < len(self.prints)] = self.prints[at[at < len(self.prints)]] != distinct[at < len(self.prints)]
        if missing.any():
            flat, lengths = encode(place[missing])
            starts = len(self.flat) + np.cumsum(lengths) - lengths
            where = at[missing]
            self.prints = np.insert(self.prints, where, distinct[missing])
            self.starts, self.lengths = np.insert(self.starts, where, starts), np.insert(self.lengths, where, lengths)
            self.uses = np.insert(self.uses, where, 0)
            self.flat = np.concatenate((self.flat, flat.astype(np.uint32)))
            at = np.searchsorted(self.prints, distinct)
        self.uses[at] += uses
        at = at[which]
        return gather(self.flat, self.starts[at], self.lengths[at]), self.lengths[at]
