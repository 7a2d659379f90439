"""Word and shingle hashing over whole Arrow columns of text.

Texts stay UTF-8 bytes: one NumPy pass hashes every word of many documents at once, so no
Python string is made. Words are runs of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return; NULL counts as an empty text. Hashes are 64 bits wide
and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = np.array([9, 10, 11, 12, 13, 32])
IS_BLANK = np.isin(np.arange(256), BLANKS)
# Bytes of text worked on at once: a few dozen bytes of arrays are needed for each.
BLOCK_BYTES = 1 << 18
# Bytes hashed at once: their arrays stay in a core's cache.
HASH_BYTES = 1 << 14


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_values(fold_case: bool) -> np.ndarray:
    code = np.arange(256, dtype=np.uint64)
    if fold_case:
        code[65:91] += np.uint64(32)
    values = mix(code + np.uint64(1)) | np.uint64(1)
    values[BLANKS] = 0
    return values


LETTER = {fold: _letter_values(fold) for fold in (False, True)}
POWER = np.multiply.accumulate(np.full(1 << 13, 0x9E3779B97F4A7C15, dtype=np.uint64))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end, and where each row starts (one more offset than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return body[at[0]:at[-1]], at - at[0]


def text_blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple]:
    """Cut batches into runs of rows with about ``size`` bytes of text: (rows, bytes, row offsets)."""
    for batch in batches:
        body, at = utf8(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
            yield batch.slice(first, last - first), body[at[first]:at[last]], at[first:last + 1] - at[first]
            first = last


def word_spans(body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every word, and for each row the index of its first word (one more than rows)."""
    solid = ~IS_BLANK[body]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    rows = at[:-1][at[:-1] < at[1:]]
    begins[rows] = solid[rows]
    starts = np.flatnonzero(begins)
    return starts, np.searchsorted(starts, at)


def take_words(body: np.ndarray, at: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> pa.Array:
    """The chosen words as text, with A-Z lower-cased."""
    stops = np.sort(np.concatenate([np.flatnonzero(IS_BLANK[body]), at[1:]]))
    begin = starts[chosen]
    size = stops[np.searchsorted(stops, begin, side="right")] - begin
    offsets = np.concatenate([[0], np.cumsum(size)])
    letters = body[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], size)]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
    return pa.Array.from_buffers(pa.large_string(), len(chosen), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def word_hashes(body: np.ndarray, starts: np.ndarray, fold_case: bool) -> np.ndarray:
    """A hash for each word; ``fold_case`` makes A-Z equal to a-z."""
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(body), HASH_BYTES)), len(starts)))
    cuts = np.union1d(cuts, [0])
    for a, b in pairwise(cuts.tolist()):
        low, high = starts[a], starts[b] if b < len(starts) else len(body)
        begin = starts[a:b] - low
        place = np.arange(high - low, dtype=np.int32)
        place -= np.repeat(begin.astype(np.int32), np.diff(begin, append=high - low))
        out[a:b] = np.add.reduceat(LETTER[fold_case][body[low:high]] * POWER[place & (len(POWER) - 1)], begin)
    return mix(out)


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, each row's first run, and each run's first word.

    A row with fewer words has one run, its whole sequence; a row without words has none.
    """
    count = np.diff(first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    begin = np.concatenate([[0], np.cumsum(runs)])
    padded = np.append(words, np.zeros(size, np.uint64))
    sums = padded[:len(words)] * POWER[0]
    for i in range(1, size):
        sums += padded[i:len(words) + i] * POWER[i]
    for row in np.flatnonzero((count > 0) & (count < size)):  # the words behind it belong to other rows
        own = words[first[row]:first[row + 1]]
        sums[first[row]] = (own * POWER[:len(own)]).sum() + np.uint64(len(own))
    where = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    return mix(sums[where]), begin, where


def row_counts(chosen: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many of each row's elements are chosen; rows may be empty."""
    return np.diff(np.searchsorted(np.flatnonzero(chosen), first))


class Tally:
    """Weighted counts of integer codes, merged as they arrive so that memory follows the distinct codes."""

    def __init__(self, dtype, merge_at: int = 1 << 21):
        self.codes, self.counts = np.empty(0, dtype), np.empty(0, np.int64)
        self.waiting: list[np.ndarray] = []
        self.size, self.merge_at = 0, merge_at

    def add(self, codes: np.ndarray) -> None:
        self.waiting.append(codes)
        self.size += len(codes)
        if self.size >= self.merge_at:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct codes in order, and how often each has been added."""
        if self.waiting:
            codes, counts = np.unique(np.concatenate(self.waiting), return_counts=True)
            both = np.concatenate([self.codes, codes])
            self.codes, place = np.unique(both, return_inverse=True)
            self.counts = np.bincount(place, np.concatenate([self.counts, counts]), len(self.codes)).astype(np.int64)
            self.waiting, self.size = [], 0
        return self.codes, self.counts
