"""Vectorised hashing of the words of many texts at once, on the raw UTF-8 bytes of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 15

#: True for the bytes that separate words: space and the controls from tab to carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base modulo 2^64, and of its inverse; kept between calls."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        grown = []
        for factor in (BASE, pow(BASE, -1, 1 << 64)):
            row = np.full(size, factor, np.uint64)
            row[0] = 1
            grown.append(np.cumprod(row, dtype=np.uint64))
        _powers = tuple(grown)
    return _powers[0][:n], _powers[1][:n]


class RangeHash:
    """Hashes of any ranges of a number sequence, each in constant time after one pass over it.

    Equal ranges of any two sequences have equal hashes, wherever they lie."""

    def __init__(self, values: np.ndarray):
        up, self.down = powers(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        size = np.subtract(end, start).astype(np.uint64)
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + size)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of a string column: first row, row after the last, their bytes, and where each
    text begins in them (with the end of the last one). A null counts as empty. A run holds at most
    ``SLICE_BYTES``, or one longer text, so memory follows the longest text and not the batch."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, len(texts))
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte of each word, the byte after its end, and the number of each text's first word
    (with the total at the end). ``bounds`` is as :func:`text_slices` gives it."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    space = IS_SPACE[data]
    before, after = np.empty_like(space), np.empty_like(space)
    before[1:], after[:-1] = space[:-1], space[1:]
    before[bounds[bounds < len(data)]] = True
    after[bounds[bounds > 0] - 1] = True
    starts = np.flatnonzero(before & ~space)
    return starts, np.flatnonzero(after & ~space) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return RangeHash(data.astype(np.uint64) + np.uint64(1)).of(starts, ends)
