"""Context-triggered piecewise hashes: short fingerprints that stay alike when a text is edited."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .hashing import RangeHash

#: Bytes that decide whether a chunk ends, and the most chunks of a signature.
CONTEXT, MOST_CHUNKS = 7, 64
#: Chunks are 2^level bytes long on average; shorter ones than at this level say little.
LEAST_LEVEL = 2
#: Signatures of a fingerprint, each with chunks twice as long as the one before.
SIGNATURES = 4
SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def chunk_signature(ranges: RangeHash, ends: np.ndarray, size: int) -> str:
    """Two symbols (12 bits of its hash) for each chunk between the given ends."""
    if not len(ends) or ends[-1] != size:
        ends = np.append(ends, size)
    starts = np.concatenate([[0], ends[:-1]])
    codes = (ranges.of(starts, ends) >> np.uint64(52)).tolist()
    return "".join([SYMBOLS[code >> 6] + SYMBOLS[code & 63] for code in codes])


def fingerprint_of(text: str) -> str:
    """``level:signature:...`` of a whole text, from the finest signature to the coarsest.

    A chunk ends where the rolling hash of the last bytes is small enough, so an edit changes only
    the chunks around it. The level is the lowest with at most ``MOST_CHUNKS`` ends; the
    coarser signatures serve to compare with texts of other lengths, or of fewer repeats."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return f"{LEAST_LEVEL}" + ":" * SIGNATURES
    ranges = RangeHash(data.astype(np.uint64) + np.uint64(1))
    end = np.arange(1, len(data) + 1)
    start = np.maximum(end - CONTEXT, 0)
    rolling = (ranges.sums[1:] - ranges.sums[start]) * ranges.down[start]
    level = LEAST_LEVEL
    if len(data) > MOST_CHUNKS:
        level = max(level, 65 - int(np.partition(rolling, MOST_CHUNKS)[MOST_CHUNKS]).bit_length())
    signatures = []
    for coarser in range(level, level + SIGNATURES):
        end = end[rolling[end - 1] < np.uint64(1 << 64 - coarser)]
        signatures.append(chunk_signature(ranges, end, len(data)))
    return ":".join([str(level), *signatures])


def common_chunks(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, one step on whole bit rows for each chunk of ``b``."""
    places: dict[str, int] = {}
    for i, symbol in enumerate(a):
        places[symbol] = places.get(symbol, 0) | 1 << i
    full = open_places = (1 << len(a)) - 1
    for symbol in b:
        hit = open_places & places.get(symbol, 0)
        open_places = (open_places + hit | open_places - hit) & full
    return len(a) - open_places.bit_count()


def likeness_of(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) as a share of both signatures, at the finest
    chunk size that both fingerprints have; 0 where they have none in common."""
    if a == b:
        return 1.0
    (level_a, *signatures_a), (level_b, *signatures_b) = a.split(":"), b.split(":")
    level = max(int(level_a), int(level_b))
    if level - min(int(level_a), int(level_b)) >= SIGNATURES:
        return 0.0
    x, y = signatures_a[level - int(level_a)], signatures_b[level - int(level_b)]
    chunks = [[s[k:k + 2] for k in range(0, len(s), 2)] for s in (x, y)]
    return 2 * common_chunks(*chunks) / (len(chunks[0]) + len(chunks[1])) if x and y else 0.0


@F.arrow_udf(T.StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint_of(text.as_py() or "") for text in texts], pa.string())


@F.arrow_udf(T.DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([likeness_of(x, y) if x and y else None for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())


def fingerprint(text: Column) -> Column:
    """Fingerprint of every whole text. Equal texts have equal ones; null counts as empty."""
    return _fingerprint(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; equal ones are 1, and null gives null."""
    return _likeness(a, b)
