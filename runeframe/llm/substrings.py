"""Passages that repeat within or across documents: found from shared seeds, extended both ways, cut.

A passage repeats when a window of ``WINDOW`` words starts at more than one place. Every window has
one seed, the run of ``SEED_WORDS`` words in it with the smallest hash, so equal windows have equal
seeds. Neighbouring windows with the same seed form a span: the seed with all the words around it
that it stands for. Spans are counted instead of windows, about a tenth as many. Only where a seed
occurs with different surroundings are single windows compared."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import pin
from .hashing import RangeHash, text_slices, word_hashes, word_spans
from .storage import scratch_tables

WINDOW = 35
SEED_WORDS = 8


def span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of every text: hash of the seed, hash of the whole span, first window, windows."""
    for batch in batches:
        for begin, end, data, bounds in text_slices(batch["text"]):
            starts, ends, first = word_spans(data, bounds)
            if len(starts) < WINDOW:
                continue
            words = RangeHash(word_hashes(data, starts, ends))
            at = np.arange(len(starts) - SEED_WORDS + 1)
            seeds = words.of(at, at + SEED_WORDS)
            chosen = sliding_window_view(seeds, WINDOW - SEED_WORDS + 1).argmin(axis=1)
            chosen += np.arange(len(chosen))
            text = np.repeat(np.arange(end - begin), np.diff(first))[:len(chosen)]
            inside = np.flatnonzero(np.arange(len(chosen)) + WINDOW <= first[text + 1])
            if not len(inside):
                continue
            chosen, text = chosen[inside], text[inside]
            new = np.flatnonzero(np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(text) != 0)]))
            low, count = inside[new], np.diff(np.append(new, len(inside)))
            text = text[new]
            yield pa.RecordBatch.from_arrays(
                [batch["row_id"].slice(begin, end - begin).take(pa.array(text)), pa.array(seeds[chosen[new]].view(np.int64)),
                 pa.array(words.of(low, low + count - 1 + WINDOW).view(np.int64)),
                 pa.array((low - first[text]).astype(np.int32)), pa.array(count.astype(np.int32))],
                ["row_id", "seed", "span", "first", "windows"])


def grouped_ranges(lists: pa.ListArray, begin: int, end: int, base: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and row of the (first, windows) structs of some rows' lists;
    ``base`` is added to the first windows, one number a row."""
    lists = lists.slice(begin, end - begin)
    sizes = np.diff(lists.offsets.to_numpy())
    items = lists.flatten()
    row = np.repeat(np.arange(end - begin), sizes)
    return items.field("first").to_numpy() + base[row], items.field("windows").to_numpy(), row


def window_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every window in the listed ranges of each text."""
    for batch in batches:
        for begin, end, data, bounds in text_slices(batch["text"]):
            starts, ends, first = word_spans(data, bounds)
            words = RangeHash(word_hashes(data, starts, ends))
            low, count, row = grouped_ranges(batch["ranges"], begin, end, first[:-1])
            window = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            row = np.repeat(row, count)
            yield pa.RecordBatch.from_arrays(
                [batch["row_id"].slice(begin, end - begin).take(pa.array(row)), pa.array(words.of(window, window + WINDOW).view(np.int64)),
                 pa.array((window - first[row]).astype(np.int32))], ["row_id", "window", "first"])


def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words that the listed ranges of windows cover."""
    for batch in batches:
        for begin, end, data, bounds in text_slices(batch["text"]):
            starts, ends, first = word_spans(data, bounds)
            low, count, _ = grouped_ranges(batch["ranges"], begin, end, first[:-1])
            depth = np.zeros(len(starts) + 1, np.int64)
            np.add.at(depth, low, 1)
            np.add.at(depth, low + count - 1 + WINDOW, -1)
            keep = np.cumsum(depth[:-1]) == 0
            # Copy the kept words, each followed by one space; the last space of a text is left out.
            size = (ends - starts + 1)[keep]
            to = np.concatenate([[0], np.cumsum(size)])
            source = np.repeat(starts[keep] - to[:-1], size) + np.arange(to[-1])
            out = np.append(data, np.uint8(0x20))[source]
            out[to[1:] - 1] = 0x20
            kept = np.concatenate([[0], np.cumsum(keep)])[first]
            text_from, text_to = to[kept[:-1]], np.maximum(to[kept[1:]] - 1, to[kept[:-1]])
            out = out.tobytes()
            texts = [out[i:j] for i, j in zip(text_from.tolist(), text_to.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(begin, end - begin), pa.array(np.diff(first)), pa.array(np.diff(first) - np.diff(kept)),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])


def cut_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, and kept_text, the remaining words joined by
    single spaces.

    Words are separated by ASCII white space and compared unchanged. A word goes when a window of
    ``WINDOW`` words that covers it occurs at another place too, in the same document or another;
    so every copy of a repeated passage goes. Windows are judged on the input. Shorter texts have no
    window and stay; null and empty texts have no words. Repeated rows repeat each other's windows.
    Other columns are ignored."""
    # The key of a row covers its text, since a doc_id may be null or repeat with another text.
    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))
    spans = "seed bigint, span bigint, first int, windows int"
    with scratch_tables(documents.sparkSession, "repeated-passages") as store:
        found = store(texts.filter("text IS NOT NULL").select("row_id", "text").mapInArrow(span_batches, f"row_id bigint, {spans}"))
        seeds = (found.groupBy("seed").agg(F.count(F.lit(1)).alias("n"), F.min("span").alias("low"), F.max("span").alias("high"))
                 .filter("n > 1").select("seed", (F.col("low") != F.col("high")).alias("differs")))
        shared = store(found.join(seeds, "seed"))
        spans_of = shared.groupBy("seed", "span").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row_id", "first")).alias("sample"))
        shared = store(shared.join(spans_of, ["seed", "span"]))
        whole = shared.filter("n > 1").select("row_id", "first", "windows")
        # One copy of each span that differs from others around the same seed stands for them all.
        differing = shared.filter("differs AND sample = struct(row_id, first)")
        listed = differing.groupBy("row_id").agg(F.collect_list(F.struct("first", "windows")).alias("ranges"))
        windows = store(texts.select("row_id", "text").join(listed, "row_id").mapInArrow(
            window_batches, "row_id bigint, window bigint, first int"))
        repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("window")
        single = windows.join(repeated, "window").select("row_id", "first", F.lit(1).alias("windows"))
        ranges = pin(whole.union(single).groupBy("row_id").agg(F.collect_set(F.struct("first", "windows")).alias("ranges")))
    kind = documents.schema["doc_id"].dataType.simpleString()
    nothing = F.array().cast("array<struct<first:int,windows:int>>")
    return (texts.join(ranges, "row_id", "left").select("doc_id", "text", F.coalesce("ranges", nothing).alias("ranges"))
            .mapInArrow(cut_batches, f"doc_id {kind}, n_words bigint, n_removed bigint, kept_text string"))
