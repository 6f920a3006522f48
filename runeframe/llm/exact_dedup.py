"""Exact duplicates found through a minimal perfect hash index over known text digests."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import files_for, pin
from .hashing import mix

#: Mean number of digests in one shard of the index (about 50 bytes each).
SHARD_DIGESTS = 8192
#: Bits of a level for each key that is still to be placed.
LEVEL_BITS = 2
#: What a slot tells of the document that stays: doc_id, length, and how many documents had its text.
LOCATOR = ("keep_id", "n_chars", "group_size")
#: Characters that do not count when two texts are compared.
IGNORED = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without white space; a null text counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), IGNORED, ""), 256))


def document_digests(documents: DataFrame) -> DataFrame:
    """doc_id, digest and n_chars (code points of the whole text) of every row."""
    return documents.select("doc_id", text_digest(F.col("text")).alias("digest"),
                            F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"))


def digest_winners(digests: DataFrame) -> DataFrame:
    """For every distinct digest: group_size and keep_id, the doc_id of the longest original text;
    the smallest doc_id among equally long ones. n_chars is the length of that text."""
    best = F.min(precedence("doc_id", "n_chars"))
    return digests.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")).select("digest", *winner("best"), "group_size")


def precedence(doc_id: str, n_chars: str) -> Column:
    """Orders equal texts: the one that stays comes first."""
    return F.struct((-F.col(n_chars)).alias("shorter"), F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("doc_id"))


def winner(best: str) -> list[Column]:
    return [F.col(best)["doc_id"].alias("keep_id"), (-F.col(best)["shorter"]).alias("n_chars")]


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys: n keys map one-to-one onto the slots 0 to n-1.

    A key is placed on the first level where no other key left over from the levels before falls on
    its bit. Its slot is the number of bits set before its own. About four bits a key."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.concatenate([[0], np.cumsum(bits)])
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])

    @staticmethod
    def bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = LEVEL_BITS * len(keys)
            at = cls.bit(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(np.array([len(x) for x in levels], np.int64), np.concatenate(levels) if levels else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 for keys that are surely not members. Others may get any slot."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = self.offsets[level] + self.bit(keys[left], level, size)
            hit = self.bits[at]
            found[left[hit]] = self.before[at[hit]]
            left = left[~hit]
        return found


def digest_matrix(digests: pa.ChunkedArray) -> np.ndarray:
    """Binary digests of 32 bytes as rows of four 64-bit numbers."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def index_shard(key: tuple, winners: pa.Table) -> pa.Table:
    """One row for a shard: the hash function, and the slots as plain columns of bytes."""
    digests = digest_matrix(winners["digest"])
    table = PerfectHash.build(digests[:, 0])
    slots = np.empty(len(digests), np.int64)
    slots[table.slots(digests[:, 0])] = np.arange(len(digests))
    return pa.table({
        "shard": pa.array([key[0].as_py()], pa.int64()), "level_sizes": pa.array([table.sizes.tolist()], pa.list_(pa.int64())),
        "level_bits": [np.packbits(table.bits).tobytes()], "slot_digests": [digests[slots].tobytes()],
        **{f"slot_{name}": pa.array([winners[name].take(slots).to_pylist()], pa.list_(pa.int64())) for name in LOCATOR}})


def shard_of(shards: Column) -> Column:
    return F.pmod(F.xxhash64("digest"), shards)


def build_index(winners: DataFrame) -> DataFrame:
    """Index of distinct digests (:func:`digest_winners`), one row per shard.

    Each slot holds the full digest and its ``LOCATOR``. The number of shards follows the number of
    digests, so a shard stays small at any size."""
    shards = max(1, winners.count() // SHARD_DIGESTS)
    keyed = winners.select(shard_of(F.lit(shards)).alias("shard"), "digest", F.col("keep_id").cast("long"), "n_chars", "group_size")
    return keyed.groupBy("shard").applyInArrow(
        index_shard, "shard bigint, level_sizes array<bigint>, level_bits binary, slot_digests binary, "
        + ", ".join(f"slot_{name} array<bigint>" for name in LOCATOR)).withColumn("shards", F.lit(shards).cast("long"))


def find_in_shard(wanted: pa.Table, index: pa.Table) -> pa.Table:
    """The wanted digests that a shard holds, compared byte by byte with their slots."""
    digests = digest_matrix(wanted["digest"])
    if not index.num_rows or not len(digests):
        found = slots = np.zeros(0, np.int64)
        stored = dict.fromkeys(LOCATOR, pa.array([], pa.int64()))
    else:
        row = index.slice(0, 1)
        lengths = np.array(row["level_sizes"][0].as_py(), np.int64)
        bits = np.unpackbits(np.frombuffer(row["level_bits"][0].as_py(), np.uint8), count=int(lengths.sum())).astype(bool)
        slots = PerfectHash(lengths, bits).slots(digests[:, 0])
        members = np.frombuffer(row["slot_digests"][0].as_py(), np.uint64).reshape(-1, 4)
        found = np.flatnonzero((slots >= 0) & (members[slots] == digests).all(axis=1))
        stored = {name: row[f"slot_{name}"][0].values for name in LOCATOR}
    return pa.table({"digest": wanted["digest"].take(pa.array(found))}
                    | {name: values.take(pa.array(slots[found])) for name, values in stored.items()})


def look_up(digests: DataFrame, index: DataFrame) -> DataFrame:
    """The distinct digests that the index holds, with the ``LOCATOR`` of their slots."""
    shards = index.agg(F.max("shards")).first()[0] or 1
    wanted = digests.select("digest", shard_of(F.lit(shards)).alias("shard"))
    return wanted.groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(
        find_in_shard, "digest binary, keep_id bigint, n_chars bigint, group_size bigint")


def exact_duplicates(documents: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, digest.

    Texts are equal when they are the same without white space; null and empty texts are equal. Of
    equal texts the longest original stays, then the smallest doc_id. Rows repeated with the same
    doc_id and text are kept or dropped alike. Other columns are ignored.

    ``index`` (:func:`build_index`) holds the texts seen before. A document whose text it holds under
    another doc_id is a repeat and goes; texts that it does not hold form groups of their own.
    Without an index, one half of the documents (by a hash of doc_id) is the history that the other
    half is looked up in, and groups found on both sides are merged.

    Equal digests are combined before the lookup, so a text with very many copies is looked up once."""
    digests = pin(document_digests(documents))
    files = files_for(digests.count())
    if index is not None:
        recent = pin(digest_winners(digests), files)
        repeats = pin(look_up(recent, index), files)
        groups = repeats.unionByName(recent.join(repeats, "digest", "left_anti"))
    else:
        in_history = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
        history, recent = (pin(digest_winners(digests.filter(half)), files) for half in (in_history, ~in_history))
        repeats = pin(merged_groups(look_up(recent, pin(build_index(history), files)), recent), files)
        groups = repeats
        for side in (history, recent):
            groups = groups.unionByName(side.join(repeats, "digest", "left_anti"))
    return digests.join(groups.drop("n_chars"), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def merged_groups(known: DataFrame, recent: DataFrame) -> DataFrame:
    """The groups whose digest both sides hold: the better of the two winners, and both sizes added."""
    other = recent.select("digest", *[F.col(name).alias(f"recent_{name}") for name in LOCATOR])
    best = F.least(precedence("keep_id", "n_chars"), precedence("recent_keep_id", "recent_n_chars"))
    size = F.col("group_size") + F.col("recent_group_size")
    return known.join(other, "digest").select("digest", best.alias("best"), size.alias("group_size")).select("digest", *winner("best"), "group_size")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of equal texts: the longest original, then the smallest doc_id. A doc_id
    that is null or stands for several texts does not join their groups."""
    kept = exact_duplicates(documents).filter("kept").select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    rows = documents.select(F.struct("*").alias("document"), text_digest(F.col("text")).alias("text_digest"))
    same = F.col("document.doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_digest") == F.col("kept_digest"))
    longest = F.max_by("document", F.coalesce(F.char_length("document.text"), F.lit(0)))
    return rows.join(kept, same, "left_semi").groupBy("text_digest").agg(longest.alias("document")).select("document.*")
