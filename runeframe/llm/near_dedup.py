"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import files_for, pin
from .components import connected_components
from .hashing import RangeHash, mix, text_slices, word_hashes, word_spans
from .storage import scratch_tables

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bands of four registers each. A pair at similarity 0.8 shares no band with probability 5e-8.
BANDS, BAND_ROWS = 32, 4
REGISTERS = BANDS * BAND_ROWS
#: Leaders that each bucket draws.
LEADERS = 16
#: Members of a bucket beyond which its leaders are not compared with all of them.
CROWD = 2 * LEADERS
#: What a shingle can weigh beyond 1 by occurring more often in its text.
REPEAT_WEIGHT = 0.5
#: How far the similarity that two signatures suggest may lie below the threshold before the pair is
#: left out unverified. Weights can lower the probability Jaccard similarity of two texts whose plain
#: similarity is 0.8 to 0.72; this is six standard deviations of the estimate below that.
SLACK = 0.37

SKETCH = "text_key binary, bands array<bigint>, codes array<bigint>, shingles array<int>"


def distinct_shingles(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, 48-bit shingle hash, occurrences; and one hash of
    each text's whole word sequence. A text of fewer than ``words`` words is one shingle."""
    starts, ends, first = word_spans(data, bounds)
    ranges = RangeHash(word_hashes(data, starts, ends))
    size = np.diff(first)
    text = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(starts))
    stop = np.minimum(at + words, first[text + 1])
    full = (stop - at == words) | (at == first[text])
    keys = (text[full].astype(np.uint64) << np.uint64(48)) | (ranges.of(at[full], stop[full]) >> np.uint64(16))
    keys, times = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), times, ranges.of(first[:-1], first[1:])


def shingle_weights(times: np.ndarray) -> np.ndarray:
    """1 for a shingle that occurs once, and more the more often it occurs, but always below
    1 + ``REPEAT_WEIGHT``: a passage repeated without end cannot outweigh the rest of its text."""
    return 1 + REPEAT_WEIGHT * (1 - 1 / times)


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """ProbMinHash signatures (texts x registers): each register holds the element that arrives first.

    An element of weight w reaches the registers in an order of its own, at the times of ``REGISTERS``
    exponential clocks of rate w, earliest first. Two texts agree in a register with the probability
    Jaccard similarity of their weighted sets. An element drops out as soon as its next arrival is
    later than every register's first one, so most elements stop after a few steps."""
    best = np.full(n_texts * REGISTERS, np.inf)
    winner = np.zeros(n_texts * REGISTERS, np.uint64)
    element = mix(element + np.uint64(1))
    bits = element.view(np.int64)
    begin, stride, bend = bits & 127, (bits >> 7) & 127 | 1, ((bits >> 14) & 63) * 2
    time = np.zeros(len(element))
    for step in range(REGISTERS):
        draw = mix(element + np.uint64(step * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) >> np.uint64(11)
        time = time - np.log((draw + 0.5) / 2**53) / (weight * (REGISTERS - step))
        # A polynomial with an odd linear and an even square term visits every register once.
        slot = text * REGISTERS + ((begin + stride * step + bend * step * step) & (REGISTERS - 1))
        np.minimum.at(best, slot, time)
        first = best[slot] == time
        winner[slot[first]] = element[first]
        live = time < best.reshape(n_texts, REGISTERS).max(axis=1)[text]
        if not live.any():
            break
        text, element, weight, time = text[live], element[live], weight[live], time[live]
        begin, stride, bend = begin[live], stride[live], bend[live]
    return winner.reshape(n_texts, REGISTERS)


def band_hashes(winner: np.ndarray) -> np.ndarray:
    """One hash per text and band (texts x bands) of the band's registers and number."""
    rows = winner.reshape(len(winner), BANDS, BAND_ROWS)
    out = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(BAND_ROWS):
        out = mix(out + rows[:, :, k])
    return out.view(np.int64)


def register_codes(winner: np.ndarray) -> np.ndarray:
    """Two bits of each register (texts x 4): the first two numbers hold the first bits, the others
    the second bits. Different elements agree in both bits with probability 1/4."""
    planes = np.stack([winner & np.uint64(1), winner >> np.uint64(1) & np.uint64(1)], axis=1).astype(bool)
    return np.packbits(planes, axis=2).reshape(len(winner), -1).view(np.int64)


def list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), pa.array(values))


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, end, data, bounds in text_slices(batch["text"]):
            n = end - begin
            text, element, times, whole = distinct_shingles(data, bounds, SHINGLE_WORDS)
            winner = signatures(text, element, shingle_weights(times), n)
            bands, codes = band_hashes(winner), register_codes(winner)
            # The whole-text key joins the sequence hash with a band hash, 128 bits in all.
            key = np.stack([whole, bands[:, 0].view(np.uint64)], axis=1).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(begin, n),
                 pa.array([key[i:i + 16] for i in range(0, 16 * n, 16)], pa.binary()),
                 list_array(bands.ravel(), np.full(n, BANDS)), list_array(codes.ravel(), np.full(n, codes.shape[1])),
                 list_array((element & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32), np.bincount(text, minlength=n))],
                ["doc_id", "text_key", "bands", "codes", "shingles"])


def verified_links(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least the given Jaccard similarity."""
    left = sketches.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
    right = sketches.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(both >= similarity * (F.size("a_set") + F.size("b_set") - both)).select("a", "b"))


def draw(doc_id: Column, turn: int) -> Column:
    """A number by which leaders are drawn; the same in all buckets, so that few documents lead many."""
    return F.xxhash64(doc_id, F.lit(turn))


def registers_apart(one: Column, other: Column) -> Column:
    """In how many registers two register codes differ."""
    return sum(F.bit_count(one[k].bitwiseXOR(other[k]).bitwiseOR(one[k + 2].bitwiseXOR(other[k + 2]))) for k in (0, 1))


def ordered_pair(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def draw_leaders(buckets: DataFrame, leaders: int, most: int | None = None) -> DataFrame:
    """band and leaders of each bucket; buckets with one label have nothing to compare. One with more
    than ``most`` members gets no leaders."""
    drawn = [F.min(F.struct(draw(F.col("doc_id"), turn).alias("draw"), "doc_id", "label", "codes")) for turn in range(leaders)]
    distinct = F.array_distinct(F.transform("leaders", lambda x: F.struct(x["doc_id"], x["label"], x["codes"])))
    return (buckets.groupBy("band").agg(F.array(*drawn).alias("leaders"), F.count(F.lit(1)).alias("members"), F.min("label").alias("low"), F.max("label").alias("high"))
              .filter("low < high").select("band", (distinct if most is None else F.filter(distinct, lambda x: F.col("members") <= most)).alias("leaders")))


def worthy_leaders(buckets: DataFrame, chosen: DataFrame, similarity: float) -> DataFrame:
    """doc_id and leaders (apart, doc_id) of each document in each of its buckets (band, doc_id, codes,
    label): those that have another label and whose register codes leave room for the similarity."""
    others = F.transform(F.filter("leaders", lambda x: x["label"] != F.col("label")), lambda x: F.struct(
        registers_apart(x["codes"], F.col("codes")).alias("apart"), x["doc_id"].alias("doc_id")))
    worth = F.filter(others, lambda x: x["apart"] <= int((1 - similarity + SLACK) * 0.75 * REGISTERS))
    return buckets.join(chosen, "band").select("doc_id", worth.alias("leaders"))


def leader_pairs(buckets: DataFrame, chosen: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of each document and its worthy leaders."""
    met = worthy_leaders(buckets, chosen, similarity).select("doc_id", F.explode("leaders").alias("leader"))
    return met.select(*ordered_pair("doc_id", "leader.doc_id")).distinct()


def closest_pairs(buckets: DataFrame, chosen: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of each document and the most alike of its worthy leaders: one a document at most."""
    met = worthy_leaders(buckets, chosen, similarity).select("doc_id", F.array_min("leaders").alias("leader")).filter("leader IS NOT NULL")
    return met.groupBy("doc_id").agg(F.min("leader").alias("leader")).select(*ordered_pair("doc_id", "leader.doc_id")).distinct()


def unmet(buckets: DataFrame, chosen: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and label of the documents that share a bucket with one of another label, where neither
    is a leader. All other pairs that share a bucket have been compared or have one label."""
    others = (buckets.join(chosen, "band").filter(~F.array_contains("leaders.doc_id", F.col("doc_id"))).select("band", "doc_id")
              .join(labels, "doc_id", "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("label")))
    mixed = others.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    return others.join(mixed, "band", "left_semi").select("doc_id", "label").distinct()


def rare_shingle_pairs(members: DataFrame, store: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """All pairs (a, b) of members (doc_id, label, shingles) with different labels that may have the
    given similarity.

    Two such sets share one of the rarest shingles of each: so many that the rest alone is too small
    an overlap. Shingles within one label come first in this order, as they are in no such pair.
    The places of the first common shingle bound the overlap from above, which rules out more pairs."""
    words = members.select("doc_id", "label", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    # Written first, here and below: a join that reuses the partitioning of an aggregation cannot split a large group.
    across = store(words.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
                   .filter("low < high").select("shingle", "n"))
    ranked = (words.join(across, "shingle").groupBy("doc_id", "label", "size")
              .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common")))
    spare = F.floor((1 - similarity) * F.col("size") + 1e-6).cast("int")
    own = F.col("size") - F.size("common")
    prefix = store(ranked.select("doc_id", "label", "size", own.alias("own"), F.posexplode(F.slice("common", 1, F.greatest(spare + 1 - own, F.lit(0)))))
                   .select("doc_id", "label", "size", (F.col("size") - F.col("own") - F.col("pos")).alias("left"), F.col("col.shingle").alias("shingle")))
    # The largest label of a shingle is met by the others only, so its members are not compared with each other.
    largest = store(prefix.groupBy("shingle", "label").count().groupBy("shingle")
                    .agg(F.max_by("label", "count").alias("largest"), F.count(F.lit(1)).alias("labels")).filter("labels > 1").select("shingle", "largest"))
    one = prefix.join(largest, "shingle").filter("label <> largest").alias("one")
    needed = similarity / (1 + similarity) * (F.col("one.size") + F.col("other.size")) - 1e-6
    return (one.join(prefix.alias("other"), (F.col("one.shingle") == F.col("other.shingle")) & (F.col("one.label") != F.col("other.label"))
                     & (F.least("one.left", "other.left") >= needed))
            .select(*ordered_pair("one.doc_id", "other.doc_id")).distinct())


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, group_id (the smallest doc_id of its group), group_size, kept.

    Two texts are linked when their sets of five-word shingles have a Jaccard similarity of at least
    ``similarity``; groups are the connected components. Signatures, which only propose pairs, weigh
    repeated shingles a little more (:func:`shingle_weights`). Texts with equal word sequences (null and
    empty texts are such) are one class from the start, and only its first document is compared.
    Texts that share a band meet in a bucket, which draws ``LEADERS`` of them as leaders. In the first
    round each text is compared with the most alike leader of its buckets, which settles most groups of
    copies with one comparison a member. In the second, documents meet all leaders of each bucket that
    still holds several groups and at most ``CROWD`` texts. Pairs whose signatures rule the similarity
    out are not verified. Documents that share a bucket, but have not met there, are compared through
    their rarest shingles, without a limit: texts around a common passage fill large buckets without
    being alike. Rows
    repeated under one doc_id share its result; rows with a null doc_id are groups of their own. Other
    columns are ignored."""
    spark = documents.sparkSession
    docs = documents.select("doc_id", "text")
    with scratch_tables(spark, "near-duplicates") as write:
        sketches = write(docs.filter("doc_id IS NOT NULL").mapInArrow(
            sketch_batches, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {SKETCH}"))
        files = max(1, sketches.rdd.getNumPartitions())  # by size; no table made from them is much larger

        def store(df: DataFrame) -> DataFrame:
            return write(df.coalesce(files))

        def keep(df: DataFrame) -> DataFrame:
            return pin(df, files)

        firsts = sketches.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
        classes = keep(sketches.select("doc_id", "text_key").join(firsts, "text_key").select("doc_id", "first_id").distinct())
        single = sketches.join(firsts, [sketches.text_key == firsts.text_key, sketches.doc_id == firsts.first_id], "left_semi")
        buckets = single.select("doc_id", F.explode("bands").alias("band")).distinct()
        crowds = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("band")
        buckets = store(buckets.join(crowds, "band").join(single.select("doc_id", "codes"), "doc_id"))
        # Only texts that share a bucket are ever compared, so the shingles of the others are left behind here.
        met = store(sketches.select("doc_id", "text_key", "shingles").join(buckets.select("doc_id").distinct(), "doc_id", "left_semi"))
        alone = buckets.withColumn("label", F.col("doc_id"))
        found = keep(verified_links(closest_pairs(alone, draw_leaders(alone, LEADERS), similarity), met, similarity))
        labels = connected_components(found).withColumnRenamed("node", "doc_id")
        labelled = buckets.join(labels, "doc_id", "left").select("band", "doc_id", "codes", F.coalesce("component", "doc_id").alias("label"))
        chosen = store(draw_leaders(labelled, LEADERS, CROWD))
        found = keep(found.union(verified_links(leader_pairs(labelled, chosen, similarity), met, similarity)))
        groups = connected_components(found)
        compared = met.join(firsts, [met.text_key == firsts.text_key, met.doc_id == firsts.first_id], "left_semi").select("doc_id", "shingles")
        left = store(unmet(buckets, chosen, groups.withColumnRenamed("node", "doc_id")).join(compared, "doc_id"))
        more = keep(verified_links(rare_shingle_pairs(left, store, similarity), met, similarity))
        if not more.isEmpty():
            groups = connected_components(found.union(more))
        classes = keep(classes.join(groups, classes.first_id == groups.node, "left")
                       .select("doc_id", F.coalesce("component", "first_id").alias("first_id")))
    result = docs.select("doc_id").join(classes, "doc_id", "left")
    # Written first: a join that reuses the partitioning of an aggregation cannot split a large group.
    sizes = keep(result.filter("first_id IS NOT NULL").groupBy("first_id").agg(F.count(F.lit(1)).alias("group_size")))
    return (result.join(sizes, "first_id", "left")
            .select("doc_id", F.col("first_id").alias("group_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.coalesce(F.col("doc_id") == F.col("first_id"), F.lit(True)).alias("kept")))


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near duplicates: the row with the smallest doc_id of each group stays.

    A doc_id that stands for several texts cannot name the one that goes, so all its rows stay, as do
    rows with a null doc_id."""
    texts = documents.filter("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"))
    unclear = texts.groupBy("doc_id").agg(F.min("text_hash").alias("low"), F.max("text_hash").alias("high")).filter("low < high").select("doc_id")
    unclear = pin(unclear, files_for(documents.count()))
    named = documents if unclear.isEmpty() else documents.join(unclear, "doc_id", "left_anti")
    dropped = near_duplicates(named, similarity).filter(~F.col("kept")).select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti")
