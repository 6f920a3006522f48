"""Phrases whose words belong together, counted through tries of candidates.

Phrases grow word by word. The candidates of one length become a double-array trie, which is sent to
all tasks. These move all positions of their texts through it at once, and count where they arrive. On
the way they note which words follow: only phrases made of frequent ones are candidates of the next
length."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import pin
from .hashing import mix, text_slices, word_hashes
from .storage import scratch_tables

LEAST_COUNT = 100
LONGEST = 5
#: Phrases that a language keeps.
LISTED = 2000
#: Most phrases of one trie, which takes about 100 bytes for each. Where a length has more candidates,
#: they are dealt over several tries by their first word, and the texts are read once for each.
TRIE_PHRASES = 1_000_000
#: Parts of a language that are ranked by themselves first, so that no task orders all its phrases.
RANKING_PARTS = 64
#: Words that a task looks at together.
STRETCH_WORDS = 1 << 19
#: Nodes of a trie with more children than this get 256 places of their own.
CROWDED = 16

#: 0 for the bytes of words, 1 for blanks, 2 for the bytes that end a piece of text.
BYTE_CLASS = np.zeros(256, np.uint8)
BYTE_CLASS[[0x20, 0x09]] = 1
BYTE_CLASS[list(b".,;:!?\n\x0b\x0c\r")] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def words_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of each word, the text it is in, and whether it begins a piece."""
    kind = BYTE_CLASS[data]
    inside = np.concatenate([[False], kind == 0, [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    text = np.searchsorted(bounds, starts, "right") - 1
    breaks = np.concatenate([[0], np.cumsum(kind == 2)])[starts] + text
    return starts, ends, text, np.diff(breaks, prepend=-1) != 0


def hashed_words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each stretch of a batch (text, lang): its bytes in lower case, first byte, end, row and hash
    of each word, and whether it begins a piece. Equal words of two languages have different hashes."""
    langs = batch["lang"].dictionary_encode()
    salts = np.array([int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()], np.uint64)
    salts = salts[langs.indices.to_numpy()]
    for begin, end, data, bounds in text_slices(batch["text"]):
        data = LOWER[data]
        starts, ends, text, new = words_of(data, bounds)
        yield data, starts, ends, text + begin, mix(word_hashes(data, starts, ends) ^ salts[text + begin]), new


def word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each stretch of text: lang, word, its hash, n."""
    for batch in batches:
        for data, starts, ends, row, hashes, _ in hashed_words(batch):
            hashes, first, n = np.unique(hashes, return_index=True, return_counts=True)
            size = (ends - starts)[first]
            to = np.concatenate([[0], np.cumsum(size)])
            letters = data[np.repeat(starts[first] - to[:-1], size) + np.arange(to[-1])]
            words = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(to.astype(np.int64)), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays(
                [batch["lang"].take(pa.array(row[first])), words.cast(pa.string()), pa.array(hashes.view(np.int64)), pa.array(n)], ["lang", "word", "word_hash", "n"])


def word_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The word hashes of texts in order, with a 0 before every piece, many texts at a time."""
    held, size = [], 0
    for batch in batches:
        for _, _, _, _, hashes, new in hashed_words(batch):
            out = np.zeros(len(hashes) + int(new.sum()), np.uint64)
            out[np.arange(len(hashes)) + np.cumsum(new)] = hashes
            held.append(out)
            size += len(out)
            if size >= STRETCH_WORDS:
                yield np.concatenate(held)
                held, size = [], 0
    if size:
        yield np.concatenate(held)


class Trie:
    """A double-array trie of phrases of one length, given as rows of word hashes.

    Words are numbered from 1, and each number is one to four bytes, a step each. From a state s, byte
    c leads to place base[s] + c if that place is marked as belonging to s; the place is the new state."""

    def __init__(self, phrases: np.ndarray):
        self.words, numbers = np.unique(phrases, return_inverse=True)
        self.length = phrases.shape[1]
        self.steps = max(1, -(-len(self.words).bit_length() // 8))
        keys = (numbers.reshape(phrases.shape) + 1).astype(">u4").view(np.uint8).reshape(*phrases.shape, 4)[:, :, 4 - self.steps:]
        keys = keys.reshape(len(phrases), -1)
        order = np.lexsort(keys.T[::-1])
        keys = keys[order]
        # Nodes are numbered level by level; node e + 1 hangs on edge e.
        new, node, count, edges = np.zeros(len(keys), bool), np.zeros(len(keys), np.int64), 1, []
        new[0] = True
        for column in keys.T:
            new[1:] |= column[1:] != column[:-1]
            edges.append((node[new], column[new].astype(np.int64)))
            node = count - 1 + np.cumsum(new)
            count += len(edges[-1][0])
        parent, byte = (np.concatenate(x) for x in zip(*edges))
        bases, places = self.place(parent, byte, count)
        at = np.concatenate([[0], places])
        self.base, self.owner = np.zeros(places.max() + 257, np.int32), np.full(places.max() + 257, -1, np.int32)
        self.base[at], self.owner[places] = bases, at[parent]
        self.phrase = np.zeros(len(self.base), np.int32)
        self.phrase[at[node]] = order

    @staticmethod
    def place(parent: np.ndarray, byte: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """A base for each node, so that no two edges lead to one place. Nodes with many children get
        places of their own; the others are thrown in at random, large ones first, until all fit."""
        size = np.bincount(parent, minlength=count)
        crowded = np.flatnonzero(size > CROWDED)
        base = np.zeros(count, np.int64)
        base[crowded] = 1 + 256 * np.arange(len(crowded))
        begin = 1 + 256 * len(crowded)
        room = 4 * int((size[parent] <= CROWDED).sum()) + 256
        taken = np.zeros(begin + room + 256, bool)
        draw = np.random.default_rng(0)
        for most in range(CROWDED, 0, -1):
            left = np.flatnonzero(size[parent] == most)
            while len(left):
                nodes = np.unique(parent[left])
                base[nodes] = begin + draw.integers(0, room, len(nodes))
                places = base[parent[left]] + byte[left]
                clash = taken[places]
                first = np.unique(places, return_index=True)[1]
                clash[np.setdiff1d(np.arange(len(places)), first, assume_unique=True)] = True
                again = np.isin(parent[left], parent[left[clash]])
                taken[places[~again]] = True
                left = left[again]
        return base, base[parent] + byte

    def follow(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions in a row of word hashes where a phrase begins, and its number."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        number = np.concatenate([np.where(self.words[at] == hashes, at + 1, 0), np.zeros(self.length, np.int64)])
        place = np.flatnonzero(number)
        state = np.zeros(len(place), np.int32)
        for word in range(self.length):
            for step in range(self.steps - 1, -1, -1):
                to = self.base[state] + (number[place + word] >> 8 * step & 255)
                live = self.owner[to] == state
                place, state = place[live], to[live]
        return place, self.phrase[state]


def count_batches(sent: Broadcast, extend: bool, complete: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each phrase of the trie occurs (a null ``next_word``), and each with the word behind it
    if ``extend``. Where the trie is ``complete``, the phrase that ends with that word must be in it.

    The word behind is given by half its hash: it only proposes candidates, which are counted exactly
    in the next round, and there are very many of these rows."""
    def rows(ids, following, n):
        return pa.RecordBatch.from_arrays([pa.array(ids), following, pa.array(n)], ["phrase_id", "next_word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, phrase_ids = sent.value
        total = np.zeros(len(phrase_ids), np.int64)
        for hashes in word_sequences(batches):
            place, phrase = trie.follow(hashes)
            total += np.bincount(phrase, minlength=len(total))
            if not extend:
                continue
            following = np.append(hashes, np.zeros(trie.length + 1, np.uint64))[place + trie.length]
            safe = following != 0
            if complete:
                begins = np.zeros(len(hashes) + 1, bool)
                begins[place] = True
                safe &= begins[place + 1]
            pairs, n = np.unique(phrase[safe].astype(np.int64) << 32 | (following[safe] >> np.uint64(32)).astype(np.int64), return_counts=True)
            yield rows(phrase_ids[pairs >> 32], pa.array(pairs.astype(np.uint32).view(np.int32)), n)
        seen = np.flatnonzero(total)
        yield rows(phrase_ids[seen], pa.nulls(len(seen), pa.int32()), total[seen])

    return count


def count_phrases(texts: DataFrame, phrases: DataFrame, extend: bool) -> DataFrame:
    """phrase_id, next_word and n over all ``texts`` (text, lang) for ``phrases``, a written table
    of phrase_id and ``words``, all of one length; rarer ones than ``LEAST_COUNT`` are left out."""
    context = texts.sparkSession.sparkContext
    tries = ceil(phrases.count() / TRIE_PHRASES)
    counts = []
    for number in range(tries):
        part = phrases.filter(F.pmod(F.xxhash64(F.col("words")[0]), F.lit(tries)) == number).select("phrase_id", "words").toArrow().combine_chunks()
        if part.num_rows:
            words = part["words"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(part.num_rows, -1)
            sent = context.broadcast((Trie(words), part["phrase_id"].to_numpy()))
            found = texts.mapInArrow(count_batches(sent, extend, tries == 1), "phrase_id bigint, next_word int, n bigint")
            counts.append(pin(found.groupBy("phrase_id", "next_word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)))
            sent.unpersist()
    return reduce(DataFrame.union, counts)


def frequent_phrases(texts: DataFrame, words: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``words`` (array of word hashes) and a, how often they occur in a row, for all phrases of up to
    ``LONGEST`` words that occur at least ``LEAST_COUNT`` times."""
    numbered = lambda df: store(df.select(F.monotonically_increasing_id().alias("phrase_id"), "words"))
    halves = words.select(F.shiftright("word_hash", 32).cast("int").alias("next_word"), "word_hash")
    phrases, found = numbered(words.select(F.array("word_hash").alias("words"))), []
    for length in range(1, LONGEST + 1):
        if phrases.isEmpty():
            break
        counts = count_phrases(texts, phrases, length < LONGEST).join(phrases, "phrase_id")
        found.append(counts.filter("next_word IS NULL").select("words", F.col("n").alias("a")))
        phrases = numbered(counts.join(halves, "next_word").select(F.concat("words", F.array("word_hash")).alias("words")))
    return store(reduce(DataFrame.union, found)) if found else words.select(F.array("word_hash").alias("words"), F.col("n").alias("a"))


def lowest_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds l, r and score of the cut with the lowest score to ``phrases`` (words, a, n, ...). Products
    are decimals of 38 digits, so nothing is rounded."""
    exact = lambda x: F.col(x).cast("decimal(19,0)")
    cut = phrases.select("words", "a", "n", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cut = cut.select("*", F.slice("words", F.lit(1), F.col("cut")).alias("first_part"), F.slice("words", F.col("cut") + 1, F.size("words")).alias("rest"))
    for part, name in (("first_part", "l"), ("rest", "r")):
        cut = cut.join(counts.select(F.col("words").alias(part), F.col("a").alias(name)), part)
    top, bottom = (F.lit(1000).cast("decimal(4,0)") * F.col("a").cast("decimal(15,0)")).cast("decimal(19,0)") * exact("n"), exact("l") * exact("r")
    score = F.call_function("div", top, bottom)
    best = cut.groupBy("words").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    return phrases.join(best, "words").select(*phrases.columns, "best.l", "best.r", "best.score")


def collocations(documents: DataFrame) -> DataFrame:
    """The ``LISTED`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are compared in lower case (A to Z only) and cut into pieces at punctuation and line ends;
    words lie between blanks. A phrase has two to ``LONGEST`` words of one piece and occurs a times, at
    least ``LEAST_COUNT``; its language has n words. Cut in two parts that occur l and r times, it
    scores 1000 a n / (l r), rounded down; the cut with the lowest score counts, the first among equals.
    Phrases that never occur outside one longer phrase are left out. Ties go to the more frequent
    phrase, then by its letters.

    A null language is ``und``; null and empty texts have no words; repeated rows count each; other
    columns are ignored. An empty table gives no rows."""
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    with scratch_tables(documents.sparkSession, "phrases") as store:
        words = store(texts.mapInArrow(word_batches, "lang string, word string, word_hash bigint, n bigint")
                      .groupBy("lang", "word", "word_hash").agg(F.sum("n").alias("n")))
        totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
        known = store(words.filter(F.col("n") >= LEAST_COUNT))
        counts = frequent_phrases(texts, known, store)
        longer = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
        inside = counts.filter("size(words) > 2").select(longer.alias("words"), "a").groupBy("words").agg(F.max("a").alias("longest_a"))
        own = (counts.filter("size(words) > 1").join(inside, "words", "left").filter("longest_a IS NULL OR longest_a < a")
               .join(known.select(F.array("word_hash")[0].alias("first_hash"), "lang"), F.col("words")[0] == F.col("first_hash")).join(totals, "lang"))
        scored = store(lowest_cuts(own.select("words", "a", "lang", "n"), counts))
        spelled = (scored.select("words", F.posexplode("words").alias("at", "word_hash")).join(known.select("word_hash", "word"), "word_hash")
                   .groupBy("words").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase")))
        order = [F.desc("score"), F.desc("a"), "phrase"]
        ranked = scored.join(spelled, "words").withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)))
        for group in (["lang", "part"], ["lang"]):
            ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")).filter(F.col("rank") <= LISTED)
        return pin(ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
