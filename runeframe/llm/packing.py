"""Token sequences of fixed length, packed best-fit with lower bounds that certify the result."""

from __future__ import annotations

from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import pin

CAPACITY = 4096
END_OF_TEXT = 1
#: Most that one task packs at a time.
PARTITION_TOKENS, PARTITION_ROWS = 8_000_000, 200_000
#: Words whose ids a Python worker keeps at hand, about 200 bytes each. An executor has one worker a core.
CACHED_WORDS = 250_000
#: Texts encoded at a time; the ids and new words of all of them are held at once.
SLICE_TEXTS = 200
#: ASCII punctuation but the apostrophe, which can join a word to its ending.
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: How a byte-level tokenizer spells bytes: printable ones as themselves, the others from U+0100 on.
_PLAIN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SHIFTED = {byte: 256 + i for i, byte in enumerate(x for x in range(256) if x not in _PLAIN)}
BYTE_CHARACTERS = "".join(chr(_SHIFTED.get(byte, byte)) for byte in range(256))


class WordIds:
    """Token ids of texts, from the ids of their words (lower-case ASCII, UTF-8), which are kept.

    The tokenizer drops white space and joins nothing across it, so a word has the same ids
    everywhere, and only words not met lately have to be encoded."""

    def __init__(self, tokenizer_json: str, cached_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        names = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(names.values()) + 1, bool)
        self.ends_word[[i for name, i in names.items() if name.endswith("</w>")]] = True
        self.stems = Tokenizer(self.tokenizer.model)  # for words that need no normalizing or splitting
        self.stems.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self.cached_words = cached_words
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def recall(self, words: set[bytes]) -> set[bytes]:
        """The words whose ids are not at hand. Those met before the last renewal are taken over."""
        missing = words.difference(self.known)
        met = {word for word in missing if word in self.older}
        self.known.update(zip(met, map(self.older.__getitem__, met)))
        return missing - met

    def learn(self, words: set[bytes]) -> None:
        """Encode new words. Closing punctuation is a token run of its own, so it is taken off first.
        A stem of letters that normalizing leaves as it is forms one unit of the tokenizer's model.
        Such stems are encoded as one text by the model alone, which is much faster, and told apart by
        the tokens that end a word."""
        ended, stems, others = [], set(), set()
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            text = stem.decode()
            if text.isalpha() and (stem.isascii() or text == text.lower() and is_normalized("NFC", text)):
                stems.add(stem)
                if len(stem) < len(word):
                    ended.append((word, stem, word[len(stem):]))
                    others.add(word[len(stem):])
            else:
                others.add(word)
        plain = list(self.recall(stems))
        # The model spells the bytes of a word as printable characters.
        spelled = " ".join([charmap_decode(stem, "strict", BYTE_CHARACTERS)[0] for stem in plain])
        ids = np.array(self.stems.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
        if len(ends) == len(plain):
            ids = ids.tobytes()
            self.known.update(zip(plain, [ids[i:j] for i, j in zip([0, *ends], ends)]))
        else:
            others.update(plain)
        for word in self.recall(others):
            self.known[word] = self.ids(word.decode()).tobytes()
        self.known.update((word, self.known[stem] + self.known[tail]) for word, stem, tail in ended)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts. A text that may spell a special token is encoded as it is."""
        data = [text.encode() for text in texts]
        words = [[] if b"<|" in x else x.replace(b"\n", b" ").lower().split(b" ") for x in data]
        if len(self.known) > self.cached_words // 2:
            self.older, self.known = self.known, {}
        self.learn(self.recall(set().union(*words)))
        return [b"".join(map(self.known.__getitem__, row)) if row else self.ids(text).tobytes() for row, text in zip(words, texts)]


_word_ids: dict[tuple[str, int], WordIds] = {}


def piece_batches(tokenizer_json: str, capacity: int, cached_words: int = CACHED_WORDS) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts batches of (doc_id, text) into token pieces, ``SLICE_TEXTS`` texts at a time."""
    end = np.array([END_OF_TEXT], "<u4").tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = tokenizer_json, cached_words
        if kind not in _word_ids:  # a Python worker keeps it for its next tasks
            _word_ids[kind] = WordIds(*kind)
        known = _word_ids[kind]
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_TEXTS):
                ids = [x + end for x in known.encode([text or "" for text in batch["text"].slice(at, SLICE_TEXTS).to_pylist()])]
                pieces = [(row, i, tokens[i:i + width]) for row, tokens in enumerate(ids) for i in range(0, len(tokens), width)]
                rows, starts, parts = zip(*pieces)
                starts = np.array(starts) // 4
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, SLICE_TEXTS).take(pa.array(rows)), pa.array(starts // capacity, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in parts], pa.int64()), pa.array(parts, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    return cut


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, cached_words: int = CACHED_WORDS) -> DataFrame:
    """The token ids of every text: doc_id, piece, start, length, ids (little-endian, 32 bits each).

    Every text ends with the end-of-text id, so a null or empty one is that id alone. Only a longer
    text than ``capacity`` is cut, into pieces of ``capacity`` tokens and a last one that may be
    shorter. The tokenizer file (a few MB) is read once and sent along with the tasks. It must be one
    that drops white space. A Python worker keeps the ids of ``cached_words`` words: more save time
    and take about 200 bytes each."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        piece_batches(tokenizer_json, capacity, cached_words), f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Best-fit decreasing: the bin and the offset of each length, and the room left in each bin."""
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    room: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled = 0  # bit r is set when some bin has exactly r tokens left
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[i]
        enough = filled >> length
        if enough:
            left = length + (enough & -enough).bit_length() - 1
            chosen = with_room[left].pop()
            if not with_room[left]:
                filled ^= 1 << left
        else:
            left, chosen = capacity, len(room)
            room.append(capacity)
        bins[i], offsets[i] = chosen, capacity - left
        room[chosen] = left = left - length
        with_room[left].append(chosen)
        filled |= 1 << left
    return bins, offsets, room


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Fewest bins that any packing needs, by two families of dual-feasible functions.

    Such a function maps lengths so that whatever fits a bin still fits it afterwards; the mapped
    total is then a bound. One family rounds lengths to multiples of capacity/k, the other counts
    lengths over capacity - t as whole bins and drops those under t."""
    best = -(-int(lengths.sum()) // capacity)
    for k in range(1, 33):
        scaled = lengths * (k + 1)
        whole = scaled % capacity == 0
        mapped = np.where(whole, lengths * k, scaled // capacity * capacity)
        best = max(best, -(-int(mapped.sum()) // (capacity * k)))
    for t in range(capacity // 32, capacity // 2 + 1, capacity // 32):
        mapped = np.where(lengths > capacity - t, capacity, np.where(lengths < t, 0, lengths))
        best = max(best, -(-int(mapped.sum()) // capacity))
    return best


def pack_partition(capacity: int, turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Packs the rows of one task. ``loose`` marks sequences worth dealing out again: all with room
    left, or only the emptiest when the bound certifies that the task used as few as possible."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not sum(batch.num_rows for batch in rows):
            return
        table = pa.Table.from_batches(rows)
        lengths = table["length"].to_numpy()
        bins, offsets, room = best_fit(lengths.tolist(), capacity)
        gaps = np.array(room)
        if len(room) == lower_bound(lengths, capacity):
            loose = (gaps > 0) & (np.arange(len(gaps)) == gaps.argmax())
        else:
            loose = gaps > 0
        base = (turn << 56) + (TaskContext.get().partitionId() << 28)
        for name, values in (("sequence_id", base + np.array(bins, np.int64)), ("offset", np.array(offsets, np.int64)), ("loose", loose[bins])):
            table = table.append_column(name, pa.array(values))
        yield from table.to_batches(max_chunksize=2000)

    return pack


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Places rows with a ``length`` (1 to ``capacity``) into as few sequences of ``capacity`` as it
    can; adds sequence_id and offset, gapless from 0. All other columns come along, repeated rows
    are placed one by one, and an empty table stays empty.

    Rows are dealt evenly over tasks, each packed best-fit decreasing. Sequences with room left give
    their rows back; these meet rows of other tasks in a further round, over fewer tasks. It ends
    when one task holds all that is left, or when a round saves no sequence."""
    placed, loose_before, turn = [], None, 0
    pool = pieces
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType()), T.StructField("loose", T.BooleanType())])
    while True:
        tokens, rows = pool.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count(F.lit(1))).first()
        tasks = max(1, ceil(tokens / PARTITION_TOKENS), ceil(rows / PARTITION_ROWS))
        packed = pin(pool.repartition(tasks).mapInArrow(pack_partition(capacity, turn), schema))
        used, loose = packed.filter("offset = 0").agg(
            F.count(F.lit(1)), F.coalesce(F.sum(F.col("loose").cast("long")), F.lit(0))).first()
        if tasks == 1 or not loose or loose_before is not None and used >= loose_before:
            placed.append(packed.drop("loose"))
            return reduce(DataFrame.unionByName, placed)
        placed.append(packed.filter("NOT loose").drop("loose"))
        pool, loose_before, turn = packed.filter("loose").select(*pieces.columns), loose, turn + 1
