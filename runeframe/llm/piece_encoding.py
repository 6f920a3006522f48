"""Token ids of texts by a merge-type SentencePiece model, and texts from ids.

A text is encoded by backtracking: take the longest piece that matches, test whether it can stand
behind the piece before it, take a shorter one or step back where it cannot, and remember positions
from which no ending was found."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: The character that stands for a space inside pieces.
SPACE = "▁"
#: Units whose ids a Python worker keeps at hand, about 150 bytes each; and pairs of pieces.
KNOWN_UNITS, KNOWN_PAIRS = 1_000_000, 1_000_000
#: Texts encoded together.
SLICE_ROWS = 500
UNIT = re.compile(f"\n[^{SPACE}\n]*|{SPACE}+[^{SPACE}\n]*")


class PieceModel:
    """A merge-type model read from its serialised form.

    It must take texts as they are (no normalisation but the space marks), put one mark before a
    text, hold marks only at the beginning of pieces, and spell unknown characters in bytes."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules, kind = proto.normalizer_spec, proto.trainer_spec
        merges = {x.piece: (-x.score, i) for i, x in enumerate(proto.pieces) if x.type == x.NORMAL}
        if (kind.model_type != kind.BPE or not kind.byte_fallback or rules.precompiled_charsmap or rules.remove_extra_whitespaces
                or not rules.add_dummy_prefix or any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in merges)
                or any(x.type in (x.USER_DEFINED, x.UNUSED) for x in proto.pieces)
                or not merges.keys() >= set("".join(merges))):
            raise ValueError("the model needs rules that this encoder does not know")
        self.order = {piece: order for piece, (order, _) in merges.items()}
        # All ids are kept as they are written: 32 bits, little-endian.
        self.codes = code = [i.to_bytes(4, "little") for i in range(len(proto.pieces))]
        self.byte_ids = {int(x.piece[1:-1], 16): code[i] for i, x in enumerate(proto.pieces) if x.type == x.BYTE}
        self.begin, self.end = (next(code[i] for i, x in enumerate(proto.pieces) if x.piece == name) for name in ("<s>", "</s>"))
        self.surface = [x.piece.replace(SPACE, " ").encode() if x.type == x.NORMAL else " ⁇ ".encode() if x.type == x.UNKNOWN else b""
                        for x in proto.pieces]
        for byte, i in self.byte_ids.items():
            self.surface[int.from_bytes(i, "little")] = bytes([byte])
        # Pieces that merging their own characters does not give never occur.
        self.matcher = ahocorasick.Automaton()
        self.halves: dict[str, tuple[str, str]] = {}
        reached = {piece for piece in merges if self.merge(piece, self.halves) == [piece]}
        for piece in reached:  # backwards, so that the places where matches end are where pieces begin
            self.matcher.add_word(piece[::-1], merges[piece][1])
        self.matcher.make_automaton()
        # By id: text, size, and the id of the longest piece that begins the piece. Id 0 is an unknown character.
        self.names = [x.piece for x in proto.pieces]
        self.sizes = [1, *map(len, self.names[1:])]
        self.shorter = [0] * len(self.names)
        for piece in reached:
            self.shorter[merges[piece][1]] = next((merges[piece[:n]][1] for n in range(len(piece) - 1, 0, -1) if piece[:n] in reached), 0)
        self.fits: dict[int, bool] = {}
        #: Characters that can follow each other inside a piece. Between others there is always a border.
        self.joined = {piece[i:i + 2] for piece in reached for i in range(len(piece) - 1)}
        self.known: dict[str, bytes] = {}

    def merge(self, text: str, halves: dict[str, tuple[str, str]] | None = None) -> list[str]:
        """The pieces of a short text by the rule itself: join the neighbours that make the piece of
        the lowest order, the first ones among equals, until none make a piece. ``halves`` takes what
        the text was made of, if it becomes one piece."""
        parts = list(text)
        while True:
            found = [(self.order[pair], i) for i, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in self.order]
            if not found:
                return parts
            i = min(found)[1]
            if len(parts) == 2 and halves is not None:
                halves[text] = parts[0], parts[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of two neighbouring pieces again gives the same two.

        Their merges are undone, latest first. They would have joined if what then meets at the
        border makes a piece of lower order than the merge just undone; of equal orders, the merge
        further left comes first."""
        if left[-1] == SPACE:  # runs of marks all have one order
            return self.merge(left + right) == [left, right]
        order, halves = self.order, self.halves
        undone = (float("inf"), 0)
        while True:
            if (order.get(left + right, float("inf")), 1) < undone:
                return False
            left_order, right_order = (order[x] if x in halves else -1 for x in (left, right))
            if left_order < 0 and right_order < 0:
                return True
            if left_order > right_order:
                undone, left = (left_order, 0), halves[left][1]
            else:
                undone, right = (right_order, 2), halves[right][0]

    def longest(self, text: str) -> list[int]:
        """The longest piece that begins at each character; 0 where none does."""
        found = [0] * len(text)
        last = -1
        for place, piece in self.matcher.iter(text[::-1]):  # longest first
            if place != last:
                found[~place] = piece
                last = place
        return found

    def pieces(self, longest: list[int]) -> list[int]:
        """The only row of pieces for a text in which all neighbours stay apart. An unknown character
        is in no piece, so it always does."""
        fits, shorter, sizes, size = self.fits, self.shorter, self.sizes, len(longest)
        taken = []
        at, failed = 0, 0  # bit i of ``failed`` is set when no ending was found from position i
        piece = longest[0]
        last = 0
        while True:
            after = at + sizes[piece]
            if not failed >> after & 1:
                apart = True
                if last and piece:
                    pair = last << 32 | piece
                    apart = fits.get(pair)
                    if apart is None:
                        apart = fits[pair] = self.stay_apart(self.names[last], self.names[piece])
                if apart:
                    taken.append(piece)
                    if after == size:
                        return taken
                    at, last, piece = after, piece, longest[after]
                    continue
            piece = shorter[piece]
            while not piece:  # step back: nothing fits here
                failed |= 1 << at
                removed = taken.pop()
                at -= sizes[removed]
                last = taken[-1] if taken else 0
                piece = shorter[removed]

    def spell(self, text: str, longest: list[int]) -> bytes:
        """The ids of a text; an unknown character becomes the ids of its bytes."""
        pieces = self.pieces(longest)
        if 0 not in pieces:
            return b"".join(map(self.codes.__getitem__, pieces))
        ids, at = [], 0
        for piece in pieces:
            ids += [self.codes[piece]] if piece else map(self.byte_ids.__getitem__, text[at].encode())
            at += self.sizes[piece]
        return b"".join(ids)

    def learn(self, units: set[str]) -> None:
        """Work out the ids of units. One that begins with neither a mark nor a line break has a mark
        before it. A last character that no piece joins to the one before it, such as a comma, is
        taken off first, so that a word is worked out once for all its endings."""
        ended = [unit for unit in units if len(unit) > 1 and unit[-2:] not in self.joined]
        plain = list(units.difference(ended).union([unit[:-1] for unit in ended]).difference(self.known))
        texts = [unit if unit.startswith((SPACE, "\n")) else SPACE + unit for unit in plain]
        texts += (last := list({unit[-1] for unit in ended}))
        longest, at, ids = self.longest("\n".join(texts)), 0, []
        for text in texts:
            ids.append(self.spell(text, longest[at:at + len(text)]))
            at += len(text) + 1
        self.known.update(zip(plain, ids))
        endings = dict(zip(last, ids[len(plain):]))
        for unit in sorted(ended, key=len):
            self.known[unit] = self.known[unit[:-1]] + endings[unit[-1]]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text with the begin and end ids, 32 bits each, little-endian.

        No piece reaches over the place before a run of spaces, or over a line break, so the text is
        encoded in units that end there, and only units not met lately have to be worked out."""
        if not text:
            units = []
        elif "  " in text or text[0] == " " or SPACE in text:
            units = UNIT.findall(SPACE + text.replace(" ", SPACE))
        else:
            units = text.replace("\n", " \n").split(" ")
        known = self.known
        try:
            ids = b"".join(map(known.__getitem__, units))
        except KeyError:
            if len(known) >= KNOWN_UNITS:
                known.clear()
            if len(self.fits) >= KNOWN_PAIRS:
                self.fits.clear()
            self.learn(set(units).difference(known))
            ids = b"".join(map(known.__getitem__, units))
        return self.begin + ids + self.end

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for, without the space that was put before it."""
        text = b"".join(map(self.surface.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")
        return text.removeprefix(" ")


_models: dict[bytes, PieceModel] = {}


def coded_batches(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model not in _models:  # a Python worker keeps it for its next tasks
            _models[model] = PieceModel(model)
        pieces = _models[model]
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                ids = [pieces.encode(text or "") for text in batch["text"].slice(at, SLICE_ROWS).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, SLICE_ROWS), pa.array(ids, pa.binary()), pa.array(map(pieces.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"])

    return code


def encode_and_decode(documents: DataFrame, model_file: str) -> DataFrame:
    """One row per document: doc_id, ids (little-endian, 32 bits each, with begin and end ids) and
    ``decoded``, the text that these ids give back.

    Whole texts are encoded; null and empty ones are the begin and end ids alone. A space mark in a
    text comes back as a space. Repeated rows give repeated results; other columns are ignored. The
    model file (under a MB) is read once and sent along with the tasks. There is no shuffle."""
    with open(model_file, "rb") as file:
        model = file.read()
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(coded_batches(model), f"doc_id {kind}, ids binary, decoded string")
