"""Text quality by attention over passages, learned from document labels alone."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .hashing import text_slices, word_hashes, word_spans

PASSAGE_WORDS = 64
#: Most labelled documents that the model is fitted on. Their passage features reach the driver.
SAMPLE_DOCUMENTS = 2000
HIDDEN, STEPS, RATE, DECAY = 16, 250, 0.02, 1e-4

BYTES = np.arange(256)
UPPER = np.isin(BYTES, list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
DIGIT = np.isin(BYTES, list(b"0123456789"))
STOP = np.isin(BYTES, list(b".,"))
SYMBOL = np.isin(BYTES, list(b"!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~"))


def passage_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of ``PASSAGE_WORDS`` words (passages x features), and the number of
    each text's first passage (with the total at the end). A text without words has one passage of zeros.

    They describe form only: lengths, capitals, digits, symbols, and how often words repeat."""
    starts, ends, first = word_spans(data, bounds)
    sizes = np.maximum(-(-np.diff(first) // PASSAGE_WORDS), 1)
    passages = np.concatenate([[0], np.cumsum(sizes)])
    if not len(starts):
        return np.zeros((passages[-1], 13)), passages
    text = np.repeat(np.arange(len(sizes)), np.diff(first))
    passage = passages[text] + (np.arange(len(starts)) - first[text]) // PASSAGE_WORDS
    length = ends - starts

    def count(flags: np.ndarray) -> np.ndarray:
        before = np.concatenate([[0], np.cumsum(flags[data], dtype=np.int32)])
        return before[ends] - before[starts]

    hashes = word_hashes(data, starts, ends)
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])])
    upper, digit, symbol, stop = count(UPPER), count(DIGIT), count(SYMBOL), count(STOP)
    n = np.bincount(passage, minlength=passages[-1])
    total = lambda values: np.bincount(passage, values, minlength=passages[-1])
    # Distinct words: one key holds the passage and 44 bits of the word's hash.
    keys = np.unique((passage.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    distinct = np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=passages[-1])
    some, letters = np.maximum(n, 1), np.maximum(total(length), 1)
    columns = [np.log1p(n), total(length) / some / 10, total(upper) / letters, total(digit) / letters, total(symbol) / letters,
               total(stop) / some, total(upper > 0) / some, total(upper == length) / some, total(symbol > 0) / some,
               total(symbol == length) / some, total(again) / some, distinct / some, total(length <= 3) / some]
    return np.stack(columns, axis=1), passages


@dataclass
class AttentionModel:
    """Gated attention over the passages of a text, and a logistic score of their weighted sum."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(hidden @ w["content"]), 1 / (1 + np.exp(-hidden @ w["gate"]))
        pull = (content * gate) @ w["pull"]
        pull = np.exp(pull - np.maximum.reduceat(pull, first[:-1])[text])
        attention = pull / np.add.reduceat(pull, first[:-1])[text]
        pooled = np.add.reduceat(attention[:, None] * hidden, first[:-1])
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["score_bias"], -30, 30)))
        return {"text": text, "hidden": hidden, "content": content, "gate": gate, "attention": attention, "pooled": pooled, "score": score}

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        w, s = self.weights, self.forward(x, first)
        error = (s["score"] - label) * importance
        pooled = error[:, None] * w["score"]
        reach = (pooled[s["text"]] * s["hidden"]).sum(axis=1)
        mean_reach = np.add.reduceat(s["attention"] * reach, first[:-1])[s["text"]]
        pull = s["attention"] * (reach - mean_reach)
        content = pull[:, None] * w["pull"] * s["gate"] * (1 - s["content"] ** 2)
        gate = pull[:, None] * w["pull"] * s["content"] * s["gate"] * (1 - s["gate"])
        hidden = s["attention"][:, None] * pooled[s["text"]] + content @ w["content"].T + gate @ w["gate"].T
        hidden *= 1 - s["hidden"] ** 2
        return {"encode": x.T @ hidden, "encode_bias": hidden.sum(axis=0), "content": s["hidden"].T @ content, "gate": s["hidden"].T @ gate,
                "pull": (s["content"] * s["gate"]).T @ pull, "score": s["pooled"].T @ error, "score_bias": error.sum()}

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.forward((features - self.mean) / self.scale, first)["score"]


def fit(features: np.ndarray, first: np.ndarray, label: np.ndarray) -> AttentionModel:
    """Fit by Adam on all rows at once; both labels weigh the same in total."""
    random = np.random.default_rng(7)
    shapes = {"encode": (features.shape[1], HIDDEN), "encode_bias": (HIDDEN,), "content": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
              "pull": (HIDDEN,), "score": (HIDDEN,), "score_bias": ()}
    weights = {name: random.normal(0, 0.3, shape) if "bias" not in name else np.zeros(shape) for name, shape in shapes.items()}
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + 1e-6, weights)
    x = (features - model.mean) / model.scale
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    importance = np.where(label == 1, 0.5 / share, 0.5 / (1 - share)) / len(label)
    speed, size = ({name: np.zeros(shape) for name, shape in shapes.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        for name, slope in model.gradients(x, first, label, importance).items():
            slope = slope + DECAY * weights[name]
            speed[name] = 0.9 * speed[name] + 0.1 * slope
            size[name] = 0.99 * size[name] + 0.01 * slope ** 2
            weights[name] = weights[name] - RATE * (speed[name] / (1 - 0.9 ** step)) / (np.sqrt(size[name] / (1 - 0.99 ** step)) + 1e-8)
    return model


def train_quality_model(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> AttentionModel:
    """Fit on the texts of at most ``sample`` labelled documents (doc_id, quality 0 or 1), drawn by a
    hash of doc_id. Rows with another label or without a document do not count; with no usable row
    every text scores the same."""
    drawn = (labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality").dropDuplicates(["doc_id"])
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def features(batches):
        for batch in batches:
            for begin, end, data, bounds in text_slices(batch["text"]):
                values, first = passage_features(data, bounds)
                rows = [values[i:j].astype(np.float32).tobytes() for i, j in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(begin, end - begin), batch["quality"].slice(begin, end - begin),
                                                  pa.array(rows, pa.binary())], ["doc_id", "quality", "features"])

    texts = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = (texts.select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
            .mapInArrow(features, f"doc_id {kind}, quality int, features binary").toArrow().sort_by("doc_id"))
    width = passage_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
    if not rows.num_rows:
        return fit(np.zeros((2, width)), np.arange(3), np.array([0, 1]))
    parts = [np.frombuffer(x, np.float32).reshape(-1, width) for x in rows["features"].to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
    return fit(np.concatenate(parts).astype(np.float64), first, rows["quality"].to_numpy())


def quality_score(model: AttentionModel, text: Column) -> Column:
    """Score of every whole text from 0 to 1, higher for better ones; null counts as empty."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(*passage_features(data, bounds)) for _, _, data, bounds in text_slices(texts)]
        return pa.array(np.concatenate([*parts, np.zeros(0)]))

    return score(text)


def drop_low_quality(documents: DataFrame, model: AttentionModel, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``; columns as they were."""
    return documents.filter(quality_score(model, F.col("text")) >= least)
