"""Speaker roles in plain transcripts, recovered with a hidden Markov model, and canonical turns.

A transcript comes in parts (conv_id, part, text), so one of any length is spread over many rows."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import pin

ROLES = ("system", "user", "assistant")
#: A hidden state for the first line of a turn of each role, then one for its further lines.
STATES = tuple((role, begins) for role in ROLES for begins in (True, False))
#: The state before the first line; nothing leads to it.
START, N_STATES = len(STATES), len(STATES) + 1
#: Parts of a transcript that are chained in one group; a power of two, so that no block spans two partitions.
BLOCK_PARTS = 1024
#: Names that introduce a speaker at the start of a line, by role.
NAMES = {"system": "system|instructions?", "user": "user|human|customer|question|q", "assistant": "assistant|ai|bot|model|answer|a"}
MARKER = re.compile(r"[\s*#>\[<]*(?:" + "|".join(f"(?P<{role}>{names})" for role, names in NAMES.items()) + r")[\]>* ]*(?::|-(?= ))[* ]*", re.IGNORECASE)
#: Values of each line feature: named role (or none), after a blank line, question, length.
FEATURES = (len(ROLES) + 1, 2, 2, 4)


def line_features(lines: list[str]) -> np.ndarray:
    """Feature values of each line (lines x features)."""
    rows, blank = [], False
    for line in lines:
        marker = MARKER.match(line)
        rows.append((1 + ROLES.index(marker.lastgroup) if marker else 0, blank, line.rstrip().endswith("?"), min(len(line).bit_length() // 3, 3)))
        blank = not line.strip()
    return np.array(rows, np.int64).reshape(-1, len(FEATURES))


@dataclass
class RoleModel:
    """Log probabilities: from state to state, and of feature values by state."""

    step: np.ndarray
    emit: list[np.ndarray]

    def evidence(self, lines: list[str]) -> np.ndarray:
        features = line_features(lines)
        return sum(table[:, features[:, k]] for k, table in enumerate(self.emit)).T

    def through(self, lines: list[str]) -> np.ndarray:
        """Best log probability of passing all lines, by the state before them and the last state."""
        best = np.where(np.eye(N_STATES, dtype=bool), 0.0, -np.inf)
        for seen in self.evidence(lines):
            best = (best[:, :, None] + self.step[None]).max(axis=1) + seen
        return best

    def path(self, lines: list[str], before: int, last: int) -> list[int]:
        """The most likely states, given the state before the lines and the last one."""
        evidence, back = self.evidence(lines), []
        score = self.step[before] + evidence[0]
        for seen in evidence[1:]:
            options = score[:, None] + self.step
            back.append(options.argmax(axis=0))
            score = options.max(axis=0) + seen
        states = [last]
        for choice in reversed(back):
            states.append(int(choice[states[-1]]))
        return states[::-1]


def train_role_model(labelled: DataFrame) -> RoleModel:
    """Count states, steps and feature values over all labelled parts (text, states: the number in
    ``STATES`` of each line). Only the table of counts reaches the driver, a few hundred rows."""

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, states in zip(batch["text"].to_pylist(), batch["states"].to_pylist()):
                code = np.ravel_multi_index(line_features((text or "").split("\n")).T, FEATURES)
                if states and len(states) == len(code):
                    yield pa.RecordBatch.from_pydict({"before": np.array([START, *states[:-1]], np.int32), "state": np.array(states, np.int32), "code": code})

    counts = (labelled.select("text", F.col("states").cast("array<int>").alias("states")).mapInArrow(observe, "before int, state int, code bigint")
              .groupBy("before", "state", "code").count().collect())
    step = np.ones((N_STATES, N_STATES))
    emit = [np.ones((N_STATES, size)) for size in FEATURES]
    for before, state, code, count in counts:
        step[before, state] += count
        for table, value in zip(emit, np.unravel_index(code, FEATURES)):
            table[state, value] += count
    for state, (role, begins) in enumerate(STATES):
        if not begins:  # only a turn of the same role can go on
            step[[i for i in range(N_STATES) if i == START or STATES[i][0] != role], state] = 0
    step[:, START] = 0
    with np.errstate(divide="ignore"):
        return RoleModel(np.log(step / step.sum(axis=1, keepdims=True)), [np.log(table / table.sum(axis=1, keepdims=True)) for table in emit])


def render(lines: list[str], states: list[int]) -> str:
    """``<|role|>`` and the text of each turn, without the speaker's name, closed by ``<|end|>`` when
    the next one begins; rendered parts in order make up the whole transcript."""
    out = []
    for i, (line, state) in enumerate(zip(lines, states)):
        role, begins = STATES[state]
        if begins:
            marker = MARKER.match(line)
            out.append(f"<|{role}|>\n{line[marker.end():] if marker else line}")
        else:
            out.append(line)
    return "\n".join(out)


def score_tables(rows: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(table, np.float64).reshape(N_STATES, N_STATES) for table in rows["best"].to_pylist()]


def best_states(tables: list[np.ndarray], before: int, last: int | None = None) -> list[int]:
    """The most likely states before, between and after consecutive tables of best scores, given the
    first state and, if known, the last one."""
    score, back = np.where(np.arange(N_STATES) == before, 0.0, -np.inf), []
    for table in tables:
        options = table + score[:, None]
        back.append(options.argmax(axis=0))
        score = options.max(axis=0)
    states = [int(score.argmax()) if last is None else last]
    for choice in reversed(back):
        states.append(int(choice[states[-1]]))
    return states[::-1]


def parse_transcripts(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """One row per part: conv_id, part, roles (of each line), n_turns that begin in it, and rendered text.

    The most likely states of a whole transcript are found without gathering its text: each part is
    reduced to a small table of best scores between states, these are chained in order, and each part
    is decoded between the states found at its ends. Blocks of ``BLOCK_PARTS`` parts are reduced to one
    table before they are chained, so a very long transcript is spread over many tasks. Null and empty texts are one empty line. Parts
    with an equal number are chained in the order of their texts; a null conv_id is one transcript."""
    keyed = transcripts.select("conv_id", "part", F.coalesce("text", F.lit("")).alias("text"),
                               F.xxhash64(F.col("conv_id").isNull(), "conv_id").alias("chain"), F.xxhash64("text").alias("tie"))

    def reduce_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = [model.through(text.split("\n")).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["chain"], batch["part"], batch["tie"], pa.array(tables, pa.binary())], ["chain", "part", "tie", "best"])

    def join_block(parts: pa.Table) -> pa.Table:
        tables = score_tables(parts.sort_by("at"))
        best = tables[0]
        for table in tables[1:]:
            best = (best[:, :, None] + table[None]).max(axis=1)
        return pa.table({"chain": parts["chain"][:1], "block": parts["block"][:1], "best": pa.array([best.tobytes()], pa.binary())})

    def chain_blocks(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("block")
        states = best_states(score_tables(blocks), START)
        return pa.table({"chain": blocks["chain"], "block": blocks["block"], "before": pa.array(states[:-1], pa.int32()), "last": pa.array(states[1:], pa.int32())})

    def resolve_block(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("at")
        states = best_states(score_tables(parts), parts["before"][0].as_py(), parts["last"][0].as_py())
        return pa.table({"chain": parts["chain"], "part": parts["part"], "tie": parts["tie"],
                         "before": pa.array(states[:-1], pa.int32()), "last": pa.array(states[1:], pa.int32())})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles, turns, rendered = [], [], []
            for text, before, last in zip(*(batch[name].to_pylist() for name in ("text", "before", "last"))):
                lines = text.split("\n")
                states = model.path(lines, before, last)
                roles.append([STATES[state][0] for state in states])
                turns.append(sum(STATES[state][1] for state in states))
                rendered.append(render(lines, states))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["part"], pa.array(roles, pa.list_(pa.string())), pa.array(turns, pa.int32()),
                                              pa.array(rendered, pa.string())], ["conv_id", "part", "roles", "n_turns", "rendered"])

    kinds = {name: transcripts.schema[name].dataType.simpleString() for name in ("conv_id", "part")}
    order = ["chain", "part", "tie"]
    # Ids rise along the sorted rows, so equal quotients are neighbours.
    tables = pin(keyed.mapInArrow(reduce_parts, f"chain bigint, part {kinds['part']}, tie bigint, best binary")
                 .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
                 .withColumn("block", F.floor(F.col("at") / BLOCK_PARTS)))
    blocks = (tables.groupBy("chain", "block").applyInArrow(join_block, "chain bigint, block bigint, best binary")
              .groupBy("chain").applyInArrow(chain_blocks, "chain bigint, block bigint, before int, last int"))
    ends = pin(tables.join(blocks, ["chain", "block"]).groupBy("chain", "block")
               .applyInArrow(resolve_block, f"chain bigint, part {kinds['part']}, tie bigint, before int, last int")
               .dropDuplicates(["chain", "part", "tie"]))
    same_part = keyed.part.eqNullSafe(ends.part)
    return (keyed.join(ends, (keyed.chain == ends.chain) & same_part & (keyed.tie == ends.tie))
            .select("conv_id", keyed.part, "text", "before", "last")
            .mapInArrow(decode, f"conv_id {kinds['conv_id']}, part {kinds['part']}, roles array<string>, n_turns int, rendered string"))
