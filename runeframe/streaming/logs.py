"""Client-log segments read as a stream.

The work of a micro-batch follows the lines it brings, not those received before:

- ``start_event_stream`` stores the batch's events with the zone and quest known inside their own
  segment, and one summary row per segment. ``read_events`` fills in what comes from earlier segments.
  A segment that arrives late changes what later segments inherit without touching their rows.
- ``start_delivery`` also hands every new event on, once, in numbered envelopes.
- ``start_status_stream`` keeps the counts of each segment in Spark's state store.

Each batch writes folders named after its number, so a batch that is repeated after a restart writes
the same files again: nothing is lost or doubled. A segment that comes again, whole or in part, is
merged with its stored events and written anew; readers take the newest version of each segment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from ..operators import logs
from ..session import pin

RAW_SCHEMA = StructType([
    StructField("log_file", StringType()), StructField("seg", LongType()), StructField("line_no", IntegerType()),
    StructField("line", StringType()), StructField("received_at", TimestampNTZType()),
])
SEGMENT = ["log_file", "seg"]


def read_segments(spark: SparkSession, source_dir: str, glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Raw log rows of the Parquet segment files in ``source_dir`` as a stream. What ``glob`` matches can
    be files or folders of files."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream takes a single file only as a match of a pattern, so a plain name is put in braces.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{glob}}}")


def _start(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool,
           processing_time: str) -> StreamingQuery:
    writer = stream.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


# ---------------------------------------------------------------- event table

def _write_batch(rows: DataFrame, out_dir: str, table: str, batch_id: int) -> DataFrame:
    path = f"{out_dir}/{table}/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_events(came: DataFrame, out_dir: str, batch_id: int) -> None:
    written = _write_batch(logs.with_segment_state(came), out_dir, "events", batch_id)
    _write_batch(logs.segment_summaries(written), out_dir, "segments", batch_id)


def _new_events(raw: DataFrame, batch_id: int) -> DataFrame:
    return logs.typed_events(raw).withColumn("first_batch", F.lit(batch_id).cast("bigint"))


def newest_segments(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The newest summary of every stored segment, with the batch that wrote it."""
    rows = spark.read.parquet(f"{out_dir}/segments")
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
    newest = F.max_by(F.struct("batch_id", "entered", "pending"), "batch_id")
    return rows.groupBy(*SEGMENT).agg(newest.alias("_s")).select(*SEGMENT, "_s.*")


def _store_events(out_dir: str) -> Callable[[DataFrame, int], None]:
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        came = pin(_new_events(batch, batch_id))
        again = pin(newest_segments(spark, out_dir, before=batch_id).join(came.select(*SEGMENT).distinct(), SEGMENT, "left_semi")
                    .select(*SEGMENT, "batch_id"))
        # Segments seldom come twice: most batches read no earlier one, others only those named here.
        batches = [row[0] for row in again.select("batch_id").distinct().collect()]
        if batches:
            stored = spark.read.parquet(f"{out_dir}/events").filter(F.col("batch_id").isin(batches))
            known = pin(stored.join(again, [*SEGMENT, "batch_id"], "left_semi").select(*came.columns))
            came = known.unionByName(came.join(known, logs.LINE_KEY, "left_anti"))
        _write_events(came, out_dir, batch_id)
    return process


def _prepare_tables(spark: SparkSession, out_dir: str) -> None:
    """An empty batch before the first one, so that the tables can be read from the start."""
    _write_events(_new_events(spark.createDataFrame([], RAW_SCHEMA), -1), out_dir, -1)


def start_event_stream(raw: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                       processing_time: str = "10 seconds") -> StreamingQuery:
    """Run the event job on a stream of raw log rows, storing its tables in ``out_dir``."""
    _prepare_tables(raw.sparkSession, out_dir)
    return _start(raw, _store_events(out_dir), checkpoint, available_now, processing_time)


def read_events(spark: SparkSession, out_dir: str, batch_id: int | None = None) -> DataFrame:
    """The event table. With ``batch_id``, only the events that this batch was the first to bring, with
    the zone and quest known by then."""
    segments = newest_segments(spark, out_dir, before=None if batch_id is None else batch_id + 1)
    events = spark.read.parquet(f"{out_dir}/events")
    if batch_id is not None:
        events = events.filter((F.col("batch_id") == batch_id) & (F.col("first_batch") == batch_id))
    newest = events.join(segments.select(*SEGMENT, "batch_id"), [*SEGMENT, "batch_id"], "left_semi")
    return logs.resolve_state(newest, segments).select(*logs.EVENT_COLUMNS)


# ---------------------------------------------------------------- delivery

def start_delivery(raw: DataFrame, out_dir: str, checkpoint: str, size: int = logs.ENVELOPE_SIZE, available_now: bool = True,
                   processing_time: str = "10 seconds") -> StreamingQuery:
    """The event stream, which also hands on each event once: every batch adds envelopes of at most
    ``size`` events per log, numbered on from the log's last one. An event of a late segment goes out
    when it arrives, so log order holds within a batch."""
    store = _store_events(out_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        store(batch, batch_id)
        spark = batch.sparkSession
        sent = (spark.read.parquet(f"{out_dir}/envelopes").filter(F.col("batch_id") < batch_id)
                .groupBy("log_file").agg((F.max("envelope") + 1).alias("_sent")))
        fresh = logs.event_envelopes(read_events(spark, out_dir, batch_id), size)
        numbered = fresh.join(sent, "log_file", "left").withColumn("envelope", F.col("envelope") + F.coalesce("_sent", F.lit(0)))
        _write_batch(numbered.select(*fresh.columns), out_dir, "envelopes", batch_id)

    _prepare_tables(raw.sparkSession, out_dir)
    _write_batch(logs.event_envelopes(read_events(raw.sparkSession, out_dir, -1), size), out_dir, "envelopes", -1)
    return _start(raw, process, checkpoint, available_now, processing_time)


def read_envelopes(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/envelopes").drop("batch_id")


# ---------------------------------------------------------------- status

SEGMENT_STATUS = "events bigint, last_line_no int, last_type string, last_zone string, entered_line_no int, entered string"
#: Which lines were counted: one bit each, 64 line numbers to a word.
SEEN_LINES = "words array<int>, bits array<bigint>"


def add_lines(words: np.ndarray, bits: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mark distinct line numbers as seen; returns the new words and bits, and which lines are new."""
    word, bit = lines >> 6, np.left_shift(np.int64(1), lines & 63)
    merged, place = np.unique(np.concatenate([words, word]), return_inverse=True)
    before = np.zeros(len(merged), np.int64)
    before[place[:len(words)]] = bits
    at = place[len(words):]
    new = (before[at] & bit) == 0
    np.bitwise_or.at(before, at, bit)
    return merged, before, new


def count_segment(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a batch's events to the status of their segment; lines counted before are left out."""
    words, bits, events, last_line, last_type, last_zone, entered_line, entered = (
        state.get if state.exists else ([], [], 0, None, None, None, None, None))
    words, bits = np.array(words, np.int64), np.array(bits, np.int64)
    for frame in frames:
        frame = frame.drop_duplicates("line_no").sort_values("line_no")
        words, bits, new = add_lines(words, bits, frame["line_no"].to_numpy(np.int64))
        frame = frame[new]
        if frame.empty:
            continue
        events += len(frame)
        last = frame.iloc[-1]
        if last_line is None or last["line_no"] > last_line:
            last_line, last_type, last_zone = int(last["line_no"]), last["event_type"], last["zone"] if last["rule"] == 10 else None
        entries = frame[frame["rule"] == 1]
        if len(entries) and (entered_line is None or entries["line_no"].iloc[-1] > entered_line):
            entered_line, entered = int(entries["line_no"].iloc[-1]), entries["zone"].iloc[-1]
    status = (events, last_line, last_type, last_zone, entered_line, entered)
    state.update((words.tolist(), bits.tolist(), *status))
    yield pd.DataFrame([(*key, *status)], columns=[*SEGMENT, *[field.split()[0] for field in SEGMENT_STATUS.split(", ")]]).astype(
        {"entered_line_no": "Int32"})


def start_status_stream(raw: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                        processing_time: str = "10 seconds") -> StreamingQuery:
    """Maintain the status of every segment in update mode. The state is one entry per segment with a
    bit for each event line, so copies of a line count once however late they come."""
    lines = raw.withColumn("first_received", F.col("received_at"))
    events = logs.classify(logs.split_rows(lines)).select(*logs.LINE_KEY, "event_type", "rule", "zone")
    status = events.groupBy(*SEGMENT).applyInPandasWithState(
        count_segment, f"log_file string, seg bigint, {SEGMENT_STATUS}", f"{SEEN_LINES}, {SEGMENT_STATUS}", "update", GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, out_dir, "status", batch_id)

    return _start(status, write, checkpoint, available_now, processing_time)


def read_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-log status from the newest row of every segment."""
    rows = spark.read.parquet(f"{out_dir}/status")
    columns = [c for c in rows.columns if c not in (*SEGMENT, "batch_id")]
    newest = rows.groupBy(*SEGMENT).agg(F.max_by(F.struct(*columns), "batch_id").alias("_s"))
    return logs.log_status(newest.select(*SEGMENT, "_s.*"))
