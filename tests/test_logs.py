"""Client-log jobs: the golden log, state across segments, partition independence, and the stream
(stopped and restarted from its checkpoint) against the batch result."""

import datetime as dt
import json
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from runeframe.operators import logs
from runeframe.plans import logs as jobs
from runeframe.streaming import logs as stream

GOLDEN = [
    "You have slain a rat!",
    "You have entered Mossy Vale.",
    "Task 'Lost Lamp' completed!",
    "You have been given: a map.",
    "You gain 50 experience points!",
    "You receive a ring as a reward.",
    "There is 1 player in Far Field.",
    "You receive a gem from Warden as a reward.",
    "Warden says, 'Bring this lantern back, bring it'",
    "Guildmaster Oak says, 'Welcome'",
]
T0 = dt.datetime(2026, 3, 9, 10, 0, 0)
SCHEMA = "log_file string, seg long, line_no int, line string, received_at timestamp_ntz"


def raw_rows(bodies, log="gamelog_Tester_home.txt", seg=1, start=1, received=T0, cr=False):
    end = "\r" if cr else ""
    return [(log, seg, start + i, f"[Mon Mar 09 10:00:{i:02d} 2026] {b}{end}", received) for i, b in enumerate(bodies)]


def events(spark, rows):
    return logs.event_table(spark.createDataFrame(rows, SCHEMA))


def test_golden_log(spark):
    got = {r.line_no: r for r in events(spark, raw_rows(GOLDEN, cr=True)).collect()}
    assert sorted(got) == list(range(1, 10))
    assert (got[1].event_type, got[1].zone, got[1].slayer) == ("kill", None, "You")
    assert (got[2].event_type, got[2].zone) == ("zone", "Mossy Vale")
    assert [got[i].quest for i in (3, 4, 5, 6)] == ["Lost Lamp", "Lost Lamp", "Lost Lamp", None]
    assert [got[i].subtype for i in (3, 4, 5, 6)] == ["completed", "reward", "xp", "reward"]
    assert got[5].xp == 50
    assert (got[7].event_type, got[7].zone, got[7]["count"]) == ("who", "Far Field", 1)
    assert (got[8].event_type, got[8].zone, got[8].npc, got[8].item) == ("loot", "Mossy Vale", "Warden as a reward", "a gem")
    assert (got[9].event_type, got[9].keywords, got[9].text) == ("dialogue", ["Bring", "lantern"], "Bring this lantern back, bring it")
    assert got[1].character == "Tester"


def test_odd_lines(spark):
    rows = [("gamelog_A_b.txt", 1, 1, "no prefix here", T0), ("gamelog_A_b.txt", 1, 2, "", T0),
            ("gamelog_A_b.txt", 1, 3, "[Mon Mar 09 10:00:01 2026] ", T0),
            ("odd.log", 1, 4, "[Mon Mar 09 10:00:02 2026] You have become better at Conjuration! (99999999999)", T0),
            ("odd.log", 1, 5, "[Mon Mar 09 10:00:03 2026] [50 Warrior] Bob (Human) <Knights>", T0),
            ("odd.log", 1, 6, "[Mon Mar 09 10:00:04 2026] You gain experience!", T0),
            ("odd.log", 1, 7, "[Mon Mar 09 10:00:05 2026] YOU SAY, 'hail'", T0),
            ("odd.log", 1, 7, "[Mon Mar 09 10:00:05 2026] YOU SAY, 'hail'", T0 + dt.timedelta(days=2))]
    df = spark.createDataFrame(rows, SCHEMA)
    split = {r.line_no: r for r in logs.split_lines(df).collect()}
    assert sorted(split) == [4, 5, 6, 7]
    assert split[7].first_received == T0 and split[5].character is None
    assert split[5].ts == dt.datetime(2026, 3, 9, 10, 0, 3)
    got = {r.line_no: r for r in logs.classify(logs.split_lines(df)).collect()}
    assert sorted(got) == [5, 6, 7]
    assert (got[5].name, got[5].level, got[5]["class"], got[5].race, got[5].guild) == ("Bob", 50, "Warrior", "Human", "Knights")
    assert (got[6].subtype, got[6].xp) == ("xp", None)
    assert got[7].subtype == "say_complete"


def test_state_crosses_segments_not_logs(spark):
    rows = (raw_rows(["You have entered Old Watch.", "Task 'Q1' completed!"], seg=1)
            + raw_rows(["You have slain a bat!", "You gain 5 experience!"], seg=2)
            + raw_rows(["You have slain a rat!", "You have been given: a map."], log="gamelog_Other_home.txt", seg=2))
    got = {(r.log_file, r.seg, r.line_no): (r.zone, r.quest) for r in events(spark, rows).collect()}
    assert got[("gamelog_Tester_home.txt", 2, 1)] == ("Old Watch", None)
    assert got[("gamelog_Tester_home.txt", 2, 2)] == ("Old Watch", "Q1")
    assert got[("gamelog_Other_home.txt", 2, 2)] == (None, None)


def test_partitioning_does_not_change_results(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "client_log.parquet"))
    a = logs.event_table(raw)
    b = logs.event_table(raw.repartition(7, "line_no"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_restart_equals_batch(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "client_log.parquet"))
    src = tempfile.mkdtemp(prefix="segments-")
    out = tempfile.mkdtemp(prefix="events-")
    cuts = [(0, 3), (3, 6), (6, 1 << 40)]
    # the log table cut into three segment files; the first two arrive, the stream stops, then the third
    for i, (lo, hi) in enumerate(cuts[:2]):
        raw.filter((F.col("seg") >= lo) & (F.col("seg") < hi)).write.parquet(f"{src}/part{i}")
    ckpt = out + "/_checkpoint"

    def run():
        reader = stream.read_segments(spark, src + "/*", max_files=1)
        stream.start_event_stream(reader, out, ckpt).awaitTermination()

    run()
    lo, hi = cuts[2]
    raw.filter((F.col("seg") >= lo) & (F.col("seg") < hi)).write.parquet(f"{src}/part2")
    # the last batch of the first run is replayed too: its writes must be idempotent
    run()
    streamed = stream.read_events(spark, out)
    batch = logs.event_table(raw)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def arrivals(spark):
    """Segments as they arrive (made up for the test): one late, one in two parts that overlap, one resent."""
    first = raw_rows(["You have entered Old Watch.", "Task 'Q1' completed!", "You have slain a bat!"], seg=1)
    third = raw_rows(["You have slain a rat!", "You have been given: a map.", "You have entered Far Field.", "You have slain an owl!"], seg=3)
    second = raw_rows(["You have entered Mossy Vale.", "You gain 5 experience!"], seg=2)
    other = raw_rows(["You have slain a fox!"], log="gamelog_Other_home.txt", seg=1)
    return [first + third[:3], other + third[1:], second, first]


def land(spark, folder, number, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part{number}")


def test_late_and_repeated_segments_in_a_stream(spark):
    src, out = tempfile.mkdtemp(prefix="segments-"), tempfile.mkdtemp(prefix="events-")
    parts = arrivals(spark)
    sent = []
    for number, rows in enumerate(parts):
        land(spark, src, number, rows)
        reader = stream.read_segments(spark, src + "/*", max_files=1)
        stream.start_delivery(reader, out, out + "/_checkpoint", size=2).awaitTermination()
        streamed = stream.read_events(spark, out)
        batch = logs.event_table(spark.createDataFrame(sum(parts[:number + 1], []), SCHEMA))
        assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)
        sent.append(stream.read_envelopes(spark, out).count())
    # the late second segment brought two events, and none of the other segments was written again for it
    late = spark.read.parquet(f"{out}/events").filter("batch_id = 2")
    assert {(r.log_file, r.seg) for r in late.collect()} == {("gamelog_Tester_home.txt", 2)}
    envelopes = stream.read_envelopes(spark, out).orderBy("log_file", "envelope").collect()
    assert [(r.log_file[8:13], r.envelope) for r in envelopes] == [("Other", 0), *[("Teste", n) for n in range(5)]]
    assert all(r.events <= 2 for r in envelopes) and sum(r.events for r in envelopes) == 10
    delivered = [(r.log_file, e["seg"], e["line_no"]) for r in envelopes for e in json.loads(r.payload)]
    assert len(set(delivered)) == len(delivered)
    assert sent == [3, 5, 6, 6]


def test_status_counts_each_line_once(spark):
    src, out = tempfile.mkdtemp(prefix="segments-"), tempfile.mkdtemp(prefix="status-")
    for number, rows in enumerate(arrivals(spark)):
        land(spark, src, number, rows)
        stream.start_status_stream(stream.read_segments(spark, src + "/*", max_files=1), out, out + "/_checkpoint").awaitTermination()
    got = {r.character: (r.events, r.zone, r.last_seg, r.last_line_no, r.last_type) for r in stream.read_status(spark, out).collect()}
    assert got == {"Tester": (9, "Far Field", 3, 4, "kill"), "Other": (1, None, 1, 1, "kill")}


def test_rules_are_tried_once_per_line(spark):
    lines = logs.split_lines(spark.createDataFrame(raw_rows(GOLDEN), SCHEMA))
    plan = logs.dialogue_keywords(logs.classify(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("You have entered (.+?)") == 1


def test_log_table_in_several_files(spark):
    """A table written by Spark is a folder of files; the streams read all of them."""
    data = tempfile.mkdtemp(prefix="log-table-")
    rows = [*raw_rows(GOLDEN), *raw_rows(GOLDEN[:3], log="gamelog_Other_home.txt")]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(data + "/client_log.parquet")
    assert {r.log_file: (r.events, r.zone, r.last_line_no) for r in jobs.log_status(spark, data).collect()} == {
        "gamelog_Tester_home.txt": (9, "Mossy Vale", 9), "gamelog_Other_home.txt": (3, "Mossy Vale", 3)}
    assert jobs.log_event_stream(spark, data).count() == 12
    assert jobs.event_batches(spark, data).agg(F.sum("events")).first()[0] == 12


def test_seen_lines():
    words, bits = np.zeros(0, np.int64), np.zeros(0, np.int64)
    seen = set()
    for lines in ([5, 63, 64, 2**31 - 1], [63, 127, 128], [], [0, 5, 2**31 - 1, -1]):
        words, bits, new = stream.add_lines(words, bits, np.array(lines, np.int64))
        assert new.tolist() == [line not in seen for line in lines]
        seen |= set(lines)
    assert len(words) == 5


def test_status_stream_matches_events(spark, small_dir):
    raw_path = small_dir
    out = tempfile.mkdtemp(prefix="status-")
    reader = stream.read_segments(spark, raw_path, glob="client_log.parquet")
    stream.start_status_stream(reader, out, out + "/_checkpoint").awaitTermination()
    got = {r.log_file: (r.events, r.zone, r.last_seg, r.last_line_no, r.last_type)
           for r in stream.read_status(spark, out).collect()}
    ev = logs.event_table(spark.read.parquet(os.path.join(small_dir, "client_log.parquet")))
    counts = {r.log_file: r["count"] for r in ev.groupBy("log_file").count().collect()}
    assert {k: v[0] for k, v in got.items()} == counts
    last = {r.log_file: (r.zone, r.seg, r.line_no, r.event_type) for r in
            ev.groupBy("log_file").agg(F.max(F.struct("seg", "line_no", "zone", "event_type")).alias("m"))
            .select("log_file", "m.*").collect()}
    assert {k: (v[1], v[2], v[3], v[4]) for k, v in got.items()} == last


def test_envelopes_hold_each_event_once(spark, small_dir):
    ev = logs.event_table(spark.read.parquet(os.path.join(small_dir, "client_log.parquet")))
    env = logs.event_envelopes(ev, size=7)
    assert env.agg(F.max("events")).first()[0] <= 7
    assert env.agg(F.sum("events")).first()[0] == ev.count()


def _scan_brute(rows, kind, descending):
    """Plain-Python version of scan_segments: combine the value over the earlier (or later) segments."""
    out = {}
    for log, seg, _ in rows:
        others = sorted((s, v) for lg, s, v in rows if lg == log and ((s > seg) if descending else (s < seg)))
        values = [v for _, v in others if v is not None]
        if kind == "last":
            out[(log, seg)] = (values[0] if descending else values[-1]) if values else None
        elif kind == "sum":
            out[(log, seg)] = sum(values)
        else:
            out[(log, seg)] = min(values) if values else None
    return out


def test_scan_segments_matches_brute_force(spark):
    import random
    rng = random.Random(7)
    rows = []
    for log in ("a", "b", "c"):
        segs = rng.sample(range(0, 40), 25 if log != "c" else 1)
        for s in segs:
            rows.append((log, s, None if rng.random() < 0.3 else rng.randint(-50, 50)))
    df = spark.createDataFrame(rows, "log_file string, seg long, v long")
    for kind, descending in (("last", False), ("last", True), ("sum", False), ("min", True), ("min", False)):
        want = _scan_brute(rows, kind, descending)
        for block in (1, 2, 3, 7, None):
            got = {(r.log_file, r.seg): r.out for r in
                   logs.scan_segments(df, "v", kind, "out", descending=descending, block=block).collect()}
            assert got == want, (kind, descending, block)


def test_state_is_the_same_for_any_block_size(spark, monkeypatch):
    rows = []
    for seg in range(1, 9):
        rows += raw_rows(GOLDEN[seg % len(GOLDEN):] + GOLDEN[:seg % len(GOLDEN)], seg=seg, start=1)
    rows += raw_rows(GOLDEN, log="gamelog_Other_home.txt", seg=3)
    want = sorted(map(tuple, events(spark, rows).collect()), key=repr)
    for block in (1, 2, 3):
        monkeypatch.setattr(logs, "SEGMENTS_PER_BLOCK", block)
        assert sorted(map(tuple, events(spark, rows).collect()), key=repr) == want


def test_play_sessions(spark):
    # (segment, line, time, body): sessions run through segments and a segment holds two of them
    lines = [(1, 1, "10:00:00", "You have slain a rat!"), (1, 2, "10:29:59", "You receive a gem from Warden."), (2, 1, "10:59:59", "You gain 50 experience!"),
             (2, 2, "11:30:00", "a rat has been slain by You!"), (2, 3, "11:30:00", "a rat has been slain by Mira!"), (3, 1, "11:31:00", "You gain experience!"),
             (4, 1, "09:00:00", "chatter"), (4, 2, "bad", "You have slain a rat!")]
    rows = [("a.txt", seg, no, f"[Mon Mar 09 {time} 2026] {body}", T0) for seg, no, time, body in lines]
    rows += [(*rows[0][:4], T0 + dt.timedelta(days=3)), ("b.txt", 1, 1, "[Mon Mar 09 23:59:00 2026] x", T0), ("b.txt", 1, 2, "[Tue Mar 10 00:28:00 2026] x", T0)]
    got = [tuple(r) for r in logs.play_sessions(logs.split_lines(spark.createDataFrame(rows, SCHEMA))).orderBy("log_file", "session_no").collect()]
    at = lambda h, m, s=0, day=9: dt.datetime(2026, 3, day, h, m, s)
    assert got == [("a.txt", 1, at(9, 0), at(9, 0), 1, 0, 0, 0), ("a.txt", 2, at(10, 0), at(10, 59, 59), 3, 1, 1, 50),
                   ("a.txt", 3, at(11, 30), at(11, 31), 3, 1, 0, 0), ("b.txt", 1, at(23, 59), at(0, 28, day=10), 2, 0, 0, 0)]
