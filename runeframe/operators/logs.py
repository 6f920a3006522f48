"""Game-client chat logs: line splitting, event classification, carried zone and quest state,
dialogue keywords, segment arrival checks and per-log status.

A log is one ``log_file``; its lines are ordered by (seg, line_no). A line is identified by
(log_file, seg, line_no) and its copies count once. Every job here partitions by (log_file, seg):
segments are bounded in size, so one very large log still spreads over many tasks. State that
runs through a whole log (the current zone, the pending quest) is carried in two steps: inside each
segment by a window, then across segments by a window over one summary row per segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import trim_space
from ..session import pin

LINE_KEY = ["log_file", "seg", "line_no"]

# '[stamp] body': the stamp has no ']' and the body is not empty. (?d) makes only '\n' a line
# terminator, so '.' and '$' treat a stray carriage return as an ordinary character.
LINE_PATTERN = r"(?d)^\[([^\]]+)\] (.+)$"
# Stamps read as 'EEE MMM dd HH:mm:ss yyyy' in English. Spark parses no day-of-week field, so the
# weekday is checked against its English abbreviations and the rest is parsed with this pattern.
STAMP_REST_FORMAT = "MMM dd HH:mm:ss yyyy"
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
# gamelog_<character>_<server>.txt
LOG_NAME_PATTERN = r"^gamelog_([^_]+)_([^_]+)\.txt$"

# The event rules, tried in this order on the body; the first that matches anywhere wins
# (only the who-list rule is anchored). Captures are lazy.
RULE_ZONE = r"(?d)You have entered (.+?)\."
RULE_LOOT = r"(?d)You receive (.+?) from (.+?)\."
RULE_KILL_YOU = r"(?d)You have slain (.+?)!"
RULE_KILL_BY = r"(?d)(.+?) has been slain by (.+?)!"
RULE_TASK_DONE = r"(?d)Task '(.+?)' completed!"
RULE_GIVEN = r"(?d)You have been given: (.+?)\."
RULE_REWARD = r"(?d)You receive (.+?) as a reward\."
RULE_XP = r"(?d)You gain (?:(\d+) )?experience(?: points)?!"
RULE_WHO = r"(?d)^\[(\d+) ([^\]]+)\] (\S+)(?: \(([^)]+)\))?(?: <(.+?)>)?$"
RULE_WHO_COUNT = r"(?d)There (?:are (\d+) players|is (\d+) player) in (.+?)\."
RULE_FIZZLE = r"(?d)Your (.+?) spell fizzles!"
RULE_RESIST = r"(?d)(.+?) resisted your (.+?) spell!"
RULE_CAST = r"(?d)(.+?) begins to cast a spell\."
RULE_SKILLUP = r"(?d)You have become better at (.+?)! \((\d+)\)"
RULE_SAY_DONE = r"(?d)(?i)You say,? '(?:Task Complete|Hail)'"
RULE_SAYS = r"(?d)(.+?) says, '(.+?)'"

# Common English words left out of dialogue keywords (compared lowercased).
STOP_WORDS = [
    "this", "that", "with", "from", "have", "will", "your", "there",
    "they", "what", "when", "which", "then", "than", "been", "were",
    "here", "also", "into", "some", "more", "very", "just", "like",
    "would", "could", "should", "about", "after", "before", "their",
    "these", "those", "shall", "upon", "unto", "thee", "thou", "hast",
    "dost", "know", "need", "must", "come", "back", "many", "much",
]
KEYWORD_LIMIT = 12
U32_MAX = 4_294_967_295

EVENT_FIELDS = ["subtype", "zone", "item", "npc", "slayer", "xp", "level", "count", "name", "class", "race",
                "guild", "spell", "target", "caster", "result", "skill", "text"]
EVENT_TYPES = {"xp": "bigint", "level": "bigint", "count": "bigint"}


def character_of(log_file: Column) -> Column:
    return F.nullif(F.regexp_extract(log_file, LOG_NAME_PATTERN, 1), F.lit(""))


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """One row per (log_file, seg, line_no) with the line text and the earliest received_at.
    The input is shuffled once by (log_file, seg); every later step keeps that partitioning."""
    return (raw.repartition("log_file", "seg")
            .groupBy(*LINE_KEY).agg(F.min("line").alias("line"), F.min("received_at").alias("first_received")))


def split_lines(raw: DataFrame) -> DataFrame:
    """Lines of the form '[stamp] body' (one trailing carriage return removed first), copies once.
    Returns log_file, seg, line_no, character, stamp, ts, body, first_received."""
    return split_rows(distinct_lines(raw))


def split_rows(lines: DataFrame) -> DataFrame:
    """``split_lines`` for rows that are already one per line (with a ``first_received`` column);
    row by row, so it also runs on a stream."""
    lines = lines.withColumn("line", _strip_cr(F.col("line")))
    ok = lines.filter(F.col("line").rlike(LINE_PATTERN))
    # the stamp holds no ']', so it ends at the first ']' and the body starts two characters later
    close = F.instr(F.col("line"), "]")
    stamp = F.substring(F.col("line"), F.lit(2), close - 2)
    body = F.substring(F.col("line"), close + 2, F.lit(1 << 30))
    return ok.select(*LINE_KEY, character_of(F.col("log_file")).alias("character"), stamp.alias("stamp"),
                     stamp_time(stamp).alias("ts"), body.alias("body"), "first_received")


def stamp_time(stamp: Column) -> Column:
    """The stamp as a timestamp, or null when it is not 'Dow Mon DD HH:MM:SS YYYY'."""
    day = F.regexp_extract(stamp, r"^(\w{3}) ", 1)
    rest = F.regexp_extract(stamp, r"^\w{3} (\w{3} \d{2} \d{2}:\d{2}:\d{2} \d{4})$", 1)
    parsed = F.try_to_timestamp(rest, F.lit(STAMP_REST_FORMAT)).cast("timestamp_ntz")
    return F.when(day.isin(*WEEKDAYS) & (rest != ""), parsed)


def _g(pattern: str, idx: int) -> Column:
    return F.regexp_extract("body", pattern, idx)


def _opt(pattern: str, idx: int) -> Column:
    """A capture that may not take part in the match: null instead of ''."""
    return F.nullif(_g(pattern, idx), F.lit(""))


def _u32_or(text: Column, default) -> Column:
    """Digits read as an unsigned 32-bit number; ``default`` when they overflow it."""
    v = text.try_cast("decimal(38,0)")
    return F.when(v <= U32_MAX, v.cast("bigint")).otherwise(default)


def _speaker_excluded(speaker: Column) -> Column:
    low = F.lower(speaker)
    return (low == "you") | (low == "yourself") | low.contains("guild") | low.startswith("(") | (low == "a mysterious voice")


RULE_TYPES = {1: "zone", 2: "loot", 3: "kill", 4: "kill", 5: "quest", 6: "quest", 7: "quest", 8: "quest", 9: "who",
              10: "who", 11: "spell", 12: "spell", 13: "spell", 14: "skillup", 15: "quest", 16: "dialogue"}


def rule_expr() -> Column:
    """The number (1-16) of the first rule whose pattern matches the body; 0 when the first
    matching rule yields no event (a skill level beyond 32 bits, an excluded speaker) and null when
    none matches."""
    body = F.col("body")
    skill_ok = _u32_or(_g(RULE_SKILLUP, 2), None).isNotNull()
    npc_ok = ~_speaker_excluded(_g(RULE_SAYS, 1))

    def has(*parts: str) -> Column:
        out = F.lit(True)
        for part in parts:
            out = out & body.contains(part)
        return out

    # each rule's pattern is tried only when the literal text it needs is present
    tests = [(1, has("You have entered "), RULE_ZONE), (2, has("You receive ", " from "), RULE_LOOT),
             (3, has("You have slain "), RULE_KILL_YOU), (4, has(" has been slain by "), RULE_KILL_BY),
             (5, has("Task '", "' completed!"), RULE_TASK_DONE), (6, has("You have been given: "), RULE_GIVEN),
             (7, has("You receive ", " as a reward."), RULE_REWARD), (8, has("You gain ", "experience"), RULE_XP),
             (9, body.startswith("["), RULE_WHO), (10, has("There ", " in "), RULE_WHO_COUNT),
             (11, has(" spell fizzles!"), RULE_FIZZLE), (12, has(" resisted your "), RULE_RESIST),
             (13, has(" begins to cast a spell."), RULE_CAST)]
    out = None
    for n, guard, pattern in tests:
        cond = guard & body.rlike(pattern)
        out = F.when(cond, n) if out is None else out.when(cond, n)
    return (out.when(has("You have become better at ") & body.rlike(RULE_SKILLUP), F.when(skill_ok, 14).otherwise(0))
            .when(F.lower(body).contains("you say") & body.rlike(RULE_SAY_DONE), 15)
            .when(has(" says, '") & body.rlike(RULE_SAYS), F.when(npc_ok, 16).otherwise(0)))


def _pick(*cases) -> Column:
    """CASE over the rule number: pairs of (rule, value)."""
    rule = F.col("rule")
    out = None
    for n, value in cases:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(rule == n, v) if out is None else out.when(rule == n, v)
    return out


def classify(lines: DataFrame) -> DataFrame:
    """Typed events of ``split_lines`` rows: log_file, seg, line_no, character, stamp, event_type,
    rule (1-16), the payload fields and ``task`` (the quest a completion names). Lines that match
    no rule, or whose first matching rule yields no event, give no row. The rule is found first and
    each payload field is then one small expression, which keeps the generated code compact."""
    # explode keeps filters on the rule above it, where they read its value; moved below, they would try every pattern again.
    ruled = lines.select(*LINE_KEY, "character", "stamp", "body", F.explode(F.array(rule_expr())).alias("rule")).filter(F.col("rule") > 0)
    fields = {
        "subtype": _pick((5, "completed"), (6, "reward"), (7, "reward"), (8, "xp"), (10, "count"), (15, "say_complete")),
        "zone": _pick((1, _g(RULE_ZONE, 1)), (10, _g(RULE_WHO_COUNT, 3))),
        "item": _pick((2, _g(RULE_LOOT, 1)), (6, _g(RULE_GIVEN, 1)), (7, _g(RULE_REWARD, 1))),
        "npc": _pick((2, _g(RULE_LOOT, 2)), (3, _g(RULE_KILL_YOU, 1)), (4, _g(RULE_KILL_BY, 1)), (16, _g(RULE_SAYS, 1))),
        "slayer": _pick((3, "You"), (4, _g(RULE_KILL_BY, 2))),
        "xp": _pick((8, _opt(RULE_XP, 1).try_cast("bigint"))),
        "level": _pick((9, _u32_or(_g(RULE_WHO, 1), F.lit(0))), (14, _u32_or(_g(RULE_SKILLUP, 2), None))),
        "count": _pick((10, _u32_or(F.coalesce(_opt(RULE_WHO_COUNT, 1), _opt(RULE_WHO_COUNT, 2)), F.lit(0)))),
        "name": _pick((9, _g(RULE_WHO, 3))),
        "class": _pick((9, _g(RULE_WHO, 2))),
        "race": _pick((9, _opt(RULE_WHO, 4))),
        "guild": _pick((9, _opt(RULE_WHO, 5))),
        "spell": _pick((11, _g(RULE_FIZZLE, 1)), (12, _g(RULE_RESIST, 2))),
        "target": _pick((12, _g(RULE_RESIST, 1))),
        "caster": _pick((13, _g(RULE_CAST, 1))),
        "result": _pick((11, "fizzle"), (12, "resist"), (13, "cast_begin")),
        "skill": _pick((14, _g(RULE_SKILLUP, 1))),
        "text": _pick((16, _g(RULE_SAYS, 2))),
    }
    event_type = F.element_at(F.create_map(*[x for n, t in RULE_TYPES.items() for x in (F.lit(n), F.lit(t))]), F.col("rule"))
    return ruled.select(*LINE_KEY, "character", "stamp", event_type.alias("event_type"), F.col("rule").cast("int").alias("rule"),
                        *[fields[f].cast(EVENT_TYPES.get(f, "string")).alias(f) for f in EVENT_FIELDS],
                        _pick((5, _g(RULE_TASK_DONE, 1))).cast("string").alias("task"))


# ---------------------------------------------------------------- state carried through a log

# Consecutive segments per block in the two-level scans across the segments of a log.
SEGMENTS_PER_BLOCK = 4096


def scan_segments(segs: DataFrame, value: str, kind: str, name: str, descending: bool = False,
                  block: int | None = None) -> DataFrame:
    """For every (log_file, seg) row of ``segs``, combine ``value`` over the log's earlier segments
    (later ones when ``descending``), the row's own segment excluded. ``kind`` is 'last' (the
    nearest non-null value), 'sum' or 'min'. Returns log_file, seg and ``name``.

    Two levels, so no task holds every segment of a log: a window inside blocks of ``block``
    consecutive segment numbers, then a window over one row per block, and the two partial results
    are combined. A log with a hundred million segments is a hundred thousand block rows."""
    size = block or SEGMENTS_PER_BLOCK
    rows = segs.select("log_file", "seg", F.col(value).alias("_x"),
                       F.floor(F.col("seg") / F.lit(size)).alias("_b"))
    seg_order = F.col("seg").desc() if descending else F.col("seg")
    blk_order = F.col("_b").desc() if descending else F.col("_b")
    inner = Window.partitionBy("log_file", "_b").orderBy(seg_order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy("log_file").orderBy(blk_order).rowsBetween(Window.unboundedPreceding, -1)
    if kind == "last":
        nearest = F.when(F.col("_x").isNotNull(), F.col("seg"))
        whole = F.min_by("_x", nearest) if descending else F.max_by("_x", nearest)
        over = lambda c, w: F.last(c, ignorenulls=True).over(w)
        combine = lambda here, blocks: F.coalesce(here, blocks)
    elif kind == "sum":
        whole = F.sum("_x")
        over = lambda c, w: F.sum(c).over(w)
        combine = lambda here, blocks: F.coalesce(here, F.lit(0)) + F.coalesce(blocks, F.lit(0))
    elif kind == "min":
        whole = F.min("_x")
        over = lambda c, w: F.min(c).over(w)
        combine = F.least
    else:
        raise ValueError(f"unknown scan kind {kind!r}")
    blocks = rows.groupBy("log_file", "_b").agg(whole.alias("_bx"))
    before_block = blocks.select("log_file", "_b", over("_bx", outer).alias("_bin"))
    return (rows.withColumn("_in", over("_x", inner)).join(before_block, ["log_file", "_b"], "left")
            .select("log_file", "seg", combine(F.col("_in"), F.col("_bin")).alias(name)))


def carry_last(df: DataFrame, value: Column, name: str, include_current: bool) -> DataFrame:
    """Add ``name``: the last non-null ``value`` of the same log in (seg, line_no) order, up to and
    including the current row (``include_current``) or strictly before it.

    Step 1 carries inside each segment with a window over (log_file, seg). Step 2 reduces each
    segment to its last non-null value and carries those across segments with the two-level
    ``scan_segments`` (one row per segment, never a whole log in one task). Step 3 joins the
    carried-in value back on (log_file, seg), the partitioning the line rows already have."""
    frame_end = 0 if include_current else -1
    in_seg = Window.partitionBy("log_file", "seg").orderBy("line_no").rowsBetween(Window.unboundedPreceding, frame_end)
    # the line rows feed both the segment summaries and the final join: checkpoint them once so the
    # line dedupe and the rule classification upstream run once, not once per consumer
    rows = pin(df.withColumn("_v", value).withColumn("_local", F.last("_v", ignorenulls=True).over(in_seg)))
    seg_last = (rows.groupBy("log_file", "seg")
                .agg(F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col("line_no"))).alias("_seg_v")))
    carried = scan_segments(seg_last, "_seg_v", "last", "_in")
    return (rows.join(carried, ["log_file", "seg"], "left")
            .withColumn(name, F.coalesce("_local", "_in")).drop("_v", "_local", "_in"))


def entered_zone() -> Column:
    return F.when(F.col("rule") == 1, F.col("zone"))


def quest_action() -> Column:
    """What an event does to the pending quest; wrapped, so that clearing it differs from leaving it alone."""
    return (F.when(F.col("rule") == 5, F.struct(F.col("task").alias("q")))
            .when(F.col("rule").isin(7, 8), F.struct(F.lit(None).cast("string").alias("q"))))


def with_zone(events: DataFrame) -> DataFrame:
    """Stamp each event with the zone of the latest zone entry at or before it in the same log; a
    player-count event reports its own zone and leaves the carried zone alone."""
    carried = carry_last(events, entered_zone(), "_zone", include_current=True)
    return carried.withColumn("zone", F.when(F.col("rule") == 10, F.col("zone")).otherwise(F.col("_zone"))).drop("_zone")


def with_quest(events: DataFrame) -> DataFrame:
    """Attribute quest events to the pending quest of the same log. A completion sets it and reports
    it; 'given' and 'say' events report it; 'as a reward' and experience events report it and then
    clear it. Other events get a null quest."""
    carried = carry_last(events, quest_action(), "_pending", include_current=False)
    quest = (F.when(F.col("rule") == 5, F.col("task"))
             .when(F.col("event_type") == "quest", F.col("_pending.q")))
    return carried.withColumn("quest", quest).drop("_pending")


def with_segment_state(events: DataFrame) -> DataFrame:
    """Add what an event can know from its own segment: ``entered`` (the zone last entered, its own line
    included) and ``pending`` (the last change to the pending quest before it)."""
    in_seg = Window.partitionBy("log_file", "seg").orderBy("line_no")
    return (events.withColumn("_action", quest_action())
            .withColumn("entered", F.last(entered_zone(), ignorenulls=True).over(in_seg.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("pending", F.last("_action", ignorenulls=True).over(in_seg.rowsBetween(Window.unboundedPreceding, -1)))
            .drop("_action"))


def segment_summaries(events: DataFrame) -> DataFrame:
    """One row per segment with events: the zone last entered there and the last change to the pending quest."""
    def last(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.col("line_no")))
    return events.groupBy("log_file", "seg").agg(last(entered_zone()).alias("entered"), last(quest_action()).alias("pending"))


def resolve_state(events: DataFrame, summaries: DataFrame) -> DataFrame:
    """Zone and quest of ``with_segment_state`` events: what their own segment does not tell comes from
    the summaries of the log's earlier segments. Same rules as ``with_zone`` and ``with_quest``."""
    zones, quests = (scan_segments(summaries, name, "last", f"_{name}") for name in ("entered", "pending"))
    known = events.join(zones.join(quests, ["log_file", "seg"]), ["log_file", "seg"], "left")
    quest = F.when(F.col("rule") == 5, F.col("task")).when(F.col("event_type") == "quest", F.coalesce("pending", "_pending")["q"])
    zone = F.when(F.col("rule") == 10, F.col("zone")).otherwise(F.coalesce("entered", "_entered"))
    return known.withColumn("quest", quest).withColumn("zone", zone).drop("entered", "pending", "_entered", "_pending")


# ---------------------------------------------------------------- play sessions

SESSION_GAP_MINUTES = 30


def killed_by_player() -> Column:
    return (F.col("rule") == 3) | ((F.col("rule") == 4) & (_g(RULE_KILL_BY, 2) == "You"))


def experience() -> Column:
    """The number in an experience line; null for other lines and for those without a number."""
    return F.when(F.col("rule") == 8, _opt(RULE_XP, 1).try_cast("bigint"))


def play_sessions(lines: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Play sessions of every log from ``split_lines`` rows: a line more than ``gap_minutes`` after the
    one before it, by time stamp, starts a new one. Returns log_file, session_no (from 1 in time
    order), started, ended, lines, kills (by the player), loot and xp. Lines without a readable stamp
    are left out; an experience line without a number adds nothing.

    No two lines of one clock interval of ``gap_minutes`` can be further apart than the gap, so each
    interval is summed up first. What is left of a log grows with the time it covers and not with its
    lines, so the sessions of the largest log are found in one small window."""
    rule = rule_expr()
    stamped = lines.filter(F.col("ts").isNotNull()).select("log_file", "ts", "body", rule.alias("rule"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    spans = stamped.groupBy("log_file", F.floor(F.timestamp_diff("SECOND", epoch, F.col("ts")) / F.lit(60 * gap_minutes)).alias("_span")).agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("lines"), F.count_if(killed_by_player()).alias("kills"),
        F.count_if(F.col("rule") == 2).alias("loot"),
        F.coalesce(F.sum(experience()), F.lit(0)).alias("xp"))
    in_time = Window.partitionBy("log_file").orderBy("_span")
    apart = F.timestamp_diff("SECOND", F.lag("ended").over(in_time), F.col("started")) > gap_minutes * 60
    numbered = spans.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("session_no", F.sum("_new").over(in_time).cast("int"))
    return numbered.groupBy("log_file", "session_no").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), *[F.sum(c).alias(c) for c in ("lines", "kills", "loot", "xp")])


def zone_xp_rate(lines: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Where players level fastest, from ``split_lines`` rows: per zone the players (logs) seen there,
    seconds played, kills by the player, experience, and experience per hour (null without time).

    A line belongs to the zone entered last in its log; lines before the first entry form a group with
    a null zone. The time up to the log's next stamped line counts for the line's zone, unless it is
    negative or longer than ``gap_minutes``."""
    ruled = lines.select(*LINE_KEY, "ts", "body", rule_expr().alias("rule"))
    slim = ruled.select(*LINE_KEY, "ts", F.when(F.col("rule") == 1, _g(RULE_ZONE, 1)).alias("entered"),
                        F.coalesce(killed_by_player(), F.lit(False)).alias("kill"), experience().alias("xp"))
    zoned = carry_last(slim, F.col("entered"), "zone", include_current=True)
    firsts = slim.groupBy("log_file", "seg").agg(F.min_by("ts", F.when(F.col("ts").isNotNull(), F.col("line_no"))).alias("first_ts"))
    later = scan_segments(firsts, "first_ts", "last", "later_ts", descending=True)
    after = Window.partitionBy("log_file", "seg").orderBy("line_no").rowsBetween(1, Window.unboundedFollowing)
    timed = zoned.withColumn("next_ts", F.first("ts", ignorenulls=True).over(after)).join(later, ["log_file", "seg"], "left")
    gap = F.timestamp_diff("SECOND", F.col("ts"), F.coalesce("next_ts", "later_ts"))
    per_log = timed.groupBy("zone", "log_file").agg(
        F.sum(F.when(gap.between(0, gap_minutes * 60), gap)).alias("seconds"), F.count_if("kill").alias("kills"), F.sum("xp").alias("xp"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return (per_log.groupBy("zone").agg(F.count(F.lit(1)).alias("players"), total("seconds"), total("kills"), total("xp"))
            .withColumn("xp_per_hour", F.when(F.col("seconds") > 0, 3600 * F.col("xp") / F.col("seconds"))))


def player_census(events: DataFrame) -> DataFrame:
    """A directory of the players in who lists: one row per server and name, with the number of
    sightings, the first and last one, and the level, class, race, guild and zone of the latest.
    ``events`` has zone state applied. Sightings without a readable stamp count as the oldest."""
    server = F.nullif(F.regexp_extract("log_file", LOG_NAME_PATTERN, 2), F.lit(""))
    seen = events.filter(F.col("rule") == 9).withColumn("server", server).withColumn("ts", stamp_time(F.col("stamp")))
    told = ["level", "class", "race", "guild", "zone"]
    return seen.groupBy("server", "name").agg(
        F.count(F.lit(1)).alias("sightings"), F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.max(F.struct("ts", *LINE_KEY, *told)).alias("_latest")).select(
        "server", "name", "sightings", "first_seen", "last_seen", *[f"_latest.{name}" for name in told])


# ---------------------------------------------------------------- dialogue keywords

def keywords_expr(text: Column, limit: int = KEYWORD_LIMIT) -> Column:
    """The first ``limit`` distinct (lowercased) words of at least 4 bytes that are not stop words,
    in their original case. Words are split at anything but letters, digits and apostrophes."""
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    pieces = F.split(text, r"[^\p{IsAlphabetic}\p{N}']+")
    kept = F.filter(pieces, lambda w: (F.octet_length(w) >= 4) & ~F.array_contains(stop, F.lower(w)))
    # The text is split once: a column that a lambda function reads would be worked out again for every word.
    pairs = F.transform(F.array(kept), lambda k: F.struct(k.alias("words"), F.transform(k, F.lower).alias("lowered")))
    first = F.transform(pairs, lambda p: F.filter(p["words"], lambda w, i: F.array_position(p["lowered"], F.lower(w)) == i + 1))[0]
    return F.slice(first, 1, limit)


def dialogue_keywords(events: DataFrame) -> DataFrame:
    """One row per (dialogue line, keyword): log_file, seg, line_no, npc, pos (1-12), keyword."""
    return (events.filter(F.col("rule") == 16)
            .select(*LINE_KEY, "npc", F.posexplode(keywords_expr(F.col("text"))).alias("_p", "keyword"))
            .select(*LINE_KEY, "npc", (F.col("_p") + 1).cast("int").alias("pos"), "keyword"))


# ---------------------------------------------------------------- whole event table

EVENT_COLUMNS = ["log_file", "seg", "line_no", "character", "stamp", "event_type", "subtype", "zone", "quest", "item",
                 "npc", "slayer", "xp", "level", "count", "name", "class", "race", "guild", "spell", "target", "caster",
                 "result", "skill", "text", "keywords"]


def typed_events(raw: DataFrame) -> DataFrame:
    """Events of raw log rows before any state is applied: copies dropped, lines split and classified,
    dialogue keywords attached."""
    return classify(split_lines(raw)).withColumn("keywords", F.when(F.col("rule") == 16, keywords_expr(F.col("text"))))


def event_table(raw: DataFrame) -> DataFrame:
    """Raw log rows to the typed event table with zone and quest state."""
    events = pin(with_segment_state(typed_events(raw)))
    return resolve_state(events, segment_summaries(events)).select(*EVENT_COLUMNS)


def drop_table(events: DataFrame) -> DataFrame:
    """What each creature drops in each zone, and how often: one row per (zone, npc, item) that was
    looted, with the creature's kills there, drops per kill (null without kills) and the number of
    logs that saw the drop. Names are compared trimmed and lowercased; events without a zone form a
    group of their own. ``events`` has zone state applied. One aggregation counts drops and kills."""
    name = lambda column: trim_space(F.lower(column)).alias(column)
    looted, killed = F.col("event_type") == "loot", F.col("event_type") == "kill"
    counts = (events.filter(looted | killed).select("event_type", "log_file", "zone", name("npc"), name("item"))
              .groupBy("zone", "npc", "item")
              .agg(F.count_if(looted).alias("drops"), F.count_if(killed).alias("_kills"),
                   F.count_distinct(F.when(looted, F.col("log_file"))).alias("logs")))
    kills = F.sum("_kills").over(Window.partitionBy("zone", "npc"))
    return (counts.withColumn("kills", kills).filter("drops > 0")
            .select("zone", "npc", "item", "drops", "kills",
                    F.when(F.col("kills") > 0, F.col("drops") / F.col("kills")).alias("rate"), "logs"))


def log_status(segments: DataFrame) -> DataFrame:
    """Per log: event count, the zone of its last event and that event's position and type. ``segments``
    has one row per segment: its number of ``events``, its last one (last_line_no, last_type, and
    last_zone if that event carries a zone of its own) and the zone last entered (null: none)."""
    last = F.max(F.struct("seg", "last_line_no", "last_type", "last_zone"))
    entered = F.max_by("entered", F.when(F.col("entered").isNotNull(), F.col("seg")))
    found = segments.groupBy("log_file").agg(F.sum("events").alias("events"), last.alias("_last"), entered.alias("_entered"))
    return found.select("log_file", character_of(F.col("log_file")).alias("character"), "events",
                        F.coalesce("_last.last_zone", "_entered").alias("zone"), F.col("_last.seg").alias("last_seg"),
                        "_last.last_line_no", "_last.last_type")


# ---------------------------------------------------------------- segment arrival

def late_segments(raw: DataFrame) -> DataFrame:
    """Per (log_file, seg): distinct lines, earliest arrival, number of distinct arrivals, whether a
    higher segment of the same log arrived strictly earlier (late) and whether it arrived again
    (resent). The scan over later segments runs on one row per segment, in two levels."""
    segs = raw.groupBy("log_file", "seg").agg(F.count_distinct("line_no").alias("lines"),
                                              F.min("received_at").alias("first_received"),
                                              F.count_distinct("received_at").alias("copies"))
    later = scan_segments(segs, "first_received", "min", "_later", descending=True)
    return segs.join(later, ["log_file", "seg"]).select(
        "log_file", "seg", "lines", "first_received", "copies",
        F.coalesce(F.col("_later") < F.col("first_received"), F.lit(False)).alias("late"),
        (F.col("copies") > 1).alias("resent"))


# ---------------------------------------------------------------- delivery envelopes

ENVELOPE_SIZE = 200


def log_positions(events: DataFrame) -> DataFrame:
    """Add ``log_pos``: the 1-based position of each event within its log in (seg, line_no) order.
    Counted inside each segment, plus the number of events in the log's earlier segments (a
    two-level running sum over one row per segment), so no task holds a whole log."""
    in_seg = Window.partitionBy("log_file", "seg").orderBy("line_no")
    numbered = events.withColumn("_i", F.row_number().over(in_seg))
    sizes = numbered.groupBy("log_file", "seg").agg(F.count(F.lit(1)).alias("_n"))
    offsets = scan_segments(sizes, "_n", "sum", "_off")
    return (numbered.join(offsets, ["log_file", "seg"])
            .withColumn("log_pos", (F.col("_off") + F.col("_i")).cast("bigint")).drop("_i", "_off"))


def event_envelopes(events: DataFrame, size: int = ENVELOPE_SIZE) -> DataFrame:
    """Group each log's events, in log order, into delivery envelopes of at most ``size`` events.
    Each event lands in exactly one envelope. Returns log_file, envelope (0-based), events,
    first_seg, first_line_no, last_seg, last_line_no and payload (a JSON array of the events, in order)."""
    pos = log_positions(events).withColumn("envelope", F.floor((F.col("log_pos") - 1) / size).cast("bigint"))
    fields = [c for c in events.columns if c != "log_file"]
    grouped = pos.groupBy("log_file", "envelope").agg(
        F.sort_array(F.collect_list(F.struct(F.col("log_pos").alias("_p"), *fields))).alias("_e"))
    return grouped.select(
        "log_file", "envelope", F.size("_e").cast("bigint").alias("events"),
        F.col("_e")[0]["seg"].alias("first_seg"), F.col("_e")[0]["line_no"].alias("first_line_no"),
        F.element_at("_e", -1)["seg"].alias("last_seg"), F.element_at("_e", -1)["line_no"].alias("last_line_no"),
        F.to_json(F.transform("_e", lambda e: e.dropFields("_p"))).alias("payload"))
