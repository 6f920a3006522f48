"""Client-log jobs over the stored log segments (``client_log``), in batch and streaming form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import logs
from ..session import fresh_path
from ..sources.tables import read_table, table_path
from ..streaming import logs as stream

LOG_TABLE = "client_log"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOG_TABLE)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.classify(logs.split_lines(_raw(spark, data_dir)))


def log_lines_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.split_lines(_raw(spark, data_dir))


def log_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir).select(*logs.LINE_KEY, "event_type", *logs.EVENT_FIELDS)


def log_zone_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.with_zone(_events(spark, data_dir)).select(*logs.LINE_KEY, "event_type", "zone")


def log_quest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return (logs.with_quest(_events(spark, data_dir)).filter(F.col("event_type") == "quest")
            .select(*logs.LINE_KEY, "subtype", "quest"))


def dialogue_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.dialogue_keywords(_events(spark, data_dir))


def log_late_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.late_segments(_raw(spark, data_dir))


def drop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rates per zone, creature and item from all players' logs."""
    return logs.drop_table(logs.with_zone(_events(spark, data_dir)))


def play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play sessions of every player, with their kills, loot and experience."""
    return logs.play_sessions(logs.split_lines(_raw(spark, data_dir)))


def zone_xp_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time played, kills and experience per hour in every zone."""
    return logs.zone_xp_rate(logs.split_lines(_raw(spark, data_dir)))


def player_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """All players seen in who lists, as they were seen last."""
    return logs.player_census(logs.with_zone(_events(spark, data_dir)))


def log_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log table as a stream until it is drained, write the event table and return it."""
    out = fresh_path(spark, "log-events")
    raw = stream.read_segments(spark, data_dir, glob=table_path("", LOG_TABLE).lstrip("/"))
    stream.start_event_stream(raw, out, out + "/_checkpoint").awaitTermination()
    return stream.read_events(spark, out)


def log_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the per-log status as a streaming aggregate over the log table, then return it."""
    out = fresh_path(spark, "log-status")
    raw = stream.read_segments(spark, data_dir, glob=table_path("", LOG_TABLE).lstrip("/"))
    stream.start_status_stream(raw, out, out + "/_checkpoint").awaitTermination()
    return stream.read_status(spark, out)


def event_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the events of the log table, read as a stream, in envelopes of at most 200 per log."""
    out = fresh_path(spark, "log-delivery")
    raw = stream.read_segments(spark, data_dir, glob=table_path("", LOG_TABLE).lstrip("/"))
    stream.start_delivery(raw, out, out + "/_checkpoint").awaitTermination()
    return stream.read_envelopes(spark, out)


# Reference SQL (DuckDB) for the segment arrival report, over the stored log table.
LOG_LATE_SEGMENTS_SQL = """
WITH s AS (SELECT log_file, seg, count(DISTINCT line_no) AS lines, min(received_at) AS first_received,
                  count(DISTINCT received_at) AS copies FROM client_log GROUP BY log_file, seg)
SELECT log_file, seg, lines, first_received, copies,
       coalesce(min(first_received) OVER (PARTITION BY log_file ORDER BY seg DESC
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < first_received, false) AS late,
       copies > 1 AS resent
FROM s
"""

# Reference SQL (DuckDB) for the line and event jobs. DuckDB's regular expressions follow the same
# leftmost-first, lazy-capture rules as the event rules are written for.
LOG_LINES_SQL = r"""
WITH d AS (
    SELECT log_file, seg, line_no, min(line) AS line, min(received_at) AS first_received
    FROM client_log GROUP BY log_file, seg, line_no
), s AS (
    SELECT *, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l FROM d
)
SELECT log_file, seg, line_no,
       nullif(regexp_extract(log_file, '^gamelog_([^_]+)_([^_]+)\.txt$', 1), '') AS character,
       regexp_extract(l, '^\[([^\]]+)\] (.+)$', 1) AS stamp,
       try_strptime(regexp_extract(l, '^\[([^\]]+)\] (.+)$', 1), '%a %b %d %H:%M:%S %Y') AS ts,
       regexp_extract(l, '^\[([^\]]+)\] (.+)$', 2) AS body, first_received
FROM s WHERE regexp_matches(l, '^\[([^\]]+)\] (.+)$')
"""

LOG_LINES_SPLIT_SQL = LOG_LINES_SQL

LOG_EVENTS_SQL = r"""
WITH lines AS (""" + LOG_LINES_SQL + r"""),
r AS (
    SELECT *, CASE
        WHEN regexp_matches(body, 'You have entered (.+?)\.') THEN 1
        WHEN regexp_matches(body, 'You receive (.+?) from (.+?)\.') THEN 2
        WHEN regexp_matches(body, 'You have slain (.+?)!') THEN 3
        WHEN regexp_matches(body, '(.+?) has been slain by (.+?)!') THEN 4
        WHEN regexp_matches(body, 'Task ''(.+?)'' completed!') THEN 5
        WHEN regexp_matches(body, 'You have been given: (.+?)\.') THEN 6
        WHEN regexp_matches(body, 'You receive (.+?) as a reward\.') THEN 7
        WHEN regexp_matches(body, 'You gain (?:(\d+) )?experience(?: points)?!') THEN 8
        WHEN regexp_matches(body, '^\[(\d+) ([^\]]+)\] (\S+)(?: \(([^)]+)\))?(?: <(.+?)>)?$') THEN 9
        WHEN regexp_matches(body, 'There (?:are (\d+) players|is (\d+) player) in (.+?)\.') THEN 10
        WHEN regexp_matches(body, 'Your (.+?) spell fizzles!') THEN 11
        WHEN regexp_matches(body, '(.+?) resisted your (.+?) spell!') THEN 12
        WHEN regexp_matches(body, '(.+?) begins to cast a spell\.') THEN 13
        WHEN regexp_matches(body, 'You have become better at (.+?)! \((\d+)\)') THEN
            CASE WHEN try_cast(regexp_extract(body, 'You have become better at (.+?)! \((\d+)\)', 2) AS HUGEINT)
                      <= 4294967295 THEN 14 ELSE 0 END
        WHEN regexp_matches(body, '(?i)You say,? ''(?:Task Complete|Hail)''') THEN 15
        WHEN regexp_matches(body, '(.+?) says, ''(.+?)''') THEN
            CASE WHEN lower(regexp_extract(body, '(.+?) says, ''(.+?)''', 1)) IN ('you', 'yourself', 'a mysterious voice')
                   OR contains(lower(regexp_extract(body, '(.+?) says, ''(.+?)''', 1)), 'guild')
                   OR starts_with(regexp_extract(body, '(.+?) says, ''(.+?)''', 1), '(') THEN 0 ELSE 16 END
    END AS rule FROM lines
)
SELECT log_file, seg, line_no, character, stamp, rule,
    CASE WHEN rule = 1 THEN 'zone' WHEN rule = 2 THEN 'loot' WHEN rule IN (3, 4) THEN 'kill'
         WHEN rule IN (5, 6, 7, 8, 15) THEN 'quest' WHEN rule IN (9, 10) THEN 'who'
         WHEN rule IN (11, 12, 13) THEN 'spell' WHEN rule = 14 THEN 'skillup' ELSE 'dialogue' END AS event_type,
    CASE WHEN rule = 5 THEN 'completed' WHEN rule IN (6, 7) THEN 'reward' WHEN rule = 8 THEN 'xp'
         WHEN rule = 10 THEN 'count' WHEN rule = 15 THEN 'say_complete' END AS subtype,
    CASE WHEN rule = 1 THEN regexp_extract(body, 'You have entered (.+?)\.', 1)
         WHEN rule = 10 THEN regexp_extract(body, 'There (?:are (\d+) players|is (\d+) player) in (.+?)\.', 3) END AS zone,
    CASE WHEN rule = 2 THEN regexp_extract(body, 'You receive (.+?) from (.+?)\.', 1)
         WHEN rule = 6 THEN regexp_extract(body, 'You have been given: (.+?)\.', 1)
         WHEN rule = 7 THEN regexp_extract(body, 'You receive (.+?) as a reward\.', 1) END AS item,
    CASE WHEN rule = 2 THEN regexp_extract(body, 'You receive (.+?) from (.+?)\.', 2)
         WHEN rule = 3 THEN regexp_extract(body, 'You have slain (.+?)!', 1)
         WHEN rule = 4 THEN regexp_extract(body, '(.+?) has been slain by (.+?)!', 1)
         WHEN rule = 16 THEN regexp_extract(body, '(.+?) says, ''(.+?)''', 1) END AS npc,
    CASE WHEN rule = 3 THEN 'You' WHEN rule = 4 THEN regexp_extract(body, '(.+?) has been slain by (.+?)!', 2) END AS slayer,
    CASE WHEN rule = 8 THEN try_cast(nullif(regexp_extract(body, 'You gain (?:(\d+) )?experience(?: points)?!', 1), '') AS BIGINT) END AS xp,
    CASE WHEN rule = 9 THEN coalesce(CASE WHEN try_cast(regexp_extract(body, '^\[(\d+) ', 1) AS HUGEINT) <= 4294967295
                                     THEN try_cast(regexp_extract(body, '^\[(\d+) ', 1) AS BIGINT) END, 0)
         WHEN rule = 14 THEN try_cast(regexp_extract(body, 'You have become better at (.+?)! \((\d+)\)', 2) AS BIGINT) END AS level,
    CASE WHEN rule = 10 THEN coalesce(CASE WHEN try_cast(coalesce(nullif(regexp_extract(body, 'There (?:are (\d+) players|is (\d+) player) in (.+?)\.', 1), ''),
                                                              nullif(regexp_extract(body, 'There (?:are (\d+) players|is (\d+) player) in (.+?)\.', 2), '')) AS HUGEINT) <= 4294967295
                                      THEN try_cast(coalesce(nullif(regexp_extract(body, 'There (?:are (\d+) players|is (\d+) player) in (.+?)\.', 1), ''),
                                                              nullif(regexp_extract(body, 'There (?:are (\d+) players|is (\d+) player) in (.+?)\.', 2), '')) AS BIGINT) END, 0) END AS count,
    CASE WHEN rule = 9 THEN regexp_extract(body, '^\[(\d+) ([^\]]+)\] (\S+)(?: \(([^)]+)\))?(?: <(.+?)>)?$', 3) END AS name,
    CASE WHEN rule = 9 THEN regexp_extract(body, '^\[(\d+) ([^\]]+)\] (\S+)(?: \(([^)]+)\))?(?: <(.+?)>)?$', 2) END AS class,
    CASE WHEN rule = 9 THEN nullif(regexp_extract(body, '^\[(\d+) ([^\]]+)\] (\S+)(?: \(([^)]+)\))?(?: <(.+?)>)?$', 4), '') END AS race,
    CASE WHEN rule = 9 THEN nullif(regexp_extract(body, '^\[(\d+) ([^\]]+)\] (\S+)(?: \(([^)]+)\))?(?: <(.+?)>)?$', 5), '') END AS guild,
    CASE WHEN rule = 11 THEN regexp_extract(body, 'Your (.+?) spell fizzles!', 1)
         WHEN rule = 12 THEN regexp_extract(body, '(.+?) resisted your (.+?) spell!', 2) END AS spell,
    CASE WHEN rule = 12 THEN regexp_extract(body, '(.+?) resisted your (.+?) spell!', 1) END AS target,
    CASE WHEN rule = 13 THEN regexp_extract(body, '(.+?) begins to cast a spell\.', 1) END AS caster,
    CASE WHEN rule = 11 THEN 'fizzle' WHEN rule = 12 THEN 'resist' WHEN rule = 13 THEN 'cast_begin' END AS result,
    CASE WHEN rule = 14 THEN regexp_extract(body, 'You have become better at (.+?)! \((\d+)\)', 1) END AS skill,
    CASE WHEN rule = 16 THEN regexp_extract(body, '(.+?) says, ''(.+?)''', 2) END AS text,
    CASE WHEN rule = 5 THEN regexp_extract(body, 'Task ''(.+?)'' completed!', 1) END AS task
FROM r WHERE rule > 0
"""

LOG_CLASSIFY_SQL = r"""
SELECT log_file, seg, line_no, event_type, subtype, zone, item, npc, slayer, xp, level, count, name, class, race, guild,
       spell, target, caster, result, skill, text
FROM (""" + LOG_EVENTS_SQL + ")"

LOG_STATE_SQL = r"""
WITH e AS (""" + LOG_EVENTS_SQL + r"""),
z AS (
    SELECT *, last_value(CASE WHEN rule = 1 THEN zone END IGNORE NULLS) OVER (
                  PARTITION BY log_file ORDER BY seg, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried,
              last_value(CASE WHEN rule = 5 THEN {'q': task} WHEN rule IN (7, 8) THEN {'q': NULL::VARCHAR} END IGNORE NULLS) OVER (
                  PARTITION BY log_file ORDER BY seg, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pending
    FROM e
)
SELECT *, CASE WHEN rule = 10 THEN zone ELSE carried END AS zone_state,
       CASE WHEN rule = 5 THEN task WHEN event_type = 'quest' THEN pending.q END AS quest
FROM z
"""

LOG_ZONE_STATE_SQL = "SELECT log_file, seg, line_no, event_type, zone_state AS zone FROM (" + LOG_STATE_SQL + ")"

LOG_QUEST_STATE_SQL = ("SELECT log_file, seg, line_no, subtype, quest FROM (" + LOG_STATE_SQL
                       + ") WHERE event_type = 'quest'")

DIALOGUE_KEYWORDS_SQL = r"""
WITH e AS (""" + LOG_EVENTS_SQL + r"""),
p AS (
    SELECT log_file, seg, line_no, npc,
           list_filter(regexp_split_to_array(text, '[^\p{L}\p{N}'']+'),
                       lambda w: strlen(w) >= 4 AND lower(w) NOT IN (
                           'this', 'that', 'with', 'from', 'have', 'will', 'your', 'there', 'they', 'what', 'when',
                           'which', 'then', 'than', 'been', 'were', 'here', 'also', 'into', 'some', 'more', 'very',
                           'just', 'like', 'would', 'could', 'should', 'about', 'after', 'before', 'their', 'these',
                           'those', 'shall', 'upon', 'unto', 'thee', 'thou', 'hast', 'dost', 'know', 'need', 'must',
                           'come', 'back', 'many', 'much')) AS words
    FROM e WHERE rule = 16
), f AS (
    SELECT *, list_filter(words, lambda w, i: list_position(list_transform(words, lambda x: lower(x)), lower(w)) = i)[1:12] AS kw
    FROM p
)
SELECT log_file, seg, line_no, npc, generate_subscripts(kw, 1)::INT AS pos, unnest(kw) AS keyword FROM f
"""

LOG_STATUS_SQL = r"""
WITH z AS (""" + LOG_STATE_SQL + r""")
SELECT log_file, any_value(character) AS character, count(*) AS events,
       arg_max({'z': zone_state}, (seg, line_no)).z AS zone,
       arg_max(seg, (seg, line_no)) AS last_seg, arg_max(line_no, (seg, line_no)) AS last_line_no,
       arg_max(event_type, (seg, line_no)) AS last_type
FROM z GROUP BY log_file
"""

PLAY_SESSIONS_SQL = f"""
WITH l AS (SELECT log_file, seg, line_no, ts FROM ({LOG_LINES_SPLIT_SQL}) WHERE ts IS NOT NULL),
e AS (SELECT log_file, seg, line_no, event_type, slayer, xp FROM ({LOG_CLASSIFY_SQL})),
g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY log_file ORDER BY ts, seg, line_no) > INTERVAL 30 MINUTE AS apart FROM l),
n AS (SELECT *, 1 + sum(coalesce(apart, false)::INT) OVER (PARTITION BY log_file ORDER BY ts, seg, line_no) AS session_no FROM g)
SELECT log_file, session_no::INT AS session_no, min(ts) AS started, max(ts) AS ended, count(*) AS lines,
       count(*) FILTER (event_type = 'kill' AND slayer = 'You') AS kills, count(*) FILTER (event_type = 'loot') AS loot,
       coalesce(sum(xp), 0)::BIGINT AS xp
FROM n LEFT JOIN e USING (log_file, seg, line_no) GROUP BY log_file, session_no
"""

# Reference SQL for time and experience per zone. Lines inherit the zone entered last.
ZONE_XP_RATE_SQL = f"""
WITH l AS (
    SELECT s.*, c.event_type, c.slayer, c.xp, CASE WHEN c.event_type = 'zone' THEN c.zone END AS entered
    FROM ({LOG_LINES_SPLIT_SQL}) s LEFT JOIN ({LOG_CLASSIFY_SQL}) c USING (log_file, seg, line_no)
), z AS (
    SELECT *, last_value(entered IGNORE NULLS) OVER (PARTITION BY log_file ORDER BY seg, line_no) AS place FROM l
), t AS (
    SELECT log_file, seg, line_no, date_diff('second', ts, lead(ts) OVER (PARTITION BY log_file ORDER BY seg, line_no)) AS gap FROM l WHERE ts IS NOT NULL
), s AS (
    SELECT place AS zone, count(DISTINCT log_file) AS players, coalesce(sum(gap) FILTER (gap BETWEEN 0 AND 1800), 0)::BIGINT AS seconds,
           count(*) FILTER (event_type = 'kill' AND slayer = 'You') AS kills, coalesce(sum(xp), 0)::BIGINT AS xp
    FROM z LEFT JOIN t USING (log_file, seg, line_no) GROUP BY place
)
SELECT *, CASE WHEN seconds > 0 THEN 3600 * xp / seconds END AS xp_per_hour FROM s
"""

# Reference SQL for the player directory.
PLAYER_CENSUS_SQL = rf"""
WITH w AS (
    SELECT nullif(regexp_extract(log_file, '^gamelog_([^_]+)_([^_]+)\.txt$', 2), '') AS server, c.*, s.ts, z.zone AS place
    FROM ({LOG_CLASSIFY_SQL}) c JOIN ({LOG_LINES_SPLIT_SQL}) s USING (log_file, seg, line_no) JOIN ({LOG_ZONE_STATE_SQL}) z USING (log_file, seg, line_no)
    WHERE c.event_type = 'who' AND c.name IS NOT NULL
), r AS (
    SELECT *, count(*) OVER p AS sightings, min(ts) OVER p AS first_seen, max(ts) OVER p AS last_seen,
           row_number() OVER (PARTITION BY server, name ORDER BY ts DESC NULLS LAST, log_file DESC, seg DESC, line_no DESC) AS n
    FROM w WINDOW p AS (PARTITION BY server, name)
)
SELECT server, name, sightings, first_seen, last_seen, level, class, race, guild, place AS zone FROM r WHERE n = 1
"""
