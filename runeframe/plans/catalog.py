"""Catalog jobs over the stored catalog tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_space
from ..operators import aggregates as agg
from ..operators import filters, joins, ranking, sets, windows
from ..session import fresh_path
from ..sources import catalog as cat
from ..sources import snapshots
from ..sources.tables import Tables, read_table


def _t(spark, d) -> Tables:
    return Tables(spark, d)


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed spell tables under the shared folder and return the spell-class bridge read back."""
    paths = cat.load_catalog(_t(spark, data_dir).spell_catalog, fresh_path(spark, "catalog"))
    return spark.read.parquet(paths["spell_classes"])


def map_points_load(spark, data_dir):
    """Labeled map points; the number of rejected lines per zone is written under the shared folder."""
    zones = _t(spark, data_dir).zone_catalog
    cat.map_line_rejects(zones).write.parquet(fresh_path(spark, "map-points") + "/rejected_lines")
    return cat.map_points(zones)


def zone_level_parse(spark, data_dir):
    return cat.zone_levels(_t(spark, data_dir).zone_catalog)


STATUS_TABLES = ("spell_catalog", "zone_catalog", "faction_mods", "overseer_agents", "overseer_quests",
                 "lore_texts", "web_captures", "search_queries", "source_hits", "client_log")


def catalog_status(spark, data_dir):
    """Rows and keys of every table; the share of nulls in each column is written under the shared folder."""
    tables = {n: read_table(spark, data_dir, n) for n in STATUS_TABLES}
    shares = reduce(DataFrame.unionByName, [snapshots.null_shares(name, df) for name, df in tables.items()])
    shares.write.parquet(fresh_path(spark, "catalog-status") + "/null_shares")
    return snapshots.table_status(tables)


def spell_lookup(spark, data_dir):
    """Look up every logged search query as a spell: a query that is a whole number is an id, any
    other query a name. Queries that are neither are written under the shared folder."""
    t = _t(spark, data_dir)
    q = t.search_queries
    as_id = trim_space(F.col("query")).try_cast("bigint")
    requests = q.select(F.col("query_id").alias("req_id"), as_id.alias("spell_id"),
                        F.when(as_id.isNull(), F.col("query")).alias("name"))
    filters.rejected_requests(requests).write.parquet(fresh_path(spark, "spell-lookup") + "/rejected_requests")
    return filters.spell_lookup(t.spell_catalog, requests)


def spell_filter(spark, data_dir):
    return filters.spell_filter(_t(spark, data_dir).spell_catalog, class_id=2, min_level=1, max_level=70,
                                category="direct damage", spa=0)


def spell_range_filter(spark, data_dir):
    return filters.spell_range_filter(_t(spark, data_dir).spell_catalog, "cast_ms", lo=1000, hi=3000)


def spells_with_effect(spark, data_dir):
    return filters.spells_with_effect(_t(spark, data_dir).spell_catalog, spa=0, min_abs=1000)


def lore_text_search(spark, data_dir):
    return filters.lore_text_search(_t(spark, data_dir).lore_texts, "lantern")


def zones_for_level(spark, data_dir):
    return filters.zones_for_level(_t(spark, data_dir).zone_catalog, lo=40, hi=60)


def spell_dimensions(spark, data_dir):
    return filters.spell_dimensions(_t(spark, data_dir).spell_catalog, "category")


def snapshot_save(spark, data_dir):
    """Write snapshot 1 of the catalog under the shared folder and return it read back."""
    t = _t(spark, data_dir)
    rows = snapshots.snapshot_rows(t.spell_catalog, t.zone_catalog, t.lore_texts, 1)
    path = fresh_path(spark, "snapshots")
    snapshots.save_snapshot(rows, path)
    return spark.read.parquet(path).select("snapshot_id", "system", "id", "name", "fingerprint")


def spell_detail(spark, data_dir):
    t = _t(spark, data_dir)
    return joins.spell_detail(t.spell_catalog, t.creation_rules)


def timer_peers(spark, data_dir):
    return joins.timer_peers(_t(spark, data_dir).spell_catalog)


def spell_compare(spark, data_dir):
    """Compare every spell with its follow-up (recourse) spell; a missing follow-up keeps its side null."""
    s = _t(spark, data_dir).spell_catalog
    pairs = s.filter(F.col("recourse_id").isNotNull()).select(F.col("spell_id").alias("a_id"),
                                                              F.col("recourse_id").alias("b_id"))
    return joins.spell_compare(s, pairs)


def eligibility_matrix(spark, data_dir):
    return joins.eligibility_matrix(_t(spark, data_dir).creation_rules)


def faction_standing(spark, data_dir):
    t = _t(spark, data_dir)
    return joins.faction_standing(t.creation_rules, t.faction_mods)


def level_content(spark, data_dir):
    t = _t(spark, data_dir)
    return joins.level_content(t.zone_catalog, t.spell_catalog)


def zone_overlap_pairs(spark, data_dir):
    return joins.zone_overlap_pairs(_t(spark, data_dir).zone_catalog)


def lore_mentions(spark, data_dir):
    t = _t(spark, data_dir)
    return joins.lore_mentions(t.lore_texts, t.zone_catalog)


def gazetteer_tag(spark, data_dir):
    t = _t(spark, data_dir)
    return joins.gazetteer_tag(t.lore_texts, t.zone_catalog)


def recourse_chains(spark, data_dir):
    return joins.recourse_chains(_t(spark, data_dir).spell_catalog)


def faction_neighbors(spark, data_dir):
    return joins.faction_neighbors(_t(spark, data_dir).faction_mods)


def agent_coverage(spark, data_dir):
    t = _t(spark, data_dir)
    return joins.agent_coverage(t.overseer_agents, t.overseer_quests)


def overseer_assign(spark, data_dir):
    """The best free agent for every slot of every overseer quest."""
    t = _t(spark, data_dir)
    return joins.overseer_assign(t.overseer_quests, t.overseer_agents)


def cost_vs_pool(spark, data_dir):
    t = _t(spark, data_dir)
    return joins.cost_vs_pool(t.spell_catalog, cat.curve_rows(t.class_curves))


def obsolete_spells(spark, data_dir):
    return joins.obsolete_spells(_t(spark, data_dir).spell_catalog)


def spell_breakdown(spark, data_dir):
    return agg.spell_breakdown(_t(spark, data_dir).spell_catalog, "resist")


HISTOGRAM_EDGES = [0, 1000, 2000, 3000, 5000, 10000]


def spell_histogram(spark, data_dir):
    return agg.spell_histogram(_t(spark, data_dir).spell_catalog, "cast_ms", HISTOGRAM_EDGES)


def bracket_stats(spark, data_dir):
    return agg.bracket_stats(_t(spark, data_dir).spell_catalog, 10)


def class_resist_crosstab(spark, data_dir):
    return agg.class_resist_crosstab(_t(spark, data_dir).spell_catalog)


def category_rollup(spark, data_dir):
    return agg.category_rollup(_t(spark, data_dir).spell_catalog)


def effect_profile(spark, data_dir):
    return agg.effect_profile(_t(spark, data_dir).spell_catalog, agg.families_table(spark))


def capability_matrix(spark, data_dir):
    return agg.capability_matrix(_t(spark, data_dir).spell_catalog, agg.families_table(spark))


def class_role_scores(spark, data_dir):
    return agg.class_role_scores(_t(spark, data_dir).spell_catalog, agg.families_table(spark))


def group_complement(spark, data_dir):
    return agg.group_complement(_t(spark, data_dir).spell_catalog, agg.families_table(spark))


def effect_frequency(spark, data_dir):
    return agg.effect_frequency(_t(spark, data_dir).spell_catalog)


def effect_cooccurrence(spark, data_dir):
    return agg.effect_cooccurrence(_t(spark, data_dir).spell_catalog, 1)


def quest_slot_profile(spark, data_dir):
    return agg.quest_slot_profile(_t(spark, data_dir).overseer_quests)


def spell_numeric_summary(spark, data_dir):
    return agg.spell_numeric_summary(_t(spark, data_dir).spell_catalog)


def lore_term_frequency(spark, data_dir):
    return agg.lore_term_frequency(_t(spark, data_dir).lore_texts, 20)


def lore_keyword_classify(spark, data_dir):
    themes = spark.createDataFrame(agg.LORE_THEMES, "pos int, theme string, keyword string")
    return agg.lore_keyword_classify(_t(spark, data_dir).lore_texts, themes, "multi")


def lore_text_stats(spark, data_dir):
    return agg.lore_text_stats(_t(spark, data_dir).lore_texts)


def resource_split(spark, data_dir):
    return agg.resource_split(_t(spark, data_dir).spell_catalog)


def zone_content_score(spark, data_dir):
    t = _t(spark, data_dir)
    return agg.zone_content_score(t.zone_catalog, t.spell_catalog)


def timer_conflicts(spark, data_dir):
    return agg.timer_conflicts(_t(spark, data_dir).spell_catalog)


def class_scorecard(spark, data_dir):
    t = _t(spark, data_dir)
    return agg.class_scorecard(t.spell_catalog, cat.curve_rows(t.class_curves), t.creation_rules)


def level_zone_coverage(spark, data_dir):
    return agg.level_zone_coverage(_t(spark, data_dir).zone_catalog)


def teleport_network(spark, data_dir):
    return agg.teleport_network(_t(spark, data_dir).spell_catalog)


def spell_growth_curve(spark, data_dir):
    return windows.spell_growth_curve(_t(spark, data_dir).spell_catalog)


def spell_level_gaps(spark, data_dir):
    return windows.spell_level_gaps(_t(spark, data_dir).spell_catalog)


def effect_first_seen(spark, data_dir):
    return windows.effect_first_seen(_t(spark, data_dir).spell_catalog)


def spell_name_lines(spark, data_dir):
    return windows.spell_name_lines(_t(spark, data_dir).spell_catalog)


def curve_deltas(spark, data_dir):
    return windows.curve_deltas(cat.curve_rows(_t(spark, data_dir).class_curves))


def class_metric_rank(spark, data_dir):
    return windows.class_metric_rank(cat.curve_rows(_t(spark, data_dir).class_curves), 125)


def new_vs_upgrade(spark, data_dir):
    return windows.new_vs_upgrade(_t(spark, data_dir).spell_catalog)


def burst_window(spark, data_dir):
    return windows.burst_window(_t(spark, data_dir).spell_catalog)


def top_spells(spark, data_dir):
    return ranking.top_spells(_t(spark, data_dir).spell_catalog, "mana", 10, per_class=True)


def spell_efficiency_rank(spark, data_dir):
    return ranking.spell_efficiency_rank(_t(spark, data_dir).spell_catalog, 10)


def spell_rate_rank(spark, data_dir):
    """Each class's ten best spells by six healing and damage rates."""
    return ranking.spell_rate_rank(_t(spark, data_dir).spell_catalog, 10)


def best_deity(spark, data_dir):
    t = _t(spark, data_dir)
    return ranking.best_deity(t.creation_rules, t.faction_mods)


def class_shared_spells(spark, data_dir):
    return sets.class_shared_spells(_t(spark, data_dir).spell_catalog, 2, 11)


def class_exclusive_spells(spark, data_dir):
    return sets.class_exclusive_spells(_t(spark, data_dir).spell_catalog)


def class_overlap_matrix(spark, data_dir):
    return sets.class_overlap_matrix(_t(spark, data_dir).spell_catalog)


def spell_sharing_distribution(spark, data_dir):
    return sets.spell_sharing_distribution(_t(spark, data_dir).spell_catalog)


def cross_system_terms(spark, data_dir):
    return sets.cross_system_terms(_t(spark, data_dir).lore_texts, 3)


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states what the job of the same name returns, in plain SQL over the stored tables
# registered as views under their own names; tests compare the jobs with them.

# The spell-class bridge: valid entries (class and level 1-125 present), the last entry per class.
SPELL_CLASSES_SQL = """
WITH entries AS (
    SELECT spell_id, unnest(class_levels) AS e, unnest(range(1, len(class_levels) + 1)) AS i FROM spell_catalog
), valid AS (
    SELECT spell_id, e.class_id AS class_id, e.level AS level, i FROM entries
    WHERE e.class_id IS NOT NULL AND e.level BETWEEN 1 AND 125
)
SELECT spell_id, class_id, arg_max(level, i) AS level FROM valid GROUP BY spell_id, class_id
"""

COST_VS_POOL_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL})
SELECT s.spell_id, sc.class_id, sc.level, s.mana, c.value AS pool,
       CASE WHEN c.value <> 0 THEN s.mana / c.value END AS share,
       CASE WHEN c.value <> 0 THEN floor(c.value / s.mana)::BIGINT END AS casts
FROM spell_catalog s JOIN sc USING (spell_id)
JOIN (SELECT DISTINCT * FROM class_curves) c ON c.class_id = sc.class_id AND c.level = sc.level AND c.metric = 'mana'
WHERE s.mana > 0 AND c.value IS NOT NULL
"""

SPELL_BREAKDOWN_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL}), lv AS (SELECT spell_id, min(level) lo, max(level) hi FROM sc GROUP BY spell_id)
SELECT s.resist AS value, count(*) AS spells, count(*) / sum(count(*)) OVER () AS share,
       count(*) FILTER (WHERE beneficial) AS beneficial, count(*) FILTER (WHERE NOT beneficial) AS detrimental,
       min(lo) AS min_level, max(hi) AS max_level
FROM spell_catalog s LEFT JOIN lv USING (spell_id) GROUP BY s.resist
"""

BRACKET_STATS_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL})
SELECT class_id, (level - 1) // 10 AS bracket, count(*) AS spells, avg(mana) AS avg_mana, max(mana) AS max_mana,
       avg(endurance) AS avg_endurance, max(endurance) AS max_endurance
FROM sc JOIN spell_catalog USING (spell_id) GROUP BY ALL
"""

EFFECT_FREQUENCY_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL}),
fx AS (SELECT spell_id, unnest(effects) AS f FROM spell_catalog),
e AS (SELECT spell_id, f.slot AS slot, f.spa AS spa, f.base AS base FROM fx),
slots AS (SELECT spa, slot, count(*) n FROM e GROUP BY ALL),
usual AS (SELECT spa, arg_max(slot, (n, -slot)) AS usual_slot FROM slots GROUP BY spa),
cls AS (SELECT e.spa, count(DISTINCT sc.class_id) AS classes FROM (SELECT DISTINCT spa, spell_id FROM e) e
        LEFT JOIN sc USING (spell_id) GROUP BY e.spa)
SELECT spa, count(DISTINCT spell_id) AS spells, any_value(cls.classes) AS classes, min(base) AS min_base,
       max(base) AS max_base, any_value(usual.usual_slot) AS usual_slot, min(spell_id) AS example
FROM e JOIN cls USING (spa) JOIN usual USING (spa) GROUP BY spa
"""

EFFECT_COOCCURRENCE_SQL = """
WITH s AS (SELECT DISTINCT spell_id, unnest(effects).spa AS spa FROM spell_catalog),
d AS (SELECT DISTINCT spell_id, spa FROM s WHERE spa IS NOT NULL)
SELECT a.spa AS spa_a, b.spa AS spa_b, count(*) AS spells
FROM d a JOIN d b ON a.spell_id = b.spell_id AND a.spa < b.spa GROUP BY ALL HAVING count(*) >= 1
"""

QUEST_SLOT_PROFILE_SQL = """
WITH q AS (SELECT quest_id, coalesce(len(slots), 0) AS n,
                  coalesce(len(list_filter(slots, lambda x: x.required)), 0) AS req FROM overseer_quests)
SELECT n::INT AS slots, count(*) AS quests, CASE WHEN n = 0 THEN NULL ELSE sum(req) / sum(n) END AS required_share,
       min(quest_id) AS example
FROM q GROUP BY n
"""

SPELL_DIMENSIONS_SQL = "SELECT category AS value, count(*) AS spells FROM spell_catalog GROUP BY category"

TIMER_PEERS_SQL = """
SELECT a.spell_id, b.spell_id AS peer_id, a.timer_id FROM spell_catalog a JOIN spell_catalog b
ON a.timer_id = b.timer_id AND a.spell_id <> b.spell_id WHERE a.timer_id > 0
"""

ELIGIBILITY_MATRIX_SQL = """
WITH rd AS (SELECT DISTINCT race_id, deity_id FROM creation_rules),
rc AS (SELECT DISTINCT race_id, class_id FROM creation_rules)
SELECT deity_id, class_id, count(DISTINCT race_id) AS races FROM rd JOIN rc USING (race_id) GROUP BY ALL
"""

FACTION_STANDING_SQL = """
WITH m AS (SELECT DISTINCT faction_id, faction_name, lower(kind) AS kind, key_id, value FROM faction_mods
           WHERE value IS NOT NULL),
t AS (SELECT DISTINCT race_id, class_id, deity_id FROM creation_rules),
hits AS (
    SELECT t.race_id, t.class_id, t.deity_id, m.faction_id, m.kind, m.value FROM t JOIN m
    ON (m.kind = 'race' AND m.key_id = t.race_id) OR (m.kind = 'class' AND m.key_id = t.class_id)
       OR (m.kind = 'deity' AND m.key_id = t.deity_id)
)
SELECT race_id, class_id, deity_id, faction_id,
       coalesce(sum(value) FILTER (WHERE kind = 'race'), 0)::BIGINT AS race_mod,
       coalesce(sum(value) FILTER (WHERE kind = 'class'), 0)::BIGINT AS class_mod,
       coalesce(sum(value) FILTER (WHERE kind = 'deity'), 0)::BIGINT AS deity_mod,
       coalesce(sum(value), 0)::BIGINT AS total
FROM hits GROUP BY ALL
"""

SPELL_EFFICIENCY_RANK_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL}),
dmg AS (SELECT spell_id, mana, -sum(f.base) AS damage FROM (SELECT spell_id, mana, duration_ticks, unnest(effects) AS f
        FROM spell_catalog) WHERE f.spa = 0 AND f.base < 0 AND mana > 0 AND coalesce(duration_ticks, 0) = 0
        GROUP BY spell_id, mana),
r AS (SELECT sc.class_id, dmg.spell_id, dmg.damage, dmg.mana, dmg.damage / dmg.mana AS ratio,
             row_number() OVER (PARTITION BY sc.class_id ORDER BY dmg.damage / dmg.mana DESC, dmg.spell_id) AS rank
      FROM dmg JOIN sc USING (spell_id))
SELECT class_id, rank::INT AS rank, spell_id, damage, mana, ratio FROM r WHERE rank <= 10
"""

SPELL_RATE_RANK_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL}),
s AS (SELECT spell_id, mana, cast_ms, recast_ms, coalesce(duration_ticks, 0) AS ticks,
             -coalesce(list_sum([e.base FOR e IN effects IF e.spa = 0 AND e.base < 0]), 0)::BIGINT AS damage,
             coalesce(list_sum([e.base FOR e IN effects IF e.spa = 0 AND e.base > 0]), 0)::BIGINT AS healing FROM spell_catalog),
m AS (SELECT spell_id, 'heal_per_mana' AS metric, healing AS amount, mana::BIGINT AS divisor FROM s WHERE ticks = 0
      UNION ALL SELECT spell_id, 'heal_per_second', 1000 * healing, cast_ms FROM s WHERE ticks = 0
      UNION ALL SELECT spell_id, 'damage_per_second', 1000 * damage, cast_ms FROM s WHERE ticks = 0
      UNION ALL SELECT spell_id, 'damage_per_cycle', 1000 * damage, cast_ms + recast_ms FROM s WHERE ticks = 0
      UNION ALL SELECT spell_id, 'dot_total', damage * ticks, 1 FROM s WHERE ticks > 0
      UNION ALL SELECT spell_id, 'dot_per_mana', damage * ticks, mana FROM s WHERE ticks > 0),
r AS (SELECT class_id, metric, spell_id, amount / divisor AS value,
             row_number() OVER (PARTITION BY class_id, metric ORDER BY amount / divisor DESC, spell_id) AS rank
      FROM m JOIN sc USING (spell_id) WHERE amount > 0 AND divisor > 0)
SELECT class_id, metric, rank::INT AS rank, spell_id, value FROM r WHERE rank <= 10
"""

CLASS_EXCLUSIVE_SPELLS_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL})
SELECT spell_id, any_value(class_id) AS class_id, any_value(level) AS level FROM sc GROUP BY spell_id
HAVING count(*) = 1
"""

CLASS_OVERLAP_MATRIX_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL}), n AS (SELECT class_id, count(*) AS n FROM sc GROUP BY class_id),
pairs AS (SELECT a.class_id AS class_a, b.class_id AS class_b FROM n a JOIN n b ON a.class_id < b.class_id),
shared AS (SELECT a.class_id AS class_a, b.class_id AS class_b, count(*) AS shared FROM sc a JOIN sc b
           ON a.spell_id = b.spell_id AND a.class_id < b.class_id GROUP BY ALL)
SELECT p.class_a, p.class_b, coalesce(s.shared, 0) AS shared,
       coalesce(s.shared, 0) / (na.n + nb.n - coalesce(s.shared, 0)) AS jaccard
FROM pairs p LEFT JOIN shared s USING (class_a, class_b)
JOIN n na ON na.class_id = p.class_a JOIN n nb ON nb.class_id = p.class_b
"""

SPELL_SHARING_DISTRIBUTION_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL}), h AS (SELECT spell_id, count(*) AS holders FROM sc GROUP BY spell_id)
SELECT class_id, count(*) AS spells, count(*) FILTER (WHERE holders = 1) AS exclusive,
       count(*) FILTER (WHERE holders BETWEEN 2 AND 3) AS rare, count(*) FILTER (WHERE holders = 16) AS universal
FROM sc JOIN h USING (spell_id) GROUP BY class_id
"""

BEST_DEITY_SQL = """
WITH m AS (SELECT DISTINCT faction_id, faction_name, lower(kind) AS kind, key_id, value FROM faction_mods
           WHERE value IS NOT NULL),
p AS (SELECT DISTINCT race_id, deity_id FROM creation_rules),
net AS (SELECT p.race_id, p.deity_id,
               coalesce((SELECT sum(value) FROM m WHERE m.kind = 'race' AND m.key_id = p.race_id), 0)
               + coalesce((SELECT sum(value) FROM m WHERE m.kind = 'deity' AND m.key_id = p.deity_id), 0) AS net
        FROM p)
SELECT race_id, arg_max(deity_id, (net, -deity_id)) AS best_deity, max(net)::BIGINT AS best_net,
       arg_min(deity_id, (net, deity_id)) AS worst_deity, min(net)::BIGINT AS worst_net
FROM net GROUP BY race_id
"""

LORE_TEXT_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM lore_texts),
t AS (SELECT system, entry_id, text, length(text) AS chars,
             CASE WHEN text IS NULL OR trim(text) = '' THEN 0
                  ELSE len(regexp_split_to_array(trim(text), '\\s+')) END AS words FROM d)
SELECT system, count(*) AS entries, count(*) FILTER (WHERE text IS NOT NULL AND trim(text) <> '') AS with_text,
       sum(words)::BIGINT AS words, coalesce(sum(chars), 0)::BIGINT AS chars,
       arg_max(entry_id, (chars, -entry_id)) FILTER (WHERE text IS NOT NULL AND trim(text) <> '') AS longest,
       arg_min(entry_id, (chars, entry_id)) FILTER (WHERE text IS NOT NULL AND trim(text) <> '') AS shortest
FROM t GROUP BY system
"""

SPELL_HISTOGRAM_SQL = """
WITH b AS (SELECT CASE WHEN cast_ms IS NULL THEN NULL
                       ELSE (cast_ms >= 0)::INT + (cast_ms >= 1000)::INT + (cast_ms >= 2000)::INT
                            + (cast_ms >= 3000)::INT + (cast_ms >= 5000)::INT + (cast_ms >= 10000)::INT END AS bucket
           FROM spell_catalog)
SELECT bucket, [NULL, 0, 1000, 2000, 3000, 5000, 10000][bucket + 1]::DOUBLE AS lo,
       [0, 1000, 2000, 3000, 5000, 10000, NULL][bucket + 1]::DOUBLE AS hi, count(*) AS spells
FROM b GROUP BY bucket
"""

CLASS_RESIST_CROSSTAB_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL}),
cells AS (SELECT class_id, resist, count(*) AS spells FROM sc JOIN spell_catalog USING (spell_id) GROUP BY ALL),
dom AS (SELECT class_id, resist AS dominant FROM (
            SELECT *, row_number() OVER (PARTITION BY class_id ORDER BY spells DESC, resist ASC NULLS LAST) AS r FROM cells)
        WHERE r = 1)
SELECT class_id, resist, false AS is_total, spells, NULL::VARCHAR AS dominant FROM cells
UNION ALL
SELECT class_id, NULL, true, sum(spells)::BIGINT, any_value(dominant) FROM cells JOIN dom USING (class_id) GROUP BY class_id
UNION ALL
SELECT NULL, NULL, true, sum(spells)::BIGINT, NULL FROM cells
"""

CATEGORY_ROLLUP_SQL = """
SELECT 2 AS depth, category, subcategory, count(*) AS spells, NULL::BIGINT AS children FROM spell_catalog GROUP BY ALL
UNION ALL
SELECT 1, category, NULL, count(*), count(DISTINCT subcategory) FROM spell_catalog GROUP BY category
UNION ALL
SELECT 0, NULL, NULL, count(*), count(DISTINCT category) FROM spell_catalog
"""

CATALOG_LOAD_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL})
SELECT spell_id, class_id, level,
       regexp_replace(regexp_replace(name, '^[\\s\\x{{00A0}}\\x{{FEFF}}]+|[\\s\\x{{00A0}}\\x{{FEFF}}]+$', '', 'g'),
                      '[\\s\\x{{00A0}}\\x{{FEFF}}]+', ' ', 'g') AS name_clean
FROM sc JOIN spell_catalog USING (spell_id)
"""

ZONE_LEVELS_SQL = r"""
SELECT zone_id, name, lo AS level_min, hi AS level_max,
       coalesce(lo <= hi AND lo BETWEEN 1 AND 125 AND hi BETWEEN 1 AND 125, false) AS valid
FROM (
    SELECT zone_id, name, trim(level_range) AS r,
           try_cast(CASE WHEN regexp_matches(trim(level_range), '^(\d+)\s*-\s*(\d+)$')
                         THEN regexp_extract(trim(level_range), '^(\d+)\s*-\s*(\d+)$', 1)
                         WHEN regexp_matches(trim(level_range), '^(\d+)\+$') THEN regexp_extract(trim(level_range), '^(\d+)\+$', 1)
                         WHEN regexp_matches(trim(level_range), '^(\d+)$') THEN trim(level_range) END AS INT) AS lo,
           try_cast(CASE WHEN regexp_matches(trim(level_range), '^(\d+)\s*-\s*(\d+)$')
                         THEN regexp_extract(trim(level_range), '^(\d+)\s*-\s*(\d+)$', 2)
                         WHEN regexp_matches(trim(level_range), '^(\d+)\+$') THEN '125'
                         WHEN regexp_matches(trim(level_range), '^(\d+)$') THEN trim(level_range) END AS INT) AS hi
    FROM zone_catalog)
"""

ZONE_LEVEL_PARSE_SQL = f"SELECT zone_id, level_min, level_max, valid FROM ({ZONE_LEVELS_SQL})"

ZONES_FOR_LEVEL_SQL = f"""
SELECT zone_id, name, level_min, level_max FROM ({ZONE_LEVELS_SQL}) WHERE valid AND level_min <= 60 AND level_max >= 40
"""

ZONE_OVERLAP_PAIRS_SQL = f"""
WITH z AS (SELECT * FROM ({ZONE_LEVELS_SQL}) WHERE valid)
SELECT a.zone_id AS a_id, b.zone_id AS b_id, (least(a.level_max, b.level_max) - greatest(a.level_min, b.level_min) + 1)::INT AS shared
FROM z a JOIN z b ON a.zone_id < b.zone_id AND a.level_min <= b.level_max AND b.level_min <= a.level_max
"""

LEVEL_ZONE_COVERAGE_SQL = f"""
WITH z AS (SELECT * FROM ({ZONE_LEVELS_SQL}) WHERE valid),
c AS (SELECT l.level::INT AS level, count(z.zone_id) AS zones FROM range(1, 126) l(level)
      LEFT JOIN z ON l.level BETWEEN z.level_min AND z.level_max GROUP BY l.level)
SELECT level, zones, CASE WHEN zones = 0 THEN 'gap' WHEN zones <= 3 THEN 'sparse'
                          WHEN zones = max(zones) OVER () THEN 'peak' ELSE 'normal' END AS status FROM c
"""

LEVEL_CONTENT_SQL = f"""
WITH z AS (SELECT * FROM ({ZONE_LEVELS_SQL}) WHERE valid), sc AS ({SPELL_CLASSES_SQL}),
grid AS (SELECT c.c::INT AS class_id, l.l::INT AS level FROM range(0, 16) c(c), range(1, 126) l(l)),
zl AS (SELECT l.l AS level, count(z.zone_id) AS zones FROM range(1, 126) l(l) LEFT JOIN z ON l.l BETWEEN z.level_min AND z.level_max
       GROUP BY l.l),
g AS (SELECT class_id, level, count(*) AS n FROM sc GROUP BY ALL)
SELECT grid.class_id, grid.level, coalesce(zl.zones, 0) AS zones, coalesce(g.n, 0) AS new_spells
FROM grid LEFT JOIN zl ON zl.level = grid.level LEFT JOIN g ON g.class_id = grid.class_id AND g.level = grid.level
"""

SPELL_RANGE_FILTER_SQL = """
SELECT spell_id, cast_ms::DOUBLE AS value FROM spell_catalog WHERE cast_ms IS NOT NULL AND cast_ms BETWEEN 1000 AND 3000
"""

SPELLS_WITH_EFFECT_SQL = """
WITH e AS (SELECT spell_id, unnest(effects) AS f FROM spell_catalog)
SELECT spell_id, count(*) AS slots, max(abs(f.base)) AS best FROM e WHERE f.spa = 0 AND abs(f.base) >= 1000 GROUP BY spell_id
"""

LORE_TEXT_SEARCH_SQL = """
SELECT DISTINCT system, entry_id, name, coalesce(contains(lower(name), 'lantern'), false) AS in_name FROM lore_texts
WHERE contains(lower(name), 'lantern') OR contains(lower(text), 'lantern')
"""

SPELL_FILTER_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL})
SELECT s.spell_id, sc.class_id, sc.level, s.name FROM spell_catalog s JOIN sc USING (spell_id)
WHERE sc.class_id = 2 AND sc.level BETWEEN 1 AND 70 AND lower(trim(s.category)) = 'direct damage'
  AND len(list_filter(s.effects, lambda e: e.spa = 0)) > 0
"""

RESOURCE_SPLIT_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL})
SELECT class_id, ((level - 1) // 10)::INT AS bracket,
       CASE WHEN coalesce(mana, 0) > 0 AND coalesce(endurance, 0) > 0 THEN 'both' WHEN coalesce(mana, 0) > 0 THEN 'mana'
            WHEN coalesce(endurance, 0) > 0 THEN 'endurance' ELSE 'free' END AS kind,
       count(*) AS spells, avg(mana) AS avg_mana, avg(endurance) AS avg_endurance
FROM sc JOIN spell_catalog USING (spell_id) GROUP BY ALL
"""

TIMER_CONFLICTS_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL}),
m AS (SELECT s.timer_id, sc.class_id, s.spell_id FROM spell_catalog s JOIN sc USING (spell_id) WHERE s.timer_id > 0),
sizes AS (SELECT timer_id, count(*) AS spells FROM spell_catalog WHERE timer_id > 0 GROUP BY timer_id)
SELECT a.timer_id, a.class_id AS class_a, b.class_id AS class_b, any_value(sizes.spells) AS spells,
       count(DISTINCT a.spell_id) FILTER (WHERE a.spell_id = b.spell_id) AS shared
FROM m a JOIN m b ON a.timer_id = b.timer_id AND a.class_id < b.class_id JOIN sizes ON sizes.timer_id = a.timer_id
GROUP BY ALL
"""

CLASS_SCORECARD_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL}),
c AS (SELECT class_id, min(class_name) AS class_name FROM creation_rules GROUP BY class_id),
s AS (SELECT class_id, count(DISTINCT spell_id) AS spells, min(level) AS first_level, max(level) AS last_level FROM sc GROUP BY class_id)
SELECT c.class_id, c.class_name, coalesce(s.spells, 0) AS spells, s.first_level, s.last_level,
       (SELECT any_value(value) FROM class_curves k WHERE k.class_id = c.class_id AND k.metric = 'hp' AND k.level = 125) AS hp_125,
       (SELECT any_value(value) FROM class_curves k WHERE k.class_id = c.class_id AND k.metric = 'mana' AND k.level = 125) AS mana_125
FROM c LEFT JOIN s USING (class_id)
"""

TELEPORT_NETWORK_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL})
SELECT s.teleport_zone, count(DISTINCT s.spell_id) AS spells, count(DISTINCT sc.class_id) AS classes,
       min(sc.level) AS min_level, max(sc.level) AS max_level,
       CASE WHEN count(DISTINCT sc.class_id) = 1 THEN min(sc.class_id) END AS exclusive_class
FROM spell_catalog s LEFT JOIN sc USING (spell_id) WHERE s.teleport_zone IS NOT NULL GROUP BY s.teleport_zone
"""

SPELL_GROWTH_CURVE_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL}),
grid AS (SELECT DISTINCT sc.class_id, l.l::INT AS level FROM sc, range(1, 126) l(l)),
g AS (SELECT class_id, level, count(*) AS n FROM sc GROUP BY ALL),
f AS (SELECT grid.class_id, grid.level, coalesce(g.n, 0) AS new FROM grid LEFT JOIN g USING (class_id, level))
SELECT class_id, level, new, sum(new) OVER (PARTITION BY class_id ORDER BY level)::BIGINT AS total,
       row_number() OVER (PARTITION BY class_id ORDER BY new DESC, level)::INT AS jump_rank FROM f
"""

SPELL_LEVEL_GAPS_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL}),
lv AS (SELECT DISTINCT class_id, level FROM sc UNION SELECT DISTINCT class_id, 0 FROM sc UNION SELECT DISTINCT class_id, 126 FROM sc),
n AS (SELECT class_id, level, lead(level) OVER (PARTITION BY class_id ORDER BY level) AS nxt FROM lv)
SELECT class_id, (level + 1)::INT AS gap_start, (nxt - 1)::INT AS gap_end, (nxt - level - 1)::INT AS length FROM n
WHERE nxt - level > 1
"""

EFFECT_FIRST_SEEN_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL}),
e AS (SELECT DISTINCT spell_id, unnest(effects).spa AS spa FROM spell_catalog),
j AS (SELECT sc.class_id, e.spa, sc.level, sc.spell_id FROM sc JOIN e USING (spell_id) WHERE e.spa IS NOT NULL)
SELECT class_id, spa, min(level) AS first_level, arg_min(spell_id, (level, spell_id)) AS spell_id FROM j GROUP BY ALL
"""

CURVE_DELTAS_SQL = """
WITH r AS (SELECT DISTINCT * FROM class_curves WHERE value IS NOT NULL)
SELECT class_id, metric, level, value, value - lag(value) OVER (PARTITION BY class_id, metric ORDER BY level) AS delta,
       value - avg(value) OVER (PARTITION BY metric, level) AS avg_gap FROM r
"""

CLASS_METRIC_RANK_SQL = """
WITH r AS (SELECT DISTINCT * FROM class_curves WHERE level = 125 AND value IS NOT NULL)
SELECT metric, class_id, value, rank() OVER (PARTITION BY metric ORDER BY value DESC)::INT AS rank,
       max(value) OVER (PARTITION BY metric) - min(value) OVER (PARTITION BY metric) AS spread,
       ntile(4) OVER (PARTITION BY metric ORDER BY value DESC, class_id)::INT AS tier FROM r
"""

TOP_SPELLS_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL}),
r AS (SELECT sc.class_id, s.spell_id, s.mana, row_number() OVER (PARTITION BY sc.class_id ORDER BY s.mana DESC, s.spell_id) AS rank
      FROM spell_catalog s JOIN sc USING (spell_id) WHERE s.mana IS NOT NULL)
SELECT class_id, rank::INT AS rank, spell_id, mana::BIGINT AS value FROM r WHERE rank <= 10
"""

CLASS_SHARED_SPELLS_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL})
SELECT a.spell_id, a.level AS level_a, b.level AS level_b,
       CASE WHEN a.level < b.level THEN 'a' WHEN b.level < a.level THEN 'b' ELSE 'same' END AS first
FROM sc a JOIN sc b ON a.spell_id = b.spell_id AND a.class_id = 2 AND b.class_id = 11
"""

CROSS_SYSTEM_TERMS_SQL = r"""
WITH n AS (SELECT DISTINCT system, lower(regexp_replace(regexp_replace(name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS name
           FROM lore_texts)
SELECT name, count(DISTINCT system) AS systems, list_sort(list(DISTINCT system)) AS system_list FROM n
WHERE name <> '' GROUP BY name HAVING count(DISTINCT system) >= 3
"""


# Reference SQL (DuckDB) for agent coverage: covered slots per agent (a slot counts once however many
# of the agent's jobs match it), ranked, plus the needed jobs no agent has.
AGENT_COVERAGE_SQL = """
WITH slot AS (SELECT s.job_id AS job_id, coalesce(s.required, false) AS required
              FROM (SELECT unnest(slots) AS s FROM overseer_quests)),
demand AS (SELECT job_id, count(*) AS slots, count(*) FILTER (WHERE required) AS required FROM slot GROUP BY job_id),
aj AS (SELECT DISTINCT agent_id, j.job_id AS job_id FROM (SELECT agent_id, unnest(jobs) AS j FROM overseer_agents)),
cov AS (SELECT a.agent_id, coalesce(sum(d.slots), 0)::BIGINT AS slots, coalesce(sum(d.required), 0)::BIGINT AS required
        FROM overseer_agents a LEFT JOIN (aj JOIN demand d USING (job_id)) ON a.agent_id = aj.agent_id
        GROUP BY a.agent_id)
SELECT agent_id, NULL::INT AS job_id, slots, required,
       row_number() OVER (ORDER BY slots DESC, required DESC, agent_id)::INT AS rank
FROM cov
UNION ALL
SELECT NULL::BIGINT, job_id, slots::BIGINT, required::BIGINT, NULL::INT
FROM demand WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM aj WHERE job_id IS NOT NULL)
"""

# Reference SQL (DuckDB) for the faction key graph: pairs sharing keys, degrees and Jaccard density.
FACTION_NEIGHBORS_SQL = """
WITH k AS (SELECT DISTINCT faction_id, lower(kind) AS kind, key_id FROM faction_mods WHERE value IS NOT NULL),
n AS (SELECT faction_id, count(*) AS n FROM k GROUP BY faction_id),
p AS (SELECT a.faction_id AS a_id, b.faction_id AS b_id, count(*) AS shared
      FROM k a JOIN k b ON a.kind = b.kind AND a.key_id = b.key_id AND a.faction_id < b.faction_id
      GROUP BY a.faction_id, b.faction_id),
d AS (SELECT f, count(*) AS degree FROM (SELECT a_id AS f FROM p UNION ALL SELECT b_id FROM p) GROUP BY f)
SELECT p.a_id, p.b_id, p.shared, da.degree AS a_degree, db.degree AS b_degree,
       p.shared / (na.n + nb.n - p.shared) AS density
FROM p JOIN n na ON na.faction_id = p.a_id JOIN n nb ON nb.faction_id = p.b_id
JOIN d da ON da.f = p.a_id JOIN d db ON db.f = p.b_id
"""


# White space as the name cleaning sees it (JavaScript's trim set), in DuckDB's regex syntax.
_SQL_SPACE = r"[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}\x{2000}-\x{200A}]"

# Reference SQL (DuckDB): the name key (trimmed, inner runs of white space collapsed, lowercased),
# its line (one final rank suffix removed) and the rank that suffix names.
_NAME_LINES_SQL = f"""
WITH k AS (SELECT spell_id, name,
                  lower(regexp_replace(regexp_replace(name, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g'),
                                       '{_SQL_SPACE}+', ' ', 'g')) AS key
           FROM spell_catalog),
x AS (SELECT spell_id, key,
             regexp_extract(key, ' (rk\\. ii|rk\\. iii|viii|iii|vii|ii|iv|vi|ix|v|x|[2-9]|[1-9][0-9])$', 1) AS suffix
      FROM k)
SELECT spell_id,
       CASE WHEN suffix = '' THEN key ELSE left(key, length(key) - length(suffix) - 1) END AS line,
       (CASE WHEN suffix = '' THEN 1 WHEN suffix = 'rk. ii' THEN 2 WHEN suffix = 'rk. iii' THEN 3
             WHEN regexp_matches(suffix, '^[0-9]+$') THEN suffix::INT
             ELSE list_position(['ii', 'iii', 'iv', 'v', 'vi', 'vii', 'viii', 'ix', 'x'], suffix) + 1 END)::INT AS rank
FROM x
"""

SPELL_NAME_LINES_SQL = f"""
WITH l AS ({_NAME_LINES_SQL})
SELECT spell_id, line, rank, count(*) OVER (PARTITION BY line) AS line_size,
       row_number() OVER (PARTITION BY line ORDER BY rank, spell_id)::INT AS line_pos
FROM l
"""

# Reference SQL (DuckDB): spells that start a name line for a class against upgrades, per bracket.
NEW_VS_UPGRADE_SQL = f"""
WITH l AS ({_NAME_LINES_SQL}), sc AS ({SPELL_CLASSES_SQL}),
r AS (SELECT sc.class_id, sc.level, sc.spell_id, l.line FROM sc JOIN l USING (spell_id)),
m AS (SELECT *, row_number() OVER (PARTITION BY class_id, line ORDER BY level, spell_id) AS n FROM r)
SELECT class_id, floor((level - 1) / 10)::INT AS bracket,
       count(*) FILTER (WHERE n = 1) AS new_lines, count(*) FILTER (WHERE n > 1) AS upgrades
FROM m GROUP BY class_id, floor((level - 1) / 10)
"""

# Reference SQL (DuckDB): each spell against its follow-up spell, attribute by attribute.
SPELL_COMPARE_SQL = """
WITH p AS (SELECT DISTINCT spell_id AS a_id, recourse_id AS b_id FROM spell_catalog WHERE recourse_id IS NOT NULL),
a(attribute) AS (VALUES ('mana'), ('endurance'), ('cast_ms'), ('recast_ms'), ('recovery_ms'), ('spell_range'),
                        ('ae_range'), ('duration_ticks'), ('timer_id')),
v AS (SELECT spell_id,
             unnest(['mana', 'endurance', 'cast_ms', 'recast_ms', 'recovery_ms', 'spell_range', 'ae_range',
                     'duration_ticks', 'timer_id']) AS attribute,
             unnest([mana::BIGINT, endurance::BIGINT, cast_ms::BIGINT, recast_ms::BIGINT, recovery_ms::BIGINT,
                     spell_range::BIGINT, ae_range::BIGINT, duration_ticks::BIGINT, timer_id::BIGINT]) AS value
      FROM spell_catalog)
SELECT p.a_id, p.b_id, a.attribute, va.value AS a_value, vb.value AS b_value, vb.value - va.value AS delta,
       va.value IS NOT DISTINCT FROM vb.value AS same
FROM p CROSS JOIN a
LEFT JOIN v va ON va.spell_id = p.a_id AND va.attribute = a.attribute
LEFT JOIN v vb ON vb.spell_id = p.b_id AND vb.attribute = a.attribute
"""

# Reference SQL (DuckDB): the burst window, by running sums of cast time in damage-per-second order.
BURST_WINDOW_SQL = f"""
WITH sc AS ({SPELL_CLASSES_SQL}),
d AS (SELECT spell_id, cast_ms,
             -list_sum(list_transform(list_filter(effects, lambda e: e.spa = 0 AND e.base < 0), lambda e: e.base)) AS damage
      FROM spell_catalog WHERE cast_ms > 0 AND coalesce(duration_ticks = 0, true)),
r AS (SELECT sc.class_id, d.spell_id, d.cast_ms, d.damage,
             sum(d.cast_ms) OVER (PARTITION BY sc.class_id ORDER BY d.damage / (d.cast_ms / 1000.0) DESC, d.spell_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS t
      FROM sc JOIN d USING (spell_id) WHERE d.damage > 0),
g AS (SELECT c.class_id, b.budget_s FROM (SELECT DISTINCT class_id FROM sc) c CROSS JOIN (VALUES (6), (12), (18)) b(budget_s))
SELECT g.class_id, g.budget_s::INT AS budget_s, count(r.spell_id) AS spells, coalesce(sum(r.damage), 0)::BIGINT AS damage
FROM g LEFT JOIN r ON r.class_id = g.class_id AND r.t <= g.budget_s * 1000
GROUP BY g.class_id, g.budget_s
"""

# Reference SQL (DuckDB): the 20 most frequent words per lore system.
LORE_TERM_FREQUENCY_SQL = r"""
WITH w AS (SELECT system, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word
           FROM (SELECT DISTINCT * FROM lore_texts)),
c AS (SELECT system, word, count(*) AS occurrences FROM w GROUP BY system, word),
r AS (SELECT *, row_number() OVER (PARTITION BY system ORDER BY occurrences DESC, word) AS rank FROM c)
SELECT system, rank::INT AS rank, word, occurrences FROM r WHERE rank <= 20
"""

# Reference SQL (DuckDB): rows and distinct first-column values per table, lore texts per system.
CATALOG_STATUS_SQL = """
SELECT 'spell_catalog' AS table_name, NULL::VARCHAR AS system, count(*) AS rows, count(DISTINCT spell_id) AS keys FROM spell_catalog
UNION ALL SELECT 'zone_catalog', NULL, count(*), count(DISTINCT zone_id) FROM zone_catalog
UNION ALL SELECT 'faction_mods', NULL, count(*), count(DISTINCT faction_id) FROM faction_mods
UNION ALL SELECT 'overseer_agents', NULL, count(*), count(DISTINCT agent_id) FROM overseer_agents
UNION ALL SELECT 'overseer_quests', NULL, count(*), count(DISTINCT quest_id) FROM overseer_quests
UNION ALL SELECT 'lore_texts', system, count(*), count(DISTINCT entry_id) FROM lore_texts GROUP BY system
UNION ALL SELECT 'web_captures', NULL, count(*), count(DISTINCT capture_id) FROM web_captures
UNION ALL SELECT 'search_queries', NULL, count(*), count(DISTINCT query_id) FROM search_queries
UNION ALL SELECT 'source_hits', NULL, count(*), count(DISTINCT query_id) FROM source_hits
UNION ALL SELECT 'client_log', NULL, count(*), count(DISTINCT log_file) FROM client_log
"""
