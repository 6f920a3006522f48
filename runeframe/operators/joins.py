"""Join-shaped catalog operators: enrichment, peers, comparisons, bridges, interval and text joins,
graph walks and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import spell_line
from ..session import pin, shared_dir
from ..sources.catalog import CLASS_IDS, MAX_LEVEL, MIN_LEVEL, spell_classes, valid_zone_ranges
from .common import array_pairs, global_row_number, tiled_pairs

COMPARE_ATTRIBUTES = ("mana", "endurance", "cast_ms", "recast_ms", "recovery_ms", "spell_range", "ae_range",
                      "duration_ticks", "timer_id")


def class_names(rules: DataFrame) -> DataFrame:
    """class_id -> class_name from the character-creation rules (a fixed, small table)."""
    return rules.groupBy("class_id").agg(F.min("class_name").alias("class_name"))


def spell_detail(spells: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per spell with its classes (class_name, level) sorted by level then name, and its
    effects sorted by slot, spa, base. Class names come from the rules table; the planner broadcasts
    them while their size is under the broadcast threshold and sort-merges beyond it. The
    per-spell class list is regrouped by spell_id."""
    classes = (spell_classes(spells).join(class_names(rules), "class_id", "left")
               .groupBy("spell_id")
               .agg(F.sort_array(F.collect_list(F.struct("level", "class_name"))).alias("_c")))
    return (spells.select("spell_id", "name", "effects").join(classes, "spell_id", "left")
            .select("spell_id", "name",
                    F.transform(F.coalesce("_c", F.array()), lambda e: F.struct(
                        e["class_name"].alias("class_name"), e["level"].alias("level"))).alias("classes"),
                    F.sort_array(F.coalesce("effects", F.array())).alias("effects")))


def timer_peers(spells: DataFrame) -> DataFrame:
    """Ordered pairs of distinct spells sharing a reuse timer above zero. The pairs grow with the square
    of a timer's spells, so they are made last and never shuffled (see ``tiled_pairs``)."""
    members = spells.filter(F.col("timer_id") > 0).select("timer_id", "spell_id")
    return (tiled_pairs(members, "timer_id").select(F.col("a.spell_id").alias("spell_id"), F.col("b.spell_id").alias("peer_id"), "timer_id")
            .filter(F.col("spell_id") != F.col("peer_id")))


def spell_compare(spells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Side-by-side attributes for pairs (a_id, b_id): one row per pair and attribute with both
    values (null when the spell or value is missing), delta = b - a and a null-safe equality."""
    attrs = [F.col(a).cast("bigint").alias(a) for a in COMPARE_ATTRIBUTES]
    side = spells.select("spell_id", *attrs)
    a = side.select(F.col("spell_id").alias("a_id"), *[F.col(c).alias("a_" + c) for c in COMPARE_ATTRIBUTES])
    b = side.select(F.col("spell_id").alias("b_id"), *[F.col(c).alias("b_" + c) for c in COMPARE_ATTRIBUTES])
    wide = pairs.select("a_id", "b_id").distinct().join(a, "a_id", "left").join(b, "b_id", "left")
    long = wide.select("a_id", "b_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col("a_" + c).alias("a_value"), F.col("b_" + c).alias("b_value"))
        for c in COMPARE_ATTRIBUTES])).alias("_v"))
    return long.select("a_id", "b_id", "_v.attribute", "_v.a_value", "_v.b_value",
                       (F.col("_v.b_value") - F.col("_v.a_value")).alias("delta"),
                       F.col("_v.a_value").eqNullSafe(F.col("_v.b_value")).alias("same"))


def eligibility_matrix(rules: DataFrame) -> DataFrame:
    """(deity, class) pairs reachable through a race allowed with both, with the race count."""
    race_deity = rules.select("race_id", "deity_id").distinct()
    race_class = rules.select("race_id", "class_id").distinct()
    return (race_deity.join(race_class, "race_id").groupBy("deity_id", "class_id")
            .agg(F.count_distinct("race_id").alias("races")))


def faction_modifiers(mods: DataFrame) -> DataFrame:
    """Usable modifiers: non-null value, kind lowercased, identical rows once."""
    return (mods.filter(F.col("value").isNotNull())
            .select("faction_id", "faction_name", F.lower("kind").alias("kind"), "key_id", "value").distinct())


def faction_standing(rules: DataFrame, mods: DataFrame) -> DataFrame:
    """Starting standing per allowed (race, class, deity) and faction, with its breakdown.

    The allowed triples are unpivoted to (kind, key) and joined to the modifier table. No broadcast
    is forced: the planner broadcasts the triples while their measured size is under the threshold
    (then the modifiers are not shuffled for the join) and sort-merges beyond it."""
    triples = rules.select("race_id", "class_id", "deity_id").distinct()
    keyed = triples.select("race_id", "class_id", "deity_id", F.explode(F.array(
        F.struct(F.lit("race").alias("kind"), F.col("race_id").alias("key_id")),
        F.struct(F.lit("class").alias("kind"), F.col("class_id").alias("key_id")),
        F.struct(F.lit("deity").alias("kind"), F.col("deity_id").alias("key_id")))).alias("_k")) \
        .select("race_id", "class_id", "deity_id", "_k.kind", "_k.key_id")
    hits = faction_modifiers(mods).join(keyed, ["kind", "key_id"])

    def part(kind):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("value"))), F.lit(0)).cast("bigint")

    out = hits.groupBy("race_id", "class_id", "deity_id", "faction_id").agg(
        part("race").alias("race_mod"), part("class").alias("class_mod"), part("deity").alias("deity_mod"))
    return out.withColumn("total", F.col("race_mod") + F.col("class_mod") + F.col("deity_mod"))


def zones_per_level(zones: DataFrame) -> DataFrame:
    """Number of valid zones covering each level 1-125, by a sweep: +1 at each range start, -1 after
    each range end, and a running sum over the 125-row level spine."""
    valid = valid_zone_ranges(zones)
    deltas = (valid.select(F.col("level_min").alias("level"), F.lit(1).alias("d"))
              .unionByName(valid.select((F.col("level_max") + 1).alias("level"), F.lit(-1).alias("d")))
              .groupBy("level").agg(F.sum("d").alias("d")))
    spine = zones.sparkSession.range(MIN_LEVEL, MAX_LEVEL + 1).select(F.col("id").cast("int").alias("level"))
    return (spine.join(deltas, "level", "left")
            .select("level", F.sum(F.coalesce("d", F.lit(0))).over(Window.orderBy("level")).cast("bigint").alias("zones")))


def level_content(zones: DataFrame, spells: DataFrame) -> DataFrame:
    """Per class 0-15 and level 1-125: zones covering the level and spells the class gains there."""
    spark = spells.sparkSession
    grid = (spark.range(len(CLASS_IDS)).select(F.col("id").cast("int").alias("class_id"))
            .withColumn("level", F.explode(F.sequence(F.lit(MIN_LEVEL), F.lit(MAX_LEVEL)))))
    gained = spell_classes(spells).groupBy("class_id", "level").agg(F.count(F.lit(1)).alias("new_spells"))
    # one row per level of the fixed 1-125 spine: a proven bound, so it is always broadcast
    return (grid.join(F.broadcast(zones_per_level(zones)), "level", "left").join(gained, ["class_id", "level"], "left")
            .select("class_id", "level", F.coalesce("zones", F.lit(0)).cast("bigint").alias("zones"),
                    F.coalesce("new_spells", F.lit(0)).cast("bigint").alias("new_spells")))


def zone_overlap_pairs(zones: DataFrame) -> DataFrame:
    """Unordered zone pairs whose valid ranges share levels, with the shared count.

    Each overlapping pair is found once, at the later start: the zone that starts later (ties to the
    larger id) probes the levels covered by the other. Only the container side is expanded to
    levels (at most 125 rows per zone), and the level join is salted for crowded levels."""
    valid = valid_zone_ranges(zones)
    starts = valid.select(F.col("zone_id").alias("s_id"), F.col("level_min").alias("level"),
                          F.col("level_min").alias("s_min"), F.col("level_max").alias("s_max"))
    cover = valid.select(F.col("zone_id").alias("c_id"), F.col("level_min").alias("c_min"),
                         F.col("level_max").alias("c_max"),
                         F.explode(F.sequence("level_min", "level_max")).alias("level"))
    hits = salted_equi_join(starts, cover, "level").filter(
        (F.col("s_min") > F.col("c_min")) | ((F.col("s_min") == F.col("c_min")) & (F.col("s_id") > F.col("c_id"))))
    return hits.select(F.least("s_id", "c_id").alias("a_id"), F.greatest("s_id", "c_id").alias("b_id"),
                       (F.least("s_max", "c_max") - F.greatest("s_min", "c_min") + 1).cast("int").alias("shared"))


# Letters and digits, for whole-word checks on lowercased text.
_ALNUM = r"[\p{L}\p{N}]"


def _name_tokens(col):
    return F.regexp_extract_all(col, F.lit(r"([\p{L}\p{N}]+)"), 1)


def mention_candidates(texts: DataFrame, names: DataFrame, boundary: str = _ALNUM) -> DataFrame:
    """Text rows (with lowercased ``text_l``) joined to the names (``name_l``) they mention as whole words.

    Candidates come from an equi-join of the distinct tokens of each text with the first token of each
    name, so neither side is broadcast and no text is compared with every name; each candidate is then
    verified with a bounded regular expression."""
    tokens = texts.select("*", F.explode(F.array_distinct(_name_tokens(F.col("text_l")))).alias("_tok"))
    keyed = names.select("*", F.element_at(_name_tokens(F.col("name_l")), 1).alias("_tok")) \
        .filter(F.col("_tok").isNotNull())
    cand = tokens.join(keyed, "_tok").drop("_tok")
    quoted = F.concat(F.lit(r"\Q"), F.replace(F.col("name_l"), F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    pattern = F.concat(F.lit(f"(?<!{boundary})"), quoted, F.lit(f"(?!{boundary})"))
    return cand.withColumn("_p", pattern).filter(F.expr("regexp_like(text_l, _p)")).drop("_p")


def lore_mentions(lore: DataFrame, zones: DataFrame) -> DataFrame:
    """Lore entries mentioning zone names on letter/digit boundaries, case-insensitive.
    Returns system, entry_id, zone_name, zones (how many zones carry that name)."""
    names = (zones.select(F.lower(F.trim("name")).alias("name_l")).filter(F.length("name_l") >= 3)
             .groupBy("name_l").agg(F.count(F.lit(1)).alias("zones")))
    texts = lore.select("system", "entry_id", F.lower("text").alias("text_l")).filter(F.col("text_l").isNotNull()) \
        .distinct()
    hits = mention_candidates(texts, names)
    return hits.select("system", "entry_id", F.col("name_l").alias("zone_name"), "zones").distinct()


def gazetteer_tag(lore: DataFrame, zones: DataFrame) -> DataFrame:
    """Lore entries tagged with the zone names they mention as whole words (bounded by non-word
    characters or the text ends), each once, in dictionary order."""
    names = zones.select(F.lower(F.trim("name")).alias("name_l")).filter(F.length("name_l") > 0).distinct()
    texts = lore.select("system", "entry_id", F.lower("text").alias("text_l")).filter(F.col("text_l").isNotNull()) \
        .distinct()
    hits = mention_candidates(texts, names, boundary=r"[\p{L}\p{N}_]")
    return (hits.groupBy("system", "entry_id").agg(F.array_sort(F.collect_set("name_l")).alias("places")))


def recourse_chains(spells: DataFrame, max_depth: int = 20, checkpoint_every: int = 5) -> DataFrame:
    """Follow each spell's chain of follow-up (recourse) spells.

    The walk advances all chains one edge per round with an equi-join against the edge table, and
    only chains still running stay in the frontier. Status: 'end' (no further recourse), 'dangling'
    (recourse is not a spell), 'cycle' (recourse already on the path, self-links included) or
    'truncated' (max_depth edges followed and the chain goes on). depth = edges followed."""
    spark = spells.sparkSession
    base = spells.select("spell_id", "recourse_id")
    edges = (base.alias("s").join(base.select(F.col("spell_id").alias("recourse_id"), F.lit(True).alias("_exists")),
                                  "recourse_id", "left")
             .select(F.col("spell_id").alias("cur"), F.col("recourse_id").alias("nxt"),
                     F.coalesce("_exists", F.lit(False)).alias("nxt_is_spell")))
    frontier = base.filter(F.col("recourse_id").isNotNull()).select(
        "spell_id", F.col("spell_id").alias("cur"), F.array("spell_id").alias("path"))
    finished = None
    for step in range(max_depth + 1):
        probe = frontier.join(edges, "cur", "left")
        status = (F.when(F.col("nxt").isNull(), "end")
                  .when(~F.col("nxt_is_spell"), "dangling")
                  .when(F.array_contains("path", F.col("nxt")), "cycle")
                  .when(F.lit(step) >= max_depth, "truncated"))
        probe = probe.withColumn("status", status)
        done = probe.filter(F.col("status").isNotNull()).select("spell_id", "path", "status")
        finished = done if finished is None else finished.unionByName(done)
        frontier = probe.filter(F.col("status").isNull()).select(
            "spell_id", F.col("nxt").alias("cur"), F.concat("path", F.array("nxt")).alias("path"))
        if checkpoint_every and (step + 1) % checkpoint_every == 0:
            _ensure_checkpoint_dir(spark)
            frontier = frontier.checkpoint()
            finished = finished.checkpoint()
    return finished.select("spell_id", (F.size("path") - 1).cast("int").alias("depth"), "path", "status")


def _ensure_checkpoint_dir(spark) -> None:
    root = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd")


#: Modifier keys compared at once, as bits of so many 64-bit words.
KEY_WORDS = 8


def faction_neighbors(mods: DataFrame) -> DataFrame:
    """Faction pairs sharing modifier keys (lowercased kind, key_id), with shared counts, each
    faction's degree and the Jaccard density of their key sets.

    Most factions share some key, so the pairs grow with the square of the factions. Each faction
    therefore carries its keys as bits, and a pair's shared keys are counted where the pair is made,
    without a shuffle of pairs: once for the degrees, once for the result. Only keys beyond
    64 * ``KEY_WORDS`` form further groups, whose counts are summed up per pair."""
    keys = mods.filter(F.col("value").isNotNull()).select(
        "faction_id", F.lower("kind").alias("kind"), "key_id").distinct() \
        .select("faction_id", F.concat_ws(":", "kind", F.col("key_id").cast("string")).alias("key"))
    numbered = pin(global_row_number(keys.select("key").distinct(), [F.col("key")], "nth"))
    n_keys = numbered.count()
    words = min(KEY_WORDS, max(1, -(-n_keys // 64)))
    several = n_keys > 64 * words
    nth = F.col("nth") - 1
    bits = [F.coalesce(F.bit_or(F.when(F.floor(nth / 64) % words == i, F.expr("shiftleft(1L, (nth - 1) % 64)"))),
                       F.lit(0).cast("long")).alias(f"w{i}") for i in range(words)]
    sets = keys.join(numbered, "key").groupBy("faction_id", F.floor(nth / (64 * words)).alias("part")).agg(*bits)

    def pairs(factions: DataFrame) -> DataFrame:
        shared = sum((F.bit_count(F.col(f"a.w{i}").bitwiseAND(F.col(f"b.w{i}"))) for i in range(words)), F.lit(0))
        return tiled_pairs(factions, "part").select("a", "b", shared.cast("long").alias("shared")).filter("shared > 0")

    links = pairs(sets).select(F.col("a.faction_id").alias("faction_id"), F.col("b.faction_id").alias("other")).filter("faction_id != other")
    degree = (links.distinct() if several else links).groupBy("faction_id").agg(F.count(F.lit(1)).alias("degree"))
    sizes = keys.groupBy("faction_id").agg(F.count(F.lit(1)).alias("n"))
    out = pairs(sets.join(sizes, "faction_id").join(degree, "faction_id")).filter("a.faction_id < b.faction_id").select(
        F.col("a.faction_id").alias("a_id"), F.col("b.faction_id").alias("b_id"), "shared",
        F.col("a.degree").alias("a_degree"), F.col("b.degree").alias("b_degree"), (F.col("a.n") + F.col("b.n")).alias("n"))
    if several:
        out = out.groupBy("a_id", "b_id", "a_degree", "b_degree", "n").agg(F.sum("shared").alias("shared"))
    return out.select("a_id", "b_id", "shared", "a_degree", "b_degree", (F.col("shared") / (F.col("n") - F.col("shared"))).alias("density"))


def agent_coverage(agents: DataFrame, quests: DataFrame) -> DataFrame:
    """Rank agents by the quest slots their jobs cover, plus one row per needed job no agent has.

    Demand is pre-aggregated per job (a handful of rows), so agents join a tiny table; the ranking
    over all agents is a distributed global row number."""
    slots = quests.select(F.explode("slots").alias("s")).select(F.col("s.job_id").alias("job_id"),
                                                                  F.col("s.required").alias("required"))
    demand = slots.groupBy("job_id").agg(F.count(F.lit(1)).alias("slots"),
                                         F.count_if(F.coalesce("required", F.lit(False))).alias("required"))
    agent_jobs = agents.select("agent_id", F.explode(F.array_distinct(F.transform("jobs", lambda j: j["job_id"])))
                               .alias("job_id"))
    covered = (agents.select("agent_id").join(agent_jobs.join(demand, "job_id"), "agent_id", "left")
               .groupBy("agent_id").agg(F.coalesce(F.sum("slots"), F.lit(0)).cast("bigint").alias("slots"),
                                        F.coalesce(F.sum("required"), F.lit(0)).cast("bigint").alias("required")))
    ranked = global_row_number(covered, [F.col("slots").desc(), F.col("required").desc(), F.col("agent_id").asc()])
    gaps = demand.filter(F.col("job_id").isNotNull()).join(agent_jobs.select("job_id").distinct(), "job_id", "left_anti")
    return (ranked.select("agent_id", F.lit(None).cast("int").alias("job_id"), "slots", "required", "rank")
            .unionByName(gaps.select(F.lit(None).cast("bigint").alias("agent_id"), "job_id",
                                     F.col("slots").cast("bigint"), F.col("required").cast("bigint"),
                                     F.lit(None).cast("int").alias("rank"))))


def cost_vs_pool(spells: DataFrame, curves: DataFrame) -> DataFrame:
    """Each (spell, class) mana cost against the class's mana pool at the gained level.
    The pool (one row per class and level) is broadcast by the planner while it is under the
    broadcast threshold, and sort-merged beyond it."""
    pool = curves.filter((F.col("metric") == "mana") & F.col("value").isNotNull()) \
        .select("class_id", "level", F.col("value").alias("pool"))
    rows = spell_classes(spells.filter(F.col("mana") > 0), "mana").join(pool, ["class_id", "level"])
    return rows.select("spell_id", "class_id", "level", "mana", "pool",
                       F.when(F.col("pool") != 0, F.col("mana") / F.col("pool")).alias("share"),
                       F.when(F.col("pool") != 0, F.floor(F.col("pool") / F.col("mana"))).cast("bigint").alias("casts"))


def spell_magnitude(effects_col="effects"):
    """Total absolute effect value of a spell, summed inside the row."""
    return F.aggregate(effects_col, F.lit(0).cast("bigint"),
                       lambda acc, e: acc + F.coalesce(F.abs(e["base"]), F.lit(0).cast("bigint")))


def obsolete_spells(spells: DataFrame) -> DataFrame:
    """Spells a class outgrows: another spell of the same name line, gained by the same class at a
    higher level, has a strictly larger total effect magnitude. Reports the strongest such successor.
    A spell without a name belongs to no line.
    Returns class_id, spell_id, level, line, magnitude, superseded_by, successor_level, successor_magnitude."""
    rows = spell_classes(spells.select("spell_id", "class_levels", spell_line(F.col("name")).alias("line"),
                                       spell_magnitude().alias("magnitude")), "line", "magnitude")
    # One row per level first: a window then holds as many rows as there are levels, however long the line.
    later = Window.partitionBy("class_id", "line").orderBy("level").rowsBetween(1, Window.unboundedFollowing)
    levels = rows.groupBy("class_id", "line", "level").agg(F.max(F.struct("magnitude", "spell_id", "level")).alias("_top"))
    best = levels.select("class_id", "line", "level", F.max("_top").over(later).alias("_best"))
    marked = rows.join(best.filter("_best IS NOT NULL"), ["class_id", "line", "level"])
    return (marked.filter(F.col("_best.magnitude") > F.col("magnitude"))
            .select("class_id", "spell_id", "level", "line", "magnitude",
                    F.col("_best.spell_id").alias("superseded_by"), F.col("_best.level").alias("successor_level"),
                    F.col("_best.magnitude").alias("successor_magnitude")))


def class_pairs(present: DataFrame) -> DataFrame:
    """All pairs a < b of the classes in ``present`` (class_id), built from one sorted class list."""
    return (present.agg(F.array_sort(F.collect_set("class_id")).alias("_c"))
            .select(F.explode(array_pairs(F.col("_c"))).alias("_p"))
            .select(F.col("_p.a").alias("class_a"), F.col("_p.b").alias("class_b")))


def overseer_assign(quests: DataFrame, agents: DataFrame) -> DataFrame:
    """The agent to send for every slot of every quest: quest_id, slot, job_id, agent_id, traits (how
    many the agent shares with the slot's bonus traits) and level (in the slot's job).

    Slots are filled in ascending order; each takes the best agent with its job who fills no earlier
    slot of the quest: most shared traits, then highest level, then smallest agent_id. All three are
    null when nobody is left. Slots without a number or job give no row, and of a repeated number the
    first entry counts.

    A quest with k slots can only ever use the k best agents for each. So agents are first cut down to
    the k best of each job and set of traits, then ranked once for each job and set of bonus traits
    that quests ask for. Both are sets of words, which do not grow with the agents or quests. Each
    quest then makes its choice inside one row."""
    open_slots = F.filter("slots", lambda s: s["slot"].isNotNull() & s["job_id"].isNotNull())
    firsts = quests.select("quest_id", open_slots.alias("_s")).select("quest_id", F.posexplode("_s").alias("_p", "_s")) \
        .groupBy("quest_id", F.col("_s.slot").alias("slot")).agg(F.min_by("_s", "_p").alias("_s"))
    wanted = F.array_sort(F.array_distinct(F.array_compact(F.coalesce("_s.bonus_traits", F.array().cast("array<string>")))))
    slots = firsts.select("quest_id", "slot", F.col("_s.job_id").alias("job_id"), wanted.alias("wanted"))
    most = slots.groupBy("quest_id").count().agg(F.max("count")).first()[0] or 1

    own = F.array_sort(F.array_distinct(F.array_compact(F.coalesce("traits", F.array().cast("array<string>")))))
    skilled = (agents.select("agent_id", own.alias("own"), F.explode("jobs").alias("_j")).filter("_j.job_id IS NOT NULL")
               .groupBy("agent_id", "own", F.col("_j.job_id").alias("job_id")).agg(F.max("_j.level").alias("level")))
    order = [F.col("level").desc_nulls_last(), F.col("agent_id")]

    def best(rows: DataFrame, group: list[str], by: list[Column]) -> DataFrame:
        return rows.withColumn("_n", F.row_number().over(Window.partitionBy(*group).orderBy(*by))).filter(F.col("_n") <= most)

    demand = slots.select("job_id", "wanted").distinct()
    rated = best(skilled, ["job_id", "own"], order).drop("_n").join(demand, "job_id").withColumn("traits", F.size(F.array_intersect("own", "wanted")))
    ranked = (best(rated, ["job_id", "wanted"], [F.col("traits").desc(), *order]).groupBy("job_id", "wanted")
              .agg(F.array_sort(F.collect_list(F.struct("_n", "agent_id", "traits", "level"))).alias("able")))
    teams = slots.join(ranked, ["job_id", "wanted"], "left").groupBy("quest_id").agg(
        F.array_sort(F.collect_list(F.struct("slot", "job_id", "able"))).alias("_slots"))
    choice = "array<struct<slot:int,job_id:int,agent_id:bigint,traits:int,level:int>>"

    def choose(chosen: Column, s: Column) -> Column:
        free = F.filter(s["able"], lambda a: ~F.exists(chosen, lambda c: c["agent_id"].eqNullSafe(a["agent_id"])))
        agent = F.get(free, F.lit(0))
        return F.concat(chosen, F.array(F.struct(s["slot"], s["job_id"], agent["agent_id"].alias("agent_id"), agent["traits"].alias("traits"),
                                                 agent["level"].alias("level"))).cast(choice))

    return (teams.select("quest_id", F.explode(F.aggregate("_slots", F.array().cast(choice), choose)).alias("_c"))
            .select("quest_id", "_c.*"))
