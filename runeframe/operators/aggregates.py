"""Aggregations over the catalog: breakdowns, histograms, brackets, crosstabs, rollups, effect
profiles, numeric summaries, text statistics and scorecards.

Every grouping runs as Spark's partial (map-side) plus final aggregation, so a hot group value
costs one combined row per task before the shuffle. Spell x class rows are exploded inside the
scan stage with the spell columns they need, never joined back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import JS_SPACE
from ..sources.catalog import CLASS_IDS, map_points, spell_classes, valid_class_entries
from .common import array_pairs
from .joins import zones_per_level

# Effect families: (family, spa, sign) where sign is 'neg', 'pos' or 'any' on the effect's base value.
# SPA numbers follow the game's published effect ids: 0 hit points, 1 armor class, 2 attack,
# 3 movement, 4-10 the seven base stats, 11 attack speed, 12 invisibility, 14 water breathing,
# 15 mana, 18 pacify, 21 stun, 22 charm, 23 fear, 26 gate, 27 dispel, 31 mesmerize, 32 summon item,
# 33 summon pet. The same table drives the profiles, the capability matrix and the role scores.
EFFECT_FAMILIES = [
    ("damage", 0, "neg"),
    ("healing", 0, "pos"),
    ("defense", 1, "pos"),
    ("crowd_control", 3, "neg"), ("crowd_control", 18, "any"), ("crowd_control", 21, "any"),
    ("crowd_control", 22, "any"), ("crowd_control", 23, "any"), ("crowd_control", 31, "any"),
    ("buffs", 2, "pos"), ("buffs", 4, "pos"), ("buffs", 5, "pos"), ("buffs", 6, "pos"), ("buffs", 7, "pos"),
    ("buffs", 8, "pos"), ("buffs", 9, "pos"), ("buffs", 10, "pos"), ("buffs", 11, "pos"), ("buffs", 15, "pos"),
    ("debuffs", 1, "neg"), ("debuffs", 2, "neg"), ("debuffs", 4, "neg"), ("debuffs", 5, "neg"),
    ("debuffs", 6, "neg"), ("debuffs", 7, "neg"), ("debuffs", 8, "neg"), ("debuffs", 9, "neg"),
    ("debuffs", 10, "neg"), ("debuffs", 11, "neg"), ("debuffs", 15, "neg"),
    ("utility", 3, "pos"), ("utility", 12, "any"), ("utility", 14, "any"), ("utility", 26, "any"),
    ("utility", 27, "any"), ("utility", 32, "any"),
    ("pets", 33, "any"),
]
FAMILIES = ["damage", "healing", "defense", "crowd_control", "buffs", "debuffs", "utility", "pets"]


def families_table(spark: SparkSession, families=EFFECT_FAMILIES) -> DataFrame:
    return spark.createDataFrame(families, "family string, spa int, sign string")


# ---------------------------------------------------------------- breakdowns and buckets

def spell_breakdown(spells: DataFrame, dim: str) -> DataFrame:
    """Per stored value of ``dim``: spells, share of all spells, beneficial / detrimental counts and
    the level range over the spells' class levels."""
    levels = F.transform(valid_class_entries(F.col("class_levels")), lambda e: e["level"])
    per = spells.select(F.col(dim).alias("value"), "beneficial",
                        F.array_min(levels).alias("_lo"), F.array_max(levels).alias("_hi"))
    agg = per.groupBy("value").agg(
        F.count(F.lit(1)).alias("spells"), F.count_if(F.col("beneficial")).alias("beneficial"),
        F.count_if(~F.col("beneficial")).alias("detrimental"),
        F.min("_lo").cast("int").alias("min_level"), F.max("_hi").cast("int").alias("max_level"))
    total = F.sum("spells").over(Window.partitionBy())
    return agg.select("value", "spells", (F.col("spells") / total).alias("share"), "beneficial", "detrimental",
                      "min_level", "max_level")


def spell_histogram(spells: DataFrame, column: str, edges: list[float]) -> DataFrame:
    """Labeled buckets of ``column``: bucket 0 below edges[0], bucket i in [e_i, e_i+1), the last at
    or above the last edge, nulls in bucket null. One row per non-empty bucket."""
    if list(edges) != sorted(set(edges)) or not edges:
        raise ValueError("edges must be strictly ascending")
    value = F.col(column).cast("double")
    bucket = sum((F.when(value >= e, 1).otherwise(0) for e in edges), F.lit(0))
    bucket = F.when(value.isNotNull(), bucket)
    lo_map = F.create_map(*[x for i, e in enumerate(edges) for x in (F.lit(i + 1), F.lit(float(e)))])
    hi_map = F.create_map(*[x for i, e in enumerate(edges) for x in (F.lit(i), F.lit(float(e)))])
    counted = spells.select(bucket.cast("int").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("spells"))
    return counted.select("bucket", F.element_at(lo_map, F.col("bucket")).alias("lo"),
                          F.element_at(hi_map, F.col("bucket")).alias("hi"), "spells")


def bracket_stats(spells: DataFrame, width: int = 10) -> DataFrame:
    """Per class and level bracket of ``width`` levels: spell count, mean and max mana and endurance."""
    rows = spell_classes(spells, "mana", "endurance").withColumn(
        "bracket", F.floor((F.col("level") - 1) / width).cast("int"))
    return rows.groupBy("class_id", "bracket").agg(
        F.count(F.lit(1)).alias("spells"), F.avg("mana").alias("avg_mana"), F.max("mana").alias("max_mana"),
        F.avg("endurance").alias("avg_endurance"), F.max("endurance").alias("max_endurance"))


def class_resist_crosstab(spells: DataFrame) -> DataFrame:
    """Spells by class and resist, with per-class totals carrying the dominant resist and a grand total."""
    cells = spell_classes(spells, "resist").groupBy("class_id", "resist").agg(F.count(F.lit(1)).alias("spells"))
    # ties go to the smaller resist text, nulls last: rank inside each class (at most a few dozen cells)
    w = Window.partitionBy("class_id").orderBy(F.col("spells").desc(), F.col("resist").asc_nulls_last())
    dominant = cells.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "class_id", F.col("resist").alias("dominant"))
    totals = cells.groupBy("class_id").agg(F.sum("spells").alias("spells")).join(dominant, "class_id")
    grand = cells.agg(F.sum("spells").alias("spells"))
    return (cells.select("class_id", "resist", F.lit(False).alias("is_total"), "spells",
                         F.lit(None).cast("string").alias("dominant"))
            .unionByName(totals.select("class_id", F.lit(None).cast("string").alias("resist"),
                                       F.lit(True).alias("is_total"), F.col("spells").cast("bigint"), "dominant"))
            .unionByName(grand.select(F.lit(None).cast("int").alias("class_id"),
                                      F.lit(None).cast("string").alias("resist"), F.lit(True).alias("is_total"),
                                      F.col("spells").cast("bigint"), F.lit(None).cast("string").alias("dominant"))))


def category_rollup(spells: DataFrame) -> DataFrame:
    """Category / subcategory subtotals: depth 2 pairs, depth 1 categories, depth 0 grand total,
    with child counts (distinct subcategories, or distinct categories at the top)."""
    agg = spells.rollup("category", "subcategory").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("spells"),
        F.count_distinct("subcategory").alias("_subs"), F.count_distinct("category").alias("_cats"))
    depth = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0)
    children = F.when(F.col("_g") == 1, F.col("_subs")).when(F.col("_g") == 3, F.col("_cats"))
    return agg.select(depth.cast("int").alias("depth"), "category", "subcategory", "spells",
                      children.cast("bigint").alias("children"))


# ---------------------------------------------------------------- effects

def effect_frequency(spells: DataFrame) -> DataFrame:
    """Per effect type: distinct spells, distinct classes of those spells, base range, the most
    usual slot (ties to the lower slot) and the smallest spell id using it."""
    eff = spells.select("spell_id", F.explode("effects").alias("e")).select(
        "spell_id", F.col("e.slot").alias("slot"), F.col("e.spa").alias("spa"), F.col("e.base").alias("base"))
    main = eff.groupBy("spa").agg(F.count_distinct("spell_id").alias("spells"), F.min("base").alias("min_base"),
                                  F.max("base").alias("max_base"), F.min("spell_id").alias("example"))
    slots = (eff.groupBy("spa", "slot").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("spa").agg(F.max_by("slot", F.struct("n", -F.col("slot"))).alias("usual_slot")))
    per_spell = spells.select(
        F.array_distinct(F.transform("effects", lambda e: e["spa"])).alias("spas"),
        F.transform(valid_class_entries(F.col("class_levels")), lambda e: e["class_id"]).alias("classes"))
    classes = (per_spell.select(F.explode("spas").alias("spa"), "classes")
               .select("spa", F.explode("classes").alias("class_id")).distinct()
               .groupBy("spa").agg(F.count(F.lit(1)).alias("classes")))
    return (main.join(slots, "spa", "left").join(classes, "spa", "left")
            .select("spa", "spells", F.coalesce("classes", F.lit(0)).cast("bigint").alias("classes"),
                    "min_base", "max_base", "usual_slot", "example"))


def effect_cooccurrence(spells: DataFrame, min_support: int = 1) -> DataFrame:
    """Unordered pairs of effect types appearing together in a spell, with spell counts. Pairs are
    generated inside each spell row from its sorted distinct spa set, then counted."""
    spas = F.array_sort(F.array_distinct(F.filter(F.transform("effects", lambda e: e["spa"]), lambda s: s.isNotNull())))
    pairs = spells.select(F.explode(array_pairs(spas)).alias("p"))
    return (pairs.groupBy(F.col("p.a").alias("spa_a"), F.col("p.b").alias("spa_b"))
            .agg(F.count(F.lit(1)).alias("spells")).filter(F.col("spells") >= min_support))


def family_hits(spells: DataFrame, families: DataFrame, *carry: str) -> DataFrame:
    """(spell_id, family, strength, carry...) for every effect matching a family entry. The family
    table is a small parameter, so it is broadcast."""
    eff = spells.select("spell_id", *carry, F.explode("effects").alias("e")).select(
        "spell_id", *carry, F.col("e.spa").alias("spa"), F.col("e.base").alias("base"))
    sign_ok = ((F.col("sign") == "any") | ((F.col("sign") == "neg") & (F.col("base") < 0))
               | ((F.col("sign") == "pos") & (F.col("base") > 0)))
    return (eff.join(F.broadcast(families), "spa").filter(sign_ok)
            .select("spell_id", *carry, "family", F.abs("base").alias("strength")))


def effect_profile(spells: DataFrame, families: DataFrame) -> DataFrame:
    """Per class and effect family: spells, first level, strongest |base| and the target mix
    (target, spells) ordered by count, then target."""
    hits = family_hits(spells, families, "target", "class_levels")
    per_spell = hits.groupBy("spell_id", "family").agg(F.max("strength").alias("strength"),
                                                       F.first("target").alias("target"),
                                                       F.first("class_levels").alias("class_levels"))
    rows = spell_classes(per_spell, "family", "strength", "target")
    targets = (rows.groupBy("class_id", "family", "target").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("class_id", "family")
               .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("_neg"), "target", "n"))).alias("_t")))
    main = rows.groupBy("class_id", "family").agg(
        F.count(F.lit(1)).alias("spells"), F.min("level").alias("first_level"), F.max("strength").alias("strongest"))
    return main.join(targets, ["class_id", "family"]).select(
        "class_id", "family", "spells", "first_level", "strongest",
        F.transform("_t", lambda t: F.struct(t["target"].alias("target"), t["n"].alias("spells"))).alias("targets"))


def capability_matrix(spells: DataFrame, families: DataFrame) -> DataFrame:
    """Every class 0-15 against every family, zero cells included, with each class's breadth (families
    it has) and its breadth rank (dense, 1 = broadest)."""
    counts = effect_profile(spells, families).select("class_id", "family", "spells")
    fams = families.select("family").distinct()
    grid = (fams.agg(F.sort_array(F.collect_set("family")).alias("_f"))
            .select(F.explode("_f").alias("family"))
            .withColumn("class_id", F.explode(F.sequence(F.lit(0), F.lit(len(CLASS_IDS) - 1)))))
    cells = grid.join(counts, ["class_id", "family"], "left").select(
        "class_id", "family", F.coalesce("spells", F.lit(0)).cast("bigint").alias("spells"))
    breadth = F.sum(F.when(F.col("spells") > 0, 1).otherwise(0)).over(Window.partitionBy("class_id"))
    out = cells.withColumn("breadth", breadth.cast("int"))
    rank = F.dense_rank().over(Window.orderBy(F.col("breadth").desc()))
    return out.withColumn("breadth_rank", rank.cast("int"))


def class_role_scores(spells: DataFrame, families: DataFrame) -> DataFrame:
    """Score each class 0-100 on each family dimension: 100 x its spell count over the best class's
    count. The class's role is its highest-scoring dimension (ties in family-list order), or null
    where every score is 0."""
    cells = capability_matrix(spells, families).select("class_id", "family", "spells")
    best = F.max("spells").over(Window.partitionBy("family"))
    scored = cells.withColumn("score", F.when(best > 0, F.round(100.0 * F.col("spells") / best)).otherwise(0.0)
                              .cast("int"))
    order = F.create_map(*[x for i, f in enumerate(FAMILIES) for x in (F.lit(f), F.lit(i))])
    role = F.max_by("family", F.struct("score", -F.coalesce(F.element_at(order, F.col("family")), F.lit(99))))
    roles = scored.groupBy("class_id").agg(F.when(F.max("score") > 0, role).alias("role"))
    return scored.join(roles, "class_id").select("class_id", "family", "spells", "score", "role")


def group_complement(spells: DataFrame, families: DataFrame, seats: int = 6) -> DataFrame:
    """For each anchor class, fill the other ``seats - 1`` places of its group one by one: each goes to
    the class that adds most capability families to those already seated, then to the highest total role
    score, then to the smallest class id. Returns anchor, companion, adds (what the companion adds to
    the group when it is seated; to the full group if it has no seat), added, total_score and seat."""
    scores = class_role_scores(spells, families)
    able = scores.groupBy("class_id").agg(F.collect_set(F.when(F.col("spells") > 0, F.col("family"))).alias("fams"),
                                          F.sum("score").alias("total_score")).filter(F.size("fams") > 0)
    return seat_companions(able, seats)


def seat_companions(able: DataFrame, seats: int) -> DataFrame:
    """The seats of :func:`group_complement` for classes (class_id, fams, total_score). All classes fit
    into one row, so each group is filled inside the row of its anchor."""
    everyone = able.agg(F.collect_list(F.struct("class_id", "fams", "total_score")).alias("_all"))
    groups = everyone.select(F.explode("_all").alias("_a"), "_all").select(
        F.col("_a.class_id").alias("anchor"), F.col("_a.fams").alias("_own"), F.filter("_all", lambda c: c["class_id"] != F.col("_a.class_id")).alias("_able"))
    group = "struct<covered:array<string>,seated:array<struct<companion:int,adds:array<string>>>>"

    def fill(acc: Column, _: Column) -> Column:
        free = F.filter("_able", lambda c: ~F.exists(acc["seated"], lambda s: s["companion"] == c["class_id"]))
        offers = F.transform(free, lambda c: F.struct(F.size(F.array_except(c["fams"], acc["covered"])), c["total_score"], -c["class_id"],
                                                      F.array_sort(F.array_except(c["fams"], acc["covered"])).alias("adds"), c["class_id"].alias("companion")))
        best = F.array_max(offers)
        seated = F.struct(F.array_union(acc["covered"], best["adds"]), F.concat(acc["seated"], F.array(F.struct(best["companion"], best["adds"]))))
        return F.when(best.isNull(), acc).otherwise(seated.cast(group))

    places = F.sequence(F.lit(2), F.lit(seats)) if seats > 1 else F.array().cast("array<int>")
    filled = groups.withColumn("_g", F.aggregate(places, F.struct(F.col("_own"), F.array()).cast(group), fill))
    place = F.array_position("_g.seated.companion", F.col("_c.class_id")).cast("int")
    rows = filled.select("anchor", "_g", F.explode("_able").alias("_c")).withColumn("_n", place)
    adds = F.when(F.col("_n") > 0, F.get("_g.seated", F.col("_n") - 1)["adds"]).otherwise(F.array_sort(F.array_except("_c.fams", "_g.covered")))
    return rows.select("anchor", F.col("_c.class_id").alias("companion"), adds.alias("adds"), F.size(adds).alias("added"),
                       F.col("_c.total_score").alias("total_score"), F.when(F.col("_n") > 0, F.col("_n") + 1).alias("seat"))


# ---------------------------------------------------------------- other profiles

def quest_slot_profile(quests: DataFrame) -> DataFrame:
    """Distribution of slots per overseer quest (0 for empty lists), with the required share of those
    quests' slots and the smallest quest id per slot count."""
    per = quests.select("quest_id", F.coalesce(F.size("slots"), F.lit(0)).alias("n"),
                        F.size(F.filter(F.coalesce("slots", F.array()), lambda s: F.coalesce(s["required"], F.lit(False))))
                        .alias("req"))
    per = per.withColumn("n", F.greatest("n", F.lit(0)))
    return per.groupBy(F.col("n").cast("int").alias("slots")).agg(
        F.count(F.lit(1)).alias("quests"),
        F.when(F.sum("n") > 0, F.sum("req") / F.sum("n")).alias("required_share"),
        F.min("quest_id").alias("example"))


NUMERIC_MEASURES = ("mana", "endurance", "cast_ms", "recast_ms", "duration_ticks")


def spell_numeric_summary(spells: DataFrame) -> DataFrame:
    """Per category and measure: count, min, max, mean, total and exact median (linear
    interpolation), plus the category's mana / cast-time Pearson correlation."""
    long = spells.select("category", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("v")) for m in NUMERIC_MEASURES])).alias("x")) \
        .select("category", "x.measure", "x.v")
    stats = long.groupBy("category", "measure").agg(
        F.count("v").alias("n"), F.min("v").alias("min"), F.max("v").alias("max"), F.avg("v").alias("mean"),
        F.sum("v").alias("total"), F.percentile("v", 0.5).alias("median"))
    corr = spells.groupBy("category").agg(F.corr(F.col("mana").cast("double"), F.col("cast_ms").cast("double"))
                                          .alias("_c"))
    corr = corr.select("category", F.when(~F.isnan("_c"), F.col("_c")).alias("corr"))
    return stats.join(corr, stats["category"].eqNullSafe(corr["category"]), "left").select(
        stats["category"], "measure", "n", "min", "max", "mean", "total", "median", "corr")


def resource_split(spells: DataFrame) -> DataFrame:
    """Per class, ten-level bracket and resource kind (mana, endurance, both, free): spells and average costs."""
    mana = F.coalesce(F.col("mana"), F.lit(0))
    endu = F.coalesce(F.col("endurance"), F.lit(0))
    kind = (F.when((mana > 0) & (endu > 0), "both").when(mana > 0, "mana").when(endu > 0, "endurance")
            .otherwise("free"))
    rows = spell_classes(spells.select("spell_id", "class_levels", kind.alias("kind"), mana.alias("m"),
                                       endu.alias("en")), "kind", "m", "en")
    return rows.groupBy("class_id", F.floor((F.col("level") - 1) / 10).cast("int").alias("bracket"), "kind").agg(
        F.count(F.lit(1)).alias("spells"), F.avg("m").alias("avg_mana"), F.avg("en").alias("avg_endurance"))


def timer_conflicts(spells: DataFrame) -> DataFrame:
    """Per reuse timer above zero and class pair a < b both holding some spell of it: the timer's
    spell count and how many of its spells both classes hold. Class pairs come from each timer's
    class set (at most 16 classes), and per-spell pairs are built inside each spell row."""
    timed = spells.filter(F.col("timer_id") > 0).select(
        "timer_id", "spell_id",
        F.array_sort(F.transform(valid_class_entries(F.col("class_levels")), lambda e: e["class_id"])).alias("cls"))
    sizes = timed.groupBy("timer_id").agg(F.count(F.lit(1)).alias("spells"))
    held = timed.select("timer_id", F.explode("cls").alias("c")).groupBy("timer_id").agg(F.array_sort(F.collect_set("c")).alias("_all"))
    holders = sizes.join(held, "timer_id").select("timer_id", "spells", F.explode(array_pairs(F.col("_all"))).alias("p")) \
        .select("timer_id", "spells", F.col("p.a").alias("class_a"), F.col("p.b").alias("class_b"))
    shared = (timed.select("timer_id", F.explode(array_pairs(F.col("cls"))).alias("p"))
              .groupBy("timer_id", F.col("p.a").alias("class_a"), F.col("p.b").alias("class_b"))
              .agg(F.count(F.lit(1)).alias("shared")))
    return holders.join(shared, ["timer_id", "class_a", "class_b"], "left").select(
        "timer_id", "class_a", "class_b", "spells", F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"))


def class_scorecard(spells: DataFrame, curves: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per class of the rules table: spell count, first and last level, hp and mana at 125."""
    classes = rules.groupBy("class_id").agg(F.min("class_name").alias("class_name"))
    sc = spell_classes(spells).groupBy("class_id").agg(
        F.count_distinct("spell_id").alias("spells"), F.min("level").alias("first_level"),
        F.max("level").alias("last_level"))
    at125 = curves.filter(F.col("level") == 125).groupBy("class_id").agg(
        F.max(F.when(F.col("metric") == "hp", F.col("value"))).alias("hp_125"),
        F.max(F.when(F.col("metric") == "mana", F.col("value"))).alias("mana_125"))
    return (classes.join(sc, "class_id", "left").join(at125, "class_id", "left")
            .select("class_id", "class_name", F.coalesce("spells", F.lit(0)).cast("bigint").alias("spells"),
                    "first_level", "last_level", "hp_125", "mana_125"))


def level_zone_coverage(zones: DataFrame) -> DataFrame:
    """Zones available at each level 1-125, with status gap (0), sparse (1-3), peak (the maximum) or normal."""
    per = zones_per_level(zones)
    top = F.max("zones").over(Window.partitionBy())
    status = (F.when(F.col("zones") == 0, "gap").when(F.col("zones") <= 3, "sparse")
              .when(F.col("zones") == top, "peak").otherwise("normal"))
    return per.select("level", "zones", status.alias("status"))


def teleport_network(spells: DataFrame) -> DataFrame:
    """Teleport destinations: spells, distinct classes, level range, and the class when only one reaches it."""
    tele = spells.filter(F.col("teleport_zone").isNotNull())
    counts = tele.groupBy("teleport_zone").agg(F.count(F.lit(1)).alias("spells"))
    cls = spell_classes(tele, "teleport_zone").groupBy("teleport_zone").agg(
        F.count_distinct("class_id").alias("classes"), F.min("level").alias("min_level"),
        F.max("level").alias("max_level"), F.min("class_id").alias("_c"))
    return counts.join(cls, "teleport_zone", "left").select(
        "teleport_zone", "spells", F.coalesce("classes", F.lit(0)).cast("bigint").alias("classes"),
        "min_level", "max_level", F.when(F.col("classes") == 1, F.col("_c")).alias("exclusive_class"))


# Weights of the expansion content score (ours): zones count most, then map points, then spells.
CONTENT_WEIGHTS = {"zones": 1.0, "points": 0.1, "spells": 0.02}


def zone_content_score(zones: DataFrame, spells: DataFrame, weights: dict | None = None) -> DataFrame:
    """Weighted content score and rank per expansion from its zones, their map points and its spells."""
    w = weights or CONTENT_WEIGHTS
    z = zones.groupBy("expansion").agg(F.count(F.lit(1)).alias("zones"))
    pts = (map_points(zones).join(zones.select("zone_id", "expansion"), "zone_id")
           .groupBy("expansion").agg(F.count(F.lit(1)).alias("points")))
    sp = spells.groupBy("expansion").agg(F.count(F.lit(1)).alias("spells"))
    allx = z.join(pts, "expansion", "full").join(sp, "expansion", "full")
    filled = allx.select("expansion", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                        for c in ("zones", "points", "spells")])
    score = sum((F.col(c) * F.lit(w[c]) for c in ("zones", "points", "spells")), F.lit(0.0))
    scored = filled.withColumn("score", score)
    return scored.withColumn("rank", F.rank().over(Window.orderBy(F.col("score").desc())).cast("int"))


# ---------------------------------------------------------------- lore text

def lore_term_frequency(lore: DataFrame, k: int = 20) -> DataFrame:
    """Per system, the k most frequent words (maximal letter runs, lowercased) in lore texts;
    repeated rows count once. Ties go to the smaller word."""
    words = (lore.distinct().select("system", F.explode(F.regexp_extract_all("text", F.lit(r"(\p{L}+)"), 1)).alias("w"))
             .select("system", F.lower("w").alias("word")))
    counts = words.groupBy("system", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("system").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("system", F.col("rank").cast("int"), "word", "occurrences"))


# Theme keyword dictionary (ours): (pos, theme, keyword); whole-word, case-insensitive matches.
LORE_THEMES = [
    (1, "war", "slay"), (2, "war", "blood"), (3, "war", "battle"), (4, "war", "armor"),
    (5, "magic", "spell"), (6, "magic", "crystal"), (7, "magic", "spirit"), (8, "magic", "ember"),
    (9, "nature", "river"), (10, "nature", "storm"), (11, "nature", "stone"), (12, "nature", "vale"),
    (13, "trade", "merchant"), (14, "trade", "deliver"), (15, "trade", "gather"),
    (16, "mystery", "forgotten"), (17, "mystery", "whisper"), (18, "mystery", "shadow"), (19, "mystery", "relic"),
]


def lore_keyword_classify(lore: DataFrame, themes: DataFrame, mode: str = "multi") -> DataFrame:
    """Label lore entries by whole-word keyword themes. mode 'multi' keeps every matching theme,
    'first' only the theme of the smallest matching pos. One row per (system, theme) with the
    number of distinct entries; theme null counts entries with no label.

    A keyword may have several words. ``themes`` is a fixed list of a few dozen keywords and is
    broadcast; each text is tested where it lies."""
    entries = lore.select("system", "entry_id", "text").distinct()
    kw = themes.select("pos", "theme", F.lower("keyword").alias("keyword")).filter(F.length("keyword") > 0)
    whole = F.concat(F.lit(r"(?<![\p{L}\p{N}_])\Q"), F.col("keyword"), F.lit(r"\E(?![\p{L}\p{N}_])"))
    text = F.lower("text")
    hits = (entries.join(F.broadcast(kw), text.contains(F.col("keyword")) & F.regexp_like(text, whole))
            .select("system", "entry_id", "pos", "theme"))
    if mode == "first":
        hits = hits.groupBy("system", "entry_id").agg(F.min_by("theme", "pos").alias("theme"))
    elif mode != "multi":
        raise ValueError("mode is 'multi' or 'first'")
    labeled = hits.select("system", "entry_id", "theme").distinct()
    unlabeled = (entries.select("system", "entry_id").distinct()
                 .join(labeled.select("system", "entry_id").distinct(), ["system", "entry_id"], "left_anti")
                 .select("system", "entry_id", F.lit(None).cast("string").alias("theme")))
    return (labeled.unionByName(unlabeled).groupBy("system", "theme")
            .agg(F.count(F.lit(1)).alias("entries")))


def lore_text_stats(lore: DataFrame) -> DataFrame:
    """Per lore system: entries, entries with text, words, characters and the longest and shortest
    entries (ties to the smaller entry_id); repeated rows count once."""
    rows = lore.distinct()
    has_text = F.col("text").isNotNull() & (F.regexp_replace("text", f"^{JS_SPACE}+|{JS_SPACE}+$", "") != "")
    words = F.when(has_text, F.size(F.filter(F.split("text", f"{JS_SPACE}+"), lambda w: w != ""))).otherwise(0)
    n = F.length("text")
    per = rows.select("system", "entry_id", has_text.alias("ht"), words.alias("w"),
                      F.coalesce(n, F.lit(0)).alias("c"))
    return per.groupBy("system").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if("ht").alias("with_text"),
        F.sum("w").cast("bigint").alias("words"), F.sum("c").cast("bigint").alias("chars"),
        F.max_by(F.when(F.col("ht"), F.col("entry_id")), F.when(F.col("ht"), F.struct("c", -F.col("entry_id"))))
        .alias("longest"),
        F.min_by(F.when(F.col("ht"), F.col("entry_id")), F.when(F.col("ht"), F.struct("c", "entry_id")))
        .alias("shortest"))

