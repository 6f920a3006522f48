"""Order-dependent catalog operators: growth curves, level gaps, first appearances, name lines,
curve deltas, metric ranks, new-versus-upgrade counts and the burst-damage window.

Windows partition by class, by (class, line) or by curve, and the per-class ones run on
aggregated rows (at most 125 levels per class) rather than on raw spell rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import spell_line, spell_rank
from ..sources.catalog import MAX_LEVEL, MIN_LEVEL, spell_classes
from .common import grouped_row_number


def _level_grid(classes: DataFrame) -> DataFrame:
    return classes.withColumn("level", F.explode(F.sequence(F.lit(MIN_LEVEL), F.lit(MAX_LEVEL))))


def spell_growth_curve(spells: DataFrame) -> DataFrame:
    """Per present class and level 1-125: spells gained, running total, and the level's rank by gains."""
    rows = spell_classes(spells)
    gained = rows.groupBy("class_id", "level").agg(F.count(F.lit(1)).alias("new"))
    grid = _level_grid(rows.select("class_id").distinct())
    full = grid.join(gained, ["class_id", "level"], "left").withColumn("new", F.coalesce("new", F.lit(0)).cast("bigint"))
    run = Window.partitionBy("class_id").orderBy("level").rowsBetween(Window.unboundedPreceding, 0)
    jump = Window.partitionBy("class_id").orderBy(F.col("new").desc(), F.col("level").asc())
    return full.select("class_id", "level", "new", F.sum("new").over(run).cast("bigint").alias("total"),
                       F.row_number().over(jump).cast("int").alias("jump_rank"))


def spell_level_gaps(spells: DataFrame) -> DataFrame:
    """Maximal runs of levels 1-125 in which a class gains no spell, with start, end and length."""
    levels = spell_classes(spells).select("class_id", "level").distinct()
    sentinels = levels.select("class_id").distinct()
    bounded = (levels.unionByName(sentinels.withColumn("level", F.lit(MIN_LEVEL - 1)))
               .unionByName(sentinels.withColumn("level", F.lit(MAX_LEVEL + 1))))
    w = Window.partitionBy("class_id").orderBy("level")
    nxt = bounded.withColumn("_next", F.lead("level").over(w))
    return (nxt.filter(F.col("_next") - F.col("level") > 1)
            .select("class_id", (F.col("level") + 1).cast("int").alias("gap_start"),
                    (F.col("_next") - 1).cast("int").alias("gap_end"),
                    (F.col("_next") - F.col("level") - 1).cast("int").alias("length")))


def effect_first_seen(spells: DataFrame) -> DataFrame:
    """Per class and effect type: the least level and the smallest spell id at that level, found
    with one partial aggregation of min(level, spell_id)."""
    spas = F.array_distinct(F.filter(F.transform("effects", lambda e: e["spa"]), lambda s: s.isNotNull()))
    rows = spell_classes(spells.select("spell_id", "class_levels", spas.alias("spas")), "spas") \
        .select("class_id", "level", "spell_id", F.explode("spas").alias("spa"))
    first = rows.groupBy("class_id", "spa").agg(F.min(F.struct("level", "spell_id")).alias("_m"))
    return first.select("class_id", "spa", F.col("_m.level").alias("first_level"), F.col("_m.spell_id").alias("spell_id"))


def spell_name_lines(spells: DataFrame) -> DataFrame:
    """Name line, rank within it (from the rank suffix), line size and position by rank then id.
    The size is a partial count per line joined back; the position is a grouped row number that
    stays balanced when one line holds a large share of all spells."""
    rows = spells.select("spell_id", spell_line(F.col("name")).alias("line"), spell_rank(F.col("name")).cast("int").alias("rank"))
    sizes = rows.groupBy("line").agg(F.count(F.lit(1)).alias("line_size"))
    numbered = grouped_row_number(rows, ["line"], [F.col("rank").asc(), F.col("spell_id").asc()], "line_pos")
    return numbered.join(sizes, "line").select("spell_id", "line", "rank", "line_size", "line_pos")


def curve_deltas(curves: DataFrame) -> DataFrame:
    """Growth of each class curve from the previous present level, and the gap to the all-class mean."""
    rows = curves.filter(F.col("value").isNotNull())
    prev = F.lag("value").over(Window.partitionBy("class_id", "metric").orderBy("level"))
    mean = F.avg("value").over(Window.partitionBy("metric", "level"))
    return rows.select("class_id", "metric", "level", "value", (F.col("value") - prev).alias("delta"),
                       (F.col("value") - mean).alias("avg_gap"))


def class_metric_rank(curves: DataFrame, level: int = MAX_LEVEL) -> DataFrame:
    """Rank classes on each curve metric at ``level``: competition rank by value, spread, quartile tier."""
    rows = curves.filter((F.col("level") == level) & F.col("value").isNotNull())
    by_value = Window.partitionBy("metric").orderBy(F.col("value").desc())
    whole = Window.partitionBy("metric")
    return rows.select("metric", "class_id", "value", F.rank().over(by_value).cast("int").alias("rank"),
                       (F.max("value").over(whole) - F.min("value").over(whole)).alias("spread"),
                       F.ntile(4).over(by_value.orderBy(F.col("value").desc(), F.col("class_id").asc()))
                       .cast("int").alias("tier"))


def new_vs_upgrade(spells: DataFrame) -> DataFrame:
    """Per class and ten-level bracket: spells that start a name line for the class and spells that
    upgrade one. The line start per (class, line) is a partial min-aggregation, joined back."""
    rows = spell_classes(spells.select("spell_id", "class_levels", spell_line(F.col("name")).alias("line")), "line")
    starts = rows.groupBy("class_id", "line").agg(F.min(F.struct("level", "spell_id")).alias("_s"))
    marked = rows.join(starts, ["class_id", "line"]).withColumn(
        "_start", (F.col("_s.spell_id") == F.col("spell_id")))
    return marked.groupBy("class_id", F.floor((F.col("level") - 1) / 10).cast("int").alias("bracket")).agg(
        F.count_if("_start").alias("new_lines"), F.count_if(~F.col("_start")).alias("upgrades"))


def spell_damage():
    """Direct damage of a spell: minus the sum of its negative hit-point (spa 0) bases, inside the row."""
    neg = F.filter("effects", lambda e: (e["spa"] == 0) & (e["base"] < 0))
    return F.when(F.size(neg) > 0, -F.aggregate(neg, F.lit(0).cast("bigint"), lambda acc, e: acc + e["base"]))


BURST_BUDGETS_S = (6, 12, 18)


def burst_window(spells: DataFrame, budgets=BURST_BUDGETS_S) -> DataFrame:
    """Lower bound of direct damage per class within each time budget: take the class's damage spells
    once each in damage-per-second order (then spell id) while the summed cast time fits.

    Every spell casts for at least 1 ms, so no prefix is longer than max(budget) in ms spells; a
    per-class row_number limit of that size is applied before the running sum (Spark pushes it below
    the shuffle as a group limit)."""
    max_ms = max(budgets) * 1000
    cand = spells.select("spell_id", "class_levels", "cast_ms", "duration_ticks", spell_damage().alias("damage")) \
        .filter((F.col("damage") > 0) & (F.col("cast_ms") > 0) & F.coalesce(F.col("duration_ticks") == 0, F.lit(True)))
    rows = spell_classes(cand, "cast_ms", "damage").withColumn("dps", F.col("damage") / (F.col("cast_ms") / 1000.0))
    order = Window.partitionBy("class_id").orderBy(F.col("dps").desc(), F.col("spell_id").asc())
    top = rows.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= max_ms)
    run = top.withColumn("_t", F.sum("cast_ms").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    classes = spell_classes(spells).select("class_id").distinct()
    grid = classes.withColumn("budget_s", F.explode(F.array(*[F.lit(b) for b in budgets])))
    fit = run.withColumn("budget_s", F.explode(F.array(*[F.lit(b) for b in budgets])))
    fit = fit.filter(F.col("_t") <= F.col("budget_s") * 1000).groupBy("class_id", "budget_s").agg(
        F.count(F.lit(1)).alias("spells"), F.sum("damage").alias("damage"))
    return grid.join(fit, ["class_id", "budget_s"], "left").select(
        "class_id", F.col("budget_s").cast("int"), F.coalesce("spells", F.lit(0)).cast("bigint").alias("spells"),
        F.coalesce("damage", F.lit(0)).cast("bigint").alias("damage"))
