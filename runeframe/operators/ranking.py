"""Top-k and best-choice operators. Per-group top-k is a row_number filter, which Spark turns into a
partial group limit below the shuffle, so only k rows per group and task are exchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.catalog import spell_classes
from .joins import faction_modifiers
from .windows import spell_damage

TOP_COLUMNS = ("mana", "endurance", "cast_ms", "recast_ms", "duration_ticks")


def top_spells(spells: DataFrame, column: str, k: int, per_class: bool = False) -> DataFrame:
    """The k spells with the largest ``column`` (ties to the smaller spell id), overall or per class."""
    if column not in TOP_COLUMNS:
        raise ValueError(f"column must be one of {TOP_COLUMNS}")
    base = spells.filter(F.col(column).isNotNull())
    if per_class:
        rows = spell_classes(base, column)
        w = Window.partitionBy("class_id").orderBy(F.col(column).desc(), F.col("spell_id").asc())
    else:
        rows = base.select(F.lit(None).cast("int").alias("class_id"), "spell_id", column)
        w = Window.orderBy(F.col(column).desc(), F.col("spell_id").asc())
    return (rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("class_id", F.col("rank").cast("int"), "spell_id", F.col(column).cast("bigint").alias("value")))


def spell_efficiency_rank(spells: DataFrame, k: int = 10) -> DataFrame:
    """Per class, the k direct-damage spells with the most damage per mana (ties to the smaller id).
    Candidates: mana > 0, no duration, at least one negative hit-point effect."""
    cand = spells.select("spell_id", "class_levels", "mana", "duration_ticks", spell_damage().alias("damage")) \
        .filter((F.col("mana") > 0) & F.col("damage").isNotNull()
                & F.coalesce(F.col("duration_ticks") == 0, F.lit(True)))
    rows = spell_classes(cand, "damage", "mana").withColumn("ratio", F.col("damage") / F.col("mana"))
    w = Window.partitionBy("class_id").orderBy(F.col("ratio").desc(), F.col("spell_id").asc())
    return (rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("class_id", F.col("rank").cast("int"), "spell_id", "damage", "mana", "ratio"))


def spell_rate_rank(spells: DataFrame, k: int = 10) -> DataFrame:
    """Per class and metric, the k best spells (ties to the smaller id).

    Spells without a duration are rated by healing per mana and per second of casting, and by damage
    per second of casting and of a full cycle (cast and reuse time); lasting ones by total damage and
    total damage per mana. A spell counts where both its amount and the divisor are above 0.
    Rates are worked out inside the spell row. Returns class_id, metric, rank, spell_id, value."""
    whole = lambda name: F.col(name).cast("bigint")
    healing = F.aggregate(F.filter("effects", lambda e: (e["spa"] == 0) & (e["base"] > 0)), F.lit(0).cast("bigint"),
                          lambda total, e: total + e["base"])
    instant, lasting = F.coalesce(F.col("duration_ticks") == 0, F.lit(True)), F.col("duration_ticks") > 0
    dot = F.col("damage") * whole("duration_ticks")
    rates = [("heal_per_mana", instant, F.col("healing"), whole("mana")),
             ("heal_per_second", instant, 1000 * F.col("healing"), whole("cast_ms")),
             ("damage_per_second", instant, 1000 * F.col("damage"), whole("cast_ms")),
             ("damage_per_cycle", instant, 1000 * F.col("damage"), whole("cast_ms") + whole("recast_ms")),
             ("dot_total", lasting, dot, F.lit(1)),
             ("dot_per_mana", lasting, dot, whole("mana"))]
    rated = F.array(*[F.struct(F.lit(metric).alias("metric"), F.when(fits & (amount > 0) & (divisor > 0), amount / divisor).alias("value"))
                      for metric, fits, amount, divisor in rates])
    rows = (spells.withColumn("damage", spell_damage()).withColumn("healing", healing)
            .select("spell_id", "class_levels", F.explode(F.filter(rated, lambda x: x["value"].isNotNull())).alias("rate"))
            .select("spell_id", "class_levels", "rate.metric", "rate.value"))
    best = Window.partitionBy("class_id", "metric").orderBy(F.col("value").desc(), "spell_id")
    return (spell_classes(rows, "metric", "value").withColumn("rank", F.row_number().over(best).cast("int"))
            .filter(F.col("rank") <= k).select("class_id", "metric", "rank", "spell_id", "value"))


def best_deity(rules: DataFrame, mods: DataFrame) -> DataFrame:
    """For each race, the allowed deity with the greatest and the least net standing (race plus deity
    modifiers summed over all factions), ties to the smaller deity id.

    The modifiers reduce to one net value per (kind, key) first, so the join is between two small
    aggregated tables."""
    m = faction_modifiers(mods).groupBy("kind", "key_id").agg(F.sum("value").alias("v"))
    race_net = m.filter(F.col("kind") == "race").select(F.col("key_id").alias("race_id"), F.col("v").alias("rv"))
    deity_net = m.filter(F.col("kind") == "deity").select(F.col("key_id").alias("deity_id"), F.col("v").alias("dv"))
    pairs = rules.select("race_id", "deity_id").distinct()
    net = (pairs.join(race_net, "race_id", "left").join(deity_net, "deity_id", "left")
           .select("race_id", "deity_id",
                   (F.coalesce("rv", F.lit(0)) + F.coalesce("dv", F.lit(0))).cast("bigint").alias("net")))
    return net.groupBy("race_id").agg(
        F.max_by("deity_id", F.struct("net", -F.col("deity_id"))).alias("best_deity"),
        F.max("net").alias("best_net"),
        F.min_by("deity_id", F.struct("net", "deity_id")).alias("worst_deity"),
        F.min("net").alias("worst_net"))
