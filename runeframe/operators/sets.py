"""Set operations over the spell-class bridge and the lore systems. Class sets are tiny (16
classes), so pair work is done inside each spell row and then counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import name_key
from ..sources.catalog import spell_classes, valid_class_entries
from .common import array_pairs
from .joins import class_pairs

ALL_CLASSES = 16


def _class_level(entries, class_id: int):
    hit = F.filter(entries, lambda e: e["class_id"] == F.lit(class_id))
    return F.try_element_at(hit, F.lit(1))["level"]


def class_shared_spells(spells: DataFrame, class_a: int, class_b: int, max_level: int | None = None) -> DataFrame:
    """Spells both classes hold, with each level and who gets it first ('a', 'b' or 'same'); no shuffle."""
    entries = valid_class_entries(F.col("class_levels"))
    rows = spells.select("spell_id", _class_level(entries, class_a).alias("level_a"),
                         _class_level(entries, class_b).alias("level_b"))
    cond = F.col("level_a").isNotNull() & F.col("level_b").isNotNull()
    if max_level is not None:
        cond = cond & (F.col("level_a") <= max_level) & (F.col("level_b") <= max_level)
    first = F.when(F.col("level_a") < F.col("level_b"), "a").when(F.col("level_a") > F.col("level_b"), "b") \
        .otherwise("same")
    return rows.filter(cond).select("spell_id", "level_a", "level_b", first.alias("first"))


def class_exclusive_spells(spells: DataFrame) -> DataFrame:
    """Spells held by exactly one class, with that class and level; no shuffle."""
    entries = valid_class_entries(F.col("class_levels"))
    return (spells.select("spell_id", entries.alias("_e")).filter(F.size("_e") == 1)
            .select("spell_id", F.col("_e")[0]["class_id"].alias("class_id"), F.col("_e")[0]["level"].alias("level")))


def class_overlap_matrix(spells: DataFrame) -> DataFrame:
    """Shared spell counts and Jaccard overlap for every pair of present classes (zero included)."""
    cls = F.array_sort(F.transform(valid_class_entries(F.col("class_levels")), lambda e: e["class_id"]))
    shared = (spells.select(F.explode(array_pairs(cls)).alias("p"))
              .groupBy(F.col("p.a").alias("class_a"), F.col("p.b").alias("class_b"))
              .agg(F.count(F.lit(1)).alias("shared")))
    sizes = spell_classes(spells).groupBy("class_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = class_pairs(sizes.select("class_id"))
    out = (pairs.join(shared, ["class_a", "class_b"], "left")
           .join(sizes.select(F.col("class_id").alias("class_a"), F.col("n").alias("na")), "class_a")
           .join(sizes.select(F.col("class_id").alias("class_b"), F.col("n").alias("nb")), "class_b"))
    s = F.coalesce("shared", F.lit(0)).cast("bigint")
    return out.select("class_a", "class_b", s.alias("shared"), (s / (F.col("na") + F.col("nb") - s)).alias("jaccard"))


def spell_sharing_distribution(spells: DataFrame) -> DataFrame:
    """Per class: spells held, and how many are exclusive (1 holder), rare (2-3) or universal (all 16)."""
    holders = F.size(valid_class_entries(F.col("class_levels")))
    rows = spell_classes(spells.withColumn("holders", holders), "holders")
    return rows.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("spells"), F.count_if(F.col("holders") == 1).alias("exclusive"),
        F.count_if(F.col("holders").between(2, 3)).alias("rare"),
        F.count_if(F.col("holders") == ALL_CLASSES).alias("universal"))


def cross_system_terms(lore: DataFrame, min_systems: int = 3) -> DataFrame:
    """Cleaned, lowercased names found in at least ``min_systems`` lore systems, with the sorted system list."""
    names = lore.select(name_key(F.col("name")).alias("name"), "system").filter(F.col("name") != "").distinct()
    return (names.groupBy("name").agg(F.count(F.lit(1)).alias("systems"),
                                      F.array_sort(F.collect_list("system")).alias("system_list"))
            .filter(F.col("systems") >= min_systems))
