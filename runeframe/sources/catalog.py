"""Typed catalog tables built from the raw catalog rows.

The spell catalog stores each spell's class list and effect list as nested arrays. The bridge
tables here flatten them row by row (``explode`` of an array already on the row), so building
them never shuffles: every operator that needs "spell x class" rows derives them in the same
stage as the scan and carries the spell columns it needs along, instead of joining back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import clean_name

MIN_LEVEL, MAX_LEVEL = 1, 125
CLASS_IDS = list(range(16))


def valid_class_entries(class_levels: Column) -> Column:
    """A spell's class entries with a level in 1-125, one per class: when a class is listed more
    than once, its last valid entry wins."""
    valid = F.filter(class_levels, lambda e: e["class_id"].isNotNull() & e["level"].between(MIN_LEVEL, MAX_LEVEL))
    return F.filter(valid, lambda e, i: ~F.exists(F.slice(valid, i + 2, F.greatest(F.size(valid), F.lit(1))),
                                                  lambda later: later["class_id"] == e["class_id"]))


def rejected_class_entries(class_levels: Column) -> Column:
    """Class entries the loader quarantines: null or out-of-range level, or no class id."""
    return F.filter(class_levels, lambda e: e["class_id"].isNull() | e["level"].isNull()
                    | ~e["level"].between(MIN_LEVEL, MAX_LEVEL))


def spell_classes(spells: DataFrame, *carry: str) -> DataFrame:
    """The spell-class bridge: one row per (spell_id, class_id) with the class's level.
    ``carry`` names spell columns to keep on each row (no join back to the spell table)."""
    return (spells.select("spell_id", *carry, F.explode(valid_class_entries(F.col("class_levels"))).alias("_e"))
            .select("spell_id", F.col("_e.class_id").alias("class_id"), F.col("_e.level").alias("level"), *carry))


def spell_effects(spells: DataFrame, *carry: str) -> DataFrame:
    """The spell-effect bridge: one row per effect entry (slot, spa, base)."""
    return (spells.select("spell_id", *carry, F.explode("effects").alias("_f"))
            .select("spell_id", F.col("_f.slot").alias("slot"), F.col("_f.spa").alias("spa"),
                    F.col("_f.base").alias("base"), *carry))


def spell_class_rows(spells: DataFrame) -> DataFrame:
    """The loader's returned rows: (spell_id, class_id, level, name_clean)."""
    return (spell_classes(spells.withColumn("name_clean", clean_name(F.col("name"))), "name_clean")
            .select("spell_id", "class_id", "level", "name_clean"))


def flat_spells(spells: DataFrame) -> DataFrame:
    """The spell table with the nested lists flattened away and the name cleaned."""
    return spells.drop("class_levels", "effects").withColumn("name_clean", clean_name(F.col("name")))


def quarantined_class_entries(spells: DataFrame) -> DataFrame:
    return (spells.select("spell_id", F.explode(rejected_class_entries(F.col("class_levels"))).alias("_e"))
            .select("spell_id", F.col("_e.class_id").alias("class_id"), F.col("_e.level").alias("level"),
                    F.lit("level missing or outside 1-125").alias("reason")))


def load_catalog(spells: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the typed spell tables (``spells``, ``spell_classes``, ``spell_effects``) and the
    quarantined class entries as Parquet under ``out_dir``; return the written paths."""
    paths = {name: f"{out_dir}/{name}" for name in ("spells", "spell_classes", "spell_effects", "quarantine")}
    flat_spells(spells).write.mode("errorifexists").parquet(paths["spells"])
    spell_class_rows(spells).write.mode("errorifexists").parquet(paths["spell_classes"])
    spell_effects(spells).write.mode("errorifexists").parquet(paths["spell_effects"])
    quarantined_class_entries(spells).write.mode("errorifexists").parquet(paths["quarantine"])
    return paths


# ---------------------------------------------------------------- zones

_RANGE = r"^(\d+)\s*-\s*(\d+)$"
_PLUS = r"^(\d+)\+$"
_SINGLE = r"^(\d+)$"


def zone_levels(zones: DataFrame, *carry: str) -> DataFrame:
    """Parse the raw level range text: 'A-B' / 'A - B', 'A+' (A to 125) or 'A'. Anything else,
    reversed ranges and levels outside 1-125 are invalid.
    Columns: zone_id, level_min, level_max, valid, then ``carry``."""
    raw = F.trim(F.col("level_range"))
    lo = (F.when(raw.rlike(_RANGE), F.regexp_extract(raw, _RANGE, 1))
          .when(raw.rlike(_PLUS), F.regexp_extract(raw, _PLUS, 1))
          .when(raw.rlike(_SINGLE), F.regexp_extract(raw, _SINGLE, 1)))
    hi = (F.when(raw.rlike(_RANGE), F.regexp_extract(raw, _RANGE, 2))
          .when(raw.rlike(_PLUS), F.lit(str(MAX_LEVEL)))
          .when(raw.rlike(_SINGLE), F.regexp_extract(raw, _SINGLE, 1)))
    out = zones.select("zone_id", lo.try_cast("int").alias("level_min"), hi.try_cast("int").alias("level_max"),
                       *carry)
    valid = ((F.col("level_min") <= F.col("level_max"))
             & F.col("level_min").between(MIN_LEVEL, MAX_LEVEL) & F.col("level_max").between(MIN_LEVEL, MAX_LEVEL))
    return out.select("zone_id", "level_min", "level_max", F.coalesce(valid, F.lit(False)).alias("valid"), *carry)


def valid_zone_ranges(zones: DataFrame, *carry: str) -> DataFrame:
    """Zones whose range parses and is valid: zone_id, level_min, level_max plus ``carry`` columns."""
    return zone_levels(zones, *carry).filter("valid").drop("valid")


def map_points(zones: DataFrame, with_rejects: bool = False) -> DataFrame:
    """Parse raw map lines 'P x, y, z, r, g, b, size, Label_Text' into labeled points.

    Returns zone_id, line_pos (1-based), label, x, y, z, color ('#rrggbb'). With ``with_rejects``
    every line is returned with an ``ok`` flag instead, for counting rejected lines."""
    lines = zones.select("zone_id", F.posexplode("map_lines").alias("_p", "line")) \
        .withColumn("line_pos", (F.col("_p") + 1).cast("int")).drop("_p")
    is_point = F.col("line").startswith("P ")
    fields = F.split(F.expr("substring(line, 3)"), ",")

    def num(i: int) -> Column:
        return F.trim(F.get(fields, F.lit(i - 1)))

    parsed = lines.select(
        "zone_id", "line_pos", "line",
        F.when(is_point, F.size(fields)).otherwise(0).alias("_n"),
        num(1).try_cast("double").alias("x"), num(2).try_cast("double").alias("y"),
        num(3).try_cast("double").alias("z"),
        num(4).try_cast("int").alias("_r"), num(5).try_cast("int").alias("_g"), num(6).try_cast("int").alias("_b"),
        num(7).try_cast("double").alias("_size"),
        F.when(F.size(fields) >= 8,
               F.regexp_replace(F.trim(F.array_join(F.slice(fields, 8, F.greatest(F.size(fields) - 7, F.lit(1))), ",")),
                                "_", " ")).alias("label"),
    )
    ok = ((F.col("_n") >= 8) & F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
          & F.col("_size").isNotNull()
          & F.col("_r").between(0, 255) & F.col("_g").between(0, 255) & F.col("_b").between(0, 255))
    color = F.lower(F.concat(F.lit("#"), F.lpad(F.hex("_r"), 2, "0"), F.lpad(F.hex("_g"), 2, "0"),
                             F.lpad(F.hex("_b"), 2, "0")))
    parsed = parsed.withColumn("ok", F.coalesce(ok, F.lit(False))).withColumn("color", color)
    if with_rejects:
        return parsed.select("zone_id", "line_pos", "line", "ok")
    return parsed.filter("ok").select("zone_id", "line_pos", "label", "x", "y", "z", "color")


def map_line_rejects(zones: DataFrame) -> DataFrame:
    """Rejected map lines per zone: zone_id, lines, rejected."""
    return (map_points(zones, with_rejects=True).groupBy("zone_id")
            .agg(F.count("*").alias("lines"), F.count_if(~F.col("ok")).alias("rejected")))


def curve_rows(curves: DataFrame) -> DataFrame:
    """The class curve table with one row per (class_id, level, metric). Rows that share that key
    are copies of each other, so any one stands for all; the copies collapse in the partial
    aggregation before the shuffle, so many copies of one key do not meet in one task."""
    return curves.dropDuplicates(["class_id", "level", "metric"])
