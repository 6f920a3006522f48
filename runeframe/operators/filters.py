"""Lookups and filters over the catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_space
from ..sources.catalog import spell_classes, valid_class_entries, valid_zone_ranges

SPELL_DIMENSIONS = ("category", "subcategory", "target", "resist", "skill", "expansion")
SPELL_RANGE_COLUMNS = ("cast_ms", "recast_ms", "recovery_ms", "duration_ticks", "spell_range", "ae_range",
                       "mana", "endurance", "push_back")


def spell_lookup(spells: DataFrame, requests: DataFrame) -> DataFrame:
    """Batch lookup. ``requests`` has (req_id, spell_id, name); an id wins over a name, names match
    trimmed and lowercased, misses are kept with found=false. Requests with neither are not looked up.
    Returns req_id, spell_id, name, found."""
    by_id = (requests.filter(F.col("spell_id").isNotNull()).select("req_id", F.col("spell_id").alias("_want"))
             .join(spells.select(F.col("spell_id").alias("_want"), "spell_id", "name"), "_want", "left")
             .drop("_want"))
    catalog_names = spells.select("spell_id", "name", F.lower(trim_space(F.col("name"))).alias("_key"))
    by_name = (requests.filter(F.col("spell_id").isNull() & F.col("name").isNotNull())
               .select("req_id", F.lower(trim_space(F.col("name"))).alias("_key"))
               .join(catalog_names, "_key", "left").drop("_key"))
    return (by_id.unionByName(by_name)
            .select("req_id", "spell_id", "name", F.col("spell_id").isNotNull().alias("found")))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Lookup requests that name no spell: neither an id nor a name."""
    return requests.filter(F.col("spell_id").isNull() & F.col("name").isNull()).select("req_id")


def _text_equal(col: str, value: str):
    return F.lower(F.trim(F.col(col))) == value.strip().lower()


def spell_filter(spells: DataFrame, class_id: int | None = None, level: int | None = None,
                 min_level: int | None = None, max_level: int | None = None, beneficial: bool | None = None,
                 target: str | None = None, resist: str | None = None, category: str | None = None,
                 subcategory: str | None = None, name: str | None = None, spa: int | None = None) -> DataFrame:
    """Spells meeting an AND of the given criteria; a null field fails any criterion on it.

    Level criteria use the class's level when ``class_id`` is given, else any class's level.
    Returns spell_id, class_id (null without a class criterion), level (the class's), name."""
    cond = F.lit(True)
    if beneficial is not None:
        cond = cond & (F.col("beneficial") == F.lit(beneficial))
    for col, value in (("target", target), ("resist", resist), ("category", category), ("subcategory", subcategory)):
        if value is not None:
            cond = cond & _text_equal(col, value)
    if name is not None:
        cond = cond & F.lower(F.col("name")).contains(name.lower())
    if spa is not None:
        cond = cond & F.exists("effects", lambda e: e["spa"] == F.lit(spa))
    lo, hi = (level, level) if level is not None else (min_level, max_level)

    def level_ok(col):
        ok = F.lit(True)
        if lo is not None:
            ok = ok & (col >= lo)
        if hi is not None:
            ok = ok & (col <= hi)
        return ok

    candidates = spells.filter(F.coalesce(cond, F.lit(False)))
    if class_id is not None:
        rows = spell_classes(candidates, "name").filter(F.col("class_id") == class_id)
        return rows.filter(level_ok(F.col("level"))).select("spell_id", "class_id", "level", "name")
    if lo is not None or hi is not None:
        candidates = candidates.filter(F.exists(valid_class_entries(F.col("class_levels")),
                                                lambda e: level_ok(e["level"])))
    return candidates.select("spell_id", F.lit(None).cast("int").alias("class_id"),
                             F.lit(None).cast("int").alias("level"), "name")


def spell_range_filter(spells: DataFrame, column: str, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """Spells whose ``column`` is non-null and within [lo, hi]. Returns spell_id, value (double)."""
    if column not in SPELL_RANGE_COLUMNS:
        raise ValueError(f"column must be one of {SPELL_RANGE_COLUMNS}")
    if lo is None and hi is None:
        raise ValueError("give at least one bound")
    value = F.col(column).cast("double")
    cond = value.isNotNull()
    if lo is not None:
        cond = cond & (value >= lo)
    if hi is not None:
        cond = cond & (value <= hi)
    return spells.filter(cond).select("spell_id", value.alias("value"))


def spells_with_effect(spells: DataFrame, spa: int, min_abs: int | None = None) -> DataFrame:
    """Spells with an effect of type ``spa`` (and |base| >= min_abs when given), computed inside each
    row: slots counts such effects, best is their largest |base|."""
    def hit(e):
        ok = e["spa"] == F.lit(spa)
        if min_abs is not None:
            ok = ok & (F.abs(e["base"]) >= F.lit(min_abs))
        return F.coalesce(ok, F.lit(False))

    hits = F.filter("effects", hit)
    return (spells.select("spell_id", hits.alias("_h")).filter(F.size("_h") > 0)
            .select("spell_id", F.size("_h").cast("bigint").alias("slots"),
                    F.array_max(F.transform("_h", lambda e: F.abs(e["base"]))).alias("best")))


def lore_text_search(lore: DataFrame, query: str | None) -> DataFrame:
    """Case-insensitive substring search over lore names and texts; '' or '*' lists everything.
    Returns distinct system, entry_id, name, in_name."""
    q = (query or "").strip().lower()
    if q in ("", "*"):
        return lore.select("system", "entry_id", "name", F.lit(True).alias("in_name")).distinct()
    in_name = F.coalesce(F.lower(F.col("name")).contains(q), F.lit(False))
    in_text = F.coalesce(F.lower(F.col("text")).contains(q), F.lit(False))
    return lore.filter(in_name | in_text).select("system", "entry_id", "name", in_name.alias("in_name")).distinct()


def zones_for_level(zones: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Zones whose valid level range overlaps [lo, hi] (defaults 0 and 999; giving neither is an error)."""
    if lo is None and hi is None:
        raise ValueError("give lo, hi or both")
    lo = 0 if lo is None else lo
    hi = 999 if hi is None else hi
    return (valid_zone_ranges(zones, "name")
            .filter((F.col("level_min") <= hi) & (F.col("level_max") >= lo))
            .select("zone_id", "name", "level_min", "level_max"))


def spell_dimensions(spells: DataFrame, column: str) -> DataFrame:
    """Distinct stored values of a spell dimension (null its own row) with spell counts."""
    if column not in SPELL_DIMENSIONS:
        raise ValueError(f"column must be one of {SPELL_DIMENSIONS}")
    return spells.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("spells"))
