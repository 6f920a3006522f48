"""Catalog snapshots (entry id, name and a row fingerprint per system) and their diff, plus the
per-table status report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(df: DataFrame, exclude: tuple[str, ...]) -> F.Column:
    """Hash of all other columns. JSON cuts times to milliseconds, so they go in as text."""
    cols = [F.col(c).cast("string").alias(c) if kind.startswith("timestamp") else F.col(c)
            for c, kind in df.dtypes if c not in exclude]
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def spell_snapshot(spells: DataFrame, snapshot_id: int) -> DataFrame:
    """Snapshot rows of the spell system alone: snapshot_id, system 'spell', id, name, fingerprint."""
    return spells.select(F.lit(snapshot_id).cast("int").alias("snapshot_id"), F.lit("spell").alias("system"),
                         F.col("spell_id").alias("id"), "name",
                         _fingerprint(spells, ("spell_id", "name")).alias("fingerprint"))


def snapshot_rows(spells: DataFrame, zones: DataFrame, lore: DataFrame, snapshot_id: int) -> DataFrame:
    """One row per (system, id) with its name and a fingerprint of every other column. Spells are
    system 'spell', zones 'zone', lore entries their own system; a repeated lore key keeps the row
    with the latest updated_at, then the greatest name (one partial max-aggregation)."""
    sp = spells.select(F.lit("spell").alias("system"), F.col("spell_id").alias("id"), "name",
                       _fingerprint(spells, ("spell_id", "name")).alias("fingerprint"))
    zn = zones.select(F.lit("zone").alias("system"), F.col("zone_id").alias("id"), "name",
                      _fingerprint(zones, ("zone_id", "name")).alias("fingerprint"))
    latest = (lore.groupBy("system", "entry_id")
              .agg(F.max(F.struct("updated_at", "name", "text")).alias("_l"))
              .select("system", "entry_id", "_l.updated_at", "_l.name", "_l.text"))
    lo = latest.select("system", F.col("entry_id").alias("id"), "name",
                       _fingerprint(latest, ("system", "entry_id", "name")).alias("fingerprint"))
    return (sp.unionByName(zn).unionByName(lo)
            .select(F.lit(snapshot_id).cast("int").alias("snapshot_id"), "system", "id", "name", "fingerprint"))


def save_snapshot(rows: DataFrame, path: str) -> None:
    """Append a snapshot to ``path``, partitioned by snapshot_id (a rerun replaces that partition only)."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_id").parquet(path))


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Entries added, removed, renamed (name differs) or modified (same name, fingerprint differs)."""
    o = old.select("system", "id", F.col("name").alias("old_name"), F.col("fingerprint").alias("_of"))
    n = new.select("system", "id", F.col("name").alias("new_name"), F.col("fingerprint").alias("_nf"))
    j = o.join(n, ["system", "id"], "full")
    change = (F.when(F.col("_of").isNull(), "added").when(F.col("_nf").isNull(), "removed")
              .when(~F.col("old_name").eqNullSafe(F.col("new_name")), "renamed")
              .when(F.col("_of") != F.col("_nf"), "modified"))
    return j.withColumn("change", change).filter(F.col("change").isNotNull()) \
        .select("system", "id", "change", "old_name", "new_name")


def snapshot_summary(diff: DataFrame) -> DataFrame:
    """Per-system counts of each change kind."""
    return diff.groupBy("system").agg(*[F.count_if(F.col("change") == c).alias(c)
                                        for c in ("added", "removed", "renamed", "modified")])


def table_status(tables: dict[str, DataFrame], split_by_system: tuple[str, ...] = ("lore_texts",)) -> DataFrame:
    """Rows and distinct keys per table. The key is the first column. Tables in ``split_by_system`` are
    reported per system, with the distinct ``entry_id`` values of each."""
    parts = []
    for name, df in tables.items():
        key = df.columns[0]
        if name in split_by_system:
            g = df.groupBy("system").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("entry_id").alias("keys"))
            parts.append(g.select(F.lit(name).alias("table_name"), "system", "rows", "keys"))
        else:
            g = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("keys"))
            parts.append(g.select(F.lit(name).alias("table_name"), F.lit(None).cast("string").alias("system"),
                                  "rows", "keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_shares(name: str, df: DataFrame) -> DataFrame:
    """Share of nulls in every column of one table: table_name, column, null_share."""
    total = F.count(F.lit(1))
    row = df.agg(*[(F.count_if(F.col(c).isNull()) / total).alias(c) for c in df.columns])
    return row.select(F.lit(name).alias("table_name"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("null_share")) for c in df.columns])).alias("x")) \
        .select("table_name", "x.column", "x.null_share")
