"""Page jobs over the stored web captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import extract, pages
from ..operators.search import valid_queries
from ..session import fresh_path
from ..sources.tables import read_table

CAPTURES = "web_captures"


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CAPTURES)


def latest_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh captures as of the newest fetch in the table (one scalar read from the data)."""
    captures = _captures(spark, data_dir)
    as_of = captures.agg(F.max("fetched_at")).first()[0]
    return pages.latest_captures(captures, as_of)


def page_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_screen(_captures(spark, data_dir))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_text(_captures(spark, data_dir))


def page_main_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_main_content(_captures(spark, data_dir))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_links(_captures(spark, data_dir))


def npc_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords that players can say to NPCs, from all captures."""
    return extract.npc_keywords(_captures(spark, data_dir))


def zone_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone connections of the zone pages held against those of the catalog."""
    return extract.zone_adjacency(_captures(spark, data_dir), read_table(spark, data_dir, "zone_catalog"))


def site_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each site's spell pages can be trusted, field by field."""
    stored = read_table(spark, data_dir, "spell_pages").withColumnRenamed("page_id", "capture_id")
    return extract.site_accuracy(extract.extract_spells(stored), read_table(spark, data_dir, "spell_catalog"))


def sectioned_links(spark: SparkSession, data_dir: str) -> DataFrame:
    queries = valid_queries(read_table(spark, data_dir, "search_queries"))
    return pages.sectioned_links(queries, pages.sectioned_link_rows(_captures(spark, data_dir)))


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.resolve_redirects(_captures(spark, data_dir))


def entity_pages(captures: DataFrame) -> DataFrame:
    """Pages to extract: for every URL the newest good capture of the page it leads to, and its kind.

    A URL whose newest capture is a meta-refresh page leads to that page's target (one hop); if the
    target has no good capture, its own newest good one is read. Error and placeholder pages neither
    count as good nor redirect. Returns capture_id (the page read), url (as requested), html, kind."""
    reason, answered = pages.screen_reason(F.col("html")), F.col("status") == 200
    seen = captures.filter(answered).select("url", "fetched_at", "capture_id", reason.alias("reason"),
                                            pages.redirect_target(F.col("html"), F.col("url")).alias("target"))
    good = F.col("reason").isNull()
    usable = seen.filter(good | ((F.col("reason") == "redirect_title") & F.col("target").isNotNull()))
    newest = usable.groupBy("url").agg(
        F.max(F.struct("fetched_at", "capture_id", "target")).alias("last"),
        F.max(F.when(good, F.struct("fetched_at", "capture_id")))["capture_id"].alias("own_id"))
    targets = newest.filter("own_id IS NOT NULL").select(F.col("url").alias("_key"), F.col("own_id").alias("target_id"))
    final = (newest.withColumn("_key", F.coalesce("last.target", "url")).join(targets, "_key", "left")
             .select("url", F.coalesce("target_id", "own_id").alias("capture_id")).filter("capture_id IS NOT NULL"))
    content = captures.select("capture_id", F.col("url").alias("_read_url"), "html")
    return final.join(content, "capture_id").select(
        "capture_id", "url", "html", extract.page_kind(F.col("_read_url"), F.col("html")).alias("kind"))


def _kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    captures = _captures(spark, data_dir)
    return captures.filter(extract.page_kind(F.col("url"), F.col("html")) == kind)


def extract_spell_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_spells(_kind(spark, data_dir, "spell"))


def extract_item_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_items(_kind(spark, data_dir, "item"))


def extract_npc_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_npcs(_kind(spark, data_dir, "npc"))


def extract_zone_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone records with their adjacency edges nested as an array per page."""
    zones, edges = extract.extract_zones(_kind(spark, data_dir, "zone"))
    nested = edges.groupBy("capture_id").agg(F.sort_array(F.collect_list(F.struct("to_id", "to_name"))).alias("edges"))
    return zones.join(nested, "capture_id", "left")


def extract_quest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_quests(_kind(spark, data_dir, "quest"))


def guide_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.guide_steps(_kind(spark, data_dir, "guides"))


def guide_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    places = read_table(spark, data_dir, "zone_catalog").select(F.lower(F.trim("name")).alias("name")).distinct()
    return extract.guide_entities(_kind(spark, data_dir, "guides"), places)


def extract_dialog(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_dialog(_captures(spark, data_dir).filter(F.col("html").isNotNull()))


def extract_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.extract_locations(_captures(spark, data_dir).filter(F.col("html").isNotNull()))


def merge_spell_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog spells merged with the spells read from each spell URL's newest kept page."""
    captures = _captures(spark, data_dir)
    web = extract.extract_spells(entity_pages(captures).filter(F.col("kind") == "spell"))
    text = pages.page_text(captures).select("capture_id", F.col("text").alias("raw_text"))
    return extract.merge_spells(read_table(spark, data_dir, "spell_catalog"), web.join(text, "capture_id", "left"))


def page_entity_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every entity table from the newest kept capture of each URL and write the tables
    under the shared folder; return one row per extracted record (kind, capture_id, url, name)."""
    captures = _captures(spark, data_dir)
    base = fresh_path(spark, "entities")
    # One stored copy, split by kind, so that each extractor reads its own pages only.
    entity_pages(captures).write.partitionBy("kind").parquet(base + "/pages")
    chosen = spark.read.parquet(base + "/pages")
    zones, edges = extract.extract_zones(chosen.filter(F.col("kind") == "zone"))
    tables = {
        "spell": extract.extract_spells(chosen.filter(F.col("kind") == "spell")),
        "item": extract.extract_items(chosen.filter(F.col("kind") == "item")),
        "npc": extract.extract_npcs(chosen.filter(F.col("kind") == "npc")),
        "zone": zones,
        "quest": extract.extract_quests(chosen.filter(F.col("kind") == "quest")),
    }
    for kind, df in tables.items():
        df.write.parquet(f"{base}/{kind}")
    edges.write.parquet(f"{base}/zone_edges")
    out = None
    for kind in tables:
        part = spark.read.parquet(f"{base}/{kind}").select(F.lit(kind).alias("kind"), "capture_id", "url", "name")
        out = part if out is None else out.unionByName(part)
    return out
