"""Reading the stored Parquet tables.

Every table lives as ``<data_dir>/<name>.parquet``. Readers return lazy DataFrames, so the
columns a job selects and the filters it applies are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CATALOG_TABLES = ("spell_catalog", "zone_catalog", "faction_mods", "creation_rules", "class_curves",
                  "overseer_agents", "overseer_quests", "lore_texts")
PAGE_TABLES = ("web_captures",)
SEARCH_TABLES = ("search_queries", "source_hits")
LOG_TABLES = ("client_log",)
ALL_TABLES = CATALOG_TABLES + PAGE_TABLES + SEARCH_TABLES + LOG_TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one stored table."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Attribute access to the stored tables of one data folder: ``Tables(spark, d).spell_catalog``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
