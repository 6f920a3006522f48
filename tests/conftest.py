import os
import tempfile

import duckdb
import pytest

from runeframe.session import build_session

TABLES = ("spell_catalog", "zone_catalog", "faction_mods", "creation_rules", "class_curves", "overseer_agents",
          "overseer_quests", "lore_texts", "web_captures", "search_queries", "source_hits", "client_log")


def data_root() -> str:
    # the folder holding sf0.001, sf0.01 and sf0.1 comes from the environment only
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="runeframe-tests-")
    session = build_session("local[4]", app="runeframe-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalize_rows(rows, digits: int = 9):
    def norm(v):
        if isinstance(v, float):
            return round(v, digits)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)
