"""Catalog jobs on small rows built here, including one name line that holds most spells."""

import re

from pyspark.sql import functions as F

from runeframe.operators import joins, windows

ROMAN = ["ii", "iii", "iv", "v", "vi", "vii", "viii", "ix", "x"]


def line_and_rank(name: str):
    key = re.sub(r"\s+", " ", name.strip()).lower()
    m = re.search(r" (rk\. ii|rk\. iii|viii|vii|iii|ii|iv|vi|ix|v|x|[2-9]|[1-9][0-9])$", key)
    if not m:
        return key, 1
    s = m.group(1)
    rank = {"rk. ii": 2, "rk. iii": 3}.get(s) or (int(s) if s.isdigit() else ROMAN.index(s) + 2)
    return key[: m.start()], rank


def test_name_lines_with_a_hot_line(spark):
    names = [f"Fire Bolt {i}" for i in range(2, 60)] + ["Fire Bolt", "  FIRE   bolt Rk. II", "Ice Comet", "Ice Comet IV",
                                                        "Heal 100", "Gate"]
    rows = [(1000 - i, n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "spell_id long, name string").repartition(5)
    got = {r.spell_id: (r.line, r.rank, r.line_size, r.line_pos) for r in windows.spell_name_lines(df).collect()}
    parsed = {sid: line_and_rank(n) for sid, n in rows}
    want = {}
    for sid, (line, rank) in parsed.items():
        members = sorted((r, s) for s, (ln, r) in parsed.items() if ln == line)
        want[sid] = (line, rank, len(members), members.index((rank, sid)) + 1)
    assert got == want


def test_outgrown_spells_name_the_strongest_later_one(spark):
    schema = ("spell_id long, name string, class_levels array<struct<class_id int, level int>>, "
              "effects array<struct<slot int, spa int, base bigint>>")
    spell = lambda spell_id, name, level, base: (spell_id, name, [(1, level)], [(1, 0, base)])
    rows = [spell(1, "Fire Bolt", 5, -10), spell(2, "Fire Bolt II", 5, -30), spell(3, "Fire Bolt III", 20, -20),
            spell(4, "Fire Bolt IV", 40, -25), spell(5, "Gate", 10, 1), spell(6, None, 1, 1), spell(7, None, 2, 5)]
    rows += [spell(100 + i, "Fire Bolt V", 40, -1) for i in range(500)]
    got = {r.spell_id: (r.superseded_by, r.successor_level, r.successor_magnitude)
           for r in joins.obsolete_spells(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (4, 40, 25), 3: (4, 40, 25)}


def test_timer_peers_come_in_blocks_that_compress(spark):
    spells = spark.range(2000).select(F.col("id").alias("spell_id"), F.lit(7).alias("timer_id"))
    pairs = joins.timer_peers(spells)
    assert pairs.distinct().count() == 2000 * 1999
    assert len({r.peer_id for r in pairs.take(10_000)}) < 1000


def test_faction_pairs_are_not_shuffled(spark, capsys):
    mods = spark.createDataFrame([(1, "race", 1, 5), (2, "Race", 1, 5)], "faction_id long, kind string, key_id long, value int")
    joins.faction_neighbors(mods).explain()
    assert "keys=[a_id" not in capsys.readouterr().out


def test_faction_neighbors_with_more_keys_than_compared_at_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "KEY_WORDS", 1)
    held = {f: {k for k in range(150) if k % f == 0} for f in (2, 3, 5, 70, 149)} | {9: {151}}
    mods = spark.createDataFrame([(f, "race", k, 1) for f, keys in held.items() for k in keys], "faction_id long, kind string, key_id long, value int")
    got = {(r.a_id, r.b_id): (r.shared, r.a_degree, r.b_degree, round(r.density, 9)) for r in joins.faction_neighbors(mods).collect()}
    degree = {f: sum(bool(held[f] & held[g]) for g in held if g != f) for f in held}
    assert got == {(a, b): (len(held[a] & held[b]), degree[a], degree[b], round(len(held[a] & held[b]) / len(held[a] | held[b]), 9))
                   for a in held for b in held if a < b and held[a] & held[b]}
