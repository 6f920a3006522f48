"""Cases that earlier versions of these operators got wrong, on small rows made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from runeframe.operators import aggregates, extract, filters, logs
from runeframe.operators.pages import main_content
from runeframe.sources.catalog import map_line_rejects
from runeframe.sources.snapshots import snapshot_rows


def test_fingerprints_tell_microseconds_apart(spark):
    spells = spark.createDataFrame([], "spell_id long, name string, mana int")
    zones = spark.createDataFrame([], "zone_id long, name string")

    def fingerprint(at):
        lore = spark.createDataFrame([("aa", 1, "n", "t", at)], "system string, entry_id long, name string, text string, updated_at timestamp")
        return snapshot_rows(spells, zones, lore, 1).first().fingerprint

    assert fingerprint(datetime(2026, 3, 1, 0, 0, 0, 1)) != fingerprint(datetime(2026, 3, 1, 0, 0, 0, 2))


def test_coordinates_keep_their_first_number(spark):
    texts = ["spawns at (499.1, -650.0, -7.7)", "Location: (1, 2, 3)", "Your Location is 5.5, -6", "see 1, 2, 3, 4", "pays 10, 20", "go to 12, -34"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", extract.coordinates(F.col("t")).alias("c")).orderBy("i").collect()
    assert [r.c and (r.c.x, r.c.y, r.c.z) for r in rows] == [
        (499.1, -650.0, -7.7), (1.0, 2.0, 3.0), (5.5, -6.0, None), None, None, (12.0, -34.0, None)]


def test_main_content_needs_the_whole_id(spark):
    html = '<div id="content-nav">menu</div><div data-id="content">no</div><div class="x" id="content">text</div>'
    assert spark.createDataFrame([(html,)], "h string").select(main_content(F.col("h")).alias("m")).first().m == "text"


def test_speech_is_ordered_by_speaker(spark):
    text = "Guard Osric says, 'One' Old Tobin says, 'Don't go' You say, 'Hail' Guard Osric says, 'Two' You say, 'one'"
    rows = spark.createDataFrame([(text,)], "t string").select(extract.dialog_entries(F.col("t"), F.lit("Old Tobin")).alias("d")).first().d
    assert [(r.speaker, r.text) for r in rows] == [("player", "Hail"), ("player", "one"), ("npc", "Don't go"), ("npc", "Two")]


def test_themes_of_several_words(spark):
    lore = spark.createDataFrame([("aa", 1, "The Plane of Fear waits"), ("aa", 2, "a plane of fearsome birds"), ("aa", 3, None)],
                                 "system string, entry_id long, text string")
    themes = spark.createDataFrame([(1, "planes", "plane of fear")], "pos int, theme string, keyword string")
    assert {(r.theme, r.entries) for r in aggregates.lore_keyword_classify(lore, themes).collect()} == {("planes", 1), (None, 2)}


def test_items_without_an_article(spark):
    page = spark.createDataFrame([(1, "<p>Collect 4 bone chips. Loot Rusty Dagger. Give him the sword.</p>")], "capture_id long, html string")
    got = [(r.name, r.quantity) for r in extract.guide_entities(page).filter("kind = 'item'").orderBy("pos").collect()]
    assert got == [("bone chips", 4), ("Rusty Dagger", None)]


def test_requests_without_a_spell_are_reported(spark):
    requests = spark.createDataFrame([(1, 5, None), (2, None, "x"), (3, None, None)], "req_id long, spell_id long, name string")
    assert [r.req_id for r in filters.rejected_requests(requests).collect()] == [3]


def test_drop_rates(spark):
    events = spark.createDataFrame([
        ("a", "loot", "Z", "A Rat", "Tail"), ("b", "loot", "Z", "a rat ", "tail"), ("b", "loot", "Z", "a rat", "Fur"), ("a", "kill", "Z", "a rat", None),
        ("a", "kill", "Z", "A Rat", None), ("a", "kill", None, "a rat", None), ("a", "loot", None, "a bat", "wing"), ("a", "quest", "Z", "a rat", "tail")],
        "log_file string, event_type string, zone string, npc string, item string")
    assert {tuple(r) for r in logs.drop_table(events).collect()} == {
        ("Z", "a rat", "tail", 2, 2, 1.0, 2), ("Z", "a rat", "fur", 1, 2, 0.5, 1), (None, "a bat", "wing", 1, 0, None, 1)}


def test_rejected_map_lines_are_counted(spark):
    lines = ["P 1, 2, 3, 0, 0, 0, 2, Old_Gate", "P 1, 2", "", "L 1, 2, 3", "P x, 2, 3, 0, 0, 0, 2, Gate"]
    zones = spark.createDataFrame([(1, lines), (2, lines[:1])], "zone_id long, map_lines array<string>")
    assert {tuple(r) for r in map_line_rejects(zones).collect()} == {(1, 5, 4), (2, 1, 0)}


def test_seated_companions_add_what_the_group_lacks(spark):
    able = spark.createDataFrame([(1, ["damage"], 50), (2, ["healing", "pets"], 90), (3, ["healing", "pets"], 80), (4, ["buffs"], 10)],
                                 "class_id int, fams array<string>, total_score long")
    got = {r.companion: (r.adds, r.added, r.seat) for r in aggregates.seat_companions(able, 3).filter("anchor = 1").collect()}
    assert got == {2: (["healing", "pets"], 2, 2), 4: (["buffs"], 1, 3), 3: ([], 0, None)}
