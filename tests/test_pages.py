"""Page jobs on small captures built here."""

import datetime as dt
import time

from runeframe.operators import extract, pages
from runeframe.plans.pages import entity_pages

T0 = dt.datetime(2026, 4, 1, 12, 0, 0)
SCHEMA = "capture_id long, url string, fetched_at timestamp_ntz, status int, html string"


def captures(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_text_and_entities(spark):
    html = ("<html><head><title>A &amp; B :: site</title><script>var x = '<b>';</script><style>p{}</style></head>"
            "<body><p>x&amp;lt;y&nbsp;&quot;q&quot; &#39;s&#39; &#65;&#x42;&#X43; café</p>\n\n<br>end</body></html>")
    df = captures(spark, [(1, "https://s.example/page/1", T0, 200, html), (2, "u", T0, 200, None)])
    got = {r.capture_id: (r.text, r.chars) for r in pages.page_text(df).collect()}
    assert got == {1: ('A & B :: sitex<y "q" \'s\' ABC café end', 37)}
    main = {r.capture_id: (r.title, r.content) for r in pages.page_main_content(df).collect()}
    assert main[1] == ("A & B", 'x<y "q" \'s\' ABC café end')


def test_main_content_skips_elements_that_are_cut_off(spark):
    rows = [(1, "u", T0, 200, "<title>No end<body><main>first</main><div id=content>cut off"), (2, "u", T0, 200, "a<b>b</b>c")]
    got = {r.capture_id: (r.title, r.content) for r in pages.page_main_content(captures(spark, rows)).collect()}
    assert got == {1: (None, "first"), 2: (None, "a b c")}


def test_screen_reasons(spark):
    rows = [(1, "u1", T0, 200, None), (2, "u2", T0, 200, "<p>This DOMAIN IS PARKED</p>"),
            (3, "u3", T0, 200, "<title> Redirecting to x</title>"), (4, "u4", T0, 200, "Bandwidth Limit Exceeded"),
            (5, "u5", T0, 200, "<h1>Page Not Found</h1>"), (6, "u6", T0, 200, "<h1>Fine</h1>"),
            (7, "u7", T0, None, "<h1>Fine</h1>"), (8, "u8", T0, 200, "")]
    got = {r.capture_id: (r.reason, r.keep) for r in pages.page_screen(captures(spark, rows)).collect()}
    assert got == {1: ("missing", False), 2: ("parked", False), 3: ("redirect_title", False), 4: ("bandwidth", False),
                   5: ("not_found", False), 6: (None, True), 7: (None, False), 8: ("missing", False)}


def test_links_first_per_id_and_cap(spark):
    links = "".join(f'<a href="/spell/{i % 25}">Spell {i}</a>' for i in range(40))
    html = f'<a href="https://x.example/item/7?ref=1">Sword</a><a href="/npc/3">ab</a><a href="/guide/9">Guide</a>{links}'
    got = pages.page_links(captures(spark, [(1, "https://x.example/lists/1", T0, 200, html)])).orderBy("pos").collect()
    assert len(got) == 20
    assert (got[0].type, got[0].id, got[0].name) == ("item", 7, "Sword")
    assert [r.id for r in got[1:4]] == [0, 1, 2]


def test_redirects_one_hop(spark):
    rows = [(1, "https://a.example/spell/1", T0, 200, '<meta http-equiv="refresh" content="0; url=/spell/2">'),
            (2, "https://a.example/spell/2", T0, 200, '<meta http-equiv="refresh" content="0; url=3">'),
            (3, "https://a.example/spell/2", T0 + dt.timedelta(minutes=1), 200, "new"),
            (4, "https://a.example/spell/3", T0, 200, "x"), (5, "not a url", T0, 200, '<meta http-equiv="refresh" content="0;url=/a">')]
    got = {r.capture_id: (r.target, r.resolved_id, r.final_id) for r in pages.resolve_redirects(captures(spark, rows)).collect()}
    assert got[1] == ("https://a.example/spell/2", 3, 3)
    assert got[2] == ("https://a.example/spell/3", 4, 4)
    assert got[4] == (None, None, 4)
    assert got[5] == (None, None, 5)


def test_latest_captures(spark):
    rows = [(1, "https://A.example/x", T0 - dt.timedelta(minutes=5), 200, "a"),
            (2, "https://A.example/x", T0 - dt.timedelta(minutes=5), 200, "b"),
            (3, "https://A.example/x", T0 - dt.timedelta(minutes=20), 200, "c"),
            (4, "bad url", T0, 200, "d"), (5, "https://b.example/y", T0, 500, "e")]
    got = {r.url: (r.capture_id, r.host, r.age_s) for r in pages.latest_captures(captures(spark, rows), T0).collect()}
    assert got == {"https://A.example/x": (2, "a.example", 300), "bad url": (4, "unknown", 0)}


def test_item_ratio_and_heroic_stats(spark):
    html = ('<div class="item"><h1>Blade</h1><p>Slot: PRIMARY<br>AC: 5 DMG: 10 Delay: 3<br>STR: +11 Heroic STR: +2'
            '<br>WT: 1.5 Required level: 46<br>Class: WAR PAL</p><p>Dropped by: a rat, a bat, a rat</p></div>')
    r = extract.extract_items(captures(spark, [(1, "https://x.example/item/1", T0, 200, html)])).first()
    assert (r.damage, r.delay, r.ratio, r.weight, r.required_level) == (10, 3, 3.33, 1.5, 46)
    assert r.stats == {"STR": 11} and r.heroic_stats == {"STR": 2}
    assert r.classes == ["WAR", "PAL"] and r.droppers == ["a rat", "a bat"]


def test_locations_priority(spark):
    rows = [(1, "u", T0, 200, "<p>at 5, 6 and loc(1.5, -2, 3)</p>"), (2, "u", T0, 200, "<p>Your Location is 10, 20</p>"),
            (3, "u", T0, 200, "<p>(+12, -34)</p>"), (4, "u", T0, 200, "<p>none</p>")]
    got = {r.capture_id: (r.format, r.x, r.y, r.z) for r in extract.extract_locations(captures(spark, rows)).collect()}
    assert got == {1: ("loc", 1.5, -2.0, 3.0), 2: ("location", 10.0, 20.0, None), 3: ("signed", 12.0, -34.0, None)}


def test_dialog_dedup_order(spark):
    html = "<p>You say, 'Hail'</p><p>Old Tobin says, 'Welcome back'</p><p>Guard Osric says, 'hail'</p>"
    rows = extract.extract_dialog(captures(spark, [(1, "u", T0, 200, "<h1>Old Tobin</h1>" + html)])).orderBy("pos").collect()
    assert [(r.speaker, r.text) for r in rows] == [("player", "Hail"), ("npc", "Welcome back")]


def test_sectioned_links_every_word(spark):
    html = ('<div id="content"><h2>Thornwilds</h2><a href="/spell/1">Minor Surge</a><a href="/item/2">Grim Bolt</a>'
            '<h2>Coast</h2><a href="/spell/3">Minor Ward</a><a href="/spell/3">Minor Ward</a></div>')
    caps = captures(spark, [(1, "https://x.example/lists/1", T0, 200, html)])
    queries = spark.createDataFrame([(1, "minor"), (2, "thornwilds surge"), (3, "coast 3")], "query_id long, normalized string")
    got = sorted((r.query_id, r.section, r.type, r.id) for r in
                 pages.sectioned_links(queries, pages.sectioned_link_rows(caps)).collect())
    assert got == [(1, "Coast", "spell", 3), (1, "Thornwilds", "spell", 1), (2, "Thornwilds", "spell", 1),
                   (3, "Coast", "spell", 3)]


def test_sectioned_links_are_not_sorted_once_found(spark, capsys):
    """The first matching link per href wins, the same address under other words before it or not, and
    no window or aggregation runs on the links found."""
    html = ('<h2>North</h2><a href="/spell/1">Old Ward</a><a href="/spell/1">Minor Ward</a><a href="/spell/1">Minor Surge</a>'
            '<h2>South</h2><a href="/spell/1">Minor Ward</a>')
    caps = captures(spark, [(1, "u", T0, 200, html), (2, "v", T0, 200, html)])
    queries = spark.createDataFrame([(1, "minor"), (2, "ward"), (3, "minor"), (4, "south")], "query_id long, normalized string")
    found = pages.sectioned_links(queries, pages.sectioned_link_rows(caps))
    first = {1: ("North", "Minor Ward"), 2: ("North", "Old Ward"), 3: ("North", "Minor Ward"), 4: ("South", "Minor Ward")}
    assert sorted((r.query_id, r.capture_id, r.section, r.name) for r in found.collect()) == [(q, c, *first[q]) for q in first for c in (1, 2)]
    found.explain()
    steps = [line.strip(" +-:*()0123456789") for line in capsys.readouterr().out.splitlines()]
    last_join = next(i for i, step in enumerate(steps) if step.startswith("SortMergeJoin"))
    assert not any(step.startswith(("Window", "Exchange", "Sort ")) for step in steps[:last_join])


def test_entity_pages_follow_the_hop_before_screening(spark):
    later = T0 + dt.timedelta(hours=1)
    hop = '<title>Redirecting</title><meta http-equiv="refresh" content="0; url={}">'
    site = "https://s.example"
    rows = [(1, f"{site}/old", T0, 200, hop.format("/new")), (2, f"{site}/new", T0, 200, "<h1>Good</h1>"),
            (3, f"{site}/new", later, 200, "<h1>Page Not Found</h1>"), (4, f"{site}/new", later, 500, "<h1>Fine</h1>"),
            (5, f"{site}/gone", T0, 404, hop.format("/new")), (6, f"{site}/lost", T0, 200, "<h1>Kept</h1>"),
            (7, f"{site}/lost", later, 200, hop.format("/nowhere")), (8, f"{site}/loop", T0, 200, hop.format("/loop")),
            (9, f"{site}/none", T0, 200, None)]
    got = {r.url.removeprefix(site): r.capture_id for r in entity_pages(captures(spark, rows)).collect()}
    assert got == {"/old": 2, "/new": 2, "/lost": 6}


def test_link_names_lose_line_breaks(spark):
    html = '<a href="/npc/1">\n ab\n</a><a href="/npc/2">\n <b>Old</b> Tobin\t</a>'
    assert [(r.id, r.name) for r in pages.page_links(captures(spark, [(1, "u", T0, 200, html)])).collect()] == [(2, "Old Tobin")]


def test_redirect_paths_are_folded(spark):
    base = "https://a.example/x/y/z?q=/../1"
    targets = {"../../t": "/t", "/a/../b": "/b", "../../../../t": "/t", "./t": "/x/y/t", "t/..": "/x/y/", "?p=a/../b": "/x/y/z?p=a/../b",
               "t?p=a/../b": "/x/y/t?p=a/../b", "/": "/", "..": "/x/", "//b.example/a": None}
    rows = [(i, base, T0, 200, f'<meta http-equiv="refresh" content="0; url={target}">') for i, target in enumerate(targets)]
    got = {r.capture_id: r.target for r in pages.resolve_redirects(captures(spark, rows)).collect()}
    assert got == {i: "https://b.example/a" if path is None else f"https://a.example{path}" for i, path in enumerate(targets.values())}


def test_keywords_and_their_speakers(spark):
    # Pages and speech made up for this test.
    html = ("<style>[css]</style><p title='[attr]'>Use the [ Lantern ] first. <b>Old</b> Mira says, 'Seek the [north] or the [<i>big</i>\n lamp]. [lantern]'</p>"
            "<p>Tobin says, 'Hail.' Then [later]</p><p>Ilya says, 'an [open end]</p>[x][] [" + "k" * 50 + "][" + "m" * 49 + "] [never closed")
    got = [(r.keyword, r.pos, r.speaker) for r in extract.npc_keywords(captures(spark, [(1, "u", T0, 200, html), (2, "u", T0, 200, None), (3, "u", T0, 200, "none")]))
           .orderBy("capture_id", "pos").collect()]
    assert got == [("lantern", 1, None), ("north", 2, "Mira"), ("big lamp", 3, "Mira"), ("later", 4, None), ("open end", 5, None), ("m" * 49, 6, None)]


def test_zone_adjacency(spark):
    page = "<h1>{}</h1><h3>Connected zones</h3><ul>{}</ul><ul><li><a href=/zone/9>Elsewhere</a></li></ul>"
    links = lambda *names: "".join(f"<li><a href=/zone/1>{name}</a></li>" for name in names)
    later = T0 + dt.timedelta(hours=1)
    rows = [(1, "https://a.example/zone/1", T0, 200, page.format("Mossy Vale", links("Old"))),
            (2, "https://a.example/zone/1", later, 200, page.format(" Mossy  VALE", links("Far Field", "Far Field", "Mossy Vale", "New &amp; Odd"))),
            (3, "https://a.example/zone/1", later, 404, page.format("Mossy Vale", links("Wrong"))),
            (4, "https://a.example/ZONE/2?x=1", T0, 200, "<h1>Iron Quarry</h1><h3>Connected zones</h3><ul>" + links("Cut Off")),
            (5, "https://a.example/zone/x", T0, 200, page.format("No Zone", links("Nowhere"))), (6, "zone/7", T0, 200, page.format("No Url", links("Nowhere")))]
    zones = spark.createDataFrame([("vale", "Mossy Vale", ["field", "gone"]), ("field", "Far Field", ["vale", "quarry"]), ("quarry", "Iron Quarry", ["field"]),
                                   ("quarry2", "iron quarry", ["field", "quarry"])], "short_name string, name string, connected_zones array<string>")
    got = {(r.from_zone, r.to_zone): (r.on_page, r.in_catalog, r.has_page) for r in extract.zone_adjacency(captures(spark, rows), zones).collect()}
    assert got == {("mossy vale", "far field"): (True, True, True), ("mossy vale", "mossy vale"): (True, False, True), ("mossy vale", "new & odd"): (True, False, True),
                   ("far field", "mossy vale"): (False, True, False), ("far field", "iron quarry"): (False, True, False),
                   ("iron quarry", "far field"): (False, True, True), ("iron quarry", "iron quarry"): (False, True, True)}


def test_spell_fields_and_site_accuracy(spark):
    # pages made up for the test: a table with an empty field, a definition list, an article, and a page without html
    table = ("<h1>Ash Ward</h1><table><tr><td>MANA:</td><td>1,250</td></tr><tr><td>Recast Time:</td><td></td></tr><tr><td>Range:</td><td>200</td></tr>"
             "<tr><td>Target Type:</td><td>&nbsp;Group v2 </td></tr><tr><td>Cast Time:</td><td>2.3 sec</td></tr></table>")
    listed = "<main><dl><dt>Name</dt><dd>Ash Ward</dd><dt>Mana</dt><dd>1250</dd><dt>Recast Time</dt><dd>18000 ms</dd><dt>Resist Type</dt><dd>fire</dd></dl></main>"
    article = "<article><h2>Ash Ward</h2><p>Mana: 9<br>Duration: 84 min @ L33<br>Skill: Song</p><p>Range of the storm</p></article>"
    rows = [(1, "https://A.example/spell/7", table), (2, "https://a.example/SPELL/7?x=1", listed), (3, "https://b.example/spell/7", article),
            (4, "https://b.example/spell/7", None), (5, "https://b.example/spell/8", table)]
    records = extract.extract_spells(spark.createDataFrame(rows, "capture_id long, url string, html string"))
    got = {r.capture_id: r for r in records.collect()}
    assert (got[1].mana, got[1].cast_ms, got[1].recast_ms, got[1].range, got[1].target) == (1250, 2300, None, 200, "Group v2")
    assert (got[2].name, got[2].recast_ms, got[2].resist, got[2].duration) == ("Ash Ward", 18000, "fire", None)
    assert (got[3].duration, got[3].skill, got[3].range, got[4].mana) == ("84 min @ L33", "Song", None, None)
    spells = spark.createDataFrame([(7, 1250, 2300, 18000, 100, "Group V2", "Fire", "Song")],
                                   "spell_id long, mana int, cast_ms int, recast_ms int, spell_range int, target string, resist string, skill string")
    found = {(r.host, r.field): (r.equal, r.different, r.missing, r.share) for r in extract.site_accuracy(records, spells).collect()}
    assert len(found) == 14
    assert found["a.example", "mana"] == (2, 0, 0, 1.0) and found["a.example", "range"] == (0, 1, 1, 0.0)
    assert found["b.example", "mana"] == (0, 1, 1, 0.0) and found["b.example", "target"] == (0, 0, 2, None)
    assert found["a.example", "resist"] == (1, 0, 1, 1.0)


def test_dialog_search_time_grows_with_the_text_only(spark):
    """One very long word, made up for the test: each of its letters was once tried as a speaker's first."""
    html = "<p>" + "a" * 150_000 + " 1. Tobin says, 'Well met.'</p>"
    began = time.monotonic()
    rows = extract.extract_dialog(captures(spark, [(1, "u", T0, 200, html)])).collect()
    assert [(r.speaker, r.text) for r in rows] == [("npc", "Well met.")]
    assert time.monotonic() - began < 10
