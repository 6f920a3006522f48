"""Typed records from entity pages: spells, items, NPCs, zones (with adjacency edges), quests, guide
steps and mentions, dialog and coordinates.

Each page is first turned into structured text: block ends (br, p, li, tr, div, dd, headings)
become line breaks, table cells and definition pairs become 'Label value' and 'Label: value', and
entities are decoded. Fields are then read with anchored, line-based regular expressions, all inside
the row, so extraction never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import JS_SPACE, trim_space
from .pages import bind, decode_entities, element_text, html_to_text, url_host, visible_text

ITEM_LIMIT = 20
NPC_LIMIT = 20
ZONE_LIMIT = 10
DROPPER_LIMIT = 10
GUIDE_STEP_LIMIT = 50
MENTION_CAP = 30
MENTION_MIN, MENTION_MAX = 3, 39

# Item stat labels: the ten base stats and the heroic ones.
ITEM_STATS = ["STR", "STA", "AGI", "DEX", "WIS", "INT", "CHA", "HP", "MANA", "END"]
HEROIC_STATS = ["STR", "STA", "AGI", "DEX", "WIS", "INT", "CHA"]
# Words that start a guide step when no list marks the steps.
STEP_VERBS = ["go", "talk", "say", "give", "kill", "loot", "travel", "speak", "hail", "return", "bring", "collect",
              "find", "use", "click", "head", "enter", "open", "turn"]
# Capitalized phrases that name no NPC in guide text.
NPC_BLOCKLIST = ["Step", "Hail", "Task Complete", "You", "Level", "Zone", "Continent", "Home", "Spells", "Items"]

KINDS = ("spell", "item", "npc", "zone", "quest", "guides", "lists")


def page_kind(url: Column, html: Column) -> Column:
    """The entity kind of a page: the URL's first path segment, else the class of its content div,
    else the spell layouts (a definition list or an article listing classes)."""
    seg = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://[^/]+/([a-z]+)/", 1)
    div = F.regexp_extract(html, r"(?i)<div class=\"(spell|item|npc|zone|quest)\"", 1)
    return (F.when(seg.isin(*KINDS), seg).when(div != "", F.lower(div))
            .when(html.rlike(r"(?is)<main>\s*<dl>") | html.rlike(r"(?is)<article>.*Classes:"), F.lit("spell")))


def structured_text(html: Column) -> Column:
    """The page as lines of text (see the module notes)."""
    no_code = F.regexp_replace(html, r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>", "")
    cells = F.regexp_replace(no_code, r"(?i)</td>\s*<td[^>]*>", " ")
    pairs = F.regexp_replace(cells, r"(?i)</dt>\s*<dd[^>]*>", ": ")
    breaks = F.regexp_replace(pairs, r"(?i)<br\s*/?>|</(?:p|li|tr|div|dd|dt|h[1-6]|ul|ol|table|article|main)\s*>", "\n")
    text = decode_entities(F.regexp_replace(breaks, r"<[^>]+>", ""))
    lines = F.regexp_replace(F.regexp_replace(text, r"[ \t ]+", " "), r"(?m)^ | $", "")
    return F.regexp_replace(lines, r"\n{2,}", "\n")


def _field(text: Column, label: str, value: str = r"(.+?)") -> Column:
    """The value after 'label:' on a line (case-insensitive), or null."""
    return F.nullif(F.regexp_extract(text, rf"(?im)(?:^|\s){label}:?\s*{value}\s*$", 1), F.lit(""))


def _number(text: Column) -> Column:
    return F.regexp_replace(text, ",", "").try_cast("bigint")


def _heading(html: Column) -> Column:
    return F.nullif(F.trim(html_to_text(F.coalesce(
        F.nullif(F.regexp_extract(html, r"(?is)<h1\b[^>]*>(.*?)</h1\s*>", 1), F.lit("")),
        F.regexp_extract(html, r"(?is)<h2\b[^>]*>(.*?)</h2\s*>", 1)))), F.lit(""))


def _dedup_ci(arr: Column) -> Column:
    """Keep the first of each case-insensitively equal string."""
    return F.filter(arr, lambda x, i: ~F.exists(F.slice(arr, 1, i), lambda p: F.lower(p) == F.lower(x)))


def _last_per_key(entries: Column) -> Column:
    """Entries (struct with ``k``) keeping the last one per key, in first-seen key order."""
    return F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
                                                    lambda later: later["k"] == e["k"]))


def _with_text(pages: DataFrame) -> DataFrame:
    """Adds the two texts of each page, both worked out once: ``_t`` in lines and ``_text`` in one line."""
    return pages.select("capture_id", "url", "html", structured_text(F.col("html")).alias("_t"), html_to_text(F.col("html")).alias("_text"))


# ---------------------------------------------------------------- spells

def _line_value(text: Column, label: str) -> Column:
    """The value of the first line 'Label: value' that has one, or null."""
    return F.nullif(F.regexp_extract(text, rf"(?im)^{label}:+[ \t]*([^\s:][^\n]*?)[ \t]*$", 1), F.lit(""))


def _milliseconds(value: Column) -> Column:
    number = F.regexp_extract(value, r"(?i)^([\d.]+) ?(?:sec|s|ms)$", 1).try_cast("double")
    return F.round(F.when(F.lower(value).endswith("ms"), number).otherwise(number * 1000)).cast("bigint")


def extract_spells(pages: DataFrame) -> DataFrame:
    """Spell records from the three spell layouts (a cell table, a definition list, an article with
    line-broken fields): capture_id, url, spell_ref (id in the URL), name, mana, cast_ms, recast_ms,
    duration (as written), range, target, resist, skill, class_levels (map; a class listed twice keeps
    its last level), effects. A field that is absent or empty is null."""
    t = F.col("_t")
    pairs = F.regexp_extract_all(F.coalesce(_line_value(t, "Classes"), F.lit("")), F.lit(r"([A-Za-z][A-Za-z ]*?)\s*\((\d+)\)"), 0)
    entries = F.transform(pairs, lambda p: F.struct(
        F.trim(F.regexp_extract(p, r"^([A-Za-z][A-Za-z ]*?)\s*\(", 1)).alias("k"),
        F.regexp_extract(p, r"\((\d+)\)", 1).try_cast("int").alias("v")))
    effects = F.transform(F.regexp_extract_all(t, F.lit(r"(?i)Slot \d+:\s*[^\n]+?\s+by\s+-?\d+"), 0), lambda e: F.struct(
        F.regexp_extract(e, r"(?i)Slot (\d+):", 1).try_cast("int").alias("slot"),
        F.trim(F.regexp_extract(e, r"(?i)Slot \d+:\s*(.+?)\s+by\s+-?\d+", 1)).alias("effect"),
        F.regexp_extract(e, r"by\s+(-?\d+)$", 1).try_cast("bigint").alias("value")))
    return _with_text(pages).select(
        "capture_id", "url", F.regexp_extract(F.col("url"), r"(?i)/spell/(\d+)", 1).try_cast("bigint").alias("spell_ref"),
        F.coalesce(_line_value(t, "Name"), _heading(F.col("html"))).alias("name"), _number(_line_value(t, "Mana")).alias("mana"),
        _milliseconds(_line_value(t, "Cast(?:ing)? Time")).alias("cast_ms"), _milliseconds(_line_value(t, "Recast(?: Time)?")).alias("recast_ms"),
        _line_value(t, "Duration").alias("duration"), _number(_line_value(t, "Range")).alias("range"),
        _line_value(t, "Target(?: Type)?").alias("target"), _line_value(t, "Resist(?: Type)?").alias("resist"), _line_value(t, "Skill").alias("skill"),
        F.map_from_entries(F.transform(_last_per_key(entries), lambda e: F.struct(e["k"], e["v"]))).alias("class_levels"),
        effects.alias("effects"))


#: Fields that spell pages and the catalog both have, with the catalog's column.
SHARED_FIELDS = {"mana": "mana", "cast_ms": "cast_ms", "recast_ms": "recast_ms", "range": "spell_range", "target": "target", "resist": "resist",
                 "skill": "skill"}


def site_accuracy(records: DataFrame, spells: DataFrame) -> DataFrame:
    """How far each site's spell pages (``extract_spells``) agree with the catalog: one row per host and
    shared field, with the pages whose value is equal, different or missing, and share = equal /
    (equal + different), null without values. Texts are compared trimmed and in lower case. Pages of
    spells that the catalog does not have are left out."""
    plain = lambda column: F.lower(trim_space(column.cast("string")))
    catalog = spells.select(F.col("spell_id").alias("spell_ref"), *[plain(F.col(own)).alias(f"own_{name}") for name, own in SHARED_FIELDS.items()])
    fields = F.explode(F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).isNull().alias("missing"),
                                          F.coalesce(plain(F.col(name)) == F.col(f"own_{name}"), F.lit(False)).alias("equal")) for name in SHARED_FIELDS]))
    counts = (records.withColumn("host", url_host(F.col("url"))).join(catalog, "spell_ref").select("host", fields.alias("_f"))
              .groupBy("host", "_f.field").agg(F.count_if("_f.equal").alias("equal"), F.count_if(~F.col("_f.equal") & ~F.col("_f.missing")).alias("different"),
                                               F.count_if("_f.missing").alias("missing")))
    given = F.col("equal") + F.col("different")
    return counts.withColumn("share", F.when(given > 0, F.col("equal") / given))


# ---------------------------------------------------------------- items

def _stat_map(t: Column, labels: list[str], heroic: bool) -> Column:
    alt = "|".join(labels)
    pattern = (rf"Heroic ({alt}):\s*\+?(-?\d+)" if heroic else rf"(?<!Heroic )\b({alt}):\s*\+?(-?\d+)")
    found = F.regexp_extract_all(t, F.lit(pattern), 0)
    entries = F.transform(found, lambda s: F.struct(
        F.regexp_extract(s, rf"({alt}):", 1).alias("k"), F.regexp_extract(s, r"(-?\d+)$", 1).try_cast("int").alias("v")))
    return F.map_from_entries(F.transform(_last_per_key(entries), lambda e: F.struct(e["k"], e["v"])))


def extract_items(pages: DataFrame) -> DataFrame:
    """Item records: slot, ac, damage, delay, ratio (damage / delay to two decimals, when both are
    non-zero), weight, required level, stats and heroic stats (a plain stat is never read from
    inside 'Heroic STR:'), classes, and the first ten distinct droppers."""
    t = F.col("_t")
    dmg = F.regexp_extract(t, r"\bDMG:\s*(\d+)", 1).try_cast("int")
    delay = F.regexp_extract(t, r"\bDelay:\s*(\d+)", 1).try_cast("int")
    ratio = F.when((dmg != 0) & (delay != 0), F.floor(dmg / delay * 100 + 0.5) / 100)
    droppers = F.split(F.coalesce(_field(t, "Dropped by"), F.lit("")), r"\s*,\s*")
    return _with_text(pages).select(
        "capture_id", "url", _heading(F.col("html")).alias("name"),
        F.nullif(F.trim(F.regexp_extract(t, r"(?m)\bSlot:\s*([A-Za-z ,]+?)\s*$", 1)), F.lit("")).alias("slot"),
        F.regexp_extract(t, r"\bAC:\s*(\d+)", 1).try_cast("int").alias("ac"), dmg.alias("damage"), delay.alias("delay"),
        ratio.alias("ratio"), F.regexp_extract(t, r"\bWT:\s*([\d.]+)", 1).try_cast("double").alias("weight"),
        F.regexp_extract(t, r"(?i)Required level:\s*(\d+)", 1).try_cast("int").alias("required_level"),
        _stat_map(t, ITEM_STATS, heroic=False).alias("stats"), _stat_map(t, HEROIC_STATS, heroic=True).alias("heroic_stats"),
        F.filter(F.split(F.coalesce(_field(t, "Class"), F.lit("")), r"\s+"), lambda c: c != "").alias("classes"),
        F.slice(F.array_distinct(F.filter(droppers, lambda d: d != "")), 1, DROPPER_LIMIT).alias("droppers"))


# ---------------------------------------------------------------- dialog and coordinates

#: A speaker of up to five words and what they say. Names are tried from the start of a word and words are
#: never split, so the time to search a text grows with its length only.
SPEECH = r"(?<![\p{L}`])([\p{L}`]++(?: [\p{L}`]++){0,4}) says?\b,? ?'(.+?)'(?!\p{L})"


def dialog_entries(text: Column, npc: Column) -> Column:
    """Utterances of a text: the player's lines, then the named NPC's, then any speaker's, each text
    kept once (compared lowercased, trimmed), in that order. Array of struct(speaker, text)."""
    silent = ~text.contains(" say")
    speakers, lines = (F.when(silent, F.array().cast("array<string>")).otherwise(F.regexp_extract_all(text, F.lit(SPEECH), group)) for group in (1, 2))
    name = F.lower(F.coalesce(npc, F.lit("")))

    def utterance(speaker: Column, line: Column) -> Column:
        who = F.lower(speaker)
        turn = F.when(F.substring_index(who, " ", -1) == "you", 0).when((name != "") & F.endswith(who, name), 1).otherwise(2)
        return F.struct(turn.alias("turn"), F.trim(line).alias("text"))

    said = F.zip_with(speakers, lines, utterance)
    player, named, others = (F.filter(said, test) for test in (lambda x: x["turn"] == 0, lambda x: x["turn"] == 1, lambda x: x["turn"] == 2))
    ordered = F.concat(player, named, others)
    kept = F.filter(ordered, lambda x, i: ~F.exists(F.slice(ordered, 1, i), lambda y: F.lower(y["text"]) == F.lower(x["text"])))
    return F.transform(kept, lambda x: F.struct(F.when(x["turn"] == 0, "player").otherwise("npc").alias("speaker"), x["text"].alias("text")))


def extract_dialog(pages: DataFrame) -> DataFrame:
    """One row per utterance in page text: capture_id, pos, speaker, text. The named NPC is the
    page's heading."""
    said = bind(html_to_text(F.col("html")), lambda text: bind(_heading(F.col("html")), lambda npc: dialog_entries(text, npc)))
    return (pages.select("capture_id", F.posexplode(said).alias("_p", "_d"))
            .select("capture_id", (F.col("_p") + 1).cast("int").alias("pos"), "_d.speaker", "_d.text"))


#: Two or three numbers with commas between them, not the tail of a longer list.
POINT = r"(?<![\d.,+-])(?<!, )([+-]?\d+(?:\.\d+)?(?: *, *[+-]?\d+(?:\.\d+)?){1,2})(?! *, *[+-]?\d)(?![\d.]*\d)"
#: What introduces coordinates, surest first.
POINT_FORMATS = [
    ("loc", r"(?i)\bloc\b[: ]*\(? *" + POINT),
    ("location", r"(?i)\b(?:location|coordinates|coords)\b(?: is)?[: ]*\(? *" + POINT),
    ("signed", r"(?=[+-]|\d+(?:\.\d+)? *, *[+-])" + POINT),
    ("brackets", r"\( *" + POINT + r" *\)"),
]


def coordinates(text: Column) -> Column:
    """The first coordinates of a text in the surest format that it has: struct(format, x, y, z)."""
    point = None
    for name, pattern in POINT_FORMATS:
        numbers = F.transform(F.split(F.regexp_extract(text, pattern, 1), ","), lambda x: F.trim(x).try_cast("double"))
        found = F.struct(F.lit(name).alias("format"), *[F.get(numbers, F.lit(i)).alias(axis) for i, axis in enumerate("xyz")])
        point = F.when(text.rlike(pattern), found) if point is None else point.when(text.rlike(pattern), found)
    return point


def extract_locations(pages: DataFrame) -> DataFrame:
    """One row per capture whose text holds coordinates: capture_id, format, x, y, z."""
    return (pages.select("capture_id", bind(html_to_text(F.col("html")), coordinates).alias("_c")).filter(F.col("_c").isNotNull())
            .select("capture_id", "_c.format", "_c.x", "_c.y", "_c.z"))


# ---------------------------------------------------------------- keywords

#: Stands for a tag while keywords are read, as a speaker's name begins behind the last tag.
TAG = "\x01"
KEYWORD = r"\[([^\]]*)\]"
#: A speaker's quote that is still open at the end of a text.
OPEN_QUOTE = f"(?:^|{TAG})([^{TAG}]*) says, '[^']*$"
KEYWORD_MIN, KEYWORD_MAX = 2, 49


def npc_keywords(captures: DataFrame) -> DataFrame:
    """What a player can say to go on with a quest: capture_id, keyword, pos, speaker.

    A keyword stands in square brackets in the text of a page and has 2 to 49 characters once trimmed
    and lowercased. Each counts once per capture, numbered by first occurrence. The speaker is the NAME
    of the quote NAME says, '...' around that first occurrence, else null."""
    marked = captures.filter(F.col("html").isNotNull()).select("capture_id", visible_text(F.col("html"), TAG).alias("_m"))
    marked = marked.filter(F.col("_m").contains("[")).select(
        "capture_id", F.split("_m", KEYWORD, -1).alias("_gaps"), F.regexp_extract_all("_m", F.lit(KEYWORD), F.lit(1)).alias("_found"))
    # A quote ends at an apostrophe, so none is open behind the last one of a page.
    has_end = lambda part, i: F.when(part.contains("'"), i)
    last_end = F.greatest(F.array_max(F.transform("_gaps", has_end)), F.array_max(F.transform("_found", has_end)))
    state = "struct<tail:string,found:array<struct<keyword:string,speaker:string>>>"

    def read(seen: Column, part: Column) -> Column:
        """Keep the text since the last tag, or since the tag before a quote that is still open."""
        return bind(F.concat(seen["tail"], part["gap"]), lambda before: bind(F.regexp_extract(before, OPEN_QUOTE, 0), lambda quote: F.struct(
            F.concat(F.when(quote != "", quote).otherwise(F.substring_index(before, TAG, -1)), F.lit("["), part["keyword"], F.lit("]")).alias("tail"),
            F.concat(seen["found"], F.array(F.struct(part["keyword"].alias("keyword"), F.when(
                ~part["keyword"].contains("'"), F.nullif(trim_space(F.regexp_extract(quote, OPEN_QUOTE, 1)), F.lit(""))).alias("speaker")))).alias("found")).cast(state)))

    parts = F.zip_with(F.slice("_gaps", F.lit(1), F.size("_found")), "_found", lambda gap, keyword: F.struct(gap.alias("gap"), keyword.alias("keyword")))
    start = F.struct(F.lit("").alias("tail"), F.array().alias("found")).cast(state)
    rows = marked.filter(F.size("_found") > 0).select("capture_id", last_end.alias("_end"), F.posexplode(F.aggregate(parts, start, read)["found"]).alias("_p", "_k"))
    text = F.lower(trim_space(F.regexp_replace(F.replace("_k.keyword", F.lit(TAG), F.lit("")), f"{JS_SPACE}+", " ")))
    rows = rows.select("capture_id", "_p", text.alias("keyword"), F.when(F.col("_end") > F.col("_p"), F.col("_k.speaker")).alias("speaker"))
    first = (rows.filter(F.length("keyword").between(KEYWORD_MIN, KEYWORD_MAX)).groupBy("capture_id", "keyword")
             .agg(F.min(F.struct("_p", "speaker")).alias("_f")))
    order = Window.partitionBy("capture_id").orderBy("_f._p")
    return first.select("capture_id", "keyword", F.row_number().over(order).cast("int").alias("pos"), "_f.speaker")


# ---------------------------------------------------------------- NPCs, zones, quests

def extract_npcs(pages: DataFrame) -> DataFrame:
    """NPC records: name, level, zone, race, class, up to 20 loot items, quests named on the page,
    dialog, and a spawn point or else a location phrase."""
    t = F.col("_t")
    text = F.col("_text")
    loot = F.transform(F.regexp_extract_all(element_text(F.col("html"), "ul"), F.lit(r"(?is)<li[^>]*>(.*?)</li>"), 1),
                       lambda s: F.trim(F.regexp_replace(s, r"<[^>]+>", "")))
    point = F.col("_point")
    return _with_text(pages).withColumns({"_point": coordinates(text), "_name": _heading(F.col("html"))}).select(
        "capture_id", "url", F.col("_name").alias("name"),
        F.regexp_extract(t, r"\bLevel:\s*(\d+)", 1).try_cast("int").alias("level"),
        F.nullif(F.trim(F.regexp_extract(t, r"(?m)\bZone:\s*([^\n]+?)\s*$", 1)), F.lit("")).alias("zone"),
        _field(t, "Race").alias("race"), _field(t, "Class").alias("class"),
        F.slice(F.filter(loot, lambda s: s != ""), 1, NPC_LIMIT).alias("loot"),
        F.regexp_extract_all(text, F.lit(r"Task '([^']+)'"), 1).alias("quests"),
        dialog_entries(text, F.col("_name")).alias("dialog"),
        point.alias("spawn"),
        F.when(point.isNull(), _field(t, "Location")).alias("location_text"))


def extract_zones(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Zone records (name, level_min, level_max, continent, portals with coordinates) and adjacency
    edges (capture_id, zone name, to_id, to_name) from the connected-zone links."""
    t = F.col("_t")
    portal_pat = r"([A-Z][\w' ]+?) at (-?\d+(?:\.\d+)?),\s*(-?\d+(?:\.\d+)?)"
    portals_block = F.regexp_extract(F.col("html"), r"(?is)<h3>\s*Portals\s*</h3>(.*?)(?:<h3>|</div>|$)", 1)
    portals = F.transform(F.regexp_extract_all(html_to_text(portals_block), F.lit(portal_pat), 0), lambda s: F.struct(
        F.regexp_extract(s, portal_pat, 1).alias("name"), F.regexp_extract(s, portal_pat, 2).try_cast("double").alias("x"),
        F.regexp_extract(s, portal_pat, 3).try_cast("double").alias("y")))
    zones = _with_text(pages).select(
        "capture_id", "url", _heading(F.col("html")).alias("name"),
        F.regexp_extract(t, r"(?i)Level range:\s*(\d+)", 1).try_cast("int").alias("level_min"),
        F.regexp_extract(t, r"(?i)Level range:\s*\d+\s*-\s*(\d+)", 1).try_cast("int").alias("level_max"),
        _field(t, "Continent").alias("continent"), portals.alias("portals"))
    block = F.regexp_extract(F.col("html"), r"(?is)<h3>\s*Connected zones\s*</h3>(.*?)(?:</ul>|$)", 1)
    link_pat = r"(?is)<a\s[^>]*?href\s*=\s*[\"']?[^\"'\s>]*/zone/(\d+)[\"']?[^>]*>(.*?)</a>"
    edges = (pages.select("capture_id", _heading(F.col("html")).alias("zone"),
                          F.arrays_zip(F.regexp_extract_all(block, F.lit(link_pat), 1).alias("i"),
                                       F.regexp_extract_all(block, F.lit(link_pat), 2).alias("n")).alias("_l"))
             .select("capture_id", "zone", F.explode("_l").alias("_e"))
             .select("capture_id", "zone", F.col("_e.i").try_cast("bigint").alias("to_id"),
                     F.trim(F.regexp_replace("_e.n", r"<[^>]+>", "")).alias("to_name")))
    return zones, edges


CONNECTED = r"(?is)<h([1-6])\b[^>]*>\s*Connected zones\s*</h\1\s*>\s*<(ul|ol)\b[^>]*>(.*?)</\2\s*>"
ZONE_PAGE = r"(?i)^[a-z][a-z0-9+.-]*://[^/?#]*/zone/[0-9]+(\?.*)?$"


def place_name(name: Column) -> Column:
    """A zone name as it is compared: lowercased, trimmed, single spaces; null if nothing is left."""
    return F.nullif(F.lower(trim_space(F.regexp_replace(name, f"{JS_SPACE}+", " "))), F.lit(""))


def zone_adjacency(captures: DataFrame, zones: DataFrame) -> DataFrame:
    """Directed zone connections from zone pages and from the catalog, side by side: from_zone, to_zone,
    on_page, in_catalog, and has_page (whether any page describes from_zone).

    Of every zone page's URL the newest good capture counts. Its place is the first h1, its edges are
    the links of the list under 'Connected zones'; a heading or list that the end of the page cuts off
    does not count. Zones of one name are one place, and unknown short names lead nowhere."""
    good = captures.filter((F.col("status") == 200) & F.col("html").isNotNull() & F.col("url").rlike(ZONE_PAGE))
    newest = good.groupBy("url").agg(F.max_by("html", F.struct("fetched_at", "capture_id")).alias("html"))
    links = F.regexp_extract_all(F.regexp_extract("html", CONNECTED, 3), F.lit(r"(?is)<a\b[^>]*>(.*?)</a\s*>"), F.lit(1))
    heading = F.regexp_extract("html", r"(?is)<h1\b[^>]*>(.*?)</h1\s*>", 1)
    described = newest.select(place_name(html_to_text(heading, "")).alias("from_zone"), links.alias("links")).filter("from_zone IS NOT NULL")
    shown = described.select("from_zone", F.explode("links").alias("link")).select("from_zone", place_name(html_to_text(F.col("link"), "")).alias("to_zone"))
    names = zones.select("short_name", place_name(F.col("name")).alias("to_zone"))
    listed = (zones.select(place_name(F.col("name")).alias("from_zone"), F.explode("connected_zones").alias("short_name"))
              .join(names, "short_name").select("from_zone", "to_zone"))
    sides = shown.select("*", F.lit(True).alias("page"), F.lit(False).alias("catalog")).union(listed.select("*", F.lit(False), F.lit(True)))
    edges = (sides.filter("from_zone IS NOT NULL AND to_zone IS NOT NULL").groupBy("from_zone", "to_zone")
             .agg(F.max("page").alias("on_page"), F.max("catalog").alias("in_catalog")))
    places = described.select("from_zone", F.lit(True).alias("described")).distinct()
    return edges.join(places, "from_zone", "left").select(
        "from_zone", "to_zone", "on_page", "in_catalog", F.coalesce("described", F.lit(False)).alias("has_page"))


STEP_PAT = r"(?i)Talk to (.+?) in (.+?) and give (.+?)\."


def extract_quests(pages: DataFrame) -> DataFrame:
    """Quest records: name, level, dialog, and up to 20 items, 20 NPCs and 10 zones named in the
    steps, each list deduplicated ignoring case."""
    t = F.col("_t")
    text = F.col("_text")
    return _with_text(pages).select(
        "capture_id", "url", _heading(F.col("html")).alias("name"),
        F.regexp_extract(t, r"\bLevel:\s*(\d+)", 1).try_cast("int").alias("level"),
        F.slice(_dedup_ci(F.regexp_extract_all(text, F.lit(STEP_PAT), 3)), 1, ITEM_LIMIT).alias("items"),
        F.slice(_dedup_ci(F.regexp_extract_all(text, F.lit(STEP_PAT), 1)), 1, NPC_LIMIT).alias("npcs"),
        F.slice(_dedup_ci(F.regexp_extract_all(text, F.lit(STEP_PAT), 2)), 1, ZONE_LIMIT).alias("zones"),
        dialog_entries(text, F.lit(None).cast("string")).alias("dialog"))


# ---------------------------------------------------------------- guides

def _clean_items(items: Column) -> Column:
    return F.transform(items, lambda s: F.trim(F.regexp_replace(decode_entities(F.regexp_replace(s, r"<[^>]+>", " ")),
                                                                r"\s+", " ")))


def guide_steps(pages: DataFrame) -> DataFrame:
    """One row per guide step: checkbox items, else numbered (ordered-list) items, else up to 50
    phrases that start with a step verb. Each step is split into action (its first word), target
    (after 'to'), location (a /loc pair) and result (after 'to get' or 'for')."""
    html = F.col("html")
    checkbox = _clean_items(F.regexp_extract_all(
        html, F.lit(r"(?is)<li[^>]*>\s*<input[^>]*type=\"?checkbox\"?[^>]*>(.*?)</li>"), 1))
    numbered = _clean_items(F.regexp_extract_all(element_text(html, "ol"), F.lit(r"(?is)<li[^>]*>(.*?)</li>"), 1))
    verbs = "|".join(STEP_VERBS)
    phrases = F.slice(F.regexp_extract_all(html_to_text(html), F.lit(rf"(?i)\b(?:{verbs})\b[^.!?]*"), 0), 1, GUIDE_STEP_LIMIT)
    steps = F.when(F.size(checkbox) > 0, checkbox).when(F.size(numbered) > 0, numbered).otherwise(phrases)
    source = F.when(F.size(checkbox) > 0, "checkbox").when(F.size(numbered) > 0, "numbered").otherwise("phrase")
    rows = pages.select("capture_id", source.alias("source"), F.posexplode(steps).alias("_p", "step"))
    body = F.regexp_replace("step", r"(?i)^Step \d+:\s*", "")
    return rows.select(
        "capture_id", (F.col("_p") + 1).cast("int").alias("step_no"), "source", F.col("step").alias("text"),
        F.lower(F.regexp_extract(body, r"^(\w+)", 1)).alias("action"),
        F.nullif(F.trim(F.regexp_extract(body, r"(?i)\bto ([A-Z][\w' ]*?)(?:\s+(?:in|at|and|for)\b|$)", 1)), F.lit("")).alias("target"),
        F.nullif(F.regexp_extract(body, r"(?i)/loc\s*(-?\d+(?:\.\d+)?,\s*-?\d+(?:\.\d+)?)", 1), F.lit("")).alias("location"),
        F.nullif(F.trim(F.regexp_extract(body, r"(?i)\b(?:to get|for) (.+)$", 1)), F.lit("")).alias("result"))


NPC_PATTERNS = [r"(?:to|Talk to|Speak with|Hail) ([A-Z][\w']*(?: [A-Z][\w']*| the [A-Z][\w']*)*)",
                r"([A-Z][\w']*(?: [A-Z][\w']*)*) says",
                r"(?:kill|slay) ([A-Z][\w']*(?: [A-Z][\w']*)*)"]
ITEM_PATTERN = r"(?i)\b(?:give|loot|collect|bring|hand in)\s+(?:(\d+)\s+)?((?!(?:him|her|it|them|me|you|us|this|that|these|those)\b)[a-z][\w' ]*?)(?=[.,;!]|\s+(?:to|from|and)\b|$)"


def guide_entities(pages: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """Mentions of NPCs and items in guide text. NPCs: capitalized names after 'to', before 'says'
    or after 'kill', 3-39 characters, not on the blocklist. Items: after a giving or collecting verb,
    with an optional quantity in the same sentence, not a place name (``places`` has lowercased
    ``name``). At most 30 of each per page, first mention first.
    Returns capture_id, kind, pos, name, quantity."""
    pages = pages.select("capture_id", html_to_text(F.col("html")).alias("_text"))
    text = F.col("_text")
    found = F.concat(*[F.regexp_extract_all(text, F.lit(p), 1) for p in NPC_PATTERNS])
    npcs = F.filter(_dedup_ci(F.transform(found, F.trim)), lambda n: (F.length(n) >= MENTION_MIN) & (F.length(n) <= MENTION_MAX)
                    & ~F.array_contains(F.array(*[F.lit(b) for b in NPC_BLOCKLIST]), n))
    items = F.transform(F.regexp_extract_all(text, F.lit(ITEM_PATTERN), 0), lambda m: F.struct(
        F.trim(F.regexp_extract(m, ITEM_PATTERN, 2)).alias("name"), F.regexp_extract(m, ITEM_PATTERN, 1).try_cast("int").alias("q")))
    rows_npc = pages.select("capture_id", F.posexplode(F.slice(npcs, 1, MENTION_CAP)).alias("_p", "name")).select(
        "capture_id", F.lit("npc").alias("kind"), (F.col("_p") + 1).cast("int").alias("pos"), "name",
        F.lit(None).cast("int").alias("quantity"))
    item_rows = pages.select("capture_id", F.posexplode(items).alias("_p", "_i")).select(
        "capture_id", "_p", F.col("_i.name").alias("name"), F.col("_i.q").alias("quantity"))
    if places is not None:
        item_rows = item_rows.join(places.select(F.col("name").alias("_place")),
                                   F.lower(item_rows["name"]) == F.col("_place"), "left_anti")
    first = item_rows.groupBy("capture_id", F.lower("name").alias("_k")).agg(F.min(F.struct("_p", "name", "quantity")).alias("_f"))
    ranked = first.select("capture_id", "_f._p", "_f.name", "_f.quantity")
    w = Window.partitionBy("capture_id").orderBy("_p")
    rows_item = (ranked.withColumn("pos", F.row_number().over(w).cast("int")).filter(F.col("pos") <= MENTION_CAP)
                 .select("capture_id", F.lit("item").alias("kind"), "pos", "name", "quantity"))
    return rows_npc.unionByName(rows_item)


# ---------------------------------------------------------------- catalog and web survivorship

def merge_spells(local: DataFrame, web: DataFrame) -> DataFrame:
    """Field-level survivorship of catalog spells and web-read spells, matched on the spell id.

    Local values win; the web record fills what the catalog leaves empty: effects (an empty list),
    expansion and the raw text (the description). A spell only one side knows keeps that side.
    ``web`` comes from ``extract_spells`` with a ``raw_text`` column; several pages of one spell id
    are reduced to the newest capture first. Returns spell_id, name, mana, cast_ms, expansion,
    raw_text, effects (slot, spa, base, label) and the source of each filled field."""
    w = (web.filter(F.col("spell_ref").isNotNull())
         .groupBy("spell_ref").agg(F.max_by(F.struct("name", "mana", "cast_ms", "effects", "raw_text"), "capture_id").alias("_w"))
         .select(F.col("spell_ref").alias("spell_id"), "_w.*")
         .select("spell_id", *[F.col(c).alias("w_" + c) for c in ("name", "mana", "cast_ms", "effects", "raw_text")]))
    loc = local.select("spell_id", "name", F.col("mana").cast("bigint").alias("mana"), F.col("cast_ms").cast("bigint").alias("cast_ms"),
                       "expansion", F.col("description").alias("raw_text"), "effects")
    j = loc.join(w, "spell_id", "full")
    effect_t = "array<struct<slot:int,spa:int,base:bigint,label:string>>"
    local_eff = F.transform("effects", lambda e: F.struct(e["slot"], e["spa"], e["base"], F.lit(None).cast("string").alias("label")))
    web_eff = F.transform("w_effects", lambda e: F.struct(e["slot"], F.lit(None).cast("int").alias("spa"),
                                                          e["value"].alias("base"), e["effect"].alias("label")))
    has_local_eff = F.coalesce(F.size("effects") > 0, F.lit(False))
    return j.select(
        "spell_id", F.coalesce("name", "w_name").alias("name"), F.coalesce("mana", "w_mana").alias("mana"),
        F.coalesce("cast_ms", "w_cast_ms").alias("cast_ms"), F.col("expansion"),
        F.coalesce(F.nullif(F.col("raw_text"), F.lit("")), "w_raw_text").alias("raw_text"),
        F.when(has_local_eff, local_eff).otherwise(F.coalesce(web_eff, F.array().cast(effect_t))).cast(effect_t).alias("effects"),
        F.when(F.col("name").isNotNull(), "local").otherwise("web").alias("name_source"),
        F.when(has_local_eff, "local").when(F.size("w_effects") > 0, "web").alias("effects_source"),
        F.when(F.nullif(F.col("raw_text"), F.lit("")).isNotNull(), "local")
        .when(F.col("w_raw_text").isNotNull(), "web").alias("text_source"))
