"""Stored web captures to clean text and typed records.

All page work is row-local column expressions (regular expressions, higher-order array functions),
so it runs in the scan stage without a shuffle. Shuffles happen only where rows of different
captures meet: the newest capture per URL, redirect targets, and the query-to-link search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import JS_SPACE, split_words, trim_space
from .common import contains_join

MAIN_CONTENT_CHARS = 4000
LINK_CAP = 20
LINK_TYPES = ("spell", "item", "npc", "zone", "quest")
DEFAULT_TTL_MINUTES = 15


# ---------------------------------------------------------------- freshness

def url_host(url: Column) -> Column:
    """Lowercased host of a URL, or 'unknown' when it does not parse."""
    return F.coalesce(F.lower(F.try_parse_url(url, F.lit("HOST"))), F.lit("unknown"))


def latest_captures(captures: DataFrame, as_of, ttl_minutes: int = DEFAULT_TTL_MINUTES) -> DataFrame:
    """Newest good capture per URL that is at most ``ttl_minutes`` old at ``as_of``: html present,
    status 200, as_of - ttl <= fetched_at <= as_of. Ties on fetched_at go to the larger capture_id.
    One partial max-aggregation per URL. Returns url, capture_id, fetched_at, host, age_s."""
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    lo = as_of_col - F.make_dt_interval(mins=F.lit(ttl_minutes))
    good = captures.filter(F.col("html").isNotNull() & (F.col("status") == 200)
                           & (F.col("fetched_at") >= lo) & (F.col("fetched_at") <= as_of_col))
    newest = good.groupBy("url").agg(F.max(F.struct("fetched_at", "capture_id")).alias("_n"))
    return newest.select("url", F.col("_n.capture_id").alias("capture_id"), F.col("_n.fetched_at").alias("fetched_at"),
                         url_host(F.col("url")).alias("host"),
                         F.timestamp_diff("SECOND", F.col("_n.fetched_at"), as_of_col).cast("bigint").alias("age_s"))


# ---------------------------------------------------------------- html to text

def element_text(html: Column, tag: str) -> Column:
    """Inner html of the first ``tag`` element (to its closing tag, or to the end when unclosed)."""
    return F.regexp_extract(html, rf"(?is)<{tag}\b[^>]*>(.*?)(?:</{tag}\s*>|$)", 1)


def title_text(html: Column) -> Column:
    """Inner html of the title element, null when there is none."""
    return F.when(html.rlike(r"(?is)<title\b[^>]*>.*?</title\s*>"), F.regexp_extract(html, r"(?is)<title\b[^>]*>(.*?)</title\s*>", 1))


def bind(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _decode_numeric(text: Column, pattern: str, radix: int) -> Column:
    """Replace numeric character references matched by ``pattern`` (one capture: the digits) with
    the UTF-16 code unit they name (the value modulo 65536). The text is split around each
    reference with lookarounds, and every piece that is a reference is decoded."""
    piece_re = f"^{pattern}$"

    def decode(p: Column) -> Column:
        digits = F.regexp_extract(p, piece_re, 1)
        value = (F.conv(digits, radix, 10) if radix == 16 else digits).try_cast("decimal(38,0)")
        unit = F.pmod(value, F.lit(65536)).cast("int")
        char = F.decode(F.unhex(F.lpad(F.hex(unit), 4, "0")), "UTF-16BE")
        return F.when(p.rlike(piece_re) & value.isNotNull(), char).otherwise(p)

    return bind(text, lambda t: F.when(t.rlike(pattern), F.array_join(F.transform(
        F.split(t, f"(?={pattern})|(?<={pattern})"), decode), "")).otherwise(t))


def decode_entities(text: Column) -> Column:
    """&nbsp; to a space, then &amp;, &lt;, &gt;, &quot;, &#39;, decimal and hex references, one
    pass each in that order (so '&amp;lt;' becomes '<')."""
    out = F.replace(text, F.lit("&nbsp;"), F.lit(" "))
    for ent, ch in (("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'")):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    out = _decode_numeric(out, r"&#(\d{1,40});", 10)
    return _decode_numeric(out, r"(?i)&#x([0-9a-f]{1,32});", 16)


def visible_text(html: Column, gap: str) -> Column:
    """Scripts and styles dropped with their content, each other tag replaced by ``gap``, entities
    decoded, and every run of white space made one space."""
    no_code = F.regexp_replace(html, r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>", "")
    return F.regexp_replace(decode_entities(F.regexp_replace(no_code, r"<[^>]+>", gap)), f"{JS_SPACE}+", " ")


def html_to_text(html: Column, gap: str = " ") -> Column:
    """Trimmed :func:`visible_text`. By default words on both sides of a tag stay apart."""
    return trim_space(visible_text(html, gap))


def page_text(captures: DataFrame) -> DataFrame:
    """capture_id, text, chars for every capture with html. Tags are dropped without a trace, so a word
    that is partly in bold stays one word."""
    return (captures.filter(F.col("html").isNotNull()).select("capture_id", html_to_text(F.col("html"), "").alias("text"))
            .select("capture_id", "text", F.length("text").cast("int").alias("chars")))


# ---------------------------------------------------------------- placeholders and main content

def screen_reason(html: Column) -> Column:
    low = F.lower(html)
    title = F.lower(F.trim(title_text(html)))
    h1 = F.lower(F.regexp_extract(html, r"(?is)<h1\b[^>]*>(.*?)</h1\s*>", 1))
    return (F.when(html.isNull() | (F.length(html) == 0), "missing")
            .when(low.contains("domain is parked"), "parked")
            .when(F.coalesce(title.startswith("redirecting"), F.lit(False)), "redirect_title")
            .when(low.contains("bandwidth limit exceeded"), "bandwidth")
            .when(h1.contains("not found") | F.coalesce(title.contains("not found"), F.lit(False)), "not_found"))


def page_screen(captures: DataFrame) -> DataFrame:
    """capture_id, reason (missing, parked, redirect_title, bandwidth, not_found or null) and keep
    (no reason and status 200)."""
    reason = screen_reason(F.col("html"))
    return captures.select("capture_id", reason.alias("reason"), F.col("status").alias("_s")).select(
        "capture_id", "reason", F.coalesce(F.col("reason").isNull() & (F.col("_s") == 200), F.lit(False)).alias("keep"))


def page_title(html: Column) -> Column:
    """Text of the title without the site suffix (cut at the first ' :: ', ' | ' or ' - '), trimmed."""
    return trim_space(F.regexp_replace(html_to_text(title_text(html)), r"(?s)( :: | \| | - ).*$", ""))


def main_content(html: Column, limit: int = MAIN_CONTENT_CHARS) -> Column:
    """Text of the first non-empty of: the div with id content (to its first closing div), the first
    article, the first main, the body, the whole page; cut to ``limit`` characters. Elements without
    a closing tag do not count."""
    div = F.regexp_extract(html, r"(?is)<div\b(?=[^>]*\sid\s*=\s*(?:\"content\"|'content'|content[\s>]))[^>]*>(.*?)</div\s*>", 1)
    parts = [div, *[F.regexp_extract(html, rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}\s*>", 1) for tag in ("article", "main", "body")], html]
    texts = [F.nullif(html_to_text(p), F.lit("")) for p in parts]
    return F.substring(F.coalesce(*texts), 1, limit)


def page_main_content(captures: DataFrame) -> DataFrame:
    return captures.filter(F.col("html").isNotNull()).select(
        "capture_id", page_title(F.col("html")).alias("title"), main_content(F.col("html")).alias("content"))


# ---------------------------------------------------------------- links

ANCHOR = r"(?is)<a\s[^>]*?href\s*=\s*[\"']?([^\"'\s>]+)[\"']?[^>]*>(.*?)</a\s*>"
H2 = r"(?is)<h2\b[^>]*>(.*?)</h2\s*>"
ENTITY_PATH = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)?/(spell|item|npc|zone|quest)/(\d+)$"


def _strip_tags(col: Column) -> Column:
    return trim_space(F.regexp_replace(col, r"<[^>]+>", ""))


def anchors(html: Column) -> Column:
    """Entity links of a page in document order: array of struct(href, type, id, name) for anchors
    whose href path is /TYPE/DIGITS with TYPE one of spell, item, npc, zone, quest."""
    hrefs = F.regexp_extract_all(html, F.lit(ANCHOR), 1)
    texts = F.regexp_extract_all(html, F.lit(ANCHOR), 2)
    zipped = F.arrays_zip(hrefs.alias("href"), texts.alias("text"))

    def link(z):
        path = F.regexp_replace(F.regexp_replace(z["href"], r"[?#].*$", ""), r"/$", "")
        return F.struct(z["href"].alias("href"),
                        F.nullif(F.regexp_extract(path, ENTITY_PATH, 1), F.lit("")).alias("type"),
                        F.regexp_extract(path, ENTITY_PATH, 2).try_cast("bigint").alias("id"),
                        _strip_tags(z["text"]).alias("name"))
    return F.filter(F.transform(zipped, link), lambda l: l["type"].isNotNull() & l["id"].isNotNull())


def page_links(captures: DataFrame, cap: int = LINK_CAP) -> DataFrame:
    """Entity links per capture: names shorter than 3 characters dropped, then the first link per
    (type, id), then at most ``cap`` per capture. All inside the row: no shuffle.
    Returns capture_id, pos, type, id, name."""
    links = F.filter(anchors(F.col("html")), lambda l: F.length(l["name"]) >= 3)
    first = F.filter(links, lambda l, i: ~F.exists(F.slice(links, 1, i),
                                                   lambda p: (p["type"] == l["type"]) & (p["id"] == l["id"])))
    return (captures.filter(F.col("html").isNotNull())
            .select("capture_id", F.posexplode(F.slice(first, 1, cap)).alias("_p", "_l"))
            .select("capture_id", (F.col("_p") + 1).cast("int").alias("pos"), "_l.type", "_l.id", "_l.name"))


def sectioned_link_rows(captures: DataFrame) -> DataFrame:
    """Every entity link with the last h2 heading above it (or null): capture_id, link_pos, href,
    section, type, id, name. The page is cut at each h2; links in a piece belong to its heading."""
    pieces = F.split(F.col("html"), r"(?i)(?=<h2\b)")
    rows = captures.filter(F.col("html").isNotNull()).select("capture_id", F.posexplode(pieces).alias("_sp", "_piece"))
    heading = F.when(F.col("_piece").rlike(r"(?is)^<h2\b"), F.trim(F.regexp_replace(
        F.regexp_extract("_piece", H2, 1), r"<[^>]+>", "")))
    links = rows.select("capture_id", "_sp", heading.alias("section"), F.posexplode(anchors(F.col("_piece"))).alias("_lp", "_l"))
    return links.select("capture_id", "_sp", "_lp", "section", "_l.href", "_l.type", "_l.id", "_l.name")


# ---------------------------------------------------------------- redirects

META_REFRESH = r"(?is)<meta\b[^>]*http-equiv\s*=\s*[\"']?refresh[\"']?[^>]*>"
REFRESH_URL = r"(?is)content\s*=\s*[\"'][^\"']*?url\s*=\s*['\"]?([^\"'>\s]+)"


def fold_path(path: Column) -> Column:
    """A path that starts with '/', without its '.' and '..' segments; '..' takes the segment before it
    along, and at the root it is dropped."""
    def step(kept: Column, segment: Column) -> Column:
        return (F.when(segment == ".", kept).when(segment == "..", F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(0))))
                .otherwise(F.concat(kept, F.array(segment))))

    # A last '.' or '..' names a folder, so it leaves a closing slash.
    segments = F.split(F.regexp_replace(F.substring(path, 2, 1 << 30), r"(^|/)(\.\.?)$", "$1$2/"), "/")
    return F.concat(F.lit("/"), F.array_join(F.aggregate(segments, F.array().cast("array<string>"), step), "/"))


def resolve_url(target: Column, base: Column) -> Column:
    """Resolve a link against the page URL: absolute links stay, '//host/..' takes the page's scheme,
    '/path' the page's scheme and host, '?q' the page's path, and other relative paths replace the
    page path's last segment. '.' and '..' segments are folded in paths, not in queries."""
    scheme = F.regexp_extract(base, r"^([a-zA-Z][a-zA-Z0-9+.-]*):", 1)
    origin = F.regexp_extract(base, r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)", 1)
    base_path = F.regexp_extract(base, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    base_dir = F.regexp_replace(base_path, r"[^/]*$", "")
    path, rest = F.regexp_extract(target, r"^[^?#]*", 0), F.regexp_extract(target, r"[?#].*$", 0)
    joined = F.when(target.startswith("/"), path).otherwise(F.concat(F.when(base_dir == "", F.lit("/")).otherwise(base_dir), path))
    return (F.when(target.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*:"), target)
            .when(origin == "", F.lit(None))
            .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
            .when(target.startswith("?"), F.concat(origin, base_path, target))
            .when(target.startswith("#"), F.concat(origin, base_path, F.regexp_extract(base, r"\?[^#]*", 0), target))
            .otherwise(F.concat(origin, bind(joined, fold_path), rest)))


def redirect_target(html: Column, url: Column) -> Column:
    tag = F.regexp_extract(html, META_REFRESH, 0)
    raw = F.nullif(F.regexp_extract(tag, REFRESH_URL, 1), F.lit(""))
    return resolve_url(raw, url)


def resolve_redirects(captures: DataFrame) -> DataFrame:
    """One hop of meta-refresh redirects: capture_id, target (resolved against the capture's URL),
    resolved_id (newest capture of exactly that URL, by fetched_at then capture_id) and final_id.
    A page without a redirect joins under a key of its own, which no URL equals, so that such pages
    spread over all tasks."""
    targets = captures.select("capture_id", redirect_target(F.col("html"), F.col("url")).alias("target"))
    newest = (captures.groupBy("url").agg(F.max(F.struct("fetched_at", "capture_id")).alias("_n"))
              .select(F.col("url").alias("_key"), F.col("_n.capture_id").alias("resolved_id")))
    key = F.coalesce("target", F.concat(F.lit("\0"), F.col("capture_id").cast("string")))
    return (targets.withColumn("_key", key).join(newest, "_key", "left")
            .select("capture_id", "target", "resolved_id", F.coalesce("resolved_id", "capture_id").alias("final_id")))


def sectioned_links(queries: DataFrame, link_rows: DataFrame) -> DataFrame:
    """Links whose section, name and id, lowercased and joined by spaces, contain every word of the
    query; per (query, capture) the first link per href in document order wins.

    ``queries`` has (query_id, normalized); ``link_rows`` comes from ``sectioned_link_rows``. Each
    distinct query text is anchored on its longest word, found in the distinct link texts with the
    gram-indexed substring join, and the candidates are checked for every word. A link carries the texts
    of the earlier links to its href, so that whether it is the first to match is seen in its own row:
    the links found, which can be many times the input, are neither sorted nor shuffled. Returns
    query_id, capture_id, section, type, id, name."""
    asked = queries.select("normalized").distinct().select("normalized", F.array_distinct(split_words(F.col("normalized"))).alias("words")) \
        .filter(F.size("words") > 0)
    anchor = F.aggregate("words", F.lit(""), lambda acc, w: F.when(F.length(w) > F.length(acc), w).otherwise(acc))
    asked = asked.withColumn("pattern", anchor)
    text = F.lower(F.concat_ws(" ", "section", "name", F.col("id").cast("string")))
    links = (link_rows.groupBy("capture_id", "href", text.alias("text")).agg(F.min(F.struct("_sp", "_lp", "section", "type", "id", "name")).alias("_l"))
             .select("capture_id", "href", "text", "_l.*"))
    before = Window.partitionBy("capture_id", "href").orderBy("_sp", "_lp").rowsBetween(Window.unboundedPreceding, -1)
    links = links.withColumn("earlier", F.collect_list("text").over(before)).drop("href", "_sp", "_lp")

    def matches(text: Column) -> Column:
        return F.forall("words", lambda w: text.contains(w))

    found = contains_join(asked.select("pattern"), links.select("text")).join(asked.hint("merge"), "pattern").filter(matches(F.col("text")))
    # Links are joined last: theirs is the step that multiplies rows.
    wanted = found.select("normalized", "words", "text").join(queries.hint("merge"), "normalized").select("query_id", "words", "text")
    return (wanted.join(links.hint("merge"), "text").filter(~F.exists("earlier", matches))
            .select("query_id", "capture_id", "section", "type", "id", "name"))
