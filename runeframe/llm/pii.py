"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

DataFrame functions only. The patterns use possessive quantifiers and fixed starting points, so their
time grows with the length of a text, also where it is one endless word or number."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans that begin together are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
#: Widest matches of each kind. Card and phone numbers are whole runs of digits and separators, of
#: the right number of digits; a run that holds more is no match.
WIDE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+(?=[0-9])(?:[ ().-]*+[0-9]){10,15}+(?![ ().-]*+[0-9])",
}
#: Exact layouts, also found next to other numbers. A span is added where no wide one of its kind lies.
STRICT = {
    "card": r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{2,7})(?![0-9])",
    "phone": r"\+[0-9]{1,3} ?\([0-9]{2,4}\) ?[0-9]{3,4}[ -][0-9]{4}(?![0-9])",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: A character that every match of the kind holds; texts without it are not searched.
HOLDS = {"email": "@", "ip": ".", "phone": "+", "ssn": "-"}
OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: Score of a confirmed span, what a context word just before it adds, and the least score reported.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.4}
CONTEXT_BONUS, CONTEXT_CHARS, LEAST_SCORE = 0.1, 40, 0.5
CONTEXT_WORDS = {
    "email": "mail|contact|write to", "ip": r"\bip\b|address|host|server", "card": "card|visa|master|credit|debit",
    "phone": "phone|call|tel|mobile|fax", "iban": "iban|account|bank", "ssn": "ssn|social security",
}


def iban_is_valid(iban: Column) -> Column:
    """The remainder by 97 of the number that the rearranged characters spell (A is 10, Z is 35) is 1."""
    compact = F.replace(iban, F.lit(" "))
    turned = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    digit = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(
        (rest * F.when(digit(c) > 9, 100).otherwise(10) + digit(c)) % 97)) == 1


def confirmed(kind: str, value: Column) -> Column:
    """Whether the checksum or number ranges of the kind hold."""
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", F.regexp_replace(value, "[ -]", ""))
    return iban_is_valid(value) if kind == "iban" else F.lit(True)


def located(text: Column, pattern: str, found: Column) -> Column:
    """start, end (code points, end exclusive) and value of each match, in order: what lies between
    the matches gives their places."""
    between = F.split(text, pattern, -1)
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        return F.struct(end.alias("at"), F.array_append(
            state["spans"], F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))).alias("spans"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(pairs, empty, add, lambda state: state["spans"])


def score(text: Column, kind: str, start: Column) -> Column:
    before = F.lower(F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT_CHARS))))
    return F.lit(SCORES[kind]) + F.when(before.rlike(CONTEXT_WORDS[kind]), CONTEXT_BONUS).otherwise(0.0)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (kind, start, end, score, wide).

    Whole texts are searched; null and empty ones have no spans. Places are code points, the end
    exclusive, sorted by start and then by kind as in ``KINDS``. ``wide`` marks the spans of the
    ``WIDE`` patterns; the others come from the exact layouts. Repeated rows give repeated results,
    and other columns are ignored."""
    searches = [(kind, pattern, wide) for patterns, wide in ((WIDE, True), (STRICT, False)) for kind, pattern in patterns.items()]
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    found = found.withColumns({
        f"found{i}": F.when(F.contains("text", F.lit(HOLDS[kind])) if kind in HOLDS else F.lit(True),
                            F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none)
        for i, (kind, pattern, _) in enumerate(searches)})
    kind_of = "array<struct<start:int,order:int,end:int,kind:string,score:double,wide:boolean>>"
    text = F.col("text")

    def spans(i: int, kind: str, pattern: str, wide: bool) -> Column:
        valid = F.filter(located(text, pattern, F.col(f"found{i}")), lambda x: confirmed(kind, x["value"]))
        rows = F.transform(valid, lambda x: F.struct(
            x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), x["end"].alias("end"), F.lit(kind).alias("kind"),
            score(text, kind, x["start"]).alias("score"), F.lit(wide).alias("wide")))
        return F.when(F.size(f"found{i}") > 0, rows.cast(kind_of)).otherwise(F.array().cast(kind_of))

    parts = found.select("doc_id", *[spans(i, *search).alias(f"spans{i}") for i, search in enumerate(searches)])
    joined = [reduce(lambda a, b: F.concat(a, b), [F.col(f"spans{i}") for i, search in enumerate(searches) if search[2] == wide]) for wide in (True, False)]
    parts = parts.select("doc_id", joined[0].alias("wide"), joined[1].alias("strict"))
    added = F.filter("strict", lambda x: (x["score"] >= LEAST_SCORE) & ~F.exists("wide", lambda y: (
        (x["kind"] == y["kind"]) & (x["start"] < y["end"]) & (y["start"] < x["end"]))))
    return parts.select("doc_id", F.transform(F.array_sort(F.concat("wide", added)), lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["score"].alias("score"), x["wide"].alias("wide"))).alias("spans"))
