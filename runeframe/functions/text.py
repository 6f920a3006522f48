"""Text-cleaning Column expressions: white space, names, rank suffixes and query aliases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as JavaScript's \s and String.prototype.trim see it (ASCII plus the Unicode spaces),
# written as a Java regex character-class body.
JS_SPACE_CLASS = (r"\t\n\x0B\f\r " + "".join(f"\\u{c:04X}" for c in (0x00A0, 0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF))
                  + r"\u2000-\u200A")
JS_SPACE = f"[{JS_SPACE_CLASS}]"

# ASCII word boundaries, as JavaScript's \b: a word character is [A-Za-z0-9_].
WB_BEFORE = r"(?<![A-Za-z0-9_])"
WB_AFTER = r"(?![A-Za-z0-9_])"

# The query alias list, applied in this order to a lowercased, trimmed query; each pattern
# rewrites every match, and later rules see the output of earlier ones.
# (pattern, replacement); \b marks an ASCII word boundary and \s any white space.
QUERY_ALIASES = [
    (r"karnors?", "karnor's"),
    (r"pok\b", "plane of knowledge"),
    (r"\bpof\b", "plane of fear"),
    (r"\bpoh\b", "plane of hate"),
    (r"\bpom\b", "plane of mischief"),
    (r"\bpoj\b", "plane of justice"),
    (r"\bpov\b", "plane of valor"),
    (r"\bpoinno\b", "plane of innovation"),
    (r"\bpon\b", "plane of nightmare"),
    (r"\bpod\b", "plane of disease"),
    (r"\bsol\s?a\b", "solusek's eye"),
    (r"\bsol\s?b\b", "nagafen"),
    (r"\bguk\b", "guk"),
    (r"\blguk\b", "lower guk"),
    (r"\buguk\b", "upper guk"),
    (r"\bha\b", "heroic adventure"),
    (r"\bhas\b", "heroic adventures"),
    (r"`", "'"),
]


def _java_alias_pattern(pattern: str) -> str:
    """Spell an alias pattern in Java regex with JavaScript's ASCII \\b and Unicode \\s."""
    out, i = [], 0
    while i < len(pattern):
        if pattern.startswith(r"\b", i):
            # a leading \b guards the character after it, a trailing one the character before it
            out.append(WB_BEFORE if i == 0 else WB_AFTER)
            i += 2
        elif pattern.startswith(r"\s", i):
            out.append(JS_SPACE)
            i += 2
        else:
            out.append(pattern[i])
            i += 1
    return "".join(out)


def trim_space(col: Column) -> Column:
    """Trim leading and trailing white space (JavaScript's trim)."""
    return F.regexp_replace(col, f"^{JS_SPACE}+|{JS_SPACE}+$", "")


def clean_name(col: Column) -> Column:
    """Trim and collapse inner white-space runs to one space; case and accents are kept."""
    return F.regexp_replace(trim_space(col), f"{JS_SPACE}+", " ")


def name_key(col: Column) -> Column:
    """Comparison key for names: cleaned and lowercased."""
    return F.lower(clean_name(col))


def normalize_query(col: Column) -> Column:
    """Lowercase, trim, then rewrite by the ordered alias list. Null stays null."""
    out = trim_space(F.lower(col))
    for pattern, replacement in QUERY_ALIASES:
        out = F.regexp_replace(out, _java_alias_pattern(pattern), replacement.replace("$", r"\$"))
    return out


def split_words(col: Column) -> Column:
    """White-space separated words, without the empty pieces that outer spaces leave."""
    return F.filter(F.split(col, f"{JS_SPACE}+"), lambda w: w != "")


# Rank suffixes that end a spell name: "rk. ii", "rk. iii", a Roman numeral II-X, or an integer 2-99.
ROMAN_RANKS = ["ii", "iii", "iv", "v", "vi", "vii", "viii", "ix", "x"]
RANK_SUFFIX = (r" (rk\. ii|rk\. iii|" + "|".join(sorted(ROMAN_RANKS, key=len, reverse=True))
               + r"|[2-9]|[1-9][0-9])$")


def spell_line(name: Column) -> Column:
    """The name line of a spell: cleaned, lowercased, with one final rank suffix removed."""
    key = name_key(name)
    return F.when(key.rlike(RANK_SUFFIX), F.regexp_replace(key, RANK_SUFFIX, "")).otherwise(key)


def spell_rank(name: Column) -> Column:
    """The rank a suffix names: 1 without a suffix, 2 for 'rk. ii', 3 for 'rk. iii', else its number."""
    suffix = F.regexp_extract(name_key(name), RANK_SUFFIX, 1)
    roman = F.create_map(*[x for i, r in enumerate(ROMAN_RANKS) for x in (F.lit(r), F.lit(i + 2))])
    return (F.when(suffix == "", F.lit(1))
            .when(suffix == "rk. ii", F.lit(2))
            .when(suffix == "rk. iii", F.lit(3))
            .when(suffix.rlike("^[0-9]+$"), suffix.cast("int"))
            .otherwise(F.element_at(roman, suffix)))
