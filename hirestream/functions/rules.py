"""Column-level rules for postings: work modes, places, tags, salary, page text.

Each function maps Columns to a Column with Spark built-ins only, so the
rules run inside the JVM next to the scan and can be applied before any
shuffle (text-heavy inputs are reduced to small arrays before they move).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import vocab
from .text import JS_WHITESPACE_CHARS, WS, WS_CLASS, col_of, contains_any, empty_to_null, js_trim, lit_array


def _distinct_in_order(values: Iterable[str]) -> list[str]:
    seen: dict[str, None] = {}
    for v in values:
        seen.setdefault(v, None)
    return list(seen)


# ---------------------------------------------------------------- work mode

def normalize_workmode(raw: Column | str,
                       rules=vocab.WORKMODE_NORMAL_RULES,
                       fallback: str = vocab.WORKMODE_NORMAL_FALLBACK) -> Column:
    """Free text to remote / on-site / hybrid; null or '' stays null."""
    raw = col_of(raw)
    low = F.lower(raw)
    expr = F.lit(fallback)
    for mode, subs in reversed(rules):
        expr = F.when(contains_any(low, subs), F.lit(mode)).otherwise(expr)
    return F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string")).otherwise(expr)


def infer_workmode(title: Column | str, source: str, rules=None) -> Column:
    """Work mode from a posting title under one source's ordered rule list."""
    ordered, fallback = (rules or vocab.WORKMODE_RULES)[source]
    low = F.lower(F.coalesce(col_of(title), F.lit("")))
    expr = F.lit(fallback)
    for mode, subs in reversed(ordered):
        expr = F.when(contains_any(low, subs), F.lit(mode)).otherwise(expr)
    return expr


def infer_workmode_by_source(title: Column | str, source: Column | str, rules=None) -> Column:
    """As ``infer_workmode`` with the rule list picked per row from ``source``."""
    rules = rules or vocab.WORKMODE_RULES
    src = col_of(source)
    expr = F.lit(None).cast("string")
    for name in reversed(list(rules)):
        expr = F.when(src == name, infer_workmode(title, name, rules)).otherwise(expr)
    return expr


# ------------------------------------------------------------------- places

def _country() -> Column:
    return F.array(F.lit(vocab.COUNTRY))


def ats_location(text: Column | str) -> Column:
    """Location text of the applicant-tracking listing to a list of places.

    A JSON array of strings gives its items with the first ``Romania-``
    removed and trimmed.  Any other text is tested case-sensitively for the
    two big cities, else it is the country.
    """
    text = col_of(text)
    parsed = F.try_parse_json(text)
    is_str_array = F.coalesce(
        F.schema_of_variant(parsed).isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))
    items = F.try_variant_get(parsed, "$", "array<string>")
    cleaned = F.transform(items, lambda x: js_trim(F.regexp_replace(x, "(?s)^(.*?)Romania-", "$1")))
    fallback = (F.when(F.contains(text, F.lit("Bucuresti")) | F.contains(text, F.lit("Bucharest")),
                       F.array(F.lit("București")))
                .when(F.contains(text, F.lit("Cluj")), F.array(F.lit("Cluj-Napoca")))
                .otherwise(_country()))
    return F.when(is_str_array, cleaned).otherwise(fallback)


def board_location(text: Column | str) -> Column:
    """Board location: the extracted place, else the country."""
    text = col_of(text)
    return F.when(F.coalesce(text, F.lit("")) == "", _country()).otherwise(F.array(text))


def card_location(text: Column | str) -> Column:
    """Card location: drop a leading ``Romania`` and whitespace, trim; commas are not split."""
    text = col_of(text)
    loc = js_trim(F.regexp_replace(text, f"^Romania{WS_CLASS}*", ""))
    return F.when(loc.isNull() | (loc == "") | (loc == "Romania"), _country()).otherwise(F.array(loc))


def source_location(text: Column | str, source: Column | str) -> Column:
    src = col_of(source)
    return (F.when(src == "ats", ats_location(text))
            .when(src == "board", board_location(text))
            .when(src == "cards", card_location(text)))


def whitelist_locations(location: Column | str,
                        cities: Sequence[str] = vocab.ROMANIAN_CITIES) -> Column:
    """Keep known places (case and padding kept); unpadded ``romania`` becomes the country.

    An empty or null result becomes ``[România]``.
    """
    accepted = _distinct_in_order(list(vocab.COUNTRY_SPELLINGS) + [c.lower() for c in cities])
    accepted_arr = lit_array(accepted)
    kept = F.filter(col_of(location),
                    lambda x: F.coalesce(F.array_contains(accepted_arr, F.lower(js_trim(x))), F.lit(False)))
    mapped = F.transform(kept, lambda x: F.when(F.lower(x) == "romania", F.lit(vocab.COUNTRY)).otherwise(x))
    return F.when(F.coalesce(F.size(mapped), F.lit(-1)) > 0, mapped).otherwise(_country())


# --------------------------------------------------------------------- tags

def bind(value: Column, fn) -> Column:
    """``fn(v)`` where ``v`` is ``value`` computed once per row.

    Expressions used inside a higher-order function's lambda body are
    evaluated for every array element; binding them to a lambda variable
    first (a one-element ``transform``) evaluates them once.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def keyword_hits(lower_text: Column, dictionary: Sequence[str] = vocab.ATS_KEYWORDS) -> Column:
    """Distinct dictionary terms found as substrings of an already lower-cased text.

    A term without a space lies within one word, so it is only looked for in the
    distinct words, a much shorter text.
    """
    terms = lit_array(_distinct_in_order(t.lower() for t in dictionary))

    def found(text: Column) -> Column:
        words = F.array_join(F.array_distinct(F.split(text, " ")), " ")
        return bind(F.struct(text.alias("text"), words.alias("words")), lambda x: F.filter(
            terms, lambda t: F.contains(F.when(F.contains(t, F.lit(" ")), x["text"]).otherwise(x["words"]), t)))

    return found(F.coalesce(lower_text, F.lit("")))


def keywords_with_hits(title: Column | str, text_hits: Column,
                       dictionary: Sequence[str] = vocab.ATS_KEYWORDS) -> Column:
    """Terms in the lower-cased title or already in ``text_hits``, in dictionary order.

    Lets the text side be reduced to its hit list before a join, while the
    result equals ``keywords(title, text)``.
    """
    terms = lit_array(_distinct_in_order(t.lower() for t in dictionary))
    pair = F.struct(F.lower(F.coalesce(col_of(title), F.lit(""))).alias("lt"),
                    F.coalesce(text_hits, F.array().cast("array<string>")).alias("hits"))
    return bind(pair, lambda p: F.filter(terms, lambda t: F.contains(p["lt"], t)
                                         | F.array_contains(p["hits"], t)))


def keywords(title: Column | str, text: Column | str,
             dictionary: Sequence[str] = vocab.ATS_KEYWORDS) -> Column:
    """Terms found in the lower-cased title or text, in dictionary order, distinct."""
    terms = lit_array(_distinct_in_order(t.lower() for t in dictionary))
    pair = F.struct(F.lower(F.coalesce(col_of(title), F.lit(""))).alias("lt"),
                    F.lower(F.coalesce(col_of(text), F.lit(""))).alias("lx"))
    return bind(pair, lambda p: F.filter(terms, lambda t: F.contains(p["lt"], t) | F.contains(p["lx"], t)))


_RANGE_YEARS = f"(\\d+)-(\\d+){WS_CLASS}*ani"
_MIN_YEARS = f"minimum{WS_CLASS}*(\\d+){WS_CLASS}*years"


def experience(text: Column | str) -> Column:
    """``N-ani`` tags: every ``N-M ani`` in order, else every ``minimum N years``."""
    low = F.lower(F.coalesce(col_of(text), F.lit("")))
    ranges = F.regexp_extract_all(low, F.lit(_RANGE_YEARS), 1)
    minimums = F.regexp_extract_all(low, F.lit(_MIN_YEARS), 1)
    chosen = F.when(F.size(ranges) > 0, ranges).otherwise(minimums)
    return F.transform(chosen, lambda n: F.concat(n, F.lit("-ani")))


def text_flags(text: Column | str, flags=vocab.TEXT_FLAGS) -> Column:
    """Flag tags found in the lower-cased text, in flag order."""
    low = F.lower(F.coalesce(col_of(text), F.lit("")))
    return bind(low, lambda x: F.array_compact(F.array(*[F.when(contains_any(x, phrases), F.lit(tag)) for tag, phrases in flags])))


def combine_tags(keyword_list: Column, experience_list: Column, flag_list: Column,
                 cap: int = vocab.TAG_CAP) -> Column:
    """Keywords, then experience, then flags; repeats dropped keeping the first; capped."""
    return F.slice(F.array_distinct(F.concat(keyword_list, experience_list, flag_list)), 1, cap)


def build_tags(title: Column | str, text: Column | str,
               dictionary: Sequence[str] = vocab.ATS_KEYWORDS, cap: int = vocab.TAG_CAP) -> Column:
    return combine_tags(keywords(title, text, dictionary), experience(text), text_flags(text), cap)


def board_tags(title: Column | str, description: Column | str,
               dictionary: Sequence[str] = vocab.BOARD_KEYWORDS,
               cap: int = vocab.BOARD_TAG_CAP) -> Column:
    """Board dictionary hits in the description or title, capped; [] without a description."""
    desc = col_of(description)
    hits = F.slice(keywords(title, desc, dictionary), 1, cap)
    return F.when(F.coalesce(desc, F.lit("")) == "", F.array().cast("array<string>")).otherwise(hits)


def normalize_tags(tags: Column | str, cap: int = vocab.TAG_CAP) -> Column:
    """Lower case, combining marks removed after canonical decomposition, distinct, capped."""
    def clean(t: Column) -> Column:
        return F.regexp_replace(strip_accents(F.lower(t)), "\\p{M}+", "")
    return F.slice(F.array_distinct(F.transform(col_of(tags), clean)), 1, cap)


def strip_accents(c: Column) -> Column:
    # Spark has no Unicode normaliser built-in; translate maps each
    # precomposed letter to its base letter, which is what canonical
    # decomposition followed by mark removal yields, and stays in the JVM.
    return F.translate(c, _ACCENTED, _BASES)


# Precomposed lower-case letters and their base letters, built from Unicode
# decomposition data at import time for the Latin, Greek and Cyrillic
# blocks (the Romanian letters live in Latin Extended-A/B).
def _build_decomposition() -> tuple[str, str]:
    import unicodedata
    src, dst = [], []
    for cp in list(range(0x00C0, 0x0530)) + list(range(0x1E00, 0x2000)):
        ch = chr(cp)
        low = ch.lower()
        if len(low) != 1 or low in src:
            continue
        base = "".join(x for x in unicodedata.normalize("NFD", low) if not unicodedata.combining(x))
        if len(base) == 1 and base != low:
            src.append(low)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASES = _build_decomposition()


# ------------------------------------------------------------------- salary

_SALARY = f"(\\d{{3,4}}){WS_CLASS}*-{WS_CLASS}*(\\d{{3,4}}){WS_CLASS}*(ron|eur|lei)"


def salary(text: Column | str) -> Column:
    """First ``MIN-MAX CUR`` range in the lower-cased text, currency upper-cased.

    The text is scanned once for the whole range; its parts are then read
    from the short matched string.
    """
    low = F.lower(col_of(text))
    m = F.regexp_extract(low, _SALARY, 0)
    lo = F.regexp_extract(m, _SALARY, 1)
    hi = F.regexp_extract(m, _SALARY, 2)
    cur = F.regexp_extract(m, _SALARY, 3)
    return F.when(F.coalesce(m, F.lit("")) != "", F.concat(lo, F.lit("-"), hi, F.lit(" "), F.upper(cur)))


# ---------------------------------------------------------------- HTML text

# What a reader never sees (a comment, or a head, script or style element with
# its content) vanishes; any other tag separates words.  Both may be unclosed.
_INVISIBLE = ("(?is)<(?:!--.*?(?:-->|\\z)"
              "|(head|script|style)\\b[^>]*>.*?(?:</\\1\\s*>|\\z))")
_TAG = "(?i)</?[a-z!?][^>]*(?:>|\\z)"


def squash_ws(c: Column) -> Column:
    """JavaScript whitespace runs to one space, ends trimmed (translate, then one light regex)."""
    spaced = F.translate(c, JS_WHITESPACE_CHARS, " " * len(JS_WHITESPACE_CHARS))
    return F.btrim(F.regexp_replace(spaced, " {2,}", " "), F.lit(" "))


def visible_text(body: Column | str) -> Column:
    """Visible text of a rendered page: invisible parts and tags removed, whitespace collapsed."""
    return squash_ws(F.regexp_replace(F.regexp_replace(col_of(body), _INVISIBLE, ""), _TAG, " "))


def first_h1(body: Column | str) -> Column:
    """Trimmed inner text of the first ``<h1>`` element, or null."""
    pattern = "(?is)<h1\\b[^>]*>(.*?)</h1\\s*>"
    inner = F.regexp_extract(col_of(body), pattern, 1)
    text = js_trim(F.regexp_replace(F.regexp_replace(inner, "<[^>]*>", " "), WS_CLASS + "+", " "))
    return F.when(col_of(body).rlike(pattern), text)


def page_title(body: Column | str) -> Column:
    """First ``<title>`` text, tag case ignored, trimmed; null without one."""
    pattern = "(?i)<title>([^<]+)</title>"
    return F.when(col_of(body).rlike(pattern), js_trim(F.regexp_extract(col_of(body), pattern, 1)))


def is_2xx(status: Column | str) -> Column:
    s = col_of(status)
    return s.between(200, 299)


__all__ = [
    "normalize_workmode", "infer_workmode", "infer_workmode_by_source", "ats_location",
    "board_location", "card_location", "source_location", "whitelist_locations", "keyword_hits",
    "keywords_with_hits", "keywords", "experience", "text_flags", "combine_tags", "build_tags",
    "board_tags", "normalize_tags", "salary", "visible_text", "first_h1", "page_title", "is_2xx",
    "empty_to_null", "WS",
]
