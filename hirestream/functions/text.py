"""String helpers that reproduce web-page text conventions with Spark built-ins.

Captured pages were produced for a JavaScript scraper, so "trim" and "\\s"
mean JavaScript whitespace, and "empty" means null or ''.  Spark's own
``trim`` only removes spaces and Java's ``\\s`` misses the no-break space, so
these helpers spell the character sets out.  Everything here returns a
Column and stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript whitespace: tab..carriage return, space, no-break space, ogham
# space mark, en quad..hair space, line/paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space, BOM.
JS_WHITESPACE_CHARS = (
    "\t\n\u000b\u000c\r\u0020\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# The same set as a regular-expression character class body.
WS = "\\t\\n\\x0B\\f\\r \\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF"
WS_CLASS = f"[{WS}]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def js_trim(c: Column | str) -> Column:
    """Trim JavaScript whitespace from both ends (null stays null)."""
    return F.btrim(col_of(c), F.lit(JS_WHITESPACE_CHARS))


def empty_to_null(c: Column | str) -> Column:
    """'' becomes null, like JavaScript's ``x || undefined``."""
    return F.nullif(col_of(c), F.lit(""))








_SEP = "\u0001"


def lit_array(values) -> Column:
    """A constant array<string> built from one literal (folded to a constant by the optimizer).

    One literal keeps plan construction cheap for long word lists.
    """
    values = list(values)
    if not values:
        return F.array().cast("array<string>")
    assert all(_SEP not in v for v in values)
    return F.split(F.lit(_SEP.join(values)), _SEP)


def contains_any(c: Column, phrases) -> Column:
    """True when the string holds any of the phrases (null input gives null)."""
    cond = None
    for p in phrases:
        term = F.contains(c, F.lit(p))
        cond = term if cond is None else (cond | term)
    return cond


def scheme_host(url: Column | str) -> Column:
    """``scheme://host[:port]`` of a URL, or '' when it has none."""
    return F.regexp_extract(col_of(url), r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)
