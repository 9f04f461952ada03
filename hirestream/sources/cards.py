"""Search-result card source: result cards parsed out of captured search pages.

Cards are found with CSS selector lists over a DOM, which regular
expressions cannot do reliably (nesting, attribute order, unclosed tags).
Each page is parsed with the standard library's ``html.parser`` inside an
Arrow batch function, so Spark still partitions the pages and moves whole
batches between the JVM and Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
import sys
from urllib.parse import urljoin

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules, vocab
from ..functions.text import JS_WHITESPACE_CHARS, empty_to_null
from .tables import captures

VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

CARD_OUTPUT_SCHEMA = ("fetch_id long, run_ts timestamp, cif string, page_no int, pos int, "
                      "title string, company string, location_text string, url string")


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "_Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(out)

    def descendants(self) -> Iterator["_Node"]:
        stack = list(reversed([c for c in self.children if isinstance(c, _Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, _Node)]))


class _TreeBuilder(HTMLParser):
    """Forgiving DOM builder: void elements have no children, stray end tags are ignored."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.current)
        self.current.children.append(node)

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


_SIMPLE = re.compile(r"""^(?P<tag>[a-zA-Z][\w-]*)?(?P<rest>(?:\.[\w-]+|\[[^\]]+\])*)$""")
_PART = re.compile(r"""\.([\w-]+)|\[\s*([\w-]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\]\s]+)))?\s*\]""")


def compile_selector(selector_list: str):
    """Compile a comma list of compound selectors (tag, .class, [attr], [attr=value])."""
    compiled = []
    for sel in selector_list.split(","):
        sel = sel.strip()
        m = _SIMPLE.match(sel)
        if not m:
            raise ValueError(f"unsupported selector: {sel}")
        tag = (m.group("tag") or "").lower() or None
        classes, attrs = [], []
        for part in _PART.finditer(m.group("rest")):
            if part.group(1):
                classes.append(part.group(1))
            else:
                value = next((g for g in part.group(3, 4, 5) if g is not None), None)
                attrs.append((part.group(2).lower(), value))
        compiled.append((tag, tuple(classes), tuple(attrs)))

    def matches(node: _Node) -> bool:
        for tag, classes, attrs in compiled:
            if tag and node.tag != tag:
                continue
            if classes and not set(classes) <= node.classes():
                continue
            if any(a not in node.attrs or (v is not None and node.attrs[a] != v) for a, v in attrs):
                continue
            return True
        return False

    return matches


DEFAULT_SELECTORS = {
    "card": vocab.CARD_SELECTOR,
    "title": vocab.CARD_TITLE_SELECTOR,
    "company": vocab.CARD_COMPANY_SELECTOR,
    "location": vocab.CARD_LOCATION_SELECTOR,
    "link": vocab.CARD_LINK_SELECTOR,
}


def parse_cards(html: str, page_url: str, selectors: dict[str, str] | None = None,
                strip_chars: str = JS_WHITESPACE_CHARS) -> list[tuple]:
    """(title, company, location, url) of every card with a title and a link, in document order."""
    sel = dict(DEFAULT_SELECTORS, **(selectors or {}))
    is_card = compile_selector(sel["card"])
    is_title = compile_selector(sel["title"])
    is_company = compile_selector(sel["company"])
    is_location = compile_selector(sel["location"])
    is_link = compile_selector(sel["link"])
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    out = []
    for card in builder.root.descendants():
        if not is_card(card):
            continue
        found = {}
        for node in card.descendants():
            for key, test in (("title", is_title), ("company", is_company),
                              ("location", is_location), ("link", is_link)):
                if key not in found and test(node):
                    found[key] = node
            if len(found) == 4:
                break
        title = found["title"].text().strip(strip_chars) if "title" in found else None
        company = found["company"].text().strip(strip_chars) if "company" in found else None
        location = found["location"].text().strip(strip_chars) if "location" in found else None
        href = found["link"].attrs.get("href") if "link" in found else None
        url = urljoin(page_url or "", href) if href else None
        if title and url:
            out.append((title, company, location, url))
    return out


def _card_batches(selectors: dict[str, str], strip_chars: str):
    """Arrow batch function: pages in, one row per kept card out."""
    names = ["fetch_id", "run_ts", "cif", "page_no", "pos", "title", "company", "location_text", "url"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _cards_of_batch(batch, names, selectors, strip_chars)
    return run


def _cards_of_batch(batch, names, selectors, strip_chars):
    cols = {k: [] for k in names}
    d = batch.to_pydict()
    for i in range(batch.num_rows):
        cards = parse_cards(d["body"][i], d["url"][i], selectors, strip_chars)
        for pos, (title, company, location, url) in enumerate(cards):
            cols["fetch_id"].append(d["fetch_id"][i])
            cols["run_ts"].append(d["run_ts"][i])
            cols["cif"].append(d["cif"][i])
            cols["page_no"].append(d["page_no"][i])
            cols["pos"].append(pos)
            cols["title"].append(title)
            cols["company"].append(company)
            cols["location_text"].append(location)
            cols["url"].append(url)
    return pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)


_ARROW_SCHEMA = pa.schema([
    ("fetch_id", pa.int64()), ("run_ts", pa.timestamp("us", tz="UTC")), ("cif", pa.string()),
    ("page_no", pa.int32()), ("pos", pa.int32()), ("title", pa.string()), ("company", pa.string()),
    ("location_text", pa.string()), ("url", pa.string()),
])


def extract_result_cards(fetches: DataFrame, run_ts=None, selectors: dict[str, str] | None = None) -> DataFrame:
    """One row per result card with a title and a link in 2xx search-page captures."""
    pages = (captures(fetches, "cards", "listing", ok_only=True, run_ts=run_ts)
             .select("fetch_id", "run_ts", "cif", F.col("page_no").cast("int").alias("page_no"),
                     "url", "body"))
    parser = _card_batches(dict(DEFAULT_SELECTORS, **(selectors or {})), JS_WHITESPACE_CHARS)
    cards = pages.mapInArrow(parser, CARD_OUTPUT_SCHEMA)
    return (cards.dropDuplicates(["fetch_id", "pos"])
            .select("run_ts", "cif", "page_no", "pos", "title", "company", "location_text", "url"))


# Python workers need not have this package installed: the page parser is
# shipped by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def assemble_card_jobs(cards: DataFrame, targets: DataFrame) -> DataFrame:
    """Cards to raw postings: first card per URL in each (run_ts, cif), with defaults."""
    first = (cards.groupBy("run_ts", "cif", "url")
             .agg(F.min_by(F.struct("title", "company", "location_text", "page_no", "pos"),
                           F.struct("page_no", "pos")).alias("c"))
             .select("run_ts", "cif", "url", "c.*"))
    joined = first.join(targets.select("cif", "default_company"), "cif", "left")
    title = F.coalesce(empty_to_null(F.btrim(F.col("title"), F.lit(JS_WHITESPACE_CHARS))),
                       F.lit(vocab.UNKNOWN_TITLE))
    return joined.select(
        "run_ts", "cif", "url", title.alias("title"),
        F.upper(F.coalesce(empty_to_null("company"), empty_to_null("default_company"))).alias("company"),
        rules.card_location("location_text").alias("location"),
        rules.infer_workmode(title, "cards").alias("workmode"),
        F.lit("cards").alias("source"), "page_no", "pos")


def card_source_jobs(fetches: DataFrame, targets: DataFrame, run_ts=None) -> DataFrame:
    """Raw postings of the search-card source for each (cif, run)."""
    return (assemble_card_jobs(extract_result_cards(fetches, run_ts), targets)
            .select("run_ts", "cif", "url", "title", "company", "location", "workmode", "page_no", "pos"))
