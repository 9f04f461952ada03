"""Job-board source: listing pages with prerender links, detail pages with embedded fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules, vocab
from ..functions.text import WS_CLASS, empty_to_null, js_trim, scheme_host
from .tables import captures

# Title suffix the board appends to every page title.
BOARD_SITE_NAME = "Anunturi Zilnice"


def _attr(tag: Column, name: str) -> Column:
    """Value of an HTML attribute inside one tag's text (any quoting), or null when absent."""
    pattern = f"(?i)\\s{name}\\s*=\\s*(?:\"([^\"]*)\"|'([^']*)'|([^\\s\"'>]+))"
    value = F.concat(F.regexp_extract(tag, pattern, 1), F.regexp_extract(tag, pattern, 2),
                     F.regexp_extract(tag, pattern, 3))
    return F.when(tag.rlike(pattern), value)


def extract_listing_links(fetches: DataFrame, run_ts=None, marker: str = "/anunt/") -> DataFrame:
    """Detail URLs from ``<link rel=prerender>`` tags of 2xx listing captures, in document order.

    ``&amp;`` is decoded, a root-relative href gets the listing's scheme and
    host, and only hrefs holding ``marker`` are kept (repeats included).
    """
    pages = captures(fetches, "board", "listing", ok_only=True, run_ts=run_ts)
    base = scheme_host("url")
    tags = F.regexp_extract_all(F.col("body"), F.lit("(?i)<link\\b[^>]*>"), 0)
    hrefs = F.transform(
        F.filter(tags, lambda t: F.coalesce(_attr(t, "rel") == "prerender", F.lit(False))
                 & _attr(t, "href").isNotNull()),
        lambda t: F.regexp_replace(_attr(t, "href"), "&amp;", "&"))
    absolute = F.transform(hrefs, lambda h: F.when(h.startswith("/"), F.concat(base, h)).otherwise(h))
    kept = F.filter(absolute, lambda h: F.contains(h, F.lit(marker)))
    return (pages.select("fetch_id", "run_ts", "cif", F.col("page_no").cast("int").alias("page_no"),
                         F.posexplode(kept).alias("pos", "link"))
            .dropDuplicates(["fetch_id", "pos"])
            .select("run_ts", "cif", "page_no", F.col("pos").cast("int").alias("pos"),
                    F.col("link").alias("url")))


def _json_value(key: str) -> Column:
    return empty_to_null(F.regexp_extract(F.col("body"), f"\"{key}\"\\s*:\\s*\"([^\"]*)\"", 1))


def detail_fields(body_col: str = "body", site_name: str = BOARD_SITE_NAME) -> list[Column]:
    """Column expressions for the fields of one board detail page."""
    body = F.col(body_col)
    title_re = "<title>([^<]+)</title>"
    raw_title = F.when(body.rlike(title_re), F.regexp_extract(body, title_re, 1))
    suffix = f"{WS_CLASS}*\\|{WS_CLASS}*{site_name}{WS_CLASS}*\\z"
    title_text = js_trim(F.regexp_replace(raw_title, suffix, ""))
    sep = f"{WS_CLASS}+in{WS_CLASS}+"
    has_sep = title_text.rlike(sep)
    part0 = js_trim(F.when(has_sep, F.regexp_extract(title_text, f"(?s)^(.*?){sep}", 1))
                    .otherwise(title_text))
    part1 = F.when(has_sep, F.regexp_extract(title_text, f"(?s)^.*?{sep}(.*?)(?:{sep}|\\z)", 1))
    h1_re = "<h1[^>]*>([^<]+)</h1>"
    h1 = F.when(body.rlike(h1_re), js_trim(F.regexp_extract(body, h1_re, 1)))
    title = F.coalesce(empty_to_null(part0), empty_to_null(title_text), empty_to_null(h1))

    city_re = f"(?s)^(.*?){WS_CLASS}+(?:la{WS_CLASS}+|\\z)"
    title_city = F.when(part1.rlike(city_re), js_trim(F.regexp_extract(part1, city_re, 1)))
    location_id = empty_to_null(F.regexp_extract(body, "\"location_id\"\\s*:\\s*\"([^\"]+)\"", 1))
    location = F.coalesce(location_id, title_city)

    # escaped slashes of the embedded object (one or more backslashes) become '/'
    outbound = F.regexp_replace(_json_value("linkout_url"), "\\\\+/", "/")
    description = detail_description(body_col)
    return [title.alias("title"), location.alias("location"),
            _json_value("affiliation").alias("company"),
            _json_value("item_category3").alias("workmode_text"),
            outbound.alias("outbound_url"), description.alias("description")]


def detail_description(body_col: str = "body") -> Column:
    """Description of a board detail page: the embedded description text (literal \\n as space,
    tags removed), else the description meta tag."""
    body = F.col(body_col)
    opener = "\"description\":\"<p><br><\\\\/p>\\\\n\\\\n<p>([^\"]+)"
    desc = F.regexp_replace(F.regexp_replace(F.regexp_extract(body, opener, 1), "\\\\n", " "),
                            "<[^>]+>", "")
    meta = F.regexp_extract(body, "<meta name=\"description\" content=\"([^\"]+)\"", 1)
    return F.coalesce(empty_to_null(desc), empty_to_null(meta))


def extract_detail_fields(fetches: DataFrame, run_ts=None, site_name: str = BOARD_SITE_NAME) -> DataFrame:
    """Title, place, company, work type, outbound URL and description of each 2xx detail capture."""
    details = captures(fetches, "board", "detail", ok_only=True, run_ts=run_ts)
    return (details.select("fetch_id", "run_ts", "cif", "url", *detail_fields("body", site_name))
            .dropDuplicates(["fetch_id"])
            .drop("fetch_id"))


def latest_details(fetches: DataFrame, run_ts=None, site_name: str = BOARD_SITE_NAME) -> DataFrame:
    """Per (run_ts, url), the fields of the latest 2xx detail capture."""
    details = captures(fetches, "board", "detail", ok_only=True, run_ts=run_ts)
    fields = details.select("fetch_id", "fetched_at", "run_ts", "url", *detail_fields("body", site_name))
    payload = F.struct("title", "location", "company", "workmode_text", "outbound_url", "description")
    return (fields.groupBy("run_ts", "url")
            .agg(F.max_by(payload, F.struct("fetched_at", "fetch_id")).alias("d"))
            .select("run_ts", "url", "d.*"))


def assemble_board_jobs(links: DataFrame, details: DataFrame, targets: DataFrame,
                        dictionary=vocab.BOARD_KEYWORDS, cap: int = vocab.BOARD_TAG_CAP,
                        description_limit: int = 500) -> DataFrame:
    """Links joined to their detail fields with defaults, tags and the outbound URL preferred.

    ``links`` are extracted listing links, ``details`` one row per (run_ts, url)
    of detail fields.  The first link per URL within (run_ts, cif) in
    (page_no, pos) order is kept.
    """
    first = (links.groupBy("run_ts", "cif", "url")
             .agg(F.min_by(F.struct("page_no", "pos"), F.struct("page_no", "pos")).alias("p"))
             .select("run_ts", "cif", F.col("url").alias("page_url"), "p.page_no", "p.pos"))
    joined = first.join(details.withColumnRenamed("url", "page_url"), ["run_ts", "page_url"], "inner")
    defaults = targets.select("cif", F.col("default_company"))
    joined = joined.join(defaults, "cif", "left")
    title = F.coalesce(empty_to_null("title"), F.lit(vocab.UNKNOWN_TITLE))
    company = F.upper(F.coalesce(empty_to_null("company"), empty_to_null("default_company")))
    return joined.select(
        "run_ts", "cif", "page_url",
        F.coalesce(empty_to_null("outbound_url"), F.col("page_url")).alias("url"),
        title.alias("title"),
        company.alias("company"),
        rules.board_location("location").alias("location"),
        rules.infer_workmode(title, "board").alias("workmode"),
        rules.board_tags(title, F.col("description"), dictionary, cap).alias("tags"),
        F.substring(F.coalesce(F.col("description"), F.lit("")), 1, description_limit).alias("description"),
        "page_no", "pos")


def board_source_jobs(fetches: DataFrame, targets: DataFrame, run_ts=None) -> DataFrame:
    """Raw postings of the job-board source for each (cif, run)."""
    jobs = assemble_board_jobs(extract_listing_links(fetches, run_ts), latest_details(fetches, run_ts),
                               targets)
    return jobs.select("run_ts", "cif", "url", "page_url", "title", "company", "location", "workmode",
                       "tags", "description", "page_no", "pos")


def detail_failed_rejects(fetches: DataFrame, run_ts=None) -> DataFrame:
    """Detail captures (ats or board) without a 2xx response."""
    details = fetches.where((F.col("kind") == "detail") & F.col("source").isin("ats", "board")
                            & ~F.col("http_status").between(200, 299))
    if run_ts is not None:
        details = details.where(F.col("run_ts") == F.lit(run_ts).cast("timestamp"))
    return (details.select("fetch_id", "run_ts", "cif", F.lit("detail").alias("kind"), "url",
                           F.lit(None).cast("string").alias("item"),
                           F.lit("detail_failed").alias("reason"))
            .dropDuplicates(["fetch_id"]))
