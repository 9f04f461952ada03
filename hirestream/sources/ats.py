"""Applicant-tracking source: JSON listing pages and rendered detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules, vocab
from ..functions.text import contains_any, scheme_host
from .tables import captures

def _listing_items(fetches: DataFrame, run_ts=None) -> DataFrame:
    """Every entry of every 2xx listing's requisition list, read one by one.

    An entry that is not an object, or whose ``column`` is not a list, leaves the others intact.
    """
    pages = captures(fetches, "ats", "listing", ok_only=True, run_ts=run_ts)
    parsed = pages.select("fetch_id", "run_ts", "cif", "page_no", "url", F.try_parse_json("body").alias("doc"))
    items = parsed.select(
        "fetch_id", "run_ts", "cif", "page_no", "url",
        F.coalesce(F.try_variant_get("doc", "$.pagingData.totalCount", "bigint"), F.lit(0)).alias("total_count"),
        F.posexplode(F.try_variant_get("doc", "$.requisitionList", "array<variant>")).alias("pos", "item"))
    field = lambda name, kind: F.try_variant_get("item", f"$.{name}", kind).alias(name)
    return (items.select(
        "fetch_id", "run_ts", "cif", "page_no", "url", "total_count", "pos",
        F.coalesce(F.schema_of_variant("item").startswith("OBJECT"), F.lit(False)).alias("is_object"),
        F.struct(field("jobId", "string"), field("contestNo", "string"), field("column", "array<string>")).alias("req"),
        F.try_variant_get("item", "$.column", "variant").isNotNull().alias("has_column"))
            # redelivered captures are exact copies: drop them after parsing,
            # so the shuffle carries parsed rows rather than page bodies
            .dropDuplicates(["fetch_id", "pos"]))


def parse_ats_listing(fetches: DataFrame, run_ts=None,
                      detail_path: str = vocab.ATS_DETAIL_PATH) -> DataFrame:
    """One row per requisition with a jobId, its detail URL and the page's reported total.

    A body without ``requisitionList`` gives no rows; a missing total gives 0.
    Requisitions without jobId are left to ``ats_listing_rejects``.
    """
    items = _listing_items(fetches, run_ts).where(F.col("req.jobId").isNotNull())
    return items.select(
        "run_ts", "cif",
        F.col("page_no").cast("int").alias("page_no"),
        F.col("pos").cast("int").alias("pos"),
        F.col("req.jobId").alias("job_id"),
        F.col("req.contestNo").alias("uid"),
        F.get(F.col("req.column"), 0).alias("title"),
        F.get(F.col("req.column"), 1).alias("location_text"),
        F.get(F.col("req.column"), 2).alias("posted"),
        F.concat(scheme_host("url"), F.lit(detail_path), F.col("req.jobId")).alias("url"),
        F.col("total_count").cast("bigint").alias("total_count"))


def ats_listing_rejects(fetches: DataFrame, run_ts=None) -> DataFrame:
    """Quarantine of the listing source: unparseable bodies and malformed requisitions.

    A requisition with an id but without a usable ``column`` list is reported
    here and still listed, with null title, place and date.
    """
    pages = captures(fetches, "ats", "listing", ok_only=True, run_ts=run_ts)
    bad_json = (pages.where(F.try_parse_json("body").isNull())
                .select("fetch_id", "run_ts", "cif", F.lit("listing").alias("kind"), "url",
                        F.lit(None).cast("string").alias("item"),
                        F.lit("bad_listing_json").alias("reason"))
                .dropDuplicates(["fetch_id"]))
    reason = (F.when(~F.col("is_object"), "bad_requisition")
              .when(F.col("req.jobId").isNull(), "missing_job_id")
              .when(F.col("has_column") & F.col("req.column").isNull(), "bad_requisition_columns"))
    bad_items = (_listing_items(fetches, run_ts).where(reason.isNotNull())
                 .select("fetch_id", "run_ts", "cif", F.lit("listing").alias("kind"), "url",
                         F.col("req.jobId").alias("item"), reason.alias("reason")))
    return bad_json.unionByName(bad_items)


def extract_page_text(fetches: DataFrame, run_ts=None) -> DataFrame:
    """Visible text and first heading of each rendered detail capture.

    Head, script and style elements and comments are dropped, other tags
    become spaces, whitespace runs collapse.  Failed or non-2xx captures
    give null text and heading.
    """
    details = captures(fetches, "ats", "detail", run_ts=run_ts)
    usable = F.col("http_status").between(200, 299) & F.col("body").isNotNull()
    return (details
            .select("fetch_id", "run_ts", "cif", "url", F.col("http_status").cast("int"),
                    F.when(usable, rules.visible_text("body")).alias("text"),
                    F.when(usable, rules.first_h1("body")).alias("h1"))
            .dropDuplicates(["fetch_id"])
            .drop("fetch_id"))


def detail_signals(fetches: DataFrame, run_ts=None,
                   dictionary=vocab.ATS_KEYWORDS,
                   expired_markers=vocab.DETAIL_EXPIRED_MARKERS, tags: bool = True) -> DataFrame:
    """Per (run_ts, url), the latest detail capture reduced to small columns; without ``tags`` only whether it expired.

    The page text is turned into keyword hits, experience and flag tags,
    salary and an expiry flag right after the scan, so only these small
    values cross the shuffle to the listing join.
    """
    details = captures(fetches, "ats", "detail", run_ts=run_ts)
    usable = F.col("http_status").between(200, 299) & F.col("body").isNotNull()
    text = F.when(usable, rules.visible_text("body"))
    # the lower-cased text is a column of its own, read by several rules,
    # so it is computed once per row
    per_fetch = (details
                 .select("fetch_id", "run_ts", "url", "fetched_at", "http_status",
                         text.alias("text"))
                 .select("fetch_id", "run_ts", "url", "fetched_at", "http_status", "text",
                         F.lower(F.coalesce(F.col("text"), F.lit(""))).alias("lt"))
                 .select("fetch_id", "run_ts", "url", "fetched_at", "http_status",
                         ((F.col("http_status") == 0)
                          | F.coalesce(contains_any(F.col("text"), expired_markers), F.lit(False))).alias("expired"),
                         (F.coalesce(F.col("text"), F.lit("")) != "").alias("has_text"),
                         rules.keyword_hits(F.col("lt"), dictionary).alias("text_keywords"),
                         rules.experience("lt").alias("experience"),
                         rules.text_flags("lt").alias("flags"),
                         rules.salary("lt").alias("salary")))
    latest = F.struct("fetched_at", "fetch_id")
    payload = F.struct("http_status", "expired", *(["has_text", "text_keywords", "experience", "flags", "salary"] if tags else []))
    return (per_fetch.groupBy("run_ts", "url")
            .agg(F.max_by(payload, latest).alias("d"))
            .select("run_ts", "url", "d.*"))


def enrich_ats_jobs_detailed(fetches: DataFrame, run_ts=None,
                             dictionary=vocab.ATS_KEYWORDS, signals: DataFrame | None = None) -> DataFrame:
    """Listing rows joined to their latest detail capture, expired ones dropped.

    Keeps every listing column so the source job can add places and IDs.
    ``signals`` are the ``detail_signals``, if they were computed before.
    """
    listing = parse_ats_listing(fetches, run_ts)
    if signals is None:
        signals = detail_signals(fetches, run_ts, dictionary)
    joined = listing.join(signals, ["run_ts", "url"], "left")
    kept = joined.where(~F.coalesce(F.col("expired"), F.lit(False)))
    verified = F.coalesce(F.col("has_text"), F.lit(False))
    tags = rules.combine_tags(rules.keywords_with_hits(F.col("title"), F.col("text_keywords"), dictionary),
                              F.col("experience"), F.col("flags"))
    return kept.select(
        "run_ts", "cif", "url", "title",
        F.when(verified, F.lit("verified")).otherwise(F.lit("scraped")).alias("status"),
        F.when(verified, tags).alias("tags"),
        F.when(verified, F.col("salary")).alias("salary"),
        "page_no", "pos", "job_id", "uid", "location_text")


def enrich_ats_jobs(fetches: DataFrame, run_ts=None) -> DataFrame:
    """Listing rows with tags and salary from their detail page, marked verified; expired dropped."""
    return enrich_ats_jobs_detailed(fetches, run_ts).drop("job_id", "uid", "location_text")


def detail_expired_rejects(fetches: DataFrame, run_ts=None, signals: DataFrame | None = None) -> DataFrame:
    """Listing rows dropped because their detail capture failed or showed an expiry notice."""
    listing = parse_ats_listing(fetches, run_ts)
    if signals is None:
        signals = detail_signals(fetches, run_ts, tags=False)
    return (listing.join(signals.where("expired"), ["run_ts", "url"], "inner")
            .select("run_ts", "cif", F.lit("detail").alias("kind"), "url",
                    F.col("job_id").alias("item"),
                    F.when(F.col("http_status") == 0, F.lit("detail_failed"))
                    .otherwise(F.lit("detail_expired")).alias("reason")))


def ats_source_jobs(fetches: DataFrame, run_ts=None, signals: DataFrame | None = None) -> DataFrame:
    """Raw postings of the applicant-tracking source, first per URL in each (cif, run)."""
    enriched = enrich_ats_jobs_detailed(fetches, run_ts, signals=signals)
    first = (enriched.groupBy("run_ts", "cif", "url")
             .agg(F.min_by(F.struct("title", "status", "tags", "salary", "uid", "job_id", "page_no",
                                    "pos", "location_text"),
                           F.struct("page_no", "pos")).alias("r"))
             .select("run_ts", "cif", "url", "r.*"))
    return first.select(
        "run_ts", "cif", "url", "title",
        rules.ats_location("location_text").alias("location"),
        rules.infer_workmode("title", "ats").alias("workmode"),
        "tags", "salary", "status", "uid", "job_id", "page_no", "pos")
