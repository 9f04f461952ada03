"""Liveness of stored postings: verdicts from captured checks, summaries and reports."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..documents import write_documents
from ..functions import rules, vocab
from ..functions.text import JS_WHITESPACE_CHARS, contains_any
from ..sources.tables import JOB_COLUMNS, captures


def classify_by_content(fetches: DataFrame, phrases=vocab.EXPIRY_PHRASES) -> DataFrame:
    """Per check capture: ``error`` without a response, else ``expired`` when the
    lower-cased body holds an expiry phrase, else ``active``; plus the page title.

    The HTTP status is ignored apart from "no response".
    """
    checks = captures(fetches, kind="check")
    body = F.lower(F.coalesce(F.col("body"), F.lit("")))
    expired = contains_any(body, phrases)
    no_response = F.col("http_status") == 0
    status = (F.when(no_response, F.lit("error"))
              .when(expired, F.lit("expired")).otherwise(F.lit("active")))
    return (checks.select("fetch_id", "cif", "url", F.col("http_status").cast("int"),
                          status.alias("status"),
                          F.when(~no_response, rules.page_title("body")).alias("title"),
                          F.when(no_response, F.col("error")).alias("error"),
                          "fetched_at")
            .dropDuplicates(["fetch_id"]))


def classify_by_status(fetches: DataFrame) -> DataFrame:
    """Per check capture, verdicts under the two status policies.

    ``not_2xx``: 2xx is active, anything else (no response included) expired.
    ``gone``: 200 active; 404 or no response expired; any other status error.
    """
    checks = captures(fetches, kind="check")
    s = F.col("http_status")
    not_2xx = F.when(s.between(200, 299), F.lit("active")).otherwise(F.lit("expired"))
    gone = (F.when(s == 200, F.lit("active")).when(s.isin(404, 0), F.lit("expired"))
            .otherwise(F.lit("error")))
    return (checks.select("fetch_id", "cif", "url", s.cast("int").alias("http_status"),
                          not_2xx.alias("not_2xx"), gone.alias("gone"), "fetched_at")
            .dropDuplicates(["fetch_id"]))


def latest_per(df: DataFrame, keys, order=("fetched_at", "fetch_id")) -> DataFrame:
    """The row with the largest ``order`` per ``keys`` (grouped ``max_by``, partial aggregation)."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("w"))
            .select(*keys, *[F.col(f"w.{c}").alias(c) for c in others]))


def latest_url_checks(fetches: DataFrame) -> DataFrame:
    """Content verdict of the latest check of each URL, whoever asked for it."""
    return latest_per(classify_by_content(fetches).drop("cif"), ["url"])


def check_url_lists(listed: DataFrame, checks: DataFrame) -> DataFrame:
    """Each listed URL once: the files that list it and its latest verdict, or ``unchecked``."""
    files = listed.groupBy("url").agg(F.array_sort(F.collect_set("file_name")).alias("files"))
    return files.join(checks, "url", "left").select(
        "url", "files", F.coalesce("status", F.lit("unchecked")).alias("status"), "title", "http_status", "error")


def url_list_counts(checked: DataFrame) -> DataFrame:
    """Active, expired, error and unchecked URLs of each list file."""
    return (checked.select(F.explode("files").alias("file_name"), "status").groupBy("file_name")
            .agg(*[F.count_if(F.col("status") == s).alias(s) for s in ("active", "expired", "error", "unchecked")]))


def promote_postings(jobs: DataFrame, checks: DataFrame) -> DataFrame:
    """Stored postings with scraped ones advanced whose page works.

    With all details they become ``verified``, dated by the check; with one
    missing they become ``tested``.  Every other row stays as it is.
    """
    works = (checks.where((F.col("status") == "active") & F.col("http_status").between(200, 299))
             .select("url", F.col("fetched_at").alias("checked_at")))
    filled = [F.coalesce(F.col(c) != "", F.lit(False)) for c in ("title", "company", "cif", "workmode")]
    filled += [F.coalesce(F.size(c) > 0, F.lit(False)) for c in ("location", "tags")]
    advances = F.col("checked_at").isNotNull() & (F.col("status").isNull() | (F.col("status") == "scraped"))
    verified = advances & reduce(and_, filled)
    return jobs.join(works, "url", "left").withColumns({
        "status": F.when(verified, "verified").when(advances, "tested").otherwise(F.col("status")),
        "vdate": F.when(verified, F.col("checked_at")).otherwise(F.col("vdate"))}).select(*JOB_COLUMNS)


def liveness_summary(verdicts: DataFrame) -> DataFrame:
    """Per cif: total, active, expired and error counts of (cif, url) verdicts."""
    return (verdicts.groupBy("cif")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("status") == "active").alias("active"),
                 F.count_if(F.col("status") == "expired").alias("expired"),
                 F.count_if(F.col("status") == "error").alias("error"))
            .select("cif", *[F.col(c).cast("bigint") for c in ("total", "active", "expired", "error")]))


def expiry_report(checked: DataFrame, run_ts) -> DataFrame:
    """Per cif with at least one expired check: counts and the expired and failed URLs.

    URL lists are gathered per employer; for employers with very many
    postings use ``liveness_summary`` plus the row-level checks instead.
    """
    g = (checked.groupBy("cif")
         .agg(F.count(F.lit(1)).alias("total"),
              F.count_if(F.col("status") == "active").alias("active"),
              F.count_if(F.col("status") == "expired").alias("expired"),
              F.count_if(F.col("status") == "error").alias("error"),
              F.array_sort(F.collect_list(F.when(F.col("status") == "expired",
                                                 F.struct("url", "title")))).alias("expired_jobs"),
              F.array_sort(F.collect_list(F.when(F.col("status") == "error",
                                                 F.struct("url", "error")))).alias("error_jobs")))
    return g.where(F.col("expired") > 0).select(
        "cif", F.lit(run_ts).cast("timestamp").alias("timestamp"),
        *[F.col(c).cast("bigint") for c in ("total", "active", "expired", "error")],
        "expired_jobs", "error_jobs")


def write_expiry_reports(checked: DataFrame, run_ts, path: str) -> None:
    """Write the reports of ``expiry_report`` as one JSON document per employer, however many URLs it lists."""
    counts = liveness_summary(checked).where(F.col("expired") > 0)
    heads = counts.select("cif", F.struct("cif", F.lit(run_ts).cast("timestamp").alias("timestamp"), "total", "active", "expired",
                                          "error").alias("head"))

    def urls(status: str, detail: str) -> DataFrame:
        return checked.where(F.col("status") == status).select("cif", F.col("url").alias("place"), F.struct("url", detail).alias("item"))

    write_documents(heads, {"expired_jobs": urls("expired", "title"), "error_jobs": urls("error", "error")}, path)


# Reference SQL (DuckDB, tables as views under their names).

CLASSIFY_BY_STATUS_SQL = """
SELECT DISTINCT fetch_id, cif, url, http_status,
       CASE WHEN http_status BETWEEN 200 AND 299 THEN 'active' ELSE 'expired' END AS not_2xx,
       CASE WHEN http_status = 200 THEN 'active' WHEN http_status IN (404, 0) THEN 'expired' ELSE 'error' END AS gone
FROM fetches WHERE kind = 'check'
"""

_PHRASES_SQL = " OR ".join(f"contains(lower(coalesce(body, '')), '{p}')" for p in vocab.EXPIRY_PHRASES)

_JS_WS_SQL = JS_WHITESPACE_CHARS.replace("'", "''")

CLASSIFY_BY_CONTENT_SQL = f"""
SELECT DISTINCT fetch_id, cif, url, http_status,
       CASE WHEN http_status = 0 THEN 'error' WHEN {_PHRASES_SQL} THEN 'expired' ELSE 'active' END AS status,
       CASE WHEN http_status <> 0 AND regexp_matches(body, '(?i)<title>([^<]+)</title>')
            THEN trim(regexp_extract(body, '(?i)<title>([^<]+)</title>', 1), '{_JS_WS_SQL}') END AS title,
       CASE WHEN http_status = 0 THEN error END AS error
FROM fetches WHERE kind = 'check'
"""

LIVENESS_SUMMARY_SQL = f"""
WITH checks AS (
  SELECT DISTINCT fetch_id, cif, url, http_status, fetched_at,
         CASE WHEN http_status = 0 THEN 'error' WHEN {_PHRASES_SQL} THEN 'expired' ELSE 'active' END AS status
  FROM fetches WHERE kind = 'check'),
latest AS (
  SELECT cif, url, arg_max(status, (fetched_at, fetch_id)) AS status FROM checks GROUP BY cif, url)
SELECT cif, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE status = 'active') AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE status = 'expired') AS BIGINT) AS expired,
       CAST(count(*) FILTER (WHERE status = 'error') AS BIGINT) AS error
FROM latest GROUP BY cif
"""
