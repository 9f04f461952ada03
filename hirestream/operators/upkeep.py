"""Upkeep of the stored postings: repairs, merged reposts and estimated expiration dates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules, vocab
from ..functions.text import contains_any, js_trim
from ..sources.tables import JOB_COLUMNS
from .tables import compact_jobs
from .validate import job_violations

TITLE_CHARS = 200
_HTML_TAG = "</?[A-Za-z][^>]*>"

#: Columns that are emptied when their repaired value still breaks one of these rules.
_OPTIONAL = {"company": ["company_not_upper"], "cif": ["cif_format"], "workmode": ["workmode_enum"], "salary": ["salary_format"],
             "tags": ["tags_too_many", "tags_not_lower", "tags_diacritics"]}


def _without_tags(text: Column) -> Column:
    """The text without HTML tags, also those that appear once others are gone; each pass removes at least one '<'."""
    passes = F.sequence(F.lit(0), F.length(F.regexp_replace(text, "[^<]", "")))
    return F.when(text.rlike(_HTML_TAG), F.aggregate(passes, text, lambda found, _: F.regexp_replace(found, _HTML_TAG, ""))).otherwise(text)


def repair_jobs(jobs: DataFrame) -> DataFrame:
    """Every stored row with its values repaired, plus ``reasons`` and ``emptied``.

    ``reasons`` names the rules that a URL or title still breaks: such a row
    can't be repaired.  ``emptied`` names the rules for which an optional value
    became null.  URL, dates and source never change.
    """
    status = F.lower(js_trim("status"))
    repaired = jobs.withColumns({
        "title": js_trim(F.substring(js_trim(_without_tags(F.col("title"))), 1, TITLE_CHARS)),
        "company": F.upper("company"),
        "cif": js_trim(F.regexp_replace(js_trim("cif"), "^[Rr][Oo]", "")),
        "tags": rules.normalize_tags("tags"),
        "location": rules.whitelist_locations("location"),
        "workmode": rules.normalize_workmode("workmode"),
        "status": F.when(status.isin(*vocab.JOB_STATUSES), status).otherwise("scraped"),
        "salary": F.upper(js_trim("salary"))}).withColumn("broken", job_violations())
    breaks = lambda names: F.arrays_overlap("broken", F.array(*map(F.lit, names)))
    of_row = F.filter("broken", lambda rule: rule.startswith("url_") | rule.startswith("title_"))
    return repaired.withColumns({
        **{column: F.when(~breaks(names), F.col(column)) for column, names in _OPTIONAL.items()},
        "vdate": F.when(F.col("status") == "verified", F.col("vdate")),
        "reasons": of_row, "emptied": F.array_except("broken", of_row)}).select(*JOB_COLUMNS, "reasons", "emptied")


_SOURCE_ORDER = ("ats", "board", "cards")


def merge_reposts(jobs: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row for each job: the stored postings of a cluster of URLs merged, with all their URLs.

    ``jobs`` holds each URL once.  The first row by source and URL stays, and
    takes what it lacks from the first row that has it; status and vdate are
    never taken from another row.  Every column is an aggregate of its own, so a
    large cluster is reduced before it is shuffled.
    """
    rank = reduce(lambda found, i: found.when(F.col("source") == _SOURCE_ORDER[i], i), range(1, len(_SOURCE_ORDER)),
                  F.when(F.col("source") == _SOURCE_ORDER[0], 0)).otherwise(len(_SOURCE_ORDER))
    order = F.struct(rank, "url")

    def filled(column: str) -> Column:
        kind = jobs.schema[column].dataType.typeName()
        return F.size(column) > 0 if kind == "array" else F.col(column) != "" if kind == "string" else F.col(column).isNotNull()

    own = {"url", "status", "vdate"}
    values = [F.min_by(column, F.when(filled(column), order)).alias(column) for column in JOB_COLUMNS if column not in own]
    merged = (jobs.join(clusters.select("url", "cluster_id"), "url", "left")
              .groupBy(F.col("cluster_id").isNull().alias("alone"), F.coalesce("cluster_id", "url").alias("job"))
              .agg(F.min_by(F.struct(*JOB_COLUMNS), order).alias("first"), F.array_sort(F.collect_list("url")).alias("urls"), *values))
    return merged.select(*[F.col(f"first.{c}").alias(c) if c in own else F.coalesce(c, f"first.{c}").alias(c) for c in JOB_COLUMNS], "urls")


def posting_lifetimes_checked(jobs: DataFrame, history: DataFrame, phrases=vocab.EXPIRY_PHRASES) -> DataFrame:
    """How many whole days each stored posting was seen open (source, days), and whether it ended then.

    A posting ends at the first capture that shows it closed after all that
    show it open; until then it is unfinished at the last open one.
    """
    status = F.col("http_status")
    answered = status.between(200, 299)
    closed = status.isin(404, 410) | (answered & contains_any(F.lower(F.coalesce("body", F.lit(""))), phrases))
    seen = history.select("url", F.struct("checked_at", "capture_id").alias("at"), closed.alias("closed")).where(closed | answered)
    ends = (seen.join(compact_jobs(jobs).select("url", "date", "source"), "url").where(F.col("at.checked_at") > F.col("date"))
            .groupBy("url", "date", "source")
            .agg(F.max(F.when(~F.col("closed"), F.col("at"))).alias("open"), F.collect_set(F.when(F.col("closed"), F.col("at"))).alias("closings")))
    end = F.array_min(F.filter("closings", lambda at: F.col("open").isNull() | (at > F.col("open"))))
    last = F.coalesce(end, "open")["checked_at"]
    return ends.select("source", F.floor((F.unix_micros(last) - F.unix_micros("date")) / F.lit(86_400_000_000)).cast("int").alias("days"),
                       end.isNotNull().alias("ended"))


def typical_lifetime(lifetimes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Median lifetime by the product-limit estimator, which also learns from unfinished lifetimes; no row where most outlast the data."""
    by_day = lifetimes.groupBy(*by, "days").agg(F.count_if("ended").alias("ended"), F.count("*").alias("n"))
    # one row for each day at most, however many postings there are
    still_open = F.sum("n").over(Window.partitionBy(*by).orderBy(F.desc("days")))
    survival = F.product(1 - F.col("ended") / F.col("open")).over(Window.partitionBy(*by).orderBy("days"))
    return (by_day.withColumn("open", still_open).withColumn("survival", survival).where(F.col("survival") <= 0.5 + 1e-9)
            .groupBy(*by).agg(F.min("days").alias("typical_days")))


def estimate_expirations(jobs: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Stored rows with a missing expiration date set to their date plus the typical lifetime of their source, else of all."""
    by_source = typical_lifetime(lifetimes, ("source",)).withColumnRenamed("source", "of_source")
    overall = typical_lifetime(lifetimes).agg(F.min("typical_days").alias("of_all"))  # one row, null if there is no estimate
    days = F.coalesce("typical_days", "of_all")
    return (jobs.join(F.broadcast(by_source), F.col("source").eqNullSafe(F.col("of_source")), "left").join(F.broadcast(overall))
            .withColumn("expirationdate", F.coalesce("expirationdate", F.col("date") + F.make_dt_interval(days))).select(*JOB_COLUMNS))
