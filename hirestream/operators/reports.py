"""Reports over captures and stored tables: lifetimes, run changes, quality, demand and spread.

All are grouped aggregations (partial aggregation map-side, one shuffle on
the grouping key) or small windows over per-employer run lists; nothing is
gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import captures

DAY_MICROS = 86_400_000_000


def month_of(ts) -> F.Column:
    """First day of the UTC calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def seen_postings(fetches: DataFrame, card_rows: DataFrame) -> DataFrame:
    """(cif, url, run_ts) of every posting seen: 2xx ats/board detail captures and extracted cards."""
    details = (fetches.where((F.col("kind") == "detail") & F.col("source").isin("ats", "board")
                             & F.col("http_status").between(200, 299))
               .select("cif", "url", "run_ts"))
    return details.unionByName(card_rows.select("cif", "url", "run_ts")).distinct()


def posting_lifetimes(seen: DataFrame) -> DataFrame:
    """Per (cif, url): first and last run seen, distinct runs, whole days between."""
    g = seen.groupBy("cif", "url").agg(F.min("run_ts").alias("first_run"), F.max("run_ts").alias("last_run"),
                                      F.count_distinct("run_ts").alias("runs"))
    days = F.floor((F.unix_micros("last_run") - F.unix_micros("first_run")) / F.lit(DAY_MICROS))
    return g.select("cif", "url", "first_run", "last_run", F.col("runs").cast("bigint"),
                    days.cast("bigint").alias("days_listed"))


def run_changes(seen: DataFrame) -> DataFrame:
    """Per (cif, run): postings seen, added since the employer's previous run, and removed."""
    s = seen.select("cif", "url", "run_ts").distinct()
    runs = s.select("cif", "run_ts").distinct()
    w = Window.partitionBy("cif").orderBy("run_ts")
    runs = runs.select("cif", "run_ts", F.lag("run_ts").over(w).alias("prev_run"),
                       F.lead("run_ts").over(w).alias("next_run"))
    with_runs = s.join(runs, ["cif", "run_ts"])
    seen_counts = s.groupBy("cif", "run_ts").agg(F.count(F.lit(1)).alias("seen"))
    prev_seen = s.select("cif", "url", F.col("run_ts").alias("prev_run"))
    added = (with_runs.join(prev_seen, ["cif", "url", "prev_run"], "left_anti")
             .groupBy("cif", "run_ts").agg(F.count(F.lit(1)).alias("added")))
    next_seen = s.select("cif", "url", F.col("run_ts").alias("next_run"))
    removed = (with_runs.where(F.col("next_run").isNotNull())
               .join(next_seen, ["cif", "url", "next_run"], "left_anti")
               .groupBy("cif", F.col("next_run").alias("run_ts")).agg(F.count(F.lit(1)).alias("removed")))
    out = runs.select("cif", "run_ts").join(seen_counts, ["cif", "run_ts"], "left") \
        .join(added, ["cif", "run_ts"], "left").join(removed, ["cif", "run_ts"], "left")
    return out.select("cif", "run_ts", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                         for c in ("seen", "added", "removed")])


def listing_completeness(fetches: DataFrame, ats_rows: DataFrame, ats_rejected: DataFrame,
                         store_rows: DataFrame) -> DataFrame:
    """Reported totals against captured rows per (run, cif, source) for ats listings and store pages."""
    ats_pages = (captures(fetches, "ats", "listing", ok_only=True)
                 .select("run_ts", "cif", "page_no",
                         F.coalesce(F.from_json("body", "struct<pagingData: struct<totalCount: bigint>>")
                                    ["pagingData"]["totalCount"], F.lit(0)).alias("reported"))
                 .groupBy("run_ts", "cif")
                 .agg(F.count_distinct("page_no").alias("pages"), F.max("reported").alias("reported"))
                 .withColumn("source", F.lit("ats")))
    ats_parsed = ats_rows.groupBy("run_ts", "cif").agg(F.count(F.lit(1)).alias("parsed"))
    ats_rej = (ats_rejected.where(F.col("reason") == "missing_job_id")
               .groupBy("run_ts", "cif").agg(F.count(F.lit(1)).alias("rejected")))
    ats_out = (ats_pages.join(ats_parsed, ["run_ts", "cif"], "left").join(ats_rej, ["run_ts", "cif"], "left"))
    store_pages = (captures(fetches, kind="portal", ok_only=True)
                   .select("run_ts", "cif", "page_no",
                           F.from_json("body", "struct<response: struct<numFound: bigint>>")
                           ["response"]["numFound"].alias("reported"))
                   .groupBy("run_ts", "cif")
                   .agg(F.count_distinct("page_no").alias("pages"),
                        F.coalesce(F.max("reported"), F.lit(0)).alias("reported"))
                   .withColumn("source", F.lit("store")))
    store_parsed = store_rows.groupBy("run_ts", "cif").agg(F.count(F.lit(1)).alias("parsed"))
    store_out = store_pages.join(store_parsed, ["run_ts", "cif"], "left").withColumn("rejected", F.lit(0))
    both = ats_out.unionByName(store_out)
    z = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("pages", "reported", "parsed", "rejected")]
    out = both.select("run_ts", "cif", "source", *z)
    return out.withColumn("missing", F.col("reported") - F.col("parsed") - F.col("rejected"))


def fetch_health(fetches: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Capture quality per (run, source, kind), counting each distinct fetch once.

    Redelivered copies are collapsed by a first aggregation on ``fetch_id``
    that carries only small per-fetch values (the body is reduced to its byte
    length map-side), then a second aggregation forms the report.
    """
    per_fetch = (fetches.select("fetch_id", "run_ts", "source", "kind", "http_status", "fetched_at",
                                F.octet_length("body").alias("bytes"))
                 .groupBy("fetch_id")
                 .agg(F.count(F.lit(1)).alias("copies"), F.first("run_ts").alias("run_ts"),
                      F.first("source").alias("source"), F.first("kind").alias("kind"),
                      F.first("http_status").alias("http_status"), F.first("fetched_at").alias("fetched_at"),
                      F.first("bytes").alias("bytes")))
    s = F.col("http_status")
    late = F.unix_micros("fetched_at") - F.unix_micros("run_ts") > F.lit(late_after_hours * 3_600_000_000)
    g = (per_fetch.groupBy("run_ts", "source", "kind")
         .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_fetches"),
              F.count_if(s.between(200, 299)).alias("ok_2xx"),
              F.count_if((s != 0) & ~s.between(200, 299)).alias("other_status"),
              F.count_if(s == 0).alias("no_response"),
              F.count_if(late).alias("late"),
              F.coalesce(F.sum("bytes"), F.lit(0)).alias("body_bytes")))
    return g.select("run_ts", "source", "kind", F.col("rows").cast("bigint"),
                    F.col("distinct_fetches").cast("bigint"), F.col("ok_2xx").cast("bigint"),
                    F.col("other_status").cast("bigint"), F.col("no_response").cast("bigint"),
                    (F.col("rows") - F.col("distinct_fetches")).cast("bigint").alias("redelivered"),
                    F.col("late").cast("bigint"), F.col("body_bytes").cast("bigint"))


def registry_health(responses: DataFrame, attempts: DataFrame) -> DataFrame:
    """Register lookups per run: requests, attempts, outcomes and failure causes."""
    per_fetch = responses.groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("http_status") == 0).alias("no_response"),
        F.count_if(F.col("http_status").between(500, 599)).alias("server_errors"),
        F.count_if(F.col("http_status").between(200, 299) & (F.col("ok") == F.lit(False))
                   & F.col("error").eqNullSafe(F.lit("invalid JSON"))).alias("bad_json"))
    per_request = attempts.groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("success")).alias("succeeded"),
        F.count_if(~F.col("success")).alias("failed"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.count_if(F.col("success") & F.col("data_missing")).alias("null_data"))
    j = per_request.join(per_fetch, "run_ts", "full")
    cols = ("requests", "attempts", "succeeded", "failed", "retried", "no_response", "server_errors",
            "bad_json", "null_data")
    return j.select("run_ts", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def skill_demand_by_month(enriched: DataFrame) -> DataFrame:
    """Distinct postings and employers per (month, tag) over verified rows."""
    rows = (enriched.where(F.col("status") == "verified")
            .select(month_of("run_ts").alias("month"), "url", "cif", F.explode("tags").alias("tag")))
    return (rows.groupBy("month", "tag")
            .agg(F.count_distinct("url").alias("postings"), F.count_distinct("cif").alias("employers"))
            .select("month", "tag", F.col("postings").cast("bigint"), F.col("employers").cast("bigint")))


def location_distribution(prepared: DataFrame) -> DataFrame:
    """Distinct postings and employers per (month, place) over store-ready rows of every run."""
    rows = prepared.select(month_of("run_ts").alias("month"), "url", "cif",
                           F.explode(F.array_distinct("location")).alias("place"))
    return (rows.groupBy("month", "place")
            .agg(F.count_distinct("url").alias("postings"), F.count_distinct("cif").alias("employers"))
            .select("month", "place", F.col("postings").cast("bigint"), F.col("employers").cast("bigint")))


def salary_rows(enriched: DataFrame) -> DataFrame:
    """One row per (url, month) with a salary, from the month's latest run: lo, hi, currency."""
    s = enriched.where(F.col("salary").isNotNull()).select(
        "url", "run_ts", "salary", month_of("run_ts").alias("month"))
    latest = (s.groupBy("url", "month")
              .agg(F.max_by("salary", "run_ts").alias("salary")))
    m = "^(\\d+)-(\\d+) (\\S+)$"
    return latest.select(
        "url", "month",
        F.regexp_extract("salary", m, 1).cast("bigint").alias("lo"),
        F.regexp_extract("salary", m, 2).cast("bigint").alias("hi"),
        F.regexp_extract("salary", m, 3).alias("currency"))


def salary_ranges_by_currency(rows: DataFrame) -> DataFrame:
    """Per (month, currency): postings, bounds, means and inverted ranges."""
    return (rows.groupBy("month", "currency")
            .agg(F.count(F.lit(1)).cast("bigint").alias("postings"), F.min("lo").cast("bigint").alias("min_lo"),
                 F.max("hi").cast("bigint").alias("max_hi"), F.avg("lo").cast("double").alias("avg_lo"),
                 F.avg("hi").cast("double").alias("avg_hi"),
                 F.count_if(F.col("lo") > F.col("hi")).cast("bigint").alias("inverted")))


def approx_salary_quantiles(rows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per currency: exact postings and approximate quartiles of the lower bound (rank error 1/accuracy)."""
    q = F.percentile_approx("lo", [0.25, 0.5, 0.75], accuracy)
    g = rows.groupBy("currency").agg(F.count(F.lit(1)).cast("bigint").alias("postings"), q.alias("q"))
    return g.select("currency", "postings", *[F.col("q")[i].cast("double").alias(n)
                                              for i, n in enumerate(("q25", "q50", "q75"))])


def tag_cooccurrence(enriched: DataFrame, min_postings: int = 2) -> DataFrame:
    """Unordered tag pairs held together by postings (tags of each URL's latest verified run).

    A posting carries at most 20 tags, so it yields at most 190 pairs; pairs
    are counted with one grouped aggregation.
    """
    latest = (enriched.where(F.col("status") == "verified")
              .groupBy("url").agg(F.max_by("tags", "run_ts").alias("tags")))
    tags = latest.select("url", F.array_sort(F.array_distinct("tags")).alias("t"))
    n = F.size("t")
    idx = F.explode(F.filter(F.sequence(F.lit(0), F.greatest(n * n - 1, F.lit(0))),
                             lambda k: (k % n) > F.floor(k / n)))
    pairs = tags.where(F.size("t") >= 2).select("url", "t", idx.alias("k")).select(
        "url", F.get("t", F.floor(F.col("k") / F.size("t")).cast("int")).alias("tag_a"),
        F.get("t", (F.col("k") % F.size("t")).cast("int")).alias("tag_b"))
    return (pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).cast("bigint").alias("postings"))
            .where(F.col("postings") >= min_postings))


def cross_source_overlap(union: DataFrame) -> DataFrame:
    """Per (run, cif): distinct URLs and how many were carried by two or more sources (and by which pairs)."""
    per_url = (union.where(F.col("url").isNotNull() & (F.col("url") != ""))
               .groupBy("run_ts", "cif", "url")
               .agg(F.max((F.col("source") == "ats").cast("int")).alias("a"),
                    F.max((F.col("source") == "board").cast("int")).alias("b"),
                    F.max((F.col("source") == "cards").cast("int")).alias("c")))
    g = per_url.groupBy("run_ts", "cif").agg(
        F.count(F.lit(1)).alias("urls"),
        F.count_if(F.col("a") + F.col("b") + F.col("c") >= 2).alias("multi_source"),
        F.count_if((F.col("a") + F.col("b")) == 2).alias("ats_board"),
        F.count_if((F.col("a") + F.col("c")) == 2).alias("ats_cards"),
        F.count_if((F.col("b") + F.col("c")) == 2).alias("board_cards"))
    return g.select("run_ts", "cif", *[F.col(c).cast("bigint") for c in
                                       ("urls", "multi_source", "ats_board", "ats_cards", "board_cards")])


def approx_distinct_urls_by_company(fetches: DataFrame, card_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct posting URLs per (cif, month)."""
    urls = (captures(fetches, kind="detail").select("cif", "url", "run_ts")
            .unionByName(card_rows.select("cif", "url", "run_ts")))
    return (urls.groupBy("cif", month_of("run_ts").alias("month"))
            .agg(F.approx_count_distinct("url", rsd).cast("bigint").alias("approx_urls")))


def approx_top_skills(enriched: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent tags over verified postings, each (url, tag) once, with rank.

    Counts come from a two-level aggregation ((url, tag) then tag), which is
    exact, so they are well inside any approximation bound; the per-tag
    result is tiny, so ranking it needs no wide window.
    """
    pairs = (enriched.where(F.col("status") == "verified")
             .select("url", F.explode("tags").alias("tag")).distinct())
    counts = pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("approx_count"))
    # distributed top-k (TakeOrderedAndProject), then ranks over the k rows
    top = counts.orderBy(F.col("approx_count").desc(), F.col("tag")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("approx_count").desc(), F.col("tag"))))
    return ranked.select("tag", F.col("approx_count").cast("bigint"), F.col("rank").cast("int"))


def audit_duplicate_urls(jobs: DataFrame) -> DataFrame:
    """Per stored cif (null as its own group): rows against distinct URLs."""
    g = jobs.groupBy("cif").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("url").alias("distinct_urls"),
                                F.count_if(F.col("url").isNull()).alias("null_urls"))
    dup = F.col("rows") - F.col("distinct_urls") - F.col("null_urls")
    return g.select("cif", F.col("rows").cast("bigint"), F.col("distinct_urls").cast("bigint"),
                    dup.cast("bigint").alias("duplicate_rows"), (dup == 0).alias("ok"))


def company_stats(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """Per stored company: total and verified postings beside its profile."""
    counts = jobs.where(F.col("cif").isNotNull()).groupBy("cif").agg(
        F.count(F.lit(1)).alias("total_jobs"), F.count_if(F.col("status") == "verified").alias("verified_jobs"))
    c = companies.join(counts.withColumnRenamed("cif", "id"), "id", "left")
    return c.select("id", "company", "brand", "status", F.get("website", 0).alias("website"),
                    F.array_join("location", ", ").alias("locations"),
                    F.coalesce(F.col("total_jobs"), F.lit(0)).cast("bigint").alias("total_jobs"),
                    F.coalesce(F.col("verified_jobs"), F.lit(0)).cast("bigint").alias("verified_jobs"))


# Reference SQL (DuckDB, tables as views under their names) for the reports
# that plain SQL over the stored tables and captures can state.

FETCH_HEALTH_SQL = """
WITH per_fetch AS (
  SELECT fetch_id, count(*) AS copies, any_value(run_ts) AS run_ts, any_value(source) AS source,
         any_value(kind) AS kind, any_value(http_status) AS http_status, any_value(fetched_at) AS fetched_at,
         any_value(octet_length(encode(body))) AS bytes
  FROM fetches GROUP BY fetch_id)
SELECT run_ts, source, kind,
       CAST(sum(copies) AS BIGINT) AS rows,
       CAST(count(*) AS BIGINT) AS distinct_fetches,
       CAST(count(*) FILTER (WHERE http_status BETWEEN 200 AND 299) AS BIGINT) AS ok_2xx,
       CAST(count(*) FILTER (WHERE http_status <> 0 AND NOT http_status BETWEEN 200 AND 299) AS BIGINT)
         AS other_status,
       CAST(count(*) FILTER (WHERE http_status = 0) AS BIGINT) AS no_response,
       CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
       CAST(count(*) FILTER (WHERE fetched_at > run_ts + INTERVAL 24 HOUR) AS BIGINT) AS late,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS body_bytes
FROM per_fetch GROUP BY run_ts, source, kind
"""

AUDIT_DUPLICATE_URLS_SQL = """
SELECT cif, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT url) AS BIGINT) AS distinct_urls,
       CAST(count(*) - count(DISTINCT url) - count(*) FILTER (WHERE url IS NULL) AS BIGINT) AS duplicate_rows,
       count(*) - count(DISTINCT url) - count(*) FILTER (WHERE url IS NULL) = 0 AS ok
FROM jobs GROUP BY cif
"""

COMPANY_STATS_SQL = """
SELECT c.id, c.company, c.brand, c.status, c.website[1] AS website, array_to_string(c.location, ', ') AS locations,
       CAST(coalesce(j.total_jobs, 0) AS BIGINT) AS total_jobs,
       CAST(coalesce(j.verified_jobs, 0) AS BIGINT) AS verified_jobs
FROM companies c
LEFT JOIN (SELECT cif, count(*) AS total_jobs, count(*) FILTER (WHERE status = 'verified') AS verified_jobs
           FROM jobs WHERE cif IS NOT NULL GROUP BY cif) j ON j.cif = c.id
"""
