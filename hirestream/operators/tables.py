"""Keyed changes and reads of the stored postings and company tables.

Plain Parquet has no MERGE, so each change computes the table's next state
with joins (anti-joins for replace and delete) and a writer puts that state
in a new folder beside the old one (see ``write_state``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import JOB_COLUMNS


def upsert_jobs(jobs: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows of other URLs unchanged (with their duplicates), plus every batch row.

    The batch must hold one row per URL; null or empty URLs are rejected.  It
    is read twice, so pass one that is written already: then a small batch is
    broadcast and the stored table is not shuffled.
    """
    new = batch.where(F.col("url").isNotNull() & (F.col("url") != "")).select(*JOB_COLUMNS)
    return jobs.join(new.select("url"), "url", "left_anti").select(*JOB_COLUMNS).unionByName(new)


def delete_jobs_by_company(jobs: DataFrame, cifs: DataFrame, column: str = "cif") -> DataFrame:
    """All stored rows except those whose cif is listed (null-cif rows are kept)."""
    listed = cifs.select(F.col(column).alias("cif")).where(F.col("cif").isNotNull()).distinct()
    return jobs.join(listed, "cif", "left_anti").select(*JOB_COLUMNS)


def delete_jobs_by_url(jobs: DataFrame, urls: DataFrame, column: str = "url") -> DataFrame:
    """All stored rows except every copy of a listed URL (exact comparison)."""
    listed = urls.select(F.col(column).alias("url")).where(F.col("url").isNotNull()).distinct()
    return jobs.join(listed, "url", "left_anti").select(*JOB_COLUMNS)


def _status_rank() -> F.Column:
    s = F.col("status")
    return (F.when(s == "verified", 0).when(s == "tested", 1).when(s == "published", 2)
            .when(s == "scraped", 3).otherwise(4))


def compact_jobs(jobs: DataFrame, keys=("url",)) -> DataFrame:
    """One row per URL (or other ``keys``): the latest date (nulls last), then status rank, smallest title, source.

    Rows with null or empty URL are dropped.  A grouped ``min_by`` keeps the
    winner with partial aggregation, so repeated copies collapse map-side.
    Any tie left after those keys is between rows that differ elsewhere and
    is settled by the rows' JSON text, so reruns agree.
    """
    valid = jobs.where(F.col("url").isNotNull() & (F.col("url") != ""))
    order = F.struct(F.col("date").isNull(), (-F.unix_micros("date")).alias("neg_date"),
                     _status_rank().alias("status_rank"),
                     F.col("title").isNull(), F.col("title"), F.col("source").isNull(), F.col("source"),
                     F.to_json(F.struct(*JOB_COLUMNS)))
    return valid.groupBy(*keys).agg(F.min_by(F.struct(*JOB_COLUMNS), order).alias("best")).select("best.*")


def scan_jobs(jobs: DataFrame, targets: DataFrame, limit: int | None = None) -> DataFrame:
    """Stored rows of the target cifs with the full match count; optional cap per company."""
    t = targets.select("cif").where(F.col("cif").isNotNull()).distinct()
    matched = jobs.join(t, "cif", "left_semi")
    counts = matched.groupBy("cif").agg(F.count(F.lit(1)).alias("match_count"))
    out = matched.join(counts, "cif")
    if limit is not None:
        w = Window.partitionBy("cif").orderBy(F.col("url").asc_nulls_last(), F.col("date").asc_nulls_last(),
                                              F.col("title").asc_nulls_last())
        out = out.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= limit).drop("_rn")
    return out.select(*JOB_COLUMNS, "match_count")


def search_companies(companies: DataFrame, targets: DataFrame, prefix: bool = False,
                     limit: int = 10) -> DataFrame:
    """Company documents by each target's brand (exact or prefix), up to ``limit`` by id, with match count."""
    t = targets.select(F.col("cif"), F.col("brand").alias("t_brand")) \
        .where(F.col("t_brand").isNotNull() & (F.col("t_brand") != ""))
    docs = companies.select("id", "company", "brand", "status").where(F.col("brand").isNotNull())
    if prefix:
        # a row for each beginning of a brand, so that prefixes meet by equality
        docs = docs.select("*", F.explode(F.transform(F.sequence(F.lit(1), F.length("brand")), lambda n: F.substring(
            "brand", F.lit(1), n))).alias("t_brand")).where(F.col("brand") != "")
    else:
        docs = docs.withColumn("t_brand", F.col("brand"))
    m = t.join(docs, "t_brand")
    # counts aggregate map-side; the ranked window keeps only ``limit`` rows
    # per target before its shuffle (a group limit), so a brand with very
    # many documents never lands whole in one task
    counts = m.groupBy("cif").agg(F.count(F.lit(1)).alias("match_count"))
    w = Window.partitionBy("cif").orderBy(F.col("id"))
    ranked = m.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= limit).join(counts, "cif")
    return ranked.select("cif", "id", "company", "brand", "status", F.col("rank").cast("int"),
                         F.col("match_count").cast("bigint"))


def top_jobs_per_company(jobs: DataFrame, targets: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` stored postings per target by (url, date, title), nulls last."""
    t = targets.select("cif").where(F.col("cif").isNotNull()).distinct()
    matched = jobs.join(t, "cif", "left_semi")
    w = Window.partitionBy("cif").orderBy(F.col("url").asc_nulls_last(), F.col("date").asc_nulls_last(),
                                          F.col("title").asc_nulls_last())
    ranked = matched.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("cif", F.col("rank").cast("int"), "url", "title",
                         F.array_join("location", ", ").alias("locations"), "workmode")


def write_state(df: DataFrame, table_root: str, name: str, version: str | None = None,
                mode: str = "errorifexists") -> str:
    """Write a table state to ``<table_root>/<name>/v=<version>`` and return that path.

    Each state goes to a new folder, so a job never overwrites the path it
    reads; callers switch readers to the new version once it is complete.
    """
    version = version or uuid.uuid4().hex
    path = f"{table_root.rstrip('/')}/{name}/v={version}"
    df.write.mode(mode).parquet(path)
    return path


def read_state(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# Reference SQL (DuckDB, tables as views under their names).

SCAN_JOBS_SQL = """
SELECT j.*, CAST(count(*) OVER (PARTITION BY j.cif) AS BIGINT) AS match_count
FROM jobs j WHERE j.cif IN (SELECT cif FROM targets WHERE cif IS NOT NULL)
"""

TOP_JOBS_PER_COMPANY_SQL = """
SELECT cif, CAST(rank AS INTEGER) AS rank, url, title, locations, workmode FROM (
  SELECT j.cif, row_number() OVER (PARTITION BY j.cif ORDER BY j.url NULLS LAST, j.date NULLS LAST,
                                   j.title NULLS LAST) AS rank,
         j.url, j.title, array_to_string(j.location, ', ') AS locations, j.workmode
  FROM jobs j WHERE j.cif IN (SELECT cif FROM targets WHERE cif IS NOT NULL))
WHERE rank <= 5
"""

SEARCH_COMPANIES_SQL = """
SELECT cif, id, company, brand, status, CAST(rank AS INTEGER) AS rank, CAST(match_count AS BIGINT) AS match_count
FROM (
  SELECT t.cif, c.id, c.company, c.brand, c.status,
         row_number() OVER (PARTITION BY t.cif ORDER BY c.id) AS rank,
         count(*) OVER (PARTITION BY t.cif) AS match_count
  FROM targets t JOIN companies c ON c.brand = t.brand
  WHERE t.brand IS NOT NULL AND t.brand <> '')
WHERE rank <= 10
"""
