"""Stored tables and captured responses as DataFrames.

A deployment keeps each table as Parquet under one root folder
(``<root>/<name>.parquet``).  Readers only name the table; column pruning and
filters added later by the operators reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("targets", "fetches", "jobs", "companies", "company_snapshots", "url_files", "page_history")

# Columns of the stored postings table, in model order.
JOB_COLUMNS = ("url", "title", "company", "cif", "location", "tags", "workmode", "date", "status",
               "vdate", "expirationdate", "salary", "source")

# Columns of the stored company documents table.
COMPANY_COLUMNS = ("id", "company", "brand", "group_name", "status", "location", "website", "career",
                   "last_scraped", "scraper_file")

JOBS_SCHEMA = ("url string, title string, company string, cif string, location array<string>, "
               "tags array<string>, workmode string, date timestamp, status string, vdate timestamp, "
               "expirationdate timestamp, salary string, source string")


_REGISTER_STRUCT = ("struct<cui: bigint, name: string, address: string, caenCode: string, inactive: boolean, "
                    "inactiveSince: string, reactivatedSince: string, registrationNumber: string, "
                    "vatRegistered: boolean, eFacturaRegistered: boolean>")
_SUMMARY_STRUCT = ("struct<company: string, cif: string, active: boolean, inactiveSince: string, "
                   "reactivatedSince: string, address: string, registrationNumber: string, caenCode: string, "
                   "vatRegistered: boolean, eFacturaRegistered: boolean>")

# Explicit schemas of the stored tables: nothing is inferred at read time.
SCHEMAS = {
    "targets": ("cif string, brand string, default_company string, site string, location array<string>, "
                "website array<string>, career array<string>, scraper_file string, added_at timestamp"),
    "fetches": ("fetch_id bigint, run_ts timestamp, fetched_at timestamp, cif string, source string, kind string, "
                "url string, lookup_key string, page_no int, attempt int, http_status int, body string, "
                "error string"),
    "jobs": JOBS_SCHEMA,
    "companies": ("id string, company string, brand string, group_name string, status string, "
                  "location array<string>, website array<string>, career array<string>, last_scraped date, "
                  "scraper_file string"),
    "company_snapshots": (f"cif string, validated_at timestamp, source string, brand string, "
                          f"anaf {_REGISTER_STRUCT}, summary {_SUMMARY_STRUCT}"),
    "url_files": "file_name string, content string",
    "page_history": ("capture_id bigint, checked_at timestamp, cif string, url string, http_status int, body string"),
}


class Tables:
    """Lazily opened tables of one data root, read with their explicit schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        path = f"{self.root}/{name}.parquet"
        if name in SCHEMAS:
            return self.spark.read.schema(SCHEMAS[name]).parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def targets(self) -> DataFrame:
        return self.read("targets")

    @cached_property
    def fetches(self) -> DataFrame:
        return self.read("fetches")

    @cached_property
    def jobs(self) -> DataFrame:
        return self.read("jobs")

    @cached_property
    def companies(self) -> DataFrame:
        return self.read("companies")

    @cached_property
    def company_snapshots(self) -> DataFrame:
        return self.read("company_snapshots")

    @cached_property
    def url_files(self) -> DataFrame:
        return self.read("url_files")

    @cached_property
    def page_history(self) -> DataFrame:
        return self.read("page_history")


def captures(fetches: DataFrame, source: str | None = None, kind: str | None = None,
             ok_only: bool = False, run_ts=None) -> DataFrame:
    """Captured responses of one source/kind (optionally 2xx only, optionally one run).

    All conditions are simple comparisons, so they are pushed to the scan.
    """
    cond = F.lit(True)
    if source is not None:
        cond = cond & (F.col("source") == source)
    if kind is not None:
        cond = cond & (F.col("kind") == kind)
    if ok_only:
        cond = cond & F.col("http_status").between(200, 299)
    if run_ts is not None:
        cond = cond & (F.col("run_ts") == F.lit(run_ts).cast("timestamp"))
    return fetches.where(cond)


def latest_run(fetches: DataFrame):
    """The newest run start in the captures (one scalar through the driver)."""
    return fetches.agg(F.max("run_ts").alias("r")).first()["r"]
