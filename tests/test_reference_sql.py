"""Queries whose result plain SQL can state, compared with that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from hirestream import entrypoints as jobs
from hirestream.operators import companies, liveness, reports, tables

TABLES = ("targets", "fetches", "jobs", "companies", "company_snapshots", "url_files")

CASES = [
    ("fetch_health", jobs.fetch_health, reports.FETCH_HEALTH_SQL),
    ("audit_duplicate_urls", jobs.audit_duplicate_urls, reports.AUDIT_DUPLICATE_URLS_SQL),
    ("company_stats", jobs.company_stats, reports.COMPANY_STATS_SQL),
    ("classify_by_status", jobs.classify_by_status, liveness.CLASSIFY_BY_STATUS_SQL),
    ("classify_by_content", jobs.classify_by_content, liveness.CLASSIFY_BY_CONTENT_SQL),
    ("liveness_summary", jobs.liveness_summary, liveness.LIVENESS_SUMMARY_SQL),
    ("scan_jobs", jobs.scan_jobs, tables.SCAN_JOBS_SQL),
    ("top_jobs_per_company", jobs.top_jobs_per_company, tables.TOP_JOBS_PER_COMPANY_SQL),
    ("search_companies", jobs.search_companies, tables.SEARCH_COMPANIES_SQL),
    ("stale_company_cache", jobs.stale_company_cache, companies.STALE_COMPANY_CACHE_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, job, sql):
    root = os.path.join(data_root, folder)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    df = job(spark, root)
    cols, expected = duck(root, sql)
    assert df.columns == cols
    assert _rows(df.collect()) == _rows(expected)
