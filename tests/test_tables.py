"""Keyed table changes: upsert, deletes, compaction, with duplicates and null keys."""

from __future__ import annotations

import datetime as dt

from hirestream.operators import merge, tables
from hirestream.sources.tables import JOBS_SCHEMA

D1 = dt.datetime(2026, 1, 1)
D2 = dt.datetime(2026, 2, 1)


def job(url, cif="1", title="t", date=D1, status="scraped", source="board"):
    return (url, title, "C", cif, None, None, None, date, status, None, None, None, source)


def jobs_df(spark, rows):
    return spark.createDataFrame(rows, JOBS_SCHEMA)


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_replaces_by_url_and_keeps_others(spark):
    stored = jobs_df(spark, [job("a"), job("a"), job("b"), job(None), job("c", cif="9")])
    batch = jobs_df(spark, [job("a", title="new", date=D2), job("d", date=D2), job("", date=D2)])
    out = tables.upsert_jobs(stored, batch)
    rows = as_set(out)
    urls = [r[0] for r in rows]
    assert urls.count("a") == 1 and urls.count("b") == 1 and urls.count(None) == 1 and "d" in urls
    assert "" not in urls
    assert [r for r in rows if r[0] == "a"][0][1] == "new"
    assert as_set(tables.upsert_jobs(out, batch)) == rows


def test_delete_by_company_and_url(spark):
    stored = jobs_df(spark, [job("a", cif="1"), job("a", cif="1"), job("b", cif="2"), job("c", cif=None)])
    cifs = spark.createDataFrame([("1",), ("1",), (None,)], "cif string")
    assert sorted(r.url for r in tables.delete_jobs_by_company(stored, cifs).collect()) == ["b", "c"]
    urls = spark.createDataFrame([("a",), ("zzz",), ("a",)], "url string")
    assert sorted(r.url for r in tables.delete_jobs_by_url(stored, urls).collect()) == ["b", "c"]


def test_compact_keeps_latest_then_best_status(spark):
    stored = jobs_df(spark, [job("a", date=D1), job("a", date=D2, title="z"), job("a", date=D2, title="y"),
                             job("b", date=None, status="verified"), job("b", date=D1, status="scraped"),
                             job("c", date=D1, status="scraped"), job("c", date=D1, status="verified"),
                             job(None), job(""), job("d"), job("d")])
    got = {r.url: r for r in tables.compact_jobs(stored).collect()}
    assert sorted(got) == ["a", "b", "c", "d"]
    assert (got["a"].date, got["a"].title) == (D2, "y")
    assert got["b"].date == D1
    assert got["c"].status == "verified"


def test_dedupe_first_wins_prefers_source_rank(spark):
    rows = [("u", "board", 1, 1, 0, "2"), ("u", "ats", 0, 3, 5, "1"), ("u?ref=x", "cards", 2, 1, 0, "1"),
            (None, "ats", 0, 1, 0, "1"), ("", "ats", 0, 1, 1, "1")]
    df = spark.createDataFrame(rows, "url string, source string, source_rank int, page_no int, pos int, cif string")
    got = {r.url: r.source for r in merge.dedupe_first_wins(df).collect()}
    assert got == {"u": "ats", "u?ref=x": "cards"}
    again = merge.dedupe_first_wins(merge.dedupe_first_wins(df))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, merge.dedupe_first_wins(df).collect()))


def test_scan_and_top_k(spark):
    stored = jobs_df(spark, [job(f"u{i}", cif="1") for i in range(8)] + [job("x", cif=" 1"), job("y", cif=None)])
    targets = spark.createDataFrame([("1",), ("2",)], "cif string")
    scanned = tables.scan_jobs(stored, targets).collect()
    assert len(scanned) == 8 and {r.match_count for r in scanned} == {8}
    capped = tables.scan_jobs(stored, targets, limit=3).collect()
    assert len(capped) == 3 and {r.match_count for r in capped} == {8}
    top = tables.top_jobs_per_company(stored, targets, k=5).orderBy("rank").collect()
    assert [r.url for r in top] == ["u0", "u1", "u2", "u3", "u4"]
