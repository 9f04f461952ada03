"""Repairs, merged reposts and estimated expirations; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
from hirestream.operators import upkeep
from hirestream.sources.tables import JOB_COLUMNS, JOBS_SCHEMA, SCHEMAS

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 1, 1, 6)


def job(url, **values):
    row = {"url": url, "title": "T", "date": START, "status": "scraped"} | values
    return tuple(row.get(column) for column in JOB_COLUMNS)


def test_reposts_become_one_posting(spark):
    jobs = spark.createDataFrame([
        job("c1", source="cards", title="Card", company="C", tags=["x"], salary="1-2 RON", status="verified", vdate=START),
        job("b2", source="board", title="", company=None, tags=[], cif="7"), job("b3", source="board", title="Board", location=[]),
        job("z", source=None, title="", tags=[])], JOBS_SCHEMA)
    clusters = spark.createDataFrame([("c1", "k"), ("b2", "k"), ("b3", "k"), ("gone", "k")], "url string, cluster_id string")
    rows = {r.url: r for r in upkeep.merge_reposts(jobs, clusters).collect()}
    merged = rows["b2"]
    assert set(rows) == {"b2", "z"} and merged.urls == ["b2", "b3", "c1"]
    assert (merged.title, merged.company, merged.tags, merged.cif, merged.salary, merged.status, merged.vdate, merged.location) == (
        "Board", "C", ["x"], "7", "1-2 RON", "scraped", None, [] if merged.location == [] else None)
    assert tuple(rows["z"])[:-1] == job("z", source=None, title="", tags=[]) and rows["z"].urls == ["z"]


def test_expirations_follow_typical_lifetimes(spark):
    jobs = spark.createDataFrame([
        job("a", source="ats"), job("b", source="ats"), job("c", source="ats", expirationdate=START), job("d", source="board"),
        job("e", source=None), job("f", source="ats", date=None)], JOBS_SCHEMA)
    open_, gone, notice = (200, "Job"), (404, None), (200, "This job has EXPIRED: job expired, anunt expirat")
    captures = [("a", 3, open_), ("a", 5.5, gone), ("a", 9, gone), ("b", 1, gone), ("b", 2, open_), ("b", 10, notice), ("b", 11, (503, None)),
                ("c", 4, open_), ("d", 20, open_), ("d", -1, gone), ("e", 8, gone), ("f", 1, gone), ("other", 1, gone)]
    history = spark.createDataFrame([(i, START + DAY * day, "x", url, *page) for i, (url, day, page) in enumerate(captures)],
                                    SCHEMAS["page_history"])
    lifetimes = upkeep.posting_lifetimes_checked(jobs, history)
    assert sorted((r.source or "", r.days, r.ended) for r in lifetimes.collect()) == [
        ("", 8, True), ("ats", 4, False), ("ats", 5, True), ("ats", 10, True), ("board", 20, False)]
    # ats: half end by day 5; board has no end, so all sources count: 3/4 open after day 5, 1/2 after day 8
    found = {r.url: r.expirationdate for r in upkeep.estimate_expirations(jobs, lifetimes).collect()}
    assert found == {"a": START + 5 * DAY, "b": START + 5 * DAY, "c": START, "d": START + 8 * DAY, "e": START + 8 * DAY, "f": None}
    nothing = upkeep.estimate_expirations(jobs, lifetimes.limit(0))
    assert nothing.count() == 6 and nothing.where("expirationdate is not null").count() == 1
