"""Drifting sources and requests without an answer; all captures are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hirestream.operators import monitor
from hirestream.sources.tables import SCHEMAS

RUNS = [dt.datetime(2026, 1, day, 6) for day in range(1, 11)]
HOST = "https://jobs.example"


def fetch(i, run, url, status=200, body=None, source="ats", kind="detail", page=None, cif="1"):
    return (i, RUNS[run], RUNS[run] + dt.timedelta(seconds=i), cif, source, kind, url, None, page, 1, status, body, None)


def listing(*ids, title="Dev"):
    return json.dumps({"requisitionList": [{"jobId": i, "contestNo": i, "column": [title, "Arad", "today"]} for i in ids]})


def test_a_source_that_loses_a_field_raises_an_alarm(spark):
    rows = [fetch(run, run, HOST, body=listing("1", "2"), kind="listing", page=1) for run in range(9)]
    rows += [rows[0], fetch(20, 9, HOST, body=listing("1", "2", title=""), kind="listing", page=1),
             fetch(21, 9, HOST, body="{}", kind="listing", page=2), fetch(22, 9, HOST, status=500, kind="listing", page=3),
             fetch(23, 9, f"{HOST}/page", body="<html><body>No links</body></html>", source="board", kind="listing", page=1)]
    found = {(r.run_ts, r.source, r.field): tuple(r)[3:] for r in
             monitor.source_drift(monitor.extraction_counts(spark.createDataFrame(rows, SCHEMAS["fetches"]))).collect()}
    assert found[RUNS[0], "ats", "title"] == (2, 2, 1.0, None, False)
    assert found[RUNS[9], "ats", "title"] == (2, 0, 0.0, 1.0, True)
    assert found[RUNS[9], "ats", "location_text"] == (2, 2, 1.0, 1.0, False)
    assert found[RUNS[9], "ats", "listing"] == (2, 1, 0.5, 1.0, False)
    assert found[RUNS[9], "board", "listing"] == (1, 0, 0.0, None, False)
    assert len(found) == 41


def test_usual_shares_weigh_runs_by_their_items(spark):
    counts = [(RUNS[i], "ats", "title", 10 if i else 1000, i) for i in range(9)]
    rows = monitor.source_drift(spark.createDataFrame(counts, "run_ts timestamp, source string, field string, seen bigint, filled bigint"))
    usual = {r.run_ts: r.usual for r in rows.collect()}
    assert usual[RUNS[2]] == pytest.approx(1 / 1010) and usual[RUNS[8]] == pytest.approx(28 / 70)


def test_requests_without_an_answer(spark):
    board_page = f'<link rel="prerender" href="{HOST}/anunt/1?x=1"><link rel="prerender" href="{HOST}/anunt/2?x=1">'
    rows = [
        fetch(1, 0, "a", 200, "page"), fetch(2, 1, "a", 0), fetch(3, 2, "a", 500), fetch(4, 2, "a", 429), fetch(4, 2, "a", 429),
        fetch(5, 0, "b", 0), fetch(6, 1, "b", 404),
        fetch(7, 1, "r", 200, '{"data": 1', source="registry", kind="registry", page=3), fetch(8, 1, "s", 200, "null", kind="search"),
        fetch(9, 1, "p", 503, kind="portal", page=1), fetch(10, 1, "p", 200, "{}", kind="portal", page=2),
        fetch(11, 1, HOST, 200, board_page, source="board", kind="listing", page=1),
        fetch(12, 1, f"{HOST}/anunt/1", 200, "page", source="board")]
    found = monitor.recapture_list(spark.createDataFrame(rows, SCHEMAS["fetches"])).collect()
    assert sorted((r.url, r.page_no, r.last_run, r.reason, r.http_status, r.runs_open) for r in found) == [
        ("a", None, RUNS[2], "failed", 429, 2), (f"{HOST}/anunt/2?x=1", None, RUNS[1], "never_fetched", None, 1),
        ("p", 1, RUNS[1], "failed", 503, 1), ("r", None, RUNS[1], "failed", 200, 1)]


@pytest.mark.parametrize("body, whole", [("{}", True), ("[1]", True), ('{"a": 1', False), ("{} x", False), ("{}{}", False), ("", False), (None, False)])
def test_an_answer_is_one_complete_json_value(spark, body, whole):
    rows = spark.createDataFrame([fetch(1, 0, "u", 200, body, kind="search")], SCHEMAS["fetches"])
    assert monitor.recapture_list(rows).where(F.col("reason") == "failed").isEmpty() == whole
