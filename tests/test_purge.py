"""Employers that the register shows inactive on some runs; all captures are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from hirestream.functions import vocab
from hirestream.plans import ingest, replay
from hirestream.sources.tables import JOBS_SCHEMA, SCHEMAS

RUNS = [dt.datetime(2026, 1, day, 6) for day in (5, 6, 7)]
HOST = "https://ats.example.com"


def posting(job_id):
    return HOST + vocab.ATS_DETAIL_PATH + job_id


def captures(run, cif, job_ids, inactive=False):
    register = {"success": True, "data": {"cui": int(cif), "name": f"Firm {cif}", "inactive": inactive}}
    listing = {"requisitionList": [{"jobId": j, "column": [f"Job {j}", "Arad", ""]} for j in job_ids]}
    at = (RUNS.index(run) + 1) * 1000 + int(cif) % 10 * 10
    return [(at, run, run, cif, "registry", "registry", f"{HOST}/reg/{cif}", cif, None, 1, 200, json.dumps(register), None),
            (at + 1, run, run, cif, "ats", "listing", f"{HOST}/list", None, 1, 1, 200, json.dumps(listing), None)]


def stored_job(url, cif, date):
    return (url, "old", "C", cif, None, None, None, date, "scraped", None, None, None, "ats")


@pytest.fixture()
def tables(spark):
    fetches = [c for run, cif, jobs, inactive in (
        (RUNS[0], "1000001", ["a1"], False), (RUNS[1], "1000001", ["a2"], True), (RUNS[2], "1000001", ["a3"], False),
        (RUNS[0], "1000002", ["b1", "b2"], False), (RUNS[2], "1000002", ["b2"], False),
        (RUNS[0], "1000003", ["c1"], False), (RUNS[2], "1000003", ["c2"], True)) for c in captures(run, cif, jobs, inactive)]
    late = dt.datetime(2026, 2, 1)
    jobs = [stored_job("x1", "1000001", None), stored_job("x2", "1000001", late), stored_job("x3", "1000003", late),
            stored_job("x4", "1000004", late), stored_job("x5", "1000002", None)]
    return {
        "fetches": spark.createDataFrame(fetches, SCHEMAS["fetches"]),
        "targets": spark.createDataFrame([(f"100000{i}", None, None, "ats", None, None, None, None, None) for i in (1, 2, 3, 4)],
                                         SCHEMAS["targets"]),
        "jobs": spark.createDataFrame(jobs, JOBS_SCHEMA),
        "companies": spark.createDataFrame([], SCHEMAS["companies"]),
        # cached as inactive and without captures: removed on every run
        "company_snapshots": spark.createDataFrame(
            [("1000004", RUNS[0], "register", None, (1000004, "Firm", None, None, True, None, None, None, None, None), None)],
            SCHEMAS["company_snapshots"])}


def test_replay_equals_the_runs_one_by_one(tables):
    state = tables["jobs"]
    for run in RUNS:
        state = ingest.daily_ingest(ingest.Inputs(**{**tables, "jobs": state}), run)
    at_once = replay.apply_runs(tables["jobs"], tables["fetches"], tables["targets"], tables["company_snapshots"], RUNS)
    assert {(r.url, r.date) for r in at_once.collect()} == {
        (posting("a3"), RUNS[2]), (posting("b1"), RUNS[0]), (posting("b2"), RUNS[2]), ("x5", None)}
    assert sorted(map(repr, at_once.collect())) == sorted(map(repr, state.collect()))


def test_later_stored_date_wins_until_purged(spark, tables):
    late = dt.datetime(2026, 2, 1)
    jobs = spark.createDataFrame([stored_job(posting("b2"), "1000002", late), stored_job(posting("a3"), "1000001", late)],
                                 JOBS_SCHEMA)
    got = replay.apply_runs(jobs, tables["fetches"], tables["targets"], tables["company_snapshots"], RUNS)
    dates = {r.url: r.date for r in got.collect()}
    assert dates == {posting("b2"): late, posting("b1"): RUNS[0], posting("a3"): RUNS[2]}
