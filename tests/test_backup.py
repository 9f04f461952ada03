"""Backups of stored postings survive an exact JSON round trip."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hirestream.operators import liveness
from hirestream.plans import sweeps
from hirestream.sources.tables import JOB_COLUMNS, JOBS_SCHEMA, SCHEMAS

RUN = dt.datetime(2026, 1, 18, 6, 0)


def test_backup_round_trip(spark, scratch_dir):
    jobs = spark.createDataFrame([
        ("u1", "T", "C", "01", ["Arad"], ["sql"], "remote", dt.datetime(2026, 1, 2, 3, 4, 5, 678000), "scraped",
         None, None, "100-200 RON", "ats"),
        ("u1", "T", "C", "01", None, None, None, None, None, None, None, None, None),
        ("u2", None, None, "2", [], [], None, None, None, None, None, None, None),
        ("u3", "x", None, "9", None, None, None, None, None, None, None, None, None),
    ], JOBS_SCHEMA)
    targets = spark.createDataFrame([("01",), ("2",), ("3",)], "cif string")
    path = os.path.join(scratch_dir, "backup")
    sweeps.write_backup(jobs, targets, RUN, path)
    back = sweeps.read_backup(spark, path)
    assert {(r.backup_cif, r["count"]) for r in back.collect()} == {("01", 2), ("2", 1)}
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
    expected = sweeps.snapshot_jobs(jobs, targets).select(
        *[F.date_format(c, fmt).alias(c) if c in ("date", "vdate", "expirationdate") else F.col(c)
          for c in JOB_COLUMNS])
    assert sorted(map(repr, back.select(*JOB_COLUMNS).collect())) == sorted(map(repr, expected.collect()))
    assert {r.extracted_at for r in back.collect()} == {"2026-01-18T06:00:00.000Z"}


AT = dt.datetime(2026, 1, 10)


def swept(spark):
    """Stored postings, checks and later captures; all rows are made up for the test."""
    def job(url, cif, title=None):
        return (url, title, "C", cif, [], None, None, AT, "scraped", None, None, "", "ats")

    jobs = spark.createDataFrame([job("back", "1"), job("back", "1"), job("back", "9"), job("notice", "1"), job("gone", "2"), job("early", "2"),
                                  job("fine", "2", "ș"), job("unchecked", "1"), job("other", "9")], JOBS_SCHEMA)
    checks = [(i, AT, AT, "1", "checker", "check", url, None, None, 1, status, None, None)
              for i, (url, status) in enumerate([("back", 404), ("notice", 500), ("gone", 404), ("early", 0), ("fine", 200), ("other", 404)])]
    day = dt.timedelta(days=1)
    history = [(1, AT + day, "x", "back", 404, None), (2, AT + 2 * day, "x", "back", 200, "apply"), (3, AT + 2 * day, "x", "notice", 200, "Job EXPIRED"),
               (4, AT + day, "x", "gone", 200, "apply"), (5, AT + day, "x", "gone", 503, None), (6, AT - day, "x", "early", 200, "apply"),
               (7, AT + day, "x", "other", 200, "apply")]
    return (jobs, spark.createDataFrame(checks, SCHEMAS["fetches"]), spark.createDataFrame([("1",), ("2",)], "cif string"),
            spark.createDataFrame(history, SCHEMAS["page_history"]))


def test_postings_that_work_again_come_back_from_the_backup(spark, scratch_dir):
    jobs, fetches, targets, history = swept(spark)
    backup, left, _ = sweeps.sweep_backup(jobs, fetches, targets, scratch_dir)
    assert sorted(r.url for r in left.collect()) == ["fine", "other", "unchecked"]
    checks = sweeps.latest_check_per_url(fetches, liveness.classify_by_status(fetches))
    found = sweeps.restore_deleted(backup, left, checks, history)
    assert sorted((r.restored, r.url, r.cif) for r in found.collect()) == [
        (False, "fine", "2"), (False, "other", "9"), (False, "unchecked", "1"), (True, "back", "1"), (True, "back", "1")]
    assert sum(len([f for f in names if f.endswith(".parquet")]) for _, _, names in os.walk(f"{scratch_dir}/backup")) == 2


def test_a_damaged_backup_stops_the_sweep(spark, scratch_dir, monkeypatch):
    jobs, fetches, targets, _ = swept(spark)
    whole = sweeps.fingerprint
    seen = []

    def one_row_lost(rows):
        seen.append(rows)
        return whole(rows.where("url != 'fine'") if len(seen) == 1 else rows)  # the backup is looked at first

    monkeypatch.setattr(sweeps, "fingerprint", one_row_lost)
    with pytest.raises(sweeps.BackupMismatch):
        sweeps.sweep_backup(jobs, fetches, targets, scratch_dir)
    assert not os.path.exists(f"{scratch_dir}/jobs")
    assert whole(jobs) == whole(jobs.orderBy("url")) != whole(jobs.distinct())
