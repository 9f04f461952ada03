"""Keyed changes and the capture archive write only what they touch; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from hirestream.operators import tables
from hirestream.published import KeyedTable
from hirestream.sources import archive
from hirestream.sources.tables import JOBS_SCHEMA, SCHEMAS
from tests.test_purge import stored_job

RUN = dt.datetime(2026, 1, 5, 6, 0, 0, 123456)


def files(folder):
    return {os.path.join(at, name): os.path.getmtime(os.path.join(at, name))
            for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def rows(df):
    return sorted(map(repr, df.collect()))


def test_a_small_change_rewrites_only_its_buckets(spark, scratch_dir):
    jobs = spark.createDataFrame([stored_job(f"u{i // 2}", str(i % 5), None) for i in range(400)] + [stored_job(None, "9", None)], JOBS_SCHEMA)
    table = KeyedTable(spark, scratch_dir, JOBS_SCHEMA, buckets=16)
    table.create(jobs)
    assert rows(table.read()) == rows(jobs)
    before = files(scratch_dir)

    batch = spark.createDataFrame([stored_job("u7", "77", RUN), stored_job("new", "77", RUN)], JOBS_SCHEMA)
    table.upsert(batch, tables.upsert_jobs)
    jobs = tables.upsert_jobs(jobs, batch)
    assert rows(table.read()) == rows(jobs) and jobs.where("url = 'u7'").count() == 1
    after = files(scratch_dir)
    assert before.items() <= after.items()
    assert len({os.path.dirname(name) for name in after.keys() - before.keys() if "bucket=" in name}) <= 2

    table.delete_where(spark.createDataFrame([("9",), ("77",)], "cif string"), "cif", tables.delete_jobs_by_company)
    assert rows(table.read()) == rows(jobs.where("cif not in ('9', '77')"))
    table.upsert(spark.createDataFrame([("u8",), ("gone",)], "url string"), tables.delete_jobs_by_url)
    assert rows(table.read()) == rows(jobs.where("cif not in ('9', '77') and url != 'u8'"))


def test_archive_keeps_every_value_and_opens_one_run(spark, scratch_dir):
    def capture(i, day, source, kind, body="x"):
        return (i, RUN + dt.timedelta(days=day), RUN, "007", source, kind, f"ș{i}", None, None, 1, 200, body, "")

    found = [capture(1, 0, "ats", "detail"), capture(2, 0, "", "a/b=c:%"), capture(3, 1, "ATS", "detail", None), capture(4, 1, "ats", "detail", ""),
             capture(5, 2, " ats", ".."), *(capture(i, 2, "ats", "listing") for i in range(10, 40))]
    captures = spark.createDataFrame(found, SCHEMAS["fetches"])
    folder = os.path.join(scratch_dir, "archive")
    archive.archive_captures(captures.where("fetch_id % 2 = 0").unionByName(captures.where("fetch_id = 4")), folder, file_rows=8)
    first = files(folder)
    archive.archive_captures(captures.where("fetch_id < 5"), folder, file_rows=8)
    second = files(folder)
    assert first.items() <= second.items()
    archive.archive_captures(captures, folder, file_rows=8)
    assert rows(archive.read_archive(spark, folder)) == rows(captures)
    full = files(folder)
    archive.archive_captures(captures, folder)
    assert rows(archive.read_archive(spark, folder)) == rows(captures)
    assert full.items() <= files(folder).items()

    newest = str((RUN + dt.timedelta(days=2) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1))
    assert sum("/run=" + newest in name for name in files(folder)) >= 5
    for name in files(folder):  # a job on the newest run's listings never opens these
        if "/run=" + newest not in name:
            with open(name, "w") as damaged:
                damaged.write("not a table")
    assert archive.read_archive(spark, folder, RUN + dt.timedelta(days=2), "ats", "listing").count() == 30
