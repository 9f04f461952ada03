"""Incremental ingest: restarts, late captures, failures half-way, and what every run did."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirestream.plans import ingest, replay
from hirestream.published import Attempt, Publications
from hirestream.sources import ats
from hirestream.sources.tables import JOBS_SCHEMA, Tables
from hirestream.streaming.ingest import facts, incremental_ingest, ingest_history, ingest_runs, write_runs
from tests.test_purge import RUNS, posting, stored_job, tables


def _publish(df, folder, name):
    tmp = os.path.join(folder, "_staging_" + name)
    df.coalesce(1).write.parquet(tmp)
    part = next(f for f in sorted(os.listdir(tmp)) if f.endswith(".parquet"))
    os.rename(os.path.join(tmp, part), os.path.join(folder, name + ".parquet"))


def rows(df):
    return sorted(map(repr, df.collect()))


def test_restart_equals_one_pass(spark, smallest, scratch_dir):
    t = Tables(spark, smallest)
    late = F.col("fetch_id") % 3 == 0  # every run gets captures in both halves
    staged, out = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "out")
    os.makedirs(staged)
    _publish(t.fetches.where(~late), staged, "captures-1")
    incremental_ingest(spark, staged, t.jobs, t.targets, t.company_snapshots, out)
    _publish(t.fetches.where(late), staged, "captures-2")
    restarted = incremental_ingest(spark, staged, t.jobs, t.targets, t.company_snapshots, out)
    runs = [row.run_ts for row in t.fetches.select("run_ts").distinct().collect()]
    at_once = replay.apply_runs(t.jobs, t.fetches, t.targets, t.company_snapshots, sorted(runs))
    assert rows(restarted) == rows(at_once)


def test_a_run_writes_only_its_own_rows_and_is_published_whole(spark, tables, scratch_dir, monkeypatch):
    staged, out = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "out")
    os.makedirs(staged)
    fetches, rest = tables["fetches"], (tables["targets"], tables["company_snapshots"])
    _publish(fetches.where(F.col("run_ts") < RUNS[2]), staged, "captures-1")
    before = rows(incremental_ingest(spark, staged, tables["jobs"], *rest, out))
    _publish(fetches.where(F.col("run_ts") == RUNS[2]), staged, "captures-2")

    write = Attempt.write

    def full_disk(attempt, table, df):
        if table == "payloads":
            raise OSError("disk full")
        return write(attempt, table, df)

    monkeypatch.setattr(Attempt, "write", full_disk)
    with pytest.raises(Exception, match="disk full"):
        ingest_runs(spark, staged, *rest, out)
    monkeypatch.undo()
    assert rows(replay.state_after(tables["jobs"], *facts(Publications(spark, out)))) == before
    done = ingest_runs(spark, staged, *rest, out)
    assert {(r.url, r.date) for r in replay.state_after(tables["jobs"], *facts(done)).collect()} == {
        (posting("a3"), RUNS[2]), (posting("b1"), RUNS[0]), (posting("b2"), RUNS[2]), ("x5", None)}

    newest = spark.read.parquet(os.path.join(out, "postings")).where(F.col("run_ts") == RUNS[2])
    assert newest.select("attempt").distinct().count() == 2  # the failed attempt's rows stay unread
    last = [row.attempt for row in done.records.read().where(F.col("batch") == 1).select("attempt").distinct().collect()]
    assert spark.read.parquet(os.path.join(out, "postings", f"attempt={last[0]}")).select("run_ts").distinct().count() == 1
    files = {name: len(found) for name, _, found in os.walk(out) if "checkpoint" not in name}
    assert rows(incremental_ingest(spark, staged, tables["jobs"], *rest, out)) == rows(replay.state_after(tables["jobs"], *facts(done)))
    assert {name: len(found) for name, _, found in os.walk(out) if "checkpoint" not in name} == files  # nothing new, nothing written

    assert [(r.cif, r.kind, r.reason) for r in done.read("rejects", "run_ts timestamp, cif string, kind string, reason string").collect()] == []
    payloads = {(r.run_ts, r.cif): r.payload for r in done.read("payloads", "run_ts timestamp, cif string, payload string").collect()}
    assert payloads[RUNS[0], "1000001"] == (
        '{"source":"ats","scrapedAt":"2026-01-05T06:00:00.000Z","company":"FIRM 1000001","cif":"1000001","jobs":[{"url":"'
        + posting("a1") + '","title":"Job a1","company":"FIRM 1000001","cif":"1000001","location":["România"],'
        '"workmode":"hybrid","date":"2026-01-05T06:00:00.000Z","status":"scraped","source":"ats"}]}')
    documents = done.read("companies", "run_ts timestamp, id string, status string").where("id = '1000001'")
    assert sorted((r.run_ts, r.status) for r in documents.collect()) == list(zip(RUNS, ("activ", "inactiv", "activ")))


def one_by_one(jobs, postings, employers):
    """The history by applying one run after the other to a list of rows."""
    state, found = [(r.url, r.cif, r.date) for r in jobs], []
    for run in sorted({r.run_ts for r in employers}):
        now = [r for r in employers if r.run_ts == run]
        before = Counter(cif for _, cif, _ in state)
        known = {url for url, _, _ in state}
        inactive = {r.cif for r in now if not r.error and not r.active}
        state = [row for row in state if row[1] not in inactive]
        counts = {name: Counter() for name in ("added", "replaced", "outdated")}
        for p in (r for r in postings if r.run_ts == run):
            if any(url == p.url and date and date > run for url, _, date in state):
                counts["outdated"][p.target_cif] += 1
                continue
            counts["replaced" if p.url in known else "added"][p.target_cif] += 1
            state = [row for row in state if row[0] != p.url] + [(p.url, p.cif, p.date)]
        after = Counter(cif for _, cif, _ in state)
        found += [(run, r.cif, "unresolved" if r.error else "active" if r.active else "inactive", before[r.cif], after[r.cif],
                   *(counts[name][r.cif] for name in ("added", "replaced", "outdated"))) for r in now]
    return sorted(found)


@pytest.mark.parametrize("stored", ["few", "later"])
def test_history_equals_the_runs_one_by_one(spark, tables, stored):
    later = RUNS[1].replace(day=8)
    more = [stored_job(posting("b2"), "1000002", later), stored_job(posting("b2"), "1000002", None), stored_job(posting("a3"), "1000001", later),
            stored_job(posting("b1"), "1000004", later), stored_job(posting("c1"), None, RUNS[0]), stored_job(posting("a1"), "1000009", None)]
    jobs = tables["jobs"].unionByName(spark.createDataFrame(more, JOBS_SCHEMA)) if stored == "later" else tables["jobs"]
    employers = replay.employers_of_runs(tables["fetches"], tables["targets"], tables["company_snapshots"], RUNS)
    postings = ingest.active_postings(ingest.union_sources(tables["fetches"], tables["targets"]), employers)
    found = replay.history(jobs, postings, employers).collect()
    assert sorted(map(tuple, found)) == one_by_one(jobs.collect(), postings.collect(), employers.collect())
    assert len(found) == len(RUNS) * 4


def test_history_of_the_smallest_tables(spark, smallest, scratch_dir):
    t = Tables(spark, smallest)
    out = os.path.join(scratch_dir, "out")
    found = ingest_history(spark, f"{smallest}/fetches.parque[t]", t.jobs, t.targets, t.company_snapshots, out)
    done = ingest_runs(spark, f"{smallest}/fetches.parque[t]", t.targets, t.company_snapshots, out)
    assert sorted(map(tuple, found.collect())) == one_by_one(t.jobs.collect(), *(table.collect() for table in facts(done)))


def test_posting_pages_are_read_once_for_all_outputs_of_a_run(spark, tables, scratch_dir, monkeypatch):
    calls, signals = [], ats.detail_signals
    monkeypatch.setattr(ats, "detail_signals", lambda *args, **kwargs: calls.append(args) or signals(*args, **kwargs))
    write_runs(Publications(spark, os.path.join(scratch_dir, "once")), 0, tables["fetches"], tables["targets"], tables["company_snapshots"], RUNS)
    assert len(calls) == 1
