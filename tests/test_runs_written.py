"""Whole-run writers put every output in its own versioned folder and match the query results."""

from __future__ import annotations

import os

from hirestream.plans import ingest, sweeps
from hirestream.plans.ingest import Inputs
from hirestream.sources.tables import Tables, latest_run


def test_run_daily_ingest_writes_all_outputs(spark, smallest, scratch_dir):
    t = Tables(spark, smallest)
    inp = Inputs.from_tables(t)
    run = latest_run(t.fetches)
    paths = ingest.run_daily_ingest(inp, run, scratch_dir, "r1")
    assert set(paths) == {"jobs", "companies", "registry_cache", "payloads", "rejects", "run_summary"}
    for p in paths.values():
        assert os.path.isdir(p) and p.startswith(scratch_dir)
    written = spark.read.parquet(paths["jobs"])
    assert sorted(map(repr, written.collect())) == sorted(map(repr, ingest.daily_ingest(inp, run).collect()))
    again = spark.read.parquet(ingest.run_daily_ingest(inp, run, scratch_dir, "r2")["jobs"])
    assert sorted(map(repr, again.collect())) == sorted(map(repr, written.collect()))


def test_run_sweep_deletes_only_when_asked(spark, smallest, scratch_dir):
    t = Tables(spark, smallest)
    run = latest_run(t.fetches)
    kept = sweeps.run_sweep(t.jobs, t.fetches, t.targets, run, scratch_dir, "s1")
    assert "jobs" not in kept and os.path.isdir(kept["expiry_reports"])
    deleted = sweeps.run_sweep(t.jobs, t.fetches, t.targets, run, scratch_dir, "s2", delete=True)
    expired = {r.url for r in sweeps.sweep_expired(t.jobs, t.fetches, t.targets).collect() if r.status == "expired"}
    left = spark.read.parquet(deleted["jobs"])
    assert not expired & {r.url for r in left.collect()}
    assert left.count() == t.jobs.count() - t.jobs.where(t.jobs.url.isin(list(expired) or ["-"])).count()
