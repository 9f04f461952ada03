"""Capture reports checked against plain-Python computations over the smallest data set."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq

from hirestream import entrypoints as jobs
from hirestream.sources.cards import parse_cards


def _fetch_rows(root):
    return pq.read_table(os.path.join(root, "fetches.parquet")).to_pylist()


def _utc(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def _seen(root):
    seen = set()
    for r in _fetch_rows(root):
        ok = 200 <= r["http_status"] <= 299
        if r["kind"] == "detail" and r["source"] in ("ats", "board") and ok:
            seen.add((r["cif"], r["url"], _utc(r["run_ts"])))
        if r["kind"] == "listing" and r["source"] == "cards" and ok:
            for _, _, _, url in parse_cards(r["body"], r["url"]):
                seen.add((r["cif"], url, _utc(r["run_ts"])))
    return seen


def test_posting_lifetimes_brute_force(spark, smallest):
    runs = collections.defaultdict(set)
    for cif, url, run in _seen(smallest):
        runs[(cif, url)].add(run)
    expected = {k: (min(v), max(v), len(v), (max(v) - min(v)).days) for k, v in runs.items()}
    got = {(r.cif, r.url): (r.first_run, r.last_run, r.runs, r.days_listed)
           for r in jobs.posting_lifetimes(spark, smallest).collect()}
    assert got == expected


def test_run_changes_brute_force(spark, smallest):
    per = collections.defaultdict(lambda: collections.defaultdict(set))
    for cif, url, run in _seen(smallest):
        per[cif][run].add(url)
    expected = {}
    for cif, by_run in per.items():
        prev = set()
        for run in sorted(by_run):
            now = by_run[run]
            expected[(cif, run)] = (len(now), len(now - prev), len(prev - now))
            prev = now
    got = {(r.cif, r.run_ts): (r.seen, r.added, r.removed) for r in jobs.run_changes(spark, smallest).collect()}
    assert got == expected


def test_cross_source_overlap_adds_up(spark, smallest):
    union = jobs.ingest.union_sources(*[jobs._open(spark, smallest).read(n) for n in ("fetches", "targets")])
    by_key = collections.defaultdict(set)
    for r in union.collect():
        if r.url:
            by_key[(r.run_ts, r.cif, r.url)].add(r.source)
    expected = collections.Counter()
    urls = collections.Counter()
    for (run, cif, _), sources in by_key.items():
        urls[(run, cif)] += 1
        if len(sources) >= 2:
            expected[(run, cif)] += 1
    got = {(r.run_ts, r.cif): (r.urls, r.multi_source) for r in jobs.cross_source_overlap(spark, smallest).collect()}
    assert got == {k: (urls[k], expected.get(k, 0)) for k in urls}
