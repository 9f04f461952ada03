"""Streaming jobs equal their batch counterparts, also after a restart with more input."""

from __future__ import annotations

import datetime as dt
import os

from hirestream.operators import liveness
from hirestream.streaming import jobs as stream_jobs
from tests.test_sources import fetches

RUN = dt.datetime(2026, 1, 18, 6, 0)


def _checks(spark, rows):
    return fetches(spark, [dict(kind="check", source="checker", **r) for r in rows])


def test_liveness_stream_equals_batch_and_survives_restart(spark, scratch_dir):
    first = [dict(fetch_id=1, url="a", body="job expired"), dict(fetch_id=2, url="b", body="ok"),
             dict(fetch_id=3, url="c", http_status=0, error="dns")]
    # a late, older check of "a" and a newer one of "b", plus a redelivered fetch id
    second = [dict(fetch_id=4, url="a", body="fine", fetched_at=RUN - dt.timedelta(days=3)),
              dict(fetch_id=5, url="b", body="position is no longer available",
                   fetched_at=RUN + dt.timedelta(days=3)),
              dict(fetch_id=1, url="a", body="job expired")]
    capture_dir = os.path.join(scratch_dir, "captures")
    folder = os.path.join(scratch_dir, "stream")
    _checks(spark, first).coalesce(1).write.parquet(os.path.join(capture_dir, "run1"))
    os.rename(next(p for p in _parquet_files(os.path.join(capture_dir, "run1"))),
              os.path.join(capture_dir, "part-1.parquet"))
    out1 = stream_jobs.streaming_liveness_counts(spark, capture_dir, folder)
    assert [tuple(r) for r in out1.collect()] == [("100001", 3, 1, 1, 1)]

    _checks(spark, second).coalesce(1).write.parquet(os.path.join(capture_dir, "run2"))
    os.rename(next(p for p in _parquet_files(os.path.join(capture_dir, "run2"))),
              os.path.join(capture_dir, "part-2.parquet"))
    out2 = stream_jobs.streaming_liveness_counts(spark, capture_dir, folder)
    batch = liveness.liveness_summary(liveness.latest_per(
        liveness.classify_by_content(_checks(spark, first + second)), ["cif", "url"]))
    assert sorted(tuple(r) for r in out2.collect()) == sorted(tuple(r) for r in batch.collect())
    assert [tuple(r) for r in out2.collect()] == [("100001", 3, 0, 2, 1)]


def _parquet_files(folder):
    return [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")]
