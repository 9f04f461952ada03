"""Liveness verdicts under the content and status policies, and the sweep report."""

from __future__ import annotations

import datetime as dt

from hirestream.operators import liveness
from tests.test_sources import fetches

RUN = dt.datetime(2026, 1, 18, 6, 0)


def test_policies_disagree_as_specified(spark):
    f = fetches(spark, [
        dict(kind="check", source="checker", url="u200", http_status=200, body="<title> Job </title> ok"),
        dict(kind="check", source="checker", url="u204", http_status=204, body=""),
        dict(kind="check", source="checker", url="u404", http_status=404, body="plain"),
        dict(kind="check", source="checker", url="u500", http_status=500, body="JOB EXPIRED"),
        dict(kind="check", source="checker", url="u0", http_status=0, error="timeout"),
    ])
    content = {r.url: (r.status, r.title, r.error) for r in liveness.classify_by_content(f).collect()}
    assert content == {"u200": ("active", "Job", None), "u204": ("active", None, None),
                       "u404": ("active", None, None), "u500": ("expired", None, None),
                       "u0": ("error", None, "timeout")}
    status = {r.url: (r.not_2xx, r.gone) for r in liveness.classify_by_status(f).collect()}
    assert status == {"u200": ("active", "active"), "u204": ("active", "error"), "u404": ("expired", "expired"),
                      "u500": ("expired", "error"), "u0": ("expired", "expired")}


def test_latest_check_wins_and_counts_add_up(spark):
    f = fetches(spark, [
        dict(kind="check", source="checker", url="a", body="job expired"),
        dict(kind="check", source="checker", url="a", body="fine", fetched_at=RUN + dt.timedelta(days=2)),
        dict(kind="check", source="checker", url="b", http_status=0, error="dns"),
        dict(kind="check", source="checker", url="c", body="this position has been filled"),
    ])
    latest = liveness.latest_per(liveness.classify_by_content(f), ["cif", "url"])
    summary = liveness.liveness_summary(latest).collect()[0]
    assert (summary.total, summary.active, summary.expired, summary.error) == (3, 1, 1, 1)
    report = liveness.expiry_report(latest, RUN).collect()[0]
    assert [j.url for j in report.expired_jobs] == ["c"] and [j.url for j in report.error_jobs] == ["b"]
