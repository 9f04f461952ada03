"""Listings against stored postings, versions, promotion, restored documents; all rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from hirestream.operators import companies, learn, liveness, reconcile, tables
from hirestream.plans import sweeps
from hirestream.sources.tables import JOBS_SCHEMA, SCHEMAS

D = [dt.datetime(2026, 1, day) for day in range(1, 9)]


def job(url, cif="1", title="T", status="scraped", date=D[0], source="ats", tags=("sql",), workmode="remote"):
    return (url, title, "C", cif, ["Arad"], list(tags), workmode, date, status, None, None, None, source)


def fetch(i, url, status=200, body="", kind="check", cif="1", run=D[0]):
    return (i, run, D[i % 8], cif, "checker", kind, url, None, 1, 1, status, body, None)


def test_versions_split_where_a_field_changes(spark):
    rows = [("u", D[0], "a", None), ("u", D[1], "a", None), ("u", D[3], "b", ["x"]), ("u", D[4], "a", ["x"]), ("v", D[1], "a", None)]
    batch = spark.createDataFrame(rows, "url string, run_ts timestamp, title string, tags array<string>")
    batch = batch.withColumns({c: F.lit("same") for c in reconcile.VERSIONED if c not in ("title", "tags")})
    got = sorted((r.url, r.version, r.valid_from, r.valid_to, r.runs, r.changed, r.title)
                 for r in reconcile.posting_versions(batch).collect() if r.url == "u")
    assert got == [("u", 1, D[0], D[3], 2, [], "a"), ("u", 2, D[3], D[4], 1, ["tags", "title"], "b"),
                   ("u", 3, D[4], None, 1, ["title"], "a")]


def test_portal_against_store(spark):
    fetches = spark.createDataFrame([fetch(1, "p", kind="portal"), fetch(2, "p", kind="portal", cif="2")], SCHEMAS["fetches"])
    listed = spark.createDataFrame([(D[0], "1", 1, 0, "a", "T", "C", "remote", None), (D[0], "1", 1, 1, "a", "X", "C", "remote", None),
                                    (D[0], "1", 1, 2, "n", "T", "C", None, None)],
                                   "run_ts timestamp, cif string, page_no int, pos int, url string, title string, company string,"
                                   " workmode string, status string")
    jobs = spark.createDataFrame([job("a"), job("s", cif="2"), job("z", cif="3")], JOBS_SCHEMA)
    got = {(r.cif, r.url): (r.side, r.differing) for r in reconcile.reconcile_portal(fetches, listed, jobs).collect()}
    assert got == {("1", "a"): ("both", ["status"]), ("1", "n"): ("portal_only", []), ("2", "s"): ("store_only", [])}


def test_delisted(spark):
    jobs = spark.createDataFrame([job("a"), job("b"), job("b"), job("new", date=D[5]), job("o", source="board"),
                                  job("gone", source="board"), job("q", source="cards")], JOBS_SCHEMA)
    listed = spark.createDataFrame([("1", "ats", D[1], "b"), ("1", "ats", D[2], "a?x=1"), ("1", "ats", D[3], "c"),
                                    ("1", "board", D[2], "page?y")], "cif string, source string, run_ts timestamp, url string")
    complete = spark.createDataFrame([("1", D[1]), ("1", D[2])], "cif string, run_ts timestamp")
    outbound = spark.createDataFrame([("page", "o"), ("page", ""), ("x", None)], "url string, outbound_url string")
    checks = spark.createDataFrame([("b", "expired")], "url string, status string")
    got = sorted(tuple(r) for r in reconcile.delisted_postings(jobs, listed, complete, outbound, checks).collect())
    assert got == [("1", "ats", "b", D[2], D[1], "expired"), ("1", "board", "gone", D[2], None, "unchecked")]


def test_promotion_runs_once(spark):
    fetches = spark.createDataFrame([fetch(1, "a"), fetch(2, "b"), fetch(3, "c", status=404), fetch(4, "d")], SCHEMAS["fetches"])
    jobs = spark.createDataFrame([job("a"), job("a"), job("b", tags=()), job("c"), job("d", status="published"), job("e")], JOBS_SCHEMA)
    checks = liveness.latest_url_checks(fetches)
    once = liveness.promote_postings(jobs, checks)
    assert sorted((r.url, r.status, r.vdate) for r in once.collect() if r.vdate) == [("a", "verified", D[1])] * 2
    assert {r.url: r.status for r in once.collect()} == {
        "a": "verified", "b": "tested", "c": "scraped", "d": "published", "e": "scraped"}
    assert sorted(map(repr, liveness.promote_postings(once, checks).collect())) == sorted(map(repr, once.collect()))


def test_listed_urls_with_verdict(spark):
    listed = spark.createDataFrame([("f2", "a"), ("f1", "a"), ("f1", "a"), ("f1", "b")], "file_name string, url string")
    checks = liveness.latest_url_checks(spark.createDataFrame([fetch(1, "a"), fetch(2, "a", status=0)], SCHEMAS["fetches"]))
    checked = liveness.check_url_lists(listed, checks)
    assert {r.url: (r.files, r.status) for r in checked.collect()} == {"a": (["f1", "f2"], "error"), "b": (["f1"], "unchecked")}
    assert {tuple(r) for r in liveness.url_list_counts(checked).collect()} == {("f1", 0, 0, 1, 1), ("f2", 0, 0, 1, 0)}


def test_restored_documents_keep_stored_values(spark):
    anaf = lambda cui, name, inactive=None: (cui, name, None, None, inactive, None, None, None, None, None)
    snapshots = spark.createDataFrame([("7", D[0], "r", "", anaf(7, "old"), None), ("8", D[1], "r", None, anaf(7, "new", True), None),
                                       ("9", D[1], "r", None, anaf(9, ""), None)], SCHEMAS["company_snapshots"])
    targets = spark.createDataFrame([("8", "Brand", None, None, ["Arad"], [], None, "", None)], SCHEMAS["targets"])
    stored = spark.createDataFrame([("7", "", None, "G", "odd", [], None, None, None, None),
                                    ("5", None, None, None, None, None, None, None, None, None)], SCHEMAS["companies"])
    cached = companies.cached_documents(snapshots, targets)
    once = companies.restore_companies(stored, cached)
    got = {r.id: tuple(r)[1:6] for r in once.collect()}
    assert got == {"7": ("NEW", "Brand", "G", "odd", ["Arad"]), "5": (None,) * 5}
    assert sorted(map(repr, companies.restore_companies(once, cached).collect())) == sorted(map(repr, once.collect()))


def test_backup_is_written_before_deletion(spark, scratch_dir):
    jobs = spark.createDataFrame([job("a", cif="01"), job("a", cif="9"), job("b", cif="01", tags=()), job("c", cif="9")], JOBS_SCHEMA)
    fetches = spark.createDataFrame([fetch(1, "a", status=404), fetch(2, "b")], SCHEMAS["fetches"])
    targets = spark.createDataFrame([("01",), ("02",)], "cif string")
    backup, left, verdicts = sweeps.sweep_backup(jobs, fetches, targets, os.path.join(scratch_dir, "sweep"))
    rows = sweeps.written_sweep(backup, left, D[0]).collect()
    assert sorted((r.folder, r["count"], r.url, r.cif, r.tags) for r in rows if r.output == "backup") == [
        ("backup/cif=01", 2, "a", "01", ["sql"]), ("backup/cif=01", 2, "b", "01", [])]
    assert sorted((r.url, r.cif, r.extracted_at) for r in rows if r.output == "jobs") == [("b", "01", None), ("c", "9", None)]
    assert {(r.url, r.deleted) for r in verdicts.collect()} == {("a", True), ("b", False)}


def test_prefix_search(spark):
    docs = spark.createDataFrame([("1", "Acme"), ("2", "Acme Retail"), ("3", "Ac"), ("4", ""), ("5", None)], "id string, brand string") \
        .withColumns({"company": F.lit(None).cast("string"), "status": F.lit(None).cast("string")})
    targets = spark.createDataFrame([("9", "Acme"), ("8", "")], "cif string, brand string")
    got = [(r.cif, r.id, r.match_count) for r in tables.search_companies(docs, targets, prefix=True).collect()]
    assert sorted(got) == [("9", "1", 2), ("9", "2", 2)]


def test_expiry_is_learned_from_later_checks(spark):
    rows = []
    for i in range(200):
        notice = ["this role has been filled", "we stopped taking candidates"][i % 2]
        pages = [(200, "join our team as analyst")] * 3 + [(200, f"{notice} analyst"), (404, "")]
        rows += [(i * 10 + k, D[k], "1", f"u{i}", code, text) for k, (code, text) in enumerate(pages)]
    history = spark.createDataFrame(rows, SCHEMAS["page_history"])
    pages = history.select("capture_id", "url", "http_status", F.col("body").alias("text"), F.lit("active").alias("rule_status"))
    got = learn.expiry_classifier(pages.join(learn.expiry_outcomes(history), "capture_id", "left")).where("held_out").collect()
    assert len(got) > 50
    assert all((r.predicted == "expired") == (r.capture_id % 10 >= 3) for r in got)
