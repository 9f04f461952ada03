"""Report figures and the job model, on made-up postings with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from hirestream.functions import vocab
from hirestream.operators import companies, model, reports
from hirestream.sources.tables import SCHEMAS

EARLY, LATE, NEXT = dt.datetime(2026, 1, 10, 6), dt.datetime(2026, 1, 20, 6), dt.datetime(2026, 2, 3, 6)
JANUARY, FEBRUARY = dt.date(2026, 1, 1), dt.date(2026, 2, 1)


def rows(found):
    return sorted(map(tuple, found.collect()))


@pytest.fixture(scope="module")
def postings(spark):
    return spark.createDataFrame([
        ("a", "1", EARLY, "verified", ["sql", "java"], "100-200 RON", ["Arad", "Arad", "Iasi"]),
        ("a", "1", LATE, "verified", ["sql", "java", "git"], "150-120 RON", ["Arad"]),
        ("a", "1", NEXT, "verified", ["java", "sql"], "300-400 EUR", None),
        ("b", "2", LATE, "verified", ["sql", "java"], "50-60 RON", ["Arad"]),
        ("c", "2", LATE, "scraped", ["sql"], None, ["Cluj"]),
        ("d", "2", NEXT, "verified", None, None, None),
    ], "url string, cif string, run_ts timestamp, status string, tags array<string>, salary string, location array<string>")


def test_skills_and_places_by_month(postings):
    assert rows(reports.skill_demand_by_month(postings)) == [
        (JANUARY, "git", 1, 1), (JANUARY, "java", 2, 2), (JANUARY, "sql", 2, 2), (FEBRUARY, "java", 1, 1), (FEBRUARY, "sql", 1, 1)]
    assert rows(reports.location_distribution(postings)) == [(JANUARY, "Arad", 2, 2), (JANUARY, "Cluj", 1, 1), (JANUARY, "Iasi", 1, 1)]


def test_salaries_count_once_a_month_from_the_latest_run(postings):
    salaries = reports.salary_rows(postings)
    columns = ("month", "currency", "postings", "min_lo", "max_hi", "avg_lo", "avg_hi", "inverted")
    assert rows(reports.salary_ranges_by_currency(salaries).select(*columns)) == [
        (JANUARY, "RON", 2, 50, 120, 100.0, 90.0, 1), (FEBRUARY, "EUR", 1, 300, 400, 300.0, 400.0, 0)]
    assert rows(reports.approx_salary_quantiles(salaries)) == [("EUR", 1, 300.0, 300.0, 300.0), ("RON", 2, 50.0, 50.0, 150.0)]


def test_tags_together_come_from_the_latest_run(postings):
    assert rows(reports.tag_cooccurrence(postings, min_postings=1)) == [("java", "sql", 2)]
    assert rows(reports.tag_cooccurrence(postings, min_postings=3)) == []
    assert rows(reports.approx_top_skills(postings, k=2)) == [("java", 2, 1), ("sql", 2, 2)]


def test_postings_get_their_employer_and_defaults(spark):
    raw = spark.createDataFrame([
        ("u1", "  Tester ", "1", EARLY, ["Arad", "Paris"], [], "", None, "", None, 1, 1, 0),
        ("u2", "x" * 250, "1", EARLY, ["Paris"], ["sql"], "Remote", "verified", "1-2 RON", "ats", 1, 1, 1),
        ("u3", "of an unresolved employer", "2", EARLY, None, None, None, None, None, "ats", 1, 1, 2),
    ], "url string, title string, cif string, run_ts timestamp, location array<string>, tags array<string>, workmode string, "
       "status string, salary string, source string, source_rank int, page_no int, pos int")
    employers = spark.createDataFrame([(EARLY, "1", "Firm", "77", None), (EARLY, "2", None, None, "no_data")],
                                      "run_ts timestamp, cif string, company string, resolved_cif string, error string")
    mapped = model.map_to_job_model(raw, employers)
    assert rows(model.job_rows(mapped)) == [
        ("u1", "Tester", "Firm", "77", ["Arad", "Paris"], None, None, EARLY, "scraped", None, None, None, vocab.UNKNOWN_SOURCE),
        ("u2", "x" * 200, "Firm", "77", ["Paris"], ["sql"], "Remote", EARLY, "verified", None, None, "1-2 RON", "ats")]
    ready = model.prepare_for_index(mapped).select("url", "company", "location", "workmode")
    assert rows(ready) == [("u1", "FIRM", ["Arad"], None), ("u2", "FIRM", [vocab.COUNTRY], "remote")]


def test_directory_record_is_the_first_of_the_latest_capture(spark):
    def capture(number, cif, status, *ids):
        body = json.dumps({"companies": [{"id": i, "company": f"Firm {i}", "status": "activ"} for i in ids]})
        return (number, EARLY, EARLY + dt.timedelta(minutes=number), cif, "directory", "directory", "https://dir.example.com", None,
                None, 1, status, body, None)

    fetches = spark.createDataFrame([capture(1, "1", 200, "old"), capture(2, "1", 200, "new", "other"), capture(3, "2", 200, "x"),
                                     capture(4, "2", 500, "y"), capture(5, "3", 200, "z")], SCHEMAS["fetches"])
    employers = spark.createDataFrame(
        [("1", "A", "1", True, None), ("2", "B", "2", True, None), ("3", None, None, None, "no_data"), ("4", "D", "4", False, None)],
        "cif string, company string, resolved_cif string, active boolean, error string")
    found = companies.attach_directory(employers, fetches, EARLY).select("cif", "directory_id", "directory_company", "directory_status")
    assert rows(found) == [("1", "new", "Firm new", "activ"), ("2", None, None, None), ("4", None, None, None)]
