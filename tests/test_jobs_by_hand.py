"""Whole jobs on a few captures, with every expected row worked out by hand; all pages and names are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from hirestream import entrypoints as jobs
from hirestream.documents import write_documents
from hirestream.functions import vocab
from hirestream.operators import liveness
from hirestream.sources.tables import JOBS_SCHEMA, SCHEMAS
from tests.test_sources import RUN, fetches

ATS, BOARD, CARDS = "https://ats.example.com", "https://board.example.net", "https://cards.example.org"
J1, J2 = (ATS + vocab.ATS_DETAIL_PATH + job for job in ("j1", "j2"))
DAY = dt.timedelta(days=1)


def board_page(title, **fields):
    return (f"<html><head><title>{title} | Anunturi Zilnice</title></head><body><script>push({json.dumps(fields)})</script>"
            '<p>"description":"<p><br><\\/p>\\n\\n<p>' + "SAP and more. " * 50 + '"</p></body></html>')


def card(title, company, place, link):
    return (f'<div class="base-card"><a class="base-card__full-link" href="{link}"><h3 class="base-search-card__title">{title}</h3></a>'
            f'<h4 class="base-search-card__subtitle">{company}</h4><span class="job-search-card__location">{place}</span></div>')


def requisition(job, title, place):
    return {"jobId": job, "column": [title, place, ""]}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    ats, board, one, two = dict(source="ats"), dict(source="board"), dict(cif="1000001"), dict(cif="1000002")
    register = dict(source="registry", kind="registry")
    listing = dict(ats, **one, kind="listing", url=f"{ATS}/list")
    detail = dict(board, **two, kind="detail")
    captures = [
        dict(listing, body=json.dumps({"requisitionList": [requisition("j1", "Remote analyst", '["Romania-Arad"]'),
                                                           requisition("j2", "Office clerk", "Cluj county")]})),
        dict(listing, page_no=2, body=json.dumps({"requisitionList": [requisition("j1", "Seen again", "")]})),
        dict(ats, **one, kind="detail", url=J1, body="<body>Excel, 3-5 ani, 5000 - 8000 lei</body>"),
        dict(board, **two, kind="listing", url=f"{BOARD}/list", body="".join(
            f'<link rel="prerender" href="/anunt/{i}">' for i in (1, 2, 2, 9))),
        dict(detail, url=f"{BOARD}/anunt/1", body=board_page("Clerk in Iasi la X", affiliation="x sa", linkout_url=J2)),
        dict(detail, url=f"{BOARD}/anunt/2", body=board_page("Hybrid cook")),
        dict(detail, url=f"{BOARD}/anunt/9", http_status=404, body=board_page("Gone")),
        dict(source="cards", **two, kind="listing", url=f"{CARDS}/search", body=card("Driver", "", "Romania", "/v/1") + card(
            "Driver again", "Z", "Romania Oradea", "/v/1") + card("", "Z", "", "/v/2")),
        dict(register, **one, lookup_key="1000001", url="r/1", body=json.dumps({"data": {"cui": 1000001, "name": "Acme Srl", "address": ""}})),
        dict(register, **two, lookup_key="1000002", url="r/2", body=json.dumps({"data": {"cui": 1000002, "name": "Beta", "inactive": True}})),
        dict(source="registry", kind="search", cif="1000003", url="s/3", lookup_key=" Gamma", body=json.dumps(
            {"data": [{"cui": 7, "name": "G", "statusLabel": "Radiat"}, {"cui": 7, "name": "G", "statusLabel": "Radiat"}]})),
        dict(source="registry", kind="search", cif="1000003", url="s/3", lookup_key="G", body='{"success": false, "data": [{"cui": 1}]}')]
    captures.append(dict(captures[10], fetch_id=10))  # a repeated delivery
    stored = [("old", "1000001"), (J1, "1000001"), ("b", "1000002"), ("n", None)]
    tables = {
        "fetches": fetches(spark, captures),
        "targets": spark.createDataFrame([
            ("1000001", "Acme", "acme", "ats", ["Arad"], ["https://acme.example"], [], "acme.js", RUN),
            ("1000002", None, "beta ltd", "board", None, None, None, None, RUN), ("1000003", "Gamma", None, None, None, None, None, None, RUN)],
            SCHEMAS["targets"]),
        "jobs": spark.createDataFrame([(url, "t", "C", cif, *[None] * 9) for url, cif in stored], JOBS_SCHEMA),
        "companies": spark.createDataFrame([("1000002", "old", *[None] * 8), ("5", "kept", *[None] * 8)], SCHEMAS["companies"]),
        "company_snapshots": spark.createDataFrame([], SCHEMAS["company_snapshots"])}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=repr)


def test_union_keeps_every_row_of_every_source(spark, root):
    assert rows(jobs.union_sources(spark, root), "source_rank", "source", "cif", "url", "title", "company", "location", "workmode",
                "tags", "salary", "status", "page_no", "pos") == [
        (0, "ats", "1000001", J1, "Remote analyst", None, ["Arad"], "remote", ["excel", "3-ani"], "5000-8000 LEI", "verified", 1, 0),
        (0, "ats", "1000001", J2, "Office clerk", None, ["Cluj-Napoca"], "on-site", None, None, "scraped", 1, 1),
        (1, "board", "1000002", J2, "Clerk", "X SA", ["Iasi"], "on-site", ["sap"], None, None, 1, 0),
        (1, "board", "1000002", f"{BOARD}/anunt/2", "Hybrid cook", "BETA LTD", ["România"], "hybrid", ["sap"], None, None, 1, 1),
        (2, "cards", "1000002", f"{CARDS}/v/1", "Driver", "BETA LTD", ["România"], "on-site", None, None, None, 1, 0)]


def test_board_and_card_postings(spark, root):
    text = ("SAP and more. " * 50)[:500]
    assert rows(jobs.assemble_board_jobs(spark, root), "cif", "page_url", "url", "title", "company", "location", "workmode", "tags",
                "description", "page_no", "pos") == [
        ("1000002", f"{BOARD}/anunt/1", J2, "Clerk", "X SA", ["Iasi"], "on-site", ["sap"], text, 1, 0),
        ("1000002", f"{BOARD}/anunt/2", f"{BOARD}/anunt/2", "Hybrid cook", "BETA LTD", ["România"], "hybrid", ["sap"], text, 1, 1)]
    assert rows(jobs.assemble_card_jobs(spark, root)) == [
        (RUN, "1000002", f"{CARDS}/v/1", "Driver", "BETA LTD", ["România"], "on-site", "cards", 1, 0)]


def test_counts_and_summary_of_the_run(spark, root):
    assert rows(jobs.count_by_source(spark, root)) == [("1000001", "ats", 2), ("1000002", "board", 1), ("1000002", "cards", 1)]
    # before, raw, duplicates, unique, with a place, with a city, after: the second employer is inactive, the third unknown
    assert rows(jobs.run_summary(spark, root)) == [
        ("1000001", 2, 2, 0, 2, 2, 2, 3), ("1000002", 1, 3, 1, 2, 2, 0, 0), ("1000003", 0, 0, 0, 0, 0, 0, 0)]


def test_register_searches_documents_and_cache(spark, root):
    assert rows(jobs.parse_search_hits(spark, root)) == [
        (RUN, "1000003", " Gamma", 0, 7, "G", "Radiat"), (RUN, "1000003", " Gamma", 1, 7, "G", "Radiat")]
    assert rows(jobs.upsert_companies(spark, root)) == [
        ("1000001", "ACME SRL", "Acme", None, "activ", ["Arad"], ["https://acme.example"], [], RUN.date(), "acme.js"),
        ("1000002", "BETA", None, None, "inactiv", None, None, None, RUN.date(), None), ("5", "kept", *[None] * 8)]
    assert rows(jobs.snapshot_companies(spark, root)) == [
        ("1000001", RUN, "ANAF", "Acme", 1000001, "Acme Srl", "Acme Srl", "1000001", True, None, None, None, None, None, False, False),
        ("1000002", RUN, "ANAF", None, 1000002, "Beta", "Beta", "1000002", False, None, None, None, None, None, False, False)]


def test_daily_ingest_writes_its_outputs_where_asked(spark, root, scratch_dir):
    state = jobs.daily_ingest(spark, root, folder=scratch_dir)
    assert rows(state, "url", "cif") == sorted([(J1, "1000001"), (J2, "1000001"), ("old", "1000001"), ("n", None)], key=repr)
    document = read_documents(f"{scratch_dir}/daily_ingest/payloads/v=1")["1000001"]
    assert [job["url"] for job in document.pop("jobs")] == [J1, J2]
    assert document == {"source": "ats", "scrapedAt": "2026-01-18T06:00:00.000Z", "company": "ACME SRL", "cif": "1000001"}


def test_every_rule_of_the_job_model(spark, scratch_dir):
    good = dict(url="https://x.example/1", title="Cook", company="ACME", cif="1234567", location=None, tags=["sql"], workmode="remote", date=None,
                status="verified", vdate=RUN, expirationdate=None, salary="10-20 RON", source=None)
    broken = {
        "url_missing": dict(url=""), "url_format": dict(url="x.example/1"), "title_missing": dict(title=None), "title_too_long": dict(title="x" * 201),
        "title_html": dict(title="a <b>cook</b>"), "title_untrimmed": dict(title="cook "), "company_not_upper": dict(company="Acme"),
        "cif_format": dict(cif="RO123456"), "tags_too_many": dict(tags=[str(i) for i in range(21)]), "tags_not_lower": dict(tags=["SQL"]),
        "tags_diacritics": dict(tags=["știri"]), "workmode_enum": dict(workmode="home"), "status_enum": dict(status="new", vdate=None),
        "vdate_without_verified": dict(status="tested"), "salary_format": dict(salary="10 - 20 RON")}
    nothing = dict.fromkeys(good) | {"url": "http://x", "title": "x" * 200}
    table = [good, nothing, good | {"url": "ftp://x", "title": " ", "cif": "12345"}, *(good | change for change in broken.values())]
    spark.createDataFrame([tuple(row.values()) for row in table], JOBS_SCHEMA).coalesce(1).write.parquet(f"{scratch_dir}/jobs.parquet")
    found = [(row.violations, row.valid) for row in jobs.validate_jobs(spark, scratch_dir).collect()]
    assert found == [([], True), ([], True), (["cif_format", "title_untrimmed", "url_format"], False), *(([name], False) for name in broken)]


def read_documents(path):
    return {folder.name.removeprefix("cif="): json.loads("".join(part.read_text() for part in sorted(folder.glob("part-*"))))
            for folder in Path(path).glob("cif=*")}


def test_a_large_document_spans_files_and_reads_as_one(spark, scratch_dir):
    heads = spark.createDataFrame([("1", ("one",)), ("2", ("two }",))], "cif string, head struct<name: string>")
    items = [(str(i % 3), i, (f'"{i}"\n', None)) for i in range(3000) if i % 3 != 2 or i < 3]
    lists = {"all": spark.createDataFrame(items, "cif string, place int, item struct<id: string, none: int>").repartition(7),
             "few": spark.createDataFrame([("1", 5, ("x",)), ("9", 1, ("no document",))], "cif string, place int, item struct<id: string>")}
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_documents(heads, lists, f"{scratch_dir}/documents")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(list(Path(scratch_dir, "documents", "cif=1").glob("part-*"))) > 2
    assert read_documents(f"{scratch_dir}/documents") == {
        "1": {"name": "one", "all": [{"id": f'"{i}"\n'} for i in range(1, 3000, 3)], "few": [{"id": "x"}]},
        "2": {"name": "two }", "all": [{"id": '"2"\n'}], "few": []}}


def test_expiry_reports_list_every_url(spark, scratch_dir):
    checked = spark.createDataFrame([("1", "b", "expired", "B", None), ("1", "a", "expired", None, None), ("1", "c", "error", None, "dns"),
                                     ("1", "d", "active", "D", None), ("2", "e", "active", "E", None)],
                                    "cif string, url string, status string, title string, error string")
    liveness.write_expiry_reports(checked, RUN, f"{scratch_dir}/reports")
    assert read_documents(f"{scratch_dir}/reports") == {"1": {
        "cif": "1", "timestamp": "2026-01-18T06:00:00.000Z", "total": 4, "active": 1, "expired": 2, "error": 1,
        "expired_jobs": [{"url": "a"}, {"url": "b", "title": "B"}], "error_jobs": [{"url": "c", "error": "dns"}]}}
    report = liveness.expiry_report(checked, RUN).first().asDict(recursive=True)
    assert report["expired_jobs"] == [{"url": "a", "title": None}, {"url": "b", "title": "B"}] and report["total"] == 4
