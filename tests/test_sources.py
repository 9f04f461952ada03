"""Extraction from captured responses, on small made-up captures (odd rows included)."""

from __future__ import annotations

import datetime as dt
import pathlib

from hirestream.sources import ats, board, cards, portal, registry

RUN = dt.datetime(2026, 1, 18, 6, 0)
FETCH_SCHEMA = ("fetch_id long, run_ts timestamp, fetched_at timestamp, cif string, source string, kind string, "
                "url string, lookup_key string, page_no int, attempt int, http_status int, body string, "
                "error string")


def fetches(spark, rows):
    """Capture rows for tests; every URL, body and name here is made up."""
    full = []
    for i, r in enumerate(rows):
        d = dict(fetch_id=i, run_ts=RUN, fetched_at=RUN + dt.timedelta(minutes=i), cif="100001", source=None,
                 kind=None, url="https://x.example.com/p", lookup_key=None, page_no=1, attempt=1,
                 http_status=200, body=None, error=None)
        d.update(r)
        full.append(tuple(d[k.split()[0]] for k in FETCH_SCHEMA.split(", ")))
    return spark.createDataFrame(full, FETCH_SCHEMA)


def test_parse_ats_listing_and_rejects(spark):
    body = ('{"requisitionList": [{"jobId": 7, "contestNo": "R7", "column": ["Senior Developer", '
            '"[\\"Bucharest\\"]", "2026-01-15"]}, {"contestNo": "R8", "column": ["No id"]}], '
            '"pagingData": {"totalCount": 5}}')
    f = fetches(spark, [
        dict(source="ats", kind="listing", url="https://careers.example.com/careersection/rest/x", body=body),
        dict(fetch_id=0, source="ats", kind="listing", url="https://careers.example.com/careersection/rest/x",
             body=body),  # a redelivered copy of the same capture
        dict(source="ats", kind="listing", body="{}"),
        # deliberately broken JSON, made up for the test
        dict(source="ats", kind="listing", body="{not json"),
    ])
    rows = ats.parse_ats_listing(f).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.job_id, r.uid, r.title, r.location_text, r.total_count) == \
        ("7", "R7", "Senior Developer", '["Bucharest"]', 5)
    assert r.url == "https://careers.example.com/careersection/external/jobdetail.ftl?job=7"
    reasons = sorted(x.reason for x in ats.ats_listing_rejects(f).collect())
    assert reasons == ["bad_listing_json", "missing_job_id"]


def test_enrich_drops_expired_and_keeps_missing_detail(spark):
    listing = ('{"requisitionList": [' + ",".join(
        f'{{"jobId": {j}, "column": ["Data Engineer {j}", "[]", "x"]}}' for j in (1, 2, 3, 4)) + "]}")
    base = "https://c.example.com/careersection/external/jobdetail.ftl?job="
    f = fetches(spark, [
        dict(source="ats", kind="listing", url="https://c.example.com/rest", body=listing),
        dict(source="ats", kind="detail", url=base + "1",
             body="<html><body><h1>x</h1>SQL and python, 3-5 ani, 5000 - 8000 ron</body></html>"),
        # a made-up phone number: "404" inside it marks the page as expired
        # a made-up phone number: the "404" inside it marks the page as expired
        dict(source="ats", kind="detail", url=base + "2", body="<body>call 0740404123</body>"),
        dict(source="ats", kind="detail", url=base + "3", http_status=0, error="timeout"),
    ])
    got = {r.url[-1]: r for r in ats.enrich_ats_jobs(f).collect()}
    assert sorted(got) == ["1", "4"]
    assert got["1"].status == "verified" and got["1"].salary == "5000-8000 RON"
    assert got["1"].tags[:2] == ["python", "sql"] and "3-ani" in got["1"].tags
    assert got["4"].status == "scraped" and got["4"].tags is None


def test_listing_links_any_quoting(spark):
    body = ("<head><link href='https://b.example.net/anunt/a-1?x=1&amp;y=2' rel=prerender>"
            "<link rel=\"prerender\" href=\"/anunt/b-2\"><link data-x=\"1\" rel=\"prerender\" href=\"/anunt/c-3\" />"
            "<link rel=\"stylesheet\" href=\"/anunt/no\"><link rel=\"prerender\" href=\"/other\"></head>")
    f = fetches(spark, [dict(source="board", kind="listing", url="https://b.example.net/companie/x?p=1",
                             body=body)])
    got = [(r.pos, r.url) for r in board.extract_listing_links(f).orderBy("pos").collect()]
    assert got == [(0, "https://b.example.net/anunt/a-1?x=1&y=2"), (1, "https://b.example.net/anunt/b-2"),
                   (2, "https://b.example.net/anunt/c-3")]


def test_detail_fields(spark):
    page = ('<html><head><title>Casier in Baia Mare la ACME | Anunturi Zilnice</title>'
            '<meta name="description" content="meta text"></head><body><h1>Casier</h1><script>dataLayer.push('
            '{"affiliation": "ACME SA", "item_category3": "Remote", "linkout_url": '
            '"https:\\\\/\\\\/c.example.com\\\\/job?id=1","description":"<p><br><\\/p>\\n\\n<p>Line one\\nline '
            '<b>two</b>"})</script></body></html>')
    bare = "<html><head><title>Casier in Baia Mare | Anunturi Zilnice</title></head><body></body></html>"
    f = fetches(spark, [dict(source="board", kind="detail", url="https://b.example.net/anunt/1", body=page),
                        dict(source="board", kind="detail", url="https://b.example.net/anunt/2", body=bare),
                        dict(source="board", kind="detail", url="https://b.example.net/anunt/3",
                             http_status=404, body=page)])
    got = {r.url[-1]: r for r in board.extract_detail_fields(f).collect()}
    assert sorted(got) == ["1", "2"]
    a = got["1"]
    assert (a.title, a.location, a.company, a.workmode_text) == ("Casier", "Baia Mare", "ACME SA", "Remote")
    assert a.outbound_url == "https://c.example.com/job?id=1"
    assert a.description == "Line one line two"
    b = got["2"]
    assert (b.title, b.location, b.description) == ("Casier", None, None)


def test_parse_cards_nested_and_relative_links():
    html = ('<ul><li><div class="base-card" data-job-id="1"><a class="base-card__full-link" href="/jobs/view/1">'
            '<h3 class="base-search-card__title"> Remote Dev </h3></a><h4 class="base-search-card__subtitle">'
            'ACME</h4><span class="job-search-card__location">Romania Cluj</span>'
            '<div data-job-id="2"><a data-anonymize="job-title" href="https://s.example.org/jobs/view/2">Inner</a>'
            '</div></div></li><li><div class="base-card"><h3 class="base-search-card__title">No link</h3></div>'
            '</li></ul>')
    got = cards.parse_cards(html, "https://s.example.org/jobs/search?start=0")
    assert got[0] == ("Remote Dev", "ACME", "Romania Cluj", "https://s.example.org/jobs/view/1")
    assert got[1] == ("Inner", None, None, "https://s.example.org/jobs/view/2")
    assert len(got) == 2


def test_extract_result_cards_runs_on_spark(spark):
    html = ('<div class="base-card"><a class="base-card__full-link" href="/j/1"><h3 class="base-search-card__title">'
            'A</h3></a></div><div class="job-card-container"><a class="job-card-list__title" href="/j/2">B</a></div>')
    f = fetches(spark, [dict(source="cards", kind="listing", url="https://s.example.org/s", body=html),
                        dict(source="cards", kind="listing", url="https://s.example.org/s", body=None)])
    got = [(r.pos, r.title, r.url) for r in cards.extract_result_cards(f).orderBy("pos").collect()]
    assert got == [(0, "A", "https://s.example.org/j/1"), (1, "B", "https://s.example.org/j/2")]


def test_flatten_result_pages_stops_at_first_empty_page(spark):
    def page(n, docs):
        return dict(source="store", kind="portal", page_no=n,
                    body='{"response": {"numFound": 9, "docs": [' + ",".join(docs) + "]}}")
    f = fetches(spark, [page(1, ['{"url": "u1", "title": "t1"}', '{"url": "u1", "job_title": "jt"}']),
                        page(2, []), page(3, ['{"url": "u3"}'])])
    got = [(r.page_no, r.pos, r.url, r.title) for r in portal.flatten_result_pages(f).orderBy("page_no", "pos")
           .collect()]
    assert got == [(1, 0, "u1", "t1"), (1, 1, "u1", "jt")]


def test_registry_attempts(spark):
    ok = '{"success": true, "data": {"cui": 123, "name": "Acme Srl", "inactive": false}}'
    key = dict(source="registry", kind="registry", url="https://r.example.gov/c/1", lookup_key="1")
    f = fetches(spark, [
        dict(key, attempt=1, http_status=500, body="oops"),
        dict(key, attempt=2, body=ok),
        dict(key, url="https://r.example.gov/c/2", attempt=1, http_status=500),
        dict(key, url="https://r.example.gov/c/2", attempt=2, http_status=0, error="timeout"),
        dict(key, url="https://r.example.gov/c/2", attempt=3, http_status=500),
        dict(key, url="https://r.example.gov/c/3", body='{"success": false, "error": {"message": "not found"}}'),
        dict(key, url="https://r.example.gov/c/4", body='{"success": true, "data": null}'),
        # truncated JSON, made up for the test
        dict(key, url="https://r.example.gov/c/5", body='{"success": true, "data": {"cui": 5'),
    ])
    got = {r.url[-1]: r for r in registry.resolve_attempts(registry.parse_registry_responses(f)).collect()}
    assert (got["1"].success, got["1"].attempt, got["1"].cui, got["1"].attempts) == (True, 2, 123, 2)
    assert (got["2"].success, got["2"].attempt, got["2"].attempts) == (False, 3, 3)
    assert (got["3"].success, got["3"].error) == (False, "not found")
    assert (got["4"].success, got["4"].cui, got["4"].data_missing) == (True, None, True)
    assert got["5"].success is False
