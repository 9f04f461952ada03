"""Malformed captures lose no good rows, and tables are read in any file layout.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirestream import entrypoints
from hirestream.functions import rules
from hirestream.operators import companies
from hirestream.session import shared_dir
from hirestream.sources import ats
from hirestream.sources.tables import SCHEMAS


def listing(spark, *bodies):
    rows = [(i, "1", "ats", "listing", "https://jobs.example.com/list", 1, 200, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "fetch_id bigint, cif string, source string, kind string, url string, page_no int, "
                                       "http_status int, body string").withColumn("run_ts", F.lit("2026-01-05").cast("timestamp"))


def test_good_requisitions_survive_bad_neighbours(spark):
    captures = listing(
        spark,
        '{"requisitionList": [{"jobId": "a", "column": ["Cook"]}, 5, null, {"jobId": 7, "column": "text"}, {"column": []}, '
        '{"jobId": "b", "column": ["Driver", "x", "y"]}], "pagingData": {"totalCount": 6}}',
        "{'requisitionList': [{'jobId': 'c'}]}")
    rows = {(r.job_id, r.title, r.pos, r.total_count) for r in ats.parse_ats_listing(captures).collect()}
    assert rows == {("a", "Cook", 0, 6), ("7", None, 3, 6), ("b", "Driver", 5, 6)}
    rejects = sorted((r.reason, r.item) for r in ats.ats_listing_rejects(captures).collect())
    assert rejects == [("bad_listing_json", None), ("bad_requisition", None), ("bad_requisition", None),
                       ("bad_requisition_columns", "7"), ("missing_job_id", None)]


def test_comments_do_not_split_words(spark):
    page = spark.createDataFrame([("<p>Sen<!-- x -->ior<br>cook</p><script>no()</script>s",)], "body string")
    assert page.select(rules.visible_text("body")).first()[0] == "Senior cook s"


def test_one_document_for_each_company_id_whatever_the_order(spark):
    docs = spark.createDataFrame([("1", "B"), ("1", "A")], "id string, company string")
    empty = spark.createDataFrame([], SCHEMAS["companies"])
    full = empty.unionByName(docs, allowMissingColumns=True)
    for rows in (full, full.orderBy("company"), full.orderBy(F.desc("company"))):
        assert [r.company for r in companies.upsert_companies(empty, rows).collect()] == ["A"]


@pytest.mark.parametrize("job", ["streaming_liveness_counts", "streaming_posting_lifetimes", "incremental_ingest"])
def test_streams_read_a_table_of_part_files(spark, smallest, scratch_dir, job):
    for name in ("targets", "jobs", "company_snapshots", "companies", "url_files"):
        spark.read.parquet(f"{smallest}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    spark.read.parquet(f"{smallest}/fetches.parquet").repartition(1).write.parquet(f"{scratch_dir}/fetches.parquet")
    run = getattr(entrypoints, job)
    assert sorted(map(str, run(spark, scratch_dir).collect())) == sorted(map(str, run(spark, smallest).collect()))


def test_a_cluster_needs_a_shared_folder():
    class Cluster:
        class conf:
            get = staticmethod(lambda *_: None)

        class sparkContext:
            master = "spark://head:7077"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(Cluster)
