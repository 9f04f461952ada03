"""Store listing captures: paged ``{response: {numFound, docs}}`` pages of a public API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import empty_to_null
from .tables import captures

PORTAL_SCHEMA = ("struct<response: struct<numFound: bigint, docs: array<struct<url: string, "
                 "title: string, job_title: string, company: string, cif: string, workmode: string, "
                 "status: string>>>>")


def flatten_result_pages(fetches: DataFrame, run_ts=None) -> DataFrame:
    """Documents of paged store listings, stopping at each listing's first empty page.

    Pages are the 2xx portal captures of one (cif, run_ts); the first page
    whose docs are empty, missing or unparseable ends the listing, and it
    and every later page give nothing.  Duplicated documents are kept.
    """
    pages = captures(fetches, kind="portal", ok_only=True, run_ts=run_ts)
    parsed = (pages.select("fetch_id", "run_ts", "cif", F.col("page_no").cast("int").alias("page_no"),
                           F.from_json("body", PORTAL_SCHEMA).alias("doc"),
                           F.try_parse_json("body").isNotNull().alias("is_json"))
              .dropDuplicates(["fetch_id"]))
    docs = F.col("doc.response.docs")
    empty = ~F.col("is_json") | F.coalesce(F.size(docs) <= 0, F.lit(True))
    # found from page numbers alone, so a long listing never gathers in one task
    stop = parsed.groupBy("cif", "run_ts").agg(F.min(F.when(empty, F.col("page_no"))).alias("stop_page"))
    kept = (parsed.join(stop, ["cif", "run_ts"])
            .where(F.col("stop_page").isNull() | (F.col("page_no") < F.col("stop_page"))))
    return (kept.select("run_ts", "cif", "page_no", F.col("doc.response.numFound").alias("num_found"),
                        F.posexplode(docs).alias("pos", "d"))
            .select("run_ts", "cif", "page_no", F.col("pos").cast("int").alias("pos"),
                    F.col("d.url").alias("url"),
                    F.coalesce(empty_to_null("d.job_title"), F.col("d.title")).alias("title"),
                    F.col("d.company").alias("company"), F.col("d.cif").alias("doc_cif"),
                    F.col("d.workmode").alias("workmode"), F.col("d.status").alias("status"),
                    "num_found"))
