"""Watching the captures: sources that changed their pages, and requests still without an answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources import ats, board, cards
from ..sources.tables import captures

#: Earlier runs that a run is compared with, and the share of their usual yield below which it raises an alarm.
EARLIER_RUNS, ALARM_BELOW = 7, 0.5


def extraction_counts(fetches: DataFrame) -> DataFrame:
    """For each run, source and field: items seen, and those from which the field could be extracted.

    The items of the field ``listing`` are listing pages, filled if they gave any row.
    """
    # extractors pass the employer through: the page's own id in its place tells which page a row came from
    by_page = fetches.withColumn("cif", F.col("fetch_id").cast("string"))
    pages = captures(fetches, kind="listing", ok_only=True).where(F.col("source").isin("ats", "board", "cards"))

    def counted(rows: DataFrame, source: str, fields: tuple[str, ...], listing: bool) -> DataFrame:
        filled = [F.struct(F.lit(f).alias("field"), F.count("*").alias("seen"), F.count_if(F.col(f) != "").alias("filled")) for f in fields]
        if listing:
            filled.append(F.struct(F.lit("listing").alias("field"), F.lit(0).cast("bigint").alias("seen"),
                                   F.count_distinct("cif").alias("filled")))
        return (rows.groupBy("run_ts").agg(F.array(*filled).alias("counts"))
                .select("run_ts", F.lit(source).alias("source"), F.inline("counts")))

    parts = [
        pages.groupBy("run_ts", "source").agg(F.count_distinct("fetch_id").alias("seen"))
             .select("run_ts", "source", F.lit("listing").alias("field"), "seen", F.lit(0).cast("bigint").alias("filled")),
        counted(ats.parse_ats_listing(by_page), "ats", ("title", "location_text", "posted"), True),
        counted(ats.extract_page_text(fetches).where(F.col("http_status").between(200, 299)), "ats", ("text",), False),
        counted(board.extract_listing_links(by_page), "board", (), True),
        counted(board.extract_detail_fields(fetches), "board",
                ("title", "location", "company", "workmode_text", "outbound_url", "description"), False),
        counted(cards.extract_result_cards(by_page), "cards", ("company", "location_text"), True)]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("run_ts", "source", "field").agg(F.sum("seen").alias("seen"), F.sum("filled").alias("filled"))


def source_drift(counts: DataFrame) -> DataFrame:
    """The share of items that gave each field, against the latest earlier runs; an alarm where it fell below half of that."""
    earlier = Window.partitionBy("source", "field").orderBy("run_ts").rowsBetween(-EARLIER_RUNS, -1)  # one row for each run
    usual = F.sum("filled").over(earlier) / F.sum("seen").over(earlier)
    return counts.where(F.col("seen") > 0).withColumn("share", F.col("filled") / F.col("seen")).withColumn("usual", usual).withColumn(
        "alarm", F.coalesce(F.col("share") < ALARM_BELOW * F.col("usual"), F.lit(False)))


_REQUEST = ("cif", "source", "kind", "url", "page_no")


def _is_json(text: str) -> F.Column:
    """Whether a text is one complete JSON value.

    The parser ignores what follows the first value, so the text is read as the
    first item of a list, whose second must then be the mark.
    """
    mark = "end of the text"
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(f', "{mark}"]')))
    return F.coalesce(F.try_variant_get(listed, "$[1]", "string") == mark, F.lit(False))


def _answered() -> F.Column:
    """Whether a capture settles its request: no outage, no throttling, and whole JSON where JSON is due."""
    status = F.col("http_status")
    due = F.col("kind").isin("registry", "search", "directory", "portal") | ((F.col("source") == "ats") & (F.col("kind") == "listing"))
    cut_off = status.between(200, 299) & due & ~_is_json("body")
    return ~(status.isin(0, 408, 429) | status.between(500, 599) | cut_off)


def recapture_list(fetches: DataFrame) -> DataFrame:
    """Requests without a usable answer on the latest run that made them, with the reason and for how many runs.

    A detail page that a listing names counts as requested on that run, even if
    it was never fetched, unless the run fetched it under its URL without the query.
    """
    page = F.when(F.col("kind").isin("listing", "portal"), F.col("page_no")).cast("int").alias("page_no")
    fetched = fetches.select("run_ts", "cif", "source", "kind", "url", page, _answered().alias("answered"),
                             F.struct("fetched_at", "fetch_id").alias("at"), F.col("http_status").cast("int"))
    links = lambda rows, source: rows.select("run_ts", "cif", F.lit(source).alias("source"), F.lit("detail").alias("kind"), "url")
    listed = links(ats.parse_ats_listing(fetches), "ats").unionByName(links(board.extract_listing_links(fetches), "board")) \
        .where(F.col("url").isNotNull()).distinct().withColumn("bare", F.when(F.contains("url", F.lit("?")), F.substring_index("url", "?", 1)))
    details = captures(fetches, kind="detail").select("run_ts", F.col("url").alias("bare")).distinct()
    requests = fetched.unionByName(listed.join(details, ["run_ts", "bare"], "left_anti").drop("bare"), allowMissingColumns=True)
    by_run = requests.groupBy(*_REQUEST, "run_ts").agg(
        F.coalesce(F.max("answered"), F.lit(False)).alias("answered"), F.max("at").isNotNull().alias("fetched"),
        F.max_by("http_status", "at").alias("http_status"))
    found = by_run.groupBy(*_REQUEST).agg(
        F.max("run_ts").alias("last_run"), F.max(F.when(F.col("answered"), F.col("run_ts"))).alias("last_answer"),
        F.collect_list(F.when(~F.col("answered"), F.col("run_ts"))).alias("open"),
        F.max_by(F.struct("fetched", "http_status"), "run_ts").alias("last"))
    since = F.filter("open", lambda run: F.col("last_answer").isNull() | (run > F.col("last_answer")))
    return found.where(F.col("last_answer").isNull() | (F.col("last_answer") < F.col("last_run"))).select(
        *_REQUEST, "last_run", F.when(F.col("last.fetched"), "failed").otherwise("never_fetched").alias("reason"),
        F.col("last.http_status").alias("http_status"), F.size(since).cast("bigint").alias("runs_open"))
