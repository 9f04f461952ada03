"""What listings show against what is stored: the public portal, delisted postings, versions of postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import captures
from . import tables

#: Fields of a posting whose changes make a new version.
VERSIONED = ("title", "company", "cif", "location", "tags", "workmode", "status", "salary", "source")
COMPARED = ("title", "company", "workmode", "status")


def _names(conditions: dict[str, Column]) -> Column:
    """Sorted names of the conditions that hold."""
    return F.array_sort(F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in conditions.items()])))


def reconcile_portal(fetches: DataFrame, listed: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per employer and URL: on the public portal, in the store, or both, and which fields differ.

    ``listed`` are the documents of the portal pages.  The newest run with a
    portal page counts; an empty listing leaves all stored postings
    ``store_only``.
    """
    newest = captures(fetches, kind="portal", ok_only=True).groupBy("cif").agg(F.max("run_ts").alias("run_ts"))
    with_url = F.col("url").isNotNull() & (F.col("url") != "")
    public = (listed.where(with_url).join(newest, ["cif", "run_ts"], "left_semi").groupBy("cif", "url")
              .agg(F.min_by(F.struct(*COMPARED), F.struct("page_no", "pos")).alias("public")))
    stored = (tables.compact_jobs(jobs.join(newest, "cif", "left_semi"), keys=("cif", "url"))
              .select("cif", "url", F.struct(*COMPARED).alias("stored")))
    side = (F.when(F.col("stored").isNull(), "portal_only").when(F.col("public").isNull(), "store_only").otherwise("both"))
    differing = _names({name: ~F.col(f"public.{name}").eqNullSafe(F.col(f"stored.{name}")) for name in COMPARED})
    return (public.join(stored, ["cif", "url"], "full").join(newest, "cif")
            .select("cif", "url", "run_ts", side.alias("side"),
                    F.when(side == "both", differing).otherwise(F.array().cast("array<string>")).alias("differing")))


def delisted_postings(jobs: DataFrame, listed: DataFrame, complete: DataFrame, outbound: DataFrame,
                      checks: DataFrame) -> DataFrame:
    """Stored postings that their employer's current listing no longer shows.

    ``listed`` has cif, source, run_ts and url of every listed posting;
    ``complete`` the (cif, run_ts) of applicant-tracking listings that were
    captured whole, the only ones of that source to count as current;
    ``outbound`` the url and outbound_url of board pages; ``checks`` the latest
    url and status.  A listed URL also stands for itself without its query,
    and a board URL for the pages it links out to.
    """
    whole = (listed.where(F.col("source") != "ats")
             .unionByName(listed.where(F.col("source") == "ats").join(complete, ["cif", "run_ts"], "left_semi")))
    current = whole.groupBy("cif", "source").agg(F.max("run_ts").alias("listing_run"))
    plain = (listed.select("cif", "source", "run_ts", F.explode(F.array("url", F.substring_index("url", "?", 1))).alias("url"))
             .distinct())
    links = outbound.where(F.col("outbound_url") != "").select("url", "outbound_url").distinct()
    linked = (plain.where(F.col("source") == "board").join(links, "url")
              .select("cif", "source", "run_ts", F.col("outbound_url").alias("url")))
    shown = (plain.unionByName(linked).join(current, ["cif", "source"]).groupBy("cif", "source", "url")
             .agg(F.max("run_ts").alias("last_listed"), F.max(F.col("run_ts") == F.col("listing_run")).alias("is_current")))
    stored = (jobs.join(current, ["cif", "source"])
              .where(F.col("date").isNull() | (F.col("date") <= F.col("listing_run")))
              .select("cif", "source", "url", "listing_run").distinct())
    return (stored.join(shown, ["cif", "source", "url"], "left").where(~F.coalesce("is_current", F.lit(False)))
            .join(checks.select("url", "status"), "url", "left")
            .select("cif", "source", "url", "listing_run", "last_listed",
                    F.coalesce("status", F.lit("unchecked")).alias("check_status")))


def posting_versions(batches: DataFrame) -> DataFrame:
    """Each version of every posting, with the runs that it was valid for and what changed.

    ``batches`` holds the store-ready rows of every run, one for each run and
    URL.  A URL has at most one row a run, so its window stays small.
    """
    by_run = Window.partitionBy("url").orderBy("run_ts")
    rows = (batches.select("url", "run_ts", F.struct(*VERSIONED).alias("now"))
            .withColumn("before", F.lag("now").over(by_run)))
    changed = F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(
        _names({name: ~F.col(f"now.{name}").eqNullSafe(F.col(f"before.{name}")) for name in VERSIONED}))
    starts = F.col("before").isNull() | (F.size("changed") > 0)
    versions = (rows.withColumn("changed", changed).withColumn("version", F.sum(starts.cast("int")).over(by_run))
                .groupBy("url", "version")
                .agg(F.min("run_ts").alias("valid_from"), F.count(F.lit(1)).alias("runs"),
                     F.min_by(F.struct("changed", "now"), "run_ts").alias("first")))
    ends = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return versions.select("url", F.col("version").cast("int"), "valid_from", ends.alias("valid_to"), "runs",
                           "first.changed", "first.now.*")
