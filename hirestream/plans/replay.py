"""Many capture runs applied to the stored postings in one plan, in run order.

Applying runs R1 < R2 < ... one after the other (each as the daily ingest,
with the rule that a batch row never replaces a stored row with a later
date) has a closed form per URL, so what every run did follows from the
postings and employers of all runs with one set of joins and aggregations
instead of one job per run:

* a run on which an employer is inactive removes all its rows, whatever their
  date, before the run's own postings are stored;
* a batch row is dropped if a stored row of its URL has a later date and has
  not been removed by then;
* any other batch row replaces the stored rows of its URL, and stays until a
  later run replaces it or finds its employer inactive.

``postings`` are store-ready rows (``ingest.active_postings``) and
``employers`` the resolution of every target on every run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators import model
from ..session import stored
from ..sources.tables import JOB_COLUMNS
from . import ingest


def employers_of_runs(fetches: DataFrame, targets: DataFrame, snapshots: DataFrame, runs: list[datetime]) -> DataFrame:
    """Resolution of every target on each of the runs, whether it has captures or not."""
    every = F.array(*[F.lit(run).cast("timestamp") for run in runs])
    return ingest.resolution(fetches, targets, snapshots, pairs=targets.select("cif", F.explode(every).alias("run_ts")))


def purges(employers: DataFrame) -> DataFrame:
    """(cif, purged_on): the runs on which an employer is inactive, in order."""
    return (employers.where(F.col("error").isNull() & ~F.col("active"))
            .groupBy("cif").agg(F.array_sort(F.collect_set("run_ts")).alias("purged_on")))


def first_purge(after: F.Column | None = None) -> F.Column:
    runs = F.col("purged_on")
    return F.array_min(runs if after is None else F.filter(runs, lambda run: run > after))


def shields(jobs: DataFrame, postings: DataFrame, purged: DataFrame, how: str) -> DataFrame:
    """The postings without (``left_anti``) or with (``left_semi``) a later stored row that keeps them out."""
    kept = jobs.join(purged, "cif", "left").select("url", F.col("date").alias("stored_date"), first_purge().alias("until"))
    return postings.join(kept, (postings["url"] == kept["url"]) & (kept["stored_date"] > postings["run_ts"])
                         & (kept["until"].isNull() | (kept["until"] > postings["run_ts"])), how)


def state_after(jobs: DataFrame, postings: DataFrame, employers: DataFrame) -> DataFrame:
    """The stored postings after all runs."""
    purged = purges(employers)
    accepted = shields(jobs, postings, purged, "left_anti")
    newest = (accepted.groupBy("url").agg(F.max_by(F.struct(*JOB_COLUMNS, "run_ts"), "run_ts").alias("row"))
              .select("row.*"))
    untouched = (jobs.select(*JOB_COLUMNS).join(purged, "cif", "left_anti")
                 .join(accepted.select("url").distinct(), "url", "left_anti"))
    added = newest.join(purged, "cif", "left").where(first_purge(F.col("run_ts")).isNull())
    return model.job_rows(untouched).unionByName(model.job_rows(added))


def history(jobs: DataFrame, postings: DataFrame, employers: DataFrame) -> DataFrame:
    """What every run did for every target.

    Columns: run_ts, cif, outcome (active, inactive or unresolved), the stored
    rows with that cif before and after the run, and the URLs that the target
    brought: added, replaced, or outdated (kept out by a later stored row).
    Every stored row is counted by the run that adds it and the run that ends it.
    """
    purged = purges(employers)
    by_url = Window.partitionBy("url").orderBy("run_ts")
    rows = (shields(jobs, postings, purged, "left_anti").select("run_ts", "url", "cif", "target_cif")
            .join(purged, "cif", "left").withColumn("purge", first_purge(F.col("run_ts")))
            .withColumn("end", F.least("purge", F.lead("run_ts").over(by_url)))
            .withColumns({"before": F.lag("run_ts").over(by_url), "before_purge": F.lag("purge").over(by_url)}))
    first = jobs.join(purged, "cif", "left").select("url", "cif", first_purge().alias("purge"))
    never = F.lit("9999-12-31").cast("timestamp")
    known = first.groupBy("url").agg(F.max(F.coalesce("purge", never)).alias("stored_until"))
    is_stored = F.when(F.col("before").isNull(), F.col("stored_until") >= F.col("run_ts")) \
        .otherwise(F.coalesce(F.col("before_purge") >= F.col("run_ts"), F.lit(True)))
    brought = (rows.join(known, "url", "left").groupBy("run_ts", F.col("target_cif").alias("cif"))
               .agg(F.count_if(is_stored).alias("replaced"), F.count(F.lit(1)).alias("accepted")))
    outdated = (shields(jobs, postings, purged, "left_semi").groupBy("run_ts", F.col("target_cif").alias("cif"))
                .agg(F.count(F.lit(1)).alias("outdated")))

    ended = first.join(rows.groupBy("url").agg(F.min("run_ts").alias("taken")), "url", "left").select(
        "cif", F.least("purge", "taken").alias("run_ts"), F.lit(-1).alias("change"))
    changes = (rows.select("cif", "run_ts", F.lit(1).alias("change"))
               .unionByName(rows.select("cif", F.col("end").alias("run_ts"), F.lit(-1).alias("change"))).unionByName(ended)
               .where(F.col("run_ts").isNotNull()).groupBy("run_ts", "cif").agg(F.sum("change").alias("change")))
    start = jobs.groupBy("cif").agg(F.count(F.lit(1)).alias("start"))
    so_far = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("cif").orderBy("run_ts"))
    outcome = F.when(F.col("error").isNotNull(), "unresolved").when(F.col("active"), "active").otherwise("inactive")
    after = F.coalesce("start", F.lit(0)) + so_far

    def whole(count: F.Column | str) -> F.Column:
        return F.coalesce(count, F.lit(0)).cast("bigint")

    return (employers.select("run_ts", "cif", outcome.alias("outcome"))
            .join(start, "cif", "left").join(changes, ["run_ts", "cif"], "left")
            .join(brought, ["run_ts", "cif"], "left").join(outdated, ["run_ts", "cif"], "left")
            .select("run_ts", "cif", "outcome", whole(after - F.coalesce("change", F.lit(0))).alias("stored_before"),
                    whole(after).alias("stored_after"), whole(F.col("accepted") - F.col("replaced")).alias("added"),
                    whole("replaced").alias("replaced"), whole("outdated").alias("outdated")))


def apply_runs(jobs: DataFrame, fetches: DataFrame, targets: DataFrame, snapshots: DataFrame,
               runs: list[datetime]) -> DataFrame:
    """Stored postings after applying ``runs``, whose captures ``fetches`` holds, in run order."""
    employers = stored(employers_of_runs(fetches, targets, snapshots, runs), "employers")
    postings = stored(ingest.active_postings(ingest.union_sources(fetches, targets), employers), "batch")
    return state_after(jobs, postings, employers)
