"""Incremental ingest: capture runs read as a stream, each applied once to the stored postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import companies as comp
from ..plans import ingest, replay
from ..published import Publications
from ..session import stored
from ..sources import ats
from ..sources.tables import JOBS_SCHEMA, SCHEMAS
from .captures import capture_stream, run_available

POSTINGS_SCHEMA = f"{JOBS_SCHEMA}, run_ts timestamp, target_cif string, source_rank int, page_no int, pos int"
EMPLOYERS_SCHEMA = ("run_ts timestamp, cif string, brand string, company string, resolved_cif string, active boolean, "
                    "branch string, error string")


def ingest_runs(spark: SparkSession, capture_dir: str, targets: DataFrame, snapshots: DataFrame, folder: str,
                file_glob: str = "*.parquet") -> Publications:
    """Process the captures that have arrived since the last call, and return all published outputs.

    A micro-batch writes the outputs of the runs it holds captures of, and
    nothing of other runs: ``postings`` (store-ready, of active employers),
    ``employers`` (every target's resolution), ``companies`` (documents),
    ``registry_cache``, ``payloads`` (one JSON text per employer), ``rejects``
    and ``counts``.  They are published together (see ``Publications``), so
    after a failure readers still see what was there before, and the next call
    does that micro-batch again.  Captures that arrive late make their own run
    be processed again, together with its earlier captures.
    """
    out = Publications(spark, folder)
    source = spark.read.schema(SCHEMAS["fetches"]).option("pathGlobFilter", file_glob).parquet(capture_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        runs = [row.run_ts for row in batch.distinct().collect()]  # one value for each run
        if runs and not out.published(batch_id):
            write_runs(out, batch_id, source.where(F.col("run_ts").isin(runs)), targets, snapshots, runs)

    # only which runs have new captures, so no page is read here
    run_available(capture_stream(spark, capture_dir, file_glob).select("run_ts"), handle, f"{folder}/checkpoint", "ingest_runs")
    return out


def write_runs(out: Publications, batch_id: int, captures: DataFrame, targets: DataFrame, snapshots: DataFrame,
               runs: list) -> None:
    """Write and publish every output of ``runs``, all of whose captures are given."""
    attempt = out.attempt()
    resolved = stored(replay.employers_of_runs(captures, targets, snapshots, runs), "employers")
    signals = stored(ats.detail_signals(captures), "detail_signals")
    union = stored(ingest.union_sources(captures, targets, signals=signals), "postings")
    employers = attempt.write("employers", resolved.drop("validated_at", "record"))
    postings = attempt.write("postings", ingest.active_postings(union, resolved))
    attempt.write("companies", comp.company_documents(resolved, targets))
    attempt.write("registry_cache", comp.registry_cache_records(resolved, keep=("run_ts",)))
    attempt.write("payloads", ingest.employer_payloads(postings, resolved, targets))
    attempt.write("rejects", ingest.rejects(captures, union, resolved, signals=signals))
    raw = union.groupBy("run_ts", "cif").agg(F.count(F.lit(1)).alias("raw"))
    kept = postings.groupBy("run_ts", F.col("target_cif").alias("cif")).agg(F.count(F.lit(1)).alias("unique_jobs"))
    attempt.write("counts", employers.select("run_ts", "cif").join(raw, ["run_ts", "cif"], "left")
                  .join(kept, ["run_ts", "cif"], "left").na.fill(0))
    attempt.publish(batch_id, employers.select("run_ts").distinct())


def facts(out: Publications) -> tuple[DataFrame, DataFrame]:
    """The postings and employers of all published runs, as ``plans.replay`` takes them."""
    return out.read("postings", POSTINGS_SCHEMA), out.read("employers", EMPLOYERS_SCHEMA)


def incremental_ingest(spark: SparkSession, capture_dir: str, jobs: DataFrame, targets: DataFrame,
                       snapshots: DataFrame, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """The stored postings after all runs that have arrived, each applied in run order.

    Later runs replace earlier rows, whatever the order in which captures
    arrive; stops, restarts and repeated captures change nothing.
    """
    return replay.state_after(jobs, *facts(ingest_runs(spark, capture_dir, targets, snapshots, folder, file_glob)))


def ingest_history(spark: SparkSession, capture_dir: str, jobs: DataFrame, targets: DataFrame,
                   snapshots: DataFrame, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """What every run that has arrived did for every target (see ``plans.replay.history``)."""
    return replay.history(jobs, *facts(ingest_runs(spark, capture_dir, targets, snapshots, folder, file_glob)))
