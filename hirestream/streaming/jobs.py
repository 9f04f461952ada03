"""Streaming jobs over capture files: liveness counts, latest register outcome, posting lifetimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import liveness, reports
from ..published import Log
from ..sources import cards, registry
from .captures import capture_stream, run_available

VERDICT_SCHEMA = ("cif string, url string, fetch_id bigint, http_status int, status string, title string, "
                  "error string, fetched_at timestamp")
SEEN_SCHEMA = "cif string, url string, run_ts timestamp"
REGISTER_SCHEMA = ("fetch_id bigint, run_ts timestamp, cif string, url string, lookup_key string, attempt int, "
                   "http_status int, ok boolean, cui bigint, name string, inactive boolean, "
                   "inactive_since string, reactivated_since string, address string, "
                   "registration_number string, caen_code string, vat_registered boolean, "
                   "efactura_registered boolean, data_missing boolean, error string")

__all__ = ["streaming_liveness_counts", "streaming_registry_latest", "streaming_posting_lifetimes"]


def _verdict_columns(df: DataFrame) -> DataFrame:
    return df.select("cif", "url", "fetch_id", "http_status", "status", "title", "error", "fetched_at")


def streaming_liveness_counts(spark: SparkSession, capture_dir: str, folder: str,
                              file_glob: str = "*.parquet") -> DataFrame:
    """Running liveness counts per employer; a newer check of a URL replaces its earlier verdict.

    Each micro-batch appends the verdicts of its own checks, and the updated
    counts of the employers they belong to (``liveness_counts`` in ``folder``).
    The verdict of a URL is the latest by (fetched_at, fetch_id), so arrival
    order and repeated fetch ids do not matter.  Returns the counts after all input.
    """
    verdicts = Log(spark, folder, "liveness_verdicts", VERDICT_SCHEMA)
    counts = Log(spark, folder, "liveness_counts",
                 "batch bigint, cif string, total bigint, active bigint, expired bigint, error bigint")

    def summary(rows: DataFrame) -> DataFrame:
        return liveness.liveness_summary(liveness.latest_per(rows, ["cif", "url"]))

    def handle(batch: DataFrame, batch_id: int) -> None:
        verdicts.append(_verdict_columns(liveness.classify_by_content(batch)))
        touched = verdicts.read().join(batch.select("cif").distinct(), "cif", "left_semi")
        counts.append(summary(touched).withColumn("batch", F.lit(batch_id).cast("bigint")))

    run_available(capture_stream(spark, capture_dir, file_glob).where(F.col("kind") == "check"), handle,
                  f"{folder}/checkpoint", "liveness_counts")
    return summary(verdicts.read())


def streaming_registry_latest(spark: SparkSession, capture_dir: str, folder: str,
                              file_glob: str = "*.parquet", max_attempts: int = 3) -> DataFrame:
    """Latest register outcome per employer from register captures arriving as a stream.

    Each micro-batch appends its parsed captures.  Requests are resolved from
    all attempts seen so far; per employer the kept request is the newest run
    that succeeded with data, else the newest run overall, so a late older run
    never replaces a newer one.
    """
    responses = Log(spark, folder, "register_responses", REGISTER_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        responses.append(registry.parse_registry_responses(batch).select(
            *[column.split(" ")[0] for column in REGISTER_SCHEMA.split(", ")]))

    stream = capture_stream(spark, capture_dir, file_glob).where(F.col("kind") == "registry")
    run_available(stream, handle, f"{folder}/checkpoint", "registry_latest")
    return latest_register_outcome(registry.resolve_attempts(responses.read().dropDuplicates(["fetch_id"]), max_attempts))


def latest_register_outcome(attempts: DataFrame) -> DataFrame:
    """Per cif: the newest run whose request succeeded with data, else the newest run."""
    good = F.col("success") & ~F.col("data_missing")
    order = F.struct(good.alias("good"), F.col("run_ts"), F.col("url"))
    payload = F.struct("run_ts", "success", "cui", "name",
                       (~F.coalesce(F.col("inactive"), F.lit(False))).alias("active"))
    return (attempts.groupBy("cif").agg(F.max_by(payload, order).alias("k"))
            .select("cif", "k.run_ts", "k.success", "k.cui", "k.name", "k.active"))


def streaming_posting_lifetimes(spark: SparkSession, capture_dir: str, folder: str,
                                file_glob: str = "*.parquet") -> DataFrame:
    """First and last capture run per posting URL, maintained as captures stream in.

    Each micro-batch appends the sightings (cif, url, run_ts) in its own
    captures; late and repeated ones change nothing.
    """
    seen = Log(spark, folder, "posting_sightings", SEEN_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen.append(reports.seen_postings(batch, cards.extract_result_cards(batch)))

    stream = capture_stream(spark, capture_dir, file_glob).where(
        ((F.col("kind") == "detail") & F.col("source").isin("ats", "board"))
        | ((F.col("kind") == "listing") & (F.col("source") == "cards")))
    run_available(stream, handle, f"{folder}/checkpoint", "posting_lifetimes")
    return reports.posting_lifetimes(seen.read())
