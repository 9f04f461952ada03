"""Projection of merged raw postings onto the job model, and preparation for the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules, vocab
from ..functions.text import empty_to_null, js_trim
from ..sources.tables import JOB_COLUMNS


def _non_empty_array(c):
    return F.when(F.size(c) > 0, c)


def map_to_job_model(deduped: DataFrame, resolution: DataFrame,
                     keep=("source_rank", "page_no", "pos"), title_limit: int = 200) -> DataFrame:
    """Job-model rows for postings of resolved employers, stamped with the employer and run time.

    ``resolution`` is keyed by (run_ts, cif).  Every posting gets the
    resolved name and tax ID of the employer it was collected for (whoever
    advertised it) and its run start as ``date``.  Title is trimmed then cut;
    empty strings and empty lists become null; status and source get
    defaults.  ``run_ts``, ``target_cif`` and the ordering columns in
    ``keep`` ride along for per-employer outputs; ``job_rows`` drops them.
    """
    res = (resolution.where(F.col("error").isNull())
           .select("run_ts", F.col("cif").alias("target_cif"), F.col("company").alias("res_company"),
                   F.col("resolved_cif")))
    j = deduped.withColumnRenamed("cif", "target_cif").join(res, ["run_ts", "target_cif"], "inner")
    return map_joined(j, keep, title_limit)


def with_resolution(postings: DataFrame, resolution: DataFrame) -> DataFrame:
    """Postings of resolved employers joined once to their employer's resolution.

    Adds ``res_company``, ``resolved_cif`` and ``res_active``; ``cif`` becomes
    ``target_cif``.  The resolution has one row per target, so the join can
    be broadcast when the target list is small.
    """
    res = (resolution.where(F.col("error").isNull())
           .select("run_ts", F.col("cif").alias("target_cif"), F.col("company").alias("res_company"),
                   "resolved_cif", F.col("active").alias("res_active")))
    return postings.withColumnRenamed("cif", "target_cif").join(res, ["run_ts", "target_cif"], "inner")


def map_joined(j: DataFrame, keep=("source_rank", "page_no", "pos"), title_limit: int = 200) -> DataFrame:
    """Job-model projection of postings already joined by ``with_resolution``."""
    return j.select(
        "url",
        F.substring(js_trim(F.coalesce(F.col("title"), F.lit(""))), 1, title_limit).alias("title"),
        F.col("res_company").alias("company"),
        F.col("resolved_cif").alias("cif"),
        _non_empty_array(F.col("location")).alias("location"),
        _non_empty_array(F.col("tags")).alias("tags"),
        empty_to_null("workmode").alias("workmode"),
        F.col("run_ts").alias("date"),
        F.coalesce(empty_to_null("status"), F.lit("scraped")).alias("status"),
        F.lit(None).cast("timestamp").alias("vdate"),
        F.lit(None).cast("timestamp").alias("expirationdate"),
        empty_to_null("salary").alias("salary"),
        F.coalesce(empty_to_null("source"), F.lit(vocab.UNKNOWN_SOURCE)).alias("source"),
        "run_ts", "target_cif", *keep)


def prepare_for_index(mapped: DataFrame, cities=vocab.ROMANIAN_CITIES) -> DataFrame:
    """Whitelisted places, normalised work mode and upper-cased company; all else unchanged."""
    return mapped.withColumns({
        "location": rules.whitelist_locations("location", cities),
        "workmode": rules.normalize_workmode("workmode"),
        "company": F.upper("company"),
    })


def job_rows(df: DataFrame) -> DataFrame:
    """Only the job-model columns, in model order."""
    return df.select(*JOB_COLUMNS)
