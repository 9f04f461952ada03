"""Expiry sweeps: check stored or listed postings against their latest liveness capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import vocab
from ..functions.text import contains_any
from ..operators import liveness, tables
from ..session import stored
from ..sources import portal
from ..sources.tables import JOB_COLUMNS, JOBS_SCHEMA


def latest_content_verdicts(fetches: DataFrame) -> DataFrame:
    """Per (cif, url), the content verdict of the latest check (largest fetched_at, then fetch_id)."""
    return liveness.latest_per(liveness.classify_by_content(fetches), ["cif", "url"])


def latest_check_per_url(fetches: DataFrame, classified: DataFrame) -> DataFrame:
    """Per url (whoever asked), the latest classified check."""
    return liveness.latest_per(classified.drop("cif"), ["url"])


def sweep_expired(jobs: DataFrame, fetches: DataFrame, targets: DataFrame) -> DataFrame:
    """Stored postings of the targets, each judged by the content of its latest check capture.

    URLs without a capture are unchecked and left out.
    """
    stored = (jobs.join(targets.select("cif"), "cif", "left_semi")
              .where(F.col("url").isNotNull()).select("cif", "url").distinct())
    checks = latest_check_per_url(fetches, liveness.classify_by_content(fetches))
    return stored.join(checks, "url", "inner").select("cif", "url", "title", "status", "http_status", "error")


def apply_expired_deletes(jobs: DataFrame, checked: DataFrame, verdict_col: str = "status") -> DataFrame:
    """Jobs without every row of URLs judged expired."""
    expired = checked.where(F.col(verdict_col) == "expired").select("url")
    return tables.delete_jobs_by_url(jobs, expired)


def snapshot_jobs(jobs: DataFrame, targets: DataFrame) -> DataFrame:
    """Backup rows: the targets' stored postings (one row per stored row)."""
    return jobs.join(targets.select("cif"), "cif", "left_semi").select(*JOB_COLUMNS)


_TS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def write_backup(jobs: DataFrame, targets: DataFrame, run_ts, path: str) -> None:
    """Back up the targets' stored postings as JSON, one line each, in a folder for each employer.

    No employer's postings have to fit into one value or one task, and the
    number of files follows the size of the data.  Timestamps
    are written in the store's ISO format.
    """
    columns = [F.date_format(c, _TS).alias(c) if c in ("date", "vdate", "expirationdate") else F.col(c) for c in JOB_COLUMNS]
    (snapshot_jobs(jobs, targets)
     .select(F.date_format(F.lit(run_ts).cast("timestamp"), _TS).alias("extracted_at"), F.col("cif").alias("backup_cif"), *columns)
     .hint("rebalance", "backup_cif").write.mode("errorifexists").partitionBy("backup_cif").json(path))


BACKUP_SCHEMA = ("extracted_at string, backup_cif string, url string, title string, company string, cif string, "
                 "location array<string>, tags array<string>, workmode string, date string, status string, vdate string, "
                 "expirationdate string, salary string, source string")


def read_backup(spark, path: str) -> DataFrame:
    """One row per backed-up posting, with the number of its employer's postings in the backup."""
    rows = spark.read.schema(BACKUP_SCHEMA).json(path)
    return rows.join(rows.groupBy("backup_cif").count(), "backup_cif").select("extracted_at", "backup_cif", "count", *JOB_COLUMNS)


def sweep_backup_by_status(jobs: DataFrame, fetches: DataFrame, targets: DataFrame) -> DataFrame:
    """Backed-up postings judged by HTTP status (2xx active, anything else expired)."""
    backup = snapshot_jobs(jobs, targets).where(F.col("url").isNotNull()).select("cif", "url").distinct()
    checks = latest_check_per_url(fetches, liveness.classify_by_status(fetches))
    j = backup.join(checks, "url", "inner")
    return j.select("cif", "url", "http_status", F.col("not_2xx").alias("verdict"),
                    (F.col("not_2xx") == "expired").alias("deleted"))


def sweep_portal_gone(fetches: DataFrame) -> DataFrame:
    """Store listing postings judged under the ``gone`` policy (200 active; 404 or none expired)."""
    listed = (portal.flatten_result_pages(fetches).where(F.col("url").isNotNull())
              .groupBy("cif", "url")
              .agg(F.min_by("title", F.struct("run_ts", "page_no", "pos")).alias("title")))
    checks = liveness.latest_per(liveness.classify_by_status(fetches), ["cif", "url"])
    j = listed.join(checks, ["cif", "url"], "inner")
    return j.select("cif", "url", "title", "http_status", F.col("gone").alias("verdict"))


class BackupMismatch(Exception):
    """A backup does not hold the rows that it was made of."""


def fingerprint(rows: DataFrame) -> tuple:
    """Number of rows and sum of their hashes: equal for the same rows in any order, repeats counted."""
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*JOB_COLUMNS).cast("decimal(38, 0)"))).first())


def sweep_backup(jobs: DataFrame, fetches: DataFrame, targets: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Back up the targets' stored postings, then delete those whose page does not answer with 2xx.

    Writes ``<folder>/backup``, one folder for each employer, and reads it back:
    unless it holds exactly the stored rows, the sweep stops with
    ``BackupMismatch`` and deletes nothing.  Then writes the postings that are
    left to ``<folder>/jobs``.  Returns the backup and the postings left, both
    read back, and the verdicts.
    """
    read = jobs.sparkSession.read.schema(JOBS_SCHEMA)
    snapshot = snapshot_jobs(jobs, targets)
    snapshot.hint("rebalance", "cif").write.partitionBy("cif").parquet(f"{folder}/backup")
    backup = read.parquet(f"{folder}/backup").select(*JOB_COLUMNS)
    if fingerprint(backup) != fingerprint(snapshot):
        raise BackupMismatch(f"{folder}/backup differs from the stored postings; nothing was deleted")
    verdicts = stored(sweep_backup_by_status(backup, fetches, targets), "verdicts")
    tables.delete_jobs_by_url(jobs, verdicts.where("deleted")).write.parquet(f"{folder}/jobs")
    return backup, read.parquet(f"{folder}/jobs"), verdicts


def restore_deleted(backup: DataFrame, left: DataFrame, checks: DataFrame, history: DataFrame) -> DataFrame:
    """The postings left by ``sweep_backup``, and those deleted ones that work again, marked ``restored``.

    A URL comes back, with all its backup rows as they were, if its latest
    capture in ``history`` was made after the check that condemned it, was
    answered with 2xx and shows no expiry notice.  ``checks`` holds the latest
    check of each URL, as judged by status.
    """
    works = F.col("http_status").between(200, 299) & ~contains_any(F.lower(F.coalesce("body", F.lit(""))), vocab.EXPIRY_PHRASES)
    latest = (history.select("url", "checked_at", "capture_id", works.alias("works")).groupBy("url")
              .agg(F.max_by(F.struct("checked_at", "works"), F.struct("checked_at", "capture_id")).alias("last")))
    again = (checks.where(F.col("not_2xx") == "expired").join(latest, "url")
             .where(F.col("last.works") & (F.col("last.checked_at") > F.col("fetched_at"))).select("url"))
    return (left.select(F.lit(False).alias("restored"), *JOB_COLUMNS)
            .unionByName(backup.join(again, "url", "left_semi").select(F.lit(True).alias("restored"), *JOB_COLUMNS)))


def written_sweep(backup: DataFrame, left: DataFrame, run_ts) -> DataFrame:
    """Both written outputs of ``sweep_backup`` row by row, with the folder that holds each row."""
    sizes = backup.groupBy("cif").agg(F.count(F.lit(1)).alias("count"))
    saved = backup.join(sizes, "cif").select(
        F.lit("backup").alias("output"), F.concat(F.lit("backup/cif="), "cif").alias("folder"),
        F.lit(run_ts).cast("timestamp").alias("extracted_at"), "count", *JOB_COLUMNS)
    return saved.unionByName(left.select(F.lit("jobs").alias("output"), F.lit("jobs").alias("folder"), *JOB_COLUMNS),
                             allowMissingColumns=True)


def run_sweep(jobs: DataFrame, fetches: DataFrame, targets: DataFrame, run_ts, out_root: str, version: str,
              delete: bool = False) -> dict[str, str]:
    """Sweep, write per-company expiry reports and liveness counts, and delete expired URLs if asked."""
    root = out_root.rstrip("/")
    paths = {"checks": tables.write_state(sweep_expired(jobs, fetches, targets), out_root, "sweep_checks", version)}
    checked = tables.read_state(jobs.sparkSession, paths["checks"])
    paths["expiry_reports"] = f"{root}/expiry_reports/v={version}"
    liveness.write_expiry_reports(checked, run_ts, paths["expiry_reports"])
    paths["liveness"] = tables.write_state(liveness.liveness_summary(checked), out_root, "liveness", version)
    if delete:
        paths["jobs"] = tables.write_state(apply_expired_deletes(jobs, checked), out_root, "jobs", version)
    return paths
