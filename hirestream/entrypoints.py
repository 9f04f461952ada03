"""Ready-to-run jobs: each takes a session and a data root and returns the result DataFrame.

The data root holds one Parquet table per name (``targets``, ``fetches``,
``jobs``, ``companies``, ``company_snapshots``, ``url_files``).  Jobs that
are about one run use the newest run in the captures unless a run is given.
Nothing is collected: callers decide whether to show, count or write.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions import rules as rules_mod
from .functions import vocab
from .functions.text import contains_any
from .operators import companies as comp
from .operators import learn, liveness, model, monitor, reconcile, similarity, tables, upkeep, validate
from .operators import reports as reports_mod
from .plans import ingest, sweeps
from .plans.ingest import Inputs
from .published import KeyedTable
from .session import shared_dir, stored, use_utc, work_dir
from .sources import archive, ats, board, cards, portal, registry, url_lists
from .sources.tables import JOBS_SCHEMA, Tables, latest_run
from .sources.tables import captures as captures_mod
from .streaming import ingest as stream_ingest
from .streaming import jobs as stream_jobs


def _open(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    return Tables(spark, root)


def _run(t: Tables, run_ts):
    return latest_run(t.fetches) if run_ts is None else run_ts


# ----------------------------------------------------------- sources, merge

def union_sources(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Raw postings of the three sources for one run, tagged with source priority."""
    t = _open(spark, root)
    return ingest.union_sources(t.fetches, t.targets, _run(t, run_ts))


def dedupe_first_wins(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """One row per URL of the run's merged postings: the first by source, page and position."""
    t = _open(spark, root)
    return ingest.dedupe_first_wins(ingest.union_sources(t.fetches, t.targets, _run(t, run_ts)))


def count_by_source(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Unique postings per employer and source after deduplication."""
    d = dedupe_first_wins(spark, root, run_ts)
    return d.groupBy("cif", "source").agg(F.count(F.lit(1)).alias("n"))


def _plan(t: Tables, run_ts) -> ingest.RunPlan:
    return ingest.RunPlan(Inputs.from_tables(t), _run(t, run_ts))


def map_to_job_model(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    p = _plan(_open(spark, root), run_ts)
    return model.job_rows(model.map_to_job_model(p.deduped, p.resolution))


def prepare_for_index(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    return model.job_rows(_plan(_open(spark, root), run_ts).batch)


def unique_postings_by_source_workmode(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """Store-ready postings of a run counted per employer, source and work mode."""
    b = _plan(_open(spark, root), run_ts).batch
    return (b.groupBy("cif", "source", "workmode")
            .agg(F.count(F.lit(1)).alias("n")))


def postings_by_run_source_workmode(spark: SparkSession, root: str) -> DataFrame:
    """For every capture run: unique store-ready postings per employer, source and work mode.

    The same merge as ``unique_postings_by_source_workmode`` for all runs in
    one plan, keyed by run (each run deduplicated on its own).
    """
    t = _open(spark, root)
    b = ingest.prepared_batch(t.fetches, t.targets, t.company_snapshots, run_ts=None)
    return (b.groupBy("run_ts", "cif", "source", "workmode")
            .agg(F.count(F.lit(1)).alias("n")))


def ats_source_jobs(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return ats.ats_source_jobs(t.fetches)


def board_source_jobs(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return board.board_source_jobs(t.fetches, t.targets)


def card_source_jobs(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return cards.card_source_jobs(t.fetches, t.targets)


def parse_ats_listing(spark: SparkSession, root: str) -> DataFrame:
    return ats.parse_ats_listing(_open(spark, root).fetches)


def extract_page_text(spark: SparkSession, root: str) -> DataFrame:
    return ats.extract_page_text(_open(spark, root).fetches)


def enrich_ats_jobs(spark: SparkSession, root: str) -> DataFrame:
    return ats.enrich_ats_jobs(_open(spark, root).fetches)


def extract_listing_links(spark: SparkSession, root: str) -> DataFrame:
    return board.extract_listing_links(_open(spark, root).fetches)


def extract_detail_fields(spark: SparkSession, root: str) -> DataFrame:
    return board.extract_detail_fields(_open(spark, root).fetches)


def assemble_board_jobs(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return board.assemble_board_jobs(board.extract_listing_links(t.fetches), board.latest_details(t.fetches),
                                     t.targets)


def extract_result_cards(spark: SparkSession, root: str) -> DataFrame:
    return cards.extract_result_cards(_open(spark, root).fetches)


def assemble_card_jobs(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return cards.assemble_card_jobs(cards.extract_result_cards(t.fetches), t.targets)


def flatten_result_pages(spark: SparkSession, root: str) -> DataFrame:
    return portal.flatten_result_pages(_open(spark, root).fetches)


def read_url_lists(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """URLs of the list files; rejected files are written with their reason."""
    t = _open(spark, root)
    stored(url_lists.url_list_rejects(t.url_files), "url_list_rejects", folder)
    return url_lists.read_url_lists(t.url_files)


def check_url_lists(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Latest verdict of each listed URL; counts for each file and rejected files are written beside it."""
    t = _open(spark, root)
    checked = stored(liveness.check_url_lists(url_lists.read_url_lists(t.url_files), liveness.latest_url_checks(t.fetches)),
                     "url_list_checks", folder)
    stored(liveness.url_list_counts(checked), "url_list_counts", folder)
    stored(url_lists.url_list_rejects(t.url_files), "url_list_rejects", folder)
    return checked


def archive_captures(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Add all captures to an archive by run, source and kind, and read the whole archive back."""
    t = _open(spark, root)
    folder = folder or work_dir(spark, "archive")
    archive.archive_captures(t.fetches, folder)
    return archive.read_archive(spark, folder)


def parse_registry_responses(spark: SparkSession, root: str) -> DataFrame:
    return registry.parse_registry_responses(_open(spark, root).fetches).drop("data_missing")


def parse_search_hits(spark: SparkSession, root: str) -> DataFrame:
    return registry.parse_search_hits(_open(spark, root).fetches)


def resolve_attempts(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return ingest.register_attempts(t.fetches).drop(
        "inactive_since", "reactivated_since", "address", "registration_number", "caen_code",
        "vat_registered", "efactura_registered", "data_missing")


def match_brand(spark: SparkSession, root: str) -> DataFrame:
    return ingest.brand_matches(_open(spark, root).fetches)


def resolve_companies(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    t = _open(spark, root)
    res = ingest.resolution(t.fetches, t.targets, t.company_snapshots, _run(t, run_ts))
    return res.select("cif", "company", "resolved_cif", "active", "branch", "error")


def daily_ingest(spark: SparkSession, root: str, run_ts=None, folder: str | None = None) -> DataFrame:
    """Write every output of the run and return the stored postings after it."""
    t = _open(spark, root)
    paths = ingest.run_daily_ingest(Inputs.from_tables(t), _run(t, run_ts), work_dir(spark, "daily_ingest", folder), "1")
    return spark.read.schema(JOBS_SCHEMA).parquet(paths["jobs"])


def run_summary(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    t = _open(spark, root)
    return ingest.run_summary(Inputs.from_tables(t), _run(t, run_ts))


# ------------------------------------------------------------- extraction

def tag_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary terms in each ats detail page's listing title or visible text, in dictionary order."""
    t = _open(spark, root)
    return _detail_with_title(t).select("run_ts", "cif", "url",
                                        rules_mod.keywords("title", "text").alias("keywords"))


def extract_experience(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return ats.extract_page_text(t.fetches).select("run_ts", "cif", "url",
                                                   rules_mod.experience("text").alias("experience"))


def extract_salary(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return ats.extract_page_text(t.fetches).select("run_ts", "cif", "url",
                                                   rules_mod.salary("text").alias("salary"))


def build_tags(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return _detail_with_title(t).select("run_ts", "cif", "url",
                                        rules_mod.build_tags("title", "text").alias("tags"))


def _detail_with_title(t: Tables) -> DataFrame:
    """ats detail pages with the listing title of the same URL and run (first by page, position)."""
    pages = ats.extract_page_text(t.fetches)
    titles = (ats.parse_ats_listing(t.fetches).groupBy("run_ts", "url")
              .agg(F.min_by("title", F.struct("page_no", "pos")).alias("title")))
    return pages.join(titles, ["run_ts", "url"], "left")


def normalize_tags(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    d = t.jobs.select(F.col("tags").alias("tags_in")).distinct()
    return d.select("tags_in", rules_mod.normalize_tags("tags_in").alias("tags"))


def normalize_workmode(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    raw = (t.jobs.select(F.col("workmode").alias("raw"))
           .unionByName(board.extract_detail_fields(t.fetches).select(F.col("workmode_text").alias("raw")))
           .distinct())
    return raw.select("raw", rules_mod.normalize_workmode("raw").alias("workmode"))


def infer_workmode(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    titles = (ats.parse_ats_listing(t.fetches).select(F.lit("ats").alias("source"), "title")
              .unionByName(board.extract_detail_fields(t.fetches).select(F.lit("board").alias("source"), "title"))
              .unionByName(cards.extract_result_cards(t.fetches).select(F.lit("cards").alias("source"), "title"))
              .distinct())
    return titles.select("source", "title", rules_mod.infer_workmode_by_source("title", "source").alias("workmode"))


def parse_source_location(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    texts = (ats.parse_ats_listing(t.fetches).select(F.lit("ats").alias("source"),
                                                     F.col("location_text").alias("text"))
             .unionByName(board.extract_detail_fields(t.fetches).select(F.lit("board").alias("source"),
                                                                        F.col("location").alias("text")))
             .unionByName(cards.extract_result_cards(t.fetches).select(F.lit("cards").alias("source"),
                                                                       F.col("location_text").alias("text")))
             .distinct())
    return texts.select("source", "text", rules_mod.source_location("text", "source").alias("location"))


def whitelist_locations(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    d = t.jobs.select(F.col("location").alias("location_in")).distinct()
    return d.select("location_in", rules_mod.whitelist_locations("location_in").alias("location"))


# ------------------------------------------------------------ employers

def _resolution(t: Tables, run_ts):
    return ingest.resolution(t.fetches, t.targets, t.company_snapshots, run_ts)


def attach_directory(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    t = _open(spark, root)
    r = _run(t, run_ts)
    return comp.attach_directory(_resolution(t, r), t.fetches, r)


def gate_companies(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    t = _open(spark, root)
    return comp.gate_companies(_resolution(t, _run(t, run_ts)), t.jobs)


def stale_company_cache(spark: SparkSession, root: str, run_ts=None, max_age_days: int = 30) -> DataFrame:
    t = _open(spark, root)
    return comp.stale_company_cache(t.targets, t.company_snapshots, _run(t, run_ts), max_age_days)


def validate_companies(spark: SparkSession, root: str) -> DataFrame:
    return comp.validate_companies(_open(spark, root).fetches)


def company_drift(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    t = _open(spark, root)
    return comp.company_drift(_resolution(t, _run(t, run_ts)), t.companies)


def upsert_companies(spark: SparkSession, root: str, run_ts=None, folder: str | None = None) -> DataFrame:
    t = _open(spark, root)
    r = _run(t, run_ts)
    return stored(comp.upsert_companies(t.companies, comp.company_documents(_resolution(t, r), t.targets)), "companies", folder)


def restore_companies(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the company documents with gaps filled from the register cache, and list targets that have neither."""
    t = _open(spark, root)
    cached = stored(comp.cached_documents(t.company_snapshots, t.targets), "cached_documents")
    restored = stored(comp.restore_companies(t.companies, cached), "companies", folder)
    covered = restored.select(F.col("id").alias("cif")).unionByName(
        t.company_snapshots.where(F.col("anaf.cui").isNotNull() & (F.col("anaf.name") != "")).select("cif"))
    stored(t.targets.select("cif").join(covered, "cif", "left_anti"), "targets_without_record", folder)
    return restored


def snapshot_companies(spark: SparkSession, root: str, run_ts=None, out_dir: str | None = None) -> DataFrame:
    """Write the register cache as JSON and read it back, keeping usable records."""
    t = _open(spark, root)
    records = comp.registry_cache_records(_resolution(t, _run(t, run_ts)))
    out_dir = out_dir or work_dir(spark, "registry_cache")
    records.write.mode("errorifexists").json(out_dir)
    back = spark.read.schema(records.schema).json(out_dir)
    return back.where(F.col("cui").isNotNull() & F.col("name").isNotNull())


def company_check(spark: SparkSession, root: str, run_ts=None, folder: str | None = None) -> DataFrame:
    """Per target: resolution, directory record and that record's company-model check.

    The register cache of the resolved employers is written too.
    """
    t = _open(spark, root)
    r = _run(t, run_ts)
    res = stored(_resolution(t, r), "employers")
    comp.registry_cache_records(res).write.json(work_dir(spark, "registry_cache", folder))
    directory = comp.attach_directory(res, t.fetches, r).select("cif", "directory_id", "directory_json")
    doc = F.try_parse_json("directory_json")
    checked = directory.select("cif", "directory_id", "directory_json",
                               F.when(F.col("directory_json").isNotNull(), comp.model_errors(doc)).alias("e"),
                               F.when(F.col("directory_json").isNotNull(),
                                      comp.extra_fields(F.col("directory_json"))).alias("x"))
    empty = F.array().cast("array<string>")
    out = res.select("cif", "resolved_cif", "company", "active", "error").join(checked, "cif", "left")
    return out.select("cif", "resolved_cif", "company", "active", "error", "directory_id",
                      F.coalesce("e", empty).alias("model_errors"), F.coalesce("x", empty).alias("extra_fields"),
                      (F.col("directory_json").isNotNull() & F.coalesce(F.size("e") == 0, F.lit(False)))
                      .alias("valid"))


def purge_inactive_employers(spark: SparkSession, root: str, run_ts=None, folder: str | None = None) -> DataFrame:
    """Employers found inactive, with their stored posting count.

    Writes the postings without theirs, and their company documents marked ``inactiv``.
    """
    t = _open(spark, root)
    r = _run(t, run_ts)
    res = stored(_resolution(t, r), "employers")
    gate = comp.gate_companies(res, t.jobs).where(F.col("status") == "inactive")
    stored(tables.delete_jobs_by_company(t.jobs, gate), "jobs", folder)
    documents = comp.company_documents(res.where(~F.col("active")), t.targets)
    stored(comp.upsert_companies(t.companies, documents), "companies", folder)
    counts = t.jobs.groupBy("cif").agg(F.count(F.lit(1)).alias("jobs_removed"))
    return (gate.select("cif", "company").join(counts, "cif", "left")
            .select("cif", "company", F.coalesce("jobs_removed", F.lit(0)).cast("bigint").alias("jobs_removed"),
                    F.lit("inactiv").alias("document_status")))


def registry_health(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    responses = registry.parse_registry_responses(t.fetches)
    return reports_mod.registry_health(responses, registry.resolve_attempts(responses))


# ---------------------------------------------------------- stored tables

def audit_duplicate_urls(spark: SparkSession, root: str) -> DataFrame:
    return reports_mod.audit_duplicate_urls(_open(spark, root).jobs)


def company_stats(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return reports_mod.company_stats(t.jobs, t.companies)


def validate_jobs(spark: SparkSession, root: str) -> DataFrame:
    return validate.validate_jobs(_open(spark, root).jobs)


def compact_jobs(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the stored postings with one row for each URL."""
    return stored(tables.compact_jobs(_open(spark, root).jobs), "jobs", folder)


def repair_jobs(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the stored postings with repaired values; also the rows that can't be repaired, and what became null."""
    checked = upkeep.repair_jobs(_open(spark, root).jobs)
    repairable = F.size("reasons") == 0
    stored(checked.where(~repairable).drop("emptied"), "jobs_quarantined", folder)
    stored(checked.where(repairable).select("url", F.explode("emptied").alias("rule")), "job_values_emptied", folder)
    return stored(checked.where(repairable).drop("reasons", "emptied"), "jobs", folder)


def estimate_expirations(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the stored postings with missing expiration dates estimated from how long others of their source stayed open."""
    t = _open(spark, root)
    lifetimes = stored(upkeep.posting_lifetimes_checked(t.jobs, t.page_history), "lifetimes", folder)
    return stored(upkeep.estimate_expirations(t.jobs, lifetimes), "jobs", folder)


def merge_reposts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the postings that all runs leave behind, with reposts of one job merged into one row."""
    jobs = tables.compact_jobs(incremental_ingest(spark, root, folder))
    return stored(upkeep.merge_reposts(jobs, repost_clusters(spark, root)), "merged_jobs", folder)


def scan_jobs(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    t = _open(spark, root)
    return tables.scan_jobs(t.jobs, t.targets, limit)


def search_companies(spark: SparkSession, root: str, prefix: bool = False, limit: int = 10) -> DataFrame:
    t = _open(spark, root)
    return tables.search_companies(t.companies, t.targets, prefix, limit)


def top_jobs_per_company(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    t = _open(spark, root)
    return tables.top_jobs_per_company(t.jobs, t.targets, k)


def _posting_table(spark: SparkSession, t: Tables, folder: str | None) -> KeyedTable:
    """The stored postings in hash buckets of their URL: those in ``folder`` if it holds any, else a copy of ``jobs``."""
    table = KeyedTable(spark, work_dir(spark, "posting_table", folder), JOBS_SCHEMA)
    if table.parts.records.read().isEmpty():
        table.create(t.jobs)
    return table


def upsert_jobs(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Upsert the latest run's store-ready batch by URL; only the buckets it touches are written again."""
    t = _open(spark, root)
    table = _posting_table(spark, t, folder)
    table.upsert(stored(model.job_rows(_plan(t, latest_run(t.fetches)).batch), "batch"), tables.upsert_jobs)
    return table.read()


def promote_postings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the stored postings with scraped ones advanced whose page works."""
    t = _open(spark, root)
    return stored(liveness.promote_postings(t.jobs, liveness.latest_url_checks(t.fetches)), "jobs", folder)


def delete_jobs_by_company(spark: SparkSession, root: str, run_ts=None, folder: str | None = None) -> DataFrame:
    """Remove all postings of inactive employers; only the buckets that hold some are written again."""
    t = _open(spark, root)
    gate = comp.gate_companies(_resolution(t, _run(t, run_ts)), t.jobs)
    table = _posting_table(spark, t, folder)
    table.delete_where(stored(gate.where(F.col("status") == "inactive"), "inactive"), "cif", tables.delete_jobs_by_company)
    return table.read()


def delete_jobs_by_url(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Remove the listed URLs; only the buckets that they fall into are written again."""
    t = _open(spark, root)
    table = _posting_table(spark, t, folder)
    table.upsert(stored(url_lists.read_url_lists(t.url_files), "listed"), tables.delete_jobs_by_url)
    return table.read()


# ---------------------------------------------------------------- ingest

def export_run_payload(spark: SparkSession, root: str, run_ts=None, folder: str | None = None) -> DataFrame:
    """One payload for each employer, written to a folder of its own."""
    plan = _plan(_open(spark, root), run_ts)
    ingest.write_payloads(plan, work_dir(spark, "payload_files", folder))
    return ingest.export_run_payload(plan.inp, plan.run_ts, plan)


def export_run_lines(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """The run's postings as one JSON line each, for employers too large for one payload."""
    t = _open(spark, root)
    return ingest.export_run_lines(Inputs.from_tables(t), _run(t, run_ts))


def ingest_rejects(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    t = _open(spark, root)
    return ingest.ingest_rejects(Inputs.from_tables(t), _run(t, run_ts))


# ---------------------------------------------------------------- liveness

def classify_by_content(spark: SparkSession, root: str) -> DataFrame:
    return liveness.classify_by_content(_open(spark, root).fetches).drop("fetched_at")


def classify_by_status(spark: SparkSession, root: str) -> DataFrame:
    return liveness.classify_by_status(_open(spark, root).fetches).drop("fetched_at")


def liveness_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return liveness.liveness_summary(sweeps.latest_content_verdicts(t.fetches))


def sweep_expired(spark: SparkSession, root: str, run_ts=None, delete: bool = False, folder: str | None = None) -> DataFrame:
    """Verdicts on the targets' stored postings; reports and counts are written, and the postings left if ``delete``."""
    t = _open(spark, root)
    paths = sweeps.run_sweep(t.jobs, t.fetches, t.targets, _run(t, run_ts), work_dir(spark, "sweep", folder), "1", delete)
    return tables.read_state(spark, paths["checks"])


def expiry_report(spark: SparkSession, root: str, run_ts=None, folder: str | None = None) -> DataFrame:
    """Counts and URLs for each employer with an expired posting, also written as one JSON report each."""
    t = _open(spark, root)
    checked, run = stored(sweeps.sweep_expired(t.jobs, t.fetches, t.targets), "checks", folder), _run(t, run_ts)
    liveness.write_expiry_reports(checked, run, work_dir(spark, "expiry_reports", folder))
    return liveness.expiry_report(checked, run)


def sweep_backup_by_status(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Verdicts on the backed-up postings; backup and postings left are written."""
    t = _open(spark, root)
    return sweeps.sweep_backup(t.jobs, t.fetches, t.targets, work_dir(spark, "backup_sweep", folder))[2]


def sweep_backup_by_status_written(spark: SparkSession, root: str, run_ts=None, folder: str | None = None) -> DataFrame:
    """Both written outputs of the sweep by status, read back row by row."""
    t = _open(spark, root)
    backup, left, _ = sweeps.sweep_backup(t.jobs, t.fetches, t.targets, work_dir(spark, "backup_sweep", folder))
    return sweeps.written_sweep(backup, left, _run(t, run_ts))


def restore_deleted_postings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Sweep by status, then bring back from its backup what a later capture shows to work; the new state is written."""
    t = _open(spark, root)
    folder = work_dir(spark, "backup_sweep", folder)
    backup, left, _ = sweeps.sweep_backup(t.jobs, t.fetches, t.targets, folder)
    checks = sweeps.latest_check_per_url(t.fetches, liveness.classify_by_status(t.fetches))
    return stored(sweeps.restore_deleted(backup, left, checks, t.page_history), "restored", folder)


def snapshot_jobs(spark: SparkSession, root: str, run_ts=None, out_dir: str | None = None) -> DataFrame:
    """Back up the targets' stored postings as JSON, in a folder for each employer, then read them back."""
    t = _open(spark, root)
    out_dir = out_dir or work_dir(spark, "jobs_backup_json")
    sweeps.write_backup(t.jobs, t.targets, _run(t, run_ts), out_dir)
    return sweeps.read_backup(spark, out_dir)


def sweep_portal_gone(spark: SparkSession, root: str, dry_run: bool = True, folder: str | None = None) -> DataFrame:
    """Verdicts on publicly listed postings; counts are written, and the postings left unless it is a dry run."""
    t = _open(spark, root)
    checked = stored(sweeps.sweep_portal_gone(t.fetches), "portal_checks", folder)
    stored(liveness.liveness_summary(checked.withColumnRenamed("verdict", "status")), "liveness", folder)
    if not dry_run:
        stored(sweeps.apply_expired_deletes(t.jobs, checked, "verdict"), "jobs", folder)
    return checked


def reconcile_portal(spark: SparkSession, root: str) -> DataFrame:
    """Public listing against stored postings, for each employer and URL."""
    t = _open(spark, root)
    return reconcile.reconcile_portal(t.fetches, portal.flatten_result_pages(t.fetches), t.jobs)


def delisted_postings(spark: SparkSession, root: str) -> DataFrame:
    """Stored postings that the current listing of their source no longer shows."""
    t = _open(spark, root)
    rows = lambda found, source: found.select("cif", F.lit(source).alias("source"), "run_ts", "url")
    listed = stored(rows(ats.parse_ats_listing(t.fetches), "ats")
                    .unionByName(rows(board.extract_listing_links(t.fetches), "board"))
                    .unionByName(rows(cards.extract_result_cards(t.fetches), "cards")).distinct(), "listed")
    complete = listing_completeness(spark, root).where("source = 'ats' and missing = 0 and rejected = 0")
    return reconcile.delisted_postings(t.jobs, listed, complete, board.extract_detail_fields(t.fetches),
                                       liveness.latest_url_checks(t.fetches))


def posting_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every posting over all runs."""
    t = _open(spark, root)
    return reconcile.posting_versions(ingest.prepared_batch(t.fetches, t.targets, t.company_snapshots, active_only=True))


# ------------------------------------------------------------- reports

def posting_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return reports_mod.posting_lifetimes(
        reports_mod.seen_postings(t.fetches, cards.extract_result_cards(t.fetches)))


def run_changes(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return reports_mod.run_changes(reports_mod.seen_postings(t.fetches, cards.extract_result_cards(t.fetches)))


def listing_completeness(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    f = t.fetches
    return reports_mod.listing_completeness(f, ats.parse_ats_listing(f), ats.ats_listing_rejects(f),
                                            portal.flatten_result_pages(f))


def fetch_health(spark: SparkSession, root: str) -> DataFrame:
    return reports_mod.fetch_health(_open(spark, root).fetches)


def source_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per run, how often each field could still be extracted, against the runs before."""
    return monitor.source_drift(monitor.extraction_counts(_open(spark, root).fetches))


def recapture_list(spark: SparkSession, root: str) -> DataFrame:
    """Requests that the next capture should repeat."""
    return monitor.recapture_list(_open(spark, root).fetches)


def skill_demand_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports_mod.skill_demand_by_month(ats.enrich_ats_jobs(_open(spark, root).fetches))


def location_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return reports_mod.location_distribution(
        ingest.prepared_batch(t.fetches, t.targets, t.company_snapshots, run_ts=None))


def salary_ranges_by_currency(spark: SparkSession, root: str) -> DataFrame:
    rows = reports_mod.salary_rows(ats.enrich_ats_jobs(_open(spark, root).fetches))
    return reports_mod.salary_ranges_by_currency(rows)


def approx_salary_quantiles(spark: SparkSession, root: str) -> DataFrame:
    rows = reports_mod.salary_rows(ats.enrich_ats_jobs(_open(spark, root).fetches))
    return reports_mod.approx_salary_quantiles(rows)


def tag_cooccurrence(spark: SparkSession, root: str, min_postings: int = 2) -> DataFrame:
    return reports_mod.tag_cooccurrence(ats.enrich_ats_jobs(_open(spark, root).fetches), min_postings)


def cross_source_overlap(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return reports_mod.cross_source_overlap(ingest.union_sources(t.fetches, t.targets, run_ts=None))


def approx_distinct_urls_by_company(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    return reports_mod.approx_distinct_urls_by_company(t.fetches, cards.extract_result_cards(t.fetches))


def approx_top_skills(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return reports_mod.approx_top_skills(ats.enrich_ats_jobs(_open(spark, root).fetches), k)


# ------------------------------------------------------ text similarity

def _latest_texts(t: Tables) -> DataFrame:
    """Per (cif, url): visible text of the latest 2xx ats detail or board description."""
    ats_pages = (captures_mod(t.fetches, "ats", "detail", ok_only=True)
                 .select("cif", "url", "fetched_at", "fetch_id", rules_mod.visible_text("body").alias("text")))
    board_pages = (captures_mod(t.fetches, "board", "detail", ok_only=True)
                   .select("cif", "url", "fetched_at", "fetch_id", board.detail_description("body").alias("text")))
    return liveness.latest_per(ats_pages.unionByName(board_pages), ["cif", "url"]).select("cif", "url", "text")


def near_duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    return similarity.near_duplicate_pairs(_latest_texts(_open(spark, root)))


def repost_clusters(spark: SparkSession, root: str) -> DataFrame:
    t = _open(spark, root)
    shared_dir(spark)
    fields = board.extract_detail_fields(t.fetches).select("url", "outbound_url")
    all_board = captures_mod(t.fetches, "board", "detail").select("url", F.lit(None).cast("string").alias("outbound_url"))
    ats_urls = captures_mod(t.fetches, "ats", "detail").select("url")
    return similarity.repost_clusters(fields.unionByName(all_board), ats_urls)


# ---------------------------------------------------------------- learned

def _title_and_text(title, text) -> F.Column:
    """Feature text: title words marked ``title:`` (a namespace of their own), then the text."""
    t = F.col(title) if isinstance(title, str) else title
    x = F.col(text) if isinstance(text, str) else text
    marked = F.regexp_replace(F.lower(F.coalesce(t, F.lit(""))), "([\\p{L}\\p{N}+#-]+)", "title:$1")
    return F.concat_ws(" ", marked, F.coalesce(x, F.lit("")))


def _workmode_examples(t: Tables):
    details = board.latest_details(t.fetches)
    labelled = (details.select("url", "run_ts", _title_and_text("title", "description").alias("features_text"),
                               rules_mod.normalize_workmode("workmode_text").alias("workmode"))
                .where(F.col("workmode").isNotNull()))
    ats_rows = (ats.parse_ats_listing(t.fetches).join(
        ats.extract_page_text(t.fetches).select("run_ts", "url", "text"), ["run_ts", "url"], "left")
        .select("url", _title_and_text("title", "text").alias("features_text")))
    card_rows = cards.extract_result_cards(t.fetches).select("url", _title_and_text("title", F.lit(None))
                                                             .alias("features_text"))
    # one text per URL: the longest seen (deterministic across reruns)
    targets = (ats_rows.unionByName(card_rows).groupBy("url")
               .agg(F.max_by("features_text", F.struct(F.length("features_text"), "features_text"))
                    .alias("features_text")))
    newest = (labelled.groupBy("url").agg(F.max_by(F.struct("features_text", "workmode"), "run_ts").alias("last"))
              .select("url", "last.*"))
    return newest, targets


def learned_workmode_classifier(spark: SparkSession, root: str) -> DataFrame:
    labelled, targets = _workmode_examples(_open(spark, root))
    return learn.workmode_classifier(labelled, targets)


def learned_expiry_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Expired or not for every repeated check of a posting page, learned from what later checks found."""
    history = _open(spark, root).page_history
    listed = contains_any(F.lower(F.coalesce("body", F.lit(""))), vocab.EXPIRY_PHRASES)
    pages = history.where(F.col("http_status") != 0).select(
        "capture_id", "url", "http_status", rules_mod.visible_text(F.coalesce("body", F.lit(""))).alias("text"),
        F.when(listed, "expired").otherwise("active").alias("rule_status")).dropDuplicates(["capture_id"])
    return learn.expiry_classifier(pages.join(learn.expiry_outcomes(history), "capture_id", "left"))


# --------------------------------------------------------------- streaming

def _capture_files(root: str) -> str:
    """A pattern for the captures table, which streams read whether it is one file or a folder of part files."""
    return f"{root.rstrip('/')}/fetches.parque[t]"


def _stream_folder(spark: SparkSession, name: str, root: str, folder: str | None) -> str:
    """Where a stream keeps its progress and outputs: the same folder on every call for the same captures."""
    return folder or f"{shared_dir(spark)}/hirestream-streams/{name}-{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def streaming_liveness_counts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Liveness counts per employer; each call goes on from the captures that earlier calls have read."""
    _open(spark, root)
    return stream_jobs.streaming_liveness_counts(spark, _capture_files(root), _stream_folder(spark, "liveness", root, folder))


def streaming_registry_latest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Latest register outcome per employer; each call goes on from the captures that earlier calls have read."""
    _open(spark, root)
    return stream_jobs.streaming_registry_latest(spark, _capture_files(root), _stream_folder(spark, "register", root, folder))


def streaming_posting_lifetimes(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """First and last run of every posting; each call goes on from the captures that earlier calls have read."""
    _open(spark, root)
    return stream_jobs.streaming_posting_lifetimes(spark, _capture_files(root), _stream_folder(spark, "lifetimes", root, folder))


def incremental_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stored postings after every run; each call processes only runs with new captures, and publishes their outputs."""
    t = _open(spark, root)
    return stream_ingest.incremental_ingest(spark, _capture_files(root), t.jobs, t.targets, t.company_snapshots,
                                            _stream_folder(spark, "ingest", root, folder))


def ingest_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """What every run did per target; shares the published outputs of ``incremental_ingest``."""
    t = _open(spark, root)
    return stream_ingest.ingest_history(spark, _capture_files(root), t.jobs, t.targets, t.company_snapshots,
                                        _stream_folder(spark, "ingest", root, folder))
