"""The daily ingest: resolve employers, extract the three sources, merge, normalise, upsert, report.

Every function works for one run (``run_ts`` given: captures are filtered
to that run right at the scan) or for all runs at once (``run_ts=None``:
everything is keyed by ``(run_ts, cif)``), so cross-run reports reuse the
same plan instead of looping over runs on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..documents import write_documents
from ..functions import rules, vocab
from ..operators import companies as comp
from ..operators import merge, model, tables
from ..session import stored
from ..sources import ats, board, cards, registry
from ..sources.tables import JOB_COLUMNS, Tables


@dataclass
class Inputs:
    """The five tables one ingest run reads."""
    fetches: DataFrame
    targets: DataFrame
    jobs: DataFrame
    companies: DataFrame
    company_snapshots: DataFrame

    @classmethod
    def from_tables(cls, t: Tables) -> "Inputs":
        return cls(t.fetches, t.targets, t.jobs, t.companies, t.company_snapshots)


def _run_fetches(fetches: DataFrame, run_ts) -> DataFrame:
    if run_ts is None:
        return fetches
    return fetches.where(F.col("run_ts") == F.lit(run_ts).cast("timestamp"))


# ------------------------------------------------------------------ sources

def source_jobs(fetches: DataFrame, targets: DataFrame, run_ts=None, signals: DataFrame | None = None):
    """Raw postings of the three sources (ats, board, cards) for one run or all runs.

    ``signals`` are the captures' ``ats.detail_signals``, if they were computed before.
    """
    return (ats.ats_source_jobs(fetches, run_ts, signals),
            board.board_source_jobs(fetches, targets, run_ts),
            cards.card_source_jobs(fetches, targets, run_ts))


def union_sources(fetches: DataFrame, targets: DataFrame, run_ts=None, signals: DataFrame | None = None) -> DataFrame:
    return merge.union_sources(*source_jobs(fetches, targets, run_ts, signals))


def dedupe_first_wins(union: DataFrame) -> DataFrame:
    """First row per URL within each run, by (source_rank, page_no, pos, cif)."""
    return merge.dedupe_first_wins(union, "url", within=("run_ts",))


# -------------------------------------------------------------- employers

def brand_matches(fetches: DataFrame, run_ts=None) -> DataFrame:
    f = _run_fetches(fetches, run_ts)
    return comp.match_brand(registry.parse_search_hits(f), registry.searched_requests(f))


def register_attempts(fetches: DataFrame, run_ts=None, max_attempts: int = 3) -> DataFrame:
    f = _run_fetches(fetches, run_ts)
    return registry.resolve_attempts(registry.parse_registry_responses(f), max_attempts)


def resolution(fetches: DataFrame, targets: DataFrame, snapshots: DataFrame, run_ts=None,
               pairs: DataFrame | None = None) -> DataFrame:
    """Detailed employer resolution for one run (every target) or for the given (run_ts, cif) pairs."""
    return comp.resolve_companies_detailed(targets, snapshots, register_attempts(fetches, run_ts),
                                           brand_matches(fetches, run_ts), run_ts=run_ts, pairs=pairs)


# ----------------------------------------------------------------- batches

def prepared_batch(fetches: DataFrame, targets: DataFrame, snapshots: DataFrame, run_ts=None,
                   active_only: bool = False, cities=vocab.ROMANIAN_CITIES) -> DataFrame:
    """Store-ready postings with ``run_ts``, ``target_cif`` and source order columns.

    With ``active_only`` postings of inactive employers are removed before
    deduplication, as the daily ingest does.
    """
    union = union_sources(fetches, targets, run_ts)
    # from the captures' own columns: taken from the postings, these pairs would parse every page again
    pairs = fetches.select("run_ts", "cif").distinct() if run_ts is None else None
    res = resolution(fetches, targets, snapshots, run_ts, pairs)
    if active_only:
        keep = res.where(F.col("error").isNull() & F.col("active")).select("run_ts", "cif")
        union = union.join(keep, ["run_ts", "cif"], "left_semi")
    deduped = dedupe_first_wins(union)
    return model.prepare_for_index(model.map_to_job_model(deduped, res), cities)


def active_postings(union: DataFrame, res: DataFrame) -> DataFrame:
    """Store-ready postings of active employers only, deduplicated among themselves within each run.

    Postings meet the resolution in one join; deduplication then runs on the
    active employers' rows (order keys include the target cif).
    """
    joined = model.with_resolution(union, res).where(F.col("res_active"))
    deduped = merge.dedupe_first_wins(joined, "url", order=("source_rank", "page_no", "pos", "target_cif"),
                                      within=("run_ts",))
    return model.prepare_for_index(model.map_joined(deduped))


# ------------------------------------------------------------------- ingest

def inactive_employers(res: DataFrame) -> DataFrame:
    return res.where(F.col("error").isNull() & ~F.col("active")).select("cif", "resolved_cif", "company")


class RunPlan:
    """The tables of one run.  Merged postings and resolution are written once, and every output reads them."""

    def __init__(self, inp: Inputs, run_ts):
        self.inp = inp
        self.run_ts = run_ts
        self.fetches = _run_fetches(inp.fetches, run_ts)

    @cached_property
    def union(self) -> DataFrame:
        return stored(union_sources(self.fetches, self.inp.targets, self.run_ts), "postings")

    @cached_property
    def deduped(self) -> DataFrame:
        return dedupe_first_wins(self.union)

    @cached_property
    def resolution(self) -> DataFrame:
        return stored(resolution(self.fetches, self.inp.targets, self.inp.company_snapshots, self.run_ts), "employers")

    @cached_property
    def batch(self) -> DataFrame:
        """Store-ready postings of every resolved employer (with order columns)."""
        return model.prepare_for_index(model.map_to_job_model(self.deduped, self.resolution))

    @cached_property
    def active_batch(self) -> DataFrame:
        """Store-ready postings of active employers only."""
        return stored(active_postings(self.union, self.resolution), "batch")

    @cached_property
    def state(self) -> DataFrame:
        """Stored postings after the run: inactive employers purged, batch upserted by URL."""
        remaining = tables.delete_jobs_by_company(self.inp.jobs, inactive_employers(self.resolution))
        return tables.upsert_jobs(remaining, model.job_rows(self.active_batch))


def daily_ingest(inp: Inputs, run_ts) -> DataFrame:
    """Stored postings after one run: inactive employers purged, batch upserted by URL."""
    return RunPlan(inp, run_ts).state


def run_summary(inp: Inputs, run_ts, plan: RunPlan | None = None) -> DataFrame:
    """Per target: stored before, raw, duplicates, unique, with location, with a city, stored after."""
    plan = plan or RunPlan(inp, run_ts)
    union, deduped = plan.union, plan.deduped
    whitelisted = deduped.select("cif", rules.whitelist_locations("location").alias("loc"))
    country = F.array(F.lit(vocab.COUNTRY))
    before = inp.jobs.groupBy("cif").agg(F.count(F.lit(1)).alias("stored_before"))
    raw = union.groupBy("cif").agg(F.count(F.lit(1)).alias("raw"))
    uniq = (whitelisted.groupBy("cif")
            .agg(F.count(F.lit(1)).alias("unique_jobs"),
                 F.count_if(F.size("loc") > 0).alias("with_location"),
                 F.count_if(F.col("loc") != country).alias("with_city")))
    after = plan.state.groupBy("cif").agg(F.count(F.lit(1)).alias("stored_after"))
    t = (inp.targets.select("cif").join(before, "cif", "left").join(raw, "cif", "left")
         .join(uniq, "cif", "left").join(after, "cif", "left"))

    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return t.select("cif", z("stored_before").alias("stored_before"), z("raw").alias("raw"),
                    (z("raw") - z("unique_jobs")).alias("duplicates"), z("unique_jobs").alias("unique_jobs"),
                    z("with_location").alias("with_location"), z("with_city").alias("with_city"),
                    z("stored_after").alias("stored_after"))


_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _job_json_struct() -> F.Column:
    fields = []
    for c in JOB_COLUMNS:
        if c in ("date", "vdate", "expirationdate"):
            fields.append(F.date_format(F.col(c), _TS_FORMAT).alias(c))
        else:
            fields.append(F.col(c))
    return F.struct(*fields)


def employer_payloads(postings: DataFrame, res: DataFrame, targets: DataFrame) -> DataFrame:
    """One JSON payload per run and resolved target: source, scrapedAt, company, cif and ordered jobs.

    Null job fields are left out (``to_json`` omits nulls).  The postings of
    one employer become one value here; ``export_run_lines`` gives the
    line-per-job form for employers too large for one value.
    """
    per = (postings.groupBy("run_ts", F.col("target_cif").alias("cif"))
           .agg(F.array_sort(F.collect_list(F.struct("source_rank", "page_no", "pos",
                                                     _job_json_struct().alias("job")))).alias("items")))
    t = comp.resolved_only(res).join(targets.select("cif", "site"), "cif", "left").join(per, ["run_ts", "cif"], "left")
    jobs = F.coalesce(F.transform("items", lambda x: x["job"]),
                      F.array().cast("array<struct<" + ",".join(f"{c}:{_json_type(c)}" for c in JOB_COLUMNS) + ">>"))
    payload = F.to_json(F.struct(*_payload_fields(), jobs.alias("jobs")))
    return t.select("run_ts", "cif", payload.alias("payload"))


def _payload_fields() -> list[F.Column]:
    return [F.coalesce(F.col("site"), F.lit(vocab.UNKNOWN_SOURCE)).alias("source"),
            F.date_format("run_ts", _TS_FORMAT).alias("scrapedAt"),
            F.col("company").alias("company"), F.col("resolved_cif").alias("cif")]


def write_payloads(plan: RunPlan, path: str) -> None:
    """Write the payload of every resolved target of one run, however many postings it has (see ``write_documents``)."""
    heads = (comp.resolved_only(plan.resolution).join(plan.inp.targets.select("cif", "site"), "cif", "left")
             .select("cif", F.struct(*_payload_fields()).alias("head")))
    postings = plan.batch.select(F.col("target_cif").alias("cif"), F.struct("source_rank", "page_no", "pos", "url").alias("place"),
                                 _job_json_struct().alias("item"))
    write_documents(heads, {"jobs": postings}, path)


def export_run_payload(inp: Inputs, run_ts, plan: RunPlan | None = None) -> DataFrame:
    """The payload of every resolved target for one run."""
    plan = plan or RunPlan(inp, run_ts)
    return employer_payloads(plan.batch, plan.resolution, inp.targets).select("cif", "payload")


def _json_type(c: str) -> str:
    return "array<string>" if c in ("location", "tags") else "string"


def export_run_lines(inp: Inputs, run_ts, plan: RunPlan | None = None) -> DataFrame:
    """Line-per-job export: (cif, source_rank, page_no, pos, job JSON) without nesting per employer."""
    plan = plan or RunPlan(inp, run_ts)
    return plan.batch.select(F.col("target_cif").alias("cif"), "source_rank", "page_no", "pos",
                        F.to_json(_job_json_struct()).alias("job"))


def rejects(f: DataFrame, union: DataFrame, res: DataFrame, run_ts=None, signals: DataFrame | None = None) -> DataFrame:
    """Every captured input that the runs in ``f`` rejected, with the run and the reason."""
    cols = ["run_ts", "cif", "kind", "url", "item", "reason"]
    listing = ats.ats_listing_rejects(f, run_ts).select(*cols)
    failed = board.detail_failed_rejects(f, run_ts).select(*cols)
    expired = (ats.detail_expired_rejects(f, run_ts, signals).where(F.col("reason") == "detail_expired")
               .select(*cols))
    empty = (merge.empty_url_rejects(union)
             .select("run_ts", "cif", F.lit("posting").alias("kind"), F.col("url"),
                     F.concat_ws(":", "source", F.col("page_no").cast("string"),
                                 F.col("pos").cast("string")).alias("item"),
                     F.lit("empty_url").alias("reason")))
    with_postings = union.select("run_ts", "cif").distinct()
    unresolved = (res.where(F.col("error").isNotNull()).select("run_ts", "cif")
                  .join(with_postings, ["run_ts", "cif"], "left_semi")
                  .select("run_ts", "cif", F.lit("employer").alias("kind"), F.lit(None).cast("string").alias("url"),
                          F.lit(None).cast("string").alias("item"), F.lit("unresolved_employer").alias("reason")))
    return listing.unionByName(failed).unionByName(expired).unionByName(empty).unionByName(unresolved)


def ingest_rejects(inp: Inputs, run_ts, plan: RunPlan | None = None) -> DataFrame:
    """Every captured input the run rejected, with the reason."""
    plan = plan or RunPlan(inp, run_ts)
    return rejects(plan.fetches, plan.union, plan.resolution, run_ts).drop("run_ts")


def run_daily_ingest(inp: Inputs, run_ts, out_root: str, version: str) -> dict[str, str]:
    """Run one day and write every output under ``out_root`` in folders named by ``version``.

    Writes the new jobs state, company documents, the register cache, one
    payload per employer, the quarantine and the run summary.  A version is
    written once: give a repeated run a version of its own.
    """
    plan = RunPlan(inp, run_ts)
    root = out_root.rstrip("/")
    paths = {"jobs": tables.write_state(plan.state, out_root, "jobs", version)}
    plan.state = tables.read_state(inp.jobs.sparkSession, paths["jobs"])  # the summary counts what was written
    docs = comp.company_documents(plan.resolution, inp.targets)
    paths["companies"] = tables.write_state(comp.upsert_companies(inp.companies, docs), out_root,
                                            "companies", version)
    paths["registry_cache"] = f"{root}/registry_cache/v={version}"
    comp.registry_cache_records(plan.resolution).write.json(paths["registry_cache"])
    # one folder per employer, holding that employer's payload
    paths["payloads"] = f"{root}/payloads/v={version}"
    write_payloads(plan, paths["payloads"])
    paths["rejects"] = tables.write_state(ingest_rejects(inp, run_ts, plan), out_root, "rejects", version)
    paths["run_summary"] = tables.write_state(run_summary(inp, run_ts, plan), out_root, "run_summary", version)
    return paths
