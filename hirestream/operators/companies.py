"""Employer resolution against the company register, directory records and the company model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import vocab
from ..functions.text import empty_to_null
from ..sources.registry import REGISTER_COLUMNS
from ..sources.tables import COMPANY_COLUMNS, captures


def _run_lit(run_ts) -> Column:
    return F.lit(run_ts).cast("timestamp")


def match_brand(hits: DataFrame, searched: DataFrame,
                active_label: str = vocab.ACTIVE_STATUS_LABEL) -> DataFrame:
    """Best active register hit per searched (run_ts, cif).

    ``hits`` are ranked search hits, ``searched`` the (run_ts, cif, brand) of
    every captured search.  Only hits labelled ``active_label`` qualify.
    Tier 0: the upper-cased name starts with ``BRAND `` or contains
    `` BRAND ``; tier 1: any other qualifying hit; ties go to result order.
    """
    b = F.upper(F.col("searched_brand"))
    name = F.upper(F.coalesce(F.col("name"), F.lit("")))
    tier = F.when(name.startswith(F.concat(b, F.lit(" "))) | F.contains(name, F.concat(F.lit(" "), b, F.lit(" "))),
                  F.lit(0)).otherwise(F.lit(1))
    s = searched.select("run_ts", "cif", F.col("brand").alias("searched_brand"))
    scored = (hits.join(s, ["run_ts", "cif"], "inner")
              .select("run_ts", "cif", "pos", "cui", "name",
                      (F.col("status_label") == active_label).alias("qualifies"),
                      tier.alias("tier")))
    per = (scored.groupBy("run_ts", "cif")
           .agg(F.count(F.lit(1)).alias("n_hits"),
                F.min_by(F.struct("cui", "name", "tier"),
                         F.when(F.col("qualifies"), F.struct("tier", "pos"))).alias("best")))
    out = s.join(per, ["run_ts", "cif"], "left")
    error = (F.when(F.coalesce(F.col("n_hits"), F.lit(0)) == 0, F.lit("no_companies"))
             .when(F.col("best").isNull(), F.lit("no_active_company")))
    return out.select("run_ts", "cif", F.col("best.cui").alias("chosen_cui"),
                      F.col("best.name").alias("chosen_name"),
                      F.col("best.tier").cast("int").alias("tier"), error.alias("error"))


def _snapshot_record() -> list[Column]:
    return [
        F.col("anaf.cui").alias("cui"), F.col("anaf.name").alias("name"),
        F.col("anaf.inactive").alias("inactive"), F.col("anaf.inactiveSince").alias("inactive_since"),
        F.col("anaf.reactivatedSince").alias("reactivated_since"), F.col("anaf.address").alias("address"),
        F.col("anaf.registrationNumber").alias("registration_number"),
        F.col("anaf.caenCode").alias("caen_code"), F.col("anaf.vatRegistered").alias("vat_registered"),
        F.col("anaf.eFacturaRegistered").alias("efactura_registered"),
    ]


def resolve_companies_detailed(targets: DataFrame, snapshots: DataFrame, attempts: DataFrame,
                               brand_matches: DataFrame, run_ts=None,
                               pairs: DataFrame | None = None) -> DataFrame:
    """Resolution per (run, target) with the full register record it rests on.

    With ``run_ts`` every target is resolved for that run; with ``pairs`` (a
    DataFrame of ``run_ts, cif``) each listed pair is resolved for its run.
    Order: complete cache entry; else the run's ID lookup (a success is used
    even with null data); if the lookup failed or was not captured, a usable
    cache entry without summary; else the run's brand search and a lookup of
    the chosen ID.  Then data, name and cui are required in that order.
    """
    if pairs is None:
        pairs = targets.select("cif", _run_lit(run_ts).alias("run_ts"))
        attempts = attempts.where(F.col("run_ts") == _run_lit(run_ts))
        brand_matches = brand_matches.where(F.col("run_ts") == _run_lit(run_ts))
    record = F.struct(*REGISTER_COLUMNS, "data_missing")
    snap = snapshots.select(
        "cif", "validated_at",
        (F.col("anaf.cui").isNotNull() & F.col("anaf.name").isNotNull()).alias("usable"),
        F.col("summary.cif").isNotNull().alias("has_summary"),
        F.struct(*_snapshot_record(), F.lit(False).alias("data_missing")).alias("snap_rec"))
    lookups = (attempts.groupBy("run_ts", "cif", "lookup_key")
               .agg(F.max_by(F.struct(F.col("success"), record.alias("rec"), F.col("error")),
                             F.struct("success", F.col("url"))).alias("l")))
    own = lookups.where(F.col("lookup_key") == F.col("cif")).select("run_ts", "cif", F.col("l").alias("own"))
    chosen = brand_matches.select("run_ts", "cif", F.struct("chosen_cui", "error").alias("m"))
    by_chosen = lookups.select("run_ts", "cif", F.col("lookup_key").alias("chosen_key"), F.col("l").alias("via"))

    t = (pairs.select("run_ts", "cif")
         .join(targets.select("cif", "brand"), "cif", "inner")
         .join(snap, "cif", "left")
         .join(own, ["run_ts", "cif"], "left")
         .join(chosen, ["run_ts", "cif"], "left"))
    t = t.withColumn("chosen_key", F.col("m.chosen_cui").cast("string"))
    t = t.join(by_chosen, ["run_ts", "cif", "chosen_key"], "left")

    complete = F.coalesce(F.col("usable") & F.col("has_summary"), F.lit(False))
    stale = F.coalesce(F.col("usable") & ~F.col("has_summary"), F.lit(False))
    own_ok = F.coalesce(F.col("own.success"), F.lit(False))
    branch = (F.when(complete, F.lit("cache"))
              .when(own_ok, F.lit("lookup"))
              .when(stale, F.lit("stale_cache"))
              .when(F.col("m").isNotNull(), F.lit("search"))
              .otherwise(F.lit("none")))
    t = t.withColumn("branch", branch)
    via_rec = F.when(F.coalesce(F.col("via.success"), F.lit(False)), F.col("via.rec"))
    rec = (F.when(F.col("branch").isin("cache", "stale_cache"), F.col("snap_rec"))
           .when(F.col("branch") == "lookup", F.col("own.rec"))
           .when(F.col("branch") == "search", via_rec))
    earlier = (F.when(F.col("branch") == "search",
                      F.coalesce(F.col("m.error"),
                                 F.when(F.col("via").isNotNull() & ~F.col("via.success"), F.col("via.error"))))
               .when(F.col("branch") == "none",
                     F.coalesce(F.col("own.error"), F.lit("no_lookup"))))
    t = t.withColumn("rec", rec).withColumn("earlier", earlier)
    error = (F.when(F.col("earlier").isNotNull(), F.col("earlier"))
             .when(F.col("rec").isNull() | F.coalesce(F.col("rec.data_missing"), F.lit(False)), F.lit("no_data"))
             .when(F.col("rec.name").isNull(), F.lit("no_name"))
             .when(F.col("rec.cui").isNull(), F.lit("no_cui")))
    t = t.withColumn("error", error)
    ok = F.col("error").isNull()
    fresh = F.col("branch").isin("lookup", "search")
    return t.select(
        "run_ts", "cif", "brand",
        F.when(ok, F.upper(F.col("rec.name"))).alias("company"),
        F.when(ok, F.col("rec.cui").cast("string")).alias("resolved_cif"),
        F.when(ok, ~F.coalesce(F.col("rec.inactive"), F.lit(False))).alias("active"),
        "branch", "error",
        F.when(ok, F.when(fresh, F.col("run_ts")).otherwise(F.col("validated_at"))).alias("validated_at"),
        F.when(ok, F.col("rec")).alias("record"))


def resolve_companies(targets: DataFrame, snapshots: DataFrame, attempts: DataFrame,
                      brand_matches: DataFrame, run_ts) -> DataFrame:
    """One row per target: registered name, tax ID and active flag, the branch used, or an error."""
    return resolve_companies_detailed(targets, snapshots, attempts, brand_matches, run_ts).select(
        "cif", "company", "resolved_cif", "active", "branch", "error")


def resolved_only(resolution: DataFrame) -> DataFrame:
    return resolution.where(F.col("error").isNull())


def attach_directory(resolution: DataFrame, fetches: DataFrame, run_ts) -> DataFrame:
    """First directory record of this run's latest directory capture per resolved employer, or nulls."""
    dir_rows = captures(fetches, kind="directory", run_ts=run_ts)
    latest = (dir_rows.groupBy("cif")
              .agg(F.max_by(F.struct("http_status", "body"), F.struct("fetched_at", "fetch_id")).alias("d")))
    ok = F.col("d.http_status").between(200, 299) & F.try_parse_json(F.col("d.body")).isNotNull()
    first = F.get(F.from_json(F.col("d.body"), "struct<companies: array<string>>")["companies"], 0)
    rec = latest.select("cif", F.when(ok, first).alias("directory_json"))
    doc = F.try_parse_json("directory_json")
    out = resolved_only(resolution).select("cif", "company", "resolved_cif", "active").join(rec, "cif", "left")
    return out.select(
        "cif", "company", "resolved_cif", "active",
        _variant_text(doc, "$.id").alias("directory_id"),
        _variant_text(doc, "$.company").alias("directory_company"),
        _variant_text(doc, "$.status").alias("directory_status"),
        "directory_json")


def _variant_text(doc: Column, path: str) -> Column:
    """A JSON field as text: strings as they are, other scalars as their JSON text."""
    v = F.try_variant_get(doc, path, "variant")
    is_str = F.schema_of_variant(v) == "STRING"
    return F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string")) \
        .when(is_str, F.try_variant_get(v, "$", "string")) \
        .otherwise(F.to_json(v))


def _js_kind(v: Column) -> Column:
    """JavaScript ``typeof`` of a JSON value held as a variant."""
    s = F.schema_of_variant(v)
    return (F.when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s.startswith("OBJECT") | s.startswith("ARRAY"), F.lit("object"))
            .otherwise(F.lit("number")))


def model_errors(doc: Column, model=vocab.COMPANY_MODEL) -> Column:
    """Company-model errors of one record (a variant), in model order."""
    checks = []
    for name, required, typ, allowed in model:
        v = F.try_variant_get(doc, f"$.{name}", "variant")
        absent = v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(True))
        kind = _js_kind(v)
        as_text = F.when(kind == "string", F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))
        if typ == "string":
            type_ok = kind == "string"
        else:
            type_ok = F.schema_of_variant(v).startswith("ARRAY")
        type_err = F.when(~absent & ~type_ok,
                          F.concat(F.lit(f"Field {name} should be {typ}, got "), kind))
        if required:
            missing = absent | (F.coalesce(as_text, F.lit("")) == "") & (kind == "string")
            checks.append(F.when(missing, F.array(F.lit(f"Missing required field: {name}")))
                          .otherwise(F.array_compact(F.array(type_err))))
            continue
        errs = [type_err]
        if allowed:
            allowed_arr = F.array(*[F.lit(a) for a in allowed])
            bad_value = ~absent & ~F.coalesce(
                (kind == "string") & F.array_contains(allowed_arr, as_text), F.lit(False))
            errs.append(F.when(bad_value, F.concat(
                F.lit(f"Field {name} has invalid value \""), as_text,
                F.lit(f"\". Allowed: {', '.join(allowed)}"))))
        checks.append(F.array_compact(F.array(*errs)))
    return F.flatten(F.array(*checks))


def extra_fields(doc_json: Column, model=vocab.COMPANY_MODEL) -> Column:
    names = F.array(*[F.lit(n) for n, _, _, _ in model])
    return F.array_sort(F.array_except(F.coalesce(F.json_object_keys(doc_json), F.array().cast("array<string>")),
                                       names))


def validate_companies(fetches: DataFrame, run_ts=None) -> DataFrame:
    """Every directory record of 2xx captures checked against the company model."""
    rows = captures(fetches, kind="directory", ok_only=True, run_ts=run_ts)
    recs = (rows.select("fetch_id", F.posexplode(
        F.from_json("body", "struct<companies: array<string>>")["companies"]).alias("pos", "rec"))
        .dropDuplicates(["fetch_id", "pos"]))
    doc = F.try_parse_json("rec")
    errs = model_errors(doc)
    return recs.select("fetch_id", F.col("pos").cast("int").alias("pos"),
                       _variant_text(doc, "$.id").alias("id"),
                       errs.alias("errors"), extra_fields(F.col("rec")).alias("extra_fields"),
                       (F.size(errs) == 0).alias("valid"))


def gate_companies(resolution: DataFrame, jobs: DataFrame) -> DataFrame:
    """Ingest decision per resolved employer with its stored posting count."""
    counts = jobs.where(F.col("cif").isNotNull()).groupBy("cif").count()
    res = resolved_only(resolution).select("cif", "company", "resolved_cif", "active")
    joined = res.join(counts.withColumnRenamed("cif", "resolved_cif"), "resolved_cif", "left")
    return joined.select("cif", "company", "resolved_cif",
                         F.when(F.col("active"), F.lit("active")).otherwise(F.lit("inactive")).alias("status"),
                         F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("existing_jobs"))


def stale_company_cache(targets: DataFrame, snapshots: DataFrame, run_ts, max_age_days: int = 30) -> DataFrame:
    """Cache state per target: present, usable, complete, age in days and whether to refresh."""
    r = _run_lit(run_ts)
    snap = snapshots.select("cif", "validated_at", "anaf", "summary", F.lit(True).alias("has_snapshot"))
    t = targets.select("cif").join(snap, "cif", "left")
    usable = F.coalesce(F.col("anaf.cui").isNotNull() & F.col("anaf.name").isNotNull(), F.lit(False))
    complete = usable & F.coalesce(F.col("summary.cif").isNotNull(), F.lit(False))
    age = F.floor((F.unix_micros(r) - F.unix_micros(F.col("validated_at"))) / F.lit(86_400_000_000)).cast("bigint")
    return t.select("cif", F.coalesce(F.col("has_snapshot"), F.lit(False)).alias("has_snapshot"),
                    usable.alias("usable"), complete.alias("complete"), age.alias("age_days"),
                    (~usable | F.coalesce(age > max_age_days, F.lit(False))).alias("stale"))


def company_documents(resolution: DataFrame, targets: DataFrame) -> DataFrame:
    """New company documents for resolved employers, stamped with the run's UTC date; ``run_ts`` comes first."""
    t = targets.select("cif", "brand", "location", "website", "career", "scraper_file")
    res = resolved_only(resolution).select("run_ts", "cif", "company", "resolved_cif", "active").join(t, "cif", "left")
    return res.select(
        "run_ts", F.col("resolved_cif").alias("id"), "company", "brand",
        F.lit(None).cast("string").alias("group_name"),
        F.when(F.col("active"), F.lit("activ")).otherwise(F.lit("inactiv")).alias("status"),
        "location", "website", "career",
        F.to_date("run_ts").alias("last_scraped"), "scraper_file")


def upsert_companies(companies: DataFrame, documents: DataFrame) -> DataFrame:
    """Stored documents of other ids unchanged, plus the new documents (replacing by id).

    Of several new documents with one id the first by company name, then by the other columns, counts.
    """
    cols = ["id", "company", "brand", "group_name", "status", "location", "website", "career",
            "last_scraped", "scraper_file"]
    docs = documents.groupBy("id").agg(F.min(F.struct(*cols)).alias("doc")).select("doc.*")
    kept = companies.join(docs.select("id"), "id", "left_anti")
    return kept.select(*cols).unionByName(docs.select(*cols))


def cached_documents(snapshots: DataFrame, targets: DataFrame) -> DataFrame:
    """Company documents made from usable cached register records, one for each id."""
    usable = snapshots.where(F.col("anaf.cui").isNotNull() & (F.col("anaf.name") != ""))
    newest = (usable.groupBy(F.col("anaf.cui").cast("string").alias("id"))
              .agg(F.min_by(F.struct("cif", "brand", "anaf"), F.struct(
                  F.col("validated_at").isNull(), -F.unix_micros("validated_at"), "cif")).alias("s")))
    about = targets.select(F.col("cif").alias("target"), F.struct(
        "brand", "location", "website", "career", "scraper_file").alias("t")).dropDuplicates()
    rows = newest.join(about, F.col("s.cif") == F.col("target"), "left")
    filled = lambda c: F.when(F.size(c) > 0, F.col(c))
    return rows.select(
        "id", F.upper("s.anaf.name").alias("company"), F.coalesce(empty_to_null("s.brand"), empty_to_null("t.brand")).alias("brand"),
        F.lit(None).cast("string").alias("group_name"),
        F.when(F.col("s.anaf.inactive"), "inactiv").otherwise("activ").alias("status"),
        filled("t.location").alias("location"), filled("t.website").alias("website"), filled("t.career").alias("career"),
        F.lit(None).cast("date").alias("last_scraped"), empty_to_null("t.scraper_file").alias("scraper_file"))


def restore_companies(companies: DataFrame, cached: DataFrame) -> DataFrame:
    """Stored documents with their gaps filled from ``cached`` ones, and the missing documents.

    A stored value is never replaced, valid or not; null, an empty string and
    an empty list are gaps.
    """
    fields = [c for c in COMPANY_COLUMNS if c != "id"]
    lists = ("location", "website", "career")
    old = companies.groupBy("id").agg(F.min(F.struct(*fields)).alias("old"))
    new = cached.select("id", F.struct(*fields).alias("new"))

    def value(c: str) -> Column:
        had, has = F.col(f"old.{c}"), F.col(f"new.{c}")
        gap = had.isNull() if c == "last_scraped" else had.isNull() | (F.size(had) == 0 if c in lists else had == "")
        return F.when(gap & has.isNotNull(), has).otherwise(had).alias(c)

    return old.join(new, "id", "full").select("id", *map(value, fields))


def company_drift(resolution: DataFrame, companies: DataFrame) -> DataFrame:
    """Stored company document against the latest resolution: name, status and presence changes."""
    docs = companies.select(F.col("id").alias("resolved_cif"), F.col("company").alias("doc_company"),
                            F.col("status").alias("document_status"), F.lit(True).alias("has_document"))
    res = resolved_only(resolution).select("cif", "company", "resolved_cif", "active")
    j = res.join(docs, "resolved_cif", "left")
    has = F.coalesce(F.col("has_document"), F.lit(False))
    name_changed = F.coalesce(F.col("doc_company") != F.col("company"), F.lit(True))
    expected = F.when(F.col("active"), F.lit("activ")).otherwise(F.lit("inactiv"))
    status_changed = F.coalesce(F.col("document_status") != expected, F.lit(True))
    return j.select("cif", "resolved_cif", has.alias("has_document"),
                    F.when(has, name_changed).alias("name_changed"),
                    F.when(has, status_changed).alias("status_changed"),
                    "document_status")


def registry_cache_records(detailed: DataFrame, source_label: str = vocab.REGISTRY_SOURCE, keep=()) -> DataFrame:
    """Cache rows (flat summary) for every resolved employer with register data; columns in ``keep`` ride along."""
    rec = F.col("record")
    ok = detailed.where(F.col("error").isNull())
    return ok.select(
        *keep, "cif", "validated_at", F.lit(source_label).alias("source"), "brand",
        rec["cui"].alias("cui"), rec["name"].alias("name"),
        rec["name"].alias("company"), rec["cui"].cast("string").alias("summary_cif"),
        (~F.coalesce(rec["inactive"], F.lit(False))).alias("active"),
        empty_to_null(rec["inactive_since"]).alias("inactive_since"),
        empty_to_null(rec["reactivated_since"]).alias("reactivated_since"),
        empty_to_null(rec["address"]).alias("address"),
        empty_to_null(rec["registration_number"]).alias("registration_number"),
        empty_to_null(rec["caen_code"]).alias("caen_code"),
        F.coalesce(rec["vat_registered"], F.lit(False)).alias("vat_registered"),
        F.coalesce(rec["efactura_registered"], F.lit(False)).alias("efactura_registered"))


# Reference SQL (DuckDB, tables as views under their names); the run is the
# newest run in the captures.

STALE_COMPANY_CACHE_SQL = """
SELECT t.cif, s.cif IS NOT NULL AS has_snapshot,
       coalesce(s.anaf.cui IS NOT NULL AND s.anaf.name IS NOT NULL, false) AS usable,
       coalesce(s.anaf.cui IS NOT NULL AND s.anaf.name IS NOT NULL AND s.summary.cif IS NOT NULL, false) AS complete,
       CAST(floor((epoch_us((SELECT max(run_ts) FROM fetches)) - epoch_us(s.validated_at)) / 86400000000)
            AS BIGINT) AS age_days,
       NOT coalesce(s.anaf.cui IS NOT NULL AND s.anaf.name IS NOT NULL, false)
         OR coalesce(floor((epoch_us((SELECT max(run_ts) FROM fetches)) - epoch_us(s.validated_at))
                           / 86400000000) > 30, false) AS stale
FROM targets t LEFT JOIN company_snapshots s ON s.cif = t.cif
"""
