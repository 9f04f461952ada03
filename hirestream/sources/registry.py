"""Company-register captures: ID lookups and brand searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import captures

# (output column, JSON field of the register record, Spark type)
REGISTER_FIELDS = (
    ("cui", "cui", "bigint"),
    ("name", "name", "string"),
    ("inactive", "inactive", "boolean"),
    ("inactive_since", "inactiveSince", "string"),
    ("reactivated_since", "reactivatedSince", "string"),
    ("address", "address", "string"),
    ("registration_number", "registrationNumber", "string"),
    ("caen_code", "caenCode", "string"),
    ("vat_registered", "vatRegistered", "boolean"),
    ("efactura_registered", "eFacturaRegistered", "boolean"),
)

REGISTER_COLUMNS = tuple(c for c, _, _ in REGISTER_FIELDS)


def parse_registry_responses(fetches: DataFrame, run_ts=None) -> DataFrame:
    """One row per register lookup capture with its outcome and, when ok, the record.

    A capture is not ok without a 2xx response, with a body that is not JSON,
    or with ``success`` exactly false; a missing ``success`` counts as true.
    """
    rows = captures(fetches, kind="registry", run_ts=run_ts)
    doc = F.try_parse_json("body")
    parsed = rows.select("fetch_id", "run_ts", "cif", "url", "lookup_key",
                         F.col("attempt").cast("int").alias("attempt"),
                         F.col("http_status").cast("int").alias("http_status"),
                         F.col("error").alias("fetch_error"), doc.alias("doc"))
    success = F.try_variant_get("doc", "$.success", "boolean")
    is_2xx = F.col("http_status").between(200, 299)
    ok = is_2xx & F.col("doc").isNotNull() & ~F.coalesce(success == F.lit(False), F.lit(False))
    message = F.try_variant_get("doc", "$.error.message", "string")
    data = F.try_variant_get("doc", "$.data", "variant")
    error = (F.when(ok, F.lit(None).cast("string"))
             .otherwise(F.coalesce(
                 message, F.col("fetch_error"),
                 F.when(~is_2xx, F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))),
                 F.when(F.col("doc").isNull(), F.lit("invalid JSON")),
                 F.lit("request unsuccessful"))))
    fields = [F.when(ok, F.try_variant_get("doc", f"$.data.{src}", typ)).alias(col)
              for col, src, typ in REGISTER_FIELDS]
    return (parsed.select("fetch_id", "run_ts", "cif", "url", "lookup_key", "attempt", "http_status",
                          ok.alias("ok"), *fields,
                          (ok & (data.isNull() | F.coalesce(F.is_variant_null(data), F.lit(True))))
                          .alias("data_missing"),
                          error.alias("error"))
            .dropDuplicates(["fetch_id"]))


def resolve_attempts(responses: DataFrame, max_attempts: int = 3) -> DataFrame:
    """Per request (run_ts, cif, url): the lowest successful attempt, else the highest failure.

    Only attempts numbered 1..max_attempts count.  One aggregation with
    partial (map-side) combining; no request's attempts are gathered in a list.
    """
    counted = responses.where(F.col("attempt").between(1, max_attempts))
    payload = F.struct("attempt", "ok", *REGISTER_COLUMNS, "data_missing", "error")
    order = F.struct("attempt", "fetch_id")
    agg = (counted.groupBy("run_ts", "cif", "url")
           .agg(F.first("lookup_key", ignorenulls=True).alias("lookup_key"),
                F.min_by(payload, F.when(F.col("ok"), order)).alias("good"),
                F.max_by(payload, F.when(~F.col("ok"), order)).alias("bad"),
                F.count_distinct("attempt").cast("int").alias("attempts")))
    chosen = F.coalesce(F.col("good"), F.col("bad"))
    return agg.select(
        "run_ts", "cif", "url", "lookup_key",
        chosen["attempt"].alias("attempt"), "attempts",
        F.col("good").isNotNull().alias("success"),
        *[chosen[c].alias(c) for c in REGISTER_COLUMNS],
        F.coalesce(chosen["data_missing"], F.lit(False)).alias("data_missing"),
        F.when(F.col("good").isNull(), chosen["error"]).alias("error"))


def parse_search_hits(fetches: DataFrame, run_ts=None) -> DataFrame:
    """Ranked brand-search hits: one row per element of ``data`` in result order."""
    rows = captures(fetches, kind="search", ok_only=True, run_ts=run_ts)
    doc = F.from_json("body", "struct<success: boolean, data: array<struct<cui: bigint, name: string, "
                              "statusLabel: string>>>")
    usable = F.try_parse_json("body").isNotNull()
    return (rows.where(usable)
            .select("fetch_id", "run_ts", "cif", F.col("lookup_key").alias("brand"), doc.alias("doc"))
            .where(~F.coalesce(F.col("doc.success") == F.lit(False), F.lit(False)))
            .select("fetch_id", "run_ts", "cif", "brand", F.posexplode("doc.data").alias("pos", "hit"))
            .dropDuplicates(["fetch_id", "pos"])
            .select("run_ts", "cif", "brand", F.col("pos").cast("int").alias("pos"),
                    F.col("hit.cui").alias("cui"), F.col("hit.name").alias("name"),
                    F.col("hit.statusLabel").alias("status_label")))


def searched_requests(fetches: DataFrame, run_ts=None) -> DataFrame:
    """(run_ts, cif, brand) of every captured brand search, whatever its outcome."""
    return (captures(fetches, kind="search", run_ts=run_ts)
            .groupBy("run_ts", "cif")
            .agg(F.first("lookup_key", ignorenulls=True).alias("brand")))
