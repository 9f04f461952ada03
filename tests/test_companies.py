"""Employer resolution, brand matching and the company-model check on made-up register data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hirestream.operators import companies as comp

RUN = dt.datetime(2026, 1, 18, 6, 0)


def test_match_brand_prefers_whole_word_hits(spark):
    hits = spark.createDataFrame([
        (RUN, "1", "ACME", 0, 11, "ACMEX SRL", "Funcțiune"),
        (RUN, "1", "ACME", 1, 12, "NEW ACME", "Funcțiune"),
        (RUN, "1", "ACME", 2, 13, "ACME RO SRL", "Funcțiune"),
        (RUN, "2", "ACME", 0, 21, "ACMEX SRL", "Funcțiune"),
        (RUN, "3", "BETA", 0, 31, "BETA SRL", "Radiată"),
    ], "run_ts timestamp, cif string, brand string, pos int, cui bigint, name string, status_label string")
    searched = spark.createDataFrame([(RUN, "1", "acme"), (RUN, "2", "ACME"), (RUN, "3", "BETA"),
                                      (RUN, "4", "GAMMA")], "run_ts timestamp, cif string, brand string")
    got = {r.cif: r for r in comp.match_brand(hits, searched).collect()}
    assert (got["1"].chosen_name, got["1"].tier) == ("ACME RO SRL", 0)
    assert (got["2"].chosen_name, got["2"].tier) == ("ACMEX SRL", 1)
    assert (got["3"].chosen_cui, got["3"].error) == (None, "no_active_company")
    assert got["4"].error == "no_companies"


def test_model_errors(spark):
    df = spark.createDataFrame([
        ('{"id":7,"company":"","status":"x","foo":1}',),
        ('{"id":"1","company":"A","status":"activ","location":["x"],"website":"w","zz":1,"aa":2}',),
    ], "j string")
    rows = df.select(comp.model_errors(F.try_parse_json("j")).alias("e"), comp.extra_fields(F.col("j")).alias("x")) \
        .collect()
    assert rows[0].e == ["Field id should be string, got number", "Missing required field: company",
                         'Field status has invalid value "x". Allowed: activ, suspendat, inactiv, radiat']
    assert rows[0].x == ["foo"]
    assert rows[1].e == ["Field website should be array, got string"]
    assert rows[1].x == ["aa", "zz"]


def _resolution_inputs(spark):
    targets = spark.createDataFrame([("1", "ACME"), ("2", "BETA"), ("3", "GAMMA"), ("4", "DELTA"), ("5", "EPS")],
                                    "cif string, brand string")
    anaf = "struct<cui bigint, name string, address string, caenCode string, inactive boolean, " \
           "inactiveSince string, reactivatedSince string, registrationNumber string, vatRegistered boolean, " \
           "eFacturaRegistered boolean>"
    summary = "struct<company string, cif string, active boolean>"
    snaps = spark.createDataFrame([
        ("1", RUN - dt.timedelta(days=3), (1, "Acme Srl", None, None, False, None, None, None, None, None),
         ("Acme Srl", "1", True)),
        ("3", RUN - dt.timedelta(days=90), (3, "Gamma Sa", None, None, True, None, None, None, None, None), None),
    ], f"cif string, validated_at timestamp, anaf {anaf}, summary {summary}")
    attempts = spark.createDataFrame([
        (RUN, "2", "u2", "2", True, 2, "Beta Srl", None, False),
        (RUN, "3", "u3", "3", False, None, None, "HTTP 500", False),
        (RUN, "4", "u4", "4", False, None, None, "HTTP 500", False),
        (RUN, "4", "u44", "44", True, 44, "Delta Nou Srl", None, False),
        (RUN, "5", "u5", "5", True, None, None, None, True),
    ], "run_ts timestamp, cif string, url string, lookup_key string, success boolean, cui bigint, name string, "
       "error string, data_missing boolean")
    for c in ("inactive_since", "reactivated_since", "address", "registration_number", "caen_code"):
        attempts = attempts.withColumn(c, F.lit(None).cast("string"))
    attempts = (attempts.withColumn("inactive", F.lit(None).cast("boolean"))
                .withColumn("vat_registered", F.lit(None).cast("boolean"))
                .withColumn("efactura_registered", F.lit(None).cast("boolean")))
    matches = spark.createDataFrame([(RUN, "4", 44, "DELTA NOU SRL", 0, None)],
                                    "run_ts timestamp, cif string, chosen_cui bigint, chosen_name string, tier int, "
                                    "error string")
    return targets, snaps, attempts, matches


def test_resolve_companies_branches(spark):
    targets, snaps, attempts, matches = _resolution_inputs(spark)
    got = {r.cif: r for r in comp.resolve_companies(targets, snaps, attempts, matches, RUN).collect()}
    assert (got["1"].branch, got["1"].company, got["1"].resolved_cif, got["1"].active) == \
        ("cache", "ACME SRL", "1", True)
    assert (got["2"].branch, got["2"].company) == ("lookup", "BETA SRL")
    assert (got["3"].branch, got["3"].active, got["3"].error) == ("stale_cache", False, None)
    assert (got["4"].branch, got["4"].resolved_cif) == ("search", "44")
    assert (got["5"].branch, got["5"].error, got["5"].company) == ("lookup", "no_data", None)


def test_gate_counts_stored_jobs(spark):
    targets, snaps, attempts, matches = _resolution_inputs(spark)
    res = comp.resolve_companies(targets, snaps, attempts, matches, RUN)
    jobs = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "3"), ("c", None)], "url string, cif string")
    got = {r.cif: (r.status, r.existing_jobs) for r in comp.gate_companies(res, jobs).collect()}
    assert got == {"1": ("active", 2), "2": ("active", 0), "3": ("inactive", 1), "4": ("active", 0)}
