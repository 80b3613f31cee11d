"""Client and flight quality jobs against reference SQL, plus sketch bounds and sinks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from quarry.operators import quality as dq
from quarry.plans import clients as cl
from quarry.plans import flight_quality as fq

ORACLE_CASES = [
    (cl.client_profile, cl.CLIENT_PROFILE_SQL),
    (cl.client_checks, cl.CLIENT_CHECKS_SQL),
    (cl.client_quarantine, cl.CLIENT_QUARANTINE_SQL),
    (cl.duplicate_client_ids, cl.DUPLICATE_CLIENT_IDS_SQL),
    (cl.client_profile_by_city, cl.CLIENT_PROFILE_BY_CITY_SQL),
    (cl.mask_cards, cl.MASK_CARDS_SQL),
    (fq.flights_profile, fq.FLIGHTS_PROFILE_SQL),
    (fq.flights_checks, fq.FLIGHTS_CHECKS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), sql, data_dir)


def test_mask_edge_cases(spark):
    # Made-up card numbers of every length class.
    rows = [(1, "1234567890123456"), (2, "1234567890"), (3, "123"), (4, ""), (5, None),
            (6, "1234 5678 9012 3456")]
    df = spark.createDataFrame(rows, "id bigint, card_number string")
    got = {r.id: r.hidden for r in cl.masked_cards(df).collect()}
    assert got == {1: "1234XXXXXXXX3456", 2: "1234XXXXXXXX", 3: "123XXXXXXXX", 4: "XXXXXXXX",
                   5: None, 6: "1234XXXXXXXX12 3456"}


def test_mask_uses_no_python_udf(spark, small_dir):
    plan = cl.mask_cards(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scalar_metrics_share_one_scan(spark, small_dir):
    plan = cl.client_profile(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_checks_fail_as_rows_and_pass_with_lower_size(spark, mid_dir):
    clients = spark.read.parquet(f"{mid_dir}/shop_clients.parquet")
    strict, metrics = cl.verify_clients(clients)
    size = {r.constraint: r.constraint_status for r in strict.collect()}["size >= 20000"]
    assert size == "Failure"
    assert metrics.where("name = 'Size'").count() == 1
    relaxed, _ = cl.verify_clients(clients, min_rows=10)
    assert {r.constraint: r.constraint_status for r in relaxed.collect()}["size >= 10"] == "Success"


def test_null_metric_fails_constraint(spark):
    df = spark.createDataFrame([(None,), (None,)], "age int")
    verdicts, _ = dq.verify(df, [dq.Check("c", "Warning", [
        dq.has_max("age", lambda v: v <= 100, "max(age) <= 100")])])
    row = verdicts.first()
    assert row.constraint_status == "Failure" and row.check_status == "Warning"


def test_distinct_estimates_within_two_percent(spark, mid_dir):
    clients = spark.read.parquet(f"{mid_dir}/shop_clients.parquet")
    est = cl.approx_client_uniqueness(spark, mid_dir).first()
    exact_ids = clients.select("id").distinct().count()
    exact_pass = clients.where("passport_num IS NOT NULL").select("passport_num").distinct().count()
    assert est.rows == clients.count()
    assert abs(est.distinct_ids - exact_ids) <= 0.02 * exact_ids
    assert abs(est.distinct_passports - exact_pass) <= 0.02 * exact_pass


def test_quarantine_job_splits_rows(spark, odd_dir, tmp_out):
    clean, quarantine = os.path.join(tmp_out, "clean"), os.path.join(tmp_out, "quarantine")
    cl.client_quarantine_job(spark, f"{odd_dir}/shop_clients.parquet", clean, quarantine)
    total = spark.read.parquet(f"{odd_dir}/shop_clients.parquet").count()
    q = spark.read.parquet(quarantine)
    assert spark.read.parquet(clean).count() + q.count() == total
    assert q.where(F.size("reasons") == 0).count() == 0


def test_profile_report_job(spark, small_dir, tmp_out):
    out = os.path.join(tmp_out, "report")
    cl.client_profile_job(spark, f"{small_dir}/shop_clients.parquet", out)
    assert spark.read.parquet(out).count() == 9


def test_vectorized_mask_equals_native(spark, odd_dir):
    from quarry.functions.vectorized import mask_middle_vectorized
    clients = spark.read.parquet(f"{odd_dir}/shop_clients.parquet")
    both = cl.masked_cards(clients).withColumn(
        "vectorized", mask_middle_vectorized("card_number"))
    assert both.where(~F.col("hidden").eqNullSafe(F.col("vectorized"))).count() == 0


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_card_issues_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(cl.client_card_issues(spark, data_dir), cl.CLIENT_CARD_ISSUES_SQL, data_dir)


def test_card_issue_kinds(spark):
    # Made-up card numbers, one per kind of problem plus two valid ones.
    rows = [(1, None), (2, "   "), (3, "1234-5678-9012-3456"), (4, "123"),
            (5, "12345678901234567"), (6, "1234567890123456"), (7, "1234 5678 9012 3456")]
    df = spark.createDataFrame(rows, "id bigint, card_number string")
    got = {r.id: r.issue for r in cl.card_problems(df).collect()}
    assert got == {1: "missing", 2: "empty", 3: "not_digits", 4: "too_short", 5: "too_long"}
