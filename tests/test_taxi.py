"""Taxi tip reports: reference SQL, rejection rules, rounding and the CSV jobs."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck_rows
from quarry.plans import taxi as tx

ORACLE_CASES = [
    (tx.monthly_tips, tx.MONTHLY_TIPS_SQL),
    (tx.tips_all_years, tx.TIPS_ALL_YEARS_SQL),
    (tx.taxi_ingest, tx.TAXI_INGEST_SQL),
    (tx.taxi_rejects, tx.TAXI_REJECTS_SQL),
    (tx.payment_mix, tx.PAYMENT_MIX_SQL),
    (tx.taxi_profile, tx.TAXI_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), sql, data_dir)


def _raw(spark, rows):
    # Made-up raw taxi records covering the parsing edge cases.
    cols = ["tpep_pickup_datetime", "payment_type", "tip_amount"]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_rejection_reasons_follow_rule_order(spark):
    rows = [
        ("2020-3-7 9:05:01", " 2", "1.5"),      # accepted: unpadded time, padded code
        ("2020-02-30 10:00:00", "1", "1"),      # impossible date
        ("2020-06-01 08:30:00.250", "1", "1"),  # fraction
        ("31/05/2020 17:02", "1", "1"),         # other format
        (None, "1", "1"),
        ("2020-01-01 00:00:00", "1.0", "1"),    # not an integer
        ("2020-01-01 00:00:00", "", "1"),
        ("2020-01-01 00:00:00", "1", "nan"),
        ("2020-01-01 00:00:00", "1", "inf"),
        ("2020-01-01 00:00:00", "1", "1,50"),
        ("2020-01-01 00:00:00", "1", None),
        ("bad", "x", "y"),                      # first failing reason wins
    ]
    got = [r["reason"] for r in tx.parse_tip_fields(_raw(spark, rows)).collect()]
    assert got == [None, "bad_pickup", "bad_pickup", "bad_pickup", "bad_pickup",
                   "bad_payment_type", "bad_payment_type", "bad_tip", "bad_tip", "bad_tip",
                   "bad_tip", "bad_pickup"]


def test_mean_rounds_half_up_and_prints_two_decimals(spark):
    rows = [("2020-01-05 10:00:00", "1", "0.12"), ("2020-01-06 10:00:00", "1", "0.13"),
            ("2020-02-05 10:00:00", "2", "0"), ("2020-02-05 11:00:00", "2", "-0.00"),
            ("2020-03-05 10:00:00", "3", "2.675"), ("2019-03-05 10:00:00", "3", "9"),
            ("2020-03-05 10:00:00", "7", "9"), ("2020-03-05 10:00:00", "0", "9")]
    got = [tuple(r) for r in tx.mean_tips_2020(_raw(spark, rows))
           .orderBy("Month", "Payment_type").collect()]
    assert got == [("2020-01", "Credit card", "0.13"), ("2020-02", "Cash", "0.00"),
                   ("2020-03", "No charge", "2.68")]


def test_accepted_plus_rejected_is_everything(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/taxi_rides.parquet")
    rejected = tx.reject_counts(raw).agg(F.sum("records")).first()[0]
    assert tx.typed_trips(raw).count() + rejected == raw.count()


def test_all_years_agrees_with_2020_report(spark, mid_dir):
    a = {(r.Month, r.Payment_type): r.Tips_average_amount
         for r in tx.monthly_tips(spark, mid_dir).collect()}
    b = {(r.Month, r.Payment_type): f"{r.avg_tip:.2f}"
         for r in tx.tips_all_years(spark, mid_dir).where("Month LIKE '2020-%'").collect()}
    assert a == b


def test_tip_quantiles_within_rank_bounds(spark, mid_dir):
    tips = tx.labelled_tips(spark.read.parquet(f"{mid_dir}/taxi_rides.parquet"), 2020)
    exact = {}
    for r in tips.collect():
        exact.setdefault((r.Month, r.Payment_type), []).append(float(r.tip))
    for r in tx.approx_tip_quantiles(spark, mid_dir).collect():
        values = sorted(exact[(r.Month, r.Payment_type)])
        n = len(values)
        assert r.trips == n
        for q, v in [(0.5, r.p50_tip), (0.9, r.p90_tip)]:
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def test_csv_jobs(spark, mid_dir, tmp_out):
    csv_dir = os.path.join(tmp_out, "raw_csv")
    spark.read.parquet(f"{mid_dir}/taxi_rides.parquet").write.option("header", True).csv(csv_dir)
    report, quarantine = os.path.join(tmp_out, "report"), os.path.join(tmp_out, "q")
    tx.monthly_tips_job(spark, csv_dir, report, quarantine)
    files = glob.glob(os.path.join(report, "part-*.csv"))
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "Month,Payment type,Tips average amount"
    want = [",".join(r) for r in duck_rows(tx.MONTHLY_TIPS_SQL, mid_dir)]
    assert lines[1:] == sorted(want)
    rejects = spark.read.parquet(quarantine)
    assert rejects.where(F.col("reason").isNull()).count() == 0
    table, q2 = os.path.join(tmp_out, "trips"), os.path.join(tmp_out, "q2")
    tx.taxi_ingest_job(spark, csv_dir, table, q2)
    raw_count = spark.read.parquet(f"{mid_dir}/taxi_rides.parquet").count()
    assert spark.read.parquet(table).count() + spark.read.parquet(q2).count() == raw_count


def test_timestamp_parse_is_the_same_in_any_session_zone(spark):
    from quarry.functions.scalar import parse_timestamp_text
    # Made-up pickup texts, including a wall-clock time that falls in a
    # daylight-saving gap of the second zone.
    texts = ["2020-3-7 9:05:01", "2020-03-08 02:30:00", "2020-02-29 23:59:59",
             "2019-02-29 10:00:00", "2020-1-1 24:00:00", "2020-06-01 08:30:00.250", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    fast = [r.p for r in df.select(parse_timestamp_text("t").alias("p")).collect()]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        exact = [r.p for r in df.select(parse_timestamp_text("t").alias("p")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert fast == exact
    assert [p is None for p in fast] == [False, False, False, True, True, True, True]
    assert fast[1].hour == 2 and fast[1].minute == 30


def test_exact_tips_are_rounded_once_and_big_codes_are_integers(spark):
    # Made-up records: tips with fractions of a cent, a code that fits no INT, a leap second.
    rows = [("2020-01-01 10:00:00", "1", t) for t in ("1.004", "1.004", "1.007")]
    raw = spark.createDataFrame([*rows, ("2020-01-01 10:00:00", "99999999999", "1"), ("2020-01-01 12:30:60", "1", "1")],
                                "tpep_pickup_datetime string, payment_type string, tip_amount string")
    assert [r.Tips_average_amount for r in tx.mean_tips_2020(raw).collect()] == ["1.01"]
    assert {r.reason: r.records for r in tx.reject_counts(raw).collect()} == {"bad_pickup": 1}
    wide = raw.select("*", *[F.lit("1").alias(c) for c in tx.TAXI_COLUMNS if c not in raw.columns])
    shares = {r.instance: r.value for r in tx.raw_profile(wide).collect()}
    assert shares["payment unparsable"] == 0 and shares["pickup unparsable"] == 0.2
