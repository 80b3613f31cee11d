"""Flight reports against the DuckDB reference SQL, plus plan and sink checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from quarry.plans import flights as fl

ORACLE_CASES = [
    (fl.top_aircraft, fl.TOP_AIRCRAFT_SQL),
    (fl.top_routes, fl.TOP_ROUTES_SQL),
    (fl.airport_delays, fl.AIRPORT_DELAYS_SQL),
    (fl.flight_details, fl.FLIGHT_DETAILS_SQL),
    (fl.airline_scorecard, fl.AIRLINE_SCORECARD_SQL),
    (fl.route_delay_stats, fl.ROUTE_DELAY_STATS_SQL),
    (fl.airline_monthly_cancellations, fl.AIRLINE_MONTHLY_CANCELLATIONS_SQL),
    (fl.top_aircraft_per_airline, fl.TOP_AIRCRAFT_PER_AIRLINE_SQL),
    (fl.airport_traffic, fl.AIRPORT_TRAFFIC_SQL),
    (fl.country_route_matrix, fl.COUNTRY_ROUTE_MATRIX_SQL),
    (fl.orphan_codes, fl.ORPHAN_CODES_SQL),
    (fl.flights_ingest, fl.FLIGHTS_INGEST_SQL),
    (fl.flight_date_headings, fl.FLIGHT_DATE_HEADINGS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, mid_dir, query, sql):
    assert_same(query(spark, mid_dir), sql, mid_dir)


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


def test_top_aircraft_order_and_ties(spark):
    # Made-up legs: three tails tie on two rows each, one tail is null.
    rows = [("N1",), ("N1",), ("N3",), ("N3",), ("N2",), ("N2",), (None,), (None,), (None,)]
    df = spark.createDataFrame(rows, "TAIL_NUMBER string")
    got = [tuple(r) for r in fl.busiest_aircraft(df, k=2).collect()]
    assert got == [("N1", 2), ("N2", 2)]


def test_null_tail_rows_change_nothing(spark, small_dir):
    base = spark.read.parquet(f"{small_dir}/flights.parquet")
    extra = base.limit(50).withColumn("TAIL_NUMBER", F.lit(None).cast("string"))
    a = fl.busiest_aircraft(base).collect()
    b = fl.busiest_aircraft(base.unionByName(extra)).collect()
    assert a == b


def test_constant_delay_gives_null_correlation(spark):
    rows = [("P1", 1500, 3), ("P1", 1500, 4), ("P2", 2000, 1), ("P3", 1200, 2), ("P3", 1300, 2)]
    df = spark.createDataFrame(rows, "ORIGIN_AIRPORT string, DEPARTURE_DELAY int, DAY_OF_WEEK int")
    got = {r["ORIGIN_AIRPORT"]: r["corr_delay2day_of_week"]
           for r in fl.extreme_delay_stats(df).collect()}
    assert got == {"P1": None, "P2": None, "P3": None}


def test_top_k_plans_as_take_ordered(spark, small_dir):
    plan = fl.top_aircraft(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = fl.airport_delays(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(DEPARTURE_DELAY), GreaterThan(DEPARTURE_DELAY,1000)]" in plan
    assert "ReadSchema: struct<DAY_OF_WEEK:int,ORIGIN_AIRPORT:string,DEPARTURE_DELAY:int>" in plan


def test_star_join_broadcasts_dimensions(spark, small_dir):
    plan = fl.flight_details(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan


def test_jobs_write_single_files(spark, small_dir, tmp_out):
    flights = f"{small_dir}/flights.parquet"
    airlines = f"{small_dir}/airlines.parquet"
    for name, job in [("top", fl.top_aircraft_job), ("routes", fl.top_routes_job),
                      ("delays", fl.airport_delays_job)]:
        out = os.path.join(tmp_out, name)
        job(spark, flights, out)
        job(spark, flights, out)  # a rerun replaces the result
        parts = [p for p in os.listdir(out) if p.startswith("part-")]
        assert len(parts) == 1
    out = os.path.join(tmp_out, "scorecard")
    fl.airline_scorecard_job(spark, flights, airlines, out)
    assert spark.read.parquet(out).count() == fl.airline_scorecard(spark, small_dir).count()
    top = spark.read.parquet(os.path.join(tmp_out, "top")).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in fl.top_aircraft(spark, small_dir).collect()]


def test_ingest_covers_every_row_and_is_rerunnable(spark, odd_dir, tmp_out):
    flights = f"{odd_dir}/flights.parquet"
    clean, quarantine = os.path.join(tmp_out, "clean"), os.path.join(tmp_out, "quarantine")
    fl.flights_ingest_job(spark, flights, clean, quarantine)
    fl.flights_ingest_job(spark, flights, clean, quarantine)
    raw = spark.read.parquet(flights)
    q = spark.read.parquet(quarantine)
    valid_rows = raw.count() - q.count()
    tagged = fl.classify_flight_rows(raw)
    assert tagged.where(F.col("reason").isNull()).count() == valid_rows
    landed = spark.read.parquet(clean)
    assert landed.count() == landed.distinct().count()
    assert landed.count() == fl.clean_flights(raw).count()


def test_declared_schema_rejects_missing_column(spark, small_dir, tmp_out):
    from quarry.sources.files import MissingColumnsError
    path = os.path.join(tmp_out, "narrow")
    spark.read.parquet(f"{small_dir}/flights.parquet").drop("CANCELLED").write.parquet(path)
    with pytest.raises(MissingColumnsError):
        fl.flights_ingest_job(spark, path, os.path.join(tmp_out, "c"), os.path.join(tmp_out, "q"))


def test_orphan_origin_law(spark, mid_dir):
    flights = spark.read.parquet(f"{mid_dir}/flights.parquet")
    airports = spark.read.parquet(f"{mid_dir}/airports.parquet")
    orphans = fl.orphan_codes(spark, mid_dir).where("kind = 'origin'").agg(F.sum("rows")).first()[0]
    kept = flights.join(airports, flights.ORIGIN_AIRPORT == airports.IATA_CODE).count()
    assert (orphans or 0) + kept == flights.count()


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_route_reliability_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(fl.route_reliability(spark, data_dir), fl.ROUTE_RELIABILITY_SQL, data_dir)


def test_salted_per_group_top_k_is_exact_on_a_hot_group(spark):
    from pyspark.sql import Window
    from quarry.operators.relational import top_k_per_group
    # Made-up counts: group 'hot' has 5,000 items with many tied counts, two small groups.
    hot = spark.range(5000).select(F.lit("hot").alias("g"),
                                   F.format_string("i%05d", "id").alias("item"),
                                   (F.col("id") % 7).alias("n"))
    small = spark.createDataFrame([("a", "x", 3), ("a", "y", 3), ("b", "z", 1)],
                                  "g string, item string, n long")
    df = hot.unionByName(small)
    order = [F.desc("n"), F.asc("item")]
    got = top_k_per_group(df, ["g"], order, 3, salt_col="item").select("g", "item", "n", "rank")
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w)).where("rank <= 3")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_airports_broadcast_once_for_both_roles(spark, small_dir):
    df = fl.country_route_matrix(spark, small_dir)
    df.collect()
    assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()
