"""Route network, heading lookup and sketch-based flight statistics."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from quarry.operators.graph import bfs_hops, connected_components
from quarry.plans import flight_sketches as fs
from quarry.plans import headings as hd
from quarry.plans import route_network as rn

ORACLE_CASES = [
    (rn.airport_hops, rn.AIRPORT_HOPS_SQL),
    (rn.route_components, rn.ROUTE_COMPONENTS_SQL),
    (hd.weekday_headings, hd.WEEKDAY_HEADINGS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), sql, data_dir)


def test_graph_operators_on_a_small_graph(spark):
    # Made-up graph: a chain A->B->C, a cycle D<->E, an isolated edge F->F.
    edges = spark.createDataFrame([("A", "B"), ("B", "C"), ("D", "E"), ("E", "D"), ("F", "F"),
                                   ("A", "B")], "src string, dst string")
    hops = {r.code: r.hops for r in bfs_hops(edges, "A").collect()}
    assert hops == {"A": 0, "B": 1, "C": 2}
    comps = {r.code: (r.component, r.size)
             for r in connected_components(edges, "src", "dst").collect()}
    assert comps == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 2), "E": ("D", 2),
                     "F": ("F", 1)}


def test_weekday_headings_has_twelve_rows(spark, mid_dir):
    rows = hd.weekday_headings(spark, mid_dir).collect()
    assert len(rows) == 12
    assert all(r.run_date.isoweekday() != 7 for r in rows)
    assert min(r.run_date for r in rows) == dt.date(2022, 3, 1)


def _flights(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/flights.parquet")


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_distinct_aircraft_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {r.AIRLINE: r.n for r in _flights(spark, data_dir).groupBy("AIRLINE")
             .agg(F.count_distinct("TAIL_NUMBER").alias("n")).collect()}
    got = {r.AIRLINE: r.distinct_tails for r in fs.approx_distinct_aircraft(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_delay_quantiles_within_rank_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    delays = {}
    for r in _flights(spark, data_dir).where("DEPARTURE_DELAY IS NOT NULL").select(
            "ORIGIN_AIRPORT", "DEPARTURE_DELAY").collect():
        delays.setdefault(r.ORIGIN_AIRPORT, []).append(r.DEPARTURE_DELAY)
    got = fs.approx_delay_quantiles(spark, data_dir).collect()
    assert len(got) == len(delays)
    for r in got:
        values = sorted(delays[r.ORIGIN_AIRPORT])
        n = len(values)
        assert r.legs == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert v in values
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_frequent_aircraft_guarantees(spark, request, which):
    data_dir = request.getfixturevalue(which)
    tails = [r.TAIL_NUMBER for r in _flights(spark, data_dir).where(
        "TAIL_NUMBER IS NOT NULL").select("TAIL_NUMBER").collect()]
    exact, n = Counter(tails), len(tails)
    phi, eps = 0.001, 0.0002
    got = {r.TAIL_NUMBER: r.est_count for r in fs.approx_top_aircraft(spark, data_dir).collect()}
    for tail, c in exact.items():
        if c >= phi * n:
            assert tail in got
    for tail, est in got.items():
        assert exact[tail] >= (phi - eps) * n
        assert abs(est - exact[tail]) <= eps * n


def test_carrier_month_quantiles_within_rank_bounds(spark, mid_dir):
    delays = {}
    for r in _flights(spark, mid_dir).where("DEPARTURE_DELAY IS NOT NULL").select(
            "AIRLINE", "MONTH", "DEPARTURE_DELAY").collect():
        delays.setdefault((r.AIRLINE, r.MONTH), []).append(r.DEPARTURE_DELAY)
    got = fs.carrier_delay_quantiles(spark, mid_dir).collect()
    assert len(got) == len(delays)
    for r in got:
        values = sorted(delays[(r.AIRLINE, r.MONTH)])
        n = len(values)
        assert r.legs == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def test_heavy_hitters_bounds_hold_when_the_sketch_is_full(spark):
    from quarry.operators.sketches import heavy_hitters
    # Made-up keys: a long tail of 600,000 distinct items (far more than the
    # sketch tracks) plus 40 heavy items and a ramp of 30 medium ones.
    tail = spark.range(1_200_000).select((F.col("id") % 600_000).cast("string").alias("k"))
    heavy = spark.range(200_000).select(
        F.concat(F.lit("H"), (F.col("id") % 40).cast("string")).alias("k"))
    ramp = spark.range(30 * 31 // 2 * 100).select(F.concat(F.lit("R"), F.floor(
        (F.sqrt(8 * (F.col("id") / 100) + 1) - 1) / 2).cast("int").cast("string")).alias("k"))
    df = tail.unionByName(heavy).unionByName(ramp).repartition(8)
    phi, eps = 0.001, 0.0002
    got = {r.item: r.est_count for r in heavy_hitters(df, "k", phi, eps).collect()}
    n = df.count()
    exact = {r.k: r["count"] for r in
             df.groupBy("k").count().where(F.col("count") >= (phi - eps) * n).collect()}
    assert all(k in got for k, c in exact.items() if c >= phi * n)
    assert all(k in exact for k in got)
    assert all(abs(got[k] - exact[k]) <= eps * n for k in got)


def test_distinct_sketch_bound_at_high_cardinality(spark):
    from quarry.operators.sketches import approx_distinct
    # Made-up keys: 400,000 distinct values, each repeated twice, in two groups.
    df = spark.range(800_000).select((F.col("id") % 2).alias("g"),
                                     (F.col("id") % 400_000).alias("k"))
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.count_distinct("k").alias("n")).collect()}
    for err in (0.05, 0.02):
        got = {r.g: r.est for r in df.groupBy("g").agg(
            approx_distinct("k", err).alias("est")).collect()}
        assert all(abs(got[g] - n) <= err * n for g, n in exact.items())


def test_graph_operators_follow_a_long_chain_to_its_end(spark):
    # Made-up graph: one chain of 60 nodes in shuffled order and a separate pair.
    codes = [f"{i * 7919 % 60:03d}" for i in range(60)]
    edges = spark.createDataFrame([*zip(codes, codes[1:]), ("x", "y")], "src string, dst string")
    comps = {r.code: (r.component, r.size) for r in connected_components(edges, "src", "dst").collect()}
    assert comps == {c: ("000", 60) for c in codes} | {"x": ("x", 2), "y": ("x", 2)}
    chain = spark.createDataFrame([*zip(codes[:9], codes[1:9])], "src string, dst string")
    hops = {r.code: r.hops for r in bfs_hops(chain, codes[0]).collect()}
    assert hops == {c: i for i, c in enumerate(codes[:9])}


def test_no_flights_reach_no_airport(spark, mid_dir):
    assert rn.hops_from_busiest(spark.read.parquet(f"{mid_dir}/flights.parquet").limit(0)).count() == 0
