"""Importance of airports and earliest arrivals, against plain solutions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from oracle import assert_same
from quarry.operators.graph import link_importance
from quarry.plans import route_network as rn
from quarry.plans import timetable as tt


def solved(links):
    """Importance by solving the linear equations."""
    codes = sorted({c for link in links for c in link})
    n, at = len(codes), {c: i for i, c in enumerate(codes)}
    out = np.zeros((n, n))
    for a, b in links:
        out[at[a], at[b]] += 1
    rows = out.sum(axis=1, keepdims=True)
    out = np.where(rows > 0, out / np.where(rows > 0, rows, 1), 1 / n)
    return dict(zip(codes, np.linalg.solve(np.eye(n) - 0.85 * out.T, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("links", [
    [("A", "B"), ("A", "B"), ("A", "C"), ("B", "A"), ("C", "C"), ("C", "D"), ("", "A")],
    [("A", "B"), ("B", "A"), ("X", "Y"), ("Y", "Z"), ("Z", "X")],
    [("A", "A")], [("A", "B")]], ids=["dead end", "two networks", "alone", "one way"])
def test_importance_solves_its_equations(spark, links):
    rows = links * 2 + [(None, "A"), ("B", None)]
    got = {r["code"]: r["importance"] for r in link_importance(spark.createDataFrame(rows, "src string, dst string")).collect()}
    assert got == pytest.approx(solved(links), abs=1e-9)


def test_importance_of_airports(spark, mid_dir):
    flights = spark.read.parquet(f"{mid_dir}/flights.parquet").select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    got = {r["code"]: r["importance"] for r in rn.airport_importance(spark, mid_dir).collect()}
    assert got == pytest.approx(solved([tuple(r) for r in flights.collect()]), abs=1e-9)
    assert sum(got.values()) == pytest.approx(1)


def test_no_links_no_importance(spark):
    assert link_importance(spark.createDataFrame([], "src string, dst string")).isEmpty()


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_earliest_arrivals_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(tt.earliest_arrivals(spark, data_dir), tt.EARLIEST_ARRIVALS_SQL, data_dir)


def test_connections_leave_after_landing_on_the_same_date(spark):
    # Made-up legs: origin, destination, day, time due, minutes.
    legs = [("S", "A", 1, 600, 60), ("A", "B", 1, 700, 30), ("A", "C", 1, 659, 30), ("B", "A", 1, 730, 1), ("B", "S", 1, 800, 5),
            ("S", "B", 1, 900, 600), ("A", "D", 1, 2350, 20), ("D", "E", 1, 5, 10), ("D", "E", 2, 15, 10), ("S", "D", 2, 10, 5),
            ("S", "F", 1, 2400, 9), ("S", "F", 1, 1260, 9), ("S", "F", 1, 100, 0), ("S", "F", 31, 100, 9), ("S", "F", 1, 100, None)]
    flights = spark.createDataFrame(legs * 2, "ORIGIN_AIRPORT string, DESTINATION_AIRPORT string, DAY int, "
                                    "SCHEDULED_DEPARTURE int, SCHEDULED_TIME int").selectExpr("*", "2015 AS YEAR", "2 AS MONTH")
    got = sorted(tuple(r) for r in tt.first_arrivals(flights, "S").collect())
    first, second = dt.date(2015, 2, 1), dt.date(2015, 2, 2)
    assert got == [(first, "A", dt.datetime(2015, 2, 1, 7)), (first, "B", dt.datetime(2015, 2, 1, 7, 30)),
                   (first, "D", dt.datetime(2015, 2, 2, 0, 10)), (second, "D", dt.datetime(2015, 2, 2, 0, 15)),
                   (second, "E", dt.datetime(2015, 2, 2, 0, 25))]
    assert tt.first_arrivals(flights.limit(0), None).isEmpty()
