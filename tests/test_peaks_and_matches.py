"""Taxi peaks, client matches and the metric history, against SQL and exact figures."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from oracle import assert_same
from quarry.plans import client_pairs as cp
from quarry.plans import flight_history as fh
from quarry.plans import taxi_demand as td


@pytest.mark.parametrize("query,sql", [(td.taxi_peak_demand, td.TAXI_PEAK_DEMAND_SQL),
                                       (cp.client_matches, cp.CLIENT_MATCHES_SQL)], ids=["taxis", "clients"])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), sql, data_dir)


def test_trips_count_up_to_their_dropoff(spark):
    # Made-up trips: across midnight, ending as another starts, over several days, repeated, invalid.
    trips = [("1", "2020-01-01 23:00:00", "2020-01-02 00:00:00"), ("2", "2020-01-01 23:30:00", "2020-01-04 10:00:00"),
             ("3", "2020-01-02 08:00:00", "2020-01-02 09:00:00"), ("4", "2020-01-02 09:00:00", "2020-01-02 09:30:00"),
             ("4", "2020-01-02 09:00:00", "2020-01-02 09:30:00"), ("5", "2020-01-04 11:00:00", "2020-01-04 12:00:00"),
             ("6", "2020-01-03 11:00:00", "2020-01-03 11:00:00"), ("7", "2020-02-30 11:00:00", "2020-03-03 11:00:00"), ("8", None, "x")]
    rides = spark.createDataFrame(trips, "VendorID string, tpep_pickup_datetime string, tpep_dropoff_datetime string")
    at = lambda *t: dt.datetime(2020, 1, *t)
    assert sorted(tuple(r) for r in td.peak_demand(rides).collect()) == [
        (dt.date(2020, 1, 1), 2, 2, at(1, 23, 30)), (dt.date(2020, 1, 2), 2, 2, at(2, 8)), (dt.date(2020, 1, 4), 1, 1, at(4, 0))]


def test_names_one_edit_apart_match(spark):
    # Made-up clients: id, name, surname, second name, passport number, city.
    people = [(1, "Ana", "Öberg", None, "11 1", "Rom"), (2, " ANA", "Oberg ", "X", None, "rom"), (3, "Ana", "berg", "Y", "111", "ROM"),
              (4, "Anna", "Öberg", "x", " ", "Rom"), (5, "An", "aÖberg", None, "", "Rom"), (6, "Ana", "Öberg", None, None, None),
              (7, "", "Öberg", None, None, "Rom"), (8, "Ana", "Öberg", None, None, "Ulm"), (1, "Bo", "Li", None, None, "Ulm"),
              (9, "Bo", "Li", None, "9", "Ulm"), (9, "Bo", "Li", None, "9", "Ulm")]
    clients = spark.createDataFrame(people, "id long, name string, surname string, second_name string, passport_num string, city string")
    assert sorted(tuple(r) for r in cp.matching_clients(clients).collect()) == [
        (1, 2, False, True), (1, 3, True, True), (1, 4, False, True), (1, 9, False, True)]


def exact_history(rows):
    """Per month and to date: rows, distinct aircraft and sorted delays."""
    months = sorted({(r["YEAR"], r["MONTH"]) for r in rows})
    for month in months:
        alone = [r for r in rows if (r["YEAR"], r["MONTH"]) == month]
        to_date = [r for r in rows if (r["YEAR"], r["MONTH"]) <= month]
        yield month, [(len(part), len({r["TAIL_NUMBER"] for r in part} - {None}),
                       sorted(r["DEPARTURE_DELAY"] for r in part if r["DEPARTURE_DELAY"] is not None)) for part in (alone, to_date)]


def assert_history(history, rows):
    got = {(r["YEAR"], r["MONTH"]): r for r in history.collect()}
    want = dict(exact_history(rows))
    assert got.keys() == want.keys()
    for month, parts in want.items():
        for suffix, (count, aircraft, delays) in zip(("", "_to_date"), parts):
            row = got[month]
            assert row["rows" + suffix] == count
            assert abs(row["aircraft" + suffix] - aircraft) <= 0.05 * aircraft
            p90, n = row["p90_delay" + suffix], len(delays)
            if not n:
                assert p90 is None
                continue
            places = [i for i, d in enumerate(delays, 1) if d == p90]
            assert places[0] <= 0.91 * n + 1 and places[-1] >= 0.89 * n - 1


def test_history_grows_in_any_order(spark, mid_dir, tmp_out):
    flights = spark.read.parquet(os.path.join(mid_dir, "flights.parquet")).select("YEAR", "MONTH", "TAIL_NUMBER", "DEPARTURE_DELAY")
    # A made-up month without a single known delay or aircraft.
    empty = spark.createDataFrame([(2014, 12, None, None)] * 3, flights.schema)
    table = fh.history_table(spark, os.path.join(tmp_out, "history"))
    assert fh.metric_history(table).isEmpty()
    for month in (3, 1):
        fh.add_months(table, flights.where(f"MONTH = {month}"))
    fh.add_months(table, flights.where("MONTH = 2").limit(5))
    fh.add_months(table, flights.where("MONTH IN (2, 3)").unionByName(empty))
    assert_history(fh.metric_history(table), flights.where("MONTH <= 3").unionByName(empty).collect())


def test_history_of_all_flights(spark, odd_dir):
    flights = spark.read.parquet(os.path.join(odd_dir, "flights.parquet"))
    assert_history(fh.flights_metric_history(spark, odd_dir), flights.select("YEAR", "MONTH", "TAIL_NUMBER", "DEPARTURE_DELAY").collect())
