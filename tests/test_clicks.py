"""Sessions from clicks, and delay passed on by aircraft, against SQL and on edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import assert_same
from quarry.plans import aircraft_delays as ad
from quarry.plans import clicks as ck


@pytest.mark.parametrize("query,sql", [(ck.sessionize_events, ck.SESSIONIZE_EVENTS_SQL),
                                       (ad.late_aircraft_delay, ad.LATE_AIRCRAFT_DELAY_SQL)], ids=["sessions", "delays"])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), sql, data_dir)


def test_sessions_end_after_more_than_half_an_hour(spark):
    start = dt.datetime(2024, 5, 1, 23, 0)
    at = lambda minutes, us=0: start + dt.timedelta(minutes=minutes, microseconds=us)
    # Made-up clicks: gaps of exactly and just over 30 minutes, across midnight, a repeated row, gaps in the data.
    rows = [(1, 7, at(0), "view"), (2, 7, at(30), "click"), (3, 7, at(60), None), (4, 7, at(90), "purchase"),
            (4, 7, at(90), "purchase"), (4, 7, at(90), "view"), (5, 7, at(120, 1), "VIEW"), (6, 8, at(10, 999_999), "view"),
            (7, None, at(1), "view"), (8, 7, None, "view")]
    events = spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp_ntz, event_type string")
    got = sorted(tuple(r) for r in ck.session_features(events).collect())
    assert got == [(7, at(0), 5400, 2, 1, 1, 5 * 60 / 5400), (7, at(120, 1), 0, 0, 0, 0, None), (8, at(10, 999_999), 0, 1, 0, 0, None)]


def test_previous_leg_of_equal_times_is_the_latest_to_arrive(spark):
    # Made-up legs: airline, tail, time due, departure and arrival delay, cancelled.
    legs = [("A", "T", 600, 0, 20, 0), ("A", "T", 600, 5, 50, 0), ("B", "T", 700, 30, None, 0), ("B", "T", 700, 60, -5, None),
            ("B", "T", 800, 40, 9, 0), ("B", "T", 650, 99, 99, 1), ("C", None, 900, 9, 9, 0), ("D", "U", 900, -3, 1, 0)]
    flights = spark.createDataFrame(legs * 2, "AIRLINE string, TAIL_NUMBER string, SCHEDULED_DEPARTURE int, "
                                    "DEPARTURE_DELAY int, ARRIVAL_DELAY int, CANCELLED int").selectExpr(
        "*", "2015 AS YEAR", "1 AS MONTH", "2 AS DAY")
    assert sorted(tuple(r) for r in ad.inherited_delay(flights).collect()) == [
        ("A", 2, 5, 0, 0.0), ("B", 3, 130, 80, 80 / 130), ("D", 1, 0, 0, None)]
