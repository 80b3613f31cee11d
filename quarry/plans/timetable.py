"""Journeys with connecting flights, searched in the timetable of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.route_network import busiest_origin
from quarry.session import discard, stored
from quarry.sources.files import read_table


def timetable(flights: DataFrame) -> DataFrame:
    """Legs that can be taken: ``date``, ``origin``, ``airport``, ``leaves`` and ``lands``.

    Legs without a valid date, time (hhmm) or duration are left out. Of legs that
    leave together for the same airport, the first to land is kept.
    """
    due = F.col("SCHEDULED_DEPARTURE")
    leaves = F.try_make_timestamp_ntz("YEAR", "MONTH", "DAY", F.floor(due / 100).cast("int"), due % 100, F.lit(0))
    return (flights.select(leaves.alias("leaves"), F.col("ORIGIN_AIRPORT").alias("origin"),
                           F.col("DESTINATION_AIRPORT").alias("airport"), "SCHEDULED_TIME")
            .where("leaves IS NOT NULL AND SCHEDULED_TIME >= 1")
            .groupBy(F.to_date("leaves").alias("date"), "origin", "airport", "leaves")
            .agg(F.min("SCHEDULED_TIME").alias("minutes"))
            .select("date", "origin", "airport", "leaves",
                    (F.col("leaves") + F.make_dt_interval(mins=F.col("minutes"))).alias("lands")))


def first_arrivals(flights: DataFrame, source: str | None) -> DataFrame:
    """Earliest landing per ``date`` and ``airport`` on journeys that start at ``source`` that day.

    A connection leaves at or after the landing before it, on the same date.
    Each round takes one more leg from the airports that the round before
    reached earlier than known, so the rounds end with the longest journey that
    still gains time. All days are searched at once.
    """
    legs = stored(timetable(flights).where(F.col("airport") != F.lit(source)), "legs")
    state = stored(legs.where(F.col("origin") == F.lit(source)).groupBy("date", "airport")
                   .agg(F.min(F.struct(F.col("lands").alias("arrival"), F.lit(1).alias("round"))).alias("best")), "arrivals")
    number = 1
    while True:
        reached = state.where(F.col("best.round") == number).select(
            F.col("date"), F.col("airport").alias("origin"), F.col("best.arrival").alias("ready"))
        if reached.isEmpty():
            discard(legs)
            return state.select("date", "airport", "best.arrival")
        number += 1
        onward = (legs.join(reached, ["date", "origin"]).where("leaves >= ready")
                  .select("date", "airport", F.struct(F.col("lands").alias("arrival"), F.lit(number).alias("round")).alias("best")))
        # Of equal arrivals the one of the earlier round is smaller, so only gains go on.
        state = stored(state.unionByName(onward).groupBy("date", "airport").agg(F.min("best").alias("best")), "arrivals")


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day, when each airport can first be reached from the busiest departure airport."""
    flights = read_table(spark, data_dir, "flights")
    return first_arrivals(flights, busiest_origin(flights))


EARLIEST_ARRIVALS_SQL = """
WITH RECURSIVE source AS (
  SELECT ORIGIN_AIRPORT AS code FROM flights GROUP BY ALL ORDER BY count(*) DESC, code LIMIT 1),
legs AS (
  SELECT DISTINCT make_date(YEAR, MONTH, DAY) AS date, ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS airport,
         SCHEDULED_DEPARTURE // 100 * 60 + SCHEDULED_DEPARTURE % 100 AS leaves, leaves + SCHEDULED_TIME AS lands
  FROM flights WHERE SCHEDULED_TIME >= 1 AND SCHEDULED_DEPARTURE BETWEEN 0 AND 2359 AND SCHEDULED_DEPARTURE % 100 < 60),
r(date, airport, lands) AS (
  SELECT date, airport, lands FROM legs JOIN source ON origin = code
  UNION
  SELECT l.date, l.airport, l.lands FROM r JOIN legs l ON l.date = r.date AND l.origin = r.airport AND l.leaves >= r.lands)
SELECT date, airport, date::TIMESTAMP + to_minutes(min(lands)) AS arrival
FROM r WHERE airport <> (SELECT code FROM source) GROUP BY date, airport
"""
