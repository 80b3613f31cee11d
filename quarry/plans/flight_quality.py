"""Quality profile and leveled checks of the flights table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import quality as dq
from quarry.operators.relational import parts_for
from quarry.plans.flights import FLIGHTS_SCHEMA
from quarry.sources.files import read_table

# Columns whose completeness the flights profile reports.
PROFILE_COMPLETENESS = ["TAIL_NUMBER", "DEPARTURE_DELAY", "AIR_TIME", "CANCELLED", "DIVERTED"]
# Cancellation reason codes accepted by the checks (exact text).
REASON_CODES = ["A", "B", "C", "D"]


def profile_metrics(columns: list[str], parts: int = 1) -> list[dq.Metric]:
    """Size, completeness, compliance and whole-row uniqueness of the flights table."""
    cancelled = F.coalesce(F.col("CANCELLED") == 1, F.lit(False))
    metrics = [dq.size()]
    metrics += [dq.completeness(c) for c in PROFILE_COMPLETENESS]
    metrics += [
        dq.compliance("delay over 1000", F.col("DEPARTURE_DELAY") > 1000),
        dq.compliance("reason without cancel",
                      F.col("CANCELLATION_REASON").isNotNull() & ~cancelled),
        dq.compliance("cancel without reason",
                      cancelled & F.col("CANCELLATION_REASON").isNull()),
        dq.uniqueness(columns, instance="all columns", parts=parts),
    ]
    return metrics


def flights_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality metrics of the flights table in the long metric format."""
    flights = read_table(spark, data_dir, "flights")
    return dq.analyze(flights, profile_metrics(flights.columns, parts_for(flights)))


FLIGHTS_PROFILE_SQL = f"""
SELECT 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(count(*) AS DOUBLE) AS value FROM flights
UNION ALL SELECT 'Column', 'TAIL_NUMBER', 'Completeness', count(TAIL_NUMBER) / count(*) FROM flights
UNION ALL SELECT 'Column', 'DEPARTURE_DELAY', 'Completeness', count(DEPARTURE_DELAY) / count(*) FROM flights
UNION ALL SELECT 'Column', 'AIR_TIME', 'Completeness', count(AIR_TIME) / count(*) FROM flights
UNION ALL SELECT 'Column', 'CANCELLED', 'Completeness', count(CANCELLED) / count(*) FROM flights
UNION ALL SELECT 'Column', 'DIVERTED', 'Completeness', count(DIVERTED) / count(*) FROM flights
UNION ALL SELECT 'Column', 'delay over 1000', 'Compliance',
  count(*) FILTER (WHERE DEPARTURE_DELAY > 1000) / count(*) FROM flights
UNION ALL SELECT 'Column', 'reason without cancel', 'Compliance',
  count(*) FILTER (WHERE CANCELLATION_REASON IS NOT NULL AND CANCELLED IS DISTINCT FROM 1) / count(*)
  FROM flights
UNION ALL SELECT 'Column', 'cancel without reason', 'Compliance',
  count(*) FILTER (WHERE CANCELLED = 1 AND CANCELLATION_REASON IS NULL) / count(*) FROM flights
UNION ALL SELECT 'Column', 'all columns', 'Uniqueness',
  sum(CASE WHEN n = 1 THEN 1 ELSE 0 END) / sum(n)
  FROM (SELECT count(*) AS n FROM flights GROUP BY {', '.join(f.name for f in FLIGHTS_SCHEMA.fields)})
"""


def flight_check_suite() -> list[dq.Check]:
    """Key completeness (Error) and value checks (Warning) of the flights table."""
    return [
        dq.Check("Flights Keys", "Error", [
            dq.is_complete("ORIGIN_AIRPORT"), dq.is_complete("DESTINATION_AIRPORT"),
            dq.is_complete("AIRLINE")]),
        dq.Check("Flights Values", "Warning", [
            dq.is_complete("TAIL_NUMBER"),
            dq.is_non_negative("DISTANCE"),
            dq.is_contained_in("CANCELLATION_REASON", REASON_CODES),
            dq.is_contained_in("CANCELLED", [0, 1]),
            dq.is_contained_in("DIVERTED", [0, 1]),
            dq.has_max("DEPARTURE_DELAY", lambda v: v <= 1440, "max(DEPARTURE_DELAY) <= 1440")]),
    ]


def flights_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify leveled quality constraints on the flights table, one row per verdict."""
    verdicts, _ = dq.verify(read_table(spark, data_dir, "flights"), flight_check_suite())
    return verdicts


FLIGHTS_CHECKS_SQL = """
WITH m AS (
  SELECT 'Flights Keys' AS "check", 'Error' AS check_level, 'complete(ORIGIN_AIRPORT)' AS "constraint",
         count(ORIGIN_AIRPORT) / count(*) AS value, NULL::BOOLEAN AS ok FROM flights
  UNION ALL SELECT 'Flights Keys', 'Error', 'complete(DESTINATION_AIRPORT)',
         count(DESTINATION_AIRPORT) / count(*), NULL FROM flights
  UNION ALL SELECT 'Flights Keys', 'Error', 'complete(AIRLINE)', count(AIRLINE) / count(*), NULL FROM flights
  UNION ALL SELECT 'Flights Values', 'Warning', 'complete(TAIL_NUMBER)',
         count(TAIL_NUMBER) / count(*), NULL FROM flights
  UNION ALL SELECT 'Flights Values', 'Warning', 'non_negative(DISTANCE)',
         count(*) FILTER (WHERE DISTANCE IS NULL OR DISTANCE >= 0) / count(*), NULL FROM flights
  UNION ALL SELECT 'Flights Values', 'Warning', 'contained_in(CANCELLATION_REASON)',
         count(*) FILTER (WHERE CANCELLATION_REASON IS NULL
                          OR CANCELLATION_REASON IN ('A', 'B', 'C', 'D')) / count(*), NULL FROM flights
  UNION ALL SELECT 'Flights Values', 'Warning', 'contained_in(CANCELLED)',
         count(*) FILTER (WHERE CANCELLED IS NULL OR CANCELLED IN (0, 1)) / count(*), NULL FROM flights
  UNION ALL SELECT 'Flights Values', 'Warning', 'contained_in(DIVERTED)',
         count(*) FILTER (WHERE DIVERTED IS NULL OR DIVERTED IN (0, 1)) / count(*), NULL FROM flights
  UNION ALL SELECT 'Flights Values', 'Warning', 'max(DEPARTURE_DELAY) <= 1440',
         CAST(max(DEPARTURE_DELAY) AS DOUBLE), max(DEPARTURE_DELAY) <= 1440 FROM flights),
v AS (
  SELECT *, CASE WHEN coalesce(ok, value = 1.0, false) THEN 'Success' ELSE 'Failure' END
              AS constraint_status FROM m)
SELECT "check", check_level,
       CASE WHEN bool_and(constraint_status = 'Success') OVER (PARTITION BY "check")
            THEN 'Success' ELSE check_level END AS check_status,
       "constraint", constraint_status, value
FROM v
"""
