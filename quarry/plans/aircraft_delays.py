"""Departure delay that an aircraft brings along from its previous leg."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.relational import dealt, parts_for
from quarry.sources.files import read_table

AIRCRAFT_DAY = ["TAIL_NUMBER", "YEAR", "MONTH", "DAY"]


def inherited_delay(flights: DataFrame) -> DataFrame:
    """Per carrier code: legs, their departure delay, and how much of it was inherited.

    A leg inherits at most the arrival delay of the leg that the same aircraft
    was due to fly before it that day; of several due at that time, the latest
    to arrive counts. Missing and negative delays are 0. Cancelled legs, legs
    without a tail number and repeated rows are left out.
    """
    late = lambda c: F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("long")
    flown = flights.where("TAIL_NUMBER IS NOT NULL AND coalesce(CANCELLED, 0) <> 1")
    # An aircraft's day holds few legs, and repeated rows share it.
    legs = dealt(flown, parts_for(flights), *AIRCRAFT_DAY).distinct().select(
        "AIRLINE", "TAIL_NUMBER", "YEAR", "MONTH", "DAY", "SCHEDULED_DEPARTURE",
        late("DEPARTURE_DELAY").alias("delay"), late("ARRIVAL_DELAY").alias("arrived"))
    # The greatest pair of time and delay among all earlier times is the previous leg's.
    earlier = (Window.partitionBy(*AIRCRAFT_DAY).orderBy("SCHEDULED_DEPARTURE")
               .rangeBetween(Window.unboundedPreceding, -1))
    previous = F.max(F.struct("SCHEDULED_DEPARTURE", "arrived")).over(earlier)["arrived"]
    return (legs.withColumn("inherited", F.least("delay", F.coalesce(previous, F.lit(0))))
            .groupBy("AIRLINE").agg(F.count(F.lit(1)).alias("legs"), F.sum("delay").alias("delay_minutes"),
                                    F.sum("inherited").alias("inherited_minutes"))
            .withColumn("inherited_share", F.when(F.col("delay_minutes") > 0, F.col("inherited_minutes") / F.col("delay_minutes"))))


def late_aircraft_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each carrier's departure delay late aircraft pass on."""
    return inherited_delay(read_table(spark, data_dir, "flights"))


LATE_AIRCRAFT_DELAY_SQL = """
WITH l AS (
  SELECT DISTINCT * FROM flights WHERE TAIL_NUMBER IS NOT NULL AND coalesce(CANCELLED, 0) <> 1),
d AS (
  SELECT AIRLINE, TAIL_NUMBER, YEAR, MONTH, DAY, SCHEDULED_DEPARTURE AS due,
         greatest(coalesce(DEPARTURE_DELAY, 0), 0) AS delay, greatest(coalesce(ARRIVAL_DELAY, 0), 0) AS arrived FROM l),
t AS (SELECT TAIL_NUMBER, YEAR, MONTH, DAY, due, max(arrived) AS arrived FROM d GROUP BY ALL),
p AS (SELECT * EXCLUDE arrived, lag(arrived, 1, 0) OVER (PARTITION BY TAIL_NUMBER, YEAR, MONTH, DAY ORDER BY due) AS before FROM t)
SELECT AIRLINE, count(*) AS legs, sum(delay)::BIGINT AS delay_minutes, sum(least(delay, before))::BIGINT AS inherited_minutes,
       sum(least(delay, before)) / nullif(sum(delay), 0) AS inherited_share
FROM d JOIN p USING (TAIL_NUMBER, YEAR, MONTH, DAY, due) GROUP BY AIRLINE
"""
