"""Approximate flight statistics: distinct aircraft, delay quantiles, busiest aircraft.

Each runs in one scan with bounded memory per task (see
:mod:`quarry.operators.sketches`), which is what makes them cheap on a fact
table of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from quarry.sources.files import read_table


def distinct_aircraft_per_carrier(flights: DataFrame, max_relative_error: float = 0.05) -> DataFrame:
    """Estimated distinct non-NULL tail numbers per carrier code (0 when none)."""
    return flights.groupBy("AIRLINE").agg(
        approx_distinct("TAIL_NUMBER", max_relative_error).cast("double").alias("distinct_tails"))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct aircraft flown by each carrier."""
    return distinct_aircraft_per_carrier(read_table(spark, data_dir, "flights"))


def delay_quantiles(flights: DataFrame) -> DataFrame:
    """Exact leg counts and approximate p50/p90/p99 departure delay per origin."""
    q = approx_quantiles("DEPARTURE_DELAY", [0.5, 0.9, 0.99], max_rank_error=0.01)
    return (flights.where(F.col("DEPARTURE_DELAY").isNotNull())
            .groupBy("ORIGIN_AIRPORT")
            .agg(F.count(F.lit(1)).alias("legs"), q.alias("_q"))
            .select("ORIGIN_AIRPORT", "legs", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile departure delay per origin airport."""
    return delay_quantiles(read_table(spark, data_dir, "flights"))


def carrier_month_delay_quantiles(flights: DataFrame) -> DataFrame:
    """Exact leg counts and approximate p50/p90/p99 departure delay per carrier and month."""
    q = approx_quantiles("DEPARTURE_DELAY", [0.5, 0.9, 0.99], max_rank_error=0.01)
    return (flights.where(F.col("DEPARTURE_DELAY").isNotNull())
            .groupBy("AIRLINE", "MONTH")
            .agg(F.count(F.lit(1)).alias("legs"), q.alias("_q"))
            .select("AIRLINE", "MONTH", "legs", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def carrier_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate departure-delay percentiles per carrier code and month."""
    return carrier_month_delay_quantiles(read_table(spark, data_dir, "flights"))


def frequent_aircraft(flights: DataFrame, phi: float = 0.001, epsilon: float = 0.0002) -> DataFrame:
    """Tail numbers flying at least ``phi`` of all tail-numbered legs."""
    return heavy_hitters(flights, "TAIL_NUMBER", phi, epsilon).select(
        F.col("item").alias("TAIL_NUMBER"), "est_count")


def approx_top_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft that fly at least 0.1% of all tail-numbered legs, found in one pass."""
    return frequent_aircraft(read_table(spark, data_dir, "flights"))
