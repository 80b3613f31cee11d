"""How many taxis are on the road at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import parse_timestamp_text
from quarry.sources.files import read_table


def peak_demand(rides: DataFrame) -> DataFrame:
    """Per day on which a trip starts: ``trips``, ``peak`` and the first moment with it, ``peak_at``.

    A trip counts from its pickup up to, but not including, its dropoff. Records
    without two valid times in order are left out, repeated records count once.

    Trips become changes at moments, which are added up per second before
    anything is sorted, so a day holds at most 86,400 rows however busy it is.
    Trips from earlier days enter as one number per day.
    """
    times = (rides.select("*", F.inline(F.array(F.struct(
                parse_timestamp_text("tpep_pickup_datetime").alias("_start"),
                parse_timestamp_text("tpep_dropoff_datetime").alias("_end")))))
             .where("_start < _end").distinct())
    change = lambda at, by, trips: F.struct(at.alias("at"), F.lit(by).alias("change"), F.lit(trips).alias("trips"))
    start, end = F.col("_start"), F.col("_end")
    moments = (times.select(F.inline(F.array(change(start, 1, 1), change(end, -1, 0),
                                             change(F.to_date(start).cast("timestamp_ntz"), 0, 0))))
               .groupBy("at").agg(F.sum("change").alias("change"), F.sum("trips").alias("trips"))
               .withColumn("day", F.to_date("at")))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moments.groupBy("day").agg(F.sum("change").alias("net"))
               .select("day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("carried")))
    running = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    return (moments.join(carried, "day").withColumn("under_way", F.col("carried") + running)
            .groupBy("day").agg(F.sum("trips").alias("trips"), F.min(F.struct(-F.col("under_way"), F.col("at"))).alias("top"))
            .where("trips > 0").select("day", "trips", (-F.col("top")["col1"]).alias("peak"), F.col("top")["at"].alias("peak_at")))


def taxi_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the largest number of taxi trips under way at once, and when."""
    return peak_demand(read_table(spark, data_dir, "taxi_rides"))


TAXI_PEAK_DEMAND_SQL = r"""
WITH valid AS (
  SELECT try_cast(tpep_pickup_datetime AS TIMESTAMP) AS s, try_cast(tpep_dropoff_datetime AS TIMESTAMP) AS e
  FROM (SELECT DISTINCT * FROM taxi_rides)
  WHERE regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:[0-5]?\d')
    AND regexp_full_match(tpep_dropoff_datetime, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:[0-5]?\d')),
trips AS (SELECT * FROM valid WHERE s < e),
moments AS (SELECT s AS t FROM trips UNION SELECT date_trunc('day', s) FROM trips),
levels AS (SELECT t, count(e) AS n, count(e) FILTER (WHERE s = t) AS started FROM moments LEFT JOIN trips ON s <= t AND t < e GROUP BY t)
SELECT t::DATE AS day, sum(started)::BIGINT AS trips, max(n) AS peak, arg_max(t, (n, -epoch(t))) AS peak_at
FROM levels GROUP BY t::DATE
"""
