"""Flight reports over the ``flights`` fact and its ``airlines`` / ``airports``
dimensions.

Each report has three layers:

* a pure function from DataFrames to a DataFrame (the plan),
* a query ``name(spark, data_dir)`` that reads the tables from a folder,
* where the report is a published file, a job that takes input and result
  paths and writes the result.

Codes are matched exactly as stored (case and padding matter) and repeated
fact rows count each time. Aggregations use Spark's partial aggregation, so
the hub airport (a large share of all legs) is pre-reduced on every input
partition before the shuffle; Spark broadcasts the dimensions while they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalar import iso_weekday, safe_corr
from quarry.operators.relational import count_if, dealt, parts_for, top_k, top_k_per_group
from quarry.sources.files import (read_declared, read_parquet, read_table,
                                  write_parquet, write_single_file)

FLIGHTS_SCHEMA = T.StructType([
    T.StructField("YEAR", T.IntegerType()),
    T.StructField("MONTH", T.IntegerType()),
    T.StructField("DAY", T.IntegerType()),
    T.StructField("DAY_OF_WEEK", T.IntegerType()),
    T.StructField("AIRLINE", T.StringType()),
    T.StructField("FLIGHT_NUMBER", T.IntegerType()),
    T.StructField("TAIL_NUMBER", T.StringType()),
    T.StructField("ORIGIN_AIRPORT", T.StringType()),
    T.StructField("DESTINATION_AIRPORT", T.StringType()),
    T.StructField("SCHEDULED_DEPARTURE", T.IntegerType()),
    T.StructField("DEPARTURE_TIME", T.IntegerType()),
    T.StructField("DEPARTURE_DELAY", T.IntegerType()),
    T.StructField("TAXI_OUT", T.IntegerType()),
    T.StructField("SCHEDULED_TIME", T.IntegerType()),
    T.StructField("AIR_TIME", T.IntegerType()),
    T.StructField("DISTANCE", T.IntegerType()),
    T.StructField("ARRIVAL_DELAY", T.IntegerType()),
    T.StructField("DIVERTED", T.IntegerType()),
    T.StructField("CANCELLED", T.IntegerType()),
    T.StructField("CANCELLATION_REASON", T.StringType()),
])

# Cancellation reason codes and the scorecard column counting each.
REASON_COLUMNS = {
    "A": "airline_issue_count",
    "B": "weather_issue_count",
    "C": "nas_issue_count",
    "D": "security_issue_count",
}


# ---------------------------------------------------------------- top aircraft

def busiest_aircraft(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k tail numbers with the most rows; ties by tail number."""
    counts = (flights.where(F.col("TAIL_NUMBER").isNotNull())
              .groupBy("TAIL_NUMBER").agg(F.count(F.lit(1)).alias("count")))
    return top_k(counts, [F.desc("count"), F.asc("TAIL_NUMBER")], k)


def top_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-usage report: the ten aircraft registrations flown most."""
    return busiest_aircraft(read_table(spark, data_dir, "flights"))


def top_aircraft_job(spark: SparkSession, flights_path: str, result_path: str) -> None:
    """Write the fleet-usage report as one Parquet file, replacing the path."""
    result = busiest_aircraft(read_parquet(spark, flights_path))
    write_single_file(result, result_path, sort_by=[F.desc("count"), "TAIL_NUMBER"])


TOP_AIRCRAFT_SQL = """
SELECT TAIL_NUMBER, count(*) AS count
FROM flights WHERE TAIL_NUMBER IS NOT NULL
GROUP BY TAIL_NUMBER
ORDER BY count DESC, TAIL_NUMBER
LIMIT 10
"""


# ------------------------------------------------------------------ top routes

def busiest_routes(flights: DataFrame, k: int = 10) -> DataFrame:
    """Directed routes with the most legs carrying a tail number."""
    per_route = (flights.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
                 .agg(F.count("TAIL_NUMBER").alias("tail_count"),
                      F.avg("AIR_TIME").alias("avg_air_time")))
    return top_k(per_route, [F.desc("tail_count"), F.asc("ORIGIN_AIRPORT"),
                             F.asc("DESTINATION_AIRPORT")], k)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten directed routes with the most tail-numbered legs and their mean air time."""
    return busiest_routes(read_table(spark, data_dir, "flights"))


def top_routes_job(spark: SparkSession, flights_path: str, result_path: str) -> None:
    """Write the top routes as one Parquet file, replacing the path."""
    result = busiest_routes(read_parquet(spark, flights_path))
    write_single_file(result, result_path,
                      sort_by=[F.desc("tail_count"), "ORIGIN_AIRPORT", "DESTINATION_AIRPORT"])


TOP_ROUTES_SQL = """
SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, count(TAIL_NUMBER) AS tail_count,
       avg(AIR_TIME) AS avg_air_time
FROM flights
GROUP BY ORIGIN_AIRPORT, DESTINATION_AIRPORT
ORDER BY tail_count DESC, ORIGIN_AIRPORT, DESTINATION_AIRPORT
LIMIT 10
"""


# -------------------------------------------------------------- airport delays

def extreme_delay_stats(flights: DataFrame, threshold: int = 1000) -> DataFrame:
    """Delay statistics per origin over legs departing more than ``threshold`` late.

    The filter runs before grouping and is pushed into the Parquet scan.
    """
    late = flights.where(F.col("DEPARTURE_DELAY") > threshold)
    return (late.groupBy("ORIGIN_AIRPORT")
            .agg(F.avg("DEPARTURE_DELAY").alias("avg_delay"),
                 F.min("DEPARTURE_DELAY").alias("min_delay"),
                 F.max("DEPARTURE_DELAY").alias("max_delay"),
                 safe_corr("DEPARTURE_DELAY", "DAY_OF_WEEK").alias("corr_delay2day_of_week")))


def airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay statistics per origin airport over legs departing over 1000 minutes late."""
    return extreme_delay_stats(read_table(spark, data_dir, "flights"))


def airport_delays_job(spark: SparkSession, flights_path: str, result_path: str) -> None:
    """Write the extreme-delay statistics as one Parquet file, replacing the path."""
    result = extreme_delay_stats(read_parquet(spark, flights_path))
    write_single_file(result, result_path, sort_by=["ORIGIN_AIRPORT"])


AIRPORT_DELAYS_SQL = """
SELECT ORIGIN_AIRPORT,
       avg(DEPARTURE_DELAY) AS avg_delay,
       min(DEPARTURE_DELAY) AS min_delay,
       max(DEPARTURE_DELAY) AS max_delay,
       CASE WHEN stddev_samp(DEPARTURE_DELAY) * stddev_samp(DAY_OF_WEEK) > 0
            THEN covar_samp(DEPARTURE_DELAY, DAY_OF_WEEK)
                 / (stddev_samp(DEPARTURE_DELAY) * stddev_samp(DAY_OF_WEEK)) END
         AS corr_delay2day_of_week
FROM flights WHERE DEPARTURE_DELAY > 1000
GROUP BY ORIGIN_AIRPORT
"""


# -------------------------------------------------------------- flight details

AIRPORT_ATTRIBUTES = [("COUNTRY", "COUNTRY"), ("AIRPORT", "AIRPORT_NAME"),
                      ("LATITUDE", "LATITUDE"), ("LONGITUDE", "LONGITUDE")]


def enrich_legs(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Star join: each leg with its carrier name and both airports' attributes.

    The airports dimension plays two roles (origin and destination): the
    same projection is joined under two aliases, so one broadcast serves both.
    Inner joins drop legs whose codes are unknown.
    """
    al = airlines.select(F.col("IATA_CODE").alias("_al_code"),
                         F.col("AIRLINE").alias("_al_name"))
    ap = airports.select("IATA_CODE", *[c for c, _ in AIRPORT_ATTRIBUTES])
    origin, dest = ap.alias("origin"), ap.alias("dest")
    legs = flights.select("AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
    joined = (legs.join(al, legs["AIRLINE"] == al["_al_code"])
              .join(origin, F.col("ORIGIN_AIRPORT") == F.col("origin.IATA_CODE"))
              .join(dest, F.col("DESTINATION_AIRPORT") == F.col("dest.IATA_CODE")))
    return joined.select(
        F.col("_al_name").alias("AIRLINE_NAME"), "TAIL_NUMBER",
        *[F.col(f"origin.{c}").alias(f"ORIGIN_{n}") for c, n in AIRPORT_ATTRIBUTES],
        *[F.col(f"dest.{c}").alias(f"DESTINATION_{n}") for c, n in AIRPORT_ATTRIBUTES])


def flight_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leg with carrier name and origin/destination airport attributes."""
    return enrich_legs(read_table(spark, data_dir, "flights"),
                       read_table(spark, data_dir, "airlines"),
                       read_table(spark, data_dir, "airports"))


def flight_details_job(spark: SparkSession, flights_path: str, airlines_path: str,
                       airports_path: str, result_path: str) -> None:
    """Write the enriched legs as Parquet (many files: the result is fact-sized)."""
    result = enrich_legs(read_parquet(spark, flights_path), read_parquet(spark, airlines_path),
                         read_parquet(spark, airports_path))
    write_parquet(result, result_path)


FLIGHT_DETAILS_SQL = """
SELECT al.AIRLINE AS AIRLINE_NAME, f.TAIL_NUMBER,
       o.COUNTRY AS ORIGIN_COUNTRY, o.AIRPORT AS ORIGIN_AIRPORT_NAME,
       o.LATITUDE AS ORIGIN_LATITUDE, o.LONGITUDE AS ORIGIN_LONGITUDE,
       d.COUNTRY AS DESTINATION_COUNTRY, d.AIRPORT AS DESTINATION_AIRPORT_NAME,
       d.LATITUDE AS DESTINATION_LATITUDE, d.LONGITUDE AS DESTINATION_LONGITUDE
FROM flights f
JOIN airlines al ON f.AIRLINE = al.IATA_CODE
JOIN airports o ON f.ORIGIN_AIRPORT = o.IATA_CODE
JOIN airports d ON f.DESTINATION_AIRPORT = d.IATA_CODE
"""


# ----------------------------------------------------------- airline scorecard

def scorecard_aggregates() -> list:
    """The scorecard's aggregates, shared by the batch and streaming jobs."""
    aggs = [
        count_if((F.col("DIVERTED") == 0) & (F.col("CANCELLED") == 0)).alias("correct_count"),
        count_if(F.col("DIVERTED") == 1).alias("diverted_count"),
        count_if(F.col("CANCELLED") == 1).alias("cancelled_count"),
        F.avg("DISTANCE").alias("avg_distance"),
        F.avg("AIR_TIME").alias("avg_air_time"),
    ]
    aggs += [count_if(F.col("CANCELLATION_REASON") == code).alias(name)
             for code, name in REASON_COLUMNS.items()]
    return aggs


def carrier_scorecard(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per carrier name: completed, diverted and cancelled legs, means and reasons.

    All nine figures come from one aggregation pass over the joined legs.
    """
    al = airlines.select(F.col("IATA_CODE").alias("_al_code"),
                         F.col("AIRLINE").alias("AIRLINE_NAME"))
    legs = flights.select("AIRLINE", "DIVERTED", "CANCELLED", "DISTANCE", "AIR_TIME",
                          "CANCELLATION_REASON")
    joined = legs.join(al, legs["AIRLINE"] == al["_al_code"])
    return joined.groupBy("AIRLINE_NAME").agg(*scorecard_aggregates())


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-carrier dashboard of completed, diverted and cancelled legs."""
    return carrier_scorecard(read_table(spark, data_dir, "flights"),
                             read_table(spark, data_dir, "airlines"))


def airline_scorecard_job(spark: SparkSession, flights_path: str, airlines_path: str,
                          result_path: str, mode: str = "overwrite") -> None:
    """Write the scorecard as one Parquet file at the result path."""
    result = carrier_scorecard(read_parquet(spark, flights_path),
                               read_parquet(spark, airlines_path))
    write_single_file(result, result_path, mode=mode, sort_by=["AIRLINE_NAME"])


AIRLINE_SCORECARD_SQL = """
SELECT al.AIRLINE AS AIRLINE_NAME,
       count(*) FILTER (WHERE DIVERTED = 0 AND CANCELLED = 0) AS correct_count,
       count(*) FILTER (WHERE DIVERTED = 1) AS diverted_count,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled_count,
       avg(DISTANCE) AS avg_distance,
       avg(AIR_TIME) AS avg_air_time,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'A') AS airline_issue_count,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'B') AS weather_issue_count,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'C') AS nas_issue_count,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'D') AS security_issue_count
FROM flights f JOIN airlines al ON f.AIRLINE = al.IATA_CODE
GROUP BY al.AIRLINE
"""


# ----------------------------------------------------------- route statistics

def route_statistics(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Legs, delay and cancellation figures per directed route."""
    return (flights.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
            .agg(F.count(F.lit(1)).alias("legs"),
                 F.avg("DEPARTURE_DELAY").alias("avg_departure_delay"),
                 F.max("DEPARTURE_DELAY").alias("max_departure_delay"),
                 count_if(F.col("CANCELLED") == 1).alias("cancelled"),
                 count_if(F.col("DEPARTURE_DELAY") > late_minutes).alias("late_legs")))


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and cancellation figures for every directed route."""
    return route_statistics(read_table(spark, data_dir, "flights"))


ROUTE_DELAY_STATS_SQL = """
SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, count(*) AS legs,
       avg(DEPARTURE_DELAY) AS avg_departure_delay,
       max(DEPARTURE_DELAY) AS max_departure_delay,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       count(*) FILTER (WHERE DEPARTURE_DELAY > 15) AS late_legs
FROM flights GROUP BY ORIGIN_AIRPORT, DESTINATION_AIRPORT
"""


# ------------------------------------------------ monthly cancellations by code

def monthly_cancellations(flights: DataFrame) -> DataFrame:
    """Cancellations per carrier code and month, by reason, with the rate."""
    aggs = [F.count(F.lit(1)).alias("legs"),
            count_if(F.col("CANCELLED") == 1).alias("cancelled")]
    aggs += [count_if(F.col("CANCELLATION_REASON") == code).alias(f"reason_{code.lower()}")
             for code in REASON_COLUMNS]
    return (flights.groupBy("AIRLINE", "MONTH").agg(*aggs)
            .withColumn("cancel_rate", F.col("cancelled") / F.col("legs")))


def airline_monthly_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations per carrier code and month, split by reason, with the rate."""
    return monthly_cancellations(read_table(spark, data_dir, "flights"))


AIRLINE_MONTHLY_CANCELLATIONS_SQL = """
SELECT AIRLINE, MONTH, count(*) AS legs,
       count(*) FILTER (WHERE CANCELLED = 1) AS cancelled,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'A') AS reason_a,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'B') AS reason_b,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'C') AS reason_c,
       count(*) FILTER (WHERE CANCELLATION_REASON = 'D') AS reason_d,
       (count(*) FILTER (WHERE CANCELLED = 1)) / count(*) AS cancel_rate
FROM flights GROUP BY AIRLINE, MONTH
"""


# ------------------------------------------------- top aircraft of each carrier

def carrier_top_aircraft(flights: DataFrame, k: int = 3) -> DataFrame:
    """The k most used tail numbers of each carrier code.

    Counts are pre-aggregated per (carrier, tail); the per-carrier ranking is
    salted by tail number, so a carrier with a huge fleet is ranked in many
    tasks before a final pass over at most k rows per salt bucket.
    """
    counts = (flights.where(F.col("TAIL_NUMBER").isNotNull())
              .groupBy("AIRLINE", "TAIL_NUMBER").agg(F.count(F.lit(1)).alias("legs")))
    ranked = top_k_per_group(counts, ["AIRLINE"], [F.desc("legs"), F.asc("TAIL_NUMBER")],
                             k, salt_col="TAIL_NUMBER")
    return ranked.select("AIRLINE", "TAIL_NUMBER", "legs", F.col("rank").cast("int"))


def top_aircraft_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most used aircraft of each carrier."""
    return carrier_top_aircraft(read_table(spark, data_dir, "flights"))


TOP_AIRCRAFT_PER_AIRLINE_SQL = """
SELECT AIRLINE, TAIL_NUMBER, legs, CAST(rnk AS INTEGER) AS rank FROM (
  SELECT AIRLINE, TAIL_NUMBER, count(*) AS legs,
         row_number() OVER (PARTITION BY AIRLINE ORDER BY count(*) DESC, TAIL_NUMBER) AS rnk
  FROM flights WHERE TAIL_NUMBER IS NOT NULL
  GROUP BY AIRLINE, TAIL_NUMBER) t
WHERE rnk <= 3
"""


# ---------------------------------------------------------------- airport traffic

def _role_codes(flights: DataFrame) -> DataFrame:
    """One row per (leg, role): role 'origin' or 'destination' with its code.

    Lets one scan feed figures for both airport roles.
    """
    return flights.select(F.inline(F.array(
        F.struct(F.lit("origin").alias("role"), F.col("ORIGIN_AIRPORT").alias("code")),
        F.struct(F.lit("destination").alias("role"),
                 F.col("DESTINATION_AIRPORT").alias("code")))))


def traffic_by_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures and arrivals of every known airport, zero when none."""
    per_code = (_role_codes(flights).groupBy("code")
                .agg(count_if(F.col("role") == "origin").alias("departures"),
                     count_if(F.col("role") == "destination").alias("arrivals")))
    known = airports.select("IATA_CODE", "AIRPORT")
    return (known.join(per_code, known["IATA_CODE"] == per_code["code"], "left")
            .select("IATA_CODE", "AIRPORT",
                    F.coalesce("departures", F.lit(0)).alias("departures"),
                    F.coalesce("arrivals", F.lit(0)).alias("arrivals")))


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals of every known airport, including idle ones."""
    return traffic_by_airport(read_table(spark, data_dir, "flights"),
                              read_table(spark, data_dir, "airports"))


AIRPORT_TRAFFIC_SQL = """
SELECT a.IATA_CODE, a.AIRPORT,
       (SELECT count(*) FROM flights f WHERE f.ORIGIN_AIRPORT = a.IATA_CODE) AS departures,
       (SELECT count(*) FROM flights f WHERE f.DESTINATION_AIRPORT = a.IATA_CODE) AS arrivals
FROM airports a
"""


# --------------------------------------------------------- country route matrix

def country_pairs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Legs and mean distance between the countries of both airports of a leg."""
    ap = airports.select("IATA_CODE", "COUNTRY")
    o, d = ap.alias("o"), ap.alias("d")
    legs = flights.select("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "DISTANCE")
    joined = (legs.join(o, legs["ORIGIN_AIRPORT"] == F.col("o.IATA_CODE"))
              .join(d, F.col("DESTINATION_AIRPORT") == F.col("d.IATA_CODE"))
              .select(F.col("o.COUNTRY").alias("origin_country"),
                      F.col("d.COUNTRY").alias("destination_country"), "DISTANCE"))
    return (joined.groupBy("origin_country", "destination_country")
            .agg(F.count(F.lit(1)).alias("legs"), F.avg("DISTANCE").alias("avg_distance")))


def country_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs and mean distance between pairs of countries."""
    return country_pairs(read_table(spark, data_dir, "flights"),
                         read_table(spark, data_dir, "airports"))


COUNTRY_ROUTE_MATRIX_SQL = """
SELECT o.COUNTRY AS origin_country, d.COUNTRY AS destination_country,
       count(*) AS legs, avg(f.DISTANCE) AS avg_distance
FROM flights f
JOIN airports o ON f.ORIGIN_AIRPORT = o.IATA_CODE
JOIN airports d ON f.DESTINATION_AIRPORT = d.IATA_CODE
GROUP BY o.COUNTRY, d.COUNTRY
"""


# ------------------------------------------------------------------ orphan codes

def unknown_codes(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes used by legs but absent from the dimensions, with row counts.

    One scan emits (kind, code) for the carrier and both airport roles, the
    counts are pre-aggregated, and only then anti-joined with the small set of
    known (kind, code) pairs.
    """
    used = (flights.select(F.inline(F.array(
        F.struct(F.lit("airline").alias("kind"), F.col("AIRLINE").alias("code")),
        F.struct(F.lit("origin").alias("kind"), F.col("ORIGIN_AIRPORT").alias("code")),
        F.struct(F.lit("destination").alias("kind"),
                 F.col("DESTINATION_AIRPORT").alias("code")))))
        .groupBy("kind", "code").agg(F.count(F.lit(1)).alias("rows")))
    airport_codes = airports.select(F.col("IATA_CODE").alias("code"))
    known = (airlines.select(F.lit("airline").alias("kind"), F.col("IATA_CODE").alias("code"))
             .unionByName(airport_codes.select(F.lit("origin").alias("kind"), "code"))
             .unionByName(airport_codes.select(F.lit("destination").alias("kind"), "code")))
    return used.join(known, ["kind", "code"], "left_anti")


def orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier and airport codes that the dimension tables do not know."""
    return unknown_codes(read_table(spark, data_dir, "flights"),
                         read_table(spark, data_dir, "airlines"),
                         read_table(spark, data_dir, "airports"))


ORPHAN_CODES_SQL = """
SELECT 'airline' AS kind, AIRLINE AS code, count(*) AS rows FROM flights
WHERE AIRLINE NOT IN (SELECT IATA_CODE FROM airlines) GROUP BY AIRLINE
UNION ALL
SELECT 'origin', ORIGIN_AIRPORT, count(*) FROM flights
WHERE ORIGIN_AIRPORT NOT IN (SELECT IATA_CODE FROM airports) GROUP BY ORIGIN_AIRPORT
UNION ALL
SELECT 'destination', DESTINATION_AIRPORT, count(*) FROM flights
WHERE DESTINATION_AIRPORT NOT IN (SELECT IATA_CODE FROM airports) GROUP BY DESTINATION_AIRPORT
"""


# ----------------------------------------------------------------- flight ingest

def flight_date(flights: DataFrame):
    """The calendar date of a leg; NULL when YEAR, MONTH, DAY is not a real date."""
    return F.try_make_timestamp_ntz("YEAR", "MONTH", "DAY", F.lit(0), F.lit(0),
                                    F.lit(0)).cast("date")


def classify_flight_rows(flights: DataFrame) -> DataFrame:
    """Attach ``reason`` (NULL when valid) to each raw flight row.

    The first failing rule wins: an impossible date, a DAY_OF_WEEK that is not
    the date's ISO weekday, or DIVERTED / CANCELLED outside {0, 1}.
    """
    d = flight_date(flights)
    reason = (F.when(d.isNull(), F.lit("invalid_date"))
              .when(F.col("DAY_OF_WEEK").isNull() | (F.col("DAY_OF_WEEK") != iso_weekday(d)),
                    F.lit("wrong_day_of_week"))
              .when(~F.coalesce(F.col("DIVERTED").isin(0, 1), F.lit(False)),
                    F.lit("bad_diverted"))
              .when(~F.coalesce(F.col("CANCELLED").isin(0, 1), F.lit(False)),
                    F.lit("bad_cancelled")))
    return flights.withColumn("reason", reason)


def clean_flights(flights: DataFrame) -> DataFrame:
    """The distinct valid flight rows, columns unchanged.

    Rows are dealt by value into parts that don't grow with the table, and
    exact repeats collapse within their part.
    """
    tagged = classify_flight_rows(flights)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    return dealt(valid, parts_for(flights), *valid.columns).distinct()


def flights_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows read with the declared schema, validated and de-duplicated."""
    from quarry.session import table_path
    raw = read_declared(spark, table_path(data_dir, "flights"), FLIGHTS_SCHEMA)
    return clean_flights(raw)


def flights_ingest_job(spark: SparkSession, flights_path: str, clean_path: str,
                       quarantine_path: str) -> None:
    """Load raw flights, quarantine invalid rows and write a clean table by month.

    The clean table is partitioned by YEAR and MONTH and written with dynamic
    partition overwrite, so a rerun after a stop replaces exactly the
    partitions it produces and never duplicates rows.
    """
    raw = read_declared(spark, flights_path, FLIGHTS_SCHEMA)
    tagged = classify_flight_rows(raw)
    (tagged.where(F.col("reason").isNotNull())
     .write.mode("overwrite").parquet(quarantine_path))
    clean = clean_flights(raw)
    # Gathering months keeps the number of files low; unlike a repartition, a
    # rebalance lets Spark split large months over several tasks.
    (clean.hint("rebalance", F.col("YEAR"), F.col("MONTH")).sortWithinPartitions("YEAR", "MONTH")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("YEAR", "MONTH").parquet(clean_path))


FLIGHTS_INGEST_SQL = """
SELECT DISTINCT * FROM flights
WHERE try(make_date(YEAR, MONTH, DAY)) IS NOT NULL
  AND DAY_OF_WEEK = isodow(make_date(YEAR, MONTH, DAY))
  AND DIVERTED IN (0, 1) AND CANCELLED IN (0, 1)
"""


# ------------------------------------------------------------ route reliability

def reliability_by_route_month(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Shares of on-time, late, diverted and cancelled legs per route and month.

    A leg is cancelled if CANCELLED = 1, else diverted if DIVERTED = 1, else
    late if ARRIVAL_DELAY > ``late_minutes``, else on time when its arrival
    delay is known; legs with none of these (unknown delay) count only in
    ``legs``. One pass with partial aggregation.
    """
    cancelled = F.coalesce(F.col("CANCELLED") == 1, F.lit(False))
    diverted = ~cancelled & F.coalesce(F.col("DIVERTED") == 1, F.lit(False))
    flown = ~cancelled & ~diverted
    late = flown & F.coalesce(F.col("ARRIVAL_DELAY") > late_minutes, F.lit(False))
    on_time = flown & F.coalesce(F.col("ARRIVAL_DELAY") <= late_minutes, F.lit(False))
    n = F.count(F.lit(1))
    return (flights.groupBy("ORIGIN_AIRPORT", "DESTINATION_AIRPORT", "MONTH")
            .agg(n.alias("legs"),
                 (count_if(on_time) / n).alias("on_time_share"),
                 (count_if(late) / n).alias("late_share"),
                 (count_if(diverted) / n).alias("diverted_share"),
                 (count_if(cancelled) / n).alias("cancelled_share")))


def route_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time, late, diverted and cancelled shares per directed route and month."""
    return reliability_by_route_month(read_table(spark, data_dir, "flights"))


ROUTE_RELIABILITY_SQL = """
SELECT ORIGIN_AIRPORT, DESTINATION_AIRPORT, MONTH, count(*) AS legs,
       count(*) FILTER (WHERE CANCELLED IS DISTINCT FROM 1 AND DIVERTED IS DISTINCT FROM 1
                        AND ARRIVAL_DELAY <= 15) / count(*) AS on_time_share,
       count(*) FILTER (WHERE CANCELLED IS DISTINCT FROM 1 AND DIVERTED IS DISTINCT FROM 1
                        AND ARRIVAL_DELAY > 15) / count(*) AS late_share,
       count(*) FILTER (WHERE CANCELLED IS DISTINCT FROM 1 AND DIVERTED = 1) / count(*)
         AS diverted_share,
       count(*) FILTER (WHERE CANCELLED = 1) / count(*) AS cancelled_share
FROM flights GROUP BY ORIGIN_AIRPORT, DESTINATION_AIRPORT, MONTH
"""


# --------------------------------------------------------- flight date headings

def dated_headings(flights: DataFrame, articles: DataFrame) -> DataFrame:
    """Per non-Sunday flight date: weekday, the weekday's article heading, legs.

    Legs are counted per date first (a few hundred dates per year), so the
    lookup join touches one row per date.
    """
    per_day = (flights.select(flight_date(flights).alias("flight_date"))
               .where(F.col("flight_date").isNotNull())
               .groupBy("flight_date").agg(F.count(F.lit(1)).alias("legs"))
               .withColumn("weekday", iso_weekday("flight_date").cast("int"))
               .where(F.col("weekday") != 7))
    # Only weekday keys 1-6 can match, so the broadcast lookup has at most six rows.
    lookup = one_heading_per_id(articles.where(F.col("id").between(1, 6)))
    return (per_day.join(F.broadcast(lookup), per_day["weekday"] == lookup["id"], "left")
            .select("flight_date", "weekday", "heading", "legs"))


def one_heading_per_id(articles: DataFrame) -> DataFrame:
    """Reduce the heading lookup to one row per id (the smallest heading)."""
    return articles.groupBy("id").agg(F.min("heading").alias("heading"))


def flight_date_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every non-Sunday flight date, its weekday's article heading and leg count."""
    return dated_headings(read_table(spark, data_dir, "flights"),
                          read_table(spark, data_dir, "articles"))


FLIGHT_DATE_HEADINGS_SQL = """
WITH days AS (
  SELECT make_date(YEAR, MONTH, DAY) AS flight_date, count(*) AS legs
  FROM flights
  WHERE try(make_date(YEAR, MONTH, DAY)) IS NOT NULL
  GROUP BY 1),
lookup AS (SELECT id, min(heading) AS heading FROM articles GROUP BY id)
SELECT d.flight_date, CAST(isodow(d.flight_date) AS INTEGER) AS weekday, l.heading, d.legs
FROM days d LEFT JOIN lookup l ON l.id = isodow(d.flight_date)
WHERE isodow(d.flight_date) <> 7
"""
