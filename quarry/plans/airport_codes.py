"""Find which airports numeric ids in the flights stand for, from the distances flown.

The distances from one airport to its partners are as good as a fingerprint. An
id with many partners is told by its distances alone. The others follow from how
far they lie from airports that are already known, round by round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path, stored
from quarry.sources.files import read_table, write_parquet

EARTH_RADIUS_MILES = 3959


def flown_distances(flights: DataFrame) -> DataFrame:
    """The usual distance between two codes, once in each direction: ``code``, ``partner``, ``mile``."""
    way = lambda a, b: F.struct(F.col(a).alias("code"), F.col(b).alias("partner"), F.col("DISTANCE").alias("mile"))
    return (flights.where("ORIGIN_AIRPORT <> DESTINATION_AIRPORT AND DISTANCE IS NOT NULL")
            .select(F.inline(F.array(way("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"), way("DESTINATION_AIRPORT", "ORIGIN_AIRPORT"))))
            .groupBy("code", "partner").agg(F.mode("mile", True).alias("mile")))


def airport_distances(airports: DataFrame, flown: DataFrame) -> DataFrame:
    """Distances between known airports: ``IATA_CODE``, ``other`` and each ``mile`` that rounding may give.

    They come from the coordinates, and from ``flown`` where an airport has none.
    This compares every airport with every other, which suits a table of
    airports: there are some ten thousand with scheduled flights in the world.
    """
    placed = airports.where("LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL").select(
        "IATA_CODE", F.radians("LATITUDE").alias("lat"), F.radians("LONGITUDE").alias("lon"))
    others = placed.toDF("other", "other_lat", "other_lon")
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    chord = half("lat", "other_lat") + F.cos("lat") * F.cos("other_lat") * half("lon", "other_lon")
    by_place = placed.join(others, F.col("IATA_CODE") != F.col("other")).select(
        "IATA_CODE", "other", F.floor(2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))).cast("int").alias("mile"))
    codes = airports.select("IATA_CODE")
    by_flights = (flown.toDF("IATA_CODE", "other", "mile").join(codes, "IATA_CODE", "left_semi")
                  .join(codes.toDF("other"), "other", "left_semi").join(by_place, ["IATA_CODE", "other"], "left_anti"))
    return by_place.unionByName(by_flights).select(
        "IATA_CODE", "other", F.explode(F.array([F.col("mile") + by for by in (-1, 0, 1)])).alias("mile"))


def settled(fits: DataFrame, share: float, least: int, lead: int) -> DataFrame:
    """Codes that one airport fits clearly best, and airports that one code claims most.

    ``fits`` has ``fitting`` distances per ``code`` and ``IATA_CODE``, of ``known`` ones. At least
    ``least`` and this ``share`` must fit, and ``lead`` more than at the next airport.
    """
    best = Window.partitionBy("code").orderBy(F.desc("fitting"))
    claims = Window.partitionBy("IATA_CODE").orderBy(F.desc("fitting"))
    behind = lambda window: F.col("fitting") - F.coalesce(F.lead("fitting").over(window), F.lit(0))
    return (fits.withColumn("place", F.row_number().over(best)).withColumn("ahead", behind(best))
            .where((F.col("place") == 1) & (F.col("ahead") >= lead) & (F.col("fitting") >= least)
                   & (F.col("fitting") >= share * F.col("known")))
            .withColumn("place", F.row_number().over(claims)).withColumn("ahead", behind(claims))
            .where("place = 1 AND ahead > 0").select("code", "IATA_CODE"))


def match_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Numeric codes that ``airports`` lacks, with ``legs`` and the ``IATA_CODE`` they stand for.

    It is null where the distances don't settle it. No airport is given twice.
    """
    codes = airports.select(F.col("IATA_CODE").alias("code"))
    legs = stored(flights.select(F.explode(F.array_distinct(F.array("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"))).alias("code"))
                  .groupBy("code").agg(F.count(F.lit(1)).alias("legs")).where(F.col("code").rlike(r"^[0-9]+\z"))
                  .join(codes, "code", "left_anti"), "unknown-codes")
    flown = stored(flown_distances(flights), "flown")
    distances = stored(airport_distances(airports, flown), "distances")
    unknown = stored(flown.join(legs, "code", "left_semi"), "unknown-distances")

    alone = unknown.select("code", "mile").distinct()
    fits = (alone.join(distances.select("IATA_CODE", "mile").distinct(), "mile")
            .groupBy("code", "IATA_CODE").agg(F.count(F.lit(1)).alias("fitting"))
            .join(alone.groupBy("code").agg(F.count(F.lit(1)).alias("known")), "code"))
    found = stored(settled(fits, share=0.95, least=8, lead=3), "found")
    count = found.count()
    while True:
        places = found.unionByName(codes.withColumn("IATA_CODE", F.col("code"))).toDF("partner", "other")
        open_legs = unknown.join(found, "code", "left_anti").join(places, "partner")
        fits = (open_legs.join(distances, ["other", "mile"]).join(found, "IATA_CODE", "left_anti")
                .groupBy("code", "IATA_CODE").agg(F.count(F.lit(1)).alias("fitting"))
                .join(open_legs.groupBy("code").agg(F.count(F.lit(1)).alias("known")), "code"))
        found = stored(found.unionByName(settled(fits, share=0.9, least=2, lead=1)), "found")
        before, count = count, found.count()
        if count == before:
            return legs.join(found, "code", "left").select("code", "legs", "IATA_CODE")


def with_airport_codes(flights: DataFrame, matches: DataFrame) -> DataFrame:
    """``flights`` with matched ids replaced by airport codes, every row and all else unchanged."""
    matches = matches.where("IATA_CODE IS NOT NULL")
    for role in ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"):
        flights = flights.join(matches.select(F.col("code").alias(role), F.col("IATA_CODE").alias("_repaired")), role, "left").select(
            *[F.coalesce("_repaired", role).alias(role) if c == role else c for c in flights.columns])
    return flights


def repair_airport_codes(flights: DataFrame, airports: DataFrame, path: str) -> DataFrame:
    """Write the repaired flights to ``path``; returns what was found for each id."""
    matches = stored(match_codes(flights, airports), "code-matches")
    write_parquet(with_airport_codes(flights, matches), path)
    return matches


def airport_code_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport behind each numeric id in the flights; writes the flights with the ids replaced."""
    return repair_airport_codes(read_table(spark, data_dir, "flights"), read_table(spark, data_dir, "airports"),
                                scratch_path(spark, "repaired-flights"))
