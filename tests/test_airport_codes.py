"""Numeric airport ids are traced back to their airports."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.plans import airport_codes as ac


def test_ids_lead_back_to_their_airports(spark, mid_dir, tmp_out):
    flights = spark.read.parquet(f"{mid_dir}/flights.parquet").where("MONTH < 6")
    airports = spark.read.parquet(f"{mid_dir}/airports.parquet")
    known = {r[0] for r in airports.select("IATA_CODE").collect()}
    # Made-up ids: in May, every airport goes by a number.
    ids = lambda c: F.when((F.col("MONTH") == 5) & F.col(c).isin(*known), F.pmod(F.xxhash64(c), F.lit(10**12)).cast("string")).otherwise(F.col(c))
    hidden = flights.withColumns({c: ids(c) for c in ("ORIGIN_AIRPORT", "DESTINATION_AIRPORT")})
    truth = {r[1]: r[0] for r in airports.select("IATA_CODE", F.pmod(F.xxhash64("IATA_CODE"), F.lit(10**12)).cast("string")).collect()}

    got = ac.repair_airport_codes(hidden, airports, f"{tmp_out}/flights").collect()
    matched = {r["code"]: r["IATA_CODE"] for r in got if r["IATA_CODE"]}
    right = sum(truth[code] == airport for code, airport in matched.items())
    assert len(set(matched.values())) == len(matched)
    assert right >= 0.98 * len(matched) and len(matched) >= 0.5 * len(got)
    either = hidden.select(F.explode(F.array_distinct(F.array("ORIGIN_AIRPORT", "DESTINATION_AIRPORT"))).alias("c"))
    assert {r["code"]: r["legs"] for r in got} == {r["c"]: r["count"] for r in either.where("c RLIKE '^[0-9]+$'").groupBy("c").count().collect()}

    rename = lambda c: matched.get(c, c)
    want = sorted(str((*r[:7], rename(r[7]), rename(r[8]), *r[9:])) for r in hidden.collect())
    assert hidden.columns[7:9] == ["ORIGIN_AIRPORT", "DESTINATION_AIRPORT"]
    assert sorted(str(tuple(r)) for r in spark.read.parquet(f"{tmp_out}/flights").collect()) == want


def test_without_ids_or_airports_nothing_is_found(spark, small_dir):
    flights = spark.read.parquet(f"{small_dir}/flights.parquet")
    airports = spark.read.parquet(f"{small_dir}/airports.parquet")
    assert ac.match_codes(flights.where("MONTH = 1"), airports).isEmpty()
    assert ac.match_codes(flights, airports.limit(0)).where("IATA_CODE IS NOT NULL").isEmpty()
