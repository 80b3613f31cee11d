"""Clients who are probably registered under several ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.files import read_table


def _filled(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _pairs(rows: DataFrame, keys: list[str], condition: str = "true") -> DataFrame:
    """Pairs of different ids with equal ``keys``; ``condition`` may compare ``a`` and ``b``."""
    on = " AND ".join([f"a.{key} = b.{key}" for key in keys] + ["a.id < b.id", f"({condition})"])
    return rows.alias("a").join(rows.alias("b"), F.expr(on)).select(
        F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).distinct()


def matching_clients(clients: DataFrame) -> DataFrame:
    """Pairs of ids with ``by_passport`` (equal number) and ``by_name``.

    By name, two rows match in the same city if name and surname together differ
    by at most one edited character and no second names contradict. Case and outer
    spaces don't matter, nor any space in a passport number; missing values never
    match, but for the second name.

    Texts one edit apart are equal after one character at most is taken out of
    each. So rows meet by city and such a shortened text, never all rows of a
    city, and the distance is checked on those alone.
    """
    text = lambda c: _filled(F.trim(F.lower(c)))
    people = clients.select(
        "id", _filled(F.replace(F.lower("passport_num"), F.lit(" "), F.lit(""))).alias("passport"), text("city").alias("city"),
        text("second_name").alias("second_name"), (F.concat(text("name"), F.lit(" "), text("surname"))).alias("full_name"))
    by_passport = _pairs(people.select("id", "passport").distinct(), ["passport"])
    shortened = F.transform(F.sequence(F.lit(1), F.length("full_name")),
                            lambda i: F.concat(F.substring("full_name", F.lit(1), i - 1), F.substring("full_name", i + 1, F.length("full_name"))))
    names = (people.where("city IS NOT NULL AND full_name IS NOT NULL").drop("passport").distinct()
             .withColumn("part", F.explode(F.array_distinct(F.concat(F.array("full_name"), shortened)))))
    # Equal names share all their parts; the whole name is enough for them.
    by_name = _pairs(names, ["city", "part"], """
        coalesce(a.second_name = b.second_name, true)
        AND CASE WHEN a.full_name = b.full_name THEN a.part = a.full_name
                 ELSE levenshtein(a.full_name, b.full_name, 1) >= 0 END""")
    return (by_passport.select("*", F.lit(True).alias("by_passport"), F.lit(False).alias("by_name"))
            .unionByName(by_name.select("*", F.lit(False).alias("by_passport"), F.lit(True).alias("by_name")))
            .groupBy("id_a", "id_b").agg(F.bool_or("by_passport").alias("by_passport"), F.bool_or("by_name").alias("by_name")))


def client_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of client ids that probably belong to one person, for review."""
    return matching_clients(read_table(spark, data_dir, "shop_clients"))


CLIENT_MATCHES_SQL = """
WITH p AS (
  SELECT DISTINCT id, nullif(replace(lower(passport_num), ' ', ''), '') AS passport, nullif(trim(lower(city), ' '), '') AS city,
         nullif(trim(lower(second_name), ' '), '') AS second_name,
         nullif(trim(lower(name), ' '), '') || ' ' || nullif(trim(lower(surname), ' '), '') AS full_name
  FROM shop_clients),
pairs AS (
  SELECT a.id AS id_a, b.id AS id_b, coalesce(a.passport = b.passport, false) AS by_passport,
         coalesce(a.city = b.city AND coalesce(a.second_name = b.second_name, true)
                  AND levenshtein(a.full_name, b.full_name) <= 1, false) AS by_name
  FROM p a JOIN p b ON a.id < b.id AND (a.passport = b.passport OR a.city = b.city))
SELECT id_a, id_b, bool_or(by_passport) AS by_passport, bool_or(by_name) AS by_name
FROM pairs WHERE by_passport OR by_name GROUP BY id_a, id_b
"""
