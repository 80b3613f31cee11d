"""Daily heading lookup: for each scheduled run date, the article keyed by its weekday.

A scheduled job used to run once per day, skip Sundays and fetch the heading
whose id equals the ISO weekday. Here all run dates of a range are one
DataFrame and the lookup is one broadcast join against the heading table
reduced to one row per id (the lookup holds at most a few rows per weekday
key, so the broadcast is bounded).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import iso_weekday
from quarry.plans.flights import one_heading_per_id
from quarry.sources.files import read_table
from quarry.sources.jdbc import read_lookup_by_key

DEFAULT_START = dt.date(2022, 3, 1)
DEFAULT_END = dt.date(2022, 3, 14)


def run_dates(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar date from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
        .alias("run_date"))


def headings_for_dates(dates: DataFrame, articles: DataFrame) -> DataFrame:
    """Non-Sunday run dates with the heading keyed by their ISO weekday (NULL if none)."""
    days = dates.withColumn("_dow", iso_weekday("run_date")).where(F.col("_dow") != 7)
    lookup = one_heading_per_id(articles.where(F.col("id").between(1, 6)))
    return (days.join(F.broadcast(lookup), days["_dow"] == lookup["id"], "left")
            .select("run_date", "heading"))


def weekday_headings(spark: SparkSession, data_dir: str,
                     start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END) -> DataFrame:
    """For each non-Sunday run date in the range, the heading keyed by its weekday."""
    return headings_for_dates(run_dates(spark, start, end),
                              read_table(spark, data_dir, "articles"))


def weekday_headings_from_database(spark: SparkSession, url: str, table: str,
                                   properties: dict[str, str],
                                   start: dt.date = DEFAULT_START,
                                   end: dt.date = DEFAULT_END) -> DataFrame:
    """The same report with the lookup read from a database table by key.

    Only ids 1-6 (Monday to Saturday) and the two needed columns are read.
    """
    articles = read_lookup_by_key(spark, url, table, "id", ["heading"], (1, 6), properties)
    return headings_for_dates(run_dates(spark, start, end), articles)


WEEKDAY_HEADINGS_SQL = """
SELECT CAST(d AS DATE) AS run_date, l.heading
FROM generate_series(TIMESTAMP '2022-03-01', TIMESTAMP '2022-03-14', INTERVAL 1 DAY) t(d)
LEFT JOIN (SELECT id, min(heading) AS heading FROM articles GROUP BY id) l
  ON l.id = isodow(d)
WHERE isodow(d) <> 7
"""
