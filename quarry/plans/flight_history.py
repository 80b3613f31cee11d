"""A history of flight quality metrics that grows month by month.

A month is stored as counts and two mergeable sketches of fixed size, in its own
partition. Adding a month reads only that month's flights; adding it again
replaces what it contributed. Figures to date are merged when the history is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path
from quarry.sources.files import read_table
from quarry.sources.tables import BatchTable

STATE_SCHEMA = ("YEAR int, MONTH int, rows bigint, tails bigint, delays bigint, "
                "aircraft_sketch binary, delay_sketch binary")
# Sketch sizes: 2^14 registers err by 0.8% (standard error), 1600 items by about 0.2% of the ranks.
DISTINCT_BITS = 14
QUANTILE_ITEMS = 1600


def history_table(spark: SparkSession, path: str) -> BatchTable:
    """The stored months under ``path``; none until the first is added."""
    return BatchTable(spark, path, STATE_SCHEMA)


def add_months(table: BatchTable, flights: DataFrame) -> None:
    """Store what the months in ``flights`` contribute, in place of what they had before.

    ``flights`` must hold each of its months whole.
    """
    table.write_all(flights.groupBy("YEAR", "MONTH").agg(
        F.count(F.lit(1)).alias("rows"), F.count("TAIL_NUMBER").alias("tails"), F.count("DEPARTURE_DELAY").alias("delays"),
        F.hll_sketch_agg("TAIL_NUMBER", DISTINCT_BITS).alias("aircraft_sketch"),
        F.kll_sketch_agg_bigint("DEPARTURE_DELAY", QUANTILE_ITEMS).alias("delay_sketch"))
        .withColumn("batch", F.concat_ws("-", "YEAR", "MONTH")))


def metric_history(table: BatchTable) -> DataFrame:
    """Metrics of every stored month, alone and together with all months before it.

    The window runs over one small row per month.
    """
    to_date = Window.orderBy("YEAR", "MONTH").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    p90 = lambda sketch, delays: F.when(
        F.col(delays) > 0, F.kll_sketch_get_quantile_bigint(sketch, F.lit(0.9))).cast("int")
    return (table.rows()
            .withColumn("rows_to_date", F.sum("rows").over(to_date))
            .withColumn("delays_to_date", F.sum("delays").over(to_date))
            .withColumn("aircraft_merged", F.hll_union_agg("aircraft_sketch").over(to_date))
            .withColumn("delay_merged", F.kll_merge_agg_bigint("delay_sketch").over(to_date))
            .select("YEAR", "MONTH", "rows", (F.col("tails") / F.col("rows")).alias("tail_share"),
                    (F.col("delays") / F.col("rows")).alias("delay_share"),
                    F.hll_sketch_estimate("aircraft_sketch").alias("aircraft"),
                    p90("delay_sketch", "delays").alias("p90_delay"), "rows_to_date",
                    F.hll_sketch_estimate("aircraft_merged").alias("aircraft_to_date"),
                    p90("delay_merged", "delays_to_date").alias("p90_delay_to_date")))


def flights_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly quality metrics of the flights, from a history filled in one pass."""
    table = history_table(spark, scratch_path(spark, "flight-history"))
    add_months(table, read_table(spark, data_dir, "flights"))
    return metric_history(table)
