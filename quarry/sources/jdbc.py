"""Reading lookup tables from a relational database over JDBC.

Connection settings always come from the caller (URL, user, password,
driver); nothing is stored in code. Predicates on the key are pushed to the
database, and large tables can be read in parallel by key range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """A database table as a DataFrame; parallel range reads when a key range is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions or 8))
    return reader.load()


def read_lookup_by_key(spark: SparkSession, url: str, table: str, key: str,
                       value_columns: list[str], keys_between: tuple[int, int],
                       properties: dict[str, str]) -> DataFrame:
    """Rows of a lookup table whose key lies in a range, only the needed columns.

    Both the range predicate and the column list are pushed into the SQL
    that Spark sends to the database.
    """
    lo, hi = keys_between
    return (read_jdbc_table(spark, url, table, properties)
            .where(F.col(key).between(lo, hi)).select(key, *value_columns))
