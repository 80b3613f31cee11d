"""Tables that grow batch by batch, on plain Parquet.

Every batch (a day, a run or a micro-batch) is one partition of the table, and
writing it again replaces it: a rerun never repeats rows. Current rows are taken
on reading, by key. A batch without rows writes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.files import missing_path


class EmptyBatchError(ValueError):
    """A batch had no rows; the table is left unchanged."""


class BatchTable:
    """Rows of a fixed schema under ``path``, partitioned by ``batch``.

    ``batch_type`` is the Spark type of the batch names, so that they are
    compared as numbers, dates or text.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, batch_type: str = "string"):
        self.spark, self.path, self.batch_type = spark, path.rstrip("/"), batch_type
        self.schema = spark.createDataFrame([], schema).schema

    def write(self, rows: DataFrame, batch) -> None:
        """Write one batch, in place of what it had before."""
        self.write_all(rows.select(*self.schema.fieldNames(), F.lit(batch).alias("batch")))

    def write_all(self, rows: DataFrame) -> None:
        """Write rows of any number of batches, each named in the column ``batch``."""
        (rows.select(*self.schema.fieldNames(), F.col("batch").cast(self.batch_type).alias("batch"))
         .write.partitionBy("batch").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path))

    def rows(self) -> DataFrame:
        """All rows with their ``batch``; none if nothing was written yet."""
        schema = T.StructType([*self.schema.fields, *self.spark.createDataFrame([], f"batch {self.batch_type}").schema.fields])
        try:
            return self.spark.read.schema(schema).parquet(self.path)
        except AnalysisException as error:
            if not missing_path(error):
                raise
            return self.spark.createDataFrame([], schema)

    def newest(self) -> DataFrame:
        """The rows of the last batch, for tables whose batches are whole reports."""
        last = self.rows().agg(F.max("batch")).first()[0]
        return self.rows().where(F.col("batch") == F.lit(last)).select(*self.schema.fieldNames())

    def current(self, key: str, order: list[Column]) -> DataFrame:
        """The row of each key with the greatest ``order``."""
        return latest_by_key(self.rows(), key, order).select(*self.schema.fieldNames())


def latest_by_key(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple.

    ``max_by`` is a plain aggregate with map-side partial aggregation, so a
    key with very many versions is reduced on each partition first instead of
    being sorted in one task as a window would.
    """
    payload = F.struct(*[F.col(c) for c in rows.columns])
    best = rows.groupBy(key).agg(F.max_by(payload, F.struct(*order)).alias("_row"))
    return best.select("_row.*")
