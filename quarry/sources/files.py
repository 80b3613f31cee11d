"""Parquet and CSV scans and sinks.

Scans stay lazy so that Catalyst pushes filters and column pruning into the
Parquet reader; sinks are the only actions in a job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quarry.session import table_path


def missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema stored in the files."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(data_dir, name))


class MissingColumnsError(ValueError):
    """The input lacks columns that a declared schema requires."""


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema and fail when a column is missing.

    Spark fills absent columns with NULL when a schema is supplied, which would
    silently hide a broken export, so the file schema (footer only, no data
    scan) is compared first. Column names match case-insensitively as in SQL.
    """
    present = {f.name.lower(): f for f in spark.read.parquet(path).schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"{path} lacks declared columns {missing}")
    wrong = [f.name for f in schema.fields
             if present[f.name.lower()].dataType != f.dataType]
    if wrong:
        raise MissingColumnsError(f"{path} has unexpected types for {wrong}")
    return spark.read.schema(schema).parquet(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str] | None = None,
                  header: bool = True) -> DataFrame:
    """Read CSV with quoting as all-string columns, short rows padded with NULL.

    Values are kept as text so that each field can be validated and typed with
    ``try_*`` functions; a bad field then rejects its row instead of the file.
    """
    reader = spark.read.option("header", header).option("mode", "PERMISSIVE")
    if columns:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """Write Parquet; ``overwrite`` replaces the path, ``errorifexists`` refuses."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_single_file(df: DataFrame, path: str, mode: str = "overwrite",
                      sort_by: list | None = None, fmt: str = "parquet",
                      **options) -> None:
    """Write a small report as exactly one part file.

    Only for results whose size is bounded by the report (top-k lists, per
    carrier or per month summaries): everything goes through one task.
    ``sort_by`` orders rows inside that file.
    """
    one = df.repartition(1)
    if sort_by:
        one = one.sortWithinPartitions(*sort_by)
    one.write.mode(mode).format(fmt).options(**options).save(path)


def write_csv_report(df: DataFrame, path: str, sort_by: list,
                     header_names: list[str] | None = None) -> None:
    """Write a sorted CSV report with a header as one file.

    Rows are sorted inside the single output task; ``header_names`` renames
    the columns afterwards (a projection keeps the order).
    """
    one = df.repartition(1).sortWithinPartitions(*sort_by)
    if header_names:
        one = one.toDF(*header_names)
    one.write.mode("overwrite").option("header", True).csv(path)
