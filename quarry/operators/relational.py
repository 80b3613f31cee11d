"""Relational building blocks: top-k, per-group top-k, conditional counts.

All operators return lazy DataFrames. Aggregations rely on Spark's partial
(map-side) aggregation, so a key holding a third of all rows is reduced to one
row per input partition before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Whole rows held by one task; at some 250 bytes a row this stays well under a gigabyte.
ROWS_PER_PART = 500_000


def parts_for(df: DataFrame) -> int:
    """Number of parts that keeps each at ``ROWS_PER_PART`` rows, however large the table."""
    return df.count() // ROWS_PER_PART + 1


def dealt(df: DataFrame, parts: int, *keys: str) -> DataFrame:
    """``df`` with equal keys brought together in ``parts`` parts, before rows are grouped.

    Grouping nearly distinct rows where they were read would hold a whole file
    split in memory. A table that fits one part stays as it is.
    """
    return df.repartition(parts, *keys) if parts > 1 else df


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows under a total order.

    ``order`` must end with tie keys so the result is deterministic. Sort and
    limit stay adjacent, which plans as ``TakeOrderedAndProject``: each task
    keeps only its own k best rows and one task merges them.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_col: str | None = None,
                    salt_buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k inside each group (``row_number`` semantics).

    A window over a hot group would place that whole group in one task, so
    the ranking runs in two rounds: first within (group, salt) where the salt
    is a hash of ``salt_col`` (which must be constant for rows of equal sort
    position, e.g. the item key), keeping k rows per bucket; then within the
    group over at most ``k * salt_buckets`` survivors. The global top k of a
    group is always among the per-bucket top k, so the result is exact.
    """
    if salt_col is None:
        w = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_col), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    first = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (first.drop("_salt", "_r1")
            .withColumn(rank_col, F.row_number().over(w2))
            .where(F.col(rank_col) <= k))


def count_if(pred: Column) -> Column:
    """Rows where ``pred`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(pred, F.lit(False)))


def share_if(pred: Column) -> Column:
    """Share of all rows where ``pred`` is true; NULL on an empty input."""
    return F.try_divide(count_if(pred).cast("double"), F.count(F.lit(1)).cast("double"))


def non_null_share(c: str | Column) -> Column:
    """Share of rows where the column is not NULL; NULL on an empty input."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.count(c).cast("double"), F.count(F.lit(1)).cast("double"))
