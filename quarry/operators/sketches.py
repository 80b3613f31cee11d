"""One-pass approximate aggregates with stated error bounds.

All three are mergeable sketches: every task summarises its partition in
fixed memory and the summaries are merged after a small shuffle, so the cost
is one scan and the memory does not grow with the data or with a hot key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: str | Column, max_relative_error: float) -> Column:
    """HyperLogLog++ distinct count (NULLs ignored) within a relative error.

    Spark's ``rsd`` is the relative standard deviation; it is set to a
    quarter of the allowed error so that the bound holds at four standard
    deviations.
    """
    return F.approx_count_distinct(col, max(max_relative_error / 4.0, 0.002))


def approx_quantiles(col: str | Column, quantiles: list[float],
                     max_rank_error: float = 0.01) -> Column:
    """Quantile values from a Greenwald-Khanna summary.

    ``percentile_approx`` with accuracy ``a`` has rank error at most ``1/a``
    of the group size; accuracy is chosen ten times finer than required.
    Returned values are always values present in the group.
    """
    accuracy = max(int(math.ceil(10.0 / max_rank_error)), 100)
    return F.percentile_approx(col, quantiles, accuracy)


def heavy_hitters(df: DataFrame, col: str, phi: float, epsilon: float) -> DataFrame:
    """Items whose frequency is at least ``phi`` of the non-NULL rows, in one pass.

    Uses Spark's frequent-items sketch (``approx_top_k``). With a map of
    ``m`` tracked items its count error is at most ``3.5 n / m``; ``m`` is
    chosen so that this is at most ``epsilon * n / 2``. Reporting items whose
    estimate is at least ``(phi - epsilon / 2) n`` then guarantees: every item
    with true count ``>= phi n`` is reported, none below ``(phi - epsilon) n``
    is, and every estimate is within ``epsilon n``. The row count ``n`` is
    computed in the same aggregation.

    Returns ``item`` and ``est_count``.
    """
    if not 0 < epsilon < phi <= 1:
        raise ValueError("need 0 < epsilon < phi <= 1")
    tracked = 1 << max(16, math.ceil(math.log2(7.0 / epsilon)))
    k = int(math.floor(1.0 / (phi - epsilon))) + 1
    summary = (df.where(F.col(col).isNotNull())
               .agg(F.count(F.lit(1)).alias("n"),
                    F.expr(f"approx_top_k(`{col}`, {k}, {tracked})").alias("top")))
    items = summary.select("n", F.inline("top"))
    return (items.where(F.col("count") >= (phi - epsilon / 2.0) * F.col("n"))
            .select(F.col("item"), F.col("count").cast("long").alias("est_count")))
