"""Vectorized Python functions on Arrow batches (the slow path, used sparingly).

Built-in expressions stay inside whole-stage code generation and are always
preferred; a pandas UDF is for logic the built-ins cannot express. It
receives whole column batches (``pandas.Series``), never single rows.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def series_udf(fn: Callable[[pd.Series], pd.Series], return_type: str = "string"):
    """Wrap a Series -> Series function as a pandas UDF."""
    return pandas_udf(fn, return_type)


def _mask_series(values: pd.Series) -> pd.Series:
    return values.str.slice_replace(4, 12, "XXXXXXXX")


def mask_middle_vectorized(c: str | Column) -> Column:
    """Characters 5-12 replaced by eight X, computed with pandas string methods.

    Same result as :func:`quarry.functions.scalar.mask_middle`, which should
    be preferred (no Python worker, no Arrow transfer).
    """
    return series_udf(_mask_series)(c)
