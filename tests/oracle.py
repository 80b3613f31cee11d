"""Compare a Spark result with DuckDB running the reference SQL over the same tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb


def duckdb_connection(data_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, decimal.Decimal):
        return str(v)
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        return _norm(v.item())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    return v


def _rows(records) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in records]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                             for x in r))


def spark_rows(df) -> list[tuple]:
    return _rows([tuple(r) for r in df.collect()])


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    return _rows(duckdb_connection(data_dir).execute(sql).fetchall())


def assert_same(df, sql: str, data_dir: str) -> None:
    got, want = spark_rows(df), duck_rows(sql, data_dir)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
