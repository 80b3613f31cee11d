"""Sparse rows and a small full-batch optimiser for linear text models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rows:
    """A sparse matrix by rows: ``dot`` weighs the columns, ``back`` the rows."""

    def __init__(self, columns: list[np.ndarray], values: list[np.ndarray] | None, width: int):
        size = np.fromiter(map(len, columns), np.int64, len(columns))
        self.row = np.repeat(np.arange(len(columns)), size)
        self.column = np.concatenate([np.zeros(0, np.int64), *columns]).astype(np.int64)
        self.value = (np.ones(len(self.column)) if values is None
                      else np.concatenate([np.zeros(0), *values]).astype(float))
        self.shape = len(columns), width

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def back(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * rows[self.row], self.shape[1])


def minimise(gradient, start: np.ndarray, steps: int = 150, rate: float = 0.1) -> np.ndarray:
    """Adam over all rows at once, with a rate that falls to zero."""
    x, mean, square = start.astype(float), np.zeros(len(start)), np.zeros(len(start))
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x = x - rate * (1 - t / (steps + 1)) * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def labelled_sample(labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``per_class`` ids of each label: ``doc_id``, ``label``.

    The ids with the smallest hashes are taken, so the choice depends on
    neither order nor partitions. Null ids or labels are never taken; without
    any others the result is empty.
    """
    ids = (labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
           .dropna().dropDuplicates(["doc_id"]))
    parts = [ids.where(F.col("label") == r.label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
             for r in ids.select("label").distinct().orderBy("label").collect()]
    out = ids.limit(0)
    for p in parts:
        out = out.unionByName(p)
    return out


def held_out(id_col, remainder: int):
    """Whether the checksum of an id is set apart from training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == remainder, F.lit(False))
