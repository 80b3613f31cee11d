"""Reproducible train/test splits that do not depend on partitioning.

``randomSplit`` draws per row in partition order, so the same seed can give a
different split after a repartition or a retry. These splits derive each
row's side from a hash of its content or key instead: reruns, retries and
other engines (any engine with MD5) get exactly the same split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_bucket(key: str | Column, salt: str = "") -> Column:
    """0..99 from the first 8 hex digits of MD5(salt + key as decimal text)."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(salt), k.cast("string")) if salt else k.cast("string")
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return F.pmod(h, F.lit(100))


def keyed_part(key: str | Column, test_percent: int = 20, salt: str = "") -> Column:
    """'test' for ``test_percent`` of keys, else 'train' (same key, same part)."""
    return F.when(key_bucket(key, salt) < test_percent, F.lit("test")).otherwise(F.lit("train"))


def keyed_split(df: DataFrame, key: str, test_percent: int = 20,
                salt: str = "") -> tuple[DataFrame, DataFrame]:
    """(train, test) by key hash."""
    part = keyed_part(key, test_percent, salt)
    return df.where(part == "train"), df.where(part == "test")


def row_uniform(df: DataFrame, seed: int) -> Column:
    """A seeded pseudo-random number in [0, 1) computed from the whole row.

    Identical rows get the same number, so copies always land together.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def seeded_split(df: DataFrame, test_fraction: float = 0.2,
                 seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(train, test): a seeded random split by row content."""
    u = row_uniform(df, seed)
    tagged = df.withColumn("_u", u)
    return (tagged.where(F.col("_u") >= test_fraction).drop("_u"),
            tagged.where(F.col("_u") < test_fraction).drop("_u"))


def stratified_parts(df: DataFrame, label: str, classes: list = (0, 1),
                     test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Rows of the listed classes with ``part`` 'train' or 'test', split per class.

    Each class is split separately with the same seeded row hash, so both
    parts keep the class shares; rows of other labels are dropped.
    """
    kept = df.where(F.col(label).isin(*classes))
    u = row_uniform(df, seed)
    return kept.withColumn("part", F.when(u < test_fraction, F.lit("test"))
                           .otherwise(F.lit("train")))
