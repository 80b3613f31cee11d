"""Exact de-duplication against a persistent index of text digests.

The index is a table with one row per distinct text, bucketed and sorted by
digest, so a new batch is compared with it by a sort-merge anti-join that does
not shuffle the index, and only unseen digests are appended. Texts themselves
never move: a document is reduced to its digest and length in the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path, stored, table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without ASCII white space; empty for null."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE, "")


class DigestIndex:
    """The stored digests of all texts seen so far: ``digest``, ``keep_id``.

    ``path`` is a folder that all executors share. An index found there is
    continued, also by a later session; ``buckets`` must then stay the same.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        self.spark, self.buckets = spark, buckets
        self.name = f"digests_{uuid.uuid4().hex}"
        where = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{where}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Add digests that the index lacks; one file per bucket and batch."""
        (rows.select("digest", "keep_id").repartition(self.buckets, "digest")
         .write.insertInto(self.name))
        self.spark.catalog.refreshTable(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Enter a batch of documents into the index and tell which of them stay.

    Texts are equal when they are identical without ASCII white space; null
    counts as empty. Of equal new texts, the row with the most code points in
    its original text stays, then the smallest id (nulls last); of rows equal
    in both, one. A text that the index already holds keeps its earlier row, so
    entering the same batch again gives the same answer.

    Returns every row: ``doc_id``, ``keep_id``, ``group_size`` (rows of this
    batch with the text), ``kept``, ``digest``.
    """
    text = F.col(text_col)
    rows = stored(docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.unhex(F.sha2(normalised(text), 256)).alias("digest"),
        F.coalesce(F.char_length(text.cast("string")), F.lit(0)).alias("chars"),
        F.monotonically_increasing_id().alias("row")), "digests")
    order = F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"),
                     "doc_id", "row")
    groups = stored(rows.groupBy("digest").agg(F.min(order).alias("best"),
                                               F.count(F.lit(1)).alias("group_size")), "groups")
    index.append(groups.join(index.table().hint("merge"), "digest", "left_anti")
                 .select("digest", F.col("best.doc_id").alias("keep_id")))
    # Stored, so that a text with a third of all rows can be split in the last join.
    verdicts = stored(groups.join(index.table().hint("merge"), "digest").select(
        "digest", "keep_id", "group_size", F.col("best.row").alias("best_row")), "verdicts")
    return rows.join(verdicts, "digest").select(
        "doc_id", "keep_id", "group_size",
        ((F.col("row") == F.col("best_row")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "digest")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal text that stays, through a new index."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = deduplicate(docs, DigestIndex(spark, scratch_path(spark, "digest_index")))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
  FROM documents),
r AS (
  SELECT *, first_value(doc_id) OVER best AS keep_id, row_number() OVER best AS place,
         count(*) OVER (PARTITION BY text_sha256) AS group_size
  FROM d WINDOW best AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id NULLS LAST))
SELECT doc_id, keep_id, group_size, place = 1 AS kept, text_sha256 FROM r
"""
