"""What each filter removes from a corpus, in every order the filters could run in.

Five filters are judged on every document at once, so a document is reduced to
the set of filters it fails (a mask of five bits), and the results of all 120
orders follow from how many documents of a part have which mask.

Whether a text repeats an earlier document's depends on all files. They are
read as a stream of micro-batches, and the smallest id of each distinct text so
far is kept. When a smaller one arrives, what was counted for the earlier one is
taken back and it is counted as a repeat. Each batch only adds such changes to
the counters, so new files never need old ones read again.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import permutations

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import scratch_path, stored, table_path
from quarry.sources.files import missing_path
from quarry.streaming.reports import run_until_caught_up, stream_table

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"
TRAILING = bytes(range(0x80, 0xC0))  # all but the first byte of a UTF-8 character
NO_ID = 2**63 - 1  # rows without an id come after all others
COUNTED = ("part", "mask", "good", "toxic")
COUNTERS = "part string, mask int, good int, toxic int, rows long"
TEXTS = "digest binary, place long, " + COUNTERS


def failures(text: bytes) -> int:
    """The filters that a text fails by itself: too short, repetitive, shouting, or with symbols."""
    words = text.split()
    chars = len(text) - (0 if text.isascii() else len(text) - len(text.translate(None, TRAILING)))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * (len(text) - len(text.translate(None, CAPITALS))) > 2 * chars) << 2
            | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def _marks(stream):
    for batch in stream:
        texts = [t.as_py() for t in batch.column("text")]
        yield pa.record_batch([batch.column("doc_id"), batch.column("part"),
                               pa.array([sha256(t).digest() for t in texts], pa.binary()),
                               pa.array(map(failures, texts), pa.int32())], ["doc_id", "part", "digest", "mask"])


class AuditCounters:
    """The documents of every part by the filters they fail, in a folder that all executors share.

    Batch ``n`` writes two things under its number, and again if it is repeated
    after a stop: ``texts``, its rows with the smallest id of their text so far,
    and ``counters``, what it changes in the counts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema + ", batch long").parquet(f"{self.path}/{table}")
        except AnalysisException as error:
            if not missing_path(error):
                raise
            return self.spark.createDataFrame([], schema + ", batch long")

    def add(self, marks: DataFrame, batch: int) -> None:
        """Count the rows of a batch; take back what a smaller id of a text turns into repeats."""
        new = marks.groupBy("digest").agg(F.min("place").alias("new"))
        held = stored(self._read("texts", TEXTS).where(F.col("batch") < batch).join(new, "digest").drop("batch", "new"), "held_texts")
        old = held.groupBy("digest").agg(F.min("place").alias("old"))
        # Stored, so that a text with a third of all rows can be split in the joins.
        least = stored(new.join(old, "digest", "left").select("digest", F.least("new", "old").alias("least"), "old"), "least")
        placed = marks.join(least.drop("old"), "digest")
        first = placed.where("place = least").groupBy("digest", "place", *COUNTED).agg(F.count(F.lit(1)).alias("rows"))
        first.write.mode("overwrite").parquet(f"{self.path}/texts/batch={batch}")

        repeated = F.col("mask").bitwiseOR(F.lit(REPEATED))
        came = placed.withColumn("mask", F.when(F.col("place") > F.col("least"), repeated).otherwise(F.col("mask"))).withColumn("rows", F.lit(1))
        gone = held.join(least.where("least < old"), "digest").where("place = old")
        changes = (came.select(*COUNTED, "rows").unionByName(gone.select(*COUNTED, (-F.col("rows")).alias("rows")))
                   .unionByName(gone.withColumn("mask", repeated).select(*COUNTED, "rows")))
        (changes.groupBy(*COUNTED).agg(F.sum("rows").alias("rows")).where("rows <> 0")
         .write.mode("overwrite").parquet(f"{self.path}/counters/batch={batch}"))

    def read(self) -> DataFrame:
        """``part``, ``mask`` of failed filters, ``good``, ``toxic`` and their ``rows``."""
        return self._read("counters", COUNTERS).groupBy(*COUNTED).agg(F.sum("rows").alias("rows")).where("rows <> 0")


def update_counters(docs: DataFrame, labels: DataFrame, work_dir: str) -> DataFrame:
    """Bring the counters up to date with all files of a stream of documents.

    ``docs`` is a stream with ``doc_id``, ``text`` and the ``part`` to count
    by; ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0/1). Progress,
    the smallest ids and the counters are kept in ``work_dir``: a later call
    reads only new files, and a stopped one goes on where it was.
    """
    flags = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("of")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("part").cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    counters = AuditCounters(docs.sparkSession, work_dir)

    def add(batch: DataFrame, number: int) -> None:
        marks = (batch.mapInArrow(_marks, "doc_id long, part string, digest binary, mask int")
                 .join(flags, F.col("doc_id") == F.col("of"), "left").na.fill(0, ["good", "toxic"])
                 .select("digest", F.coalesce("doc_id", F.lit(NO_ID)).alias("place"), *COUNTED))
        counters.add(stored(marks, "marks"), number)
    run_until_caught_up(texts.writeStream.foreachBatch(add).option("checkpointLocation", f"{work_dir}/progress")
                        .trigger(availableNow=True).start())
    return counters.read()


def filter_orders(counters: DataFrame) -> DataFrame:
    """What every step of every order removes: see :func:`audit_filters`."""
    def effect(order, step, mask):
        bit, before = 1 << FILTERS.index(order[step]), sum(1 << FILTERS.index(f) for f in order[:step])
        fails, gone = mask & bit > 0, mask & before > 0
        # Of a document's failed filters, each comes first in an equal number of orders.
        return ("".join(order), step + 1, mask, int(not gone and not fails), int(fails and not gone), int(fails and gone),
                int(mask == bit), 120 // mask.bit_count() if fails else 0)
    table = counters.sparkSession.createDataFrame(
        [effect(o, s, m) for o in permutations(FILTERS) for s in range(5) for m in range(32)],
        "filter_order string, step int, mask int, kept int, removed int, redundant int, unique_fails int, shapley int")
    of_mask = counters.groupBy("part", "mask").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.col("good")).alias("good"),
        F.sum(F.col("rows") * F.col("toxic")).alias("toxic"))
    total = lambda effect, rows="rows": F.sum(F.col(effect) * F.col(rows))
    return of_mask.join(F.broadcast(table), "mask").groupBy("part", "filter_order", "step").agg(
        *[total(c).alias(c) for c in ("kept", "removed", "redundant", "unique_fails")],
        total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost"), total("shapley").alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, work_dir: str) -> DataFrame:
    """Effect of five document filters, for every part, order and step.

    A document fails A with under 200 words, B if under half its words are
    distinct, C if over 2 % of its characters are capitals, D if it holds a
    symbol of ``#$%&*|``, and E if a document with a smaller id has the same text.

    Returns ``part``, ``filter_order`` (such as ``BADCE``), ``step`` (1 to 5),
    the documents ``kept`` after the step, ``removed`` by it, ``redundant`` (that
    fail its filter but were gone), ``unique_fails`` (that fail no other),
    ``good_lost`` and ``toxic_lost`` (removed ones with such a label), and
    ``shapley`` (what its filter removes, summed over all orders).

    Null texts and parts count as empty; rows without an id come after all
    others, and rows that share the smallest id of a text don't repeat each other.
    A stream without rows gives no rows. Other columns are not read.
    """
    return filter_orders(update_counters(docs, labels, work_dir))


def document_filter_audit(spark: SparkSession, data_dir: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """Effect of the filters on the documents of every source, from all their files."""
    docs = stream_table(spark, table_path(data_dir, "documents"), max_bytes_per_trigger=batch_bytes)
    return audit_filters(docs.withColumn("part", F.col("source")), spark.read.parquet(table_path(data_dir, "labels")),
                         scratch_path(spark, "filter_audit"))


FILTER_AUDIT_SQL = r"""
WITH d AS (
  SELECT doc_id, coalesce(text, '') AS text, coalesce(source, '') AS part,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
         coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic
  FROM documents LEFT JOIN (SELECT doc_id, max(quality) AS quality, max(toxic) AS toxic FROM labels GROUP BY 1) USING (doc_id)),
f AS (
  SELECT part, good, toxic, concat(
    CASE WHEN len(words) < 200 THEN 'A' END, CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' END,
    CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text) THEN 'C' END,
    CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' END,
    CASE WHEN doc_id > min(doc_id) OVER same OR (doc_id IS NULL AND min(doc_id) OVER same IS NOT NULL) THEN 'E' END) AS failed
  FROM d WINDOW same AS (PARTITION BY text)),
g AS (SELECT part, good, toxic, failed, count(*) AS n FROM f GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
  SELECT a.x || b.x || c.x || d.x || e.x AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT filter_order, unnest(range(1, 6)) AS step FROM orders),
r AS (
  SELECT part, filter_order, step, good, toxic, n, length(failed) AS fails, contains(failed, filter_order[step]) AS hit,
         length(translate(failed, filter_order[:step - 1], '')) < length(failed) AS gone
  FROM g, steps),
a AS (
  SELECT part, filter_order, step, sum(CASE WHEN NOT hit AND NOT gone THEN n ELSE 0 END) AS kept,
         sum(CASE WHEN hit AND NOT gone THEN n ELSE 0 END) AS removed, sum(CASE WHEN hit AND gone THEN n ELSE 0 END) AS redundant,
         sum(CASE WHEN hit AND fails = 1 THEN n ELSE 0 END) AS unique_fails,
         sum(CASE WHEN hit AND NOT gone AND good THEN n ELSE 0 END) AS good_lost,
         sum(CASE WHEN hit AND NOT gone AND toxic THEN n ELSE 0 END) AS toxic_lost
  FROM r GROUP BY part, filter_order, step)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, COLUMNS('kept|removed|redundant|unique_fails|_lost')::BIGINT,
       CAST(sum(removed) OVER (PARTITION BY part, filter_order[step]) AS BIGINT) AS shapley
FROM a
"""
