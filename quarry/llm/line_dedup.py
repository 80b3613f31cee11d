"""Lines that many documents have, kept in one of them only; reversible.

An index on shared storage keeps, for every line, the documents that hold it.
Each batch of documents or removals only adds files to it:

* ``references``: which document holds which line, by a 128-bit digest;
* ``removed``: ids of documents taken out again;
* ``counts``: the exact number of documents of each repeated line that the
  batch touched, and the largest id among them;
* ``filters``: a cuckoo filter for each shard of the lines, holding those that
  enough documents have. Unlike a Bloom filter it can forget a line again.

Most lines occur once. The filters find the few that may have to go with two
bytes of memory for each repeated line, and only these meet the exact counts, so
a false hit of a filter costs time but no line.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import identified, mixed
from quarry.session import scratch_path, stored, table_path
from quarry.sources.files import missing_path

SLOTS = 4
FULL = 0.85
PART_LINES = 2_000_000  # of a shard that one task looks up


class CuckooFilter:
    """A set of 64-bit hashes with 16 bits each: no false misses, few false hits, deletions.

    Every hash has two possible buckets of four slots, and either follows from
    the other and the stored 16 bits. A full bucket passes one of its entries
    on to that entry's other bucket.
    """

    def __init__(self, table: bytes | int):
        """From the bytes of a filter, or an empty one with room for a number of hashes."""
        if isinstance(table, int):
            buckets = 1 << max(int(np.ceil(np.log2(max(table, 1) / FULL / SLOTS))), 0)
            self.table = np.zeros((buckets, SLOTS), "<u2")
        else:
            self.table = np.frombuffer(table, "<u2").reshape(-1, SLOTS).copy()

    def _places(self, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mark = np.maximum(h & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)
        return mark, (h >> np.uint64(16)).astype(np.int64) & (len(self.table) - 1)

    def _other(self, mark: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ (mixed(mark.astype(np.uint64)).astype(np.int64) & (len(self.table) - 1))

    def has(self, h: np.ndarray) -> np.ndarray:
        """Which hashes may be in the set; all that are."""
        mark, at = self._places(h)
        return ((self.table[at] == mark[:, None]) | (self.table[self._other(mark, at)] == mark[:, None])).any(1)

    def _settle(self, mark: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Fill free slots; tells which entries found none in their bucket."""
        order = np.argsort(at, kind="stable")
        new = np.ones(len(at), bool)
        new[1:] = np.diff(at[order]) > 0
        start = np.flatnonzero(new)
        turn = np.empty(len(at), np.int64)
        turn[order] = np.arange(len(at)) - np.repeat(start, np.diff(np.append(start, len(at))))
        free = self.table[at] == 0
        mine = free & (np.cumsum(free, 1) == turn[:, None] + 1)
        row, slot = np.nonzero(mine)
        self.table[at[row], slot] = mark[row]
        return ~mine.any(1)

    def add(self, h: np.ndarray) -> bool:
        """Enter distinct hashes; False if there is no room for them all."""
        mark, at = self._places(h)
        left = self._settle(mark, at)
        mark, at = mark[left], self._other(mark[left], at[left])
        for turn in range(2000):
            left = self._settle(mark, at)
            mark, at = mark[left], at[left]
            if not len(mark):
                return True
            first = np.unique(at, return_index=True)[1]
            slot = (turn + mark[first]) % SLOTS
            mark[first], self.table[at[first], slot] = self.table[at[first], slot], mark[first]
            at[first] = self._other(mark[first], at[first])
        return False

    def discard(self, h: np.ndarray) -> None:
        """Remove hashes that were entered."""
        for mark, at in zip(*self._places(h)):
            for bucket in (at, self._other(np.array([mark]), np.array([at]))[0]):
                slot = np.flatnonzero(self.table[bucket] == mark)
                if len(slot):
                    self.table[bucket, slot[0]] = 0
                    break


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """Digest of a line without outer white space and case of A-Z; None for a short one."""
    line = line.strip().lower()
    if len(line) < least_chars or not line.isascii() and len(line.decode(errors="replace")) < least_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def _hashes(keys: pa.Array) -> np.ndarray:
    """The last 8 bytes of each digest; its shard comes from the first ones."""
    return np.frombuffer(b"".join(keys.to_pylist()), "<u8")[1::2]


class LineIndex:
    """Which documents hold which lines, in a folder that all executors share.

    Lines of ``least_chars`` characters or more that ``least_docs`` documents
    have are repeated lines. The three settings stay the same for one folder.
    Batches are numbered; a batch that was stopped is written again under its number.
    """

    def __init__(self, spark: SparkSession, path: str, least_docs: int = 3, least_chars: int = 20, shards: int = 256):
        self.spark, self.path, self.shards = spark, path.rstrip("/"), shards
        self.least_docs, self.least_chars = least_docs, least_chars

    def _read(self, table: str, schema: str, before: int | None = None) -> DataFrame:
        """All rows of a table with their ``batch``; only of earlier batches if asked."""
        try:
            rows = self.spark.read.schema(schema + ", batch int").parquet(f"{self.path}/{table}")
        except AnalysisException as error:
            if not missing_path(error):
                raise
            rows = self.spark.createDataFrame([], schema + ", batch int")
        return rows if before is None else rows.where(F.col("batch") < before)

    def _write(self, rows: DataFrame, table: str, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{table}/batch={batch}")

    def references(self, before: int | None = None) -> DataFrame:
        """``shard``, ``key``, ``doc_id`` of all lines of documents that are in the index."""
        rows = self._read("references", "shard int, key binary, doc_id long", before)
        gone = self._read("removed", "doc_id long", before).groupBy("doc_id").agg(F.max("batch").alias("gone"))
        return rows.join(gone, "doc_id", "left").where("gone IS NULL OR batch > gone").drop("gone", "batch")

    def repeated(self, before: int | None = None) -> DataFrame:
        """``shard``, ``key``, ``docs``, ``last``: repeated lines, their documents, and the largest id."""
        rows = self._read("counts", "shard int, key binary, docs long, last long", before)
        return (rows.groupBy("shard", "key").agg(F.max_by(F.struct("docs", "last"), "batch").alias("now"))
                .select("shard", "key", "now.*").where(F.col("docs") >= self.least_docs))

    def filters(self, before: int | None = None) -> DataFrame:
        """The newest ``filter`` of each ``shard``."""
        rows = self._read("filters", "shard int, filter binary", before)
        return rows.groupBy("shard").agg(F.max_by("filter", "batch").alias("filter"))

    def add(self, docs: DataFrame, batch: int, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Enter documents. Rows without an id are not counted; rows that share an id are one document."""
        least, shards = self.least_chars, self.shards

        def keys(stream):
            for rows in stream:
                ids, found = [], []
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text")):
                    new = {line_key(line, least) for line in text.as_py().split(b"\n")} - {None}
                    ids += [doc_id] * len(new)
                    found += new
                    if len(found) > 100_000:
                        yield entered(ids, found)
                        ids, found = [], []
                yield entered(ids, found)

        def entered(ids, found):
            shard = np.frombuffer(b"".join(found), "<u8")[::2] % np.uint64(shards)
            return pa.record_batch([pa.array(shard.astype(np.int32)), pa.array(found, pa.binary()), pa.array(ids, pa.int64())],
                                   ["shard", "key", "doc_id"])
        rows = (identified(docs, id_col, text_col).where("doc_id IS NOT NULL")
                .mapInArrow(keys, "shard int, key binary, doc_id long").distinct())
        self._write(rows, "references", batch)
        written = self._read("references", "shard int, key binary, doc_id long").where(F.col("batch") == batch)
        self._recount(written.select("shard", "key"), batch)

    def remove(self, ids: DataFrame, batch: int) -> None:
        """Take documents out again, by their ``doc_id``."""
        ids = ids.select(F.col("doc_id").cast("long").alias("doc_id")).dropna().distinct()
        touched = stored(self.references(batch).join(ids, "doc_id", "left_semi").select("shard", "key"), "removed_lines")
        self._write(ids, "removed", batch)
        self._recount(touched, batch)

    def _recount(self, touched: DataFrame, batch: int) -> None:
        """Count the lines of a batch exactly and bring the filters in line."""
        known, rows = self.repeated(batch), self.references()
        if batch > 0:  # otherwise all lines are touched
            rows = rows.join(touched.distinct(), ["shard", "key"], "left_semi")
        now = rows.groupBy("shard", "key").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("last"))
        gone = known.join(touched.distinct(), ["shard", "key"], "left_semi").select(
            "shard", "key", F.lit(0).cast("long").alias("docs"), F.lit(None).cast("long").alias("last"))
        counts = now.where(F.col("docs") >= self.least_docs).unionByName(gone).groupBy("shard", "key").agg(
            F.max("docs").alias("docs"), F.max("last").alias("last"))
        self._write(counts, "counts", batch)
        counts = self._read("counts", "shard int, key binary, docs long, last long").where(F.col("batch") == batch)

        # What the filters have to learn or forget; a shard without enough room gets all its lines anew.
        repeated = F.col("docs") >= self.least_docs
        change = (counts.join(known.select("shard", "key", F.lit(True).alias("held")), ["shard", "key"], "left")
                  .select("shard", "key", repeated.alias("add"), F.coalesce("held", F.lit(False)).alias("held"))
                  .where("add <> held").select("shard", "key", "add"))
        filters = self.filters(batch)
        lines = self.repeated().groupBy("shard").agg(F.count(F.lit(1)).alias("lines"))
        room = F.coalesce(F.octet_length("filter") / 2 * FULL, F.lit(0))
        sizes = stored(lines.join(filters, "shard", "left").select("shard", "lines", (room < F.col("lines")).alias("anew")), "shards")
        anew = sizes.where("anew")
        whole = self.repeated().join(anew, "shard").select("shard", "key", F.lit(True).alias("add"), "lines")
        change = change.join(anew, "shard", "left_anti").withColumn("lines", F.lit(0).cast("long"))
        old = filters.join(anew, "shard", "left_anti").join(change.select("shard").distinct(), "shard", "left_semi")
        rows = whole.unionByName(change).withColumn("filter", F.lit(None).cast("binary")).unionByName(
            old.select("shard", F.lit(None).cast("binary").alias("key"), F.lit(None).cast("boolean").alias("add"),
                       F.lit(0).cast("long").alias("lines"), "filter"))
        dealt = rows.repartition("shard").sortWithinPartitions("shard", F.col("filter").isNull())
        self._write(dealt.mapInArrow(_updated, "shard int, filter binary"), "filters", batch)

    def surplus(self) -> DataFrame:
        """``doc_id`` and ``keys``: the repeated lines of every document that a larger id keeps."""
        # A line that very many documents have makes its shard large; several tasks share it then.
        rows = self.references()
        parts = stored(rows.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / PART_LINES).cast("int").alias("parts")), "shard_parts")
        filters = self.filters().join(parts, "shard").select(
            "shard", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.lit(None).cast("binary").alias("key"),
            F.lit(None).cast("long").alias("doc_id"), "filter")
        rows = rows.join(F.broadcast(parts), "shard").select(  # one row for each shard
            "shard", F.expr("int(pmod(xxhash64(doc_id), parts))").alias("part"), "key", "doc_id",
            F.lit(None).cast("binary").alias("filter"))
        dealt = filters.unionByName(rows).repartition("shard", "part").sortWithinPartitions("shard", "part", F.col("filter").isNull())
        likely = dealt.mapInArrow(_likely, "shard int, key binary, doc_id long")
        return (likely.join(stored(self.repeated(), "repeated_lines"), ["shard", "key"]).where("doc_id < last")
                .groupBy("doc_id").agg(F.collect_list("key").alias("keys")))

    def clean(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Documents of the index without the repeated lines that another one keeps.

        Returns ``doc_id``, ``text``, ``n_lines`` (before) and ``n_dropped`` for
        every row. A null or empty text is one empty line. Rows without an id
        and documents that were never added stay whole.
        """
        least = self.least_chars

        def run(stream):
            for rows in stream:
                texts, before, dropped = [], [], []
                for text, keys in zip(rows.column("text"), rows.column("keys")):
                    lines, gone = text.as_py().split(b"\n"), set(keys.as_py() or ())
                    left = [x for x in lines if line_key(x, least) not in gone] if gone else lines
                    texts.append(b"\n".join(left))
                    before.append(len(lines))
                    dropped.append(len(lines) - len(left))
                yield pa.record_batch([rows.column("doc_id"), pa.array(texts, pa.binary()), pa.array(before, pa.int64()),
                                       pa.array(dropped, pa.int64())], ["doc_id", "text", "n_lines", "n_dropped"])
        surplus = stored(self.surplus(), "surplus_lines")
        return (identified(docs, id_col, text_col).join(surplus, "doc_id", "left").select("doc_id", "text", "keys")
                .mapInArrow(run, "doc_id long, text binary, n_lines long, n_dropped long")
                .withColumn("text", F.col("text").cast("string")))


def _runs(stream):
    """Shard, its filter if one was sent, and the rows of each run of one shard in sorted batches."""
    for batch in stream:
        shard = batch.column("shard").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
        for i, j in zip(edges, edges[1:]):
            if j > i:
                rows = batch.slice(i, j - i)
                sent = [f for f in rows.column("filter").drop_null().to_pylist()]
                yield int(shard[i]), sent[0] if sent else None, rows.filter(rows.column("key").is_valid())


def _updated(stream):
    """New filters of the shards of a task."""
    shard = one = None
    for of, sent, rows in _runs(stream):
        if of != shard:
            if one:
                yield _filter_row(shard, one)
            shard, one = of, CuckooFilter(sent if sent is not None else rows.column("lines")[0].as_py() * 2)
        h, add = _hashes(rows.column("key")), rows.column("add").to_numpy(zero_copy_only=False).astype(bool)
        one.discard(h[~add])
        if not one.add(h[add]):
            raise RuntimeError(f"the line filter of shard {shard} is full")
    if one:
        yield _filter_row(shard, one)


def _filter_row(shard: int, one: CuckooFilter) -> pa.RecordBatch:
    return pa.record_batch([pa.array([shard], pa.int32()), pa.array([one.table.tobytes()], pa.binary())], ["shard", "filter"])


def _likely(stream):
    """References whose line passes the filter of its shard; a shard without one has no repeated lines."""
    shard = one = None
    for of, sent, rows in _runs(stream):
        if of != shard or sent is not None:
            shard, one = of, CuckooFilter(sent) if sent is not None else None
        if one and rows.num_rows:
            yield rows.filter(pa.array(one.has(_hashes(rows.column("key"))))).select(["shard", "key", "doc_id"])


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document keeps, and the digest of what is left, through a new index."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    index = LineIndex(spark, scratch_path(spark, "line_index"))
    index.add(docs, 0)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


LINE_DEDUP_SQL = r"""
WITH l AS (SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
                  generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place,
                  row FROM (SELECT *, row_number() OVER () AS row FROM documents)),
k AS (SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM l),
c AS (SELECT key, max(doc_id) AS last FROM k WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
m AS (SELECT k.*, coalesce(doc_id < last, false) AS gone FROM k LEFT JOIN c USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM m GROUP BY row, doc_id
"""
