"""Shards of equal size from a consistent-hash ring with bounded loads.

Shards own many points (virtual nodes) on a ring. A document belongs to the
next point clockwise from the hash of its id; where that shard is full, it goes
on to the next one that is not. The ring is cut into a fixed number of cells,
and the walk is planned on the documents per cell, a table of bounded size, so
placing a document takes one rank within its cell and one broadcast join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from quarry.session import stored, table_path

CELL_BITS = 14


def ring_points(spark: SparkSession, shards: int, points_per_shard: int) -> tuple[np.ndarray, np.ndarray]:
    """Cell and shard of every point, clockwise. A shard's points depend on its number alone."""
    points = (spark.range(shards * points_per_shard)
              .select((F.col("id") % shards).alias("shard"), F.floor(F.col("id") / shards).alias("point"))
              .select("shard", _cell(F.xxhash64(F.lit("shard"), "shard", "point")).alias("cell"))
              .orderBy("cell", "shard").collect())
    return np.array([p.cell for p in points]), np.array([p.shard for p in points])


def _cell(position):
    return F.shiftrightunsigned(position, 64 - CELL_BITS)


def capacities(rows: int, shards: int, headroom: float) -> np.ndarray:
    """Rows that each shard may hold: its share, and ``headroom`` times that more."""
    share = np.full(shards, rows // shards)
    share[:rows % shards] += 1
    return share + np.floor(share * headroom).astype(np.int64)


def plan_walk(counts: dict[int, int], cells: np.ndarray, owners: np.ndarray,
              room: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Where each cell's documents go: (cell, first rank, end rank, shard, first slot).

    All documents ask the next shard clockwise that isn't full; a shard takes
    them cell by cell until it is full, and the rest ask again. A round that
    leaves anything over fills a shard, so there are at most as many rounds as
    shards.
    """
    room, used, out = room.copy(), np.zeros(len(room), np.int64), []
    asking = [(cell, 0, n) for cell, n in sorted(counts.items())]
    while asking:
        free = room[owners] > 0
        at, who = cells[free], owners[free]
        place = np.searchsorted(at, [a[0] for a in asking], side="left") % len(at)
        left = []
        for (cell, start, end), shard in zip(asking, who[place].tolist()):
            taken = min(end - start, int(room[shard]))
            if taken:
                out.append((cell, start, start + taken, shard, int(used[shard])))
                room[shard] -= taken
                used[shard] += taken
            if start + taken < end:
                left.append((cell, start + taken, end))
        asking = left
    return out


def assign_shards(docs: DataFrame, shards: int, headroom: float = 0.0, points_per_shard: int = 128,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards.

    Without headroom, row counts of shards differ by one at most. With some,
    fewer documents overflow and so fewer move when a shard is added. Returns
    ``doc_id``, ``size`` (UTF-8 bytes of the text, none for null, plus 8 for the
    id), ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard,
    gapless from 0. Ties within a cell are broken by id and text; a row without
    an id is placed by its text. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = stored(narrow.withColumn("position", F.xxhash64(F.coalesce("doc_id", "text_crc32")))
                    .withColumn("cell", _cell(F.col("position"))), "ring")
    counts = {r.cell: r["count"] for r in placed.groupBy("cell").count().collect()}
    spark = docs.sparkSession
    walk = plan_walk(counts, *ring_points(spark, shards, points_per_shard),
                     capacities(sum(counts.values()), shards, headroom))
    steps = spark.createDataFrame(
        walk, "cell long, first long, end long, shard int, first_slot long")
    order = Window.partitionBy("cell").orderBy("position", "doc_id", "text_crc32", "size")
    ranked = placed.withColumn("rank", F.row_number().over(order) - F.lit(1))
    # At most one row per cell, and one more for each shard that fills up within it.
    return (ranked.join(F.broadcast(steps), "cell").where("rank >= first AND rank < end")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    placed = assign_shards(spark.read.parquet(table_path(data_dir, "documents")), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
