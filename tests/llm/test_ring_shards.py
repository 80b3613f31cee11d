"""Laws of the bounded-load ring."""

from __future__ import annotations

from collections import Counter

import numpy as np

from quarry.llm import ring_shards as rs


def test_every_row_has_one_gapless_slot(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = rs.document_shards(spark, odd_dir).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.select("doc_id").collect())
    by = {}
    for r in rows:
        by.setdefault(r.shard, []).append(r.slot)
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1 and len(by) == 24
    assert all(sorted(s) == list(range(len(s))) for s in by.values())


def test_odd_rows(spark):
    # Made-up rows: nulls, empty texts, a repeated row, an extra column.
    df = spark.createDataFrame([(1, "é", 0), (1, "é", 0), (None, None, 1), (None, "", 1), (2, None, 2)],
                               "doc_id long, text string, slot int")
    rows = rs.assign_shards(df, 2).collect()
    assert sorted((r.doc_id or -1, r.size) for r in rows) == [(-1, 8), (-1, 8), (1, 10), (1, 10), (2, 8)]
    assert sorted(Counter(r.shard for r in rows).values()) == [2, 3]
    assert rs.assign_shards(df.limit(0), 2).count() == 0


def test_headroom_limits_movement(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "cast(id AS string) AS text")
    for headroom, most in ((0.0, 0.35), (0.25, 0.2)):
        old, new = ({r.doc_id: r.shard for r in rs.assign_shards(docs, n, headroom).collect()}
                    for n in (10, 11))
        loads = Counter(old.values())
        assert max(loads.values()) <= np.ceil(2000 * (1 + headroom))
        moved = sum(old[k] != new[k] for k in old) / len(old)
        assert 1 / 22 < moved < most  # placing anew by a remainder would move ten in eleven
