"""Repeated lines against reference SQL, and the index over batches and removals."""

from __future__ import annotations

import numpy as np
import pytest

from oracle import assert_same
from quarry.llm import line_dedup as ld


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(ld.document_lines(spark, data_dir), ld.LINE_DEDUP_SQL, data_dir)


def test_batches_and_removals_give_what_one_load_would(spark, tmp_out):
    # Made-up rows: shared lines in other case and padding, repeats within a text, nulls, an extra column.
    line = lambda i: f"shared line number {i:05d}"
    texts = {i: "\n".join([line(i % 7), f"  {line(i % 5).upper()}\t", line(i % 7), "short", f"only in document {i:06d}"])
             for i in range(60)} | {60: None, 61: "", 62: "\n\n", None: line(1)}
    docs = lambda ids: spark.createDataFrame([(i, texts[i], b"x") for i in ids], "doc_id long, text string, key binary")

    def expected(ids):
        holders = {}
        for i in ids:
            for x in (texts[i] or "").split("\n") if i is not None else ():
                if len(x.strip()) >= 20:
                    holders.setdefault(x.strip().lower(), set()).add(i)
        stay = lambda i, x: i is None or len(h := holders.get(x.strip().lower(), ())) < 3 or i == max(h)
        return {i: "\n".join(x for x in (texts[i] or "").split("\n") if stay(i, x)) for i in ids}
    index = ld.LineIndex(spark, f"{tmp_out}/lines", shards=4)
    cleaned = lambda ids: {r.doc_id: r.text for r in index.clean(docs(ids)).collect()}
    first = [*range(8), 60, 61, 62, None]
    index.add(docs(first), 0)
    assert cleaned(first) == expected(first)
    index.add(docs(range(8, 60)), 1)
    assert cleaned(texts) == expected(texts)
    gone = [i for i in range(60) if i > 40 or i % 5 < 3]
    index.remove(docs(gone), 2)
    left = [i for i in texts if i not in gone]
    assert cleaned(left) == expected(left)
    index.remove(docs([i for i in left if i]), 3)
    assert index.repeated().count() == 0
    index.add(docs(range(60)), 4)
    assert cleaned(texts) == expected(texts)
    empty = ld.LineIndex(spark, f"{tmp_out}/empty")
    empty.add(docs([]), 0)
    assert cleaned([]) == {} and empty.clean(docs([5])).first().n_dropped == 0


def test_filter_misses_nothing_and_forgets():
    rng = np.random.default_rng(1)
    h = rng.integers(0, 2**64, 200_000, np.uint64)
    one = ld.CuckooFilter(100_000)
    assert all(one.add(part) for part in np.split(h[:100_000], 10))
    assert one.has(h[:100_000]).all() and one.has(h[100_000:]).mean() < 0.001
    one.discard(h[:5_000])
    assert one.has(h[5_000:100_000]).all() and one.has(h[:5_000]).mean() < 0.01
    again = ld.CuckooFilter(one.table.tobytes())
    assert again.add(h[:5_000]) and again.has(h[:100_000]).all()
    assert not ld.CuckooFilter(10).add(h[:1000])
