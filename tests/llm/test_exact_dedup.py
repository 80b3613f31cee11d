"""Exact de-duplication against reference SQL and over several batches."""

from __future__ import annotations

import pytest

from oracle import assert_same
from quarry.llm import exact_dedup as ed


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(ed.exact_duplicates(spark, data_dir), ed.EXACT_DUPLICATES_SQL, data_dir)


def test_later_batches_meet_the_index(spark, tmp_out):
    schema = "doc_id long, text string, digest string"
    # Made-up rows: white space variants, nulls, a repeated row, an extra column.
    first = spark.createDataFrame([(4, "a b", "x"), (2, "ab", "x"), (3, "a  b", "x"), (7, None, "x"),
                                   (6, "\t", "x"), (9, "c", "x"), (9, "c", "x")], schema)
    index = ed.DigestIndex(spark, f"{tmp_out}/index", buckets=4)
    found = lambda df: sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect())
    want = [(2, 3, 3, False), (3, 3, 3, True), (4, 3, 3, False), (6, 6, 2, True), (7, 6, 2, False),
            (9, 9, 2, False), (9, 9, 2, True)]
    assert found(ed.deduplicate(first, index)) == want
    again = ed.DigestIndex(spark, f"{tmp_out}/index", buckets=4)  # as a later session would open it
    assert found(ed.deduplicate(first, again)) == want
    second = spark.createDataFrame([(1, "a\nb  ", "x"), (10, "new", "x"), (None, "un named", "x")], schema)
    assert {(r.doc_id, r.keep_id, r.kept) for r in ed.deduplicate(second, again).collect()} == {
        (1, 3, False), (10, 10, True), (None, None, True)}
    assert again.table().count() == 5
    assert ed.deduplicate(first.limit(0), again).count() == 0
