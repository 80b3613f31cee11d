"""The filter audit against reference SQL, at once and file by file."""

from __future__ import annotations

import pytest

from oracle import assert_same, duckdb_connection, spark_rows
from quarry.llm import filter_audit as fa
from quarry.streaming.reports import stream_table


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(fa.document_filter_audit(spark, data_dir), fa.FILTER_AUDIT_SQL, data_dir)


def test_smaller_ids_take_back_earlier_counts(spark, tmp_out):
    # Made-up rows: one text arrives under ever smaller ids, with ties, nulls and an extra column.
    long = " ".join(f"w{i}" for i in range(300))
    files = [[(9, long, "a", 0), (8, "x", "b", 0), (None, long, "a", 0)], [(7, long, "b", 0), (9, long, "c", 0)],
             [(7, long, None, 0), (3, long.upper(), "a", 0), (1, "x", "b", 0)], [(2, long, "a", 0), (2, long, "b", 0), (4, None, "a", 0)]]
    labels = spark.createDataFrame([(9, 1, 0), (2, 1, 1), (8, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    labels.coalesce(1).write.parquet(f"{tmp_out}/labels.parquet")
    for i, rows in enumerate(files):
        part = spark.createDataFrame(rows, "doc_id long, text string, source string, mask int")
        part.coalesce(1).write.mode("append").parquet(f"{tmp_out}/documents.parquet")
        stream = stream_table(spark, f"{tmp_out}/documents.parquet", max_files_per_trigger=1)
        got = fa.audit_filters(stream.selectExpr("*", "source AS part"), labels, f"{tmp_out}/audit")
        con = duckdb_connection(tmp_out + "/none")
        for name in ("documents", "labels"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tmp_out}/{name}.parquet/*.parquet'")
        want = sorted(con.execute(fa.FILTER_AUDIT_SQL).fetchall())
        assert spark_rows(got) == want, f"after file {i}"


def test_failures_of_texts():
    assert fa.failures(b"") == 1
    assert fa.failures(("é" * 49 + "A").encode()) == 1 and fa.failures(("é" * 48 + "A").encode()) == 5
    assert fa.failures(b"a " * 200) == 2 and fa.failures(b"a b c d $") == 9
