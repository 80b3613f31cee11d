"""Source divergence against reference SQL and on rows with gaps."""

from __future__ import annotations

import pytest

from oracle import assert_same, duckdb_connection, spark_rows
from quarry.llm import source_divergence as sd


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(sd.document_divergence(spark, data_dir), sd.SOURCE_DIVERGENCE_SQL, data_dir)


def test_gaps_copies_and_rare_words(spark, tmp_out):
    # Made-up rows: copies within and across sources, nulls, a source without words, a lone one.
    rows = ([("Alpha beta beta", "en", "a", 1)] * 3 + [("Alpha beta beta", "en", "b", 1)] * 2
            + [("alpha gamma-ÉTÉ", "en", "b", 1), ("gamma " * 400_000, "en", "c", 1), (None, "en", "d", 1),
               ("1 2 3", None, None, 1), ("", None, "x", 1), ("solo solo", "fr", "a", 1)])
    docs = spark.createDataFrame(rows, "text string, lang string, source string, word int")
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    sql = sd.SOURCE_DIVERGENCE_SQL.replace(">= 30", ">= 2")
    con = duckdb_connection(tmp_out)
    con.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{tmp_out}/documents.parquet/*.parquet'")
    want = sorted(con.execute(sql).fetchall())
    got = spark_rows(sd.source_divergence(docs, least_docs=2))
    assert got == want
    assert {r[1] for r in got if r[0] == "en"} == set("abcd")
    assert [r for r in got if r[0] == ""] == [("", "", "pair", "x", 0, 1), ("", "x", "pair", "", 0, 1)]
    assert sd.source_divergence(docs.limit(0)).count() == 0


def test_words_of_slices_are_those_of_the_whole_text():
    text = ("Ein Übermaß an W0rten, " * 200_000).encode()
    parts = list(sd.word_slices(text))
    assert len(parts) > 3
    assert [w for p in parts for w in p] == text.translate(sd.WORD_BYTES).split()
