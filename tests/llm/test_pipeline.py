"""The stages of the corpus pipeline, alone on odd rows and together."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline as cp


def test_stages_keep_the_columns_and_drop_what_they_should(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").limit(300)
    clashing = ["_id", "_spans", "_digest", "digest", "rows", "row", "spans", "a.b"]
    text = " ".join(f"word{i}" for i in range(300))
    # Made-up rows: copies, a near copy, nulls in all columns, a repeated row, one id with two texts.
    odd = [(-9, text, "en", "s", 5), (-8, text + " ", "en", "s", 5), (-7, text + " end", None, None, None),
           (-7, text + " end", None, None, None), (None, None, None, None, None), (None, "", None, None, None),
           (-6, "one text", "en", "s", 1), (-6, "another text", "en", "s", 1)]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).select("*", *[F.lit(7).alias(c) for c in clashing])
    left = docs
    for name, stage in cp.STAGES[:-1]:
        before = left
        left = cp.stored(stage(spark, left, mid_dir), name)
        assert left.schema.simpleString() == docs.schema.simpleString()
        assert left.count() <= before.count() and stage(spark, before.limit(0), mid_dir).count() == 0
        if name == "exact_dedup":
            assert left.where("text LIKE 'word0 word1 %'").count() == 2 and left.where("doc_id = -6").count() == 2
        if name == "near_dedup":
            assert left.where("text LIKE 'word0 word1 %'").count() == 1
    pieces = cp.pack(spark, left, mid_dir)
    assert pieces.where("start = 0").count() == left.count()


def test_the_whole_pipeline_runs(spark, small_dir):
    pieces = cp.run(spark, small_dir)
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0
    assert 0 < pieces.select("doc_id").distinct().count() < spark.read.parquet(f"{small_dir}/documents.parquet").count()
