"""Mean encoding of columns with many codes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.ml.encoding import MeanEncoder


def test_means_of_many_codes_are_looked_up_and_survive_saving(spark, tmp_out):
    # Made-up rows: 50,000 codes of two rows each, and four rows without a code.
    rows = spark.range(100_004).select(
        F.when(F.col("id") < 100_000, F.concat(F.lit("c"), F.col("id") % 50_000)).alias("code"),
        F.when(F.col("id") < 100_000, F.col("id") % 50_000).otherwise(7).cast("double").alias("gain"))
    model = PipelineModel([MeanEncoder(["code"], "gain", "_gain", smoothing=2.0).fit(rows)])
    model.write().overwrite().save(f"{tmp_out}/model")
    overall = rows.agg(F.avg("gain")).first()[0]
    missing = 7 * 4 / 6 + overall * 2 / 6
    for m in (model, PipelineModel.load(f"{tmp_out}/model")):
        wrong = m.transform(rows.where("code IS NOT NULL")).where(F.abs(F.col("code_gain") - (F.col("gain") + overall) / 2) > 1e-6)
        assert wrong.count() == 0
        new = m.transform(spark.createDataFrame([("never seen",), (None,)], "code string")).collect()
        assert len(new) == 2 and all(abs(r.code_gain - missing) < 1e-6 for r in new)
