"""Mean encoding of columns with many codes, such as airports or aircraft.

Every code becomes the mean label of its rows, drawn towards the overall mean
where there are few. The means are kept in a table and looked up by a join, so
the work per row doesn't depend on how many codes there are.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import stored


class MeanEncoder(Estimator):
    """Learns the mean of ``label`` for every code of the text ``columns``.

    A code of n rows weighs n / (n + ``smoothing``) against the overall mean.
    Missing codes form a code of their own, which also stands for codes that
    training never saw.
    """

    def __init__(self, columns: list[str], label: str, suffix: str, smoothing: float):
        super().__init__()
        self.columns, self.label, self.suffix, self.smoothing = columns, label, suffix, smoothing

    def _fit(self, dataset: DataFrame) -> MeanEncoderModel:
        label = F.col(self.label)
        overall = dataset.agg(F.coalesce(F.avg(label), F.lit(0.0))).first()[0]
        codes = dataset.select(label.alias("label"), F.inline(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).alias("code")) for c in self.columns])))
        weight = F.count("label") / (F.count("label") + F.lit(self.smoothing))
        means = codes.groupBy("feature", "code").agg(
            (weight * F.coalesce(F.avg("label"), F.lit(0.0)) + (1 - weight) * F.lit(overall)).alias("mean"))
        return MeanEncoderModel(self.columns, self.suffix, overall, stored(means, "code_means"))


class MeanEncoderModel(Model, MLWritable, MLReadable):
    """Adds the learnt mean of each code as column ``<name><suffix>``."""

    def __init__(self, columns: list[str], suffix: str, overall: float, means: DataFrame):
        super().__init__()
        self.columns, self.suffix, self.overall, self.means = columns, suffix, overall, means

    def _transform(self, dataset: DataFrame) -> DataFrame:
        missing = {r.feature: r["mean"] for r in self.means.where("code IS NULL").collect()}
        for c in self.columns:
            known = self.means.where((F.col("feature") == c) & F.col("code").isNotNull()).select(
                F.col("code").alias("_code"), F.col("mean").alias("_mean"))
            dataset = (dataset.join(known, F.col(c) == F.col("_code"), "left")
                       .withColumn(c + self.suffix, F.coalesce("_mean", F.lit(missing.get(c, self.overall))))
                       .drop("_code", "_mean"))
        return dataset

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: MeanEncoderModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        m = self.model
        DefaultParamsWriter.saveMetadata(m, path, self.sparkSession, extraMetadata={
            "columns": m.columns, "suffix": m.suffix, "overall": m.overall})
        m.means.write.parquet(f"{path}/means")


class _Reader(MLReader):
    def load(self, path: str) -> MeanEncoderModel:
        spark = SparkSession.active()
        saved = DefaultParamsReader.loadMetadata(path, spark)
        means = spark.read.schema("feature string, code string, mean double").parquet(f"{path}/means")
        model = MeanEncoderModel(saved["columns"], saved["suffix"], saved["overall"], means)
        model._resetUid(saved["uid"])
        return model
