"""A run table and model store on plain Parquet.

Every training run appends one row to ``<root>/runs``: the model name, its
version, where the fitted pipeline is stored, the stage it was registered
in, parameters under their real names, metrics, and each pipeline stage with
its input and output columns. Stage changes (e.g. promotion to
'Production') append a row to ``<root>/stages``; the current stage of a
version is its latest stage row. Both tables are append-only, so concurrent
readers always see complete rows and a rerun only adds a new version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.files import missing_path

RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("stages", T.ArrayType(T.StructType([
        T.StructField("stage", T.StringType()),
        T.StructField("inputs", T.ArrayType(T.StringType())),
        T.StructField("outputs", T.ArrayType(T.StringType()))]))),
    T.StructField("created_at", T.TimestampType()),
])
STAGE_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("stage", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])


class NoModelError(LookupError):
    """No model version matches the requested name and stage."""


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _cols(stage, names: tuple[str, ...]) -> list[str]:
    out = []
    for n in names:
        if stage.hasParam(n) and stage.isDefined(stage.getParam(n)):
            v = stage.getOrDefault(stage.getParam(n))
            out += list(v) if isinstance(v, (list, tuple)) else [str(v)]
    return out


def describe_stages(model: PipelineModel) -> list[tuple[str, list[str], list[str]]]:
    """Each fitted stage's class name with its input and output columns."""
    rows = []
    for s in model.stages:
        ins = _cols(s, ("inputCol", "inputCols", "featuresCol"))
        outs = _cols(s, ("outputCol", "outputCols", "predictionCol", "rawPredictionCol",
                         "probabilityCol"))
        rows.append((type(s).__name__, ins, outs))
    return rows


def learner_params(model: PipelineModel) -> dict[str, str]:
    """Explicitly set and default parameters of the final stage, by real name."""
    learner = model.stages[-1]
    return {p.name: str(v) for p, v in learner.extractParamMap().items()}


class ModelRegistry:
    """Run table and model store under one root folder (append-only Parquet tables)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def runs(self) -> DataFrame:
        """Every logged run (empty before the first)."""
        try:
            return self.spark.read.schema(RUN_SCHEMA).parquet(f"{self.root}/runs")
        except AnalysisException as error:
            if not missing_path(error):
                raise
            return self.spark.createDataFrame([], RUN_SCHEMA)

    def stage_changes(self) -> DataFrame:
        """Every stage change of every version, in append order."""
        try:
            return self.spark.read.schema(STAGE_SCHEMA).parquet(f"{self.root}/stages")
        except AnalysisException as error:
            if not missing_path(error):
                raise
            return self.spark.createDataFrame([], STAGE_SCHEMA)

    def _next_version(self, name: str) -> int:
        v = self.runs().where(F.col("model_name") == name).agg(F.max("version")).first()[0]
        return 1 if v is None else int(v) + 1

    def set_stage(self, name: str, version: int, stage: str) -> None:
        """Move a version to a stage (e.g. promote it to 'Production')."""
        row = self.spark.createDataFrame([(name, int(version), stage, _now())], STAGE_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/stages")

    def log_run(self, name: str, model: PipelineModel, metrics: dict[str, float],
                params: dict[str, str] | None = None, stage: str = "None") -> int:
        """Store the fitted pipeline as a new version and append its run row."""
        version = self._next_version(name)
        path = f"{self.root}/models/{name}/v{version:06d}"
        model.write().overwrite().save(path)
        row = (uuid.uuid4().hex, name, version, path,
               params if params is not None else learner_params(model),
               {k: float(v) for k, v in metrics.items()},
               describe_stages(model), _now())
        self.spark.createDataFrame([row], RUN_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/runs")
        self.set_stage(name, version, stage)
        return version

    def current_stages(self) -> DataFrame:
        """``model_name, version, stage``: the latest stage of every version."""
        return (self.stage_changes().groupBy("model_name", "version")
                .agg(F.max_by("stage", "changed_at").alias("stage")))

    def run_table(self) -> DataFrame:
        """Runs with their current stage and whether they are the stage's newest version."""
        runs = self.runs().join(self.current_stages(), ["model_name", "version"], "left")
        newest = (runs.groupBy("model_name", "stage")
                  .agg(F.max("version").alias("_newest")))
        return (runs.join(newest, ["model_name", "stage"], "left")
                .withColumn("current_for_stage", F.col("version") == F.col("_newest"))
                .drop("_newest"))

    def latest(self, name: str, stage: str) -> tuple[int, str]:
        """(version, path) of the newest version of ``name`` now in ``stage``."""
        hit = (self.runs().where(F.col("model_name") == name)
               .join(self.current_stages().where(F.col("stage") == stage),
                     ["model_name", "version"])
               .agg(F.max_by(F.struct("version", "model_path"), "version").alias("h")).first())
        if hit is None or hit.h is None:
            raise NoModelError(f"no version of model {name!r} is in stage {stage!r}")
        return int(hit.h.version), hit.h.model_path

    def load(self, name: str, stage: str) -> PipelineModel:
        """The fitted pipeline of the newest version of ``name`` in ``stage``."""
        return PipelineModel.load(self.latest(name, stage)[1])
