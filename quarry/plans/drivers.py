"""Car-accident risk: tuned gradient-boosted trees, a run table and promoted scoring.

Training appends a run record (parameters under their real names, four test
metrics, each pipeline stage with its columns) and stores the fitted
pipeline as a new version in a :class:`~quarry.ml.registry.ModelRegistry`.
Scoring loads the newest version promoted to a stage ('Production') and
fails clearly when there is none.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.ml.metrics import class_metrics, confusion
from quarry.ml.registry import ModelRegistry
from quarry.ml.tuning import SearchResult, feature_pipeline, grid, holdout_search
from quarry.operators.splits import keyed_part, keyed_split
from quarry.session import scratch_path, table_path
from quarry.sources.files import read_table

LABEL = "has_car_accident"
MODEL_NAME = "accident_gbt"
SEED = 42
FEATURES = ["age", "sex", "car_class", "driving_experience", "speeding_penalties",
            "parking_penalties", "total_car_accident"]
CATEGORICAL = ["sex", "car_class"]


def accident_search(drivers: DataFrame, refit: bool = True) -> tuple[SearchResult, DataFrame]:
    """Grid search of the accident GBT on the training part; returns it and the test rows."""
    train, test = keyed_split(drivers, "driver_id", 20)
    gbt = GBTClassifier(labelCol=LABEL, seed=SEED)
    pipe = feature_pipeline(FEATURES, CATEGORICAL, gbt, handle_invalid="keep")
    f1 = MulticlassClassificationEvaluator(labelCol=LABEL, metricName="f1")
    maps = grid(gbt, maxDepth=[3, 5], maxIter=[20, 30], maxBins=[16, 32])
    inner = keyed_part("driver_id", 20, salt="inner:")
    return holdout_search(pipe, train, maps, f1, inner, refit=refit), test


def _p(trial, name):
    return int(next(v for p, v in trial.params.items() if p.name == name))


def held_out_metrics(model, test: DataFrame) -> dict:
    """Accuracy and support-weighted F1, precision and recall on ``test``."""
    scored = model.transform(test)
    m = class_metrics(confusion(scored, F.col(LABEL).cast("double"), "prediction")).first()
    return {k: float(m[k]) for k in ("accuracy", "f1", "weighted_precision", "weighted_recall")}


def accident_model_run(spark: SparkSession, drivers: DataFrame,
                       registry: ModelRegistry | None = None,
                       stage: str = "Staging") -> tuple[DataFrame, int | None]:
    """Tune, evaluate, and (with a registry) store the model and log the run."""
    search, test = accident_search(drivers)
    metrics = held_out_metrics(search.model, test)
    best = search.best
    version = None
    if registry is not None:
        version = registry.log_run(MODEL_NAME, search.model, metrics, stage=stage)
    row = (_p(best, "maxDepth"), _p(best, "maxIter"), _p(best, "maxBins"), metrics["accuracy"],
           metrics["f1"], metrics["weighted_precision"], metrics["weighted_recall"])
    out = spark.createDataFrame([row], "max_depth int, max_iter int, max_bins int, "
                                       "accuracy double, f1 double, weighted_precision double, "
                                       "weighted_recall double")
    return out, version


def accident_model_job(spark: SparkSession, drivers_path: str, registry_root: str,
                       stage: str = "Staging") -> DataFrame:
    """Tune the accident model, store it as a new version and append its run record."""
    out, _ = accident_model_run(spark, spark.read.parquet(drivers_path),
                                ModelRegistry(spark, registry_root), stage)
    return out


def accident_model(spark: SparkSession, data_dir: str, registry_root: str | None = None) -> DataFrame:
    """Tuned GBT for accident risk: winning parameters and four test metrics.

    The model and its run record go to the registry, a new one by default.
    """
    return accident_model_job(spark, table_path(data_dir, "drivers"),
                              registry_root or scratch_path(spark, "model_registry"))


def accident_grid_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation F1 of every grid point tried for the accident model."""
    search, _ = accident_search(read_table(spark, data_dir, "drivers"), refit=False)
    rows = [(_p(t, "maxDepth"), _p(t, "maxIter"), _p(t, "maxBins"), float(t.metric),
             i == search.best_index) for i, t in enumerate(search.trials)]
    return spark.createDataFrame(rows, "max_depth int, max_iter int, max_bins int, f1 double, "
                                       "best boolean")


# ------------------------------------------------------------- scoring

def score_drivers(drivers: DataFrame, registry: ModelRegistry, stage: str = "Production",
                  name: str = MODEL_NAME) -> DataFrame:
    """All input columns plus the model's columns, by the newest version in ``stage``."""
    model = registry.load(name, stage)
    out = model.transform(drivers)
    keep = drivers.columns + [c + "_index" for c in CATEGORICAL] + [
        "features", "rawPrediction", "probability", "prediction"]
    return out.select(*keep)


def accident_scoring_job(spark: SparkSession, data_path: str, registry_root: str,
                         result_path: str, stage: str = "Production") -> None:
    """Score all drivers with the promoted model; write Parquet, overwriting.

    Raises :class:`~quarry.ml.registry.NoModelError` (writing nothing) when no
    version is in ``stage``.
    """
    scored = score_drivers(spark.read.parquet(data_path), ModelRegistry(spark, registry_root), stage)
    scored.write.mode("overwrite").parquet(result_path)



# ------------------------------------------------------------- run table

def record_and_promote(spark: SparkSession, drivers: DataFrame, registry: ModelRegistry,
                       stage: str = "Production") -> int:
    """Train and log a new accident model version, then move it to ``stage``."""
    _, version = accident_model_run(spark, drivers, registry, stage="Staging")
    registry.set_stage(MODEL_NAME, version, stage)
    return version


def model_run_table(spark: SparkSession, data_dir: str,
                    registry_root: str | None = None) -> DataFrame:
    """The run table after a training run is logged and promoted to Production.

    One row per run with its parameters, metrics, stage inputs and outputs,
    current stage, and whether it is the newest version in that stage.
    """
    registry = ModelRegistry(spark, registry_root or scratch_path(spark, "model_registry"))
    record_and_promote(spark, read_table(spark, data_dir, "drivers"), registry)
    return registry.run_table().select(
        "model_name", "version", "stage", "current_for_stage", "params", "metrics", "stages",
        "model_path", "created_at")


# ------------------------------------------------------------ category codes

def frequency_codes(df: DataFrame, column: str, code_name: str) -> DataFrame:
    """Distinct values with row counts and their frequency rank from 0.0.

    Ranks by count descending, ties by value ascending: the encoding a
    string indexer uses. The ranking runs over the distinct values only (a
    category dictionary, small by nature).
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc(column)))
    return counts.withColumn(code_name, (rank - 1).cast("double"))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked numeric codes for car classes."""
    return frequency_codes(read_table(spark, data_dir, "drivers"), "car_class", "code")


CATEGORY_INDEX_SQL = """
SELECT car_class, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, car_class) - 1 AS DOUBLE) AS code
FROM drivers GROUP BY car_class
"""
