"""Passenger survival: an untuned random forest with a recorded run."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.metrics import class_metrics, confusion
from quarry.ml.registry import ModelRegistry
from quarry.ml.tuning import feature_pipeline
from quarry.operators.splits import seeded_split
from quarry.session import scratch_path
from quarry.sources.files import read_table

LABEL = "Survived"
MODEL_NAME = "survival_forest"
FEATURES = ["Pclass", "Age", "SibSp", "Parch", "Fare", "Family_Size", "Embarked", "Sex"]
CATEGORICAL = ["Embarked", "Sex"]


def survival_run(spark: SparkSession, passengers: DataFrame,
                 registry: ModelRegistry | None) -> DataFrame:
    """Fit on a seeded 80%, evaluate on the rest, log the run; rows with NULL features are counted out."""
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    usable = passengers.where(complete)
    excluded = passengers.where(~complete).count()
    train, test = seeded_split(usable, 0.2, seed=7)
    model = feature_pipeline(FEATURES, CATEGORICAL, RandomForestClassifier(labelCol=LABEL, seed=42),
                             handle_invalid="keep").fit(train)
    m = class_metrics(confusion(model.transform(test), F.col(LABEL).cast("double"),
                                "prediction")).first()
    metrics = {"accuracy": float(m.accuracy), "f1": float(m.f1),
               "weighted_precision": float(m.weighted_precision),
               "weighted_recall": float(m.weighted_recall)}
    if registry is not None:
        registry.log_run(MODEL_NAME, model, {**metrics, "excluded_rows": float(excluded)})
    return spark.createDataFrame([(metrics["accuracy"], metrics["f1"], int(excluded))],
                                 "accuracy double, f1 double, excluded_rows bigint")


def survival_model(spark: SparkSession, data_dir: str, registry_root: str | None = None) -> DataFrame:
    """Untuned forest for survival: accuracy, F1 and rows left out for NULLs; run recorded."""
    root = registry_root or scratch_path(spark, "model_registry")
    return survival_run(spark, read_table(spark, data_dir, "passengers"),
                        ModelRegistry(spark, root))
