"""Query functions for the scoring jobs, which need a fitted model as input.

The model is made from the same tables first (model selection on sessions,
or a promoted accident model), saved under the session's checkpoint folder,
and reused within the process; the library's scoring code then does all of
the query's own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.ml.registry import ModelRegistry
from quarry.plans import drivers, sessions
from quarry.session import scratch_path, table_path
from quarry.streaming import drift, reports

_BOT_MODELS: dict[tuple[str, str], str] = {}
_REGISTRIES: dict[tuple[str, str], str] = {}


def bot_model_path(spark: SparkSession, data_dir: str) -> str:
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _BOT_MODELS:
        path = scratch_path(spark, "bot_model")
        sessions.bot_model_holdout_job(spark, table_path(data_dir, "sessions"), path)
        _BOT_MODELS[key] = path
    return _BOT_MODELS[key]


def bot_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    model_path = bot_model_path(spark, data_dir)
    result = scratch_path(spark, "bot_predictions")
    sessions.bot_scoring_job(spark, table_path(data_dir, "sessions"), model_path, result)
    return spark.read.parquet(result)


def flagged_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions that the saved bot model takes for bots, for review or blocking."""
    return sessions.flagged(bot_scoring(spark, data_dir))


def streaming_bot_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.streaming_bot_scoring(spark, data_dir, bot_model_path(spark, data_dir))


def bot_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of the saved bot model's scores per platform and day."""
    return drift.bot_score_drift(spark, data_dir, bot_model_path(spark, data_dir))


def production_registry(spark: SparkSession, data_dir: str) -> str:
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _REGISTRIES:
        root = scratch_path(spark, "model_registry")
        drivers.record_and_promote(spark, spark.read.parquet(table_path(data_dir, "drivers")),
                                   ModelRegistry(spark, root))
        _REGISTRIES[key] = root
    return _REGISTRIES[key]


def accident_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    root = production_registry(spark, data_dir)
    result = scratch_path(spark, "accident_scores")
    drivers.accident_scoring_job(spark, table_path(data_dir, "drivers"), root, result)
    return spark.read.parquet(result)
