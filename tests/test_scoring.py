"""Scoring queries that first fit their model from the tables: quality bars and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import scoring


@pytest.fixture(scope="module")
def data_dir(mid_dir):
    return mid_dir


def _majority(df, label):
    counts = [r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()]
    return max(counts) / sum(counts)


def test_bot_scoring_beats_majority_and_is_repeatable(spark, data_dir):
    sessions = spark.read.parquet(f"{data_dir}/sessions.parquet")
    scored = scoring.bot_scoring(spark, data_dir)
    assert scored.count() == sessions.count()
    labels = sessions.groupBy("session_id").agg(F.max("is_bot").alias("is_bot"))
    agree = scored.join(labels, "session_id").agg(
        F.avg((F.col("prediction") == F.col("is_bot")).cast("double"))).first()[0]
    assert agree >= _majority(sessions, "is_bot")
    flagged = scoring.flagged_sessions(spark, data_dir)
    assert sorted(map(tuple, flagged.collect())) == sorted(
        tuple(r) for r in scored.collect() if r.prediction == 1.0)
    right = flagged.join(labels.where("is_bot = 1"), "session_id", "left_semi").count()
    bots = sessions.where("is_bot = 1").count()
    assert right > flagged.count() / 2 and right > bots / 2
    again = scoring.bot_scoring(spark, data_dir)
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, again.collect()))
    streamed = scoring.streaming_bot_scoring(spark, data_dir)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, scored.collect()))


def test_accident_scoring_keeps_inputs_and_beats_majority(spark, data_dir):
    drivers = spark.read.parquet(f"{data_dir}/drivers.parquet")
    scored = scoring.accident_scoring(spark, data_dir)
    assert scored.select(*drivers.columns).exceptAll(drivers).count() == 0
    assert scored.count() == drivers.count()
    agree = scored.agg(F.avg((F.col("prediction") == F.col("has_car_accident")).cast("double"))
                       ).first()[0]
    assert agree > _majority(drivers, "has_car_accident")
