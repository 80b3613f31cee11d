"""The searches of model settings fit few large training sets at a time."""

from __future__ import annotations

import threading
import time

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from quarry.ml import tuning


class CountedTree(DecisionTreeClassifier):
    """A tree that notes how many of its fits run together."""

    lock, running, most = threading.Lock(), 0, 0

    def _fit(self, dataset):
        with CountedTree.lock:
            CountedTree.running += 1
            CountedTree.most = max(CountedTree.most, CountedTree.running)
        try:
            time.sleep(0.3)
            return super()._fit(dataset)
        finally:
            with CountedTree.lock:
                CountedTree.running -= 1


def _search(spark, kind):
    rows = spark.range(200).select("id", (F.col("id") % 7).alias("x"), (F.col("id") % 7 > 3).cast("int").alias("label"))
    tree = CountedTree(labelCol="label", seed=1)
    pipe = tuning.feature_pipeline(["x"], [], tree)
    maps, judge = tuning.grid(tree, maxDepth=[1, 2, 3]), MulticlassClassificationEvaluator(metricName="accuracy")
    CountedTree.most = 0
    if kind == "holdout":
        part = F.when(F.col("id") % 5 == 0, "test").otherwise("train")
        return tuning.holdout_search(pipe, rows, maps, judge, part, parallelism=3)
    return tuning.kfold_search(pipe, rows, maps, judge, F.col("id") % 2)


@pytest.mark.parametrize("kind", ["holdout", "kfold"])
def test_large_training_sets_are_fitted_one_at_a_time(spark, monkeypatch, kind):
    together = _search(spark, kind)
    assert CountedTree.most > 1
    monkeypatch.setattr(tuning, "ROWS_AT_ONCE", 150)
    alone = _search(spark, kind)
    assert CountedTree.most == 1
    assert [t.metric for t in alone.trials] == [t.metric for t in together.trials]
    assert alone.best_index == together.best_index


class CountedBoosting(GBTClassifier):
    fits = 0

    def _fit(self, dataset):
        CountedBoosting.fits += 1
        return super()._fit(dataset)


def test_shorter_boosted_models_are_read_off_the_longest(spark):
    rows = spark.range(300).selectExpr("id", "id % 7 AS x", "id % 11 AS z", "int((id % 7 > 3) != (id % 11 > 6)) AS label")
    learner, judge = CountedBoosting(labelCol="label", seed=1, maxDepth=1), MulticlassClassificationEvaluator(metricName="accuracy")
    pipe, part = tuning.feature_pipeline(["x", "z"], [], learner), F.when(F.col("id") % 5 == 0, "test").otherwise("train")
    maps = tuning.grid(learner, maxIter=[1, 2, 5])
    alone = [tuning.holdout_search(pipe, rows, [m], judge, part, refit=False).trials[0].metric for m in maps]
    CountedBoosting.fits = 0
    found = tuning.holdout_search(pipe, rows, maps, judge, part, refit=False)
    assert CountedBoosting.fits == 1
    assert [t.metric for t in found.trials] == alone


class CountedIndexer(StringIndexer):
    fits = 0

    def _fit(self, dataset):
        CountedIndexer.fits += 1
        return super()._fit(dataset)


def test_features_are_prepared_once_for_each_fold(spark, monkeypatch):
    monkeypatch.setattr(tuning, "StringIndexer", CountedIndexer)
    rows = spark.range(200).selectExpr("id", "string(id % 7) AS x", "int(id % 7 > 3) AS label")
    tree, CountedIndexer.fits = DecisionTreeClassifier(labelCol="label", seed=1), 0
    found = tuning.kfold_search(tuning.feature_pipeline(["x"], ["x"], tree), rows, tuning.grid(tree, maxDepth=[1, 2, 3]),
                                MulticlassClassificationEvaluator(metricName="accuracy"), F.col("id") % 2, refit=False)
    assert CountedIndexer.fits == 2 and found.model is None and len(found.trials) == 3
