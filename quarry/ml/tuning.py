"""Feature pipelines and hyperparameter search on MLlib.

A pipeline is: string indexers (fitted inside the pipeline, so only on the
rows it is fitted on), optional SQL transforms, a vector assembler in the
declared feature order, and the learner. Search tries every grid point:

* holdout: fit on an inner training part, score on the inner validation
  part (a keyed, partition-independent split of the training rows), refit
  the winner on all training rows;
* k-fold: the same for each part of a hash-derived fold column, by the mean metric.

Training inputs are cached for the many fits of a search; MLlib distributes
each fit (tree statistics are aggregated across executors). Fits of one grid
run concurrently from a small thread pool, as MLlib's own tuners do. Every
running fit keeps its own copy of the training rows in memory, so large tables
are fitted few at a time.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.param import Param
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Training rows that all running fits of a search may keep in memory together. A forest of
# 50 trees takes an estimated 800 bytes a row.
ROWS_AT_ONCE = 4_000_000


def fits_at_once(rows: int, most: int) -> int:
    """How many fits on ``rows`` training rows may run together: one at least, ``most`` at most."""
    return max(1, min(most, ROWS_AT_ONCE // max(rows, 1)))


def feature_pipeline(features: list[str], categorical: list[str], estimator: Estimator,
                     sql: str | None = None, index_suffix: str = "_index",
                     handle_invalid: str = "error") -> Pipeline:
    """Indexers for ``categorical``, an optional SQL transform, assembler, learner.

    ``features`` is the vector order; a categorical column appears in it by
    its raw name and is replaced by its frequency index (most frequent = 0,
    ties alphabetical). Unseen or NULL categories fail unless
    ``handle_invalid`` says otherwise.
    """
    stages = []
    if sql:
        stages.append(SQLTransformer(statement=sql))
    if categorical:
        stages.append(StringIndexer(inputCols=categorical,
                                    outputCols=[c + index_suffix for c in categorical],
                                    handleInvalid=handle_invalid))
    cols = [c + index_suffix if c in categorical else c for c in features]
    stages.append(VectorAssembler(inputCols=cols, outputCol="features"))
    stages.append(estimator)
    return Pipeline(stages=stages)


def grid(estimator: Estimator, **values: list) -> list[dict[Param, object]]:
    """The Cartesian product of parameter values, in the given name order."""
    maps: list[dict] = [{}]
    for name, options in values.items():
        param = estimator.getParam(name)
        maps = [{**m, param: v} for m in maps for v in options]
    return maps


def params_text(param_map: dict[Param, object]) -> str:
    """'name=value' pairs sorted by name and joined with ','."""
    return ",".join(f"{p.name}={v}" for p, v in sorted(param_map.items(), key=lambda kv: kv[0].name))


@dataclass
class Trial:
    """One grid point and its validation metric."""

    params: dict
    metric: float


@dataclass
class SearchResult:
    """All trials, the index of the winner and, if asked for, it refit on all training rows."""

    trials: list[Trial]
    best_index: int
    model: PipelineModel | None

    @property
    def best(self) -> Trial:
        return self.trials[self.best_index]


def _choose(trials: list[Trial], larger_is_better: bool) -> int:
    """Best metric; the first listed grid point wins ties."""
    best = 0
    for i, t in enumerate(trials):
        if (t.metric > trials[best].metric) if larger_is_better else (t.metric < trials[best].metric):
            best = i
    return best


def _fit_with(pipeline: Pipeline, data: DataFrame, params: dict) -> PipelineModel:
    learner = pipeline.getStages()[-1]
    return pipeline.copy({learner.getParam(p.name): v for p, v in params.items()}).fit(data)


def _boosted_predictions(model: GBTClassificationModel, rows: DataFrame, trees: int) -> DataFrame:
    """What the model predicted when it had only its first ``trees`` trees."""
    margin = F.lit(0.0)
    for i, (tree, weight) in enumerate(zip(model.trees[:trees], model.treeWeights)):
        rows = tree.setFeaturesCol(model.getFeaturesCol()).setPredictionCol(f"_tree_{i}").transform(rows)
        margin = margin + F.col(f"_tree_{i}") * weight
    return rows.withColumn(model.getPredictionCol(), (margin > 0).cast("double"))


def _metrics(prepare: list, learner: Estimator, inner: DataFrame, rest: DataFrame, param_maps: list[dict],
             evaluator: Evaluator, parallelism: int) -> list[float]:
    """The metric on ``rest`` of each grid point, fitted on ``inner``.

    The stages before the learner are fitted once, and every grid point learns
    from the same stored vectors. Boosting adds tree after tree, so of grid
    points that differ in ``maxIter`` only, the longest is fitted for all.
    """
    features = Pipeline(stages=prepare).fit(inner)
    fit_rows, val_rows = (features.transform(rows).persist(StorageLevel.MEMORY_AND_DISK)
                          for rows in (inner, rest))
    boosted = (isinstance(learner, GBTClassifier) and not learner.isDefined("validationIndicatorCol")
               and evaluator.hasParam("metricName") and evaluator.getMetricName() in ("accuracy", "f1"))
    fits: dict[tuple, list[int]] = {}
    for i, params in enumerate(param_maps):
        key = tuple((p.name, v) for p, v in params.items() if not (boosted and p.name == "maxIter"))
        fits.setdefault(key if boosted else (i,), []).append(i)
    metrics = [0.0] * len(param_maps)
    try:
        parallelism = fits_at_once(fit_rows.count(), parallelism)

        def one(points: list[int]) -> None:
            copies = {i: learner.copy({learner.getParam(p.name): v for p, v in param_maps[i].items()}) for i in points}
            longest = max(points, key=lambda i: copies[i].getMaxIter()) if boosted else points[0]
            model = copies[longest].fit(fit_rows)
            for i in points:
                short = boosted and copies[i].getMaxIter() < copies[longest].getMaxIter()
                found = _boosted_predictions(model, val_rows, copies[i].getMaxIter()) if short else model.transform(val_rows)
                metrics[i] = float(evaluator.evaluate(found))
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(one, fits.values()))
    finally:
        fit_rows.unpersist()
        val_rows.unpersist()
    return metrics


def holdout_search(pipeline: Pipeline, train: DataFrame, param_maps: list[dict],
                   evaluator: Evaluator, inner_part: F.Column,
                   parallelism: int | None = None, refit: bool = True) -> SearchResult:
    """Try each grid point on an inner split, then refit the winner on ``train``.

    ``inner_part`` is a Column giving 'train' or 'test' per training row.
    ``parallelism`` is the largest number of grid points fitted at once; by
    default the cluster's default parallelism, since each fit of a small
    training set leaves most task slots idle. Large training sets, whose fits
    fill the slots alone, run fewer at once (see ``fits_at_once``).
    """
    if parallelism is None:
        parallelism = min(len(param_maps), train.sparkSession.sparkContext.defaultParallelism)
    tagged = train.withColumn("_inner", inner_part)
    inner, rest = (tagged.where(F.col("_inner") == part).drop("_inner") for part in ("train", "test"))
    *prepare, learner = pipeline.getStages()
    trials = [Trial(m, v) for m, v in zip(param_maps, _metrics(prepare, learner, inner, rest, param_maps, evaluator, parallelism))]
    best = _choose(trials, evaluator.isLargerBetter())
    model = _fit_with(pipeline, train, trials[best].params) if refit else None
    return SearchResult(trials, best, model)


def kfold_search(pipeline: Pipeline, train: DataFrame, param_maps: list[dict],
                 evaluator: Evaluator, fold: F.Column, folds: int = 2,
                 parallelism: int = 3, refit: bool = True) -> SearchResult:
    """Cross-validation on a hash-derived fold column; the winner is refit on all of ``train``.

    Up to ``parallelism`` grid points are fitted at once, fewer on large training sets.
    """
    *prepare, learner = pipeline.getStages()
    data = train.withColumn("_fold", fold.cast("int"))
    parts = [_metrics(prepare, learner, data.where(F.col("_fold") != k), data.where(F.col("_fold") == k),
                      param_maps, evaluator, parallelism) for k in range(folds)]
    trials = [Trial(m, sum(v) / folds) for m, v in zip(param_maps, zip(*parts))]
    best = _choose(trials, evaluator.isLargerBetter())
    return SearchResult(trials, best, _fit_with(pipeline, train, trials[best].params) if refit else None)
