"""Credit models: will a credit be closed, and how large will it be.

Test rows are a fixed 20% of clients chosen by an MD5 hash of ``client_id``
(see :mod:`quarry.operators.splits`), so every engine and every rerun uses
the same held-out clients. Tuning splits the training rows again with a
salted hash of the same key. ``sex`` is indexed inside the pipeline, hence
only on the rows the pipeline is fitted on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.metrics import regression_metrics
from quarry.ml.tuning import SearchResult, feature_pipeline, grid, holdout_search
from quarry.operators.splits import keyed_part, keyed_split
from quarry.sources.files import read_table

# Feature vector order of the closure model; the amount model uses the first eight.
CLOSURE_FEATURES = ["age", "sex", "is_married", "salary", "successfully_credit_completed",
                    "credit_completed_amount", "active_credits", "active_credits_amount",
                    "credit_amount"]
AMOUNT_FEATURES = CLOSURE_FEATURES[:8]
MARRIED_AS_FLAG = "SELECT *, CAST(married AS INT) AS is_married FROM __THIS__"
SEED = 42


def split_credit(credit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test): test is the 20% of clients whose key hash falls below 20."""
    return keyed_split(credit, "client_id", 20)


def inner_part() -> F.Column:
    """Inner train/validation part of a training row (salted key hash)."""
    return keyed_part("client_id", 20, salt="inner:")


# ------------------------------------------------------------------ closure

def closure_search(credit: DataFrame, depths=(2, 3, 4, 5), bins=(2, 3, 4), refit: bool = True):
    """(search result, test rows, accuracy evaluator) of the closure forest."""
    train, test = split_credit(credit)
    rf = RandomForestClassifier(labelCol="is_credit_closed", seed=SEED)
    pipe = feature_pipeline(CLOSURE_FEATURES, ["sex"], rf, sql=MARRIED_AS_FLAG)
    evaluator = MulticlassClassificationEvaluator(labelCol="is_credit_closed",
                                                  metricName="accuracy")
    result = holdout_search(pipe, train, grid(rf, maxDepth=list(depths), maxBins=list(bins)),
                            evaluator, inner_part(), refit=refit)
    return result, test, evaluator


def _param(trial, name):
    return next(v for p, v in trial.params.items() if p.name == name)


def closure_model(spark: SparkSession, credit: DataFrame) -> DataFrame:
    """Winning depth and bins with the refit model's test accuracy."""
    result, test, evaluator = closure_search(credit)
    acc = evaluator.evaluate(result.model.transform(test))
    return spark.createDataFrame(
        [(int(_param(result.best, "maxDepth")), int(_param(result.best, "maxBins")), float(acc))],
        "max_depth int, max_bins int, accuracy double")


def credit_closure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned random forest for credit closure: winning depth and bins, test accuracy."""
    return closure_model(spark, read_table(spark, data_dir, "credit"))


def trials_table(spark: SparkSession, result: SearchResult, names: list[str], metric: str,
                 types: str) -> DataFrame:
    """One row per grid point: its parameters, metric and whether it won."""
    rows = [tuple(int(_param(t, n)) for n in names) + (float(t.metric), i == result.best_index)
            for i, t in enumerate(result.trials)]
    return spark.createDataFrame(rows, f"{types}, {metric} double, best boolean")


def credit_grid_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation accuracy of every grid point of the credit closure forest."""
    result, _, _ = closure_search(read_table(spark, data_dir, "credit"), refit=False)
    return trials_table(spark, result, ["maxDepth", "maxBins"], "accuracy",
                        "max_depth int, max_bins int")


# ------------------------------------------------------------------- amount

def amount_model(spark: SparkSession, credit: DataFrame, depths=(5, 6, 7, 8, 9),
                 bins=(4, 5, 6, 7)) -> DataFrame:
    """Winning depth and bins of the amount forest with its test RMSE."""
    train, test = split_credit(credit)
    rf = RandomForestRegressor(labelCol="credit_amount", seed=SEED)
    pipe = feature_pipeline(AMOUNT_FEATURES, ["sex"], rf, sql=MARRIED_AS_FLAG)
    evaluator = RegressionEvaluator(labelCol="credit_amount", metricName="rmse")
    result = holdout_search(pipe, train, grid(rf, maxDepth=list(depths), maxBins=list(bins)),
                            evaluator, inner_part())
    rmse = regression_metrics(result.model.transform(test), "credit_amount", "prediction") \
        .first()["rmse"]
    return spark.createDataFrame(
        [(int(_param(result.best, "maxDepth")), int(_param(result.best, "maxBins")), float(rmse))],
        "max_depth int, max_bins int, rmse double")


def credit_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned random forest regressor for the credit amount and its test RMSE."""
    return amount_model(spark, read_table(spark, data_dir, "credit"))


# --------------------------------------------------------------- features

def feature_table(credit: DataFrame) -> DataFrame:
    """client_id, the nine-slot feature array and the label, for every client."""
    pipe = Pipeline(stages=[
        SQLTransformer(statement=MARRIED_AS_FLAG),
        StringIndexer(inputCol="sex", outputCol="sex_index"),
        VectorAssembler(inputCols=[c if c != "sex" else "sex_index" for c in CLOSURE_FEATURES],
                        outputCol="features")])
    out = pipe.fit(credit).transform(credit)
    return out.select("client_id", vector_to_array("features").alias("features"),
                      F.col("is_credit_closed").cast("double").alias("label"))


def credit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credit model's feature vector and label for every client."""
    return feature_table(read_table(spark, data_dir, "credit"))


CREDIT_FEATURES_SQL = """
WITH codes AS (
  SELECT sex, CAST(row_number() OVER (ORDER BY count(*) DESC, sex) - 1 AS DOUBLE) AS code
  FROM credit GROUP BY sex)
SELECT client_id,
       [CAST(age AS DOUBLE), code, CASE WHEN married THEN 1.0 ELSE 0.0 END, salary,
        CAST(successfully_credit_completed AS DOUBLE), credit_completed_amount,
        CAST(active_credits AS DOUBLE), active_credits_amount, credit_amount] AS features,
       CAST(is_credit_closed AS DOUBLE) AS label
FROM credit JOIN codes USING (sex)
"""


# ------------------------------------------------------------ keyed split

def split_table(credit: DataFrame) -> DataFrame:
    """client_id and its part, 'train' or 'test'."""
    return credit.select("client_id", keyed_part("client_id", 20).alias("part"))


def keyed_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 80/20 train/test split of the credit table by client_id."""
    return split_table(read_table(spark, data_dir, "credit"))


KEYED_SPLIT_SQL = """
SELECT client_id,
       CASE WHEN CAST('0x' || substr(md5(CAST(client_id AS VARCHAR)), 1, 8) AS UBIGINT) % 100 < 20
            THEN 'test' ELSE 'train' END AS part
FROM credit
"""


# ------------------------------------------------------------- rule RMSE

def rule_error(credit: DataFrame, salary_multiple: float = 4.0) -> DataFrame:
    """RMSE, MAE and rows of the fixed rule 'credit amount = 4 x salary'."""
    return regression_metrics(credit, "credit_amount", F.col("salary") * salary_multiple)


def rule_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of the fixed credit-amount rule."""
    return rule_error(read_table(spark, data_dir, "credit"))


RULE_RMSE_SQL = """
SELECT sqrt(avg((credit_amount - 4 * salary) * (credit_amount - 4 * salary))) AS rmse,
       avg(abs(credit_amount - 4 * salary)) AS mae, count(*) AS rows
FROM credit
"""
