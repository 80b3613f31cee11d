"""Classification and regression metrics as aggregations (no collect).

Classification metrics come from one confusion table (``label, prediction,
rows``), a grouped count that is tiny whatever the input size; all figures
are derived from it. Weighted figures weight each true label by its share of
rows, as MLlib's evaluators do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion(df: DataFrame, label: str | Column, prediction: str | Column) -> DataFrame:
    """``label, prediction, rows`` for every pair that occurs."""
    lab = F.col(label) if isinstance(label, str) else label
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    return (df.select(lab.alias("label"), pred.alias("prediction"))
            .groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows")))


def class_metrics(cm: DataFrame) -> DataFrame:
    """accuracy, error, f1, weighted_precision, weighted_recall from a confusion table."""
    per_label = cm.groupBy("label").agg(
        F.sum("rows").alias("n_label"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0))
        .alias("tp"))
    per_pred = cm.groupBy(F.col("prediction").alias("label")).agg(F.sum("rows").alias("n_pred"))
    joined = per_label.join(per_pred, "label", "left")
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_pred")), F.lit(0.0))
    recall = F.col("tp").cast("double") / F.col("n_label")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)) \
        .otherwise(F.lit(0.0))
    scored = joined.select("n_label", "tp", precision.alias("p"), recall.alias("r"),
                           f1.alias("f"))
    n = F.sum("n_label")
    accuracy = F.sum("tp") / n
    return scored.agg(
        accuracy.alias("accuracy"), (1.0 - accuracy).alias("error"),
        (F.sum(F.col("f") * F.col("n_label")) / n).alias("f1"),
        (F.sum(F.col("p") * F.col("n_label")) / n).alias("weighted_precision"),
        (F.sum(F.col("r") * F.col("n_label")) / n).alias("weighted_recall"))


def regression_metrics(df: DataFrame, label: str | Column, prediction: str | Column) -> DataFrame:
    """rmse, mae and rows."""
    lab = F.col(label) if isinstance(label, str) else label
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    diff = (lab - pred).cast("double")
    return df.agg(F.sqrt(F.avg(diff * diff)).alias("rmse"), F.avg(F.abs(diff)).alias("mae"),
                  F.count(F.lit(1)).alias("rows"))


def first_row(df: DataFrame) -> dict:
    """The single row of a one-row metrics DataFrame as a dict."""
    return df.first().asDict()
