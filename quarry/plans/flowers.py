"""Flower species: frequency codes, an in-Spark tree, and an exported tree applied as a vectorized function.

The exported model is a depth-3 decision tree fitted by MLlib on a keyed 75%
of the flowers, then written out as plain node arrays so that any Python
process can evaluate it with NumPy. Scoring ships those arrays to the
workers once (a broadcast) and applies them to Arrow batches through
``predict_batch_udf``, which builds the predict function once per Python
worker, not per batch. Training on the cluster avoids collecting the table
to one machine.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.ml.metrics import class_metrics, confusion
from quarry.operators.splits import keyed_part
from quarry.plans.drivers import frequency_codes
from quarry.session import scratch_path
from quarry.sources.files import read_table

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
HELD_OUT_PERCENT = 25
TREE_DEPTH = 3


def species_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label codes of the flower species, ranked by frequency."""
    return frequency_codes(read_table(spark, data_dir, "flowers"), "species", "type")


SPECIES_INDEX_SQL = """
SELECT species, count(*) AS rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, species) - 1 AS DOUBLE) AS type
FROM flowers GROUP BY species
"""


def labelled_flowers(flowers: DataFrame) -> DataFrame:
    """Flowers with ``type`` (species frequency code over the whole table) and ``held_out``."""
    indexed = StringIndexer(inputCol="species", outputCol="type").fit(flowers).transform(flowers)
    return indexed.withColumn("held_out", keyed_part("sample_id", HELD_OUT_PERCENT) == "test")


def fit_tree(flowers: DataFrame):
    """(labelled rows, fitted pipeline) with the tree fitted on the non-held-out rows."""
    rows = labelled_flowers(flowers)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=MEASUREMENTS, outputCol="features"),
        DecisionTreeClassifier(labelCol="type", maxDepth=TREE_DEPTH, seed=42)])
    return rows, pipe.fit(rows.where(~F.col("held_out")))


def tree_predictions(flowers: DataFrame) -> DataFrame:
    """sample_id, type, predicted code and held_out flag for every flower."""
    rows, model = fit_tree(flowers)
    return model.transform(rows).select("sample_id", "type", "prediction", "held_out")


def flower_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A depth-3 tree fitted in Spark; every flower's type and predicted code."""
    return tree_predictions(read_table(spark, data_dir, "flowers"))


# ------------------------------------------------------- exported tree

def export_tree(spark: SparkSession, tree: DecisionTreeClassificationModel, path: str) -> str:
    """Save the tree and return its node arrays as JSON text.

    MLlib stores a tree as one row per node (id, prediction, children, split
    feature and threshold); a depth-d tree has at most 2^(d+1) - 1 rows, so
    reading them on the driver is bounded by the depth, not by the data.
    """
    tree.write().overwrite().save(path)
    nodes = (spark.read.parquet(f"{path}/data")
             .select("id", "prediction", "leftChild", "rightChild",
                     F.col("split.featureIndex").alias("feature"),
                     F.col("split.leftCategoriesOrThreshold").alias("threshold"))
             .orderBy("id").collect())
    size = max(n.id for n in nodes) + 1
    arrays = {"feature": [0] * size, "threshold": [0.0] * size, "left": [-1] * size,
              "right": [-1] * size, "value": [0.0] * size}
    for n in nodes:
        arrays["value"][n.id] = float(n.prediction)
        arrays["left"][n.id] = int(n.leftChild)
        arrays["right"][n.id] = int(n.rightChild)
        if n.leftChild >= 0:
            arrays["feature"][n.id] = int(n.feature)
            arrays["threshold"][n.id] = float(n.threshold[0])
    return json.dumps(arrays)


class NodeArrayTree:
    """A binary decision tree evaluated with NumPy on column batches.

    Continuous splits send a row left when ``x[feature] <= threshold``.
    """

    def __init__(self, spec: str):
        d = json.loads(spec)
        self.feature = np.asarray(d["feature"], dtype=np.int64)
        self.threshold = np.asarray(d["threshold"], dtype=np.float64)
        self.left = np.asarray(d["left"], dtype=np.int64)
        self.right = np.asarray(d["right"], dtype=np.int64)
        self.value = np.asarray(d["value"], dtype=np.float64)

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        rows = np.arange(len(x))
        for _ in range(len(self.value)):
            inner = self.left[node] >= 0
            if not inner.any():
                break
            go_left = x[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(inner, np.where(go_left, self.left[node], self.right[node]), node)
        return self.value[node]


def tree_udf(spark: SparkSession, spec: str, n_features: int):
    """A vectorized scoring function for the exported tree (built once per worker).

    It takes one array column of ``n_features`` doubles per row and receives
    them as a (batch, n_features) matrix.
    """
    shared = spark.sparkContext.broadcast(spec)

    def make_predict_fn():
        tree = NodeArrayTree(shared.value)

        def predict(x: np.ndarray) -> np.ndarray:
            return tree.predict(x.reshape(-1, n_features))
        return predict

    return predict_batch_udf(make_predict_fn, return_type=T.DoubleType(), batch_size=10_000,
                             input_tensor_shapes=[[n_features]])


def score_with_exported_tree(spark: SparkSession, flowers: DataFrame,
                             model_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(sample_id, type, result for every flower; accuracy and error on held-out rows)."""
    rows, model = fit_tree(flowers)
    spec = export_tree(spark, model.stages[-1], model_dir or scratch_path(spark, "flower_tree"))
    score = tree_udf(spark, spec, len(MEASUREMENTS))
    features = F.array(*[F.col(c).cast("double") for c in MEASUREMENTS])
    scored = rows.select("sample_id", "type", "held_out", score(features).alias("result"))
    held = class_metrics(confusion(scored.where("held_out"), "type", "result")) \
        .select("accuracy", "error")
    return scored.select("sample_id", "type", "result"), held


def score_external_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flower scored by the exported tree through a vectorized function."""
    scored, _ = score_with_exported_tree(spark, read_table(spark, data_dir, "flowers"))
    return scored

