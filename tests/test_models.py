"""Model jobs: reference SQL where a result is exact, quality bars and laws elsewhere."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from quarry.ml.metrics import class_metrics, confusion
from quarry.ml.registry import ModelRegistry, NoModelError
from quarry.operators.splits import keyed_split, seeded_split
from quarry.plans import credit as cr
from quarry.plans import drivers as dr
from quarry.plans import flowers as fw
from quarry.plans import passengers as ps

ORACLE_CASES = [
    (cr.credit_features, cr.CREDIT_FEATURES_SQL),
    (cr.keyed_split_query, cr.KEYED_SPLIT_SQL),
    (cr.rule_rmse, cr.RULE_RMSE_SQL),
    (dr.category_index, dr.CATEGORY_INDEX_SQL),
    (fw.species_index, fw.SPECIES_INDEX_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), sql, data_dir)


def _majority_share(df, label):
    counts = [r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()]
    return max(counts) / sum(counts)


def test_class_metrics_equal_mllib(spark, mid_dir):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    s = spark.read.parquet(f"{mid_dir}/sessions.parquet").select(
        F.col("is_bot").cast("double").alias("label"),
        F.when(F.col("events_per_min") > 10, 1.0).otherwise(0.0).alias("prediction"))
    mine = class_metrics(confusion(s, "label", "prediction")).first()
    for name, metric in [("accuracy", "accuracy"), ("f1", "f1"),
                         ("weighted_precision", "weightedPrecision"),
                         ("weighted_recall", "weightedRecall")]:
        ev = MulticlassClassificationEvaluator(metricName=metric)
        assert abs(mine[name] - ev.evaluate(s)) < 1e-9


def test_splits_are_disjoint_complete_and_stable(spark, mid_dir):
    credit = spark.read.parquet(f"{mid_dir}/credit.parquet")
    train, test = keyed_split(credit, "client_id", 20)
    assert train.count() + test.count() == credit.count()
    assert train.join(test, "client_id").count() == 0
    again = keyed_split(credit.repartition(7), "client_id", 20)[1]
    assert sorted(r.client_id for r in test.collect()) == sorted(r.client_id for r in again.collect())
    a, b = seeded_split(credit, 0.2, 42)
    assert a.count() + b.count() == credit.count()


def test_credit_models_beat_baselines_and_try_whole_grid(spark, mid_dir):
    credit = spark.read.parquet(f"{mid_dir}/credit.parquet")
    _, test = cr.split_credit(credit)
    best = cr.credit_closure_model(spark, mid_dir).first()
    assert best.accuracy > _majority_share(test, "is_credit_closed")
    trials = cr.credit_grid_trials(spark, mid_dir).collect()
    assert len(trials) == 12 and sum(t.best for t in trials) == 1
    top = max(t.accuracy for t in trials)
    chosen = next(t for t in trials if t.best)
    assert chosen.accuracy == top
    assert (chosen.max_depth, chosen.max_bins) == min(
        (t.max_depth, t.max_bins) for t in trials if t.accuracy == top)
    amount = cr.credit_amount_model(spark, mid_dir).first()
    train, _ = cr.split_credit(credit)
    mean = train.agg(F.avg("credit_amount")).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("credit_amount") - mean) ** 2))).first()[0]
    assert amount.rmse < base


def test_accident_run_table_and_promoted_scoring(spark, small_dir, tmp_out):
    root = os.path.join(tmp_out, "registry")
    drivers = f"{small_dir}/drivers.parquet"
    with pytest.raises(NoModelError):
        dr.accident_scoring_job(spark, drivers, root, os.path.join(tmp_out, "none"))
    assert not os.path.exists(os.path.join(tmp_out, "none"))
    out = dr.accident_model_job(spark, drivers, root).first()
    assert 0.0 <= out.accuracy <= 1.0
    reg = ModelRegistry(spark, root)
    reg.set_stage(dr.MODEL_NAME, 1, "Production")
    runs = reg.run_table().collect()
    assert runs[0].params["maxDepth"] in {"3", "5"} and "f1" in runs[0].metrics
    assert runs[0].stage == "Production" and runs[0].current_for_stage
    scored_path = os.path.join(tmp_out, "scored")
    dr.accident_scoring_job(spark, drivers, root, scored_path)
    scored = spark.read.parquet(scored_path)
    raw = spark.read.parquet(drivers)
    assert scored.select(*raw.columns).exceptAll(raw).count() == 0
    assert scored.count() == raw.count()


def test_flower_models_beat_majority(spark, mid_dir):
    flowers = spark.read.parquet(f"{mid_dir}/flowers.parquet")
    majority = _majority_share(flowers, "species")
    tree = fw.flower_tree_model(spark, mid_dir).where("held_out")
    acc = tree.agg(F.avg((F.col("type") == F.col("prediction")).cast("double"))).first()[0]
    assert acc > majority
    scored, held = fw.score_with_exported_tree(spark, flowers)
    h = held.first()
    assert h.accuracy > majority and abs(h.error - (1 - h.accuracy)) < 1e-12
    # The exported tree agrees with the in-Spark tree on every row.
    both = scored.join(fw.flower_tree_model(spark, mid_dir), "sample_id")
    assert both.where(F.col("result") != F.col("prediction")).count() == 0


def test_survival_model_records_a_run(spark, mid_dir, tmp_out):
    root = os.path.join(tmp_out, "registry")
    row = ps.survival_model(spark, mid_dir, registry_root=root).first()
    usable = spark.read.parquet(f"{mid_dir}/passengers.parquet").dropna(subset=ps.FEATURES)
    _, test = seeded_split(usable, 0.2, seed=7)
    assert row.accuracy > _majority_share(test, "Survived") and row.excluded_rows > 0
    assert ModelRegistry(spark, root).runs().count() == 1


def test_accident_model_beats_majority(spark, mid_dir):
    drivers = spark.read.parquet(f"{mid_dir}/drivers.parquet")
    _, test = keyed_split(drivers, "driver_id", 20)
    row = dr.accident_model(spark, mid_dir).first()
    assert row.accuracy > _majority_share(test, "has_car_accident")
    assert (row.max_depth, row.max_iter, row.max_bins) in {
        (d, i, b) for d in (3, 5) for i in (20, 30) for b in (16, 32)}


def test_rmse_equals_mllib(spark, mid_dir):
    from pyspark.ml.evaluation import RegressionEvaluator
    credit = spark.read.parquet(f"{mid_dir}/credit.parquet").withColumn(
        "prediction", F.col("salary") * 4.0)
    mine = cr.rule_rmse(spark, mid_dir).first()
    ev = RegressionEvaluator(labelCol="credit_amount", predictionCol="prediction")
    assert abs(mine.rmse - ev.evaluate(credit)) < 1e-6 * mine.rmse
    assert abs(mine.mae - ev.setMetricName("mae").evaluate(credit)) < 1e-6 * mine.mae
