"""The arrival forecast on later months, and the spread of bot scores over a restarted stream."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.ml.tuning import feature_pipeline
from quarry.plans import arrivals as ar
from quarry.streaming.reports import run_until_caught_up


def test_arrival_forecast_beats_the_departure_delay(spark, mid_dir, tmp_out):
    path = f"{mid_dir}/flights.parquet"
    rows = ar.arrival_delay_job(spark, path, f"{tmp_out}/model").collect()
    assert sum(r.legs * r.rmse**2 for r in rows) < sum(r.legs * r.baseline_rmse**2 for r in rows)
    test = spark.read.parquet(path).where("MONTH > 9 AND ARRIVAL_DELAY IS NOT NULL")
    assert sum(r.legs for r in rows) == test.count()
    # Made-up codes that training never saw, and gaps in what is known at take-off.
    odd = test.limit(5).withColumns({c: F.lit("??") for c in ("AIRLINE", "TAIL_NUMBER", "ORIGIN_AIRPORT")} | {
        c: F.lit(None).cast("int") for c in ("DEPARTURE_DELAY", "TAXI_OUT")})
    model = PipelineModel.load(f"{tmp_out}/model")
    assert all(r.forecast is not None and abs(r.forecast) < 500 for r in model.transform(odd.drop("ARRIVAL_DELAY")).collect())
    assert sorted(ar.forecast_quality(spark.read.parquet(path), model).collect()) == sorted(rows)
