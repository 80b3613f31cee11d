"""Forecasts at take-off of how late a flight will arrive.

The model learns how much a leg gains or loses on its departure delay.
Airports, aircraft and flight numbers have thousands of codes, too many for one
feature each; every code becomes the mean gain of its legs instead, drawn
towards the overall mean where there are few. Codes that training never saw
count as missing. Encodings and regression are saved as one pipeline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.ml.encoding import MeanEncoder
from quarry.session import scratch_path, table_path

LAST_TRAINING_MONTH = 9
CODES = ["carrier", "flight", "aircraft", "origin", "destination", "route", "weekday", "hour"]
NUMBERS = ["delay", "taxi", "no_taxi", "SCHEDULED_TIME", "DISTANCE"]
KNOWN_AT_TAKE_OFF = """
SELECT *, double(coalesce(DEPARTURE_DELAY, 0)) AS delay, double(coalesce(TAXI_OUT, 0)) AS taxi,
       double(int(TAXI_OUT IS NULL)) AS no_taxi, AIRLINE AS carrier, concat(AIRLINE, FLIGHT_NUMBER) AS flight,
       TAIL_NUMBER AS aircraft, ORIGIN_AIRPORT AS origin, DESTINATION_AIRPORT AS destination,
       concat(ORIGIN_AIRPORT, ' ', DESTINATION_AIRPORT) AS route, string(DAY_OF_WEEK) AS weekday,
       string(SCHEDULED_DEPARTURE div 100) AS hour
FROM __THIS__
"""


def fit_arrival_model(flights: DataFrame) -> PipelineModel:
    """Learn ``forecast``, the minutes a leg arrives late, from the months up to September.

    Codes are encoded by one half of the legs and the regression is fitted on
    the other; else the mean of a rare code would give its own legs away. The
    halves go by a hash of the row, so copies stay together. Rows without an
    arrival delay are left out.
    """
    train = flights.where((F.col("MONTH") <= LAST_TRAINING_MONTH) & F.col("ARRIVAL_DELAY").isNotNull()).withColumns({
        "gain": (F.col("ARRIVAL_DELAY") - F.coalesce("DEPARTURE_DELAY", F.lit(0))).cast("double"),
        "half": F.pmod(F.xxhash64(*flights.columns), F.lit(2))})
    codes = Pipeline(stages=[
        SQLTransformer(statement=KNOWN_AT_TAKE_OFF),
        MeanEncoder(CODES, "gain", "_gain", smoothing=20.0),
        VectorAssembler(inputCols=[*NUMBERS, *[c + "_gain" for c in CODES]], outputCol="features"),
    ]).fit(train.where("half = 0"))
    gain = LinearRegression(labelCol="gain", regParam=0.1).fit(codes.transform(train.where("half = 1")))
    return PipelineModel([*codes.stages, gain, SQLTransformer(statement="SELECT *, delay + prediction AS forecast FROM __THIS__")])


def forecast_quality(flights: DataFrame, model: PipelineModel) -> DataFrame:
    """Error of the forecast per carrier code in the later months, in minutes.

    ``baseline_rmse`` is the error of taking the departure delay as the forecast.
    """
    test = flights.where((F.col("MONTH") > LAST_TRAINING_MONTH) & F.col("ARRIVAL_DELAY").isNotNull())
    error = lambda forecast: F.sqrt(F.avg((F.col("ARRIVAL_DELAY") - F.col(forecast)) ** 2))
    return model.transform(test).groupBy("AIRLINE").agg(
        F.count(F.lit(1)).alias("legs"), error("forecast").alias("rmse"), error("delay").alias("baseline_rmse"))


def arrival_delay_job(spark: SparkSession, flights_path: str, model_path: str) -> DataFrame:
    """Fit the model, save it in place of an earlier one, and report the saved one's quality."""
    flights = spark.read.parquet(flights_path)
    fit_arrival_model(flights).write().overwrite().save(model_path)
    return forecast_quality(flights, PipelineModel.load(model_path))


def arrival_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good arrival forecasts are on later months, per carrier."""
    return arrival_delay_job(spark, table_path(data_dir, "flights"), scratch_path(spark, "arrival_model"))
