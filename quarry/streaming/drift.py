"""How the scores of a deployed bot model are spread, day by day and platform by platform.

Every micro-batch of sessions is scored once and stored as one batch of a
table; a batch that is repeated after a stop replaces itself. The report is
taken from the stored scores, so starts that are logged late still move their
sessions to the right day.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.session import scratch_path, table_path
from quarry.sources.tables import BatchTable
from quarry.streaming.reports import run_until_caught_up, stream_table

SCORES = "session_id bigint, platform string, score double"


def bot_scores(sessions: DataFrame, model: PipelineModel) -> DataFrame:
    """The probability of a bot for each row; null where the model never saw one of its categories."""
    known = F.lit(True)
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            for name, labels in zip(stage.getInputCols(), stage.labelsArray):
                known = known & F.coalesce(F.col(name).isin(*labels), F.lit(False))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(sessions).select("session_id", "platform", F.when(known, score).alias("score"))


def score_stream(spark: SparkSession, sessions_path: str, model: PipelineModel, table: BatchTable,
                 checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Store the scores of sessions as they arrive. A table belongs to one stream."""
    return (stream_table(spark, sessions_path, files_per_batch).writeStream
            .foreachBatch(lambda batch, number: table.write(bot_scores(batch, model), number))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def score_distribution(table: BatchTable, starts: DataFrame) -> DataFrame:
    """Sessions by day of their start and platform, with their scores in ten bands.

    ``bands`` counts scores from 0 to under 0.1, and so on; the last one takes in
    1. Copies of a session or a start count once. Sessions without a start have
    no ``day``; those without a score are ``unscored`` and in no band.
    """
    sessions = table.current("session_id", [F.col("batch")])
    days = starts.groupBy("session_id").agg(F.to_date(F.min("started_at")).alias("day"))
    band = sum((F.col("score") >= i / 10).cast("int") for i in range(1, 10))
    return (sessions.join(days, "session_id", "left").withColumn("band", band).groupBy("day", "platform")
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("score").isNull()).alias("unscored"),
                 F.avg("score").alias("mean_score"),
                 F.array(*[F.count_if(F.col("band") == i) for i in range(10)]).alias("bands")))


def bot_score_drift(spark: SparkSession, data_dir: str, model_path: str, work_dir: str | None = None) -> DataFrame:
    """Distribution of a saved model's scores over the stream of sessions."""
    work_dir = work_dir or scratch_path(spark, "bot_score_drift")
    table = BatchTable(spark, f"{work_dir}/scores", SCORES, "bigint")
    run_until_caught_up(score_stream(spark, table_path(data_dir, "sessions"), PipelineModel.load(model_path), table,
                                     f"{work_dir}/progress"))
    return score_distribution(table, spark.read.parquet(table_path(data_dir, "session_starts")))
