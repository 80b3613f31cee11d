"""Incremental versions of the reports with Structured Streaming.

Each job reads its input table as a file stream, keeps progress and state in
a checkpoint folder, and lands results with exactly-once semantics:

* aggregate reports keep their groups in the state store (no watermark, so
  late rows for old dates or months still count) and, after every
  micro-batch, write the full recomputed report as that batch of a
  :class:`~quarry.sources.tables.BatchTable`, so a replayed batch after a
  restart only writes the same again;
* row outputs (predictions, de-duplicated rows, rejected records) go to the
  Parquet file sink, whose commit log makes appends exactly-once;
* upserts write each micro-batch's rows the same way; readers take the latest row of each key.

``run_until_caught_up`` processes everything available now and stops,
which is how a scheduled incremental job runs; the same queries also run
continuously with another trigger.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.relational import top_k
from quarry.plans import locations as lo
from quarry.plans import taxi as tx
from quarry.plans.flights import scorecard_aggregates
from quarry.plans.sessions import score_sessions
from quarry.session import scratch_path, table_path
from quarry.sources.tables import BatchTable


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder, or one file) as a stream with the table's schema.

    The file stream source reads folders; a table stored as one file is read
    through its parent folder with a file-name filter. Only paths ending in
    ``.parquet`` are checked for that case, so a large table folder is not
    listed an extra time.
    """
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    clean = path.rstrip("/")
    if clean.endswith(".parquet"):
        files = static.inputFiles()
        name = clean.rsplit("/", 1)[-1]
        if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
            return reader.option("pathGlobFilter", name).parquet(clean.rsplit("/", 1)[0])
    return reader.parquet(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed all input, then raise its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _complete_report(aggregated: DataFrame, table: BatchTable, finish, checkpoint: str
                     ) -> StreamingQuery:
    """Write ``finish(all groups)`` as a whole report after every micro-batch."""
    return (aggregated.writeStream.outputMode("complete")
            .foreachBatch(lambda groups, number: table.write(finish(groups), number))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def report_table(spark: SparkSession, path: str, schema) -> BatchTable:
    """A table whose batches are the reports of one stream, numbered by micro-batch."""
    return BatchTable(spark, path, schema, "bigint")


# ------------------------------------------------------------ scorecard

def scorecard_stream(spark: SparkSession, flights_path: str, airlines: DataFrame,
                     table: BatchTable, checkpoint: str) -> StreamingQuery:
    """Keep the carrier scorecard current as flight rows arrive."""
    legs = stream_table(spark, flights_path)
    al = airlines.select(F.col("IATA_CODE").alias("_al_code"),
                         F.col("AIRLINE").alias("AIRLINE_NAME"))
    joined = legs.join(al, legs["AIRLINE"] == al["_al_code"])
    agg = joined.groupBy("AIRLINE_NAME").agg(*scorecard_aggregates())
    return _complete_report(agg, table, lambda b: b, checkpoint)


def streaming_airline_scorecard(spark: SparkSession, data_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    """Scorecard kept up to date from the flights stream; returns the current report."""
    work_dir = work_dir or scratch_path(spark, "streaming_airline_scorecard")
    table = report_table(spark, f"{work_dir}/scorecard", "AIRLINE_NAME string, correct_count bigint, "
                         "diverted_count bigint, cancelled_count bigint, "
                         "avg_distance double, avg_air_time double, "
                         "airline_issue_count bigint, weather_issue_count bigint, "
                         "nas_issue_count bigint, security_issue_count bigint")
    airlines = spark.read.parquet(table_path(data_dir, "airlines"))
    run_until_caught_up(scorecard_stream(spark, table_path(data_dir, "flights"), airlines, table,
                                         f"{work_dir}/scorecard_ckpt"))
    return table.newest()


# ---------------------------------------------------------- top aircraft

def top_aircraft_stream(spark: SparkSession, flights_path: str, table: BatchTable,
                        checkpoint: str, k: int = 10) -> StreamingQuery:
    """Maintain the k busiest tail numbers as flight rows arrive."""
    counts = (stream_table(spark, flights_path).where(F.col("TAIL_NUMBER").isNotNull())
              .groupBy("TAIL_NUMBER").agg(F.count(F.lit(1)).alias("count")))
    return _complete_report(counts, table,
                            lambda b: top_k(b, [F.desc("count"), F.asc("TAIL_NUMBER")], k),
                            checkpoint)


def streaming_top_aircraft(spark: SparkSession, data_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Ten busiest aircraft maintained from the flights stream; returns the current list."""
    work_dir = work_dir or scratch_path(spark, "streaming_top_aircraft")
    table = report_table(spark, f"{work_dir}/top_aircraft", "TAIL_NUMBER string, count bigint")
    run_until_caught_up(top_aircraft_stream(spark, table_path(data_dir, "flights"), table,
                                            f"{work_dir}/top_aircraft_ckpt"))
    return table.newest()


# ----------------------------------------------------------- monthly tips

def monthly_tips_streams(spark: SparkSession, taxi_path: str, table: BatchTable,
                         quarantine_path: str, checkpoint: str) -> list[StreamingQuery]:
    """Two queries over one raw stream: quarantine rejects, and the 2020 report.

    Groups are kept as exact cent sums and counts in the state store; the
    report text is rebuilt from them after each micro-batch.
    """
    raw = stream_table(spark, taxi_path)
    parsed = tx.parse_tip_fields(raw)
    rejects = (parsed.where(F.col("reason").isNotNull()).drop("pickup_at", "payment_code", "tip")
               .writeStream.format("parquet").option("path", quarantine_path)
               .option("checkpointLocation", f"{checkpoint}/rejects")
               .trigger(availableNow=True).start())
    sums = tx.tip_sums(tx.labelled_tips(raw, 2020))
    report = _complete_report(sums, table, tx.tip_report, f"{checkpoint}/report")
    return [rejects, report]


def streaming_monthly_tips(spark: SparkSession, data_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """2020 monthly tip report maintained from raw taxi records; rejects are quarantined."""
    work_dir = work_dir or scratch_path(spark, "streaming_monthly_tips")
    table = report_table(spark, f"{work_dir}/monthly_tips", "Month string, Payment_type string, "
                         "Tips_average_amount string")
    for q in monthly_tips_streams(spark, table_path(data_dir, "taxi_rides"), table,
                                  f"{work_dir}/taxi_rejects", f"{work_dir}/tips_ckpt"):
        run_until_caught_up(q)
    return table.newest()


# ------------------------------------------------------- location upsert

def location_upsert_stream(spark: SparkSession, pages_path: str, table: BatchTable,
                           checkpoint: str) -> StreamingQuery:
    """Store each micro-batch's usable location versions; newer fetches win on reading.

    So arrival order does not matter. A batch is named for its stream and
    number, so a replayed one replaces itself; one of failed fetches only
    changes nothing.
    """
    stream = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex[:12]

    def upsert(batch: DataFrame, number: int) -> None:
        table.write(lo.to_tracked_rows(lo.current_locations(batch)), f"{stream}-{number}")

    return (stream_table(spark, pages_path).writeStream.foreachBatch(upsert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def streaming_location_upsert(spark: SparkSession, data_dir: str,
                              work_dir: str | None = None) -> DataFrame:
    """Locations upserted per micro-batch from page fetches; returns the table."""
    work_dir = work_dir or scratch_path(spark, "streaming_location_upsert")
    table = lo.location_table(spark, f"{work_dir}/locations", "string")
    run_until_caught_up(location_upsert_stream(spark, table_path(data_dir, "location_pages"),
                                               table, f"{work_dir}/locations_ckpt"))
    return lo.current_rows(table)


# ------------------------------------------------------------- de-dup

def dedup_stream(spark: SparkSession, flights_path: str, sink_path: str,
                 checkpoint: str) -> StreamingQuery:
    """Land each distinct flight row once, however late a repeat arrives.

    Without a watermark every distinct row stays in the state store, which is
    what "however late" requires; use the RocksDB state store provider for
    large state.
    """
    return (stream_table(spark, flights_path).dropDuplicates()
            .writeStream.format("parquet").option("path", sink_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


LANDED_FLIGHTS_SQL = "SELECT DISTINCT * FROM flights"


def streaming_flights_dedup(spark: SparkSession, data_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """Flight rows landed once each from the flights stream; returns the landed table."""
    work_dir = work_dir or scratch_path(spark, "streaming_flights_dedup")
    sink = f"{work_dir}/flights_landed"
    run_until_caught_up(dedup_stream(spark, table_path(data_dir, "flights"), sink,
                                     f"{work_dir}/dedup_ckpt"))
    return spark.read.parquet(sink)


# -------------------------------------------------------- bot scoring

def bot_scoring_streams(spark: SparkSession, sessions_path: str, model: PipelineModel,
                        sink_path: str, counts: BatchTable, checkpoint: str
                        ) -> list[StreamingQuery]:
    """Append predictions exactly once and keep a running flagged count.

    The model is loaded once by the caller and applied to every micro-batch
    by the stream plan itself.
    """
    scored = score_sessions(stream_table(spark, sessions_path), model)
    predictions = (scored.writeStream.format("parquet").option("path", sink_path)
                   .option("checkpointLocation", f"{checkpoint}/predictions")
                   .trigger(availableNow=True).start())
    flagged = scored.agg(F.count_if(F.col("prediction") == 1.0).alias("flagged"),
                         F.count(F.lit(1)).alias("scored"))
    running = _complete_report(flagged, counts, lambda groups: groups, f"{checkpoint}/counts")
    return [predictions, running]


def streaming_bot_scoring(spark: SparkSession, data_dir: str, model_path: str,
                          work_dir: str | None = None) -> DataFrame:
    """Predictions landed once per session row from the sessions stream, with a flagged count."""
    work_dir = work_dir or scratch_path(spark, "streaming_bot_scoring")
    model = PipelineModel.load(model_path)
    counts = report_table(spark, f"{work_dir}/flagged", "flagged bigint, scored bigint")
    sink = f"{work_dir}/predictions"
    for q in bot_scoring_streams(spark, table_path(data_dir, "sessions"), model, sink, counts,
                                 f"{work_dir}/bot_ckpt"):
        run_until_caught_up(q)
    return spark.read.parquet(sink)
