"""Streaming jobs equal their batch reports, survive restarts and replays."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import spark_rows
from quarry.plans import flights as fl
from quarry.plans import locations as lo
from quarry.plans import taxi as tx
from quarry.streaming import reports as sr


@pytest.mark.parametrize("stream,batch", [
    (sr.streaming_airline_scorecard, fl.airline_scorecard),
    (sr.streaming_top_aircraft, fl.top_aircraft),
    (sr.streaming_monthly_tips, tx.monthly_tips),
    (sr.streaming_location_upsert, lo.location_daily_upsert),
], ids=["scorecard", "top_aircraft", "monthly_tips", "location_upsert"])
def test_stream_equals_batch(spark, odd_dir, tmp_out, stream, batch):
    got = stream(spark, odd_dir, os.path.join(tmp_out, "work"))
    assert spark_rows(got) == spark_rows(batch(spark, odd_dir))


def test_dedup_lands_each_distinct_row_once(spark, odd_dir, tmp_out):
    landed = sr.streaming_flights_dedup(spark, odd_dir, os.path.join(tmp_out, "work"))
    raw = spark.read.parquet(f"{odd_dir}/flights.parquet")
    assert landed.count() == raw.distinct().count()
    assert landed.exceptAll(raw.distinct()).count() == 0


def _split_into_files(spark, src, folder, parts):
    df = spark.read.parquet(src)
    chunks = df.randomSplit([1.0] * parts, seed=3)
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(folder, f"part{i}")
        c.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_restart_counts_every_row_once(spark, mid_dir, tmp_out):
    incoming = os.path.join(tmp_out, "incoming")
    os.makedirs(incoming)
    staged = _split_into_files(spark, f"{mid_dir}/flights.parquet", os.path.join(tmp_out, "staged"), 3)

    def land(i):
        for name in os.listdir(staged[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(staged[i], name), os.path.join(incoming, f"f{i}-{name}"))

    table = sr.report_table(spark, os.path.join(tmp_out, "top"), "TAIL_NUMBER string, count bigint")
    ckpt = os.path.join(tmp_out, "ckpt")
    land(0)
    land(1)
    sr.run_until_caught_up(sr.top_aircraft_stream(spark, incoming, table, ckpt))
    land(2)
    # A new run with the same checkpoint resumes after the files already counted.
    sr.run_until_caught_up(sr.top_aircraft_stream(spark, incoming, table, ckpt))
    sr.run_until_caught_up(sr.top_aircraft_stream(spark, incoming, table, ckpt))
    assert spark_rows(table.newest()) == spark_rows(fl.top_aircraft(spark, mid_dir))


def test_location_stream_in_any_order(spark, mid_dir, tmp_out):
    pages = spark.read.parquet(f"{mid_dir}/location_pages.parquet")
    folder = os.path.join(tmp_out, "pages")
    # Newest fetches arrive first, in their own files.
    newest_first = pages.orderBy(pages.fetched_at.desc())
    newest_first.limit(20).coalesce(1).write.parquet(os.path.join(folder, "a"))
    newest_first.subtract(newest_first.limit(20)).coalesce(1).write.parquet(os.path.join(folder, "b"))
    table = lo.location_table(spark, os.path.join(tmp_out, "loc"), "string")
    for sub in ("a", "b"):
        sr.run_until_caught_up(sr.location_upsert_stream(
            spark, os.path.join(folder, sub), table, os.path.join(tmp_out, f"ckpt-{sub}")))
    got = lo.current_rows(table)
    assert spark_rows(got) == spark_rows(lo.location_daily_upsert(spark, mid_dir))


def test_tip_stream_quarantines_exactly_the_rejects(spark, odd_dir, tmp_out):
    work = os.path.join(tmp_out, "work")
    report = sr.streaming_monthly_tips(spark, odd_dir, work)
    assert report.count() == tx.monthly_tips(spark, odd_dir).count()
    rejects = spark.read.parquet(os.path.join(work, "taxi_rejects"))
    raw = spark.read.parquet(f"{odd_dir}/taxi_rides.parquet")
    want = tx.parse_tip_fields(raw).where("reason IS NOT NULL").select(*raw.columns, "reason")
    assert rejects.select(*raw.columns, "reason").exceptAll(want).count() == 0
    assert rejects.count() == want.count()


def test_scorecard_counts_late_months_across_restarts(spark, mid_dir, tmp_out):
    flights = spark.read.parquet(f"{mid_dir}/flights.parquet")
    incoming = os.path.join(tmp_out, "incoming")
    table = sr.report_table(spark, os.path.join(tmp_out, "scorecard"), fl.airline_scorecard(spark, mid_dir).schema)
    airlines = spark.read.parquet(f"{mid_dir}/airlines.parquet")
    ckpt = os.path.join(tmp_out, "ckpt")
    # Later months arrive first; each arrival is followed by a restart of the stream.
    for month_range in [(10, 12), (5, 9), (1, 4)]:
        part = flights.where(F.col("MONTH").between(*month_range))
        part.coalesce(1).write.mode("append").parquet(incoming)
        sr.run_until_caught_up(sr.scorecard_stream(spark, incoming, airlines, table, ckpt))
    assert spark_rows(table.newest()) == spark_rows(fl.airline_scorecard(spark, mid_dir))
