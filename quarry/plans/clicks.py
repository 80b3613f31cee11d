"""Session features from the raw click log, as the bot models read them.

A user's session goes on until more than half an hour passes without an event.
A very active user would keep one task busy if all of their events met there, so
sessions are first built within each day, where days run in parallel, and then
joined across midnight from one row per piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import whole_seconds
from quarry.operators.relational import count_if
from quarry.sources.files import read_table

#: Event types that are counted, and the feature each one adds to.
EVENT_FEATURES = {"view": "item_info_events", "click": "select_item_events", "purchase": "make_order_events"}


def session_features(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per session with its length, events by type, and events per minute.

    Events without a user or a time are left out and repeated rows count once.
    A gap of exactly ``gap_minutes`` doesn't end a session.
    """
    kept = events.where("user_id IS NOT NULL AND ts IS NOT NULL").distinct()
    pieces = (kept.groupBy("user_id", F.to_date("ts").alias("day"), F.session_window("ts", f"{gap_minutes} minutes"))
              .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"),
                   *[count_if(F.col("event_type") == t).alias(c) for t, c in EVENT_FEATURES.items()]))
    in_order = Window.partitionBy("user_id").orderBy("first")
    apart = F.col("first") - F.lag("last").over(in_order) > F.expr(f"INTERVAL '{gap_minutes}' MINUTE")
    sessions = (pieces.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
                .withColumn("session", F.sum("begins").over(in_order)).groupBy("user_id", "session")
                .agg(F.min("first").alias("started_at"), whole_seconds(F.min("first"), F.max("last")).alias("duration"),
                     *[F.sum(c).cast("int").alias(c) for c in EVENT_FEATURES.values()], F.sum("events").alias("events")))
    return sessions.select("user_id", "started_at", "duration", *EVENT_FEATURES.values(),
                           F.when(F.col("duration") > 0, F.col("events") * 60 / F.col("duration")).alias("events_per_min"))


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour features of every session in the click log."""
    return session_features(read_table(spark, data_dir, "events"))


SESSIONIZE_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
b AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM b),
g AS (
  SELECT user_id, min(ts) AS started_at, (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS duration,
         count(*) FILTER (event_type = 'view') AS item_info_events,
         count(*) FILTER (event_type = 'click') AS select_item_events,
         count(*) FILTER (event_type = 'purchase') AS make_order_events, count(*) AS events
  FROM s GROUP BY user_id, session)
SELECT user_id, started_at, duration, item_info_events, select_item_events, make_order_events,
       events * 60 / nullif(duration, 0) AS events_per_min
FROM g
"""
