"""The route network: reachability in hops, connected groups and importance of airports.

Every flight row is an edge from ORIGIN_AIRPORT to DESTINATION_AIRPORT
(codes exact, cancelled legs included). Only the distinct edges enter the
iterations, so the cost of the fact table is one scan and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import bfs_hops, connected_components, link_importance
from quarry.operators.relational import top_k
from quarry.sources.files import read_table


def busiest_origin(flights: DataFrame) -> str | None:
    """The origin code with the most rows (ties: smallest code); None without flights."""
    counts = flights.groupBy("ORIGIN_AIRPORT").agg(F.count(F.lit(1)).alias("n"))
    first = top_k(counts, [F.desc("n"), F.asc("ORIGIN_AIRPORT")], 1).first()
    return first and first["ORIGIN_AIRPORT"]


def hops_from_busiest(flights: DataFrame) -> DataFrame:
    """Fewest legs from the busiest departure airport to every reachable code."""
    return bfs_hops(flights, busiest_origin(flights), "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")


def airport_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest flight legs needed to reach every airport from the busiest one."""
    return hops_from_busiest(read_table(spark, data_dir, "flights"))


AIRPORT_HOPS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT ORIGIN_AIRPORT AS s, DESTINATION_AIRPORT AS d FROM flights),
src AS (
  SELECT ORIGIN_AIRPORT AS c FROM flights GROUP BY ORIGIN_AIRPORT
  ORDER BY count(*) DESC, ORIGIN_AIRPORT LIMIT 1),
bfs(code, hops) AS (
  SELECT c, 0 FROM src
  UNION
  SELECT e.d, b.hops + 1 FROM bfs b JOIN edges e ON e.s = b.code WHERE b.hops < 64)
SELECT code, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY code
"""


def route_groups(flights: DataFrame) -> DataFrame:
    """Connected networks of airport codes, direction ignored."""
    return connected_components(flights, "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")


def route_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airport codes into connected networks of routes."""
    return route_groups(read_table(spark, data_dir, "flights"))


ROUTE_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT ORIGIN_AIRPORT AS a, DESTINATION_AIRPORT AS b FROM flights
  UNION SELECT DESTINATION_AIRPORT, ORIGIN_AIRPORT FROM flights),
nodes AS (SELECT a AS code FROM e UNION SELECT b FROM e),
reach(code, r) AS (
  SELECT code, code FROM nodes
  UNION
  SELECT reach.code, e.b FROM reach JOIN e ON e.a = reach.r),
comp AS (SELECT code, min(r) AS component FROM reach GROUP BY code)
SELECT code, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by the traffic that reaches them from important airports."""
    return link_importance(read_table(spark, data_dir, "flights"), "ORIGIN_AIRPORT", "DESTINATION_AIRPORT")
