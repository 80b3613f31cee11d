"""Iterative graph operators on edge DataFrames: BFS hop counts and components.

Both iterate joins until nothing changes. Each round's state is written to the
shared scratch folder, which cuts the lineage (plans stay small) and lets a
lost executor's work be re-read instead of recomputed from round one. The
driver only sees a count or a checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import discard, stored


def bfs_hops(edges: DataFrame, source, src: str = "src", dst: str = "dst") -> DataFrame:
    """Least number of directed edges from ``source`` to every reachable node.

    Returns ``code`` and ``hops`` (the source has 0; None reaches nothing). Each round expands only
    the newest frontier and drops nodes already reached (an anti-join), so
    every node is visited once; the search ends when a round reaches nothing.
    """
    e = stored(edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d"))
               .where(F.col("_s").isNotNull() & F.col("_d").isNotNull()).distinct(), "edges")
    visited = edges.sparkSession.createDataFrame([(source, 0)], "code string, hops int").where("code IS NOT NULL")
    frontier, hop = visited, 0
    while True:
        hop += 1
        reached = stored(frontier.join(e, frontier["code"] == e["_s"])
                         .select(F.col("_d").alias("code")).distinct()
                         .join(visited, "code", "left_anti")
                         .withColumn("hops", F.lit(hop)), "reached")
        if reached.isEmpty():
            return visited
        # A union of stored rounds: its lineage stays one level deep.
        visited = visited.unionByName(reached)
        frontier = reached


def component_labels(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest connected node of every node: ``node`` and ``component``.

    Rewires the edges until every component is a star around its smallest
    node. A round first points each node's larger neighbours at the smallest
    node it sees, then does the same for the smaller neighbours; that keeps
    the components, never adds edges and halves long chains, so the rounds
    grow with the logarithm of the number of nodes. Minima are taken by
    aggregation and joined back, so no neighbour list is ever collected and a
    hub with a third of all edges is reduced before the shuffle.
    Rows with a null end are ignored; a self-loop makes a node of its own.
    """
    pairs = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull()))
    links = stored(pairs.distinct(), "links")
    nodes = links.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    state = None
    stars = links.where("u > v")
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        least = least.select("u", F.least("u", "m").alias("m"))
        larger = (both.join(least, "u").where("v > u")
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = (larger.join(least, "u")
                   .select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m")))
                           .alias("e"))
                   .select(F.col("e.v").alias("u"), F.col("e.m").alias("v"))
                   .where("u > v").distinct())
        following = stored(smaller, "stars")
        mark = following.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state is not None:
            discard(stars)
        stars = following
        if mark == state:
            break
        state = mark
    return (nodes.join(stars, nodes["node"] == stars["u"], "left")
            .select("node", F.coalesce("v", "node").alias("component")))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Undirected components: ``code``, ``component`` (smallest member), ``size``."""
    labels = component_labels(edges, a, b)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("code"), "component", "size")


def link_importance(links: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
                    tolerance: float = 1e-10, steps: int = 8) -> DataFrame:
    """How much weight each node gets from its links: ``code`` and ``importance``, which add up to 1.

    Every row is a link, so repeated rows weigh more. A node passes ``damping``
    of its importance on along its links and the rest to all nodes alike; a node
    without outgoing links passes everything to all alike. Links with a null end
    are ignored.

    The even part travels through one extra node, whose name is null. That makes
    each step a plain join and aggregation, without a total that all rows need.
    Results are stored after every ``steps`` steps, until they change by less
    than ``tolerance`` in sum. Networks with few links between them settle slowly,
    at a steady rate; the rest of that change is then added at once.
    """
    spark = links.sparkSession
    pairs = stored(links.select(F.col(src).alias("s"), F.col(dst).alias("d")).where("s IS NOT NULL AND d IS NOT NULL")
                   .groupBy("s", "d").agg(F.count(F.lit(1)).alias("n")), "links")
    leaving = pairs.groupBy("s").agg(F.sum("n").alias("total"))
    nodes = pairs.select(F.explode(F.array("s", "d")).alias("code")).distinct().join(
        leaving.withColumnRenamed("s", "code"), "code", "left")
    count = nodes.count()
    if not count:
        return spark.createDataFrame([], "code string, importance double")
    nobody = F.lit(None).cast(pairs.schema["s"].dataType)
    shares = stored(
        pairs.join(leaving, "s").select("s", "d", (damping * F.col("n") / F.col("total")).alias("share"))
        .unionByName(nodes.select(F.col("code").alias("s"), nobody.alias("d"),
                                  F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping).alias("share")))
        .unionByName(nodes.select(nobody.alias("s"), F.col("code").alias("d"), F.lit(1.0 / count).alias("share"))), "shares")
    state = shares.select(F.col("d").alias("code")).distinct().select(
        "code", F.lit(1.0 / (count + 1)).alias("value"), F.lit(0.0).alias("change"))
    while True:
        following = state.select("code", "value")
        for _ in range(steps):
            following = (following.join(shares, F.expr("code <=> s")).groupBy(F.col("d").alias("code"))
                         .agg(F.sum(F.col("value") * F.col("share")).alias("value")))
        before = state.toDF("old_code", "old_value", "old_change")
        following = stored(following.join(before, F.expr("code <=> old_code")).select(
            "code", "value", (F.col("value") - F.col("old_value")).alias("change"), "old_change"), "importance")
        moved, total, both, last = following.agg(
            F.sum(F.abs("change")), F.sum(F.when(F.col("code").isNotNull(), F.col("value"))),
            F.sum(F.col("change") * F.col("old_change")), F.sum(F.col("old_change") * F.col("old_change"))).first()
        if moved < tolerance:
            return following.where("code IS NOT NULL").select("code", (F.col("value") / total).alias("importance"))
        # Changes that shrink at an even rate add up to a geometric series.
        rate = both / last if last else 0.0
        ahead = rate / (1 - rate) if 0 < rate < 0.5 else 0.0
        state = following.select("code", (F.col("value") + ahead * F.col("change")).alias("value"),
                                 (F.lit(0.0) if ahead else F.col("change")).alias("change"))
