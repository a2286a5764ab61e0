"""Connected components of an undirected graph, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels each node of `edges` (long columns a, b) with the smallest node it can reach.

    Alternates two star operations: each node first links its larger neighbours to its smallest
    one, then its smaller neighbours and itself to the smallest. Both keep the components, and
    after about log(n) passes every node hangs on its component's smallest. Links can repeat,
    run either way or join a node to itself; such a node is labelled too. Returns (node,
    component), one row per node; no rows for no links. Each pass is checkpointed, so a lost
    executor costs one pass at most.
    """
    loops = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links = (edges.where("a != b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        links = _small_star(_large_star(links)).distinct().checkpoint()
    roots = links.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return loops.join(roots, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("v", "u"))
    # Written out first, so that both sides of the join are shuffled and Spark can split a hub.
    least = both.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    return (both.where("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return (links.join(least, "u")
            .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                    F.col("m").alias("v")))
