"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` (long columns ``a``, ``b``, a != b).

    Two nodes have the same ``component`` value exactly when a path joins
    them; the value itself has no meaning. Each round moves every node to the
    smallest node among itself and its neighbours and contracts the graph.
    Between rounds the nodes are renamed by xxhash64, which maps long values
    one to one, so the order is a new random one each time and the number of
    rounds grows with the logarithm of the graph, also for long chains.
    Edges are deduplicated before each shuffle, so a hub costs no more than
    its distinct neighbours. Null ends are ignored.
    """
    edges = staged(edges.where("a is not null and b is not null and a <> b").select("a", "b").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        lowest = staged(both.groupBy(F.col("a").alias("node"))
                        .agg(F.least(F.min("b"), F.first("a")).alias("low")), "lowest")
        if labels is None:
            labels = lowest.select("node", F.xxhash64("low").alias("component"))
        else:
            moved = labels.join(lowest.withColumnRenamed("node", "component"), "component", "left")
            labels = moved.select("node", F.xxhash64(F.coalesce("low", "component")).alias("component"))
        labels = staged(labels, "labels")
        new_a = edges.join(lowest.select(F.col("node").alias("a"), F.col("low").alias("la")), "a")
        new_b = new_a.join(lowest.select(F.col("node").alias("b"), F.col("low").alias("lb")), "b")
        contracted = new_b.where("la <> lb").select(
            F.xxhash64(F.least("la", "lb")).alias("a"), F.xxhash64(F.greatest("la", "lb")).alias("b"))
        edges = staged(contracted.distinct(), "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
