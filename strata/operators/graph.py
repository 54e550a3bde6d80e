"""Graph algorithms on bipartite edge tables (for example actor-movie or id-work).

Connections between two nodes of one side are never enumerated as pairs. Every round's
result is checkpointed in the shared folder, which cuts lineage and lets a lost executor
recompute only one round.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize

EDGES_PER_TASK = 200_000


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of the undirected graph whose edges join ``a`` and ``b``.

    Returns (node, component) for every node of an edge, component being the smallest node id
    reachable. Each round hangs the neighbours of a node onto the smallest of them, first the
    larger neighbours, then the smaller ones. Chains shorten by a constant factor per round, so a
    chain of a million nodes takes a few dozen rounds at most, and the edges never grow in number.
    Edges with a NULL end are ignored; loops make a component of one.
    """
    known = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    nodes = known.select(F.explode(F.array("u", "v")).alias("u")).distinct()
    oriented = materialize(known.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u != v").distinct())

    def state() -> tuple:
        return tuple(oriented.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before, now = None, state()
    # Unchanged edges are stars; equal counts and hash sums tell that nothing moved.
    while now != before:
        # A round over few edges takes few tasks, however many partitions a shuffle has.
        few = oriented.coalesce(1 + now[0] // EDGES_PER_TASK)
        both = few.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        hung = both.join(smallest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = hung.groupBy("u").agg(F.min("v").alias("m"))
        moved = hung.join(smallest, "u").select(F.inline(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))))
        oriented = materialize(moved.filter("u != v").distinct())
        before, now = now, state()
    stars = oriented.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
    return nodes.withColumnRenamed("u", "node").join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def bipartite_components(edges: DataFrame, node: str, hub: str) -> DataFrame:
    """Connected components of the ``node`` side, linking nodes that share a ``hub``.

    Returns (node, component) where component is the smallest node id of its component.
    Nodes without edges are not in ``edges`` and so not in the result. Nodes that share a hub are
    each linked to the smallest of them, which joins them all without listing pairs.
    """
    links = materialize(edges.select(node, hub).dropna().distinct())
    smallest = links.groupBy(hub).agg(F.min(node).alias("__smallest"))
    return connected_components(links.join(smallest, hub), node, "__smallest").withColumnRenamed("node", node)


def bipartite_hops(edges: DataFrame, node: str, hub: str, source: DataFrame) -> DataFrame:
    """Breadth-first distances on the ``node`` side from the one-row ``source`` (column ``node``).

    One hop is two nodes sharing a hub. Returns (node, hops) for every reachable node, the
    source included with 0.
    """
    links = materialize(edges.select(node, hub).filter(F.col(node).isNotNull() & F.col(hub).isNotNull()).distinct())
    visited = materialize(source.select(node).withColumn("hops", F.lit(0)))
    frontier = visited.select(node)
    seen_hubs = None
    for depth in itertools.count(1):
        hubs = links.join(frontier, node).select(hub).distinct()
        if seen_hubs is not None:
            hubs = hubs.join(seen_hubs, hub, "left_anti")
        hubs = materialize(hubs)
        seen_hubs = hubs if seen_hubs is None else materialize(seen_hubs.unionByName(hubs))
        reached = (links.join(hubs, hub).select(node).distinct()
                   .join(visited.select(node), node, "left_anti"))
        reached = materialize(reached)
        if reached.limit(1).count() == 0:
            return visited
        visited = materialize(visited.unionByName(reached.withColumn("hops", F.lit(depth))))
        frontier = reached
