"""Iterative graph operators over edge DataFrames, for relay networks per snapshot.

Both algorithms repeat a join and an aggregation until nothing changes, checking
convergence with one count per round. Each round's result is written to the shared
checkpoint folder, so lineage stays short and a lost executor recomputes one round, not
all of them.

Nodes are identified by (``part`` columns, node id); edges never cross a part. Relay
hubs receive the edges of many nodes and a large component gives one label to many
nodes; the joins onto per-node tables are plain equi-joins, whose large keys adaptive
execution splits over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.session import cut_lineage as _cut


def connected_components(edges: DataFrame, part: Sequence[str]) -> DataFrame:
    """Connected components of an undirected graph given as ``(part..., src, dst)`` rows.

    Returns ``(part..., node_id, component)`` with component = smallest id of the component. An
    edge from a node to itself adds the node; edges with a null end are left out.
    """
    p = list(part)
    edges = _cut(edges.select(*p, "src", "dst").dropna(subset=["src", "dst"]).distinct())

    def code(name: str) -> Column:
        """The id behind its hash, so that codes have a scrambled order and no two ids share one."""
        return F.struct(F.xxhash64(name).alias("hash"), F.col(name).alias("id"))

    labels = contracted(edges.select(*p, code("src").alias("src"), code("dst").alias("dst")), p)
    nodes = edges.select(*p, F.explode(F.array("src", "dst")).alias("node_id")).distinct()
    named = nodes.join(labels.select(*p, F.col("node.id").alias("node_id"), "component.id"), p + ["node_id"], "left")
    named = _cut(named.select(*p, "node_id", F.coalesce("id", "node_id").alias("label")))
    lowest = named.groupBy(*p, "label").agg(F.min("node_id").alias("component"))
    return named.join(lowest, p + ["label"]).select(*p, "node_id", "component")


def contracted(edges: DataFrame, part: Sequence[str] = ()) -> DataFrame:
    """``(part..., node, component)`` for every node of the undirected ``edges (part..., src, dst)`` that
    has a link to another one; component is one node of each connected component.

    Each round gives every node the smallest id among itself and its neighbours, and replaces the
    ends of every edge by these ids. Edges whose ends agree vanish. If the order of the ids has nothing
    to do with the links, a good part of the nodes goes in each round, even along a chain. When no
    edge is left, the rounds' mappings are followed from the last, which is the smallest, to the
    first, each in a plan of its own: the driver never holds the broadcasts of more than one round.
    """
    p = list(part)

    def tidy(edges: DataFrame) -> DataFrame:
        ends = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        return _cut(edges.filter(F.col("src") != F.col("dst")).select(*p, *ends).distinct())

    edges = tidy(edges)
    rounds = []
    while not rounds or not edges.isEmpty():
        ends = edges.unionByName(edges.select(*p, F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = ends.groupBy(*p, F.col("src").alias("node")).agg(F.min("dst").alias("low"))
        smallest = _cut(lowest.select(*p, "node", F.least("node", "low").alias("component")))
        rounds.append(smallest)
        moved = edges
        for end in ("src", "dst"):
            new = smallest.select(*p, F.col("node").alias(end), F.col("component").alias(f"new_{end}"))
            moved = moved.join(new, [*p, end])
        edges = tidy(moved.select(*p, F.col("new_src").alias("src"), F.col("new_dst").alias("dst")))
    labels = rounds.pop()
    while rounds:
        step = labels.select(*p, F.col("node").alias("component"), F.col("component").alias("lower"))
        labels = _cut(rounds.pop().join(step, [*p, "component"], "left").select(
            *p, "node", F.coalesce("lower", "component").alias("component")
        ))
    return labels


def unavoidable_nodes(edges: DataFrame, paths: DataFrame) -> DataFrame:
    """``(node_id, cut)``: every node ``cut`` that no way from ``node_id`` to an exit avoids, itself
    excepted (its dominators).

    ``edges`` are all ``(src, dst)`` steps. ``paths (node_id, via)`` hold one known way to an exit for
    each node, as an array without the node; only nodes on it can be unavoidable, so these are the
    candidates. A candidate falls when some step leads to a node that has a way around it. Each round
    looks only at steps into nodes that lost candidates in the round before.
    """
    steps = _cut(edges.filter(F.col("src") != F.col("dst")).distinct())
    cuts = _cut(paths.select("node_id", F.explode("via").alias("cut")).filter("node_id <> cut").distinct())

    def around(ways: DataFrame) -> DataFrame:
        """Candidates of a step's start which ``ways (src, dst, cut)`` avoid."""
        return ways.filter("dst <> cut").select(F.col("src").alias("node_id"), "cut").distinct()

    own = steps.join(cuts.withColumnRenamed("node_id", "src"), "src")
    lost = _cut(around(own.join(cuts.withColumnRenamed("node_id", "dst"), ["dst", "cut"], "left_anti")))
    while not lost.isEmpty():
        cuts = _cut(cuts.join(lost, ["node_id", "cut"], "left_anti"))
        into = steps.join(lost.withColumnRenamed("node_id", "dst"), "dst")
        lost = _cut(around(into).join(cuts, ["node_id", "cut"], "left_semi"))
    return cuts


def hops_to_exit(edges: DataFrame, bounds: DataFrame, part: Sequence[str]) -> DataFrame:
    """Fewest directed edges from each node to an exit.

    ``edges`` are ``(part..., src, dst)``; ``bounds`` are ``(part..., node_id, distance)``
    upper bounds that are 0 at exits (for a route, the hops left along one line). Rounds
    relax distance(u) = min(distance(u), 1 + distance(v)) over edges u -> v until no
    distance shrinks; a route of h hops is found in at most h rounds, and usually in the
    few rounds it takes to switch between lines. After the first round only edges into nodes
    whose distance just shrank matter, so what a round moves and writes shrinks too.
    """
    key = [*part, "node_id"]
    bounds = bounds.dropna(subset=key).groupBy(*key).agg(F.min("distance").cast("int").alias("distance"))
    known = dist = _cut(bounds)
    steps = _cut(edges.select(*part, "src", "dst").filter("src <> dst").distinct())
    shrunk, improved = dist, None
    while True:
        ways = steps.join(shrunk.withColumnRenamed("node_id", "dst"), [*part, "dst"])
        # Kept as a table, whose small size lets the join with all nodes do without a shuffle.
        ways = _cut(ways.groupBy(*part, F.col("src").alias("node_id")).agg((F.min("distance") + 1).alias("shorter")))
        shrunk = _cut(ways.join(dist, key).filter("shorter < distance").select(*key, F.col("shorter").alias("distance")))
        if shrunk.isEmpty():
            return dist
        if improved is not None:
            shorter = improved.unionByName(shrunk).groupBy(*key).agg(F.min("distance").alias("distance"))
        improved = shrunk if improved is None else _cut(shorter)
        dist = known.join(improved.withColumnRenamed("distance", "shorter"), key, "left").select(
            *key, F.coalesce("shorter", "distance").alias("distance")
        )
