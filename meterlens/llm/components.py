"""Connected components of a large undirected graph of numbered nodes, by repeated contraction.

Nodes are contracted under scrambled ids, so even a long chain of rising ids loses a good part of
its nodes in each round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.operators.graph import contracted
from meterlens.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (src, dst)`` that has a link to another
    node; component is the smallest id reachable. Nodes without such a link are left out,
    and so are edges with a null end.

    The heaviest key of any grouping is combined before the shuffle, and joins onto a hub's
    row are plain equi-joins that adaptive execution can split.
    """
    given = cut_lineage(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    )
    labels = contracted(given.select(_code("src").alias("src"), _code("dst").alias("dst")))
    ids = given.select(F.col("src").alias("id")).union(given.select("dst")).distinct()
    named = cut_lineage(ids.join(labels, _code("id") == F.col("node")).select("id", "component"))
    lowest = named.groupBy("component").agg(F.min("id").alias("lowest"))
    return cut_lineage(
        named.join(lowest, "component").select(F.col("id").alias("node"), F.col("lowest").alias("component"))
    )


def _code(name: str) -> Column:
    """A scrambled id; different ids have different codes."""

    def mixed(code: Column, _: Column) -> Column:
        code = code.bitwiseXOR(F.shiftleft(code, 13))
        code = code.bitwiseXOR(F.shiftrightunsigned(code, 7))
        return code.bitwiseXOR(F.shiftleft(code, 17))

    # fewer than four rounds leave small ids nearly in order
    return F.aggregate(F.sequence(F.lit(1), F.lit(4)), F.col(name).cast("long"), mixed)
