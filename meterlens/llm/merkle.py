"""A Merkle tree over all documents: one root digest vouches for every row of a data set.

Each document is a leaf. The leaves of a source form a tree, and the roots of all sources form the
tree above. In both, every three neighbours (the last ones may be fewer) are hashed into a node of
the next level, until one node is left. A document's proof lists the digests beside its way to the
root. Whoever holds the root can check a single document with it, without the other documents.

Proofs are found by pointer jumping. Each node first knows its parent and the digests of its
siblings. In every round it takes over what the node it points to knows, which doubles the distance,
until all point to the root. Leaves join only at the end, to their own parent.

A path is text: for each level the siblings to the left, ``>``, those to the right, and ``/``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.corpus import staged
from meterlens.llm.places import numbered

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 3  # neighbours hashed into one node
TOP = "top"  # the tree over the sources; theirs are called "-" or "=<source>"


def leaf_digest() -> Column:
    """SHA-256 of the fields, each with its length in bytes, so that no two rows read alike."""
    texts = [F.col(name).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _name(level: Column | int, place: Column, tree: Column) -> Column:
    return F.concat_ws("/", F.lit(level) if isinstance(level, int) else level, place, tree)


def _step(kids: str, own: Column) -> Column:
    """One level of a path: the digests before and after a node's ``own`` (from 0) among ``kids``."""
    left = F.array_join(F.slice(kids, F.lit(1), own), "")
    return F.concat(left, F.lit(">"), F.array_join(F.slice(kids, own + 2, F.lit(WIDTH)), ""), F.lit("/"))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``nodes (tree, place, places, name, digest)``, and the last node of each tree."""
    levels, roots = [], [nodes.filter("places = 1")]
    widest = nodes.agg(F.max("places")).first()[0] or 0
    while widest > 1:
        widest = -(-widest // WIDTH)
        parent = (F.col("place") / WIDTH).cast("long").alias("place")
        kids = F.array_sort(F.collect_list(F.struct("place", "digest", "name")))
        level = nodes.filter("places > 1").groupBy("tree", parent, F.ceil(F.col("places") / WIDTH).alias("places")).agg(kids.alias("k")).select(
            "tree", "place", "places", _name(len(levels) + 1, F.col("place"), F.col("tree")).alias("name"),
            F.col("k.digest").alias("kids"), F.col("k.name").alias("kid_names"),
        )
        levels.append(staged(level.withColumn("digest", F.sha2(F.array_join("kids", ""), 256)), "merkle/levels"))
        nodes = levels[-1]
        roots.append(nodes.filter("places = 1"))
    columns = ["tree", "name", "digest"]
    return levels, reduce(DataFrame.union, [r.select(columns) for r in roots])


def _paths(levels: list[DataFrame], subroots: DataFrame) -> DataFrame:
    """``(name, path, subroot)`` up to the root, for every node above the leaves and every subroot.

    A round joins each node to the one it points to. In round r at most 3^(2^r) nodes point to one:
    6,561 in the fourth. Later rounds have few targets left, under one for 3^16 nodes, and
    adaptive execution broadcasts those by their measured size."""
    edges = [
        level.select(F.col("name").alias("up"), "kids", F.posexplode("kid_names").alias("own", "name"))
        .select("name", "up", _step("kids", F.col("own")).alias("path"))
        for level in levels
    ]
    # leaves wait for the end, but for the only one of a source, which is the source's subroot
    inner = reduce(DataFrame.union, edges).join(subroots.select("name", F.col("digest").alias("subroot")), "name", "left")
    inner = staged(inner.filter("subroot IS NOT NULL OR name NOT LIKE '0/%'"), "merkle/paths")
    reach = 1
    while reach < len(levels):  # no path has more steps than there are levels
        reach *= 2
        to = inner.select(F.col("name").alias("up"), F.col("up").alias("_up"), F.col("path").alias("_path"), F.col("subroot").alias("_subroot"))
        jumped = inner.join(to, "up", "left").select(
            "name", F.coalesce("_up", "up").alias("up"), F.concat("path", F.coalesce("_path", F.lit(""))).alias("path"),
            F.coalesce("subroot", "_subroot").alias("subroot"),
        )
        inner = staged(jumped, "merkle/paths")
    return inner.select("name", "path", "subroot")


def _proofs(leaves: DataFrame) -> DataFrame:
    """``leaves (doc_id, tree, leaf, ...)`` with subroot, root and path."""
    placed = numbered(leaves, "tree", ["doc_id", "leaf"]).withColumn("name", _name(0, F.col("place"), F.col("tree")))
    nodes = placed.select("tree", "place", "places", "name", F.col("leaf").alias("digest"))
    levels, subroots = _grow(nodes)
    subroots = staged(subroots, "merkle/subroots")
    ranked = numbered(subroots.withColumn("all", F.lit(TOP)), "all", ["tree"])
    above, root = _grow(ranked.select(F.lit(TOP).alias("tree"), "place", "places", "name", "digest"))
    root = root.select(F.col("digest").alias("root"))
    if not levels + above:  # one document, or none
        return placed.crossJoin(F.broadcast(root)).withColumns({"subroot": F.col("leaf"), "path": F.lit("")})
    paths = _paths(levels + above, subroots)
    if levels:
        paths = paths.join(levels[0].select("name", "kids"), "name", "full")
    else:
        paths = paths.withColumn("kids", F.lit(None).cast("array<string>"))
    parent = _name(1, (F.col("place") / WIDTH).cast("long"), F.col("tree"))
    alone = F.col("places") == 1
    own = F.when(alone, F.lit("")).otherwise(_step("kids", (F.col("place") % WIDTH).cast("int")))
    return (
        placed.withColumn("name", F.when(alone, F.col("name")).otherwise(parent))
        .join(paths, "name", "left").crossJoin(F.broadcast(root))  # a single row
        .withColumn("subroot", F.coalesce("subroot", "root"))
        .withColumn("path", F.concat(own, F.coalesce("path", F.lit(""))))
    )


def _leaves(docs: DataFrame) -> DataFrame:
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit("-"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), leaf_digest().alias("leaf"))


def manifest(docs: DataFrame) -> DataFrame:
    """``(doc_id, leaf, subroot, root, path)`` of every document.

    Sources come in the order of their bytes, null first, and their documents by doc_id. A null
    field differs from an empty one. Repeated rows are leaves of their own. Columns other than
    FIELDS don't count. An empty table has an empty manifest.
    """
    return _proofs(_leaves(docs)).select("doc_id", "leaf", "subroot", "root", "path")


def folded(leaf: str, path: str) -> Column:
    """The root that follows from a leaf and its path."""
    level = lambda digest, step: F.sha2(
        F.concat(F.substring_index(step, ">", 1), digest, F.substring_index(step, ">", -1)), 256
    )
    steps = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.aggregate(steps, F.col(leaf), level)


def audit(docs: DataFrame, received: DataFrame) -> DataFrame:
    """Checks a copy of ``docs`` that came back from elsewhere, document by document.

    Returns the manifest with ``proof_sha256`` (all digests of the path), ``folded_root`` (what the
    received document and the original path give) and ``verified``. Documents missing from the copy
    have a null folded_root and aren't verified. Rows that share a doc_id are compared in the order
    of their digests.
    """

    def copies(rows: DataFrame) -> DataFrame:
        return rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("leaf")))

    back = copies(_leaves(received)).select("doc_id", "copy", F.col("leaf").alias("received"))
    leaves = copies(_leaves(docs)).join(back, ["doc_id", "copy"], "left").drop("copy")
    root = folded("received", "path")
    return _proofs(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.translate("path", ">/", ""), 256).alias("proof_sha256"),
        root.alias("folded_root"), F.coalesce(root == F.col("root"), F.lit(False)).alias("verified"),
    )
