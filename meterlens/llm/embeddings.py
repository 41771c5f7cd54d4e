"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

The signs of a vector's products with random hyperplanes form its bucket in each of several
tables; close vectors share a bucket in at least one of them with high probability. Vectors that
share a bucket are compared exactly, in blocks, so a bucket of any size is spread over tasks.
Each task returns counts of links and a tree of linked vectors, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.components import connected_components
from meterlens.llm.corpus import read_table, staged

MIN_COSINE = 0.98
TABLES = 12
BITS = 16  # with 12 tables, two vectors at cosine 0.98 share a bucket with probability 0.99
BLOCK = 1000  # vectors compared with as many others at a time


def _signatures(vectors: np.ndarray) -> np.ndarray:
    """The bucket of each vector in every table."""
    planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], TABLES * BITS))
    bits = (vectors @ planes > 0).reshape(len(vectors), TABLES, BITS)
    return bits @ (1 << np.arange(BITS))


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch["embedding"].to_pylist()
        out: list = [None] * len(rows)
        for size in {len(r) for r in rows}:
            at = [k for k, r in enumerate(rows) if len(r) == size]
            for k, s in zip(at, _signatures(np.array([rows[k] for k in at], float)).tolist()):
                out[k] = s
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.list_(pa.int32()))], [*batch.schema.names, "buckets"])


def _links(group: dict[str, np.ndarray], min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of one pair of blocks: linked vectors, their numbers of links, and the smallest id of the
    linked vectors around each."""
    vectors = np.stack(group["embedding"]).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    close = vectors @ vectors.T >= min_cosine
    if group["low"][0] != group["high"][0]:  # two blocks: pairs inside one are another group's
        close &= group["block"][:, None] != group["block"]
    np.fill_diagonal(close, False)
    near = close.any(axis=1)
    close, ids, size = close[near][:, near], group["id"][near], group["n"][near]
    root = ids.copy()
    while len(ids):
        lower = np.minimum(root, np.where(close, root, root.max()).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    # a pair that met in an earlier table was counted there
    buckets = np.stack(group["buckets"])[near] if len(ids) else np.zeros((0, TABLES), int)
    for table in range(group["table"][0]):
        close &= buckets[:, table][:, None] != buckets[:, table]
    return ids, close @ size, root


def _compare(min_cosine: float):
    keys = ("label", "dims", "table", "bucket", "low", "high")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            parts = [b for b in (rest, batch) if b is not None and len(b)]
            if not parts:
                continue
            table = pa.Table.from_batches(parts).combine_chunks()
            columns = {c: table[c].to_numpy() for c in table.column_names}
            new = np.zeros(len(table), bool)
            new[0] = True
            for k in keys:
                new[1:] |= columns[k][1:] != columns[k][:-1]
            starts = np.flatnonzero(new)
            ends = np.append(starts[1:], len(table))
            if batch is not None:  # the last group may go on in the next batch
                rest = table.slice(starts[-1]).to_batches()[0]
                starts, ends = starts[:-1], ends[:-1]
            found = [_links({c: v[a:b] for c, v in columns.items()}, min_cosine) for a, b in zip(starts, ends) if b - a > 1]
            if found:
                columns = [pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "links", "root"])

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors``.

    Vectors with equal labels are linked if their cosine, in double precision, is at least
    ``min_cosine``; nothing below it is linked. ``component_id`` is the smallest vec_id reachable
    through links and ``kept`` tells whether that is the vector's own. A vector links with
    nothing if it or its label is null, if it is empty or zero, or if it holds a null or a
    non-finite number. Equal vectors are compared once.
    """
    rows = vectors.select("vec_id", "label", "embedding")
    sound = F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    classes = staged(
        rows.filter(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")),
        "vectors",
    )
    kinds = dict(classes.dtypes)
    hashed = classes.mapInArrow(
        _hash, f"label {kinds['label']}, embedding {kinds['embedding']}, id {kinds['id']}, n long, buckets array<int>"
    )
    filed = staged(
        hashed.select("*", F.size("embedding").alias("dims"), F.posexplode("buckets").alias("table", "bucket")), "buckets"
    )
    key = ["label", "dims", "table", "bucket"]
    sizes = filed.groupBy(*key).count().filter(F.col("count") > 1)
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    placed = filed.join(sizes, key).withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    )
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "id", "n", "embedding", "buckets",
    )
    groups = [*key, "low", "high"]
    linked = staged(
        pairs.repartition(*groups).sortWithinPartitions(*groups).mapInArrow(_compare(min_cosine), "id long, links long, root long"),
        "links",
    )
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(linked.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    judged = classes.join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    return rows.join(judged, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").cast("long").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return near_duplicates(read_table(spark, root, "embeddings"))
