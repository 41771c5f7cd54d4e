"""Removal of every byte that lies in a 400-byte string found more than once.

Windows of 400 bytes fall into stretches that share an anchor, and only stretches whose anchor
recurs can repeat. Equal stretches are settled by counting. For the others, one copy of each goes
to the shard of its anchor. There all suffixes are sorted by induction, and a window repeats if
a neighbour in that order agrees with it in 400 bytes. An anchor with very many different
surroundings would overfill a shard, so its stretches are cut again by longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.corpus import read_table, sha256, staged, texts
from meterlens.llm.substring_dedup import paths
from meterlens.llm.suffix_sort import suffix_array
from meterlens.llm.windows import Hashes, stretches

LENGTH = 400
ANCHOR = 200
SHARD_BYTES = 4_000_000  # sorted at a time, or one anchor's texts if they are longer
SHARD_TEXTS = 500  # stretches whose anchor has more different surroundings are cut again, by longer anchors

_BYTE_HASHES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def byte_units(text: str) -> np.ndarray:
    return _BYTE_HASHES[np.frombuffer(text.encode(), np.uint8)]


def _cut_out(docs: DataFrame, parts: DataFrame, length: int) -> DataFrame:
    """The stretches ``parts (doc_id, start, last, core)`` with the bytes that their windows cover."""
    wanted = parts.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "last", "core")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, parts in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "parts"))):
                raw = text.encode()
                cut = [{"doc_id": doc_id, **p, "piece": raw[p["start"] : p["last"] + length]} for p in parts]
                yield pa.RecordBatch.from_pylist(cut, schema)

    schema = pa.schema({"doc_id": pa.int64(), "start": pa.int32(), "last": pa.int32(), "core": pa.int64(), "piece": pa.binary()})
    rows = texts(docs).join(wanted, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "parts")
    return rows.mapInArrow(run, "doc_id long, start int, last int, core long, piece binary")


def repeated_suffixes(pieces: list[bytes], length: int) -> np.ndarray:
    """For each byte of the joined ``pieces``, whether a string of ``length`` bytes starts there,
    within its piece, that also starts elsewhere."""
    raw = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces])
    ends = np.repeat(np.cumsum(sizes), sizes)
    order = suffix_array(np.append(raw.astype(np.int64) + 1, 0))[1:]
    order = order[ends[order] - order >= length]  # neighbours among whole windows
    hashes = Hashes(_BYTE_HASHES[raw])
    window = hashes.of(order, order + length)
    pair = np.flatnonzero(window[1:] == window[:-1])
    found = np.zeros(len(raw), bool)
    found[order[pair]] = found[order[pair + 1]] = True
    return found


def _sort_shards(length: int):
    def settle(rows: list[dict]) -> pa.RecordBatch:
        found = repeated_suffixes([r["piece"] for r in rows], length)
        runs, at = [], 0
        for r in rows:
            here = np.flatnonzero(np.diff(np.concatenate([[0], found[at : at + len(r["piece"])], [0]]).astype(np.int8)))
            runs += [(r["doc_id"], r["start"] + a, r["start"] + b - 1) for a, b in here.reshape(-1, 2).tolist()]
            at += len(r["piece"])
        columns = zip(*runs) if runs else ([],) * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], ["doc_id", "start", "last"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size >= SHARD_BYTES and row["core"] != rows[-1]["core"]:
                    yield settle(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["piece"])
        if rows:
            yield settle(rows)

    return run


def _finer(docs: DataFrame, hot: DataFrame, length: int, anchor: int) -> DataFrame:
    """The stretches ``hot (doc_id, start, last)`` cut again, by a longer anchor."""
    wanted = hot.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "last")).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, parts in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "parts"))):
                units = byte_units(text)
                for p in parts:
                    s = stretches(units[p["start"] : p["last"] + length], length, anchor)
                    columns = (np.full(len(s.first), doc_id), s.first + p["start"], s.last + p["start"], s.core, s.hull)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()))],
                        ["doc_id", "start", "last", "core", "hull"],
                    )

    rows = texts(docs).join(wanted, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "parts")
    return rows.mapInArrow(run, "doc_id long, start int, last int, core long, hull long")


def repeated_windows(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``(doc_id, start, last)``: runs of starts of ``length``-byte strings that occur elsewhere."""
    found = paths(docs, length, anchor, byte_units)
    repeats = None
    while True:
        shared = found.groupBy("core").count().filter(F.col("count") > 1).select("core")
        recurring = staged(found.join(shared, "core"), "stretches")
        kinds = staged(
            recurring.groupBy("core", "hull").agg(
                F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("first"),
                F.min(F.col("last") - F.col("start")).alias("more"),
            ),
            "kinds",
        )
        copied = kinds.filter(F.col("n") > 1).select("core", "hull")
        copies = recurring.join(copied, ["core", "hull"]).select("doc_id", "start", "last")
        repeats = copies if repeats is None else repeats.unionByName(copies)
        if anchor == length:  # a stretch is a single window, so equal ones are all copies
            return repeats

        surroundings = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).filter(F.col("kinds") > 1)
        single = staged(
            kinds.join(surroundings, "core").select(
                "core", "kinds", "first.doc_id", "first.start", (F.col("first.start") + F.col("more")).alias("last")
            ),
            "surroundings",
        )
        pieces = _cut_out(docs, single.filter(F.col("kinds") <= SHARD_TEXTS), length)
        repeats = repeats.unionByName(
            pieces.repartition("core").sortWithinPartitions("core").mapInArrow(
                _sort_shards(length), "doc_id long, start int, last int"
            )
        )
        hot = single.filter(F.col("kinds") > SHARD_TEXTS)
        if hot.isEmpty():
            return repeats
        anchor = length - (length - anchor) // 4
        found = _finer(docs, hot, length, anchor)


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every document.

    A byte goes if a string of ``length`` bytes around it also starts anywhere else, in the same
    document or another; every copy goes, and strings are judged on the texts as given. ``kept``
    holds the remaining bytes, which may end inside a character. Strings never reach across
    documents. Null and empty texts have no bytes; documents without a doc_id take no part.
    """
    runs = repeated_windows(docs, length, anchor).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("start", "last")).alias("runs")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
                raw = np.frombuffer(text.encode(), np.uint8)
                edge = np.zeros(len(raw) + 1, np.int64)
                for r in found or ():
                    edge[r["start"]] += 1
                    edge[r["last"] + length] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(raw), int(gone.sum()), spans, raw[~gone].tobytes()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    rows = texts(docs).join(runs, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "runs")
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_bytes_removed(spark: SparkSession, root: str) -> DataFrame:
    """Digests of what remains of the whole ``documents`` table without repeated strings."""
    return remove_repeated_bytes(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", sha256("kept").alias("kept_sha256")
    )
