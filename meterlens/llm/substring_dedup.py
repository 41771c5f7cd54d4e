"""Removal of long word sequences that occur earlier in the corpus.

The k-mers (20 words in a row) of all documents are the edges of a De Bruijn graph. Edges that
follow each other and share an anchor form a path, which takes one row instead of one per k-mer.
A path is nonbranching if its anchor always stands in the same surroundings; its copies then
agree as a whole, and joins on the path's key settle them together. Where paths with one anchor
branch, one copy of each is taken apart into its k-mers. Source coordinates, the document and
the position in it, decide which copy came first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.corpus import read_table, sha256, staged, texts
from meterlens.llm.windows import Hashes, stretches

WINDOW_WORDS = 20
ANCHOR_WORDS = 6

_PATHS = "doc_id long, start int, last int, core long, hull long"

#: The hashed units of a text, words or bytes.
Units = Callable[[str], np.ndarray]


class _WordHashes(dict):
    """Hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_word_hashes = _WordHashes()


def word_units(text: str) -> np.ndarray:
    words = text.encode().split()  # bytes split at ASCII white space only
    return np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))


def paths(docs: DataFrame, window: int, anchor: int, units: Units = word_units) -> DataFrame:
    """One row for each path: its document, the first and last k-mer's position, its anchor
    (``core``) and its key (``hull``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(units(t), window, anchor) for t in batch["text"].to_pylist()]
            ids = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), [len(s.first) for s in found])
            columns = [np.concatenate([getattr(s, c) for s in found]) for c in ("first", "last", "core", "hull")]
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip((ids, *columns), types)], ["doc_id", "start", "last", "core", "hull"]
            )

    return texts(docs).filter("doc_id IS NOT NULL").mapInArrow(run, _PATHS)


def path_kmers(docs: DataFrame, branching: DataFrame, window: int, units: Units = word_units) -> DataFrame:
    """``(doc_id, at, core, kmer)`` of every k-mer of the given paths."""
    wanted = branching.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("start", "last", "core")).alias("paths"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, taken in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "paths"))):
                kmers = Hashes(units(text)).all(window).view(np.int64)
                at = np.concatenate([np.arange(p["start"], p["last"] + 1) for p in taken])
                core = np.repeat([p["core"] for p in taken], [p["last"] - p["start"] + 1 for p in taken])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), doc_id)), pa.array(at, pa.int32()), pa.array(core), pa.array(kmers[at])],
                    ["doc_id", "at", "core", "kmer"],
                )

    rows = texts(docs).join(wanted, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "paths")
    return rows.mapInArrow(run, "doc_id long, at int, core long, kmer long")


def repeated_kmers(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``(doc_id, start, last)``: runs of k-mers, by their positions, that also occur earlier."""
    all_paths = paths(docs, window, anchor)
    shared = all_paths.groupBy("core").count().filter(F.col("count") > 1).select("core")
    shared_paths = staged(all_paths.join(shared, "core"), "paths")

    place = F.struct("doc_id", "start")
    edges = staged(
        shared_paths.groupBy("core", "hull").agg(F.min(place).alias("first"), F.min(F.col("last") - F.col("start")).alias("more")), "edges"
    )
    later = shared_paths.join(edges.select("core", "hull", "first"), ["core", "hull"]).filter(place != F.col("first"))

    branches = edges.groupBy("core").count().filter(F.col("count") > 1).select("core")
    branching = edges.join(branches, "core").select(
        "core", "first.doc_id", "first.start", (F.col("first.start") + F.col("more")).alias("last")
    )
    kmers = staged(path_kmers(docs, branching, window), "kmers")
    spot = F.struct("doc_id", "at")
    firsts = kmers.groupBy("core", "kmer").agg(F.min(spot).alias("first"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    again = kmers.join(firsts, ["core", "kmer"]).filter(spot != F.col("first"))
    return later.select("doc_id", "start", "last").unionByName(
        again.select("doc_id", F.col("at").alias("start"), F.col("at").alias("last"))
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)`` for every document, its kept words joined by blanks.

    A word goes if a run of ``window`` words around it also starts earlier: in a document with a
    smaller doc_id, or earlier in the same one. Runs are judged on the texts as given. Words are
    separated by ASCII white space. Null and empty texts have no words; documents without a
    doc_id take no part and keep all words.
    """
    runs = repeated_kmers(docs, window, anchor).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("start", "last")).alias("runs")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, found in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
                words = text.encode().split()
                edge = np.zeros(len(words) + 1, np.int64)
                for r in found or ():
                    edge[r["start"]] += 1
                    edge[r["last"] + window] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                kept.append(b" ".join([words[k] for k in np.flatnonzero(~gone)] if found else words).decode())
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(kept, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    rows = texts(docs).join(runs, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "runs")
    return rows.mapInArrow(run, "doc_id long, text string, n_words long, n_removed long")


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """Digests of what remains of the whole ``documents`` table without repeated sequences."""
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", sha256("text").alias("kept_sha256")
    )
