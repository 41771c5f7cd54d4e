"""Documents that repeat benchmark items, word for word or paraphrased.

Passages are compared in a latent space: a randomised singular value decomposition of TF-IDF
passages gives each hashed word a short vector, and a passage is the sum of its words'
vectors. Passages close to an item in that space are candidates. A candidate is a leak if it holds the
item's answer words (its rarest) and shares a long common subsequence of words with it. A paraphrase may
change the order or many of the words, so a shorter subsequence will do where nearly all answer words
are there.

Every text is split into words once. The hashed words, two bytes each, are stored for all later steps.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.corpus import blocks, read_table, staged

FEATURES = 1 << 16  # hashed words
DIMENSIONS = 32
POWER_ROUNDS = 1
PASSAGE_WORDS = 48
TEXTS_PER_ROW = 1000  # texts whose passages are multiplied at once
SPLITS_PER_TASK = 64
BLOCKS = 64  # of features, whose sums are spread over the tasks
ITEMS_PER_PASS = 5000  # benchmark items searched in one pass over the documents

MIN_COSINE = 0.15
ANSWER_WORDS = 8
MIN_ANSWER_SHARE = 0.5
MIN_SUBSEQUENCE = 0.6  # share of an item's words in the common subsequence
PARAPHRASE_ANSWER_SHARE = 0.85  # with so many answer words,
PARAPHRASE_SUBSEQUENCE = 0.3  # a subsequence of this share is enough
MIN_WORDS = 5  # shorter items can't be told from chance

STEP = 8  # words; passages begin and end at multiples of it
PIECE = 200_000  # words searched at once

_NO_LETTER = re.compile(r"\W+")


class _Buckets(dict):
    """Hashed words, remembered up to a bound; -1 for tokens without a letter or digit."""

    def __missing__(self, token: str) -> int:
        if len(self) > 200_000:
            self.clear()
        word = _NO_LETTER.sub("", token)
        self[token] = bucket = zlib.crc32(word.encode()) % FEATURES if word else -1
        return bucket


_buckets = _Buckets()


def hashed_words(texts: pa.Array) -> list[np.ndarray]:
    """The hashed words of each text: what stands between white space, in lower case and without
    punctuation. Each different token is hashed once."""
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    coded = tokens.flatten().dictionary_encode()
    known = np.fromiter(map(_buckets.__getitem__, coded.dictionary.to_pylist()), np.int32, len(coded.dictionary))
    ids = known[coded.indices.to_numpy()] if len(known) else np.empty(0, np.int32)
    ends = np.cumsum(tokens.value_lengths().to_numpy(), dtype=np.int64)
    return [part[part >= 0].astype(np.uint16) for part in np.split(ids, ends[:-1])]


def words_of(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``(key, words)`` with the packed hashed words of every whole ``text``; null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                words = [w.tobytes() for w in hashed_words(part["text"])]
                yield pa.RecordBatch.from_arrays([part[key], pa.array(words, pa.binary())], [key, "words"])

    given = docs.select(F.col(key).cast("long").alias(key), F.coalesce("text", F.lit("")).alias("text"))
    return given.mapInArrow(run, f"{key} long, words binary")


def _unpacked(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(w, np.uint16) for w in column.to_pylist()]


def document_frequencies(words: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each hashed word occurs, and the number of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for ids in _unpacked(batch["words"]):
                seen[np.unique(ids)] += 1
                n += 1
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*used, -1], pa.int32()), pa.array([*seen[used], n], pa.int64())], ["feature", "n"]
        )

    rows = words.select("words").mapInArrow(run, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    total = np.zeros(FEATURES + 1, np.int64)  # the last place, index -1, counts documents
    got = rows.toArrow()  # FEATURES + 1 rows at most
    total[got["feature"].to_numpy()] = got["n"].to_numpy()
    return total[:-1], int(total[-1])


def _passages(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages of ``texts``, one after another: their features, how often each occurs in its
    passage, and the number of features of each passage."""
    keys, n = [np.empty(0, np.int64)], 0
    for ids in texts:
        keys.append((np.arange(len(ids)) // PASSAGE_WORDS + n) * FEATURES + ids)
        n += -(-len(ids) // PASSAGE_WORDS)
    found, counts = np.unique(np.concatenate(keys), return_counts=True)
    return (found % FEATURES).astype(np.uint16), counts.astype(np.uint8), np.bincount(found // FEATURES).astype(np.uint8)


def _multiply(total: np.ndarray, passages: tuple[np.ndarray, np.ndarray, np.ndarray], idf: np.ndarray, basis: np.ndarray) -> None:
    """Adds to ``total`` the passages' unit-length TF-IDF weights times ``basis`` and back, in
    steps that fit the processor's cache."""
    features, counts, sizes = passages
    passage = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(features)) - (np.cumsum(sizes, dtype=np.int64) - sizes)[passage]
    table = np.zeros((len(sizes), PASSAGE_WORDS), np.uint16)
    weights = np.zeros(table.shape, np.float32)
    table[passage, place] = features
    weights[passage, place] = counts * idf[features]
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-9)
    steps = range(0, len(sizes), 256)
    vectors = np.concatenate([weights[k : k + 256, None] @ basis[table[k : k + 256]] for k in steps])[:, 0]
    order, weights = np.argsort(features, kind="stable"), weights[passage, place]
    for k in range(0, len(order), 1 << 13):
        some = order[k : k + (1 << 13)]
        used, begins = np.unique(features[some], return_index=True)
        total[used] += np.add.reduceat(weights[some, None] * vectors[passage[some]], begins)


def latent_space(words: DataFrame, idf: np.ndarray, dimensions: int = DIMENSIONS, rounds: int = POWER_ROUNDS) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF passages of all of ``words``, one
    row for each feature.

    Each round multiplies a narrow matrix by the passages and back. Tasks return partial rows of
    blocks of features, which are summed before the driver gets FEATURES x ``dimensions``
    numbers and makes the columns orthonormal again.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_PER_ROW):
                parts = _passages(_unpacked(batch["words"][at : at + TEXTS_PER_ROW]))
                if len(parts[0]):
                    yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["features", "counts", "sizes"])

    passes = staged(words.select("words").mapInArrow(split, "features binary, counts binary, sizes binary"), "passages")
    context = passes.sparkSession.sparkContext
    # Every task returns up to FEATURES rows, so small splits are read together.
    passes = passes.coalesce(max(context.defaultParallelism, passes.rdd.getNumPartitions() // SPLITS_PER_TASK))
    shape = (BLOCKS, FEATURES // BLOCKS, dimensions)

    def blocks(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in np.flatnonzero(total.any(axis=1).reshape(BLOCKS, -1).any(axis=1)):
            part = total.reshape(shape)[k].astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([part], pa.binary())], ["block", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, dimensions))
        for batch in batches:
            for k, part in zip(batch["block"].to_pylist(), batch["part"].to_pylist()):
                total.reshape(shape)[k] += np.frombuffer(part, np.float32).reshape(shape[1:])
        yield from blocks(total)

    basis = np.random.default_rng(0).standard_normal((FEATURES, dimensions)).astype(np.float32)
    for _ in range(rounds + 1):
        given = context.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch], given=given) -> Iterator[pa.RecordBatch]:
            total = np.zeros((FEATURES, dimensions))
            for batch in batches:
                for row in zip(*(batch[name].to_pylist() for name in ("features", "counts", "sizes"))):
                    _multiply(total, tuple(map(np.frombuffer, row, (np.uint16, np.uint8, np.uint8))), idf, given.value)
            yield from blocks(total)

        total = np.zeros((FEATURES, dimensions), np.float32)
        kind = "block int, part binary"
        for row in passes.mapInArrow(multiply, kind).repartition("block").mapInArrow(add, kind).toLocalIterator():
            total.reshape(shape)[row["block"]] = np.frombuffer(row["part"], np.float32).reshape(shape[1:])
        basis = np.linalg.qr(total)[0]
        given.unpersist()
    return basis


@dataclass
class Item:
    item_id: int
    n: int
    answer: np.ndarray  # hashed words, the rarest first
    places: dict[int, int]  # by hashed word: a bit for each of its positions
    vector: np.ndarray


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def _items(rows: list, idf: np.ndarray, space: np.ndarray) -> list[Item]:
    items = []
    for (item_id, _), ids in zip(rows, hashed_words(pa.array([text or "" for _, text in rows], pa.string())) if rows else []):
        if len(ids) < MIN_WORDS:
            continue
        places: dict[int, int] = defaultdict(int)
        for k, word in enumerate(ids.tolist()):
            places[word] |= 1 << k
        answer = np.array(sorted(places, key=lambda w: (-idf[w], w))[:ANSWER_WORDS])
        items.append(Item(item_id, len(ids), answer, dict(places), _unit(idf[ids] @ space[ids])))
    return items


def common_subsequence(places: dict, n: int, words: list) -> list:
    """The longest common subsequence of ``words`` and the ``n`` words whose positions ``places``
    has as bits; each word takes a few operations on an ``n``-bit number."""
    full = (1 << n) - 1
    rest = full  # a zero bit for each step of the subsequence
    steps = [(full, None)]
    for word in words:
        if match := places.get(word):
            both = rest & match
            rest = (rest + both | rest - both) & full
            steps.append((rest, word))
    common, bit = [], 1 << n - 1
    at = len(steps) - 1
    while at and bit:
        if steps[at][0] & bit:  # the item's word at this bit is not in the subsequence
            bit >>= 1
            continue
        if steps[at - 1][0] & bit:
            common.append(steps[at][1])
            bit >>= 1
        at -= 1
    return common[::-1]


def _window(n: int) -> tuple[int, int]:
    """Length and distance, in steps, of the passages that are compared with an item of ``n`` words: one of
    them holds any copy of it whole, and not much more. Few lengths serve all items."""
    length = 2
    while STEP * (length - max(1, length // 4)) < n + STEP - 1:
        length += max(1, length // 8)
    return length, max(1, length // 4)


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``first`` up to before its ``last``, and which range each belongs to."""
    sizes = np.maximum(last - first, 0)
    of = np.repeat(np.arange(len(sizes)), sizes)
    return first[of] + np.arange(len(of)) - (np.cumsum(sizes) - sizes)[of], of


class Group:
    """Items that are compared with passages of the same length."""

    def __init__(self, items: list[Item]):
        self.items = items
        self.vectors = np.array([item.vector for item in items], np.float32)
        self.sizes = np.array([len(item.answer) for item in items])
        answers = np.concatenate([item.answer for item in items])
        order = np.argsort(answers, kind="stable")
        self.answers, self.item = answers[order], np.repeat(np.arange(len(items)), self.sizes)[order]
        self.wanted = np.zeros(FEATURES + 1, bool)
        self.wanted[answers] = True

    def answers_in(self, words: np.ndarray, begins: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Passage, item and share of the item's answer words in the passage, where it is high enough. The
        passages go from step ``begins`` up to ``stops``, both rising."""
        at = np.flatnonzero(self.wanted[words])
        answer, of = _ranges(np.searchsorted(self.answers, words[at], "left"), np.searchsorted(self.answers, words[at], "right"))
        step = at[of] // STEP
        passage, of = _ranges(np.searchsorted(stops, step, "right"), np.searchsorted(begins, step, "right"))
        held = np.unique(passage * len(self.answers) + answer[of])  # a word counts once
        pairs, n = np.unique(held // len(self.answers) * len(self.items) + self.item[held % len(self.answers)], return_counts=True)
        passage, item = pairs // len(self.items), pairs % len(self.items)
        share = n / self.sizes[item]
        enough = share >= MIN_ANSWER_SHARE
        return passage[enough], item[enough], share[enough]


class Search:
    """Looks for a set of items in texts."""

    def __init__(self, items: list[Item], idf: np.ndarray, space: np.ndarray):
        self.weighted = np.vstack([idf[:, None] * space, np.zeros((1, space.shape[1]))]).astype(np.float32)  # last: no word
        alike = defaultdict(list)
        for item in items:
            alike[_window(item.n)].append(item)
        self.groups = {window: Group(some) for window, some in alike.items()}
        self.overlap = STEP * max((length for length, _ in self.groups), default=0)

    def leaks(self, texts: list[np.ndarray]) -> list[tuple[int, int, float, float]]:
        """``(text, item_id, cosine, share)`` of each item found in each of the hashed ``texts``, by its best
        passage."""
        best: dict[tuple[int, int], tuple[float, float]] = {}
        pieces, size = [], 0
        for k, text in enumerate(texts):
            for at in range(0, len(text), PIECE):
                pieces.append((k, text[at : at + PIECE + self.overlap]))
                size += len(pieces[-1][1])
                if size >= PIECE:
                    self._search(pieces, best)
                    pieces, size = [], 0
        if pieces:
            self._search(pieces, best)
        return [(k, item_id, cosine, share) for (k, item_id), (share, cosine) in best.items()]

    def _search(self, pieces: list[tuple[int, np.ndarray]], best: dict[tuple[int, int], tuple[float, float]]) -> None:
        """Adds what is found in ``pieces`` to ``best``."""
        steps = np.array([-(-len(words) // STEP) for _, words in pieces])
        ends = np.cumsum(steps)
        words = np.full(STEP * ends[-1], FEATURES, np.int32)
        for (_, ids), first in zip(pieces, ends - steps):
            words[STEP * first : STEP * first + len(ids)] = ids
        piece = np.repeat(np.arange(len(pieces)), steps)
        sums = self.weighted[words].reshape(-1, STEP, self.weighted.shape[1]).sum(axis=1)
        upto = np.vstack([np.zeros((1, sums.shape[1]), np.float32), np.cumsum(sums, axis=0)])
        place = np.arange(len(piece)) - (ends - steps)[piece]
        for (length, distance), group in self.groups.items():
            begins = np.flatnonzero(place % distance == 0)
            stops = np.minimum(begins + length, ends[piece[begins]])
            close = _unit(upto[stops] - upto[begins]) @ group.vectors.T
            passage, item, held = group.answers_in(words, begins, stops)
            candidate = close[passage, item] >= MIN_COSINE
            for k, j, part in zip(passage[candidate], item[candidate], held[candidate]):
                found = group.items[j]
                common = common_subsequence(found.places, found.n, words[STEP * begins[k] : STEP * stops[k]].tolist())
                share = len(common) / found.n
                if share >= (PARAPHRASE_SUBSEQUENCE if part >= PARAPHRASE_ANSWER_SHARE else MIN_SUBSEQUENCE):
                    key = pieces[piece[begins[k]]][0], found.item_id
                    best[key] = max(best.get(key, (0.0, 0.0)), (share, float(close[k, j])))


def item_blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[int, str]]]:
    """``(item_id, text)`` of all items in order, ``size`` at a time."""
    ordered = benchmark.select("item_id", "text").orderBy("item_id").rdd.zipWithIndex()
    numbered = ordered.map(lambda row: (row[1] // size, *row[0])).toDF("block long, item_id long, text string")
    items = staged(numbered, "benchmark")
    for block in range((items.agg(F.max("block")).first()[0] or 0) + 1):
        yield [tuple(r) for r in items.filter(F.col("block") == block).select("item_id", "text").orderBy("item_id").collect()]


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, cosine, share)`` for every document and benchmark item found in it.

    ``share`` is the part of the item's words in the longest common subsequence. Document
    frequencies and the latent space cover all documents, and every whole text is searched. Null
    and empty texts hold no item. Items of fewer than 5 words are not looked for. Without
    documents or items the result is empty.
    """
    spark = docs.sparkSession
    words = staged(words_of(docs), "words")
    frequencies, n = document_frequencies(words)
    idf = np.log((n + 1) / (frequencies + 1)).astype(np.float32) + 0.1
    space = latent_space(words.select("words").unionByName(words_of(benchmark, "item_id").select("words")), idf)

    found = spark.createDataFrame([], "doc_id long, item_id long, cosine double, share double")
    for rows in item_blocks(benchmark, ITEMS_PER_PASS):
        search = spark.sparkContext.broadcast(Search(_items(rows, idf, space), idf, space))

        def run(batches: Iterator[pa.RecordBatch], search=search) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                doc_ids = batch["doc_id"].to_pylist()
                out = [(doc_ids[k], *leak) for k, *leak in search.value.leaks(_unpacked(batch["words"]))]
                columns = zip(*out) if out else ([],) * 4
                types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "cosine", "share"]
                )

        found = found.unionByName(words.mapInArrow(run, found.schema))
    return found


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents in which a benchmark item was found."""
    return docs.join(leaked_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the whole ``documents`` table."""
    return leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
