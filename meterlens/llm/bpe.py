"""Byte-level BPE encoding and decoding with recursive DuckDB queries inside Spark tasks.

A split pattern cuts each text into pieces. Pieces repeat a lot, so each task encodes a piece
only the first time it meets it. New pieces go to DuckDB as token-position rows. A recursive
query joins neighbouring tokens with the merge table and contracts, in every piece, the
leftmost pair of lowest rank, until no piece has a pair left to merge. Decoding joins the ids
with the vocabulary and aggregates the bytes in order.

The query keeps the rows of all its rounds, and a piece has as many rounds as merges. So pieces of
more than LONG_PIECE bytes, such as a run of 100,000 letters, are merged pair by pair from a heap
instead, with the same result. What a task holds is bounded, and it is freed with the task.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.corpus import blocks, read_table, sha256, texts

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

KNOWN_BYTES = 60_000_000  # memory for the pieces that a task remembers before it starts afresh
LONG_PIECE = 64  # bytes
NEW_BYTES = 250_000  # bytes of new pieces encoded by one query
DECODE_TOKENS = 500_000  # tokens decoded by one query, or one document if that has more

# A slot is a token's place: its piece times 2**32, plus its number within the piece. Each round
# keeps only pieces in which a pair was merged, so a piece's last round holds its tokens.
_MERGE = """
WITH RECURSIVE state(step, slot, token) AS (
    SELECT 0, slot, token FROM start
    UNION ALL
    SELECT step + 1,
           CASE WHEN slot > chosen THEN slot - 1 ELSE slot END,
           CASE WHEN slot = chosen THEN merged ELSE token END
    FROM state JOIN (
        SELECT a.slot >> 32 AS piece,
               min(m.merged * 4294967296 + (a.slot & 4294967295)) AS best,
               (piece << 32) + (best & 4294967295) AS chosen,
               (best >> 32)::INTEGER AS merged
        FROM state a
        JOIN state b ON b.slot = a.slot + 1
        JOIN merges m ON m.pair = (a.token << 32) + b.token
        GROUP BY a.slot >> 32
    ) ON piece = slot >> 32
    WHERE slot <> chosen + 1
)
SELECT slot >> 32 AS piece, token
FROM state JOIN (SELECT slot >> 32 AS piece, max(step) AS last FROM state GROUP BY 1)
    ON piece = slot >> 32 AND last = step
ORDER BY slot
"""

_DECODE = """
SELECT doc, string_agg(hex, '' ORDER BY pos) AS hex
FROM ids JOIN vocabulary USING (token) GROUP BY doc ORDER BY doc
"""


@cache
def vocabulary_of(path: str) -> tuple[dict[bytes, int], np.ndarray]:
    """Rank of each token in a file of base64 tokens and ranks, and all merges: head, tail, merged token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    merges = [
        (ranks[token[:k]], ranks[token[k:]], rank)
        for token, rank in ranks.items()
        for k in range(1, len(token))
        if token[:k] in ranks and token[k:] in ranks
    ]
    return ranks, np.array(merges, np.int64).T


class Codec:
    """Encodes and decodes with one vocabulary, as a context that frees its memory at the end."""

    def __init__(self, path: str):
        self.ranks, (head, tail, merged) = vocabulary_of(path)
        self.byte_token = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self._table("merges", pair=(head << 32) + tail, merged=merged)
        self._table("vocabulary", token=np.array([*self.ranks.values()], np.int32), hex=[t.hex() for t in self.ranks])

    def __enter__(self) -> Codec:
        return self

    def __exit__(self, *_) -> None:
        self.known.clear()
        self.db.close()

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        if self.known_bytes > KNOWN_BYTES:
            self.known.clear()
            self.known_bytes = 0
        pieces = [SPLIT.findall(text) for text in texts]
        self._learn(list(set().union(*pieces).difference(self.known)))
        return [b"".join(map(self.known.__getitem__, p)) for p in pieces]

    def _learn(self, pieces: list[str]) -> None:
        block, size = [], 0
        for piece in pieces:
            raw = piece.encode()
            if raw in self.ranks:  # a piece that is a token is never taken apart
                self._remember(piece, self.ranks[raw].to_bytes(4, "little"))
                continue
            if len(raw) > LONG_PIECE:
                self._remember(piece, np.array(self.merge_long(raw), "<u4").tobytes())
                continue
            block.append((piece, raw))
            size += len(raw)
            if size >= NEW_BYTES:
                self._merge(block)
                block, size = [], 0
        if block:
            self._merge(block)

    def _remember(self, piece: str, tokens: bytes) -> None:
        self.known[piece] = tokens
        self.known_bytes += 200 + 4 * len(piece) + len(tokens)  # with what Python adds to each

    def merge_long(self, raw: bytes) -> list[int]:
        """The tokens of a piece, merged pair by pair: lowest rank first, of equal ones the leftmost."""
        ends = list(range(1, len(raw) + 1))  # where the token that starts here ends; 0: merged into another
        starts = list(range(-1, len(raw)))  # where the token before starts

        def pair(at: int) -> tuple[int, int, int] | None:
            end = ends[at]
            rank = self.ranks.get(raw[at : ends[end]]) if end < len(raw) else None
            return None if rank is None else (rank, at, ends[end])

        waiting = [p for p in map(pair, range(len(raw))) if p]
        heapify(waiting)
        while waiting:
            _, at, end = known = heappop(waiting)
            if not ends[at] or pair(at) != known:
                continue  # one of the two has been merged meanwhile
            ends[ends[at]], ends[at] = 0, end
            if end < len(raw):
                starts[end] = at
            for changed in (starts[at], at):
                if changed >= 0 and (p := pair(changed)):
                    heappush(waiting, p)
        return [self.ranks[raw[at:end]] for at, end in enumerate(ends) if end]

    def _merge(self, block: list[tuple[str, bytes]]) -> None:
        lengths = np.array([len(raw) for _, raw in block])
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        self._table(
            "start",
            slot=(np.repeat(np.arange(len(block)), lengths) << 32) + np.arange(lengths.sum()) - starts,
            token=self.byte_token[np.frombuffer(b"".join(raw for _, raw in block), np.uint8)],
        )
        got = self.db.execute(_MERGE).fetchnumpy()
        tokens = np.asarray(got["token"]).astype("<u4")
        ends = np.cumsum(np.bincount(np.asarray(got["piece"]), minlength=len(block)))
        for (piece, _), part in zip(block, np.split(tokens, ends[:-1])):
            self._remember(piece, part.tobytes())

    def decode(self, docs: list[bytes]) -> list[bytes]:
        """The bytes that each document's packed ids stand for."""
        out: list[bytes] = []
        at = 0
        while at < len(docs):
            end, size = at, 0
            while end < len(docs) and (end == at or size + len(docs[end]) // 4 <= DECODE_TOKENS):
                size += len(docs[end]) // 4
                end += 1
            out += self._decode(docs[at:end])
            at = end
        return out

    def _decode(self, docs: list[bytes]) -> list[bytes]:
        lengths = [len(d) // 4 for d in docs]
        self._table(
            "ids",
            doc=np.repeat(np.arange(len(docs), dtype=np.int32), lengths),
            pos=np.arange(sum(lengths), dtype=np.int32),
            token=np.frombuffer(b"".join(docs), "<u4").astype(np.int32),
        )
        found = dict(self.db.execute(_DECODE).fetchall())
        return [bytes.fromhex(found.get(k, "")) for k in range(len(docs))]


def encode(docs: DataFrame, vocabulary: str, decoded: bool = False) -> DataFrame:
    """``(doc_id, n_tokens, token_ids)`` of every whole text; with ``decoded``, also the bytes that the ids
    decode to.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers, the layout of
    training shards. Special tokens have no meaning in a text. Null and empty texts have no
    tokens. ``vocabulary`` is a file that every executor can read at the same path.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with Codec(vocabulary) as codec:
            for batch in batches:
                for part in blocks(batch, "text"):
                    ids = codec.encode(part["text"].to_pylist())
                    columns = {
                        "doc_id": part["doc_id"], "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64()),
                        "token_ids": pa.array(ids, pa.binary()),
                    }
                    if decoded:
                        columns["decoded"] = pa.array(codec.decode(ids), pa.binary())
                    yield pa.RecordBatch.from_pydict(columns)

    return texts(docs).mapInArrow(run, "doc_id long, n_tokens long, token_ids binary" + ", decoded binary" * decoded)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``token_ids`` stand for; null ids give
    empty bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with Codec(vocabulary) as codec:
            for batch in batches:
                for part in blocks(batch, "token_ids"):
                    done = codec.decode([i or b"" for i in part["token_ids"].to_pylist()])
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(done, pa.binary())], [*part.schema.names, "decoded"])

    plain = encoded.select("doc_id", "n_tokens", "token_ids")
    return plain.mapInArrow(run, "doc_id long, n_tokens long, token_ids binary, decoded binary")


def token_round_trip(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of the token ids of all ``documents`` and of the bytes they decode to.
    ``vocabulary`` defaults to the file in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return encode(read_table(spark, root, "documents"), path, decoded=True).select(
        "doc_id", "n_tokens", sha256("token_ids").alias("ids_sha256"), sha256("decoded").alias("decoded_sha256")
    )
