"""Credentials found by fixed patterns and by formats inferred from examples.

The fixed patterns find assignments, access keys and hexadecimal keys. Their values label
examples from which a probabilistic automaton is inferred: all examples go into a prefix tree,
and states whose outgoing symbols have compatible frequencies are merged. Words, and
numbers and identifiers too short for a credential, give a second automaton. Every longer token is then scored by how much more likely the first automaton makes its format than the second.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from meterlens.llm import spans
from meterlens.llm.corpus import map_texts, read_table, staged, texts

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "likely")

EXAMPLES = 1500  # examples of each label that train an automaton, the bound of what is collected
ALPHA = 0.01  # confidence of the compatibility test
MIN_SCORE = 0.5  # nats per character by which a credential's format must be the likelier one

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")  # a maximal run, as a match starts where its run does
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_WORD = re.compile(r"[A-Z]?[a-z]+")
_ANY_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]+")

FOUND = f"struct<base: {spans.SPANS}, values: array<string>, others: array<struct<start: int, value: string>>>"


def scan(text: str) -> dict:
    """Spans of the fixed patterns, the credentials in them, and all other tokens of 12 or more
    credential characters."""
    found, values = [], []
    for match in _ASSIGN.finditer(text):
        if len(match[1]) >= 12:
            found.append((*match.span(), "assign"))
            values.append(match[1])
    for match in _ACCESS.finditer(text):
        if len(match[0]) >= 18:
            found.append((*match.span(), "access"))
            values.append(match[0])
    for match in _HEX.finditer(text):
        found.append((*match.span(), "hex"))
        values.append(match[0])
    covered = spans.joined(found)
    others, at = [], 0
    for match in _TOKEN.finditer(text):  # both are in order, so one walk finds all overlaps
        while at < len(covered) and covered[at][1] <= match.start():
            at += 1
        if at == len(covered) or match.end() <= covered[at][0]:
            others.append({"start": match.start(), "value": match[0]})
    return {"base": [spans.row(*s, KINDS) for s in found], "values": values, "others": others}


def shape(value: str) -> str:
    """The classes of the characters: ``A``, ``a``, ``0``, or the character itself."""
    return "".join("A" if "A" <= c <= "Z" else "a" if "a" <= c <= "z" else "0" if "0" <= c <= "9" else c for c in value)


class Automaton:
    """A probabilistic automaton inferred from example strings by state merging."""

    def __init__(self, examples: list[str], alpha: float = ALPHA):
        self.next: list[dict[str, int]] = [{}]
        self.uses: list[dict[str, int]] = [{}]  # how often each symbol left a state; "" ends
        for example in examples:
            state = 0
            for symbol in example:
                self.uses[state][symbol] = self.uses[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.uses.append({})
                state = self.next[state][symbol]
            self.uses[state][""] = self.uses[state].get("", 0) + 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()

    def _alike(self, a: int, b: int) -> bool:
        """Whether the two states' symbol frequencies, and those of the states that follow,
        differ no more than chance allows (Hoeffding bound)."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.uses[a].values()), sum(self.uses[b].values())
            if not n or not m:
                continue
            limit = self.bound * (n**-0.5 + m**-0.5)
            if limit >= 1:  # too few examples to tell; deeper states have fewer still
                continue
            for symbol in self.uses[a].keys() | self.uses[b].keys():
                if abs(self.uses[a].get(symbol, 0) / n - self.uses[b].get(symbol, 0) / m) > limit:
                    return False
            pairs += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Adds the counts of a subtree to the state that takes its place."""
        todo = [(into, tree)]
        while todo:
            into, tree = todo.pop()
            for symbol, n in self.uses[tree].items():
                self.uses[into][symbol] = self.uses[into].get(symbol, 0) + n
            for symbol, child in self.next[tree].items():
                if symbol in self.next[into]:
                    todo.append((self.next[into][symbol], child))
                else:
                    self.next[into][symbol] = child

    def _merge_states(self) -> None:
        kept, at = [0], 0
        known = {0}
        while at < len(kept):  # states next to a kept one are merged into a kept one, or kept
            state = kept[at]
            for symbol in sorted(self.next[state]):
                child = self.next[state][symbol]
                if child in known:
                    continue
                same = next((k for k in kept if self._alike(k, child)), None)
                if same is None:
                    kept.append(child)
                    known.add(child)
                else:
                    self.next[state][symbol] = same
                    self._fold(same, child)
            at += 1
            if any(c not in known for k in kept[:at] for c in self.next[k].values()):
                at = 0  # a fold hung new states below one already visited

    def score(self, text: str) -> float:
        """Log-likelihood of ``text``. An unseen symbol costs as if seen half a time."""
        state, total = 0, 0.0
        for symbol in [*text, ""]:
            uses = self.uses[state] if state is not None else {}
            total += math.log((uses.get(symbol, 0) + 0.5) / (sum(uses.values()) + 33))
            state = self.next[state].get(symbol) if state is not None else None
        return total


def ordinary_tokens(docs: DataFrame, examples: int = EXAMPLES) -> list[str]:
    """Of all distinct words, and other tokens that are too short for a credential, the
    ``examples`` with the smallest hashes."""
    rank = lambda token: (zlib.crc32(token.encode()), token)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: list[str] = []
        for batch in batches:
            for at in range(0, len(batch), 500):
                tokens = {t for text in batch["text"][at : at + 500].to_pylist() for t in _ANY_TOKEN.findall(text)}
                least = heapq.nsmallest(examples, {*least, *(t for t in tokens if len(t) < 12 or _WORD.fullmatch(t))}, key=rank)
        yield pa.RecordBatch.from_arrays([pa.array([rank(t)[0] for t in least], pa.int64()), pa.array(least, pa.string())], ["rank", "token"])

    found = texts(docs).select("text").mapInArrow(run, "rank long, token string")
    return [r["token"] for r in found.distinct().orderBy("rank", "token").limit(examples).collect()]


def infer_formats(found: DataFrame, docs: DataFrame, examples: int = EXAMPLES) -> tuple[Automaton, Automaton]:
    """Automata of credentials and of ordinary tokens, from the ``examples`` distinct strings of
    each label with the smallest hashes."""
    values = found.select(F.explode("found.values").alias("value")).distinct()
    rows = values.orderBy(F.xxhash64("value"), "value").limit(examples).collect()
    return Automaton([shape(r["value"]) for r in rows]), Automaton([shape(t) for t in ordinary_tokens(docs, examples)])


def credentials(docs: DataFrame, examples: int = EXAMPLES, min_score: float = MIN_SCORE) -> DataFrame:
    """``(doc_id, spans)`` of every whole text; null and empty texts have no spans.

    Kinds: ``assign`` (a named value), ``access`` (an access key), ``hex`` (a hexadecimal key),
    and ``likely``, a token whose format the automata find ``min_score`` per character more
    likely for a credential than for an ordinary token. Without any example of a credential
    nothing is likely.
    """
    found = staged(map_texts(docs, scan, FOUND, "found"), "secrets")
    secret, plain = infer_formats(found, docs, examples)

    arrow = to_arrow_type(DataType.fromDDL(spans.SPANS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = lru_cache(10_000)(lambda form: (secret.score(form) - plain.score(form)) / (len(form) + 1))
        for batch in batches:
            rows = [
                f["base"] + [
                    spans.row(o["start"], o["start"] + len(o["value"]), "likely", KINDS)
                    for o in f["others"] if gain(shape(o["value"])) >= min_score
                ]
                for f in batch["found"].to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, arrow)], ["doc_id", "spans"])

    return found.mapInArrow(run, f"doc_id long, spans {spans.SPANS}")


def credential_digests(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and list of the credentials in the whole ``documents`` table."""
    return spans.digests(credentials(read_table(spark, root, "documents")), BASE_KINDS)
