"""Repairs the turns of damaged conversations with the fewest edits.

A sound conversation is an optional system turn, then user and assistant in turn, ending with the
assistant; or it is empty. Every turn can be kept, get another role or be deleted, and empty turns can
be inserted. Blank and repeated turns must go. The cheapest edits follow from the end of a
conversation to its start: for each role that may stand before a turn, what will the rest cost?

These costs form a vector of four numbers. Without their common part only a few vectors occur, so
tables hold how any three turns in a row change each of them (the method of the Four Russians). A
conversation is worked off in such blocks. Then its edits are read off from the start: each block is
expanded again, backward from the vector behind it, and the first letter in the alphabet that keeps
the cost is taken. Long conversations are cut into chunks: the tables tell what a chunk does to every
vector, so chunks are worked off on their own, and only these summaries meet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.corpus import staged
from meterlens.llm.places import numbered

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; keeping a turn costs nothing
BLOCK = 3  # turns in a block
CHUNK = 999 * BLOCK  # turns of a conversation handled at once

# States: what stands before a turn. From each, the role that an inserted or changed turn gets.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
LETTER = "?sua"
NAMES = {"u": "user", "a": "assistant"}

# Symbols of turns: twice the role (user, assistant, system, another) plus one if truncated.
MUST_GO, FILLER = 8, 9
ROLES = (USER, ASSISTANT, SYSTEM, None)

BLANKS = r"\x20\x09-\x0D"


def _allowed(state: int, role: int | None) -> bool:
    return role is not None and (role == NEXT[state] or (state, role) == (START, SYSTEM))


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs when turns may be inserted first; two more never pay, but SYSTEM needs two at the end."""
    for _ in range(3):
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


END = _with_inserts([0, 99, 99, 0])


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs before a turn, from those after it."""
    if symbol == FILLER:
        return after
    costs = [DELETE + cost for cost in after]
    if symbol < MUST_GO:
        role, truncated = ROLES[symbol // 2], symbol % 2 * TRUNCATED
        for state in range(4):
            costs[state] = min(costs[state], REROLE + truncated + after[NEXT[state]])
            if _allowed(state, role):
                costs[state] = min(costs[state], truncated + after[role])
    return _with_inserts(costs)


def _normal(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(cost - min(costs) for cost in costs)


@cache
def vectors() -> list[tuple[int, ...]]:
    """All normalised cost vectors that can occur, that of the end first."""
    found = [_normal(END)]
    for vector in found:  # grows on the way
        found += dict.fromkeys(v for s in range(FILLER) if (v := _normal(_before(s, vector))) not in found)
    return found


@cache
def blocks() -> dict[str, list[int]]:
    """For every block of symbols: the number of the vector before it, by that of the vector after it."""
    number = {vector: k for k, vector in enumerate(vectors())}
    single = {str(s): [number[_normal(_before(s, v))] for v in vectors()] for s in range(FILLER + 1)}
    table = {}
    for symbols in product(single, repeat=BLOCK):
        table["".join(symbols)] = whole = list(range(len(number)))
        for symbol in reversed(symbols):
            whole[:] = [single[symbol][k] for k in whole]
    return table


@cache
def expand(block: str, after: int, state: int) -> tuple[tuple[tuple[str, str], ...], int]:
    """The edits and resulting roles for each turn of a block, and the state behind it."""
    costs = [vectors()[after]]
    for symbol in reversed(block):
        costs.append(_before(int(symbol), costs[-1]))
    out = []
    for symbol in map(int, block):
        now, then = costs.pop(), costs[-1]
        if symbol == FILLER:
            continue
        edits = roles = ""
        role = None if symbol == MUST_GO else ROLES[symbol // 2]
        truncated = symbol % 2 * TRUNCATED
        while edits[-1:] in ("", "I"):
            if now[state] == DELETE + then[state]:
                edits, roles = edits + "D", roles + "-"
                continue
            if now[state] == INSERT + now[NEXT[state]]:
                edits, state = edits + "I", NEXT[state]
            elif _allowed(state, role) and now[state] == truncated + then[role]:
                edits, state = edits + "K", role
            else:
                edits, state = edits + "R", NEXT[state]
            roles += LETTER[state]
        out.append((edits, roles))
    return tuple(out), state


def _cut(symbols: str) -> list[str]:
    """The blocks of a chunk; fillers complete the last one."""
    symbols += str(FILLER) * (-len(symbols) % BLOCK)
    return [symbols[k : k + BLOCK] for k in range(0, len(symbols), BLOCK)]


def _behind(parts: list[str], after: int) -> list[int]:
    """The vector behind each block, and last the one before them all, listed from the end."""
    found = [after]
    for part in reversed(parts):
        found.append(blocks()[part][found[-1]])
    return found


def edits_of(symbols: str, after: int, state: int, last: bool) -> tuple[list[tuple[str, str]], int]:
    """Edits and roles for each turn of a chunk, and the state behind it; inserts at the end of the
    conversation belong to its last turn."""
    parts = _cut(symbols)
    behind = _behind(parts, after)[:-1]
    out: list[tuple[str, str]] = []
    for part in parts:
        done, state = expand(part, behind.pop(), state)
        out += done
    while last and END[state]:
        state = NEXT[state]
        out[-1] = (out[-1][0] + "I", out[-1][1] + LETTER[state])
    return out, state


def faults(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation in order, with the first fault of each.

    Order: turn (nulls first), role, text. Equal rows of one turn become one row with ``copies``. A null
    role or text reads as one blank. Rows without a conv_id belong to no conversation and are left out.
    """
    blank = F.lit(" ")
    turns = conversations.filter("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")
    ).groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    said = ["conv_id", "role", "text"]
    again = turns.groupBy(*said).agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    placed = numbered(turns.join(again.drop("n"), said, "left"), "conv_id", ["turn", "role", "text"])
    fault = (
        F.when(~F.col("text").rlike(f"[^{BLANKS}]"), "blank")
        .when(F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn")), "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{BLANKS}]*\z"), "truncated")
    )
    return placed.withColumn("fault", fault).drop("first")


def repaired(conversations: DataFrame) -> DataFrame:
    """``faults`` with the cheapest ``edits`` of each row and the ``roles`` that they give.

    Both have a letter for each edit: I (insert an empty turn), then one of D (delete), K (keep) and R
    (change the role); inserts behind the last turn follow it. Copies of a turn are deleted. Of
    equally cheap edits the first in the alphabet count. Any other role than system, user and
    assistant is told by its first letter alone.
    """
    turns = staged(faults(conversations), "turns")
    role = F.substring("role", 1, 1)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(
        2 * F.when(role == "u", 0).when(role == "a", 1).when(role == "s", 2).otherwise(3) + (F.coalesce("fault", F.lit("")) == "truncated").cast("int")
    )
    chunk = F.floor(F.col("place") / CHUNK).alias("chunk")
    row = F.struct("place", symbol.cast("string").alias("symbol"))
    chunks = turns.groupBy("conv_id", chunk, "places").agg(F.array_sort(F.collect_list(row)).alias("rows")).select(
        "conv_id", "chunk", "places", F.array_join("rows.symbol", "").alias("symbols")
    )
    chunks = staged(chunks, "turns/chunks")
    known = chunks.join(_joints(chunks.filter(F.col("places") > CHUNK)), ["conv_id", "chunk"], "left")

    @F.pandas_udf("array<struct<edits string, roles string>>")
    def edited(symbols: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([
            [{"edits": e, "roles": r} for e, r in edits_of(*given)[0]] for given in zip(symbols, after, state, last)
        ])

    last = (F.col("chunk") + 1) * CHUNK >= F.col("places")
    found = known.select(
        "conv_id", "chunk", F.posexplode(edited("symbols", F.coalesce("after", F.lit(0)), F.coalesce("state", F.lit(START)), last))
    ).select("conv_id", (F.col("chunk") * CHUNK + F.col("pos")).alias("place"), "col.*")
    own = F.regexp_instr("edits", F.lit("[^I]"))
    copies = F.col("copies").cast("int") - 1
    more = lambda name, letter: F.overlay(name, F.repeat(F.lit(letter), copies), own + 1, F.lit(0)).alias(name)
    return turns.join(found, ["conv_id", "place"]).select(*turns.columns, more("edits", "D"), more("roles", "-"))


def sound_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations themselves, from ``repaired``: ``(conv_id, place, step, role, text)``,
    in the order of place and step."""
    edits = F.posexplode(F.arrays_zip(F.split("edits", "").alias("edit"), F.split("roles", "").alias("by")))
    given = turns.withColumnsRenamed({"role": "said_by", "text": "said"}).select("conv_id", "place", "said_by", "said", edits)
    edit, by = F.col("col.edit"), F.col("col.by")
    named = F.when(edit == "K", F.col("said_by")).when(by == "u", NAMES["u"]).otherwise(NAMES["a"])
    text = F.when(edit == "I", "").otherwise(F.col("said"))
    return given.filter(edit.isin("I", "K", "R")).select(
        "conv_id", "place", F.col("pos").alias("step"), named.alias("role"), text.alias("text")
    )


class _Summary:
    """What the report says of one conversation, built up turn by turn."""

    def __init__(self, conv_id: int):
        self.conv_id, self.first, self.latest, self.distinct, self.before = conv_id, None, None, 0, None
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
        self.audit: list[str] = []
        self.text = hashlib.sha256()
        self.empty = True

    def add(self, turn: int | None, role: str, text: str, copies: int, fault: str | None, edits: str, roles: str) -> None:
        if turn is not None and turn != self.latest:
            self.first = turn if self.first is None else self.first
            self.latest = turn
            self.distinct += 1
        if self.before is not None:
            self.counts["illegal"] += self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        self.counts["illegal"] += copies - 1
        if fault:
            self.counts[fault] += 1
        self.counts["blank" if fault == "blank" else "duplicate"] += copies - 1
        self.counts["cost"] += DELETE * edits.count("D") + INSERT * edits.count("I") + REROLE * edits.count("R")
        if fault == "truncated" and ("K" in edits or "R" in edits):
            self.counts["cost"] += TRUNCATED
        self.audit.append(edits)
        for edit, by in zip(edits, roles):
            if edit != "D":
                line = f"{role if edit == 'K' else NAMES[by]}:{'' if edit == 'I' else text}"
                self.text.update((line if self.empty else f"\n{line}").encode())
                self.empty = False

    def row(self) -> dict:
        gaps = self.latest - self.first + 1 - self.distinct if self.distinct else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.counts, "audit": "".join(self.audit), "repaired_sha256": self.text.hexdigest()}


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def report(conversations: DataFrame, expected: DataFrame) -> DataFrame:
    """One row for each conv_id of ``expected``: missing turn numbers (gaps), faults, neighbours whose roles
    can't follow each other (illegal), the cost and letters of the cheapest edits, and the SHA-256 of the
    repaired turns as ``role:text`` lines. Conversations without turns have zeros and empty texts.

    A digest takes its text in order, so one task reads a conversation from end to end. It holds a turn at
    a time, besides the letters of the edits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in REPORT.split(", ")])
        now = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Summary(conv_id)
                now.add(*turn)
            yield pa.RecordBatch.from_pylist(done, schema)
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], schema)

    ordered = repaired(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "place")
    found = ordered.select("conv_id", "turn", "role", "text", "copies", "fault", "edits", "roles").mapInArrow(run, REPORT)
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return expected.select("conv_id").filter("conv_id IS NOT NULL").distinct().join(found, "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in found.columns[1:])
    )


def _joints(chunks: DataFrame) -> DataFrame:
    """``(conv_id, chunk, after, state)``: the vector behind each chunk of a long conversation and the
    state before it. A chunk's summary, a few hundred numbers, stands for CHUNK turns."""

    @F.pandas_udf("struct<before array<int>, states array<int>>")
    def summary(symbols: pd.Series) -> pd.DataFrame:
        numbers = range(len(vectors()))
        return pd.DataFrame({
            "before": [[_behind(_cut(s), k)[-1] for k in numbers] for s in symbols],
            "states": [[edits_of(s, k, state, False)[1] for k in numbers for state in range(4)] for s in symbols],
        })

    @F.pandas_udf("array<struct<chunk long, after int, state int>>")
    def scan(parts: pd.Series) -> pd.Series:
        out = []
        for chunks in parts:
            after, state = [0], START
            for chunk in reversed(chunks[1:]):
                after.append(int(chunk["before"][after[-1]]))
            found = []
            for chunk, behind in zip(chunks, reversed(after)):
                found.append({"chunk": chunk["chunk"], "after": behind, "state": state})
                state = int(chunk["states"][4 * behind + state])
            out.append(found)
        return pd.Series(out)

    parts = F.array_sort(F.collect_list(F.struct("chunk", "s.before", "s.states")))
    whole = chunks.select("conv_id", "chunk", summary("symbols").alias("s")).groupBy("conv_id").agg(parts.alias("parts"))
    return whole.select("conv_id", F.inline(scan("parts")))
