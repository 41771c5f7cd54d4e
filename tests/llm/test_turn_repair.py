"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import random
import re
from functools import cache
from itertools import groupby

import pytest

from meterlens.llm import turn_repair

SCHEMA = "conv_id long, turn long, role string, text string, place int, edits string"


def cheapest(rows):
    """Cost, letters and resulting lines of the best edits, by trying all; rows are (role, text, fault)."""

    @cache
    def rest(last, at, inserted):
        found = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        by = "assistant" if last == "u" else "user"
        steps = [(2, "I", by[0], at, (f"{by}:",))] if inserted < 3 else []
        if at < len(rows):
            role, text, fault = rows[at]
            steps.append((3, "D", last, at + 1, ()))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                steps.append((2 + extra, "R", by[0], at + 1, (f"{by}:{text}",)))
                if role[:1] == by[0] or (last, role[:1]) == ("", "s"):
                    steps.append((extra, "K", role[:1], at + 1, (f"{role}:{text}",)))
        for price, edit, state, to, lines in steps:
            cost, edits, more = rest(state, to, inserted + 1 if to == at else 0)
            found.append((price + cost, edit + edits, lines + more))
        return min(found, default=(999, "", ()))

    return rest("", 0, 0)


def plain_report(turns):
    rows, seen, counts = [], set(), dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    order = sorted(((t is not None, t or 0, r or " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    for _, _, role, text in order:
        body = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
        if fault:
            counts[fault] += 1
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    numbers = {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, edits, lines = cheapest(rows)
    return gaps, *counts.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def conversations(n):
    chosen = random.Random(n)
    rows = []
    for conv in range(n):
        for turn in range(chosen.randint(1, 9)):
            role = chosen.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            text = chosen.choice(["Yes.", "No!", "and", "é so\n", " \t", "", None, "Why? ", f"own {turn}.", f"more {turn}"])
            rows += [(conv, chosen.choice([turn, turn, turn, 2, None]), role, text)] * chosen.choice([1, 1, 1, 1, 2, 3])
    return rows


@pytest.mark.parametrize("chunk", [turn_repair.CHUNK, 3])
def test_report_equals_trying_all_edits(spark, monkeypatch, chunk):
    monkeypatch.setattr(turn_repair, "CHUNK", chunk)
    rows = conversations(150)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.report(docs, docs).collect()}
    for conv, turns in groupby(rows, key=lambda r: r[0]):
        turns = [t[1:] for t in turns]
        assert got[conv] == plain_report(turns), turns


def test_sound_turns_follow_the_rules(spark):
    docs = spark.createDataFrame([(*r, 1, "x") for r in conversations(60)], SCHEMA)
    turns = turn_repair.sound_turns(turn_repair.repaired(docs)).orderBy("conv_id", "place", "step").collect()
    for _, group in groupby(turns, key=lambda r: r.conv_id):
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in group))


def test_conversations_without_turns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    expected = spark.createDataFrame([(4,), (4,), (None,)], "conv_id long")
    assert [tuple(r) for r in turn_repair.report(empty, expected).collect()] == [(4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
