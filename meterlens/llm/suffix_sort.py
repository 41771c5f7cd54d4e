"""Suffix sorting by induction, with queues that spill to disk.

The leftmost suffixes of each ascending run are sorted first, by recursion on their names, or by
doubling where there are so many names that queues for each would hold next to nothing. All other suffixes follow from them: taking suffixes in order, each hands the one that starts a
place earlier to the queue of that suffix's first symbol. The queues work as one priority queue,
ordered by first symbol and then by arrival, and keep only their newest entries in memory.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict

import numpy as np

IN_MEMORY = 8_000_000  # queued suffixes kept in memory
MOST_SYMBOLS = 1000  # with queues of their own


class _Queues:
    """Suffixes by first symbol, each queue in order of arrival."""

    def __init__(self, limit: int = IN_MEMORY):
        self.parts: dict[int, list] = defaultdict(list)
        self.limit, self.held, self.file = limit, 0, None

    def put(self, symbols: np.ndarray, suffixes: np.ndarray) -> None:
        order = np.argsort(symbols, kind="stable")
        symbols, suffixes = symbols[order], suffixes[order]
        cuts = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
        for at, part in zip([0, *cuts.tolist()], np.split(suffixes, cuts)):
            if len(part):
                self.parts[int(symbols[at])].append(part)
        self.held += len(suffixes)
        if self.held > self.limit:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()  # has no name and goes with the task
        self.file.seek(0, 2)
        for parts in self.parts.values():
            for k, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[k] = (self.file.tell(), len(part))
                    self.file.write(part.astype(np.int64).tobytes())
        self.held = 0

    def take(self, symbol: int) -> np.ndarray:
        """Empties one queue."""
        out = []
        for part in self.parts.pop(symbol, ()):
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(part[1] * 8), np.int64)
            else:
                self.held -= len(part)
            out.append(part)
        return np.concatenate(out) if out else np.zeros(0, np.int64)


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The order of all suffixes, given that of the ``seeds``, the first suffix of each rise."""
    symbols = np.unique(text).tolist()
    # falling suffixes, from the smallest symbol up
    falls, start = _Queues(), _Queues()
    start.put(text[seeds], seeds)
    fallen: dict[int, np.ndarray] = {}
    for symbol in symbols:
        done, wave = [], falls.take(symbol)
        while len(wave):
            done.append(wave)
            before = wave[wave > 0] - 1
            before = before[~rising[before]]
            same = text[before] == symbol
            falls.put(text[before[~same]], before[~same])
            wave = before[same]
        fallen[symbol] = np.concatenate(done) if done else np.zeros(0, np.int64)
        before = start.take(symbol)
        before = before[before > 0] - 1
        before = before[~rising[before]]
        falls.put(text[before], before)
    # rising suffixes, from the largest symbol down
    rises, out = _Queues(), []
    for symbol in reversed(symbols):
        done, wave = [], rises.take(symbol)
        if symbol == text[-1] and not len(wave):
            wave = np.array([len(text) - 1])  # the end mark, alone with its symbol
        while len(wave):
            done.append(wave)
            before = wave[wave > 0] - 1
            before = before[rising[before]]
            same = text[before] == symbol
            rises.put(text[before[~same]], before[~same])
            wave = before[same]
        before = fallen[symbol][::-1]
        before = before[before > 0] - 1
        before = before[rising[before]]
        rises.put(text[before], before)
        out += [*done, fallen[symbol][::-1]]
    return np.concatenate(out)[::-1]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order. Its last symbol must be smaller than all
    others."""
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    if text.max() > MOST_SYMBOLS:
        return _doubled(text)
    step = np.sign(text[1:].astype(np.int64) - text[:-1])
    turn = np.where(step != 0, np.arange(n - 1), n)
    turn = np.minimum.accumulate(turn[::-1])[::-1]  # where the text next rises or falls
    rising = np.append(step[turn] > 0, True)
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(seeds) > 1:
        order = _induce(text, rising, seeds)
        is_seed = np.zeros(n, bool)
        is_seed[seeds] = True
        order = order[is_seed[order]]
        names = _names(text, seeds, order)
        if names.max() + 1 < len(seeds):
            seeds = seeds[suffix_array(names)]
        else:
            seeds = order
    return _induce(text, rising, seeds)


def _doubled(text: np.ndarray) -> np.ndarray:
    """The same by ranks of prefixes whose length doubles until all ranks differ."""
    rank, span = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while rank.max() + 1 < len(text):
        after = np.zeros(len(text), np.int64)
        after[:-span] = rank[span:] + 1
        pair = rank * (len(text) + 1) + after
        rank, span = np.unique(pair, return_inverse=True)[1].astype(np.int64), span * 2
    return np.argsort(rank)


def _names(text: np.ndarray, seeds: np.ndarray, order: np.ndarray) -> np.ndarray:
    """A number for each seed, in text order: the rank of its text up to the next seed."""
    place = np.searchsorted(seeds, order)
    ends = np.append(seeds[1:], len(text) - 1)[place] + 1
    lengths = ends - order
    same = lengths[1:] == lengths[:-1]
    todo = np.flatnonzero(same)
    for k in range(int(lengths.max())):  # most runs are a few symbols long
        if not len(todo):
            break
        equal = text[order[todo] + k] == text[order[todo + 1] + k]
        same[todo[~equal]] = False
        todo = todo[equal & (lengths[todo] > k + 1)]
    names = np.empty(len(seeds), np.int64)
    names[place] = np.append(0, np.cumsum(~same))
    return names
