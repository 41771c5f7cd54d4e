"""Windows of equal content, found without a row for every window.

In each window of ``size`` units (words or bytes) the run of ``core`` units with the smallest hash
is the window's anchor. Neighbouring windows mostly share an anchor, so a text falls into
stretches of windows with one anchor each. The choice depends on a window's content alone:
equal windows have equal anchors at equal places, so only stretches with equal anchors need
comparing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class Hashes:
    """Hashes of any runs of a sequence of 64-bit unit hashes."""

    def __init__(self, units: np.ndarray):
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * _power(_BASE, len(units)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.sums))[starts])

    def all(self, size: int) -> np.ndarray:
        """Of every run of ``size`` units."""
        n = len(self.sums) - size
        return _mixed((self.sums[size:] - self.sums[:n]) * _power(_INVERSE, n))


def _first_smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Where in each run of ``size`` values the first of the smallest is."""
    low, at, span = values, np.arange(len(values)), 1
    while span < size:
        step = min(span, size - span)
        after = low[step:] < low[:-step]
        at = np.where(after, at[step:], at[:-step])
        low = np.where(after, low[step:], low[:-step])
        span += step
    return at


@dataclass
class Stretches:
    """Stretches of windows that share an anchor: the first and last window's start, the
    anchor's hash, and a hash of all that the windows cover and of where the anchor lies."""

    first: np.ndarray
    last: np.ndarray
    core: np.ndarray
    hull: np.ndarray


def stretches(units: np.ndarray, size: int, core: int) -> Stretches:
    if len(units) < size:
        none = np.zeros(0, np.int64)
        return Stretches(none, none, none, none)
    hashes = Hashes(units)
    cores = hashes.all(core)
    anchors = _first_smallest(cores, size - core + 1)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    last = np.append(first[1:], len(anchors)) - 1
    anchor = anchors[first]
    place = ((anchor - first) << 32 | (last - first)).astype(np.uint64)
    hull = _mixed(hashes.of(first, last + size) + place * np.uint64(_BASE))
    return Stretches(first, last, cores[anchor].view(np.int64), hull.view(np.int64))
