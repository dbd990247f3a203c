"""Words and word hashes of UTF-8 text, computed for whole batches with NumPy.

A word is a run of bytes other than the space and the control characters 9 to
13, which is also how ``bytes.split()`` separates words.
"""

from __future__ import annotations

import numpy as np

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
BASE = 0x9E3779B97F4A7C15
SPAN = 1 << 18

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept and grown by doubling."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        size = max(SPAN, 1 << max(0, n - 1).bit_length())
        held = np.full(size, base, np.uint64)
        held[0] = 1
        _powers[base] = held = np.multiply.accumulate(held)
    return held[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over all 64."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def spans(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in an array of bytes."""
    blank = np.ones(len(text) + 2, bool)
    blank[1:-1] = BLANK[text]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return edges[0::2], edges[1::2]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE) -> np.ndarray:
    """Position-independent 64-bit hashes of ``values[start:end]`` for many ranges.

    Prefix sums of a polynomial modulo 2**64 give every range's value with two
    lookups; a multiplication by the inverse power removes its position.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    inverse = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mixed((total[ends] - total[starts]) * inverse[starts])


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, worked out in stretches that stay in the CPU cache."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + SPAN, "right")))
        last = ends[to - 1]
        values = text[first:last].astype(np.uint64) + np.uint64(1)
        out[at:to] = span_hashes(values, starts[at:to] - first, ends[at:to] - first)
        at = to
    return out


class Words:
    """The words of a batch of documents, laid end to end.

    ``bounds[i]:bounds[i + 1]`` are the words of document ``i`` in ``hashes``,
    ``starts`` and ``ends``; the offsets point into ``data``.
    """

    def __init__(self, texts: list[str | None], lower: bool = False):
        raw = [(t or "").encode() for t in texts]
        self.data = b"\n".join(raw)
        if lower:
            self.data = self.data.lower()
        sizes = np.fromiter(map(len, raw), np.int64, len(raw)) + 1
        view = np.frombuffer(self.data, np.uint8)
        self.starts, self.ends = spans(view)
        self.bounds = np.searchsorted(self.starts, np.concatenate(([0], np.cumsum(sizes))))
        self.hashes = word_hashes(view, self.starts, self.ends)

    def windows(self, length: int) -> np.ndarray:
        """Positions at which ``length`` words of one document start."""
        if len(self.hashes) < length:
            return np.zeros(0, np.int64)
        at = np.arange(len(self.hashes) - length + 1)
        stop = np.repeat(self.bounds[1:], np.diff(self.bounds))[: len(at)]
        return at[at + length <= stop]
