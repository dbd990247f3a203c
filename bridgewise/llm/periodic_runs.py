"""Find passages that repeat back to back, and keep one copy of what they repeat.

A run is a stretch of words with a smallest period ``q``: words ``q`` apart are
equal, and no neighbouring word could join it.  Runs are found in one document at
a time, by a suffix automaton of its words.  The automaton's suffix links form a
tree in which the path from a prefix to the root holds all suffixes of that prefix.
Every tree path is kept in segments whose suffixes last occurred at the same place.
When a word is appended, a link-cut access walks the new prefix's path segment by
segment and recolours it.  A segment that last ended ``q`` words ago and holds
suffixes of ``q`` words or more shows a square: a block of ``q`` words, twice in a
row.  The squares found this way never repeat a shorter block, and the first one of a
run marks its start.

Most texts have no long runs.  Inside a run of ``power`` periods, every window of a
few words occurs again exactly one period away.  Only stretches of such windows can
hold a run, and only they get an automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bridgewise.llm.storage import prepared
from bridgewise.llm.words import Words, mixed, span_hashes

SLICE_BYTES = 2 << 20
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = ("doc_id long, text string, n_words long, runs array<struct<start:long,length:long,period:long>>, "
         "strongest struct<start:long,length:long,period:long>")


def suffix_tree(words: list) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's link tree: each state's longest length, its parent, and the state of every prefix."""
    steps, length, link, prefixes = [{}], [0], [-1], []
    last = 0
    for word in words:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            old = steps[at][word]
            if length[old] > length[at] + 1:
                copy = len(steps)
                steps.append(steps[old].copy())
                length.append(length[at] + 1)
                link.append(link[old])
                link[old] = copy
                while at >= 0 and steps[at].get(word) == old:
                    steps[at][word] = copy
                    at = link[at]
                old = copy
            link[new] = old
        prefixes.append(new)
        last = new
    return length, link, prefixes


class LastEnds:
    """Where the suffixes on every root path last ended, as a link-cut tree.

    Each preferred path is a splay tree ordered by depth, and all of its suffixes
    last ended at the same word, which is kept at the splay tree's root.
    """

    def __init__(self, parent: list[int]):
        self.up = parent[:]
        self.left = [-1] * len(parent)
        self.right = [-1] * len(parent)
        self.end = [-1] * len(parent)

    def splay(self, x: int) -> None:
        """Make ``x`` the root of its splay tree."""
        up, left, right = self.up, self.left, self.right
        while True:
            y = up[x]
            if y < 0 or (left[y] != x and right[y] != x):
                return
            z = up[y]
            if z < 0 or (left[z] != y and right[z] != y):
                turned = (x,)
            else:
                turned = (y, x) if (left[z] == y) == (left[y] == x) else (x, x)
            for c in turned:
                p = up[c]
                g = up[p]
                if left[p] == c:
                    moved = left[p] = right[c]
                    right[c] = p
                else:
                    moved = right[p] = left[c]
                    left[c] = p
                if moved >= 0:
                    up[moved] = p
                up[p], up[c] = c, g
                if g >= 0 and left[g] == p:
                    left[g] = c
                elif g >= 0 and right[g] == p:
                    right[g] = c
                else:
                    self.end[c] = self.end[p]

    def append(self, state: int, word: int) -> list[tuple[int, int]]:
        """Let the path from ``state`` to the root end at ``word``; return its former segments as (last end, deepest state)."""
        up, right, end = self.up, self.right, self.end
        found, below, at = [], -1, state
        while at >= 0:
            self.splay(at)
            if end[at] >= 0:
                found.append((end[at], at))
            if right[at] >= 0:
                end[right[at]] = end[at]
            right[at] = below
            below, at = at, up[at]
        self.splay(state)
        end[state] = word
        return found


def runs_of(words: list, shortest: int, power: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs of at least ``shortest`` words and ``power`` periods, by start, then period."""
    length, link, prefixes = suffix_tree(words)
    ends, covered, runs = LastEnds(link), {}, []
    for i, state in enumerate(prefixes):
        for last, deepest in ends.append(state, i):
            period = i - last
            if period > length[deepest] or covered.get(period, -1) >= i:
                continue
            stop = i + 1
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            covered[period] = stop - 1
            start = i + 1 - 2 * period
            if stop - start >= max(shortest, power * period):
                runs.append((start, stop - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _stretches(gaps: np.ndarray, lo: int, hi: int, window: int, shortest: int, power: int) -> Iterator[tuple[int, int]]:
    """Word ranges of windows ``lo`` to ``hi`` that may hold a run, by the distance to each window's nearest equal."""
    todo = [(lo, hi)]
    while todo:
        lo, hi = todo.pop()
        size = hi - lo + window - 1
        if hi <= lo or size < shortest:
            continue
        near = np.concatenate(([False], gaps[lo:hi] * power <= size, [False]))
        if near[1:-1].all():
            yield lo, lo + size
            continue
        edges = np.flatnonzero(near[1:] != near[:-1]) + lo
        todo += zip(edges[0::2].tolist(), edges[1::2].tolist())


def _gaps(words: Words, window: int) -> np.ndarray:
    """For every word, how far away the nearest equal window of the same document starts."""
    at = words.windows(window)
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[at]
    hashes = span_hashes(words.hashes, at, at + window) ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(hashes, kind="stable")
    gaps = np.full(len(words.hashes) + 1, np.iinfo(np.int64).max >> 8)
    same = hashes[order][1:] == hashes[order][:-1]
    before, after = at[order[:-1][same]], at[order[1:][same]]
    np.minimum.at(gaps, before, after - before)
    np.minimum.at(gaps, after, after - before)
    return gaps


def document_runs(words: Words, shortest: int, power: int) -> list[list[tuple[int, int, int]]]:
    """The runs of every document of a batch, with word numbers that start at 0 in each."""
    window = shortest * (power - 2) // power
    gaps = _gaps(words, window) if window else None
    out = []
    for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if window:
            found = sorted(_stretches(gaps, lo, max(lo, hi - window + 1), window, shortest, power))
        else:
            found = [(lo, hi)] if hi - lo >= shortest else []
        out.append([
            (start + a - lo, size, period) for a, b in found
            for start, size, period in runs_of([words.data[s:e] for s, e in zip(words.starts[a:b].tolist(), words.ends[a:b].tolist())], shortest, power)])
    return out


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a few megabytes of text each (one row at least)."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, "right")))
        yield batch.slice(at, to - at)
        at = to


def collapse_runs(docs: DataFrame, shortest: int = 24, power: int = 3) -> DataFrame:
    """``(doc_id, text, n_words, runs, strongest)`` for every document, ``text`` without the repeats.

    ``runs`` lists ``(start, length, period)`` in words, counted from 0, for every run
    of at least ``shortest`` words and ``power`` (2 or more) periods, by start, then
    period.  ``strongest`` is the one with the most periods (ties: the first start, then
    the shortest period), null without a run.  ``text`` joins the kept words by single
    spaces: of a run only the first period stays, unless another run drops that too.  A
    null or blank text has no words and becomes empty.  Repeated and null ``doc_id``
    values count as separate documents; other columns are not read.
    """
    if power < 2 or shortest < 1:
        raise ValueError("a run has at least two periods and one word")
    prepared(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                texts = part["text"].to_pylist()
                words = Words(texts)
                found = document_runs(words, shortest, power)
                kept, strongest = [], []
                for text, runs in zip(texts, found):
                    own = (text or "").encode().split()
                    if runs:
                        cover = np.zeros(len(own) + 1, np.int64)
                        for start, length, period in runs:
                            cover[start + period] += 1
                            cover[start + length] -= 1
                        own = [own[k] for k in np.flatnonzero(np.cumsum(cover)[:-1] == 0)]
                    kept.append(b" ".join(own).decode())
                    best = None
                    for r in runs:  # in order of start and period, so only a higher power replaces
                        if best is None or r[1] * best[2] > best[1] * r[2]:
                            best = r
                    strongest.append(best)
                named = lambda r: r and dict(zip(("start", "length", "period"), r))
                yield pa.record_batch(
                    [part["doc_id"], pa.array(kept, pa.string()), pa.array(np.diff(words.bounds)),
                     pa.array([[named(r) for r in runs] for runs in found], pa.list_(RUN)), pa.array([named(r) for r in strongest], RUN)],
                    ["doc_id", "text", "n_words", "runs", "strongest"])

    return docs.select("doc_id", "text").mapInArrow(run, FOUND)
