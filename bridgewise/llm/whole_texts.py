"""Labelled texts that a text resembles as a whole, by exact TF-IDF cosine over all words.

Each example is indexed by its heaviest words only, until what is left out has a
length of at most ``LEFT_OUT``.  So every example with a cosine of at least
``NEAR`` reaches ``NEAR - LEFT_OUT`` on its indexed words alone; those that do are
compared in full.  Common words weigh little and hardly enter the index.
"""

from __future__ import annotations

from collections import Counter
from functools import cached_property
from hashlib import blake2b

import numpy as np

from bridgewise.llm.words import Words

NEAR = 0.5
LEFT_OUT = 0.3


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges of ``sizes`` that begin at ``starts``, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class WholeTexts:
    """Examples given as ``(id, label, distinct word hashes, their counts)``.

    Of examples with equal words and label, those with the lowest ids are kept,
    as many as may vote; others would never be among the nearest.  ``clean_weight``
    is how many clean texts a clean example stands for, against a toxic one.
    """

    def __init__(self, examples: list[tuple[int, int, np.ndarray, np.ndarray]], clean_weight: float = 1.0, neighbours: int = 15):
        self.clean_weight, self.neighbours = clean_weight, neighbours
        seen: Counter[tuple[int, bytes]] = Counter()
        kept = []
        for example in sorted(examples, key=lambda e: e[0]):
            key = example[1], blake2b(example[2].tobytes() + example[3].tobytes(), digest_size=16).digest()
            seen[key] += 1
            if len(example[2]) and seen[key] <= neighbours:
                kept.append(example)
        self.ids = np.array([e[0] for e in kept], np.int64)
        self.labels = np.array([e[1] for e in kept], float)
        if not kept:
            return
        self.bounds = np.concatenate(([0], np.cumsum([len(e[2]) for e in kept])))
        self.words, found = np.unique(np.concatenate([e[2] for e in kept]), return_counts=True)
        self.idf = np.log((len(kept) + 1) / found).astype(np.float32)
        self.unseen = np.float32(np.log(len(kept) + 1))
        # Example by example, as arrays over all words of all examples are large.
        self.at, self.weights = np.empty(self.bounds[-1], np.int32), np.empty(self.bounds[-1], np.float32)
        for lo, hi, (_, _, words, counts) in zip(self.bounds, self.bounds[1:], kept):
            self.at[lo:hi] = at = np.searchsorted(self.words, words)
            weights = (1 + np.log(counts)) * self.idf[at]
            self.weights[lo:hi] = weights / np.sqrt(weights @ weights)

    @cached_property
    def postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The examples of each indexed word, the word's weights in them, and where each word's begin."""
        indexed = np.zeros(len(self.at), bool)
        for lo, hi in zip(self.bounds, self.bounds[1:]):
            order = np.argsort(-self.weights[lo:hi], kind="stable")
            squares = self.weights[lo:hi][order].astype(float) ** 2
            indexed[lo + order] = np.cumsum(squares) - squares < 1 - LEFT_OUT ** 2
        rows = np.repeat(np.arange(len(self.ids), dtype=np.int32), np.diff(self.bounds))[indexed]
        at = self.at[indexed]
        order = np.argsort(at, kind="stable")
        return rows[order], self.weights[indexed][order], np.concatenate(([0], np.cumsum(np.bincount(at, minlength=len(self.words)))))

    @cached_property
    def dense(self) -> np.ndarray:
        """Room for one text's weights by word, zero between calls."""
        return np.zeros(len(self.words), np.float32)

    def nearest(self, hashes: np.ndarray) -> list[tuple[float, int]]:
        """``(cosine, position)`` of the nearest examples to a text's words, ties by smaller id."""
        if not len(self.ids) or not len(hashes):
            return []
        words, counts = np.unique(hashes, return_counts=True)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        weights = (1 + np.log(counts)) * np.where(known, self.idf[at], self.unseen)
        weights = (weights / np.sqrt(weights @ weights)).astype(np.float32)[known]
        at = at[known]
        rows, row_weights, edges = self.postings
        sizes = edges[at + 1] - edges[at]
        places = ranges(edges[at], sizes)
        reached = np.bincount(rows[places], np.repeat(weights, sizes) * row_weights[places], len(self.ids))
        close = np.flatnonzero(reached >= NEAR - LEFT_OUT - 1e-5)
        if not len(close):
            return []
        self.dense[at] = weights
        sizes = self.bounds[close + 1] - self.bounds[close]
        places = ranges(self.bounds[close], sizes)
        cosines = np.add.reduceat(self.dense[self.at[places]] * self.weights[places], np.cumsum(sizes) - sizes).round(5)
        self.dense[at] = 0
        best = np.argsort(-cosines, kind="stable")[:self.neighbours]
        return [(min(1.0, float(cosines[i])), int(close[i])) for i in best if cosines[i] >= NEAR]


def word_counts(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct word hashes of each text and their counts."""
    words = Words(texts, lower=True)
    return [np.unique(words.hashes[a:b], return_counts=True) for a, b in zip(words.bounds, words.bounds[1:])]
