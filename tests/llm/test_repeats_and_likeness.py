"""Periodic runs, similar texts and hard negatives against plain-Python versions on small built tables."""

import math
import random

import numpy as np
import pytest

from bridgewise.llm import queries, shingle_join
from bridgewise.llm.hard_negatives import Anchor, CoverTree, mine_hard_negatives
from bridgewise.llm.periodic_runs import collapse_runs, document_runs, runs_of
from bridgewise.llm.vector_search import quantized
from bridgewise.llm.words import Words

SCHEMA = "doc_id long, text string, shingles string, part string"  # the last two clash with names inside the operators


def plain_runs(words, shortest, power):
    found = []
    for p in range(1, len(words) // power + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            own = words[i:j + p]
            if j > i and len(own) >= max(shortest, power * p) and not any(own[q:] == own[:-q] for q in range(1, p)):
                found.append((i, len(own), p))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        words = rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(0, 50))
        if words and rng.random() < 0.4:
            p = rng.randint(1, min(6, len(words)))
            words = words[:5] + words[:p] * 8 + words[:4]
        for limits in ((1, 2), (6, 3), (24, 3)):
            want = plain_runs(words, *limits)
            assert runs_of(words, *limits) == want
            assert document_runs(Words([None, " ".join(words)]), *limits) == [[], want]


def test_collapsed_texts_keep_one_period(spark):
    texts = {1: "x " + "a b c " * 9 + "y", 2: None, 3: " \n", 4: "a  b\tc", 5: "w " * 30, None: "q r " * 12 + "tail " * 24}
    docs = spark.createDataFrame([(i, t, "", "") for i, t in texts.items()], SCHEMA)
    rows = {r.doc_id: r for r in collapse_runs(docs.union(docs.where("doc_id = 5"))).collect()}
    assert {i: r.text for i, r in rows.items()} == {1: "x a b c y", 2: "", 3: "", 4: "a b c", 5: "w", None: "q r tail"}
    assert [tuple(r) for r in rows[None].runs] == [(0, 24, 2), (24, 24, 1)] and tuple(rows[None].strongest) == (24, 24, 1)
    assert rows[1].strongest.period == 3 and rows[4].strongest is None and rows[2].n_words == 0
    digests = {r.doc_id: r for r in queries.periodic_runs(docs).collect()}
    assert (digests[1].n_runs, digests[1].start, digests[1].length, digests[1].period, digests[1].exponent_milli) == (1, 1, 27, 3, 9000)
    assert digests[4].exponent_milli is None and digests[4].runs_sha256 == digests[2].collapsed_sha256
    assert collapse_runs(docs.limit(0)).count() == 0


def test_similar_documents_equal_brute_force(spark, monkeypatch):
    """Made-up words: near copies of three texts, some a little too far apart, with copies, short texts and blanks."""
    rng = random.Random(7)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]
    texts = []
    for size, copies in ((120, 60), (60, 25), (9, 12)):
        base = words(size)
        for _ in range(copies):
            own = [*base]
            for at in rng.sample(range(size), rng.randint(0, max(1, size // 25))):
                own[at] = words(1)[0]
            texts.append(" ".join(own))
    texts += texts[:20] + [texts[0].upper(), None, "", "  ", "one two", "One  TWO", "one", " ".join(words(3000))] + [" ".join(words(40)) for _ in range(20)]

    def grams(text):
        own = (text or "").lower().split()
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets = [grams(t) for t in texts]
    near = [[j for j, b in enumerate(sets) if a and 100 * len(a & b) >= 80 * len(a | b)] for a in sets]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min([group[i], *(group[j] for j in near[i])]) for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    # Small cells, so that one family needs several.
    monkeypatch.setattr(shingle_join, "LOG_CELLS", 13)
    rows = shingle_join.similar_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(rows) == len(texts)
    unnamed = shingle_join.similar_documents(spark.createDataFrame([(None, texts[0], "", ""), (4, texts[0], "", ""), (None, None, "", "")], SCHEMA))
    assert sorted((r.n_shingles, r.component_id) for r in unnamed.where("n_shingles > 0").collect()) == [(len(sets[0]), 4)] * 2
    assert shingle_join.similar_documents(docs.limit(0)).count() == 0


def test_links_need_the_stated_overlap():
    whole = np.arange(90)
    sets = [whole, np.append(whole[:80], np.arange(1000, 1010)), np.append(whole[:79], np.arange(2000, 2011))]
    assert shingle_join.block_links(sets, np.arange(3), 80) == [(1, 0)]
    assert shingle_join.block_links(sets, np.array([5, 5, 5]), 80) == []


def test_hard_negatives_equal_brute_force(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, i % 5, [x + rng.gauss(0, 0.4) for x in centres[i % 4]], "") for i in range(600)]
    rows += [(i, 3, centres[0], "") for i in range(600, 620)]  # ties
    odd = [(900, None, centres[0], ""), (901, 1, None, ""), (902, 1, [None] * 6, ""), (903, 1, [math.nan] * 6, ""), (904, 1, [1.0] * 3, ""), (None, 1, centres[1], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>, vector string")
    whole = quantized(table, "label")
    found = mine_hard_negatives(whole, whole.where("vec_id % 50 = 0")).collect()
    own = {i: (y, [math.floor(256 * x) for x in v]) for i, y, v, _ in rows}
    want = []
    for anchor in range(0, 620, 50):
        label, vector = own[anchor]
        best = sorted((-sum(a * b for a, b in zip(vector, v)), i, y == label) for i, (y, v) in own.items() if i != anchor)
        for score, positive, _ in [b for b in best if b[2]][:5]:
            fits = [b for b in best if not b[2] and 50 * -score <= 100 * -b[0] <= 95 * -score][:3]
            want += [(anchor, positive, k, b[1], -score, -b[0]) for k, b in enumerate(fits, 1)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert mine_hard_negatives(whole.limit(0), whole.limit(0)).count() == 0


def test_searches_skip_subtrees_outside_the_window():
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 300, (20, 16))
    vectors = np.floor(np.repeat(centres, 300, axis=0) + rng.normal(0, 9, (6000, 16)))
    tree = CoverTree(np.arange(6000), np.zeros(6000, np.int64), vectors)
    leaves = sum(own is not None for own in tree.leaves)
    assert sorted(np.concatenate([own for own in tree.leaves if own is not None]).tolist()) == list(range(6000))
    search = Anchor(tree, 0, vectors[0])
    scores = vectors @ vectors[0]
    got = search.best([], 5, -math.inf, math.inf, 0, True)
    assert got == sorted((-int(scores[i]), i) for i in range(1, 6000))[:5]
    assert len(search.scores) < leaves / 4
    low, high = search.low, search.high
    for node, own in enumerate(tree.leaves):
        if own is not None:
            assert low[node] <= scores[own].min() and scores[own].max() <= high[node]
