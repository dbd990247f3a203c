"""Random small graphs: Spark results equal brute-force evaluations of the rules."""

import random
from fractions import Fraction

import numpy as np
import pytest

from bridgewise.functions import bfs_kernel
from bridgewise.operators import graph, ranking, traversal
from bridgewise.operators.modularity import cut_statistics
from graphs import brute_betweenness


def random_graph(seed, n=9, p=0.3):
    rnd = random.Random(seed)
    ids = rnd.sample(range(1, 10_000), n)  # sparse, unordered ids
    edges = [(min(a, b), max(a, b)) for i, a in enumerate(ids) for b in ids[i + 1:] if rnd.random() < p]
    return edges or [(ids[0], ids[1])]


def brute_q(edges, order, k):
    """q_num from the pair-sum definition on the graph without its top k edges."""
    m = len(edges)
    kept = order[k:]
    vertices = sorted({v for e in edges for v in e})
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    deg = {v: 0 for v in vertices}
    for a, b in kept:
        deg[a] += 1
        deg[b] += 1
        parent[find(a)] = find(b)
    original = set(edges)
    total = Fraction(0)
    for i, a in enumerate(vertices):
        for b in vertices[i + 1:]:
            if find(a) == find(b):
                adj = 1 if (a, b) in original else 0
                total += adj - Fraction(deg[a] * deg[b], 2 * m)
    return total * 8 * m * m / (2 * m), len({find(v) for v in vertices})


@pytest.mark.parametrize("seed", range(6))
def test_betweenness_and_curve(spark, seed):
    edges = random_graph(seed)
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    want = brute_betweenness(edges)
    for strategy in ("broadcast", "frontier"):
        got = {(r.src, r.dst): r.betweenness for r in traversal.edge_betweenness(df, strategy).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - float(want[k])) < 1e-9 for k in want)
        assert all(v >= 1 for v in got.values())
    g = graph.build_graph(df)
    ranked = ranking.rank_edges(traversal.edge_betweenness(g.edges))
    order = [(r.src, r.dst) for r in ranked.orderBy("rank").collect()]
    m = len(edges)
    rows = {r.k: r for r in cut_statistics(ranked, g.vertices, list(range(m + 1)), block=2).collect()}
    for k in range(m + 1):
        q, comps = brute_q(edges, order, k)
        assert int(rows[k].q_num) == q
        assert rows[k].n_components == comps
    assert int(rows[0].q_num) > 0 and int(rows[m].q_num) == 0


def test_scoring_many_small_parts_takes_no_more_steps_than_their_size_asks_for(monkeypatch):
    """Triangles score 1 on each edge, and many of them are traversed at once however large the graph is."""
    steps = []
    traverse = bfs_kernel.traverse_block
    monkeypatch.setattr(bfs_kernel, "traverse_block", lambda csr, roots, ws: steps.append(roots.size) or traverse(csr, roots, ws))
    for n in (2_000, 20_000):
        first = np.arange(n) * 3
        csr = bfs_kernel.build_csr(np.concatenate([first, first, first + 1]), np.concatenate([first + 1, first + 2, first + 2]))
        steps.clear()
        assert (bfs_kernel.edge_scores(csr, np.arange(csr.n), np.ones(csr.n), np.ones(csr.n)) / 2 == 1).all()
        assert sum(steps) == csr.n and min(steps) > 1_000
