"""Queries over the co-rating graph and its communities, against plain-Python evaluations.

The graph of the built tables is analysed once and shared by all of them.
"""

import random
import tempfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

import brute
from bridgewise.plans import corating, monthly
from tables import ALL_EDGES, write_tables


@pytest.fixture(scope="module")
def folder():
    path = tempfile.mkdtemp(prefix="bridgewise-tables-")
    write_tables(path)
    return path


@pytest.fixture(scope="module")
def want():
    return brute.analyse(ALL_EDGES)


@pytest.fixture(scope="module")
def shared(spark, folder):
    edges, graph = corating.corating_graph(spark, folder)
    return edges, graph, corating.Analysis.of(graph)


def rows(df):
    return [tuple(r) for r in df.collect()]


def items_of(folder):
    held = defaultdict(set)
    for r in pq.read_table(f"{folder}/ratings.parquet").to_pylist():
        if r["video_id"] is not None:
            held[r["user_id"]].add(r["video_id"])
    return held


def test_traversals(spark, folder, want):
    levels, dag, credits = set(), set(), {}
    for root in want["vertices"]:
        level = brute.distances(want["vertices"], ALL_EDGES, root)
        levels |= {(root, v, d) for v, d in level.items()}
        parents = defaultdict(list)
        for a, b in [*ALL_EDGES, *((b, a) for a, b in ALL_EDGES)]:
            if a in level and level[b] == level[a] + 1:
                parents[b].append(a)
        dag |= {(root, p, v, len(own)) for v, own in parents.items() for p in own}
        weight = dict.fromkeys(level, 1)
        for v in sorted(parents, key=lambda x: -level[x]):
            for p in parents[v]:
                credits[root, p, v] = weight[v] / len(parents[v])
                weight[p] += credits[root, p, v]
    assert set(rows(corating.bfs_levels(spark, folder))) == levels
    assert set(rows(corating.shortest_path_dag(spark, folder))) == dag
    assert {r[:3]: r[3] for r in rows(corating.edge_credits(spark, folder))} == pytest.approx(credits)
    scores = {(a, b): s for a, b, s in rows(corating.ratings_betweenness_job(spark, folder))}
    assert scores == pytest.approx({e: float(s) for e, s in want["scores"].items()})


def test_cuts(spark, folder, want):
    m, order = len(ALL_EDGES), want["order"]
    curve = [brute.q_num(want["vertices"], ALL_EDGES, order, k) for k in range(m + 1)]
    assert sorted((r.k, r.n_components, int(r.q_num)) for r in corating.modularity_sweep_query(spark, folder).collect()) == [
        (k, n, q) for k, (q, n) in enumerate(curve)]
    assert rows(corating.modularity(spark, folder, 4)) == [(4, curve[4][0], pytest.approx(curve[4][0] / (8 * m * m)))]
    assert sorted(rows(corating.component_count(spark, folder))) == [(k, curve[min(k, m)][1], len(want["vertices"])) for k in (0, 10)]
    a = 0
    while curve[min(a + 2, m)][0] >= curve[a][0]:
        a += 2
    assert rows(corating.first_modularity_drop(spark, folder, step=2)) == [(a, a + 2)]
    left = rows(corating.remove_edges(spark, folder, 3))
    assert sorted(r[1:] for r in left if r[0] == "edge") == sorted(order[3:])
    assert sorted(r[1] for r in left if r[0] == "vertex") == want["vertices"]


def test_components_and_communities(spark, folder, want):
    whole = brute.components(want["vertices"], ALL_EDGES)
    assert dict(rows(corating.connected_components_query(spark, folder))) == whole
    members = defaultdict(list)
    for v in want["vertices"]:
        members[whole[v]].append(v)
    assert rows(corating.community_members_query(spark, folder)) == [(c, own, len(own)) for c, own in sorted(members.items())]
    size = Counter(want["labels"].values())
    assert set(rows(corating.ratings_community_job(spark, folder))) == {(v, c, size[c]) for v, c in want["labels"].items()}
    assert set(rows(corating.component_size_distribution(spark, folder))) == {(s, n, s * n) for s, n in Counter(size.values()).items()}


def test_drift_compares_neighbouring_months(spark, folder, monkeypatch):
    labels = [("2024-01-01", 1, 1), ("2024-01-01", 2, 1), ("2024-01-01", 3, 3), ("2024-02-01", 2, 2), ("2024-02-01", 3, 2),
              ("2024-02-01", 4, 2), ("2024-04-01", 2, 2)]
    table = spark.createDataFrame(labels, "month string, id bigint, community bigint").selectExpr("date(month) AS month", "id", "community", "0 AS cut")
    monkeypatch.setattr(monthly, "monthly_communities", lambda *_: table)
    found = {(str(r.month), r.prev_community, r.community, r.n_shared): r.jaccard for r in monthly.community_drift(spark, folder).collect()}
    assert found == pytest.approx({("2024-02-01", 1, 2, 1): 1 / 4, ("2024-02-01", 3, 2, 1): 1 / 3})


def test_automatic_threshold(spark, folder, monkeypatch):
    rng = random.Random(6)
    held = {10 * u: set(rng.sample(range(12), rng.randint(2, 7))) for u in range(16)}
    table = spark.createDataFrame([(u, i) for u, own in held.items() for i in own], "user_id bigint, item_id bigint")
    monkeypatch.setattr(corating, "rating_interactions", lambda *_: table)
    t = next(t for t in range(1, 99) if len(brute.pairs_sharing(held, t)) <= len(held))
    chosen = brute.analyse(sorted(brute.pairs_sharing(held, t)))
    found = {(r.src, r.dst, r.threshold): r.betweenness for r in corating.auto_threshold_betweenness(spark, folder).collect()}
    assert found == pytest.approx({(*e, t): float(s) for e, s in chosen["scores"].items()})
    assert set(rows(corating.auto_threshold_communities(spark, folder))) == {(v, c, chosen["cut"]) for v, c in chosen["labels"].items()}
