"""What only large graphs take, forced on small ones: hubs, root batches, resumed runs."""

import random
from collections import Counter

import pytest

from bridgewise.operators import components, cooccurrence, modularity, traversal
from bridgewise.operators.ranking import remove_top_edges
from bridgewise.session import scratch_path
from graphs import GRAPHS, brute_betweenness


def brute_labels(edges):
    group = {v: v for e in edges for v in e}
    for _ in group:
        for a, b in edges:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_a_hubs_neighbours_are_labelled_in_many_tasks(spark):
    """Vertex 500 is linked to most others; a chain and an island hang beside it."""
    edges = [(min(500, v), max(500, v)) for v in range(300, 700) if v != 500] + [(v, v + 1) for v in range(700, 712)] + [(1, 2), (2, 300), (901, 902)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    found = components.component_labels(df, hub_rows=50)
    assert {r.id: r.component for r in found.collect()} == brute_labels(edges)


def test_members_are_listed_by_their_smallest(spark):
    edges = [(5, 9), (9, 12), (2, 7)]
    vertices = spark.createDataFrame([(v,) for v in (12, 9, 7, 5, 3, 2)], "id bigint")
    labels = components.connected_components(vertices, spark.createDataFrame(edges, "src bigint, dst bigint"))
    assert [tuple(r) for r in components.community_members(labels).collect()] == [(2, [2, 7], 2), (3, [3], 1), (5, [5, 9, 12], 3)]


def test_removed_edges_are_the_first_ranks(spark):
    ranked = spark.createDataFrame([(1, 2, 1), (1, 3, 2), (2, 3, 3)], "src bigint, dst bigint, rank bigint")
    assert [tuple(r)[:2] for r in remove_top_edges(ranked, 2).collect()] == [(2, 3)]


def test_levels_of_many_roots_equal_a_plain_search(spark):
    rng = random.Random(2)
    edges = sorted({tuple(sorted(rng.sample(range(90), 2))) for _ in range(110)})
    near = {}
    for a, b in edges:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    want = set()
    for root in near:
        level, queue = {root: 0}, [root]
        for x in queue:
            for y in near[x]:
                if y not in level:
                    level[y] = level[x] + 1
                    queue.append(y)
        want |= {(root, v, d) for v, d in level.items()}
    found = traversal.bfs_levels(spark.createDataFrame(edges, "src bigint, dst bigint"), strategy="frontier").collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_root_batches_give_equal_scores_and_resume(spark, monkeypatch):
    edges = GRAPHS["uneven"]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    want = {e: pytest.approx(float(v)) for e, v in brute_betweenness(edges).items()}
    state = scratch_path(spark, "credit")
    scores = lambda: {(r.src, r.dst): r.betweenness for r in traversal.edge_betweenness(df, "frontier", state_path=state).collect()}
    try:
        spark.conf.set(traversal.ROOT_BATCH_KEY, "2")
        whole, written = traversal.write_batch, []

        def stopped(partial, path, batch):
            if written:
                raise InterruptedError
            written.append(batch)
            whole(partial, path, batch)

        monkeypatch.setattr(traversal, "write_batch", stopped)
        with pytest.raises(InterruptedError):
            scores()
        monkeypatch.setattr(traversal, "write_batch", lambda p, path, batch: (written.append(batch), whole(p, path, batch)))
        assert scores() == want
        assert len(written) == len(set(written))
    finally:
        spark.conf.unset(traversal.ROOT_BATCH_KEY)


def test_merges_keep_ranks_and_edge_counts():
    merges = modularity.Merges()
    assert merges.add(1, 2, 9) == (1, 1)
    assert merges.add(3, 4, 8) == (1, 1)
    assert merges.add(2, 3, 7) == (1, 9 - 1 - 1)
    assert merges.add(1, 4, 6) == (0, 16 - 9)
    assert [merges.joined_at(*e) for e in ((1, 2), (4, 3), (1, 4))] == [9, 8, 7]


def test_overlap_counts_need_no_pairs_of_common_items(spark):
    rng = random.Random(4)
    held = {u: set(rng.choices(range(30), weights=[40 // (i + 1) + 1 for i in range(30)], k=rng.randint(1, 14))) for u in range(70)}
    want = Counter(len(held[u] & held[v]) for u in held for v in held if u < v)
    del want[0]
    pairs = spark.createDataFrame([(u, i) for u, own in held.items() for i in own], "user_id bigint, item_id bigint")
    for common in (0, 3, 16):
        assert {r.n_shared: r.n_pairs for r in cooccurrence._all_overlaps(pairs, common).collect()} == want
    rows = sorted(cooccurrence.overlap_histogram(pairs).collect())
    assert rows[0].pairs_at_least == sum(want.values()) and cooccurrence.overlap_histogram(pairs.limit(0)).count() == 0
