"""Hand-worked graphs: scores, curves, cuts and communities."""

import pytest

from bridgewise.operators import communities, graph, ranking, traversal
from bridgewise.operators.modularity import BLOCK, cut_statistics
from graphs import CURVES, GRAPHS, SCORES


def edges_df(spark, name):
    return spark.createDataFrame(GRAPHS[name], "src bigint, dst bigint")


@pytest.mark.parametrize("strategy", ["broadcast", "frontier"])
@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_betweenness(spark, name, strategy):
    got = {(r.src, r.dst): r.betweenness for r in traversal.edge_betweenness(edges_df(spark, name), strategy).collect()}
    want = {k: float(v) for k, v in SCORES[name].items()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-9)


def test_uneven_is_not_brandes(spark):
    got = {(r.src, r.dst): r.betweenness for r in traversal.edge_betweenness(edges_df(spark, "uneven")).collect()}
    assert got[(1, 2)] == pytest.approx(11 / 4)  # path-count split would give 8/3
    assert got[(3, 4)] == pytest.approx(7 / 2)  # path-count split would give 11/3


@pytest.mark.parametrize("name", sorted(GRAPHS))
def test_curves_and_cut(spark, name):
    g = graph.build_graph(edges_df(spark, name))
    ranked = ranking.rank_edges(traversal.edge_betweenness(g.edges))
    m = len(GRAPHS[name])
    for block in (BLOCK, 3):
        rows = sorted(cut_statistics(ranked, g.vertices, list(range(m + 1)), block=block).collect())
        assert [int(r.q_num) for r in rows] == CURVES[name][0]
        assert [r.n_components for r in rows] == CURVES[name][1]
    result = communities.CutSearch(ranked, g.vertices).search()
    assert result.cut == CURVES[name][2]
    labels = communities.communities_at_cut(ranked, g.vertices, result.cut).collect()
    groups = {}
    for r in labels:
        groups.setdefault(r.community, []).append(r.id)
    assert sorted(sorted(v) for v in groups.values()) == CURVES[name][3]
    assert all(r.community == min(groups[r.community]) for r in labels)


def test_path_equality_advances(spark):
    g = graph.build_graph(edges_df(spark, "path"))
    ranked = ranking.rank_edges(traversal.edge_betweenness(g.edges))
    assert communities.CutSearch(ranked, g.vertices).first_drop(0, 2) == (2, 4)


def test_ranks_are_dense_and_tie_ordered(spark):
    ranked = ranking.rank_edges(traversal.edge_betweenness(edges_df(spark, "square")))
    assert [(r.src, r.dst, r["rank"]) for r in ranked.orderBy("rank").collect()] == [
        (1, 2, 1), (1, 3, 2), (2, 4, 3), (3, 4, 4)]


def test_per_root_operators_agree(spark):
    e = edges_df(spark, "uneven")
    for fn in (traversal.bfs_levels, traversal.shortest_path_dag, traversal.edge_credits):
        a = sorted(tuple(r) for r in fn(e, strategy="broadcast").collect())
        b = sorted(tuple(r) for r in fn(e, strategy="frontier").collect())
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert x[:-1] == y[:-1] and x[-1] == pytest.approx(y[-1])


def test_empty_graph(spark):
    e = spark.createDataFrame([], "src bigint, dst bigint")
    assert traversal.edge_betweenness(e).count() == 0
    assert traversal.bfs_levels(e).count() == 0
