"""Candidate pairs of the co-rating join: few, and none missing."""

import random
from itertools import combinations

import pytest

from bridgewise.operators import cooccurrence
from bridgewise.plans import corating


def frame(spark, sets):
    return spark.createDataFrame([(u, i) for u, items in sets.items() for i in items], "user_id bigint, item_id bigint")


def test_one_rare_item_in_common_makes_no_candidate(spark):
    """A ring of viewers who share one item with each neighbour; only viewers 100 and 101 share seven."""
    sets = {u: {u, (u + 1) % 30, *range(1000 + 10 * u, 1008 + 10 * u)} for u in range(30)}
    sets |= {100: set(range(5000, 5007)), 101: set(range(5000, 5009))}
    found = cooccurrence.candidate_pairs(frame(spark, sets), 7).collect()
    assert [tuple(r) for r in found] == [(100, 101)]


@pytest.mark.parametrize("min_shared", [1, 2, 3, 5])
def test_edges_and_partial_candidates_miss_no_pair(spark, min_shared):
    rnd = random.Random(min_shared)
    sets = {u: {min(int(rnd.paretovariate(0.5)), 40) for _ in range(rnd.randint(1, 25))} for u in range(40)}
    pairs = frame(spark, sets)
    want = {(u, v, len(sets[u] & sets[v])) for u, v in combinations(sets, 2) if len(sets[u] & sets[v]) >= min_shared}
    assert sorted(map(tuple, cooccurrence.cooccurrence_edges(pairs, min_shared).collect())) == sorted(want)
    some = spark.createDataFrame([(u,) for u in range(0, 40, 7)], "user_id bigint")
    found = [tuple(r) for r in cooccurrence.candidate_pairs(pairs, min_shared, of=some).collect()]
    assert len(found) == len(set(found)) and all(u < v and (u % 7 == 0 or v % 7 == 0) for u, v in found)
    assert {(u, v) for u, v, _ in want if u % 7 == 0 or v % 7 == 0} <= set(found)


def test_a_viewer_of_everything_comes_second_in_its_pairs(spark):
    """Pairs are dealt out by their first viewer, so one viewer who meets all others must not be it."""
    sets = {u: set(range(u, u + 7)) for u in range(10, 50)} | {u: {100, 101} for u in range(60, 80)} | {1: set(range(200))}
    placed = cooccurrence.placed_items(frame(spark, sets), 2)
    found = {(r["u"], r["v"]) for r in cooccurrence._prefix_matches(placed, 2, []).collect()}
    assert {(u, 1) for u in range(10, 50)} <= found and all(u != 1 for u, _ in found)


def test_overlap_looks_up_few_items_of_a_pair(spark):
    """Two viewers share 300 items: only the five most common ones are looked up, the rest are counted as they meet."""
    sets = {1: set(range(300)), 2: set(range(301))}
    plan = cooccurrence.cooccurrence_edges(frame(spark, sets), 7)
    assert [tuple(r) for r in plan.collect()] == [(1, 2, 300)]
    placed = cooccurrence.placed_items(frame(spark, sets), 5)
    assert placed.where(f"NOT coalesce({cooccurrence.IN_PREFIX}, false)").groupBy("user_id").count().where("count != 5").count() == 0


def test_link_support_stores_links_only(spark, tmp_path, monkeypatch):
    """The ratings are by far the larger table, so no copy of them is kept."""
    rows = [(u, i, i) for u in (1, 2, 3) for i in range(7 + u)]
    spark.createDataFrame(rows, "user_id bigint, video_id bigint, rating_id bigint").write.parquet(f"{tmp_path}/ratings.parquet")
    stored = []
    monkeypatch.setattr(corating, "materialize", lambda df: stored.append(df.columns) or df)
    found = {tuple(r) for r in corating.video_link_support(spark, str(tmp_path)).collect()}
    assert found == {(i, 3, 0) for i in range(8)} | {(8, 1, 0)}
    assert stored == [["src", "dst", "n_shared"]]


def test_more_pairs_are_counted_by_more_tasks():
    assert cooccurrence.counting_tasks(10, 8) == 8
    assert cooccurrence.counting_tasks(3_000_000_001, 8) == 1501
