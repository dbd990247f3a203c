"""Jobs that keep state, run again into the same folder after their input grew."""

import shutil
import tempfile

import pytest

from bridgewise.operators import traversal
from bridgewise.plans import corating, events
from bridgewise.sources.batches import read_batches, write_batches
from tables import write_tables


@pytest.fixture(scope="module")
def tables():
    folder = tempfile.mkdtemp(prefix="bridgewise-reruns-")
    write_tables(folder)
    return folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_event_ingest_adds_new_events_of_a_stored_year(spark, tables):
    base, target = tempfile.mkdtemp(prefix="bridgewise-feed-"), tempfile.mkdtemp(prefix="bridgewise-events-") + "/t"
    feed = spark.read.parquet(f"{tables}/ratings.parquet")
    for part in ("rating_id % 3 = 0", "rating_id % 3 < 2", "true", "true"):
        feed.where(part).write.mode("overwrite").parquet(f"{base}/ratings.parquet")
        got = events.ingest_feed_by_year(spark, base, target)
        assert rows(got) == rows(feed.where(part).select(*got.columns).distinct())


def test_sampled_betweenness_keeps_every_edge(spark, tables):
    exact = {(r.src, r.dst): r.betweenness for r in corating.edge_betweenness(spark, tables).collect()}
    for fraction in (0.0, 0.3, 1.0):
        got = {(r.src, r.dst): r.betweenness for r in corating.approx_edge_betweenness(spark, tables, fraction).collect()}
        assert got.keys() == exact.keys() and min(got.values()) >= 1
    assert got == pytest.approx(exact)
    edges = corating.cooccurrence_edges(spark, tables)
    some = edges.selectExpr("src as root").distinct()
    sums = [{(r.src, r.dst): r.betweenness for r in traversal.edge_betweenness(edges, s, some).collect()}
            for s in ("broadcast", "frontier")]
    assert sums[0] == pytest.approx(sums[1])


def test_unreadable_table_is_not_taken_for_an_empty_one(spark, tmp_path):
    assert read_batches(spark, str(tmp_path / "missing"), "x bigint").count() == 0
    with pytest.raises(Exception, match="nosuchscheme"):
        read_batches(spark, "nosuchscheme://bucket/table", "x bigint")


def test_each_small_batch_is_one_file(spark, tmp_path):
    write_batches(spark.range(80, numPartitions=8).selectExpr("id", "id % 3 as part"), str(tmp_path / "t"), "part")
    assert sorted(len(list(d.glob("*.parquet"))) for d in (tmp_path / "t").glob("batch=*")) == [1, 1, 1]
