"""The co-rating viewer graph from rating events, and its standard analyses.

The standard graph links viewers ``src < dst`` who rated at least 7 of the same
distinct videos (every video counts, however popular; bots and unknown viewers
are kept).  Betweenness, rankings and the community search are computed on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bridgewise.operators import cooccurrence, ranking, traversal
from bridgewise.operators.communities import CutSearch, SearchResult, communities_at_cut, modularity_sweep
from bridgewise.operators.components import community_members, connected_components
from bridgewise.operators.graph import (
    Graph, adjacency_lists, build_graph, edge_count, fingerprint, graph_vertices, vertex_degrees,
)
from bridgewise.operators.modularity import cut_statistics
from bridgewise.session import materialize, scratch_path
from bridgewise.sources import ratings as rsrc
from bridgewise.sources.batches import read_if_present
from bridgewise.sources.tables import read_table
from bridgewise.sources.text_output import (
    betweenness_lines, community_lines, read_lines_back, write_sorted_lines,
)

MIN_SHARED = 7
SEARCH_STEP = 10
RANKS_SCHEMA = "src bigint, dst bigint, betweenness double, rank bigint"


# ------------------------------------------------------------------ building blocks

def rating_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ``(user_id, item_id)`` pairs from the rating events."""
    return rsrc.as_items(rsrc.interactions_from_ratings(read_table(spark, base_dir, "ratings")))


def graph_from_interactions(interactions: DataFrame, min_shared: int = MIN_SHARED) -> tuple[DataFrame, Graph]:
    """Co-rating edges (materialised) and the graph over their endpoints."""
    edges = materialize(cooccurrence.cooccurrence_edges(interactions, min_shared))
    return edges, build_graph(edges.select("src", "dst"))


def corating_graph(spark: SparkSession, base_dir: str, min_shared: int = MIN_SHARED) -> tuple[DataFrame, Graph]:
    return graph_from_interactions(rating_interactions(spark, base_dir), min_shared)


@dataclass
class Analysis:
    """A graph with its scores, ranking and (lazily) the chosen cut."""

    graph: Graph
    scores: DataFrame
    ranked: DataFrame
    m: int
    n_vertices: int
    state_path: str | None = None
    _search: SearchResult | None = None
    _labels: DataFrame | None = None

    @classmethod
    def of(cls, graph: Graph, state_path: str | None = None) -> "Analysis":
        """Score and rank the graph.

        With ``state_path``, ranks and scored cuts are kept in a folder below it that
        is named for the edge set: a later run over the same graph resumes from
        them, and one over a changed graph starts afresh.
        """
        spark = graph.edges.sparkSession
        ranked = None
        if state_path:
            state_path = f"{state_path}/{fingerprint(graph.edges)}"
            ranked = read_if_present(spark, f"{state_path}/ranks", RANKS_SCHEMA)
        if ranked is None or ranked.count() != graph.edges.count():  # fewer: the write was cut short
            ranked = ranking.rank_edges(materialize(traversal.edge_betweenness(graph.edges, state_path=state_path)))
            if state_path:
                ranked.write.mode("overwrite").parquet(f"{state_path}/ranks")
                ranked = spark.read.parquet(f"{state_path}/ranks")
            else:
                ranked = materialize(ranked)
        scores = ranked.select("src", "dst", "betweenness")
        vertices = materialize(graph.vertices)
        return cls(Graph(vertices, graph.edges), scores, ranked, ranked.count(), vertices.count(), state_path)

    def searcher(self) -> CutSearch:
        return CutSearch(self.ranked, self.graph.vertices, state_path=self.state_path,
                         m=self.m, n_vertices=self.n_vertices)

    def search(self, step: int = SEARCH_STEP) -> SearchResult:
        if self._search is None:
            self._search = self.searcher().search(step)
        return self._search

    def labels(self, step: int = SEARCH_STEP) -> DataFrame:
        """``(id, community)`` at the chosen cut."""
        if self._labels is None:
            self._labels = materialize(communities_at_cut(self.ranked, self.graph.vertices, self.search(step).cut))
        return self._labels


def ratings_analysis(spark: SparkSession, base_dir: str, min_shared: int = MIN_SHARED,
                     state_path: str | None = None) -> Analysis:
    _edges, graph = corating_graph(spark, base_dir, min_shared)
    return Analysis.of(graph, state_path)


# ------------------------------------------------------------------ interaction-level queries

def interactions_from_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return rsrc.interactions_from_ratings(read_table(spark, base_dir, "ratings"))


def user_item_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    return cooccurrence.user_item_sets(rating_interactions(spark, base_dir)).select(
        "user_id", F.col("items").cast("array<bigint>"), F.col("n_items").cast("bigint"))


def active_users(spark: SparkSession, base_dir: str, min_items: int = MIN_SHARED) -> DataFrame:
    return cooccurrence.active_users(rating_interactions(spark, base_dir), min_items).select(
        "user_id", F.col("n_items").cast("bigint"))


def item_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    return rsrc.item_fanout(interactions_from_ratings(spark, base_dir))


def cooccurrence_edges(spark: SparkSession, base_dir: str, min_shared: int = MIN_SHARED) -> DataFrame:
    return cooccurrence.cooccurrence_edges(rating_interactions(spark, base_dir), min_shared)


def overlap_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return cooccurrence.overlap_histogram(rating_interactions(spark, base_dir))


def threshold_choice(spark: SparkSession, base_dir: str) -> DataFrame:
    return cooccurrence.threshold_choice(rating_interactions(spark, base_dir))


def human_cooccurrence_edges(spark: SparkSession, base_dir: str, min_shared: int = MIN_SHARED) -> DataFrame:
    """Co-rating edges among known, non-bot viewers only (filtered before pairing)."""
    humans = read_table(spark, base_dir, "viewers").where(~F.col("is_bot")).select("user_id")
    inter = rating_interactions(spark, base_dir).join(humans, "user_id", "left_semi")
    return cooccurrence.cooccurrence_edges(inter, min_shared)


# ------------------------------------------------------------------ graph basics

def graph_vertices_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph_vertices(corating_graph(spark, base_dir)[1])


def edge_count_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return edge_count(corating_graph(spark, base_dir)[1])


def adjacency_lists_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjacency_lists(corating_graph(spark, base_dir)[1])


def vertex_degrees_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return vertex_degrees(corating_graph(spark, base_dir)[1].edges).select("id", F.col("degree").cast("bigint"))


def ego_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices within two hops of the highest-degree vertex (ties: smaller id)."""
    graph = corating_graph(spark, base_dir)[1]
    degrees = materialize(vertex_degrees(graph.edges))
    centre = degrees.orderBy(F.col("degree").desc(), F.col("id").asc()).limit(1).select(F.col("id").alias("root"))
    levels = traversal.FrontierBFS(graph.edges, centre, max_depth=2).levels() if degrees.take(1) else None
    if levels is None:
        return spark.createDataFrame([], "id bigint, level int, degree bigint")
    return levels.where(F.col("level") <= 2).join(degrees, "id").select(
        "id", F.col("level").cast("int"), F.col("degree").cast("bigint"))


def edge_shared_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each co-rating edge with its shared videos and whether the top video is among them."""
    inter = rating_interactions(spark, base_dir)
    edges = materialize(cooccurrence.cooccurrence_edges(inter, MIN_SHARED))
    top = inter.groupBy("item_id").agg(F.count(F.lit(1)).alias("f")) \
        .orderBy(F.col("f").desc(), F.col("item_id").asc()).limit(1).select(F.col("item_id").alias("top"))
    shared = cooccurrence.shared_items(inter, edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))) \
        .withColumnsRenamed({"u": "src", "v": "dst"})
    return (
        shared.join(F.broadcast(top), F.col("item_id") == F.col("top"), "left")
        .groupBy("src", "dst")
        .agg(F.sort_array(F.collect_list("item_id")).alias("shared"),
             F.count(F.lit(1)).alias("n_shared"),
             F.max(F.col("top").isNotNull()).alias("featured"))
        .select("src", "dst", F.col("shared").cast("array<bigint>"), F.col("n_shared").cast("bigint"), "featured")
    )


def video_link_support(spark: SparkSession, base_dir: str, min_shared: int = MIN_SHARED) -> DataFrame:
    """Per video, the links whose two ends both rated it, and those that need it to exist."""
    inter = rating_interactions(spark, base_dir)
    edges = materialize(cooccurrence.cooccurrence_edges(inter, min_shared))
    shared = cooccurrence.shared_items(inter, edges.select(F.col("src").alias("u"), F.col("dst").alias("v"), "n_shared"))
    return shared.groupBy(F.col("item_id").alias("video_id")).agg(
        F.count(F.lit(1)).alias("n_links"), F.count_if(F.col("n_shared") == min_shared).alias("n_critical"))


# ------------------------------------------------------------------ traversal and scores

def bfs_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return traversal.bfs_levels(corating_graph(spark, base_dir)[1].edges)


def shortest_path_dag(spark: SparkSession, base_dir: str) -> DataFrame:
    return traversal.shortest_path_dag(corating_graph(spark, base_dir)[1].edges)


def edge_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    return traversal.edge_credits(corating_graph(spark, base_dir)[1].edges)


def edge_betweenness(spark: SparkSession, base_dir: str) -> DataFrame:
    return traversal.edge_betweenness(corating_graph(spark, base_dir)[1].edges)


def ratings_betweenness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every link of the co-rating graph built from the rating events."""
    return edge_betweenness(spark, base_dir)


def rank_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings_analysis(spark, base_dir).ranked.select("src", "dst", "betweenness", "rank")


def top_bridge_edges(spark: SparkSession, base_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` highest-ranked links with both viewers' handles (a top-k report)."""
    ranked = ratings_analysis(spark, base_dir).ranked.where(F.col("rank") <= top)
    handles = read_table(spark, base_dir, "viewers").select("user_id", "handle")
    return (
        ranked.join(handles.withColumnRenamed("user_id", "src").withColumnRenamed("handle", "src_handle"), "src", "left")
        .join(handles.withColumnRenamed("user_id", "dst").withColumnRenamed("handle", "dst_handle"), "dst", "left")
        .select("rank", "src", "dst", "betweenness", "src_handle", "dst_handle")
    )


def vertex_bridge_load(spark: SparkSession, base_dir: str) -> DataFrame:
    scores = edge_betweenness(spark, base_dir)
    ends = scores.select(F.explode(F.array("src", "dst")).alias("id"), "betweenness")
    return ends.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("degree"),
        F.sum("betweenness").alias("load"),
        F.max("betweenness").alias("max_edge"))


def approx_edge_betweenness(spark: SparkSession, base_dir: str, fraction: float = 0.25, seed: int = 17) -> DataFrame:
    """Estimate every edge's betweenness from a hash-sampled subset of roots, scaled up.

    Sampling roots is the feature: each root's credits are exact, and their sum is
    scaled by ``n_vertices / n_roots``.  An edge that no sampled root's shortest
    paths cross gets 1, the least score an edge can have.  ``n_roots`` is the
    sample size.
    """
    graph = corating_graph(spark, base_dir)[1]
    vertices = materialize(graph.vertices)
    roots = materialize(
        vertices.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(10_000)) < round(fraction * 10_000))
        .select(F.col("id").alias("root")))
    n, s = vertices.count(), roots.count()
    sums = traversal.edge_betweenness(graph.edges, roots=roots)
    return graph.edges.select("src", "dst").join(sums, ["src", "dst"], "left").select(
        "src", "dst",
        F.greatest(F.lit(1.0), F.coalesce("betweenness", F.lit(0.0)) * F.lit(n / max(s, 1))).alias("betweenness"),
        F.lit(s).cast("bigint").alias("n_roots"))


def component_path_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per component: size, edges, pairs, total and longest hop distance."""
    graph = corating_graph(spark, base_dir)[1]
    labels = materialize(connected_components(graph.vertices, graph.edges))
    stats = traversal.root_distance_stats(graph.edges).join(labels.withColumnRenamed("id", "root"), "root")
    per_comp = stats.groupBy("component").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_vertices"),
        (F.sum("total_hops") / 2).cast("bigint").alias("total_hops"),
        F.max("eccentricity").cast("int").alias("diameter"))
    n_edges = graph.edges.join(labels.withColumnRenamed("id", "src"), "src") \
        .groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("n_edges"))
    return per_comp.join(n_edges, "component").select(
        "component", "n_vertices", "n_edges",
        F.expr("n_vertices * (n_vertices - 1) div 2").alias("n_pairs"),
        "total_hops", "diameter",
        (F.col("total_hops") / (F.col("n_vertices") * (F.col("n_vertices") - 1) / 2)).alias("mean_hops"))


# ------------------------------------------------------------------ cuts and components

def remove_edges(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    a = ratings_analysis(spark, base_dir)
    vertex_rows = a.graph.vertices.select(F.lit("vertex").alias("kind"), F.col("id").alias("src"),
                                          F.lit(None).cast("bigint").alias("dst"))
    edge_rows = ranking.remove_top_edges(a.ranked, k).select(F.lit("edge").alias("kind"), "src", "dst")
    return vertex_rows.unionByName(edge_rows)


def connected_components_query(spark: SparkSession, base_dir: str) -> DataFrame:
    graph = corating_graph(spark, base_dir)[1]
    return connected_components(graph.vertices, graph.edges)


def component_count(spark: SparkSession, base_dir: str, cuts=(0, 10)) -> DataFrame:
    a = ratings_analysis(spark, base_dir)
    stats = cut_statistics(a.ranked, a.graph.vertices, list(cuts), m=a.m, n_vertices=a.n_vertices)
    return stats.select("k", "n_components", F.lit(a.n_vertices).cast("bigint").alias("n_vertices"))


def community_members_query(spark: SparkSession, base_dir: str) -> DataFrame:
    graph = corating_graph(spark, base_dir)[1]
    return community_members(connected_components(graph.vertices, graph.edges)).select(
        "community", F.col("members").cast("array<bigint>"), F.col("size").cast("bigint"))


def modularity(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    a = ratings_analysis(spark, base_dir)
    return cut_statistics(a.ranked, a.graph.vertices, [k], m=a.m, n_vertices=a.n_vertices).select(
        "k", "q_num", "modularity")


def modularity_sweep_query(spark: SparkSession, base_dir: str) -> DataFrame:
    a = ratings_analysis(spark, base_dir)
    return modularity_sweep(a.ranked, a.graph.vertices)


def first_modularity_drop(spark: SparkSession, base_dir: str, start: int = 0, step: int = SEARCH_STEP) -> DataFrame:
    a = ratings_analysis(spark, base_dir)
    good, drop = a.searcher().first_drop(start, step) if a.m else (start, start + step)
    return spark.createDataFrame([(good, drop)], "last_good bigint, first_drop bigint")


def detect_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    a = ratings_analysis(spark, base_dir)
    cut = a.search().cut
    return a.labels().select("id", "community", F.lit(cut).cast("bigint").alias("cut"))


def ratings_community_job(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Communities of the ratings graph; ranks and search state kept for resume.

    Writes the community lines to ``output_dir/communities`` and keeps the
    ranking and scored cuts in ``output_dir/_state``; a rerun with the same
    folder reuses them instead of rescoring.
    """
    output_dir = output_dir or scratch_path(spark, "ratings-community-job")
    a = ratings_analysis(spark, base_dir, state_path=f"{output_dir}/_state")
    labels = a.labels()
    write_sorted_lines(community_lines(labels), ["community"], f"{output_dir}/communities")
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).cast("bigint").alias("size"))
    return labels.join(sizes, "community").select("id", "community", "size")


def component_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    labels = ratings_analysis(spark, base_dir).labels()
    sizes = labels.groupBy("community").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).cast("bigint").alias("n_communities")).select(
        F.col("size").cast("bigint"), "n_communities", (F.col("size") * F.col("n_communities")).cast("bigint").alias("n_vertices"))


def cut_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The search outcome with the best cut of the full curve for comparison."""
    schema = ("m bigint, n_vertices bigint, cut bigint, q_num decimal(38,0), modularity double, "
              "n_communities bigint, largest bigint, best_cut bigint, best_q_num decimal(38,0)")
    a = ratings_analysis(spark, base_dir)
    if a.m == 0:
        return spark.createDataFrame([(0, None, None, None, None, None, None, None, None)], schema)
    res = a.search()
    sweep = modularity_sweep(a.ranked, a.graph.vertices)
    best = sweep.orderBy(F.col("q_num").desc(), F.col("k").asc()).limit(1).collect()[0]
    largest = a.labels().groupBy("community").count().agg(F.max("count")).collect()[0][0]
    from decimal import Decimal
    return spark.createDataFrame(
        [(a.m, a.n_vertices, res.cut, Decimal(res.q_num), res.q_num / (8.0 * a.m * a.m), res.n_components,
          int(largest), int(best["k"]), best["q_num"])], schema)


def community_cut_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    a = ratings_analysis(spark, base_dir)
    labels = a.labels()
    cut = a.search().cut
    removed = a.ranked.where(F.col("rank") <= cut)
    return (
        removed.join(labels.select(F.col("id").alias("src"), F.col("community").alias("src_community")), "src")
        .join(labels.select(F.col("id").alias("dst"), F.col("community").alias("dst_community")), "dst")
        .select("src", "dst", "rank", "betweenness", "src_community", "dst_community",
                (F.col("src_community") != F.col("dst_community")).alias("between"))
    )


# ------------------------------------------------------------------ automatic threshold

def _auto_threshold(spark: SparkSession, base_dir: str) -> tuple[int, Analysis]:
    inter = rating_interactions(spark, base_dir)
    t = int(cooccurrence.threshold_choice(inter).collect()[0]["threshold"])
    _edges, graph = graph_from_interactions(inter, t)
    return t, Analysis.of(graph)


def auto_threshold_betweenness(spark: SparkSession, base_dir: str) -> DataFrame:
    t, a = _auto_threshold(spark, base_dir)
    return a.scores.withColumn("threshold", F.lit(t).cast("bigint"))


def auto_threshold_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    _t, a = _auto_threshold(spark, base_dir)
    cut = a.search().cut
    return a.labels().select("id", "community", F.lit(cut).cast("bigint").alias("cut"))


# ------------------------------------------------------------------ text output

def write_betweenness(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write ``(src,dst,score)`` lines in numeric order and return them numbered."""
    output_dir = output_dir or scratch_path(spark, "betweenness-text")
    scores = edge_betweenness(spark, base_dir)
    write_sorted_lines(betweenness_lines(scores), ["src", "dst"], output_dir)
    return read_lines_back(spark, output_dir)


def write_communities(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write ``[a,b,c]`` community lines ordered by smallest member and return them numbered."""
    output_dir = output_dir or scratch_path(spark, "communities-text")
    labels = ratings_analysis(spark, base_dir).labels()
    write_sorted_lines(community_lines(labels), ["community"], output_dir)
    return read_lines_back(spark, output_dir)
