"""Scores and communities of many separate graphs in one set of jobs.

The graphs are laid side by side as one: every vertex gets a new number, so that graphs
share none.  Nothing then passes from one graph to another.  Betweenness, components and the
sums behind the cut scores come out as if each graph had been alone.  Ranks are
consecutive over all graphs, and each graph's own are counted from its first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgewise.operators import ranking, traversal
from bridgewise.operators.components import connected_components
from bridgewise.operators.graph import endpoint_vertices
from bridgewise.operators.modularity import q_num, returned_sums
from bridgewise.session import materialize


@dataclass
class ManyGraphs:
    """Graphs told apart by a ``graph`` column.

    ``vertices`` is ``(graph, id, number)``.  ``ranked`` is ``(graph, src, dst, a, b,
    betweenness, place, rank)`` with the ends' ids and numbers, and places over all graphs.
    ``sizes`` is ``(graph, before, m, n_vertices)`` with the places before a graph's first.
    """

    vertices: DataFrame
    ranked: DataFrame
    sizes: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> "ManyGraphs":
        """Score and rank ``edges (graph, src, dst)``, each ``src < dst``."""
        vertices = materialize(ranking.row_numbers(endpoint_vertices(edges, ["graph"]), [F.col("graph"), F.col("id")], "number"))
        number = lambda end, name: vertices.select("graph", F.col("id").alias(end), F.col("number").alias(name))
        numbered = materialize(edges.join(number("src", "a"), ["graph", "src"]).join(number("dst", "b"), ["graph", "dst"]))
        scores = traversal.edge_betweenness(numbered.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        scored = numbered.join(scores.withColumnsRenamed({"src": "a", "dst": "b"}), ["a", "b"])
        order = [F.col("graph"), F.col("_key").desc(), F.col("src"), F.col("dst")]
        placed = materialize(ranking.row_numbers(scored.withColumn("_key", ranking.rank_key()), order, "place").drop("_key"))
        sizes = placed.groupBy("graph").agg((F.min("place") - 1).alias("before"), F.count(F.lit(1)).alias("m")).join(
            vertices.groupBy("graph").agg(F.count(F.lit(1)).alias("n_vertices")), "graph")
        sizes = materialize(sizes)
        ranked = placed.join(sizes.select("graph", "before"), "graph").withColumn("rank", F.col("place") - F.col("before")).drop("before")
        return cls(vertices, ranked, sizes)

    def curves(self) -> DataFrame:
        """``(graph, m, k, n_components, q_num)`` for every cut of every graph."""
        total = self.ranked.count()
        sums = materialize(returned_sums(self.ranked.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.col("place").alias("rank")), total))
        names = ("merges", "squares", "links", "degrees")
        # What all later graphs add up to is taken off.
        after = self.sizes.join(sums.withColumnsRenamed({c: f"{c}_after" for c in names}), F.col("k") == F.col("before") + F.col("m")).drop("k")
        cuts = after.withColumn("k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("m")))).withColumn("place", F.col("before") + F.col("k"))
        own = cuts.join(sums.withColumnRenamed("k", "place"), "place").withColumns({c: F.col(c) - F.col(f"{c}_after") for c in names})
        return own.select("graph", "m", "k", (F.col("n_vertices") - F.col("merges")).cast("bigint").alias("n_components"), q_num(F.col("m")).alias("q_num"))

    def cuts(self, step: int = 10) -> DataFrame:
        """``(graph, cut)``: where the community search stops in each graph; all take each step size together."""
        curves = materialize(self.curves())
        at = self.sizes.select("graph", "m", F.lit(0).cast("bigint").alias("cut"))
        after = curves.select("graph", F.col("k").alias("next"), F.col("q_num").alias("q_next"), F.col("n_components").alias("n_next"))
        done = at.where("false").select("graph", "cut")
        while True:
            steps = curves.drop("m").join(at, "graph").where((F.col("k") >= F.col("cut")) & ((F.col("k") - F.col("cut")) % step == 0) & (F.col("k") < F.col("m")))
            falls = steps.withColumn("next", F.least(F.col("k") + step, F.col("m"))).join(after, ["graph", "next"]).where("q_next < q_num")
            first = falls.groupBy("graph").agg(F.min(F.struct("k", (F.col("n_next") - F.col("n_components")).alias("more"))).alias("fall"))
            end = F.col("cut") + step * F.greatest(F.lit(0), F.ceil((F.col("m") - F.col("cut")) / step))
            at = materialize(at.join(first, "graph", "left").select(
                "graph", "m", F.coalesce("fall.k", end).alias("cut"), F.coalesce("fall.more", F.lit(0)).alias("more")))
            stops = (F.col("more") <= 1) | F.lit(step <= 1)
            done = done.unionByName(at.where(stops).select("graph", "cut"))
            at = at.where(~stops).drop("more")
            if at.isEmpty():
                return done
            step //= 2

    def communities(self, cuts: DataFrame) -> DataFrame:
        """``(graph, id, community, cut)``: the components left at each graph's cut, named by their smallest id."""
        kept = self.ranked.join(cuts, "graph").where(F.col("rank") > F.col("cut")).select(F.col("a").alias("src"), F.col("b").alias("dst"))
        labels = connected_components(self.vertices.select(F.col("number").alias("id")), kept).withColumnsRenamed({"id": "number", "component": "least"})
        names = self.vertices.select(F.col("number").alias("least"), F.col("id").alias("community"))
        return self.vertices.join(labels, "number").join(names, "least").join(cuts, "graph").select("graph", "id", "community", "cut")
