"""Community search: cut the top-ranked edges until modularity first drops.

Edges are ranked once by betweenness; ``G_k`` removes the top ``k``.  The search
starts at cut ``a = 0`` with step ``s = 10``:

1. advance ``a`` by ``s`` while ``q_num(a + s) >= q_num(a)`` (equality advances);
2. at the first fall, if ``components(a + s) - components(a) <= 1`` stop at ``a``;
3. otherwise halve ``s`` (10, 5, 2, 1) and resume from the same ``a``.

The search never moves backwards, so it can stop before the best-scoring cut;
that is intended, and an argmax over the curve is not a substitute.  All cuts
are scored once, as one distributed table, and each step size reads one row of
it: the first fall.  The table can be kept in a state folder, so a stopped
search resumes without rescoring; the folder must belong to this ranked graph
alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgewise.operators.components import connected_components
from bridgewise.operators.modularity import cut_curve, cut_statistics
from bridgewise.session import materialize
from bridgewise.sources.batches import read_if_present

CURVE_SCHEMA = "k bigint, n_components bigint, q_num decimal(38,0)"


@dataclass
class SearchResult:
    cut: int
    q_num: int | None
    n_components: int
    m: int
    n_vertices: int


class CutSearch:
    """Searches the scored cuts of one ranked graph (kept on disk if a folder is given)."""

    def __init__(self, ranked: DataFrame, vertices: DataFrame, state_path: str | None = None,
                 m: int | None = None, n_vertices: int | None = None):
        self.ranked = ranked
        self.spark = ranked.sparkSession
        self.m = ranked.count() if m is None else m
        self.n_vertices = vertices.count() if n_vertices is None else n_vertices
        self.state_path = state_path
        self._curve: DataFrame | None = None

    @property
    def curve(self) -> DataFrame:
        """``(k, n_components, q_num)`` for every cut ``k = 0..m``."""
        if self._curve is None:
            path = f"{self.state_path}/curve"
            saved = read_if_present(self.spark, path, CURVE_SCHEMA) if self.state_path else None
            if saved is None or saved.count() != self.m + 1:
                saved = cut_curve(self.ranked, self.m, self.n_vertices).select("k", "n_components", "q_num")
                if self.state_path:
                    saved.write.mode("overwrite").parquet(path)
                    saved = self.spark.read.schema(CURVE_SCHEMA).parquet(path)
                else:
                    saved = materialize(saved)
            self._curve = saved
        return self._curve

    def _first_fall(self, start: int, step: int) -> tuple[int, int] | None:
        """The last cut before the first fall, and how many components the fall adds; None without a fall."""
        good = self.curve.where((F.col("k") >= start) & ((F.col("k") - start) % step == 0) & (F.col("k") < self.m))
        good = good.withColumn("next", F.least(F.col("k") + step, F.lit(self.m)))
        after = self.curve.select(F.col("k").alias("next"), F.col("q_num").alias("q_next"), F.col("n_components").alias("n_next"))
        falls = good.join(after, "next").where("q_next < q_num")
        row = falls.agg(F.min(F.struct("k", (F.col("n_next") - F.col("n_components")).alias("more"))).alias("fall")).first()
        return row["fall"] and (int(row["fall"]["k"]), int(row["fall"]["more"]))

    def _end(self, start: int, step: int) -> int:
        """Where advancing stops if nothing falls: every cut at or beyond ``m`` scores 0."""
        return start + step * max(0, -(-(self.m - start) // step))

    def first_drop(self, start: int = 0, step: int = 10) -> tuple[int, int]:
        """``(last_good, first_drop)``: advance by ``step`` while the score does not fall."""
        if step < 1:
            raise ValueError("step must be at least 1")
        fall = self._first_fall(start, step)
        good = fall[0] if fall else self._end(start, step)
        return good, good + step

    def search(self, step: int = 10) -> SearchResult:
        a = 0
        if self.m == 0:
            return SearchResult(0, None, self.n_vertices, 0, self.n_vertices)
        while True:
            fall = self._first_fall(a, step)
            a, more = fall or (self._end(a, step), 0)
            if more <= 1 or step <= 1:
                break
            step //= 2
        last = self.curve.where(F.col("k") == min(a, self.m)).first()
        return SearchResult(a, int(last["q_num"]), int(last["n_components"]), self.m, self.n_vertices)


def communities_at_cut(ranked: DataFrame, vertices: DataFrame, cut: int) -> DataFrame:
    """``(id, community)``: smallest id of each vertex's component in ``G_cut``."""
    kept = ranked.where(F.col("rank") > cut).select("src", "dst")
    return connected_components(vertices, kept).withColumnRenamed("component", "community")


def modularity_sweep(ranked: DataFrame, vertices: DataFrame) -> DataFrame:
    """Component count and modularity at every cut ``k = 0..m``."""
    m = ranked.count()
    scored = cut_curve(ranked, m, vertices.count()) if m else cut_statistics(ranked, vertices, [0], m=0)
    return scored.select("k", "n_components", "q_num", "modularity")
