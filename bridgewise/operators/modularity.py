"""Modularity of pruned graphs along a fixed edge ranking, for every cut at once.

``G_k`` is the graph without its ``k`` top-ranked edges, keeping every vertex.
With ``m`` original edges, ``L(k)`` the original edges (removed ones included)
whose ends share a component of ``G_k``, ``d_i`` degrees in ``G_k`` and ``D_c``
their sum over component ``c``::

    q_num(k) = 4*m*L(k) - sum_c D_c^2 + sum_i d_i^2      (an exact integer)
    Q(k)     = q_num(k) / (8*m^2)

This equals ``1/(2m) * sum_c sum_{i<j in c} [A_ij - d_i d_j / (2m)]`` with
``A`` from the original graph - the score the community search optimises (not
Newman's modularity).  Since every edge of ``G_k`` lies inside a component,
``D_c = 2 E_k(c)`` with ``E_k(c)`` the edges of ``G_k`` in ``c``.

Going down from cut ``m``, edges come back one by one, the lowest-ranked first.
Only an edge between two components merges them, so the merges form a tree.  Every
term changes by an amount that one walk over the merges gives: two components of
``E_a`` and ``E_b`` edges become one of ``E_a + E_b + 1``.  An original edge starts to
count in ``L`` at the first merge that joins its ends.

Ranks are dealt into blocks of ``BLOCK`` edges, and one task walks the merges of a
block.  It needs the components that the lower-ranked blocks have left, and finds
them by halving: the lower-ranked half of all blocks is contracted, the edges of the
other half are renamed to the contracted vertices, and both halves go on apart.  Each
halving is one keyed components run over at most all edges, so the rows grow with
``m * log(m / BLOCK)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bridgewise.operators.components import component_labels
from bridgewise.session import materialize, ship_package

BLOCK = 1 << 17
DEC = "decimal(38,0)"
WEIGHT, EDGE, LINK = range(3)
STEPS = f"k bigint, block bigint, merges bigint, squares {DEC}, links bigint"


class Merges:
    """Components that grow edge by edge, and the rank at which any two were joined."""

    def __init__(self):
        self.parent: dict[int, int] = {}
        self.joined: dict[int, int] = {}
        self.size: dict[int, int] = {}
        self.edges: dict[int, int] = {}

    def root(self, v: int) -> int:
        while v in self.parent:
            v = self.parent[v]
        return v

    def add(self, a: int, b: int, rank: int) -> tuple[int, int]:
        """Whether the edge merges two components, and by how much the sum of squared edge counts grows."""
        a, b = self.root(a), self.root(b)
        here = self.edges.get(a, 0)
        if a == b:
            self.edges[a] = here + 1
            return 0, 2 * here + 1
        there = self.edges.get(b, 0)
        if self.size.get(a, 1) < self.size.get(b, 1):
            a, b = b, a
        # The smaller side hangs below the larger, so paths stay short and keep their ranks.
        self.parent[b], self.joined[b] = a, rank
        self.size[a] = self.size.get(a, 1) + self.size.get(b, 1)
        self.edges[a] = here + there + 1
        return 1, (here + there + 1) ** 2 - here ** 2 - there ** 2

    def joined_at(self, a: int, b: int) -> int:
        """The rank of the edge that first joined ``a`` and ``b``."""
        rank = 0
        while a != b:
            # Ranks fall towards the root: the side that was joined earlier moves up.
            if self.joined.get(a, 0) < self.joined.get(b, 0):
                a, b = b, a
            rank = self.joined[a]
            a = self.parent[a]
        return rank


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each cut of a block differs from the cut above the block, from rows sorted by block and kind."""
    block, merges, added, links = None, Merges(), [], {}

    def steps() -> pa.RecordBatch:
        rows, n, squares, joined = [], 0, 0, 0
        for rank, merged, more in added:
            n, squares, joined = n + merged, squares + more, joined + links.get(rank, 0)
            rows.append((rank - 1, block, n, squares, joined))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.decimal128(38, 0), pa.int64())
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["k", "block", "merges", "squares", "links"])

    for batch in batches:
        for own, kind, a, b, value in zip(*(batch[c].to_pylist() for c in ("block", "kind", "a", "b", "value"))):
            if own != block:
                if added:
                    yield steps()
                block, merges, added, links = own, Merges(), [], {}
            if kind == WEIGHT:
                merges.edges[a] = value
            elif kind == EDGE:
                added.append((value, *merges.add(a, b, value)))
            else:
                rank = merges.joined_at(a, b)
                links[rank] = links.get(rank, 0) + value
    if added:
        yield steps()


def _contracted(edges: DataFrame, halvings: int) -> DataFrame:
    """``(block, kind, a, b, value)``: what each block needs to walk its merges.

    Edges carry their rank.  Links are all original edges, counted by their ends, in the
    block that joins these.  Weights are the edges inside a contracted vertex.
    """
    rows = edges.select(F.lit(0).cast("bigint").alias("node"), "block", F.explode(F.array(F.lit(EDGE), F.lit(LINK))).alias("kind"),
                        F.col("src").alias("a"), F.col("dst").alias("b"), F.col("rank").alias("value"))
    weights = rows.where("false").select("node", "a", "value")
    for depth in range(halvings - 1, -1, -1):
        rows = materialize(rows)
        # The half with the higher ranks comes first, as those edges stay in the graph longest.
        first = F.shiftright("block", depth) % 2 == 1
        kept = rows.where((F.col("kind") == EDGE) & first)
        labels = materialize(component_labels(kept.where("a != b"), keys=["node"], src="a", dst="b"))
        label = lambda end: labels.select("node", F.col("id").alias(end), F.col("component").alias(f"{end}_label"))
        named = (rows.join(label("a"), ["node", "a"], "left").join(label("b"), ["node", "b"], "left")
                 .withColumns({f"{end}_label": F.coalesce(f"{end}_label", end) for end in "ab"}))
        up = F.when(F.col("kind") == EDGE, first).otherwise(F.col("a_label") == F.col("b_label"))
        named = materialize(named.withColumn("up", up))
        inside = named.where((F.col("kind") == EDGE) & F.col("up")).select("node", F.col("a_label").alias("a"), F.lit(1).cast("bigint").alias("value"))
        moved = weights.join(label("a"), ["node", "a"], "left").select("node", F.coalesce("a_label", "a").alias("a"), "value")
        after = moved.unionByName(inside).groupBy("node", "a").agg(F.sum("value").alias("value"))
        rows = named.select(
            (2 * F.col("node") + F.col("up").cast("bigint")).alias("node"), "block", "kind",
            *(F.when(F.col("up"), F.col(end)).otherwise(F.col(f"{end}_label")).alias(end) for end in "ab"), "value")
        touched = rows.where(F.col("kind") == EDGE).select("node", F.explode(F.array("a", "b")).alias("a")).distinct()
        weights = materialize(
            weights.withColumn("node", 2 * F.col("node") + 1).unionByName(after.withColumn("node", 2 * F.col("node")))
            .join(touched, ["node", "a"], "left_semi"))
    ends = (F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = rows.where(F.col("kind") == LINK).groupBy("node", *ends).agg(F.count(F.lit(1)).alias("value"))
    columns = lambda df, kind: df.select(F.col("node").alias("block"), F.lit(kind).alias("kind"), "a", "b", "value")
    return (columns(rows.where(F.col("kind") == EDGE), EDGE).unionByName(columns(links, LINK))
            .unionByName(columns(weights.withColumn("b", F.col("a")), WEIGHT)))


def _degree_squares(edges: DataFrame) -> DataFrame:
    """``(rank, degrees)``: by how much each edge raises the sum of squared degrees when it comes back.

    A vertex's edges are numbered inside each block and offset by its counts over
    blocks, so no task sorts all edges of a hub.
    """
    ends = edges.select("rank", "block", F.explode(F.array("src", "dst")).alias("id"))
    before = Window.partitionBy("id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.groupBy("id", "block").agg(F.count(F.lit(1)).alias("n")).select(
        "id", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("id", "block").orderBy(F.desc("rank")))
    return (ends.withColumn("place", within).join(offsets, ["id", "block"])
            .groupBy("rank").agg(F.sum(2 * (F.col("offset") + F.col("place")) - 1).alias("degrees")))


def returned_sums(ranked: DataFrame, m: int, block: int = BLOCK) -> DataFrame:
    """What the edges ranked below each cut ``k = 0..m`` add up to: ``(k, merges, squares, links, degrees)``.

    ``ranked`` has ``(src, dst, rank)`` with ranks ``1..m``.  Edges of separate components
    add to the sums independently of each other.
    """
    spark = ranked.sparkSession
    ship_package(spark)
    rank = F.col("rank").cast("bigint")
    halvings = max(0, -(-m // block) - 1).bit_length()
    edges = ranked.select("src", "dst", rank.alias("rank"), F.floor((rank - 1) / block).alias("block"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = _contracted(edges, halvings).repartition(parts, "block")
    order = F.when(F.col("kind") == EDGE, -F.col("value"))
    steps = rows.sortWithinPartitions("block", "kind", order).mapInArrow(_walk, STEPS)
    within = Window.partitionBy("block").orderBy(F.desc("k"))
    steps = steps.join(_degree_squares(edges).withColumn("k", F.col("rank") - 1), "k").select(
        "k", "block", "merges", "squares", "links", F.sum(F.col("degrees").cast(DEC)).over(within).alias("degrees"))
    steps = materialize(steps)
    # The lowest cut of a block holds the block's totals, which all lower blocks start from.
    sums = ("merges", "squares", "links", "degrees")
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    start = steps.where(F.col("k") == F.col("block") * block).select(
        "block", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in sums))
    whole = steps.join(start, "block").select("k", *((F.col(c) + F.col(f"{c}_above")).cast(DEC).alias(c) for c in sums))
    bare = spark.range(1).select(F.lit(m).cast("bigint").alias("k"), *(F.lit(0).cast(DEC).alias(c) for c in sums))
    return whole.unionByName(bare)


def q_num(m: Column) -> Column:
    """The score's exact numerator from the sums of a graph of ``m`` edges."""
    return (4 * m.cast(DEC) * F.col("links") - F.lit(4).cast(DEC) * F.col("squares") + F.col("degrees")).cast(DEC)


def cut_curve(ranked: DataFrame, m: int, n_vertices: int, block: int = BLOCK) -> DataFrame:
    """``(k, n_components, n_edges_within, q_num, modularity)`` for every cut ``k = 0..m``.

    ``ranked`` has ``(src, dst, rank)`` with ranks ``1..m``.
    """
    return returned_sums(ranked, m, block).select(
        "k", (F.lit(n_vertices) - F.col("merges")).cast("bigint").alias("n_components"), F.col("links").cast("bigint").alias("n_edges_within"),
        q_num(F.lit(m)).alias("q_num")).withColumn("modularity", F.col("q_num").cast("double") / F.lit(8.0 * m * m))


def cut_statistics(ranked: DataFrame, vertices: DataFrame, cuts, m: int | None = None,
                   n_vertices: int | None = None, block: int = BLOCK) -> DataFrame:
    """Score ``G_k`` for every requested cut ``k``.

    ``ranked`` has ``(src, dst, rank)`` with ranks ``1..m``; ``vertices`` has
    ``id``; ``cuts`` is a list of ints or a DataFrame with a ``k`` column.  Cuts
    above ``m`` act as ``m``.  Returns ``(k, n_components, q_num, modularity)``
    plus ``n_edges_within`` (``L``), one row per requested cut.
    """
    m = ranked.count() if m is None else m
    n_vertices = vertices.count() if n_vertices is None else n_vertices
    if isinstance(cuts, DataFrame):
        requested = cuts.select(F.col("k").cast("bigint").alias("k")).distinct()
    else:
        requested = ranked.sparkSession.createDataFrame([(int(k),) for k in sorted(set(cuts))], "k bigint")
    if m == 0:
        return requested.select(
            "k", F.lit(n_vertices).cast("bigint").alias("n_components"),
            F.lit(None).cast(DEC).alias("q_num"), F.lit(None).cast("double").alias("modularity"),
            F.lit(0).cast("bigint").alias("n_edges_within"))
    curve = cut_curve(ranked, m, n_vertices, block).withColumnRenamed("k", "_cut")
    cut = F.least(F.greatest(F.col("k"), F.lit(0)), F.lit(m))
    return requested.withColumn("_cut", cut).join(curve, "_cut").select("k", "n_components", "q_num", "modularity", "n_edges_within")
