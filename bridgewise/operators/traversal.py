"""Multi-root BFS, shortest-path DAGs, equal-split credits and edge betweenness.

Two strategies compute the same results:

* ``frontier`` - pure DataFrame joins, one level at a time.  It has no per-executor
  size limit: the graph is never held whole anywhere.  64 roots share the rows of a
  level: a row holds a vertex and a bit for each root that reaches it there.  Each
  level is checkpointed.  Betweenness takes the roots in batches, adds up each
  batch's credit per edge before the next one starts, and can keep these sums, so that
  a stopped run resumes after its last batch.
* ``broadcast`` - the adjacency is broadcast as CSR arrays, roots are spread
  over tasks, and each task runs the NumPy block kernel over its roots
  (``mapInArrow``).  Chosen only when the edge count is at most
  ``bridgewise.traversal.maxBroadcastEdges`` (default 5,000,000 edges, about
  200 MB of arrays), which is checked with a count before anything is collected.

``strategy="auto"`` picks ``broadcast`` under the limit and ``frontier`` above it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgewise.functions import bfs_kernel
from bridgewise.functions.blocks import split_at_cut_vertices
from bridgewise.operators.graph import directed_edges, endpoint_vertices
from bridgewise.operators.ranking import row_numbers
from bridgewise.session import conf_int, default_parallelism, materialize, ship_package
from bridgewise.sources.batches import committed_batches, read_batches, write_batch

MAX_BROADCAST_EDGES_KEY = "bridgewise.traversal.maxBroadcastEdges"
DEFAULT_MAX_BROADCAST_EDGES = 5_000_000
ROOT_BATCH_KEY = "bridgewise.traversal.rootBatch"
DEFAULT_ROOT_BATCH = 4096
PACK = 64


# ---------------------------------------------------------------- strategy choice

def _choose(edges: DataFrame, strategy: str) -> tuple[str, int]:
    if strategy not in ("auto", "broadcast", "frontier"):
        raise ValueError(f"unknown strategy {strategy!r}")
    m = edges.count()
    limit = conf_int(edges.sparkSession, MAX_BROADCAST_EDGES_KEY, DEFAULT_MAX_BROADCAST_EDGES)
    if strategy == "auto":
        strategy = "broadcast" if m <= limit else "frontier"
    if strategy == "broadcast" and m > limit:
        raise ValueError(f"graph has {m} edges, above {MAX_BROADCAST_EDGES_KEY}={limit}")
    return strategy, m


def _broadcast_csr(edges: DataFrame):
    """Collect the size-checked edge list once and broadcast it as CSR arrays."""
    ship_package(edges.sparkSession)
    table = edges.select("src", "dst").toArrow()
    csr = bfs_kernel.build_csr(
        table.column("src").to_numpy(zero_copy_only=False),
        table.column("dst").to_numpy(zero_copy_only=False),
    )
    return edges.sparkSession.sparkContext.broadcast(csr), csr.n


def _root_frame(edges: DataFrame, roots: DataFrame | None, n_vertices: int) -> DataFrame:
    base = endpoint_vertices(edges).withColumnRenamed("id", "root") if roots is None else roots.select("root")
    spark = edges.sparkSession
    parts = max(1, min(default_parallelism(spark) * 4, (n_vertices + 63) // 64))
    return base.repartition(parts, "root")


def _root_indices(csr, batch: pa.RecordBatch) -> np.ndarray:
    """Dense indices of the batch's root ids; ids that are not vertices are skipped."""
    ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
    idx = np.searchsorted(csr.ids, ids)
    ok = idx < csr.n
    ok[ok] = csr.ids[idx[ok]] == ids[ok]
    return idx[ok]


# ---------------------------------------------------------------- frontier strategy

class FrontierBFS:
    """Level-by-level BFS for all given roots with DataFrame joins.

    Roots are numbered and dealt into packs of 64.  ``layers[d]`` holds ``(pack, id,
    bits)``: bit ``i`` is set if the pack's root ``i`` has ``id`` at level ``d``.
    """

    def __init__(self, edges: DataFrame, roots: DataFrame, max_depth: int | None = None,
                 max_levels: int = 100_000):
        self.adjacent = directed_edges(edges)
        numbered = row_numbers(roots.select("root").where("root IS NOT NULL").distinct(), [F.col("root")], "_n")
        place = (F.col("_n") - 1) % PACK
        numbered = numbered.select("root", F.floor((F.col("_n") - 1) / PACK).alias("pack"), place.cast("int").alias("place"))
        self.packs = materialize(numbered.groupBy("pack").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("place", "root"))), lambda r: r["root"]).alias("roots")))
        frontier = materialize(numbered.select("pack", F.col("root").alias("id"), F.expr("shiftleft(1L, place)").alias("bits")))
        self.layers = [frontier]
        previous = frontier.where("false")
        for depth in range(max_levels):
            if max_depth is not None and depth >= max_depth:
                break
            met = frontier.join(self.adjacent, "id").groupBy("pack", F.col("nbr").alias("id")).agg(F.bit_or("bits").alias("bits"))
            # A neighbour of a level lies on it, on the one before or on the one after.
            known = frontier.unionByName(previous).groupBy("pack", "id").agg(F.bit_or("bits").alias("known"))
            fresh = met.join(known, ["pack", "id"], "left").select(
                "pack", "id", F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0).cast("bigint")))).alias("bits"))
            nxt = materialize(fresh.where("bits != 0"))
            if nxt.isEmpty():
                break
            self.layers.append(nxt)
            previous, frontier = frontier, nxt
        else:
            raise RuntimeError("BFS did not finish within max_levels")

    def _unpacked(self, rows: DataFrame, *columns: str) -> DataFrame:
        """One row for each root whose bit is set."""
        own = F.transform(F.filter(F.sequence(F.lit(0), F.size("roots") - 1), lambda i: F.call_function("bit_get", F.col("bits"), i) == 1),
                          lambda i: F.get("roots", i))
        return rows.join(self.packs, "pack").select(F.explode(own).alias("root"), *columns)

    def levels(self) -> DataFrame:
        layers = (layer.withColumn("level", F.lit(d)) for d, layer in enumerate(self.layers))
        return self._unpacked(reduce(DataFrame.unionByName, layers), "id", "level")

    def dags(self) -> Iterator[tuple[int, DataFrame]]:
        """``(root, parent, child, n_parents)`` into each level, from the deepest level up."""
        for d in range(len(self.layers) - 1, 0, -1):
            above = self.layers[d - 1].join(self.adjacent, "id").select("pack", F.col("id").alias("parent"), F.col("nbr").alias("child"), "bits")
            below = self.layers[d].select("pack", F.col("id").alias("child"), F.col("bits").alias("reached"))
            both = above.join(below, ["pack", "child"]).withColumn("bits", F.col("bits").bitwiseAND(F.col("reached"))).where("bits != 0")
            n_parents = F.count(F.lit(1)).over(Window.partitionBy("root", "child"))
            yield d, self._unpacked(both, "parent", "child").withColumn("n_parents", n_parents)

    def credits(self) -> Iterator[DataFrame]:
        """``(root, parent, child, credit, level)`` for each level, from the deepest level up."""
        below = None  # (root, child, s): the credit a vertex received from its children
        for d, dag in self.dags():
            received = F.lit(0.0)
            if below is not None:
                dag, received = dag.join(below, ["root", "child"], "left"), F.coalesce("s", F.lit(0.0))
            credit = materialize(dag.select("root", "parent", "child", ((1 + received) / F.col("n_parents")).alias("credit"),
                                            F.lit(d).alias("level")))
            yield credit
            below = credit.groupBy("root", F.col("parent").alias("child")).agg(F.sum("credit").alias("s"))


def _union(parts: Iterator[DataFrame], empty: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, parts, empty)


def _batched_scores(edges: DataFrame, roots: DataFrame, state_path: str | None, batch_roots: int) -> DataFrame:
    """``(src, dst, partial)``: each batch's credit per edge, from batches of about ``batch_roots`` roots."""
    spark = edges.sparkSession
    roots = materialize(roots.select("root").distinct())
    n = max(1, -(-roots.count() // batch_roots))
    schema = "src bigint, dst bigint, partial double"
    path = state_path and f"{state_path}/credit-{n}"
    done = committed_batches(spark, path, schema) if path else set()
    parts = []
    for batch in range(n):
        if batch in done:
            continue
        own = roots.where(F.pmod(F.xxhash64("root"), F.lit(n)) == batch)
        levels = [credit.groupBy(F.least("parent", "child").alias("src"), F.greatest("parent", "child").alias("dst"))
                  .agg(F.sum("credit").alias("partial")) for credit in FrontierBFS(edges, own).credits()]
        if not levels:
            continue
        partial = reduce(DataFrame.unionByName, levels).groupBy("src", "dst").agg(F.sum("partial").alias("partial"))
        if path:
            write_batch(partial, path, batch)
        else:
            parts.append(materialize(partial))
    if path:
        return read_batches(spark, path, schema).drop("batch")
    return reduce(DataFrame.unionByName, parts) if parts else _empty(spark, schema)


def _empty(spark, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- public operators

LEVELS_SCHEMA = "root bigint, id bigint, level int"
DAG_SCHEMA = "root bigint, parent bigint, child bigint, n_parents bigint"
CREDITS_SCHEMA = "root bigint, parent bigint, child bigint, credit double"
SCORES_SCHEMA = "src bigint, dst bigint, betweenness double"


_WORKSPACES: dict = {}


def _workspace(csr, block):
    """One reusable kernel workspace per Python worker and graph shape."""
    slots = bfs_kernel.block_size_for(csr)
    key = (slots, csr.n)
    ws = _WORKSPACES.get(key)
    if ws is None:
        _WORKSPACES.clear()
        ws = _WORKSPACES[key] = bfs_kernel.Workspace(slots, csr.n)
    return ws


def _kernel_rows(edges: DataFrame, roots: DataFrame | None, schema: str, emit) -> DataFrame:
    bc, n = _broadcast_csr(edges)
    frame = _root_frame(edges, roots, n)
    out_schema = schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csr = bc.value
        for batch in batches:
            idx = _root_indices(csr, batch)
            bs = bfs_kernel.block_size_for(csr)
            for i in range(0, idx.size, bs):
                yield from emit(csr, idx[i:i + bs])

    return frame.mapInArrow(run, out_schema)


def bfs_levels(edges: DataFrame, roots: DataFrame | None = None, strategy: str = "auto") -> DataFrame:
    """Hop distance from each root to every vertex it reaches (root at level 0).

    ``roots`` is a DataFrame with a ``root`` column; default all vertices.
    """
    strategy, m = _choose(edges, strategy)
    spark = edges.sparkSession
    if m == 0:
        return _empty(spark, LEVELS_SCHEMA)
    if strategy == "frontier":
        rs = roots if roots is not None else endpoint_vertices(edges).withColumnRenamed("id", "root")
        return FrontierBFS(edges, rs).levels()

    def emit(csr, block):
        trav = bfs_kernel.traverse_block(csr, block, _workspace(csr, block))
        yield pa.RecordBatch.from_arrays(
            [pa.array(csr.ids[block]), pa.array(csr.ids[block]), pa.array(np.zeros(block.size, np.int32))],
            names=["root", "id", "level"])
        for lev in trav.levels:
            key = np.unique(lev.row * csr.n + lev.child)
            yield pa.RecordBatch.from_arrays(
                [pa.array(csr.ids[block[key // csr.n]]), pa.array(csr.ids[key % csr.n]),
                 pa.array(np.full(key.size, lev.depth, np.int32))],
                names=["root", "id", "level"])
        trav.release()

    return _kernel_rows(edges, roots, LEVELS_SCHEMA, emit)


def shortest_path_dag(edges: DataFrame, roots: DataFrame | None = None, strategy: str = "auto") -> DataFrame:
    """Per root, each vertex's parents (neighbours one level nearer) and their number."""
    strategy, m = _choose(edges, strategy)
    spark = edges.sparkSession
    if m == 0:
        return _empty(spark, DAG_SCHEMA)
    if strategy == "frontier":
        rs = roots if roots is not None else endpoint_vertices(edges).withColumnRenamed("id", "root")
        return _union((dag for _, dag in FrontierBFS(edges, rs).dags()), _empty(spark, DAG_SCHEMA))

    def emit(csr, block):
        trav = bfs_kernel.traverse_block(csr, block, _workspace(csr, block))
        for lev in trav.levels:
            key = lev.row * csr.n + lev.child
            yield pa.RecordBatch.from_arrays(
                [pa.array(csr.ids[block[lev.row]]), pa.array(csr.ids[lev.parent]),
                 pa.array(csr.ids[lev.child]), pa.array(trav.npar[key])],
                names=["root", "parent", "child", "n_parents"])
        trav.release()

    return _kernel_rows(edges, roots, DAG_SCHEMA, emit)


def edge_credits(edges: DataFrame, roots: DataFrame | None = None, strategy: str = "auto",
                 with_level: bool = False) -> DataFrame:
    """Per root, the equal-split credit each parent-child DAG edge carries."""
    strategy, m = _choose(edges, strategy)
    spark = edges.sparkSession
    schema = CREDITS_SCHEMA + (", level int" if with_level else "")
    if m == 0:
        return _empty(spark, schema)
    if strategy == "frontier":
        rs = roots if roots is not None else endpoint_vertices(edges).withColumnRenamed("id", "root")
        found = _union(FrontierBFS(edges, rs).credits(), _empty(spark, f"{CREDITS_SCHEMA}, level int"))
        return found if with_level else found.drop("level")

    def emit(csr, block):
        trav = bfs_kernel.traverse_block(csr, block, _workspace(csr, block))
        for lev, credit in trav.weights_and_credits():
            arrays = [pa.array(csr.ids[block[lev.row]]), pa.array(csr.ids[lev.parent]),
                      pa.array(csr.ids[lev.child]), pa.array(credit)]
            names = ["root", "parent", "child", "credit"]
            if with_level:
                arrays.append(pa.array(np.full(lev.row.size, lev.depth, np.int32)))
                names.append("level")
            yield pa.RecordBatch.from_arrays(arrays, names=names)
        trav.release()

    return _kernel_rows(edges, roots, schema, emit)


def edge_betweenness(edges: DataFrame, strategy: str = "auto", roots: DataFrame | None = None,
                     state_path: str | None = None) -> DataFrame:
    """Equal-split edge betweenness: half the credit summed over all roots, both ways.

    ``edges(src, dst)`` with ``src < dst``.  Every score is at least 1; over a
    component the scores sum to the total hop distance of its vertex pairs.  With
    ``roots`` only theirs are summed, and edges that carry none are left out.
    Above the broadcast limit, the sums of finished root batches are kept below
    ``state_path``, which must belong to these edges and roots alone.
    """
    strategy, m = _choose(edges, strategy)
    spark = edges.sparkSession
    if m == 0:
        return _empty(spark, SCORES_SCHEMA)
    if strategy == "frontier":
        rs = roots if roots is not None else endpoint_vertices(edges).withColumnRenamed("id", "root")
        batch_roots = conf_int(spark, ROOT_BATCH_KEY, DEFAULT_ROOT_BATCH)
        partials = _batched_scores(edges, rs, state_path, batch_roots)
        return partials.groupBy("src", "dst").agg((F.sum("partial") / 2).alias("betweenness"))

    return _broadcast_scores(edges, roots)


def _broadcast_scores(edges: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Scores of a size-checked graph, block by block between its cut vertices.

    An edge that is a block of its own, as in every tree, needs no traversal: it
    carries each pair of vertices on its two sides once.
    """
    spark = edges.sparkSession
    ship_package(spark)
    table = edges.select("src", "dst").toArrow()
    src, dst = (table.column(c).to_numpy(zero_copy_only=False) for c in ("src", "dst"))
    ids, ends = np.unique(np.concatenate([src, dst]), return_inverse=True)
    chosen = np.ones(len(ids), bool) if roots is None else np.isin(ids, roots.select("root").toArrow().column(0).to_numpy(zero_copy_only=False))
    split = split_at_cut_vertices(len(ids), ends[:len(src)], ends[len(src):], chosen)
    alone = np.bincount(split.block)[split.block] == 1
    a, b = split.a[alone], split.b[alone]
    carried = split.roots[a] * split.weight[b] + split.roots[b] * split.weight[a]
    bridges = spark.createDataFrame(pa.table({"src": src[alone], "dst": dst[alone], "partial": carried})).where("partial > 0")
    # copies are numbered block by block, and so are the edges here
    rest = np.flatnonzero(~alone)
    rest = rest[np.argsort(split.block[rest], kind="stable")]
    csr = bfs_kernel.build_csr(split.a[rest], split.b[rest])
    sent = spark.sparkContext.broadcast((csr, split.weight[csr.ids], split.roots[csr.ids], src[rest], dst[rest]))
    parts = max(1, min(default_parallelism(spark) * 4, (csr.n + 63) // 64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csr, weight, times, src, dst = sent.value
        own = np.concatenate([np.empty(0, np.int64), *(batch.column(0).to_numpy() for batch in batches)])
        acc = bfs_kernel.edge_scores(csr, own[times[own] > 0], weight, times)
        found = np.flatnonzero(acc)
        yield pa.record_batch([pa.array(src[found]), pa.array(dst[found]), pa.array(acc[found])], ["src", "dst", "partial"])

    partials = spark.range(csr.n).repartition(parts, "id").mapInArrow(run, "src bigint, dst bigint, partial double")
    return partials.unionByName(bridges).groupBy("src", "dst").agg((F.sum("partial") / 2).alias("betweenness"))


def root_distance_stats(edges: DataFrame, strategy: str = "auto") -> DataFrame:
    """Per root: vertices reached (itself included), total hops to them, eccentricity."""
    strategy, m = _choose(edges, strategy)
    spark = edges.sparkSession
    schema = "root bigint, reached bigint, total_hops bigint, eccentricity int"
    if m == 0:
        return _empty(spark, schema)
    if strategy == "frontier":
        rs = endpoint_vertices(edges).withColumnRenamed("id", "root")
        return FrontierBFS(edges, rs).levels().groupBy("root").agg(
            F.count(F.lit(1)).alias("reached"), F.sum("level").cast("bigint").alias("total_hops"),
            F.max("level").alias("eccentricity"))

    def emit(csr, block):
        r, t, e = bfs_kernel.root_distance_stats(csr, block)
        yield pa.RecordBatch.from_arrays(
            [pa.array(csr.ids[block]), pa.array(r), pa.array(t), pa.array(e.astype(np.int32))],
            names=["root", "reached", "total_hops", "eccentricity"])

    return _kernel_rows(edges, None, schema, emit)
