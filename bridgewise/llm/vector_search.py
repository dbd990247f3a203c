"""Exact nearest vectors by integer inner product, with a ball tree for each shard.

A node's centre and radius bound every inner product below it: no vector scores
more than ``query . centre + |query| * radius``.  Nodes are visited from the
highest bound down, and skipped once the bound can't reach the query's current
k-th score.  That score is shared: a first shard gives every query a floor, and
each task carries it from shard to shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgewise.llm.storage import prepared, staged

LEAF = 256
SHARD = 20_000
QUERIES = 4096
FOUND = "query_id long, vec_id long, score long"


def quantized(vectors: DataFrame, *others: str, scale: int = 256) -> DataFrame:
    """``(vec_id, *others, vector)`` with components ``floor(scale * x)``; rows without an id, and vectors that are null or hold null or non-finite parts, are left out."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(sound)
            .select("vec_id", *others, F.transform(parts, lambda x: F.floor(x * scale)).alias("vector")))


class BallTree:
    """Vectors halved along their widest direction until few are left.

    Every node has a ball around its vectors.  ``parts[i]`` is a node's two children, or
    the vectors of a leaf.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.parts: list[tuple[int, int] | np.ndarray] = []
        centres, radii = [], []

        def add(own: np.ndarray) -> int:
            part = vectors[own]
            centre = part.mean(axis=0)
            centres.append(centre)
            radii.append(np.sqrt(((part - centre) ** 2).sum(axis=1).max()))
            self.parts.append(own)
            return len(self.parts) - 1

        todo = [add(np.arange(len(ids)))]
        while todo:
            node = todo.pop()
            own = self.parts[node]
            if len(own) <= LEAF or not radii[node]:
                continue
            order = own[np.argsort(vectors[own][:, int(np.argmax(vectors[own].var(axis=0)))], kind="stable")]
            self.parts[node] = add(order[:len(order) // 2]), add(order[len(order) // 2:])
            todo += self.parts[node]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def search(self, query_id: int, query: np.ndarray, k: int, floor: float) -> list[tuple[int, int]]:
        """Up to ``k`` pairs ``(-score, vec_id)`` scoring at least ``floor``, best first."""
        bounds = self.centres @ query + np.sqrt(query @ query) * self.radii
        bounds = (bounds + np.abs(bounds) * 1e-9 + 1e-6).tolist()
        best: list[tuple[int, int]] = []
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= floor:
            own = self.parts[heapq.heappop(heap)[1]]
            if isinstance(own, tuple):
                for child in own:
                    if bounds[child] >= floor:
                        heapq.heappush(heap, (-bounds[child], child))
                continue
            scores = self.vectors[own] @ query
            near = np.flatnonzero((scores >= floor) & (self.ids[own] != query_id))
            if len(near):
                best = heapq.nsmallest(k, best + list(zip((-scores[near]).tolist(), self.ids[own[near]].tolist())))
                if len(best) == k:
                    floor = max(floor, -best[-1][0])
        return best


def _search(vectors: DataFrame, queries, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_vectors, floors = queries.value
        floors = floors.copy()
        best: list[list[tuple[int, int]]] = [[] for _ in query_ids]

        def shard(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            lists = table["vector"].combine_chunks()
            width = query_vectors.shape[1]
            fits = lists.value_lengths().to_numpy() == width
            flat = lists.filter(pa.array(fits)).flatten().to_numpy().reshape(-1, width).astype(float)
            if not len(flat):
                return
            tree = BallTree(table["vec_id"].to_numpy()[fits], flat)
            for i, query_id in enumerate(query_ids):
                best[i] = sorted(best[i] + tree.search(query_id, query_vectors[i], k, floors[i]))[:k]
                if len(best[i]) == k:
                    floors[i] = max(floors[i], -best[i][-1][0])

        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= SHARD:
                shard(held)
                held, size = [], 0
        if size:
            shard(held)
        rows = [(int(q), int(i), int(-s)) for q, own in zip(query_ids, best) for s, i in own]
        yield pa.record_batch([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products over all other vectors.

    Both tables are ``(vec_id, vector)`` with whole-number components whose products
    stay below 2**53.  Ties go to the smaller id; vectors of another length than
    a query's are not compared with it.  Queries are taken in blocks of 4096, each
    searched in every shard.
    """
    spark = prepared(vectors.sparkSession)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    vectors = staged(vectors.select("vec_id", "vector").repartition(parts, "vec_id"), "vectors")
    out = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    by_width: dict[int, list] = {}

    def searched(block: list) -> DataFrame:
        ids = np.array([r["vec_id"] for r in block])
        own = np.array([r["vector"] for r in block], float)
        floors = np.full(len(ids), -np.inf)
        sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == 0)
        first = _best(_search(sample, spark.sparkContext.broadcast((ids, own, floors)), k), k).where(F.col("rank") == k)
        known = {r["query_id"]: r["score"] for r in first.collect()}
        floors = np.array([known.get(i, -np.inf) for i in ids.tolist()])
        return _best(_search(vectors, spark.sparkContext.broadcast((ids, own, floors)), k), k)

    for row in queries.select("vec_id", "vector").toLocalIterator():
        block = by_width.setdefault(len(row["vector"]), [])
        block.append(row)
        if len(block) == QUERIES:
            out = out.unionByName(staged(searched(block), "nearest"))
            block.clear()
    for block in by_width.values():
        if block:
            out = out.unionByName(searched(block))
    return out
