"""Hard negatives for contrastive training: unlike vectors that score nearly as high as like ones.

Vectors are searched through cover trees.  Each vector gets one more component that
brings all of a tree's vectors to the same length.  An anchor has 0 there, so inner
products stay as they are, and they now depend on angles alone.  A node covers the
vectors within its radius of a centre, and radii halve from level to level.  The angle
between anchor and centre, less or plus the node's own, bounds every score below it.

A search wants the highest scores within a window.  It visits nodes from the highest
bound down, skips those outside the window or below the last kept score, and works out
exact integer scores in the leaves it reaches.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgewise.llm.storage import open_folder, prepared, staged
from bridgewise.session import scratch_path

LEAF = 256
TREE = 8192
TASK = 8 * TREE
ANCHORS = 512
#: Centres that may cover few vectors before a node's other vectors go to leaves.
TRIES = 64


class CoverTree:
    """A tree over vectors of one length, with whole-number components."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        squares = (vectors ** 2).sum(axis=1)
        self.norm = float(np.sqrt(squares.max())) or 1.0
        points = np.column_stack([vectors, np.sqrt(np.maximum(self.norm ** 2 - squares, 0))]) / self.norm
        self.children: list[list[int]] = []
        self.leaves: list[np.ndarray | None] = []
        centres, radii = [], []

        def add(centre: int, own: np.ndarray, away: np.ndarray) -> int:
            self.children.append([])
            self.leaves.append(None)
            centres.append(centre)
            radii.append(away.max())
            return len(centres) - 1

        first = np.arange(len(ids))
        away = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
        todo = [(add(0, first, away), first, away)]
        while todo:
            node, own, away = todo.pop()
            if len(own) <= LEAF or radii[node] == 0:
                self.leaves[node] = own
                continue
            cover, centre, few = radii[node] / 2, centres[node], []
            while len(own) and len(few) < TRIES:
                near = away <= cover
                if near.sum() > LEAF // 8:
                    child = add(centre, own[near], away[near])
                    self.children[node].append(child)
                    todo.append((child, own[near], away[near]))
                else:
                    few.append(own[near])
                own = own[~near]
                if len(own):
                    centre = int(own[0])
                    away = np.sqrt(np.maximum(2 - 2 * (points[own] @ points[centre]), 0))
            # Thinly covered vectors share leaves under the node's own centre.
            few = np.concatenate([*few, own])
            for at in range(0, len(few), LEAF):
                part = few[at:at + LEAF]
                away = np.sqrt(((points[part] - points[centres[node]]) ** 2).sum(axis=1))
                child = add(centres[node], part, away)
                self.leaves[child] = part
                self.children[node].append(child)
        self.centres = vectors[centres]
        self.angles = 2 * np.arcsin(np.minimum(np.array(radii) / 2 + 1e-7, 1))

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and the highest score that each node may hold."""
        scale = self.norm * float(np.sqrt(anchor @ anchor))
        if not scale:
            return np.zeros(len(self.centres)), np.zeros(len(self.centres))
        angle = np.arccos(np.clip(self.centres @ anchor / scale, -1, 1))
        slack = 1e-6 * scale + 1e-6
        return (scale * np.cos(np.minimum(angle + self.angles, np.pi)) - slack,
                scale * np.cos(np.maximum(angle - self.angles, 0)) + slack)


class Anchor:
    """One anchor's searches of a tree, which share node bounds and leaf scores."""

    def __init__(self, tree: CoverTree, own_id: int, vector: np.ndarray):
        self.tree, self.own_id, self.vector = tree, own_id, vector
        self.low, self.high = (b.tolist() for b in tree.bounds(vector))
        self.scores: dict[int, np.ndarray] = {}

    def best(self, kept: list[tuple[int, int]], k: int, low: float, high: float, label: int, same: bool) -> list[tuple[int, int]]:
        """``kept`` and the tree's vectors with scores from ``low`` to ``high``: the first ``k`` pairs ``(-score, vec_id)``."""
        tree = self.tree
        heap = [(-min(self.high[0], high), 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            floor = -kept[-1][0] if len(kept) == k else low
            if -bound < floor:
                break
            for child in tree.children[node]:
                if self.high[child] >= floor and self.low[child] <= high:
                    heapq.heappush(heap, (-min(self.high[child], high), child))
            own = tree.leaves[node]
            if own is None:
                continue
            if node not in self.scores:
                self.scores[node] = tree.vectors[own] @ self.vector
            scores = self.scores[node]
            fits = np.flatnonzero((scores >= floor) & (scores <= high))
            fits = fits[((tree.labels[own[fits]] == label) == same) & (tree.ids[own[fits]] != self.own_id)]
            if len(fits):
                kept = heapq.nsmallest(k, kept + list(zip((-scores[fits]).astype(np.int64).tolist(), tree.ids[own[fits]].tolist())))
        return kept


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put up to ``ANCHORS`` rows into one binary cell."""
    for batch in batches:
        for at in range(0, len(batch), ANCHORS):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as out:
                out.write_batch(batch.slice(at, ANCHORS))
            yield pa.record_batch([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["anchors"])


def _written(anchors: DataFrame) -> str:
    """Write anchors in blocks to a shared folder, from which every task reads one block after the other."""
    path = scratch_path(anchors.sparkSession, "anchors")
    anchors.mapInArrow(_packed, "anchors binary").write.parquet(path)
    return path


def _blocks(folder: str) -> Iterator[list[dict]]:
    files, path = open_folder(folder)
    names = [i.path for i in files.get_file_info(fs.FileSelector(path)) if i.base_name.endswith(".parquet")]
    for name in sorted(names):
        with files.open_input_file(name) as source:
            for batch in pq.ParquetFile(source).iter_batches(batch_size=1):
                for blob in batch["anchors"].to_pylist():
                    yield pa.ipc.open_stream(blob).read_all().to_pylist()


def _trees(batches: Iterator[pa.RecordBatch]) -> dict[int, list[CoverTree]]:
    """Trees over all rows of a task, by vector length."""
    held: dict[int, list[tuple[np.ndarray, ...]]] = {}
    for batch in batches:
        lists = batch["vector"]
        widths = lists.value_lengths().to_numpy(zero_copy_only=False)
        for width in np.unique(widths).tolist():
            fits = pa.array(widths == width)
            vectors = lists.filter(fits).flatten().to_numpy(zero_copy_only=False).reshape(int(fits.true_count), width).astype(float)
            ids, labels = (batch[c].filter(fits).to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            held.setdefault(width, []).append((ids, labels, vectors))
    trees = {}
    for width, parts in held.items():
        ids, labels, vectors = map(np.concatenate, zip(*parts))
        trees[width] = [CoverTree(ids[at:at + TREE], labels[at:at + TREE], vectors[at:at + TREE]) for at in range(0, len(ids), TREE)]
    return trees


def _searched(vectors: DataFrame, folder: str, k: int, same: bool) -> DataFrame:
    """Every task's first ``k`` matches for each window of every anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = _trees(batches)
        if not trees:
            return
        for block in _blocks(folder):
            rows = []
            for anchor in block:
                vector = np.array(anchor["vector"], float)
                kept = {window["positive_id"]: [] for window in anchor["windows"]}
                for tree in trees.get(len(vector), []):
                    search = Anchor(tree, anchor["vec_id"], vector)
                    for w in anchor["windows"]:
                        kept[w["positive_id"]] = search.best(kept[w["positive_id"]], k, w["low"], w["high"], anchor["label"], same)
                rows += [(anchor["vec_id"], w["positive_id"], w["positive_score"], i, -s) for w in anchor["windows"] for s, i in kept[w["positive_id"]]]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])

    found = vectors.mapInArrow(run, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                        lowest: int = 50, highest: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both tables are ``(vec_id, label, vector)`` with distinct ids and whole-number
    components whose products stay below 2**53.  An anchor's positives are the
    ``positives`` other vectors of its label with the highest inner products.  Each
    positive gets the ``negatives`` best vectors of other labels that score from
    ``lowest`` to ``highest`` percent of the positive's score.  Ties go to the smaller
    id.  Positives with a score below 0, or with no such vector, have no rows.  Rows with
    a null take no part, and vectors of different lengths are never compared.

    A task holds the trees of ``TASK`` vectors and reads the anchors block by block.
    """
    spark = prepared(vectors.sparkSession)
    rows = lambda df: df.select("vec_id", F.col("label").cast("long").alias("label"), "vector").dropna()
    vectors, anchors = rows(vectors), staged(rows(anchors), "anchors")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-vectors.count() // TASK))
    vectors = staged(vectors.repartition(parts, "vec_id"), "vectors")
    everything = F.expr("array(struct(0L AS positive_id, 0L AS positive_score, double('-inf') AS low, double('inf') AS high))")
    like = _searched(vectors, _written(anchors.withColumn("windows", everything)), positives, same=True)
    window = F.expr(f"struct(vec_id AS positive_id, score AS positive_score, "
                    f"double((score * {lowest} + 99) div 100) AS low, double(score * {highest} div 100) AS high)")
    windows = like.where("score >= 0").groupBy("anchor_id").agg(F.collect_list(window).alias("windows"))
    unlike = _searched(vectors, _written(anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")), negatives, same=False)
    return unlike.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
