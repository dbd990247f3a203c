"""Group documents whose sets of word n-grams overlap by a given Jaccard similarity.

Documents and n-grams form a sparse 0/1 matrix.  Its product with its own transpose
counts the n-grams that two documents share.  Only entries above a bound set by the two
sizes matter, so most of the product is never formed:

* Every n-gram gets a rank by how many documents hold it.  Two similar documents of at
  most ``n`` n-grams miss few of each other's, so they share one of their few rarest.
  Only those columns are multiplied, and a passage that many documents share is no such
  column.  A document too much of which occurs nowhere else is left out at once.
* Documents with equal sets are one row.
* Near copies of one text would fill the product with pairs.  A first pass multiplies
  blocks of documents that agree on a minimum hash, and joins what it has linked.  A
  second pass looks at documents of different groups that still share a rare column,
  directly or over others.  These families are cut into blocks, and each two blocks of a
  family are multiplied row by row, only between groups still apart.

N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgewise.llm.chunks import ANSWERED, SENT, Dealt, chunked, unpacked, with_answers
from bridgewise.llm.grouping import smallest_linked
from bridgewise.llm.storage import staged
from bridgewise.llm.words import Words, mixed, span_hashes
from bridgewise.operators.ranking import row_numbers

BUCKET_CHUNKS = 16
#: N-grams in one side of a block, and the size from which fewer than 1024 documents fit.
LOG_CELLS = 21
CELLS = 1 << LOG_CELLS
LONG = 11
SEEDS = 2
SETS = "doc_id long, n_shingles long, signature binary, shingles array<long>, n_keys int"


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram hashes of every document laid end to end, and the bounds of each document's.

    A document with fewer words has its whole sequence as its only n-gram.
    """
    at = words.windows(size)
    counts = np.diff(words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    starts = np.concatenate((at, words.bounds[short]))
    ends = np.concatenate((at + size, words.bounds[short + 1]))
    owners = np.concatenate((np.repeat(np.arange(len(counts)), counts)[at], short))
    hashes = span_hashes(words.hashes, starts, ends)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    first = np.ones(len(order), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[first], np.searchsorted(owners[first], np.arange(len(counts) + 1))


def _tallied(sent: DataFrame) -> DataFrame:
    """Tell every chunk how common each of its n-grams is: eight steps for each doubling, 0 for one document."""

    def bucket(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = [np.frombuffer(x, np.uint32) for x in rows["hashes"]]
        distinct, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.bincount(inverse, np.frombuffer(b"".join(rows["amounts"]), np.uint8), len(distinct))
        steps = np.ceil(8 * np.log2(total)).clip(0, 255).astype(np.uint8)[inverse]
        told = np.split(steps, np.cumsum([len(h) for h in hashes])[:-1])
        return pd.DataFrame({"chunk": rows["chunk"], "bucket": rows["bucket"], "answer": [x.tobytes() for x in told]})

    return sent.groupBy("bucket").applyInPandas(bucket, ANSWERED)


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Every document's number of n-grams, and the n-grams themselves, rarest first, where it may have a partner."""
    chunks = chunked(docs)
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-chunks.count() // BUCKET_CHUNKS))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dealt = Dealt(shingle_sets(Words(unpacked(row["documents"])["text"].to_pylist(), lower=True), size)[0], n)
                # A bucket is a range of the upper bits; the lower half tells its n-grams apart.
                # Two n-grams taken for one only look more common than they are.
                dealt.distinct = dealt.distinct.astype(np.uint32)
                yield dealt.rows(row["chunk"], np.minimum(dealt.counts, 255).astype(np.uint8))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = unpacked(row["documents"])
                hashes, bounds = shingle_sets(Words(table["text"].to_pylist(), lower=True), size)
                steps = Dealt(hashes, n).answers(row["steps"] or [], np.uint8)
                counts = np.diff(bounds)
                shared = np.diff(np.concatenate(([0], np.cumsum(steps > 0)))[bounds])
                signatures, sets, keys = [], [], []
                for i, count in enumerate(counts.tolist()):
                    own = slice(bounds[i], bounds[i + 1])
                    if not count or 100 * shared[i] < percent * count:
                        signatures.append(None), sets.append(None), keys.append(None)
                        continue
                    order = np.lexsort((hashes[own], steps[own]))
                    ranked = hashes[own][order]
                    signatures.append(np.array([np.bitwise_xor.reduce(ranked), mixed(ranked + np.uint64(1)).sum(dtype=np.uint64), count], np.uint64).tobytes())
                    sets.append(ranked.view(np.int64))
                    keys.append(count - -(-percent * count // 100) + 1)
                yield pa.record_batch(
                    [table["doc_id"].combine_chunks(), pa.array(counts.astype(np.int64)), pa.array(signatures, pa.binary()),
                     pa.array(sets, pa.list_(pa.int64())), pa.array(keys, pa.int32())], ["doc_id", "n_shingles", "signature", "shingles", "n_keys"])

    steps = _tallied(chunks.mapInArrow(send, SENT))
    rows = with_answers(chunks, steps=steps).mapInArrow(pick, SETS)
    return staged(rows.withColumn("row", F.monotonically_increasing_id()), "shingle-sets")


def block_links(sets: list[np.ndarray], parts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the ``parts`` of a block that hold sets of at least ``percent`` similarity.

    Each row of the block's product counts one set's overlap with all sets of other parts.
    A part that has been joined is not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    columns, flat = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    held = np.zeros(len(columns), bool)
    names, parts = np.unique(parts, return_inverse=True)
    links = []
    # Two sets of different parts are never both in the largest one.
    for at in np.flatnonzero(parts != np.bincount(parts).argmax()).tolist():
        near = np.flatnonzero((parts != parts[at]) & (100 * sizes >= percent * sizes[at]) & (100 * sizes[at] >= percent * sizes))
        if not len(near):
            continue
        own = flat[bounds[at]:bounds[at + 1]]
        held[own] = True
        inside = np.concatenate(([0], np.cumsum(held[flat])))
        overlap = inside[bounds[near + 1]] - inside[bounds[near]]
        held[own] = False
        close = near[100 * overlap >= percent * (sizes[near] + sizes[at] - overlap)]
        joined, first = np.unique(parts[close], return_index=True)
        links += [(at, x) for x in close[first].tolist()]
        parts[np.isin(parts, joined)] = parts[at]
    return links


def _linked_blocks(percent: int):
    """Links inside every block, from rows sorted by block.

    A block of more than two full sides is cut.  Only the first pass has such blocks, and
    the second finds what it misses.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, parts, sets, size = None, [], [], [], 0

        def links() -> pa.RecordBatch:
            found = block_links(sets, np.array(parts), percent) if len(ids) > 1 else []
            return pa.record_batch([pa.array([ids[i] for i, _ in found], pa.int64()), pa.array([ids[j] for _, j in found], pa.int64())], ["a", "b"])

        for batch in batches:
            for key, row, part, own in zip(batch["block"].to_pylist(), batch["row"].to_pylist(), batch["part"].to_pylist(), batch["shingles"]):
                if key != block or size + len(own.values) > 2 * CELLS:
                    if ids:
                        yield links()
                    block, ids, parts, sets, size = key, [], [], [], 0
                ids.append(row)
                parts.append(part)
                sets.append(own.values.to_numpy())
                size += len(sets[-1])
        if ids:
            yield links()

    return run


def _groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the smallest row each is linked to as ``part``."""
    found = smallest_linked(links).select(F.col("id").alias("row"), "group")
    return nodes.join(found, "row", "left").withColumn("part", F.coalesce("group", "row")).drop("group")


def _family_blocks(parted: DataFrame, percent: int) -> DataFrame:
    """``(block, row, part, shingles)``: every two blocks of a family that may hold similar documents of different parts.

    A family's documents are laid out by part and size and cut into cells of at most
    ``CELLS`` n-grams.  Two cells of one large part are not compared.
    """
    rare = parted.select("row", "part", F.explode(F.slice("shingles", F.lit(1), F.col("n_keys"))).alias("column"))
    met = staged(rare.groupBy("column").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b"), "mixed-columns")
    touched = rare.join(met, "column").select(F.explode(F.array("a", "b")).alias("a"), F.col("part").alias("b"))
    family = staged(smallest_linked(touched).select(F.col("id").alias("part"), F.col("group").alias("family")), "families")
    order = [F.col(c) for c in ("family", "part", "n_shingles", "row")]
    scale = F.greatest(F.lit(LONG), F.ceil(F.log2("n_shingles")))
    placed = staged(row_numbers(parted.select("row", "part", "n_shingles").join(family, "part"), order, "place")
                    .withColumn("cell", 64 * F.floor(F.col("place") / F.pow(F.lit(2), LOG_CELLS - scale)) + scale), "placed")
    cells = placed.groupBy("family", "cell").agg(
        F.min("part").alias("first"), F.max("part").alias("last"), F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    a, b = (cells.select("family", *(F.col(c).alias(f"{c}_{side}") for c in ("cell", "first", "last", "least", "most"))) for side in "ab")
    pairs = (a.join(b, "family").where("cell_a <= cell_b AND (first_a < last_a OR first_b < last_b OR first_a < first_b)")
             .where(100 * F.col("most_a") >= percent * F.col("least_b")).where(100 * F.col("most_b") >= percent * F.col("least_a"))
             .select("family", F.xxhash64("family", "cell_a", "cell_b").alias("block"), F.explode(F.array_distinct(F.array("cell_a", "cell_b"))).alias("cell")))
    return placed.join(pairs, ["family", "cell"]).join(parted.select("row", "shingles"), "row").select("block", "row", "part", "shingles")


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    Two documents are linked when their sets of lower-cased (A to Z) ``size``-word
    n-grams have a Jaccard similarity of at least ``percent`` / 100.  ``component_id`` is
    the smallest ``doc_id`` reachable over links, the document itself included.  Fewer
    than ``size`` words make one n-gram; null and blank texts have none and no links.
    Repeated ids count as separate documents.  A document without an id takes its group's
    smallest id, null if no member has one.  Other columns are not read.
    """
    sets = _sets(docs, size, percent)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    alike = staged(sets.where("signature IS NOT NULL").groupBy("signature").agg(F.min("row").alias("row")), "equal-sets")
    nodes = staged(sets.select("row", "n_shingles", "shingles", "n_keys").join(alike.select("row"), "row", "left_semi"), "nodes")

    linked = lambda blocks: blocks.repartition(parts, "block").sortWithinPartitions("block").select(
        "block", "row", "part", "shingles").mapInArrow(_linked_blocks(percent), "a long, b long")
    least = [F.array_min(F.transform("shingles", lambda h, seed=seed: F.xxhash64(h, F.lit(seed)))) for seed in range(SEEDS)]
    links = staged(linked(nodes.select(F.explode(F.array(*least)).alias("block"), "row", F.col("row").alias("part"), "shingles")), "block-links")
    parted = staged(_groups(nodes, links), "parted")
    links = links.unionByName(staged(linked(_family_blocks(parted, percent)), "family-links"))

    grouped = _groups(alike, links).select("signature", "part")
    rows = staged(sets.select("doc_id", "n_shingles", "signature").where("signature IS NOT NULL").join(grouped, "signature"), "grouped")
    first = rows.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    alone = sets.where("signature IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return alone.unionByName(rows.join(first, "part").select("doc_id", "n_shingles", "component_id"))
