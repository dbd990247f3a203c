"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint bit is set when more than half of the document's shingle hashes
have it set.  Two fingerprints at most ``max_bits`` apart differ in at most that
many of ``blocks`` bit blocks, so they agree on at least ``blocks - max_bits``
of them.  Each choice of that many blocks is a join key.  Several blocks
together make keys that unrelated documents seldom share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgewise.llm.grouping import smallest_linked
from bridgewise.llm.storage import prepared, staged

SEED = 42
SLICE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of one text, as an unsigned number; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(size + 1) - 1
    starts = (ends - size).tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(ends), SLICE):
        part = [digest(joined[a:b], SEED) for a, b in zip(starts[at:at + SLICE], ends[at:at + SLICE])]
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` over the whole lower-cased (A to Z) text; the fingerprint as a signed long."""
    prepared(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def block_masks(max_bits: int, n: int) -> list[int]:
    """Bit masks of the key blocks for about ``n`` fingerprints.

    More blocks give more and longer keys.  The count is the smallest whose keys
    have more bits than ``n``, so that chance meetings stay few, and at least
    three blocks make a key.  Any count finds every close pair.
    """
    blocks = max_bits + 3
    while 64 * (blocks - max_bits) / blocks < math.log2(max(n, 2)) + 3 and blocks < 16:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]


def tree_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all values reachable in steps of at most ``max_bits`` bits.

    A value that has been reached is not compared again, so a dense group of
    ``g`` values costs about ``g`` comparisons and gives ``g - 1`` links.
    """
    left, links = np.arange(len(values)), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = np.bitwise_count(values[left] ^ values[at]) <= max_bits
            found = left[close].tolist()
            left = left[~close]
            links += [(at, x) for x in found]
            reached += found
    return links


def _link_runs(max_bits: int):
    """Compare the fingerprints that share a key, from rows sorted by key."""

    def linked(keys: np.ndarray, values: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        values = values.view(np.uint64)
        edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        sizes = np.diff(edges)
        pairs = edges[:-1][sizes == 2]
        close = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits]
        a, b = [ids[close]], [ids[close + 1]]
        for lo, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2]):
            if links := tree_links(values[lo:lo + size], max_bits):
                x, y = np.array(links).T + lo
                a.append(ids[x])
                b.append(ids[y])
        return pa.record_batch([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            new = tuple(batch[c].to_numpy(zero_copy_only=False) for c in ("key", "fingerprint", "first"))
            if not len(new[0]):
                continue
            # The last key may go on in the next batch.
            cut = int(np.searchsorted(new[0], new[0][-1]))
            if cut:
                yield linked(*map(np.concatenate, zip(*held, tuple(x[:cut] for x in new))))
                held = []
            held.append(tuple(x[cut:] for x in new))
            if len(held) > 1 and held[0][0][0] != held[-1][0][0]:
                yield linked(*map(np.concatenate, zip(*held[:-1])))
                held = held[-1:]
        if held:
            yield linked(*map(np.concatenate, zip(*held)))

    return run


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at
    most ``max_bits`` apart, the document itself included.  Null and wordless
    texts have fingerprint 0 and are linked like any other.  Documents with equal
    fingerprints are one node, so copies are never compared with each other.
    A task holds the distinct fingerprints of one key at a time, 16 bytes each.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    nodes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "nodes")
    keys = F.array(*(
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (m >> 63 << 64))))
        for i, m in enumerate(block_masks(max_bits, nodes.count()))))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = nodes.select(F.explode(keys).alias("key"), "fingerprint", "first").repartition(parts, "key").sortWithinPartitions("key")
    groups = smallest_linked(met.mapInArrow(_link_runs(max_bits), "a long, b long"))
    named = staged(
        nodes.join(groups.select(F.col("id").alias("first"), "group"), "first", "left")
        .select("fingerprint", F.coalesce("group", "first").alias("component_id")), "named")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
