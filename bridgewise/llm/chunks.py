"""Documents packed into compressed chunks, and hashes exchanged between them.

Questions such as "does this passage occur anywhere else?" concern hundreds of
hashes per document.  Sending each as a row of its own would cost several times
the size of the text.  Here a chunk holds a few megabytes of documents as one
row.  It sends its distinct hashes to each hash bucket as one packed array and
gets an array of answers back in the same order.  A hash that fills a third of
the corpus still reaches its bucket only once from each chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgewise.llm.storage import prepared, staged

CHUNK_BYTES = 4 << 20
SENT = "bucket int, chunk long, hashes binary, amounts binary"
ANSWERED = "chunk long, bucket int, answer binary"


def packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(blob: bytes) -> pa.Table:
    return pa.ipc.open_stream(blob).read_all()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(sizes):
            before = sizes[at - 1] if at else 0
            to = min(len(sizes), int(np.searchsorted(sizes, before + CHUNK_BYTES - size)) + 1)
            held.append(batch.slice(at, to - at))
            size += sizes[to - 1] - before
            at = to
            if size >= CHUNK_BYTES:
                yield pa.record_batch([pa.array([packed(pa.Table.from_batches(held))], pa.binary())], ["documents"])
                held, size = [], 0
    if held:
        yield pa.record_batch([pa.array([packed(pa.Table.from_batches(held))], pa.binary())], ["documents"])


def chunked(docs: DataFrame) -> DataFrame:
    """``(chunk, documents)``: the ``doc_id`` and ``text`` of a few thousand documents a row.

    The table is staged, so a chunk keeps its documents when a task is repeated.
    """
    prepared(docs.sparkSession)
    rows = docs.select("doc_id", "text").mapInArrow(_pack, "documents binary")
    return staged(rows.select(F.monotonically_increasing_id().alias("chunk"), "documents"), "chunks")


def buckets(df: DataFrame) -> int:
    """How many buckets hashes are dealt into: a few for each shuffle partition."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket_of(hashes: np.ndarray, n: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


class Dealt:
    """The distinct hashes of one chunk in bucket order, and the way back to its own."""

    def __init__(self, hashes: np.ndarray, n: int):
        # Sorting by value sorts by bucket too, as a bucket is a range of values.
        self.distinct, self.inverse, self.counts = np.unique(hashes, return_inverse=True, return_counts=True)
        self.edges = np.searchsorted(bucket_of(self.distinct, n), np.arange(n + 1))

    def rows(self, chunk: int, amounts: np.ndarray) -> pa.RecordBatch:
        full = np.flatnonzero(np.diff(self.edges))
        cut = lambda a: pa.array([a[self.edges[b]:self.edges[b + 1]].tobytes() for b in full], pa.binary())
        return pa.record_batch(
            [pa.array(full, pa.int32()), pa.array(np.full(len(full), chunk), pa.int64()), cut(self.distinct), cut(amounts)],
            ["bucket", "chunk", "hashes", "amounts"])

    def answers(self, replies: list[dict], kind: type) -> np.ndarray:
        """The answer for each of the chunk's hashes, in the order they were given."""
        out = np.zeros(len(self.distinct), kind)
        for reply in replies:
            lo, hi = self.edges[reply["bucket"]], self.edges[reply["bucket"] + 1]
            out[lo:hi] = np.frombuffer(reply["answer"], kind)
        return out[self.inverse]


def answered(sent: DataFrame, amount: type, answer: Callable[[np.ndarray], np.ndarray],
             summary: Callable[[np.ndarray, np.ndarray], bytes] | None = None) -> DataFrame:
    """Sum each hash's amounts over all chunks and answer every chunk that sent it.

    ``answer`` turns the sums into what the chunks are told.  ``summary`` makes one
    more row for each bucket, under chunk -1, from its hashes and their sums.
    """

    def bucket(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk", ignore_index=True)
        hashes = [np.frombuffer(x, np.uint64) for x in rows["hashes"]]
        distinct, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, inverse, np.frombuffer(b"".join(rows["amounts"]), amount).astype(np.int64))
        told = np.split(answer(total)[inverse], np.cumsum([len(h) for h in hashes])[:-1])
        out = pd.DataFrame({"chunk": rows["chunk"], "bucket": rows["bucket"], "answer": [x.tobytes() for x in told]})
        if summary:
            out.loc[len(rows)] = -1, rows["bucket"].iloc[0], summary(distinct, total)
        return out

    return sent.groupBy("bucket").applyInPandas(bucket, ANSWERED)


def with_answers(chunks: DataFrame, **replies: DataFrame) -> DataFrame:
    """Chunks with a list of replies for each named exchange (null where there is none)."""
    for name, reply in replies.items():
        lists = reply.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "answer")).alias(name))
        chunks = chunks.join(lists, "chunk", "left")
    return chunks
