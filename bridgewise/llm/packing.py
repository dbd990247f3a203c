"""Pack tokenized documents into training sequences with little padding.

Best-fit decreasing: a document longer than the window is first cut into full
windows.  What remains is placed from the longest piece to the shortest, each
into the open sequence with the least room that still holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgewise.llm.storage import prepared
from bridgewise.llm.tokens import encoder, read_tokenizer

ID_BYTES = 4
#: Sequence ids are the task's number times this plus the sequence's number in the task.
TASK_SEQUENCES = 1 << 36
PIECES_A_TASK = 5000


class OpenSequences:
    """Open sequences in a segment tree indexed by their remaining room.

    Each node counts the sequences below it, so the least sufficient room is
    found, and a count updated, in as many steps as the tree is high.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.waiting: dict[int, list[int]] = {}

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        if room:
            self.waiting.setdefault(room, []).append(sequence)
            self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The tightest room of at least ``length`` and its sequence, which leaves the tree."""
        count, node = self.count, self.leaves + length
        while not count[node]:
            while node & 1:  # a right child: what follows it lies higher up
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf
                return None
        while node < self.leaves:
            node = 2 * node + (not count[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return room, self.waiting[room].pop()


def token_pieces(docs: DataFrame, tokenizer: str, window: int, end_id: int) -> DataFrame:
    """``(doc_id, start, token_ids, doc_tokens)``: documents cut into pieces of at most ``window`` ids."""
    definition = read_tokenizer(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    step = window * ID_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py()) + end
                rows += [(doc_id, at // ID_BYTES, ids[at:at + step], len(ids) // ID_BYTES) for at in range(0, len(ids), step)]
            yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), PIECES.types)], schema=PIECES) \
                if rows else pa.RecordBatch.from_pylist([], schema=PIECES)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, token_ids binary, doc_tokens long")


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("token_ids", pa.binary()), ("doc_tokens", pa.int64())])


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Token pieces with the sequence and offset that hold them.

    Returns ``(doc_id, start, token_ids, doc_tokens, sequence_id, offset)``.
    ``token_ids`` are little-endian unsigned 32-bit ids, ``start`` counts the
    document's ids before the piece.  Every document ends with ``end_id``, also
    a null or empty one.  The ids of a piece are never split over sequences, and
    the pieces of a sequence follow each other without gaps.  Pieces are dealt
    to tasks by document and start, so one long document does not fill a task.
    Each task packs its own pieces, several thousand of them where there are
    enough, and keeps only its open sequences in memory.
    """
    spark = prepared(docs.sparkSession)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = min(parts, docs.count() // PIECES_A_TASK + 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_sequences = OpenSequences(window)
        following = TaskContext.get().partitionId() * TASK_SEQUENCES
        for batch in batches:
            sequences, offsets = [], []
            for size in pa.compute.binary_length(batch["token_ids"]).to_pylist():
                length = size // ID_BYTES
                found = open_sequences.take(length)
                if found is None:
                    found = window, following
                    following += 1
                room, sequence = found
                sequences.append(sequence)
                offsets.append(window - room)
                open_sequences.put(room - length, sequence)
            yield pa.record_batch([*batch.columns, pa.array(sequences, pa.int64()), pa.array(offsets, pa.int64())],
                                  [*batch.schema.names, "sequence_id", "offset"])

    pieces = token_pieces(docs, tokenizer, window, end_id)
    return (
        pieces.repartition(parts, "doc_id", "start")
        .sortWithinPartitions(F.length("token_ids").desc(), "doc_id", "start")
        .mapInArrow(place, "doc_id long, start long, token_ids binary, doc_tokens long, sequence_id long, offset long"))
