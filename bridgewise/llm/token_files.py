"""Token ids of a corpus in compact binary files that open at any document.

A file holds the ids of consecutive documents in blocks of 4096.  A block stores
its smallest id, and every id less that minimum in as many bits as 95 % of them
need.  The upper bits of the others are patched in from an exception list.

Layout, little-endian: the blocks; then ``doc_ids`` (i8), ``ends`` (i8, ids up to
the end of each document) and ``blocks`` (i8, where each block starts); then the
number of documents and of blocks (i8 each) and the mark ``PFORIDS1``.  A block:
ids (u4), minimum (u4), bits (u4), exceptions (u4), packed low bits, positions of
the exceptions (u2), their upper parts (u4).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgewise.llm.storage import open_folder, prepared, staged
from bridgewise.llm.tokens import encoder, read_tokenizer

BLOCK = 4096
SHARE = 0.95
MARK = b"PFORIDS1"
READ_DOCUMENTS = 500
#: Stands for a null id in a file; no document may have it as its own.
UNNAMED = -1 << 63


def encode_block(ids: np.ndarray) -> bytes:
    """Up to 4096 unsigned 32-bit ids as one patched block."""
    low = ids.min()
    rest = ids - low
    at = int(SHARE * (len(rest) - 1))
    bits = int(np.partition(rest, at)[at]).bit_length()
    odd = np.flatnonzero(rest >> np.uint32(bits)) if bits < 32 else np.zeros(0, np.int64)
    wide = rest.astype("<u4").view(np.uint8).reshape(-1, 4)
    packed = np.packbits(np.unpackbits(wide, axis=1, count=bits, bitorder="little"), bitorder="little")
    head = np.array([len(ids), low, bits, len(odd)], "<u4")
    return b"".join((head.tobytes(), packed.tobytes(), odd.astype("<u2").tobytes(), (rest[odd] >> np.uint32(bits % 32)).astype("<u4").tobytes()))


def decode_block(data: bytes, at: int = 0) -> np.ndarray:
    n, low, bits, odd = map(int, np.frombuffer(data, "<u4", 4, at))
    at += 16
    size = (n * bits + 7) // 8
    flat = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * bits, bitorder="little").reshape(n, bits)
    ids = np.packbits(np.pad(flat, ((0, 0), (0, 32 - bits))), axis=1, bitorder="little").reshape(-1).view("<u4").copy()
    at += size
    places = np.frombuffer(data, "<u2", odd, at)
    ids[places] |= np.frombuffer(data, "<u4", odd, at + 2 * odd) << np.uint32(bits % 32)
    return ids + np.uint32(low)


class TokenFile:
    """Random access to the documents of one open file: its index is read at once, its blocks when asked for."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        tail = file.read_at(24, max(0, size - 24))
        if tail[-8:] != MARK:
            raise ValueError("not a complete token file")
        docs, blocks = np.frombuffer(tail, "<i8", 2).tolist()
        start = size - 24 - 8 * (2 * docs + blocks)
        index = np.frombuffer(file.read_at(size - 24 - start, start), "<i8")
        self.doc_ids, self.ends, self.blocks = np.split(index, [docs, 2 * docs])
        self.blocks = np.append(self.blocks, start)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` to before ``end``, reading only the blocks that hold them."""
        first, last = start // BLOCK, -(-end // BLOCK)
        at = int(self.blocks[first])
        data = self.file.read_at(int(self.blocks[last]) - at, at)
        parts = [decode_block(data, int(block) - at) for block in self.blocks[first:last]]
        return np.concatenate(parts)[start - first * BLOCK:end - first * BLOCK] if parts else np.zeros(0, "<u4")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> DataFrame:
    """Write every document's ids to files under ``folder``, in ascending ``doc_id`` order.

    Each document's ids end with ``end_id``; a null or empty text has only that.
    Documents without an id come first, and those with equal ids are ordered by text.
    Returns the staged list of files, ``(file, first_doc, n_tokens)``.  A task
    that is repeated writes a new file, and the list names the one that counts.
    """
    spark = prepared(docs.sparkSession)
    definition = read_tokenizer(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        doc_ids, ends, blocks, total, place, held = [], [], [], 0, 0, b""
        store, path = open_folder(f"{folder}/{uuid.uuid4().hex}.ids")
        store.create_dir(path.rpartition("/")[0], recursive=True)
        with store.open_output_stream(path) as out:
            def put(data: bytes) -> int:
                blocks.append(place)
                out.write(block := encode_block(np.frombuffer(data, "<u4")))
                return place + len(block)

            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    ids = encode(text.as_py()) + end
                    total += len(ids) // 4
                    doc_ids.append(UNNAMED if doc_id is None else doc_id)
                    ends.append(total)
                    held += ids
                    full = len(held) // (4 * BLOCK) * 4 * BLOCK
                    for at in range(0, full, 4 * BLOCK):
                        place = put(held[at:at + 4 * BLOCK])
                    held = held[full:]
            if held:
                put(held)
            out.write(np.array([*doc_ids, *ends, *blocks, len(doc_ids), len(blocks)], "<i8").tobytes() + MARK)
        if doc_ids:
            yield pa.record_batch([pa.array([path.rpartition("/")[2]]), pa.array([doc_ids[0]]), pa.array([total])],
                                  ["file", "first_doc", "n_tokens"])
        else:
            store.delete_file(path)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    return staged(ordered.mapInArrow(write, "file string, first_doc long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, start, token_ids)`` of every document in the listed files.

    ``start`` counts the ids of all documents before it; ``token_ids`` are
    little-endian unsigned 32-bit ids.  The running total covers one row a file.
    """
    spark = prepared(files.sparkSession)
    before = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = open_folder(f"{folder}/{row['file']}")
                with store.open_input_file(path) as file:
                    found = TokenFile(file)
                    starts = np.concatenate(([0], found.ends[:-1]))
                    for at in range(0, len(starts), READ_DOCUMENTS):
                        lo, hi = starts[at:at + READ_DOCUMENTS], found.ends[at:at + READ_DOCUMENTS]
                        ids = found.ids(int(lo[0]), int(hi[-1]))
                        cut = [ids[a:b].tobytes() for a, b in zip(lo - lo[0], hi - lo[0])]
                        own = found.doc_ids[at:at + READ_DOCUMENTS]
                        yield pa.record_batch([pa.array(own, mask=own == UNNAMED), pa.array(lo + row["start"]), pa.array(cut, pa.binary())],
                                              ["doc_id", "start", "token_ids"])

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(parts, "file").mapInArrow(read, "doc_id long, start long, token_ids binary")
