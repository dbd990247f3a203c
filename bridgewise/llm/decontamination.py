"""Find benchmark items inside documents, allowing for small edits.

A copy with at most ``k`` edits leaves one of ``k + 1`` pieces of the item
unchanged.  All pieces are searched for at once with an Aho-Corasick automaton;
each place they point to is verified with Myers' bit-parallel edit distance.
Items too short for edits must be copied letter for letter, as whole words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from bridgewise.llm.storage import prepared

#: Characters of benchmark text whose automaton goes to the tasks at once.
BLOCK_CHARS = 1_000_000
#: Items below this length allow no edits.
EDITED_CHARS = 40
FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()), ("end", pa.int64())])


def plain(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def closest(pattern: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into a part of ``text``, and where the first such part ends.

    Bit ``i`` of the two vectors tells whether the distance rises or falls from
    row ``i`` to the next in the current column of the edit table.
    """
    ones, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    places: dict[str, int] = defaultdict(int)
    for i, letter in enumerate(pattern):
        places[letter] |= 1 << i
    up, down, distance = ones, 0, len(pattern)
    best = distance, 0
    for end, letter in enumerate(text, 1):
        same = places.get(letter, 0)
        flat = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(flat | up) & ones, up & flat
        distance += bool(right & top) - bool(left & top)
        if distance < best[0]:
            best = distance, end
        right, left = right << 1 & ones, left << 1 & ones
        same |= down
        up, down = left | ~(same | right) & ones, right & same
    return best


class Items:
    """Benchmark items with the automaton of their pieces."""

    def __init__(self, items: tuple[tuple[int, str], ...], error_rate: float):
        self.items = items
        self.edits = [int(len(text) * error_rate) if len(text) >= EDITED_CHARS else 0 for _, text in items]
        self.pieces = ahocorasick.Automaton()
        for i, (_, text) in enumerate(items):
            n = self.edits[i] + 1
            for j in range(n):
                at, piece = len(text) * j // n, text[len(text) * j // n:len(text) * (j + 1) // n]
                known = self.pieces.get(piece, None)
                if known is None:
                    self.pieces.add_word(piece, known := (len(piece), []))
                known[1].append((i, at))
        self.pieces.make_automaton()

    def found(self, text: str) -> Iterator[tuple[int, int, int]]:
        """``(item_id, edits, end)`` of the closest copy of each item in ``text``."""
        starts: dict[int, set[int]] = defaultdict(set)
        for end, (size, places) in self.pieces.iter(text):
            for i, at in places:
                starts[i].add(end + 1 - size - at)
        for i, near in starts.items():
            item_id, item = self.items[i]
            best = None
            k, order = self.edits[i], sorted(near)
            if len(item) < EDITED_CHARS:
                order = [at for at in order if not text[at - 1:at].isalnum() and not text[at + len(item):at + len(item) + 1].isalnum()][:1]
            while order:
                # Starts that follow each other closely are one stretch of text.
                n = next((j for j in range(1, len(order)) if order[j] > order[j - 1] + 2 * k), len(order))
                at = max(0, order[0] - k)
                edits, end = closest(item, text[at:order[n - 1] + len(item) + k])
                if edits <= k and (best is None or edits < best[0]):
                    best = edits, at + end
                order = order[n:]
            if best:
                yield item_id, *best


@lru_cache(maxsize=4)
def loaded(items: tuple[tuple[int, str], ...], error_rate: float) -> Items:
    return Items(items, error_rate)


def _blocks(benchmark: DataFrame, min_chars: int) -> Iterator[tuple[tuple[int, str], ...]]:
    held, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        text = plain(row["text"])
        if len(text) < min_chars:
            continue
        held.append((row["item_id"], text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield tuple(held)
            held, size = [], 0
    if held:
        yield tuple(held)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 12) -> DataFrame:
    """``(doc_id, item_id, edits, end)``: each item that a document holds, with its closest copy.

    Texts are compared in lower case with white space collapsed; ``end`` is where
    the copy ends in the document's text of that form.  A copy may differ from
    the item by ``error_rate`` edits a character.  Items of less than 40 characters
    match exact copies only, between word bounds.  Those shorter than ``min_chars``, such as
    "yes", can't tell a leak and match nothing, as do null texts.  Documents with null or
    repeated ids are matched like any other.  The benchmark is applied in blocks of a
    million characters, each to all documents.
    """
    spark = prepared(docs.sparkSession)
    schema = "doc_id long, item_id long, edits int, end long"
    out = spark.createDataFrame([], schema)
    for block in _blocks(benchmark, min_chars):
        sent = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            items = loaded(sent.value, error_rate)
            for batch in batches:
                rows = [(doc_id, *found) for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                        for found in items.found(plain(text.as_py()))]
                yield pa.RecordBatch.from_pylist([dict(zip(FOUND.names, row)) for row in rows], FOUND)

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, min_chars: int = 12) -> DataFrame:
    """``docs`` less the documents that hold a benchmark item, found as by ``benchmark_matches``; all columns stay."""
    spark = prepared(docs.sparkSession)
    for block in _blocks(benchmark, min_chars):
        sent = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            items = loaded(sent.value, error_rate)
            for batch in batches:
                yield batch.filter(pa.array([next(items.found(plain(text.as_py())), None) is None for text in batch["text"]], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
