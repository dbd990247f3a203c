"""Remove passages that occur more than once, whatever their position.

A window is a run of ``length`` consecutive words of one document.  Every word
covered by a window that also starts anywhere else is removed.  All copies go,
the first included, and windows are judged on the texts as they came.

Hashing every window would send a hash for every word.  Instead only *anchors*
are hashed: shorter runs that start where the position modulo 21 lies in a
difference cover.  For any two positions some shift below 21 takes both to cover
positions, so two equal windows always share an anchor at the same place inside
them.  Only windows around an anchor that occurs twice are extended to the full
length and compared, by 64-bit hashes: among n such windows about n**2 / 2**65
pairs match by chance, which is below one until there are billions of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bridgewise.llm.chunks import SENT, Dealt, answered, buckets, chunked, unpacked, with_answers
from bridgewise.llm.storage import staged
from bridgewise.llm.words import Words, span_hashes

PERIOD = 21
#: Every difference modulo 21 is a difference of two of these positions.
COVER = np.isin(np.arange(PERIOD), [0, 1, 4, 14, 16])


def _anchors(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    size = length - PERIOD + 1
    at = words.windows(size)
    at = at[COVER[at % PERIOD]]
    return at, span_hashes(words.hashes, at, at + size)


def _candidates(words: Words, length: int, anchors: np.ndarray) -> np.ndarray:
    """Window positions that hold a repeated anchor."""
    near = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(near, np.maximum(anchors - PERIOD + 1, 0), 1)
    np.add.at(near, anchors + 1, -1)
    at = words.windows(length)
    return at[np.cumsum(near)[at] > 0]


def _repeats(total: np.ndarray) -> np.ndarray:
    return total > 1


def removed_words(words: Words, length: int, repeated: np.ndarray) -> np.ndarray:
    """A mask over all words: covered by a window that starts at ``repeated``."""
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    cover[repeated] += 1
    cover[repeated + length] -= 1
    return np.cumsum(cover)[:-1] > 0


def remove_repeated_passages(docs: DataFrame, length: int = 35, keep_layout: bool = True) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)`` for every document, ``text`` being what is left.

    The kept words are joined by single spaces; with ``keep_layout`` a text that
    loses nothing is returned unchanged instead.  A null text has no words.
    ``length`` is at least 26 words, so that an anchor has six.  Repeated
    ``doc_id`` values count as separate documents.  Other columns are not read.
    """
    if length < PERIOD + 5:
        raise ValueError(f"length must be at least {PERIOD + 5} words")
    chunks = chunked(docs)
    n = buckets(docs)

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = Words(unpacked(row["documents"])["text"].to_pylist())
                dealt = Dealt(_anchors(words, length)[1], n)
                yield dealt.rows(row["chunk"], np.minimum(dealt.counts, 2).astype(np.uint8))

    def windows(row: dict) -> tuple[pa.Table, Words, np.ndarray, Dealt]:
        """The chunk's texts and words, and the positions and hashes of its candidate windows."""
        table = unpacked(row["documents"])
        words = Words(table["text"].to_pylist())
        at, hashes = _anchors(words, length)
        again = Dealt(hashes, n).answers(row["anchors"] or [], np.bool_)
        at = _candidates(words, length, at[again])
        return table, words, at, Dealt(span_hashes(words.hashes, at, at + length), n)

    def send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                dealt = windows(row)[3]
                yield dealt.rows(row["chunk"], np.minimum(dealt.counts, 2).astype(np.uint8))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table, words, at, dealt = windows(row)
                gone = removed_words(words, length, at[dealt.answers(row["windows"] or [], np.bool_)])
                lost = np.concatenate(([0], np.cumsum(gone)))[words.bounds]
                texts = table["text"].to_pylist()
                for i in np.flatnonzero(np.diff(lost)) if keep_layout else range(len(texts)):
                    own = np.arange(words.bounds[i], words.bounds[i + 1])
                    texts[i] = b" ".join(words.data[words.starts[k]:words.ends[k]] for k in own[~gone[own]]).decode()
                yield pa.record_batch(
                    [table["doc_id"].combine_chunks(), pa.array(texts, pa.string()), pa.array(np.diff(words.bounds)), pa.array(np.diff(lost))],
                    ["doc_id", "text", "n_words", "n_removed"])

    anchors = staged(answered(chunks.mapInArrow(send_anchors, SENT), np.uint8, _repeats), "anchors")
    held = with_answers(chunks, anchors=anchors)
    repeated = answered(held.mapInArrow(send_windows, SENT), np.uint8, _repeats)
    return with_answers(chunks, anchors=anchors, windows=repeated).mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long")
