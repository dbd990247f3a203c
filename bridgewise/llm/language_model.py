"""Score texts by a log-bilinear language model learned from the corpus itself.

The model predicts a token's class from the two tokens before it.  The most
frequent words are classes of their own; all others share 32 classes by their
last letter, inside which a word has its smoothed share of the counts.  So every
text gets a normalised probability over an open vocabulary.

Spark counts every word and every class triple of the training documents.  The
triples, of which there is a fixed number, are all that the model is trained
on, in NumPy with noise-contrastive estimation.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from bridgewise.llm.chunks import SENT, Dealt, answered, buckets, chunked, unpacked, with_answers
from bridgewise.llm.storage import staged
from bridgewise.llm.words import Words

ENDINGS = 32
CLASSES = 128
FREQUENT = CLASSES - ENDINGS  # the end of a text is one of them
SMOOTHING = 0.1
END = np.uint64(1 << 63)
#: Class of a word's last byte: letters, digits, stops, commas, other signs, and bytes of other letters.
LAST = np.full(256, 29, np.uint64)
LAST[ord("a"):ord("z") + 1] = np.arange(26)
LAST[[ord("."), ord(",")]] = 26, 27
LAST[ord("0"):ord("9") + 1] = 28
LAST[128:] = 30 + np.arange(128) % 2


class Tokens:
    """Lower-cased words of a chunk's documents as keys, with an end after each document.

    The lowest five bits of a word's key are its class by last letter.
    """

    def __init__(self, documents: pa.Table, holdout: int):
        words = Words(documents["text"].to_pylist(), lower=True)
        last = np.frombuffer(words.data, np.uint8)[words.ends - 1] if len(words.ends) else np.zeros(0, np.uint8)
        keys = words.hashes & ~np.uint64(ENDINGS - 1) | LAST[last]
        self.keys = np.insert(keys, words.bounds[1:], END)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self.ids = documents["doc_id"].combine_chunks()
        self.held_out = np.array([i is not None and zlib.crc32(str(i).encode()) % holdout == 0 for i in self.ids.to_pylist()], bool)
        self.learned = np.repeat(~self.held_out, np.diff(self.bounds))

    def contexts(self, classes: np.ndarray) -> np.ndarray:
        """The classes of the two tokens before each token as one number; ends stand before a text."""
        before = np.concatenate(([0, 0], classes))
        near, far = before[1:-1].copy(), before[:-2].copy()
        starts = self.bounds[:-1]
        near[starts] = far[starts] = 0
        second = starts[np.diff(self.bounds) > 1] + 1
        far[second] = 0
        return far * CLASSES + near


@dataclass
class Vocabulary:
    """Frequent words by key, and the counts of the rest by class."""

    frequent: np.ndarray
    tokens: int
    words: int
    rest_tokens: np.ndarray
    rest_words: np.ndarray

    def classes(self, keys: np.ndarray) -> np.ndarray:
        """Class 0 is the end of a text, then the frequent words, then the last letters."""
        at = np.searchsorted(self.frequent, keys)
        known = self.frequent[np.minimum(at, len(self.frequent) - 1)] == keys if len(self.frequent) else np.zeros(len(keys), bool)
        return np.where(keys == END, 0, np.where(known, at + 1, FREQUENT + (keys & np.uint64(ENDINGS - 1)).astype(np.int64)))


def _summary(keys: np.ndarray, total: np.ndarray) -> bytes:
    """Token and word counts by last letter, then the most frequent keys with their counts."""
    seen = (total > 0) & (keys != END)
    by = (keys & np.uint64(ENDINGS - 1)).astype(np.int64)[seen]
    top = np.argsort(-total, kind="stable")[:FREQUENT]
    return b"".join((np.bincount(by, total[seen], ENDINGS).astype(np.int64).tobytes(), np.bincount(by, minlength=ENDINGS).tobytes(),
                     keys[top].view(np.int64).tobytes(), total[top].tobytes()))


def _vocabulary(summaries: list[bytes]) -> Vocabulary:
    parts = [np.frombuffer(x, np.int64) for x in summaries]
    tokens, words = (sum((x[i * ENDINGS:(i + 1) * ENDINGS] for x in parts), np.zeros(ENDINGS, np.int64)) for i in (0, 1))
    tops = [x[2 * ENDINGS:].reshape(2, -1) for x in parts]
    keys, counts = np.concatenate(tops, axis=1) if tops else np.zeros((2, 0), np.int64)
    keys = keys.view(np.uint64)
    ends = int(counts[keys == END].sum())
    real = (counts > 0) & (keys != END)
    keys, counts = keys[real], counts[real]
    top = np.lexsort((keys, -counts))[:FREQUENT - 1]
    own = (keys[top] & np.uint64(ENDINGS - 1)).astype(np.int64)
    all_tokens, all_words = int(tokens.sum()) + ends, int(words.sum()) + (ends > 0)
    return Vocabulary(np.sort(keys[top]), all_tokens, all_words,
                      tokens - np.bincount(own, counts[top], ENDINGS).astype(np.int64), words - np.bincount(own, minlength=ENDINGS))


def train(triples: np.ndarray, size: int = 24, epochs: int = 30, noise: int = 10, seed: int = 7) -> np.ndarray:
    """Log10 probabilities of each class after each context, from counts of shape (contexts, classes).

    The score of a class is its vector's product with the context's prediction,
    a linear map of the vectors of both earlier classes, plus a bias.  Training
    tells observed classes from ``noise`` draws of the overall distribution.  A
    batch takes the expected loss over all classes, which leaves no sampling noise.
    """
    rng = np.random.default_rng(seed)
    share = (triples.sum(axis=0) + 1.0) / (triples.sum() + CLASSES)
    chance = np.log(noise * share)
    p = {"far": rng.normal(0, .1, (CLASSES, size)), "near": rng.normal(0, .1, (CLASSES, size)),
         "target": rng.normal(0, .1, (CLASSES, size)), "bias": np.log(share)}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    seen = np.flatnonzero(triples.sum(axis=1))
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(seen), max(1, len(seen) // 512)):
            if not len(batch):
                continue
            far, near = np.divmod(batch, CLASSES)
            guess = p["far"][far] + p["near"][near]
            counts = triples[batch].astype(float)
            n = counts.sum(axis=1, keepdims=True)
            weight = np.sqrt(n) / n  # frequent contexts count for more, but not in proportion
            real = 1 / (1 + np.exp(np.clip(chance - guess @ p["target"].T - p["bias"], -30, 30)))
            slope = weight * (n * noise * share * real - counts * (1 - real)) / np.sqrt(n).sum()
            back = slope @ p["target"]
            change = {k: np.zeros_like(v) for k, v in p.items()}
            np.add.at(change["far"], far, back)
            np.add.at(change["near"], near, back)
            change["target"], change["bias"] = slope.T @ guess, slope.sum(axis=0)
            step += 1
            for k, g in change.items():
                first[k] += .1 * (g - first[k])
                second[k] += .001 * (g * g - second[k])
                p[k] -= .02 * (first[k] / (1 - .9 ** step)) / (np.sqrt(second[k] / (1 - .999 ** step)) + 1e-10)
    scores = (p["far"][:, None] + p["near"][None]).reshape(-1, size) @ p["target"].T + p["bias"]
    scores -= scores.max(axis=1, keepdims=True)
    return ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def score_texts(docs: DataFrame, holdout: int = 10) -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    Documents whose id's crc32 is divisible by ``holdout`` are held out: nothing is
    learned from them.  ``base_score`` is the text's log10 probability by smoothed
    word counts, ``score`` by the model.  A null or empty text is its end alone.
    Documents without an id are never held out; repeated ids count as separate documents.
    """
    chunks = chunked(docs)
    n = buckets(docs)

    def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = Tokens(unpacked(row["documents"]), holdout)
                dealt = Dealt(tokens.keys, n)
                yield dealt.rows(row["chunk"], np.bincount(dealt.inverse, tokens.learned, len(dealt.distinct)).astype(np.uint32))

    counts = staged(answered(chunks.mapInArrow(send_counts, SENT), np.uint32, lambda total: total, _summary), "word-counts")
    vocabulary = _vocabulary([r["answer"] for r in counts.where("chunk = -1").orderBy("bucket").collect()])

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES ** 3, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                tokens = Tokens(unpacked(row["documents"]), holdout)
                classes = vocabulary.classes(tokens.keys)
                total += np.bincount((tokens.contexts(classes) * CLASSES + classes)[tokens.learned], minlength=CLASSES ** 3)
        parts = [x.tobytes() for x in total.reshape(CLASSES, -1)]
        yield pa.record_batch([pa.array(range(CLASSES), pa.int32()), pa.array(parts, pa.binary())], ["far", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.int64) for x in rows["counts"])
        return pd.DataFrame({"far": rows["far"].iloc[:1], "counts": [total.tobytes()]})

    schema = "far int, counts binary"
    triples = chunks.select("chunk", "documents").mapInArrow(count_triples, schema).groupBy("far").applyInPandas(add, schema)
    table = np.zeros((CLASSES, CLASSES * CLASSES), np.int64)
    for row in triples.toLocalIterator():
        table[row["far"]] = np.frombuffer(row["counts"], np.int64)
    model = docs.sparkSession.sparkContext.broadcast(train(table.reshape(-1, CLASSES)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.log10(vocabulary.rest_tokens + SMOOTHING * (vocabulary.rest_words + 1))
        whole = np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.words + 1))
        for batch in batches:
            for row in batch.to_pylist():
                tokens = Tokens(unpacked(row["documents"]), holdout)
                known = Dealt(tokens.keys, n).answers(row["counts"] or [], np.int64)
                own = np.log10(known + SMOOTHING)
                classes = vocabulary.classes(tokens.keys)
                scores = model.value[tokens.contexts(classes), classes].astype(float)
                rare = classes >= FREQUENT
                scores[rare] += own[rare] - rest[classes[rare] - FREQUENT]
                by_text = lambda x: np.add.reduceat(x, tokens.bounds[:-1])
                yield pa.record_batch(
                    [tokens.ids, pa.array(tokens.held_out), pa.array(np.diff(tokens.bounds)), pa.array(by_text((known > 0).astype(np.int64))),
                     pa.array(np.full(len(tokens.ids), vocabulary.tokens)), pa.array(by_text(own - whole)), pa.array(by_text(scores))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return with_answers(chunks, counts=counts).mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
