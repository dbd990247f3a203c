"""Score texts for toxicity by their nearest labelled examples.

The nearest examples by exact TF-IDF cosine vote with their similarity as weight,
in two ways.  Over all words, the examples that a text resembles as a whole tell
whether it is a version of a labelled text.  Over the terms that set toxic
examples apart, a new text meets those that share its insults.  A term is a word
or the beginning of one, so inflected forms meet.  The higher score counts.

The terms' inverted index keeps each term's largest weight in every block of
examples; blocks whose upper bound can't reach the current nearest are never scored.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgewise.llm.storage import prepared, staged
from bridgewise.llm.tokens import Kept
from bridgewise.llm.whole_texts import WholeTexts, word_counts
from bridgewise.llm.words import Words, mixed

STEMS = (3, 4, 5, 6, 7)
BLOCK = 64
#: Texts whose words are hashed at once.
SLICE = 512
#: Scores from which a text counts as toxic.
THRESHOLD = 0.7
#: The least share of toxic documents among those with a term, were both labels as frequent.
PURITY = 0.98
LETTERS = re.compile(r"[^\W\d_]+")


def terms_of(word: str) -> list[str]:
    """The terms of one blank-separated word: its runs of letters and their beginnings."""
    found = []
    for run in LETTERS.findall(word.lower()):
        found += [run, *(f"{run[:n]}*" for n in STEMS if len(run) >= n)]
    return found


def sketch(words: np.ndarray, size: int = 16) -> np.ndarray:
    """The least values of ``size`` hash functions over a text's runs of five words (all of them, if fewer)."""
    width = min(5, len(words))
    runs = np.ones(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs = mixed(runs + words[i:i + len(runs)])
    return np.array([mixed(runs + np.uint64(k)).min() for k in range(size)]).view(np.int64)


def originals(sketches: np.ndarray) -> list[int]:
    """Positions of the sketches that share less than half their values with every earlier original."""
    kept: list[int] = []
    held = np.empty_like(sketches)
    for i, own in enumerate(sketches):
        if not ((held[:len(kept)] == own).mean(axis=1) >= 0.5).any():
            held[len(kept)] = own
            kept.append(i)
    return kept


def explaining_terms(examples: list[tuple[int, float, dict[str, int]]]) -> list[str]:
    """The terms that tell the toxic examples, without the other words of much copied texts.

    First come the terms that are needed: always the one in most toxic examples
    that no earlier term explains, until fewer than three are left.  Then come
    those that occur beside at least three different sets of chosen terms.  A word
    that is only frequent because one toxic text has many copies meets neither.
    """
    holders: dict[str, set[int]] = {}
    for i, (_, label, counts) in enumerate(examples):
        for term in counts if label == 1 else ():
            holders.setdefault(term, set()).add(i)
    order = sorted(holders, key=lambda t: (-len(holders[t]), -len(t), t))
    chosen, left = [], dict(holders)
    while left:
        term = max(left, key=lambda t: (len(left[t]), len(t), t))
        explained = left[term]
        if len(explained) < 3:
            break
        chosen.append(term)
        left = {t: more for t, own in left.items() if (more := own - explained)}
    beside = {i: frozenset(t for t in chosen if t in examples[i][2]) for own in holders.values() for i in own}
    taken = {frozenset(holders[t]) for t in chosen}
    for term in order:
        own = frozenset(holders[term])
        if own not in taken and len({beside[i] for i in own}) >= 3:
            chosen.append(term)
            taken.add(own)
            beside.update((i, beside[i] | {term}) for i in own)
    return chosen


_loaded: dict[str, NearestExamples] = {}


@dataclass
class NearestExamples:
    """Labelled examples as term vectors, their index and the votes drawn from it."""

    idf: dict[str, float]
    examples: list[tuple[int, float, dict[str, int]]]  # id, label, counts of known terms
    base: float
    clean_weight: float = 1.0  # how many clean texts a clean example stands for, against a toxic one
    neighbours: int = 15
    whole: WholeTexts = field(default_factory=lambda: WholeTexts([]))
    postings: dict[str, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        # Similar examples share blocks, which keeps the bounds of other blocks low.
        self.examples.sort(key=lambda e: (sorted(e[2]), e[0]))
        self.ids = np.array([e[0] for e in self.examples], np.int64)
        self.labels = np.array([e[1] for e in self.examples])
        lists: dict[str, list[tuple[int, float]]] = {}
        for i, (_, _, counts) in enumerate(self.examples):
            for term, weight in self.vector(counts).items():
                lists.setdefault(term, []).append((i, weight))
        blocks = -(-len(self.examples) // BLOCK)
        for term, found in lists.items():
            at, weight = np.array([x[0] for x in found]), np.array([x[1] for x in found])
            largest = np.zeros(blocks)
            np.maximum.at(largest, at // BLOCK, weight)
            self.postings[term] = at, weight, largest, np.searchsorted(at, np.arange(blocks + 1) * BLOCK)
        self.terms = Kept(lambda word: [t for t in terms_of(word) if t in self.idf])
        self.known = Kept(lambda key: self.votes(dict(key)))

    def vector(self, counts: dict[str, int]) -> dict[str, float]:
        weights = {t: (1 + math.log(n)) * self.idf[t] for t, n in counts.items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()}

    def nearest(self, counts: dict[str, int]) -> list[tuple[float, int]]:
        """``(cosine, position)`` of the nearest examples, ties by smaller example id."""
        query = [(w, *self.postings[t]) for t, w in self.vector(counts).items() if t in self.postings]
        if not query:
            return []
        bound = sum(w * largest for w, _, _, largest, _ in query)
        best: list[tuple[float, int, int]] = []
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(best) == self.neighbours and bound[block] < -best[-1][0] - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for w, at, weight, _, edges in query:
                own = slice(edges[block], edges[block + 1])
                scores[at[own] - block * BLOCK] += w * weight[own]
            least = -best[-1][0] - 1e-9 if len(best) == self.neighbours else 0
            best += [(-round(scores[i], 12), self.ids[block * BLOCK + i], block * BLOCK + i) for i in np.flatnonzero(scores > least)]
            best = sorted(best)[:self.neighbours]
        return [(-s, i) for s, _, i in best]

    def polled(self, found: list[tuple[float, int]], examples: NearestExamples | WholeTexts) -> tuple[float, list[int]]:
        """The share of toxic votes and the examples that gave them; one vote's weight stays with the base rate."""
        if not found:
            return float(min(1, self.base)), []
        at = [i for _, i in found]
        labels = examples.labels[at]
        weight = np.array([1 / (1.1 - s) for s, _ in found]) * np.where(labels == 1, 1, examples.clean_weight)
        return float(min(1, (weight @ labels + self.base) / (weight.sum() + 1))), examples.ids[at[:3]].tolist()

    def votes(self, counts: dict[str, int]) -> tuple[float, list[int]]:
        return self.polled(self.nearest(counts), self)

    def score(self, text: str | None, words: np.ndarray) -> tuple[float, list[int]]:
        """The score and evidence of a text with these word hashes."""
        hits = filter(None, map(self.terms.__getitem__, (text or "").split()))
        by_terms = self.known[tuple(sorted(Counter(t for found in hits for t in found).items()))]
        alike = self.whole.nearest(words)
        if not alike:
            return by_terms
        as_whole = self.polled(alike, self.whole)
        return by_terms if by_terms[1] and by_terms[0] > as_whole[0] else as_whole


def fit_examples(docs: DataFrame, labels: DataFrame, max_examples: int = 6000, max_terms: int = 4096) -> NearestExamples:
    """Learn from ``docs (doc_id, text)`` and ``labels (doc_id, label)``, label 1 or 0; other labels are left out.

    At most ``max_examples`` of each label are used, those with the lowest hash of
    their id.  All of them are indexed by all their words.  Terms are learned from
    one of several toxic examples that are near copies of each other: otherwise all
    words of a much copied text would look toxic.  At most ``max_terms`` terms are
    considered, those with the highest log-likelihood ratio of their document
    counts in the two labels.
    """
    spark = prepared(docs.sparkSession)
    labels = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    all_of = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    lowest = [labels.where(f"label = {y}").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples) for y in (0, 1)]
    # Of fixed size, so the texts are found without a shuffle of the whole corpus.
    wanted = F.broadcast(staged(lowest[0].unionByName(lowest[1]), "example-ids"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(wanted, "doc_id")
    chosen = staged(texts.repartition(4 * spark.sparkContext.defaultParallelism, "doc_id"), "examples")

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = word_counts(batch["text"].to_pylist())
            yield pa.record_batch([batch["doc_id"], batch["label"], pa.array([w.tobytes() for w, _ in own], pa.binary()),
                                   pa.array([n.astype(np.uint32).tobytes() for _, n in own], pa.binary())], ["doc_id", "label", "words", "counts"])

    # As Arrow buffers, which the examples' arrays read in place.
    drawn = chosen.mapInArrow(words_of, "doc_id long, label int, words binary, counts binary").toArrow()
    words, counts = ([np.frombuffer(x.as_buffer(), kind) for x in drawn[c]] for c, kind in (("words", np.uint64), ("counts", np.uint32)))
    known_labels = drawn["label"].to_pylist()
    sampled = Counter(known_labels)
    whole = WholeTexts(list(zip(drawn["doc_id"].to_pylist(), known_labels, words, counts)),
                       all_of.get(0, 0) * sampled[1] / max(1, sampled[0] * all_of.get(1, 0)) or 1.0)
    del drawn, words, counts

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch["text"].to_pylist())
            rows = [sketch(words.hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:])]
            yield pa.record_batch([batch["doc_id"], pa.array(rows, pa.list_(pa.int64()))], ["doc_id", "sketch"])

    drawn = chosen.where("label = 1").mapInArrow(sketches, "doc_id long, sketch array<long>").orderBy("doc_id").collect()
    kept_ids = [(drawn[i]["doc_id"],) for i in originals(np.array([r["sketch"] for r in drawn], np.int64))]
    distinct = F.broadcast(spark.createDataFrame(kept_ids, "doc_id long"))
    chosen = chosen.where("label = 0").unionByName(chosen.where("label = 1").join(distinct, "doc_id", "left_semi"))
    seen = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    toxic, clean = seen.get(1, 0), seen.get(0, 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                found[label].update({t for word in set(text.as_py().split()) for t in terms_of(word)})
            terms = list(found[0] | found[1])
            yield pa.record_batch([pa.array(terms, pa.string()), *(pa.array([found[y][t] for t in terms], pa.int64()) for y in (1, 0))],
                                  ["term", "toxic", "clean"])

    counts = chosen.mapInArrow(count, "term string, toxic long, clean long")
    a, b = F.col("toxic"), F.col("clean")
    expected = (a + b) * F.lit(toxic / max(1, toxic + clean))
    likelihood = 2 * (a * F.log(a / expected) + F.when(b > 0, b * F.log(b / (a + b - expected))).otherwise(0.0))
    kept = (counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
            .where((a > 2) & (a * clean > PURITY * (a * clean + b * toxic))).withColumn("gain", likelihood).where("gain > 25")
            .orderBy(F.desc("gain"), "term").limit(max_terms).collect()) if toxic and clean else []
    idf = {r["term"]: math.log((toxic + clean + 1) / (r["toxic"] + r["clean"])) for r in kept}

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Kept(lambda word: [t for t in terms_of(word) if t in idf]).__getitem__
        for batch in batches:
            rows = [Counter(t for word in text.as_py().split() for t in known(word)) for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], batch["label"], pa.array([list(c) for c in rows], pa.list_(pa.string())),
                                   pa.array([list(c.values()) for c in rows], pa.list_(pa.int64()))], ["doc_id", "label", "terms", "counts"])

    known = chosen.mapInArrow(vectors, "doc_id long, label int, terms array<string>, counts array<long>")
    examples = [(r["doc_id"], float(r["label"]), dict(zip(r["terms"], r["counts"]))) for r in known.where("size(terms) > 0").collect()]
    idf = {t: idf[t] for t in explaining_terms(examples)}
    examples = [(i, label, own) for i, label, counts in examples if (own := {t: n for t, n in counts.items() if t in idf})]
    clean_weight = all_of.get(0, 0) * toxic / max(1, clean * all_of.get(1, 0))
    # Toxic texts without a known term, among all without one.
    silent = toxic - sum(y for _, y, _ in examples)
    quiet = clean - sum(1 - y for _, y, _ in examples)
    return NearestExamples(idf, examples, (silent + 0.5) / (silent + quiet * clean_weight + 1), clean_weight, whole=whole)


def _scorer(docs: DataFrame, model: NearestExamples) -> Callable[[pa.RecordBatch], tuple[tuple, tuple]]:
    """A function for tasks over ``docs``: the score and the evidence of each text of a batch."""
    name = uuid.uuid4().hex
    sent = prepared(docs.sparkSession).sparkContext.broadcast((model.idf, model.examples, model.base, model.clean_weight, model.neighbours, model.whole))

    def scored(batch: pa.RecordBatch) -> tuple[tuple, tuple]:
        if name not in _loaded:  # kept by the worker for its next tasks
            _loaded.clear()
            _loaded[name] = NearestExamples(*sent.value)
        own, found = _loaded[name], []
        for at in range(0, len(batch), SLICE):
            texts = batch["text"].slice(at, SLICE).to_pylist()
            words = Words(texts, lower=True)
            found += [own.score(t, words.hashes[a:b]) for t, a, b in zip(texts, words.bounds, words.bounds[1:])]
        return tuple(zip(*found)) or ((), ())

    return scored


def score_toxicity(docs: DataFrame, model: NearestExamples, threshold: float = THRESHOLD) -> DataFrame:
    """``(doc_id, score, predicted, evidence)`` for every document.

    ``evidence`` lists the ids of up to three nearest examples.  A text that has no
    known term and resembles no example, an empty or a null one gets the rate of
    toxic examples among texts without a known term.  Documents with null or repeated ids
    are scored like any other.
    """
    scored = _scorer(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, evidence = scored(batch)
            yield pa.record_batch([batch["doc_id"], pa.array(scores, pa.float64()), pa.array([int(s >= threshold) for s in scores], pa.int32()),
                                   pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "predicted", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int, evidence array<long>")


def without_toxic(docs: DataFrame, model: NearestExamples, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` less the documents whose score reaches ``threshold``; all columns stay."""
    scored = _scorer(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                part = batch.slice(at, SLICE)
                yield part.filter(pa.array([s < threshold for s in scored(part)[0]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
