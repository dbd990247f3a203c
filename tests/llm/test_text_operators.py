"""Training-text operators against plain-Python versions on small built tables."""

import base64
import hashlib
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from bridgewise.llm.decontamination import benchmark_matches, closest, without_benchmark
from bridgewise.llm.language_model import score_texts
from bridgewise.llm.packing import pack_documents
from bridgewise.llm.sharding import balanced_shards
from bridgewise.llm.simhash import near_duplicate_groups
from bridgewise.llm.substrings import remove_repeated_passages
from bridgewise.llm.token_files import decode_block, encode_block, read_token_files, write_token_files
from bridgewise.llm.tokens import TokenEncoder, read_tokenizer
from bridgewise.llm.toxicity import fit_examples, score_toxicity
from bridgewise.llm.vector_search import BallTree, quantized, top_products
from bridgewise.llm.warc import read_archives, write_archives
from bridgewise.llm.whole_texts import NEAR, WholeTexts
from bridgewise.session import scratch_path

SCHEMA = "doc_id long, text string, shard string, score string"  # the last two clash with result names


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def built_texts():
    """Invented documents: random words, copies, near copies, shared passages, blanks, a long text and nulls."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices(["ba", "Ko", "té", "ri", "nu", "x"], k=rng.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage = text(50)
    texts = [text(rng.randint(1, 300)) for _ in range(40)]
    texts += [texts[3]] * 6 + [texts[5] + " end"] * 2 + [f"{text(30)} {passage}\n{text(9)}" for _ in range(4)]
    return texts + [text(6000), None, "", " \t\n", "one", "a  b \n\n c", "\x1cİ 中文 <|endoftext|>"]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(built_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_keeps_every_id_and_fills_sequences(docs, none, texts):
    whole = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = pack_documents(docs, tokenizer("word_bpe_49k.json"), window=256).collect()
    found, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += ids
        places.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    assert found == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(places) <= 1.05 * sum(map(len, found.values())) / 256 + 1
    assert pack_documents(none, tokenizer("word_bpe_49k.json")).count() == 0


def test_looked_up_ids_equal_the_librarys():
    rng = random.Random(1)
    letters = [*"ab  \n\t'sAÉßİ1²9.,!\x1c\x85\xa0t中Σς<|>", "'ll", "́"]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        own = TokenEncoder(read_tokenizer(tokenizer(name)))
        for text in ["".join(rng.choices(letters, k=rng.randint(0, 14))) for _ in range(3000)] + ["a <|endoftext|>b", "<|endoftext|"]:
            assert np.frombuffer(own.encode(text), "<u4").tolist() == own.whole.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, docs, none, texts):
    for ids in ([0], [2**32 - 1, 0, 5], [9] * 77, range(4096)):
        assert decode_block(encode_block(np.array(ids, np.uint32))).tolist() == list(ids)
    whole = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    folder, start = scratch_path(spark, "ids"), 0
    rows = read_token_files(write_token_files(docs, tokenizer("byte_bpe_50k.json"), folder), folder).collect()
    for r, (i, t) in zip(sorted(rows), sorted(texts.items()), strict=True):
        ids = [*whole.encode(t or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, np.frombuffer(r.token_ids, "<u4").tolist()) == (i, start, ids)
        start += len(ids)
    assert read_token_files(write_token_files(none, tokenizer("byte_bpe_50k.json"), folder), folder).count() == 0


def test_archives_store_equal_payloads_once(spark):
    pages = [(1, "http://a/ x\r\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://c", ""), (5, "http://d", "z" * 99)]
    table, folder = spark.createDataFrame(pages, "page_id long, url string, html string"), scratch_path(spark, "warc")
    rows = {r.page_id: r for r in read_archives(write_archives(table, folder), folder).collect()}
    assert {i: r.refers_to for i, r in rows.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[i].payload == (None if rows[i].refers_to else payload)
    assert read_archives(write_archives(table.limit(0), folder), folder).count() == 0


def test_shards_are_gapless_and_even(docs, none):
    docs = docs.where("doc_id != 52")  # the long text outweighs a shard
    rows = balanced_shards(docs, 4).collect()
    assert len(rows) == docs.count()
    size = lambda shard: sum(len((r.text or "").encode()) + 1 for r in rows if r.shard == shard)
    sizes = [size(shard) for shard in range(4)]
    assert max(sizes) - min(sizes) <= max(len((r.text or "").encode()) + 1 for r in rows)
    for shard in {r.shard for r in rows}:
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
    assert balanced_shards(none, 4).count() == 0


def test_equal_texts_share_a_shard_unless_they_outweigh_half_of_it(spark):
    """Made-up texts: pairs and triples stay whole in a small table, a text with half of all rows does not."""
    texts = [f"text {i} {'x' * (i % 7)}" for i in range(300) for _ in range(1 + i % 3)] + ["much copied"] * 600
    rows = balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).collect()
    held = {}
    for r in rows:
        held.setdefault(r.text, set()).add(r.shard)
    assert len(held.pop("much copied")) > 1
    assert all(len(shards) == 1 for shards in held.values())
    sizes = Counter(r.shard for r in rows for _ in range(len(r.text) + 1))
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(4) for i in range(sum(r.shard == s for r in rows))]


def test_near_duplicates_equal_brute_force(docs, none, texts):
    def print_of(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: print_of(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    rows = near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (prints[i], group[i]) for i in prints}
    assert near_duplicate_groups(none).count() == 0


def test_repeated_passages_equal_brute_force(docs, none, texts):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    rows = {r.doc_id: r for r in remove_repeated_passages(docs, 35, keep_layout=False).collect()}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 34) if seen[tuple(own[k:k + 35])] > 1 for j in range(35)}
        assert (rows[i].n_words, rows[i].n_removed) == (len(own), len(gone))
        assert rows[i].text.encode() == b" ".join(w for k, w in enumerate(own) if k not in gone)
    assert remove_repeated_passages(none).count() == 0


def test_language_model_counts_and_normalises(docs, none, texts):
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    count = Counter(w for i, own in tokens.items() if not held[i] for w in own)
    total = sum(count.values())
    rows = {r.doc_id: r for r in score_texts(docs).collect()}
    for i, own in tokens.items():
        base = sum(math.log10((count[w] + .1) / (total + .1 * (len(count) + 1))) for w in own)
        assert (rows[i].held_out, rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (held[i], len(own), sum(count[w] > 0 for w in own), total)
        assert rows[i].base_score == pytest.approx(base)
        assert -math.inf < rows[i].score < 0
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())
    assert score_texts(none).count() == 0


def test_edit_distance_and_benchmark_matches(spark, docs, none):
    def table(pattern, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row), row.index(min(row))

    rng = random.Random(3)
    for _ in range(500):
        pattern, text = "".join(rng.choices("abc", k=rng.randint(1, 9))), "".join(rng.choices("abc", k=rng.randint(0, 15)))
        assert closest(pattern, text) == table(pattern, text)
    item = "Which of these seven rivers crosses the old border twice before it meets the sea?"
    items = spark.createDataFrame([(7, item), (8, "Yes"), (9, None), (10, "Who is Ada Byron?")], "item_id long, text string")
    leaks = spark.createDataFrame([(100, f"So: {item.upper()}\n", "", ""), (101, "x " + item.replace("seven", "sevn").replace("old", "odd"), "", ""),
                                   (102, "Yes. who is  ADA Byron?", "", ""), (103, "who is ada myron? who is ada byron", "", "")], SCHEMA)
    rows = benchmark_matches(docs.union(leaks), items).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in rows) == [(100, 7, 0), (101, 7, 2), (102, 10, 0)]
    assert without_benchmark(docs.union(leaks), items).count() == docs.count() + 1
    assert benchmark_matches(none, items).count() == benchmark_matches(docs, items.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark, none):
    """Made-up words stand for insults."""
    rng = random.Random(4)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    rows = [(i, f"{words(20)} {' '.join(rng.sample(['zorkel', 'Quimpf!', 'wexxen'], 2)) if i % 4 == 0 else ''} {words(20)}", i % 4 == 0) for i in range(400)]
    table = spark.createDataFrame([(i, t, "", "") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i < 300] + [(1, None)], "doc_id long, label int")
    model = fit_examples(table, labels)
    found = score_toxicity(table.union(spark.createDataFrame([(900, None, "", ""), (901, "", "", "")], SCHEMA)), model).collect()
    assert {r.doc_id for r in found if r.predicted} == {i for i, _, y in rows if y}
    assert all(0 <= r.score <= 1 for r in found)
    assert score_toxicity(none, model).count() == 0
    assert all(r.predicted == 0 for r in score_toxicity(table, fit_examples(none, labels)).collect())


def test_words_of_a_much_copied_toxic_text_stay_clean(spark):
    """Made-up words stand for insults; near copies of one toxic text lend their words to clean documents."""
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    insults, copied = ["zorkel", "quimpf", "wexxen"], words(60)
    rows = [(i, words(30) + rng.sample(insults, 2) * (i % 4 == 0), i % 4 == 0) for i in range(400)]
    for i in range(400, 480):
        edited = [*copied]
        edited[rng.randrange(60)] = words(1)[0]
        rows.append((i, edited + rng.sample(insults, 2), True))
    rows += [(i, words(20) + rng.sample(copied, 10), False) for i in range(480, 520)]
    table = spark.createDataFrame([(i, " ".join(t), "", "") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i < 480], "doc_id long, label int")
    found = score_toxicity(table, fit_examples(table, labels)).where("predicted = 1").collect()
    assert {r.doc_id for r in found} == {i for i, _, y in rows if y}


def test_versions_of_labelled_texts_are_found_whatever_their_words(spark):
    """Made-up words; toxic texts 300 to 349 are copies of one text, 350 has no copy, and neither holds a known insult."""
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    edited = lambda text: [*text[:10], *words(3), *text[13:]]
    copied, single = words(60), words(60)
    rows = [(i, words(40) + ["zorkel"] * (i % 4 == 0), i % 4 == 0) for i in range(300)]
    rows += [(i, copied, True) for i in range(300, 350)] + [(350, single, True)]
    new = [(400, copied, True), (401, edited(copied), True), (402, edited(single), True), (403, edited(rows[1][1]), False), (404, words(60), False)]
    table = spark.createDataFrame([(i, " ".join(t), "", "") for i, t, _ in rows + new], SCHEMA)
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows], "doc_id long, label int")
    found = {r.doc_id: r for r in score_toxicity(table, fit_examples(table, labels)).collect()}
    assert {i for i, r in found.items() if r.predicted} == {i for i, _, y in rows + new if y}
    assert found[402].evidence == [350] and found[403].evidence == [1]


def test_whole_texts_equal_brute_force():
    rng = np.random.default_rng(3)
    draw = lambda: np.unique((rng.zipf(1.3, 60) % 900).astype(np.uint64), return_counts=True)
    examples = [(i, i % 2, *draw()) for i in range(150)]
    index = WholeTexts(examples)
    idf = {w: math.log(151 / n) for w, n in Counter(w for e in examples for w in e[2].tolist()).items()}
    vector = lambda words, counts: {w: (1 + math.log(n)) * idf.get(w, math.log(151)) for w, n in zip(words.tolist(), counts.tolist())}
    size = lambda v: math.sqrt(sum(x * x for x in v.values()))
    for i in range(150):
        words, counts = examples[i][2:]
        half = np.arange(len(words)) % 3 > 0
        words, counts = np.append(words[half], np.uint64(5000 + i)), np.append(counts[half], 1)
        own = vector(words, counts)
        all_of = [(sum(x * v.get(w, 0) for w, x in own.items()) / size(own) / size(v), j) for j, e in enumerate(examples) for v in [vector(*e[2:])]]
        want = sorted((x for x in all_of if x[0] >= NEAR), key=lambda x: -x[0])[:15]
        got = index.nearest(np.repeat(words, counts))
        assert [s for s, _ in got] == pytest.approx([s for s, _ in want], abs=1e-4) and {j for _, j in got} == {j for _, j in want}


def test_nearest_vectors_equal_brute_force(spark):
    rng = random.Random(6)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(700)] + [(i, [1.0] * 8) for i in range(700, 730)]
    odd = [(800, None), (801, [None] * 8), (802, [math.nan] * 8), (803, [math.inf] * 8)]
    whole = quantized(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"))
    own = {i: [math.floor(256 * x) for x in v] for i, v in vectors}
    want = []
    for q in range(0, 730, 50):
        best = sorted((-sum(a * b for a, b in zip(own[q], v)), i) for i, v in own.items() if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_products(whole, whole.where("vec_id % 50 = 0"), 5).collect())) == want
    assert top_products(whole.limit(0), whole.limit(0)).count() == 0


def test_rows_without_ids_have_defined_results(spark):
    pages = spark.createDataFrame([(None, None, "<p>a</p>"), (None, "http://a", "<p>a</p>"), (5, None, "<p>a</p>"), (4, None, "<p>a</p>"), (4, None, "b")], "page_id long, url string, html string")
    folder = scratch_path(spark, "warc")
    rows = [tuple(r) for r in read_archives(write_archives(pages, folder), folder).select("page_id", "record_type", "refers_to").collect()]
    assert Counter(rows) == {(None, "response", None): 2, (5, "response", None): 1, (4, "revisit", 5): 1, (4, "response", None): 1}
    docs = spark.createDataFrame([(None, "b c"), (None, None), (3, "z"), (3, "b c"), (1, "b c")], "doc_id long, text string")
    folder = scratch_path(spark, "ids")
    rows = sorted(read_token_files(write_token_files(docs, tokenizer("byte_bpe_50k.json"), folder), folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, None, 1, 3, 3] and rows[3].token_ids == rows[2].token_ids
    assert sorted((r.doc_id or 0, r.held_out, r.n_tokens) for r in score_texts(docs).collect() if r.doc_id is None) == [(0, False, 1), (0, False, 3)]
    vectors = quantized(spark.createDataFrame([(None, [1.0]), (0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>"))
    assert [tuple(r) for r in top_products(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, 131072)]


def test_vector_search_skips_subtrees():
    rng = np.random.default_rng(5)
    vectors = np.floor(np.repeat(rng.normal(0, 300, (20, 16)), 900, axis=0) + rng.normal(0, 9, (18000, 16)))
    tree = BallTree(np.arange(18000), vectors)
    visited = []

    class Watched(np.ndarray):
        def __getitem__(self, own):
            visited.append(own)
            return np.asarray(self)[own]

    tree.vectors = vectors.view(Watched)
    assert tree.search(0, vectors[0], 5, -math.inf) == sorted((-s, i) for i, s in enumerate((vectors @ vectors[0]).tolist()) if i)[:5]
    assert len(visited) < sum(isinstance(own, np.ndarray) for own in tree.parts) / 4
