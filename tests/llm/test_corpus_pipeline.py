"""The stages from raw documents to packed sequences, over documents with null and repeated ids."""

import random

import numpy as np

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def test_null_and_repeated_ids_neither_lose_nor_multiply_documents(spark, tmp_path):
    """The texts, the item and the insult are made up for the test."""
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    item, passage = f"which {words(12)}?", words(40)
    clean = [(i, f"{words(60)} {i}") for i in range(60)]
    toxic = [(i, f"{words(30)} zorkel {words(30)}") for i in range(100, 160)]
    unnamed, shared, copied = [(None, words(80)) for _ in range(3)], [(70, words(80)), (70, words(80))], (71, words(90))
    leaks = [(None, f"{words(40)} {item} {words(9)}"), (70, f"{words(40)} {item} {words(9)}")]
    cut = [(None, f"{words(50)} {passage}"), (72, f"{passage} {words(50)}")]
    rows = clean + toxic + unnamed + shared + [copied] * 3 + leaks + cut + [(None, toxic[0][1]), (70, toxic[1][1])]
    docs = spark.createDataFrame([(i, t, "xx", len(t)) for i, t in rows], SCHEMA)
    tables = {"documents": docs, "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
              "labels": spark.createDataFrame([(i, int(i >= 100)) for i, _ in clean + toxic], "doc_id long, toxic int")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    stages = dict(corpus_pipeline.STAGES)
    for name in list(stages)[:-1]:
        docs = stages[name](spark, docs, str(tmp_path))
    whole = clean + unnamed + shared + [copied] + [(i, " ".join(t.replace(passage, "").split())) for i, t in cut]
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=key) == sorted(whole, key=key)
    pieces = stages["packing"](spark, docs.where("doc_id is null"), str(tmp_path)).collect()
    assert len(pieces) == 4 and all(len(np.frombuffer(p.token_ids, "<u4")) == p.doc_tokens for p in pieces)
