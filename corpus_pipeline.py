"""From raw documents to packed training sequences, in stages that can run alone.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns.  ``run`` writes every stage's result to the shared
checkpoint folder before the next one starts, so that a failed run repeats only
the stage it was in.  The last stage returns the packed token pieces.

Stages that compare documents tell them apart by a key of their own for each row, so a
null or repeated ``doc_id`` neither loses nor multiplies documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgewise.llm.decontamination import without_benchmark
from bridgewise.llm.packing import pack_documents
from bridgewise.llm.queries import tokenizer_file, toxicity_examples
from bridgewise.llm.simhash import near_duplicate_groups
from bridgewise.llm.storage import keyed, staged, texts_by_row
from bridgewise.llm.substrings import remove_repeated_passages
from bridgewise.llm.toxicity import without_toxic
from bridgewise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that labelled examples don't show to be toxic."""
    return without_toxic(docs, toxicity_examples(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, if any has one."""
    rows = keyed(docs)
    groups = near_duplicate_groups(texts_by_row(rows), shingle=4, max_bits=4).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages of 35 words that occur more than once."""
    rows = keyed(docs)
    kept = remove_repeated_passages(texts_by_row(rows), 35).select(F.col("doc_id").alias("_row"), F.col("text").alias("_kept"))
    changed = {"text": F.col("_kept"), "n_chars": F.length("_kept").cast("long")}
    return rows.drop("text").join(kept, "_row").select(*(changed.get(c, F.col(c)).alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents in sequences of 2048 ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), 2048, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
