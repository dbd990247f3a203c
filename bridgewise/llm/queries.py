"""The training-text operators applied to the stored tables with production settings.

Every function takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet``, ``benchmark.parquet`` and
``embeddings.parquet``, works on the whole table and returns a row for each
document, page, piece or query.  Texts and ids are returned as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgewise.llm.decontamination import benchmark_matches
from bridgewise.llm.hard_negatives import mine_hard_negatives
from bridgewise.llm.language_model import score_texts
from bridgewise.llm.packing import pack_documents
from bridgewise.llm.periodic_runs import collapse_runs
from bridgewise.llm.sharding import balanced_shards
from bridgewise.llm.shingle_join import similar_documents
from bridgewise.llm.simhash import near_duplicate_groups
from bridgewise.llm.substrings import remove_repeated_passages
from bridgewise.llm.token_files import read_token_files, write_token_files
from bridgewise.llm.toxicity import NearestExamples, fit_examples, score_toxicity
from bridgewise.llm.vector_search import quantized, top_products
from bridgewise.llm.warc import read_archives, write_archives
from bridgewise.session import scratch_path
from bridgewise.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's path in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _bucket(column: str, n: int) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % n


def _ids_digest() -> list[Column]:
    return [F.octet_length("token_ids").cast("long") / 4, F.crc32("token_ids")]


def packed_sequences(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each token piece of every document lies in training sequences of 2048 ids."""
    pieces = pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers), 2048, end_id=1)
    length, digest = _ids_digest()
    return pieces.select("doc_id", "start", length.cast("long").alias("length"), digest.alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxicity_examples(spark: SparkSession, base_dir: str) -> NearestExamples:
    """Examples from the labelled documents, a third of which are held out to measure the scores."""
    labels = read_table(spark, base_dir, "labels").where(_bucket("doc_id", 3) != 1)
    return fit_examples(read_table(spark, base_dir, "documents"), labels.select("doc_id", F.col("toxic").alias("label")))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether its own label was held out."""
    scores = score_toxicity(read_table(spark, base_dir, "documents"), toxicity_examples(spark, base_dir))
    return scores.select("doc_id", (_bucket("doc_id", 3) == 1).alias("held_out"), "score", "predicted", "evidence")


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from archives that store equal payloads once."""
    folder = scratch_path(spark, "warc")
    files = write_archives(read_table(spark, base_dir, "pages"), folder)
    return read_archives(files, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's place in one of 16 shards with nearly equal bytes."""
    dealt = balanced_shards(read_table(spark, base_dir, "documents"), 16)
    text = F.coalesce("text", F.lit(""))
    return dealt.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint of four-word shingles and its group of near duplicates."""
    groups = near_duplicate_groups(read_table(spark, base_dir, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur more than once."""
    kept = remove_repeated_passages(read_table(spark, base_dir, "documents"), 35, keep_layout=False)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log probability of every document under word counts and under the neural model."""
    return score_texts(read_table(spark, base_dir, "documents"), holdout=10)


def token_file_contents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's token ids as read back from the binary token files."""
    folder = scratch_path(spark, "token-files")
    files = write_token_files(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers), folder, end_id=2)
    n_tokens, digest = _ids_digest()
    return read_token_files(files, folder).select("doc_id", "start", n_tokens.cast("long").alias("n_tokens"), digest.alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark items that documents hold, allowing for an edit in twenty characters."""
    return benchmark_matches(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = quantized(read_table(spark, base_dir, "embeddings"))
    return top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """How often texts repeat themselves back to back, their strongest run, and digests of all runs and of what is left."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    best = F.col("strongest")
    return collapse_runs(docs, shortest=24, power=3).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five best positives of every fiftieth vector."""
    whole = quantized(vectors, "label")
    return mine_hard_negatives(whole, whole.where("vec_id % 50 = 0"), positives=5, negatives=3, lowest=50, highest=95)


def similar_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of five-word shingles and its group of documents that share 80 percent of them."""
    return similar_documents(read_table(spark, base_dir, "documents"), size=5, percent=80)
