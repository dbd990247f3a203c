"""Idempotent batch tables: each batch is one partition, rewritten whole on retry.

A table is a Parquet folder partitioned by ``batch`` (a non-negative integer).
Writing batch ``n`` replaces only partition ``n`` (dynamic partition
overwrite), so a batch retried after a failure never doubles rows.  Partially
written attempts stay in Spark's temporary folder and are never read.  Readers
see the union of committed batches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was written yet.

    Only a missing folder counts as absent.  Any other fault is raised, since
    taking a table for empty would repeat or reset what it records.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed rows (with their ``batch`` column); empty when nothing is written."""
    found = read_if_present(spark, path, f"{schema}, batch bigint")
    return spark.createDataFrame([], f"{schema}, batch bigint") if found is None else found


def committed_batches(spark: SparkSession, path: str, schema: str) -> set[int]:
    return {int(r["batch"]) for r in read_batches(spark, path, schema).select("batch").distinct().collect()}


def _replace_partitions(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def write_batch(df: DataFrame, path: str, batch: int) -> None:
    """Replace partition ``batch`` of the table at ``path`` with ``df``."""
    _replace_partitions(df.withColumn("batch", F.lit(batch).cast("bigint")), path)


def write_batches(df: DataFrame, path: str, batch_col: str) -> None:
    """Replace, in one write, the partitions of every batch named in ``df[batch_col]``.

    Batches absent from ``df`` keep their rows; each present batch is replaced whole.
    A batch's rows are brought together first, so that many small batches make one file
    each; Spark splits those of a very large one.
    """
    _replace_partitions(df.withColumn("batch", F.col(batch_col).cast("bigint")).hint("rebalance", F.col("batch")), path)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For upserted tables: the row of each key from its newest batch."""
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
