"""Intermediate tables and plain files in the session's shared folder.

Stages that several later jobs read are written once as Parquet under
``spark.checkpoint.dir``: the files survive lost executors, cut the lineage, and
leave later joins free to deal both of their sides out anew, so that Spark can
split a skewed key.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgewise.session import scratch_path, ship_package


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a stored ``_row`` that tells rows apart, also those with a null or repeated ``doc_id``."""
    return staged(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")


def texts_by_row(rows: DataFrame) -> DataFrame:
    """The texts of ``keyed`` rows, with the row's key as their ``doc_id``."""
    return rows.select(F.col("_row").alias("doc_id"), "text")


def prepared(spark: SparkSession) -> SparkSession:
    """Make the package importable inside Python tasks."""
    ship_package(spark)
    return spark


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder address, usable in any task.

    Spark writes ``file:/x``, ``s3a://`` and ``s3n://`` where Arrow expects
    ``file:///x`` and ``s3://``.
    """
    scheme, found, rest = uri.partition(":")
    if not found or "/" in scheme:
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    if scheme in ("s3a", "s3n"):
        uri = f"s3:{rest}"
    return fs.FileSystem.from_uri(uri)
