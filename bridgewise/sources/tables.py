"""Read the rating tables stored as Parquet under one base folder.

Tables (one ``<name>.parquet`` each): ``ratings``, ``viewers``, ``videos``,
``rating_files``, ``rating_lines`` and ``user_links``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("ratings", "viewers", "videos", "rating_files", "rating_lines", "user_links")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))
