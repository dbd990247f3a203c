"""Total order of edges by betweenness, with dense 1-based ranks computed in parallel.

Ranking key: ``round(betweenness + 1e-9, 6)`` descending, then ``src`` and
``dst`` ascending.  The small offset keeps scores that sit exactly on a
6-decimal rounding boundary from flipping with summation order.

A global ``row_number`` would pull every edge into one task.  Instead the edges
are range-partitioned and sorted once, each partition numbers its own rows, and
a per-partition count (one scalar per partition) gives each partition its
offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bridgewise.session import materialize


def rank_key():
    return F.round(F.col("betweenness") + F.lit(1e-9), 6)


def row_numbers(df: DataFrame, order: list, name: str) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (a total order), in parallel."""
    spark = df.sparkSession
    sorted_rows = materialize(df.orderBy(*order).withColumn("_part", F.spark_partition_id()))
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), running))
        running += int(row["_n"])
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset bigint")
    within = Window.partitionBy("_part").orderBy(*order)
    return (
        sorted_rows.join(F.broadcast(offset_df), "_part")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
        .drop("_part", "_offset")
    )


def rank_edges(scores: DataFrame) -> DataFrame:
    """Add ``rank`` (1..m, no gaps) to ``(src, dst, betweenness)`` rows."""
    keyed = scores.withColumn("_key", rank_key())
    order = [F.col("_key").desc(), F.col("src").asc(), F.col("dst").asc()]
    return row_numbers(keyed, order, "rank").drop("_key")


def remove_top_edges(ranked: DataFrame, k: int) -> DataFrame:
    """Edges left after removing the top ``k`` ranks."""
    return ranked.where(F.col("rank") > k)
