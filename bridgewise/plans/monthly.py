"""One co-rating graph per UTC calendar month of rating time, and its communities.

All monthly graphs are built together (the month is a key of the co-rating
join), and scored and searched together as parts of one graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgewise.functions.time import utc_month
from bridgewise.operators import cooccurrence
from bridgewise.operators.many_graphs import ManyGraphs
from bridgewise.plans.corating import MIN_SHARED
from bridgewise.session import materialize
from bridgewise.sources.tables import read_table


def monthly_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    ratings = read_table(spark, base_dir, "ratings").where(F.col("video_id").isNotNull())
    return ratings.select(utc_month("rated_at").alias("month"), "user_id",
                          F.col("video_id").alias("item_id")).distinct()


def monthly_cooccurrence_edges(spark: SparkSession, base_dir: str, min_shared: int = MIN_SHARED) -> DataFrame:
    return cooccurrence.cooccurrence_edges(monthly_interactions(spark, base_dir), min_shared, keys=["month"])


def _monthly_graphs(spark: SparkSession, base_dir: str) -> ManyGraphs:
    return ManyGraphs.of(materialize(monthly_cooccurrence_edges(spark, base_dir).select(F.col("month").alias("graph"), "src", "dst")))


def monthly_top_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    graphs = _monthly_graphs(spark, base_dir)
    return graphs.ranked.where("rank = 1").join(graphs.sizes, "graph").select(
        F.col("graph").alias("month"), "src", "dst", "betweenness", F.col("m").alias("n_edges"))


def monthly_communities(spark: SparkSession, base_dir: str) -> DataFrame:
    graphs = _monthly_graphs(spark, base_dir)
    return graphs.communities(materialize(graphs.cuts())).withColumnRenamed("graph", "month")


def community_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overlap of communities between each month and the previous calendar month."""
    labels = materialize(monthly_communities(spark, base_dir))
    sizes = labels.groupBy("month", "community").agg(F.count(F.lit(1)).alias("size"))
    cur = labels.select("month", "id", "community")
    prev = labels.select(F.add_months("month", 1).alias("month"), "id", F.col("community").alias("prev_community"))
    shared = cur.join(prev, ["month", "id"]).groupBy("month", "prev_community", "community") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_shared"))
    prev_sizes = sizes.select(F.add_months("month", 1).alias("month"), F.col("community").alias("prev_community"),
                              F.col("size").alias("prev_size"))
    return shared.join(sizes, ["month", "community"]).join(prev_sizes, ["month", "prev_community"]).select(
        "month", "prev_community", "community", "n_shared",
        (F.col("n_shared") / (F.col("size") + F.col("prev_size") - F.col("n_shared"))).alias("jaccard"))
