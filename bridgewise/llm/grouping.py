"""Connected groups of linked ids, safe for groups that hold much of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgewise.llm.storage import staged


def _parents(links: DataFrame) -> DataFrame:
    """Each linked id with the smallest id among itself and its neighbours."""
    both = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("id"), F.col("b").alias("near")),
        F.struct(F.col("b").alias("id"), F.col("a").alias("near")))).alias("x")).select("x.*")
    return both.groupBy("id").agg(F.least("id", F.min("near")).alias("parent"))


def _renamed(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """``column`` replaced by its parent where it has one."""
    found = parents.select(F.col("id").alias(column), F.col("parent").alias("_parent"))
    return rows.join(found, column, "left").withColumn(column, F.coalesce("_parent", column)).drop("_parent")


def smallest_linked(links: DataFrame) -> DataFrame:
    """``(id, group)`` for every id in ``links (a, b)``: the smallest id it is linked to, directly or not.

    Each round points every id to its smallest neighbour, follows the pointer
    once more, and joins the groups that links still connect.  A round at least
    halves the ids of every connected group, so rounds grow with the logarithm
    of its size.  Every table is staged before a join: both sides are then
    dealt out by the join itself, and Spark splits the partition of a hub.
    Null ends and loops link nothing.
    """
    links = staged(links.select("a", "b").where("a != b").distinct(), "links")
    groups = None
    while not links.isEmpty():
        parents = staged(_parents(links), "parents")
        parents = staged(_renamed(parents, "parent", parents), "parents")
        if groups is None:
            groups = parents.withColumnRenamed("parent", "group")
        else:
            groups = staged(_renamed(groups, "group", parents), "groups")
        links = staged(_renamed(_renamed(links, "a", parents), "b", parents).where("a != b").distinct(), "links")
    return groups if groups is not None else links.select(F.col("a").alias("id"), F.col("b").alias("group"))
