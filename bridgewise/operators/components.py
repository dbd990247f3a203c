"""Connected components by alternating large-star and small-star rounds.

Each vertex ends labelled with the smallest id in its component.  The rounds
(Kiveris et al., "Connected components in MapReduce and beyond", 2014) converge
in O(log^2 n) rounds of joins and aggregations, unlike plain min-label
propagation whose round count grows with the graph diameter.  Extra ``keys``
columns run many independent graphs (for example one per cut) in one job.
Labels do not depend on edge order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgewise.session import materialize

HUB_ROWS = 1_000_000


def _normalized(edges: DataFrame, keys: list[str], a: str, b: str) -> DataFrame:
    return (
        edges.select(*keys, F.least(a, b).alias("_u"), F.greatest(a, b).alias("_v"))
        .where(F.col("_u") != F.col("_v"))
        .distinct()
    )


def _beside_least(rows: DataFrame, least: DataFrame, keys: list[str], hub_rows: int | None) -> DataFrame:
    """``rows`` with the smallest neighbour of their ``_a``.

    A vertex with over ``hub_rows`` rows would fill one task of a shuffled join.  The few
    there are get broadcast instead, so their rows stay where they are.
    """
    on = [*keys, "_a"]
    if hub_rows is None:
        return rows.join(least.drop("_n"), on)
    hubs = least.where(F.col("_n") > hub_rows).select(*on, F.col("_mb").alias("_hub"))
    marked = rows.join(F.broadcast(hubs), on, "left")
    others = marked.where(F.col("_hub").isNull()).drop("_hub").join(least.drop("_n"), on)
    return marked.where(F.col("_hub").isNotNull()).withColumnRenamed("_hub", "_mb").unionByName(others)


def component_labels(edges: DataFrame, keys: Sequence[str] = (), src: str = "src", dst: str = "dst",
                     max_rounds: int = 200, hub_rows: int = HUB_ROWS) -> DataFrame:
    """Label every edge endpoint with the smallest vertex id of its component.

    Returns ``(*keys, id, component)`` for vertices that appear in ``edges``.  A vertex
    with more than ``hub_rows`` neighbours and over a thousandth of all edges (so there are
    a few thousand at most) has them labelled in many tasks.
    """
    keys = list(keys)
    current = materialize(_normalized(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()), keys, src, dst))
    rows = 2 * current.count()
    hubs = max(hub_rows, rows // 1000) if rows > hub_rows else None
    least = lambda df: df.groupBy(*keys, "_a").agg(F.min("_b").alias("_mb"), F.count(F.lit(1)).alias("_n"))
    for _ in range(max_rounds):
        # large star: connect each strictly larger neighbour of a to min(N(a) + a)
        both = current.select(*keys, F.col("_u").alias("_a"), F.col("_v").alias("_b")).unionByName(
            current.select(*keys, F.col("_v").alias("_a"), F.col("_u").alias("_b")))
        large = _beside_least(both.where(F.col("_b") > F.col("_a")), least(both), keys, hubs).select(
            *keys, F.col("_b").alias("_x"), F.least("_a", "_mb").alias("_y"))
        large = _normalized(large, keys, "_x", "_y")
        # small star: connect a and its smaller neighbours to the smallest of them
        lower = large.select(*keys, F.col("_v").alias("_a"), F.col("_u").alias("_b"))
        mins = least(lower)
        small = _beside_least(lower, mins, keys, hubs).select(*keys, F.col("_b").alias("_x"), F.col("_mb").alias("_y")) \
            .unionByName(mins.select(*keys, F.col("_a").alias("_x"), F.col("_mb").alias("_y")))
        nxt = materialize(_normalized(small, keys, "_x", "_y"))
        cols = [*keys, "_u", "_v"]
        diff = (
            nxt.select(*cols, F.lit(1).alias("_n"))
            .join(current.select(*cols, F.lit(1).alias("_c")), cols, "full_outer")
            .where(F.col("_n").isNull() | F.col("_c").isNull())
        )
        changed = not diff.isEmpty()
        current = nxt
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    both = current.select(*keys, F.col("_u").alias("id"), F.col("_v").alias("_nbr")).unionByName(
        current.select(*keys, F.col("_v").alias("id"), F.col("_u").alias("_nbr")))
    return both.groupBy(*keys, "id").agg(F.least(F.min("_nbr"), F.col("id")).alias("component"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex; an isolated vertex labels itself."""
    labels = component_labels(edges)
    return (
        vertices.select("id").distinct()
        .join(labels, "id", "left")
        .select("id", F.coalesce("component", "id").alias("component"))
    )


def community_members(labels: DataFrame) -> DataFrame:
    """One row per component: smallest member, ascending member list, size.

    Member lists are built only here, for output; the ``(id, component)``
    labels stay the main distributed result.
    """
    return (
        labels.groupBy(F.col("component").alias("community"))
        .agg(F.sort_array(F.collect_list("id")).alias("members"), F.count(F.lit(1)).alias("size"))
        .orderBy("community")
    )
