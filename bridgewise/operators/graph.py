"""Simple undirected graphs as DataFrames: vertices, edges, degrees, adjacency."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    """``vertices(id)`` and ``edges(src, dst)`` with ``src < dst``, no self-loops."""

    vertices: DataFrame
    edges: DataFrame


def orient_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Orient each edge low to high, drop self-loops and repeated pairs."""
    return (
        edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
        .select(F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst"))
        .distinct()
    )


def endpoint_vertices(edges: DataFrame, keys=()) -> DataFrame:
    """Distinct edge endpoints: only viewers with an edge become vertices."""
    keys = list(keys)
    return (
        edges.select(*keys, F.explode(F.array("src", "dst")).alias("id"))
        .distinct()
    )


def build_graph(edges: DataFrame) -> Graph:
    """A graph from any edge list; vertices are the endpoints."""
    oriented = orient_edges(edges)
    return Graph(endpoint_vertices(oriented), oriented)


def graph_vertices(graph: Graph) -> DataFrame:
    """Vertices with their id written as decimal text as the label."""
    return graph.vertices.select("id", F.col("id").cast("string").alias("label"))


def edge_count(graph: Graph) -> DataFrame:
    """One row: the number of undirected edges (0 when there are none)."""
    return graph.edges.agg(F.count(F.lit(1)).cast("bigint").alias("n_edges"))


def directed_edges(edges: DataFrame, keys=()) -> DataFrame:
    """Both orientations of every undirected edge as ``(id, nbr)``."""
    keys = list(keys)
    return edges.select(*keys, F.col("src").alias("id"), F.col("dst").alias("nbr")).unionByName(
        edges.select(*keys, F.col("dst").alias("id"), F.col("src").alias("nbr"))
    )


def adjacency_lists(graph: Graph) -> DataFrame:
    """Each vertex's distinct neighbours in ascending order."""
    return directed_edges(graph.edges).groupBy("id").agg(
        F.sort_array(F.collect_list("nbr")).alias("neighbors")
    )


def vertex_degrees(edges: DataFrame, keys=()) -> DataFrame:
    """Incident edge count per vertex; isolated vertices have no row."""
    keys = list(keys)
    return (
        edges.select(*keys, F.explode(F.array("src", "dst")).alias("id"))
        .groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("degree"))
    )


def fingerprint(edges: DataFrame) -> str:
    """A name for the edge set that changes with it, whatever the order of its rows."""
    own = F.xxhash64("src", "dst")
    row = edges.agg(F.count(F.lit(1)).alias("m"), F.coalesce(F.bit_xor(own), F.lit(0)).alias("x"),
                    F.coalesce(F.sum(own.cast("decimal(20,0)")), F.lit(0)).alias("s")).first()
    return f"{row['m']}-{row['x'] % 2**64:016x}-{int(row['s']) % 2**64:016x}"
