"""bridgewise: find structure in viewer-video rating data with Spark.

The library links viewers who rated enough of the same videos, scores each link
by how much shortest-path traffic crosses it, and splits the viewer network into
communities by removing the busiest links under a modularity-guided search.

Subpackages:

* ``sources``   - reading the rating tables, parsing raw export lines, text output.
* ``operators`` - graph building blocks over DataFrames (co-rating join, BFS,
  betweenness, connected components, ranking, modularity, community search).
* ``functions`` - small vectorised helpers that run inside Spark tasks.
* ``plans``     - complete jobs and reports over the rating tables.
* ``streaming`` - Structured Streaming ingest and incremental graph upkeep.
"""

__all__ = ["session"]
