"""Graph operators over DataFrames.

A graph is a pair of DataFrames: ``vertices(id)`` and ``edges(src, dst)`` with
``src < dst``.  Every operator is a composition of DataFrame transformations;
iterative ones (BFS, connected components, the cut search) loop on the driver
over small per-step scalars and checkpoint their state to the shared folder.
"""
