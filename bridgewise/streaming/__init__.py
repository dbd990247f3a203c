"""Structured Streaming ingest and incremental upkeep of the graph inputs.

Streams read Parquet landing folders with a file source and process each
micro-batch in ``foreachBatch``.  Every batch is merged into tables partitioned
by the batch's epoch id: replaying an epoch after a restart rewrites only its
own partition, and merges read only earlier epochs, so no event is lost or
counted twice.  Results are order-free merges (minimum, sum over distinct
event ids), so micro-batch boundaries do not change them.
"""
