"""Vectorised helpers that run inside Spark tasks (NumPy over Arrow batches)."""
