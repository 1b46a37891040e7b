"""Structured Streaming versions of the landing and revision jobs.

Each stream is a stateful streaming aggregation in update mode (the state
holds one small record per key, checkpointed), feeding a ``foreachBatch``
sink that merges the touched keys into a Parquet table.
"""
