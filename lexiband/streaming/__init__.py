"""Structured Streaming versions of the profiler's jobs.

Sources are folders of Parquet files read as streams. Per-key state lives
in Spark's state store (streaming aggregates, de-duplication and
``applyInPandasWithState``), and the stream checkpoint keeps source offsets
and state, so a restart neither loses nor double-counts rows. Sinks write
only each micro-batch's changes, as partition ``batch=<id>``: a batch
replayed after a failure rewrites exactly its own partition. Results are
read back as the latest value or the sum per key.
"""
