"""The current-lines table and its incremental upkeep.

The table holds one row per (file_id, line_no): the current read's line_id,
text and read_at, plus the set of every line_id seen for the line. Merging a
batch of raw reads is a union followed by the same keyed aggregate as a full
build, so merges are order-independent, any split into batches gives the same
table, and merging a batch twice changes nothing (the id set absorbs
repeats).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiband.operators.lines import LINE_KEY

STATE_COLUMNS = ("file_id", "line_no", "line_id", "text", "read_at", "line_ids")


def as_state(reads: DataFrame) -> DataFrame:
    """Raw reads in the table's shape (each read its own one-id set)."""
    return reads.select(*LINE_KEY, "line_id", "text", "read_at", F.array("line_id").alias("line_ids"))


def merge_reads(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-lines table after upserting a batch of raw reads."""
    rows = as_state(batch) if table is None else table.select(*STATE_COLUMNS).unionByName(as_state(batch))
    merged = rows.groupBy(*LINE_KEY).agg(
        F.max_by(F.struct("line_id", "text", "read_at"), F.struct("read_at", "line_id")).alias("_v"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("line_ids")))).alias("line_ids"),
    )
    return merged.select(*LINE_KEY, "_v.line_id", "_v.text", "_v.read_at", "line_ids")


def with_versions(table: DataFrame) -> DataFrame:
    """file_id, line_no, line_id, text, read_at, versions."""
    return table.select(
        *LINE_KEY, "line_id", "text", "read_at", F.size("line_ids").cast("long").alias("versions")
    )
