"""Line versions: the current (or first) read of every line.

A line of a file can be read more than once; every read gets a new
``line_id``. The current version of ``(file_id, line_no)`` is the read with
the latest ``read_at``, ties going to the greatest ``line_id``; the first
version is the earliest read, ties going to the smallest ``line_id``. Exact
repeated rows share their ``line_id`` and so count once.

Both are one keyed aggregate (``max_by`` / ``min_by`` over the ordering
struct) after a shuffle by line: re-reads of a line rarely sit in the same
input task, so a map-side partial aggregate would sort every read (text
included) for almost no reduction; shuffling first leaves a single sort, on
the reduce side. The key is the line, not the file, so a file holding a
large share of all lines spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_KEY = ("file_id", "line_no")


def line_versions(lines: DataFrame, state: str = "current", count_versions: bool = False) -> DataFrame:
    """One row per (file_id, line_no): its current or first read.

    Columns: file_id, line_no, line_id, text, read_at (+ versions, the number
    of distinct line_id values of the line, when ``count_versions``).
    """
    order = F.struct("read_at", "line_id")
    value = F.struct("line_id", "text", "read_at")
    if state == "current":
        pick = F.max_by(value, order)
    elif state == "first":
        pick = F.min_by(value, order)
    else:
        raise ValueError(f"state must be 'current' or 'first', not {state!r}")
    aggs = [pick.alias("_v")]
    if count_versions:
        # A distinct count is planned as a de-duplicating aggregate, so even a
        # line read a huge number of times builds no large buffer.
        aggs.append(F.count_distinct("line_id").cast("long").alias("versions"))
    out = lines.repartition(*LINE_KEY).groupBy(*LINE_KEY).agg(*aggs)
    cols = [*LINE_KEY, "_v.line_id", "_v.text", "_v.read_at"]
    if count_versions:
        cols.append("versions")
    return out.select(*cols)


def current_lines(lines: DataFrame) -> DataFrame:
    """The latest read of every (file_id, line_no)."""
    return line_versions(lines, "current")


def first_lines(lines: DataFrame) -> DataFrame:
    """The earliest read of every (file_id, line_no)."""
    return line_versions(lines, "first")


def first_and_current(lines: DataFrame) -> DataFrame:
    """Both versions of every line from one aggregate: state ('first' or 'current') plus the line columns."""
    order = F.struct("read_at", "line_id")
    value = F.struct("line_id", "text", "read_at")
    both = lines.repartition(*LINE_KEY).groupBy(*LINE_KEY).agg(
        F.min_by(value, order).alias("first"), F.max_by(value, order).alias("current")
    )
    states = F.array(
        F.struct(F.lit("first").alias("state"), F.col("first").alias("v")),
        F.struct(F.lit("current").alias("state"), F.col("current").alias("v")),
    )
    return both.select(*LINE_KEY, F.explode(states).alias("_s")).select(
        "_s.state", *LINE_KEY, "_s.v.line_id", "_s.v.text", "_s.v.read_at"
    )
