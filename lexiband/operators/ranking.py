"""Exact, gap-free ranks of items by frequency within each corpus.

Items are ordered by frequency descending, then by item ascending in
code-point order, and numbered 1..N. Equal frequencies never share a rank.

A plain ``row_number()`` over a window partitioned only by the corpus keys
would send a whole vocabulary to one task (for a single corpus, the whole
table). Words are therefore range-partitioned in rank order, over all corpora
at once, and numbered within their partition. A partition's items start after
those of the same corpus in earlier partitions; that offset comes from a
running sum over a table of one row per partition and corpus.

Letters (at most 26 per corpus) use a plain window per corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiband.sources.scratch import materialize


def rank_small(freq: DataFrame, item: str, by: Sequence[str] = ()) -> DataFrame:
    """Ranks for corpora with few distinct items (letters): one window per corpus.

    Columns: by, rank, item, frequency, n.
    """
    order = Window.partitionBy(*by).orderBy(F.desc("frequency"), F.asc(item))
    whole = Window.partitionBy(*by)
    return freq.select(
        *by,
        F.row_number().over(order).cast("long").alias("rank"),
        item,
        "frequency",
        F.count(F.lit(1)).over(whole).cast("long").alias("n"),
    )


def rank_large(
    freq: DataFrame, item: str, by: Sequence[str] = (), materialized_input: bool = False, ranges: int | None = None
) -> DataFrame:
    """Ranks for large vocabularies, without funnelling a corpus into one task.

    Columns: by, rank, item, frequency, n. Pass ``materialized_input=True``
    when ``freq`` is already a written table; otherwise it is written first,
    as range partitioning reads it twice. ``ranges`` sets the number of
    partitions; by default it follows from the session and the size.
    """
    if not materialized_input:
        freq = materialize(freq, "rank-input")
    order = [F.desc("frequency"), F.asc(item)]
    keys = [*[F.asc(c) for c in by], *order]
    placed = freq.select(*by, item, "frequency").repartitionByRange(*([ranges] if ranges else []), *keys)
    placed = materialize(placed.withColumn("_part", F.spark_partition_id()), "ranges")
    position = F.row_number().over(Window.partitionBy("_part", *by).orderBy(*order))
    sizes = placed.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_size"))
    corpus = Window.partitionBy(*by)
    offsets = sizes.select(
        F.struct("_part", *by).alias("_range"),
        (F.sum("_size").over(corpus.orderBy("_part")) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(corpus).cast("long").alias("n"),
    )
    numbered = placed.select(*by, item, "frequency", F.struct("_part", *by).alias("_of"), position.alias("_position"))
    return numbered.join(offsets, F.col("_of") == F.col("_range")).select(
        *by, (F.col("_offset") + F.col("_position")).cast("long").alias("rank"), item, "frequency", "n"
    )


def rank_items(
    freq: DataFrame,
    item: str,
    by: Sequence[str] = (),
    materialized_input: bool = False,
) -> DataFrame:
    """Rank the items of a frequency table within each corpus.

    Letters use a window per corpus; other items the range-partitioned ranking.
    """
    if item == "letter":
        return rank_small(freq, item, by)
    return rank_large(freq, item, by, materialized_input)


def ordered(freq: DataFrame, item: str, by: Sequence[str] = ()) -> DataFrame:
    """A frequency table sorted by corpus, frequency descending, item ascending.

    A range-partitioned global sort; use it for presentation, not for ranks.
    """
    return freq.orderBy(*by, F.desc("frequency"), F.asc(item))
