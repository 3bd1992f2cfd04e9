"""Exact duplicates among documents, with frequent texts handled apart.

A text copied into a large share of all rows would put that share into one
task of an ordinary shuffle. So the work is split by frequency:

1. Every text becomes a SHA-256 digest; only (id, digest) rows go on.
2. A Misra-Gries sketch (Spark's ``approx_top_k``, at most ``tracked``
   counters per task, merged in two steps) names the digests that may be
   frequent. It can't miss one with more than about 2 / ``tracked`` of all rows.
3. The named digests are counted exactly, with partial sums per task. These
   verified winners, at most ``tracked`` rows, are broadcast, and the rows of
   frequent texts get their result where they are.
4. All other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiband.llm.text import lower_ascii
from lexiband.sources.scratch import materialize

TRACKED = 2048
MERGE_GROUPS = 32


def frequent_digests(digests: DataFrame, tracked: int = TRACKED) -> DataFrame:
    """One column ``hash``: 64-bit hashes of the digests that may be frequent, at most ``tracked``."""
    per_group = (
        digests.select(F.xxhash64("digest").alias("hash"), (F.spark_partition_id() % MERGE_GROUPS).alias("part"))
        .groupBy("part")
        .agg(F.expr(f"approx_top_k_accumulate(hash, {tracked})").alias("sketch"))
    )
    # Grouped by a constant, so that no rows give no sketch.
    merged = per_group.groupBy(F.lit(0).alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    return merged.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {tracked})")).alias("top")).select("top.item").toDF("hash")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tracked: int = TRACKED) -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null text
    counts as empty. Of equal texts the row with the largest id stays, and
    ``keep_id`` names it. Rows that repeat the winning id are all kept. A null
    id stays only if its whole group has none.
    """
    text = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    digests = materialize(docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("digest")), "digests")

    winners = (
        digests.join(F.broadcast(frequent_digests(digests, tracked)), F.xxhash64("digest") == F.col("hash"), "left_semi")
        .groupBy("digest")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    marked = digests.join(F.broadcast(winners), "digest", "left")
    frequent = marked.where(F.col("group_size").isNotNull()).select("id", "digest", "keep_id", "group_size")
    same = Window.partitionBy("digest")
    others = marked.where(F.col("group_size").isNull()).select(
        "id", "digest", F.max("id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size")
    )
    return frequent.unionByName(others).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
