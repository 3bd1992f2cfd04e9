"""Bounded-memory estimates: distinct counts, heavy hitters, quantiles, samples.

Each estimator keeps a fixed-size summary per task and merges summaries in
the shuffle, so its cost does not grow with the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_GROUPS = 32


def approx_distinct(token_rows: DataFrame, item: str, by: Sequence[str], lg_config_k: int = 14) -> DataFrame:
    """by + distinct_estimate from a DataSketches HLL sketch per corpus.

    With 2^14 buckets the relative standard error is about 0.8%. Small sets
    stay in the sketch's list and set modes, which are near-exact and
    compact, so corpora with few items neither lose items to register
    collisions nor carry a full register array through the shuffle.
    """
    sketch = F.hll_sketch_agg(item, lg_config_k)
    return token_rows.groupBy(*by).agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_estimate"))


def heavy_hitters(words: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """word, estimate for every word with frequency >= phi * total.

    Frequent-items sketches with 10 / eps counters give the counts, and one
    aggregate the total. The tasks' sketches are merged in ``MERGE_GROUPS``
    groups first, so that no task receives all of them. Estimates of at
    least (phi - eps) * total are reported, which is every word at or above
    phi * total and none below (phi - eps) * total.
    """
    most, counters = math.ceil(1 / (phi - eps)) + 1, math.ceil(10 / eps)
    parts = words.select("word", (F.spark_partition_id() % MERGE_GROUPS).alias("part")).groupBy("part")
    parts = parts.agg(F.expr(f"approx_top_k_accumulate(word, {counters})").alias("sketch"), F.count(F.lit(1)).alias("total"))
    # Grouped by a constant, so that no rows give no sketch.
    merged = parts.groupBy(F.lit(0).alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {counters})").alias("sketch"), F.sum("total").alias("total"))
    found = merged.select(F.expr(f"approx_top_k_estimate(sketch, {most})").alias("top"), "total")
    rows = found.select("total", F.explode("top").alias("top")).select("total", F.col("top.item").alias("word"), F.col("top.count").alias("estimate"))
    return rows.where(F.col("estimate") >= F.lit(phi - eps) * F.col("total")).select("word", "estimate")


def length_quantiles(words: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """q, length: approximate quantiles of word length (rank error 1/accuracy)."""
    qs = list(quantiles)
    est = words.agg(F.percentile_approx(F.length("word"), qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("length"))
    return (
        est.where(F.col("_v").isNotNull())
        .select(F.explode(pairs).alias("_p"))
        .select(F.col("_p.q").cast("double").alias("q"), F.col("_p.length").cast("long").alias("length"))
    )
